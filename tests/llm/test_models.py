"""Language identification, quality rules, language-model scores and archives."""

import hashlib
import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadflow.llm import language, quality, warc

from .conftest import prose


def test_languages_are_told_apart_on_unseen_texts(spark, docs, empty):
    # Two made-up languages that differ in their letters.
    def text(k):
        t = prose(k, 40)
        return t if k % 2 else t.translate(str.maketrans("aeioubcd", "uoaiezkw"))

    rows = [(k, text(k), "ab" [k % 2]) for k in range(400)]
    seen = spark.createDataFrame(rows[:300], "doc_id long, text string, lang string")
    model = language.learn(seen)
    p = model.probabilities(pa.array([r[1] for r in rows[300:]]))
    assert [model.languages[i] for i in p.argmax(axis=1)] == [r[2] for r in rows[300:]]
    found = docs.select("text", language.predict(F.col("text"), model).alias("p")).collect()
    for r in found:
        if not any(c.isalpha() for c in r["text"] or ""):
            assert r["p"]["lang"] == "und" and r["p"]["rejected"] and r["p"]["score"] == 0
        assert 0 <= r["p"]["score"] <= 1
    assert language.drop_unrecognised(empty).count() == 0


def test_statistics_equal_brute_force(docs, by_id):
    for r in quality.text_statistics(docs.select("doc_id", "text")).collect():
        t = by_id[r["doc_id"]] or ""
        words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", t) if w]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in t.split("\n") if x.strip(" \t\n\v\f\r")]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"], r["n_symbols"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)),
            sum(t.count(c) for c in quality.SYMBOLS))


def test_rules_find_the_threshold_and_spare_the_rest(spark, scratch, empty):
    r = random.Random(4)
    rows = [(x, y, x > 0.7 and y <= 0.4) for x, y in ((r.random(), r.random()) for _ in range(3000))]
    spark.createDataFrame(rows, "x double, y double, bad boolean").write.parquet(scratch + "/t")
    table = spark.read.parquet(scratch + "/t")
    rules = quality.learn_rules(table, ["x", "y"], "bad")
    hit = {(b, k): n for b, k, n in table.groupBy("bad", rules.column() > 0).count().collect()}
    assert hit[True, True] > 0.8 * sum(b for *_, b in rows)
    assert hit.get((False, True), 0) < 0.03 * hit[True, True]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.drop_low_quality(empty, labels).count() == 0


def test_learning_goes_on_while_rules_are_precise(spark, scratch):
    names = [f"f{k}" for k in range(14)]
    rows = [(*(float(i % 15 == k) for k in range(14)), i % 15 < 14) for i in range(3000)]
    # Statistics that vary, so that both parts of the rows hold each kind.
    rows = [(*(x + (i // 15) * 1e-6 for x in r[:-1]), r[-1]) for i, r in enumerate(rows)]
    spark.createDataFrame(rows, [*names, "bad"]).write.parquet(scratch + "/t")
    table = spark.read.parquet(scratch + "/t")
    rules = quality.learn_rules(table, names, "bad")
    assert table.where(F.col("bad") & (rules.column() == 0)).count() == 0
    spared = table.where(~F.col("bad") & (rules.column() == 0)).count()
    assert 200 - spared <= (1 - quality.MIN_PRECISION) * 2800


def test_archives_come_back_whole(spark, scratch):
    # Made-up pages: equal payloads, a short one, null fields, a payload that looks like a record.
    big = "<p>page</p>" * 30
    pages = [(5, "http://a/\n b", big), (2, None, big), (9, "http://c", big), (1, "http://d", "short"), (3, "http://e", "short"),
             (4, "http://f", None), (6, "http://g", "WARC/1.1\r\n\r\n" * 20), (7, "http://ü", "é" * 400_000), (8, "x", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archive(df, scratch + "/archive")
    got = {r["page_id"]: r for r in warc.read_archive(index, scratch + "/archive").collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        data, r = (html or "").encode(), got[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert r["refers_to"] == (2 if page in (5, 9) else None)
        assert r["payload"] == (None if page in (5, 9) else data)
    where = index.where("page_id = 6").first()
    head, payload = warc.BundleReader(scratch + "/archive/bundles", where["file"]).record(where["frame"], where["offset"])
    assert payload == b"WARC/1.1\r\n\r\n" * 20 and head["WARC-Record-ID"] == "<urn:page:6>"
    assert warc.read_archive(warc.write_archive(df.limit(0), scratch + "/none"), scratch + "/none").count() == 0
