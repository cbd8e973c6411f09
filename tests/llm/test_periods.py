"""Periodic runs against a search that compares every pair of places."""

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from roadflow.llm import periods


def _every_run(words):
    """(start, length, period) of each run, by comparing all words a period apart."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if len(run) >= max(6, 4 * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _planted(r, n):
    """Random words over a small vocabulary, with stretches of repeated units."""
    letters = r.choice(["ab", "abc", "abcdefgh", "abcdefghijklmnopqrstuvwxyz"])
    words = [r.choice(letters) for _ in range(n)]
    for _ in range(r.randint(0, 4) if n > 8 else 0):
        period, start = r.randint(1, n // 4), r.randint(0, n - 2)
        unit = [r.choice(letters) for _ in range(period)]
        if r.random() < 0.3:
            unit = (unit[:2] * period)[:period - 1] + ["z"]  # a unit that is nearly periodic itself
        for i in range(start, min(n, start + r.randint(2 * period, 7 * period))):
            words[i] = unit[(i - start) % period]
    return words


def test_runs_equal_exhaustive_search():
    r = random.Random(5)
    texts = [_planted(r, r.randint(0, 200)) for _ in range(1200)] + [_planted(r, 1500) for _ in range(4)]
    texts += [["x"] * n for n in range(12)] + [["a", "b"] * 500, (["a"] * 9 + ["b"]) * 40]
    r.shuffle(texts)
    found = 0
    for at in range(0, len(texts), 100):
        part = texts[at:at + 100]
        for words, runs in zip(part, periods.runs.func(pa.array([" ".join(w) for w in part])).to_pylist()):
            assert [tuple(x.values()) for x in runs] == _every_run(words)
            found += len(runs)
    assert found > 1000


def test_report_of_odd_texts(spark, docs, by_id, empty):
    more = docs.withColumn("_runs", F.lit(1)).withColumn("period", F.lit("x"))
    rows = periods.run_report(more).collect()
    assert len(rows) == len(by_id)
    for r in rows:
        words = (by_id[r["doc_id"]] or "").encode().split()
        runs = _every_run(words)
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        top = min(runs, key=lambda x: (-x[1], x[0], x[2])) if runs else (None,) * 3
        exponent = 1000 * top[1] // top[2] if runs else None
        assert list(r)[1:6] == [len(runs), *top, exponent]
        assert r["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert r["collapsed_sha256"] == hashlib.sha256(b" ".join(kept)).hexdigest()
    assert periods.run_report(empty).count() == 0


def test_runs_are_cut_to_their_first_period(spark):
    docs = spark.createDataFrame([(1, "so a b c a b c a b c a b c end"), (2, None), (3, "ha ha ha  ha ha ha\nho")],
                                 "doc_id long, text string")
    found = docs.select("doc_id", periods.collapsed("text", periods.runs("text")).alias("text"))
    assert dict(found.collect()) == {1: "so a b c end", 2: "", 3: "ha ho"}
