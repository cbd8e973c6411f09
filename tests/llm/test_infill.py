"""Infilling texts against a plain rearrangement, and back."""

import hashlib
import re

from pyspark.sql import functions as F

from roadflow.llm import infill


def _expected(key, text, percent=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    texts = [None, "", "\n", "\n\n\n", "one line", "é\n語😀\r\nlast\n", "has <P> in it\nand more", "<\nP>\n<M\n>", "<S\n",
             *("\n".join(f"{i} {'<' * (i % 3)} line {j}" for j in range(i)) for i in range(1, 60))]
    rows = list(enumerate(texts)) + [(None, "a\nb\nc\n"), (5, texts[5])]
    docs = spark.createDataFrame(rows, "id long, text string")
    for percent, suffix_first in ((100, 50), (40, 0), (0, 100)):
        made = docs.select("id", "text", infill.infill(F.col("text"), F.col("id"), percent=percent,
                                                       suffix_first=suffix_first).alias("made"))
        forms = set()
        for r in made.select("id", "text", "made.*", infill.original("made.output", "made.form").alias("back")).collect():
            key = "" if r["id"] is None else r["id"]
            wanted = _expected(key, r["text"], percent, suffix_first)
            assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == wanted
            assert r["output_sha256"] == hashlib.sha256(wanted[-1].encode()).hexdigest()
            assert r["back"] == (r["text"] or "")
            forms.add(r["form"])
        assert forms == {(100, 50): {"plain", "psm", "spm"}, (40, 0): {"plain", "psm"}, (0, 100): {"plain"}}[percent, suffix_first]


def test_every_document_can_be_restored(spark, docs, by_id, empty, scratch):
    # Other columns of the table don't disturb, whatever their names.
    docs.withColumn("made", F.lit(1)).withColumn("form", F.lit("x")).write.parquet(f"{scratch}/documents.parquet")
    rows = infill.infilled_documents(spark, scratch).collect()
    assert len(rows) == len(by_id)
    for r in rows:
        text = by_id[r["doc_id"]]
        *counts, output = _expected(r["doc_id"], text)
        assert list(r)[1:5] == counts
        assert r["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    empty.write.parquet(f"{scratch}/none/documents.parquet")
    assert infill.infilled_documents(spark, f"{scratch}/none").count() == 0
