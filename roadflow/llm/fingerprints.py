"""Document fingerprints from closed syncmers, in DataFrame functions only.

A k-mer of three words is an anchor if its smallest word (by hash) stands first or last.
That depends on nothing but the k-mer, so an unchanged passage keeps its anchors wherever it
moves.  All anchors are kept with their places, so a passage that two texts share is found in
both however long they are, and likeness is the exact share of common anchors.  A fingerprint is
a short name for a text: its smallest anchor hashes.

Null counts as empty.  Empty texts have an empty fingerprint, and two of these are alike (1).
Texts of one or two words are a single anchor.  Very long words, such as whole sentences in
scripts without spaces, are cut between pairs of characters that their hash picks, so they
are cut alike wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.ordering import range_ordered, with_global_index

SIZE = 64  # anchors kept in a fingerprint
LONGEST = 40  # characters of a word that stays whole
PIECE = 8  # mean characters of the pieces of a longer one


def _spaced(word: Column) -> Column:
    """A long word with spaces where the hash of the two characters around the place says so."""
    pairs = F.zip_with(F.split(word, ""), F.split(F.substring(word, 2, 2**31 - 1), ""), lambda a, b: F.when(
        F.pmod(F.xxhash64(a, b), F.lit(PIECE)) == 0, F.concat(a, F.lit(" "))).otherwise(a))
    return F.array_join(pairs, "")


def with_fingerprint(df: DataFrame, text: str, name: str, size: int = SIZE) -> DataFrame:
    """Add all anchors of ``text`` in their order (``name`` + "_anchors"), the number of the word
    where each begins ("_at") and the fingerprint, a sorted array of at most ``size`` numbers."""
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(value, r"[\x20\x09-\x0D]+"), "")
    parts = F.when(F.exists("_words", lambda w: F.length(w) > LONGEST), F.array_remove(F.split(F.array_join(F.transform(
        "_words", lambda w: F.when(F.length(w) > LONGEST, _spaced(w)).otherwise(w)), " "), " "), "")).otherwise(F.col("_words"))
    units = df.withColumn("_words", words).withColumn("_units", F.transform(parts, lambda w: F.xxhash64(w)))

    def unit(i: Column) -> Column:
        return F.get("_units", i)

    def short(value: Column) -> Column:
        return F.shiftrightunsigned(value, 32)

    at, anchors = f"{name}_at", f"{name}_anchors"
    closed = F.filter(F.sequence(F.lit(0), F.size("_units") - 3),
                      lambda i: F.least(unit(i), unit(i + 2)) <= unit(i + 1))
    placed = units.withColumn(at, F.when(F.size("_units") > 2, closed).when(F.size("_units") > 0, F.array(F.lit(0)))
                              .otherwise(F.array().cast("array<int>")))
    found = placed.withColumn(anchors, F.when(F.size("_units") > 2, F.transform(
        at, lambda i: F.xxhash64(unit(i), unit(i + 1), unit(i + 2))))
        .otherwise(F.transform(at, lambda i: F.xxhash64("_units"))))
    return (found.withColumn(name, F.slice(F.sort_array(F.array_distinct(F.transform(anchors, short))), 1, size))
            .drop("_words", "_units"))


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits for each anchor."""
    return F.array_join(F.transform(fingerprint, lambda a: F.lpad(F.lower(F.hex(a)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors among all of two texts, from 0 to 1."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.try_divide(F.size(F.array_intersect(a, b)), every))


def successors(rows: DataFrame, order: list[str], key: list[str]) -> DataFrame:
    """``order`` and the unique ``key`` of each row, with the key of the next one by ``order``
    (``next_`` + name); the last is followed by the first."""
    placed = with_global_index(range_ordered(rows.select(*order, *key), order + key)).select(
        *order, *key, "row_index").checkpoint()
    n = placed.count()
    following = placed.select(*(F.col(k).alias(f"next_{k}") for k in key),
                              F.pmod(F.col("row_index") - 1, F.lit(max(n, 1))).alias("row_index"))
    return placed.join(following, "row_index").drop("row_index")


def edit_robustness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document before and after its last quarter is overwritten with the
    start of the next document, and compare it with both."""
    # Ids can be null or repeated; a row's place in its file can't.
    place = ["file", "line"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("line"))
    order = successors(docs, ["doc_id"], place)
    texts = docs.drop("doc_id")  # both joins below read the same shuffled texts
    following = (order.withColumnsRenamed({"file": "own_file", "line": "own_line", "next_file": "file", "next_line": "line"})
                 .join(texts, place).select("doc_id", F.col("own_file").alias("file"), F.col("own_line").alias("line"),
                                            F.col("text").alias("next_text")))
    n_edited = F.floor(F.length("text") / 4).cast("int")
    both = texts.join(following, place).drop(*place).withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "edited_text", F.concat(F.substring("text", F.lit(1), F.length("text") - n_edited),
                                F.substring("next_text", F.lit(1), n_edited)))
    for text, name in (("text", "own"), ("next_text", "next"), ("edited_text", "edited")):
        both = with_fingerprint(both, text, name)
    return both.select(
        "doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own_anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("own_anchors"), F.col("next_anchors")).alias("near_next"))
