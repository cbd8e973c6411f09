"""Link texts whose sets of word n-grams are similar, without loss and without all pairs.

1. Texts with equal sets become one class.
2. Each class cuts its set by hash into more parts than two similar sets can have
   differences, so any two similar sets share several.  Each can then leave out its least
   telling parts, those of n-grams that many texts hold, and still share one with every similar
   set.  Classes that share one form a group; those of one group are checked by a few bits of
   each set, which parts most that only have a passage in common and links the others, each to
   one that it can resemble.  These links connect classes to families.
3. Inside a family a T-occurrence search finds the similar sets: the shortest inverted lists
   are merged, the long ones only probed for what the merge left, and classes that reach the
   required overlap are linked.  Large families are searched in blocks.  Classes that are
   already connected aren't compared again.

Null and empty texts have an empty set and link with nothing.  Rows without an id count as
texts of their own and can be linked, but name no component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.components import components
from roadflow.llm.grams import blocks, mixed, range_hashes
from roadflow.session import dimension, work_dir

FAMILY_BLOCK = 1500  # classes that one search holds at once
COUNTED = 16  # one text in so many is read to learn which n-grams are common; no link depends on it
COMMON = 3  # texts among those that hold a common n-gram
MOST_COMMON = 1 << 20  # common n-grams that are remembered
CHECKED = 1 << 14  # classes with one part that are checked; more become one family
_LETTER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_STEP = 0x9E3779B97F4A7C15


def word_ranges(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a run of texts begin and end."""
    gap = np.concatenate([[True], _SPACE[data], [True]])
    first = np.zeros(len(data) + 1, bool)
    first[at] = True  # a word ends with its text
    begins = np.flatnonzero(~gap[1:-1] & (gap[:-2] | first[:-1]))
    return begins, np.flatnonzero(~gap[1:-1] & (gap[2:] | first[1:])) + 1


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of a run of texts, A-Z in lower case, and where each text's begin."""
    begins, ends = word_ranges(data, at)
    return range_hashes(_LETTER[data], begins, ends), np.searchsorted(begins, at)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for _, data, at in blocks(texts):
        hashes, bounds = word_hashes(data, at)
        n = max(0, len(hashes) - words + 1)
        grams = np.zeros(n, np.uint64)
        for k in range(words):
            grams = grams * np.uint64(_STEP) + hashes[k:k + n]
        grams = mixed(grams)
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= words:
                yield np.unique(grams[a:b - words + 1])
            else:
                whole = np.uint64(b - a)
                for h in hashes[a:b, None]:
                    whole = mixed(h * np.uint64(3) + whole)
                yield np.atleast_1d(whole) if b > a else np.empty(0, np.uint64)


def common_grams(docs: DataFrame, words: int) -> np.ndarray:
    """The sorted n-gram hashes that many texts hold, the most frequent ones if there are too many."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, n = np.unique(np.concatenate([np.empty(0, np.uint64), *shingle_sets(batch.column(0), words)]),
                                 return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n, pa.int64())], ["gram", "n"])

    counted = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(COUNTED)) == 0)
    found = (counted.mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= COMMON).orderBy(F.desc("n"), "gram").limit(MOST_COMMON).select("gram").toArrow())
    return np.sort(found["gram"].to_numpy().view(np.uint64))


def part_signatures(grams: np.ndarray, similarity: Fraction, common: np.ndarray | None = None) -> np.ndarray:
    """One number for each telling part of the set, so that any two similar sets share one.

    Sizes fall into bands; a set takes part in its own band and in the next one, where larger
    sets can be similar.  A band's number of parts follows from its largest size.  Parts
    are ranked by their n-grams that aren't ``common``.  Similar sets have one part more in
    common than there are spare ones, so the best of these is never among the last of either."""
    if not len(grams):
        return np.empty(0, np.uint64)
    t = float(similarity)
    width = -math.log(t)
    worth = np.full(len(grams), 1000)
    if common is not None and len(common):
        worth[common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams] = 1
    found = []
    for band in {int(math.log(len(grams)) / width), int(math.log(len(grams) / t) / width + 1e-9)}:
        largest = math.exp(width * (band + 1))
        differences = int(2 * largest * (1 - t) / (1 + t) + 1e-6)
        spare = -(-differences // 8)
        parts = differences + 1 + spare
        part = ((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        filled = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums = np.zeros(parts, np.uint64)
        sums[part[filled]] = np.add.reduceat(mixed(grams), filled)
        names = mixed(sums + np.arange(parts, dtype=np.uint64) * np.uint64(_STEP) + np.uint64(band << 40))
        found.append(names[np.lexsort((names, np.bincount(part, worth, parts)))[spare:]])
    return np.concatenate(found)


def set_name(grams: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(mixed(np.add.reduce(mixed(grams + np.uint64(1)), keepdims=True)).view(np.int64)[0])


def parity_bits(grams: np.ndarray) -> bytes:
    """For each value of the hash's last bits, whether the set has an odd number of them.  Two
    sets differ in at least as many n-grams as their bits do."""
    size = 1 << max(6, len(grams).bit_length())
    return np.packbits(np.bincount((grams & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).tobytes()


def may_be_similar(a: bytes, b: bytes, sizes: int, similarity: Fraction) -> bool:
    """Whether two sets, of ``sizes`` n-grams together, can be similar by their bits."""
    short, long = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    folded = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    up, down = similarity.numerator, similarity.denominator
    return int(np.bitwise_count(folded ^ short).sum()) * (down + up) <= (down - up) * sizes


def describe(docs: DataFrame, words: int) -> DataFrame:
    """Per document the size of its set, a name for equal sets, its class, and the set's bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(grams), set_name(grams), parity_bits(grams)) for grams in shingle_sets(batch.column(1), words)]
            sizes, names, bits = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "class", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, class bigint, bits binary")


def _part_messages(words: int, similarity: Fraction, buckets: int, common: np.ndarray):
    """Per batch and bucket of part names: classes, how many such parts each has, and 40 more
    bits of each name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = {}
            for grams in shingle_sets(batch.column(0), words):
                name = set_name(grams)
                if len(grams) and name not in own:
                    own[name] = part_signatures(grams, similarity, common)
            if not own:
                continue
            name = np.repeat(np.array(list(own), np.int64), [len(p) for p in own.values()])
            part = np.concatenate(list(own.values()))
            bucket = (part % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((name, bucket))
            part, name = part[order], name[order]
            ends = np.cumsum(np.bincount(bucket, minlength=buckets))
            out = []
            for k, (a, b) in enumerate(zip(np.append(0, ends), ends)):
                classes, counts = np.unique(name[a:b], return_counts=True)
                out.append((k, classes.tobytes(), counts.astype(np.uint32).tobytes(),
                            (part[a:b] >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), *[pa.binary()] * 3])],
                ["bucket", "classes", "counts", "names"])

    return run


def _groups(table: pa.Table) -> pa.Table:
    """Groups of classes that share a part of this bucket, each set of classes once.  Where very
    many do, each is linked to the smallest (``other``), and these links count unchecked."""
    classes, counts, names = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in
                              (("classes", np.int64), ("counts", np.uint32), ("names", np.uint8)))
    part = np.zeros((len(names) // 5, 8), np.uint8)
    part[:, :5] = names.reshape(-1, 5)
    part, name = part.view("<u8").ravel(), np.repeat(classes, counts)
    order = np.lexsort((name, part))
    part, name = part[order], name[order]
    other = np.concatenate([[True], (part[1:] != part[:-1]) | (name[1:] != name[:-1])])[:len(part)]
    part, name = part[other], name[other]
    new = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])[:len(part)])
    sizes = np.diff(np.append(new, len(part)))
    group = np.add.reduceat(mixed(name.view(np.uint64)), new)
    once = np.zeros(len(new), bool)
    once[np.unique(group, return_index=True)[1]] = True
    kept = np.repeat(once & (sizes > 1), sizes)
    group, first, many = (np.repeat(x, sizes)[kept] for x in (group.view(np.int64), name[new], sizes > CHECKED))
    return pa.table({"group": group, "class": name[kept], "other": pa.array(first, mask=~many)})


def linked_by_bits(sizes: np.ndarray, bits: list[bytes], similarity: Fraction) -> list[tuple[int, int]]:
    """Links that connect all sets that can be similar by their bits, directly or through others,
    at most one for each set."""
    up, down = similarity.numerator, similarity.denominator
    widths = np.array([len(b) for b in bits])
    folded = {w: np.array([np.bitwise_xor.reduce(np.frombuffer(b[:len(b) // w * w] or bytes(w), np.uint64).reshape(-1, w // 8))
                           for b in bits]) for w in np.unique(widths).tolist()}
    left, links = np.arange(len(bits)), []
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            q = reached.pop()
            width, apart = np.minimum(widths[left], widths[q]), np.zeros(len(left), np.int64)
            for w in np.unique(width).tolist():
                on = width == w
                apart[on] = np.bitwise_count(folded[w][left[on]] ^ folded[w][q]).sum(axis=1)
            near = apart * (down + up) <= (down - up) * (sizes[left] + sizes[q])
            found = left[near].tolist()
            links += [(q, x) for x in found]
            reached += found
            left = left[~near]
    return links


def _checked(similarity: Fraction):
    """Links between the classes of each group (group, class, n, bits) that can be similar."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        group, names, sizes = (table[c].to_numpy() for c in ("group", "class", "n"))
        bits = table["bits"].to_pylist()
        new = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        links = set()
        for a, b in zip(new.tolist(), np.append(new[1:], len(group)).tolist()):
            if b - a == 2:
                found = [(0, 1)] if may_be_similar(bits[a], bits[a + 1], int(sizes[a] + sizes[a + 1]), similarity) else []
            else:
                found = linked_by_bits(sizes[a:b], bits[a:b], similarity)
            links.update((int(names[a + i]), int(names[a + j])) for i, j in found)
        one, other = zip(*links) if links else ((), ())
        return pa.table({"class": pa.array(one, pa.int64()), "other": pa.array(other, pa.int64())})

    return run


def similar_sets(index: list[np.ndarray], queries: list[int], similarity: Fraction) -> list[tuple[int, int]]:
    """Links that connect each query with all sets it is similar to, directly or through
    others; ``queries`` are positions in ``index``."""
    up, down = similarity.numerator, similarity.denominator
    sizes = np.array([len(g) for g in index])
    grams = np.concatenate(index)
    order = np.argsort(grams, kind="stable")
    owner = np.repeat(np.arange(len(index)), sizes)[order]
    grams = grams[order]
    group = np.arange(len(index))  # connected sets have the same number
    links = []
    for q in queries:
        low, high = np.searchsorted(grams, index[q], "left"), np.searchsorted(grams, index[q], "right")
        by_length = np.argsort(high - low, kind="stable")
        need = -(-up * int(sizes[q]) // down)
        # A set that reaches the overlap is on at least one of all but ``need - 1`` lists.
        short, long = by_length[:sizes[q] - need + 1], by_length[sizes[q] - need + 1:]
        merged = np.sort(np.concatenate([owner[low[i]:high[i]] for i in short]), kind="stable")
        near, seen = np.unique(merged, return_counts=True)
        open_ = group[near] != group[q]
        open_ &= (sizes[near] * down >= up * sizes[q]) & (sizes[near] * up <= down * sizes[q])
        for x, count in zip(near[open_], seen[open_]):
            if group[x] == group[q]:
                continue
            overlap = int(count) + len(np.intersect1d(index[q][long], index[x], assume_unique=True))
            if overlap * down >= up * (int(sizes[q]) + int(sizes[x]) - overlap):
                links.append((q, int(x)))
                group[group == group[x]] = group[q]
    return links


def _search(words: int, similarity: Fraction):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("class")
        names, asks = table["class"].to_pylist(), table["asks"].to_pylist()
        index = list(shingle_sets(table["text"].combine_chunks(), words))
        found = similar_sets(index, [i for i, a in enumerate(asks) if a], similarity)
        return pa.table({"a": pa.array([names[i] for i, _ in found], pa.int64()),
                         "b": pa.array([names[j] for _, j in found], pa.int64())})

    return run


def similarity_components(docs: DataFrame, words: int = 5, percent: int = 80,
                          family_block: int = FAMILY_BLOCK) -> DataFrame:
    """Per document its number of distinct word n-grams and the smallest doc_id reachable
    through links between documents that are at least ``percent`` similar (Jaccard)."""
    spark, similarity = docs.sparkSession, Fraction(percent, 100)
    place = work_dir(spark, "similar-sets")
    describe(docs, words).write.parquet(f"{place}/described")
    described = spark.read.parquet(f"{place}/described")
    buckets = max(16, 2 * docs.rdd.getNumPartitions())
    (docs.select("text").mapInArrow(_part_messages(words, similarity, buckets, common_grams(docs, words)),
                                    "bucket int, classes binary, counts binary, names binary")
     .groupBy("bucket").applyInArrow(_groups, "group bigint, class bigint, other bigint")
     .distinct().write.parquet(f"{place}/groups"))
    groups = spark.read.parquet(f"{place}/groups")
    sets = described.groupBy("class").agg(F.any_value("n_shingles").alias("n"), F.any_value("bits").alias("bits"))
    checked = (groups.where("other is null").select("group", "class").join(sets, "class")
               .withColumn("shard", F.pmod(F.xxhash64("group"), F.lit(4 * buckets)))
               .groupBy("shard").applyInArrow(_checked(similarity), "class bigint, other bigint"))
    unchecked = groups.where("other is not null").select("class", "other")
    families = components(unchecked.union(checked)).withColumnsRenamed({"node": "class", "component": "family"})
    first = described.where("doc_id is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    families.join(first, "class").write.parquet(f"{place}/members")
    members = spark.read.parquet(f"{place}/members")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(dimension(members), "doc_id")
    # Blocks of a large family also hold its first class, which most others tend to resemble.
    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / family_block).alias("n_blocks"))
    texts = texts.join(dimension(sizes), "family").withColumn("block", F.pmod(F.xxhash64("class"), "n_blocks"))
    schema, search = "a bigint, b bigint", _search(words, similarity)
    everywhere = F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)
    hub = F.col("class") == F.col("family")
    rows = texts.withColumn("block", F.explode(F.when(hub, everywhere).otherwise(F.array("block"))))
    (rows.select("family", "block", "class", "text", F.lit(True).alias("asks"))
     .groupBy("family", "block").applyInArrow(search, schema).write.parquet(f"{place}/links"))
    links = spark.read.parquet(f"{place}/links")
    if sizes.where("n_blocks > 1").count():
        # What the first class doesn't reach is compared with all blocks of its family.
        reached = components(links).select(F.col("node").alias("class"), "component")
        rest = (texts.where("n_blocks > 1").join(reached, "class", "left")
                .withColumn("asks", F.coalesce("component", "class") != F.col("family"))
                .withColumn("block", F.explode(F.when(F.col("asks"), everywhere).otherwise(F.array("block")))))
        (rest.select("family", "block", "class", "text", "asks")
         .groupBy("family", "block").applyInArrow(search, schema).write.mode("append").parquet(f"{place}/links"))
        links = spark.read.parquet(f"{place}/links")
    linked = components(links).select(F.col("node").alias("class"), "component")
    placed = (described.join(linked, "class", "left")
              .withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "class"))))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; texts without
    words and rows without an id stay."""
    copies = (similarity_components(docs, words, percent)
              .where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 90 % similar."""
    return similarity_components(spark.read.parquet(f"{tables_dir}/documents.parquet"), 3, 90)
