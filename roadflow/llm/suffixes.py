"""Remove long byte strings that an earlier document holds as well, by suffix arrays.

1. Every window of ``length`` bytes has an anchor, its smallest k-mer by hash, so equal
   windows have equal anchors.  The windows of one anchor cover a short string.  Only hashes
   of anchors and strings travel at first.  A string alone with its anchor can't repeat;
   equal strings count once, with the smallest document, and all others lose theirs.
2. Different strings with the same anchor can still share windows, but only if they agree on
   the bytes around it, as far as half a window reaches beyond it on one side.  Short hashes
   of these bytes tell.  Such strings are cut from the texts, one copy of each, and meet in
   one shard.
3. Each shard sorts the suffixes of its strings by the difference-cover algorithm: it sorts
   the triples that start at two of three positions, recurses on their names until these
   are unique, and merges the remaining suffixes.  Neighbours in this order are compared
   over ``length`` bytes, which finds the smallest document for every window.
4. Bytes under a window that a smaller document holds are removed.

Null texts count as empty.  Matches never cross documents.  Documents without an id, and
texts shorter than ``length``, stay as they are and remove nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.grams import blocks, range_hashes, window_hashes
from roadflow.llm.spans import by_document, small, without_spans
from roadflow.session import work_dir

LENGTH = 50
ANCHOR = 16
SORTED_BYTES = 1 << 18  # text whose suffixes are sorted at once
SENT_ANCHORS = 1 << 19  # anchors that are held before they are sent on
_PLACE = np.uint64((1 << 28) - 1)


def anchors(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor in texts that begin, and end, at ``at``: number of
    the text, first and last window, the anchor's hash and its place."""
    grams = window_hashes(data, ANCHOR)
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    span, width = length - ANCHOR + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + length <= at[text + 1])
    place = (least[inside] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])[:len(place)])
    first, last = inside[new], inside[np.append(new[1:], len(place)) - 1] if len(new) else inside[new]
    return text[first], first, last, grams[place[new]], place[new]


def _sides(data: np.ndarray, first: np.ndarray, stop: np.ndarray, place: np.ndarray, length: int) -> list[np.ndarray]:
    """A byte each for the anchor with what precedes and with what follows it, as far as half a
    window reaches beyond it; 0 where the string ends before that."""
    half = (length - ANCHOR + 1) // 2
    found = []
    for begin, end in ((place - half, place + ANCHOR), (place, place + ANCHOR + half)):
        inside = (begin >= first) & (end <= stop)
        side = np.zeros(len(first), np.uint8)
        side[inside] = range_hashes(data, begin[inside], end[inside]) % np.uint64(255) + np.uint64(1)
        found.append(side)
    return found


def _bytes(numbers: np.ndarray, n: int) -> bytes:
    """The highest ``n`` bytes of each number."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - n:].tobytes()


def _numbers(data: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros((len(data) // n, 8), np.uint8)
    out[:, :n] = data.reshape(-1, n)
    return out.view("<u8").ravel()


_SENT = {"ids": np.int64, "counts": np.uint32, "names": np.uint8, "strings": np.uint8, "near": np.uint16,
         "far": np.uint16, "more": np.uint8, "before": np.uint8, "after": np.uint8}


def _messages(length: int, buckets: int):
    """Per bucket of anchors, for some texts at a time: documents, how many anchors each has,
    and for each anchor 40 more bits of its hash, 56 of its string's, its run of windows,
    which begins at ``far`` times 2^16 plus ``near``, and its sides."""
    def sent(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        docs, first, more, name, string, before, after = map(np.concatenate, zip(*found))
        bucket = (name % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        docs, first, more, name, string, before, after = (
            x[order] for x in (docs, first, more, name, string, before, after))
        ends = np.cumsum(np.bincount(bucket, minlength=buckets))
        out = []
        for k, (a, b) in enumerate(zip(np.append(0, ends), ends)):
            if b > a:
                owners = np.flatnonzero(np.append(True, docs[a + 1:b] != docs[a:b - 1]))
                out.append((k, docs[a:b][owners].tobytes(), np.diff(owners, append=b - a).astype(np.uint32).tobytes(),
                            _bytes(name[a:b], 5), _bytes(string[a:b], 7), first[a:b].astype(np.uint16).tobytes(),
                            (first[a:b] >> 16).astype(np.uint16).tobytes(), more[a:b].tobytes(),
                            before[a:b].tobytes(), after[a:b].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), *[pa.binary()] * len(_SENT)])], ["bucket", *_SENT])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, at in blocks(batch.column(1)):
                text, first, last, name, where = anchors(data, at, length)
                if len(first):
                    found.append((ids[row + text], first - at[text], (last - first).astype(np.uint8), name,
                                  range_hashes(data, first, last + length),
                                  *_sides(data, first, last + length, where, length)))
                    held += len(first)
                if held >= SENT_ANCHORS:
                    yield sent(found)
                    found, held = [], 0
        if found:
            yield sent(found)

    return run


def _shared(table: pa.Table) -> pa.Table:
    """Runs of windows, as ranges of their starts, whose string a smaller document holds, and
    ``unsure`` ones: those of the first document with a string that can share windows with others."""
    ids, counts, names, strings, near, far, more, *sides = (
        np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in _SENT.items())
    name, string, owner = _numbers(names, 5), _numbers(strings, 7), np.repeat(ids, counts)
    order = np.lexsort((owner, string, name))
    name, string, own = name[order], string[order], owner[order]
    new_name = np.concatenate([[True], name[1:] != name[:-1]])
    new_string = new_name | np.concatenate([[True], string[1:] != string[:-1]])
    del name, string
    first = np.flatnonzero(new_string)
    leader, anchor = own[first], np.flatnonzero(new_name[first])
    several = np.minimum.reduceat(leader, anchor) != np.maximum.reduceat(leader, anchor)
    rivals = np.flatnonzero(np.repeat(several, np.diff(anchor, append=len(first))))
    alike = np.zeros(len(first), bool)  # whether another document's string has the same anchor and side
    if len(rivals):
        number = np.cumsum(new_name[first[rivals]])
        for side in sides:
            side = side[order[first[rivals]]]
            key = number * 256 + side
            by_key = np.argsort(key, kind="stable")
            group = np.flatnonzero(np.concatenate([[True], np.diff(key[by_key]) > 0]))
            docs = leader[rivals[by_key]]
            several = np.minimum.reduceat(docs, group) != np.maximum.reduceat(docs, group)
            alike[rivals[by_key]] |= np.repeat(several, np.diff(group, append=len(key))) & (side[by_key] > 0)
    copies = np.diff(first, append=len(own))
    leader = np.repeat(leader, copies)
    unsure = np.repeat(alike, copies) & (own == leader)
    hit = np.flatnonzero(unsure | (own > leader))
    row = order[hit]
    start = near[row].astype(np.int64) + (far[row].astype(np.int64) << 16)
    return pa.table({"doc_id": own[hit], "start": start, "end": start + more[row] + 1, "unsure": unsure[hit]})


def _strings(length: int):
    """The string of each anchor in the given ranges of windows, with the anchor's hash, its
    document and first window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, spans = batch.column(0).to_numpy(), batch.column(2)
            for row, data, at in blocks(batch.column(1)):
                text, first, last, name, _ = anchors(data, at, length)
                own = spans.slice(row, len(at) - 1)
                base, stop = (np.repeat(x, own.value_lengths().to_numpy()) for x in (at[:-1], at[1:]))
                # A range begins and ends with whole runs of windows; it can be another text's with the same id.
                a, b = (np.searchsorted(first, np.minimum(own.flatten().field(k).to_numpy() + base, stop)) for k in (0, 1))
                inside = np.zeros(len(first) + 1, np.int64)
                np.add.at(inside, a, 1)
                np.add.at(inside, b, -1)
                kept = np.flatnonzero(np.cumsum(inside)[:-1])
                text, first, last, name = (x[kept] for x in (text, first, last, name))
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name.view(np.int64)), pa.array(ids[row + text]), pa.array(first - at[text]),
                     pa.array([raw[i:j] for i, j in zip(first.tolist(), (last + length).tolist())], pa.binary())],
                    ["anchor", "doc_id", "start", "string"])

    return run


def suffix_array(letters: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of positive whole numbers in their order (difference cover of 3)."""
    n = len(letters)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: letters[i:].tolist()), np.int64)
    s = np.concatenate([letters, [0, 0, 0]]).astype(np.int64)
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    # Sort the sampled triples in two steps, as three names may not fit into one number.
    _, pair = np.unique(s[sample] * (s.max() + 1) + s[sample + 1], return_inverse=True)
    names, name = np.unique(pair * (s.max() + 1) + s[sample + 2], return_inverse=True)
    if len(names) < len(sample):
        order = suffix_array(name + 1)
    else:
        order = np.argsort(name)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < n]
    # The others are sorted by their letter and the rank behind it, then merged: each counts
    # the sampled suffixes of either kind before it.
    wide = len(sample) + 2
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(s[rest] * wide + rank[rest + 1])]
    is_one = sampled % 3 == 1
    one, two = sampled[is_one], sampled[~is_one]
    before_one = np.searchsorted(s[one] * wide + rank[one + 1], s[rest] * wide + rank[rest + 1])
    top = s.max() + 1
    pairs, code = np.unique(np.concatenate([s[two] * top + s[two + 1], s[rest] * top + s[rest + 1]]), return_inverse=True)
    before_two = np.searchsorted(code[:len(two)] * wide + rank[two + 2], code[len(two):] * wide + rank[rest + 2])
    out = np.full(n, -1, np.int64)
    out[np.arange(len(rest)) + before_one + before_two] = rest
    out[out < 0] = sampled
    return out


def earlier_windows(strings: list[bytes], docs: np.ndarray, length: int) -> np.ndarray:
    """Bits for each string: which of its windows a smaller document holds too."""
    sizes = np.array([len(s) for s in strings])
    starts = np.cumsum(sizes + 1) - sizes - 1
    data = np.frombuffer(b"\0".join(strings) + b"\0" * 9, np.uint8)
    letters = data[:starts[-1] + sizes[-1] + 1].astype(np.int64) + len(strings) + 1
    letters[starts + sizes] = np.arange(1, len(strings) + 1)  # each string ends in a letter of its own
    order = suffix_array(letters)
    owner = np.repeat(np.arange(len(strings)), sizes + 1)
    order = order[order - starts[owner[order]] + length <= sizes[owner[order]]]
    words = sum(data[k:len(data) - 7 + k].astype(np.uint64) << np.uint64(8 * k) for k in range(8))
    same = np.ones(max(0, len(order) - 1), bool)
    for k in {*range(0, length - 7, 8), length - 8}:
        part = words[order + k]
        same &= part[1:] == part[:-1]
    new = np.flatnonzero(np.concatenate([[True], ~same]))
    first = np.repeat(np.minimum.reduceat(docs[owner[order]], new), np.diff(np.append(new, len(order))))
    hit = order[first < docs[owner[order]]]
    bits = np.zeros(len(strings), np.int64)
    np.bitwise_or.at(bits, owner[hit], np.int64(1) << (hit - starts[owner[hit]]))
    return bits


def _sort_shard(length: int):
    """Byte ranges of the windows that a smaller document holds in a string of the same anchor."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("anchor", "ascending"), ("doc_id", "ascending")])
        coded = table["string"].combine_chunks().dictionary_encode()  # a document can repeat a string
        which, strings = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        row = np.unique(which, return_index=True)[1]
        anchor, docs = (table[c].to_numpy()[row] for c in ("anchor", "doc_id"))
        bits = np.zeros(len(strings), np.int64)
        filled = np.cumsum([len(s) for s in strings])
        at = 0
        while at < len(strings):
            end = int(np.searchsorted(filled, (filled[at - 1] if at else 0) + SORTED_BYTES)) + 1
            while end < len(strings) and anchor[end] == anchor[end - 1]:
                end += 1
            bits[at:end] = earlier_windows(strings[at:end], docs[at:end], length)
            at = end
        found, starts, owners = bits[which], table["start"].to_numpy(), table["doc_id"].to_numpy()
        hits = [(np.flatnonzero((found >> k) & 1), k) for k in range(length - ANCHOR + 1)]
        start = np.concatenate([starts[hit] + k for hit, k in hits])
        return pa.table({"doc_id": np.concatenate([owners[hit] for hit, _ in hits]), "start": start, "end": start + length})

    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges (doc_id, spans) under strings of ``length`` bytes that also start in a
    document with a smaller id."""
    if not ANCHOR + 8 <= length <= ANCHOR + 62:
        raise ValueError(f"length must be from {ANCHOR + 8} to {ANCHOR + 62}")
    spark = docs.sparkSession
    place = work_dir(spark, "suffixes")
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    buckets = max(16, 2 * texts.rdd.getNumPartitions())
    (texts.mapInArrow(_messages(length, buckets), ", ".join(["bucket int", *(f"{c} binary" for c in _SENT)]))
     .groupBy("bucket").applyInArrow(_shared, "doc_id bigint, start bigint, end bigint, unsure boolean")
     .write.parquet(f"{place}/shared"))
    shared = spark.read.parquet(f"{place}/shared")
    stretches = by_document(shared.where("unsure"), f"{place}/stretches")
    compared = (texts.join(small(stretches, "spans"), "doc_id").select("doc_id", "text", "spans")
                .mapInArrow(_strings(length), "anchor bigint, doc_id bigint, start bigint, string binary")
                .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(4 * buckets)))
                .groupBy("shard").applyInArrow(_sort_shard(length), "doc_id bigint, start bigint, end bigint"))
    whole = shared.where("not unsure").select("doc_id", "start", (F.col("end") + length - 1).alias("end"))
    return by_document(whole.union(compared), f"{place}/spans")


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents without what an earlier one holds as well. Characters that a cut leaves
    incomplete go too, and so do documents of which nothing remains."""
    # Columns travel in a struct, so that none can clash with those of the cut.
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    cut = without_spans(rows, repeated_spans(docs, length), decoded=True)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept"))
    kept = cut.select("row", text.alias("text"), "n_removed").where("n_removed = 0 or text != ''")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated 50-byte strings from all documents and digest what remains."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_spans(docs, repeated_spans(docs)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
