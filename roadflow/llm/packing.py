"""Pack documents into fixed-length training sequences with as little padding as possible.

Documents are tokenised, closed with an end token and, only if longer than a sequence, cut.
The pieces are dealt at random into groups of bounded size.  In each group a best-fit pass
fills the sequences, then a local search exchanges pieces between underfull sequences (one
for one, two for one, or a plain move) so that full ones get fuller and the emptiest one
runs out.  A group wastes at most about one sequence.

Null texts count as empty: they hold the end token alone.  Repeated rows are packed as often
as they occur, rows without an id like any other.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadflow.llm.bpe import byte_letters, read_tokenizer
from roadflow.session import work_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 1024
END_ID = 2
GROUP_PIECES = 20_000  # pieces packed together
CACHED_WORDS = 1_200_000  # words whose ids a task remembers; then it starts anew
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
UNEVEN_SPACE = ["  ", " \n", " \t", " \r", " \v", " \f"]
RARE_SPACE = re.compile(" [\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class FastIds(dict):
    """Token ids as little-endian 32-bit integers, remembering the ids of words.

    The tokenizer always starts a new token at a space before a visible character, so texts
    whose spaces are all of that kind can be encoded word by word.  Others, and those that
    may hold control tokens, are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to other tasks
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The same vocabulary as ranks: quicker for single words.
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(map(byte_of.__getitem__, t)): i
                 for t, i in self.tokenizer.get_vocab().items() if t not in special}
        self.ranked = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.ranked.encode_ordinary(" " + word), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if "<|" in text or text.endswith(" ") or any(s in text for s in UNEVEN_SPACE) or (
                not text.isascii() and RARE_SPACE.search(text)):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *words = text.split(" ")
        return b"".join([np.array(self.ranked.encode_ordinary(first), "<u4").tobytes(),
                         *map(self.__getitem__, words)])


@lru_cache(maxsize=2)
def _fast_ids(tokenizer_json: str) -> FastIds:
    return FastIds(tokenizer_json)


def cut_pieces(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text",
               capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece: the key, piece number, start in the document's ids, length and the
    ids themselves (little-endian 32-bit integers).  Only a first piece may be shorter than
    ``capacity`` in a document that is cut."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = _fast_ids(tokenizer_json), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, numbers, starts, pieces = [], [], [], []
            for row, value in enumerate(batch.column(1)):
                ids = known.encode(value.as_py() or "") + end
                n = len(ids) // 4
                bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append(row)
                    numbers.append(k)
                    starts.append(a)
                    pieces.append(ids[4 * a:4 * b])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(p) // 4 for p in pieces], pa.int64()),
                 pa.array(pieces, pa.binary())], ["key", "piece", "start", "length", "ids"])
        known.clear()  # idle workers live on beside those that run the next tasks

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key), F.col(text))
            .mapInArrow(cut, f"key {kind}, piece int, start bigint, length bigint, ids binary")
            .withColumnRenamed("key", key))


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Piece numbers of each sequence: best fit, then local search between underfull ones."""
    bins: list[list[int]] = []
    with_gap: dict[int, list[int]] = defaultdict(list)
    gaps = 0  # bit g is set if a bin has a gap of g
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[i]
        if fitting := gaps >> size:
            gap = size + (fitting & -fitting).bit_length() - 1
            b = with_gap[gap].pop()
            if not with_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        with_gap[gap - size].append(b)
        gaps |= 1 << (gap - size)
    least = -(-sum(lengths) // capacity)
    gap_of = {b: gap for gap, members in with_gap.items() for b in members}
    underfull = [b for b, gap in gap_of.items() if gap]
    while len(bins) - bins.count([]) > least and len(underfull) > 1:
        source = max(underfull, key=gap_of.__getitem__)
        while bins[source] and (step := _exchange(source, underfull, bins, gap_of, lengths)):
            into, out, back = step
            gain = lengths[out] - sum(lengths[i] for i in back)
            bins[source] = [i for i in bins[source] if i != out] + back
            bins[into] = [i for i in bins[into] if i not in back] + [out]
            gap_of[source] += gain
            gap_of[into] -= gain
        underfull = [b for b in underfull if b != source and gap_of[b]]
        if bins[source]:
            break  # the emptiest sequence can't run out
    return [b for b in bins if b]


def _exchange(source: int, underfull: list[int], bins: list[list[int]], gap_of: dict[int, int],
              lengths: list[int]) -> tuple[int, int, list[int]] | None:
    """The exchange that moves most tokens out of ``source``: a target, the piece that goes
    there and none, one or two pieces that come back."""
    best, found = 0, None
    for into in underfull:
        gap = gap_of[into]
        if into == source or gap <= best:
            continue
        own = bins[into]
        backs = [[], *([i] for i in own), *([i, j] for k, i in enumerate(own) for j in own[:k])]
        for back in backs:
            returned = sum(lengths[i] for i in back)
            for out in bins[source]:
                if best < lengths[out] - returned <= gap:
                    best, found = lengths[out] - returned, (into, out, back)
    return found


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY,
                     group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (place in the sequence) to rows with a ``length``.

    ``pieces`` must read the same when read again, as a written table does."""
    groups = max(1, round(pieces.count() / group_pieces))

    def place(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_pylist()
        group = table["_group"][0].as_py()
        sequence, offset = [0] * len(lengths), [0] * len(lengths)
        for s, members in enumerate(pack(lengths, capacity)):
            at = 0
            for i in members:
                sequence[i], offset[i] = (group << 32) + s, at
                at += lengths[i]
        return (table.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence, pa.int64()))
                .append_column("offset", pa.array(offset, pa.int64())))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
            .groupBy("_group").applyInArrow(place, f"{schema}, sequence_id bigint, offset bigint"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """The layout of all documents in sequences of at most ``capacity`` tokens: per piece its
    document, number, start, length, checksum of its ids, sequence and offset there."""
    spark = docs.sparkSession
    pieces = cut_pieces(docs, read_tokenizer(BYTE_TOKENIZER, tokenizer_dir), capacity=capacity, end_id=end_id)
    target = work_dir(spark, "pieces")
    pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).write.parquet(target)
    return assign_sequences(spark.read.parquet(target), capacity)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_dir)
