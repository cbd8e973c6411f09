"""Fill-in-the-middle training texts from a piece table.

A text is cut at two line starts into prefix, middle and suffix.  It is never copied while
it is rearranged: it is a list of pieces, each a range of an immutable buffer (the text, or
the sentinels).  Cutting splits a piece, a form puts the pieces in another order, and the
inverse order restores the text.  Hashes and the finished text read the pieces one by one.

Forms: ``psm`` is <P>prefix<S>suffix<M>middle, ``spm`` is <S>suffix<P>prefix<M>middle and
``plain`` leaves the text as it is.  Empty and null texts and texts that hold a sentinel are
always plain.  The form and the cuts follow from the row's key and the seed alone, so a run
that is repeated gives the same texts; rows with equal keys are cut by the same numbers.  A
null key counts as an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SEED = 7
INFILL_PERCENT = 100  # of the texts; the others stay plain
SUFFIX_FIRST_PERCENT = 50  # of the rearranged texts

SENTINELS = b"<P><M><S>"  # before prefix, middle and suffix
SENTINEL_BYTES = 3
# Order in which a form lists prefix (0), middle (1) and suffix (2).
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

INFILLED = ("n bigint, form string, prefix_chars bigint, middle_chars bigint, output string, "
            "output_sha256 string")


class Piece(NamedTuple):
    """A range of a buffer that never changes."""
    buffer: bytes
    start: int
    end: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(end=self.start + at), self._replace(start=self.start + at)

    def bytes(self) -> memoryview:
        return memoryview(self.buffer)[self.start:self.end]

    def chars(self) -> int:
        """Code points: every byte but those that continue one."""
        return int(np.count_nonzero(np.frombuffer(self.bytes(), np.uint8) & 0xC0 != 0x80))


_MARKS = [Piece(SENTINELS, at, at + SENTINEL_BYTES) for at in range(0, len(SENTINELS), SENTINEL_BYTES)]


def whole(buffer: bytes) -> Piece:
    return Piece(buffer, 0, len(buffer))


def line_starts(buffer: bytes) -> np.ndarray:
    """Where each line starts, and the end of the last one; a line keeps its line feed."""
    stops = np.flatnonzero(np.frombuffer(buffer, np.uint8) == 10) + 1
    if len(buffer) and (not len(stops) or stops[-1] != len(buffer)):
        stops = np.append(stops, len(buffer))
    return np.append(0, stops)


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    return [piece for k in ORDERS[form] for piece in (_MARKS[k], parts[k])]


def restore(output: bytes, form: str) -> list[Piece]:
    """Pieces of a finished text in the order of the original."""
    rest = whole(output)
    if form == "plain":
        return [rest]
    found = []
    for k in reversed(ORDERS[form]):
        # The parts hold no sentinel, so the last one of each kind is the one put there.
        at = output.rfind(_MARKS[k].bytes(), 0, rest.end)
        rest, part = rest.split(at)
        found.append(part.split(SENTINEL_BYTES)[1])
    inverse = np.argsort(ORDERS[form][::-1])
    return [found[k] for k in inverse]


def joined(pieces: Iterable[Piece]) -> bytes:
    return b"".join(piece.bytes() for piece in pieces)


def digest(pieces: Iterable[Piece]) -> str:
    """SHA-256 of the text that the pieces make, without building it."""
    sha = hashlib.sha256()
    for piece in pieces:
        sha.update(piece.bytes())
    return sha.hexdigest()


def _buffers(texts: pa.Array) -> Iterable[bytes]:
    return (text.as_py() or b"" for text in texts.cast(pa.binary()))


def infill(text: Column, key: Column, seed: int = SEED, percent: int = INFILL_PERCENT,
           suffix_first: int = SUFFIX_FIRST_PERCENT) -> Column:
    """Struct of the finished text (``output``), its form, its number of lines ``n``, the code
    points of its prefix and middle (null if plain) and its SHA-256."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(drawn, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)]

    @F.arrow_udf(INFILLED)
    def made(texts: pa.Array, first: pa.Array, second: pa.Array, plain: pa.Array, order: pa.Array) -> pa.Array:
        rows = []
        draws = zip(*(x.to_pylist() for x in (first, second, plain, order)))
        for buffer, (one, two, keep, turn) in zip(_buffers(texts), draws):
            pieces, form, sizes = [whole(buffer)], "plain", (None, None)
            starts = line_starts(buffer)
            n = len(starts) - 1
            marked = any(mark.bytes() in buffer for mark in _MARKS)
            if n and not marked and keep % 100 < percent:
                form = "spm" if turn % 100 < suffix_first else "psm"
                a, b = sorted((one % (n + 1), two % (n + 1)))
                rest, suffix = pieces[0].split(int(starts[b]))
                prefix, middle = rest.split(int(starts[a]))
                sizes = prefix.chars(), middle.chars()
                pieces = arrange([prefix, middle, suffix], form)
            rows.append((n, form, *sizes, joined(pieces), digest(pieces)))
        n, form, before, between, output, sha = zip(*rows) if rows else [()] * 6
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(before, pa.int64()),
             pa.array(between, pa.int64()), pa.array(output, pa.binary()).cast(pa.string()),
             pa.array(sha, pa.string())],
            ["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    return made(text, *numbers)


@F.arrow_udf(StringType())
def original(output: pa.Array, form: pa.Array) -> pa.Array:
    """The text that a finished text was made from."""
    return pa.array([joined(restore(buffer, kind)) for buffer, kind in zip(_buffers(output), form.to_pylist())],
                    pa.binary()).cast(pa.string())


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document for infilling and prove by checksum that it can be restored."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    made = docs.select("doc_id", infill(F.col("text"), F.col("doc_id")).alias("made"))
    back = original(F.col("made.output"), F.col("made.form"))
    return made.select("doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars", "made.output_sha256",
                       F.sha2(back.cast("binary"), 256).alias("restored_sha256"))
