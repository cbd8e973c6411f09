"""Remove passages that an earlier document holds as well, by content-defined chunks.

A gear hash rolls over the bytes of a text and ends a chunk wherever its upper bits are zero.
The cuts depend only on the last few bytes, so an insertion changes the chunks around it and
no others.  A chunk whose digest also occurs in a document with a smaller id is removed, if
the removed chunks around it are long enough together to be a passage.

A passage loses at most about a chunk at either end to its surroundings.  Null texts count as
empty.  Documents without an id stay as they are and remove nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.grams import blocks, range_hashes
from roadflow.llm.spans import by_document, without_spans
from roadflow.session import work_dir

SHORTEST = 16  # bytes of a chunk, except at the end of a text
CUT_BITS = 4  # a chunk ends at one of 16 bytes beyond that
PASSAGE = 80  # bytes in a row that count as a repeated passage
_GEAR = np.random.default_rng(5).integers(0, 1 << 16, 256, np.uint16)


def cuts(data: np.ndarray) -> np.ndarray:
    """Positions behind which the gear hash of the last 16 bytes allows a cut."""
    rolled = _GEAR[data]
    for width in (1, 2, 4, 8):  # the hash shifts by one bit a byte
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint16(width))
    return np.flatnonzero(rolled >> np.uint16(16 - CUT_BITS) == 0) + 1


def chunk_ends(data: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the chunks of a text end."""
    ends, last = [], 0
    for cut in cuts(data).tolist():
        if cut - last >= shortest:
            ends.append(cut)
            last = cut
    return ends if last == len(data) else [*ends, len(data)]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, at in blocks(batch.column(1)):
            ends = [np.array(chunk_ends(data[a:b]), np.int64) + a for a, b in zip(at, at[1:])]
            owner = np.repeat(np.arange(len(ends)), [len(e) for e in ends])
            end = np.concatenate(ends)
            begin = np.maximum(np.append(0, end[:-1]), at[owner])
            yield pa.RecordBatch.from_arrays(
                [pa.array(range_hashes(data, begin, end).view(np.int64)), batch.column(0).take(pa.array(row + owner)),
                 pa.array(begin - at[owner]), pa.array(end - at[owner])], ["digest", "doc_id", "start", "end"])


def repeated_passages(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Byte ranges (doc_id, spans) whose chunks also occur in a document with a smaller id."""
    spark = docs.sparkSession
    place = work_dir(spark, "chunks")
    (docs.where("doc_id is not null and text != ''").select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(_chunks, "digest bigint, doc_id bigint, start bigint, end bigint").write.parquet(f"{place}/chunks"))
    chunks = spark.read.parquet(f"{place}/chunks").withColumn("size", (F.col("end") - F.col("start")).cast("int"))
    repeated = (chunks.groupBy("digest", "size").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .where("first < last").drop("last"))
    later = chunks.join(repeated, ["digest", "size"]).where("doc_id > first").select("doc_id", "start", "end")
    return by_document(later, f"{place}/spans", passage)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    cut = without_spans(docs, repeated_passages(docs), decoded=True)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept"))
    return cut.select("doc_id", text.alias("text"), "n_bytes", "n_removed", "n_spans")
