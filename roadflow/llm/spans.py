"""Cut byte ranges out of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_BYTES = 32 << 20
SPANS = "array<struct<start:bigint,end:bigint>>"


def small(table: DataFrame, lists: str) -> DataFrame:
    """Mark a written table for broadcast if its rows and the elements of its array column
    are few enough; larger ones are shuffled."""
    rows, elements = table.agg(F.count("*"), F.coalesce(F.sum(F.size(lists)), F.lit(0))).first()
    return F.broadcast(table) if 64 * rows + 40 * elements <= SMALL_BYTES else table


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Ranges as few longest ones, in order; those that touch become one."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
    return list(zip(starts[new].tolist(), ends[np.append(new[1:], len(ends)) - 1].tolist()))


def by_document(ranges: DataFrame, target: str, least: int = 1) -> DataFrame:
    """Write one row per document with its ranges (doc_id, start, end), touching ones joined and
    those of fewer than ``least`` bytes left out, and read them back."""
    @F.arrow_udf(SPANS)
    def joined(lists: pa.Array) -> pa.Array:
        flat, stops = lists.flatten(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        starts, ends = (flat.field(k).to_numpy() for k in (0, 1))
        return pa.array([[{"start": i, "end": j} for i, j in merged(starts[a:b], ends[a:b]) if j - i >= least]
                         for a, b in zip(stops, stops[1:])],
                        pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))

    (ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("all"))
     .select("doc_id", joined("all").alias("spans")).where(F.size("spans") > 0).write.parquet(target))
    return ranges.sparkSession.read.parquet(target)


def without_spans(docs: DataFrame, spans: DataFrame, decoded: bool = False) -> DataFrame:
    """Documents without the bytes in ``spans`` (doc_id, spans), a written table.

    Adds ``kept``, the remaining bytes or, ``decoded``, their text without characters that a
    cut left incomplete. Also adds the counts ``n_bytes``, ``n_removed`` and ``n_spans``
    (ranges that were cut, touching ones counted once)."""
    kind, spelled = (pa.string(), "string") if decoded else (pa.binary(), "binary")

    @F.arrow_udf(f"kept {spelled}, n_bytes bigint, n_removed bigint, n_spans bigint")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        flat, lengths = lists.flatten(), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        starts, ends = (flat.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        stops = np.cumsum(lengths)
        kept, sizes, removed, counts = [], [], [], []
        for text, n, stop in zip(texts, lengths, stops):
            data = (text.as_py() or "").encode()
            ranges = merged(starts[stop - n:stop], ends[stop - n:stop]) if n else []
            at, parts = 0, []
            for a, b in ranges:
                parts.append(data[at:a])
                at = b
            left = b"".join([*parts, data[at:]]) if ranges else data
            kept.append(left.decode(errors="ignore") if decoded else left)
            sizes.append(len(data))
            removed.append(sum(b - a for a, b in ranges))
            counts.append(len(ranges))
        return pa.StructArray.from_arrays(
            [pa.array(kept, kind), *(pa.array(x, pa.int64()) for x in (sizes, removed, counts))],
            ["kept", "n_bytes", "n_removed", "n_spans"])

    joined = docs.join(small(spans, "spans").withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left")
    # Called non-deterministic, so that a filter on its result doesn't cut each text once more.
    once = cut.asNondeterministic()
    return (joined.withColumn("_cut", once("text", F.coalesce("spans", F.array().cast(SPANS))))
            .select(*(docs[c] for c in docs.columns), "_cut.*"))
