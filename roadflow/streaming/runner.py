"""Start, drain and supervise streaming queries.

Jobs here run a query with the ``availableNow`` trigger: everything available is
read (one micro-batch for a fresh topic folder), a final batch without data lets
the watermark close finished groups, and the query stops.  The same builders run
continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadflow import schemas


def topic_stream(spark: SparkSession, source: str, *, fmt: str = "parquet",
                 options: dict | None = None, file_name: str | None = None) -> DataFrame:
    """The position topic as a streaming DataFrame of (key, value, topic, partition, ...).

    ``fmt="kafka"`` with ``options`` (bootstrap servers, subscribe, startingOffsets)
    reads a broker.  The default reads a folder of Parquet topic files;
    ``file_name`` restricts it to one file of that folder.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest"}
        opts.update(options or {})
        return reader.options(**opts).load()
    reader = reader.schema(schemas.MESSAGES).options(**(options or {}))
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.load(source)


def drain(writer: DataStreamWriter, *, checkpoint: str, path: str | None = None) -> StreamingQuery:
    """Run a query over all available input, then stop; raise on failure."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = w.start(path) if path is not None else w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def drain_all(spark: SparkSession, writers: list[tuple[DataStreamWriter, str, str | None]]) -> None:
    """Start several queries together; stop all of them as soon as one fails.

    Each entry is (writer, checkpoint, sink path or None).
    """
    queries: list[StreamingQuery] = []
    try:
        for writer, checkpoint, path in writers:
            w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
            queries.append(w.start(path) if path is not None else w.start())
        while any(q.isActive for q in queries):
            try:
                spark.streams.awaitAnyTermination()
            finally:
                spark.streams.resetTerminated()
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
        for q in queries:
            if q.exception() is not None:
                raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
