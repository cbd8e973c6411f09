"""The consumer as a service: it reads the position topic until it is told to stop.

    spark-submit --py-files roadflow.zip roadflow/streaming/live.py /topics/positions /stores/traffic \\
        --stop-file /stores/traffic-stop

Two queries run side by side, each with its own checkpoint in the store: one appends every
decoded message to ``raw_positions``, the other the finished link statistics to
``link_stats``.  Both tables can be read and asked while the consumer runs.  Started again on
the same store, it goes on where it stopped.
"""

from __future__ import annotations

import argparse
import sys
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadflow import schemas
from roadflow.session import ensure_utc, state_width
from roadflow.sources import files, segments
from roadflow.streaming import consumer
from roadflow.streaming.runner import topic_stream

RAW, STATS = "raw_positions", "link_stats"


def create_stores(spark: SparkSession, store: str) -> None:
    """Create the raw and the statistics table where they don't exist yet."""
    segments.create(spark, f"{store}/{RAW}", schemas.POSITION)
    segments.create(spark, f"{store}/{STATS}", schemas.LINK_STATS)


def appending(rows: DataFrame, table: str) -> DataStreamWriter:
    """A query that appends each micro-batch of ``rows`` to a table once.

    Batches count from 0 in each checkpoint, so they are told apart by the query's id, which
    the checkpoint keeps."""
    def write(batch: DataFrame, number: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        segments.append(batch, table, query, number)

    return rows.writeStream.outputMode("append").foreachBatch(write).queryName(table.rsplit("/", 1)[-1])


def start(spark: SparkSession, topic: DataFrame, store: str, interval: str = "0 seconds") -> list[StreamingQuery]:
    """Start consuming a streaming topic into the tables of ``store``.

    ``interval`` is the time between micro-batches; 0 starts each one when the last has ended."""
    create_stores(spark, store)
    positions = consumer.decoded(topic)
    with state_width(spark):
        return [appending(rows, f"{store}/{name}").option("checkpointLocation", f"{store}/checkpoints/{name}")
                .trigger(processingTime=interval).start()
                for name, rows in ((RAW, positions), (STATS, consumer.link_stats(positions)))]


def run_until(queries: list[StreamingQuery], stop: Callable[[], bool], every: float = 0.5) -> None:
    """Let queries run until ``stop`` returns true, then end them all.

    If one fails, the others are stopped too and its error is raised."""
    try:
        while not stop():
            for query in queries:
                if query.exception() is not None:
                    raise RuntimeError(f"streaming query {query.name or query.id} failed: {query.exception()}")
                if not query.isActive:
                    raise RuntimeError(f"streaming query {query.name or query.id} was stopped")
            time.sleep(every)
    finally:
        for query in queries:
            query.stop()


def all_read(queries: list[StreamingQuery]) -> Callable[[], bool]:
    """A stop signal for sources that have ended: everything was read, and a batch without
    data has let the watermark close what it can."""
    def done() -> bool:
        for query in queries:
            if query.isActive:
                query.processAllAvailable()
        return all(query.isActive for query in queries)
    return done


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadflow.streaming.live", description=__doc__.splitlines()[0])
    parser.add_argument("topic", help="folder of topic files; with --format kafka the topic's name")
    parser.add_argument("store", help="folder of the raw and statistics tables")
    parser.add_argument("--stop-file", help="the consumer ends when this file exists")
    parser.add_argument("--interval", default="10 seconds", help="time between micro-batches")
    parser.add_argument("--format", default="parquet", choices=["parquet", "kafka"])
    parser.add_argument("--option", action="append", default=[], help="source option as key=value")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("roadflow-live").getOrCreate()
    ensure_utc(spark)
    options = dict(o.split("=", 1) for o in args.option)
    if args.format == "kafka":
        options = {"subscribe": args.topic} | options
    topic = topic_stream(spark, args.topic, fmt=args.format, options=options)
    run_until(start(spark, topic, args.store, args.interval),
              lambda: args.stop_file is not None and files.exists(spark, args.stop_file))
    return 0


if __name__ == "__main__":
    sys.exit(main())
