"""Batch jobs over the position topic (as read from the broker into a table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.codec import decode_messages
from roadflow.operators import messages, quality
from roadflow.session import unsorted_parts, work_dir
from roadflow.sources import tables


def decode_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_positions(tables.read_messages(spark, tables_dir))


def topic_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.topic_backfill(tables.read_messages(spark, tables_dir))


def message_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.arrival_lag(tables.read_messages(spark, tables_dir))


def approx_top_links(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    return messages.heavy_hitter_links(tables.read_messages(spark, tables_dir), share)


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_messages(tables.read_messages(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode clean messages into ``<out_dir>/positions`` and quarantine the rest in
    ``<out_dir>/quarantine``; return the quarantine."""
    out_dir = out_dir or work_dir(spark, "message-quarantine")
    split = quality.split_messages(tables.read_messages(spark, tables_dir))
    split = split.withColumn("_ok", F.col("reason").isNull())
    with unsorted_parts(spark):
        split.write.mode("overwrite").partitionBy("_ok").parquet(out_dir + "/split")
    done = spark.read.schema(split.schema).parquet(out_dir + "/split")
    return done.where(~F.col("_ok")).select("partition", "offset", "reason", "value_text")


def store_positions_partitioned(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write decoded positions partitioned by event date; return the table read back."""
    out_dir = out_dir or work_dir(spark, "positions-by-date")
    dec = decode_messages(tables.read_messages(spark, tables_dir))
    dec = dec.withColumn("event_date", F.to_date("time"))
    dec.write.mode("overwrite").partitionBy("event_date").parquet(out_dir)
    return spark.read.schema(dec.schema).parquet(out_dir)
