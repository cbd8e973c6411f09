"""Scans of the stored tables, each with its explicit schema.

A table is addressed by a folder and a name; the file is ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas
from roadflow.session import ensure_utc, spread


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    ensure_utc(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trajectory log: one row per platoon and log tick."""
    return read_table(spark, tables_dir, "trajectory_log", schemas.LOG)


def read_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The road network: one row per directed link."""
    return read_table(spark, tables_dir, "road_links", schemas.ROAD_LINKS)


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position topic as read from the broker: key, value bytes and coordinates.

    Every job on it parses JSON per message, so the scan is spread over all cores.
    """
    return spread(read_table(spark, tables_dir, "position_messages", schemas.MESSAGES))


def read_stored_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw position store."""
    return read_table(spark, tables_dir, "stored_positions", schemas.STORED_POSITION)


def read_stored_link_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-link statistics store."""
    return read_table(spark, tables_dir, "stored_link_stats", schemas.STORED_LINK_STATS)
