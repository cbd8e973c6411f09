"""Batch publishing to, and creation of, the stores and topics the pipeline uses.

A topic is either a broker (``fmt="kafka"``, options naming servers and topic) or, by
default, a folder of Parquet files with the broker's (key, value) message shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def publish(messages: DataFrame, target: str, *, fmt: str = "parquet", options: dict | None = None,
            extra: tuple[str, ...] = (), folders: str | None = None) -> None:
    """Write (key, value) messages to a topic in one batch.

    Keys and values are sent as bytes.  ``extra`` columns (for example the replay tick)
    are kept in a file-backed topic and dropped for a broker.  Such a topic can have a folder
    for each value of the column ``folders``.
    """
    out = messages.select(F.col("key").cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"),
                          *([] if fmt == "kafka" else [*extra, *([folders] if folders else [])]))
    writer = out.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(target, partitionBy=folders)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Create an empty Parquet table at ``path`` unless one exists; return the table.

    Queries against a fresh store then see an empty table with the right schema instead
    of failing on a missing path.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)
