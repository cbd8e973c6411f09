"""Keyed tables kept by upsert on plain Parquet.

Each write lands in its own ``batch_id=N`` partition, replacing only that partition
(dynamic partition overwrite), so delivering the same batch twice leaves the table
unchanged and a write costs the size of the batch, not of the table.  Readers merge
the batches by key with a rule given by the owner of the table.  A table format with
MERGE support (Delta Lake, Iceberg) can replace this by the same write and read calls.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write (or rewrite) one batch of rows into the keyed table at ``path``."""
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id")
     .parquet(path))


def content_id(df: DataFrame) -> int:
    """A batch id that follows from the rows: equal inputs share it, others have their own."""
    row = F.xxhash64(F.struct(*df.columns)).cast("decimal(38,0)")
    count, total = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(row), F.lit(0))).first()
    return (int(total) * 1_000_003 + count) % (1 << 62)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the keyed table with their ``batch_id``; empty if nothing was written.

    ``schema`` is the schema of the written rows (without ``batch_id``).
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # Nothing written yet (a stream without any batch): the table is empty.
        return spark.createDataFrame([], full)
