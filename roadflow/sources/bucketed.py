"""Tables stored in buckets by a key: rows of one key lie in one bucket, sorted.

A query for one key reads its bucket alone, and steps keyed by it need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadflow.session import task_count


def write_bucketed(rows: DataFrame, table: str, path: str, key: str, *order: str) -> DataFrame:
    """Store rows at ``path`` as the catalog table ``table``, which must be new, and return it.

    The number of buckets, one file each, follows from that of the rows."""
    spark = rows.sparkSession
    buckets = task_count(rows)
    (rows.repartition(buckets, key).write.option("path", path)
     .bucketBy(buckets, key).sortBy(key, *order).saveAsTable(table))
    return spark.table(table)
