"""Distributed total order over a table: global row numbers and ordered prefix maxima.

Spark's un-partitioned windows move every row into one task.  These helpers keep the
work spread: the table is range-partitioned on the order key and sorted inside each
partition, rows are numbered locally, and only one summary row per partition crosses
tasks to give each partition its starting offset or carried maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def range_ordered(df: DataFrame, order: list[str]) -> DataFrame:
    """Range-partition and sort ``df`` by ``order`` and tag each row with its partition
    (``_part``) and its position inside the partition (``_local``).

    The result is checkpointed to the shared folder: range bounds come from sampling,
    so the tagged rows must be materialised once to stay consistent when reused.
    """
    shared_dir(df.sparkSession)
    mid = F.monotonically_increasing_id()
    tagged = (df.repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .withColumn("_mid", mid)
              .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
              .drop("_mid"))
    return tagged.checkpoint(eager=True)


def with_global_index(tagged: DataFrame, name: str = "row_index") -> DataFrame:
    """Add a 0-based global row number to a table from :func:`range_ordered`."""
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_start"))
    # One row per partition: a broadcast bounded by the partition count.
    return (tagged.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_local"))
            .drop("_start"))


def prefix_max_before(tagged: DataFrame, value: str, lag: int, name: str) -> DataFrame:
    """For each row i (in the table's order) the max of ``value`` over rows 0 .. i-lag.

    ``lag`` is 1 or 2.  Nulls are ignored; the result is null when no such row has a
    value.  Works on a table from :func:`range_ordered`.
    """
    if lag not in (1, 2):
        raise ValueError("lag must be 1 or 2")
    local = Window.partitionBy("_part").orderBy("_local")

    def upto(k):
        return F.max(value).over(local.rowsBetween(Window.unboundedPreceding, k))

    rows = (tagged
            .withColumn("_pre_lag", upto(-lag))
            .withColumn("_pre_1", upto(-1))
            .withColumn("_pre_0", upto(0)))
    # Per partition: max over all rows and over all rows but the last.
    last = (rows.groupBy("_part")
            .agg(F.max_by(F.struct("_pre_1", "_pre_0"), F.col("_local")).alias("_last")))
    order = Window.orderBy("_part")
    carried = last.select(
        "_part",
        F.max("_last._pre_0").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_all"),
        F.max("_last._pre_0").over(order.rowsBetween(Window.unboundedPreceding, -2)).alias("_carry_2"),
        F.lag("_last._pre_1", 1).over(order).alias("_prev_but_last"),
    )
    if lag == 1:
        carry_first = F.col("_carry_all")
    else:
        carry_first = F.greatest(F.col("_carry_2"), F.col("_prev_but_last"))
    # Rows at local position < lag reach back into earlier partitions.
    carry = F.when(F.col("_local") == 0, carry_first).otherwise(F.col("_carry_all"))
    out = (rows.join(F.broadcast(carried), "_part")
           .withColumn(name, F.greatest(F.col("_pre_lag"), carry)))
    return out.drop("_pre_lag", "_pre_1", "_pre_0", "_carry_all", "_carry_2", "_prev_but_last")
