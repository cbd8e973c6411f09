"""Keep the rows tied for an extreme value, as one distributed plan.

The extreme is computed by an aggregate (partial aggregation on every task, a
single tiny row or one row per group at the end) and joined back, so no window
ever gathers all candidates into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_extreme(df: DataFrame, metric: str, largest: bool, by: list[str] | None = None,
                 digits: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``metric`` equals the largest (or smallest) value.

    ``by`` makes it per group.  Doubles are compared after rounding to ``digits``
    places; null and NaN metrics never win.  All ties are returned.
    """
    by = by or []
    key = F.col(metric)
    if digits is not None:
        key = F.round(key, digits)
    ranked = df.withColumn("_rank_key", key).where(
        F.col("_rank_key").isNotNull() & ~F.isnan(F.col("_rank_key").cast("double")))
    pick = F.max if largest else F.min
    best = ranked.groupBy(*by).agg(pick("_rank_key").alias("_best"))
    if not by:
        # One row: a broadcast of proven size.
        out = ranked.join(F.broadcast(best), F.col("_rank_key") == F.col("_best"))
        return out.drop("_rank_key", "_best")
    best = best.select(*[F.col(c).alias(f"_by_{c}") for c in by], "_best")
    cond = [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by] + [F.col("_rank_key") == F.col("_best")]
    out = ranked.join(best, cond)
    return out.drop("_rank_key", "_best", *[f"_by_{c}" for c in by])
