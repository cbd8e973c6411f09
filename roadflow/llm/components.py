"""Connected components of a graph given by its links, as a chain of small Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import work_dir


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has two columns of one comparable type.  Every round hangs the neighbours of a
    node below the smallest of them, first the larger ones, then the smaller ones, until all
    components are stars; the number of rounds grows with the logarithm of a component.
    Returns ``node`` and ``component`` for all nodes of links between different nodes."""
    place, rounds = work_dir(links.sparkSession, "components"), 0

    def written(table: DataFrame) -> DataFrame:
        nonlocal rounds
        rounds += 1
        table.distinct().write.parquet(f"{place}/{rounds}")
        return links.sparkSession.read.parquet(f"{place}/{rounds}")

    a, b = links.columns
    edges = written(links.where(F.col(a) != F.col(b))
                    .select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")))
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(20,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = edges.select(F.col("low").alias("u"), F.col("high").alias("v")).union(
            edges.select(F.col("high").alias("u"), F.col("low").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.where("v > u").join(least, "u").select(F.col("m").alias("low"), F.col("v").alias("high")).distinct()
        least = hung.groupBy("high").agg(F.min("low").alias("m"))
        edges = written(hung.join(least, "high").select(F.col("m").alias("low"), F.col("low").alias("high"))
                        .where("low < high").union(least.select(F.col("m").alias("low"), "high")))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low")).distinct()
