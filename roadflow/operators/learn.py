"""Learned estimates: next-quarter-hour link speeds and trip travel times.

Both models are fitted with distributed aggregates (Spark ML's normal-equation
linear regression, and keyed means), so training cost grows with the data but the
model itself is a handful of numbers or one row per key.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BIN_SECONDS = 900
_FEATURES = ["link_mean", "recent", "free_flow_speed"]


def speed_bins(stats: DataFrame, links: DataFrame) -> DataFrame:
    """Mean stored speed per network link and quarter hour, with the mean of the link's quarter
    hours up to then."""
    net = links.select(F.col("link").alias("_lk"), "free_flow_speed")
    rows = stats.where(F.col("vspeed").isNotNull() & ~F.isnan("vspeed") & F.col("time").isNotNull())
    rows = rows.join(net, rows["link"] == net["_lk"])
    bin_start = F.timestamp_seconds(F.floor(F.unix_seconds("time") / BIN_SECONDS) * BIN_SECONDS)
    bins = rows.groupBy("link", bin_start.alias("bin")).agg(
        F.avg("vspeed").alias("speed"), F.first("free_flow_speed").alias("free_flow_speed"))
    so_far = Window.partitionBy("link").orderBy("bin")
    return bins.withColumn("link_mean", F.avg("speed").over(so_far))


def _with_features(rows: DataFrame, target: str) -> DataFrame:
    """What is known before the quarter hour ``target``.  How far the last speed lies from the
    link's mean counts less the longer ago it was."""
    age = (F.unix_seconds(target) - F.unix_seconds("bin")) / BIN_SECONDS
    recent = F.coalesce((F.col("last_speed") - F.col("link_mean")) / age, F.lit(0.0))
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(rows.withColumn("recent", recent))


def fit_speed_model(bins: DataFrame):
    """Linear model of a quarter hour's speed from the link's earlier ones and its free flow.

    None when no link has two quarter hours to learn from.
    """
    order = Window.partitionBy("link").orderBy("bin")
    pairs = (bins.withColumn("next_bin", F.lead("bin").over(order))
             .withColumn("next_speed", F.lead("speed").over(order))
             .where(F.col("next_bin").isNotNull()).withColumnRenamed("speed", "last_speed"))
    if pairs.isEmpty():
        return None
    return LinearRegression(featuresCol="features", labelCol="next_speed", solver="normal",
                            regParam=0.01).fit(_with_features(pairs, "next_bin"))


def forecast_speeds(bins: DataFrame, links: DataFrame, model) -> DataFrame:
    """Every network link's speed in the quarter hour after the latest stored one.

    A link without stored speeds is taken to move at its free-flow speed times the network's
    mean ratio.  Links without a free-flow speed have no forecast.
    """
    # One row: the latest quarter hour and the ratio.
    network = bins.agg(F.max("bin").alias("_latest"),
                       F.avg(F.try_divide("speed", "free_flow_speed")).alias("_ratio")).where("_latest is not null")
    last = bins.groupBy("link").agg(F.max(F.struct("bin", "speed", "link_mean")).alias("_b"))
    start = F.timestamp_add("SECOND", F.lit(BIN_SECONDS), F.col("_latest"))
    rows = (links.where("free_flow_speed is not null").select("link", "free_flow_speed").distinct()
            .join(last, "link", "left").crossJoin(F.broadcast(network))
            .select("link", "free_flow_speed", start.alias("forecast_start"), F.col("_b.bin").alias("bin"),
                    F.col("_b.speed").alias("last_speed"),
                    F.coalesce("_b.link_mean", F.col("free_flow_speed") * F.coalesce("_ratio", F.lit(1.0)))
                    .alias("link_mean")))
    if model is None:
        # Nothing learnt: the last observed speed.
        pred = rows.withColumn("prediction", F.coalesce("last_speed", "link_mean"))
    else:
        pred = model.transform(_with_features(rows, "forecast_start"))
    return pred.select("link", "forecast_start",
                       F.timestamp_add("SECOND", F.lit(BIN_SECONDS), F.col("forecast_start")).alias("forecast_end"),
                       F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_speed"),
                       "last_speed", "link_mean", "free_flow_speed")


def holdout_split(name: F.Column, test_share: float = 0.2) -> F.Column:
    """Deterministic split of platoons: true for the held-out share."""
    return F.pmod(F.xxhash64(name), F.lit(1000)) < F.lit(int(test_share * 1000))


def travel_time_estimates(trips: DataFrame, paths: DataFrame, log_end: DataFrame,
                          test_share: float = 0.2) -> DataFrame:
    """Estimated travel time for every trip from origin, destination and departure hour.

    ``paths`` has the shortest free-flow time (orig, dest, free_flow_time), ``log_end`` one row
    with the log's last instant (end_t).  Learned on completed training trips: the mean ratio of
    travel time to free-flow time per departure hour scales a trip's free-flow time; where the
    same origin, destination and hour has training trips their mean travel time is used instead.
    Held-out completed trips keep their actual time for measuring accuracy; trips that
    never finished are new trips to estimate, at no less than the time they have taken so far.
    """
    t = (trips.drop("free_flow_time").join(paths, ["orig", "dest"], "left")
         .withColumn("hour", F.floor(F.col("departure_t") / 3600).cast("int")))
    t = t.withColumn("split", F.when(~F.col("completed"), "new")
                     .when(holdout_split(F.col("name"), test_share), "test").otherwise("train"))
    train = t.where(F.col("split") == "train")
    scaled = train.where(F.col("free_flow_time") > 0)
    ratio = F.avg(F.col("travel_time") / F.col("free_flow_time"))
    by_hour = scaled.groupBy("hour").agg(ratio.alias("_ratio"))
    by_od = train.groupBy("orig", "dest", "hour").agg(F.avg("travel_time").alias("_od_mean"))
    # One row each: the network-wide ratio, for hours without training trips, and the log's end.
    est = (t.join(by_hour, "hour", "left").join(by_od, ["orig", "dest", "hour"], "left")
           .crossJoin(F.broadcast(scaled.agg(ratio.alias("_overall")))).crossJoin(F.broadcast(log_end)))
    estimate = F.coalesce(
        F.col("_od_mean"), F.col("free_flow_time") * F.coalesce("_ratio", "_overall", F.lit(1.0)))
    so_far = F.when(F.col("split") == "new", F.col("end_t") - F.col("departure_t"))
    basis = F.when(F.col("_od_mean").isNotNull(), "od_hour_mean").when(
        F.col("free_flow_time").isNotNull(), "free_flow_scaled")
    return est.select("name", "orig", "dest", "hour", "split", "free_flow_time",
                      F.when(estimate.isNotNull(), F.greatest(estimate, so_far)).alias("estimated_travel_time"),
                      basis.alias("basis"), F.col("travel_time").alias("actual_travel_time"))
