"""A task's share of the work stays the same when a table grows."""

from pyspark.sql import functions as F

from roadflow import schemas, session
from roadflow.operators import periods, quality, repair
from roadflow.sources import bucketed


def _log(spark, rows):
    return spark.range(rows).select(
        "id", F.lit(5).alias("dn"), F.lit("A").alias("orig"), F.lit("C").alias("dest"), F.lit(0.0).alias("t"),
        F.lit("AB").alias("link"), *(F.lit(1.0).alias(c) for c in "xsv")).toDF(*schemas.LOG_COLUMNS)


def test_repair_deals_a_larger_log_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    valid = spark.createDataFrame([("ab", ["AB"])], "_loose string, _valid array<string>")
    assert repair.repair_log(_log(spark, 400), F.broadcast(valid)).rdd.getNumPartitions() == 41


def test_a_larger_log_is_stored_in_more_buckets(spark, monkeypatch, scratch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    bucketed.write_bucketed(_log(spark, 200), "log_in_more_buckets", f"{scratch}/log", "name", "t")
    try:
        shown = spark.sql("DESCRIBE EXTENDED log_in_more_buckets").where("col_name = 'Num Buckets'").first()
        assert shown["data_type"] == "21"
    finally:
        spark.sql("DROP TABLE log_in_more_buckets")


def test_payloads_are_counted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    messages = spark.range(400).select((F.col("id") % 3).alias("partition"), F.col("id").alias("offset"),
                                       F.col("id").cast("string").cast("binary").alias("value"))
    assert quality.duplicate_messages(messages).rdd.getNumPartitions() == 41


def test_partition_values_need_no_sort(spark, scratch):
    spark.sql(f"CREATE TABLE split_rows (id BIGINT, ok BOOLEAN) USING parquet PARTITIONED BY (ok) LOCATION '{scratch}/split'")
    try:
        insert = "EXPLAIN INSERT INTO split_rows SELECT id, id % 2 = 0 FROM range(10)"
        assert "Sort" in spark.sql(insert).first()[0]
        with session.unsorted_parts(spark):
            assert "Sort" not in spark.sql(insert).first()[0]
    finally:
        spark.sql("DROP TABLE split_rows")


def test_hours_repeated_for_periods_are_not_shuffled(spark):
    positions = spark.createDataFrame([], schemas.STORED_POSITION)
    stats = spark.createDataFrame([], schemas.STORED_LINK_STATS)
    plan = periods.answers_for_periods(positions, stats)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "from_hour" in line]
    assert not [line for line in shuffles if "name#" in line]


def test_a_platoons_links_are_not_repeated_for_periods(spark):
    positions = spark.createDataFrame([], schemas.STORED_POSITION)
    stats = spark.createDataFrame([], schemas.STORED_LINK_STATS)
    plan = periods.answers_for_periods(positions, stats)._jdf.queryExecution().executedPlan().toString().splitlines()
    repeated = [plan[i + 1] for i, line in enumerate(plan) if "Join" in line and "at_end#" in line]
    assert repeated and not [line for line in repeated if "name#" in line]
