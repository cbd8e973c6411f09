"""Batch work on the position topic: decoding, backfill, arrival lag, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.codec import decode_messages, value_text


def decode_positions(messages: DataFrame) -> DataFrame:
    """Typed position rows, one per message; malformed input gives nulls, never errors."""
    return decode_messages(messages)


def topic_backfill(messages: DataFrame) -> DataFrame:
    """Every message from earliest to latest offset as text, in one bounded batch."""
    return messages.select("partition", "offset", "timestamp",
                           value_text(F.col("value")).alias("value_text"))


def arrival_lag(messages: DataFrame, late_after_s: float = 10.0) -> DataFrame:
    """Broker arrival minus event time per link and event hour."""
    rows = decode_messages(messages, "timestamp").where(F.col("link").isNotNull() & F.col("time").isNotNull())
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("time"))) / 1e6
    rows = rows.select("link", F.date_trunc("hour", "time").alias("hour"), lag.alias("lag"))
    return rows.groupBy("link", "hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("lag").alias("mean_lag_s"),
        F.max("lag").alias("max_lag_s"),
        F.count_if(F.col("lag") > late_after_s).alias("late_messages"))


def heavy_hitter_links(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Links carrying at least ``share`` of the decoded messages that have a link.

    Counts are exact: a keyed count combines partially on every task, and the number
    of link texts is bounded by the network (plus misspellings), so the final
    aggregate is small; the total is a one-row aggregate of it.
    """
    counts = (decode_messages(messages).where(F.col("link").isNotNull())
              .groupBy("link").agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.agg(F.sum("est_count").alias("_n"))
    return (counts.join(F.broadcast(total), F.col("est_count") >= F.lit(share) * F.col("_n"))
            .select("link", "est_count"))


# Expected-result SQL (DuckDB dialect) for decoding and the topic reports, used by the tests.
def _field(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "int":
        return (f"CASE WHEN json_type(j, {path}) IN ('UBIGINT', 'BIGINT') "
                f"THEN TRY_CAST(json_extract(j, {path}) AS BIGINT) END")
    if kind == "num":
        return (f"CASE WHEN json_type(j, {path}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
                f"THEN CAST(json_extract(j, {path}) AS DOUBLE) END")
    return f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) END"


DECODED_CTE = f"""decoded AS (
  SELECT {_field('name', 'int')} AS name, CAST({_field('dn', 'int')} AS INT) AS dn,
         {_field('origin', 'str')} AS origin, {_field('destination', 'str')} AS destination,
         timezone('UTC', try_strptime({_field('time', 'str')}, '%d/%m/%Y %H:%M:%S')) AS time,
         {_field('link', 'str')} AS link, {_field('position', 'num')} AS position,
         {_field('spacing', 'num')} AS spacing, {_field('speed', 'num')} AS speed,
         partition, "offset", timestamp
  FROM (SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                    THEN CAST(decode(value) AS JSON) END AS j, partition, "offset", timestamp
        FROM position_messages))"""

DECODE_POSITIONS_SQL = ("WITH " + DECODED_CTE +
                        "\nSELECT name, dn, origin, destination, time, link, position, spacing, speed FROM decoded")

TOPIC_BACKFILL_SQL = """
SELECT partition, "offset", timestamp, decode(value) AS value_text FROM position_messages
"""

MESSAGE_ARRIVAL_LAG_SQL = "WITH " + DECODED_CTE + """,
l AS (SELECT link, date_trunc('hour', time) AS hour,
             (epoch_us(timestamp) - epoch_us(time)) / 1e6 AS lag
      FROM decoded WHERE link IS NOT NULL AND time IS NOT NULL)
SELECT link, hour, COUNT(*) AS messages, AVG(lag) AS mean_lag_s, MAX(lag) AS max_lag_s,
       COUNT(*) FILTER (WHERE lag > 10) AS late_messages
FROM l GROUP BY link, hour
"""
