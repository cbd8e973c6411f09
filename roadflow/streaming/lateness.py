"""Which messages a watermarked stream drops as late when every message is its own batch.

With one message per micro-batch, message i is checked against the watermark the
previous batch left behind: the latest event time among messages 1 .. i-2, minus
the delay.  That is an ordered prefix maximum over arrival order, computed here
with a distributed scan (range partitions on arrival order, one carried maximum per
partition), so the audit scales with the topic instead of replaying it message by
message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.codec import decode_messages
from roadflow.operators.messages import DECODED_CTE
from roadflow.functions.ordering import prefix_max_before, range_ordered

ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def with_watermark_seen(messages: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """Decoded messages with the watermark each one meets and whether it is late."""
    # Only what the audit and the statistics need is materialised by the ordered scan.
    dec = decode_messages(messages, *ARRIVAL_ORDER).select("name", "link", "time", "speed", *ARRIVAL_ORDER)
    tagged = range_ordered(dec, ARRIVAL_ORDER)
    seen = prefix_max_before(tagged, "time", lag=2, name="_latest_before")
    wm = F.timestamp_add("SECOND", F.lit(-delay_seconds), F.col("_latest_before"))
    return (seen.withColumn("watermark", wm)
            .withColumn("late", F.coalesce(F.col("time").isNotNull() & (F.col("time") <= F.col("watermark")),
                                           F.lit(False)))
            .drop("_latest_before", "_part", "_local"))


def late_messages(audited: DataFrame) -> DataFrame:
    """The late messages with the watermark they failed."""
    return audited.where("late").select("partition", "offset", "name", "link", "time", "watermark")


def stats_without_late(audited: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """Per (link, time) statistics of the on-time rows that a final watermark has closed."""
    latest = audited.agg(F.max("time").alias("_t"))
    rows = audited.where(~F.col("late") & F.col("time").isNotNull())
    # One-row aggregate: a broadcast of proven size.
    rows = rows.join(F.broadcast(latest),
                     F.col("time") <= F.timestamp_add("SECOND", F.lit(-delay_seconds), F.col("_t")))
    return rows.groupBy("link", "time").agg(F.count("name").alias("vcount"), F.avg("speed").alias("vspeed"))


# Expected-result SQL (DuckDB dialect): the watermark each message meets when every message
# is its own micro-batch, and the statistics without the late ones.
_AUDIT = "WITH " + DECODED_CTE + """,
audit AS (
  SELECT *, MAX(time) OVER (ORDER BY timestamp, partition, "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 10 SECOND AS watermark
  FROM decoded),
marked AS (SELECT *, COALESCE(time IS NOT NULL AND time <= watermark, false) AS late FROM audit)"""

STREAM_LATE_DATA_SQL = _AUDIT + """
SELECT partition, "offset", name, link, time, watermark FROM marked WHERE late
"""

STREAM_STATS_EXCLUDING_LATE_SQL = _AUDIT + """
SELECT link, time, COUNT(name) AS vcount, AVG(speed) AS vspeed FROM marked
WHERE NOT late AND time IS NOT NULL AND time <= (SELECT MAX(time) FROM decoded) - INTERVAL 10 SECOND
GROUP BY link, time
"""
