"""Data-quality checks: log validation, unknown link names, message quarantine, duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions.codec import (END_MARK, decode_list, marked_list, only_element, parse_message_time, typed_fields,
                                      value_text)
from roadflow.session import task_count

_INTEGER_FIELDS = ("name", "dn")
_NUMBER_FIELDS = ("position", "spacing", "speed")
_TEXT_FIELDS = ("origin", "destination", "time", "link")


def log_reason(links: DataFrame, log: DataFrame, step: float = schemas.STEP_SECONDS) -> DataFrame:
    """The log with a ``reason`` column: the first failed rule, null for a valid row.

    ``links`` is the (broadcast) network; a link is valid when it is exactly a
    sentinel or exactly a network link.
    """
    known = links.select(F.col("link").alias("_known"))
    joined = log.join(known, log["link"] == known["_known"], "left")
    nulls = F.lit(False)
    for c in ("name", "dn", "t", "link", "x", "v"):
        nulls = nulls | F.col(c).isNull()
    reason = (F.when(nulls, "null_field")
              .when(~F.col("link").isin(*schemas.SENTINELS) & F.col("_known").isNull(), "unknown_link")
              .when(F.col("t") < 0, "negative_time")
              .when(F.pmod(F.col("t"), F.lit(float(step))) != 0, "off_grid"))
    return joined.select(*[log[c] for c in schemas.LOG_COLUMNS], reason.alias("reason"))


def unknown_link_names(log: DataFrame, links: DataFrame) -> DataFrame:
    """Link texts matching neither the network nor a sentinel, with their repaired form."""
    counts = (log.where(F.col("link").isNotNull() & ~F.col("link").isin(*schemas.SENTINELS))
              .groupBy("link").agg(F.count(F.lit(1)).alias("rows")))
    net = links.select(F.col("link").alias("_net"))
    unknown = counts.join(net, counts["link"] == net["_net"], "left_anti")
    canon = unknown.join(net, F.upper(F.trim(unknown["link"])) == net["_net"], "left")
    return canon.select("link", "rows", F.col("_net").alias("canonical_link"))


_FIELDS = _INTEGER_FIELDS + _NUMBER_FIELDS + _TEXT_FIELDS


def variant_types(v: Column) -> list[Column]:
    """The JSON type of the whole message and of each position field (``_t_<field>``)."""
    return [F.schema_of_variant(v).alias("_t_message")] + [
        F.schema_of_variant(F.variant_get(v, f"$.{f}", "variant")).alias(f"_t_{f}") for f in _FIELDS]


def message_reason(time_text: Column) -> Column:
    """First failed check of a message from the type columns of :func:`variant_types`."""
    is_object = F.coalesce(F.col("_t_message").startswith("OBJECT"), F.lit(False))
    bad_type = F.lit(False)
    missing = F.lit(False)
    for f in _FIELDS:
        ty = F.col(f"_t_{f}")
        present = ty.isNotNull() & (ty != "VOID")
        if f in _INTEGER_FIELDS:
            ok = ty == "BIGINT"
        elif f in _NUMBER_FIELDS:
            ok = ty.isin("BIGINT", "DOUBLE", "FLOAT") | ty.startswith("DECIMAL")
        else:
            ok = ty == "STRING"
        bad_type = bad_type | (present & ~ok)
        missing = missing | ~present
    time_ok = parse_message_time(time_text).isNotNull()
    return (F.when(~is_object, "not_json")
            .when(bad_type, "bad_type")
            .when(missing, "missing_field")
            .when(~time_ok, "bad_time"))


def split_messages(messages: DataFrame) -> DataFrame:
    """Messages with their text, decoded columns and quarantine ``reason`` (null if clean).

    The text is parsed once into a variant (for the type checks) and once into the
    position struct; each parse and each field's type sits in its own projection so
    nothing is recomputed per check.
    """
    text = value_text(F.col("value"))
    keep = ["partition", "offset", "timestamp", "value_text"]
    parsed = messages.select(
        "partition", "offset", "timestamp", text.alias("value_text"),
        F.try_parse_json(marked_list(text)).alias("_list"), decode_list(text).alias("_parsed"))
    # Text that is more or less than one value doesn't leave the mark in second place.
    alone = F.try_variant_get("_list", "$[1].name", "bigint") == END_MARK
    parsed = parsed.withColumn("_pos", only_element("_parsed")).withColumn("_v", F.when(alone, F.variant_get("_list", "$[0]", "variant")))
    typed = parsed.select(*keep, "_pos", F.variant_get("_v", "$.time", "string").alias("_time_text"),
                          *variant_types(F.col("_v")))
    return typed.select(*keep, message_reason(F.col("_time_text")).alias("reason"), *typed_fields("_pos"))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Payloads held more than once in the same partition, with copies and offset span."""
    # Hardly any payload repeats, so adding up before the shuffle would only hold them all.
    groups = (messages.where(F.col("value").isNotNull()).repartition(task_count(messages), "partition", "value")
              .groupBy("partition", "value")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min("offset").alias("first_offset"),
                   F.max("offset").alias("last_offset")))
    return groups.where(F.col("copies") > 1).select(
        "partition", value_text(F.col("value")).alias("value_text"), "copies", "first_offset", "last_offset")


# Expected-result SQL (DuckDB dialect) for the checks, used by the tests.
VALIDATE_TRAJECTORY_LOG_SQL = """
SELECT * FROM (
  SELECT g.*, CASE
    WHEN g.name IS NULL OR g.dn IS NULL OR g.t IS NULL OR g.link IS NULL OR g.x IS NULL OR g.v IS NULL
      THEN 'null_field'
    WHEN g.link NOT IN ('waiting_at_origin_node', 'trip_end') AND l.link IS NULL THEN 'unknown_link'
    WHEN g.t < 0 THEN 'negative_time'
    WHEN g.t % 5 <> 0 THEN 'off_grid' END AS reason
  FROM trajectory_log g LEFT JOIN road_links l ON l.link = g.link) WHERE reason IS NOT NULL
"""

UNKNOWN_LINK_NAMES_SQL = """
WITH u AS (
  SELECT link, COUNT(*) AS rows FROM trajectory_log
  WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end')
    AND link NOT IN (SELECT link FROM road_links) GROUP BY link)
SELECT u.link, u.rows, l.link AS canonical_link FROM u LEFT JOIN road_links l ON l.link = upper(trim(u.link))
"""

DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT partition, decode(value) AS value_text, COUNT(*) AS copies, MIN("offset") AS first_offset,
       MAX("offset") AS last_offset
FROM position_messages WHERE value IS NOT NULL GROUP BY partition, value HAVING COUNT(*) > 1
"""


def _quarantine_sql() -> str:
    def present(f):
        return f"(json_type(j, '$.{f}') IS NOT NULL AND json_type(j, '$.{f}') <> 'NULL')"
    wrong = []
    for f in _INTEGER_FIELDS:
        wrong.append(f"({present(f)} AND json_type(j, '$.{f}') NOT IN ('UBIGINT', 'BIGINT'))")
    for f in _NUMBER_FIELDS:
        wrong.append(f"({present(f)} AND json_type(j, '$.{f}') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE'))")
    for f in _TEXT_FIELDS:
        wrong.append(f"({present(f)} AND json_type(j, '$.{f}') <> 'VARCHAR')")
    missing = " OR ".join(f"NOT {present(f)}" for f in _FIELDS)
    return f"""
SELECT partition, "offset", reason, value_text FROM (
  SELECT partition, "offset", value_text, CASE
    WHEN j IS NULL THEN 'not_json'
    WHEN {' OR '.join(wrong)} THEN 'bad_type'
    WHEN {missing} THEN 'missing_field'
    WHEN try_strptime(json_extract_string(j, '$.time'), '%d/%m/%Y %H:%M:%S') IS NULL THEN 'bad_time' END AS reason
  FROM (SELECT partition, "offset", decode(value) AS value_text,
               CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                    THEN CAST(decode(value) AS JSON) END AS j
        FROM position_messages)) WHERE reason IS NOT NULL
"""


QUARANTINE_BAD_MESSAGES_SQL = _quarantine_sql()
