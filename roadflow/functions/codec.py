"""Position and result message codecs as Column expressions (JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from roadflow import schemas

# ISO-8601 UTC text used for timestamps inside result messages.
RESULT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def value_text(value: Column) -> Column:
    """Message bytes read as UTF-8 text; null stays null."""
    return value.cast("string")


def parse_message_time(text: Column) -> Column:
    """Day-first message time to a UTC timestamp; impossible dates give null."""
    return F.try_to_timestamp(text, F.lit(schemas.MESSAGE_TIME_FORMAT))


# Stands behind a message's text while it is parsed: only text that is one whole JSON value
# leaves it in second place.
END_MARK = -7046029254386353131


def marked_list(text: Column) -> Column:
    """JSON text as the first element of a list that ends with the mark."""
    return F.concat(F.lit("["), text, F.lit(f',{{"name":{END_MARK}}}]'))


def decode_list(text: Column) -> Column:
    """JSON text parsed into a list that holds the position wire struct (time still text).

    A field that is absent or of the wrong JSON type is null (a quoted or fractional
    number for an integer field), text that is not a JSON object gives all nulls,
    unknown fields are ignored.  Take the position with :func:`only_element`.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(marked_list(text), ArrayType(schemas.POSITION_JSON), strict)


def only_element(parsed: str) -> Column:
    """The element in front of the mark, if there is exactly one.

    The list must be a column of its own: used twice as an expression it would be parsed twice."""
    whole = (F.size(parsed) == 2) & (F.get(parsed, 1)["name"] == END_MARK)
    return F.when(whole, F.get(parsed, 0))


def typed_fields(parsed: str) -> list[Column]:
    """Typed position columns from a parsed-struct column named ``parsed``."""
    cols = []
    for field in schemas.POSITION_JSON.fields:
        c = F.col(f"{parsed}.{field.name}")
        if field.name == "time":
            c = parse_message_time(c)
        cols.append(c.alias(field.name))
    return cols


def decode_messages(messages: DataFrame, *keep: str) -> DataFrame:
    """Decode a topic DataFrame (with a binary ``value``) into position rows.

    ``keep`` names topic columns (partition, offset, timestamp, ...) to carry along.
    The JSON is parsed once per message into a struct column and then expanded;
    referencing the parser once per field would parse every message nine times.
    """
    parsed = messages.select(decode_list(value_text(F.col("value"))).alias("_parsed"), *keep)
    return parsed.select(only_element("_parsed").alias("_pos"), *keep).select(*typed_fields("_pos"), *keep)


def position_time_text(time: Column) -> Column:
    return F.date_format(time, schemas.MESSAGE_TIME_FORMAT)


def position_json() -> Column:
    """JSON text of a position row (columns named as position fields) with day-first time;
    null fields are left out."""
    return F.to_json(F.struct(
        F.col("name").alias("name"),
        F.col("dn").alias("dn"),
        F.col("origin").alias("origin"),
        F.col("destination").alias("destination"),
        position_time_text(F.col("time")).alias("time"),
        F.col("link").alias("link"),
        F.col("position").alias("position"),
        F.col("spacing").alias("spacing"),
        F.col("speed").alias("speed"),
    ))


def result_message(stats: DataFrame) -> DataFrame:
    """Keyed result messages: key is the link, value the statistics row as JSON."""
    value = F.to_json(
        F.struct("link", "time", "vcount", "vspeed"),
        {"timestampFormat": RESULT_TIME_FORMAT},
    )
    return stats.select(F.col("link").cast("string").alias("key"), value.alias("value"))
