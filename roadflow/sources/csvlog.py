"""The trajectory log as a headed CSV folder (export and re-import).

Blanks around text are kept on both sides, quotes are doubled as in RFC 4180, nulls are
written as empty fields and empty text as "", so a log read back under its schema equals
the one written, row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_log_csv(log: DataFrame, path: str) -> None:
    log.select(*schemas.LOG_COLUMNS).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    # multiLine: a quoted field may hold a line break; each part file is then one task,
    # which the writer's one file per partition already sizes.
    return (spark.read.schema(schemas.LOG)
            .options(mode="FAILFAST", multiLine="true", nullValue="\u0000", **_CSV_OPTIONS).csv(path))
