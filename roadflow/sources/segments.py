"""Tables that streams append to, kept in few files.

A table is a folder of segments, each written by one append or one merge, and of versions.  A
version is a small file that lists the segments that are live.  Publishing one switches every
reader that starts afterwards to it in a single step, so a reader sees the table before or
after an append or a merge, never a mix, and one that has already started keeps its files.

Each version also holds the last batch that every writer has appended.  A batch that a writer
delivers again after a crash changes nothing.

A table has at most ``MOST_SEGMENTS`` segments: one more makes the newest ones merge, as many
as it takes for the next older one to be twice as large as the result.  So a row is rewritten
a number of times that grows with the logarithm of the table.  Only one process may write a
table at a time; one that meets another's version fails.  Segments and versions that are no
longer live stay for readers that still use them and can be deleted by age.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.sources import files

MOST_SEGMENTS = 8
ROWS_PER_FILE = 2_000_000  # a merge sorts the rows of one file in one task


@dataclass
class Segment:
    folder: str
    rows: int


@dataclass
class Version:
    schema: str
    order: str  # column that merged segments are sorted by, so that ranges of it skip row groups
    segments: list[Segment] = field(default_factory=list)  # oldest first
    applied: dict[str, int] = field(default_factory=dict)  # last batch of each writer


def _newest(spark: SparkSession, path: str) -> tuple[int, Version | None]:
    known = [int(n[:-5]) for n in files.names(spark, f"{path}/versions") if n.endswith(".json") and n[0] != "."]
    if not known:
        return -1, None
    number = max(known)
    stored = json.loads(files.read_text(spark, f"{path}/versions/{number:012d}.json"))
    return number, Version(**stored | {"segments": [Segment(**s) for s in stored["segments"]]})


def _publish(spark: SparkSession, path: str, number: int, version: Version) -> None:
    files.write_text(spark, f"{path}/versions/{number:012d}.json", json.dumps(asdict(version)))


def create(spark: SparkSession, path: str, schema: T.StructType, order: str = "time") -> None:
    """Create an empty table unless there is one; an existing table stays as it is."""
    if _newest(spark, path)[1] is None:
        _publish(spark, path, 0, Version(schema.json(), order))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The table as of now; later appends and merges don't change what is returned."""
    version = _newest(spark, path)[1]
    if version is None:
        raise FileNotFoundError(f"no table at {path}")
    schema = T.StructType.fromJson(json.loads(version.schema))
    if not version.segments:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/{s.folder}" for s in version.segments))


def _written(rows: DataFrame, path: str) -> Segment:
    """Write rows as a new segment; they are computed once."""
    seen = Observation()
    folder = f"segments/{uuid.uuid4().hex}"
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{path}/{folder}")
    return Segment(folder, seen.get["rows"])


def append(rows: DataFrame, path: str, writer: str, batch: int) -> None:
    """Add a writer's batch, once, and merge segments if there are too many."""
    spark = rows.sparkSession
    number, version = _newest(spark, path)
    if batch <= version.applied.get(writer, -1):
        return
    added = _written(rows, path)
    if added.rows:
        version.segments.append(added)
    version.applied[writer] = batch
    _publish(spark, path, number + 1, version)
    if len(version.segments) > MOST_SEGMENTS:
        merge(spark, path)


def merge(spark: SparkSession, path: str) -> None:
    """Merge the newest segments into one, two at least."""
    number, version = _newest(spark, path)
    live = version.segments
    if len(live) < 2:
        return
    count = 2
    while count < len(live) and live[-count - 1].rows < 2 * sum(s.rows for s in live[-count:]):
        count += 1
    old = live[-count:]
    rows = spark.read.schema(T.StructType.fromJson(json.loads(version.schema))) \
        .parquet(*(f"{path}/{s.folder}" for s in old))
    parts = 1 + sum(s.rows for s in old) // ROWS_PER_FILE
    merged = _written(rows.repartitionByRange(parts, version.order).sortWithinPartitions(version.order), path)
    version.segments = [*live[:-count], merged]
    _publish(spark, path, number + 1, version)
