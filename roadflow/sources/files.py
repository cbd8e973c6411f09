"""Small files on whatever file system a path names, through the one that Spark itself uses."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    system, place = _open(spark, path)
    return system.exists(place)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    system, place = _open(spark, folder)
    return [found.getPath().getName() for found in system.listStatus(place)] if system.exists(place) else []


def read_text(spark: SparkSession, path: str) -> str:
    system, place = _open(spark, path)
    stream = system.open(place)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that appears whole, by renaming it; an existing one is an error."""
    folder, name = path.rsplit("/", 1)
    system, draft = _open(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    stream = system.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    _, place = _open(spark, path)
    if system.exists(place) or not system.rename(draft, place):
        raise FileExistsError(f"{path} exists: something else writes this table")


def make_folder(spark: SparkSession, path: str) -> None:
    system, place = _open(spark, path)
    system.mkdirs(place)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder a new name, in one step; an existing target is an error."""
    system, place = _open(spark, source)
    _, new = _open(spark, target)
    if system.exists(new) or not system.rename(place, new):
        raise FileExistsError(f"cannot move {source} to {target}")


def age_by_name(spark: SparkSession, folder: str, since: int) -> int:
    """Date the data files of a folder in the order of their names, a millisecond apart, from
    ``since`` on, and return the time after the last."""
    system, place = _open(spark, folder)
    found = sorted((f for f in system.listStatus(place) if f.getPath().getName()[0] not in "._"),
                   key=lambda f: f.getPath().getName())
    for k, file in enumerate(found):
        system.setTimes(file.getPath(), since + k, -1)
    return since + len(found)
