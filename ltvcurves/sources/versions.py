"""Tables kept as numbered versions, so that nothing written is ever overwritten.

A version is complete once Spark has left its success marker in it. Readers take
the newest complete version; a write that stopped halfway is passed over, and the
next write gets a new number.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NUMBER = re.compile(r"/version=(\d+)")


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob on the file system that Spark uses for them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [s.getPath().toString() for s in found or []]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create an empty folder on the file system that Spark uses for it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def _number(path: str) -> int:
    return int(NUMBER.search(path)[1])


def next_version(spark: SparkSession, path: str) -> str:
    """A folder for the next version; its number follows all others, also those never completed."""
    used = [_number(p) for p in folders(spark, f"{path}/version=*")]
    return f"{path}/version={max(used, default=0) + 1:08d}"


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of all complete versions, oldest first."""
    return sorted((p.removesuffix("/_SUCCESS") for p in folders(spark, f"{path}/version=*/_SUCCESS")), key=_number)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version, or None."""
    return max(complete_versions(spark, path), key=_number, default=None)


def latest_parts(spark: SparkSession, path: str, column: str) -> list[str]:
    """For each value of a partition column its folder, maybe an empty one, in the newest complete version that has it."""
    done = {_number(p) for p in folders(spark, f"{path}/version=*/_SUCCESS")}
    newest: dict[str, str] = {}
    for part in sorted(folders(spark, f"{path}/version=*/{column}=*"), key=_number):
        if _number(part) in done:
            newest[part.rsplit("/", 1)[1]] = part
    return list(newest.values())


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of a Parquet table; no rows when there is none."""
    folder = latest_version(spark, path)
    return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)
