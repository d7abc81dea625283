"""Writers and readers for the job tables.

A table is a folder of versions. Replacing or emptying a table writes a new
version; appending adds files to the current one; reading takes the latest.
Nothing is ever deleted, so a rerun that replaces a table leaves the earlier
version in place, and a reader never sees a half-replaced table.

Parquet has no MERGE, so idempotent appends come from the callers: an anti join
on the table's key before the append. One writer per table at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "version-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def versions(spark: SparkSession, path: str) -> list[str]:
    """Committed versions of the table at ``path``, oldest first."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return [f"{path.rstrip('/')}/{n}" for n in sorted(names)]


def current(spark: SparkSession, path: str) -> str | None:
    found = versions(spark, path)
    return found[-1] if found else None


def exists(spark: SparkSession, path: str) -> bool:
    return current(spark, path) is not None


def _new_version(path: str) -> str:
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current version of the table at ``path``; empty with ``schema`` before any write."""
    version = current(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version).select(*schema.fieldNames())


read_or_empty = read


def _write(df: DataFrame, target: str, mode: str, partition_by: list[str] | None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def replace(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table; readers see it once committed."""
    version = _new_version(path)
    _write(df, version, "errorifexists", partition_by)
    return version


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add ``df`` to the current version of the table (the first version if none)."""
    target = current(df.sparkSession, path) or _new_version(path)
    _write(df, target, "append", partition_by)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version and return it read back, which cuts the lineage."""
    version = replace(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)


def truncate(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Empty the table at ``path`` (a new, empty version) and keep its schema."""
    replace(spark.createDataFrame([], schema), path)
