"""Snapshot-published Parquet tables.

Parquet has no transactions, so a table here is a root folder holding one
sub-folder per published version (``v-000001``, ``v-000002``, ...). A writer
first stages its complete result in ``_staging-<run>`` below the root, checks
it, and then publishes it with a single directory rename to the next version
number. Readers always read the highest published version, so they never see
a partial write or a mix of old and new files, and a run that stops before
publishing leaves the table as it was (its staging folder is ignored, and the
next run needs no cleanup). Names starting with ``_`` are also skipped by
Spark's own file listing.

Every version is complete, so older ones can be removed at any time; that is an
operator's decision. One writer per table is assumed. Plain Parquet can't replace
some partitions of a table in one step; a table that must be refreshed without
being rewritten belongs in a table format.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "v-"
STAGING_PREFIX = "_staging-"
_VERSION_RE = re.compile(r"^v-(\d{6,})$")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def published_versions(spark: SparkSession, root: str) -> list[int]:
    """Published version numbers of the table at ``root``, ascending."""
    fs, hroot = _hadoop_path(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        if not status.isDirectory():
            continue
        m = _VERSION_RE.match(status.getPath().getName())
        if m:
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:06d}"


def table_exists(spark: SparkSession, root: str) -> bool:
    """True when the table has at least one published version (it may hold no rows)."""
    return bool(published_versions(spark, root))


def current_path(spark: SparkSession, root: str) -> str | None:
    versions = published_versions(spark, root)
    return version_path(root, versions[-1]) if versions else None


def read_table(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The current version of the table; fails when nothing was published."""
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version of table {root!r}")
    return read_version(spark, path, schema)


def read_version(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """One version of a table, by its path."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    return df if schema is None else df.select(*schema.fieldNames())


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def stage(df: DataFrame, root: str, run_id: str) -> str:
    """Write ``df`` completely into a fresh staging folder of the table; return its path.

    Zstandard takes about half the space of Spark's default for hexadecimal ids.
    """
    staged = f"{root.rstrip('/')}/{STAGING_PREFIX}{run_id}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(staged)
    return staged


def add_to_staged(df: DataFrame, staged: str) -> None:
    """Write further rows into a folder that the calling run staged itself."""
    df.write.mode("append").option("compression", "zstd").parquet(staged)


def publish(spark: SparkSession, root: str, staged: str) -> str:
    """Make a staged folder the table's current version with one rename; return its path."""
    fs, hstaged = _hadoop_path(spark, staged)
    if not fs.exists(hstaged):
        raise FileNotFoundError(f"staged output {staged!r} does not exist")
    versions = published_versions(spark, root)
    target = version_path(root, (versions[-1] + 1) if versions else 1)
    _, htarget = _hadoop_path(spark, target)
    if fs.exists(htarget):
        raise FileExistsError(f"version {target!r} already exists; another writer is active")
    if not fs.rename(hstaged, htarget):
        raise OSError(f"could not publish {staged!r} as {target!r}")
    return target


def write_snapshot(df: DataFrame, root: str) -> str:
    """Stage and publish ``df`` as the table's new current version."""
    spark = df.sparkSession
    staged = stage(df, root, new_run_id())
    return publish(spark, root, staged)


def remove_own(spark: SparkSession, staged: str) -> None:
    """Delete a staging folder that the calling run created itself (and nothing else).

    Only names produced by ``stage`` are accepted, so a path from an argument,
    a setting or the data can never be removed by mistake.
    """
    name = staged.rstrip("/").rsplit("/", 1)[-1]
    if not name.startswith(STAGING_PREFIX):
        raise ValueError(f"refusing to remove {staged!r}: not a staging folder")
    fs, hpath = _hadoop_path(spark, staged)
    if fs.exists(hpath):
        fs.delete(hpath, True)
