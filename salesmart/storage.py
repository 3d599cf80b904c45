"""Versioned Parquet tables that are only ever added to.

Plain Parquet has no row-level MERGE, and overwriting a path that the same
job reads destroys it. Each new state of a curated table, dimension or fact
is therefore written to a fresh ``<table>/v=<n>.<attempt>/`` folder and each
stream batch to ``<table>/batch=<id>.<attempt>/``. A version or batch counts
once a folder for it carries Spark's ``_SUCCESS`` marker; readers take the
first complete attempt and ignore the rest. No state is ever
overwritten: a batch replayed after a failure finds its output complete and
skips the write, and the leftovers of a failed attempt are simply never
read. Listing uses the Hadoop FileSystem of the session, so the same code
works on local disks and on cluster object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="
BATCH_PREFIX = "batch="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def delete(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller wrote itself."""
    fs, hpath = _fs(spark, folder)
    fs.delete(hpath, True)


def _attempts(spark: SparkSession, table: str, prefix: str) -> dict[int, list[str]]:
    """Complete attempt folders per number, in name order."""
    fs, hpath = _fs(spark, table)
    if not fs.exists(hpath):
        return {}
    found: dict[int, list[str]] = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(prefix)):
            continue
        try:
            n = int(name[len(prefix):].split(".", 1)[0])
        except ValueError:
            continue
        path = f"{table.rstrip('/')}/{name}"
        if complete(spark, path):
            found.setdefault(n, []).append(path)
    return {n: sorted(paths) for n, paths in found.items()}


def versions(spark: SparkSession, table: str) -> list[int]:
    """Complete versions of a table, ascending."""
    return sorted(_attempts(spark, table, VERSION_PREFIX))


def version_path(spark: SparkSession, table: str, n: int) -> str | None:
    """Folder of the first complete attempt of version ``n``, or None."""
    paths = _attempts(spark, table, VERSION_PREFIX).get(n)
    return paths[0] if paths else None


def has_version(spark: SparkSession, table: str, n: int) -> bool:
    return version_path(spark, table, n) is not None


def latest_version(spark: SparkSession, table: str, below: int | None = None) -> int | None:
    """Highest complete version (optionally strictly below ``below``)."""
    found = [v for v in versions(spark, table) if below is None or v < below]
    return found[-1] if found else None


def read_version(spark: SparkSession, table: str, n: int) -> DataFrame:
    path = version_path(spark, table, n)
    if path is None:
        raise LookupError(f"{table} has no complete version {n}")
    return spark.read.parquet(path)


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """No rows. Spark sees that when it plans, and leaves out joins with them."""
    return spark.createDataFrame([], schema).filter(F.lit(False))


def _fresh(table: str, prefix: str, n: int) -> str:
    return f"{table.rstrip('/')}/{prefix}{n}.{uuid.uuid4().hex}"


def write_version(df: DataFrame, table: str, n: int) -> bool:
    """Write version ``n`` unless it is already complete; True when written."""
    if has_version(df.sparkSession, table, n):
        return False
    df.write.mode("errorifexists").parquet(_fresh(table, VERSION_PREFIX, n))
    return True


def append_batch(df: DataFrame, table: str, batch_id: int) -> bool:
    """Add a stream batch unless it is already complete; True when written."""
    if _attempts(df.sparkSession, table, BATCH_PREFIX).get(batch_id):
        return False
    df.write.mode("errorifexists").parquet(_fresh(table, BATCH_PREFIX, batch_id))
    return True


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The first complete attempt of every batch (empty with ``schema`` when none)."""
    paths = [p[0] for _, p in sorted(_attempts(spark, table, BATCH_PREFIX).items())]
    if not paths:
        return empty(spark, schema)
    return spark.read.parquet(*paths)
