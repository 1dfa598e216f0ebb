"""Keyed tables updated by upsert, merged on read.

Each update (a micro-batch) writes only its own rows, under its version
number; re-running an update rewrites the same folder with the same rows, so
replays are idempotent.  Reading merges: per key, the row of the highest
version wins (or, with ``order``, the row with the highest ``order`` value).
Every ``COMPACT_EVERY`` versions the merged table is also written as a
snapshot, and reads start from the latest snapshot, so a read touches at
most one snapshot and ``COMPACT_EVERY - 1`` small update folders.  Writes
therefore cost O(update), not O(table), on any shared file system and
without a transactional table format on the classpath.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPACT_EVERY = 16
#: The version of rows that a table starts with, before the first update.
BEFORE_ALL = -1
_UPDATE = "v="
_SNAPSHOT = "snapshot="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, at = _fs(spark, path)
    return fs.exists(at)


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """The full names and sizes of all files below a folder; none if it is missing."""
    if not table_exists(spark, path):
        return {}
    fs, at = _fs(spark, path)
    found, files = {}, fs.listFiles(at, True)
    while files.hasNext():
        status = files.next()
        found[status.getPath().toString()] = status.getLen()
    return found


def _committed(spark: SparkSession, root: str, prefix: str) -> list[int]:
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[len(prefix):]))
    return sorted(found)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed update versions under ``root``."""
    return _committed(spark, root, _UPDATE)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_UPDATE}{version:012d}"


def _snapshot_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_SNAPSHOT}{version:012d}"


def read_version(spark: SparkSession, root: str, schema, below: int | None = None) -> DataFrame | None:
    """The latest single version below ``below``, for tables rewritten whole (such as running totals)."""
    vs = [v for v in versions(spark, root) if below is None or v < below]
    return spark.read.schema(schema).parquet(version_path(root, vs[-1])) if vs else None


def read_merged(spark: SparkSession, root: str, schema, keys: Sequence[str], order: str | None = None,
                below: int | None = None) -> DataFrame | None:
    """The table as of versions below ``below``: one row per key, the latest update winning."""
    snaps = [s for s in _committed(spark, root, _SNAPSHOT) if below is None or s < below]
    base = snaps[-1] if snaps else BEFORE_ALL - 1
    updates = [v for v in versions(spark, root) if v > base and (below is None or v < below)]
    parts = []
    if snaps:
        parts.append(spark.read.schema(schema).parquet(_snapshot_path(root, base)).withColumn("_v", F.lit(base)))
    for v in updates:
        parts.append(spark.read.schema(schema).parquet(version_path(root, v)).withColumn("_v", F.lit(v)))
    if not parts:
        return None
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    if not updates:
        return rows.drop("_v")
    rank = F.struct(F.col(order), F.col("_v")) if order else F.col("_v")
    cols = [c for c in schema.fieldNames() if c not in keys] if hasattr(schema, "fieldNames") else \
        [c for c in rows.columns if c not in (*keys, "_v")]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), rank).alias("_row"))
    return best.select(*keys, "_row.*").select(*[c for c in rows.columns if c != "_v"])


def upsert(spark: SparkSession, root: str, updates: DataFrame, keys: Sequence[str], version: int,
           order: str | None = None) -> None:
    """Record ``updates`` as version ``version``; every COMPACT_EVERY versions also write a merged snapshot."""
    updates.write.mode("overwrite").parquet(version_path(root, version))
    if version > 0 and version % COMPACT_EVERY == 0:
        merged = read_merged(spark, root, updates.schema, keys, order, below=version + 1)
        merged.write.mode("overwrite").parquet(_snapshot_path(root, version))


def read_latest(spark: SparkSession, root: str, schema, keys: Sequence[str] = ("meter_id",),
                below: int | None = None, order: str | None = None) -> DataFrame | None:
    """The merged table (keyed by ``keys``) as of versions below ``below``."""
    return read_merged(spark, root, schema, keys, order, below)


def read_parts(spark: SparkSession, root: str, schema, below: int | None = None) -> DataFrame | None:
    """The latest snapshot and all later updates as they were written, for tables whose rows are folded, not replaced."""
    snaps = [s for s in _committed(spark, root, _SNAPSHOT) if below is None or s < below]
    later = [v for v in versions(spark, root) if v > (snaps[-1] if snaps else -1) and (below is None or v < below)]
    paths = [_snapshot_path(root, s) for s in snaps[-1:]] + [version_path(root, v) for v in later]
    return spark.read.schema(schema).parquet(*paths) if paths else None


def add_part(spark: SparkSession, root: str, rows: DataFrame, version: int, fold: Callable[[DataFrame], DataFrame]) -> None:
    """Record ``rows`` as version ``version``; every COMPACT_EVERY versions all parts are folded into a snapshot."""
    rows.write.mode("overwrite").parquet(version_path(root, version))
    if version > 0 and version % COMPACT_EVERY == 0:
        fold(read_parts(spark, root, rows.schema, below=version + 1)).write.mode("overwrite").parquet(_snapshot_path(root, version))
