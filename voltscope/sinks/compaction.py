"""Merge the small files of a daily archive and drop repeated deliveries, without touching the old files.

Each run writes whole days to a folder of its own and then, as its last step, a
list of the files they replace.  Readers take the files that no list names, so
the switch from old to new files is a single commit: a run that breaks off leaves
no list and changes nothing.  Files that arrive meanwhile are in no list either
and stay.  Replaced files can be removed by the store's own retention rules.

Layout: ``<archive>/year=/month=/day=/`` as the writers left it, and
``<merged>/run=<id>/files/year=/month=/day=/`` with ``<merged>/run=<id>/replaced``.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.schemas import READING_FIELDS, SEQ_READING
from voltscope.sinks.upsert import file_sizes, table_exists

FILE_BYTES = 128 << 20
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
DAY = ["year", "month", "day"]
_DAY_FOLDER = re.compile("year=([^/]+)/month=([^/]+)/day=([^/]+)/")


def _runs(spark: SparkSession, merged: str) -> list[str]:
    """The folders of finished runs."""
    found = {path[: path.index("/replaced/")] for path in file_sizes(spark, merged) if path.endswith("/replaced/_SUCCESS")}
    return sorted(found)


def live_files(spark: SparkSession, archive: str, merged: str) -> dict[str, int]:
    """The archive's current files with their sizes."""
    runs = _runs(spark, merged)
    files = {path: size for folder in (archive, *[f"{run}/files" for run in runs]) for path, size in file_sizes(spark, folder).items() if path.endswith(".parquet")}
    replaced = {row.path for row in spark.read.schema("path string").parquet(*[f"{run}/replaced" for run in runs]).collect()} if runs else set()
    return {path: size for path, size in files.items() if path not in replaced}


def _read(spark: SparkSession, files: list[str]) -> DataFrame:
    """Readings of some files, with the day from their folders' names."""
    rows = spark.read.schema(SEQ_READING).parquet(*files) if files else spark.createDataFrame([], SEQ_READING)
    path = F.col("_metadata.file_path") if files else F.lit("")
    parts = [F.regexp_extract(path, f"/{part}=([0-9]+)/", 1).cast("int").alias(part) for part in DAY]
    return rows.select("*", *parts)


def read_archive(spark: SparkSession, archive: str, merged: str) -> DataFrame:
    """The archive as it stands: every reading with year, month and day."""
    return _read(spark, list(live_files(spark, archive, merged)))


def merge_days(spark: SparkSession, archive: str, merged: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge every day that has files not merged yet; returns how many days that were.

    Readings equal in all fields but seq are deliveries of one reading, of which
    the first stays.  A day ends up in files of about ``file_bytes``.
    """
    days = defaultdict(dict)
    for path, size in live_files(spark, archive, merged).items():
        days[_DAY_FOLDER.search(path).groups()][path] = size
    inside = f"/{merged.rstrip('/').rpartition('/')[2]}/run="
    due = {day: files for day, files in days.items() if not all(inside in path for path in files)}
    if not due:
        return 0
    run = f"{merged.rstrip('/')}/run={uuid.uuid4().hex}"
    old = [path for files in due.values() for path in files]
    first = F.min_by(F.struct(*SEQ_READING.fieldNames()), "seq")
    rows = _read(spark, old).groupBy(*DAY, *READING_FIELDS).agg(first.alias("first")).select("first.*", *DAY)
    shares = spark.createDataFrame([(*map(int, day), -(-sum(files.values()) // file_bytes)) for day, files in due.items()], "year int, month int, day int, files long")
    dealt = rows.join(F.broadcast(shares), DAY).withColumn("share", F.pmod(F.xxhash64("seq"), "files"))
    named = [F.lpad(F.col(part).cast("string"), 4 if part == "year" else 2, "0").alias(part) for part in DAY]
    total = reduce(lambda n, files: n + -(-sum(files.values()) // file_bytes), due.values(), 0)
    # A task has a few files to write.  Kept open together they need no sort, which would hold whole files in memory.
    open_files = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "8")
    try:
        (dealt.repartition(total, *DAY, "share").select(*SEQ_READING.fieldNames(), *named)
         .write.partitionBy(*DAY).parquet(f"{run}/files"))
    finally:
        spark.conf.set(OPEN_FILES, open_files)
    spark.createDataFrame([(path,) for path in old], "path string").coalesce(1).write.parquet(f"{run}/replaced")
    return len(due)
