"""Merging an archive's files: whole results, nothing lost when a run breaks off, nothing changed by a second one."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from voltscope.schemas import READING_FIELDS
from voltscope.sinks import archive, compaction
from voltscope.sources.tables import read_table


def _text(df) -> Counter:
    return Counter(map(str, df.collect()))


def _expected(rows) -> Counter:
    """First deliveries, with 0.0 and -0.0 alike and NaN equal to itself, found row by row."""
    first = {}
    for row in sorted(rows, key=lambda r: r.seq):
        first.setdefault(str([abs(v) if v == 0 else v for v in (row[c] for c in READING_FIELDS)]), row)
    return Counter(str((*row, row.timestamp.year, row.timestamp.month, row.timestamp.day)) for row in first.values())


def _spread(rows, path, mode="error"):
    archive.with_day_parts(rows).repartition(5).write.mode(mode).partitionBy("year", "month", "day").parquet(path)


def _rows(spark, scratch):
    return Counter(str(tuple(r)) for r in compaction.read_archive(spark, f"{scratch}/archive", f"{scratch}/merged").collect())


def test_merged_days_hold_each_reading_once(spark, data_root, scratch):
    readings = read_table(spark, f"{data_root}/odd", "meter_readings").where("timestamp is not null")
    # Made-up repeats that differ only in how zero and no number are written.
    zero = readings.limit(1).withColumn("voltage", F.lit(-0.0)).withColumn("seq", F.lit(-2).cast("long"))
    odd = zero.unionByName(zero.withColumn("voltage", F.lit(0.0)).withColumn("seq", F.lit(-1).cast("long")))
    readings = readings.unionByName(odd)
    _spread(readings, f"{scratch}/archive")
    before = len(compaction.live_files(spark, f"{scratch}/archive", f"{scratch}/merged"))
    days = compaction.merge_days(spark, f"{scratch}/archive", f"{scratch}/merged")
    assert _rows(spark, scratch) == _expected(readings.collect())
    after = compaction.live_files(spark, f"{scratch}/archive", f"{scratch}/merged")
    assert len(after) == days < before
    assert compaction.merge_days(spark, f"{scratch}/archive", f"{scratch}/merged") == 0
    assert compaction.live_files(spark, f"{scratch}/archive", f"{scratch}/merged") == after


def test_a_broken_run_and_late_files_lose_nothing(spark, data_root, scratch, monkeypatch):
    readings = read_table(spark, f"{data_root}/sf0.001", "meter_readings")
    early, late = readings.where("seq % 3 > 0"), readings.where("seq % 3 = 0")
    _spread(early, f"{scratch}/archive")
    whole = _rows(spark, scratch)
    create = type(spark).createDataFrame

    def breaks_before_the_list(session, data, schema=None, **more):
        if schema == "path string":
            raise InterruptedError
        return create(session, data, schema, **more)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(type(spark), "createDataFrame", breaks_before_the_list)
        compaction.merge_days(spark, f"{scratch}/archive", f"{scratch}/merged")
    assert _rows(spark, scratch) == whole
    compaction.merge_days(spark, f"{scratch}/archive", f"{scratch}/merged")
    _spread(late, f"{scratch}/archive", "append")
    assert compaction.merge_days(spark, f"{scratch}/archive", f"{scratch}/merged", file_bytes=20_000) > 0
    assert _rows(spark, scratch) == _expected(readings.collect())


def test_merging_sorts_no_file_in_memory(spark, data_root, scratch, monkeypatch):
    """Files are kept open together while they are written, and the session is left as it was."""
    _spread(read_table(spark, f"{data_root}/sf0.001", "meter_readings"), f"{scratch}/archive")
    before, during = spark.conf.get(compaction.OPEN_FILES), []
    frame = type(spark.range(0))
    writer = frame.write.fget
    monkeypatch.setattr(frame, "write", property(lambda df: during.append(spark.conf.get(compaction.OPEN_FILES)) or writer(df)))
    compaction.merge_days(spark, f"{scratch}/archive", f"{scratch}/merged")
    assert during == ["8", before] and spark.conf.get(compaction.OPEN_FILES) == before
