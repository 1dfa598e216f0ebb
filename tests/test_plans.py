"""Physical plans: batch detection stays in the JVM and shuffles the readings once."""

import pytest
from pyspark.sql import functions as F

from voltscope.operators import baselines, rules
from voltscope.plans import detection, ingest
from voltscope.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_detection_joins_nothing_and_has_no_python(spark, data_root):
    plan = _plan(detection.detect_anomalies(spark, f"{data_root}/sf0.01"))
    assert "Python" not in plan
    assert "Join" not in plan
    # The readings go to their stretches once; the two others carry one row per stretch.
    assert plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize("baseline", [baselines.cumulative_stats, baselines.last_n_stats, baselines.trailing_time_stats])
def test_building_a_baseline_starts_no_job(spark, data_root, baseline):
    readings = read_table(spark, f"{data_root}/sf0.01", "meter_readings")
    spark.sparkContext.setJobGroup(baseline.__name__, "building")
    try:
        rules.classify(baseline(readings))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup(baseline.__name__)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_one_old_reading_leaves_stretches_even(spark):
    """Made-up readings: one from 1970 and 20,000 recent ones, a minute apart."""
    recent = spark.range(20_000).select(F.timestamp_seconds(F.lit(1_750_000_000) + F.col("id") * 60).alias("timestamp"))
    readings = recent.union(spark.sql("select timestamp'1970-01-01'"))
    largest = readings.groupBy(baselines.stretch_of(readings, "timestamp")).count().agg(F.max("count")).first()[0]
    assert largest == 360


def test_parsing_reads_only_needed_columns(spark, data_root):
    plan = _plan(ingest.parse_readings(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan
    assert "Python" not in plan


def test_shuffles_start_with_partitions_for_large_tables(spark, data_root):
    """Few partitions would each grow with the table; Spark joins small ones."""
    assert "_stretch" in (plan := _plan(detection.trailing_time_stats(spark, f"{data_root}/sf0.01")))
    assert ", 1000), ENSURE_REQUIREMENTS" in plan


def test_trailing_statistics_sort_once(spark, data_root):
    """A sort holds all readings of its task in memory."""
    assert _plan(detection.trailing_time_stats(spark, f"{data_root}/sf0.01")).count("Sort [") == 1


def test_tasks_read_bounded_parts_of_large_files(spark, tmp_path):
    """Made-up readings: random voltages that fill one file of over 40 MB, which one task would read whole."""
    readings = spark.range(5_000_000, numPartitions=1).select(F.col("id").alias("seq"), F.rand(1).alias("voltage"))
    readings.write.option("parquet.block.size", 8 << 20).parquet(f"{tmp_path}/meter_readings.parquet")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert read_table(spark, str(tmp_path), "meter_readings").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_cached_results_have_few_partitions(spark, data_root):
    """Every later write of a cached result makes a task, and files, of each partition."""
    scored = baselines.cumulative_stats(read_table(spark, f"{data_root}/sf0.001", "meter_readings"), order=("seq",)).persist()
    try:
        scored.count()
        assert scored.rdd.getNumPartitions() <= 8
    finally:
        scored.unpersist()
