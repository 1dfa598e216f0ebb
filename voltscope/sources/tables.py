"""Read the stored telemetry tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope import schemas
from voltscope.config import configure

TABLE_SCHEMAS = {
    "meter_readings": schemas.SEQ_READING,
    "reading_messages": schemas.MESSAGE,
    "anomaly_events": schemas.SEQ_ANOMALY,
    "metric_samples": schemas.METRIC_SAMPLE,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its fixed schema (column pruning and filters push down)."""
    configure(spark)
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or file glob) of Parquet files as a stream with the table's schema."""
    configure(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
