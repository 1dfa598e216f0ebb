"""Time-bucketed archives.

* anomaly JSON lines under ``hour=yyyy-MM-dd-HH`` of the reading time (UTC),
  so that replays file every line in the same folder;
* readings as Parquet under ``year=YYYY/month=MM/day=DD`` (zero-padded) of
  the reading time, with a bound on records per file.

Bucketing uses the event time, not the wall clock of the writer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltscope.functions.payload_json import SECONDS, anomaly_payload, hour_bucket

JSON_ARCHIVE_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("hour", T.StringType())])
DEFAULT_RECORDS_PER_FILE = 1_000_000

# Written in place of a record that cannot be encoded, so that no row is lost silently.
ENCODING_ERROR = '{"error":"anomaly record could not be encoded"}'


def json_lines(anomalies: DataFrame, time_format: str = SECONDS) -> DataFrame:
    """(hour, value) lines of anomaly records; an error object where a record cannot be encoded."""
    ts = F.col("original_event.timestamp")
    value = F.coalesce(anomaly_payload(time_format=time_format), F.lit(ENCODING_ERROR))
    return anomalies.select(F.coalesce(hour_bucket(ts), F.lit("unknown")).alias("hour"), value.alias("value"))


def write_json_hourly(lines: DataFrame, path: str, mode: str = "append") -> None:
    lines.select("value", "hour").write.mode(mode).partitionBy("hour").text(path)


def read_json_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(JSON_ARCHIVE_SCHEMA).text(path).select("hour", "value")


def day_parts(ts: Column) -> list[Column]:
    return [
        F.date_format(ts, "yyyy").alias("year"),
        F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"),
    ]


def with_day_parts(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    return df.select("*", *day_parts(F.col(time_col)))


def write_daily_parquet(df: DataFrame, path: str, time_col: str = "timestamp",
                        records_per_file: int = DEFAULT_RECORDS_PER_FILE, mode: str = "append") -> None:
    """Parquet under year=/month=/day= of ``time_col``; rows of one day are clustered before writing.

    Adaptive execution deals a large day out to several tasks and joins small ones.
    """
    parts = with_day_parts(df, time_col)
    (parts.hint("rebalance", "year", "month", "day")
     .write.mode(mode).option("maxRecordsPerFile", str(records_per_file))
     .partitionBy("year", "month", "day").parquet(path))


def read_daily_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The archive with year, month and day as integers from the folder names."""
    df = spark.read.parquet(path)
    return df.select(*[c for c in df.columns if c not in ("year", "month", "day")],
                     F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
