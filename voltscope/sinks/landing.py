"""Append rows to a table once, however often the job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltscope.sinks.upsert import table_exists


def land_once(rows: DataFrame, table: str, key: str = "seq") -> None:
    """Append to the Parquet folder ``table`` the rows whose ``key`` it does not hold yet.

    Spark publishes the new files together at the end, so an interrupted run adds
    nothing and can be repeated.  Runs must not overlap.
    """
    spark = rows.sparkSession
    if table_exists(spark, table):
        landed = spark.read.schema(rows.schema).parquet(table)
        rows = rows.join(landed.select(key), key, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(table)
