"""Intervals of one key joined where they lie close together, in parts and in any order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltscope.operators.baselines import span_micros


def join_near(parts: DataFrame, keys: Sequence[str], pause: str, merged: Sequence[Column] = ()) -> DataFrame:
    """Join the intervals (started_at, ended_at) of each key that lie at most ``pause`` apart.

    ``merged`` are aggregates over the rows that become one.  Joining what was
    joined before with further rows gives what joining all rows at once gives.
    """
    in_order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    latest = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("started_at") - F.unix_micros(latest) > span_micros(pause)
    opened = parts.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("long"))
    run = opened.withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return run.groupBy(*keys, "run").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *merged).drop("run")
