"""Incidents: runs of one meter's anomalies with short pauses, merged from parts in any order.

Any set of records folds into stretches (meter_id, started_at, ended_at,
anomalies, rank) whose inner pauses are short.  Folding stretches again gives
what folding all their records at once gives, so batches can be folded as
they come and a late record may lengthen an incident or join two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscope.operators.baselines import TIME_WIDTH, stretch_of
from voltscope.operators.intervals import join_near

SEVERITIES = ("INFO", "WARNING", "ERROR", "CRITICAL")
PAUSE = "5 minutes"
PARTS = "meter_id string, started_at timestamp, ended_at timestamp, anomalies long, rank int"


def _folded(parts: DataFrame, keys: list[str], pause: str) -> DataFrame:
    return join_near(parts, keys, pause, [F.sum("anomalies").alias("anomalies"), F.max("rank").alias("rank")])


def fold(parts: DataFrame, pause: str = PAUSE) -> DataFrame:
    """Join parts of incidents.

    A busy meter is folded by stretches of six hours first.  What is left of
    it is at most one part for every ``pause`` of the time it covers.
    """
    stretches = parts.withColumn("stretch", stretch_of(parts, "started_at", TIME_WIDTH))
    return _folded(_folded(stretches, ["meter_id", "stretch"], pause).drop("stretch"), ["meter_id"], pause).select("meter_id", "started_at", "ended_at", "anomalies", "rank")


def parts_of(anomalies: DataFrame) -> DataFrame:
    """Every anomaly record with a meter and a time as a part of its own."""
    rank = F.coalesce(*[F.when(F.col("severity") == name, i) for i, name in enumerate(SEVERITIES, 1)])
    event = F.col("original_event")
    return anomalies.select(
        event["meter_id"].alias("meter_id"), event["timestamp"].alias("started_at"), event["timestamp"].alias("ended_at"), F.lit(1).cast("long").alias("anomalies"), rank.alias("rank")
    ).where("meter_id is not null and started_at is not null")


def incidents(parts: DataFrame) -> DataFrame:
    """Parts as incidents, with the name of the highest severity; null if no record has a known one."""
    severity = F.element_at(F.array(*map(F.lit, SEVERITIES)), F.col("rank"))
    return parts.select("meter_id", "started_at", "ended_at", "anomalies", F.when(F.col("rank").isNotNull(), severity).alias("severity"))
