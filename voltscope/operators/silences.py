"""Silences: times in which a meter sent nothing for longer than a limit.

Readings fold into presences (meter_id, started_at, ended_at), within which no
pause exceeds the limit.  The silences are what lies between a meter's
presences, and after the last one if other meters have gone on since.  A late
reading adds a presence, and so shortens, splits or removes a silence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltscope.operators.baselines import span_micros
from voltscope.operators.intervals import join_near

LIMIT = "24 hours"
PRESENCES = "meter_id string, started_at timestamp, ended_at timestamp"


def presences(readings: DataFrame, limit: str = LIMIT) -> DataFrame:
    """When each meter reported; readings without a meter or a time are no sign of life.

    Readings of the same slot of ``limit`` are never further apart than that, so
    they are reduced to the first and last time before anything is shuffled.
    """
    slot = F.floor(F.unix_micros("timestamp") / F.lit(span_micros(limit)))
    seen = readings.where("meter_id is not null and timestamp is not null").groupBy("meter_id", slot.alias("slot"))
    return fold(seen.agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at")).drop("slot"), limit)


def fold(parts: DataFrame, limit: str = LIMIT) -> DataFrame:
    """Join presences that are at most ``limit`` apart."""
    return join_near(parts, ["meter_id"], limit)


def silences(parts: DataFrame, limit: str = LIMIT) -> DataFrame:
    """One row per silence: meter_id, silent_from, and silent_until or null if it still lasts.

    A silence lasts if the newest reading of all meters came more than ``limit`` after it began.
    """
    newest = parts.agg(F.max(F.unix_micros("ended_at"))).scalar()
    following = F.lead("started_at").over(Window.partitionBy("meter_id").orderBy("started_at"))
    found = fold(parts, limit).select("meter_id", F.col("ended_at").alias("silent_from"), following.alias("silent_until"))
    return found.where(F.col("silent_until").isNotNull() | (newest - F.unix_micros("silent_from") > span_micros(limit)))
