"""Whether a kind of anomaly foretells equipment failures of the same meter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltscope.operators.baselines import span_micros, stretch_of
from voltscope.operators.rules import FAILURE

NO_ANOMALY = "none"


def followed_by_failure(labelled: DataFrame, within: str = "24 hours") -> DataFrame:
    """Add ``followed``: whether the meter has a later reading classed as a failure, at most ``within`` later.

    Each meter's time is cut into stretches of that length.  Failures also count
    in the stretch before their own, so no reading looks further than one task.
    """
    span = span_micros(within)
    rows = labelled.select("*", F.unix_micros("timestamp").alias("_pos"), stretch_of(labelled, "timestamp", span).alias("_stretch"))
    failed = F.when(F.col("anomaly_type") == FAILURE, F.col("_pos"))
    rows = rows.withColumn("_failed", failed)
    ahead = rows.where("_failed is not null").select("meter_id", "_pos", "_failed", (F.col("_stretch") - 1).alias("_stretch"), F.lit(True).alias("_ahead")).distinct()
    both = rows.withColumn("_ahead", F.lit(False)).unionByName(ahead, allowMissingColumns=True)
    later = Window.partitionBy("meter_id", "_stretch").orderBy(F.desc("_pos")).rangeBetween(Window.unboundedPreceding, -1)
    wait = F.min("_failed").over(later) - F.col("_pos")
    return both.withColumn("followed", F.coalesce(wait <= span, F.lit(False))).where("not _ahead").select(*labelled.columns, "followed")


def failures_after_anomalies(labelled: DataFrame, within: str = "24 hours") -> DataFrame:
    """Per class of reading: how many there are, how many a failure follows, and how many would be by chance.

    Meters differ, so chance is each meter's own share of followed readings.
    """
    kind = F.coalesce("anomaly_type", F.lit(NO_ANOMALY))
    known = followed_by_failure(labelled.select("meter_id", "timestamp", "anomaly_type"), within)
    counts = known.groupBy("meter_id", kind.alias("anomaly_type")).agg(F.count(F.lit(1)).alias("readings"), F.count_if("followed").alias("followed"))
    meter = Window.partitionBy("meter_id")
    share = F.sum("followed").over(meter) / F.sum("readings").over(meter)
    return counts.withColumn("expected", F.col("readings") * share).groupBy("anomaly_type").agg(*[F.sum(c).alias(c) for c in ("readings", "followed", "expected")])
