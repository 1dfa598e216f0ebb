"""Mix sources to target weights by capped water-filling.

A mixture of a wanted size is shared among sources by weight, but no source
may be repeated more than a maximum number of epochs.  Sources whose share
would exceed that are clamped at it, and what they leave is shared again among
the others by weight, until no share is too large.  The targets are then met
with whole repetitions of every document plus one more of some documents,
drawn in a seeded order.

The seeded order gives every document a spot; a source's extra repetitions are
the documents below one cut.  Finding the cut takes a running total over the
source.  A source may hold most of the corpus, so the order is divided into
buckets: totals per bucket locate the one bucket where the target is crossed,
and only its documents are summed one by one.

Everything is a built-in expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltscope.llm.tables import WORD, read_corpus_table, saved

WEIGHTS = (5.0, 2.0, 1.0)
MIXTURE_SHARE = 1.5
MAX_EPOCHS = 2.0
#: The seeded order is divided by the top bits of the 63-bit spot.
BUCKET_BITS = 16


def source_targets(sources: DataFrame, total: float, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The words each source should give to a mixture of ``total`` words.

    ``sources`` has one row per source with its name and its size in words.
    Sources take the weights in turn, by code point, null last.  Where even all
    caps together stay under ``total``, every source gets its cap.

    Sources are filled by ascending cap per unit of weight, the order in which
    rising water would reach their caps: a source is clamped exactly when its
    cap is below its share of what the clamped ones before it leave.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_per_weight", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(float(total)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    filled = (
        sources.select("source", "source_size")
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("level", left / weight_left)
    )
    # From the first source below its cap on, all share the level found there.
    level = F.max(F.when(F.col("cap_per_weight") > F.col("level"), F.col("level"))).over(Window.partitionBy())
    return filled.withColumn("level", level).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap"))).alias("target")
    )


def seeded_spot(seed: int = 11) -> Column:
    """Where a document stands in its source's random order: 63 bits from its id and text."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def repetition_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often all its documents are taken and below which spot once more.

    ``sized`` has source, spot and size of every document.  The document at
    which the target is crossed is taken if that comes nearer to the target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    plan = targets.withColumn("whole", whole).withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
    missing = plan.select(F.col("source").alias("of"), "missing")

    bucket = F.shiftright("spot", 63 - BUCKET_BITS)
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        .join(missing, F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("before") < F.col("missing")) & (F.col("before") + F.col("words") >= F.col("missing")))
        .select("of", "missing", F.col("bucket").alias("edge"), "before")
    )
    in_order = Window.partitionBy("source").orderBy("spot").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0))
    cuts = (
        sized.join(edges, F.col("source").eqNullSafe(F.col("of")) & (bucket == F.col("edge")))
        .groupBy("source", "edge", "before", "missing", "spot").agg(F.sum("size").alias("size"))
        .withColumn("taken", 2 * (F.col("missing") - reached) >= F.col("size"))
        .groupBy(F.col("source").alias("of"))
        .agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("spot") + 1)), F.shiftleft(F.max("edge"), 63 - BUCKET_BITS)).alias("cut"))
    )
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "whole", F.coalesce("cut", F.lit(0)).alias("cut")
    )


def _sized(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return saved(docs.select("doc_id", "source", size.alias("size"), seeded_spot().alias("spot")), "document_sizes")


def _plan(sized: DataFrame) -> DataFrame:
    """The plan of the default mixture, stored so that its true size decides how it is joined."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    return saved(repetition_plan(sized, source_targets(sources, MIXTURE_SHARE * total)), "mixing_plan")


def _times() -> Column:
    return F.col("whole") + (F.col("spot") < F.col("cut")).cast("int")


def mixture_report(docs: DataFrame) -> DataFrame:
    """What the mixture takes of each document, one row per input row.

    A null text has size 0 and adds nothing; documents without a source form a
    source of their own, the last.  Rows equal in id and text are taken equally
    often.  Reruns over the same rows give the same mixture.
    """
    sized = _sized(docs)
    return sized.join(_plan(sized), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken")
    )


def mix(docs: DataFrame) -> DataFrame:
    """The mixture itself: each document as often as it is taken, all columns unchanged."""
    plan = _plan(_sized(docs))
    placed = docs.select(F.struct("*").alias("document"), "source", seeded_spot().alias("spot"))
    taken = placed.join(plan, F.col("source").eqNullSafe(F.col("of")))
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), _times()))).select("document.*")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture plan of the whole documents table."""
    return mixture_report(read_corpus_table(spark, folder, "documents"))
