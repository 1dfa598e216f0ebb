"""Per-meter voltage baselines: cumulative, last N readings and a trailing time span.

Each baseline adds ``n``, ``mean`` and ``stddev`` to every reading, computed
over the reading's frame within its meter, in a total order given by
``order`` (``timestamp`` then ``seq`` by default, so ties are broken by arrival).

Skew.  One meter may send a large share of all readings, and a window
partitioned by meter would put all of them in one task.  Every baseline
therefore cuts each meter's history into stretches of fixed width (six hours,
or a million arrivals) and windows within a stretch.  What a stretch needs from
the ones before it enters as extra first rows:

* cumulative: one row with the totals of all earlier stretches;
* last N: the ``N - 1`` readings before the stretch;
* trailing span: the readings of the last span before the stretch.

The plan is the same for every meter and every size, needs no join with the
readings and starts no job before the result is asked for.
"""

from __future__ import annotations

import re

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltscope.functions.stats import mean_of, stddev_of

# Width of a stretch: microseconds of reading time, or steps of a number such as seq.
TIME_WIDTH = 6 * 3_600_000_000
NUMBER_WIDTH = 1_000_000
# Stretches of a saved state and of readings without a position: before all others.
_STATE, _UNPLACED = -(2**63), -(2**63) + 1


def stretch_of(df: DataFrame, column: str, width: int | None = None) -> Column:
    """The number of the stretch a reading lies in, by its time or number in ``column``."""
    if isinstance(df.schema[column].dataType, (T.TimestampType, T.TimestampNTZType)):
        position, usual = F.unix_micros(F.col(column).cast("timestamp")), TIME_WIDTH
    else:
        position, usual = F.col(column).cast("long"), NUMBER_WIDTH
    return F.coalesce(F.floor(position / F.lit(width or usual)), F.lit(_UNPLACED)).cast("long")


def arrival_width(df: DataFrame, column: str = "seq") -> int:
    """How wide stretches of ``column`` must be to hold some ``NUMBER_WIDTH`` readings each, whatever its step.

    A topic's sequence numbers may lie thousands apart.  Starts one small aggregation.
    """
    least, most, rows = df.agg(F.min(column), F.max(column), F.count(column)).first()
    return max(1, (most - least + 1) * NUMBER_WIDTH // rows) if rows else NUMBER_WIDTH


def _with_stats(df: DataFrame, n: Column, total: Column, total_sq: Column, keep_sums: bool) -> list[Column]:
    cols = [n.cast("long").alias("n"), mean_of(n, total).alias("mean"), stddev_of(n, total, total_sq).alias("stddev")]
    if keep_sums:
        cols += [total.alias("sum"), total_sq.alias("sum_sq")]
    return cols


def cumulative_stats(
    df: DataFrame,
    key: str = "meter_id",
    value: str = "voltage",
    order: Sequence[str] = ("timestamp", "seq"),
    width: int | None = None,
    keep_sums: bool = False,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Running count, mean and population stddev of ``value`` per ``key``, current row included.

    ``initial`` (key, n, sum, sum_sq) is a saved state per key that the scan
    starts from.  It counts as a stretch before all others, so only keys with
    new readings carry it into the scan.
    """
    cols = df.columns
    x = F.col(value)
    sums = ["_w", "_xs", "_xq"]
    rows = df.select("*", stretch_of(df, order[0], width).alias("_stretch"), F.lit(1).cast("long").alias("_w"),
                     x.cast("double").alias("_xs"), (x * x).cast("double").alias("_xq"), F.lit(1).alias("_phase"))
    totals = rows.groupBy(key, "_stretch").agg(*[F.sum(c).alias(c) for c in sums])
    if initial is not None:
        totals = totals.unionByName(initial.select(
            key, F.lit(_STATE).cast("long").alias("_stretch"), F.col("n").cast("long").alias("_w"),
            F.col("sum").alias("_xs"), F.col("sum_sq").alias("_xq")))
    before = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(key, "_stretch", *[F.sum(c).over(before).alias(c) for c in sums], F.lit(0).alias("_phase"))
    rows = rows.unionByName(starts.filter(F.col("_w").isNotNull()), allowMissingColumns=True)
    frame = (Window.partitionBy(key, "_stretch").orderBy("_phase", *order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = rows.select(*cols, "_phase", *[F.sum(c).over(frame).alias(c) for c in sums]).filter(F.col("_phase") == 1)
    return out.select(*cols, *_with_stats(out, F.col("_w"), F.col("_xs"), F.col("_xq"), keep_sums))


def last_n_stats(
    df: DataFrame,
    n_last: int = 10,
    key: str = "meter_id",
    value: str = "voltage",
    order: Sequence[str] = ("timestamp", "seq"),
    width: int | None = None,
) -> DataFrame:
    """Count, mean and population stddev over each reading and the ``n_last - 1`` before it."""
    if n_last < 1:
        raise ValueError("n_last must be at least 1")
    cols = df.columns
    x = F.col(value)
    rows = df.select("*", stretch_of(df, order[0], width).alias("_stretch"), F.lit(False).alias("_earlier"))
    if n_last > 1:
        # The last readings of each stretch, then of all stretches before it: each holds one reading at least.
        newest = Window.partitionBy(key, "_stretch").orderBy(*[F.desc(c) for c in order])
        ends = (rows.select(key, "_stretch", *order, value, F.row_number().over(newest).alias("_back"))
                .filter(F.col("_back") < n_last)
                .groupBy(key, "_stretch").agg(F.sort_array(F.collect_list(F.struct(*order, value))).alias("_end")))
        before = Window.partitionBy(key).orderBy("_stretch").rowsBetween(-(n_last - 1), -1)
        earlier = F.flatten(F.collect_list("_end").over(before))
        kept = F.slice("_earlier", F.greatest(F.size("_earlier") - (n_last - 2), F.lit(1)), n_last - 1)
        leading = ends.select(key, "_stretch", earlier.alias("_earlier")).select(key, "_stretch", F.inline(kept))
        rows = rows.unionByName(leading.withColumn("_earlier", F.lit(True)), allowMissingColumns=True)
    frame = Window.partitionBy(key, "_stretch").orderBy(F.desc("_earlier"), *order).rowsBetween(-(n_last - 1), Window.currentRow)
    out = rows.select(*cols, "_earlier", F.count(F.lit(1)).over(frame).alias("_n"), F.sum(x).over(frame).alias("_s"),
                      F.sum(x * x).over(frame).alias("_q")).filter(~F.col("_earlier"))
    return out.select(*cols, *_with_stats(out, F.col("_n"), F.col("_s"), F.col("_q"), False))


# Trailing frames with at most this many readings are summed exactly, in frame
# order, from a bounded neighbourhood; larger frames use running-sum differences.
EXACT_FRAME_ROWS = 8


def _trailing_columns(rows: DataFrame, keys: Sequence[str], x: Column, span_us: int,
                      keep: Sequence[str], tie: str | None) -> DataFrame:
    """n, mean and stddev of ``x`` over [pos - span, pos] per ``keys``, at O(1) cost per row.

    * n comes from two running counts (up to pos, and before pos - span),
      both maintained incrementally, so it is exact and cheap.
    * Frames with n <= EXACT_FRAME_ROWS lie within the 2 * EXACT_FRAME_ROWS - 1
      rows around the reading; their values are collected from that bounded
      neighbourhood, filtered to the time range and summed in frame order,
      which gives the same sums as re-aggregating the frame.
    * Larger frames take differences of running sums of values centred on
      the partition's first value (small magnitudes, so the rounding error is
      far below the rules' tolerance), with NaN readings counted apart so a NaN
      affects only the frames that contain it.
    """
    k = EXACT_FRAME_ROWS
    part = Window.partitionBy(*keys)
    ordered = part.orderBy("_pos", *([tie] if tie else []))
    upto = part.orderBy("_pos").rangeBetween(Window.unboundedPreceding, 0)
    before = part.orderBy("_pos").rangeBetween(Window.unboundedPreceding, -span_us - 1)
    near = ordered.rowsBetween(-(k - 1), k - 1)

    def running(col: Column, zero) -> Column:
        return F.sum(col).over(upto) - F.coalesce(F.sum(col).over(before), F.lit(zero))

    nan = F.isnan(x)
    # In the finest order of all, so that one sort serves every window.
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    centred = rows.withColumn(
        "_centre", F.coalesce(F.first(F.when(~nan, x), ignorenulls=True).over(whole), F.lit(0.0)))
    y = F.when(nan, F.lit(0.0)).otherwise(x - F.col("_centre"))
    out = centred.select(
        *keep, "_pos", "_centre",
        running(F.lit(1).cast("long"), 0).alias("_n"),
        running(nan.cast("long"), 0).alias("_nan"),
        running(y, 0.0).alias("_sy"),
        running(y * y, 0.0).alias("_qy"),
        F.collect_list(F.struct(F.col("_pos").alias("p"), x.alias("v"))).over(near).alias("_near"),
    )
    lo = F.col("_pos") - F.lit(span_us)
    inside = F.filter("_near", lambda e: e["p"].eqNullSafe(F.col("_pos")) | ((e["p"] >= lo) & (e["p"] <= F.col("_pos"))))
    exact_s = F.aggregate(inside, F.lit(0.0), lambda acc, e: acc + e["v"])
    exact_q = F.aggregate(inside, F.lit(0.0), lambda acc, e: acc + e["v"] * e["v"])
    small = F.col("_n") <= k
    n = F.col("_n").cast("double")
    mean_y = F.col("_sy") / n
    big_mean = F.when(F.col("_nan") > 0, F.lit(float("nan"))).otherwise(F.col("_centre") + mean_y)
    big_var = F.when(F.col("_nan") > 0, F.lit(float("nan"))).otherwise(F.col("_qy") / n - mean_y * mean_y)
    small_mean = exact_s / n
    small_var = exact_q / n - small_mean * small_mean
    mean = F.when(small, small_mean).otherwise(big_mean)
    var = F.when(small, small_var).otherwise(big_var)
    return out.select(
        *keep,
        F.col("_n").alias("n"),
        mean.alias("mean"),
        F.when((var > 0) & ~F.isnan(var), F.sqrt(var)).otherwise(F.lit(0.0)).alias("stddev"),
    )


def trailing_time_stats(
    df: DataFrame,
    span: str = "5 minutes",
    key: str = "meter_id",
    value: str = "voltage",
    time_col: str = "timestamp",
    width: int | None = None,
    tie: str | None = "seq",
) -> DataFrame:
    """Count, mean and population stddev over readings with time in [t - span, t].

    The cost of a row does not depend on how many readings its frame holds
    (see :func:`_trailing_columns`).  Stretches are at least one span wide, so
    a frame reaches back into the stretch before and no further.
    """
    cols = df.columns
    span_us = span_micros(span)
    width = max(width or TIME_WIDTH, span_us)
    tie = tie if tie in cols else None
    rows = df.select("*", F.unix_micros(F.col(time_col).cast("timestamp")).alias("_pos"),
                     stretch_of(df, time_col, width).alias("_own"))
    needed_next = F.col("_pos") >= (F.col("_own") + 1) * F.lit(width) - span_us
    stretches = F.when(needed_next, F.array("_own", F.col("_own") + 1)).otherwise(F.array("_own"))
    rows = rows.select("*", F.explode(stretches).alias("_stretch"))
    out = _trailing_columns(rows, [key, "_stretch"], F.col(value), span_us, [*cols, "_own", "_stretch"], tie)
    return out.filter(F.col("_own") == F.col("_stretch")).select(*cols, "n", "mean", "stddev")


_UNIT_MICROS = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
    "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
}


def span_micros(span: str) -> int:
    """Length of a span such as '5 minutes' or '7 days' in microseconds."""
    match = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", span.lower())
    if not match or match.group(2) not in _UNIT_MICROS:
        raise ValueError(f"unsupported span {span!r}")
    return int(match.group(1)) * _UNIT_MICROS[match.group(2)]


def meter_state(df: DataFrame, key: str = "meter_id", value: str = "voltage") -> DataFrame:
    """Per-meter state after all readings: n, sum, sum_sq, mean, stddev (order-free).

    A plain aggregation: partial sums are combined map-side, so a hot meter
    costs one row per task in the shuffle.
    """
    x = F.col(value)
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sum"), F.sum(x * x).alias("sum_sq")
    )
    n, s, q = F.col("n"), F.col("sum"), F.col("sum_sq")
    return agg.select(key, n, s, q, mean_of(n, s).alias("mean"), stddev_of(n, s, q).alias("stddev"))
