"""Replay a stored table as an ordered stream source.

A topic delivers records in arrival order.  To run the streaming jobs over a
stored table (backfills, restart drills), the table is written as a folder of
Parquet files, one file set per slice of ``seq``, appended one slice at a
time so that the file source's modification-time order is the seq order.
A job started after each slice takes it as one micro-batch, read by many tasks;
where slices are single files, ``maxFilesPerTrigger`` does so in one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seq_bounds(df: DataFrame, slices: int, order: str = "seq") -> list[int]:
    """Upper seq bounds of ``slices`` nearly equal slices (one small aggregate)."""
    if slices < 1:
        raise ValueError("slices must be at least 1")
    lo_hi = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    if lo_hi["lo"] is None:
        return []
    lo, hi = int(lo_hi["lo"]), int(lo_hi["hi"])
    step = max(1, -(-(hi - lo + 1) // slices))
    return [min(hi, lo + step * (i + 1) - 1) for i in range(slices) if lo + step * i <= hi]


def write_slices(df: DataFrame, path: str, bounds: list[int], start: int = 0, stop: int | None = None,
                 order: str = "seq", files: int = 1) -> None:
    """Append slices ``start`` to ``stop`` of ``df`` (by the given seq bounds) in order, each as up to ``files`` files."""
    stop = len(bounds) if stop is None else stop
    for i in range(start, stop):
        lower = bounds[i - 1] if i > 0 else None
        part = df.filter(F.col(order) <= bounds[i])
        if lower is not None:
            part = part.filter(F.col(order) > lower)
        dealt = part.coalesce(1) if files == 1 else part.repartitionByRange(files, order)
        dealt.sortWithinPartitions(order).write.mode("append").parquet(path)
