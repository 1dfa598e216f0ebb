"""Helpers for labelled metric series.

A series is a metric name plus its whole label map.  Maps cannot be grouped
or compared in Spark, so a series is keyed by its entries sorted by label
name, an ``array<struct<key, value>>`` that groups, hashes and sorts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def labels_key(labels: Column | str = "labels") -> Column:
    col = F.col(labels) if isinstance(labels, str) else labels
    return F.array_sort(F.map_entries(col))


def labels_without(label: str, labels: str = "labels") -> Column:
    return F.map_filter(F.col(labels), lambda k, v: k != F.lit(label))


def label(name: str, labels: str = "labels") -> Column:
    return F.col(labels).getItem(name)


def usable(value: str = "value") -> Column:
    """A sample value that is neither null nor NaN."""
    return F.col(value).isNotNull() & ~F.isnan(F.col(value))


def counter_step(prev: Column, value: Column) -> Column:
    """Increase between consecutive counter samples; after a fall (reset) the new value counts."""
    return F.when(prev.isNull(), F.lit(0.0)).when(value >= prev, value - prev).otherwise(value)


def micros(ts: str | Column) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
