"""Mean and population standard deviation from count, sum and sum of squares.

The detector keeps three numbers per meter.  ``mean = sum / n`` and
``variance = sum_sq / n - mean^2``; the standard deviation is the square root
of a positive variance and 0 otherwise.  Spark orders NaN above every number,
so ``NaN > 0`` is true and the guard needs an explicit NaN test: a NaN voltage
then leaves the mean NaN and the deviation 0 for the rest of the meter's life.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_of(n: Column, total: Column) -> Column:
    return total / n


def stddev_of(n: Column, total: Column, total_sq: Column) -> Column:
    mean = total / n
    variance = total_sq / n - mean * mean
    return F.when((variance > 0) & ~F.isnan(variance), F.sqrt(variance)).otherwise(F.lit(0.0))
