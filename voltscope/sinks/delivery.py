"""Deliver rows to a sink with retries, then dead-letter what could not be delivered.

A failed write is retried three times with exponential backoff starting at
100 ms and capped at 30 s.  When every attempt fails, the rows are written to
a dead-letter folder with the error text, so nothing is dropped.  The write
itself stays a distributed Spark write; only the retry loop runs on the
driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETRIES = 3
INITIAL_BACKOFF_S = 0.1
MAX_BACKOFF_S = 30.0


def backoff_delays(retries: int = RETRIES, initial: float = INITIAL_BACKOFF_S, cap: float = MAX_BACKOFF_S) -> list[float]:
    return [min(cap, initial * (2 ** i)) for i in range(retries)]


def deliver(rows: DataFrame, write: Callable[[DataFrame], None], dead_letter_path: str,
            retries: int = RETRIES, initial: float = INITIAL_BACKOFF_S, cap: float = MAX_BACKOFF_S,
            sleep: Callable[[float], None] = time.sleep) -> dict:
    """Try ``write(rows)``; retry with backoff; dead-letter the rows after the last failure.

    Returns a small report: attempts made, whether the rows were delivered
    and the last error text.
    """
    delays = backoff_delays(retries, initial, cap)
    error = None
    for attempt in range(retries + 1):
        try:
            write(rows)
            return {"attempts": attempt + 1, "delivered": True, "error": None}
        except Exception as exc:  # any sink failure is retried, then dead-lettered
            error = f"{type(exc).__name__}: {exc}"
            if attempt < retries:
                sleep(delays[attempt])
    (rows.withColumn("error", F.lit(error)).withColumn("attempts", F.lit(retries + 1))
     .write.mode("append").parquet(dead_letter_path))
    return {"attempts": retries + 1, "delivered": False, "error": error}
