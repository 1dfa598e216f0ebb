"""Reading corpus tables and keeping intermediate tables where every executor finds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.config import work_dir
from voltscope.sources.tables import table_path

#: What separates words in every operator of this package: the space and the ASCII controls from tab to return.
BLANKS = "\\x20\\x09-\\x0D"
WORD = f"[^{BLANKS}]+"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back.

    Cuts the lineage: a lost executor costs a reread of files, not a rerun of
    the steps before them, and ids drawn at random stay as they were drawn.
    """
    path = f"{work_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it any number of times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{BLANKS}]+"), "")
