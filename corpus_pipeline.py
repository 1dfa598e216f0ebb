"""The training-corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder) and returns the documents it leaves; the
last returns their ids.  Between stages the documents are stored, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.llm.bpe import default_vocabulary, encode_and_decode
from voltscope.llm.line_copies import without_copied_lines
from voltscope.llm.near_duplicates import keep_one_of_each
from voltscope.llm.quality_rules import keep_good
from voltscope.llm.source_mixing import mix
from voltscope.llm.tables import read_corpus_table, saved


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines copied from other places out of the texts."""
    return without_copied_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that the sources come near their target weights."""
    return mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts and decode the ids again, as a training run would see them."""
    return encode_and_decode(docs, default_vocabulary()).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality_rules", quality),
    ("line_dedup", lines),
    ("near_duplicates", near_duplicates),
    ("source_mixing", mixture),
    ("bpe", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_corpus_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
