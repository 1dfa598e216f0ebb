"""Quality rules as a short-circuit cascade.

Each rule is one boolean expression over the text, true where the document
fails.  The rules are tried in turn and the first failure settles the verdict,
so what a document costs depends on the order.  The order is found from the
data: every rule is timed and counted over a sample, and the rules then run by
descending rejections per second.  The order changes the cost only; a document
is kept exactly when it fails no rule.

Everything is a built-in expression; no Python runs on the executors.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.llm.tables import BLANKS, WORD, let, read_corpus_table, words_of

SYMBOLS = "[#*$%&|<>]"
SAMPLE_ROWS = 2_000


class Rule(NamedTuple):
    name: str
    fails: Column


class Measured(NamedTuple):
    rule: Rule
    seconds: float
    rejected: int


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS)).cast("long")


def _worded_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    return let(_worded_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _covered_by_repeats(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice.

    Windows are sorted with their positions, so equal ones are neighbours: the
    cost is n log n for a text of n words, however repetitive it is.
    """
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    starts = F.sequence(F.lit(0), F.size(words) - 3)

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(ordered: Column) -> Column:
            same = lambda x, k: (F.get(ordered, k)["h"] == x["h"])
            twice = F.filter(ordered, lambda x, k: F.coalesce(same(x, k - 1), F.lit(False)) | F.coalesce(same(x, k + 1), F.lit(False)))
            return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(placed, positions))

    return F.when(F.size(words) < 4, 0).otherwise(let(F.transform(starts, window), covered)).cast("long")


def base_measures(text: Column) -> Column:
    """A struct of the counts the base rule needs, each word list built once."""
    return let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _covered_by_repeats(words).alias("n_repeat_words"),
        ),
    )


def base_fails(measures: Column) -> Column:
    """Under 50 words, or more than half of the words in repeated three-word windows."""
    return (measures["n_words"] < 50) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])


def style_rules(text: Column, n_words: Column, word_chars: Column, n_symbols: Column) -> list[Rule]:
    """Rules on the look of a text; each leaves a wide margin to ordinary prose.

    The counts may be columns at hand or expressions over the text.
    """
    return [
        Rule("symbols", 10 * n_symbols > n_words),
        Rule("exclamations", 2 * F.regexp_count(text, F.lit("!")) > n_words),
        Rule("word_length", (word_chars < 2 * n_words) | (word_chars > 15 * n_words)),
        Rule("repeated_lines", let(_worded_lines(text), lambda lines: 2 * F.size(F.array_distinct(lines)) < F.size(lines))),
    ]


def text_rules(text: Column) -> list[Rule]:
    """Every rule as an expression over the text alone."""
    n_words = F.regexp_count(text, F.lit(WORD))
    word_chars = F.length(F.array_join(words_of(text), ""))
    return [*style_rules(text, n_words, word_chars, symbol_count(text)), Rule("length_and_repetition", let(base_measures(text), base_fails))]


def measure(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> list[Measured]:
    """Time each rule and count its rejections over about ``sample_rows`` random documents."""
    rows = docs.count()
    sample = docs.sample(min(1.0, sample_rows / max(rows, 1)), seed).persist()
    try:
        sample.count()
        found = []
        for rule in rules:
            began = time.monotonic()
            rejected = sample.agg(F.count_if(rule.fails)).first()[0]
            found.append(Measured(rule, time.monotonic() - began, rejected))
        return found
    finally:
        sample.unpersist()


def by_rejection_per_cost(measured: Sequence[Measured]) -> list[Rule]:
    return [m.rule for m in sorted(measured, key=lambda m: -m.rejected / max(m.seconds, 1e-6))]


def first_failure(rules: Sequence[Rule]) -> Column:
    """The name of the first rule a row fails, null if it passes all; later rules are not evaluated."""
    return reduce(lambda rest, rule: F.when(rule.fails, F.lit(rule.name)).otherwise(rest), reversed(rules), F.lit(None).cast("string"))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass every rule, all columns unchanged.

    A null text counts as empty and is rejected, as is any text under 50
    words.  Equal rows get equal verdicts; an empty table stays empty.
    """
    rules = text_rules(F.coalesce(F.col(text), F.lit("")))
    return docs.where(first_failure(by_rejection_per_cost(measure(docs.select(text), rules))).isNull())


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document, one row per input row.

    Columns of ``docs`` other than doc_id and text take no part, whatever
    their names.  Null texts count as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    order = [rule.name for rule in by_rejection_per_cost(measure(docs.select("text"), text_rules(text)))]
    counted = (
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", "text", base_measures(F.col("text")).alias("m"), symbol_count(F.col("text")).alias("n_symbols"))
        .select("doc_id", "text", "m.*", "n_symbols", repeated_lines(F.col("text")).alias("n_dup_lines"), base_fails(F.col("m")).alias("base_failed"))
    )
    rules = [
        *style_rules(F.col("text"), F.col("n_words"), F.col("word_chars"), F.col("n_symbols")),
        Rule("length_and_repetition", F.col("base_failed")),
    ]
    verdict = first_failure(sorted(rules, key=lambda rule: order.index(rule.name)))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", verdict.isNull().alias("kept")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the keep verdict for the whole documents table."""
    return quality_report(read_corpus_table(spark, folder, "documents"))
