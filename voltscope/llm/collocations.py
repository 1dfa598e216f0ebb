"""Phrases whose words occur together more often than apart, from counts of all phrases of up to three words.

1. Blocks of text become sorted runs of phrase counts: every word gets its rank
   in the block's vocabulary, so a phrase is one number and equal phrases are
   neighbours after sorting.
2. The runs are added up over the corpus.  A part of a phrase occurs at least as
   often as the phrase, so phrases rarer than the least count are dropped here
   and nothing that a frequent phrase needs is lost.
3. The counts form two streams, one in the order of the phrases' beginnings
   and one in that of their ends.  Merge joins walk each in step with the
   counts themselves and give a phrase the counts of its parts, and a part the
   count of the longest-lived phrase that extends it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltscope.llm.tables import read_corpus_table, saved
from voltscope.llm.text_arrays import text_slices

LEAST_COUNT = 10
SCALE = 1_000_000
#: A phrase is part of a longer one if that makes up this share of its occurrences.
ABSORBED_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000
NO_LANGUAGE = "und"
#: Ranks take 21 bits, so that three fit a number; so many different words are ranked at once.
_BITS = 21
_RANKS = 1 << _BITS
BLOCK_BYTES = 1 << 23
_PHRASES_AT_ONCE = 1 << 16
_FIRST_ROUND = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _ENDS.copy()
_GAPS[[0x20, 0x09]] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of texts laid end to end, A-Z as a-z, and the number of the piece each lies in."""
    inside = ~_GAPS[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    starts = inside & (edges[:-1] | np.concatenate([[True], ~inside[:-1]]))
    at = np.flatnonzero(starts)
    letters = _LOWER[data[inside]]
    ends = np.append(np.searchsorted(np.flatnonzero(inside), at), len(letters)).astype(np.int32)
    piece = np.cumsum(_ENDS[data] | edges[:-1])[at]
    return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(letters)]), piece


def _run(words: pa.Array, piece: np.ndarray, begins: int, ranks: int = _RANKS) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The distinct phrases of one, two and three words that begin within the first ``begins`` words, with their counts.

    A block with more than ``ranks`` different words is halved.
    """
    coded = words.dictionary_encode()
    if len(coded.dictionary) > ranks:
        half = begins // 2
        yield from _run(words[: half + 2], piece[: half + 2], half, ranks)
        yield from _run(words[half:], piece[half:], begins - half, ranks)
        return
    order = pc.sort_indices(coded.dictionary)
    vocabulary = coded.dictionary.take(order)
    rank = np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    ids = keys = rank[coded.indices.to_numpy()]
    for size in (1, 2, 3):
        if size > 1:
            keys = (keys[:-1] << _BITS) | ids[size - 1 :]
        found = keys[:begins][piece[: len(keys)][:begins] == piece[size - 1 :][:begins]]
        found.sort()
        edges = np.flatnonzero(np.diff(found, prepend=-1, append=-1))
        for start in range(0, len(edges) - 1, _PHRASES_AT_ONCE):
            at = edges[start : start + _PHRASES_AT_ONCE + 1]
            phrases = found[at[:-1]]
            parts = [vocabulary.take(pa.array((phrases >> (_BITS * i)) & (_RANKS - 1))) for i in reversed(range(size))]
            yield pc.binary_join_element_wise(*parts, " "), np.diff(at)


def _runs(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of phrase counts per language, and under the empty phrase how many words a block has."""
    held: dict[str, list] = {}

    def flush(lang: str) -> Iterator[pa.RecordBatch]:
        texts = held.pop(lang)
        offsets = np.cumsum([0, *[len(data) for data, _ in texts]])
        starts = np.concatenate([own[:-1] + start for (_, own), start in zip(texts, offsets)] + [offsets[-1:]])
        words, piece = _words(np.concatenate([data for data, _ in texts]), starts)
        if len(words):
            yield batch_of(lang, pa.array([""]), np.array([len(words)]))
            for phrases, counts in _run(words, piece, len(words)):
                yield batch_of(lang, phrases, counts)

    def batch_of(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), phrases, pa.array(counts, pa.int64())], names=["lang", "phrase", "occurrences"])

    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            own = batch.column("text").filter(pc.equal(langs.indices, code))
            for _, data, offsets in text_slices(own):
                held.setdefault(lang, []).append((data, offsets))
                if sum(len(d) for d, _ in held[lang]) >= block_bytes:
                    yield from flush(lang)
    for lang in list(held):
        yield from flush(lang)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """lang, phrase and occurrences of every phrase of up to three words that occurs ``least`` times.

    The empty phrase carries the number of all words of the language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text"))
    runs = texts.mapInArrow(partial(_runs, block_bytes=block_bytes), "lang string, phrase string, occurrences long")
    # Runs are added up once, after the shuffle: most phrases of a block are distinct already.
    # Dealt out by ranges they stay in order, so neighbours share their beginnings and compress well.
    return runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("occurrences").alias("occurrences")).where(f"occurrences >= {least} or phrase = ''")


def _cut(words: Column, at: int) -> tuple[Column, Column]:
    return F.array_join(F.slice(words, 1, at), " "), F.array_join(F.slice(words, at + 1, 3), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """Each language's ``most`` best phrases: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has lang and text; other columns take no part.  A phrase of two or
    three words occurs ``a`` times and is cut where its parts, found ``l`` and
    ``r`` times, predict it worst: score is a million times a * a / (l * r),
    rounded down.  Phrases of which half or more occurrences lie in one longer
    frequent phrase give way to it, whether or not that is returned.  ``n`` is
    the number of words of the language; a null language counts as ``und``.

    A-Z count as a-z.  Punctuation and line ends separate phrases; null texts
    and languages without frequent phrases give no rows.  Repeated rows count.
    """
    counts = saved(phrase_counts(docs, least), "collocations")
    words = F.split("phrase", " ")
    several = counts.where("phrase <> ''").select("lang", "phrase", F.col("occurrences").alias("a"), words.alias("words")).where(F.size("words") > 1)
    cuts = several.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    first, rest = (F.when(F.col("cut") == 1, one).otherwise(two) for one, two in zip(_cut(F.col("words"), 1), _cut(F.col("words"), 2), strict=True))
    cuts = cuts.select("lang", "phrase", "a", "cut", first.alias("first"), rest.alias("rest"))
    parts = counts.where("phrase <> ''").hint("merge")
    by_beginning = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("occurrences").alias("l")), ["lang", "first"])
    by_end = by_beginning.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("occurrences").alias("r")), ["lang", "rest"])

    wide = lambda column: F.col(column).cast("decimal(19,0)")
    share = by_end.select("*", (F.lit(SCALE) * wide("a") * wide("a")).cast("decimal(38,0)").alias("above"), (wide("l") * wide("r")).cast("decimal(38,0)").alias("below"))
    scored = share.select("lang", "phrase", "a", F.struct(F.expr("above div below").alias("score"), "cut", "l", "r").alias("cut"))
    best = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min("cut").alias("cut"))

    longer = cuts.where("first like '% %' or rest like '% %'").select("lang", F.when(F.col("first").contains(" "), F.col("first")).otherwise(F.col("rest")).alias("phrase"), "a")
    extended = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    kept = best.join(extended.hint("merge"), ["lang", "phrase"], "left").where(f"longest is null or 100 * longest < {ABSORBED_PERCENT} * a")
    return _best_of_each(kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), most).join(
        counts.where("phrase = ''").select("lang", F.col("occurrences").alias("n")), "lang"
    ).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _best_of_each(phrases: DataFrame, most: int) -> DataFrame:
    """Rank each language's phrases; large languages are thinned in shares before one task sees the best of each."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    dealt = phrases.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(_FIRST_ROUND)))
    rank = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    thinned = dealt.withColumn("rank", rank("lang", "share")).where(F.col("rank") <= most)
    return thinned.withColumn("rank", rank("lang").cast("long")).where(F.col("rank") <= most).drop("share")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language of the whole documents table."""
    return collocations(read_corpus_table(spark, folder, "documents"))
