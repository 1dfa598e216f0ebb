"""Score texts by a language model that is trained on the corpus itself.

1. Word counts of all training texts are added up by language.
2. The most frequent words, a bounded number, go to every task with their
   counts.  Tables of which subword follows which, from all different words of the
   corpus, spell every other word.
3. Every text is coded once, as numbers of words and the subwords of those not listed.
4. A causal self-attention model (:mod:`voltscope.llm.attention_model`) learns to
   weigh these guesses by context.  It starts from a bounded sample; then every task
   goes on from there with all of its training texts, and the models are
   averaged.
5. Every word of every text is scored once, in overlapping windows.

The smoothed word frequencies that the model is compared with are exact: words
outside the bounded list get their counts by a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltscope.llm.attention_model import Stream, Trainer, flat, log_probabilities, new_parameters, unflat, word_vectors
from voltscope.llm.tables import read_corpus_table, saved
from voltscope.llm.text_arrays import row_slices, text_slices, word_bounds

#: Words that every task knows, and the most bytes of one.
LISTED_WORDS, LISTED_BYTES = 1 << 17, 64
LANGUAGES = 7
#: Subword ids with a class of their own; class 0 stands for a word's edges, the last for all other ids.
CLASSES = 512
SAMPLE_TEXTS, SAMPLE_CHARS, SAMPLE_ROUNDS = 512, 20_000, 2
#: The end mark is stored as a blank, which no word is.
END = " "
#: How unlikely the end mark is, as a logarithm, where no training text has one.
_FAR = 30.0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_BYTES = np.ones(256, dtype=bool)
_WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _subwords(path: str, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, one after the other, and where each word's begin (one more entry than words).

    All words are encoded as one text: no word holds a space, so an id that starts with one starts a
    word.  Where an id reaches across a space, there are fewer of those, and each word is encoded alone.
    """
    encode = lambda texts: [text.ids for text in _tokenizer(path).encode_batch_fast(texts, add_special_tokens=False)]
    ids = np.array(encode([f" {' '.join(words)}"])[0] if words else [], np.int64)
    starts = np.flatnonzero(_opening(path)[ids])
    if len(starts) == len(words):
        return ids, np.append(starts, len(ids))
    found = encode([f" {word}" for word in words])
    return np.array([i for ids in found for i in ids], np.int64), np.cumsum([0, *map(len, found)])


@cache
def _opening(path: str) -> np.ndarray:
    """Which ids start with a space."""
    vocabulary = _tokenizer(path).get_vocab()
    opening = np.zeros(max(vocabulary.values()) + 1, bool)
    opening[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
    return opening


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of texts laid end to end, A-Z as a-z, and per text the number of its first word."""
    starts, ends, first = word_bounds(data, offsets)
    places = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(_LOWER[data[_WORD_BYTES[data]]])]), first


class Spelling:
    """How likely the subwords of a word follow each other, for several parts of the corpus."""

    def __init__(self, path: str, classes: np.ndarray) -> None:
        self.path, self.classes = path, classes

    def pairs(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The classes of the ids, the class before each, and each word's last class."""
        own = self.classes[ids]
        before = np.concatenate([[0], own[:-1]])
        before[starts[:-1]] = 0
        return own, before, own[starts[1:] - 1]

    def learn(self, follows: np.ndarray, others: np.ndarray) -> None:
        """Take counts of class pairs (part, before, class) and of all ids."""
        overall = follows[0].sum(axis=0) + 0.1
        smoothed = follows + 2 * overall / overall.sum()
        self.follows = np.log(smoothed / smoothed.sum(axis=2, keepdims=True)).astype(np.float32)
        rare = (others + 0.1) * (self.classes == CLASSES - 1)
        self.within = np.where(rare > 0, np.log(np.maximum(rare, 1e-9) / rare.sum()), 0).astype(np.float32)

    def log_probabilities(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        own, before, last = self.pairs(ids, starts)
        steps = self.follows[:, before, own] + self.within[ids]
        return (np.add.reduceat(steps, starts[:-1], axis=1) + self.follows[:, last, 0]).T


class Lexicon:
    """What every task knows of words: the listed ones with their counts, and how to spell the others.

    Row 0 of the list is the end mark.  ``counts`` has a column for the whole
    corpus and one for each language.
    """

    def __init__(self, path: str, words: pa.Array, counts: np.ndarray, totals: np.ndarray) -> None:
        self.path, self.words, self.counts, self.totals = path, words, counts, totals
        ids, starts = _subwords(path, words.to_pylist()[1:])
        often = np.bincount(ids, np.repeat(counts[1:, 0], np.diff(starts)), _tokenizer(path).get_vocab_size())
        classes = np.full(len(often), CLASSES - 1)
        classes[np.argsort(-often, kind="stable")[: CLASSES - 2]] = np.arange(1, CLASSES - 1)
        self.spelling, self.ids, self.starts = Spelling(path, classes), ids, starts

    def _listed(self, less: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        with np.errstate(divide="ignore"):
            frequencies = np.log(np.maximum(self.counts - less, 0) / np.maximum(self.totals, 1)).astype(np.float32)
        spelled = np.full(self.counts.shape, -np.inf, np.float32)
        spelled[0] = -_FAR
        if len(self.starts) > 1:
            spelled[1:] = self.spelling.log_probabilities(self.ids, self.starts)
        ids = np.concatenate([[0], self.spelling.classes[self.ids]])
        return ids, np.concatenate([[0], self.starts + 1]), *_scaled(np.hstack([frequencies, spelled]))

    @cached_property
    def listed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        return self._listed(0)

    @cached_property
    def listed_without_one(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As if the occurrence at hand had not been counted: in training every word would else seem known."""
        return self._listed(1)

    def coded(self, words: pa.Array, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Numbers for the words of some texts, and the subword ids and the words that are not listed.

        A listed word has its place in the list.  Any other has -1, -2 and so on: where, among
        such words of its text, it came first.  Ids are given for each of them, the last one inverted.
        """
        coded = words.dictionary_encode()
        place = pc.index_in(coded.dictionary, self.words)
        new = np.flatnonzero(pc.is_null(place).to_numpy(zero_copy_only=False))
        spelled, starts = _subwords(self.path, coded.dictionary.take(new).to_pylist())
        spelled[starts[1:] - 1] ^= -1
        codes = coded.indices.to_numpy()
        numbers = place.fill_null(-1).to_numpy()[codes]
        at = np.flatnonzero(numbers < 0)
        text = np.searchsorted(first, at, side="right") - 1
        _, earliest, same = np.unique(text * len(coded.dictionary) + codes[at], return_index=True, return_inverse=True)
        numbers[at] = np.searchsorted(at, first)[text] - earliest[same] - 1
        lists = pa.ListArray.from_arrays(starts.astype(np.int32), spelled.astype(np.int32))
        return numbers, lists.take(np.searchsorted(new, codes[at])), words.take(at)

    def streams(self, batch: pa.RecordBatch, training: bool = False) -> Iterator[tuple[int, Stream, np.ndarray]]:
        """Coded texts as streams: the first row of each, the stream, and the places of its texts' end marks."""
        ids, starts, best, guesses = self.listed_without_one if training else self.listed
        (words, first), (spelled, spelled_first) = _numbers(batch.column("words")), _numbers(batch.column("spelled"))
        for row, end in row_slices(np.cumsum([0, *batch.column("n_bytes").to_pylist()])):
            number = words[first[row] : first[end]].astype(np.int64)
            lengths = np.diff(first[row : end + 1])
            own = spelled[spelled_first[row] : spelled_first[end]].astype(np.int64)
            last = np.flatnonzero(own < 0)
            listed = number >= 0
            if len(last):
                own[last] ^= -1
                own_starts = np.concatenate([[0], last + 1])
                before = np.searchsorted(last, spelled_first[row:end] - spelled_first[row])
                number = np.where(listed, number, len(self.words) - 1 + np.repeat(before, lengths) - number)
                logs = self.spelling.log_probabilities(own, own_starts)
                more = _scaled(np.hstack([np.full(logs.shape, -np.inf, np.float32), logs]))
                tables = np.concatenate([ids, self.spelling.classes[own]]), np.concatenate([starts, starts[-1] + own_starts[1:]]), np.concatenate([best, more[0]]), np.concatenate([guesses, more[1]])
            else:
                tables = ids, starts, best, guesses
            ends = np.cumsum(lengths + 1) - lengths - 1
            stream = np.zeros(len(number) + len(ends), np.int64)
            inside = np.ones(len(stream), bool)
            inside[ends] = False
            stream[inside] = number
            yield row, Stream(stream, np.cumsum(~inside), *tables), ends


def _binary(numbers: np.ndarray, first: np.ndarray) -> pa.Array:
    """Per row the numbers from its first one on, as bytes."""
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((first * 4).astype(np.int32)), pa.py_buffer(numbers.astype(np.int32))])


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`_binary` joined: all numbers, and where each row's begin."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.int32), offsets // 4


def _scaled(logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    best = logs.max(axis=1)
    return best, np.exp(logs - best[:, None])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            for _, data, offsets in text_slices(batch.column("text").filter(pc.equal(langs.indices, code))):
                found = _words(data, offsets)[0].value_counts()
                words = pa.concat_arrays([found.field("values"), pa.array([END])])
                counts = pa.concat_arrays([found.field("counts"), pa.array([len(offsets) - 1], pa.int64())])
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(words)), words, counts], names=["lang", "word", "occurrences"])


def _lexicon(counts: DataFrame, path: str) -> Lexicon:
    """The listed words, and the spelling of all different words of ``counts`` (lang, word, occurrences)."""
    totals = counts.groupBy("lang").agg(F.sum("occurrences").alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES).collect()
    columns = [F.sum("occurrences"), *[F.coalesce(F.sum(F.when(F.col("lang") == row.lang, F.col("occurrences"))), F.lit(0)) for row in totals]]
    listed = (
        counts.where((F.octet_length("word") <= LISTED_BYTES) & (F.col("word") != END)).groupBy("word").agg(*[c.alias(f"n{i}") for i, c in enumerate(columns)])
        .orderBy(F.desc("n0"), "word").limit(LISTED_WORDS).toArrow()
    )
    ends = counts.where(F.col("word") == END).agg(*[F.coalesce(c, F.lit(0)) for c in columns]).first()
    every = counts.agg(*[F.coalesce(c, F.lit(0)) for c in columns]).first()
    numbers = np.stack([listed.column(f"n{i}").to_numpy() for i in range(len(columns))], axis=1).astype(np.float64)
    words = pa.concat_arrays([pa.array([END]), *listed.column("word").chunks]) if listed.num_rows else pa.array([END])
    lexicon = Lexicon(path, words, np.vstack([[list(ends)], numbers]), np.array(every, np.float64))

    spelling, parts = lexicon.spelling, {row.lang: i for i, row in enumerate(totals, 1)}

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        follows, others = np.zeros((len(parts) + 1, CLASSES * CLASSES), np.int64), np.zeros(len(spelling.classes), np.int64)
        for batch in batches:
            ids, starts = _subwords(path, batch.column("word").to_pylist())
            own, before, last = spelling.pairs(ids, starts)
            others += np.bincount(ids, minlength=len(others))
            part = np.array([parts.get(lang, 0) for lang in batch.column("lang").to_pylist()])
            np.add.at(follows, (np.repeat(part, np.diff(starts)), before * CLASSES + own), 1)
            np.add.at(follows, (part, last * CLASSES), 1)
        for number, found in enumerate([*follows, others]):
            keys = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), number)), pa.array(keys), pa.array(found[keys])], names=["part", "key", "times"])

    spelled = counts.where(F.col("word") != END).select("lang", "word").mapInArrow(follow, "part long, key long, times long")
    pairs = spelled.groupBy("part", "key").agg(F.sum("times").alias("times")).toArrow()
    part, key, times = (pairs.column(c).to_numpy() for c in ("part", "key", "times"))
    follows, others = np.zeros((len(parts) + 1, CLASSES * CLASSES)), np.zeros(len(spelling.classes))
    inner = part <= len(parts)
    follows[part[inner], key[inner]] = times[inner]
    others[key[~inner]] = times[~inner]
    follows[0] = follows.sum(axis=0)
    spelling.learn(follows.reshape(-1, CLASSES, CLASSES), others)
    return lexicon


def _code(batches: Iterator[pa.RecordBatch], lexicon) -> Iterator[pa.RecordBatch]:
    """Texts as numbers, once for both learning and scoring, and the words that are not listed."""
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            words, first = _words(data, offsets)
            numbers, spelled, others = lexicon.value.coded(words, first)
            others_first = np.concatenate([[0], np.cumsum(numbers < 0)])[first]
            columns = [
                batch.column("row_id").slice(row, len(first) - 1), pa.array(np.diff(offsets)), _binary(numbers, first),
                _binary(spelled.flatten().to_numpy(), spelled.offsets.to_numpy()[others_first]), pa.ListArray.from_arrays(others_first.astype(np.int32), others),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["row_id", "n_bytes", "words", "spelled", "others"])


def _train(texts: DataFrame, lexicon, start: dict[str, np.ndarray], rounds: int, rate: float) -> dict[str, np.ndarray]:
    """Each task learns from its own texts, beginning with ``start``; the average of the models by the windows they saw."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(start, rate)
        for batch in batches:
            for _ in range(rounds):
                for _, stream, _ in lexicon.value.streams(batch, training=True):
                    trainer.learn(stream)
        yield average([(flat(trainer.parameters).astype(np.float64) * trainer.windows, trainer.windows)])

    def average(models: list[tuple[np.ndarray, int]]) -> pa.RecordBatch:
        total = sum((values for values, _ in models), np.zeros(len(flat(start))))
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([sum(n for _, n in models)], pa.int64())], names=["total", "windows"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, windows = np.zeros(len(flat(start))), 0
        for batch in batches:
            for values, n in zip(batch.column("total"), batch.column("windows"), strict=True):
                total, windows = total + np.frombuffer(values.as_py()), windows + n.as_py()
        yield average([(total, windows)])

    schema = "total binary, windows long"
    models = texts.select("n_bytes", "words", "spelled").mapInArrow(learn, schema).repartition(8).mapInArrow(add_up, schema).collect()
    windows = sum(row.windows for row in models)
    return unflat(sum(np.frombuffer(row.total) for row in models) / windows, start) if windows else start


def _score(batches: Iterator[pa.RecordBatch], lexicon, parameters: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Per text its length, the model's score, what the listed words add to the base score, and how many those are."""
    known = lexicon.value.counts[:, 0]
    worth = np.log10(known + 1)
    vectors = word_vectors(parameters, *lexicon.value.listed[:2])
    for batch in batches:
        for row, stream, ends in lexicon.value.streams(batch):
            scores = np.add.reduceat(log_probabilities(parameters, stream, vectors).astype(np.float64), ends) / np.log(10)
            places = np.where(stream.words < len(known), stream.words, -1)
            columns = [
                batch.column("row_id").slice(row, len(ends)), pa.array(np.diff(np.append(ends, len(places)))), pa.array(scores),
                pa.array(np.add.reduceat(np.where(places < 0, 0, worth[places]), ends)),
                pa.array(np.add.reduceat((places > 0).astype(np.int64), ends) + (known[0] > 0)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["row_id", "n_tokens", "score", "listed", "n_listed"])


def language_scores(docs: DataFrame, held_out: Column, vocabulary: str | None = None) -> DataFrame:
    """Score every text by a model that learned from those that are not ``held_out``.

    ``docs`` has doc_id, text and lang; other columns take no part.  Returned per
    row: doc_id, held_out, n_tokens (its words and the end), n_known (those seen in
    training), train_tokens, base_score (log10 probability by word frequencies,
    one added to each) and score (log10 probability by the model).

    A-Z count as a-z.  Null texts count as empty and have one token, the end.
    A null ``held_out`` counts as false, a null language as a language.  If
    nothing is left to learn from, the untrained model scores.
    """
    path = vocabulary or default_vocabulary()
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where("not held_out")
    counts = saved(training.select("lang", "text").mapInArrow(_word_counts, "lang string, word string, occurrences long").groupBy("lang", "word").agg(F.sum("occurrences").alias("occurrences")), "language_scores")
    lexicon = _lexicon(counts, path)
    parts = lexicon.counts.shape[1]
    shared = spark.sparkContext.broadcast(lexicon)
    numbered = rows.withColumn("row_id", F.struct("doc_id", "held_out", F.monotonically_increasing_id().alias("number")))
    kind = numbered.schema["row_id"].dataType.simpleString()
    code = lambda texts: texts.select("row_id", "text").mapInArrow(partial(_code, lexicon=shared), f"row_id {kind}, n_bytes long, words binary, spelled binary, others array<string>")
    coded = saved(code(numbered), "language_scores")
    sample = numbered.where("not held_out").select("row_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"), F.xxhash64("doc_id").alias("draw")).orderBy("draw", "text").limit(SAMPLE_TEXTS)
    first = _train(code(sample.coalesce(1)), shared, new_parameters(CLASSES, 2 * parts), SAMPLE_ROUNDS, 0.01)
    parameters = _train(coded.where("not row_id.held_out"), shared, first, 1, 0.001)

    schema = f"row_id {kind}, n_tokens long, score double, listed double, n_listed long"
    scored = saved(coded.select("row_id", "n_bytes", "words", "spelled").mapInArrow(partial(_score, lexicon=shared, parameters=parameters), schema), "language_scores")
    whole = counts.groupBy("word").agg(F.sum("occurrences").alias("c"))
    other = coded.select(F.col("row_id.number").alias("number"), F.explode("others").alias("word")).join(whole, "word", "left")
    added = other.groupBy("number").agg(F.sum(F.log10(F.coalesce("c", F.lit(0)) + 1)).alias("more"), F.count("c").alias("n_more"))
    size = counts.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("n"), F.countDistinct("word").alias("v")).first()
    return scored.join(added, F.col("row_id.number") == F.col("number"), "left").select(
        "row_id.doc_id",
        "row_id.held_out",
        "n_tokens",
        (F.col("n_listed") + F.coalesce("n_more", F.lit(0))).alias("n_known"),
        F.lit(size.n).cast("long").alias("train_tokens"),
        (F.col("listed") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(size.n + size.v + 1)))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole documents table; a seventh of it, by a checksum of the id, is held out."""
    docs = read_corpus_table(spark, folder, "documents")
    return language_scores(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
