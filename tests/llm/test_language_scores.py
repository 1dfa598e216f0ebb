"""The attention model's gradients and probabilities, and the scores against plain counting."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents
from voltscope.llm import attention_model as am
from voltscope.llm import language_scores as ls


def small_stream(n: int = 150) -> am.Stream:
    draw = np.random.default_rng(1)
    guesses = draw.random((9, 2)).astype(np.float32)
    ids = draw.integers(0, 6, 20)
    starts = np.array([0, 1, 3, 4, 8, 9, 12, 15, 17, 20])
    words = draw.integers(1, 9, n)
    words[[0, 5, 60, 61]] = 0
    return am.Stream(words, np.cumsum(words == 0), ids, starts, np.log(guesses.max(axis=1)), guesses / guesses.max(axis=1, keepdims=True))


def test_gradients_equal_differences():
    stream, p = small_stream(), {k: v.astype(np.float64) for k, v in am.new_parameters(6, 2).items()}
    loss = lambda p: -am.log_probabilities(p, stream)[:-1].mean()
    places, wanted, allowed = next(am._windows(stream))
    wanted[divmod(len(stream.words) - 1, am.SCORED)] = -1
    found = am.gradients(p, stream, places, wanted, allowed)
    draw = np.random.default_rng(2)
    for name, value in p.items():
        for at in draw.integers(0, value.size, 6):
            moved = []
            for step in (1e-5, -1e-5):
                changed = {**p, name: value.copy()}
                changed[name].flat[at] += step
                moved.append(loss(changed))
            assert found[name].flat[at] == pytest.approx((moved[0] - moved[1]) / 2e-5, rel=2e-2, abs=2e-6), name


def test_each_word_sees_earlier_words_of_its_text_only():
    stream, p = small_stream(), am.new_parameters(6, 2)
    whole = am.log_probabilities(p, stream)
    changed = stream._replace(words=np.where(np.arange(150) < 60, 3, stream.words), texts=stream.texts)
    assert np.allclose(am.log_probabilities(p, changed)[60:], whole[60:])
    later = stream._replace(words=np.where(np.arange(150) > 100, 3, stream.words))
    assert np.allclose(am.log_probabilities(p, later)[:100], whole[:100])


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_base_scores_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(ls, "LISTED_WORDS", 50)
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("lang", F.col("source"))
    found = ls.language_scores(docs, F.col("doc_id") % 3 == 1).collect()
    counts = Counter(w for row in rows if row[0] is None or row[0] % 3 != 1 for w in [*words_of(row[1]), None])
    total, different = sum(counts.values()), len(counts)
    expected = []
    for doc_id, text, *_ in rows:
        tokens = [*words_of(text), None]
        base = sum(math.log10((counts[t] + 1) / (total + different + 1)) for t in tokens)
        expected.append((doc_id, doc_id is not None and doc_id % 3 == 1, len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 6)))
    assert Counter((*row[:5], round(row.base_score, 6)) for row in found) == Counter(expected)
    assert all(math.isfinite(row.score) and row.score < 0 for row in found)
    assert ls.language_scores(docs.limit(0), F.lit(True)).count() == 0


def test_model_beats_word_frequencies_on_held_out_texts(spark, data_root):
    rows = ls.document_scores(spark, f"{data_root}/sf0.01").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > rows[1]


def test_model_learns_from_every_training_text(spark, monkeypatch):
    learned, train = [], ls._train
    monkeypatch.setattr(ls, "_train", lambda texts, *rest: learned.append(texts.count()) or train(texts, *rest))
    monkeypatch.setattr(ls, "SAMPLE_TEXTS", 5)
    docs = spark.range(60).selectExpr("id as doc_id", "concat('one two three ', id) as text", "'en' as lang")
    ls.language_scores(docs, F.col("doc_id") % 3 == 1)
    assert learned == [5, 40]


def test_texts_are_encoded_once_for_learning_and_scoring(spark, monkeypatch):
    read = []
    monkeypatch.setattr(ls, "_train", lambda texts, lexicon, start, *rest: read.append(set(texts.columns)) or start)
    docs = spark.range(60).selectExpr("id as doc_id", "concat('one two three ', id) as text", "'en' as lang")
    ls.language_scores(docs, F.col("doc_id") % 3 == 1)
    assert len(read) == 2 and all("words" in columns and "text" not in columns for columns in read)


def test_words_encoded_together_equal_words_encoded_alone():
    # Made-up words, some with blanks that are no word breaks here.
    words = ["one", "　", "　x", "　　x", "don't", "a\xa0", "\x1c", "12é,", "<|endoftext|>", "one", "Ġ", "'s", "\xa0", "  "]
    path = ls.default_vocabulary()
    alone = [ls._tokenizer(path).encode(f" {word}", add_special_tokens=False).ids for word in words]
    ids, starts = ls._subwords(path, words)
    assert [list(ids[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)] == alone
    assert [len(part) for part in ls._subwords(path, [])] == [0, 1]
