"""Phrases and their scores against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from voltscope.llm import collocations


def brute_force(rows: list[tuple], least: int, most: int) -> set[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        absorbed = {part for p, a in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * own[part]}
        scored = []
        for phrase, a in frequent.items():
            score, _, l, r = min((1_000_000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
            if phrase not in absorbed:
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        found |= {(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)}
    return found


def test_phrases_equal_plain_counting(spark):
    draw = random.Random(12)
    words = ["New", "new", "york", "city", "é", "ÀB", "the", "a\x1cb", "x-y", "日本"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", ":;"]) for _ in range(draw.randrange(60)))
    rows = [(draw.choice(["en", "en", "de", None, ""]), text()) for _ in range(120)] + [("en", None), ("en", ""), ("fr", " . \n")]
    table = spark.createDataFrame([(*row, "clash", 1) for row in rows], "lang string, text string, phrase string, a int").coalesce(2)
    for least, most in ((10, 2000), (2, 7)):
        found = [tuple(row) for row in collocations.collocations(table, least, most).collect()]
        assert len(found) == len(set(found)) and set(found) == brute_force(rows, least, most)
    whole, cut = ({tuple(r) for r in collocations.phrase_counts(table, 2, size).collect()} for size in (1 << 23, 300))
    assert whole == cut
    assert collocations.collocations(table.limit(0)).count() == 0


def test_blocks_of_many_words_are_halved():
    words, piece = pa.array(["a", "b", "c", "d"] * 4 + ["e"]), np.repeat([0, 1], [9, 8])
    count = lambda ranks: sum((Counter(dict(zip(phrases.to_pylist(), n.tolist()))) for phrases, n in collocations._run(words, piece, 17, ranks)), Counter())
    assert count(4) == count(99) and count(99)["a b c"] == 3


def test_products_beyond_64_bits_stay_exact(spark, monkeypatch):
    counts = [("en", "", 9 * 10**12), ("en", "a", 5 * 10**12 + 1), ("en", "b", 4 * 10**12 + 3), ("en", "a b", 3 * 10**12 + 7)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda docs, least: spark.createDataFrame(counts, "lang string, phrase string, occurrences long"))
    row = collocations.collocations(None).first()
    assert row.score == 10**6 * counts[3][2] ** 2 // (counts[1][2] * counts[2][2])
