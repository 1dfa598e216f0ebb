import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents
from voltscope.llm import near_duplicates, quality_rules, source_mixing

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def test_quality_counts_match_a_plain_count(docs):
    expected = []
    for doc_id, text, *_ in documents():
        text = text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = list(zip(words, words[1:], words[2:]))
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {j for i, w in enumerate(windows) if w in twice for j in (i, i + 1, i + 2)}
        counts = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        expected.append((doc_id, *counts, len(words) < 50 or 2 * len(covered) > len(words)))
    found = quality_rules.quality_report(docs).collect()
    assert Counter(tuple(row)[:7] for row in found) == Counter(expected)
    assert all(not row.kept for row in found if row.base_failed)
    assert any(row.kept for row in found)


def test_quality_filter_agrees_with_the_report_and_keeps_columns(docs):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    report = Counter(row.doc_id for row in quality_rules.quality_report(docs).collect() if row.kept)
    assert Counter(row.doc_id for row in kept.collect()) == report


def test_rules_run_by_rejections_per_cost():
    rule = lambda name: quality_rules.Rule(name, None)
    measured = [quality_rules.Measured(rule("slow"), 9.0, 90), quality_rules.Measured(rule("fast"), 1.0, 50), quality_rules.Measured(rule("idle"), 0.1, 0)]
    assert [r.name for r in quality_rules.by_rejection_per_cost(measured)] == ["fast", "slow", "idle"]


def test_water_filling_matches_repeated_redistribution(spark):
    sizes = {"a": 10, "b": 1000, "c": 0, "d": 500, None: 40}
    sources = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    for total in (0.0, 60.0, 1500.0, 2900.0, 99999.0):
        weights, clamped = dict(zip(sizes, (5, 2, 1, 5, 2), strict=True)), {}
        while True:
            free = {s: w for s, w in weights.items() if s not in clamped}
            left = total - sum(clamped.values())
            share = {s: left * w / sum(free.values()) for s, w in free.items()}
            over = {s: 2.0 * sizes[s] for s in free if share[s] > 2 * sizes[s]}
            if not over:
                break
            clamped |= over
        found = {row.source: row.target for row in source_mixing.source_targets(sources, total).collect()}
        assert found == pytest.approx(clamped | share)


def test_mixture_meets_targets_and_repeats_itself(docs):
    first, again = (sorted(map(str, source_mixing.mixture_report(docs).collect())) for _ in range(2))
    assert first == again and len(first) == len(documents())
    rows = source_mixing.mixture_report(docs).collect()
    assert all(row.taken <= 2 * row["size"] for row in rows)
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source_size, row.target].append(row)
    for (_, target), members in by_source.items():
        assert abs(sum(row.taken for row in members) - target) <= max(row["size"] for row in members)
    mixed = source_mixing.mix(docs)
    assert mixed.columns == docs.columns
    words = sum(len(WORD.findall(row.text or "")) for row in mixed.collect())
    assert words == sum(row.taken for row in rows)


@pytest.mark.parametrize("options, size", [({}, 5), ({"words": 4}, 4)])
def test_groups_match_brute_force(docs, options, size):
    rows = [row for row in documents() if row[0] is not None]
    shingles = []
    for _, text, *_ in rows:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(shingles):
            for j, b in enumerate(shingles):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    expected = Counter((row[0], len(s), min(rows[j][0] for j in range(len(rows)) if label[j] == label[i])) for i, (row, s) in enumerate(zip(rows, shingles)))
    found = near_duplicates.near_duplicate_groups(docs.where("doc_id is not null"), **options).collect()
    assert Counter((row.doc_id, row.n_shingles, row.component_id) for row in found) == expected
    one_each = near_duplicates.keep_one_of_each(docs, **options)
    assert one_each.columns == docs.columns
    assert one_each.count() == len(set(label)) + 1


def test_pairs_at_the_threshold_outlast_every_batch():
    needed = near_duplicates.least_matches()
    assert needed == sorted(needed) and needed[-1] < 0.8 * near_duplicates.HASHES


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert quality_rules.quality_report(none).count() == 0
    assert source_mixing.mixture_report(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert near_duplicates.keep_one_of_each(none).count() == 0


def test_large_groups_meet_in_blocks(spark, monkeypatch):
    """Every two rows of a split group share a meeting."""
    from voltscope.llm.components import in_block_pairs

    rows = spark.range(60).select(F.col("id").alias("node"), F.lit("g").alias("group"), F.lit(5).alias("blocks"))
    met = defaultdict(set)
    for row in in_block_pairs(rows, ["group"], "blocks").collect():
        met[row.meeting].add(row.node)
    assert all(any({a, b} <= nodes for nodes in met.values()) for a in range(60) for b in range(a))
    assert max(map(len, met.values())) < 60
