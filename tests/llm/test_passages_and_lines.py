import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import SCHEMA, documents
from voltscope.llm import line_copies, repeated_passages
from voltscope.llm.run_index import longest_matches
from voltscope.llm.text_arrays import as_characters, as_utf8, running_hash


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def common(a: bytes, b: bytes) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_index_finds_the_longest_match_of_every_suffix():
    draw = random.Random(4)
    for case in range(60):
        members = [bytes(draw.choices(b"ab\x00", k=draw.randrange(25))) for _ in range(draw.randrange(1, 5))]
        members += members[: case % 3]
        suffixes = [m[i:] for m in members for i in range(len(m))]
        expected = [max((common(a, b) for j, b in enumerate(suffixes) if i != j), default=0) for i, a in enumerate(suffixes)]
        assert longest_matches(members).tolist() == expected


def test_removed_bytes_match_brute_force(docs):
    texts = [(row[0], (row[1] or "").encode()) for row in documents()]
    seen = Counter(text[i : i + 400] for _, text in texts for i in range(len(text) - 399))
    expected = Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[doc_id, len(text), int(gone.sum()), spans, bytes(np.frombuffer(text, np.uint8)[~gone])] += 1
    found = repeated_passages.remove_repeated(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected
    assert sum(r.n_removed for r in found) > 0


def edits(a: bytes | str, b: bytes | str) -> int:
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


def test_close_lines_match_plain_edit_distance():
    draw = random.Random(5)
    for _ in range(25):
        lines = {bytes(draw.choices(b"abc", k=draw.randrange(4, 13))) for _ in range(14)}
        lines |= {line[:2] + b"x" + line[3:] for line in lines} | {line[1:] for line in lines if len(line) > 4}
        lines = sorted(lines)
        table = pa.table({"meeting": np.zeros(len(lines), np.int64), "node": np.arange(len(lines)), "line": pa.array(lines, pa.binary())})
        found = {(min(p), max(p)) for a, b in line_copies._close_pairs(table) for p in zip(a.tolist(), b.tolist())}
        assert found == {(i, j) for j in range(len(lines)) for i in range(j) if edits(lines[i], lines[j]) <= 2}


def test_copies_of_whole_documents_match_brute_force(spark):
    # Made-up lines in several scripts, each with a few characters changed here and there.
    draw = random.Random(11)
    letters = "abcdefgh éüñ добрыйден 日本語の文字列 🙂"
    stems = ["".join(draw.choices(letters, k=draw.randrange(17, 30))) for _ in range(12)]
    altered = lambda line: line[: (at := draw.randrange(len(line)))] + draw.choice(["", "ж", "字字", "x"]) + line[at + draw.randrange(3) :]
    rows = [(i, "\n".join(draw.choice([stem, altered(stem), altered(altered(stem)), stem[:9]]) for stem in draw.choices(stems, k=4))) for i in range(40)]
    rows += [(40, None), (41, "\n \n"), (42, rows[0][1]), (43, rows[0][1])]
    places = [(i, n, line) for i, text in rows for n, line in enumerate((text or "").split("\n")) if line.strip(" ")]
    lines = sorted({line for _, _, line in places})
    leader = {line: line for line in lines}
    for j, b in enumerate(lines):
        for a in lines[:j]:
            if min(len(a), len(b)) >= 20 and leader[a] != leader[b] and edits(a, b) <= 2:
                gone, stays = leader[b], leader[a]
                leader = {line: stays if of == gone else of for line, of in leader.items()}
    originals = {}
    for i, n, line in places:
        originals.setdefault(leader[line], (i, n))
    expected = {i: [] for i, _ in rows}
    for i, n, line in places:
        if originals[leader[line]] != (i, n):
            expected[i].append((n, len(line), *originals[leader[line]]))
    found = line_copies.copied_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: [(c.line, c.size, c.original_doc_id, c.original_line) for c in r.copies or []] for r in found} == expected


def test_characters_round_trip():
    texts = ["", "plain", "é日🙂\n", "x"]
    data = np.frombuffer("".join(texts).encode() + b"\xff\xc3", np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts), 2])
    characters, at = as_characters(data, offsets)
    assert np.diff(at).tolist() == [0, 5, 4, 1, 2] and as_utf8(characters) == data.tobytes()
    plain = data[:5]
    assert running_hash(plain).tolist() == running_hash(plain.astype(np.uint32)).tolist()


def test_copied_lines_leave_the_first(spark):
    shared = "this line stands in several documents"
    own = "\n".join(f"{word} is what only this line of the first document says" for word in ("bread", "water", "salt", "iron ore"))
    rows = [(1, f"{own}\n{shared}"), (2, f"first words of the second document\n{shared}!\nand a good many last words of it"), (3, shared), (4, None), (5, "short\nshort\n \n \nshor"), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "length(text) as n_chars", "'x' as copies", "0 as lines")
    found = {row.doc_id: row for row in line_copies.copied_lines(docs).collect()}
    copies = {i: [(c.line, c.original_doc_id) for c in row.copies or []] for i, row in found.items()}
    assert copies == {1: [], 2: [(1, 1)], 3: [(0, 1)], 4: [], 5: [(1, 5)], 6: []}
    left = {row.doc_id: row for row in line_copies.without_copied_lines(docs).collect()}
    assert left[2].text == "first words of the second document\nand a good many last words of it"
    assert left[2].n_chars == len(left[2].text) and left[3].text == "" and left[4].text is None and left[1].text == rows[0][1]


def test_only_near_duplicates_keep_copied_lines(spark):
    lines = lambda name, n: [f"{name} {letter * 5} is what only this line says of {letter * 4} and {letter * 3}" for letter in "abcdefghij"[:n]]
    first, second = lines("harbour", 10), lines("orchard", 10)
    stray = "a closing line that the second text has from the first"
    rows = {
        1: [*first, stray],
        2: [*second, stray],
        3: [*first[:5], "words of its own", *second[:5]],
        4: [*second, "a few last words", stray],
        5: ["nothing but one line that stands here over and over"] * 4,
    }
    docs = spark.createDataFrame([(i, "\n".join(text)) for i, text in rows.items()], "doc_id long, text string")
    left = {row.doc_id: row.text.split("\n") for row in line_copies.without_copied_lines(docs).collect()}
    assert left == {1: rows[1], 2: second, 3: ["words of its own"], 4: [*second, "a few last words"], 5: rows[5][:1]}


def test_empty_table(spark, docs):
    none = docs.limit(0)
    assert repeated_passages.remove_repeated(none).count() == 0
    assert line_copies.copied_lines(none).count() == 0
    assert line_copies.without_copied_lines(none).columns == docs.columns


def test_texts_are_shuffled_once_for_cutting_and_removing(docs):
    spark, setting = docs.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        left = repeated_passages.remove_repeated(docs)
        left.collect()
        assert "ReusedExchange" in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, usual)
