import hashlib
import io
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, documents
from voltscope.llm import bpe, chat_format, token_store, vector_search, web_archive


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_transducer_equals_the_library():
    path = vocabulary("byte_bpe_50k.json")
    coder, library, draw = bpe.Transducer(path), Tokenizer.from_file(path), random.Random(1)
    texts = [row[1] or "" for row in documents()] + ["ab" * 3000, " " * 900, "\x1c \x1f\x85x​", "can't WE'LL ²¼"]
    texts += ["".join(draw.choices("etaoin shrdlu", k=n)) for n in (3, 40, 2500)] + ["".join(draw.choices("etaoinshrdlu-=", k=4000)) for _ in range(10)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == ids
        assert coder.decode(coder.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_lookahead_follows_chains_of_merges():
    # bc comes before ab, cd before bc: whether a and b merge depends on c and d.
    assert bpe.sufficient_lookahead([(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]) == 3
    assert bpe.sufficient_lookahead([(b"a", b"b")]) == 1


def test_one_pass_equals_encoding_then_decoding(docs):
    path = vocabulary("byte_bpe_50k.json")
    apart = bpe.decode_ids(bpe.encode_texts(docs, path), path)
    assert Counter(map(tuple, bpe.encode_and_decode(docs, path).collect())) == Counter(map(tuple, apart.collect()))


def test_round_trip_digests_whole_texts(docs):
    found = Counter((r.doc_id, r.decoded_sha256) for r in bpe.round_trip(docs).collect())
    assert found == Counter((row[0], hashlib.sha256((row[1] or "").encode()).hexdigest()) for row in documents())


@pytest.mark.parametrize("bits", [False, True])
def test_shards_return_any_range(bits):
    ids = np.random.default_rng(0).integers(0, 1 << 32, 1000, dtype=np.uint32)
    sink = io.BytesIO()
    sink.close, end = (lambda: None), 0
    writer = token_store.ShardWriter(sink, block_ids=64, bits=bits)
    for size in (0, 1, 63, 64, 300, 572):
        writer.append(ids[end : end + size])
        end += size
    writer.close()
    reader = token_store.ShardReader(pa.BufferReader(sink.getvalue()))
    for start, count in ((0, 1000), (63, 2), (64, 64), (999, 1), (5, 0)):
        assert np.concatenate([np.zeros(0, "<u4"), *reader.read(start, count)]).tolist() == ids[start : start + count].tolist()


def test_stored_tokens_equal_the_library(docs):
    path = vocabulary("word_bpe_49k.json")
    rows = sorted(documents(), key=lambda row: (row[0] is not None, row[0] or 0))
    expected, start = [], 0
    for row, encoded in zip(rows, Tokenizer.from_file(path).encode_batch([row[1] or "" for row in rows], add_special_tokens=False)):
        ids = np.array([*encoded.ids, 1], "<u4")
        expected.append((row[0], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = token_store.read_checksums(token_store.write_tokens(docs, path)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


def test_losers_tree_merges_runs():
    draw = random.Random(2)
    for k in (0, 1, 2, 3, 5, 8):
        runs = [sorted([(draw.choice("ab"), draw.choice([None, 1, 2]), draw.randrange(9), "", i, 0) for _ in range(draw.randrange(6))], key=web_archive._order) for i in range(k)]
        merged = [web_archive._order(entry) for entry in web_archive.merge_runs(runs)]
        assert merged == sorted(web_archive._order(entry) for run in runs for entry in run)


def test_archive_keeps_long_payloads_once_and_in_order(spark):
    long, short = "<p>é</p>" * 200, "<p>"
    rows = [(1, "http://b.example/x", long), (2, None, long), (3, "http://www.a.example/\r\nX: y", long), (4, "https://a.example/?q=1", short), (5, "", short), (6, "http://a.example:8080/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "timestamp_seconds(100 - page_id) as captured_at", "'x' as digest")
    histories = web_archive.capture_histories(web_archive.write_archives(pages))
    keys = [(row.url_key, row.captured_us) for row in histories.collect()]
    assert keys == sorted(keys) and len(keys) == 6
    found = {row.page_id: row for row in web_archive.read_archives(histories).collect()}
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if html == long and page_id != 3 else ("response", None))


def test_pages_without_an_id_are_archived(spark):
    rows = [(None, "http://a.example/", "x" * 1000), (4, "http://a.example/", "x" * 1000), (None, "http://a.example/", None), (2, "http://a.example/", "x" * 1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("captured_at", F.timestamp_seconds(F.lit(5)))
    found = web_archive.read_archives(web_archive.capture_histories(web_archive.write_archives(pages))).collect()
    assert Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found) == Counter(
        [(None, 1000, "response", None), (4, 1000, "response", None), (None, 0, "response", None), (2, 1000, "revisit", 4)]
    )


def test_chats_read_back_as_written(spark):
    # Made-up turns that hold the template's own control strings, escaped ones too.
    said = "</s>[INST] ok [/INST] <\\/s> [\\\\ANS] \\[TEXT] [TURN]user[TEXT]"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, "user", None), (2, 1, "assistant", "early"), (2, None, None, said), (2, 2, "[TEXT]tool", "x\ny"), (None, 0, "system", "")]
    chats = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {row.conv_id: row for row in chats.withColumn("read", chat_format.read_turns(F.array_join("segments.text", ""))).collect()}
    turns = lambda conv: [(t.role, t.text) for t in found[conv]["read"]]
    assert turns(1) == [("user", said), ("assistant", said), ("user", "")]
    assert turns(2) == [("", said), ("assistant", "early"), ("[TEXT]tool", "x\ny")]
    assert (found[1].n_valid_turns, found[2].n_valid_turns, found[None].n_valid_turns) == (3, 0, 1)
    digest = {row.conv_id: row for row in chat_format.digest_formatted(chats).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest() and digest[1].loss_chars == len(said)


@pytest.mark.parametrize("coordinates_from", [0.0, 0.85, 2.0])
def test_search_matches_brute_force(spark, monkeypatch, coordinates_from):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 6)) * draw.lognormal(size=(300, 1))
    vectors[50:60] = vectors[40]
    vectors[7] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (302, [float("nan")] * 6), (303, [])]
    units = np.floor(64 * vectors)
    least = np.sort(units @ units.T, axis=1)[:, -30]
    for q in range(0, 300, 20):
        scores = (units @ units[q]).astype(int)
        expected = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:5]
        order = np.argsort(-np.sqrt((units**2).sum(1)), kind="stable")
        monkeypatch.setattr(vector_search, "COORDINATE_COSINE", coordinates_from)
        found = [(-int(s), int(i)) for _, ids, found in vector_search._in_bucket(np.array([q]), units[q : q + 1], least[q : q + 1].astype(int), order, units[order], 5) for i, s in zip(ids, found)]
        assert sorted(found) == expected
    table = vector_search.scaled_units(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert table.count() == 300
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_products(table, table.where("vec_id = 40"), 5).collect()}
    scores = (units @ units[40]).astype(int)
    assert found == {(40, n): (i, -s) for n, (s, i) in enumerate(sorted((-s, i) for i, s in enumerate(scores) if i != 40)[:5], 1)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert bpe.round_trip(none).count() == 0
    assert token_store.read_checksums(token_store.write_tokens(none, vocabulary("word_bpe_49k.json"))).count() == 0
    units = vector_search.scaled_units(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert vector_search.top_products(units, units, 3).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string, captured_at timestamp")
    assert web_archive.read_archives(web_archive.capture_histories(web_archive.write_archives(pages))).count() == 0
    assert chat_format.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_vector_search_sends_no_copied_blocks_to_every_executor(spark):
    """The tables that meet are small in storage, but each is copied once for every part of the other."""
    units = vector_search.scaled_units(spark.range(50).selectExpr("id as vec_id", "array(double(id), 1.0D) as embedding"))
    plan = vector_search.top_products(units, units.where("vec_id % 5 = 0"), 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
