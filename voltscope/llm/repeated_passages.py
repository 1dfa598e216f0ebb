"""Remove long passages that occur anywhere else in the corpus, byte for byte.

Whether the 400 bytes from a place on occur elsewhere is decided by a
run-compressed index over small parts of the corpus, chosen so that equal
stretches always meet:

1. The smallest hash of any 200 bytes within a 400-byte window is its anchor.
   Equal windows have equal anchors.  Consecutive windows with one anchor form
   a strip, 400 to 600 bytes long.
2. Strips are grouped by anchor and content.  A strip found twice is repeated as
   a whole, without looking into it, however often it occurs.
3. Different strips with the same anchor may share some windows.  One example
   of each is cut out of its text, and the strips of an anchor are indexed
   together.
4. Every occurrence of a strip takes its repeated windows; the bytes they cover
   are removed.

An anchor with more different strips than a task should hold is cut into
blocks, and every two blocks meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.llm.components import in_block_pairs, meetings
from voltscope.llm.run_index import longest_matches
from voltscope.llm.tables import read_corpus_table, saved
from voltscope.llm.text_arrays import running_hash, stretch_hash, text_slices

PASSAGE_BYTES = 400
ANCHOR_BYTES = 200
MEETING_STRIPS = 4096
INDEX_BYTES = 1 << 18


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values: block-wise minima from both sides."""
    count = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    forward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def strips_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Strips of all texts: first window, number of windows, anchor and content hash.

    Of equal anchors in a window the leftmost counts, which equal windows agree
    on.  Windows that would run from one text into the next are left out.
    """
    sizes = np.diff(offsets)
    windows = np.maximum(sizes - PASSAGE_BYTES + 1, 0)
    if not windows.any():
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    sums = running_hash(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = stretch_hash(sums, at, at + ANCHOR_BYTES)
    ranked = hashes >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    anchors = (_sliding_least(ranked, PASSAGE_BYTES - ANCHOR_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(windows.sum()) + np.repeat(offsets[:-1] - np.cumsum(windows) + windows, windows)
    anchors = anchors[starts]
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    count = np.diff(np.append(new, len(starts)))
    first = starts[new]
    return first, count, hashes[anchors[new]], stretch_hash(sums, first, first + count - 1 + PASSAGE_BYTES)


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key of 96 bits from id and text; rows equal in both share it, and their results."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), *(k.alias(n) for k, n in zip(_key(text), _KEY, strict=True)))


_KEY = ["key", "key_tail"]


def _key(text: Column) -> tuple[Column, Column]:
    return F.xxhash64("doc_id", text), F.hash(text, "doc_id")


def _strips(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(name).to_numpy() for name in _KEY]
            for row, data, offsets in text_slices(batch.column("text")):
                first, count, anchor, content = strips_of(data, offsets)
                text = np.searchsorted(offsets, first, side="right") - 1
                columns = [*(key[row + text] for key in keys), (first - offsets[text]), count.astype(np.int32), anchor.view(np.int64), content.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*_KEY, "start", "windows", "anchor", "content"])

    return docs.select(*_KEY, "text").mapInArrow(cut, "key long, key_tail int, start long, windows int, anchor long, content long")


def _cut_out(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted strips, one example of each."""
    lists = wanted.groupBy(*_KEY).agg(F.collect_set(F.struct("start", "windows", "anchor", "content", "blocks")).alias("strips"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, strips in zip(batch.column("text"), batch.column("strips"), strict=True):
                data = text.as_py().encode()
                rows = pa.RecordBatch.from_struct_array(strips.values)
                pieces = [data[s : s + w - 1 + PASSAGE_BYTES] for s, w in zip(rows.column("start").to_pylist(), rows.column("windows").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in ("anchor", "content", "blocks")), pa.array(pieces, pa.binary())], names=["anchor", "content", "blocks", "strip"])

    # Rows equal in id and text would yield their strips twice.
    # The columns are those that the removal joins by the same key, so that the texts are shuffled once for both.
    texts = docs.join(lists, _KEY).select("doc_id", "text", "strips")
    return texts.mapInArrow(cut, "anchor long, content long, blocks long, strip binary")


def _shared_windows(strips: DataFrame) -> DataFrame:
    """Runs of windows (first, last) of each strip that occur in another strip of the same anchor."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in meetings(batches):
            keys = table.column("meeting").to_numpy()
            edges = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
            start = 0
            for number, end in enumerate(edges[1:], 1):
                # Small meetings share an index; a further match found by that is a true one.
                if end - edges[start] >= INDEX_BYTES // 500 or number == len(edges) - 1:
                    yield _indexed(table.slice(edges[start], end - edges[start]))
                    start = number

    met = in_block_pairs(strips.withColumn("node", F.col("content")), ["anchor"], "blocks")
    met = met.select("meeting", "anchor", "content", "strip").repartition("meeting").sortWithinPartitions("meeting")
    return met.mapInArrow(index, "anchor long, content long, first int, last int")


def _indexed(table: pa.Table) -> pa.RecordBatch:
    names = np.stack([table.column("anchor").to_numpy(), table.column("content").to_numpy()], axis=1)
    names, places = np.unique(names, axis=0, return_index=True)
    members = table.column("strip").take(pa.array(places)).to_pylist()
    repeated = np.concatenate([[False], longest_matches(members) >= PASSAGE_BYTES, [False]])
    # A window never runs past its strip, so runs end with their strip.
    change = np.flatnonzero(repeated[1:] != repeated[:-1])
    begins, ends = change[::2], change[1::2]
    offsets = np.concatenate([[0], np.cumsum([len(m) for m in members])])
    owner = np.searchsorted(offsets, begins, side="right") - 1
    columns = [names[owner, 0], names[owner, 1], (begins - offsets[owner]).astype(np.int32), (ends - 1 - offsets[owner]).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "content", "first", "last"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per document key, the byte ranges (start, end) that lie in a passage found elsewhere; they may overlap."""
    strips = saved(_strips(docs), "repeated_passages")
    example = F.min(F.struct(*_KEY, "start")).alias("example")
    contents = strips.groupBy("anchor", "content").agg(F.count("*").alias("times"), F.first("windows").alias("windows"), example)
    contents = saved(contents.join(strips.groupBy("anchor").agg(F.count("*").alias("found")).where("found > 1"), "anchor"), "repeated_passages")
    different = contents.groupBy("anchor").agg(F.count("*").alias("strips")).where("strips > 1")
    blocks = F.ceil(2 * F.col("strips") / MEETING_STRIPS).alias("blocks")
    wanted = contents.join(different.select("anchor", blocks), "anchor").select("anchor", "content", "windows", "blocks", "example.*")
    shared = _shared_windows(_cut_out(docs, wanted))
    whole = contents.where("times > 1").select("anchor", "content", F.lit(0).alias("first"), (F.col("windows") - 1).alias("last"))
    ranges = shared.unionByName(whole).groupBy("anchor", "content").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    span = lambda r: F.struct((F.col("start") + r["first"]).alias("start"), (F.col("start") + r["last"] + PASSAGE_BYTES).alias("end"))
    return strips.join(ranges, ["anchor", "content"]).select(*_KEY, F.transform("ranges", span).alias("spans"))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Every document with what remains of it.

    One row per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs) and kept (the remaining bytes).  Null texts count as empty.  All
    copies of a passage go, also within one text.  Columns other than doc_id
    and text take no part.
    """
    keyed = _keyed(docs)
    spans = repeated_spans(keyed).groupBy(*_KEY).agg(F.flatten(F.collect_list("spans")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = text.as_py().encode()
                change = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    ranges = pa.RecordBatch.from_struct_array(spans.values)
                    np.add.at(change, ranges.column("start").to_numpy(), 1)
                    np.add.at(change, ranges.column("end").to_numpy(), -1)
                gone = np.cumsum(change)[:-1] > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                runs.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if removed[-1] else data)
            columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = keyed.join(spans, _KEY, "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the whole documents table without passages of 400 bytes that occur elsewhere."""
    left = remove_repeated(read_corpus_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
