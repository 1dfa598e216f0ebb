"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

1. Every document becomes a set of word shingles, a digest of that set and a
   signature of 128 minimum hashes.  Documents with equal sets are one class
   from here on.
2. Signatures are cut into 32 bands of four.  Classes that agree in a band are
   candidates.  A pair at the similarity threshold of 0.8 agrees in none of the
   bands with probability (1 - 0.8^4)^32, under one in ten million.
3. Candidates are compared hash by hash in batches.  After each batch a pair is
   dropped once its similarity reaches the threshold with a posterior
   probability below ``MISS``; unrelated pairs go in the first batch.
4. The surviving pairs connect classes into clusters.  The full shingle sets of
   a cluster are brought together and every pair in it is decided exactly.

A group too large for one task is cut into blocks, and every two blocks meet in
a task of their own.  Tasks pass on spanning forests, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.llm.components import components, in_block_pairs, linked
from voltscope.llm.tables import read_corpus_table, saved
from voltscope.llm.text_arrays import mixed, shingle_sets

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
HASHES, BANDS, BATCH = 128, 32, 16
MISS = 1e-9
#: Rows of one band that meet in a task, and rows and shingles of a cluster.
BAND_ROWS = 8192
CLUSTER_ROWS = 4096
CLUSTER_SHINGLES = 1 << 22
PAIRS_AT_ONCE = 1 << 18

_DRAW = np.random.default_rng(80)
_FACTORS = _DRAW.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _DRAW.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low halves of the least value of each hash function over the set."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 2048):
        part = (values[None, start : start + 2048] ^ _MASKS[:, None]) * _FACTORS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least.astype(np.uint16)


def least_matches(threshold: float = SIMILAR_PERCENT / 100, miss: float = MISS) -> list[int]:
    """After each batch, the fewest matches with which a pair may still be similar.

    With m of n hashes equal and any similarity equally likely beforehand, the
    similarity exceeds t with the probability that n + 1 draws at chance t give
    at most m successes.
    """
    found = []
    for n in range(BATCH, HASHES + 1, BATCH):
        below, m = (1 - threshold) ** (n + 1), 0
        while below < miss:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        found.append(m)
    return found


def _described(docs: DataFrame, words: int) -> DataFrame:
    """Set size, set digest and signature of each document; empty documents have no signature."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                digests.append(set_digest(shingles) if len(shingles) else None)
                signatures.append(signature(shingles).view(np.int64) if len(shingles) else None)
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(describe, "doc_id long, n_shingles long, digest binary, bands array<long>")


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that equal sets share, whatever their order."""
    return np.array([shingles.sum(), np.bitwise_xor.reduce(mixed(shingles + np.uint64(1)))], np.uint64).tobytes()


def _similar_by_signature(rows: pa.Table, needed: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one meeting that outlast every batch of hashes."""
    keys = rows.column("meeting").to_numpy()
    bands = rows.column("bands").combine_chunks()
    hashes = bands.flatten().to_numpy().reshape(-1, BANDS).view(np.uint16)
    after = np.searchsorted(keys, keys, side="right") - np.arange(len(keys)) - 1
    upto = np.concatenate([[0], np.cumsum(after)])
    for start in range(0, int(upto[-1]), PAIRS_AT_ONCE):
        number = np.arange(start, min(start + PAIRS_AT_ONCE, upto[-1]))
        a = np.searchsorted(upto, number, side="right") - 1
        b = a + 1 + number - upto[a]
        same = np.zeros(len(a), np.int32)
        for batch, least in enumerate(needed):
            part = slice(batch * BATCH, (batch + 1) * BATCH)
            same += (hashes[a, part] == hashes[b, part]).sum(axis=1, dtype=np.int32)
            alive = same >= least
            a, b, same = a[alive], b[alive], same[alive]
        yield a, b


def _similar_by_sets(nodes: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a cluster whose full sets are similar enough: set intersections as products of 0/1 rows."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        part = slice(*np.searchsorted(column, [start, start + 2048]))
        member = np.zeros((len(sets), min(2048, int(column[-1]) + 1 - start)), np.float32)
        member[row[part], column[part] - start] = 1
        common += member @ member.T
    a, b = np.nonzero(np.triu(100 * common >= SIMILAR_PERCENT * (sizes[:, None] + sizes[None, :] - common), 1))
    return nodes[a], nodes[b]


def _clusters(classes: DataFrame) -> DataFrame:
    """Clusters of classes that similar signatures connect."""
    keyed = classes.select("node", F.posexplode("bands").alias("band", "value"))
    shared = keyed.groupBy("band", "value").agg(F.count("*").alias("rows")).where("rows > 1")
    rivals = keyed.join(shared, ["band", "value"]).withColumn("blocks", F.ceil(2 * F.col("rows") / BAND_ROWS))
    met = in_block_pairs(rivals, ["band", "value"], "blocks").select("node", "meeting").join(classes.select("node", "bands"), "node")
    needed = least_matches()

    def pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        nodes = table.column("node").to_numpy()
        for a, b in _similar_by_signature(table, needed):
            yield nodes[a], nodes[b]

    return components(linked(met, pairs))


def _exact_links(docs: DataFrame, classes: DataFrame, clusters: DataFrame, words: int) -> DataFrame:
    """Links between classes of one cluster, decided on their full shingle sets."""
    members = clusters.join(classes.select("node", "n_shingles", "digest", F.col("example").alias("doc_id")), "node")
    size = members.groupBy("component").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles"))
    blocks = F.ceil(2 * F.greatest(F.col("rows") / CLUSTER_ROWS, F.col("shingles") / CLUSTER_SHINGLES))
    wanted = members.join(size.select("component", blocks.alias("blocks")), "component").withColumnRenamed("doc_id", "example")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("example")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), words))
            # Where an id is repeated, only the text with the class's set counts.
            right = [len(s) > 0 and set_digest(s) == d for s, d in zip(found, batch.column("digest").to_pylist(), strict=True)]
            kept = batch.select(["node", "component", "blocks"]).filter(pa.array(right, pa.bool_()))
            shingles = pa.array([s.tobytes() for s, r in zip(found, right, strict=True) if r], pa.binary())
            yield pa.RecordBatch.from_arrays([*kept.columns, shingles], names=["node", "component", "blocks", "shingles"])

    full = texts.select("text", "digest", "node", "component", "blocks").mapInArrow(sets, "node long, component long, blocks long, shingles binary")

    def pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys, nodes = table.column("meeting").to_numpy(), table.column("node").to_numpy()
        edges = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            own, at = np.unique(nodes[start:end], return_index=True)
            if len(own) > 1:
                yield _similar_by_sets(own, [np.frombuffer(table.column("shingles")[int(start + i)].as_py(), np.uint64) for i in at])

    return linked(in_block_pairs(full, ["component"], "blocks").select("node", "meeting", "shingles"), pairs)


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose sets of shingles of ``words`` words are at least 80% similar, directly or through others.

    One row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id of the group), row_id and keeper (the one row_id of the group that
    stands for it).  Null texts count as empty; documents without words are
    linked with nothing.  Columns other than doc_id and text take no part.
    Rows that repeat an id stay separate documents.
    """
    described = saved(_described(docs, words).withColumn("row_id", F.monotonically_increasing_id()), "near_duplicates")
    first = F.min(F.struct("doc_id", "row_id"))
    classes = saved(
        described.where("n_shingles > 0")
        .groupBy("digest")
        .agg(first.alias("first"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
        .select("digest", "first", "copies", "n_shingles", "bands", F.col("first.row_id").alias("node"), F.col("first.doc_id").alias("example")),
        "near_duplicates",
    )
    groups = components(_exact_links(docs, classes, _clusters(classes), words))
    leaders = groups.join(classes, "node").groupBy("component").agg(F.min("first").alias("leader"))
    joined = groups.join(leaders, "component").select("node", "leader")
    moved = classes.join(joined, "node", "left").where("copies > 1 or leader is not null").select("digest", F.coalesce("leader", "first").alias("leader"))
    return described.join(moved, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
        "row_id",
        F.coalesce("leader.row_id", "row_id").alias("keeper"),
    )


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of every group of near-duplicates, all columns unchanged."""
    numbered = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row_number"))
    numbered = saved(numbered, "near_duplicates")
    groups = near_duplicate_groups(numbered.select(F.col("row_number").alias("doc_id"), F.col("document.text").alias("text")), words)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row_number"))
    return numbered.join(dropped, "row_number", "left_anti").select("document.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table, by shingles of four words, and which document of each is kept."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder, "documents"), words=4)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
