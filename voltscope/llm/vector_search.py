"""Exact top-k search by inner product over norm-bucketed vectors.

Vectors are put in order of length and cut into buckets of a few thousand, so
a bucket's vectors are about equally long.  The longest bucket gives every
query a first lower bound on its k-th best score.  A bucket whose longest
vector cannot reach that bound is never met by the query.  For the others the
bound divided by both lengths is the cosine a candidate needs:

* where it is low, candidates are pruned by length alone;
* where it is high, a candidate must agree with the query in its strongest
  coordinates, and only those that do are kept.

Products of the remaining candidates are then computed and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltscope.llm.tables import read_corpus_table, saved

BUCKET_ROWS = 4096
QUERY_ROWS = 1024
#: Cosine from which on coordinates prune more than they cost.
COORDINATE_COSINE = 0.85
FOCUS = 4
#: Buckets and query blocks that meet in one task: some 10 MB of each.
CELL_BUCKETS = 4
CELL_BLOCKS = 16
#: Leaves room for rounding in lengths and cosines, never in scores.
SLACK = 1e-9
#: Below every score, and safe to negate.
NO_SCORE = np.iinfo(np.int64).min + 1

BUCKET_SCHEMA = "bucket long, dims int, longest double, ids binary, vectors binary"


def scaled_units(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """floor(scale * x) of every component, with the vector's length.

    Vectors that are null, empty or hold a null, NaN or infinite component are
    left out.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            values = np.asarray(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
            sizes = np.asarray(column.value_lengths().fill_null(0))
            ends = np.cumsum(sizes)
            broken = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            good = (sizes > 0) & (broken[ends] == broken[ends - sizes])
            values = np.floor(scale * values[np.repeat(good, sizes)])
            offsets = np.concatenate([[0], np.cumsum(sizes[good])]).astype(np.int32)
            lengths = np.sqrt(np.add.reduceat(values * values, offsets[:-1])) if good.any() else np.zeros(0)
            ids = batch.column("vec_id").filter(pa.array(good))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes[good].astype(np.int32)), pa.array(lengths), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                names=["vec_id", "dims", "length", "units"],
            )

    return vectors.where("vec_id is not null").select("vec_id", "embedding").mapInArrow(convert, "vec_id long, dims int, length double, units array<double>")


def _packed(rows: DataFrame, most: int) -> DataFrame:
    """Each partition's rows, in their order, as rows of at most ``most`` vectors of the same number of components."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}

        def flush(dims: int) -> pa.RecordBatch:
            nonlocal number
            number += 1
            ids, lengths, units = (np.concatenate(parts) for parts in zip(*waiting.pop(dims), strict=True))
            order = np.argsort(-lengths, kind="stable")
            row = [number, dims, lengths.max(), ids[order].tobytes(), units[order].tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row[:1]] + [pa.array([dims], pa.int32())] + [pa.array([x]) for x in row[2:]], names=["bucket", "dims", "longest", "ids", "vectors"])

        for batch in batches:
            dims_of = batch.column("dims").to_numpy()
            ids, lengths, lists = batch.column("vec_id").to_numpy(), batch.column("length").to_numpy(), batch.column("units")
            for dims in np.unique(dims_of):
                at = np.flatnonzero(dims_of == dims)
                units = lists.take(pa.array(at)).flatten().to_numpy().reshape(-1, dims)
                for start in range(0, len(at), most):
                    part = at[start : start + most]
                    held = waiting.setdefault(int(dims), [])
                    if sum(len(x[0]) for x in held) + len(part) > most and held:
                        yield flush(int(dims))
                        held = waiting.setdefault(int(dims), [])
                    held.append((ids[part], lengths[part], units[start : start + most]))
        for dims in list(waiting):
            yield flush(dims)

    return rows.mapInArrow(pack, BUCKET_SCHEMA)


def _unpacked(ids: bytes, vectors: bytes, dims: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.float64).reshape(-1, dims)


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in doubles while they are exact, else in 64-bit integers."""
    bound = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if bound < 2.0**53:
        return (queries @ candidates.T).astype(np.int64)
    return queries.astype(np.int64) @ candidates.astype(np.int64).T


def _best(scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, candidate row and score of each query's k best candidates scoring at least ``least``, itself left out."""
    scores = np.where(query_ids[:, None] == ids[None, :], NO_SCORE, scores)
    bar = least
    if scores.shape[1] > k:
        kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        bar = np.maximum(kth, least)
    rows, columns = np.nonzero((scores >= bar[:, None]) & (scores > NO_SCORE))
    found = scores[rows, columns]
    order = np.lexsort((ids[columns], -found, rows))
    rows, columns, found = rows[order], columns[order], found[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k], found[place < k]


def _in_bucket(q_ids, queries, least, ids, candidates, k):
    """The k best of one bucket for each query, after pruning by length or by coordinates."""
    q_length = np.sqrt((queries * queries).sum(1))
    lengths = np.sqrt((candidates * candidates).sum(1))
    # A length of 0 makes every score 0; such queries are never pruned.
    needed = np.where((least > 0) & (q_length > 0), least / np.maximum(q_length, 1e-300) * (1 - SLACK), 0.0)
    cosine = needed / max(lengths[0], 1e-300)
    by_coordinate = (cosine >= COORDINATE_COSINE) & (cosine <= 1)
    by_length = np.flatnonzero(cosine < COORDINATE_COSINE)
    if len(by_length):
        reach = np.searchsorted(-lengths, -needed[by_length].min(), side="right")
        rows, columns, found = _best(_products(queries[by_length], candidates[:reach]), q_ids[by_length], ids[:reach], least[by_length], k)
        yield q_ids[by_length][rows], ids[columns], found
    if by_coordinate.any():
        directions = candidates / np.maximum(lengths, 1e-300)[:, None]
        for q in np.flatnonzero(by_coordinate):
            unit, t = queries[q] / q_length[q], min(cosine[q], 1.0)
            near = lengths >= needed[q]
            for f in np.argsort(-np.abs(unit))[:FOCUS]:
                spread = np.sqrt(max(0.0, (1 - t * t) * (1 - unit[f] ** 2))) + 1e-7
                near &= np.abs(directions[:, f] - unit[f] * t) <= spread + (1 - t) * abs(unit[f])
            at = np.flatnonzero(near)
            if len(at):
                rows, columns, found = _best(_products(queries[q : q + 1], candidates[at]), q_ids[q : q + 1], ids[at], least[q : q + 1], k)
                yield np.repeat(q_ids[q], len(rows)), ids[at][columns], found


def top_products(units: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k highest inner products of each query with all ``units`` but its own id.

    Both tables come from ``scaled_units``.  Ties go to the smaller vec_id;
    a query with fewer than k partners gets them all.  Vectors are compared
    with those of as many components.  Repeated ids are separate vectors,
    except that a query never meets its own id.
    """
    count = units.count()
    in_order = units.repartitionByRange(max(1, -(-count // BUCKET_ROWS)), F.desc("length"), "vec_id")
    buckets = saved(_packed(in_order, BUCKET_ROWS), "vector_buckets")
    # One bucket, the longest vectors there are: at most BUCKET_ROWS of them.  It is found by its
    # number, for a sort of whole buckets would send one from every task to the driver.
    top = buckets.select("longest", "bucket").orderBy(F.desc("longest"), "bucket").first()
    first = buckets.where(F.col("bucket") == top.bucket).first() if top else None

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each query's k-th best score in the first bucket."""
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                q_ids, vectors = _unpacked(row["ids"], row["vectors"], row["dims"])
                least = np.full(len(q_ids), NO_SCORE)
                if first is not None and first.dims == row["dims"]:
                    ids, candidates = _unpacked(first.ids, first.vectors, first.dims)
                    at, _, scores = _best(_products(vectors, candidates), q_ids, ids, least, k)
                    last = np.flatnonzero(np.diff(at, append=-1))
                    full = last[np.bincount(at, minlength=len(q_ids))[at[last]] == k]
                    least[at[full]] = scores[full]
                rows.append({"q_" + name: row[name] for name in ("dims", "longest", "ids", "vectors")} | {"least": least.tobytes(), "lowest": float(least.min())})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("q_dims", pa.int32()), ("q_longest", pa.float64()), ("q_ids", pa.binary()), ("q_vectors", pa.binary()), ("least", pa.binary()), ("lowest", pa.float64())]))

    blocks = _packed(queries.repartition(max(1, -(-queries.count() // (CELL_BLOCKS * QUERY_ROWS))), "vec_id"), QUERY_ROWS)
    blocks = saved(blocks.mapInArrow(bounded, "q_dims int, q_longest double, q_ids binary, q_vectors binary, least binary, lowest double"), "vector_queries")
    # Blocks and buckets are dealt over a grid whose cells stay the same size however many there are.
    columns, lines = -(-buckets.count() // CELL_BUCKETS), -(-blocks.count() // CELL_BLOCKS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.lit(max(n, 1))).cast("int")
    blocks = blocks.withColumn("q_line", dealt("q_ids", lines)).withColumn("q_column", every(columns))
    buckets = buckets.withColumn("column", dealt("bucket", columns)).withColumn("line", every(lines))
    # Only blocks and buckets that can reach the lowest bound of the block meet.
    same_cell = (F.col("q_line") == F.col("line")) & (F.col("q_column") == F.col("column")) & (F.col("q_dims") == F.col("dims"))
    # Both sides hold many copies of small tables, which are too much to be sent to every executor.
    meetings = blocks.join(buckets.hint("merge"), same_cell & (F.col("q_longest") * F.col("longest") >= F.col("lowest") * (1 - SLACK)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, vectors = _unpacked(row["q_ids"], row["q_vectors"], row["dims"])
                ids, candidates = _unpacked(row["ids"], row["vectors"], row["dims"])
                for found in _in_bucket(q_ids, vectors, np.frombuffer(row["least"], np.int64), ids, candidates, k):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = meetings.mapInArrow(search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest products of every vector whose id divides by 20 with the whole embeddings table."""
    units = saved(scaled_units(read_corpus_table(spark, folder, "embeddings")), "scaled_vectors")
    return top_products(units, units.where(F.col("vec_id") % 20 == 0), 20)
