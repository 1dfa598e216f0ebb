"""Connected components of graphs too large for one machine, and union-find for the part a task holds.

Tasks that find many links between the same rows pass on a spanning forest
instead: as many components, never more links than rows.  ``components`` then
joins the forests by alternating large-star and small-star steps: every node
hands the smallest node it knows to its larger neighbours, then to its smaller
ones, until each component is a star around its smallest node.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscope.llm.tables import saved

LINKS_AT_ONCE = 1 << 18


def labels_of(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node reachable from each of the nodes 0 to n - 1 over the links (a, b)."""
    label = np.arange(n)
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while not np.array_equal(jumped := label[label], label):
            label = jumped
    return label


def forest(ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that connects what the links (ids_a, ids_b) connect: each node with the smallest of its component."""
    nodes, places = np.unique(np.concatenate([ids_a, ids_b]), return_inverse=True)
    label = labels_of(places[: len(ids_a)], places[len(ids_a) :], len(nodes))
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and its component's smallest node for every node of ``links`` (u, v), which holds two longs; order and repeats don't matter."""
    links = saved(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "components")
    state = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = links.union(links.select("v", "u")).toDF("u", "v")
        smallest = _smallest(both).withColumn("m", F.least("u", "m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = large.join(_smallest(large), "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("link"))
        links = saved(small.select("link.*").where("u <> v").distinct(), "components")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())


def in_block_pairs(rows: DataFrame, group: Sequence[str], blocks: str) -> DataFrame:
    """Split large groups into blocks so that every two rows of a group still meet.

    The column ``blocks`` holds the number of blocks of the row's group and
    ``node`` deals the rows out.  Each row is copied to every pair of blocks
    that holds its own; the new column ``meeting`` names the group and pair.
    A group of up to two blocks is one meeting, its rows not copied.
    """
    count = F.greatest(F.col(blocks).cast("long"), F.lit(1).cast("long"))
    own = F.pmod(F.xxhash64("node"), count)
    others = F.filter(F.sequence(F.lit(0).cast("long"), count - 1), lambda i: i != own)
    pairs = F.when(count <= 2, F.array(F.lit(0).cast("long"))).otherwise(F.transform(others, lambda i: F.least(i, own) * count + F.greatest(i, own)))
    return rows.withColumn("pair", F.explode(pairs)).withColumn("meeting", F.xxhash64(*group, "pair")).drop("pair")


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches sorted by ``meeting`` so that each table holds whole meetings only."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("meeting").to_numpy()
        start = int(np.searchsorted(keys, keys[-1]))
        if held and (start or held[-1].column("meeting")[-1].as_py() != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        elif start:
            yield pa.Table.from_batches([batch.slice(0, start)])
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def linked(rows: DataFrame, pairs_of) -> DataFrame:
    """Run ``pairs_of`` over whole meetings and pass on a spanning forest of the pairs (u, v) it finds."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        u, v = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for table in meetings(batches):
            for a, b in pairs_of(table):
                u, v = np.concatenate([u, a]), np.concatenate([v, b])
                if len(u) > LINKS_AT_ONCE:
                    u, v = forest(u, v)
        u, v = forest(u, v)
        yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(link, "u long, v long")
