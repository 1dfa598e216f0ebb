"""Lines that are copies of others up to a few edits, found by a segment-partition join.

Two lines at most t edits apart share a segment when one of them is cut into
t + 1: t edits cannot touch them all.  Every line is therefore indexed under its
segments, keyed by its length, and looks up the substrings at which a segment
of a line of similar length could stand.  Lines that meet in a key form
clusters.  The lines of a cluster are brought together, and every pair that
shares a segment is verified: what both have in common at either end is set
aside, the rest goes through a bit-parallel automaton over the 2 t + 1 diagonals
that t edits can reach.

Edits are counted in characters, whatever the script.  Lines are told apart by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.llm.components import components, forest, in_block_pairs, linked
from voltscope.llm.near_duplicates import SHINGLE_WORDS, SIMILAR_PERCENT
from voltscope.llm.tables import read_corpus_table, saved
from voltscope.llm.text_arrays import as_characters, as_utf8, common_prefix, common_suffix, mixed, running_hash, shingle_sets, stretch_hash, text_slices, with_words

EDITS = 2
#: Edits may change a tenth of a line at most; of shorter lines only exact copies count.
LINE_CHARACTERS = 10 * EDITS
#: A text of which more than this share is copied lines may be a copy as a whole; those are left to document deduplication.
COPIED_SHARE = 0.5
MEETING_LINES = 8192
MEETING_BYTES = 1 << 23
PAIRS_AT_ONCE = 1 << 17
#: Two megabytes, whatever the number of lines.
FILTER_BITS = 1 << 24


def _character_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, offsets in text_slices(column):
        yield row, *as_characters(data, offsets)


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the lines of all texts, without line breaks, and each line's text."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    text = np.searchsorted(offsets[:-1], np.concatenate([offsets[:-1], breaks]), side="right") - 1
    # An empty text is one empty line, and a text's first line starts where it starts.
    text = np.sort(np.concatenate([np.arange(len(offsets) - 1), text[len(offsets) - 1 :]]))
    ends = np.concatenate([starts[1:] - (text[1:] == text[:-1]), offsets[-1:]])
    return starts, ends, text


def segment_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int = EDITS) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which lines are indexed (even) and looked up (odd), and the line of each."""
    sizes, parts = ends - starts, edits + 1
    keys, lines = [], []

    def add(of_size: np.ndarray, part: int, shift: int, looked_up: int, which: np.ndarray) -> None:
        begin, end = of_size * part // parts + shift, of_size * (part + 1) // parts + shift
        fits = which & (begin >= 0) & (end <= sizes) & (end > begin)
        at = np.flatnonzero(fits)
        content = stretch_hash(sums, starts[at] + begin[at], starts[at] + end[at])
        keys.append(mixed(content + of_size[at].astype(np.uint64) * np.uint64(parts) + np.uint64(part)) & ~np.uint64(1) | np.uint64(looked_up))
        lines.append(at)

    everything = np.ones(len(starts), bool)
    for part in range(parts):
        add(sizes, part, 0, 0, everything)
        for longer in range(edits + 1):
            # Of all edits, at most ``part`` lie before a matching segment and the rest after it.
            for shift in range(max(-part, longer - (edits - part)), min(part, longer + edits - part) + 1):
                add(sizes - longer, part, shift, 1, sizes - longer > 0)
    return np.concatenate(keys), np.concatenate(lines)


def within_edits(data: np.ndarray, sums: np.ndarray, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], edits: int = EDITS) -> np.ndarray:
    """For each pair of stretches (starts, ends) whether at most ``edits`` insertions, deletions or replacements turn one into the other.

    Bit d of ``state[e]`` says that with e edits the stretch of a can be read
    d - edits characters further than that of b.  All pairs take one of b per step.
    """
    (a0, a1), (b0, b1) = a, b
    most = np.minimum(a1 - a0, b1 - b0)
    same = common_prefix(sums, a0, b0, most)
    a0, b0 = a0 + same, b0 + same
    same = common_suffix(sums, a1, b1, most - same)
    a1, b1 = a1 - same, b1 - same
    near = np.abs((a1 - a0) - (b1 - b0)) <= edits
    found = np.zeros(len(a0), bool)
    active = np.flatnonzero(near)
    state = np.zeros((edits + 1, len(active)), np.int64)
    for e in range(edits + 1):
        for d in range(e + 1):
            state[e] |= 1 << (edits + d)
    step, band = 0, (1 << (2 * edits + 1)) - 1
    while len(active):
        over = b0[active] + step >= b1[active]
        if over.any():
            done = active[over]
            found[done] = state[edits][over] >> (a1[done] - a0[done] - step + edits) & 1
            active, state = active[~over], state[:, ~over]
            continue
        character, equal = data[b0[active] + step], np.zeros(len(active), np.int64)
        for d in range(2 * edits + 1):
            at = a0[active] + step + d - edits
            inside = (at >= a0[active]) & (at < a1[active])
            equal |= (inside & (data[np.where(inside, at, 0)] == character)).astype(np.int64) << d
        after = np.empty_like(state)
        after[0] = state[0] & equal
        for e in range(1, edits + 1):
            after[e] = (state[e] & equal | state[e - 1] | state[e - 1] >> 1 | after[e - 1] << 1) & band
        alive = after[edits] != 0
        active, state = active[alive], after[:, alive]
        step += 1
    return found


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key from id and text; rows equal in both are one document here."""
    return docs.withColumn("document_key", F.xxhash64("doc_id", "text"))


def _lines(docs: DataFrame) -> DataFrame:
    """Per document its lines' hashes and sizes; lines without words have hash 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in _character_slices(batch.column("text")):
                starts, ends, text = line_bounds(data, offsets)
                lines = np.where(with_words(data, starts, ends), stretch_hash(running_hash(data), starts, ends) | np.uint64(1), np.uint64(0)).view(np.int64)
                bounds = pa.array(np.searchsorted(text, np.arange(len(offsets))).astype(np.int32))
                part = batch.slice(row, len(offsets) - 1)
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (lines, (ends - starts).astype(np.int32))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("document_key"), *lists], names=["doc_id", "document_key", "lines", "sizes"])

    return docs.select("doc_id", "document_key", "text").mapInArrow(hashed, "doc_id long, document_key long, lines array<long>, sizes array<int>")


def _meeting_lines(docs: DataFrame) -> DataFrame:
    """Links between lines that meet in a key.

    Keys travel as packed arrays, one row per bucket of keys and batch.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in _character_slices(batch.column("text")):
                starts, ends, _ = line_bounds(data, offsets)
                long_enough = ends - starts >= LINE_CHARACTERS
                starts, ends, sums = starts[long_enough], ends[long_enough], running_hash(data)
                nodes, first = np.unique(stretch_hash(sums, starts, ends) | np.uint64(1), return_index=True)
                keys, line = segment_keys(sums, starts[first], ends[first])
                found.append(np.stack([keys, nodes[line]]))
            records = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.uint64)
            bucket = (records[0] >> np.uint64(32)).astype(np.int64) % buckets
            records = records[:, np.argsort(bucket, kind="stable")]
            edges = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])
            full = np.flatnonzero(np.diff(edges))
            packed = [np.ascontiguousarray(records[:, edges[i] : edges[i + 1]].T).tobytes() for i in full]
            yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(packed, pa.binary())], names=["bucket", "records"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.frombuffer(r.as_buffer(), np.uint64).reshape(-1, 2) for batch in batches for r in batch.column("records")]
        records = np.concatenate(held) if held else np.zeros((0, 2), np.uint64)
        records = records[np.argsort(records[:, 0])]
        group = records[:, 0] >> np.uint64(1)
        first = np.searchsorted(group, group)
        indexed = records[first, 0] & np.uint64(1) == 0
        apart = indexed & (records[:, 1] != records[first, 1])
        u, v = forest(records[apart, 1].view(np.int64), records[first[apart], 1].view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

    dealt = docs.select("text").mapInArrow(deal, "bucket long, records binary")
    return dealt.repartition(buckets, "bucket").select("records").mapInArrow(meet, "u long, v long")


def _close_pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of lines of the same meeting that share a segment and are few edits apart."""
    meeting, nodes = table.column("meeting").to_numpy(), table.column("node").to_numpy()
    texts = table.column("line").combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    data, offsets = as_characters(data, offsets - offsets[0])
    starts, ends, sums = offsets[:-1], offsets[1:], running_hash(data)
    keys, line = segment_keys(sums, starts, ends)
    keys = mixed((keys | np.uint64(1)) + meeting[line].view(np.uint64)) & ~np.uint64(1) | keys & np.uint64(1)
    order = np.argsort(keys)
    keys, line = keys[order], line[order]
    # Every indexed record meets all that look its key up.
    index = np.flatnonzero(keys & np.uint64(1) == 0)
    begin, end = (np.searchsorted(keys, keys[index] | np.uint64(1), side=side) for side in ("left", "right"))
    upto = np.concatenate([[0], np.cumsum(end - begin)])
    for start in range(0, int(upto[-1]), PAIRS_AT_ONCE):
        number = np.arange(start, min(start + PAIRS_AT_ONCE, upto[-1]))
        record = np.searchsorted(upto, number, side="right") - 1
        a, b = line[index[record]], line[begin[record] + number - upto[record]]
        a, b = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
        close = within_edits(data, sums, (starts[a], ends[a]), (starts[b], ends[b]))
        yield nodes[a[close]], nodes[b[close]]


def _marked_places(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which every node has its bit set; others rarely, the more the fuller it is."""
    place = F.pmod("node", F.lit(FILTER_BITS))
    words = nodes.groupBy((place / 64).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(node, {FILTER_BITS}) % 64))")).alias("bits"))
    marks = np.zeros(FILTER_BITS // 64, np.int64)
    for word, bits in words.collect():
        marks[word] = bits
    return marks


def line_classes(docs: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every line within a few edits of another, directly or through others."""
    clusters = components(_meeting_lines(docs))
    marks = _marked_places(clusters)

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in _character_slices(batch.column("text")):
                starts, ends, _ = line_bounds(data, offsets)
                long_enough = ends - starts >= LINE_CHARACTERS
                starts, ends = starts[long_enough], ends[long_enough]
                nodes, first = np.unique(stretch_hash(running_hash(data), starts, ends) | np.uint64(1), return_index=True)
                # Most lines are in no cluster; they stay where they are.
                place = nodes.view(np.int64) % FILTER_BITS
                marked = marks[place // 64] >> place % 64 & 1 == 1
                nodes, first = nodes[marked], first[marked]
                texts = pa.array([as_utf8(data[s:e]) for s, e in zip(starts[first].tolist(), ends[first].tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), texts], names=["node", "line"])

    texts = docs.select("text").mapInArrow(lines, "node long, line binary").join(clusters, "node").groupBy("node", "component").agg(F.first("line").alias("line"))
    texts = saved(texts, "line_copies")
    size = texts.groupBy("component").agg(F.count("*").alias("rows"), F.sum(F.octet_length("line")).alias("bytes"))
    blocks = F.ceil(2 * F.greatest(F.col("rows") / MEETING_LINES, F.col("bytes") / MEETING_BYTES)).alias("blocks")
    met = in_block_pairs(texts.join(size.select("component", blocks), "component"), ["component"], "blocks")
    return components(linked(met.select("node", "meeting", "line"), _close_pairs))


def copied_lines(docs: DataFrame) -> DataFrame:
    """Per document its lines and which of them copy a line of an earlier document or place.

    The first line of a class, by doc_id and place, is the original.  Returns
    doc_id, document_key, n_lines, n_characters and copies: an array of (line, size,
    original_doc_id, original_key, original_line).  Null texts have one empty line; lines under 20
    characters count as copies only of equal ones, and lines without words never.
    """
    keyed = _keyed(docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    described = saved(_lines(keyed), "line_copies")
    places = described.select("doc_id", "document_key", F.posexplode(F.arrays_zip("lines", "sizes")).alias("line", "of")).where("of.lines <> 0")
    places = places.select("doc_id", "document_key", "line", F.col("of.lines").alias("node"), F.col("of.sizes").alias("size"))
    here = F.struct("doc_id", "document_key", "line")
    nodes = places.groupBy("node").agg(F.min(here).alias("first"), F.count("*").alias("times"))
    nodes = saved(nodes.join(line_classes(keyed), "node", "left").where("times > 1 or component is not null"), "line_copies")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    originals = nodes.groupBy("component").agg(F.min("first").alias("original"))
    originals = nodes.join(originals, "component").select("node", "original")
    source = [F.col(f"original.{name}").alias(f"original_{short}") for name, short in (("doc_id", "doc_id"), ("document_key", "key"), ("line", "line"))]
    copies = (
        places.join(originals, "node")
        .where(here != F.col("original"))
        .groupBy("document_key")
        .agg(F.sort_array(F.collect_set(F.struct("line", "size", *source))).alias("copies"))
    )
    return described.join(copies, "document_key", "left").select(
        "doc_id", "document_key", F.size("lines").alias("n_lines"), F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_characters"), "copies"
    )


def _main_originals(found: DataFrame) -> DataFrame:
    """Per document the other one that most of its copied characters come from, and the copied lines it would lose as a copy of that one.

    Those are the lines from elsewhere and the repeats.  Documents that only
    repeat themselves are left out.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies, chosen = batch.column("copies"), []
            line, size, source, place = (copies.flatten().field(name).to_numpy() for name in ("line", "size", "original_key", "original_line"))
            edges = np.concatenate([[0], np.cumsum(copies.value_lengths().to_numpy())])
            for key, start, end in zip(batch.column("document_key").to_pylist(), edges[:-1], edges[1:], strict=True):
                part = slice(start, end)
                other = source[part] != key
                if other.any():
                    sources, number = np.unique(source[part][other], return_inverse=True)
                    main = sources[np.argmax(np.bincount(number, size[part][other]))]
                    of_main = np.flatnonzero(source[part] == main)
                    once = of_main[np.unique(place[part][of_main], return_index=True)[1]]
                    chosen.append((key, int(main), np.delete(line[part], once)))
            keys, mains, lines = zip(*chosen, strict=True) if chosen else ((), (), ())
            columns = [pa.array(keys, pa.int64()), pa.array(mains, pa.int64()), pa.array(lines, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["document_key", "main", "elsewhere"])

    return found.select("document_key", "copies").mapInArrow(choose, "document_key long, main long, elsewhere array<int>")


def _without(text: Column, lines: Column) -> Column:
    """The text without the lines of these numbers; all of it where ``lines`` is null."""
    return F.when(lines.isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(lines, i)), "\n"))


def _whole_copies(texts: DataFrame, copied: DataFrame, mostly_copied: DataFrame) -> DataFrame:
    """Those of ``mostly_copied`` that document deduplication will find to be near-duplicates of their main originals.

    Both texts are compared as they will be then: the original without its
    copied lines, the copy without those from elsewhere.
    """
    wanted = mostly_copied.select("main").distinct().withColumnRenamed("main", "document_key")
    originals = texts.join(wanted, "document_key").dropDuplicates(["document_key"]).join(copied, "document_key", "left")
    originals = originals.select(F.col("document_key").alias("main"), _without(F.col("text"), F.col("copied")).alias("original"))
    own = texts.join(mostly_copied, "document_key").select("document_key", "main", "elsewhere", _without(F.col("text"), F.col("elsewhere")).alias("text"))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for a, b in zip(*(shingle_sets(batch.column(name), SHINGLE_WORDS) for name in ("text", "original")), strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                alike.append(common > 0 and 100 * common >= SIMILAR_PERCENT * (len(a) + len(b) - common))
            yield batch.select(["document_key", "main", "elsewhere"]).filter(pa.array(alike, pa.bool_()))

    near = own.join(originals, "main").select("document_key", "main", "elsewhere", "text", "original")
    near = saved(near.mapInArrow(similar, "document_key long, main long, elsewhere array<int>").dropDuplicates(["document_key"]), "line_copies")
    # An original that is itself kept as a copy keeps more lines than it was compared with.
    return near.join(near.select(F.col("document_key").alias("main")), "main", "left_anti").select("document_key", "elsewhere")


def without_copied_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines copied from others; all other columns unchanged but for n_chars, which follows the text.

    Near-duplicates of one other document keep the lines they share with it:
    without them, a torso would be left that no longer looks like its original,
    and document deduplication could not drop it.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    placed = docs.select(F.struct("*").alias("document"), text.alias("text"), F.xxhash64(F.col("doc_id").cast("long"), text).alias("document_key"))
    found = saved(copied_lines(docs).where("copies is not null").dropDuplicates(["document_key"]), "line_copies")
    copied = found.select("document_key", F.col("copies.line").alias("copied"))
    mostly = found.where(F.aggregate("copies.size", F.lit(0).cast("long"), lambda a, b: a + b) > COPIED_SHARE * F.col("n_characters"))
    whole = _whole_copies(placed.select("document_key", "text"), copied, saved(_main_originals(mostly), "line_copies"))
    drop = copied.join(whole, "document_key", "left").select("document_key", F.coalesce("elsewhere", "copied").alias("copied_lines"))
    joined = placed.join(drop, "document_key", "left")
    kept = _without(F.col("text"), F.col("copied_lines"))
    columns = {name: F.col("document")[name] for name in docs.columns}
    columns["text"] = F.when(F.col("copied_lines").isNull(), columns["text"]).otherwise(kept)
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("copied_lines").isNull(), columns["n_chars"]).otherwise(F.length(kept))
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def document_line_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document of the whole table, how many of its lines copy others and the documents they come from."""
    found = copied_lines(read_corpus_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        F.col("n_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("copies"), F.lit(0)).cast("long").alias("n_copied_lines"),
        F.sort_array(F.array_distinct(F.coalesce("copies.original_doc_id", F.array().cast("array<long>")))).alias("original_doc_ids"),
    )
