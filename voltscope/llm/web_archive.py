"""WARC archives of captured pages, with an index merged from sorted runs.

Every task writes its captures to one archive, a gzip member per record, and
sorts the index entries of that archive by URL key and time: a run.  Payloads
captured more than once are stored once; the other captures become revisit
records that refer to it.

The runs are then merged into capture histories: all entries in order of URL
key and time.  Keys drawn from the runs cut the order into ranges; each range
gets its stretch of every run, already sorted, and merges them with a tree of
losers.  Ranges are cut by key and time, so that even a single URL captured
without end is spread over many of them.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscope.config import work_dir
from voltscope.llm.store_files import new_file, open_file
from voltscope.llm.tables import saved

REVISIT_BYTES = 1000
#: Keys drawn per range to place the cuts; they only balance the ranges.
DRAWN_KEYS = 50
#: What stands in a record for the id of a page without one.
UNNUMBERED = "unnumbered"
ENTRY = "url_key string, captured_us long, page_id long, path string, offset long, length long"
_READ_FIELDS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
_ENTRY_FIELDS = ["url_key", "captured_us", "page_id", "path", "offset", "length"]


def url_key(url: str | None) -> str:
    """The URL with its host's labels reversed, so that a site's pages sort together; empty for null."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return url.lower()
    reversed_host = ",".join(reversed(host.split("."))) + (f":{port}" if port else "")
    return f"{reversed_host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _one_line(value: str) -> str:
    """Header values hold no line breaks; they and the escape character are percent-encoded."""
    return value.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def record(page_id: int | None, url: str, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member.  A revisit holds the response's head without its payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:capture:{UNNUMBERED if page_id is None else page_id}>",
        f"WARC-Target-URI: {_one_line(url)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:capture:{refers_to}>"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parsed(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The fields, the HTTP fields and the payload of a record."""
    fields, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    named = lambda lines: dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    warc = named(fields)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, named(http), payload


def _captures(pages: DataFrame) -> DataFrame:
    """Pages with payload, digest and, for repeats of a long payload, the page that keeps it: the one with the largest id."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("date"),
        F.unix_micros("captured_at").alias("captured_us"),
        html.cast("binary").alias("payload"),
        F.sha1(html.cast("binary")).alias("digest"),
    )
    repeated = (
        captures.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy(F.col("digest").alias("of"))
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("times"))
        .where("times > 1")
    )
    return captures.join(repeated, captures["digest"] == repeated["of"], "left").withColumn(
        "refers_to", F.when(F.col("kept") != F.col("page_id"), F.col("kept"))
    )


def write_archives(pages: DataFrame) -> DataFrame:
    """Store pages (page_id, url, html, captured_at) and return the index entries, each archive's sorted.

    Null html is an empty payload, a null url an empty one.  A page without an
    id is a response of its own.  Other columns take no part.
    """
    folder = f"{work_dir(pages.sparkSession, 'web_archive')}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, path, file, offset = [], None, None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if file is None:
                    path, file = new_file(folder, ".warc.gz")
                member = record(row["page_id"], row["url"], row["date"] or "", row["payload"], row["digest"], row["refers_to"])
                file.write(member)
                entries.append((url_key(row["url"]), row["captured_us"], row["page_id"], path, offset, len(member)))
                offset += len(member)
        if file is not None:
            file.close()
            yield _as_batch(sorted(entries, key=_order))

    columns = ["page_id", "url", "date", "captured_us", "payload", "digest", "refers_to"]
    return saved(_captures(pages).select(columns).mapInArrow(write, ENTRY), "web_archive")


def _order(entry: tuple) -> tuple:
    """URL key, then time and page, each with null first."""
    return entry[0].encode(), entry[1] is not None, entry[1], entry[2] is not None, entry[2]


def _as_batch(entries: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*entries, strict=True), kinds, strict=True)], names=_ENTRY_FIELDS)


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers.

    Each inner node keeps the run that lost there; the winner of all stands at
    the top.  After it gives its entry, its next one replays only the matches
    on its own way up: one comparison per level.
    """
    sources = [iter(run) for run in runs]
    k = len(sources)
    ended = (1,)

    def following(i: int) -> tuple:
        entry = next(sources[i], None)
        return ended if entry is None else (0, _order(entry), i, entry)

    heads = [following(i) for i in range(k)]
    losers = [-1] * k

    def settle(i: int) -> int:
        """Play run i upwards; at a node not played yet it waits for its opponent."""
        node = (i + k) // 2
        while node:
            if losers[node] < 0:
                losers[node] = i
                return -1
            if heads[losers[node]] < heads[i]:
                losers[node], i = i, losers[node]
            node //= 2
        return i

    winner = -1
    for i in range(k):
        winner = max(winner, settle(i))
    while k and heads[winner] is not ended:
        yield heads[winner][3]
        heads[winner] = following(winner)
        winner = settle(winner)


def capture_histories(index: DataFrame) -> DataFrame:
    """All index entries in order of URL key and time, from partition to partition and within each."""
    ranges = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, ranges * DRAWN_KEYS / max(index.count(), 1))
    drawn = sorted(_order(tuple(row)) for row in index.select("url_key", "captured_us", "page_id").sample(share, 3).collect())
    cuts = drawn[DRAWN_KEYS::DRAWN_KEYS]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per range and run: the run's entries in that range, in order."""
        for batch in batches:
            orders = [_order(row) for row in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)]
            for start, end in pairwise(_run_edges(orders)):
                edges = [start, *(bisect_left(orders, key, start, end) for key in cuts), end]
                full = [i for i, (a, b) in enumerate(pairwise(edges)) if a < b]
                entries = pa.StructArray.from_arrays(batch.slice(start, end - start).columns, names=_ENTRY_FIELDS)
                lists = pa.ListArray.from_arrays(pa.array([edges[i] - start for i in full] + [end - start], pa.int32()), entries)
                yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), lists], names=["range", "entries"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((number, run) for batch in batches for number, run in zip(batch.column("range").to_pylist(), batch.column("entries"), strict=True))
        for _, runs in groupby(rows, key=itemgetter(0)):
            merged = merge_runs([tuple(entry.values()) for entry in run.as_py()] for _, run in runs)
            while part := list(islice(merged, 10_000)):
                yield _as_batch(part)

    stretches = index.mapInArrow(cut, f"range long, entries array<struct<{ENTRY}>>")
    return stretches.repartitionByRange(ranges, "range").sortWithinPartitions("range").mapInArrow(merge, ENTRY)


def _run_edges(orders: list[tuple]) -> list[int]:
    """Where sorted runs begin in a list of keys, and its end."""
    return [0, *(i for i in range(1, len(orders)) if orders[i] < orders[i - 1]), len(orders)] if orders else []


def read_archives(index: DataFrame) -> DataFrame:
    """Fetch every indexed record from its archive and check what it says about its payload.

    A response's size and digest are computed from the payload read, a
    revisit's are those its record states.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            found = []
            for path, offset, length in zip(*(batch.column(name).to_pylist() for name in ("path", "offset", "length")), strict=True):
                if path != opened:
                    opened, file = path, open_file(path)
                file.seek(offset)
                warc, http, payload = parsed(file.read(length))
                name = lambda field: warc[field].removeprefix("<urn:capture:").removesuffix(">")
                number = lambda field: None if name(field) == UNNUMBERED else int(name(field))
                if warc["WARC-Type"] == "response":
                    found.append((number("WARC-Record-ID"), len(payload), hashlib.sha1(payload).hexdigest(), "response", None))
                else:
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    found.append((number("WARC-Record-ID"), int(http["Content-Length"]), digest, "revisit", number("WARC-Refers-To")))
            if found:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, batch.column("url_key")], names=[*_READ_FIELDS, "url_key"])

    placed = index.repartition("path").sortWithinPartitions("path", "offset")
    return placed.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url_key string")
