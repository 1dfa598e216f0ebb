"""Byte-pair encoding and decoding as streaming transducers.

A merge list fixes how far one has to look ahead: whether two tokens merge can
depend on what follows them, but only through merges of higher priority, and
each of those again only through higher ones.  Following these chains through
the list gives the number of bytes after a token that can still change it.
The encoder therefore reads a bounded window, emits the tokens that end that
far before the window's end, and moves on: constant memory and linear time for
any text, even one without a single blank.

Decoding feeds the tokens' bytes to a UTF-8 state machine that holds at most
the three bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.llm.tables import read_corpus_table

#: How the byte-level vocabularies cut text before merging; merges never cross a cut.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WINDOW = 128
REMEMBERED_PIECES = 150_000
_NO_MERGE = 1 << 62


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """How many bytes after a token can still decide whether it stays as it is.

    ``beyond[i]`` is that number for the result of merge i: its right part may
    be taken by an earlier merge with what follows, and so may, less the right
    part's length, its left part.
    """
    beyond: dict[bytes, int] = defaultdict(int)
    taken: dict[bytes, int] = defaultdict(int)
    most = 0
    for left, right in merges:
        depth = max(beyond[right], taken[right], beyond[left] - len(right), taken[left] - len(right))
        beyond[left + right] = depth
        taken[left] = max(taken[left], len(right) + depth)
        most = max(most, depth, taken[left])
    return most


class Transducer:
    """Encoder and decoder of one byte-level vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        as_byte = byte_characters()
        to_bytes = lambda token: bytes(as_byte[c] for c in token)
        vocabulary = stored["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"]]
        self.byte_ids = [vocabulary[c] for c, _ in sorted(as_byte.items(), key=lambda item: item[1])]
        self.merged = [vocabulary[a + b] for a, b in pairs]
        self.rank = {vocabulary[a] << 32 | vocabulary[b]: i for i, (a, b) in reversed(list(enumerate(pairs)))}
        self.lookahead = sufficient_lookahead((to_bytes(a), to_bytes(b)) for a, b in pairs)
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.bytes_of = {i: to_bytes(token) for token, i in vocabulary.items() if token not in self.special}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        self.window = max(WINDOW, *map(len, self.bytes_of.values()))
        self.cut = regex.compile(PIECES).findall
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if self.special else lambda text: [text]
        self.packed = {i: i.to_bytes(4, "little") for i in self.bytes_of}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """Apply all merges to a short stretch, best rank first, leftmost first."""
        tokens = [self.byte_ids[b] for b in data]
        rank = self.rank.get
        ranks = [rank(a << 32 | b, _NO_MERGE) for a, b in pairwise(tokens)]
        while ranks and (best := min(ranks)) < _NO_MERGE:
            i = ranks.index(best)
            tokens[i] = token = self.merged[best]
            del tokens[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(tokens[i - 1] << 32 | token, _NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank(token << 32 | tokens[i + 1], _NO_MERGE)
        return tokens

    def stable_tokens(self, data: bytes) -> Iterator[int]:
        """The tokens of a piece, each emitted once nothing that follows can change it."""
        start, reach = 0, self.window + self.lookahead
        while len(data) - start > reach:
            end = start + self.window
            for token in self.merge(data[start : start + reach]):
                length = len(self.bytes_of[token])
                if start + length > end:
                    break
                start += length
                yield token
        yield from self.merge(data[start:])

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        found = []
        for i, part in enumerate(self.split(text)):
            if i % 2:
                found.append(self.special[part].to_bytes(4, "little"))
                continue
            for piece in self.cut(part):
                found.append(self.known.get(piece) or self._learn(piece))
        return b"".join(found)

    def _learn(self, piece: str) -> bytes:
        """Encode a piece that is not at hand and remember it; pieces not met for long are forgotten."""
        ids = self.older.get(piece)
        if ids is None:
            data = piece.encode()
            if len(data) > self.window:
                return b"".join([self.packed[token] for token in self.stable_tokens(data)])
            ids = b"".join([self.packed[token] for token in self.merge(data)])
        if len(self.known) >= REMEMBERED_PIECES:
            self.known, self.older = {}, self.known
        self.known[piece] = ids
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        tokens = np.frombuffer(ids, "<u4")
        parts = [machine.decode(b"".join(map(self.bytes_of.__getitem__, tokens[i : i + 4096].tolist()))) for i in range(0, len(tokens), 4096)]
        return "".join(parts) + machine.decode(b"", final=True)


@cache
def transducer(path: str) -> Transducer:
    """One transducer per worker process and vocabulary."""
    return Transducer(path)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and the ids of its text as little-endian 32-bit integers.

    Strings of special tokens in a text become those tokens.  Null and empty
    texts have no ids.  Columns other than doc_id and text take no part.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = transducer(vocabulary)
        for batch in batches:
            ids = pa.array([coder.encode(text.as_py() or "") for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The encoded rows with the text their ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = transducer(vocabulary)
        for batch in batches:
            yield _with_text(batch.column("doc_id"), batch.column("ids"), coder)

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """What ``decode_ids`` gives for ``encode_texts``, in one worker that loads the vocabulary once."""

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = transducer(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = pa.array([coder.encode(text.as_py() or "") for text in part.column("text")], pa.binary())
                yield _with_text(part.column("doc_id"), ids, coder)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(both, "doc_id long, ids binary, text string")


def _with_text(doc_id: pa.Array, ids: pa.Array, coder: Transducer) -> pa.RecordBatch:
    text = pa.array([coder.decode(row.as_py()) for row in ids], pa.string())
    return pa.RecordBatch.from_arrays([doc_id, ids, text], names=["doc_id", "ids", "text"])


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode all texts, decode the ids, and digest both."""
    return encode_and_decode(docs, vocabulary or default_vocabulary()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded whole documents table."""
    return round_trip(read_corpus_table(spark, folder, "documents"))
