"""Token ids in compressed planes, for training loaders that read from any place.

A shard holds the ids of consecutive documents.  It is cut into blocks of a
fixed number of ids.  Each block is transposed: the first plane holds the
lowest byte (or bit) of every id, the next plane the next, and so on.  High
planes are nearly constant and compress to almost nothing.  Every plane is
compressed on its own with zstandard.

    shard  = b"IDPLANE1", planes of block 0, planes of block 1, ..., index, footer
    index  = per block: offset, number of ids, compressed size of each plane (64-bit integers)
    footer = planes per block, number of blocks, ids per block (64-bit integers)

The index tells where each block lies, so a reader fetches only the blocks of
the range it wants.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyarrow import NativeFile
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltscope.config import work_dir
from voltscope.llm.bpe import byte_characters
from voltscope.llm.store_files import new_file, open_file
from voltscope.llm.tables import read_corpus_table, saved

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 16
END_ID = 1
REMEMBERED_WORDS = 600_000
#: Words of these characters alone, and how the vocabulary cuts them in lower case before merging.  All of them are
#: in composed form, and their letters have one lower-case letter each, among them too.
LATIN_WORD = "[!-~À-ÖØ-öø-įı-ſ]+"
LATIN_PIECES = "'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+"


def to_planes(ids: np.ndarray, bits: bool) -> np.ndarray:
    """One row per plane, lowest first: 4 rows of bytes, or 32 rows of packed bits."""
    planes = np.ascontiguousarray(ids.astype("<u4")).view(np.uint8).reshape(-1, 4).T
    if not bits:
        return np.ascontiguousarray(planes)
    return np.packbits((planes[:, None, :] >> np.arange(8, dtype=np.uint8)[None, :, None] & 1).reshape(32, -1), axis=1)


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    rows = np.frombuffer(b"".join(planes), np.uint8).reshape(len(planes), -1)
    if len(planes) == 32:
        values = np.unpackbits(rows, axis=1, count=count).reshape(4, 8, count)
        rows = (values << np.arange(8, dtype=np.uint8)[None, :, None]).sum(axis=1, dtype=np.uint8)
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class ShardWriter:
    """Appends ids to one shard and holds no more than a block of them."""

    def __init__(self, file: NativeFile, block_ids: int = BLOCK_IDS, bits: bool = False):
        self.file, self.block_ids, self.bits = file, block_ids, bits
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.index: list[list[int]] = []
        self.offset = file.write(MAGIC)
        self.packer = zstandard.ZstdCompressor(level=3)

    def append(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= self.block_ids:
            joined = np.concatenate(self.waiting)
            whole = len(joined) - len(joined) % self.block_ids
            for start in range(0, whole, self.block_ids):
                self._write(joined[start : start + self.block_ids])
            self.waiting, self.n_waiting = [joined[whole:].copy()], len(joined) - whole

    def _write(self, ids: np.ndarray) -> None:
        planes = [self.packer.compress(plane.tobytes()) for plane in to_planes(ids, self.bits)]
        self.index.append([self.offset, len(ids), *map(len, planes)])
        self.offset += self.file.write(b"".join(planes))

    def close(self) -> None:
        if self.n_waiting:
            self._write(np.concatenate(self.waiting))
        self.file.write(np.array(self.index, "<i8").tobytes())
        self.file.write(np.array([32 if self.bits else 4, len(self.index), self.block_ids], "<i8").tobytes())
        self.file.close()


class ShardReader:
    """Reads any range of a shard's ids, block by block."""

    def __init__(self, file: NativeFile):
        self.file = file
        size = file.size()
        file.seek(size - 24)
        n_planes, n_blocks, self.block_ids = np.frombuffer(file.read(24), "<i8").tolist()
        width = 8 * (2 + n_planes)
        file.seek(size - 24 - n_blocks * width)
        self.index = np.frombuffer(file.read(n_blocks * width), "<i8").reshape(n_blocks, 2 + n_planes)
        self.unpacker = zstandard.ZstdDecompressor()
        self.held: tuple[int, np.ndarray] = (-1, np.zeros(0, "<u4"))

    def _block(self, number: int) -> np.ndarray:
        if self.held[0] != number:
            offset, count, *sizes = self.index[number].tolist()
            self.file.seek(offset)
            planes = [self.unpacker.decompress(self.file.read(size)) for size in sizes]
            self.held = (number, from_planes(planes, count))
        return self.held[1]

    def read(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` on, in parts of at most a block."""
        while count > 0:
            number, skipped = divmod(start, self.block_ids)
            part = self._block(number)[skipped : skipped + count]
            yield part
            start, count = start + len(part), count - len(part)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins words across it.

    Such a tokenizer gives a text the ids of its words, one after the other, so
    each distinct word goes through the library once while it is remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        # str.split also cuts at these four controls, which are no white space to the tokenizer.
        self.separators = regex.compile("[\x1c-\x1f]").search
        self.words = regex.compile(r"\S+").findall
        self.pieces: dict[str, bytes] = {}
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.is_latin = re.compile(LATIN_WORD).fullmatch
        self.latin_pieces = re.compile(LATIN_PIECES).findall
        self.characters = {byte: character for character, byte in byte_characters().items()}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; none for null."""
        cut = [(self.words(text) if self.separators(text) else text.split()) if text else [] for text in texts]
        new = set().union(*cut).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = {}
            new = set().union(*cut)
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def _learn(self, words: set[str]) -> None:
        """Latin words go straight to the library's merges, others (and special tokens, which start with <|) through its whole chain."""
        tokenize, pieces, other = self.tokenizer.model.tokenize, self.pieces, []
        if len(pieces) > REMEMBERED_WORDS:
            pieces.clear()
        for word in words:
            if self.is_latin(word) and "<|" not in word:
                # Capitals and punctuation make many words of one piece.
                found = [word.lower()] if word.isalpha() else self.latin_pieces(word.lower())
                for piece in found:
                    if piece not in pieces:
                        spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.characters)
                        pieces[piece] = b"".join([self.packed[token.id] for token in tokenize(spelled)])
                self.known[word] = pieces[found[0]] if len(found) == 1 else b"".join([pieces[piece] for piece in found])
            else:
                other.append(word)
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self.known[word] = pack(f"<{len(found.ids)}I", *found.ids)


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and tokenizer."""
    return WordEncoder(path)


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int = END_ID, bits: bool = False) -> DataFrame:
    """Encode all texts and store their ids in ascending doc_id order, each text followed by ``end_id``.

    Returns where each document lies: doc_id, path and number of its shard,
    its first place in the shard and overall, and its number of ids.  A null
    text counts as empty and has its end id only.  A null doc_id comes first;
    rows that repeat an id follow each other, ordered by text.
    """
    folder = f"{work_dir(docs.sparkSession, 'token_store')}/shards"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(tokenizer), None
        end = np.array([end_id], "<u4")
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                if shard is None:
                    path, file = new_file(folder, ".ids")
                    shard = ShardWriter(file, bits=bits)
                places, counts = [], []
                for ids in encoder.encode(part.column("text").to_pylist()):
                    places.append(shard.n_ids)
                    shard.append(np.concatenate([np.frombuffer(ids, "<u4"), end]))
                    counts.append(shard.n_ids - places[-1])
                number = pa.array([TaskContext.get().partitionId()] * len(places), pa.int64())
                columns = [part.column("doc_id"), pa.array([path] * len(places)), number, pa.array(places, pa.int64()), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "path", "shard", "place", "n_tokens"])
        if shard is not None:
            shard.close()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = saved(ordered.mapInArrow(write, "doc_id long, path string, shard long, place long, n_tokens long"), "token_store")
    # One row per shard.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = written.groupBy("shard").agg(F.sum("n_tokens").alias("ids")).select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    return written.join(shards, "shard").select("doc_id", "path", "shard", "place", (F.col("first") + F.col("place")).alias("start"), "n_tokens")


def read_checksums(stored: DataFrame) -> DataFrame:
    """Read every document's ids back from its shard and add their CRC-32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, reader = None, None
        for batch in batches:
            sums = []
            for path, place, count in zip(*(batch.column(c).to_pylist() for c in ("path", "place", "n_tokens")), strict=True):
                if path != opened:
                    opened, reader = path, ShardReader(open_file(path))
                crc = 0
                for ids in reader.read(place, count):
                    crc = zlib.crc32(ids.tobytes(), crc)
                sums.append(crc)
            columns = [batch.column(name) for name in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    rows = stored.select("doc_id", "path", "place", "start", "n_tokens").repartition("path").sortWithinPartitions("path", "place")
    return rows.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of the whole documents table to shards and read them back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_checksums(write_tokens(read_corpus_table(spark, folder, "documents"), tokenizer))
