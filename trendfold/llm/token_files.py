"""Token ids as binary files: one id array per file, with Elias-Fano coded document boundaries.

A file holds a run of documents in ascending id order::

    header   magic, version, bytes per id, documents, tokens, low bits, section lengths
    upper    \\
    lower     > document boundaries, see ``elias_fano``
    samples  /
    keys     document ids, 64-bit; a byte each that is 0 for a null id
    ids      all token ids, little-endian

A reader finds any document's ids from the boundaries and range-reads just those.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendfold.llm.stores import RangeReader, spread, write_file
from trendfold.llm.word_hash import split_words, text_slices
from trendfold.llm.elias_fano import EliasFano
from trendfold.sources.tables import Workspace

#: A file is closed once it holds this many tokens; a longer document gets one of its own size.
FILE_TOKENS = 1 << 23
#: Tokens read at a time.
READ_TOKENS = 1 << 20
#: Word spellings whose ids a task remembers.
REMEMBERED_WORDS = 1_000_000
END_ID = 2

_HEADER = struct.Struct("<8sHHQQQ3Q")
_MAGIC = b"tokenids"


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer that never joins text across white space.

    Such a tokenizer gives a text the ids of its words one after another, and keeps
    a closing mark apart from the letters before it.  So each distinct spelling is
    encoded once, and texts are put together by array look-ups.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self._place: dict[int, int] = {}
        self._begin = np.zeros(1, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        # Normalising and splitting leave a word of ASCII letters as it is, once in lower case.
        plain = [w.isascii() and w.isalpha() for w in words]
        others = iter(self._tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        model = self._tokenizer.model
        return [[t.id for t in model.tokenize(w.lower())] if p else next(others).ids for w, p in zip(words, plain)]

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        found = self._encode_words(words)
        self._place.update(zip(hashes, range(len(self._begin) - 1, len(self._begin) - 1 + len(hashes))))
        ends = self._begin[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)
        self._begin = np.concatenate((self._begin, ends))
        self._ids = np.concatenate((self._ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32)))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by ``end_id``, and the number of ids of each text."""
        words = split_words(texts, lower_ascii=True, marks=b".,;:!?")
        raw = words.data.tobytes()
        # Names of special tokens are told apart by case, so words that may hold one keep theirs.
        opening = np.flatnonzero((words.data[:-1] == ord("<")) & (words.data[1:] == ord("|")))
        for i in np.unique(np.searchsorted(words.starts, opening, side="right") - 1):
            spelling = raw[words.starts[i] : words.ends[i]]
            words.hashes[i] = int.from_bytes(hashlib.blake2b(spelling, digest_size=8).digest(), "little")
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self._place) > REMEMBERED_WORDS:
            self._forget()
        new = [i for i, key in enumerate(keys) if key not in self._place]
        if new:
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._learn([keys[i] for i in new], [raw[a:b].decode() for a, b in spans])
        place = np.fromiter((self._place[key] for key in keys), dtype=np.int64, count=len(keys))[inverse]
        begin, counts = self._begin[place], self._begin[place + 1] - self._begin[place]
        ends = np.concatenate(([0], np.cumsum(counts)))
        lengths = np.diff(ends[words.offsets])
        ids = self._ids[np.repeat(begin - ends[:-1], counts) + np.arange(ends[-1])]
        return np.insert(ids, np.cumsum(lengths), np.uint32(end_id)), lengths + 1


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def pack(keys: list[int | None], lengths: np.ndarray, ids: np.ndarray, id_type: str) -> list[bytes]:
    """The sections of one file."""
    bounds = EliasFano.encode(np.concatenate(([0], np.cumsum(lengths))))
    has_key = np.array([k is not None for k in keys], dtype=np.uint8)
    width = np.dtype(id_type).itemsize
    sections = [bounds.upper.tobytes(), bounds.lower.tobytes(), bounds.samples.astype("<u8").tobytes()]
    header = _HEADER.pack(_MAGIC, 1, width, len(keys), len(ids), bounds.low_bits, *map(len, sections))
    numbers = np.array([k or 0 for k in keys], dtype="<i8")
    return [header, *sections, numbers.tobytes(), has_key.tobytes(), ids.astype(id_type).tobytes()]


class TokenFile:
    """One written file: its document ids and boundaries, and range reads of token ids."""

    def __init__(self, path: str):
        self._reader = RangeReader(path)
        magic, _, width, self.n_docs, self.n_tokens, low_bits, *sizes = _HEADER.unpack(self._reader.read(0, _HEADER.size))
        if magic != _MAGIC:
            raise ValueError(f"not a token file: {path}")
        at, parts = _HEADER.size, []
        for size in (*sizes, 8 * self.n_docs, self.n_docs):
            parts.append(self._reader.read(at, size))
            at += size
        upper, lower = (np.frombuffer(x, dtype=np.uint8) for x in parts[:2])
        self.bounds = EliasFano(self.n_docs + 1, low_bits, upper, lower, np.frombuffer(parts[2], dtype="<u8"))
        self.keys = np.ma.array(np.frombuffer(parts[3], dtype="<i8"), mask=np.frombuffer(parts[4], dtype=np.uint8) == 0)
        self._ids_at, self._type = at, np.dtype(f"<u{width}")

    def ids(self, start: int, end: int) -> np.ndarray:
        """Token ids ``start`` to ``end - 1`` of the file."""
        width = self._type.itemsize
        return np.frombuffer(self._reader.read(self._ids_at + start * width, (end - start) * width), dtype=self._type)

    def document(self, i: int) -> np.ndarray:
        """The token ids of the file's document ``i``."""
        start, end = self.bounds.between(i, i + 2)
        return self.ids(start, end)

    def close(self) -> None:
        self._reader.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, as_stored: bool = False) -> DataFrame:
    """Encode ``text`` of every row and write the files, in ascending ``doc_id`` order.

    With ``as_stored`` the order is that of the rows in the Parquet files from which
    ``docs`` was read, such as a mix written in its order.

    Returns one row per file: ``path``, ``part`` and ``nth`` (their order), ``n_docs``
    and ``n_tokens``.  Null text is empty and gives the end id alone; null ids come
    first; rows that share an id are written one after another; an empty table
    gives no file.  The result must be written before use, since computing it
    again writes the files again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = encoder(tokenizer_file), TaskContext.get().partitionId()
        id_type = "<u2" if max(words.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
        keys: list[int | None] = []
        lengths: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        nth = held = 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/part-{part:06d}-{nth:04d}-{uuid.uuid4().hex}.tokens"
            write_file(path, *pack(keys, np.concatenate(lengths), np.concatenate(ids), id_type))
            row = {"path": path, "part": part, "nth": nth, "n_docs": len(keys), "n_tokens": held}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for piece in text_slices(batch, "text"):
                found, counts = words.encode(piece.column("text"), end_id)
                keys += piece.column("doc_id").to_pylist()
                ids.append(found.astype(id_type))
                lengths.append(counts)
                held += len(found)
                if held >= FILE_TOKENS:
                    yield close()
                    keys, lengths, ids = [], [], []
                    nth, held = nth + 1, 0
        if keys:
            yield close()

    schema = pa.schema([("path", pa.string()), ("part", pa.int32()), ("nth", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
    places = [F.col("doc_id")]
    if as_stored:
        row = docs.metadataColumn("_metadata")
        places = [row["file_name"], row["row_index"]]
    order = [f"place{i}" for i in range(len(places))]
    ordered = docs.select("doc_id", "text", *(place.alias(name) for place, name in zip(places, order)))
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    return ordered.mapInArrow(write, "path string, part int, nth int, n_docs long, n_tokens long")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` in the whole id sequence, ``n_tokens``, ``ids_crc32``.

    ``files`` is the written table of ``write_token_files``.  The checksum covers the
    ids as little-endian unsigned 32-bit integers.
    """
    earlier = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                bounds = file.bounds.between(0, file.n_docs + 1)
                at = 0
                while at < file.n_docs:
                    to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + READ_TOKENS, side="right")) - 1)
                    ids = file.ids(bounds[at], bounds[to]).astype("<u4")
                    cuts = bounds[at : to + 1] - bounds[at]
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
                    columns = [file.keys[at:to].tolist(), bounds[at:to] + row["base"], np.diff(cuts), sums]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
                    at = to
                file.close()

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    return spread(placed).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_tokens(docs: DataFrame, tokenizer_file: str | None = None, as_stored: bool = False) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and describe each document as read back."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    space = Workspace(docs.sparkSession)
    return read_token_files(space.materialize(write_token_files(docs, space.path("tokens"), path, as_stored=as_stored), "token_files"))


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token files written for the whole table."""
    return stored_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
