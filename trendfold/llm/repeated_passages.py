"""Removing passages that repeat across documents, by winnowed anchors extended both ways.

The least hash of the seven-word grams in a window of thirteen words is the window's
anchor.  Equal windows have equal anchors, so only windows whose anchor occurs in two
different texts can repeat.  Those are extended to all their words and matched on the
whole; runs of matched windows are the maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendfold.llm.word_hash import Words, mix, split_words, text_keys, text_slices, window_hashes, window_mask
from trendfold.sources.tables import Workspace

WINDOW_WORDS = 13
ANCHOR_WORDS = 7


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window that lies in one text, and its anchor."""
    grams = window_hashes(words.hashes, ANCHOR_WORDS)
    n = len(words.hashes) - WINDOW_WORDS + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), grams[:0]
    least, span = grams, 1
    while span < WINDOW_WORDS - ANCHOR_WORDS + 1:
        step = min(span, WINDOW_WORDS - ANCHOR_WORDS + 1 - span)
        least, span = np.minimum(least[: len(least) - step], least[step:]), span + step
    starts = np.flatnonzero(window_mask(words.offsets, WINDOW_WORDS))
    return starts, least[starts]


def _profiles(docs: DataFrame) -> DataFrame:
    """Words, key and digest of each whole text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, "text"):
                texts = piece.column("text")
                words = split_words(texts)
                digests = [hashlib.sha256(b" ".join((t or "").encode().split())).digest() for t in texts.to_pylist()]
                columns = [piece.column("doc_id"), pa.array(np.diff(words.offsets)), pa.array(text_keys(words).view(np.int64)), pa.array(digests, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "text_key", "digest"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, n_words long, text_key long, digest binary")


def _anchor_rows(docs: DataFrame) -> DataFrame:
    """The distinct anchors of every text; of equal texts a task reads only the first."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for piece in text_slices(batch, "text"):
                words = split_words(piece.column("text"))
                keys = text_keys(words)
                fresh = np.zeros(len(keys), dtype=bool)
                _, first = np.unique(keys, return_index=True)
                fresh[[i for i in first.tolist() if int(keys[i]) not in seen]] = True
                seen.update(keys[fresh].tolist())
                starts, least = anchors(words)
                rows = words.text_ids()[starts]
                # Neighbouring windows mostly share their anchor.
                new = fresh[rows]
                new[1:] &= (least[1:] != least[:-1]) | (rows[1:] != rows[:-1])
                columns = [pa.array(least[new].view(np.int64)), pa.array(keys[rows[new]].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "text_key"])

    return docs.select("text").mapInArrow(read, "anchor long, text_key long")


def _extended(texts: DataFrame) -> DataFrame:
    """The windows around each text's shared ``anchors``: two hashes of all their words, document and start."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, "text"):
                words = split_words(piece.column("text"))
                starts, least = anchors(words)
                rows = words.text_ids()[starts]
                lists = piece.column("anchors")
                owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                # An anchor counts only in the text that it was listed for.
                tie = lambda hashes, rows: mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                shared = np.isin(tie(least, rows), tie(lists.flatten().to_numpy().view(np.uint64), owner))
                starts, rows = starts[shared], rows[shared]
                whole = window_hashes(words.hashes, WINDOW_WORDS)[starts]
                check = window_hashes(mix(words.hashes ^ np.uint64(0xA0761D6478BD642F)), WINDOW_WORDS)[starts]
                columns = [
                    pa.array(whole.view(np.int64)), pa.array((check >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    piece.column("doc_id").take(pa.array(rows)), pa.array((starts - words.offsets[rows]).astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["window", "check", "doc_id", "at"])

    return texts.select("doc_id", "text", "anchors").mapInArrow(read, "window long, check int, doc_id long, at int")


def _cut(texts: DataFrame) -> DataFrame:
    """Drop the words that the windows starting at ``starts`` cover, and describe what is left."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, "text"):
                removed, kept = [], []
                for text, starts in zip(piece.column("text"), piece.column("starts")):
                    words = text.as_py().encode().split()
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    at = np.unique(starts.values.to_numpy())
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + WINDOW_WORDS, -1)
                    left = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
                    removed.append(len(words) - len(left))
                    kept.append(b" ".join([words[i] for i in left.tolist()]).decode())
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["cut_id", "n_removed", "kept_text"])

    return texts.select("doc_id", "text", "starts").mapInArrow(read, "cut_id long, n_removed long, kept_text string")


def repeated_windows(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """``doc_id`` and ``starts`` of the windows that also start in a document with a smaller id.

    Covers the first document of each distinct text; its later copies repeat as a whole.
    """
    space = Workspace(docs.sparkSession)
    by_anchor = Window.partitionBy("anchor")
    met = _anchor_rows(docs).withColumn("low", F.min("text_key").over(by_anchor)).withColumn("high", F.max("text_key").over(by_anchor))
    listed = met.where("low < high").groupBy("text_key").agg(F.collect_set("anchor").alias("anchors"))
    first = profiles.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    listed = space.materialize(listed.join(first, "text_key").select("doc_id", "anchors"), "shared_anchors")
    windows = _extended(docs.join(listed, "doc_id"))
    same = Window.partitionBy("window", "check")
    later = windows.withColumn("first_id", F.min("doc_id").over(same)).where("first_id < doc_id")
    return space.materialize(later.groupBy("doc_id").agg(F.collect_set("at").alias("starts")), "repeated_windows")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_words``, ``n_removed`` and the digest of the kept words, joined by spaces.

    A word goes if a run of ``WINDOW_WORDS`` words around it also starts in a document
    with a smaller id; all runs are judged on the texts as given.  Shorter, empty
    and null texts lose nothing.  Ids are unique; identical repeated rows give
    identical results.
    """
    docs = docs.select("doc_id", "text")
    profiles = Workspace(docs.sparkSession).materialize(_profiles(docs), "profiles")
    found = repeated_windows(docs, profiles)
    cut = _cut(docs.join(found, "doc_id")).dropDuplicates(["cut_id"]).select("cut_id", "n_removed", F.sha2("kept_text", 256).alias("kept"))
    first = profiles.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copy = (F.col("first_id") < F.col("doc_id")) & (F.col("n_words") >= WINDOW_WORDS)
    whole = F.lower(F.hex("digest"))
    return profiles.join(first, "digest").join(cut, F.col("doc_id") == F.col("cut_id"), "left").select(
        "doc_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept", whole)).alias("kept_sha256"),
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages that an earlier one already has."""
    return cut_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
