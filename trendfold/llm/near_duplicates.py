"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A text is a bag of five-word shingles.  Each shingle runs Poisson processes over its
possible counts, one for every doubling of the count; a point falls on a register and
on a count, and only shingles that occur often enough own it.  The earliest point of
each register is the signature, and two signatures agree on a register with the
probability of the bags' weighted Jaccard similarity.  Documents that agree on a band
of registers are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trendfold.llm.joins import bounded, connected
from trendfold.llm.word_hash import mix, split_words, text_keys, text_slices, window_hashes, window_mask
from trendfold.sources.tables import Workspace

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SIZE = 16, 4
REGISTERS = BANDS * BAND_SIZE
#: Texts of a bucket, and their bytes, that are compared in one task with as many others.
BLOCK_TEXTS, BLOCK_BYTES = 256, 1 << 22


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes, the row of each, and the key of each row's whole text.

    A text of one to four words is one shingle; a text without words has none.
    """
    words = split_words(texts)
    keys = text_keys(words)
    inside = window_mask(words.offsets, SHINGLE_WORDS)
    rows = words.text_ids()[: len(inside)][inside]
    counts = np.diff(words.offsets)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    hashes = np.concatenate((window_hashes(words.hashes, SHINGLE_WORDS)[inside], keys[short]))
    return hashes, np.concatenate((rows, short)), keys


def bag_min_hash(hashes: np.ndarray, rows: np.ndarray, n_rows: int, registers: int = REGISTERS) -> np.ndarray:
    """The signature of each row's bag of hashes: the earliest point's time on every register."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(hashes)))
    element, row = hashes[at], rows[at]
    # Process 0 covers count 1; process k covers the counts above 2^(k-1) up to 2^k.
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    element, row, count = (np.repeat(x, levels) for x in (element, row, count))
    width = np.where(level == 0, 1, 1 << np.maximum(level - 1, 0))
    below = np.where(level == 0, 0, width)
    state = mix(element + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    time = np.zeros(len(state))
    signature = np.full((n_rows, registers), np.inf)
    while len(state):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / width
        place = mix(state ^ np.uint64(0xA0761D6478BD642F))
        register = ((place & np.uint64(0xFFFFFFFF)) * np.uint64(registers)) >> np.uint64(32)
        owned = below + 1 + ((place >> np.uint64(32)).astype(np.int64) * width >> 32) <= count
        np.minimum.at(signature, (row[owned], register[owned].astype(np.int64)), time[owned])
        going = time < signature.max(axis=1)[row]
        state, time, row, count, width, below = (x[going] for x in (state, time, row, count, width, below))
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per row and band."""
    bits = signature.view(np.uint64).reshape(len(signature), BANDS, BAND_SIZE)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
    for i in range(BAND_SIZE):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, i])
    return key


def bag_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of hashes."""
    a, n = np.unique(left, return_counts=True)
    b, m = np.unique(right, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.minimum(n[i], m[j]).sum()
    return float(shared / max(1, len(left) + len(right) - shared))


def _text_keys(docs: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, "text"):
                keys = text_keys(split_words(piece.column("text"))).view(np.int64)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(keys)], ["doc_id", "text_key"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, text_key long")


def _buckets(docs: DataFrame) -> DataFrame:
    """Band keys of the texts; of equal texts a task signs only the first."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed: set[int] = set()
        for batch in batches:
            for piece in text_slices(batch, "text"):
                hashes, rows, keys = shingles(piece.column("text"))
                _, first = np.unique(keys, return_index=True)
                new = np.zeros(len(keys), dtype=bool)
                new[[i for i in first.tolist() if int(keys[i]) not in signed]] = True
                signed.update(keys[new].tolist())
                new[np.bincount(rows, minlength=len(keys)) == 0] = False
                if not new.any():
                    continue
                mine = new[rows]
                signature = bag_min_hash(hashes[mine], (np.cumsum(new) - 1)[rows[mine]], int(new.sum()))
                found = band_keys(signature).ravel().view(np.int64)
                text = np.repeat(keys[new], BANDS).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(text)], ["bucket", "text_key"])

    return docs.select("text").mapInArrow(read, "bucket long, text_key long")


def _with_text_keys(rows: DataFrame) -> DataFrame:
    """``rows`` with the key of each ``text`` as ``text_key``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, "text"):
                keys = text_keys(split_words(piece.column("text"))).view(np.int64)
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(keys)], [*piece.schema.names, "text_key"])

    return rows.mapInArrow(read, StructType([*rows.schema.fields, StructField("text_key", LongType())]))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of text keys whose texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, "text_b", 1 << 21):
                sides = []
                for name in ("text_a", "text_b"):
                    hashes, rows, _ = shingles(piece.column(name))
                    order = np.argsort(rows, kind="stable")
                    sides.append(np.split(hashes[order], np.searchsorted(rows[order], np.arange(1, piece.num_rows))))
                close = [bag_similarity(x, y) >= SIMILARITY for x, y in zip(*sides)]
                yield piece.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    left = texts.select(F.col("text_key").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("text_key").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def block_links(keys: np.ndarray, groups: np.ndarray, blocks: np.ndarray, texts: pa.Array) -> list[tuple[int, int]]:
    """Similar texts that join groups still apart: across two blocks, or within the only one.

    A link joins its two groups, so a pair of blocks has fewer links than texts.
    """
    hashes, rows, _ = shingles(texts)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    # The n-th occurrence of a shingle is an element of its own, so bags compare as sets.
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    place = np.arange(len(hashes))
    nth = place - np.maximum.accumulate(np.where(new, place, 0))
    elements = mix(hashes + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    sizes = np.bincount(rows, minlength=len(keys))
    ends = np.cumsum(sizes)
    inside = blocks.min() == blocks.max()
    groups = groups.copy()
    found = np.ones(len(rows), dtype=bool) if inside else blocks[rows] == blocks.max()
    order = np.argsort(elements[found], kind="stable")
    indexed, owner = elements[found][order], rows[found][order]
    links = []
    for i in range(len(keys)) if inside else np.flatnonzero(blocks == blocks.min()):
        own = elements[ends[i] - sizes[i] : ends[i]]
        low, high = np.searchsorted(indexed, own), np.searchsorted(indexed, own, side="right")
        counts = high - low
        hits = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(owner[hits], minlength=len(keys))
        close = (shared >= SIMILARITY * (sizes[i] + sizes - shared)) & (shared > 0) & (groups != groups[i])
        joined, first = np.unique(groups[close], return_index=True)
        links += [(min(keys[i], keys[j]), max(keys[i], keys[j])) for j in np.flatnonzero(close)[first]]
        groups[np.isin(groups, joined)] = groups[i]
    return links


def _links_across(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between texts of the same bucket and different groups.

    ``members`` has ``bucket``, ``text_key`` and ``group``.  Large buckets are cut into
    blocks, and each pair of blocks is compared in a task of its own, so no pair of
    texts becomes a row and no task holds more than two blocks.
    """
    sized = members.join(texts.select("text_key", F.octet_length("text").alias("bytes")), "text_key")
    bucket = Window.partitionBy("bucket")
    blocks = F.greatest(F.count("*").over(bucket) / BLOCK_TEXTS, F.sum("bytes").over(bucket) / BLOCK_BYTES)
    cut = sized.withColumn("blocks", F.ceil(blocks))
    cut = cut.withColumn("block", F.pmod("text_key", "blocks")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    cut = cut.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "text_key", "group")

    def compare(table: pa.Table) -> pa.Table:
        keys, groups, blocks = (table.column(c).to_numpy() for c in ("text_key", "group", "block"))
        links = block_links(keys, groups, blocks, table.column("text"))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return cut.join(texts, "text_key").groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def _grouped_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``text_key`` of every row, and each text's ``group``, the ``head`` of that and ``n_links``."""
    space = Workspace(docs.sparkSession)
    keyed = space.materialize(_text_keys(docs), "text_keys")
    first = space.materialize(keyed.groupBy("text_key").agg(F.min("doc_id").alias("first_id")), "texts")
    bucket = Window.partitionBy("bucket")
    shared = _buckets(docs).withColumn("a", F.min("text_key").over(bucket)).withColumn("last", F.max("text_key").over(bucket))
    shared = space.materialize(shared.where("a < last").select("bucket", "a", F.col("text_key").alias("b")).distinct(), "buckets")

    involved = first.join(shared.select(F.col("b").alias("text_key")).distinct(), "text_key")
    involved = space.materialize(involved.select(F.col("first_id").alias("doc_id"), "text_key"), "involved")
    # An id may be null or have several texts, so it only narrows the rows down.
    rows = docs.select("doc_id", "text")
    rows = rows.where("doc_id is null").union(rows.join(bounded(involved.select("doc_id")), "doc_id", "left_semi"))
    texts = _with_text_keys(rows.select("text")).join(bounded(involved.select("text_key")), "text_key", "left_semi")
    texts = space.materialize(texts.dropDuplicates(["text_key"]).select("text_key", "text"), "involved_texts")

    stars = _similar(shared.where("a < b").select("a", "b").distinct(), texts)
    links = space.materialize(stars, "star_links")
    groups = connected(links)
    sides = shared.select("bucket", F.col("b").alias("text_key")).join(groups.withColumnRenamed("node", "text_key"), "text_key", "left")
    sides = sides.select("bucket", "text_key", F.coalesce("group", "text_key").alias("group"))
    several = sides.withColumn("low", F.min("group").over(bucket)).withColumn("high", F.max("group").over(bucket)).where("low < high")
    rest = space.materialize(_links_across(several.select("bucket", "text_key", "group"), texts).distinct(), "other_links")
    if not rest.isEmpty():
        links = links.union(rest)
        groups = connected(links)

    ends = links.select(F.explode(F.array("a", "b")).alias("text_key")).groupBy("text_key").agg(F.count("*").alias("n_links"))
    texts = first.join(groups.withColumnRenamed("node", "text_key"), "text_key", "left").join(ends, "text_key", "left")
    texts = space.materialize(texts.withColumn("group", F.coalesce("group", "text_key")), "grouped_texts")
    heads = texts.groupBy("group").agg(F.min("first_id").alias("head"))
    return keyed, texts.join(heads, "group").select("text_key", "group", "head", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``group``, its least ``doc_id``, and ``n_links``.

    Documents are linked if their bags of shingles are at least ``SIMILARITY`` alike,
    and a group is all that links connect.  Equal word sequences are one text from
    the start, so their number does not matter.  First every text of a bucket is
    compared with the bucket's first one.  Only where that leaves a bucket with
    several groups are their texts compared with each other, since links within a
    group change nothing, and a link is kept only where it joins groups.  ``n_links``
    counts these links of the row's text; their number grows with the texts, not the pairs.
    Texts without words are equal; null ids get groups like others; an empty table
    gives an empty one.
    """
    keyed, named = _grouped_texts(docs)
    return keyed.join(named, "text_key").select("doc_id", F.col("head").alias("group"), "n_links")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, its links, and whether the group keeps it."""
    groups = duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", "group", "n_links", F.col("doc_id").eqNullSafe(F.col("group")).alias("kept"))


def first_of_each(docs: DataFrame) -> DataFrame:
    """One row of every group: one with the least id, or any row if all ids are null."""
    space = Workspace(docs.sparkSession)
    keyed, named = _grouped_texts(docs)
    named = space.materialize(named, "named_texts")
    shared = keyed.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
    shared = space.materialize(shared.select(F.col("doc_id").alias("shared_id")), "shared_ids")
    later = keyed.join(named, "text_key").where(~F.col("doc_id").eqNullSafe(F.col("head"))).select(F.col("doc_id").alias("later_id"))
    later = space.materialize(later.union(shared), "later_copies")
    known, later = docs.where(F.col("doc_id").isNotNull()), bounded(later)
    single = known.join(later, known["doc_id"] == later["later_id"], "left_anti")
    if shared.isEmpty():
        return single
    # Rows whose id does not tell them apart are judged by their texts.
    shared = bounded(shared)
    unclear = docs.where(F.col("doc_id").isNull()).union(docs.join(shared, docs["doc_id"] == shared["shared_id"], "left_semi"))
    unclear = _with_text_keys(unclear.select(F.struct("*").alias("row"), "text")).select("row", "text_key").join(named, "text_key")
    kept = unclear.where(F.col("row.doc_id").eqNullSafe(F.col("head"))).dropDuplicates(["group"])
    return single.union(kept.select("row.*"))
