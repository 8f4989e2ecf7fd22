"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Vectors are compared by the inner product of their whole-numbered components.  For each
vector, the angles to a few reference directions are stored.  On the sphere, two vectors'
angle is at least the difference and at most the sum of their angles to any third one.
That bounds their score, and only vectors whose bounds reach into a wanted range of
scores are multiplied out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendfold.sources.tables import Workspace

POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these hundredths of the positive's.
LEAST_SHARE, MOST_SHARE = 30, 90
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Reference directions: the vectors whose ids have the least hashes.
REFERENCES = 8
#: Vectors and anchors that meet in one task at a time.
BLOCK_VECTORS, BLOCK_ANCHORS = 4096, 1024


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column as rows; shorter vectors are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(sizes), sizes.max(initial=0)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


def angles(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The angle of each row to each direction; zero vectors are at right angles to all."""
    common = min(rows.shape[1], directions.shape[1])
    norms = np.outer(np.linalg.norm(rows, axis=1), np.linalg.norm(directions, axis=1))
    products = rows[:, :common] @ directions[:, :common].T
    return np.arccos(np.clip(np.divide(products, norms, out=np.zeros_like(norms), where=norms > 0), -1, 1))


def score_bounds(anchor_angles: np.ndarray, anchor_norm: float, row_angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that the scores of an anchor and the rows are surely not below and not above."""
    least = np.abs(row_angles - anchor_angles).max(axis=1, initial=0)
    total = row_angles + anchor_angles
    most = np.minimum(total, 2 * np.pi - total).min(axis=1, initial=np.pi)
    size = norms * anchor_norm
    spare = 1 + 1e-6 * size
    return size * np.cos(most) - spare, size * np.cos(least) + spare


def scores(anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors."""
    common = min(len(anchor), rows.shape[1])
    anchor, rows = anchor[:common], rows[:, :common]
    if np.abs(anchor).sum() * np.abs(rows).max(initial=0) < 2**53:
        return (rows @ anchor).astype(np.int64)
    return rows.astype(np.int64) @ anchor.astype(np.int64)


class Block:
    """The vectors of one group of rows, with what bounds their scores."""

    def __init__(self, table: pa.Table):
        self.ids, self.labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
        self.rows, self.angles = matrix(table.column("vector")), matrix(table.column("angles"))
        self.norms = np.linalg.norm(self.rows, axis=1)

    def bounds(self, anchors: Block, i: int) -> tuple[np.ndarray, np.ndarray]:
        return score_bounds(anchors.angles[i], anchors.norms[i], self.angles, self.norms)

    def ranked(self, anchors: Block, i: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the wanted rows, highest score first, then least id."""
        found = scores(anchors.rows[i], self.rows[wanted])
        order = np.lexsort((self.ids[wanted], -found))
        return self.ids[wanted][order], found[order]


def _table(rows: list[tuple[np.ndarray | int, ...]], names: list[str]) -> pa.Table:
    """One table of the rows' arrays, one after another; single numbers are repeated."""
    parts = [np.broadcast_arrays(*row) for row in rows]
    columns = [np.concatenate(x) if parts else np.zeros(0) for x in zip(*parts)] or [np.zeros(0)] * len(names)
    return pa.table({n: pa.array(c.astype(np.int64)) for n, c in zip(names, columns)})


def nearest_of_label(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
    """Each anchor's nearest rows of its label in one block."""
    block, sought, found = Block(vectors), Block(anchors), []
    for i, anchor in enumerate(sought.ids):
        low, high = block.bounds(sought, i)
        wanted = np.flatnonzero((block.labels == sought.labels[i]) & (block.ids != anchor))
        if len(wanted) > POSITIVES:
            # So many rows surely reach this score; what stays below it can't be among the first.
            reached = np.partition(low[wanted], -POSITIVES)[-POSITIVES]
            wanted = wanted[high[wanted] >= reached]
        ids, products = block.ranked(sought, i, wanted)
        found.append((anchor, ids[:POSITIVES], products[:POSITIVES]))
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def nearest_in_range(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
    """For each anchor and positive, the nearest rows of other labels in one block within the allowed shares."""
    block, sought, found = Block(vectors), Block(anchors), []
    for i, positives in enumerate(anchors.column("positives").to_pylist()):
        low, high = block.bounds(sought, i)
        targets = np.array([p["positive_score"] for p in positives])
        reach = (100 * high[:, None] >= LEAST_SHARE * targets) & (100 * low[:, None] <= MOST_SHARE * targets)
        ids, products = block.ranked(sought, i, np.flatnonzero(reach.any(axis=1) & (block.labels != sought.labels[i])))
        for positive, target in zip(positives, targets):
            start = np.searchsorted(-100 * products, -MOST_SHARE * target)
            end = np.searchsorted(-100 * products, -LEAST_SHARE * target, side="right")
            span = slice(start, min(end, start + NEGATIVES))
            found.append((sought.ids[i], positive["positive_id"], target, ids[span], products[span]))
    return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _in_blocks(vectors: DataFrame, anchors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Let every block of anchors meet every block of vectors, each pair of blocks in a group of its own."""
    parts = {"vectors": max(1, -(-vectors.count() // BLOCK_VECTORS)), "anchors": max(1, -(-anchors.count() // BLOCK_ANCHORS))}

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        own_block = F.pmod(F.xxhash64("vec_id"), F.lit(parts[own])).alias(own)
        return rows.select("*", own_block, F.explode(F.sequence(F.lit(0), F.lit(parts[other] - 1))).alias(other))

    pairs = [dealt(vectors, "vectors", "anchors"), dealt(anchors, "anchors", "vectors")]
    left, right = (rows.groupBy(F.col("vectors").cast("long"), F.col("anchors").cast("long")) for rows in pairs)
    return left.cogroup(right).applyInArrow(search, schema)


def _first(rows: DataFrame, group: list[str], name: str, most: int) -> DataFrame:
    """The ``most`` rows of each group with the highest scores, then least ids, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(f"{name}_score"), f"{name}_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def prepared(vectors: DataFrame) -> DataFrame:
    """The usable rows with whole-numbered ``vector`` and ``angles`` to the reference directions."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    usable = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).select("vector").toArrow()
    directions = matrix(chosen.column("vector")) if chosen.num_rows else np.zeros((0, 0))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = angles(matrix(batch.column("vector")), directions)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.float64()))], [*batch.schema.names, "angles"])

    return usable.mapInArrow(read, "vec_id long, label long, vector array<double>, angles array<double>")


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and positive, the nearest vectors of other labels that score clearly below the positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on
    ``vec_id``.  An anchor's positives are the first ``POSITIVES`` other rows of its label.
    Ties go to the smaller id.  Rows with a null in any of the three columns, or a null or
    non-finite component, take no part.  Shorter vectors count as filled up with zeros.
    Scores must fit a 64-bit number.  Every anchor is compared with all rows, in blocks.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    space = Workspace(vectors.sparkSession)
    rows = space.materialize(prepared(vectors), "vectors")
    anchors = rows.where(is_anchor)
    near = _in_blocks(rows, anchors, nearest_of_label, "anchor_id long, positive_id long, positive_score long")
    positive = F.struct("positive_id", "positive_score")
    positives = _first(near, ["anchor_id"], "positive", POSITIVES).groupBy("anchor_id").agg(F.collect_list(positive).alias("positives"))
    sought = space.materialize(anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
    found = _in_blocks(rows, sought, nearest_in_range, ", ".join(f"{n} long" for n in names))
    return _first(found, ["anchor_id", "positive_id"], "negative", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
