"""Score bounds and hard negatives on small made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from trendfold.llm.hard_negatives import angles, hard_negatives, score_bounds

VECTORS = "vec_id long, embedding array<double>, label int, rank int"


def test_bounds_hold_and_part_distant_groups():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 16)) * 100
    rows = np.floor(np.repeat(centres, 50, axis=0) + rng.normal(size=(200, 16)) * 3)
    rows[7] = 0
    stored, norms = angles(rows, rows[::50]), np.linalg.norm(rows, axis=1)
    for i in (0, 7, 60, 199):
        low, high = score_bounds(stored[i], norms[i], stored, norms)
        exact = rows @ rows[i]
        assert (low <= exact).all() and (exact <= high).all()
    assert (high < exact.max() / 2).mean() > 0.3


def test_small_tables(spark):
    # Products with vector 0 are 10, 9, 8, 8 and 2 hundredths of a unit, and odd rows take no part.
    near = [(1, 1.0, 1), (2, 0.8, 2), (3, 0.75, 2), (4, 0.75, 2), (5, 0.1, 2), (6, 0.95, 2)]
    odd = [(7, None, 2, 0), (8, [0.8, None], 2, 0), (9, [float("nan"), 0.0], 2, 0), (10, [0.8, 0.0], None, 0), (None, [0.8, 0.0], 2, 0)]
    rows = [(0, [1.0, 0.0], 1, 0), *((i, [x], label, 0) for i, x, label in near), *odd]
    vectors = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.positive_id, r["rank"], r.negative_id, r.negative_score) for r in found] == [(1, 1, 2, 204 * 256), (1, 2, 3, 192 * 256), (1, 3, 4, 192 * 256)]
    assert hard_negatives(vectors.limit(0), F.col("vec_id") == 0).isEmpty()
