"""Linear least squares over any number of rows, by triangular factors that are merged.

Each task reduces its examples to a triangular matrix with the same squares and
products.  Such matrices are merged like examples, so what reaches the end has a size
that depends on the number of inputs alone, and no squares are formed that would cost
half of the digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendfold.operators.logistic import ship_by_value

#: Triangular matrices that are left after the first merge.
MERGED = 16


def _triangle(rows: np.ndarray) -> pa.Array:
    return pa.array(list(np.linalg.qr(rows, mode="r")), pa.list_(pa.float64()))


def _rows(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_linear(examples: DataFrame, n_inputs: int) -> tuple[float, np.ndarray]:
    """Intercept and weights with the least squared error over ``examples`` (``x`` of ``n_inputs`` numbers, ``y``).

    Of several such solutions it is the one of least length, and zero without examples.
    No value may be null.
    """
    width = n_inputs + 2

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, width))
        for batch in batches:
            x = _rows(batch.column("x"), n_inputs)
            total = np.linalg.qr(np.vstack((total, np.column_stack((np.ones(len(x)), x, batch.column("y"))))), mode="r")
        if len(total):
            yield pa.RecordBatch.from_arrays([_triangle(total)], ["row"])

    def merge(table: pa.Table) -> pa.Table:
        return pa.table({"row": _triangle(_rows(table.column("row"), width))})

    ship_by_value(__name__)
    factors = examples.select("x", "y").mapInArrow(reduce, "row array<double>")
    merged = factors.groupBy((F.spark_partition_id() % MERGED).alias("part")).applyInArrow(merge, "row array<double>").toArrow()
    rows = _rows(merged.column("row"), width) if merged.num_rows else np.zeros((1, width))
    solution = np.linalg.lstsq(rows[:, :-1], rows[:, -1], rcond=None)[0]
    return float(solution[0]), solution[1:]
