"""One logistic model over all contracts for each walk-forward fold, by Newton steps from sums.

A step needs the loss, its gradient and its curvature, which are sums over the training
rows.  Tasks add up their own rows for all folds at once; only these few sums leave Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 60
#: Coefficients that move less than this are final.
SETTLED = 1e-12


def date_folds(rows: DataFrame, n_folds: int) -> list[tuple[date, date]]:
    """First and last test date of each fold; a fold trains on all earlier dates."""
    days = [r.date for r in rows.select("date").distinct().orderBy("date").collect()]
    size = len(days) // (n_folds + 1)
    firsts = [len(days) - (n_folds - f) * size for f in range(n_folds)]
    return [(days[i], days[i + size - 1]) for i in firsts] if size else []


def _statistics(rows: DataFrame, features: list[str], firsts: list[date]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means and population deviations of the features, and the counts of both labels, in each fold's training rows."""
    parts = []
    for first in firsts:
        inside = F.when(F.col("date") < F.lit(first), 1)
        parts += [f(inside * F.col(c)) for c in features for f in (F.avg, F.stddev_pop)]
        parts += [F.count(inside * F.when(F.col("label") == y, 1)) for y in (-1, 1)]
    found = np.array([float(x or 0) for x in rows.agg(*(p.alias(f"c{i}") for i, p in enumerate(parts))).first()])
    found = found.reshape(len(firsts), -1)
    return found[:, 0:-2:2], found[:, 1:-2:2], found[:, -2:]


def _sums(rows: DataFrame, features: list[str], firsts: list[date], means: np.ndarray, stds: np.ndarray, models: np.ndarray) -> np.ndarray:
    """For each fold: loss, gradient and curvature of its model, summed over its training rows."""
    width = len(features) + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(firsts), 1 + width + width * width))
        for batch in batches:
            days = batch.column("date").to_numpy(zero_copy_only=False)
            x, y = np.column_stack([batch.column(c) for c in features]), batch.column("label").to_numpy()
            for fold, first in enumerate(firsts):
                inside = days < np.datetime64(first)
                z = (x[inside] - means[fold]) * np.divide(1, stds[fold], out=np.zeros(width - 1), where=stds[fold] > 0)
                z, label = np.column_stack((z, np.ones(len(z)))), y[inside]
                margin = label * (z @ models[fold])
                wrong = (1 - np.tanh(margin / 2)) / 2
                curvature = (z.T * (wrong * (1 - wrong))) @ z
                total[fold] += np.concatenate(([np.logaddexp(0, -margin).sum()], -z.T @ (label * wrong), curvature.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    sums = rows.select("date", "label", *features).mapInArrow(read, "place int, value double").groupBy("place").agg(F.sum("value"))
    return np.array([r[1] for r in sorted(sums.collect())]).reshape(len(firsts), -1)


def fit_pooled(rows: DataFrame, features: list[str], firsts: list[date], alpha: float) -> list[dict]:
    """For each fold the model with the least mean logistic loss plus ``alpha |w|^2 / 2`` over all rows before its first date.

    ``rows`` is a written table with ``date``, ``label`` (-1 or 1) and ``features``, which
    are standardised by the training rows.  A fold whose training rows have only one label
    has no model.  The intercept is free.
    """
    means, stds, labels = _statistics(rows, features, firsts)
    n = np.maximum(labels.sum(axis=1), 1)
    fits = (labels > 0).all(axis=1)
    penalty = np.append(np.full(len(features), alpha), 0)
    models, steps = np.zeros((2, len(firsts), len(features) + 1))
    best = np.full(len(firsts), np.inf)
    for _ in range(MOST_STEPS):
        sums = _sums(rows, features, firsts, means, stds, models)
        for fold in np.flatnonzero(fits):
            loss, (gradient, curvature) = sums[fold, 0], np.split(sums[fold, 1:], [len(penalty)])
            loss = loss / n[fold] + penalty @ models[fold] ** 2 / 2
            if loss > best[fold] + 1e-12:
                # The last step went too far: go back half of it.
                steps[fold] /= 2
                models[fold] -= steps[fold]
                continue
            best[fold] = loss
            matrix = curvature.reshape(len(penalty), -1) / n[fold] + np.diag(penalty)
            steps[fold] = -np.linalg.lstsq(matrix, gradient / n[fold] + penalty * models[fold], rcond=None)[0]
            models[fold] += steps[fold]
        if np.abs(steps[fits]).max(initial=0) < SETTLED:
            break
    names = ("intercept", "coef", "mean", "std")
    return [
        {"fold": f, "n_train": int(labels[f].sum())} | dict(zip(names, (float(m[-1]), m[:-1].tolist(), means[f].tolist(), stds[f].tolist()) if fits[f] else [None] * 4))
        for f, m in enumerate(models)
    ]


def pooled_scores(rows: DataFrame, features: list[str], models: DataFrame) -> DataFrame:
    """The probability of label 1 as ``score`` for rows with the ``fold`` whose model judges them."""
    margin = F.col("intercept")
    for k, c in enumerate(features):
        std = F.col("std")[k]
        margin = margin + F.when(std > 0, F.col("coef")[k] * (F.col(c) - F.col("mean")[k]) / std).otherwise(0.0)
    joined = rows.join(F.broadcast(models), "fold")
    return joined.withColumn("score", 1 / (1 + F.exp(-margin))).drop("intercept", "coef", "mean", "std", "n_train")
