"""Fingerprints against the exact similarity of made-up texts, and their odd cases."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trendfold.llm.fingerprints import SAMPLES, likeness, sample_runs, weighted_runs, with_fingerprints


def bag(text):
    words = [""] * 4 + text.split() + [""] * 4
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def test_samples_agree_like_the_weighted_similarity():
    rng = random.Random(3)
    pairs, exact = [], []
    for _ in range(1500):
        vocabulary = rng.sample(range(10_000), rng.choice([3, 40, 4000]))
        one = [str(w) for w in rng.choices(vocabulary, k=rng.randrange(5, 150))]
        other = one[: rng.randrange(1, len(one))] + [str(w) for w in rng.choices(vocabulary, k=rng.randrange(40))]
        pairs.append((" ".join(one), " ".join(other)))
        a, b = map(bag, pairs[-1])
        exact.append(sum((a & b).values()) / sum((a | b).values()))
    samples = [sample_runs(*weighted_runs(pa.array(texts)), len(texts)) for texts in zip(*pairs)]
    error = (samples[0] == samples[1]).mean(axis=1) - np.array(exact)
    assert abs(error.mean()) < 0.01
    assert error.std() < 1.2 * 0.5 / SAMPLES**0.5


def test_odd_texts(spark):
    texts = ["a b c", "a b c", "a b d", "", None, " \n", "x " * 60_000, "word"]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: r.fingerprint for r in with_fingerprints(rows).collect()}
    assert found[0] == found[1] and found[3] == found[4] == found[5]
    assert len({found[i] for i in (0, 2, 3, 6, 7)}) == 5
    pair = spark.createDataFrame([(found[0], found[1], found[2], found[7])], "a string, b string, c string, d string")
    same, near, far = pair.select(*(likeness(F.col("a"), F.col(c)) for c in "bcd")).first()
    assert same == 1 and 0 < near < 1 and far < 0.1
    assert with_fingerprints(rows.limit(0)).isEmpty()
