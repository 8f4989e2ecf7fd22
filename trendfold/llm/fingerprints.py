"""Document fingerprints by consistent weighted sampling.

A text is a bag of runs of five words; near its ends a run may be shorter, so that short
texts have runs too.  For every sample, each run draws two gamma variates and a uniform
one from its hash.  With its count as the weight, they give a level below the count and
an arrival time; the earliest run and its level are the sample.  Two texts agree on a
sample with the probability of their generalised Jaccard similarity: the shared counts
divided by the larger counts of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trendfold.llm.word_hash import mix, split_words, text_slices, window_hashes

RUN_WORDS = 5
SAMPLES = 64
#: Hexadecimal digits of a sample in the fingerprint; other samples agree by chance once in 16 ** DIGITS.
DIGITS = 4
#: Runs that are sampled at a time, so that the arrays stay in the processor's cache.
CHUNK = 1 << 14
#: Bits that tell the runs of a text apart while they are counted.
RUN_BITS = 44

#: For each sample, an odd factor for each of the four variates.
_FACTORS = mix(np.arange(4 * SAMPLES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32).reshape(SAMPLES, 4) | np.uint32(1)


def weighted_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, count and row of the different runs of each text, by row."""
    words = split_words(texts)
    sizes = np.diff(words.offsets)
    rim = RUN_WORDS - 1
    # Blanks between the texts make the shorter runs at both ends.
    padded = np.zeros(len(words.hashes) + rim * (len(sizes) + 1), dtype=np.uint64)
    padded[np.arange(len(words.hashes)) + rim * (words.text_ids() + 1)] = words.hashes
    rows = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes + rim)
    runs = window_hashes(padded, RUN_WORDS)[np.repeat(sizes > 0, sizes + rim)]
    rows = rows[np.repeat(sizes > 0, sizes + rim)]
    keys = np.sort(rows << np.uint64(RUN_BITS) | runs >> np.uint64(64 - RUN_BITS))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)])
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return mix(keys & np.uint64((1 << RUN_BITS) - 1)), counts, (keys >> np.uint64(RUN_BITS)).astype(np.int64)


def _log_gammas(n: int = 1 << 16) -> np.ndarray:
    """Logarithms of the Gamma(2, 1) distribution's quantiles at ``n`` even steps."""
    x = np.exp(np.linspace(-8, 4, 200_000))
    return np.log(np.interp((np.arange(n) + 0.5) / n, 1 - (1 + x) * np.exp(-x), x)).astype(np.float32)


#: Arrival times are kept as logarithms, which are above -64; with 64 added, their bits sort like them.
_SCALES = _log_gammas() + np.float32(64)


def sample_runs(runs: np.ndarray, counts: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """The samples of each row's runs as 32-bit numbers, ``SAMPLES`` a row; rows must ascend."""
    earliest = np.full((SAMPLES, n_rows), np.uint64(0xFFFFFFFFFFFFFFFF))
    for at in range(0, len(runs), CHUNK):
        row = rows[at : at + CHUNK]
        first, second, third, fourth, mark = (mix(runs[at : at + CHUNK] + np.uint64(i)).astype(np.uint32) for i in range(5))
        starts = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
        owners = row[starts]
        several = np.flatnonzero(counts[at : at + CHUNK] > 1)
        log_count = np.log(counts[at + several]).astype(np.float32)
        # The time in the upper half of a number and the run's mark in the lower one: the least number has both.
        keys = np.empty(len(row), dtype="<u8")
        halves = keys.view("<u4").reshape(-1, 2)
        halves[:, 0] = mark
        for k, factors in enumerate(_FACTORS):
            # The logarithm of two uniform variates' product is minus a Gamma(2, 1) variate.  It decides
            # which runs come early, so it is exact; of the other one, steps are enough.
            product = (first * factors[0]).view(np.int32).astype(np.float32) * (second * factors[1]).view(np.int32).astype(np.float32)
            rate = np.log(np.abs(product) + np.float32(1)) - np.float32(62 * np.log(2))
            ahead = (third * factors[2] >> np.uint32(8)).view(np.int32).astype(np.float32) * np.float32(2.0**-24)
            time = _SCALES[fourth * factors[3] >> np.uint32(16)] + rate * ahead
            if len(several):
                # A single run is always on level 0.
                level = np.floor(1 - ahead[several] - log_count / rate[several])
                time[several] += rate[several] * level
                halves[several, 0] = mark[several] + level.astype(np.uint32) * np.uint32(0x9E3779B1)
            halves[:, 1] = time.view(np.uint32)
            earliest[k, owners] = np.minimum(earliest[k, owners], np.minimum.reduceat(keys, starts))
    return earliest.T.astype(np.uint32)


def fingerprints_of(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text: ``DIGITS`` hexadecimal digits of every sample."""
    samples = sample_runs(*weighted_runs(texts), len(texts))
    digits = (samples & np.uint32(16**DIGITS - 1)).astype(">u2").tobytes().hex()
    width = SAMPLES * DIGITS
    return pa.array([digits[i : i + width] for i in range(0, len(digits), width)], pa.string())


def with_fingerprints(rows: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``rows`` with the fingerprint of the column ``text`` as a further column ``into``.

    Equal texts have equal fingerprints.  Texts without words, null and empty ones
    included, share one.  Long texts are sampled piece by piece.  A column that is
    already named ``into`` is replaced.
    """
    rows = rows.drop(into)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, text):
                yield pa.RecordBatch.from_arrays([*piece.columns, fingerprints_of(piece.column(text))], [*piece.schema.names, into])

    return rows.mapInArrow(read, StructType([*rows.schema.fields, StructField(into, StringType())]))


def likeness(one: Column, other: Column) -> Column:
    """The share of samples on which two fingerprints agree, which estimates the similarity of their texts."""
    places = F.sequence(F.lit(1), F.lit(SAMPLES * DIGITS), F.lit(DIGITS))
    same = F.filter(places, lambda at: F.substr(one, at, F.lit(DIGITS)) == F.substr(other, at, F.lit(DIGITS)))
    return F.size(same) / F.lit(float(SAMPLES))
