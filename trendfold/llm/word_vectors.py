"""Word vectors that tell which word of a class follows another word.

Each entry of the vocabulary has one vector as a neighbour (the word before) and one as
a target.  Within a class, an entry's share after a word is its share in all texts times
the exponential of the two vectors' product, normalised over the class.  Targets start
at zero, which gives the shares without context.

Training is noise-contrastive: targets are told from others of their class.  Tasks train
on their own texts, and the changes are averaged by how often each task met an entry.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIMENSIONS = 16
NOISE = 3
LEARNING_RATE = 0.3
BATCH = 1 << 14
#: Sums of squared changes start here, which keeps the first steps short.
FIRST_SQUARES = 0.1


def row_sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``rows`` and the sum of the ``values`` of each."""
    order = np.argsort(rows)
    ordered = rows[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    return ordered[starts], np.add.reduceat(values[order], starts, axis=0)


@dataclass
class WordVectors:
    """``near`` and ``target`` have one row for each entry."""

    near: np.ndarray
    target: np.ndarray

    @staticmethod
    def new(n_entries: int, seed: int = 7) -> WordVectors:
        rng = np.random.default_rng(seed)
        near = rng.normal(0, 0.3, (n_entries, DIMENSIONS)).astype(np.float32)
        return WordVectors(near, np.zeros((n_entries, DIMENSIONS), dtype=np.float32))


class Trainer:
    """Learns from pairs of neighbours, starting from a copy of ``vectors``."""

    def __init__(self, vectors: WordVectors, seed: int = 11):
        self.start = vectors
        self.near, self.target = vectors.near.copy(), vectors.target.copy()
        self.squares = [np.full(len(self.near), FIRST_SQUARES, dtype=np.float32) for _ in range(2)]
        self.met = np.zeros(len(self.near), dtype=np.int64)
        self.rng = np.random.default_rng(seed)

    def learn(self, before: np.ndarray, entries: np.ndarray, classes: np.ndarray) -> None:
        """One pass over pairs: the entry before, the entry and its class."""
        mixed = self.rng.permutation(len(entries))
        for at in range(0, len(mixed), BATCH):
            batch = mixed[at : at + BATCH]
            # Neighbours in this order are random entries of one class: each other's noise.
            batch = batch[np.argsort(classes[batch].astype(np.uint8), kind="stable")]
            self._step(before[batch], entries[batch], classes[batch])

    def _step(self, before: np.ndarray, entries: np.ndarray, classes: np.ndarray) -> None:
        near, target = self.near[before], self.target[entries]
        limit = np.float32(np.log(NOISE))
        for_near, for_target = np.zeros_like(near), np.zeros_like(near)
        for shift in range(NOISE + 1):
            other = np.roll(target, -shift, axis=0)
            real = 1 / (1 + np.exp(limit - np.einsum("ij,ij->i", near, other)))
            slope = (np.float32(shift == 0) - real) * (np.roll(classes, -shift) == classes)
            for_near += slope[:, None] * other
            for_target += np.roll(slope[:, None] * near, shift, axis=0)
        self._move(self.near, self.squares[0], before, for_near)
        self._move(self.target, self.squares[1], entries, for_target)
        self.met += np.bincount(before, minlength=len(self.met)) + np.bincount(entries, minlength=len(self.met))

    @staticmethod
    def _move(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, slopes: np.ndarray) -> None:
        rows, sums = row_sums(rows, slopes)
        squares[rows] += np.einsum("ij,ij->i", sums, sums) / DIMENSIONS
        table[rows] += LEARNING_RATE * sums / np.sqrt(squares[rows])[:, None]

    def changes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The entries met, how often, and how their two vectors changed, side by side."""
        rows = np.flatnonzero(self.met)
        moved = np.hstack((self.near[rows] - self.start.near[rows], self.target[rows] - self.start.target[rows]))
        return rows, self.met[rows], moved


def class_norms(vectors: WordVectors, near: np.ndarray, members: list[np.ndarray], shares: np.ndarray) -> np.ndarray:
    """Natural logarithm of what the shares of each class sum to after each of the entries ``near``.

    ``members`` lists the entries of each class, and ``shares`` are theirs without context.
    """
    norms = np.zeros((len(near), len(members)), dtype=np.float32)
    for at in range(0, len(near), 1024):
        rows = vectors.near[near[at : at + 1024]]
        for c, entries in enumerate(members):
            norms[at : at + 1024, c] = np.log(np.exp(rows @ vectors.target[entries].T) @ shares[entries])
    return norms
