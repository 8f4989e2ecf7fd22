"""Scoring texts with a log-bilinear language model over classes and words.

The commonest words and the end of a text are classes of their own; all other words
are classed by their last two bytes, which tell languages and word forms apart.  The
classes of the two previous tokens are mapped to vectors, combined linearly and
compared with each class's vector, which gives the next class.  There are few classes,
so their noise is summed exactly.

Within a class, words that are frequent enough have vectors of their own, which are
compared with that of the word before (see :mod:`trendfold.llm.word_vectors`).  The
other words of a class share one vector and have their smoothed shares of its part.
Both levels are trained by noise-contrastive estimation on all training texts and are
normalised for every context by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendfold.llm.word_hash import mix, split_words, text_slices
from trendfold.llm.word_vectors import DIMENSIONS as WORD_DIMENSIONS
from trendfold.llm.word_vectors import Trainer, WordVectors, class_norms
from trendfold.sources.tables import Workspace

#: Classes: the end of a text, single common words, and word endings.
COMMON, ENDINGS = 63, 64
CLASSES = 1 + COMMON + ENDINGS
DIMENSIONS = 24
NOISE = 10
STEPS = 250
LEARNING_RATE = 0.03
#: Words whose counts every task holds; the rest are looked up by a join.
HELD_WORDS = 1 << 20
#: A word has vectors of its own if it occurs this often, and more often in large corpora:
#: at least the root of the number of tokens, divided by ``COUNT_SCALE``.  So the known words
#: grow with the corpus while each task's tables stay small; ``OWN_WORDS`` bounds them.
LEAST_COUNT, COUNT_SCALE, OWN_WORDS = 20, 100, 1 << 18
#: Word vectors are averaged over all tasks after each of so many parts of the texts.
ROUNDS = 3
#: One document in ``FOLDS`` is held out: those whose id has this remainder.
FOLDS, HELD_OUT = 7, 2

_END = np.uint64(0x5EED_0F_E4D)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS == HELD_OUT


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, the ending class of each, and each text's bounds."""
    words = split_words(texts, lower_ascii=True)
    last = words.data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0).astype(np.uint64)
    endings = 1 + COMMON + (mix((last | np.uint64(0x20)) * np.uint64(256) + (before | np.uint64(0x20))) % np.uint64(ENDINGS)).astype(np.int64)
    at = words.offsets[1:]
    return np.insert(words.hashes, at, _END), np.insert(endings, at, 0), words.offsets + np.arange(len(words.offsets))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, ``ending`` and ``n`` over all texts, with one end for each text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, "text"):
                hashes, endings, _ = tokens(piece.column("text"))
                word, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(endings[first]), pa.array(n)], ["word", "ending", "n"])

    found = docs.select("text").mapInArrow(read, "word long, ending long, n long")
    return found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def classes_of(hashes: np.ndarray, endings: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The class of each token; ``common`` holds the hashes of the single-word classes in ascending order."""
    if not len(common):
        return endings
    place = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    return np.where(common[place] == hashes, 1 + place, endings)


def contexts(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The two previous classes of each token as one number; a text begins after two ends."""
    one, two = np.zeros_like(classes), np.zeros_like(classes)
    one[1:], two[2:] = classes[:-1], classes[:-2]
    two[bounds[:-1]] = 0
    second = bounds[:-1] + 1
    two[second[second < len(two)]] = 0
    return two * CLASSES + one


def triple_counts(docs: DataFrame, common: np.ndarray) -> np.ndarray:
    """How often each class follows each two, over all texts; at most ``CLASSES ** 3`` numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, "text"):
                hashes, endings, bounds = tokens(piece.column("text"))
                classes = classes_of(hashes, endings, common)
                triple, n = np.unique(contexts(classes, bounds) * CLASSES + classes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(triple), pa.array(n)], ["triple", "n"])

    found = docs.select("text").mapInArrow(read, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CLASSES**3)
    counts[found.column("triple").to_numpy()] = found.column("n").to_numpy()
    return counts.reshape(CLASSES**2, CLASSES)


def train(counts: np.ndarray, steps: int = STEPS, seed: int = 7) -> np.ndarray:
    """Fit the network to triple counts; returns log10 of each class's probability in each context."""
    rng = np.random.default_rng(seed)
    share = (counts.sum(axis=0) + 1) / (counts.sum() + CLASSES)
    weights = (counts / max(1.0, counts.sum())).astype(np.float32)
    noise = (NOISE * weights.sum(axis=1, keepdims=True) * share).astype(np.float32)
    offset = np.log(NOISE * share).astype(np.float32)
    shapes = {"word": (CLASSES, DIMENSIONS), "near": (DIMENSIONS, DIMENSIONS), "far": (DIMENSIONS, DIMENSIONS), "out": (CLASSES, DIMENSIONS)}
    model = {k: rng.normal(0, 0.2, s).astype(np.float32) for k, s in shapes.items()} | {"bias": np.log(share).astype(np.float32)}
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))

    def scores() -> tuple[np.ndarray, np.ndarray]:
        near, far = model["word"] @ model["near"], model["word"] @ model["far"]
        context = (far[:, None, :] + near[None, :, :]).reshape(-1, DIMENSIONS)
        return context, context @ model["out"].T + model["bias"]

    for step in range(1, steps + 1):
        context, score = scores()
        real = 1 / (1 + np.exp(np.clip(offset - score, -30, 30)))
        slope = weights * (1 - real) - noise * real
        by_context = (slope @ model["out"]).reshape(CLASSES, CLASSES, DIMENSIONS)
        near, far = by_context.sum(axis=0), by_context.sum(axis=1)
        gradient = {
            "word": near @ model["near"].T + far @ model["far"].T,
            "near": model["word"].T @ near,
            "far": model["word"].T @ far,
            "out": slope.T @ context,
            "bias": slope.sum(axis=0),
        }
        for k, g in gradient.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            rate = LEARNING_RATE * min(1.0, 2 * (1 - step / (steps + 1)))
            model[k] += rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    _, score = scores()
    top = score.max(axis=1, keepdims=True)
    return (score - top - np.log(np.exp(score - top).sum(axis=1, keepdims=True))) / np.log(10)


@dataclass
class Entries:
    """The vocabulary of the word vectors: first all classes, then the words with vectors of their own.

    A class stands for its words without vectors.  ``own`` holds the other words' hashes in
    ascending order; ``classes`` and ``shares`` (of the class, without context) have one value for each entry.
    """

    common: np.ndarray
    own: np.ndarray
    classes: np.ndarray
    shares: np.ndarray

    def of(self, hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The entry of each token."""
        if not len(self.own):
            return classes
        place = np.minimum(np.searchsorted(self.own, hashes), len(self.own) - 1)
        return np.where(self.own[place] == hashes, CLASSES + place, classes)


def entries_before(entries: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The entry before each token; a text begins after an end."""
    before = np.zeros_like(entries)
    before[1:] = entries[:-1]
    before[bounds[:-1]] = 0
    return before


def train_words(docs: DataFrame, entries: Entries) -> WordVectors:
    """Train word vectors on every text; each task sends back one row for each entry that it met."""
    spark = docs.sparkSession
    vectors = WordVectors.new(len(entries.classes))
    columns = [f"v{i}" for i in range(2 * WORD_DIMENSIONS)]
    schema = ", ".join(["entry long", "met long", *(f"{c} float" for c in columns)])
    for part in range(ROUNDS if len(entries.own) else 0):
        held = spark.sparkContext.broadcast((entries, vectors))

        def learn(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            known, start = held.value
            trainer = Trainer(start)
            for batch in batches:
                for piece in text_slices(batch, "text"):
                    hashes, endings, bounds = tokens(piece.column("text"))
                    classes = classes_of(hashes, endings, known.common)
                    found = known.of(hashes, classes)
                    chosen = classes > COMMON
                    trainer.learn(entries_before(found, bounds)[chosen], found[chosen], classes[chosen])
            rows, met, moved = trainer.changes()
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(met), *map(pa.array, moved.T.copy())], ["entry", "met", *columns])

        texts = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part)
        means = [(F.sum(F.col(c) * F.col("met")) / F.sum("met")).cast("float").alias(c) for c in columns]
        found = texts.mapInArrow(learn, schema).groupBy("entry").agg(*means).toArrow()
        rows = found.column("entry").to_numpy()
        moved = np.stack([found.column(c).to_numpy() for c in columns], axis=1)
        near, target = vectors.near.copy(), vectors.target.copy()
        near[rows] += moved[:, :WORD_DIMENSIONS]
        target[rows] += moved[:, WORD_DIMENSIONS:]
        vectors = WordVectors(near, target)
    return vectors


def norms_of(spark: SparkSession, entries: Entries, vectors: WordVectors) -> np.ndarray:
    """What the shares of each ending class sum to after each entry, as natural logarithms."""
    held = spark.sparkContext.broadcast((entries, vectors))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, words = held.value
        members = [np.flatnonzero(known.classes == c) for c in range(1 + COMMON, CLASSES)]
        for batch in batches:
            norms = class_norms(words, batch.column("id").to_numpy(), members, known.shares)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([row.tobytes() for row in norms], pa.binary())], ["id", "norms"])

    n = len(entries.classes)
    found = spark.range(0, n, 1, 1 + n // 4096).mapInArrow(read, "id long, norms binary").toArrow()
    norms = np.zeros((n, ENDINGS), dtype=np.float32)
    norms[found.column("id").to_numpy()] = np.frombuffer(b"".join(found.column("norms").to_pylist()), dtype=np.float32).reshape(-1, ENDINGS)
    return norms


@dataclass
class LanguageModel:
    """A trained model: class probabilities, word vectors, and the counts of the commonest words."""

    entries: Entries
    log_class: np.ndarray
    vectors: WordVectors
    norms: np.ndarray
    log_rest: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_words: int
    vocabulary: DataFrame


def fit(docs: DataFrame) -> LanguageModel:
    """Train on every text of ``docs``; only the model and bounded count tables reach Spark's driver."""
    vocabulary = Workspace(docs.sparkSession).materialize(word_counts(docs), "vocabulary")
    held = vocabulary.orderBy(F.desc("n"), "word").limit(HELD_WORDS).toArrow()
    words, counts = held.column("word").to_numpy().view(np.uint64), held.column("n").to_numpy()
    endings = held.column("ending").to_numpy()
    common = np.sort(words[words != _END][:COMMON])
    single = [int(w) for w in common.view(np.int64)]
    rare = vocabulary.where((F.col("ending") > 0) & ~F.col("word").isin(single)).groupBy("ending").agg(F.sum(F.col("n") + 1).alias("mass"))
    # Each ending also has one unknown word.
    mass = np.ones(CLASSES)
    for row in rare.collect():
        mass[row["ending"]] += row["mass"]
    total = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    often = counts >= max(LEAST_COUNT, total[0] ** 0.5 / COUNT_SCALE)
    own = np.flatnonzero(often & (endings > 0) & ~np.isin(words, common))[:OWN_WORDS]
    own = own[np.argsort(words[own])]
    rest = mass - np.bincount(endings[own], weights=counts[own] + 1.0, minlength=CLASSES)
    classes = np.concatenate((np.arange(CLASSES), endings[own]))
    shares = np.concatenate((rest, counts[own] + 1.0)) / mass[classes]
    entries = Entries(common, words[own], classes, shares.astype(np.float32))

    order = np.argsort(words)
    log_class = train(triple_counts(docs, common)).astype(np.float32)
    vectors = train_words(docs, entries)
    norms = norms_of(docs.sparkSession, entries, vectors)
    return LanguageModel(entries, log_class, vectors, norms, np.log10(rest), words[order], counts[order], total[0], total[1], vocabulary)


def log_in_class(model: LanguageModel, entries: np.ndarray, classes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """log10 of each entry's probability within its class, after the entry before it."""
    inside = np.zeros(len(entries))
    chosen = np.flatnonzero(classes > COMMON)
    for at in range(0, len(chosen), 1 << 16):
        rows = chosen[at : at + (1 << 16)]
        near, target = model.vectors.near[before[rows]], model.vectors.target[entries[rows]]
        fit = np.einsum("ij,ij->i", near, target) - model.norms[before[rows], classes[rows] - 1 - COMMON]
        inside[rows] = np.log10(model.entries.shares[entries[rows]]) + fit / np.log(10)
    return inside


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per ``doc_id``: ``n_tokens``, ``n_known``, ``base_score`` (word shares alone) and ``score`` (the model).

    Both scores are log10 probabilities of the whole text with its end.  Null and
    empty texts are an end alone; rows that share an id are summed.
    """
    arrays = docs.sparkSession.sparkContext.broadcast(replace(model, vocabulary=None))
    log_total = float(np.log10(model.n_tokens + model.n_words + 1))
    names = ["doc_id", "word", "times", "known", "base", "score"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_model = arrays.value
        words, counts = held_model.words, held_model.counts
        for batch in batches:
            for piece in text_slices(batch, "text"):
                hashes, endings, bounds = tokens(piece.column("text"))
                classes = classes_of(hashes, endings, held_model.entries.common)
                entries = held_model.entries.of(hashes, classes)
                place = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
                held = words[place] == hashes if len(words) else np.zeros(len(hashes), dtype=bool)
                share = np.where(held, np.log10((counts[place] if len(words) else 0) + 1.0), 0.0)
                inside = log_in_class(held_model, entries, classes, entries_before(entries, bounds))
                inside += np.where((entries > COMMON) & (entries < CLASSES), share - held_model.log_rest[classes], 0.0)
                score = held_model.log_class[contexts(classes, bounds), classes] + inside
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (held.astype(np.int64), share - log_total, score)]
                rows = np.repeat(np.arange(piece.num_rows), np.diff(bounds))[~held]
                pairs, times = np.unique(np.stack((rows.astype(np.uint64), hashes[~held])), axis=1, return_counts=True) if len(rows) else (np.zeros((2, 0), np.uint64), rows)
                ids = piece.column("doc_id")
                whole = [ids, pa.nulls(len(ids), pa.int64()), pa.array(np.diff(bounds)), *map(pa.array, sums)]
                yield pa.RecordBatch.from_arrays(whole, names)
                none = np.zeros(len(times))
                rare = [ids.take(pa.array(pairs[0])), pa.array(pairs[1].view(np.int64)), pa.array(times), pa.array(none.astype(np.int64)), pa.array(none), pa.array(none)]
                yield pa.RecordBatch.from_arrays(rare, names)

    found = docs.select("doc_id", "text").mapInArrow(read, "doc_id long, word long, times long, known long, base double, score double")
    known = model.vocabulary.select(F.col("word").alias("known_word"), "n")
    # A text's own row has no word; its id spreads such rows over the tasks of the join, and a match is ignored.
    joined = found.join(known, F.coalesce("word", F.xxhash64("doc_id")) == F.col("known_word"), "left")
    met = F.col("word").isNotNull() & F.col("n").isNotNull()
    more = F.when(met, F.col("times") * F.log10(F.col("n") + 1)).otherwise(0.0)
    return joined.groupBy("doc_id").agg(
        F.sum(F.when(F.col("word").isNull(), F.col("times")).otherwise(0)).alias("n_tokens"),
        F.sum(F.col("known") + F.when(met, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + more).alias("base_score"),
        F.sum(F.col("score") + more).alias("score"),
    )


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document under a model that learns from all but the held-out ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit(docs.where(~held_out()))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
