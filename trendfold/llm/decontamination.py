"""Benchmark decontamination by winnowed fingerprints.

Of every ``SEEDS`` neighbouring hashes of ``SEED_WORDS`` words the least one is a
fingerprint.  Two texts that share ``WINDOW_WORDS`` words in a row therefore share a
fingerprint, so joining on fingerprints finds every document with a leak.  Those
documents are then compared window by window, which extends each hit over all the
words it shares with an item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendfold.llm.arrays import let, word_windows, words_of
from trendfold.llm.joins import bounded
from trendfold.sources.tables import Workspace

#: Shared words in a row that make a leak; items with fewer words leak as a whole.
WINDOW_WORDS = 10
SEED_WORDS = 7
SEEDS = WINDOW_WORDS - SEED_WORDS + 1
#: A word: digits, a-z and all characters beyond ASCII.
LEAK_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leak_words(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case and other letters as they are."""
    plain = F.octet_length(text) == F.length(text)
    return words_of(F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER)), LEAK_WORD)


def fingerprints(words: Column) -> Column:
    """The distinct least seed hashes of all windows."""

    def least(seeds: Column) -> Column:
        return F.array_distinct(F.transform(seeds, lambda h, i: F.least(h, *[F.get(seeds, i + k) for k in range(1, SEEDS)])))

    return let(word_windows(words, SEED_WORDS), least)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per ``doc_id``: ``n_words``, ``n_hit`` (words in shared windows) and ``item_ids`` (sorted strings).

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  Null and empty texts have no words and match nothing.
    Rows that share an id are judged together, repeated items count once, and
    without items every document is clean.
    """
    space, docs = Workspace(docs.sparkSession), docs.select("doc_id", "text")
    items = items.select("item_id", leak_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = space.materialize(items.withColumn("span", F.least(F.size("words"), F.lit(WINDOW_WORDS))), "items")
    # At most WINDOW_WORDS - 1 different lengths of items shorter than a window.
    short = [r[0] for r in items.where(F.col("span") < WINDOW_WORDS).select("span").distinct().collect()]

    def marks(words: Column, spans: list[int]) -> Column:
        return F.concat(fingerprints(words), *[F.array_distinct(word_windows(words, n)) for n in spans])

    whole = items.where(F.col("span") == WINDOW_WORDS).select(F.explode(fingerprints(F.col("words"))).alias("mark"))
    parts = items.where(F.col("span") < WINDOW_WORDS).select(F.xxhash64("words").alias("mark"))
    known = space.materialize(whole.union(parts).distinct().withColumn("known", F.lit(True)), "item_marks")

    seen = docs.select("doc_id", let(leak_words(F.col("text")), lambda w: F.struct(F.size(w).alias("n"), marks(w, short).alias("marks"))).alias("s"))
    seen = seen.select("doc_id", F.col("s.n").cast("long").alias("n_words"), F.explode_outer("s.marks").alias("mark"))
    judged = seen.join(bounded(known), "mark", "left").groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.coalesce(F.max("known"), F.lit(False)).alias("suspect")
    )
    judged = space.materialize(judged, "judged")

    spans = [WINDOW_WORDS, *short]
    windows = items.select("item_id", "span", F.explode(windows_of(F.col("words"), F.col("span"))).alias("window")).distinct()
    windows = space.materialize(windows, "item_windows")
    suspects = judged.where("suspect").select(F.col("doc_id").alias("suspect_id"))
    suspected = docs.join(bounded(suspects), F.col("doc_id").eqNullSafe(F.col("suspect_id")), "left_semi")
    placed = (
        suspected.select("doc_id", leak_words(F.col("text")).alias("words"))
        .withColumn("span", F.explode(F.array(*[F.lit(n) for n in spans])))
        .select("doc_id", "span", F.posexplode(windows_of(F.col("words"), F.col("span"))).alias("at", "window"))
    )
    hits = placed.join(bounded(windows), ["span", "window"])
    stretches = F.sort_array(F.collect_set(F.struct(F.col("at"), (F.col("at") + F.col("span")).alias("end"))))
    leaks = hits.groupBy(F.col("doc_id").alias("hit_id")).agg(
        union_length(stretches).alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")
    )
    return judged.join(leaks, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def windows_of(words: Column, span: Column) -> Column:
    """Every run of ``span`` words as one string, by start."""
    starts = F.when(F.size(words) >= span, F.sequence(F.lit(1), F.size(words) - span + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, span), " "))


def union_length(stretches: Column) -> Column:
    """Positions covered by (``at``, ``end``) stretches that are sorted by start."""
    zero = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("end"))

    def add(state: Column, x: Column) -> Column:
        new = F.greatest(F.lit(0), x["end"] - F.greatest(x["at"], state["end"]))
        return F.struct((state["total"] + new).alias("total"), F.greatest(state["end"], x["end"]).alias("end"))

    return F.aggregate(stretches, zero, add, lambda state: state["total"])


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words the benchmark's items share and with how many items."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no window with any item; those without text stay."""
    leaking = find_leaks(docs, items).where("n_hit > 0").select(F.col("doc_id").alias("leaking_id"))
    return docs.join(leaking, docs["doc_id"].eqNullSafe(leaking["leaking_id"]), "left_anti")
