"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of equal slots.  Slot ``i`` takes the golden-ratio point
``frac(i * phi)``, and the source whose share of the unit interval holds that point
fills it, so every stretch of the mix is close to the target shares.  Each source's
documents, in a seeded random order, form one long run of words that is cut into
equal blocks; the n-th slot of a source gets its n-th block and starts over after
the last one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendfold.llm.arrays import WORD
from trendfold.llm.running import running_total
from trendfold.sources.tables import Workspace

#: Relative weights, dealt to the sources in code-point order (null last) and repeated.
WEIGHTS = (5, 2, 1)
#: No source gives more than this many times its own words.
MOST_REPEATS = 3
#: Words in a slot.
BLOCK_WORDS = 512
#: Pieces into which a source's shuffled order is cut for running sums.
PIECES = 512
#: Cells of the unit interval in which a point looks for its source.
CELLS = 4096
SEED = 20_011

_PHI = (math.sqrt(5) - 1) / 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: weighted shares of all words, each at most ``most`` times its size.

    ``sizes`` has one row per source (``source``, ``source_size``).  What a capped
    source cannot give goes to the others by weight until none is above its cap.
    With sources sorted by cap per weight, the capped ones come first, so running
    sums over that small table find them all at once.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    by_cap = Window.orderBy("cap_per_weight", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("rate", F.col("left") / F.col("weight_left"))
    )
    # The first source whose cap is not reached sets the rate for itself and all after it.
    free = F.when(F.col("rate") <= F.col("cap_per_weight"), F.col("rate"))
    rate = F.first(free, ignorenulls=True).over(by_cap.rowsBetween(Window.unboundedPreceding, 0))
    return ranked.withColumn("target", F.coalesce(rate * F.col("weight"), F.col("cap"))).select(
        "source", "source_size", "target"
    )


def golden_point(slot: Column) -> Column:
    """``frac(slot * phi)``, with the slot number split so that large ones keep their precision."""
    high, low = F.shiftright(slot, 20), slot.bitwiseAND(F.lit((1 << 20) - 1))
    return F.pmod(high * F.lit((_PHI * (1 << 20)) % 1.0) + low * F.lit(_PHI), F.lit(1.0))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot``, ``source`` and ``nth``, the slot's rank within its source.

    ``targets`` must be a written table, as it is read several times.  A source
    gets exactly as many slots as its target needs: surplus ones stay empty, and
    the few that the sequence leaves missing come at the end.
    """
    n_slots = targets.agg(F.ceil(F.sum("target") / block_words)).first()[0] or 0
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    total = F.sum("target").over(Window.partitionBy())
    bands = (
        targets.where("target > 0")
        .withColumn("high", F.sum("target").over(by_name) / total)
        .withColumn("low", F.lag("high", 1, 0.0).over(by_name))
        .withColumn("needed", F.ceil(F.col("target") / block_words))
    )
    # Cells of equal width turn the search for a point's band into an equal-key join.
    cells = F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))
    by_cell = bands.select("source", "low", "high", "needed", F.explode(cells).alias("cell"))
    points = targets.sparkSession.range(n_slots).select(F.col("id").alias("slot"), golden_point(F.col("id")).alias("point"))
    dealt = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(by_cell, "cell")
        .where("low <= point and point < high")
        .select("slot", "source", "needed", F.lit(1).alias("one"))
    )
    piece = F.floor(F.col("slot") * PIECES / max(n_slots, 1))
    ranked = running_total(dealt, "source", piece, ["slot"], "one", "nth")
    given = ranked.groupBy(F.col("source").alias("given_source")).agg(F.count("*").alias("given"))
    missing = (
        bands.join(given, F.col("source").eqNullSafe(F.col("given_source")), "left")
        .withColumn("given", F.coalesce("given", F.lit(0)))
        .where("given < needed")
        .select(F.lit(n_slots).cast("long").alias("slot"), "source", F.explode(F.expr("sequence(given, needed - 1)")).alias("nth"))
    )
    return ranked.where("nth < needed").select("slot", "source", "nth").unionByName(missing)


def mix(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Plan the mix of ``sized`` (``doc_id``, ``source``, ``size`` in words; one row per id).

    Returns the mix (``slot``, ``source``, ``nth``, ``doc_id``, ``from_word``,
    ``n_words``: the stretches of documents that fill each slot) and the table of
    source targets.  Documents without words appear in no slot; an empty table
    gives an empty mix.  The order of a source's documents follows a seeded hash
    of the id, so reruns agree.
    """
    space = Workspace(sized.sparkSession)
    sized = space.materialize(sized, "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = space.materialize(source_targets(sizes, weights, most), "targets")

    shuffled = sized.where("size > 0").withColumn("at", F.xxhash64("doc_id", F.lit(SEED)))
    run = running_total(shuffled, "source", F.shiftright("at", 54), ["at", "doc_id"], "size", "begin")
    goals = targets.select(F.col("source").alias("goal_source"), "source_size", F.round("target").cast("long").alias("goal"))
    repeated = (
        run.join(goals, F.col("source").eqNullSafe(F.col("goal_source")))
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
        .withColumn("first", F.col("turn") * F.col("source_size") + F.col("begin"))
        .withColumn("end", F.least(F.col("first") + F.col("size"), "goal"))
        .where("first < end")
        .withColumn("nth", F.explode(F.sequence(F.floor(F.col("first") / block_words), F.floor((F.col("end") - 1) / block_words))))
    )
    low, high = F.greatest("first", F.col("nth") * block_words), F.least("end", (F.col("nth") + 1) * block_words)
    blocks = repeated.select(
        F.col("source").alias("block_source"), F.col("nth").alias("block"), "doc_id",
        (low - F.col("first")).alias("from_word"), (high - low).alias("n_words"),
    )
    slots = schedule(targets, block_words)
    same = F.col("source").eqNullSafe(F.col("block_source")) & (F.col("nth") == F.col("block"))
    return slots.join(blocks, same).drop("block_source", "block"), targets


def sized_documents(docs: DataFrame) -> DataFrame:
    """Words per document id; rows that share an id count as one document of the least source name."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    return docs.select("doc_id", "source", words.alias("size")).groupBy("doc_id").agg(
        F.min("source").alias("source"), F.sum("size").alias("size")
    )


def taken_words(docs: DataFrame) -> DataFrame:
    """One row per document id: its size, its source's size and target, and the words the mix takes of it."""
    sized = Workspace(docs.sparkSession).materialize(sized_documents(docs), "documents")
    mixed, targets = mix(sized)
    taken = mixed.groupBy(F.col("doc_id").alias("taken_id")).agg(F.sum("n_words").alias("taken"))
    goals = targets.withColumnRenamed("source", "goal_source")
    return (
        sized.join(goals, F.col("source").eqNullSafe(F.col("goal_source")))
        .join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")), "left")
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the production mix takes, beside its source's target."""
    return taken_words(spark.read.parquet(f"{data_dir}/documents.parquet"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as the mix takes its words, rounded to whole copies.

    Rows are sorted by the slot in which a copy begins, over all partitions, so files
    written from them hold the sources mixed and copies apart.  Documents without words,
    null and empty texts among them, are in no mix.
    """
    sized = Workspace(docs.sparkSession).materialize(sized_documents(docs), "documents")
    mixed, _ = mix(sized)
    begins = F.array_sort(F.collect_list(F.when(F.col("from_word") == 0, F.col("slot"))))
    taken = mixed.groupBy(F.col("doc_id").alias("taken_id")).agg(F.sum("n_words").alias("taken"), begins.alias("begins"))
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    places = taken.join(sized, F.col("taken_id").eqNullSafe(F.col("doc_id"))).select("taken_id", F.slice("begins", F.lit(1), copies).alias("slots"))
    rows = docs.select(F.struct("*").alias("row"))
    repeated = rows.join(places, F.col("row.doc_id").eqNullSafe(F.col("taken_id"))).select("row", F.explode("slots").alias("slot"))
    return repeated.repartitionByRange("slot").sortWithinPartitions("slot", "row.doc_id").select("row.*")
