"""Classification evaluation per key: confusion counts, accuracy / precision / recall, ROC points and AUC.

Inputs are scored rows ``(keys..., label, score, prediction)`` with labels and
predictions in {-1, 1}; +1 is the positive class.  Everything is an aggregate
or a window per key: ROC points come from running sums over distinct scores in
descending order, and the AUC is the exact rank statistic (ties count half)
computed from the same running sums, with no pairwise expansion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendfold.sources.tables import Workspace


def confusion_matrix(scored: DataFrame, *, keys: list[str]) -> DataFrame:
    """Four rows per key, ``(actual, predicted)`` in {-1, 1}^2, zero counts included."""
    counts = scored.groupBy(*keys).agg(
        *[
            F.count_if((F.col("label") == a) & (F.col("prediction") == p)).alias(f"c_{a}_{p}".replace("-", "m"))
            for a in (-1, 1)
            for p in (-1, 1)
        ]
    )
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c_{a}_{p}".replace("-", "m")).alias("count"))
            for a in (-1, 1)
            for p in (-1, 1)
        ]
    )
    return counts.select(*keys, F.inline(cells))


def classification_scores(scored: DataFrame, *, keys: list[str]) -> DataFrame:
    """Accuracy, precision and recall with +1 positive; a zero denominator gives 0."""
    lab, pred = F.col("label"), F.col("prediction")
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lab == pred).alias("right"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab != 1) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred != 1)).alias("fn"),
    )

    def ratio(num: str, den) -> F.Column:
        return F.when(den > 0, F.col(num) / den).otherwise(F.lit(0.0))

    return agg.select(
        *keys,
        ratio("right", F.col("n")).alias("accuracy"),
        ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        ratio("tp", F.col("tp") + F.col("fn")).alias("recall"),
        "n",
    )


def _score_levels(scored: DataFrame, keys: list[str], score: str) -> DataFrame:
    """Per key and distinct score: positives and negatives at that score and at or above it."""
    levels = scored.groupBy(*keys, score).agg(
        F.count_if(F.col("label") == 1).alias("pos_here"),
        F.count_if(F.col("label") != 1).alias("neg_here"),
    )
    w = Window.partitionBy(*keys).orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    return (
        levels.withColumn("pos_at_or_above", F.sum("pos_here").over(w))
        .withColumn("neg_at_or_above", F.sum("neg_here").over(w))
        .withColumn("pos_total", F.sum("pos_here").over(whole))
        .withColumn("neg_total", F.sum("neg_here").over(whole))
    )


def roc_curve(scored: DataFrame, *, keys: list[str], score: str = "score") -> DataFrame:
    """One point per distinct score ``s``: share of positives and of negatives scoring at least ``s``."""
    lv = _score_levels(scored, keys, score)
    return lv.select(
        *keys,
        F.col(score).alias("threshold"),
        F.when(F.col("neg_total") > 0, F.col("neg_at_or_above") / F.col("neg_total")).alias("fpr"),
        F.when(F.col("pos_total") > 0, F.col("pos_at_or_above") / F.col("pos_total")).alias("tpr"),
    )


def roc_auc(scored: DataFrame, *, keys: list[str], score: str = "score") -> DataFrame:
    """Share of (positive, negative) pairs where the positive scores higher, ties counting half.

    For each score level the positives there beat every negative strictly
    below and tie with the negatives at the level.  NULL with only one class.
    """
    lv = _score_levels(scored, keys, score)
    neg_below = F.col("neg_total") - F.col("neg_at_or_above")
    wins = F.col("pos_here") * (neg_below + F.lit(0.5) * F.col("neg_here"))
    return (
        lv.groupBy(*keys)
        .agg(
            F.sum(wins).alias("wins"),
            F.first("pos_total").alias("p"),
            F.first("neg_total").alias("q"),
        )
        .select(*keys, F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("wins") / (F.col("p") * F.col("q"))).alias("auc"))
    )


def pooled_roc_curve(scored: DataFrame, *, score: str = "score") -> DataFrame:
    """One ROC curve over all rows together, with its area ``auc`` in every row.

    The distinct scores are dealt out by ranges, so each task ranks its own range, and
    the ranges' totals say what lies above it.  No task sees all rows.
    """
    levels = scored.groupBy((F.col(score) + F.lit(0.0)).alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("up"), F.count_if(F.col("label") != 1).alias("down")
    )
    ranged = levels.repartitionByRange(F.desc("threshold")).withColumn("part", F.spark_partition_id())
    ranged = Workspace(scored.sparkSession).materialize(ranged, "score_levels")
    above = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("up").alias("part_up"), F.sum("down").alias("part_down"))
    bases = totals.select("part", *(F.coalesce(F.sum(f"part_{c}").over(above), F.lit(0)).alias(f"base_{c}") for c in ("up", "down")))
    inside = Window.partitionBy("part").orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.join(bases, "part").select(
        "threshold", "up", "down", *((F.col(f"base_{c}") + F.sum(c).over(inside)).alias(f"{c}_reached") for c in ("up", "down"))
    )
    # A positive beats the negatives that are reached later and ties with those of its own score.
    behind = F.col("up") * F.col("down_reached").cast("double") - F.col("up") * F.col("down") / 2.0
    up, down, lost = ranked.agg(F.sum("up"), F.sum("down"), F.sum(behind)).first()
    auc = 1.0 - lost / (up * down) if up and down else None
    return ranked.select(
        "threshold",
        (F.col("down_reached") / F.lit(down) if down else F.lit(None).cast("double")).alias("fpr"),
        (F.col("up_reached") / F.lit(up) if up else F.lit(None).cast("double")).alias("tpr"),
        F.lit(auc).cast("double").alias("auc"),
    )
