"""Classifier study per contract: features, splits, walk-forward validation, refit, scoring and trading.

Shuffles: the calendar-clock frame is partitioned by asset once; features,
labels, splits and fold rows are windows on that partitioning.  Fold rows are
grouped by ``(asset, fold)`` for the candidate fits, so the validation work
spreads over contracts times folds.  The candidate grid is a fixed 55-row
parameter table handed to the group fitters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendfold.operators import clocks, evaluation, features, logistic, metrics, portfolio, validation
from trendfold.operators.signals import signal_frame
from trendfold.operators.windows import ordered
from trendfold.plans import inputs
from trendfold.sources import logistic_candidates
from trendfold.sources.tables import Workspace

KEYS = ["asset"]
FEATURE_COLUMNS = ["asset", "date", "ret", *features.FEATURES, "label"]
# Random search: ten draws of alpha in [0.00006, 0.00206), l1_ratio in [0, 1) and a penalty.
RANDOM_DRAWS = 10
RANDOM_ALPHA_LOW, RANDOM_ALPHA_HIGH = 0.00006, 0.00206
PENALTIES = ["l1", "l2", "elasticnet"]
# Mean accuracies that agree in so many digits are equal; the last digits depend on the order of the folds.
TIE_DIGITS = 12
#: Contracts that one task fits.  Each has hundreds of fits on few bytes, so partitions chosen by bytes would hold too many.
FITTED_PER_TASK = 8


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_frame(clocks.calendar_clock(inputs.returns(spark, data_dir)))


def horizon_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    clock = clocks.calendar_clock(inputs.returns(spark, data_dir))
    cols = ["vol_1", *[f"vol_{n}" for n in features.HORIZONS]]
    return features.horizon_volatility(clock).select("asset", "date", *cols)


def normalized_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    clock = clocks.calendar_clock(inputs.returns(spark, data_dir))
    return features.normalized_returns(clock).select("asset", "date", "ret", *features.FEATURES)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_table(_frame(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete classifier rows, written to the shared folder when one is configured."""
    return Workspace(spark).materialize(feature_rows(spark, data_dir), "features", keys=["asset", "date"])


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.chronological_split(feature_rows(spark, data_dir)).select("asset", "date", "split")


def _train_rows(feats: DataFrame) -> DataFrame:
    split = validation.chronological_split(feats)
    return split.where(F.col("split") == "train").drop("pos", "n", "split")


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    folds = validation.walk_forward_folds(_train_rows(feature_rows(spark, data_dir)))
    return folds.select("asset", "fold", "date", "role")


def _scaled_folds(feats: DataFrame, method: str = "standard") -> DataFrame:
    return validation.fold_scale(validation.walk_forward_folds(_train_rows(feats)), method=method)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    z = [f"z_{f.split('_', 1)[1]}" for f in features.FEATURES]
    return _scaled_folds(feature_rows(spark, data_dir)).select("asset", "fold", "date", "role", *z)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    m = [f"m_{f.split('_', 1)[1]}" for f in features.FEATURES]
    return _scaled_folds(feature_rows(spark, data_dir), "minmax").select("asset", "fold", "date", "role", *m)


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """63-day input windows of the external signal per contract and split, with the next value as target."""
    return validation.sequence_windows(inputs.signal_sets(spark, data_dir))


# --------------------------------------------------------------------------- stand-in scores


def signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The external signal as a score against the sign of the same day's return, on test rows."""
    sig = inputs.signal_sets(spark, data_dir).where((F.col("split") == "test") & F.col("x_t").isNotNull())
    rets = inputs.returns(spark, data_dir).where(F.col("ret").isNotNull())
    rows = sig.select("asset", "date", "x_t").join(rets, ["asset", "date"])
    return rows.select(
        "asset",
        "date",
        F.when(F.col("ret") > 0, F.lit(1)).otherwise(F.lit(-1)).alias("label"),
        F.col("x_t").alias("score"),
        F.when(F.col("x_t") > 0, F.lit(1)).otherwise(F.lit(-1)).alias("prediction"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(signal_scores(spark, data_dir), keys=KEYS)


def classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_scores(signal_scores(spark, data_dir), keys=KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(signal_scores(spark, data_dir), keys=KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(signal_scores(spark, data_dir), keys=KEYS)


# --------------------------------------------------------------------------- logistic models


def _grid(spark: SparkSession, data_dir: str) -> list[dict]:
    return logistic.grid_rows(logistic_candidates(inputs.search_grid(spark, data_dir)))


def _full_train_scaled(feats: DataFrame) -> DataFrame:
    split = validation.chronological_split(feats).withColumn("role", F.col("split"))
    return validation.fold_scale(split, group=["asset"])


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of every logistic candidate per asset, fitted on all training rows."""
    scaled = _full_train_scaled(feature_rows(spark, data_dir))
    fits = logistic.fit_per_asset(scaled, _grid(spark, data_dir))
    return Workspace(spark).materialize(fits, "logistic_fit", keys=["asset", "param_id"])


def logistic_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward validation scores of every candidate on every asset and fold."""
    scores = logistic.validate_folds(_scaled_folds(feature_rows(spark, data_dir)), _grid(spark, data_dir))
    return Workspace(spark).materialize(scores, "validation_scores", keys=["asset", "param_id", "fold"])


def best_candidates(scores: DataFrame, cands: DataFrame) -> DataFrame:
    """Each asset's candidate of highest mean accuracy over the folds; of equal ones the first."""
    means = scores.groupBy("asset", "param_id").agg(
        F.avg("accuracy").alias("mean_accuracy"), F.avg("auc").alias("mean_auc")
    )
    w = Window.partitionBy("asset").orderBy(F.round("mean_accuracy", TIE_DIGITS).desc(), "param_id")
    best = means.withColumn("rk", F.row_number().over(w)).where(F.col("rk") == 1).drop("rk")
    return best.join(cands.select("param_id", "penalty", "alpha", "l1_ratio"), "param_id").select(
        "asset", "param_id", "penalty", "alpha", "l1_ratio", "mean_accuracy", "mean_auc"
    )


def best_logistic_params(spark: SparkSession, data_dir: str) -> DataFrame:
    cands = logistic_candidates(inputs.search_grid(spark, data_dir))
    return best_candidates(logistic_grid_search(spark, data_dir), cands)


def grid_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean validation accuracy by l1_ratio (rows) and alpha (columns), averaged over penalties."""
    cands = logistic_candidates(inputs.search_grid(spark, data_dir))
    alphas = sorted({r["alpha"] for r in _grid(spark, data_dir)})
    means = logistic_grid_search(spark, data_dir).groupBy("asset", "param_id").agg(
        F.avg("accuracy").alias("mean_accuracy")
    )
    rows = means.join(cands, "param_id")
    pivot = rows.groupBy("asset", "l1_ratio").pivot("alpha", alphas).agg(F.avg("mean_accuracy"))
    renamed = [F.col(f"`{c}`").alias(_alpha_name(float(c))) for c in pivot.columns if c not in ("asset", "l1_ratio")]
    return pivot.select("asset", "l1_ratio", *renamed)


def _alpha_name(alpha: float) -> str:
    return "alpha_" + f"{alpha:.4f}".replace(".", "_")


def random_candidates(seed: int = 1, draws: int = RANDOM_DRAWS) -> list[dict]:
    """Seeded random logistic candidates, identical for every asset and every run with the same seed."""
    rng = np.random.RandomState(seed)
    alphas = rng.uniform(RANDOM_ALPHA_LOW, RANDOM_ALPHA_HIGH, draws)
    ratios = rng.uniform(0.0, 1.0, draws)
    picks = rng.randint(0, len(PENALTIES), draws)
    return [
        {"param_id": k + 1, "penalty": PENALTIES[int(picks[k])], "alpha": float(alphas[k]), "l1_ratio": float(ratios[k])}
        for k in range(draws)
    ]


def random_search(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Walk-forward validation of ten seeded random candidates per asset; ``best`` marks the winner."""
    cands = random_candidates(seed)
    scores = logistic.validate_folds(_scaled_folds(feature_rows(spark, data_dir)), cands)
    means = scores.groupBy("asset", "param_id").agg(F.avg("accuracy").alias("mean_accuracy"))
    table = spark.createDataFrame(
        [(c["param_id"], c["penalty"], c["alpha"], c["l1_ratio"]) for c in cands],
        "param_id bigint, penalty string, alpha double, l1_ratio double",
    )
    w = Window.partitionBy("asset").orderBy(F.round("mean_accuracy", TIE_DIGITS).desc(), "param_id")
    return (
        means.join(F.broadcast(table), "param_id")
        .withColumn("best", F.row_number().over(w) == 1)
        .select(F.col("asset"), F.col("param_id").cast("int").alias("draw"), "penalty", "alpha", "l1_ratio", "mean_accuracy", "best")
    )


class Study:
    """The logistic classifier study of one run, sharing its intermediate tables across outputs.

    It is made on ``panel`` (``asset``, ``date``, ``ret``), or else on the panel of the return feed.
    """

    def __init__(self, spark: SparkSession, data_dir: str, panel: DataFrame | None = None):
        self.spark, self.data_dir = spark, data_dir
        self.ws = Workspace(spark)
        panel = inputs.returns(spark, data_dir) if panel is None else panel
        feats = features.feature_table(signal_frame(clocks.calendar_clock(panel)))
        self.features = self.ws.materialize(feats, "features", keys=["asset", "date"])
        self.cands = logistic_candidates(inputs.search_grid(spark, data_dir))
        grid = logistic.grid_rows(self.cands)
        rows = self.features.repartition(clocks.contract_partitions(self.features, FITTED_PER_TASK), "asset")
        scaled = _full_train_scaled(rows)
        self.scaled = scaled
        self.fits = self.ws.materialize(logistic.fit_per_asset(scaled, grid), "logistic_fit", keys=["asset", "param_id"])
        scores = logistic.validate_folds(_scaled_folds(rows), grid)
        self.scores = self.ws.materialize(scores, "validation_scores", keys=["asset", "param_id", "fold"])
        self.best = best_candidates(self.scores, self.cands)

    def chosen_fits(self) -> DataFrame:
        return self.fits.join(self.best.select("asset", "param_id"), ["asset", "param_id"])

    def predictions(self) -> DataFrame:
        test = self.scaled.where(F.col("role") == "test")
        scored = logistic.linear_score(test, self.chosen_fits())
        prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
        out = scored.select(
            "asset", "date", F.col("label").cast("int").alias("label"), prob.alias("score")
        ).withColumn("prediction", F.when(F.col("score") > 0.5, F.lit(1)).otherwise(F.lit(-1)))
        return self.ws.materialize(out, "predictions", keys=["asset", "date"])


def selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    chosen = Study(spark, data_dir).chosen_fits()
    return chosen.select(
        "asset",
        "param_id",
        F.lit(len(features.FEATURES)).alias("n_features"),
        F.size(F.filter("coef", lambda w: F.abs(w) > 1e-6)).alias("n_selected"),
    )


def classifier_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).predictions()


def model_returns(frame: DataFrame, preds: DataFrame) -> DataFrame:
    """Trade each held-out day on ``2 * score - 1`` from the previous calendar-clock row, vol-scaled."""
    joined = frame.join(
        preds.select("asset", "date", F.lit(True).alias("is_test"), (F.lit(2.0) * F.col("score") - F.lit(1.0)).alias("model_pos")),
        ["asset", "date"],
        "left",
    )
    w = ordered(KEYS, "date")
    ret = portfolio.scaled_return(
        F.col("ret"), F.lag("model_pos", 1).over(w), F.lag("sigma_daily", 1).over(w), target="annual"
    )
    return joined.withColumn("model_ret", ret).where(F.col("is_test")).select("asset", "date", "model_ret")


def _strategy_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.strategy_frame(inputs.returns(spark, data_dir))


def model_strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = Study(spark, data_dir).predictions()
    return model_returns(_strategy_frame(spark, data_dir), preds)


def compare(rule: DataFrame, model: DataFrame) -> DataFrame:
    """Equity curves of two strategies over the dates on which both have a return."""
    both = rule.join(model, ["asset", "date"]).where(F.col("strat_ret").isNotNull() & F.col("model_ret").isNotNull())
    cum = Window.partitionBy("asset").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return both.select(
        "asset",
        "date",
        (F.product(F.lit(1.0) + F.col("strat_ret")).over(cum) - F.lit(1.0)).alias("cum_rule"),
        (F.product(F.lit(1.0) + F.col("model_ret")).over(cum) - F.lit(1.0)).alias("cum_model"),
    )


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = _strategy_frame(spark, data_dir)
    rule = portfolio.strategy_returns(frame).select("asset", "date", "strat_ret")
    model = model_returns(frame, Study(spark, data_dir).predictions())
    return compare(rule, model)


def evaluation_report(preds: DataFrame, model_ret: DataFrame) -> DataFrame:
    """Held-out accuracy, precision, recall, AUC, row count and the Sharpe ratio of trading the scores."""
    scores = evaluation.classification_scores(preds, keys=KEYS).withColumnRenamed("accuracy", "test_accuracy")
    auc = evaluation.roc_auc(preds, keys=KEYS).withColumnRenamed("auc", "test_auc")
    sharpe = metrics.performance_report(model_ret, "model_ret", keys=KEYS).select(
        "asset", F.col("sharpe_ratio").alias("model_sharpe")
    )
    return scores.join(auc, "asset").join(sharpe, "asset", "left")


def classifier_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full per-asset classifier study, with every intermediate table written."""
    study = Study(spark, data_dir)
    preds = study.predictions()
    model_ret = model_returns(_strategy_frame(spark, data_dir), preds)
    report = evaluation_report(preds, model_ret).join(
        study.best.select("asset", "param_id", F.col("mean_accuracy").alias("cv_accuracy")), "asset"
    )
    out = report.select(
        "asset", "param_id", "cv_accuracy", "test_accuracy", "precision", "recall", "test_auc",
        F.col("n").alias("n_test"), "model_sharpe",
    )
    return study.ws.materialize(out, "evaluation", keys=["asset"])



# --------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables stating what the stand-in evaluation jobs return.

SIGNAL_SCORES_SQL = """
WITH s AS (
  SELECT asset, CAST(try_strptime(signal_date, '%Y-%m-%d') AS DATE) AS date,
         max(CASE WHEN isnan(x_t) THEN NULL ELSE x_t END) AS x_t
  FROM signal_sets
  WHERE split = 'test' AND regexp_full_match(signal_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(signal_date, '%Y-%m-%d') IS NOT NULL
  GROUP BY 1, 2
), p AS (
  SELECT asset, date, ret FROM (
    SELECT asset, CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) AS date,
           CASE WHEN isnan(ret) THEN NULL ELSE ret END AS ret,
           row_number() OVER (PARTITION BY asset, try_strptime(trade_date, '%Y-%m-%d')
             ORDER BY loaded_at DESC, batch_id DESC, source ASC,
                      (CASE WHEN isnan(ret) THEN NULL ELSE ret END) IS NULL ASC,
                      CASE WHEN isnan(ret) THEN NULL ELSE ret END DESC) AS rk
    FROM return_feed
    WHERE regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(trade_date, '%Y-%m-%d') IS NOT NULL
  ) WHERE rk = 1
)
SELECT s.asset, s.date, CASE WHEN p.ret > 0 THEN 1 ELSE -1 END AS label, s.x_t AS score,
       CASE WHEN s.x_t > 0 THEN 1 ELSE -1 END AS prediction
FROM s JOIN p ON s.asset = p.asset AND s.date = p.date
WHERE s.x_t IS NOT NULL AND p.ret IS NOT NULL
"""

CONFUSION_MATRIX_SQL = f"""
WITH r AS ({SIGNAL_SCORES_SQL}),
     cells AS (SELECT * FROM (VALUES (-1, -1), (-1, 1), (1, -1), (1, 1)) t(actual, predicted))
SELECT a.asset, c.actual, c.predicted,
       (SELECT count(*) FROM r WHERE r.asset = a.asset AND r.label = c.actual AND r.prediction = c.predicted) AS count
FROM (SELECT DISTINCT asset FROM r) a CROSS JOIN cells c
"""

CLASSIFICATION_SCORES_SQL = f"""
WITH r AS ({SIGNAL_SCORES_SQL})
SELECT asset,
       avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
       coalesce(sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END)
                / nullif(sum(CASE WHEN prediction = 1 THEN 1 ELSE 0 END), 0), 0.0) AS precision,
       coalesce(sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END)
                / nullif(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END), 0), 0.0) AS recall,
       count(*) AS n
FROM r GROUP BY asset
"""

ROC_AUC_SQL = f"""
WITH r AS ({SIGNAL_SCORES_SQL})
SELECT p.asset,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) END AS auc
FROM (SELECT * FROM r WHERE label = 1) p JOIN (SELECT * FROM r WHERE label = -1) n ON p.asset = n.asset
GROUP BY p.asset
UNION ALL
SELECT asset, NULL AS auc FROM r GROUP BY asset
HAVING sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) = 0 OR sum(CASE WHEN label = -1 THEN 1 ELSE 0 END) = 0
"""

ROC_CURVE_SQL = f"""
WITH r AS ({SIGNAL_SCORES_SQL}), t AS (SELECT DISTINCT asset, score AS threshold FROM r)
SELECT t.asset, t.threshold,
       (SELECT count(*) FROM r WHERE r.asset = t.asset AND r.label = -1 AND r.score >= t.threshold)
         / nullif((SELECT count(*) FROM r WHERE r.asset = t.asset AND r.label = -1), 0) AS fpr,
       (SELECT count(*) FROM r WHERE r.asset = t.asset AND r.label = 1 AND r.score >= t.threshold)
         / nullif((SELECT count(*) FROM r WHERE r.asset = t.asset AND r.label = 1), 0) AS tpr
FROM t
"""
