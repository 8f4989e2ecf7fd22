"""Studies that forecast and trade over all contracts together, and on the wide return files.

The wide files have hardly any gaps, so a year-long feature window is complete on most
days; models of direction are therefore judged on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendfold.operators import clocks, evaluation, features, least_squares, logistic, metrics, pooled_logistic, portfolio, signals, validation
from trendfold.operators.windows import ewm_std, ordered, resolve_alpha
from trendfold.plans import inputs
from trendfold.plans.classifier_jobs import Study, model_returns, signal_scores
from trendfold.plans.panel_jobs import load_wide_returns
from trendfold.sources import logistic_candidates
from trendfold.sources.tables import Workspace

KEYS = ["asset"]
POOLED_ALPHA = 0.0012
#: The fold number of the model fitted to all training rows, which judges the held-out days.
HELD_OUT = -1


def signal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each contract's next signal from its last 63 values and trade the forecasts on held-out days.

    One linear model serves all contracts; it is fitted to the training split.  A day's
    forecast is known the day before, so it trades that day's return.  Weights, forecasts
    and the risk report of the daily average are written.
    """
    ws = Workspace(spark)
    windows = validation.sequence_windows(inputs.signal_sets(spark, data_dir)).where(~F.exists("x", lambda v: v.isNull()))
    examples = windows.where((F.col("split") == "train") & F.col("y").isNotNull())
    intercept, weights = least_squares.fit_linear(examples, validation.SEQUENCE_STEPS)
    model = spark.createDataFrame([(intercept, weights.tolist())], "intercept double, weights array<double>")
    ws.materialize(model, "weights")

    products = F.zip_with("x", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w)
    forecast = F.aggregate(products, F.lit(intercept), lambda total, p: total + p)
    tested = windows.where(F.col("split") == "test").select("asset", "date", F.col("y").alias("actual"), forecast.alias("forecast"))
    clock = portfolio.with_trading_vol(clocks.calendar_clock(inputs.returns(spark, data_dir)))
    clock = clock.select("asset", "date", "ret", F.lag("sigma_daily").over(ordered(KEYS, "date")).alias("sigma"))
    traded = portfolio.scaled_return(F.col("ret"), F.col("forecast"), F.col("sigma"))
    out = tested.join(clock, ["asset", "date"], "left").select("asset", "date", "actual", "forecast", traded.alias("forecast_ret"))
    out = ws.materialize(out, "forecasts", keys=["asset", "date"])
    ws.materialize(metrics.performance_report(portfolio.portfolio_returns(out, value="forecast_ret"), "port_ret"), "report")
    return out


def trade_as_written(scored: DataFrame) -> DataFrame:
    """Trade the raw probability on the same day, scaled by the daily volatility of the rows so far.

    ``scored`` has ``asset``, ``date``, ``ret`` and ``score`` of the held-out days alone.
    """
    out = ewm_std(scored, "ret", keys=KEYS, order="date", alpha=resolve_alpha(span=portfolio.VOL_SPAN), out="sigma")
    out = out.withColumn("model_ret", portfolio.scaled_return(F.col("ret"), F.col("score"), F.col("sigma"), target="daily"))
    out = metrics.cumulative_returns(out, "model_ret", keys=KEYS)
    return out.select("asset", "date", "ret", "score", "sigma", "model_ret", "cum_ret")


def model_backtest_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier study on the wide files, with the original trading arithmetic on its held-out days."""
    panel = load_wide_returns(spark, data_dir)
    study = Study(spark, data_dir, panel)
    scored = study.predictions().select("asset", "date", "score").join(study.features.select("asset", "date", "ret"), ["asset", "date"])
    out = study.ws.materialize(trade_as_written(scored), "model_backtest", keys=["asset", "date"])
    study.ws.materialize(metrics.performance_report(out, "model_ret", keys=KEYS, count_all_rows=True), "report")
    return out


def pooled_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One direction classifier for all contracts, refitted for each test period, and what trading it returned."""
    ws = Workspace(spark)
    panel = load_wide_returns(spark, data_dir)
    frame = ws.materialize(inputs.strategy_frame(panel).select("asset", "date", "ret", "trend", "sigma_daily"), "frame", keys=["asset", "date"])
    rows = ws.materialize(features.feature_table(frame), "features", keys=["asset", "date"])
    folds = pooled_logistic.date_folds(rows, validation.N_FOLDS)
    fits = pooled_logistic.fit_pooled(rows, features.FEATURES, [first for first, _ in folds], POOLED_ALPHA) if folds else []
    schema = "fold int, n_train long, intercept double, coef array<double>, mean array<double>, std array<double>"
    models = ws.materialize(spark.createDataFrame(fits, schema), "coefficients")

    fold = F.coalesce(*(F.when(F.col("date").between(F.lit(a), F.lit(b)), f) for f, (a, b) in enumerate(folds)), F.lit(None).cast("int"))
    scored = pooled_logistic.pooled_scores(rows.withColumn("fold", fold), features.FEATURES, models).select("asset", "date", "fold", "label", "score")
    scored = ws.materialize(scored, "scores", keys=["asset", "date"])
    out = scored.join(model_returns(frame, scored), ["asset", "date"]).select("asset", "date", "fold", "label", "score", "model_ret")
    out = ws.materialize(out, "model_returns", keys=["asset", "date"])
    ws.materialize(metrics.performance_report(portfolio.portfolio_returns(out, value="model_ret"), "port_ret"), "report")
    return out


def pooled_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The external signal's ROC curve over all contracts together, with its area."""
    return evaluation.pooled_roc_curve(signal_scores(spark, data_dir))


def _auc() -> Column:
    """The area under the ROC curve as an aggregate over ``label`` and the average ``place`` by score."""
    up, down = F.count_if(F.col("label") == 1).cast("double"), F.count_if(F.col("label") != 1).cast("double")
    places = F.sum(F.when(F.col("label") == 1, F.col("place")))
    return F.when((up > 0) & (down > 0), (places - up * (up + 1) / 2) / F.nullif(up * down, F.lit(0.0)))


def score_columns() -> dict[str, Column]:
    """The validation scores as aggregates over test rows: ``label``, ``prediction``, ``margin``, ``place`` and ``next_ret``."""
    return {
        "accuracy": F.avg((F.col("label") == F.col("prediction")).cast("double")),
        "auc": _auc(),
        "profit": F.avg(F.col("prediction") * F.col("next_ret")),
    }


def choose_models(frame: DataFrame, grid: list[dict], scores: dict[str, Column]) -> DataFrame:
    """For each contract and score, the candidate that is best over the validation folds, and its value on held-out days.

    ``frame`` is a calendar-clock frame with ``trend``; ``scores`` are aggregates as in
    ``score_columns``.  Candidates with the same objective are fitted once, as the one of
    smallest number.
    """
    ws = Workspace(frame.sparkSession)
    following = frame.select("asset", "date", F.lead("ret").over(ordered(KEYS, "date")).alias("next_ret"))
    rows = ws.materialize(features.feature_table(frame).join(following, ["asset", "date"]), "features", keys=["asset", "date"])
    split = validation.chronological_split(rows).withColumnRenamed("split", "role").withColumn("fold", F.lit(HELD_OUT))
    folds = validation.walk_forward_folds(split.where("role = 'train'").drop("role", "fold"))
    scaled = ws.materialize(validation.fold_scale(folds.unionByName(split)), "scaled", keys=["asset", "fold"])

    first = {}
    for g in sorted(grid, key=lambda g: g["param_id"]):
        first.setdefault((g["alpha"], logistic.l1_weight(g["penalty"], g["l1_ratio"])), g)
    both = scaled.where("role = 'train'").groupBy("asset", "fold").agg(F.count_distinct("label").alias("n")).where("n = 2").drop("n")
    models = ws.materialize(logistic.fit_groups(scaled.join(both, ["asset", "fold"]), list(first.values()), "asset string, fold int"), "fold_models")
    group = ["asset", "fold", "param_id"]
    judged = logistic.judge_rows(scaled.where("role = 'test'"), models, keys=["asset", "fold"])
    judged = judged.withColumn("prediction", F.when(F.col("margin") > 0, 1).otherwise(-1))
    values = judged.groupBy(*group).agg(*(c.alias(name) for name, c in scores.items()))
    values = values.unpivot(group, list(scores), "score_name", "value").where("value is not null")
    values = ws.materialize(values, "validation_scores", keys=["asset"])

    means = values.where(F.col("fold") != HELD_OUT).groupBy("asset", "score_name", "param_id").agg(F.avg("value").alias("cv_value"))
    best = Window.partitionBy("asset", "score_name").orderBy(F.round("cv_value", 12).desc(), "param_id")
    chosen = means.withColumn("n", F.row_number().over(best)).where("n = 1").drop("n")
    held_out = values.where(F.col("fold") == HELD_OUT).select("asset", "score_name", "param_id", F.col("value").alias("test_value"))
    names = rows.select("asset", F.explode(F.array(*map(F.lit, scores))).alias("score_name")).distinct()
    found = names.join(chosen, ["asset", "score_name"], "left").join(held_out, ["asset", "score_name", "param_id"], "left")
    return found.select("asset", "score_name", "param_id", "cv_value", "test_value")


def model_choice(spark: SparkSession, data_dir: str, further: dict[str, Column] | None = None) -> DataFrame:
    """Which settings accuracy, AUC and money earned choose, and how the choice does on held-out days.

    ``further`` adds scores of the user's own, as aggregates over the test rows.
    """
    frame = signals.signal_frame(clocks.calendar_clock(load_wide_returns(spark, data_dir)))
    grid = logistic.grid_rows(logistic_candidates(inputs.search_grid(spark, data_dir)))
    return choose_models(frame, grid, score_columns() | (further or {}))
