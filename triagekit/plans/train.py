"""Training jobs: split the feature table by time, fit and calibrate the linear
model, fit boosted trees, and write prediction tables and model files.

Only train rows fit a model and only valid rows calibrate it, so test labels
never reach a fitted parameter.  Statistics and model parameters are the only
things collected to the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.scores import stable_sigmoid
from triagekit.learn.boosted import BoostedTrees, fit_boosted, raw_score
from triagekit.learn.linear import (
    Platt,
    apply_isotonic,
    coefficient_rows,
    fit_isotonic,
    fit_logistic,
    fit_platt,
    logit_margin,
    margin_column,
    probability_of,
)
from triagekit.learn.preprocess import impute, scaled_columns, scaling_stats, train_medians
from triagekit.operators.features import feature_columns, model_table
from triagekit.operators.metrics import average_precision, brier, quantile_grid, threshold_counts
from triagekit.operators.splits import check_split_order, collect_cutoffs, split_order, split_summary, time_cutoffs, with_split
from triagekit.plans.policies import predictions
from triagekit.session import latest_run, run_path
from triagekit.sources.tables import feed_events, write_layer

log = logging.getLogger(__name__)

PREDICTION_COLUMNS = (
    "event_id", "event_time", "y_true", "model", "split", "p_uncal", "p_cal", "s_raw",
    "amount", "orig_cnt_24h", "pair_cnt_24h",
)


def split_features(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Write the feature table of some events to ``path`` and give each row its time split; overlapping splits are an error."""
    t1, t2 = collect_cutoffs(time_cutoffs(events, 0.70, 0.85))
    table = with_split(write_layer(model_table(events), path), t1, t2)
    check_split_order(split_order(table).first())
    log.info("splits: %s", [r.asDict() for r in split_summary(spark, table).collect()])
    return table


def split_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of the transfer feed (written once) with each row's time split."""
    return split_features(spark, feed_events(spark, data_dir), run_path(spark, data_dir, "feat", "model_table"))


def _labelled(df: DataFrame, split: str) -> DataFrame:
    return df.where((F.col("split") == split) & F.col("label").isNotNull())


# ---------------------------------------------------------------- linear model


@dataclass
class LinearFit:
    features: list[str]
    medians: dict[str, float | None]
    scaling: dict[str, tuple[float, float]]
    model: LogisticRegressionModel
    platt: Platt | None
    isotonic: IsotonicRegressionModel | None

    def margin(self, df: DataFrame) -> DataFrame:
        """Impute, scale and add the linear margin ``__margin``."""
        scaled = impute(df, self.medians).select(
            *[c for c in df.columns if c not in self.features], *scaled_columns(self.scaling)
        )
        return scaled.withColumn("__margin", margin_column(self.model, self.features))

    def score(self, df: DataFrame) -> DataFrame:
        m = self.margin(df).withColumn("p_uncal", probability_of(F.col("__margin")))
        if self.isotonic is not None:
            m = apply_isotonic(self.isotonic, m, "__margin", "p_cal")
        else:
            m = m.withColumn("p_cal", self.platt.column(F.col("__margin")))
        return m


def fit_linear(spark: SparkSession, table: DataFrame, calibration: str = "sigmoid", c: float = 1.0,
               max_iter: int = 300) -> LinearFit:
    features = feature_columns([x for x in table.columns if x != "split"])
    train = _labelled(table, "train")
    med = {r["feature"]: r["median"] for r in train_medians(spark, train, features).collect()}
    imputed = impute(train, med)
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in scaling_stats(spark, imputed, features).collect()}
    scaled = imputed.select("label", *scaled_columns(stats))
    model = fit_logistic(scaled, features, "label", c, max_iter)
    fit = LinearFit(features, med, stats, model, None, None)
    valid = fit.margin(_labelled(table, "valid"))
    if calibration == "isotonic":
        fit.isotonic = fit_isotonic(valid, "__margin", "label")
    elif calibration == "sigmoid":
        fit.platt = fit_platt(valid, "__margin", "label")
    else:
        raise ValueError(f"calibration must be 'sigmoid' or 'isotonic', got {calibration!r}")
    return fit


def save_linear(spark: SparkSession, fit: LinearFit, path: str) -> None:
    spark.createDataFrame([(k, v) for k, v in fit.medians.items()], "feature string, median double").write.parquet(
        f"{path}/medians"
    )
    # A table has no row order: the position says which coefficient belongs to a feature.
    scaling = [(i, k, *fit.scaling[k]) for i, k in enumerate(fit.features)]
    spark.createDataFrame(scaling, "position int, feature string, mean double, scale double").write.parquet(f"{path}/scaling")
    fit.model.write().save(f"{path}/logistic")
    if fit.isotonic is not None:
        fit.isotonic.write().save(f"{path}/isotonic")
    kind = "isotonic" if fit.isotonic is not None else "sigmoid"
    a, b = (fit.platt.a, fit.platt.b) if fit.platt is not None else (None, None)
    # Written last: its presence marks a complete model folder.
    spark.createDataFrame([(kind, a, b)], "kind string, a double, b double").write.parquet(f"{path}/calibration")


def load_linear(spark: SparkSession, path: str) -> LinearFit:
    med_rows = spark.read.parquet(f"{path}/medians").collect()
    scale_rows = spark.read.parquet(f"{path}/scaling").orderBy("position").collect()
    features = [r["feature"] for r in scale_rows]
    model = LogisticRegressionModel.load(f"{path}/logistic")
    cal = spark.read.parquet(f"{path}/calibration").first()
    platt = Platt(cal["a"], cal["b"]) if cal["kind"] == "sigmoid" else None
    iso = IsotonicRegressionModel.load(f"{path}/isotonic") if cal["kind"] == "isotonic" else None
    return LinearFit(
        features, {r["feature"]: r["median"] for r in med_rows}, {r["feature"]: (r["mean"], r["scale"]) for r in scale_rows},
        model, platt, iso,
    )


def _prediction_frame(scored: DataFrame, model: str) -> DataFrame:
    cols = {
        "event_id": F.col("event_id"), "event_time": F.col("event_time"), "y_true": F.col("label").cast("long"),
        "model": F.lit(model), "split": F.col("split"),
    }
    for c in ("p_uncal", "p_cal", "s_raw", "amount", "orig_cnt_24h", "pair_cnt_24h"):
        cols[c] = F.col(c).cast("double") if c in scored.columns else F.lit(None).cast("double")
    return scored.select(*[v.alias(k) for k, v in cols.items()])


def _report(scored: DataFrame, score_cols: list[str]) -> dict:
    """Average precision and (for probabilities) Brier score per split, one
    grouped job per measure and column."""
    out = {}
    for c in score_cols:
        for r in average_precision(scored, c, "y_true", ["split"]).collect():
            out[f"ap_{c}_{r['split']}"] = r["average_precision"]
        if c != "s_raw":
            for r in brier(scored, c, "y_true", ["split"]).collect():
                out[f"brier_{c}_{r['split']}"] = r["brier"]
    return out


def _write_predictions(spark: SparkSession, data_dir: str, preds: DataFrame, model: str) -> DataFrame:
    """Write the valid and test prediction tables of one training run; return both."""
    root = run_path(spark, data_dir, "predictions", model)
    for split in ("valid", "test"):
        preds.where(F.col("split") == split).write.parquet(f"{root}/{split}")
    return spark.read.parquet(f"{root}/valid", f"{root}/test")


def fit_and_score_linear(spark: SparkSession, data_dir: str, calibration: str = "sigmoid", c: float = 1.0,
                         max_iter: int = 300, cost_fp: float = 1.0, cost_fn: float = 20.0,
                         table: DataFrame | None = None) -> DataFrame:
    """Fit, calibrate, save and score the linear model; the written prediction rows."""
    table = table if table is not None else split_feature_table(spark, data_dir)
    fit = fit_linear(spark, table, calibration, c, max_iter)
    save_linear(spark, fit, run_path(spark, data_dir, "models", "linear"))
    scored = fit.score(table.where(F.col("split").isin("valid", "test") & F.col("label").isNotNull()))
    written = _write_predictions(spark, data_dir, _prediction_frame(scored, "logit"), "logit")
    log.info("linear model quality: %s", _report(written, ["p_uncal", "p_cal"]))
    valid = written.where(F.col("split") == "valid")
    grid = quantile_grid(valid, "p_cal", 100, range(1, 100))
    curve = threshold_counts(spark, valid, "p_cal", "y_true", grid).withColumn(
        "cost", F.col("fp") * F.lit(cost_fp) + F.col("fn") * F.lit(cost_fn)
    )
    best = curve.orderBy("cost", "threshold").first()
    log.info("coarse cost threshold on calibrated valid scores: %s", best.asDict() if best else None)
    return written


def train_linear(spark: SparkSession, data_dir: str, calibration: str = "sigmoid", c: float = 1.0,
                 max_iter: int = 300, cost_fp: float = 1.0, cost_fn: float = 20.0,
                 table: DataFrame | None = None) -> DataFrame:
    """Fit, calibrate and score; write valid and test tables and the model files.
    ``table`` is the split feature table when the caller has already built it."""
    written = fit_and_score_linear(spark, data_dir, calibration, c, max_iter, cost_fp, cost_fn, table)
    return written.select("event_id", "event_time", "y_true", "split", "p_uncal", "p_cal")


# ---------------------------------------------------------------- boosted trees


def fit_boosted_on(table: DataFrame, max_iter: int = 200, seed: int = 42, max_depth: int = 6) -> tuple[BoostedTrees, list[str]]:
    features = feature_columns([x for x in table.columns if x != "split"])
    train = _labelled(table, "train")
    c = train.agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")).first()
    log.info("negative-to-positive ratio on train: %s", c["n0"] / max(c["n1"], 1))
    return fit_boosted(train, features, "label", max_depth, 0.1, max_iter, seed), features


def boosted_scores(model: BoostedTrees, features: list[str], df: DataFrame) -> DataFrame:
    scored = raw_score(df, model, features, "s_raw")
    return scored.withColumn("p_uncal", stable_sigmoid(F.col("s_raw")))


def fit_and_score_boosted(spark: SparkSession, data_dir: str, max_iter: int = 200, seed: int = 42,
                          table: DataFrame | None = None) -> DataFrame:
    """Fit, save and score the boosted model; the written prediction rows."""
    table = table if table is not None else split_feature_table(spark, data_dir)
    model, features = fit_boosted_on(table, max_iter, seed)
    model.save(spark, run_path(spark, data_dir, "models", "boosted"))
    scored = boosted_scores(model, features, table.where(F.col("split").isin("valid", "test") & F.col("label").isNotNull()))
    written = _write_predictions(spark, data_dir, _prediction_frame(scored, "hgb"), "hgb")
    log.info("boosted model quality: %s (rounds: %s)", _report(written, ["s_raw"]), model.getNumTrees)
    return written


def train_boosted(spark: SparkSession, data_dir: str, max_iter: int = 200, seed: int = 42,
                  table: DataFrame | None = None) -> DataFrame:
    """Fit boosted trees on train rows; write valid and test tables and the model.
    ``table`` is the split feature table when the caller has already built it."""
    written = fit_and_score_boosted(spark, data_dir, max_iter, seed, table)
    return written.select("event_id", "event_time", "y_true", "split", "p_uncal", "s_raw", "amount", "orig_cnt_24h", "pair_cnt_24h")


def boosted_trees(spark: SparkSession, data_dir: str, max_iter: int = 200, seed: int = 42) -> DataFrame:
    """Fit the boosted model and describe it: one row per input feature with its
    importance, and the number of rounds kept."""
    table = split_feature_table(spark, data_dir)
    model, features = fit_boosted_on(table, max_iter, seed)
    imp = model.importances
    rows = [(i + 1, f, float(imp[i]), int(model.getNumTrees)) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, "position int, feature string, importance double, rounds int")


def train_and_score(spark: SparkSession, data_dir: str, max_iter: int = 200) -> DataFrame:
    """Both models: four prediction tables, returned in the layout of the
    model_scores table (one row per model and valid or test event)."""
    table = split_feature_table(spark, data_dir)
    linear = fit_and_score_linear(spark, data_dir, table=table)
    boosted = fit_and_score_boosted(spark, data_dir, max_iter, table=table)
    return linear.unionByName(boosted).select(*PREDICTION_COLUMNS)


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row (any split, or none) with the newest saved
    models, training them first when none are saved yet."""
    table = split_feature_table(spark, data_dir)
    lin_path = latest_run(spark, data_dir, "models", "linear", marker="calibration/_SUCCESS")
    if lin_path is None:
        fit_and_score_linear(spark, data_dir, table=table)
        lin_path = latest_run(spark, data_dir, "models", "linear", marker="calibration/_SUCCESS")
    gbt_path = latest_run(spark, data_dir, "models", "boosted", marker="trees/_SUCCESS")
    if gbt_path is None:
        fit_and_score_boosted(spark, data_dir, table=table)
        gbt_path = latest_run(spark, data_dir, "models", "boosted", marker="trees/_SUCCESS")
    lin = load_linear(spark, lin_path)
    gbt = BoostedTrees.load(spark, gbt_path)
    boosted = boosted_scores(gbt, lin.features, table).withColumnRenamed("p_uncal", "p_boosted")
    scored = lin.score(boosted)
    return scored.select(
        "event_id", "event_time", "split", F.col("p_uncal").alias("p_linear"), "p_cal", "p_boosted", "s_raw"
    )


# ---------------------------------------------------------------- single steps


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train medians of every model input."""
    table = split_feature_table(spark, data_dir)
    features = feature_columns([x for x in table.columns if x != "split"])
    return train_medians(spark, _labelled(table, "train"), features)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train mean and population standard deviation of every imputed input."""
    table = split_feature_table(spark, data_dir)
    features = feature_columns([x for x in table.columns if x != "split"])
    train = _labelled(table, "train")
    med = {r["feature"]: r["median"] for r in train_medians(spark, train, features).collect()}
    return scaling_stats(spark, impute(train, med), features)


def logistic_regression(spark: SparkSession, data_dir: str, c: float = 1.0, max_iter: int = 300) -> DataFrame:
    """Coefficients and intercept of the class-balanced L2 fit."""
    table = split_feature_table(spark, data_dir)
    fit = fit_linear(spark, table, "sigmoid", c, max_iter)
    return spark.createDataFrame(coefficient_rows(fit.model, fit.features), "name string, value double")


def _logit_valid_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(spark, data_dir).where(F.col("model") == "logit").withColumn(
        "margin", logit_margin(F.col("p_uncal"))
    )


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt parameters a, b fitted on the linear model's valid margins."""
    rows = _logit_valid_margins(spark, data_dir)
    p = fit_platt(rows.where(F.col("split") == "valid"), "margin", "y_true")
    return spark.createDataFrame([(p.a, p.b)], "a double, b double")


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotone calibration fitted on valid margins, applied to both splits."""
    rows = _logit_valid_margins(spark, data_dir)
    iso = fit_isotonic(rows.where(F.col("split") == "valid"), "margin", "y_true")
    scored = apply_isotonic(iso, rows.where(F.col("split").isin("valid", "test")), "margin", "p_iso")
    return scored.select("event_id", "split", "margin", "p_iso")



# ---------------------------------------------------------------- reference SQL (DuckDB)


def _train_features_sql() -> str:
    from triagekit.operators.features import FEATURE_COLUMNS
    from triagekit.plans.features import BUILD_MODEL_TABLE_SQL
    from triagekit.plans.splits import TIME_CUTOFFS_SQL

    cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS)
    return (
        f"SELECT {cols} FROM ({BUILD_MODEL_TABLE_SQL}) f, ({TIME_CUTOFFS_SQL}) c "
        "WHERE f.event_time < c.t1 AND f.label IS NOT NULL"
    )


def _feature_list_sql() -> str:
    from triagekit.operators.features import FEATURE_COLUMNS

    return "SELECT * FROM (VALUES " + ", ".join(f"({i}, '{c}')" for i, c in enumerate(FEATURE_COLUMNS)) + ") t(pos, feature)"


def _median_impute_sql() -> str:
    from triagekit.operators.features import FEATURE_COLUMNS

    on = ", ".join(FEATURE_COLUMNS)
    return f"""
WITH long AS (UNPIVOT ({_train_features_sql()}) ON {on} INTO NAME feature VALUE value),
m AS (SELECT feature, median(value) AS median FROM long GROUP BY feature)
SELECT l.feature, m.median FROM ({_feature_list_sql()}) l LEFT JOIN m ON m.feature = l.feature ORDER BY l.pos
"""


def _standard_scale_sql() -> str:
    from triagekit.operators.features import FEATURE_COLUMNS

    on = ", ".join(FEATURE_COLUMNS)
    return f"""
WITH t AS ({_train_features_sql()}),
long AS (UNPIVOT (SELECT row_number() OVER () AS rid, * FROM t) ON {on} INTO NAME feature VALUE value),
m AS (SELECT feature, median(value) AS median FROM long GROUP BY feature),
filled AS (SELECT l.feature, coalesce(x.value, m.median) AS value
           FROM (SELECT rid, feature FROM (SELECT DISTINCT rid FROM long) r, ({_feature_list_sql()}) f) l
           LEFT JOIN long x ON x.rid = l.rid AND x.feature = l.feature
           LEFT JOIN m ON m.feature = l.feature),
s AS (SELECT feature, avg(value) AS mean, stddev_pop(value) AS sd FROM filled GROUP BY feature)
SELECT feature, mean, CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END AS scale FROM s
"""


MEDIAN_IMPUTE_SQL = _median_impute_sql()
STANDARD_SCALE_SQL = _standard_scale_sql()
