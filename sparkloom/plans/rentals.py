"""Hourly bike rental jobs over ``rental_hours``: codes, features, histograms, holdout
splits and regressors."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators import evaluate, grids, models
from sparkloom.operators import rentals as ops
from sparkloom.reporting import report
from sparkloom.session import work_dir
from sparkloom.sources.files import path_exists, stage
from sparkloom.sources.tables import read_table

ALL_CODES = ops.CATEGORICAL + ops.NUMERIC


def _hours(spark: SparkSession, base: str) -> DataFrame:
    return ops.hours(read_table(spark, base, "rental_hours"))


def category_index(spark: SparkSession, base: str) -> DataFrame:
    return ops.category_index(_hours(spark, base))


def one_hot_assemble(spark: SparkSession, base: str) -> DataFrame:
    return ops.one_hot_assemble(_hours(spark, base))[0]


def target_histogram(spark: SparkSession, base: str, bins: int = 40,
                     transform: str = "none") -> DataFrame:
    return ops.target_histogram(_hours(spark, base), bins, transform)


def rental_holdout_split(spark: SparkSession, base: str, fraction: float = 0.2,
                         seed: int = 42) -> DataFrame:
    return ops.holdout_split(_hours(spark, base), fraction, seed)


def _report_regression(spark: SparkSession, job: str, scored: DataFrame, extra=None) -> None:
    metrics = evaluate.regression_report(scored)
    metrics.update(extra or {})
    report(spark, work_dir(spark, job), job, metrics)


def linear_regression(spark: SparkSession, base: str, iterations: int = 10, step: float = 0.1,
                      reg: float = 0.0, reg_type: str = "L2", intercept: bool = False,
                      solver: str = "ml") -> DataFrame:
    """Linear regression of hourly rentals on one-hot calendar and weather features.

    ``solver='sgd'`` fits by gradient descent with ``step``; the default ML solver ignores
    the step. Errors (mse, rmse, mae, rmsle and undefined-log count) are reported."""
    frame, _ = models.one_hot_features(_hours(spark, base), ops.CATEGORICAL, ops.NUMERIC)
    score, _ = models.fit_linear(frame, iterations, reg, reg_type, intercept,
                                 step if solver == "sgd" else None)
    scored = score(frame).select("instant", "label", "prediction")
    _report_regression(spark, "linear_regression", scored)
    return scored


def tree_regression(spark: SparkSession, base: str, depth: int = 5, bins: int = 32) -> DataFrame:
    """Regression tree on codes treated as continuous; reports depth, nodes and errors."""
    frame = models.code_features(_hours(spark, base), ALL_CODES)
    score, model = models.fit_tree(frame, depth, bins)
    scored = score(frame).select("instant", "label", "prediction")
    _report_regression(spark, "tree_regression", scored,
                       {"depth": model.depth, "nodes": model.numNodes})
    return scored


def log_target_regression(spark: SparkSession, base: str, model: str = "linear") -> DataFrame:
    """Fit ln(cnt) over hours with cnt > 0, predict every hour as exp of the output."""
    hrs = _hours(spark, base).withColumn("log_label", F.log(F.when(F.col("cnt") > 0, F.col("cnt"))))
    if model == "linear":
        frame, _ = models.one_hot_features(hrs, ops.CATEGORICAL, ops.NUMERIC)
        score, _ = models.fit_linear(frame.where(F.col("log_label").isNotNull()),
                                     label="log_label")
    else:
        frame = models.code_features(hrs, ALL_CODES)
        score, _ = models.fit_tree(frame.where(F.col("log_label").isNotNull()), label="log_label")
    scored = score(frame).select("instant", "label", F.exp("prediction").alias("prediction"))
    _report_regression(spark, "log_target_regression", scored)
    return scored


def regressor_sweep(spark: SparkSession, base: str, fraction: float = 0.2,
                    seed: int = 42) -> DataFrame:
    """Holdout RMSLE of linear and tree regressors as one parameter varies at a time.

    All linear models come from one pass over the training hours, and all tree depths from one tree."""
    folder = work_dir(spark, "regressor_sweep")
    hrs = _hours(spark, base)
    split = ops.holdout_split(hrs, fraction, seed).select("instant", "split")
    onehot = stage(models.one_hot_features(hrs, ops.CATEGORICAL, ops.NUMERIC)[0].join(split, "instant")
                   .select("split", "vec", "label"), f"{folder}/indicators")
    codes = stage(models.code_features(hrs, ALL_CODES).join(split, "instant").select("split", "vec", "label"), f"{folder}/codes")
    train, test = (codes.where(F.col("split") == part) for part in ("train", "test"))
    sums = grids.moments(onehot.where("split = 'train'"))
    linear = {("iterations", it): grids.descend_linear(sums, it, 0.01) for it in (1, 5, 10, 20, 50, 100)}
    linear |= {("step", step): grids.descend_linear(sums, 10, step) for step in (0.01, 0.025, 0.05, 0.1, 1.0)}
    linear |= {("l2", reg): grids.solve_linear(sums, reg) for reg in (0.0, 0.01, 0.1, 1.0, 5.0, 10.0, 20.0)}
    linear |= {("l1", reg): grids.solve_linear(sums, reg, "L1") for reg in (0.0, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)}
    linear |= {("intercept", i): grids.solve_linear(sums, intercept=bool(i)) for i in (0, 1)}
    names = spark.createDataFrame([(i, p, float(v)) for i, (p, v) in enumerate(linear)], "model long, parameter string, value double")
    scored = (grids.margins(onehot.where("split = 'test'"), np.array(list(linear.values()))).join(names, "model")
              .select(F.lit("linear").alias("model"), "parameter", "value", "label", F.col("margin").alias("prediction")))
    depths = (1, 2, 3, 4, 5, 10, 20)
    deep = DecisionTreeRegressor(featuresCol="vec", labelCol="label", maxDepth=max(depths), leafCol="leaf").fit(train)
    scored = scored.union(deep.transform(test).select("label", "leaf").join(grids.shallower_trees(deep, f"{folder}/tree", depths), "leaf")
                          .select(F.lit("tree"), F.lit("depth"), F.col("depth").cast("double"), "label", "prediction"))
    for bins in (2, 4, 8, 16, 32, 64, 100):
        score, _ = models.fit_tree(train, bins=bins)
        scored = scored.union(score(test).select(F.lit("tree"), F.lit("bins"), F.lit(float(bins)), "label", "prediction"))
    return stage(evaluate.grouped_rmsle(scored, ["model", "parameter", "value"]), f"{folder}/errors")


def l1_sparsity(spark: SparkSession, base: str, regs: tuple[float, ...] = (1.0, 10.0, 100.0),
                fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Zero weights of L1-penalised linear regression on the training hours, per penalty."""
    hrs = _hours(spark, base)
    split = ops.holdout_split(hrs, fraction, seed)
    frame, _ = models.one_hot_features(hrs, ops.CATEGORICAL, ops.NUMERIC)
    train = frame.join(split.where(F.col("split") == "train").select("instant"), "instant").cache()
    rows = []
    for reg in regs:
        m = LinearRegression(featuresCol="vec", labelCol="label", regParam=reg,
                             elasticNetParam=1.0, fitIntercept=False, maxIter=100).fit(train)
        coef = m.coefficients.toArray()
        rows.append((float(reg), int((coef == 0.0).sum()), int(len(coef))))
    train.unpersist()
    return spark.createDataFrame(rows, "reg double, zero_weights bigint, n_weights bigint")


_HOURS = "h AS (SELECT DISTINCT ON (instant) * FROM rental_hours)"

CATEGORY_INDEX_SQL = f"""
WITH {_HOURS},
v AS ({' UNION '.join(f"SELECT '{c}' AS col, CAST({c} AS VARCHAR) AS value FROM h" for c in ops.CATEGORICAL)})
SELECT col AS "column", value, CAST(row_number() OVER (PARTITION BY col ORDER BY value) - 1 AS INTEGER) AS idx
FROM v
"""

TARGET_HISTOGRAM_SQL = f"""
WITH {_HOURS},
v AS (SELECT CAST(cnt AS DOUBLE) AS v FROM h),
s AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM v),
b AS (SELECT least(CAST(floor((v - lo) / ((hi - lo) / 40)) AS INTEGER), 39) AS bin FROM v, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(r.i AS INTEGER) AS bin, lo + r.i * ((hi - lo) / 40) AS bin_start,
       lo + (r.i + 1) * ((hi - lo) / 40) AS bin_end, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       coalesce(c.n, 0) / (s.n * ((hi - lo) / 40)) AS density
FROM (SELECT range AS i FROM range(40)) r CROSS JOIN s LEFT JOIN c ON c.bin = r.i
"""


def rental_forecast(spark: SparkSession, base: str, cutoff: str = "2012-07-01", model_path: str | None = None) -> DataFrame:
    """Forecast the rentals of every hour from ``cutoff`` on, by a model of the hours before it.

    A model that ``model_path`` already holds is used as it is; otherwise one is trained and
    stored there. The root mean squared log error is reported.
    """
    hours = _hours(spark, base)
    model_path = model_path or work_dir(spark, "rental-model") + "/model"
    if not path_exists(spark, f"{model_path}/trees"):
        ops.train_forecast(hours.where(F.col("dteday") < cutoff), model_path)
    scored = ops.forecast(hours.where(F.col("dteday") >= cutoff), model_path)
    _report_regression(spark, "rental_forecast", scored)
    return scored.select("instant", "prediction")
