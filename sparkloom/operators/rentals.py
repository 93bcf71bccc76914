"""Hourly rental jobs: category codes, one-hot assembly, target histograms, holdout splits
and the regression models around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkloom.operators import models
from sparkloom.operators.relational import hash_uniform, row_index
from sparkloom.sources.files import stage
from sparkloom.sources.tables import one_per_key

# Categorical calendar and weather codes, in feature order.
CATEGORICAL = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]
# Numeric weather measures, appended after the indicator blocks.
NUMERIC = ["temp", "atemp", "hum", "windspeed"]


def hours(raw: DataFrame) -> DataFrame:
    """One row per ``instant`` with ``label`` = cnt as a double."""
    return one_per_key(raw, "instant").withColumn("label", F.col("cnt").cast("double"))


def category_index(hrs: DataFrame, columns: Sequence[str] = tuple(CATEGORICAL)) -> DataFrame:
    """Zero-based codes for the distinct decimal-text values of each column, in code-point
    order. Distinct values are reduced map-side; the window then ranks only the (small)
    set of distinct values of each column."""
    pairs = ", ".join(f"'{c}', CAST({c} AS STRING)" for c in columns)
    values = hrs.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column, value)")) \
        .where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy("value")
    return values.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("idx"))


def one_hot_assemble(hrs: DataFrame):
    """``instant, features``: indicator blocks then numeric values, as ``array<double>``."""
    frame, model = models.one_hot_features(hrs, CATEGORICAL, NUMERIC)
    from pyspark.ml.functions import vector_to_array
    return frame.select("instant", vector_to_array("vec").alias("features")), model


def target_histogram(hrs: DataFrame, bins: int = 40, transform: str = "none") -> DataFrame:
    """Equal-width histogram of the transformed target; empty bins included, the maximum in
    the last bin, and density NULL when all values are equal."""
    spark = hrs.sparkSession
    cnt = F.col("cnt").cast("double")
    v = {"none": cnt, "log": F.when(cnt > 0, F.log(cnt)), "sqrt": F.when(cnt >= 0, F.sqrt(cnt))}[transform]
    vals = hrs.select(v.alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                     F.count(F.lit(1)).alias("n")).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if not n:
        return all_bins.select("bin", F.lit(None).cast("double").alias("bin_start"),
                               F.lit(None).cast("double").alias("bin_end"),
                               F.lit(0).cast("bigint").alias("n"),
                               F.lit(None).cast("double").alias("density"))
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    else:
        b = F.lit(0)
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    out = all_bins.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_start"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_end"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        (F.coalesce("n", F.lit(0)) / F.lit(n * width)).alias("density") if width > 0
        else F.lit(None).cast("double").alias("density"))


def holdout_split(hrs: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """``instant, idx, split``: consecutive index by instant, each index drawn into the test
    sample with probability ``fraction`` by a seeded hash; training is everything else,
    removed by key with an anti join."""
    indexed = row_index(hrs.select("instant"), ["instant"], "idx")
    test = indexed.where(hash_uniform("idx", seed=seed) < fraction)
    train = indexed.join(test.select("instant"), "instant", "left_anti")
    return (test.select("instant", "idx", F.lit("test").alias("split"))
            .unionByName(train.select("instant", "idx", F.lit("train").alias("split"))))


def _forecast_features(hrs: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=CATEGORICAL + NUMERIC, outputCol="vec", handleInvalid="keep").transform(hrs)


def train_forecast(past: DataFrame, folder: str) -> None:
    """Learn hourly rentals from ``past`` hours and store the model in ``folder``.

    Boosted trees learn the logarithm of the rentals from calendar and weather. Then each
    station's mean error corrects them, drawn towards none for stations with few hours.
    """
    frame = stage(_forecast_features(past).select("station", "vec", F.log1p("label").alias("log_label")), f"{folder}/training")
    trees = GBTRegressor(featuresCol="vec", labelCol="log_label", maxIter=20, maxDepth=4, seed=1).fit(frame)
    error = F.col("log_label") - F.col("prediction")
    stations = trees.transform(frame).groupBy("station").agg((F.sum(error) / (F.count(F.lit(1)) + 10)).alias("usual_error"))
    stage(stations, f"{folder}/stations")
    trees.write().save(f"{folder}/trees")


def forecast(hrs: DataFrame, folder: str) -> DataFrame:
    """``instant, label, prediction`` of ``hrs`` by the model stored in ``folder``: at least 0 rentals.

    Each row's forecast depends on that row and the model alone. A new station gets the
    forecast of calendar and weather.
    """
    stations = hrs.sparkSession.read.parquet(f"{folder}/stations")
    scored = GBTRegressionModel.load(f"{folder}/trees").transform(_forecast_features(hrs)).join(stations, "station", "left")
    rentals = F.expm1(F.col("prediction") + F.coalesce("usual_error", F.lit(0.0)))
    return scored.select("instant", "label", F.greatest(rentals, F.lit(0.0)).alias("prediction"))
