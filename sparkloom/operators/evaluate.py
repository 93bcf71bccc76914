"""Model evaluation as aggregates: accuracy, exact areas under ROC and precision-recall
curves, regression errors and ranking precision.

Curve areas are computed from per-score label counts and skew-safe running sums, so the
exact (unbinned) areas need neither a collect nor a single-task sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.operators.relational import cumulative_sums


def areas_under_curves(scored: DataFrame, label: str = "label", score: str = "score",
                       group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group: ``auc_roc`` (probability a positive outscores a negative, ties half) and
    ``auc_pr`` (trapezoids over one point per distinct score, starting at recall 0 with the
    precision of the highest score). NULL when a class is empty. Label 1 is positive."""
    groups = list(group_cols)
    counts = scored.groupBy(*groups, F.col(score).alias("__s")).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("p"),
        F.count_if(F.col(label) != 1).cast("bigint").alias("n"))
    cum = cumulative_sums(counts, groups, [F.col("__s").desc()], ["p", "n"])
    totals = counts.groupBy(*groups).agg(F.sum("p").alias("tot_p"), F.sum("n").alias("tot_n"))
    if groups:
        cum = cum.join(totals, groups)
    else:
        t = totals.first()
        cum = (cum.withColumn("tot_p", F.lit(t["tot_p"] if t else 0).cast("bigint"))
               .withColumn("tot_n", F.lit(t["tot_n"] if t else 0).cast("bigint")))
    tp, fp = F.col("cum_p"), F.col("cum_n")
    prev_tp, prev_fp = tp - F.col("p"), fp - F.col("n")
    prec = F.try_divide(tp, tp + fp)
    prev_prec = F.coalesce(F.try_divide(prev_tp, prev_tp + prev_fp), prec)
    terms = cum.select(
        *groups, "tot_p", "tot_n",
        (F.col("p") * (F.col("tot_n") - fp + 0.5 * F.col("n"))).alias("roc"),
        (F.try_divide(F.col("p"), F.col("tot_p")) * (prec + prev_prec) / 2).alias("pr"))
    agg = terms.groupBy(*groups).agg(F.first("tot_p").alias("tot_p"),
                                     F.first("tot_n").alias("tot_n"),
                                     F.sum("roc").alias("roc"), F.sum("pr").alias("pr"))
    valid = (F.col("tot_p") > 0) & (F.col("tot_n") > 0)
    return agg.select(*groups,
                      F.when(valid, F.col("roc") / (F.col("tot_p").cast("double") * F.col("tot_n")))
                      .alias("auc_roc"),
                      F.when(valid, F.col("pr")).alias("auc_pr"))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    row = scored.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else float("nan")


def classification_report(scored: DataFrame, label: str = "label", score: str = "score",
                          prediction: str = "prediction") -> dict:
    """Accuracy and both curve areas of one scored table."""
    areas = areas_under_curves(scored, label, score).first()
    return {"accuracy": accuracy(scored, label, prediction),
            "auc_roc": areas["auc_roc"], "auc_pr": areas["auc_pr"]}


def regression_errors(scored: DataFrame, label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """One row: mse, rmse, mae, and rmsle over rows where both logarithms are defined,
    with the count of rows where one is not (``log1p`` is NULL at or below -1)."""
    err = F.col(prediction) - F.col(label)
    finite = ~F.isnan(prediction) & (F.abs(prediction) < float("inf"))
    sq_log = F.when(finite, (F.log1p(prediction) - F.log1p(label)) ** 2)
    return scored.agg(
        F.avg(err ** 2).alias("mse"),
        F.sqrt(F.avg(err ** 2)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(sq_log)).alias("rmsle"),
        F.count_if(sq_log.isNull()).cast("bigint").alias("log_undefined"),
    )


def grouped_rmsle(scored: DataFrame, group_cols: Sequence[str], label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """Per group, root mean squared log error over rows where it is defined."""
    finite = ~F.isnan(prediction) & (F.abs(prediction) < float("inf"))
    sq_log = F.when(finite, (F.log1p(prediction) - F.log1p(label)) ** 2)
    return scored.groupBy(*group_cols).agg(F.sqrt(F.avg(sq_log)).alias("rmsle"))


def regression_report(scored: DataFrame, label: str = "label",
                      prediction: str = "prediction") -> dict:
    return regression_errors(scored, label, prediction).first().asDict()
