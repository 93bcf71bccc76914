"""Feature jobs over labelled page exports: cleaning, column summaries, standardisation,
Gaussian density scores, per-feature AUC, PCA projections and train/test splits.

Feature vectors are ``array<double>`` columns. Per-dimension statistics are one aggregate;
the handful of resulting numbers (a mean and deviation per dimension) travel to the driver
as model parameters and come back as literal arrays inside JVM expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sparkloom.functions.parsing import to_double_or_zero
from sparkloom.operators.evaluate import areas_under_curves

# The numeric columns of the page export, in table order: the category score, then the
# 21 numeric page measures.
FEATURE_COLUMNS = [
    "alchemy_category_score", "avglinksize", "commonlinkratio_1", "commonlinkratio_2",
    "commonlinkratio_3", "commonlinkratio_4", "compression_ratio", "embed_ratio",
    "framebased", "frame_tag_ratio", "has_domain_link", "html_ratio", "image_ratio",
    "is_news", "lengthy_link_domain", "linkwordscore", "news_front_page",
    "non_markup_alphanum_characters", "number_of_links", "numwords_in_url",
    "parametrized_link_ratio", "spelling_errors_ratio",
]
EXPORT_COLUMNS = (["url", "urlid", "boilerplate", "alchemy_category"] + FEATURE_COLUMNS
                  + ["label"])
# Declared schema of the tab-separated page export: every field is quoted text.
PAGE_EXPORT_SCHEMA = StructType([StructField(c, StringType()) for c in EXPORT_COLUMNS])


def clean_page_features(pages: DataFrame, clip: bool = False) -> DataFrame:
    """``urlid, label, features``: quotes removed, ``?`` and non-numbers as 0, optionally
    negatives clipped to 0."""
    values = [to_double_or_zero(c) for c in FEATURE_COLUMNS]
    if clip:
        values = [F.greatest(v, F.lit(0.0)) for v in values]
    return pages.select(
        F.regexp_replace(F.col("urlid").cast("string"), '"', "").cast("bigint").alias("urlid"),
        to_double_or_zero("label").alias("label"),
        F.array(*values).alias("features"))


def _long(vectors: DataFrame, col: str = "features") -> DataFrame:
    return vectors.select(F.posexplode(col).alias("dim", "x"))


def column_summary(vectors: DataFrame, col: str = "features") -> DataFrame:
    """Per dimension: mean, min, max, sample variance and non-zero count."""
    return _long(vectors, col).groupBy(F.col("dim").cast("int").alias("dim")).agg(
        F.avg("x").alias("mean"), F.min("x").alias("min"), F.max("x").alias("max"),
        F.var_samp("x").alias("variance"),
        F.count_if(F.col("x") != 0).cast("bigint").alias("nonzeros"))


def _moments(vectors: DataFrame, col: str) -> list[tuple[float, float]]:
    rows = _long(vectors, col).groupBy("dim").agg(
        F.avg("x").alias("m"), F.var_samp("x").alias("v")).collect()
    out = {r["dim"]: (r["m"], r["v"]) for r in rows}
    return [out[i] for i in sorted(out)]


def standardize(vectors: DataFrame, with_mean: bool = True, with_std: bool = True,
                col: str = "features", keep: tuple[str, ...] = ("urlid",)) -> DataFrame:
    """``(x - mean) / sd`` per dimension (sample deviation); a constant dimension gives 0."""
    moments = _moments(vectors, col)
    means = [float(m) if with_mean else 0.0 for m, _ in moments]
    sds = [math.sqrt(v) if (with_std and v is not None and v > 0) else
           (0.0 if with_std else 1.0) for _, v in moments]
    scale = [1.0 / s if s > 0 else 0.0 for s in sds]
    mean_arr = F.array(*[F.lit(m) for m in means])
    scale_arr = F.array(*[F.lit(s) for s in scale])
    out = F.transform(col, lambda x, i: (x - F.element_at(mean_arr, i + 1))
                      * F.element_at(scale_arr, i + 1))
    return vectors.select(*keep, out.alias(col))


def gaussian_score(vectors: DataFrame, col: str = "features",
                   keep: tuple[str, ...] = ("urlid",)) -> DataFrame:
    """Log density (and density) under independent normals fitted per dimension, skipping
    dimensions with zero variance."""
    moments = _moments(vectors, col)
    terms = []
    for i, (m, v) in enumerate(moments):
        if v is None or not v > 0:
            continue
        x = F.col(col)[i]
        terms.append(F.lit(-0.5 * math.log(2 * math.pi * v)) - (x - F.lit(m)) ** 2 / F.lit(2 * v))
    log_density = sum(terms[1:], terms[0]) if terms else F.lit(0.0)
    return vectors.select(*keep, log_density.alias("log_density")) \
        .withColumn("density", F.exp("log_density"))


def feature_auc(vectors: DataFrame, col: str = "features", label: str = "label") -> DataFrame:
    """Per dimension, the feature itself as a score: exact areas under ROC and PR curves."""
    long = vectors.select(label, F.posexplode(col).alias("dim", "x"))
    return areas_under_curves(long, label, "x", ["dim"]) \
        .select(F.col("dim").cast("int").alias("dim"), "auc_roc", "auc_pr")


def pca_project(vectors: DataFrame, k: int = 10, col: str = "features",
                keep: tuple[str, ...] = ("urlid",)):
    """Project mean-centred vectors on the top ``k`` principal components.

    The covariance is a distributed Gramian computed by ``ml.feature.PCA``; each component
    is signed so that its largest-magnitude entry is positive. Returns
    ``(projections, components)`` with components as a list of lists.
    """
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector

    moments = _moments(vectors, col)
    means = [float(m) for m, _ in moments]
    mean_arr = F.array(*[F.lit(m) for m in means])
    centred = vectors.select(*keep, F.transform(col, lambda x, i: x - F.element_at(mean_arr, i + 1))
                             .alias("centred"))
    model = PCA(k=k, inputCol="v", outputCol="p").fit(
        centred.select(array_to_vector("centred").alias("v")))
    pc = model.pc.toArray()
    comps = []
    for j in range(pc.shape[1]):
        c = [float(x) for x in pc[:, j]]
        big = max(range(len(c)), key=lambda i: abs(c[i]))
        if c[big] < 0:
            c = [-x for x in c]
        comps.append(c)
    proj = F.array(*[
        sum((F.col("centred")[i] * F.lit(c[i]) for i in range(1, len(c))),
            F.col("centred")[0] * F.lit(c[0]))
        for c in comps])
    return centred.select(*keep, proj.alias("projection")), comps
