"""Labelled web page jobs over ``page_features``: cleaning, summaries, scores, splits and
classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators import evaluate, features, models
from sparkloom.operators.relational import random_split
from sparkloom.reporting import report
from sparkloom.session import work_dir
from sparkloom.sources.files import read_delimited, stage, write_lines
from sparkloom.sources.tables import read_table


def read_page_export(spark: SparkSession, path: str) -> DataFrame:
    """The tab-separated page export under its declared all-text schema. Quote handling is
    off so that fields keep their quotes exactly as exported; cleaning removes them."""
    return read_delimited(spark, path, features.PAGE_EXPORT_SCHEMA, sep="\t", header=True,
                          quote="\u0000")


def _examples(spark: SparkSession, base: str, clip: bool = False) -> DataFrame:
    return features.clean_page_features(read_table(spark, base, "page_features"), clip)


def clean_page_features(spark: SparkSession, base: str, clip: bool = False) -> DataFrame:
    return _examples(spark, base, clip)


def clean_page_export(spark: SparkSession, path: str, clip: bool = False) -> DataFrame:
    """Labels and features from the tab-separated page export."""
    return features.clean_page_features(read_page_export(spark, path), clip)


def page_column_summary(spark: SparkSession, base: str) -> DataFrame:
    return features.column_summary(_examples(spark, base))


def standardize_features(spark: SparkSession, base: str, with_mean: bool = True,
                         with_std: bool = True) -> DataFrame:
    return features.standardize(_examples(spark, base), with_mean, with_std)


def gaussian_score(spark: SparkSession, base: str) -> DataFrame:
    return features.gaussian_score(_examples(spark, base))


def feature_auc(spark: SparkSession, base: str) -> DataFrame:
    return features.feature_auc(_examples(spark, base))


def page_train_test_split(spark: SparkSession, base: str, weights: dict | None = None,
                          seed: int = 123) -> DataFrame:
    pages = _examples(spark, base).select("urlid")
    return random_split(pages, weights or {"train": 0.6, "test": 0.4}, seed, "urlid")


def pca_project(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Projections on the top ``k`` components; components and projections are written as
    comma-separated text."""
    proj, comps = features.pca_project(_examples(spark, base), k)
    folder = work_dir(spark, "pca_project")
    comp_df = spark.createDataFrame([(",".join(map(repr, (j, *map(float, c)))),) for j, c in enumerate(comps)], "line string")
    write_lines(comp_df, "line", folder + "/components", single_file=True)
    write_lines(proj.select(F.concat_ws(",", F.col("urlid").cast("string"), F.col("projection").cast("array<string>"))
                            .alias("line")), "line", folder + "/projections")
    return proj


def _report_classifier(spark: SparkSession, job: str, scored: DataFrame) -> None:
    report(spark, work_dir(spark, job), job,
           evaluate.classification_report(scored, "label", "score", "prediction"))


def logistic_classifier(spark: SparkSession, base: str, iterations: int = 10,
                        reg: float = 0.0, variant: str = "raw",
                        step: float | None = None) -> DataFrame:
    """Logistic regression on page features (raw, scaled, or scaled with a category block);
    accuracy and curve areas are reported."""
    pages = read_table(spark, base, "page_features")
    examples = features.clean_page_features(pages).join(
        pages.select("urlid", F.regexp_replace("alchemy_category", '"', "").alias("category")),
        "urlid")
    scored, _ = models.logistic_classifier(examples, iterations, reg, variant, step,
                                           category="category")
    scored = scored.select("urlid", "label", "score", "prediction")
    _report_classifier(spark, "logistic_classifier", scored)
    return scored


def svm_classifier(spark: SparkSession, base: str, iterations: int = 10) -> DataFrame:
    scored, _ = models.svm_classifier(_examples(spark, base), iterations)
    scored = scored.select("urlid", "label", "score", "prediction")
    _report_classifier(spark, "svm_classifier", scored)
    return scored


def naive_bayes_classifier(spark: SparkSession, base: str) -> DataFrame:
    scored, _ = models.naive_bayes_classifier(_examples(spark, base, clip=True))
    _report_classifier(spark, "naive_bayes_classifier", scored)
    return scored.select("urlid", "label", "prediction")


def tree_classifier(spark: SparkSession, base: str, depth: int = 5,
                    impurity: str = "entropy") -> DataFrame:
    scored, model = models.tree_classifier(_examples(spark, base), depth, impurity)
    _report_classifier(spark, "tree_classifier", scored)
    return scored.select("urlid", "label", "prediction")


def classifier_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Areas under ROC over grids of iterations, steps, penalties and depths."""
    folder = work_dir(spark, "classifier_sweep")
    split = stage(random_split(_examples(spark, base), {"train": 0.6, "test": 0.4}, 123, "urlid"), f"{folder}/examples")
    return stage(models.classifier_sweep(split, folder), f"{folder}/areas")


_CLEAN = """clean AS (
  SELECT urlid,
    coalesce(TRY_CAST(CASE WHEN regexp_full_match(replace(label, '"', ''), '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') THEN trim(replace(label, '"', '')) END AS DOUBLE), 0.0) AS label,
    [{cols}] AS features
  FROM page_features)"""


def _num(c: str) -> str:
    s = f"replace({c}, '\"', '')"
    return (f"coalesce(TRY_CAST(CASE WHEN regexp_full_match({s}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
            f"THEN trim({s}) END AS DOUBLE), 0.0)")


_CLEAN_SQL = _CLEAN.replace("{cols}", ", ".join(_num(c) for c in features.FEATURE_COLUMNS))

CLEAN_PAGE_FEATURES_SQL = f"WITH {_CLEAN_SQL} SELECT urlid, label, features FROM clean"

PAGE_COLUMN_SUMMARY_SQL = f"""
WITH {_CLEAN_SQL},
l AS (SELECT unnest(range(22)) AS dim, unnest(features) AS x FROM clean)
SELECT CAST(dim AS INTEGER) AS dim, avg(x) AS mean, min(x) AS min, max(x) AS max,
       var_samp(x) AS variance, CAST(count_if(x <> 0) AS BIGINT) AS nonzeros
FROM l GROUP BY dim
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH {_CLEAN_SQL},
l AS (SELECT urlid, unnest(range(22)) AS dim, unnest(features) AS x FROM clean),
m AS (SELECT dim, avg(x) AS mu, stddev_samp(x) AS sd FROM l GROUP BY dim)
SELECT urlid, list(CASE WHEN sd > 0 THEN (x - mu) / sd ELSE 0.0 END ORDER BY dim) AS features
FROM l JOIN m USING (dim) GROUP BY urlid
"""

GAUSSIAN_SCORE_SQL = f"""
WITH {_CLEAN_SQL},
l AS (SELECT urlid, unnest(range(22)) AS dim, unnest(features) AS x FROM clean),
m AS (SELECT dim, avg(x) AS mu, var_samp(x) AS v FROM l GROUP BY dim),
s AS (SELECT urlid, sum(-0.5 * ln(2 * pi() * v) - (x - mu) * (x - mu) / (2 * v)) AS ld
      FROM l JOIN m USING (dim) WHERE v > 0 GROUP BY urlid)
SELECT c.urlid, coalesce(s.ld, 0.0) AS log_density, exp(coalesce(s.ld, 0.0)) AS density
FROM clean c LEFT JOIN s USING (urlid)
"""

FEATURE_AUC_SQL = f"""
WITH {_CLEAN_SQL},
l AS (SELECT label, unnest(range(22)) AS dim, unnest(features) AS x FROM clean),
c AS (SELECT dim, x, count_if(label = 1) AS p, count_if(label <> 1) AS n FROM l GROUP BY dim, x),
cum AS (SELECT *, sum(p) OVER (PARTITION BY dim ORDER BY x DESC) AS tp,
                  sum(n) OVER (PARTITION BY dim ORDER BY x DESC) AS fp,
                  sum(p) OVER (PARTITION BY dim) AS pp, sum(n) OVER (PARTITION BY dim) AS nn FROM c),
t AS (SELECT dim, pp, nn, p * (nn - fp + 0.5 * n) AS roc,
             p / pp * (tp / (tp + fp) + CASE WHEN tp - p + fp - n = 0 THEN tp / (tp + fp)
                                              ELSE (tp - p) / (tp - p + fp - n) END) / 2 AS pr
      FROM cum)
SELECT CAST(dim AS INTEGER) AS dim,
       CASE WHEN any_value(pp) > 0 AND any_value(nn) > 0 THEN sum(roc) / (any_value(pp) * any_value(nn)) END AS auc_roc,
       CASE WHEN any_value(pp) > 0 AND any_value(nn) > 0 THEN sum(pr) END AS auc_pr
FROM t GROUP BY dim
"""

NAIVE_BAYES_CLASSIFIER_SQL = f"""
WITH {_CLEAN_SQL},
l AS (SELECT urlid, label, unnest(range(22)) AS dim, greatest(unnest(features), 0.0) AS x FROM clean),
cls AS (SELECT label AS c, count(*) AS nc FROM clean GROUP BY label),
tot AS (SELECT count(*) AS n FROM clean),
scj AS (SELECT label AS c, dim, sum(x) AS s FROM l GROUP BY label, dim),
sc AS (SELECT c, sum(s) AS s FROM scj GROUP BY c),
theta AS (SELECT scj.c, scj.dim, ln((scj.s + 1) / (sc.s + 22)) AS th FROM scj JOIN sc USING (c)),
pri AS (SELECT c, ln((nc + 1) / (n + 2)) AS pr FROM cls, tot),
sco AS (SELECT l.urlid, t.c, sum(l.x * t.th) AS s FROM l JOIN theta t USING (dim) GROUP BY l.urlid, t.c),
full_ AS (SELECT urlid, c, s + pr AS score FROM sco JOIN pri USING (c)),
pick AS (SELECT urlid, max(score) FILTER (WHERE c = 0) AS s0, max(score) FILTER (WHERE c = 1) AS s1 FROM full_ GROUP BY urlid)
SELECT k.urlid, k.label, CAST(CASE WHEN p.s1 > p.s0 THEN 1 ELSE 0 END AS DOUBLE) AS prediction
FROM clean k JOIN pick p USING (urlid)
"""
