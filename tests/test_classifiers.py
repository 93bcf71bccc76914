"""Page and mail classifiers on many pages, and in sessions that have observed a query."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from sparkloom.operators.features import FEATURE_COLUMNS
from sparkloom.plans import mail, pages


@pytest.fixture(scope="module")
def many_pages(spark, tmp_path_factory):
    """100,000 pages made up for the tests, half of them of each label: their product exceeds 32 bits."""
    base = str(tmp_path_factory.mktemp("pages"))
    label = F.col("id") % 2
    values = [(label * 3 + F.col("id") % (5 + i)).cast("string").alias(c) for i, c in enumerate(FEATURE_COLUMNS)]
    spark.range(100_000).select(F.col("id").alias("urlid"), F.lit("a").alias("alchemy_category"), label.cast("string").alias("label"), *values) \
        .write.parquet(f"{base}/page_features.parquet")
    return base


@pytest.mark.parametrize("job", [pages.logistic_classifier, pages.naive_bayes_classifier, pages.svm_classifier, pages.tree_classifier])
def test_classifiers_report_on_many_pages(spark, many_pages, job):
    right = job(spark, many_pages).where("label = prediction").count()
    assert 50_000 < right <= 100_000


@pytest.mark.parametrize("job", [mail.spam_classifier, pages.logistic_classifier, pages.svm_classifier, pages.classifier_sweep])
def test_classifiers_after_an_observed_query(spark, tiny, job):
    observed = Observation()
    spark.range(3).observe(observed, F.count(F.lit(1)).alias("n")).collect()
    assert observed.get["n"] == 3
    assert job(spark, tiny).count() > 0
