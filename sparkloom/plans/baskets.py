"""Frequent itemset jobs over ``baskets``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkloom.operators import mining as ops
from sparkloom.sources.tables import read_table


def frequent_itemsets(spark: SparkSession, base: str, min_support: float = 0.2) -> DataFrame:
    items = ops.basket_items(read_table(spark, base, "baskets"))
    return ops.frequent_itemsets(ops.fit_fpgrowth(items, min_support))


def association_rules(spark: SparkSession, base: str, min_support: float = 0.2,
                      min_confidence: float = 0.8) -> DataFrame:
    items = ops.basket_items(read_table(spark, base, "baskets"))
    return ops.association_rules(ops.fit_fpgrowth(items, min_support, min_confidence))


def basket_suggestions(spark: SparkSession, base: str, min_support: float = 0.2,
                       min_confidence: float = 0.8) -> DataFrame:
    """For each basket, the items that its contents usually come with but that it lacks."""
    baskets = ops.identified_baskets(read_table(spark, base, "baskets"))
    rules = ops.association_rules(ops.fit_fpgrowth(baskets.select("items"), min_support, min_confidence))
    return ops.basket_suggestions(baskets, rules)
