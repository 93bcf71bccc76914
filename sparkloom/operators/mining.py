"""Frequent itemsets and association rules over space-separated baskets (parallel
FP-growth from ``pyspark.ml.fpm``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _items(line_col: str) -> Column:
    return F.array_distinct(F.filter(F.split(F.col(line_col), " ", -1), lambda x: x != ""))


def basket_items(baskets: DataFrame, line_col: str = "line") -> DataFrame:
    """``items``: the distinct non-empty pieces of the line split on single spaces."""
    return baskets.select(_items(line_col).alias("items"))


def identified_baskets(baskets: DataFrame, id_col: str = "basket_id", line_col: str = "line") -> DataFrame:
    """``basket_id`` and its ``items``; a missing line is an empty basket."""
    items = F.coalesce(_items(line_col), F.array().cast("array<string>"))
    return baskets.select(F.col(id_col).alias("basket_id"), items.alias("items"))


def fit_fpgrowth(items: DataFrame, min_support: float = 0.2, min_confidence: float = 0.8):
    from pyspark.ml.fpm import FPGrowth
    return FPGrowth(itemsCol="items", minSupport=min_support,
                    minConfidence=min_confidence).fit(items)


def frequent_itemsets(model) -> DataFrame:
    """``items`` (sorted by code point), ``freq``."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.col("freq").cast("bigint").alias("freq"))


def association_rules(model) -> DataFrame:
    """``antecedent`` (sorted), one-item ``consequent``, ``confidence``."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("confidence").cast("double").alias("confidence"))


def basket_suggestions(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """``basket_id, item, confidence``: items a basket lacks though association rules expect them.

    ``baskets`` holds basket_id and items, ``rules`` antecedent, consequent and confidence. A
    rule only meets the baskets that hold its rarest item, and a basket's suggestions for one
    item are reduced to the best map-side.
    """
    held = baskets.select("basket_id", "items", F.explode("items").alias("anchor"))
    parts = rules.select("antecedent", "consequent", "confidence", F.explode("antecedent").alias("anchor"))
    counts = held.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    anchored = parts.join(counts, "anchor").groupBy("antecedent", "consequent", "confidence").agg(
        F.min_by("anchor", F.struct("n", "anchor")).alias("anchor"))
    fits = (F.size(F.array_intersect("antecedent", "items")) == F.size("antecedent")) \
        & ~F.array_contains("items", F.col("consequent"))
    return (held.join(anchored, "anchor").where(fits)
            .groupBy("basket_id", F.col("consequent").alias("item")).agg(F.max("confidence").alias("confidence")))
