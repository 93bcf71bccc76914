"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, with all their columns, and returns
those that it keeps. The last returns the places of their token ids in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.llm import decontaminate, language, linededup, neardup, packing
from sparkloom.llm.staging import staged
from sparkloom.sources.tables import read_table


def _renamed(docs: DataFrame) -> DataFrame:
    """The documents with neutral names for all columns but doc_id and text, which no stage overwrites."""
    return docs.withColumnsRenamed({c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")})


def _restored(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """``kept`` with the columns of ``docs`` alone, under their own names."""
    return kept.select(*_renamed(docs).columns).toDF(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language a model of the labelled ones recognises; null texts and those without letters go.

    Rows without a doc_id and repeated rows are judged like any other.
    """
    return _restored(language.identify(_renamed(docs), language.train(docs)).where(language.is_known()), docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing else go.

    Near copies keep what they have in common, as the next stage removes them whole. Null texts and rows
    without a doc_id stay as they are. A column ``n_chars`` follows the text.
    """
    groups = neardup.near_duplicates(docs).where("doc_id is not null").select("doc_id", F.col("component_id").alias("group")).distinct()
    cut = linededup.remove_repeated_lines(_renamed(docs).join(staged(groups, "copies"), "doc_id", "left"), "group")
    kept = _restored(cut.where("n_removed = 0 or n_removed < n_lines"), docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group that shares most of its five-word runs.

    Of rows with the same doc_id and text one stays; rows without a doc_id all stay.
    """
    copies = neardup.near_duplicates(docs).where("not kept").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select("doc_id", F.struct(*docs.columns).alias("row"))
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    one = kept.groupBy("doc_id", unnamed.alias("unnamed"), F.xxhash64("row.text").alias("hash")).agg(F.first("row").alias("row"))
    return one.select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten-word passage of a benchmark item."""
    # With the text's hash, rows without a doc_id or with the same one are told apart.
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    found = decontaminate.contamination(docs.select(key.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaks = found.where("contaminated").select(F.col("doc_id").alias("_leak"))
    return docs.join(leaks, key.eqNullSafe(F.col("_leak")), "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every token id of the documents in sequences of 2048 ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("repeated lines", unrepeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables, each written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
