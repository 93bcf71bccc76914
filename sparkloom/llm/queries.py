"""Runnable jobs over a folder of tables, one for each operation on training data."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.llm import (
    alignment,
    conversations,
    decontaminate,
    hamming,
    language,
    linededup,
    mixing,
    neardup,
    packing,
    quality,
    secretscan,
    tokenfile,
    urlrules,
)
from sparkloom.llm.sampling import fold
from sparkloom.session import work_dir
from sparkloom.sources.tables import read_table


def _tokenizer(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 ids."""
    return packing.pack_documents(read_table(spark, base, "documents"), _tokenizer())


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files, read them back and report each document's ids."""
    path = f"{work_dir(spark, 'token-files')}/ids"
    tokenfile.write_token_files(read_table(spark, base, "documents"), path, _tokenizer())
    return tokenfile.read_token_files(spark, path)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Group documents that share at least 80 % of their word pairs."""
    return neardup.near_duplicates(read_table(spark, base, "documents"), words=2)


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors, by their sign codes, of every vector whose id is a multiple of 50."""
    codes = read_table(spark, base, "embeddings").select(
        F.col("vec_id").alias("id"), hamming.sign_code("embedding").alias("code"))
    return hamming.hamming_top_k(codes, codes.where("id % 50 = 0"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in all documents, plain or encoded."""
    return secretscan.scan_documents(read_table(spark, base, "documents"))


def without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return linededup.remove_repeated_lines(read_table(spark, base, "documents"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urlrules.judge_urls(read_table(spark, base, "pages"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents with a model trained on four fifths of the labels."""
    docs = read_table(spark, base, "documents")
    labels = read_table(spark, base, "labels").where(fold("doc_id", 5) != 0)
    model = quality.train(docs, labels.withColumnRenamed("quality", "label"))
    return quality.score(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Identify the language of all documents with a model trained on three quarters of them."""
    docs = read_table(spark, base, "documents")
    model = language.train(docs.where(fold("doc_id", 4) != 2))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return decontaminate.contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Mix all documents to half as many words again, with weights 5, 2 and 1 in turn for their sources."""
    return mixing.mix_sources(read_table(spark, base, "documents"))


def conversation_tree(spark: SparkSession, base: str) -> DataFrame:
    """The tree of shared beginnings of all conversations, after each is given the start of a neighbour.

    Conversation c begins with the first crc32(c) modulo 6 turns of the conversation c - c % 100.
    """
    turns = conversations.numbered_turns(read_table(spark, base, "conversations"))
    h = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(6))
    return conversations.prefix_tree(conversations.with_start_of(turns, F.expr("conv_id - conv_id % 100"), h, 5))


def tokenizer_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Align the tokens of all documents between a byte-level and a sentencepiece vocabulary."""
    return alignment.align_tokens(read_table(spark, base, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
