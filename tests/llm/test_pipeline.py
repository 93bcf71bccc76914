"""The stages of the corpus pipeline, one after the other."""

import glob
import os
import time

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from sparkloom.llm.staging import staged
from sparkloom.sources.tables import read_table


def test_each_stage_keeps_clean_documents_and_columns(spark, small):
    docs = read_table(spark, small, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = staged(stage(spark, docs, small), "test-stage")
        assert kept.columns == docs.columns
        assert 0.6 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_rows_that_share_or_lack_a_doc_id(spark, small):
    leak = read_table(spark, small, "benchmark").where("size(split(text, ' ')) > 12").first().text
    rows = [(1, "one text of a few words"), (1, "one text of a few words"), (None, "a text without id"), (None, "another text without id"),
            (None, leak), (2, leak), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = lambda stage: sorted(map(tuple, stage(spark, docs, small).collect()), key=str)
    assert found(corpus_pipeline.without_near_duplicates) == sorted(rows[1:], key=str)
    assert found(corpus_pipeline.without_benchmarks) == sorted((r for r in rows if r[1] != leak), key=str)


def test_near_copies_leave_no_pieces_and_columns_stay(spark, small):
    rng = np.random.default_rng(3)
    prose = lambda n: [f"word{i}" for i in rng.integers(0, 9000, n)]
    shared, body = " ".join(prose(60)) + ". ", prose(400)
    edited = [*body[:200], "changed", *body[201:]]
    rows = [(1, shared + " ".join(prose(80))), (2, " ".join(body[:300]) + ". " + shared + " ".join(body[300:])),
            (3, " ".join(edited[:300]) + ". " + shared + " ".join(edited[300:])), (4, " ".join(prose(90)))]
    docs = spark.createDataFrame([(*r, r[0] / 8, -1, "x") for r in rows], "doc_id long, text string, score double, n_removed int, lang_pred string")
    cut = staged(corpus_pipeline.unrepeated_lines(spark, docs, small), "test-stage")
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[1] == rows[0][1] and all(350 < len(texts[i].split()) < 460 for i in (2, 3))
    kept = corpus_pipeline.without_near_duplicates(spark, cut, small).collect()
    assert sorted((r.doc_id, r.score, r.n_removed, r.lang_pred) for r in kept) == [(i, i / 8, -1, "x") for i in (1, 2, 4)]


def test_staged_rows_leave_no_shuffled_files(spark):
    def shuffled():
        folder = spark.conf.get("spark.local.dir", os.environ.get("SPARK_LOCAL_DIRS", "/tmp"))
        return set(glob.glob(f"{folder}/blockmgr-*/*/shuffle_*.data"))

    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count()
    before = shuffled()
    counts.write.format("noop").mode("overwrite").save()
    plain = shuffled()
    assert plain - before
    rows = staged(counts, "test-stage")
    for _ in range(50):
        if not (left := shuffled() - plain):
            break
        time.sleep(0.1)
    assert not left
    assert rows.count() == 7
