"""Small hand-computed cases at the edges of what the jobs accept."""

from datetime import date

from pyspark.sql import functions as F

from sparkloom.functions.tokens import space_tokens
from sparkloom.operators import logs, mail, models
from sparkloom.operators.evaluate import areas_under_curves
from sparkloom.session import work_dir
from sparkloom.sources.tables import read_table, with_row_key


def test_areas_are_null_without_a_class(spark):
    for label in (0, 1):
        scored = spark.createDataFrame([(label, 0.1), (label, 0.7)], "label int, score double")
        assert tuple(areas_under_curves(scored).first()) == (None, None)


def test_words_per_million_are_truncated(spark):
    table = spark.createDataFrame([("a", 2_647_073, 1), ("b", 352_944, 2)], "word string, ham_n bigint, spam_n bigint")
    found = {r.word: r.ham_ppm for r in mail.class_word_ppm(table).collect()}
    assert found == {"a": 2_647_073 * 1_000_000 // 3_000_017, "b": 352_944 * 1_000_000 // 3_000_017}


def test_one_line_log_has_an_ordinary_line(spark):
    raw = spark.createDataFrame([(1, "some words")], "log_id long, line string")
    _, weights = logs.term_profiles(raw, work_dir(spark, "test"))
    assert logs.anomaly_scores(weights).first()["score"] == 0


def test_blanks_before_a_final_newline_stay(spark):
    text = spark.createDataFrame([("free \n",), ("free  ",)], "body string")
    assert [r[0] for r in text.select(space_tokens("body")).collect()] == [["free", "\n"], ["free"]]
    assert [r[0] for r in text.selectExpr(mail.SPACE_TOKENS_SQL).collect()] == [["free", "\n"], ["free"]]


def test_category_block_has_a_column_for_each_category(spark):
    pages = spark.createDataFrame([("x",), ("y",)], "category string")
    assert models.category_block(pages, "category").first()["cat_vec"].size == 2


def test_draws_do_not_depend_on_how_files_are_split(spark, tiny):
    def keys():
        rows = with_row_key(read_table(spark, tiny, "netlog"))
        return logs.assign_weighted_keys(rows, {"a": 1, "b": 1}, "row_key").groupBy("key").agg(F.sum("log_id")).collect()

    whole = sorted(keys())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        assert sorted(keys()) == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_terms_are_counted_within_their_line(spark, capsys):
    lines = spark.createDataFrame([(1, "b a=b,a1 b B"), (2, ""), (3, None), (4, "a")], "log_id long, line string")
    counts = logs.term_counts(lines)
    assert sorted(map(tuple, counts.collect())) == [(1, "B", 1), (1, "a", 1), (1, "b", 3), (4, "a", 1)]
    counts.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_term_in_every_line_is_not_sent_to_one_task(spark, capsys):
    tf = spark.range(3000).selectExpr("id AS log_id", "explode(array('all', concat('only', id))) AS term", "1L AS tf")
    found = logs.with_document_frequency(tf, 3000)
    assert {tuple(r) for r in found.groupBy("df").count().collect()} == {(3000, 3000), (1, 3000)}
    found.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
