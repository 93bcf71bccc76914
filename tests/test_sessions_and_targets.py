"""Session parsing, mail files, ranked precision, and jobs that go on in folders named by the caller."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkloom.operators import mail, ratings
from sparkloom.operators.flights import carrier_delay_ranking
from sparkloom.operators.sessions import parse_sessions
from sparkloom.plans import flights, mail as mail_jobs, ratings as rating_jobs, streams
from sparkloom.sources.manifest import ingest_manifest

# A made-up firewall line.
LINE = ("date=2026-02-03,time=04:05:06,devname=a,type=t,level=l,srcip=10.0.0.1,srcport=1,dstip=10.0.0.256,dstport=2,"
        "proto=6,service=S,action=\"x, y\",sentbyte=99999999999999999999,rcvdbyte=-1,duration=0,msg=a=b")


def test_session_lines(spark):
    lines = {1: LINE, 2: LINE.replace("msg=", "note="), 3: LINE + ",", 4: LINE + ",x\"y=1", 5: None,
             6: LINE.replace("02-03", "02-30") + ",msg=later,,"[:-2], 7: "srcip=10.1.1.1," + LINE.replace("dstip=10.0.0.256,", "")}
    rows = {r.log_id: r for r in parse_sessions(spark.createDataFrame(
        [*lines.items(), (1, LINE)], "log_id long, line string")).collect()}
    assert len(rows) == 7
    assert {i: r.reason for i, r in rows.items()} == {
        1: None, 2: "no msg", 3: "malformed", 4: "malformed", 5: "malformed", 6: None, 7: None}
    one = rows[1]
    assert one.logged_at == dt.datetime(2026, 2, 3, 4, 5, 6)
    assert (one.srcip, one.dstip, one.action, one.sentbyte, one.rcvdbyte, one.duration, one.msg) == (
        "10.0.0.1", None, "x, y", None, None, 0, "a=b")
    assert rows[6].logged_at is None and rows[6].msg == "a=b"
    assert rows[7].srcip == "10.1.1.1" and rows[7].dstip is None


def test_mail_lines_are_unescaped(spark):
    lines = [("spam-1.txt", "7\t a\tb "), ("ham-x-spam.txt", "8\t"), ("ham-2.txt", r"9" + "\t" + r"\\n \n \\\n")]
    rows = mail.parse_mail_lines(spark.createDataFrame(lines, "file_name string, line string")).orderBy("msg_id").collect()
    assert [tuple(r) for r in rows] == [(7, 1, " a\tb "), (8, 0, ""), (9, 0, "\\n \n \\\n")]


def test_precision_of_ranked_lists(spark):
    ranked = spark.createDataFrame(
        [(1, 1, True), (1, 2, False), (1, 3, True), (2, 1, False), (3, 1, True)], "user_id long, rank int, hit boolean")
    relevant = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 10)], "user_id long, item_id long")
    got = ratings.ranked_precision(ranked, relevant, k=3).first()[0]
    assert got == pytest.approx(((1 + 2 / 3) / 3 + 0) / 2)


def test_recommendations_leave_out_what_was_rated(spark, odd):
    seen = ratings.latest_valid(spark.read.parquet(f"{odd}/movie_ratings.parquet"))
    model = ratings.fit_als(seen, rank=4, iterations=2)
    rows = ratings.recommend_unseen(model, seen, k=5)
    assert rows.join(seen, ["user_id", "item_id"]).count() == 0
    items = seen.select("item_id").distinct().count()
    left = {r.user_id: min(5, items - r.n) for r in seen.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    assert {r.user_id: r.n for r in rows.groupBy("user_id").agg(F.count("*").alias("n")).collect()} == {
        u: n for u, n in left.items() if n}


def test_late_carriers(spark):
    legs = spark.createDataFrame([(1, " aa", "10"), (1, " aa", "10"), (2, "AA ", "-4"), (3, "BB", "3"), (4, "BB", "NA"), (5, "CC", "3")],
                                 "record_id long, unique_carrier string, arr_delay string")
    names = spark.createDataFrame([("aa", "old"), ("AA ", " zeta"), ("BB", ""), ("BB", None)], "code string, description string")
    rows = carrier_delay_ranking(legs, names, 2).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [(1, "AA", "ZETA", 2, 3.0), (2, "BB", "UNKNOWN", 1, 3.0)]


def test_stored_model_scores_alike_in_portions(spark, odd):
    path = tempfile.mkdtemp(prefix="mail-model-") + "/model"
    scored = {r.msg_id: r.probability for r in mail_jobs.score_new_mail(spark, odd, model_path=path).collect()}
    some = spark.read.parquet(f"{odd}/mail_messages.parquet").where("msg_id % 3 = 0")
    again = {r.msg_id: r.probability for r in mail.score_mail(some, path).collect()}
    assert all(again[i] == p for i, p in scored.items() if i in again) and set(again) & set(scored)


def test_jobs_go_on_in_named_folders(spark, odd):
    folder = tempfile.mkdtemp(prefix="named-")
    for job in (streams.stream_grep, streams.log_dedup_ingest, streams.stream_scan_alerts):
        first = sorted(map(str, job(spark, odd, folder=f"{folder}/{job.__name__}").collect()))
        assert first == sorted(map(str, job(spark, odd, folder=f"{folder}/{job.__name__}").collect()))
    for job in (rating_jobs.ratings_upsert, flights.flights_by_month_export):
        target = f"{folder}/{job.__name__}"
        first = sorted(map(str, job(spark, odd, target=target).collect()))
        assert first == sorted(map(str, job(spark, odd, target=target).collect()))


def test_legs_are_sorted_by_month_then_weekday(spark, odd):
    rows = flights.sort_month_weekday(spark, odd).collect()
    keys = [(r["month"], -r["day_of_week"]) for r in rows]
    assert keys == sorted(keys) and len({r["record_id"] for r in rows}) == len(rows)


def test_typed_legs_and_those_set_aside_make_all(spark, odd):
    raw = spark.read.parquet(f"{odd}/flight_legs.parquet")
    typed = flights.typed_flight_load(spark, odd)
    assert typed.schema["flight_date"].dataType.typeName() == "date"
    ids = {r[0] for r in typed.select("record_id").collect()}
    dated = raw.where(F.try_to_date(F.concat_ws("-", "year", "month", "day_of_month"), "y-M-d").isNotNull())
    assert ids == {r[0] for r in dated.select("record_id").distinct().collect()}


def test_files_of_one_name_are_all_fetched(spark):
    source = tempfile.mkdtemp(prefix="named-files-")
    for i in range(3):
        os.makedirs(f"{source}/{i}")
        with open(f"{source}/{i}/same.txt", "w") as file:
            file.write("x" * i)
    urls = spark.createDataFrame([(f"file://{source}/{i}/same.txt",) for i in range(3)], "url string")
    rows = ingest_manifest(urls, tempfile.mkdtemp(prefix="named-dest-")).collect()
    assert sorted((r.bytes, r.status) for r in rows) == [(i, "fetched") for i in range(3)]
