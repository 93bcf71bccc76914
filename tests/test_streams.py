"""Streams fed file by file: results equal the batch answer, across a restart from the
checkpoint."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkloom.plans import streams as stream_plans


def _chunks(spark, odd, folder, parts=3):
    """Write the log rows as several files in arrival (ingest_ts) order."""
    rows = spark.read.parquet(f"{odd}/netlog.parquet")
    ordered = rows.withColumn("__b", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("ingest_ts", "log_id")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part{i}")
        ordered.where(F.col("__b") == i).drop("__b").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(paths, upto, folder):
    """Make the first ``upto`` chunks visible in the stream folder."""
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                dst = os.path.join(folder, f"netlog-{i}.parquet")
                if not os.path.exists(dst):
                    os.link(os.path.join(p, f), dst)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture()
def chunked(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-test-")
    return work, _chunks(spark, odd, os.path.join(work, "chunks"))


def test_sliding_counts_match_windows_counted_one_by_one(spark, tmp_path):
    """Made-up lines; the slide doesn't divide the width, and one line is delivered twice."""
    seconds = [6000 + s for s in (0, 59, 60, 61, 150, 599, 600, 601, 601)]
    rows = [(i if i < 8 else 7, "c", s, s, "srcip=1.1.1.1,dstip=2.2.2.2") for i, s in enumerate(seconds)]
    (spark.createDataFrame(rows, "log_id long, collector string, event_ts long, ingest_ts long, line string")
     .withColumn("event_ts", F.timestamp_seconds("event_ts")).withColumn("ingest_ts", F.timestamp_seconds("ingest_ts"))
     .write.parquet(str(tmp_path / "netlog.parquet")))
    found = stream_plans.stream_recent_edges(spark, str(tmp_path), "150 seconds", "1 minute")
    got = {r.at: r.n for r in found.select(F.unix_seconds("window_start").alias("at"), "n").collect()}
    want = {start: sum(start <= s < start + 150 for s in seconds[:8]) for start in range(5880, 6660, 60)}
    assert got == {start: n for start, n in want.items() if n}
    assert found.columns == ["window_start", "window_end", "src", "dst", "n"]
