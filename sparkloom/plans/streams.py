"""Streaming jobs over the ``netlog`` table read as a file stream.

Each job runs its stream until all available input is processed (``availableNow``), then
returns the sink's contents as a batch DataFrame. Output and checkpoint lie in ``folder``: a
later call with the same folder goes on where the last one stopped. Without one each call
starts afresh in the session's working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkloom.session import work_dir
from sparkloom.streaming import netlog as ns


def _source(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files named ``netlog*.parquet`` in the table folder, as they arrive."""
    return ns.read_log_stream(spark, f"{base.rstrip('/')}/netlog*.parquet", max_files_per_trigger)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_grep(spark: SparkSession, base: str, needle: str = "error",
                folder: str | None = None) -> DataFrame:
    folder = folder or work_dir(spark, "stream_grep")
    _run(ns.start_grep(_source(spark, base), folder + "/out", folder + "/checkpoint", needle,
                       available_now=True))
    return spark.read.schema("log_id bigint, ingest_ts timestamp, line string").parquet(folder + "/out")


def stream_edge_counts(spark: SparkSession, base: str, width: str = "1 second",
                       delay: str = "1 hour", folder: str | None = None) -> DataFrame:
    folder = folder or work_dir(spark, "stream_edge_counts")
    counts = ns.windowed_edge_counts(_source(spark, base), width, None, delay)
    _run(ns.start_window_counts(counts, folder + "/out", folder + "/checkpoint", available_now=True))
    return ns.read_window_counts(spark, folder + "/out")


def stream_recent_edges(spark: SparkSession, base: str, width: str = "10 minutes",
                        slide: str = "1 minute", delay: str = "1 hour",
                        folder: str | None = None) -> DataFrame:
    folder = folder or work_dir(spark, "stream_recent_edges")
    counts = ns.windowed_edge_counts(_source(spark, base), ns.pane_width(spark, width, slide), None, delay)
    _run(ns.start_window_counts(counts, folder + "/out", folder + "/checkpoint", available_now=True))
    return ns.read_sliding_counts(spark, folder + "/out", width, slide)


def stream_snapshot_sink(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    folder = folder or work_dir(spark, "stream_snapshot_sink")
    _run(ns.start_snapshot_sink(_source(spark, base), folder + "/out", folder + "/checkpoint",
                                available_now=True))
    return ns.read_snapshot_counts(spark, folder + "/out")


def log_dedup_ingest(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    folder = folder or work_dir(spark, "log_dedup_ingest")
    _run(ns.start_dedup_ingest(_source(spark, base), folder + "/table", folder + "/checkpoint",
                               available_now=True))
    return ns.read_ingested(spark, folder + "/table")


def stream_scan_alerts(spark: SparkSession, base: str, width: str = "1 day", at_least: int = 20,
                       delay: str = "1 hour", folder: str | None = None) -> DataFrame:
    """Sources that contacted at least ``at_least`` different targets within a window."""
    folder = folder or work_dir(spark, "stream_scan_alerts")
    alerts = ns.scan_alerts(_source(spark, base), width, at_least, delay)
    _run(ns.start_window_counts(alerts, folder + "/out", folder + "/checkpoint", available_now=True))
    return ns.read_scan_alerts(spark, folder + "/out")


_LINES = "lines AS (SELECT DISTINCT ON (log_id) * FROM netlog)"

STREAM_GREP_SQL = "SELECT log_id, ingest_ts, line FROM netlog WHERE contains(line, 'error')"

LOG_DEDUP_INGEST_SQL = f"""
WITH {_LINES}
SELECT log_id, collector, event_ts, ingest_ts, line,
       CAST(coalesce(event_ts, ingest_ts) AS DATE) AS event_date
FROM lines
"""

_ON_TIME_EDGES = """e AS (
  SELECT event_ts,
         list_filter(string_split(line, ','), lambda f: contains(f, 'srcip'))[1] AS sf,
         list_filter(string_split(line, ','), lambda f: contains(f, 'dstip'))[1] AS df_
  FROM lines WHERE event_ts IS NOT NULL AND ingest_ts <= event_ts + INTERVAL 1 HOUR),
ed AS (
  SELECT event_ts,
    CASE WHEN sf IS NOT NULL AND df_ IS NOT NULL THEN coalesce(nullif(regexp_extract(sf, '((25[0-5]|2[0-4]\\d|1\\d{2}|[1-9]?\\d)\\.){3}(25[0-5]|2[0-4]\\d|1\\d{2}|[1-9]?\\d)', 0), ''), 'none') END AS src,
    CASE WHEN sf IS NOT NULL AND df_ IS NOT NULL THEN coalesce(nullif(regexp_extract(df_, '((25[0-5]|2[0-4]\\d|1\\d{2}|[1-9]?\\d)\\.){3}(25[0-5]|2[0-4]\\d|1\\d{2}|[1-9]?\\d)', 0), ''), 'none') END AS dst
  FROM e)"""

STREAM_EDGE_COUNTS_SQL = f"""
WITH {_LINES}, {_ON_TIME_EDGES},
w AS (SELECT time_bucket(INTERVAL '1 second', event_ts) AS ws, src, dst FROM ed)
SELECT ws AS window_start, ws + INTERVAL '1 second' AS window_end, src, dst, CAST(count(*) AS BIGINT) AS n
FROM w GROUP BY ws, src, dst
"""

STREAM_RECENT_EDGES_SQL = f"""
WITH {_LINES}, {_ON_TIME_EDGES},
w AS (SELECT time_bucket(INTERVAL '1 minute', event_ts) - r.i * INTERVAL '1 minute' AS ws, src, dst
      FROM ed, (SELECT range AS i FROM range(10)) r)
SELECT ws AS window_start, ws + INTERVAL '10 minutes' AS window_end, src, dst, CAST(count(*) AS BIGINT) AS n
FROM w GROUP BY ws, src, dst
"""

STREAM_SCAN_ALERTS_SQL = """
WITH f AS (
  SELECT time_bucket(INTERVAL '1 day', event_ts) AS ws,
         list_filter(string_split(line, ','), lambda x: starts_with(x, 'srcip='))[1][7:] AS src,
         list_filter(string_split(line, ','), lambda x: starts_with(x, 'dstip='))[1][7:] AS address,
         list_filter(string_split(line, ','), lambda x: starts_with(x, 'dstport='))[1][9:] AS port
  FROM netlog WHERE event_ts IS NOT NULL AND ingest_ts <= event_ts + INTERVAL 1 HOUR)
SELECT ws AS window_start, ws + INTERVAL '1 day' AS window_end, src, count(DISTINCT (address, port)) AS targets
FROM f WHERE src IS NOT NULL AND address IS NOT NULL AND port IS NOT NULL
GROUP BY ws, src HAVING count(DISTINCT (address, port)) >= 20
"""


def stream_break_ins(spark: SparkSession, base: str, width: str = "1 day", at_least: int = 2,
                     delay: str = "1 hour", folder: str | None = None) -> DataFrame:
    """Connections that a target accepted after refusing the same source at least ``at_least`` times."""
    folder = folder or work_dir(spark, "stream_break_ins")
    _run(ns.start_break_ins(_source(spark, base), folder + "/out", folder + "/checkpoint", delay,
                            available_now=True))
    return ns.read_break_ins(spark, folder + "/out", at_least, width)


STREAM_BREAK_INS_SQL = """
WITH f AS (
  SELECT DISTINCT log_id, event_ts,
         list_filter(string_split(line, ','), lambda x: starts_with(x, 'srcip='))[1][7:] AS src,
         list_filter(string_split(line, ','), lambda x: starts_with(x, 'dstip='))[1][7:] AS dst,
         replace(list_filter(string_split(line, ','), lambda x: starts_with(x, 'action='))[1][8:], '"', '') AS action
  FROM netlog WHERE event_ts IS NOT NULL AND ingest_ts <= event_ts + INTERVAL 1 HOUR)
SELECT a.log_id, a.event_ts, a.src, a.dst, count(*) AS denials
FROM f a JOIN f d ON a.src = d.src AND a.dst = d.dst AND d.event_ts < a.event_ts AND d.event_ts >= a.event_ts - INTERVAL 1 DAY
WHERE a.action = 'accept' AND d.action = 'deny' GROUP BY ALL HAVING count(*) >= 2
"""
