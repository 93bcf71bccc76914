"""Firewall log jobs over ``netlog``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators import logs as ops
from sparkloom.operators.sessions import parse_sessions
from sparkloom.reporting import report
from sparkloom.session import work_dir
from sparkloom.sources.files import (
    compact_files, list_data_files, stage, write_lines, write_partitioned,
)
from sparkloom.sources.tables import read_table, with_row_key


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return ops.log_lines(read_table(spark, base, "netlog"))


def distinct_token_count(spark: SparkSession, base: str) -> DataFrame:
    return ops.distinct_token_count(read_table(spark, base, "netlog"))


def approx_distinct_token_count(spark: SparkSession, base: str) -> DataFrame:
    return ops.approx_distinct_token_count(read_table(spark, base, "netlog"))


def log_keyword_counts(spark: SparkSession, base: str,
                       keywords: tuple[str, ...] = ("error", "warn")) -> DataFrame:
    """Token occurrences containing each keyword, from distinct tokens staged once as Parquet."""
    counts = ops.tokens(_lines(spark, base)).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    staged = stage(counts, work_dir(spark, "log_keyword_counts") + "/tokens")
    return ops.keyword_token_counts(staged, keywords)


def log_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return ops.vocabulary(ops.term_counts(read_table(spark, base, "netlog")))


def log_document_frequency(spark: SparkSession, base: str) -> DataFrame:
    return ops.document_frequency(ops.term_counts(_lines(spark, base)))


def log_term_counts(spark: SparkSession, base: str) -> DataFrame:
    return ops.term_counts(_lines(spark, base))


def log_tfidf_exact(spark: SparkSession, base: str) -> DataFrame:
    lines = _lines(spark, base)
    return ops.tfidf_exact(ops.persisted_term_counts(lines), ops.document_count(lines))


def log_tfidf_smoothed(spark: SparkSession, base: str, min_df: int = 0) -> DataFrame:
    lines = _lines(spark, base)
    return ops.tfidf_smoothed(ops.persisted_term_counts(lines), ops.document_count(lines), min_df)


def log_anomalies(spark: SparkSession, base: str, threshold: float = -745.13,
                  k: int | None = None) -> DataFrame:
    """Least likely lines; also written as ``score<TAB>line`` text.

    Lines with the same terms are scored once; the log's text is read again only for flagged lines."""
    raw, folder = read_table(spark, base, "netlog"), work_dir(spark, "log_anomalies")
    lines, weights = ops.term_profiles(raw, folder)
    scores = ops.anomaly_scores(weights).where("true" if k is not None else F.col("score") < threshold)
    flagged = ops.least_likely(lines.join(scores, "profile").select("log_id", "score"), threshold, k)
    found = ops.log_lines(raw.select("log_id", "line").join(flagged, "log_id")).select("log_id", "score", "line")
    result = stage(found, f"{folder}/flagged")
    text = result.select(F.concat_ws("\t", F.col("score").cast("string"), "line").alias("t"))
    write_lines(text, "t", f"{folder}/anomalies")
    return result


def cluster_logs(spark: SparkSession, base: str, k: int = 3, max_iter: int = 30,
                 seed: int = 1) -> DataFrame:
    """K-means clusters of lines; each cluster's lines written to a folder of its own and
    the total cost reported."""
    raw, folder = read_table(spark, base, "netlog"), work_dir(spark, "cluster_logs")
    lines, weights = ops.term_profiles(raw, folder)
    clusters, cost = ops.cluster_profiles(weights, folder, k, max_iter, seed)
    assigned = stage(lines.join(clusters, "profile").select("log_id", "cluster", "sqdist"), f"{folder}/assigned")
    text = ops.log_lines(raw.select("log_id", "line")).join(assigned, "log_id")
    write_partitioned(text.select("cluster", "log_id", "line"), "cluster", f"{folder}/clusters", fmt="parquet")
    report(spark, folder, "cluster_logs", {"cost": cost, "k": k})
    return assigned


def ip_edge_counts(spark: SparkSession, base: str, above: int = 1500) -> DataFrame:
    return ops.edge_counts(read_table(spark, base, "netlog"), "log_id").where(F.col("n") > above)


def ip_edges_dot(spark: SparkSession, base: str, above: int = 1500) -> DataFrame:
    """Thresholded connection graph as DOT lines, written as a single text file."""
    dot = ops.edges_to_dot(ops.edge_counts(read_table(spark, base, "netlog"), "log_id").where(F.col("n") > above))
    out = work_dir(spark, "ip_edges_dot") + "/graph"
    write_lines(dot, "line", out, single_file=True)
    return spark.read.text(out).withColumnRenamed("value", "line")


def grep_lines(spark: SparkSession, base: str, needle: str = "error") -> DataFrame:
    return ops.grep(read_table(spark, base, "netlog"), needle).select("log_id", "line").distinct()


def compact_log_files(spark: SparkSession, base: str, n_files: int = 4) -> DataFrame:
    """The log rewritten into at most ``n_files`` files; returns the rows read back."""
    out = work_dir(spark, "compact_log_files") + "/netlog"
    compact_files(read_table(spark, base, "netlog"), out, n_files)
    files = list_data_files(spark, out)
    if len(files) > n_files:
        raise RuntimeError(f"compaction wrote {len(files)} files, more than {n_files}")
    return spark.read.parquet(out)


def skewed_sum_squares(spark: SparkSession, base: str,
                       weights: dict[str, float] | None = None, seed: int = 11) -> DataFrame:
    keyed = ops.assign_weighted_keys(with_row_key(read_table(spark, base, "netlog")),
                                     weights or {"a": 9.0, "b": 1.0}, "row_key", seed)
    return ops.sum_squared_lengths(keyed)


_LINES = "lines AS (SELECT DISTINCT ON (log_id) * FROM netlog)"
_TOKENS = """toks AS (
  SELECT log_id,
    CASE WHEN line = '' THEN ['']
         WHEN regexp_replace(line, '[ =,."]+$', '') = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(line, '[ =,."]+$', ''), '[ =,."]') END AS t
  FROM lines),
tok AS (SELECT log_id, unnest(t) AS token FROM toks)"""
_TERMS = """terms AS (SELECT log_id, token AS term FROM tok WHERE regexp_full_match(token, '[A-Za-z]+')),
tf AS (SELECT log_id, term, count(*) AS tf FROM terms GROUP BY 1, 2),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
nd AS (SELECT count(*) AS n FROM lines)"""

DISTINCT_TOKEN_COUNT_SQL = f"""
WITH {_LINES}, {_TOKENS}
SELECT CAST(count(DISTINCT token) AS BIGINT) AS n FROM tok
"""

LOG_KEYWORD_COUNTS_SQL = f"""
WITH {_LINES}, {_TOKENS}
SELECT 'error' AS keyword, CAST(count_if(contains(token, 'error')) AS BIGINT) AS n FROM tok
UNION ALL SELECT 'warn', CAST(count_if(contains(token, 'warn')) AS BIGINT) FROM tok
"""

LOG_VOCABULARY_SQL = f"""
WITH {_LINES}, {_TOKENS}, {_TERMS}
SELECT DISTINCT term FROM terms
"""

LOG_DOCUMENT_FREQUENCY_SQL = f"""
WITH {_LINES}, {_TOKENS}, {_TERMS}
SELECT term, CAST(df AS BIGINT) AS df FROM dfs
"""

LOG_TERM_COUNTS_SQL = f"""
WITH {_LINES}, {_TOKENS}, {_TERMS}
SELECT log_id, term, CAST(tf AS BIGINT) AS tf FROM tf
"""

LOG_TFIDF_EXACT_SQL = f"""
WITH {_LINES}, {_TOKENS}, {_TERMS}
SELECT log_id, term, tf * ln(n / df) AS weight FROM tf JOIN dfs USING (term), nd
"""

LOG_TFIDF_SMOOTHED_SQL = f"""
WITH {_LINES}, {_TOKENS}, {_TERMS}
SELECT log_id, term, CASE WHEN df < 0 THEN 0.0 ELSE tf * ln((n + 1) / (df + 1)) END AS weight
FROM tf JOIN dfs USING (term), nd
"""

LOG_ANOMALIES_SQL = f"""
WITH {_LINES}, {_TOKENS}, {_TERMS},
w AS (SELECT log_id, term, tf * ln(n / df) AS x FROM tf JOIN dfs USING (term), nd),
st AS (SELECT term, sum(x) / any_value(n) AS mu,
              (sum(x * x) - sum(x) * sum(x) / any_value(n)) / (any_value(n) - 1) AS var
       FROM w, nd GROUP BY term),
keep AS (SELECT * FROM st WHERE var > 0),
c AS (SELECT count(*) AS v, sum(mu * mu / var) AS c FROM keep),
d AS (SELECT log_id, sum((x * x - 2 * x * mu) / var) AS d FROM w JOIN keep USING (term) GROUP BY log_id),
s AS (SELECT l.log_id, -(c.v * ln(2 * pi()) + c.c + coalesce(d.d, 0)) / 2 AS score, l.line
      FROM lines l LEFT JOIN d USING (log_id), c)
SELECT log_id, score, line FROM s WHERE score < -745.13
"""

_EDGES = """e AS (
  SELECT list_filter(string_split(line, ','), lambda f: contains(f, 'srcip'))[1] AS sf,
         list_filter(string_split(line, ','), lambda f: contains(f, 'dstip'))[1] AS df_
  FROM lines),
ed AS (
  SELECT CASE WHEN sf IS NOT NULL AND df_ IS NOT NULL THEN coalesce(nullif(regexp_extract(sf, '((25[0-5]|2[0-4]\\d|1\\d{2}|[1-9]?\\d)\\.){3}(25[0-5]|2[0-4]\\d|1\\d{2}|[1-9]?\\d)', 0), ''), 'none') END AS src,
         CASE WHEN sf IS NOT NULL AND df_ IS NOT NULL THEN coalesce(nullif(regexp_extract(df_, '((25[0-5]|2[0-4]\\d|1\\d{2}|[1-9]?\\d)\\.){3}(25[0-5]|2[0-4]\\d|1\\d{2}|[1-9]?\\d)', 0), ''), 'none') END AS dst
  FROM e),
cnt AS (SELECT src, dst, CAST(count(*) AS BIGINT) AS n FROM ed GROUP BY src, dst)"""

IP_EDGE_COUNTS_SQL = f"""
WITH {_LINES}, {_EDGES}
SELECT src, dst, n FROM cnt WHERE n > 1500
"""

IP_EDGES_DOT_SQL = f"""
WITH {_LINES}, {_EDGES}
SELECT CASE WHEN src IS NULL AND dst IS NULL THEN '_'
            ELSE 'ip' || replace(src, '.', 'x') || ' -> ip' || replace(dst, '.', 'x') END
       || ' [ label = "' || CAST(n AS VARCHAR) || '" ] ;' AS line
FROM cnt WHERE n > 1500
"""

GREP_LINES_SQL = f"""
WITH {_LINES}
SELECT log_id, line FROM lines WHERE contains(line, 'error')
"""

COMPACT_LOG_FILES_SQL = "SELECT log_id, collector, event_ts, ingest_ts, line FROM netlog"


def log_sessions(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write log lines as typed sessions to ``<folder>/sessions`` and the ids of lines that
    aren't sound, each with a reason, to ``<folder>/set_aside``; return the sessions."""
    folder = folder or work_dir(spark, "log_sessions")
    parsed = stage(parse_sessions(read_table(spark, base, "netlog")))
    sessions = stage(parsed.where("reason IS NULL").drop("reason"), folder + "/sessions")
    stage(parsed.where("reason IS NOT NULL").select("log_id", "reason"), folder + "/set_aside")
    parsed.unpersist()
    return sessions
