"""Patent citation jobs over ``patent_citations`` and ``patents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators import citations as ops
from sparkloom.operators import relational
from sparkloom.session import work_dir
from sparkloom.sources.files import read_text, write_key_value
from sparkloom.sources.tables import read_table, with_row_key


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "patent_citations").select("citing", "cited")


def cited_by_list(spark: SparkSession, base: str) -> DataFrame:
    """Per cited patent, the comma-joined citing patents; also written as ``key<TAB>list``."""
    result = ops.cited_by_list(_edges(spark, base))
    write_key_value(result, "cited", "citing_csv", work_dir(spark, "cited_by_list") + "/lists")
    return result


def citation_count(spark: SparkSession, base: str) -> DataFrame:
    return ops.citation_count(_edges(spark, base))


def citation_histogram(spark: SparkSession, base: str) -> DataFrame:
    return ops.citation_histogram(_edges(spark, base))


def distinct_cited(spark: SparkSession, base: str) -> DataFrame:
    return ops.distinct_values(_edges(spark, base), "cited")


def citation_sample(spark: SparkSession, base: str, percent: float = 10.0,
                    seed: int = 7) -> DataFrame:
    return ops.percent_sample(with_row_key(read_table(spark, base, "patent_citations")), "row_key", percent, seed)


def adjacency_list(spark: SparkSession, base: str) -> DataFrame:
    return ops.adjacency_list(_edges(spark, base))


def pagerank(spark: SparkSession, base: str, iterations: int = 2,
             keep_all_nodes: bool = False) -> DataFrame:
    return ops.pagerank(_edges(spark, base), iterations, keep_all_nodes)


def citation_attribute_join(spark: SparkSession, base: str) -> DataFrame:
    """Each citation with the citing patent's grant year and country."""
    patents = read_table(spark, base, "patents")
    return ops.keyed_join(_edges(spark, base), "citing", patents, "patent",
                          ["gyear", "country"])


def join_audit(spark: SparkSession, base: str) -> DataFrame:
    return ops.join_audit(_edges(spark, base), "citing",
                          read_table(spark, base, "patents"), "patent")


def max_claims(spark: SparkSession, base: str) -> DataFrame:
    return ops.max_plain_number(read_table(spark, base, "patents"), "claims", "max_claims")


def pipe_transform(spark: SparkSession, base: str, mapper: str = "cut -d , -f 2",
                   reducer: str = "uniq -c") -> DataFrame:
    """Citation lines ``citing,cited`` through a mapper that keeps the cited number and a
    reducer that counts each run of equal keys: one ``count cited`` line per cited patent."""
    lines = _edges(spark, base).select(
        F.concat_ws(",", F.col("citing").cast("string"), F.col("cited").cast("string"))
        .alias("line"))
    return ops.pipe_through(lines, "line", mapper, reducer)


CITED_BY_LIST_SQL = """
SELECT cited, string_agg(CAST(citing AS VARCHAR), ',' ORDER BY citing) AS citing_csv,
       CAST(count(*) AS BIGINT) AS n_citing
FROM patent_citations GROUP BY cited
"""

CITATION_COUNT_SQL = """
SELECT cited, CAST(count(*) AS BIGINT) AS n FROM patent_citations GROUP BY cited
"""

CITATION_HISTOGRAM_SQL = """
SELECT n, CAST(count(*) AS BIGINT) AS nodes
FROM (SELECT cited, count(*) AS n FROM patent_citations GROUP BY cited) GROUP BY n
"""

DISTINCT_CITED_SQL = "SELECT DISTINCT cited FROM patent_citations"

ADJACENCY_LIST_SQL = """
SELECT citing, list(cited ORDER BY cited) AS cited_list, CAST(count(*) AS BIGINT) AS out_degree
FROM patent_citations GROUP BY citing
"""

CITATION_ATTRIBUTE_JOIN_SQL = """
SELECT c.citing, c.cited, p.gyear, p.country
FROM patent_citations c JOIN patents p ON c.citing = p.patent
"""

JOIN_AUDIT_SQL = """
WITH l AS (SELECT citing AS k, count(*) AS nl FROM patent_citations GROUP BY 1),
     r AS (SELECT patent AS k, count(*) AS nr FROM patents GROUP BY 1),
     b AS (SELECT coalesce(l.k, r.k) AS k, l.nl, r.nr,
                  (l.k IS NULL AND r.k IS NULL) AS nullkey
           FROM l FULL JOIN r ON l.k = r.k)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM patent_citations) + (SELECT CAST(count(*) AS BIGINT) FROM patents) AS total,
  (SELECT CAST(count(*) AS BIGINT) FROM patent_citations WHERE citing IS NULL)
    + (SELECT CAST(count(*) AS BIGINT) FROM patents WHERE patent IS NULL) AS null_keys,
  CAST(coalesce(sum(CASE WHEN k IS NOT NULL AND (nl IS NULL OR nr IS NULL)
                    THEN coalesce(nl, 0) + coalesce(nr, 0) END), 0) AS BIGINT) AS discarded,
  CAST(count_if(k IS NOT NULL AND nl IS NOT NULL AND nr IS NOT NULL) AS BIGINT) AS groups,
  CAST(coalesce(max(CASE WHEN k IS NOT NULL THEN nl * nr END), 0) AS BIGINT) AS largest_group,
  CAST(coalesce(sum(CASE WHEN k IS NOT NULL THEN nl * nr END), 0) AS BIGINT) AS output_rows
FROM b
"""

MAX_CLAIMS_SQL = """
SELECT CAST(coalesce(max(CASE WHEN regexp_full_match(claims, '[0-9]+') THEN TRY_CAST(claims AS BIGINT) END), 0) AS BIGINT) AS max_claims
FROM patents
"""


def co_cited_patents(spark: SparkSession, base: str, at_least: int = 3) -> DataFrame:
    """Related patents: pairs that at least ``at_least`` patents cite together."""
    return ops.co_cited(read_table(spark, base, "patent_citations"), at_least)


def multi_source_join(spark: SparkSession, base: str) -> DataFrame:
    """Patents, citations made and citations received, combined for each patent number that
    at least two of these sources hold."""
    edges = read_table(spark, base, "patent_citations")
    joined = relational.multi_source_join({
        "grant": read_table(spark, base, "patents").select("patent", "gyear", "country"),
        "made": edges.select(F.col("citing").alias("patent"), F.col("cited").alias("cites")),
        "received": edges.select(F.col("cited").alias("patent"), F.col("citing").alias("cited_by")),
    }, "patent")
    return joined.select("patent", F.col("grant_gyear").alias("gyear"), F.col("grant_country").alias("country"),
                         F.col("made_cites").alias("cites"), F.col("received_cited_by").alias("cited_by"))


CO_CITED_PATENTS_SQL = """
WITH e AS (SELECT DISTINCT citing, cited FROM patent_citations WHERE citing IS NOT NULL AND cited IS NOT NULL),
c AS (SELECT cited, count(*) AS c FROM e GROUP BY cited),
p AS (SELECT x.cited AS a, y.cited AS b, count(*) AS n
      FROM e x JOIN e y ON x.citing = y.citing AND x.cited < y.cited GROUP BY ALL HAVING count(*) >= 3)
SELECT a, b, n, n / sqrt(ca.c::DOUBLE * cb.c) AS similarity
FROM p JOIN c ca ON ca.cited = a JOIN c cb ON cb.cited = b
"""

MULTI_SOURCE_JOIN_SQL = """
WITH p AS (SELECT patent, gyear, country, 1 AS in_p FROM patents WHERE patent IS NOT NULL),
m AS (SELECT citing AS patent, cited AS cites, 1 AS in_m FROM patent_citations WHERE citing IS NOT NULL),
r AS (SELECT cited AS patent, citing AS cited_by, 1 AS in_r FROM patent_citations WHERE cited IS NOT NULL)
SELECT patent, gyear, country, cites, cited_by
FROM p FULL JOIN m USING (patent) FULL JOIN r USING (patent)
WHERE coalesce(in_p, 0) + coalesce(in_m, 0) + coalesce(in_r, 0) >= 2
"""


def research_fronts(spark: SparkSession, base: str, at_least: int = 3, min_similarity: float = 0.1) -> DataFrame:
    """Research fronts: patents grouped by being cited together."""
    return ops.research_fronts(read_table(spark, base, "patent_citations"), at_least, min_similarity)


def patent_impact(spark: SparkSession, citation_files: str, base: str, n: int = 100) -> DataFrame:
    """The patents cited unusually often for their year and category, by raw ``citing,cited``
    text files. Lines with a double quote are headers."""
    lines = relational.drop_marker_lines(read_text(spark, citation_files), markers=('"',))
    number = lambda i: F.get(F.split("line", ","), F.lit(i)).try_cast("bigint")
    citations = lines.select(number(0).alias("citing"), number(1).alias("cited"))
    return ops.patent_impact(citations, read_table(spark, base, "patents"), n)


RESEARCH_FRONTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT citing, cited FROM patent_citations WHERE citing IS NOT NULL AND cited IS NOT NULL),
c AS (SELECT cited, count(*) AS c FROM e GROUP BY cited),
p AS (SELECT x.cited AS a, y.cited AS b, count(*) AS n
      FROM e x JOIN e y ON x.citing = y.citing AND x.cited < y.cited GROUP BY ALL HAVING count(*) >= 3),
l AS (SELECT a, b FROM p JOIN c ca ON ca.cited = a JOIN c cb ON cb.cited = b WHERE n / sqrt(ca.c::DOUBLE * cb.c) >= 0.1),
both_ways AS (SELECT a, b FROM l UNION ALL SELECT b, a FROM l),
reached AS (SELECT a AS patent, a AS other FROM both_ways
            UNION SELECT r.patent, w.b FROM reached r JOIN both_ways w ON w.a = r.other),
f AS (SELECT patent, min(other) AS front FROM reached GROUP BY patent)
SELECT patent, front, count(*) OVER (PARTITION BY front) AS size FROM f
"""
