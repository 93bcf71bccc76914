"""Allow and block URLs by many rules, each tried only on URLs that share its rarest token.

Host labels and whole path segments are tokens. Each rule is indexed by the one of its tokens
that the fewest URLs have. A URL's tokens fetch its candidate rules, and only those run their
regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host, path, verdict): fits the host and its subdomains where the path starts like that.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both are empty without ``://`` or for null."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), _LETTERS, _LETTERS.lower()), F.regexp_extract(url, parts, 2)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for every row of (page_id, url).

    The longest fitting rule decides; without one ``rule`` is null and the verdict is
    ``default``. Null and malformed URLs fit no rule. Equal URLs are judged once.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    places = parsed.select("host", "path").distinct()
    tokens = places.select("host", "path", F.explode(F.array_distinct(F.split(
        F.concat("host", "path"), "[./]"))).alias("token"))
    table = pages.sparkSession.createDataFrame(
        [(h + p, v, rf"^([^/]*\.)?{re.escape(h + p)}", [t for t in re.split("[./]", h + p.rpartition("/")[0]) if t])
         for h, p, v in rules], "rule string, verdict string, pattern string, tokens array<string>")
    wanted = table.select("rule", F.explode("tokens").alias("token"))
    common = tokens.join(wanted.select("token").distinct(), "token").groupBy("token").count()
    rarest = (wanted.join(common, "token", "left").groupBy("rule")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token")).alias("least")))
    indexed = table.join(rarest, "rule").select("rule", "verdict", "pattern", "least.token")
    fitting = (tokens.join(indexed, "token").where(F.expr("concat(host, path) rlike pattern"))
               .groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best")))
    return parsed.join(fitting, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
