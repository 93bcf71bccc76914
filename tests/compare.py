"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["netlog", "flight_legs", "carriers", "airports", "patents", "patent_citations",
          "mail_messages", "baskets", "movie_ratings", "movie_titles", "page_features",
          "rental_hours", "embeddings"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return ("", None)
    if isinstance(v, bool):
        return ("b", int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        if math.isinf(v):
            return ("n", str(v))
        return ("n", round(v, digits) + 0.0)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x, digits) for x in v))
    if hasattr(v, "toArray"):
        return ("a", tuple(_norm(float(x), digits) for x in v.toArray()))
    return ("s", str(v))


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n" and isinstance(a[1], float) and isinstance(b[1], float):
        return abs(a[1] - b[1]) <= rel * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "a":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, sql: str, base: str, digits: int = 9, rel: float = 1e-6,
                     ordered: bool = False) -> int:
    """Bag equality of rows (by position of columns), floats within a relative tolerance."""
    cols, expected = duckdb_rows(sql, base)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], \
        (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    g = [tuple(_norm(v, digits) for v in r) for r in got]
    e = [tuple(_norm(v, digits) for v in r) for r in expected]
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if not ordered:
        g.sort(key=repr)
        e.sort(key=repr)
    bad = [(x, y) for x, y in zip(g, e)
           if len(x) != len(y) or not all(_close(a, b, rel) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(g)
