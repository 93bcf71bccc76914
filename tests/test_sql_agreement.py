"""Every job that has a SQL statement agrees with DuckDB running it over the same tables.

Run on the small table copy that holds NULLs, repeated rows and repeated keys, and on the
smallest scale.
"""

import importlib

import pytest

from tests.compare import assert_same_rows

MODULES = ["flights", "citations", "mail", "logs", "pages", "rentals", "ratings", "streams"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"sparkloom.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if hasattr(mod, name):
                    out.append((m, name))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("module,name", PAIRS, ids=[f"{m}.{n}" for m, n in PAIRS])
def test_matches_sql_on_odd_rows(spark, odd, module, name):
    mod = importlib.import_module(f"sparkloom.plans.{module}")
    assert_same_rows(getattr(mod, name)(spark, odd), getattr(mod, name.upper() + "_SQL"), odd)


@pytest.mark.parametrize("module,name", [p for p in PAIRS if p[0] in ("flights", "logs", "mail")],
                         ids=lambda p: str(p))
def test_matches_sql_at_smallest_scale(spark, tiny, module, name):
    mod = importlib.import_module(f"sparkloom.plans.{module}")
    assert_same_rows(getattr(mod, name)(spark, tiny), getattr(mod, name.upper() + "_SQL"), tiny)


def test_edge_counts_with_a_low_threshold(spark, small):
    from sparkloom.plans import logs
    sql = logs.IP_EDGE_COUNTS_SQL.replace("n > 1500", "n > 10")
    assert assert_same_rows(logs.ip_edge_counts(spark, small, above=10), sql, small) > 0
    dot = logs.IP_EDGES_DOT_SQL.replace("n > 1500", "n > 10")
    assert assert_same_rows(logs.ip_edges_dot(spark, small, above=10), dot, small) > 0


def test_word_likelihood_with_a_low_threshold(spark, small):
    from sparkloom.plans import mail
    sql = mail.CLASS_WORD_LIKELIHOOD_SQL.replace("> 500", "> 20")
    assert assert_same_rows(mail.class_word_likelihood(spark, small, above=20), sql, small) > 10


def test_anomalies_bottom_k(spark, small):
    from sparkloom.plans import logs
    sql = logs.LOG_ANOMALIES_SQL.replace("SELECT log_id, score, line FROM s WHERE score < -745.13",
                                         "SELECT log_id, score, line FROM s ORDER BY score, log_id LIMIT 25")
    assert assert_same_rows(logs.log_anomalies(spark, small, k=25), sql, small) == 25


def test_smoothed_tfidf_with_min_df(spark, odd):
    from sparkloom.plans import logs
    sql = logs.LOG_TFIDF_SMOOTHED_SQL.replace("df < 0", "df < 2")
    assert_same_rows(logs.log_tfidf_smoothed(spark, odd, min_df=2), sql, odd)


def test_delay_filter_threshold(spark, odd):
    from sparkloom.plans import flights
    sql = flights.FLIGHT_DELAY_FILTER_SQL.replace(">= 1 AS", ">= 15 AS")
    assert_same_rows(flights.flight_delay_filter(spark, odd, minutes=15), sql, odd)
