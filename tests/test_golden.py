"""Worked examples: small rows built here, with the expected results stated by hand."""


import pytest
from pyspark.sql import functions as F

from sparkloom.functions import tokens
from sparkloom.functions.network import endpoints
from sparkloom.operators import citations, evaluate, features, flights, logs, mail
from sparkloom.operators.relational import cumulative_sums, row_index

LEG_COLUMNS = ("record_id bigint, year int, month int, day_of_month int, day_of_week int, "
               "dep_time string, arr_time string, unique_carrier string, origin string, "
               "dest string, distance string, actual_elapsed_time string, crs_elapsed_time string, "
               "dep_delay string, arr_delay string, cancelled string, diverted string, tail_num string")


def _leg(spark, rows):
    return spark.createDataFrame(rows, LEG_COLUMNS)


def test_flight_select_sample_row(spark):
    legs = _leg(spark, [(1, 1987, 10, 14, 3, "741", "912", "PS", "SAN", "SFO", "447", "91",
                         "79", "11", "23", "0", "0", "N1")])
    row = flights.flight_select(legs).first()
    assert ",".join(row[1:]) == "10/14/1987,741,912,SAN,SFO,447,91,79,11,23"


@pytest.mark.parametrize("minutes,tag", [(10, "B"), (12, "D"), (24, None)])
def test_delay_filter_tags(spark, minutes, tag):
    legs = _leg(spark, [(1, 1987, 10, 14, 3, "741", "912", "PS", "SAN", "SFO", "447", "91",
                         "79", "11", "23", "0", "0", "N1")])
    rows = flights.flight_delay_filter(legs, minutes).collect()
    assert [r["tag"] for r in rows] == ([tag] if tag else [])


def test_monthly_profile_example_and_half_even_rounding(spark):
    one = _leg(spark, [(1, 2004, 3, 1, 1, "1", "1", "AA", "A", "B", "1", "1", "1", "11", "23",
                        "0", "0", None)])
    r = flights.monthly_delay_profile(one).first()
    assert (r["month"], r["flights"]) == ("03", 1)
    assert [r[c] for c in ("arr_on_time", "arr_delayed", "dep_on_time", "dep_delayed",
                           "cancelled", "diverted")] == [0, 1, 0, 1, 0, 0]
    # 1 cancelled leg out of 32 gives 0.03125, which rounds half to even to 0.0312.
    rows = [(i, 2004, 7, 1, 4, "1", "1", "AA", "A", "B", "1", "1", "1", "NA", " 7",
             "1" if i == 0 else "0", "0", None) for i in range(32)]
    r = flights.monthly_delay_profile(_leg(spark, rows)).first()
    assert r["cancelled"] == 0.0312
    assert r["arr_on_time"] == 1.0 and r["dep_on_time"] == 1.0


def test_strict_integers_reject_blanks_decimals_and_wide_digits(spark):
    from sparkloom.functions.parsing import strict_int
    df = spark.createDataFrame([("12",), ("-3",), ("+4",), (" 7",), ("12.0",), ("1a",), ("",),
                                ("NA",), (None,), ("１２",)], "s string")
    got = [r[0] for r in df.select(strict_int("s")).collect()]
    assert got == [12, -3, 4, None, None, None, None, None, None, None]


@pytest.mark.parametrize("line,expected", [
    ("a,,b", ["a", "", "b"]), ("a,", ["a"]), ("", [""]), (",,,", []),
    (',a="b c".d', ["", "a", "", "b", "c", "", "d"]), ("x=1 y", ["x", "1", "y"]),
])
def test_log_tokens(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(tokens.log_tokens("line")).first()[0] == expected


def test_log_terms_drop_mixed_tokens(spark):
    df = spark.createDataFrame([("abc1 DNS dns a_b x",)], "line string")
    assert df.select(tokens.log_terms("line")).first()[0] == ["DNS", "dns", "x"]


def test_word_and_letter_tokens(spark):
    df = spark.createDataFrame([("The cat_2 sat on a Mat café " + "x" * 21,)], "body string")
    words = df.select(tokens.word_tokens("body")).first()[0]
    assert words == ["the", "cat_2", "sat", "on", "a", "mat", "caf"]
    letters = df.select(tokens.letter_tokens("body")).first()[0]
    assert letters == ["cat", "sat", "on", "mat", "caf"]


def test_line_frequency_counts_whole_lines(spark):
    df = spark.createDataFrame([("map3",), ("map3",), ("reduce3",), ("map3 ",)], "body string")
    got = {r["line"]: r["n"] for r in mail.line_frequency(df).collect()}
    assert got == {"map3": 2, "reduce3": 1, "map3 ": 1}


def test_endpoints_and_dot_lines(spark):
    lines = spark.createDataFrame([
        ("srcip=10.0.0.1,dstip=10.0.0.2",), ("srcip=10.0.0.1,dstip=10.0.0.2",),
        ("srcip=bad,dstip=10.0.0.2",), ("dstip=10.0.0.9",), ("srcip=300.1.2.3,dstip=1.2.3.4",),
    ], "line string")
    edges = logs.edge_counts(lines)
    got = {(r["src"], r["dst"]): r["n"] for r in edges.collect()}
    assert got == {("10.0.0.1", "10.0.0.2"): 2, ("none", "10.0.0.2"): 1, (None, None): 1,
                   ("0.1.2.3", "1.2.3.4"): 1}
    dot = sorted(r[0] for r in logs.edges_to_dot(edges).collect())
    assert 'ip10x0x0x1 -> ip10x0x0x2 [ label = "2" ] ;' in dot
    assert '_ [ label = "1" ] ;' in dot
    assert 'ipnone -> ip10x0x0x2 [ label = "1" ] ;' in dot


def test_pagerank_toy_graph(spark):
    edges = spark.createDataFrame([("A", "D"), ("B", "A"), ("C", "A"), ("C", "B"), ("D", "A"),
                                   ("D", "C")], "citing string, cited string")
    one = {r["node"]: r["rank"] for r in citations.pagerank(edges, 1).collect()}
    assert one == pytest.approx({"A": 1.85, "B": 0.575, "C": 0.575, "D": 1.0})
    many = {r["node"]: r["rank"] for r in citations.pagerank(edges, 20, checkpoint_every=5).collect()}
    assert many == pytest.approx({"A": 1.435762, "B": 0.461320, "C": 0.732390, "D": 1.370528},
                                 abs=1e-6)


def test_pagerank_loses_unreached_nodes_unless_kept(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "citing bigint, cited bigint")
    got = {r["node"]: r["rank"] for r in citations.pagerank(edges, 1).collect()}
    assert got == pytest.approx({2: 1.0, 3: 1.0})
    kept = {r["node"]: r["rank"] for r in citations.pagerank(edges, 1, keep_all_nodes=True).collect()}
    assert kept == pytest.approx({1: 0.15, 2: 1.0, 3: 1.0})


VECTORS = [(1, 0.0, [1.0, 10.0, 100.0]), (2, 1.0, [2.0, 20.0, 200.0]), (3, 0.0, [3.0, 30.0, 300.0])]


def _vectors(spark):
    return spark.createDataFrame(VECTORS, "urlid bigint, label double, features array<double>")


def test_column_summary_check(spark):
    rows = sorted(features.column_summary(_vectors(spark)).collect())
    assert [r["mean"] for r in rows] == [2, 20, 200]
    assert [r["variance"] for r in rows] == pytest.approx([1, 100, 10000])
    assert [r["nonzeros"] for r in rows] == [3, 3, 3]


def test_standardize_check(spark):
    got = {r["urlid"]: r["features"] for r in features.standardize(_vectors(spark)).collect()}
    assert got[1] == pytest.approx([-1, -1, -1]) and got[2] == pytest.approx([0, 0, 0])
    assert got[3] == pytest.approx([1, 1, 1])


def test_gaussian_score_check(spark):
    got = {r["urlid"]: r["density"] for r in features.gaussian_score(_vectors(spark)).collect()}
    assert got[1] == pytest.approx(1.416735e-5, rel=1e-5)
    assert got[2] == pytest.approx(6.349364e-5, rel=1e-5)
    assert got[3] == pytest.approx(1.416735e-5, rel=1e-5)


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y != 1]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _brute_pr(pairs):
    scores = sorted({s for s, _ in pairs}, reverse=True)
    P = sum(1 for _, y in pairs if y == 1)
    pts = []
    for v in scores:
        tp = sum(1 for s, y in pairs if s >= v and y == 1)
        fp = sum(1 for s, y in pairs if s >= v and y != 1)
        pts.append((tp / P, tp / (tp + fp)))
    pts = [(0.0, pts[0][1])] + pts
    return sum((r2 - r1) * (p1 + p2) / 2 for (r1, p1), (r2, p2) in zip(pts, pts[1:]))


def test_curve_areas_against_brute_force(spark):
    import random
    rng = random.Random(3)
    pairs = [(float(rng.randint(0, 12)), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "score double, label int")
    got = evaluate.areas_under_curves(df, "label", "score").first()
    assert got["auc_roc"] == pytest.approx(_brute_auc(pairs))
    assert got["auc_pr"] == pytest.approx(_brute_pr(pairs))
    one_class = spark.createDataFrame([(1.0, 1), (2.0, 1)], "score double, label int")
    assert evaluate.areas_under_curves(one_class, "label", "score").first()["auc_roc"] is None


def test_running_sums_split_a_hot_group(spark):
    # One group holds most rows; the sums must match a plain running total.
    rows = [("hot", i, i % 7) for i in range(3000)] + [("cold", i, 1) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    got = {(r["g"], r["o"]): r["cum_v"] for r in cumulative_sums(df, ["g"], ["o"], ["v"], 16).collect()}
    total = 0
    for i in range(3000):
        total += i % 7
        assert got[("hot", i)] == total
    assert got[("cold", 9)] == 10
    idx = row_index(spark.range(500).withColumnRenamed("id", "k"), ["k"], partitions=7)
    assert sorted((r["k"], r["idx"]) for r in idx.collect()) == [(i, i) for i in range(500)]


def test_join_audit_accounts_for_every_row(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (None,), (5,)], "k bigint")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (3, "w"), (None, "n")],
                                  "k bigint, v string")
    r = citations.join_audit(left, "k", right, "k").first().asDict()
    assert r == {"total": 10, "null_keys": 2, "discarded": 2, "groups": 2,
                 "largest_group": 4, "output_rows": 5}
    joined = citations.keyed_join(left, "k", right, "k", ["v"])
    assert joined.count() == r["output_rows"]


def test_class_word_ppm_truncates_on_64_bits(spark):
    table = spark.createDataFrame([("w", 3000, 1), ("x", 7000, 2)], "word string, ham_n bigint, spam_n bigint")
    got = {r["word"]: (r["ham_ppm"], r["spam_ppm"]) for r in mail.class_word_ppm(table).collect()}
    assert got == {"w": (300000, 333333), "x": (700000, 666666)}


def test_cited_by_list_keeps_parallel_edges(spark):
    edges = spark.createDataFrame([(30, 1), (4, 1), (30, 1), (7, 7)], "citing bigint, cited bigint")
    got = {r["cited"]: (r["citing_csv"], r["n_citing"]) for r in citations.cited_by_list(edges).collect()}
    assert got == {1: ("4,30,30", 3), 7: ("7", 1)}
    hist = {r["n"]: r["nodes"] for r in citations.citation_histogram(edges).collect()}
    assert sum(n * k for n, k in hist.items()) == 4


def test_previous_in_group_splits_a_hot_group(spark):
    from sparkloom.operators.relational import previous_in_group
    # One group holds most rows, so it spans many slices.
    rows = [("hot", i, i * 10) for i in range(2000)] + [("cold", i, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    got = {(r["g"], r["o"]): r["prev_v"] for r in previous_in_group(df, ["g"], ["o"], ["v"], 13).collect()}
    assert got[("hot", 0)] is None and got[("cold", 0)] is None
    assert all(got[("hot", i)] == (i - 1) * 10 for i in range(1, 2000))
    assert got[("cold", 2)] == 1


def test_multi_source_join_any_two_sources(spark):
    from sparkloom.operators.relational import multi_source_join
    a = spark.createDataFrame([(1, "a1"), (1, "a2"), (2, "a3"), (None, "an")], "k int, v string")
    b = spark.createDataFrame([(1, "b1"), (3, "b2")], "k int, v string")
    c = spark.createDataFrame([(2, "c1"), (3, "c2"), (4, "c3")], "k int, v string")
    two = multi_source_join({"a": a, "b": b}, "k").collect()
    assert sorted((r["k"], r["a_v"], r["b_v"]) for r in two) == [(1, "a1", "b1"), (1, "a2", "b1")]
    three = multi_source_join({"a": a, "b": b, "c": c}, "k").collect()
    got = sorted((r["k"], r["a_v"], r["b_v"], r["c_v"]) for r in three)
    assert got == [(1, "a1", "b1", None), (1, "a2", "b1", None), (2, "a3", None, "c1"),
                   (3, None, "b2", "c2")]


def test_marker_lines_normalize_and_vector_math(spark):
    from sparkloom.functions.parsing import normalize_and_join
    from sparkloom.functions.vectors import cosine, dot, norm
    from sparkloom.operators.relational import drop_marker_lines, head_rows
    lines = spark.createDataFrame([("Year,Month",), ("1987,10",), ('"Code","Description"',),
                                   ("AA,American",)], "line string")
    assert [r[0] for r in drop_marker_lines(lines).collect()] == ["1987,10", "AA,American"]
    row = spark.createDataFrame([(" aa ", None, '"x,y"')], "a string, b string, c string") \
        .select(normalize_and_join(["a", "b", "c"], "|", "upper", '",')).first()[0]
    assert row == "AA||XY"
    v = spark.createDataFrame([([3.0, 4.0], [4.0, 3.0], [0.0, 0.0])], "a array<double>, b array<double>, z array<double>")
    r = v.select(dot("a", "b"), norm("a"), cosine("a", "b"), cosine("a", "z")).first()
    assert tuple(r) == (24.0, 5.0, pytest.approx(0.96), None)
    assert [x[0] for x in head_rows(spark.range(100), 3, [F.col("id").desc()]).collect()] == [99, 98, 97]
