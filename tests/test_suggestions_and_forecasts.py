"""Suggestions, forecasts, research fronts, connections, look-alikes and accepted break-ins on small rows."""

from itertools import chain, combinations
from math import ceil

import numpy as np
from pyspark.sql import functions as F

from sparkloom.operators import citations, flights, mining, rentals
from sparkloom.operators.graphs import connected_components
from sparkloom.plans import rentals as rental_plans


def test_suggestions_match_all_rules_by_brute_force(spark):
    rng = np.random.default_rng(3)
    lines = [" ".join(rng.choice(list("abcde"), rng.integers(0, 6))) for _ in range(60)] + ["", None, "a  b "]
    baskets = mining.identified_baskets(spark.createDataFrame(list(enumerate(lines)), "basket_id long, line string"))
    rules = mining.association_rules(mining.fit_fpgrowth(baskets.select("items"), 0.2, 0.6))
    found = {(r.basket_id, r.item): round(r.confidence, 9) for r in mining.basket_suggestions(baskets, rules).collect()}

    sets = [frozenset((line or "").split()) for line in lines]
    freq = lambda items: sum(items <= s for s in sets)
    expected = {}
    for held in map(frozenset, chain.from_iterable(combinations("abcde", n) for n in range(1, 5))):
        for item in set("abcde") - held:
            both = freq(held | {item})
            if both >= ceil(0.2 * len(sets)) and both / freq(held) >= 0.6:
                for i, s in enumerate(sets):
                    if held <= s and item not in s:
                        expected[i, item] = max(expected.get((i, item), 0), round(both / freq(held), 9))
    assert found == expected and found


def test_research_fronts_follow_links(spark):
    edges = spark.createDataFrame([(1, 7), (1, 8), (2, 7), (2, 8), (3, 8), (3, 9), (4, 8), (4, 9), (4, 9), (5, 6), (None, 7)],
                                  "citing long, cited long")
    assert sorted(map(tuple, citations.research_fronts(edges, 2).collect())) == [(7, 7, 3), (8, 7, 3), (9, 7, 3)]
    assert citations.research_fronts(edges.limit(0)).count() == 0


def test_impact_ignores_repeats_and_self_citations(spark):
    patents = spark.createDataFrame([(1, 1990, 1), (2, 1990, 1), (3, 1990, None), (4, 1990, None)], "patent long, gyear int, cat int")
    edges = spark.createDataFrame([(9, 1), (9, 1), (1, 1), (8, 1), (9, 3), (9, 77)], "citing long, cited long")
    assert [tuple(r) for r in citations.patent_impact(edges, patents).collect()] == [
        (1, 1, 1990, 1, 2, 1.0, 2.0), (2, 3, 1990, None, 1, 0.5, 2.0)]


def test_connection_over_midnight_is_missed(spark):
    columns = ("record_id long, year int, month int, day_of_month int, crs_dep_time int, crs_arr_time int, "
               "origin string, dest string, dep_delay string, arr_delay string")
    legs = [(1, 2004, 2, 28, 2300, 10, "A", "B", "0", "45"), (1, 2004, 2, 28, 2300, 10, "A", "B", "0", "45"),
            (2, 2004, 2, 29, 40, 200, "B", "C", "5", "0"), (3, 2004, 2, 29, 310, 500, "B", "D", "-5", "0"),
            (4, 2004, 2, 29, 311, 500, "B", "D", "0", "0"), (5, 2004, 2, 29, 100, 200, "B", "A", "0", "0"),
            (6, 2004, 2, 30, 100, 200, "B", "C", "0", "0"), (7, 2004, 2, 29, 100, 200, "B", "C", "NA", "0")]
    found = flights.missed_connections(spark.createDataFrame(legs, columns)).collect()
    assert [tuple(r) for r in found] == [("B", 2, 1)]


def test_forecast_beats_one_number_and_keeps_its_model(spark, small, tmp_path):
    model = str(tmp_path / "model")
    found = {r.instant: r.prediction for r in rental_plans.rental_forecast(spark, small, model_path=model).collect()}
    hours = rental_plans._hours(spark, small).where("dteday >= '2012-07-01'")
    actual = {r.instant: np.log1p(r.cnt) for r in hours.select("instant", "cnt").collect()}
    assert found.keys() == actual.keys() and min(found.values()) >= 0
    errors = [np.log1p(found[i]) - a for i, a in actual.items()]
    assert np.sqrt(np.mean(np.square(errors))) < 0.8 * np.std(list(actual.values()))

    portion = hours.where("instant % 3 = 0").withColumn("label", F.lit(0.0)).withColumn("cnt", F.lit(0))
    again = rentals.forecast(portion, model).collect()
    assert again and all(abs(found[r.instant] - r.prediction) < 1e-9 for r in again)
    new_station = rentals.forecast(hours.withColumn("station", F.lit(-1)).withColumn("hr", F.lit(99)), model)
    assert new_station.where("prediction >= 0").count() == len(found)


def test_components_of_a_long_chain(spark):
    ids = np.random.default_rng(1).permutation(200).tolist()
    links = spark.createDataFrame([*zip(ids, ids[1:]), (500, 400), (600, 600), (None, 1)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {
        **dict.fromkeys(ids, 0), 500: 400, 400: 400, 600: 600}
