"""Jobs without a fixed answer: laws, bounds and brute-force checks on the real tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkloom.plans import baskets, citations, logs, mail, pages, ratings, rentals


def test_citation_sample_bounds_and_repeatability(spark, small):
    n = spark.read.parquet(f"{small}/patent_citations.parquet").count()
    a = citations.citation_sample(spark, small, 10.0, seed=3)
    m = a.count()
    assert abs(m - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert sorted(a.collect()) == sorted(citations.citation_sample(spark, small, 10.0, seed=3).collect())


def test_pipe_transform_counts_match_in_degree(spark, tiny):
    lines = [r["line"].split() for r in citations.pipe_transform(spark, tiny).collect()]
    got = {int(c): int(n) for n, c in lines}
    want = {r["cited"]: r["n"] for r in citations.citation_count(spark, tiny).collect()}
    assert got == want


def test_pagerank_keep_all_nodes_covers_graph(spark, tiny):
    edges = spark.read.parquet(f"{tiny}/patent_citations.parquet")
    nodes = edges.select("citing").union(edges.select("cited")).distinct().count()
    ranks = citations.pagerank(spark, tiny, 2, keep_all_nodes=True)
    assert ranks.count() == nodes
    assert ranks.where(F.col("rank") < 0.15 - 1e-12).count() == 0


def test_approx_distinct_within_five_percent(spark, small):
    exact = logs.distinct_token_count(spark, small).first()["n"]
    approx = logs.approx_distinct_token_count(spark, small).first()["n_approx"]
    assert abs(approx - exact) <= 0.05 * exact


def test_skewed_sum_squares_laws(spark, small):
    out = {r["key"]: r for r in logs.skewed_sum_squares(spark, small).collect()}
    table = spark.read.parquet(f"{small}/netlog.parquet")
    n = table.count()
    total = table.agg(F.sum(F.length("line").cast("double") ** 2)).first()[0]
    assert sum(r["n_rows"] for r in out.values()) == n
    assert sum(r["total"] for r in out.values()) == pytest.approx(total)
    assert abs(out["a"]["n_rows"] - 0.9 * n) <= 4 * math.sqrt(n * 0.9 * 0.1)


def test_compaction_keeps_rows(spark, tiny):
    got = logs.compact_log_files(spark, tiny, n_files=2)
    src = spark.read.parquet(f"{tiny}/netlog.parquet")
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_cluster_logs_properties(spark, tiny):
    assign = logs.cluster_logs(spark, tiny, k=3, max_iter=10)
    rows = assign.collect()
    lines = spark.read.parquet(f"{tiny}/netlog.parquet").select("log_id").distinct().count()
    assert len(rows) == lines
    assert {r["cluster"] for r in rows} <= {0, 1, 2}
    w = logs.log_tfidf_exact(spark, tiny)
    n = lines
    means = w.groupBy("term").agg((F.sum("weight") / n).alias("m"))
    sq = w.join(means, "term").groupBy("log_id").agg(
        F.sum(F.col("weight") ** 2 - 2 * F.col("weight") * F.col("m")).alias("s"))
    mm = means.agg(F.sum(F.col("m") ** 2)).first()[0]
    total_ss = sq.agg(F.sum("s")).first()[0] + n * mm
    assert sum(r["sqdist"] for r in rows) <= total_ss * (1 + 1e-9)


def test_hashed_term_counts_laws(spark, tiny):
    tf = mail.mail_hashed_tf(spark, tiny)
    msgs = spark.read.parquet(f"{tiny}/mail_messages.parquet")
    from sparkloom.functions.tokens import space_tokens
    sizes = {r["msg_id"]: r["n"] for r in msgs.select("msg_id", F.size(space_tokens("body")).alias("n")).collect()}
    sums = {r["msg_id"]: r["s"] for r in tf.groupBy("msg_id").agg(F.sum("tf").alias("s")).collect()}
    assert all(sums.get(k, 0) == v for k, v in sizes.items())
    assert tf.where((F.col("bucket") < 0) | (F.col("bucket") >= 10000)).count() == 0


def test_spam_classifier_beats_majority(spark, small):
    pred = mail.spam_classifier(spark, small)
    acc = pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    share = pred.agg(F.avg("label")).first()[0]
    assert acc > max(share, 1 - share)


def _auc(df):
    from sparkloom.operators.evaluate import areas_under_curves
    return areas_under_curves(df, "label", "score").first()["auc_roc"]


@pytest.mark.parametrize("variant", ["raw", "scaled", "scaled_category"])
def test_logistic_variants_separate_labels(spark, small, variant):
    assert _auc(pages.logistic_classifier(spark, small, variant=variant)) > 0.5


def test_svm_and_tree_classifiers(spark, small):
    assert _auc(pages.svm_classifier(spark, small)) > 0.5
    tree = pages.tree_classifier(spark, small)
    acc = tree.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    share = tree.agg(F.avg("label")).first()[0]
    assert acc >= max(share, 1 - share)


def test_page_split_is_disjoint_complete_and_sized(spark, small):
    split = pages.page_train_test_split(spark, small).collect()
    n = len(split)
    assert len({r["urlid"] for r in split}) == n
    test = sum(1 for r in split if r["split"] == "test")
    assert abs(test - 0.4 * n) <= 4 * math.sqrt(n * 0.4 * 0.6)


def test_pca_components_and_centred_projections(spark, small):
    proj = pages.pca_project(spark, small, k=5)
    arr = np.array([r["projection"] for r in proj.collect()])
    assert arr.shape[1] == 5
    assert np.allclose(arr.mean(axis=0), 0, atol=1e-6 * max(1.0, np.abs(arr).max()))
    from sparkloom.operators import features
    ex = features.clean_page_features(spark.read.parquet(f"{small}/page_features.parquet"))
    _, comps = features.pca_project(ex, 5)
    c = np.array(comps)
    assert np.allclose(c @ c.T, np.eye(5), atol=1e-8)
    assert all(row[np.argmax(np.abs(row))] > 0 for row in c)


def test_regressors_beat_constant_predictors(spark, small):
    for scored in (rentals.linear_regression(spark, small), rentals.tree_regression(spark, small)):
        stats = scored.agg(F.avg((F.col("prediction") - F.col("label")) ** 2).alias("mse"),
                           F.var_pop("label").alias("v")).first()
        assert stats["mse"] < stats["v"]
    logged = rentals.log_target_regression(spark, small)
    assert logged.where(F.col("prediction") <= 0).count() == 0
    g = logged.where(F.col("label") > 0).agg(F.exp(F.avg(F.log("label")))).first()[0]
    r = logged.agg(F.sqrt(F.avg((F.log1p("prediction") - F.log1p("label")) ** 2)).alias("m"),
                   F.sqrt(F.avg((F.log1p(F.lit(g)) - F.log1p("label")) ** 2)).alias("b")).first()
    assert r["m"] < r["b"]


def test_holdout_split_laws(spark, small):
    rows = rentals.rental_holdout_split(spark, small).collect()
    n = len(rows)
    assert sorted(r["idx"] for r in rows) == list(range(n))
    order = [r["instant"] for r in sorted(rows, key=lambda r: r["idx"])]
    assert order == sorted(order)
    test = sum(1 for r in rows if r["split"] == "test")
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)


def test_one_hot_blocks_sum_to_one(spark, tiny):
    cats = rentals.category_index(spark, tiny).groupBy("column").count().collect()
    widths = {r["column"]: r["count"] for r in cats}
    from sparkloom.operators.rentals import CATEGORICAL
    for r in rentals.one_hot_assemble(spark, tiny).collect():
        pos = 0
        for c in CATEGORICAL:
            assert sum(r["features"][pos:pos + widths[c]]) == 1.0
            pos += widths[c]
        assert len(r["features"]) == pos + 4


def test_l1_sparsity_bounds(spark, small):
    rows = rentals.l1_sparsity(spark, small).collect()
    assert len({r["n_weights"] for r in rows}) == 1
    assert all(0 <= r["zero_weights"] <= r["n_weights"] for r in rows)


def test_target_histogram_transforms(spark, small):
    for t in ("log", "sqrt"):
        h = rentals.target_histogram(spark, small, 20, t).collect()
        assert len(h) == 20 and sum(r["n"] for r in h) > 0


def test_als_beats_mean_and_recommendations_obey_laws(spark, tiny):
    preds = ratings.als_predict(spark, tiny, rank=8, iterations=5)
    s = preds.agg(F.avg((F.col("prediction") - F.col("rating")) ** 2).alias("mse"),
                  F.var_pop("rating").alias("v")).first()
    assert s["mse"] < s["v"]
    recs = ratings.recommend_top_k(spark, tiny, k=5, rank=8, iterations=5).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    for rs in by_user.values():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1))
        assert len({r["item_id"] for r in rs}) == len(rs)
        assert all(a["score"] >= b["score"] for a, b in zip(rs, rs[1:]))


def test_recommendations_are_the_best_products(spark, monkeypatch):
    from sparkloom.operators import ratings as ops
    rng = np.random.default_rng(6)
    users, items = rng.normal(size=(50, 6)), rng.normal(size=(3000, 6)) * rng.exponential(size=(3000, 1))
    items = items[np.argsort(-np.linalg.norm(items, axis=1))]
    start = np.full((50, 5), -np.inf), np.zeros((50, 5), int)
    scores, chosen, made = ops.best_items(users, items, np.arange(3000), *start)
    assert np.allclose(scores, -np.sort(-(users @ items.T), axis=1)[:, :5]) and made < 50 * 3000 / 3
    assert np.allclose(scores, np.take_along_axis(users @ items.T, chosen, 1))
    rows = [(u, i, int(rng.integers(1, 6))) for u in range(20) for i in range(40) if (u + i) % 3]
    model = ops.fit_als(spark.createDataFrame(rows, "user_id long, item_id long, rating int"), 4, 3)
    titles = spark.createDataFrame([(1, "one")], "item_id long, title string")
    monkeypatch.setattr(ops, "ITEM_BLOCK", 7)
    found = {(r.user_id, r.rank): r.score for r in ops.recommend_top_k(model, titles, 4).collect()}
    best = model.recommendForAllUsers(4).collect()
    assert len(found) == 80
    assert all(found[r.user_id, i + 1] == pytest.approx(x.rating, rel=1e-4) for r in best for i, x in enumerate(r.recommendations))


def test_programs_get_whole_lines_in_key_order(spark):
    from sparkloom.operators.citations import pipe_through
    lines = spark.createDataFrame([("b\t1",), ("a\t'x'",), (None,), ("b\t0",)], "text string")
    assert sorted(r.line for r in pipe_through(lines, "text", r"sed 's/\(x\)/\1\1/'").collect()) == ["", "a\t'xx'", "b\t0", "b\t1"]
    assert [r.line for r in pipe_through(lines, "text", "cat", "cat -n", 1).collect()] == ["     1\t", "     2\ta\t'x'", "     3\tb\t0", "     4\tb\t1"]


def _baskets(spark, base):
    rows = spark.read.parquet(f"{base}/baskets.parquet").collect()
    return [set(x for x in r["line"].split(" ") if x) for r in rows]


def test_frequent_itemsets_and_rules_by_brute_force(spark, tiny):
    bs = _baskets(spark, tiny)
    need = math.ceil(0.2 * len(bs))
    items = sorted(set().union(*bs))
    freq = {}
    level = [(i,) for i in items]
    while level:
        nxt = []
        for s in level:
            f = sum(1 for b in bs if set(s) <= b)
            if f >= need:
                freq[s] = f
                nxt += [s + (i,) for i in items if i > s[-1]]
        level = nxt
    got = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(spark, tiny).collect()}
    assert got == freq
    rules = {}
    for s, f in freq.items():
        if len(s) < 2:
            continue
        for c in s:
            ante = tuple(x for x in s if x != c)
            conf = f / freq[ante]
            if conf >= 0.8:
                rules[(ante, c)] = conf
    got_rules = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"]
                 for r in baskets.association_rules(spark, tiny).collect()}
    assert got_rules.keys() == rules.keys()
    assert all(got_rules[k] == pytest.approx(v) for k, v in rules.items())


def test_classifier_sweep_rows(spark, tiny):
    rows = pages.classifier_sweep(spark, tiny).collect()
    assert len(rows) == 26
    assert all(r["auc"] is None or 0.0 <= r["auc"] <= 1.0 for r in rows)
