"""Models fitted together against models fitted one by one."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import functions as F

from sparkloom.operators import features, grids, models
from sparkloom.plans import rentals
from sparkloom.session import work_dir


@pytest.fixture(scope="module")
def hours(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 5)).round(2)
    y = x @ [3, -2, 0, 0.5, 1] + 4 + rng.normal(size=400)
    rows = [(*a, float(b)) for a, b in zip(x.tolist(), y, strict=True)]
    frame = spark.createDataFrame(rows, "a double, b double, c double, d double, e double, label double")
    return models.code_features(frame, list("abcde")).repartition(3).cache()


@pytest.mark.parametrize(("reg", "kind", "intercept"), [(0, "L2", False), (0, "L2", True), (0.7, "L2", True), (0.7, "L1", False), (0.7, "L1", True)])
def test_solved_models_are_those_of_single_fits(hours, reg, kind, intercept):
    single = LinearRegression(featuresCol="vec", regParam=reg, elasticNetParam=float(kind == "L1"), fitIntercept=intercept,
                              standardization=False, maxIter=500, tol=1e-10).fit(hours)
    found = grids.solve_linear(grids.moments(hours), reg, kind, intercept)
    assert found == pytest.approx([*single.coefficients, single.intercept], abs=1e-3)


def test_descent_steps(hours):
    rows = hours.select(vector_to_array("vec"), "label").collect()
    x, y = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    weights = np.zeros(5)
    for i in range(1, 8):
        weights = weights - 0.1 / i**0.5 * (x.T @ (x @ weights - y)) / len(y)
    assert grids.descend_linear(grids.moments(hours), 7, 0.1) == pytest.approx([*weights, 0])
    binary = hours.withColumn("label", (F.col("label") > 4).cast("double"))
    both = np.zeros((2, 5))
    for i in range(1, 4):
        for m, step in enumerate((0.1, 1.0)):
            both[m] -= step / i**0.5 * (x.T @ (1 / (1 + np.exp(-x @ both[m])) - (y > 4))) / len(y)
    assert grids.descend_logistic(binary, 3, (0.1, 1.0)) == pytest.approx(both)


def test_a_deep_tree_holds_the_shallower_ones(spark, hours, small):
    pages = features.clean_page_features(spark.read.parquet(f"{small}/page_features.parquet"))
    for kind, data, value in ((DecisionTreeRegressor, hours, F.col("prediction")),
                              (DecisionTreeClassifier, models.as_vectors(pages, "features", "vec"), vector_to_array("probability")[1])
                              if pages.count() else ()):
        data = data.withColumn("row", F.xxhash64(vector_to_array("vec"), "label"))
        deep = kind(featuresCol="vec", labelCol="label", maxDepth=12, leafCol="leaf").fit(data)
        tops = grids.shallower_trees(deep, f"{work_dir(spark, 'test')}/tree", [1, 3, 6, 12])
        found = deep.transform(data).select("row", "leaf").join(tops, "leaf")
        for depth in (1, 3, 6, 12):
            single = kind(featuresCol="vec", labelCol="label", maxDepth=depth).fit(data).transform(data)
            want = sorted(map(tuple, single.select("row", value).collect()))
            column = "prediction" if kind is DecisionTreeRegressor else "share"
            assert np.allclose(sorted(map(tuple, found.where(F.col("depth") == depth).select("row", column).collect())), want)


def test_regressor_sweep(spark, tiny):
    rows = {(r.model, r.parameter, r.value): r.rmsle for r in rentals.regressor_sweep(spark, tiny).collect()}
    assert len(rows) == 41
    hours = rentals._hours(spark, tiny)
    split = rentals.rental_holdout_split(spark, tiny)
    frame = models.one_hot_features(hours, rentals.ops.CATEGORICAL, rentals.ops.NUMERIC)[0].join(split, "instant")
    codes = models.code_features(hours, rentals.ALL_CODES).join(split, "instant")
    for key, data, fit in ((("linear", "l2", 1.0), frame, lambda d: models.fit_linear(d, reg=1.0)),
                           (("linear", "step", 0.1), frame, lambda d: models.fit_linear(d, step=0.1)),
                           (("tree", "depth", 3.0), codes, lambda d: models.fit_tree(d, 3))):
        scored = fit(data.where("split = 'train'"))[0](data.where("split = 'test'"))
        assert rows[key] == pytest.approx(rentals.evaluate.regression_errors(scored).first()["rmsle"], rel=1e-6)
