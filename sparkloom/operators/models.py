"""Classifiers and regressors on ``pyspark.ml``, and the parameter sweeps around them.

Examples are ``array<double>`` features turned into ML vectors on the JVM
(``array_to_vector``). Linear models fit without an intercept. Variants with an explicit step
size are descended by :mod:`sparkloom.operators.grids`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier, LinearSVC, LogisticRegression, NaiveBayes,
)
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators import grids
from sparkloom.operators.evaluate import areas_under_curves
from sparkloom.session import work_dir


def as_vectors(df: DataFrame, col: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(col))


def without_summary(model):
    """The fitted model as stored and read back, without its training summary.

    The summary holds the session, which can't be sent to tasks once the session has observed a query.
    """
    path = work_dir(SparkSession.active(), "models") + "/model"
    model.write().save(path)
    return type(model).load(path)


def _probability_of_one(col: str = "probability") -> Column:
    return vector_to_array(col)[1]


# ------------------------------------------------------------------ classification

def category_block(df: DataFrame, category: str, out: str = "cat_vec") -> DataFrame:
    """Full-width indicator block (no category dropped) for one text column."""
    idx = StringIndexer(inputCol=category, outputCol="__cat_idx", stringOrderType="alphabetAsc",
                        handleInvalid="error")
    enc = OneHotEncoder(inputCol="__cat_idx", outputCol=out, dropLast=False)
    return Pipeline(stages=[idx, enc]).fit(df).transform(df).drop("__cat_idx")


def prepare_classification(examples: DataFrame, variant: str = "raw",
                           category: str | None = None) -> DataFrame:
    """Attach the model input vector ``vec``: raw features, standardised features (zero mean,
    unit sample deviation), or standardised features followed by a category block."""
    df = as_vectors(examples, "features", "raw_vec")
    if variant == "raw":
        return df.withColumnRenamed("raw_vec", "vec")
    scaled = StandardScaler(inputCol="raw_vec", outputCol="std_vec", withMean=True,
                            withStd=True).fit(df).transform(df)
    if variant == "scaled":
        return scaled.withColumnRenamed("std_vec", "vec")
    if variant == "scaled_category":
        if category is None:
            raise ValueError("the scaled_category variant needs a category column")
        blocked = category_block(scaled, category)
        return VectorAssembler(inputCols=["std_vec", "cat_vec"], outputCol="vec") \
            .transform(blocked)
    raise ValueError(f"unknown variant {variant!r}")


def logistic_classifier(examples: DataFrame, iterations: int = 10, reg: float = 0.0,
                        variant: str = "raw", step: float | None = None,
                        category: str | None = None, keep: tuple[str, ...] = ("urlid",)):
    """Logistic regression without intercept; ``score`` is P(label = 1).

    With ``step`` the model is fitted by mini-batch gradient descent with that step size;
    otherwise by the ML solver. Returns ``(scored, model)``.
    """
    df = prepare_classification(examples, variant, category)
    if step is not None:
        return _sgd_logistic(df, iterations, step, reg, keep)
    model = without_summary(LogisticRegression(featuresCol="vec", labelCol="label", maxIter=iterations,
                                               regParam=reg, fitIntercept=False).fit(df))
    out = model.transform(df).select(*keep, "label", _probability_of_one().alias("score"))
    return out.withColumn("prediction", (F.col("score") > 0.5).cast("double")), model


def _sgd_logistic(df: DataFrame, iterations: int, step: float, reg: float,
                  keep: tuple[str, ...]):
    weights = grids.descend_logistic(df, iterations, [step], reg)
    out = grids.margins(df, weights, [*keep, "label"]).select(
        *keep, "label", (1.0 / (1.0 + F.exp(-F.col("margin")))).alias("score"))
    return out.withColumn("prediction", (F.col("score") > 0.5).cast("double")), weights[0]


def svm_classifier(examples: DataFrame, iterations: int = 10, reg: float = 0.0,
                   keep: tuple[str, ...] = ("urlid",)):
    """Linear SVM (hinge loss) without intercept; ``score`` is the signed margin."""
    df = as_vectors(examples, "features", "vec")
    model = without_summary(LinearSVC(featuresCol="vec", labelCol="label", maxIter=iterations, regParam=reg,
                                      fitIntercept=False).fit(df))
    out = model.transform(df).select(*keep, "label",
                                     vector_to_array("rawPrediction")[1].alias("score"))
    return out.withColumn("prediction", (F.col("score") > 0).cast("double")), model


def naive_bayes_classifier(examples: DataFrame, keep: tuple[str, ...] = ("urlid",)):
    """Multinomial naive Bayes with add-one smoothing on non-negative features; ties go to
    class 0. ``score`` is P(label = 1)."""
    df = as_vectors(examples, "features", "vec")
    model = NaiveBayes(featuresCol="vec", labelCol="label", smoothing=1.0,
                       modelType="multinomial").fit(df)
    out = model.transform(df).select(*keep, "label", "prediction",
                                     _probability_of_one().alias("score"))
    return out, model


def tree_classifier(examples: DataFrame, depth: int = 5, impurity: str = "entropy",
                    keep: tuple[str, ...] = ("urlid",)):
    """Decision tree; ``score`` is the leaf's share of label 1."""
    df = as_vectors(examples, "features", "vec")
    model = DecisionTreeClassifier(featuresCol="vec", labelCol="label", maxDepth=depth,
                                   impurity=impurity).fit(df)
    out = model.transform(df).select(*keep, "label", "prediction",
                                     _probability_of_one().alias("score"))
    return out, model


def classifier_sweep(examples: DataFrame, folder: str, split_col: str = "split") -> DataFrame:
    """Area under ROC as one parameter varies at a time over fixed grids.

    One row per grid point (``model, parameter, value, scored_on, auc``). The first four grids
    train and score on all examples; the last trains on the rows whose ``split_col`` is ``train``
    and scores the ``test`` rows. All step sizes are descended in the same passes, one tree gives
    all depths, and one grouped job computes all areas. ``folder`` takes the tree.
    """
    depths, steps = (1, 2, 3, 4, 5, 10, 20), (0.001, 0.01, 0.1, 1.0, 10.0)
    data = as_vectors(examples, "features", "vec")
    everyone = data.select("vec", "label")
    train, test = (data.where(F.col(split_col) == part).select("vec", "label") for part in ("train", "test"))
    scored_all = []

    def add(model, parameter, value, scored_on, scored):
        scored_all.append(scored.select(
            F.lit(model).alias("model"), F.lit(parameter).alias("parameter"),
            (value if isinstance(value, Column) else F.lit(float(value))).alias("value"),
            F.lit(scored_on).alias("scored_on"), "label", "score"))

    def logistic(parameter, value, fit_on, score_on, scored_on, **params):
        model = without_summary(LogisticRegression(featuresCol="vec", labelCol="label", fitIntercept=False,
                                                   **{"maxIter": 10, **params}).fit(fit_on))
        add("logistic", parameter, value, scored_on, model.transform(score_on)
            .select("label", _probability_of_one().alias("score")))

    for it in (1, 5, 10, 50):
        logistic("iterations", it, everyone, everyone, "train", maxIter=it)
    for reg in (0.001, 0.01, 0.1, 1.0, 10.0):
        logistic("l2", reg, everyone, everyone, "train", regParam=reg)
    for reg in (0.0, 0.001, 0.0025, 0.005, 0.01):
        logistic("l2", reg, train, test, "test", regParam=reg)
    by_step = grids.margins(everyone, grids.descend_logistic(everyone, 10, steps))
    add("logistic", "step", F.element_at(F.array(*map(F.lit, steps)), (F.col("model") + 1).cast("int")), "train",
        by_step.withColumn("score", 1.0 / (1.0 + F.exp(-F.col("margin")))))
    tree = DecisionTreeClassifier(featuresCol="vec", labelCol="label", maxDepth=max(depths), impurity="entropy", leafCol="leaf").fit(everyone)
    by_depth = tree.transform(everyone).select("label", "leaf").join(grids.shallower_trees(tree, f"{folder}/tree", depths), "leaf")
    add("tree", "depth", F.col("depth").cast("double"), "train", by_depth.withColumnRenamed("share", "score"))
    union = scored_all[0]
    for frame in scored_all[1:]:
        union = union.unionByName(frame)
    keys = ["model", "parameter", "value", "scored_on"]
    return areas_under_curves(union, "label", "score", keys) \
        .select(*keys, F.col("auc_roc").alias("auc"))


# ------------------------------------------------------------------ regression

def one_hot_features(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str],
                     out: str = "vec"):
    """Full-width indicator blocks (alphabetical codes of the decimal text, none dropped)
    for ``categorical``, then the ``numeric`` columns, as one vector. Returns
    ``(frame, fitted_pipeline)``."""
    texts = [f"__{c}_s" for c in categorical]
    staged = df.select("*", *[F.col(c).cast("string").alias(t) for c, t in zip(categorical, texts)])
    idx = StringIndexer(inputCols=texts, outputCols=[t + "_i" for t in texts],
                        stringOrderType="alphabetAsc")
    enc = OneHotEncoder(inputCols=[t + "_i" for t in texts], outputCols=[t + "_v" for t in texts],
                        dropLast=False)
    asm = VectorAssembler(inputCols=[t + "_v" for t in texts] + list(numeric), outputCol=out)
    model = Pipeline(stages=[idx, enc, asm]).fit(staged)
    frame = model.transform(staged).drop(*texts, *[t + "_i" for t in texts],
                                         *[t + "_v" for t in texts])
    return frame, model


def code_features(df: DataFrame, columns: Sequence[str], out: str = "vec") -> DataFrame:
    """Category codes and numeric columns as one continuous vector."""
    cast = df.select("*", *[F.col(c).cast("double").alias(f"__{c}_d") for c in columns])
    return VectorAssembler(inputCols=[f"__{c}_d" for c in columns], outputCol=out) \
        .transform(cast).drop(*[f"__{c}_d" for c in columns])


def fit_linear(df: DataFrame, iterations: int = 10, reg: float = 0.0, reg_type: str = "L2",
               intercept: bool = False, step: float | None = None, label: str = "label"):
    """Linear regression on ``vec``; ``step`` selects gradient descent with that step size.
    Returns ``(prediction_column_fn, model)`` where the function scores a frame."""
    if step is not None:
        weights = grids.descend_linear(grids.moments(df.withColumn("label", F.col(label))), iterations, step, reg, reg_type, intercept)

        def score(frame: DataFrame) -> DataFrame:
            products = F.zip_with(vector_to_array("vec"), F.array(*[F.lit(float(w)) for w in weights[:-1]]), lambda x, w: x * w)
            return frame.withColumn("prediction", F.aggregate(products, F.lit(float(weights[-1])), lambda a, x: a + x))
        return score, weights
    model = LinearRegression(featuresCol="vec", labelCol=label, maxIter=iterations,
                             regParam=reg, elasticNetParam=1.0 if reg_type.upper() == "L1" else 0.0,
                             fitIntercept=intercept, standardization=False).fit(df)
    return (lambda frame: model.transform(frame)), model


def fit_tree(df: DataFrame, depth: int = 5, bins: int = 32, label: str = "label"):
    model = DecisionTreeRegressor(featuresCol="vec", labelCol=label, maxDepth=depth,
                                  maxBins=bins, impurity="variance").fit(df)
    return (lambda frame: model.transform(frame)), model
