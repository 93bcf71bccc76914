"""Models of a whole parameter grid fitted together, so that the data are read as often as for one.

Least squares needs only the features' second moments, from which every linear model of a grid
is solved or descended to without further passes. Logistic models are descended together, one
pass for a step of all. A deep tree holds all shallower ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Gradient descent ends when weights move by less than this share of their norm.
STILL = 1e-3


def _sums(df: DataFrame, part) -> np.ndarray:
    """Sum over tasks of the flat arrays that ``part`` makes of (features, label) blocks."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                found = part(x, batch.column(1).to_numpy())
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "v"])

    arrays = df.select(vector_to_array("vec").alias("x"), F.col("label").cast("double").alias("y"))
    rows = arrays.mapInArrow(partial, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").toArrow()
    return rows["v"].to_numpy()


def moments(df: DataFrame) -> np.ndarray:
    """Sums of products of all pairs of the columns ``vec``, 1 and ``label``, in one pass.

    They take the square of the number of features, whatever the number of rows.
    """

    def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = np.column_stack((x, np.ones(len(x)), y))
        return (z.T @ z).ravel()

    flat = _sums(df, products)
    return flat.reshape(int(len(flat) ** 0.5), -1)


def _step(weights: np.ndarray, gradient: np.ndarray, size: float, reg: float, kind: str) -> np.ndarray:
    if kind.upper() == "L1":
        moved = weights - size * gradient
        return np.sign(moved) * np.maximum(np.abs(moved) - size * reg, 0)
    return weights * (1 - size * reg) - size * gradient


def _is_still(before: np.ndarray, now: np.ndarray) -> bool:
    return np.linalg.norm(now - before) < STILL * max(np.linalg.norm(now), 1)


def _columns(sums: np.ndarray, intercept: bool) -> tuple[np.ndarray, np.ndarray]:
    """Mean products among the features and with the label; the last feature is 1 or, without intercept, 0."""
    used = sums[:-1] / sums[-2, -2]
    square, product = used[:, :-1].copy(), used[:, -1].copy()
    if not intercept:
        square[-1], square[:, -1], product[-1] = 0, 0, 0
    return square, product


def descend_linear(sums: np.ndarray, iterations: int, step: float, reg: float = 0.0, kind: str = "L2",
                   intercept: bool = False) -> np.ndarray:
    """Weights, intercept last, after gradient descent for squared error whose steps shrink with
    the root of their number."""
    square, product = _columns(sums, intercept)
    weights = np.zeros(len(product))
    with np.errstate(all="ignore"):
        for i in range(1, iterations + 1):
            before = weights
            weights = _step(weights, square @ weights - product, step / i**0.5, reg, kind)
            if i > 1 and _is_still(before, weights):
                break
    return weights


def solve_linear(sums: np.ndarray, reg: float = 0.0, kind: str = "L2", intercept: bool = False, most: int = 10_000) -> np.ndarray:
    """Weights, intercept last, of least squares with a penalty, which spares the intercept.

    As in Spark's own solver, an L2 penalty is divided by the label's standard deviation.
    """
    square, product = _columns(sums, intercept)
    spared = np.append(np.ones(len(product) - 1), 0)
    if kind.upper() != "L1" or not reg:
        n, total, squares = sums[-2, -2], sums[-2, -1], sums[-1, -1]
        deviation = max(squares / n - (total / n) ** 2, 0) ** 0.5 or 1
        return np.linalg.lstsq(square + np.diag(spared * reg / deviation), product, rcond=1e-12)[0]
    weights, slope = np.zeros(len(product)), product.copy()
    for _ in range(most):
        largest = 0.0
        for j in np.flatnonzero(square.diagonal() > 0):
            pull = slope[j] + square[j, j] * weights[j]
            now = np.sign(pull) * max(abs(pull) - reg * spared[j], 0) / square[j, j]
            if now != weights[j]:
                slope -= square[:, j] * (now - weights[j])
                largest = max(largest, abs(now - weights[j]))
                weights[j] = now
        if largest < 1e-9:
            break
    return weights


def descend_logistic(df: DataFrame, iterations: int, steps: Sequence[float], reg: float = 0.0) -> np.ndarray:
    """A row of weights for each step size, after gradient descent for logistic loss without intercept."""
    weights = None
    going = np.ones(len(steps), bool)
    for i in range(1, iterations + 1):

        def gradients(x: np.ndarray, y: np.ndarray, now: np.ndarray | None = weights) -> np.ndarray:
            with np.errstate(all="ignore"):
                now = np.zeros((len(steps), x.shape[1])) if now is None else now
                error = 1 / (1 + np.exp(-(x @ now.T))) - y[:, None]
            return np.append((error.T @ x).ravel(), len(x))

        sums = _sums(df, gradients)
        mean = (sums[:-1] / sums[-1]).reshape(len(steps), -1)
        weights = np.zeros_like(mean) if weights is None else weights
        for m in np.flatnonzero(going):
            before = weights[m].copy()
            weights[m] = _step(before, mean[m], steps[m] / i**0.5, reg, "L2")
            going[m] = i == 1 or not _is_still(before, weights[m])
        if not going.any():
            break
    return weights


def margins(df: DataFrame, weights: np.ndarray, keep: Sequence[str] = ("label",)) -> DataFrame:
    """``keep``, ``model`` (a row of ``weights``) and ``margin`` for every row and model.

    Weights with one value more than ``vec`` end in an intercept.
    """
    keep = list(keep)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            with np.errstate(all="ignore"):
                found = x @ weights[:, : x.shape[1]].T + weights[:, x.shape[1] :].sum(axis=1)
            rows = pa.array(np.repeat(np.arange(batch.num_rows), len(weights)))
            yield pa.RecordBatch.from_arrays(
                [*(c.take(rows) for c in batch.columns[1:]), pa.array(np.tile(np.arange(len(weights)), batch.num_rows)), pa.array(found.ravel())],
                [*keep, "model", "margin"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema)
    return df.select(vector_to_array("vec"), *keep).mapInArrow(score, f"{schema}, model long, margin double")


def shallower_trees(model, folder: str, depths: Sequence[int]) -> DataFrame:
    """For each leaf of a fitted tree and each smaller depth: ``leaf``, ``depth``, ``prediction`` and
    ``share`` (of class 1), as a tree of only that depth gives them.

    Splits don't depend on the levels below, so a shallower tree is the top of a deeper one. Two leaves that
    predict the same are one, as in Spark's trees. The tree is stored in ``folder`` first.
    """
    from pyspark.sql import SparkSession

    spark = SparkSession.active()
    model.write().save(folder)
    nodes = spark.read.parquet(f"{folder}/data").orderBy("id").select("leftChild", "rightChild", "prediction", "impurityStats").toArrow()
    left, right, prediction = (nodes[c].to_pylist() for c in ("leftChild", "rightChild", "prediction"))
    stats = nodes["impurityStats"].to_pylist()
    level = [0] * len(left)
    for i in range(len(left)):  # children follow their parents
        if left[i] >= 0:
            level[left[i]] = level[right[i]] = level[i] + 1
    rows = []
    for depth in depths:
        ends = [left[i] < 0 or level[i] >= depth for i in range(len(left))]
        for i in reversed(range(len(left))):
            if not ends[i]:
                a, b = left[i], right[i]
                ends[i] = ends[a] and ends[b] and prediction[a] == prediction[b]
        top = list(range(len(left)))
        leaf = 0
        for i in range(len(left)):
            if left[i] >= 0:
                for child in (left[i], right[i]):
                    top[child] = top[i] if ends[top[i]] else child
            else:
                at = top[i]
                rows.append((float(leaf), depth, prediction[at], stats[at][1] / (sum(stats[at]) or 1)))
                leaf += 1
    return spark.createDataFrame(pa.table(dict(zip(("leaf", "depth", "prediction", "share"), zip(*rows, strict=True), strict=True))))
