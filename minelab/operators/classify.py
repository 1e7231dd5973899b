"""Classification operators: label recoding, repeatable samples, learners, tuning.

Records carry 128 challenge bits.  They are packed once into an ``array<int>``
column (a narrow row keeps whole-stage code generation on) and turned into an
ML vector with ``array_to_vector`` right before fitting.  Learners are Spark ML
estimators; tuning uses a hash-based fold column, so fold membership does not
depend on partitioning, and fits grid points in parallel.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minelab.functions.hashing import hash_bucket, hash_unit

#: Seed of every learner and split, so reruns give the same models.
SEED = 123
#: Salts of the tuning sample and of the cross-validation folds (independent draws).
SAMPLE_SALT = "sample"
CV_FOLD_SALT = "cv-fold"


def recode_label(col: Column | str = "response") -> Column:
    """-1 becomes 0; other values, and NULL, pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == -1, F.lit(0)).otherwise(c).cast("int")


def designate_label(df: DataFrame, label_col: str | None = None) -> tuple[str, list[str]]:
    """The label column (the last one unless named) and the feature columns (all others but ids)."""
    cols = [c for c in df.columns if c not in ("sample_id", "split")]
    label = label_col or cols[-1]
    return label, [c for c in cols if c != label]


def challenge_rows(df: DataFrame, split: str, label_col: str | None = None) -> DataFrame:
    """``split, sample_id, label, features, valid`` for one table of challenge-response records.

    ``valid`` holds when the label is -1, 0 or 1 and no feature is NULL.
    """
    label, features = designate_label(df, label_col)
    feats = F.array(*[F.col(c).cast("int") for c in features])
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    valid = F.col(label).isin(-1, 0, 1) & complete
    return df.select(
        F.lit(split).alias("split"),
        "sample_id",
        recode_label(label).alias("label"),
        feats.alias("features"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def sample_rows(df: DataFrame, fraction: float = 0.1, key: str = "sample_id", salt: str = SAMPLE_SALT) -> DataFrame:
    """Bernoulli sample without replacement, repeatable: a row is in when hash(key) < fraction."""
    return df.where(hash_unit(salt, key) < F.lit(fraction))


def with_vector(df: DataFrame, features: str = "features", out: str = "vec") -> DataFrame:
    """Add an ML vector of the feature array (unscaled)."""
    return df.withColumn(out, array_to_vector(F.col(features).cast("array<double>")))


def class_one_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col)).getItem(1)


def parity_products(features: Column | str = "features") -> Column:
    """For each place of an array of -1 and +1, the product of its values from there to the end.

    The delay of an arbiter device is linear in these products, but not in the bits themselves.
    """
    @F.pandas_udf("array<int>")
    def products(rows: pd.Series) -> pd.Series:
        return rows.map(lambda bits: np.cumprod(bits[::-1])[::-1], na_action="ignore")

    return products(features)


# --- learners -------------------------------------------------------------------

def logistic_regression(reg_param: float = 0.001, max_iter: int = 10, elastic_net: float = 0.0,
                        threshold: float = 0.5) -> LogisticRegression:
    return LogisticRegression(featuresCol="vec", labelCol="label", regParam=reg_param, maxIter=max_iter,
                              elasticNetParam=elastic_net, threshold=threshold, family="binomial")


def mlp(hidden: Sequence[int] = (30, 10), max_iter: int = 10, step_size: float = 0.03,
        n_inputs: int = 128, solver: str = "l-bfgs") -> MultilayerPerceptronClassifier:
    layers = [n_inputs, *hidden, 2]
    return MultilayerPerceptronClassifier(featuresCol="vec", labelCol="label", layers=layers, maxIter=max_iter,
                                          stepSize=step_size, solver=solver, seed=SEED)


def random_forest(num_trees: int = 20, max_bins: int = 16, max_depth: int = 7) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="vec", labelCol="label", numTrees=num_trees, maxBins=max_bins,
                                  maxDepth=max_depth, impurity="gini", bootstrap=True, seed=SEED)


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "vec") -> DataFrame:
    """Pack numeric columns, in order and unscaled, into one ML vector; a NULL is an error."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def classifier_pipeline(cols: Sequence[str], estimator) -> Pipeline:
    """Assembler and learner chained into one estimator, for tables with one column per feature."""
    return Pipeline(stages=[VectorAssembler(inputCols=list(cols), outputCol="vec", handleInvalid="error"), estimator])


class NoTrainingRows(ValueError):
    """Raised when every candidate training row misses its label or a feature."""


def _require_rows(train: DataFrame) -> None:
    if train.limit(1).count() == 0:
        raise NoTrainingRows("no complete training rows: every row misses its label or a feature")


def fit(train: DataFrame, estimator) -> PipelineModel:
    """Fit ``estimator`` on ``train`` rows (label and feature array), as a one-stage pipeline."""
    _require_rows(train)
    return Pipeline(stages=[estimator]).fit(with_vector(train.select("label", "features")))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``sample_id, label, probability`` (of class 1) and ``prediction`` (1.0 when it is the likelier class)."""
    scored = model.transform(with_vector(rows))
    p1 = class_one_probability("probability")
    return scored.select(
        "sample_id", "label", p1.alias("probability"), F.col("prediction").cast("double").alias("prediction")
    )


# --- tuning ---------------------------------------------------------------------

def grid_points(axes: dict[str, Sequence]) -> list[dict]:
    """Cartesian grid in the order the axes are given."""
    names = list(axes)
    return [dict(zip(names, values)) for values in itertools.product(*[axes[n] for n in names])]


LR_GRID = {"reg_param": [0.1, 0.01, 0.001], "max_iter": [10, 20, 30], "elastic_net": [0.0, 0.5, 1.0]}
MLP_GRID = {"step_size": [0.03, 0.3, 0.09], "max_iter": [10, 15, 20], "hidden": ["20,5", "30,10", "15,3"]}
RF_GRID = {"num_trees": [20, 30, 40], "max_bins": [16, 32, 48], "max_depth": [3, 5, 7]}


def estimator_for(family: str, point: dict):
    if family == "lr":
        return logistic_regression(point["reg_param"], point["max_iter"], point["elastic_net"])
    if family == "mlp":
        hidden = [int(h) for h in str(point["hidden"]).split(",")]
        return mlp(hidden, point["max_iter"], point["step_size"])
    if family == "rf":
        return random_forest(point["num_trees"], point["max_bins"], point["max_depth"])
    raise ValueError(family)


def _spread(train: DataFrame) -> float:
    """At most so many different values has any feature, by the range of all of them; infinite unless they are integers."""
    if train.schema["features"].dataType.simpleString() not in ("array<int>", "array<bigint>"):
        return float("inf")
    low, high = train.agg(F.min(F.array_min("features")), F.max(F.array_max("features"))).first()
    return float("inf") if low is None else high - low + 1


def _inert(family: str, point: dict, spread: float = float("inf")) -> dict:
    """The grid point with axes the learner ignores removed.

    l-bfgs ignores the step size.  A forest splits between all values of a feature if it has a bin for
    each; up to 100 bins it looks for them in the same rows, so more bins give the same trees.
    """
    if family == "mlp":
        return {k: v for k, v in point.items() if k != "step_size"}
    if family == "rf" and spread <= point["max_bins"] <= 100:
        return {k: v for k, v in point.items() if k != "max_bins"}
    return point


def cross_validate_families(train: DataFrame, grids: dict[str, list[dict]], folds: int = 3, metric: str = "f1",
                            parallelism: int | None = None) -> dict[str, list[float]]:
    """Per family, the mean ``metric`` over ``folds`` hash folds for each of its grid points, in grid order.

    A fold is cached once for all families.  Their grid points are fitted
    ``parallelism`` at a time (default: the cluster's default parallelism, at most 24),
    since a fit on a small sample leaves most cores idle.  Points that differ only in an
    axis the learner ignores are fitted once.
    """
    if parallelism is None:
        parallelism = max(1, min(24, 3 * train.sparkSession.sparkContext.defaultParallelism))
    _require_rows(train)
    data = with_vector(train.select("sample_id", "label", "features"))
    data = data.select("label", "vec", hash_bucket(CV_FOLD_SALT, folds, "sample_id").alias("fold")).persist()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=metric)
    spread = _spread(train) if "rf" in grids else float("inf")
    points: list[tuple[str, dict]] = []
    for family, grid in grids.items():
        for point in grid:
            if (family, _inert(family, point, spread)) not in points:
                points.append((family, _inert(family, point, spread)))
    totals = [0.0] * len(points)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for fold in range(folds):
            learn, check = data.where(F.col("fold") != fold).persist(), data.where(F.col("fold") == fold).persist()

            def measure(task: tuple[str, dict]) -> float:
                family, point = task
                full = next(p for p in grids[family] if _inert(family, p, spread) == point)
                return evaluator.evaluate(estimator_for(family, full).fit(learn).transform(check))

            totals = [total + found for total, found in zip(totals, pool.map(measure, points))]
            learn.unpersist()
            check.unpersist()
    data.unpersist()
    return {family: [totals[points.index((family, _inert(family, p, spread)))] / folds for p in grid] for family, grid in grids.items()}


def cross_validate(train: DataFrame, family: str, grid: list[dict], folds: int = 3, metric: str = "f1",
                   parallelism: int | None = None) -> list[float]:
    """:func:`cross_validate_families` for one family."""
    return cross_validate_families(train, {family: grid}, folds, metric, parallelism)[family]


def best_index(metrics: Sequence[float]) -> int:
    """Index of the greatest metric; the first one on ties."""
    best = 0
    for i, m in enumerate(metrics):
        if m > metrics[best]:
            best = i
    return best


def params_text(point: dict) -> str:
    return ", ".join(f"{k}={v}" for k, v in point.items())


__all__ = [
    "SEED",
    "recode_label",
    "designate_label",
    "challenge_rows",
    "sample_rows",
    "with_vector",
    "assemble_features",
    "classifier_pipeline",
    "logistic_regression",
    "mlp",
    "random_forest",
    "NoTrainingRows",
    "fit",
    "score",
    "grid_points",
    "estimator_for",
    "LR_GRID",
    "MLP_GRID",
    "RF_GRID",
    "cross_validate_families",
    "cross_validate",
    "best_index",
    "params_text",
]
