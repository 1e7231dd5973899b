"""Classification jobs over the challenge-response tables ``puf_train`` and ``puf_test``.

The label is the last column (``response``), recoded from -1/+1 to 0/1; the 128
challenge bits are the features, unscaled.  Jobs load both tables once, keep
only complete rows (the rest go to a quarantine), tune on a repeatable 10%
sample of the training rows and fit or refit on all of them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minelab.operators import classify as ops
from minelab.operators import metrics
from minelab.session import fresh_path, materialize
from minelab.sources.files import number_records
from minelab.sources.sinks import write_table
from minelab.sources.tables import CHALLENGES, read_table


def challenge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables as ``split, sample_id, label, features, valid`` rows."""
    train = ops.challenge_rows(read_table(spark, data_dir, "puf_train"), "train")
    test = ops.challenge_rows(read_table(spark, data_dir, "puf_test"), "test")
    return train.unionByName(test)


def valid_rows(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    rows = challenge_rows(spark, data_dir).where("valid")
    if split:
        rows = rows.where(F.col("split") == split)
    return rows.select("split", "sample_id", "label", "features")


def load_challenges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the valid label-and-feature rows of both tables and a quarantine of the rest."""
    out_dir = out_dir or fresh_path(spark, "load_challenges")
    rows = challenge_rows(spark, data_dir)
    write_table(rows.where(~F.col("valid")).select("sample_id", "split"), f"{out_dir}/rejected_challenges")
    return write_table(rows.where("valid").select("split", "sample_id", "label", "features"), f"{out_dir}/challenges")


def import_challenges(spark: SparkSession, train_path: str, test_path: str, out_dir: str | None = None) -> DataFrame:
    """Load challenge records from CSV files without header: 128 bits, then the label.

    ``record_id`` counts the records of a table's files in the order of their paths; it is
    even for training and odd for test records, so no two records share one.  Records
    with a missing or unreadable value go to a quarantine by their id.
    """
    out_dir = out_dir or fresh_path(spark, "import_challenges")
    columns = T.StructType([f for f in CHALLENGES.fields if f.name != "sample_id"])
    rows = None
    for odd, (split, path) in enumerate([("train", train_path), ("test", test_path)]):
        records = number_records(spark.read.schema(columns).csv(path), "record")
        records = records.select((2 * F.col("record") + odd).alias("sample_id"), *columns.names)
        part = ops.challenge_rows(records, split).withColumnRenamed("sample_id", "record_id")
        rows = part if rows is None else rows.unionByName(part)
    write_table(rows.where(~F.col("valid")).select("record_id", "split"), f"{out_dir}/rejected_challenges")
    return write_table(rows.where("valid").select("split", "record_id", "label", "features"), f"{out_dir}/challenges")


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and recoded label, over all rows (NULL label included)."""
    return challenge_rows(spark, data_dir).groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))


def sample_challenges(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """A repeatable 10% Bernoulli sample of the valid training rows."""
    return ops.sample_rows(valid_rows(spark, data_dir, "train"), fraction).select("sample_id", "label", "features")


def _fit_and_score(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    model = ops.fit(valid_rows(spark, data_dir, "train"), estimator)
    return ops.score(model, valid_rows(spark, data_dir, "test"))


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression (reg 0.001, 10 iterations, no L1) fitted on all training rows, scoring the test rows."""
    return _fit_and_score(spark, data_dir, ops.logistic_regression(0.001, 10, 0.0))


def parity_feature_accuracy(train: DataFrame, test: DataFrame) -> DataFrame:
    """How well logistic regression predicts a device from its challenge bits ('raw') and from their parity products ('parity').

    Both tables have ``sample_id, label, features``.  Returns ``features, n, positives, accuracy``: the test
    rows, those with label 1 and the part predicted right, which is NULL without training or test rows.
    """
    train, test = (materialize(rows.select("sample_id", "label", F.col("features").alias("raw"), ops.parity_products().alias("parity")))
                   for rows in (train, test))
    out = None
    for name in ("raw", "parity"):
        seen, asked = (rows.select("sample_id", "label", F.col(name).alias("features")) for rows in (train, test))
        try:
            scored = ops.score(ops.fit(seen, ops.logistic_regression(0.001, 10, 0.0)), asked)
        except ops.NoTrainingRows:
            scored = asked.withColumn("prediction", F.lit(None).cast("double"))
        row = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives"),
                         F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
        row = row.select(F.lit(name).alias("features"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multilayer perceptron 128-30-10-2 (10 l-bfgs iterations) fitted on all training rows."""
    return _fit_and_score(spark, data_dir, ops.mlp((30, 10), 10, 0.03))


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (20 trees, 16 bins, depth 7, Gini, bootstrap) fitted on all training rows."""
    return _fit_and_score(spark, data_dir, ops.random_forest(20, 16, 7))


_GRID_TYPES = {
    "reg_param": T.DoubleType(), "max_iter": T.IntegerType(), "elastic_net": T.DoubleType(),
    "step_size": T.DoubleType(), "hidden": T.StringType(),
    "num_trees": T.IntegerType(), "max_bins": T.IntegerType(), "max_depth": T.IntegerType(),
}

GRIDS = {"lr": ops.LR_GRID, "mlp": ops.MLP_GRID, "rf": ops.RF_GRID}


def tune(spark: SparkSession, data_dir: str, family: str, grid: dict | None = None) -> tuple[list[dict], list[float]]:
    """Cross-validated weighted F1 of every grid point on the tuning sample."""
    points = ops.grid_points(grid or GRIDS[family])
    sample = sample_challenges(spark, data_dir)
    return points, ops.cross_validate(sample, family, points, folds=3, metric="f1")


def _tuning_table(spark: SparkSession, points: list[dict], scores: list[float]) -> DataFrame:
    best = ops.best_index(scores)
    names = list(points[0])
    schema = T.StructType(
        [T.StructField(n, _GRID_TYPES[n]) for n in names]
        + [T.StructField("cv_f1", T.DoubleType()), T.StructField("is_best", T.BooleanType())]
    )
    rows = [tuple(p[n] for n in names) + (float(s), i == best) for i, (p, s) in enumerate(zip(points, scores))]
    return spark.createDataFrame(rows, schema)


def tune_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """27-point grid of logistic regression, 3-fold cross-validated weighted F1."""
    return _tuning_table(spark, *tune(spark, data_dir, "lr"))


def tune_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """27-point grid of the multilayer perceptron (step size is ignored by l-bfgs)."""
    return _tuning_table(spark, *tune(spark, data_dir, "mlp"))


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """27-point grid of the random forest."""
    return _tuning_table(spark, *tune(spark, data_dir, "rf"))


def evaluate(scored: DataFrame) -> dict:
    """Accuracy, AUC from the class-1 probability, and AUC of the predicted class."""
    # Both metrics are one-row aggregates.
    counts = metrics.count_metrics(scored).collect()[0]
    auc = metrics.roc_auc(scored, score="probability").collect()[0]["auc"]
    return {"accuracy": counts["accuracy"], "auc": auc, "hard_auc": counts["hard_auc"]}


def classifier_benchmark(spark: SparkSession, data_dir: str, grids: dict | None = None) -> DataFrame:
    """Tune each family on the sample, refit the winner on all training rows, time and score it.

    The families are tuned together on the same cached folds; the refits and test
    scoring run one after another so that their wall times are not inflated by
    each other.
    """
    train = valid_rows(spark, data_dir, "train")
    test = valid_rows(spark, data_dir, "test")
    points = {family: ops.grid_points((grids or GRIDS)[family]) for family in GRIDS}
    scores = ops.cross_validate_families(sample_challenges(spark, data_dir), points)
    results = []
    for family in points:
        winner = points[family][ops.best_index(scores[family])]
        start = time.perf_counter()
        model = ops.fit(train, ops.estimator_for(family, winner))
        train_s = time.perf_counter() - start
        start = time.perf_counter()
        m = evaluate(ops.score(model, test))
        test_s = time.perf_counter() - start
        results.append((family, ops.params_text(winner), m["accuracy"], m["auc"], m["hard_auc"], train_s, test_s))
    schema = "family string, params string, accuracy double, auc double, hard_auc double, train_s double, test_s double"
    return spark.createDataFrame(results, schema)


def tuned_classifier_accuracy(spark: SparkSession, data_dir: str, grids: dict | None = None) -> DataFrame:
    """Tune each family on the training sample, refit the winner on it, and score a 10% sample of the test rows."""
    train = sample_challenges(spark, data_dir)
    test = ops.sample_rows(valid_rows(spark, data_dir, "test"), 0.1)
    points = {family: ops.grid_points((grids or GRIDS)[family]) for family in GRIDS}
    scores = ops.cross_validate_families(train, points)
    results = []
    for family in points:
        best = ops.best_index(scores[family])
        scored = ops.score(ops.fit(train, ops.estimator_for(family, points[family][best])), test)
        n, accuracy = scored.agg(F.count(F.lit(1)), F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()
        results.append((family, ops.params_text(points[family][best]), float(scores[family][best]), n, accuracy))
    return spark.createDataFrame(results, "family string, params string, cv_f1 double, n bigint, accuracy double")


LABEL_COUNTS_SQL = """
SELECT split, CAST(CASE WHEN response = -1 THEN 0 ELSE response END AS INTEGER) AS label, COUNT(*) AS n
FROM (SELECT 'train' AS split, response FROM puf_train UNION ALL SELECT 'test', response FROM puf_test)
GROUP BY 1, 2
"""


def _valid_challenges_sql() -> str:
    complete = " AND ".join(f"f{i} IS NOT NULL" for i in range(128))
    feats = ", ".join(f"f{i}" for i in range(128))
    return f"""
WITH rows AS (
  SELECT 'train' AS split, * FROM puf_train UNION ALL SELECT 'test' AS split, * FROM puf_test
)
SELECT split, sample_id, CAST(CASE WHEN response = -1 THEN 0 ELSE response END AS INTEGER) AS label,
       [{feats}] AS features
FROM rows WHERE response IN (-1, 0, 1) AND {complete}
"""


LOAD_CHALLENGES_SQL = _valid_challenges_sql()

SAMPLE_CHALLENGES_SQL = f"""
SELECT sample_id, label, features FROM ({LOAD_CHALLENGES_SQL}) v
WHERE split = 'train'
  AND CAST(('0x' || substr(md5('sample|' || sample_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.1
"""


def prediction_report(predictions: DataFrame, score_col: str = "score") -> DataFrame:
    """One row ``n, accuracy, weighted_f1, auc, hard_auc`` for scored rows with ``label``/``prediction``."""
    # Both metrics are one-row aggregates.
    counts = metrics.count_metrics(predictions).collect()[0]
    auc = metrics.roc_auc(predictions, score=score_col).collect()[0]["auc"]
    row = (counts["n"], counts["accuracy"], counts["weighted_f1"], auc, counts["hard_auc"])
    schema = "n bigint, accuracy double, weighted_f1 double, auc double, hard_auc double"
    return predictions.sparkSession.createDataFrame([row], schema)
