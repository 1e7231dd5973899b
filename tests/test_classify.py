"""Classification jobs: loading and sampling against DuckDB, metrics against Spark's
evaluators and brute force, learners on the planted signal."""

from __future__ import annotations

import itertools

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from minelab.operators import classify as ops
from minelab.operators import metrics
from minelab.plans import classify as jobs

from support import assert_same_rows, duck, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", [
    ("label_counts", jobs.label_counts, jobs.LABEL_COUNTS_SQL),
    ("load_challenges", jobs.load_challenges, jobs.LOAD_CHALLENGES_SQL),
    ("sample_challenges", jobs.sample_challenges, jobs.SAMPLE_CHALLENGES_SQL),
])
def test_job_matches_sql(spark, folder, name, job, sql):
    d = sf_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_sample_bounds(spark):
    d = sf_dir("sf0.1")
    n = jobs.valid_rows(spark, d, "train").count()
    s = jobs.sample_challenges(spark, d)
    size = s.count()
    assert abs(size - 0.1 * n) <= 4 * (0.09 * n) ** 0.5
    again = jobs.sample_challenges(spark, d).repartition(5)
    assert sorted(r[0] for r in s.select("sample_id").collect()) == sorted(r[0] for r in again.select("sample_id").collect())


def _brute_auc(rows):
    pos = [s for lab, s in rows if lab == 1]
    neg = [s for lab, s in rows if lab == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_metrics_match_brute_force_and_spark(spark):
    # Made-up scores with many ties and both classes.
    rows = [(i % 2 if i % 7 else 1 - i % 2, float((i * 37) % 11) / 3.0) for i in range(300)]
    df = spark.createDataFrame(rows, "label int, score double").withColumn(
        "prediction", (F.col("score") > 1.5).cast("double"))
    auc = metrics.roc_auc(df.repartition(4), score="score").collect()[0]["auc"]
    assert auc == pytest.approx(_brute_auc(rows), abs=1e-12)
    spark_auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(
        df.withColumn("label", F.col("label").cast("double")))
    assert auc == pytest.approx(spark_auc, abs=1e-9)
    c = metrics.count_metrics(df).collect()[0]
    for name in ("accuracy", "f1"):
        want = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=name).evaluate(
            df.withColumn("label", F.col("label").cast("double")))
        assert c["accuracy" if name == "accuracy" else "weighted_f1"] == pytest.approx(want, abs=1e-9)
    hard = metrics.roc_auc(df, score="prediction").collect()[0]["auc"]
    assert c["hard_auc"] == pytest.approx(hard, abs=1e-12)


def test_confusion_has_all_cells(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 1.0)], "label int, prediction double")
    got = sorted(tuple(r) for r in metrics.confusion_counts(df).collect())
    assert got == [(0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 2)]


@pytest.mark.parametrize("job,floor", [
    (jobs.fit_logistic_regression, 0.72), (jobs.fit_mlp, 0.6), (jobs.fit_random_forest, 0.55)])
def test_learners_beat_chance(spark, job, floor):
    d = sf_dir("sf0.1")
    out = job(spark, d)
    rows = out.collect()
    assert len(rows) == jobs.valid_rows(spark, d, "test").count()
    acc = sum(1 for r in rows if r["prediction"] == r["label"]) / len(rows)
    assert acc > floor
    assert all((r["prediction"] == 1.0) == (r["probability"] > 0.5) for r in rows)


def test_tuning_small_grid(spark):
    d = sf_dir("sf0.01")
    points, scores = jobs.tune(spark, d, "lr", {"reg_param": [0.1, 0.001], "max_iter": [10], "elastic_net": [0.0]})
    assert len(scores) == 2 and all(0.0 <= s <= 1.0 for s in scores)
    points, scores = jobs.tune(spark, d, "mlp", {"step_size": [0.03, 0.3], "max_iter": [10], "hidden": ["15,3"]})
    assert scores[0] == scores[1]


SMALL_GRIDS = {
    "lr": {"reg_param": [0.1, 0.001], "max_iter": [10], "elastic_net": [0.0]},
    "mlp": {"step_size": [0.03, 0.3], "max_iter": [5], "hidden": ["5,3"]},
    "rf": {"num_trees": [3], "max_bins": [16], "max_depth": [2, 3]},
}


def test_forests_that_differ_only_in_spare_bins_are_fitted_once(spark, monkeypatch):
    sample = jobs.sample_challenges(spark, sf_dir("sf0.1")).limit(300).persist()
    grid = ops.grid_points({"num_trees": [2], "max_bins": [16, 32], "max_depth": [3]})
    few, more = (ops.fit(sample, ops.estimator_for("rf", point)).stages[0].toDebugString.split("\n", 1)[1] for point in grid)
    assert few == more
    made, make = [], ops.estimator_for
    monkeypatch.setattr(ops, "estimator_for", lambda family, point: made.append(point) or make(family, point))
    scores = ops.cross_validate(sample, "rf", grid)
    assert len(made) == 3 and scores[0] == scores[1]
    wide = sample.withColumn("features", F.transform("features", lambda x: x * F.col("sample_id").cast("int")))
    ops.cross_validate(wide, "rf", grid)
    assert len(made) == 9
    sample.unpersist()


def test_benchmark_and_tuned_accuracy(spark):
    d = sf_dir("sf0.01")
    test_rows = jobs.valid_rows(spark, d, "test").count()
    tuned = {r.family: r for r in jobs.tuned_classifier_accuracy(spark, d, SMALL_GRIDS).collect()}
    benchmark = {r.family: r for r in jobs.classifier_benchmark(spark, d, SMALL_GRIDS).collect()}
    assert set(tuned) == set(benchmark) == set(SMALL_GRIDS)
    for family, grid in SMALL_GRIDS.items():
        points, scores = jobs.tune(spark, d, family, grid)
        winner = ops.params_text(points[ops.best_index(scores)])
        assert tuned[family].params == benchmark[family].params == winner
        assert tuned[family].cv_f1 == pytest.approx(max(scores), abs=1e-9)
        assert abs(tuned[family].n - 0.1 * test_rows) <= 4 * (0.09 * test_rows) ** 0.5
        assert 0 <= tuned[family].accuracy <= 1 and 0 <= benchmark[family].auc <= 1
    table = jobs._tuning_table(spark, *jobs.tune(spark, d, "lr", SMALL_GRIDS["lr"])).collect()
    assert [r.is_best for r in table].count(True) == 1 and max(table, key=lambda r: r.cv_f1).is_best


def test_no_complete_rows_is_a_clear_error(spark):
    # Every odd challenge row misses a feature, so there is nothing to train on.
    with pytest.raises(ops.NoTrainingRows):
        jobs.fit_logistic_regression(spark, sf_dir("odd"))
