"""Scoring challenge records as they arrive, with a model trained beforehand."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minelab.operators import classify as ops
from minelab.plans.classify import valid_rows
from minelab.session import exists, fresh_path, write_marker
from minelab.sources.sinks import EpochTable
from minelab.sources.tables import read_table_stream
from minelab.streaming.runner import StreamPlan

SCORED = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
])
REJECTED = T.StructType([T.StructField("sample_id", T.LongType()), T.StructField("split", T.StringType())])


def train_model(spark: SparkSession, data_dir: str, path: str) -> PipelineModel:
    """Fit logistic regression (reg 0.001, 10 iterations) on the valid training rows and save it once."""
    if not exists(spark, f"{path}/_SAVED"):
        model = ops.fit(valid_rows(spark, data_dir, "train"), ops.logistic_regression(0.001, 10, 0.0))
        model.write().overwrite().save(path)
        write_marker(spark, f"{path}/_SAVED")
    return PipelineModel.load(path)


def plan_classifier_scoring(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> StreamPlan:
    """Validate and score ``puf_test`` records as a stream; each record is scored once.

    The model is loaded once from its saved folder.  Each epoch's scored rows
    replace that epoch's folder, so a replayed epoch cannot double them, and
    reading keeps one row per sample id.
    """
    base = (root or fresh_path(spark, "streams", "classifier_scoring")).rstrip("/")
    model = train_model(spark, data_dir, f"{base}/model")
    scored = EpochTable(spark, f"{base}/scored", SCORED, keys=["sample_id"])
    rejected = EpochTable(spark, f"{base}/rejected", REJECTED)

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = ops.challenge_rows(batch, "test").persist()
        try:
            scored.write(ops.score(model, rows.where("valid")), epoch)
            rejected.write(rows.where(~F.col("valid")).select("sample_id", "split"), epoch)
        finally:
            rows.unpersist()

    stream = read_table_stream(spark, data_dir, "puf_test", max_files_per_trigger)
    return StreamPlan(stream, f"{base}/checkpoint", handle, "append", scored.latest, after=scored.compact)


def stream_classifier_scoring(spark: SparkSession, data_dir: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the available challenge records with a model trained beforehand."""
    return plan_classifier_scoring(spark, data_dir, root, max_files_per_trigger).run_available()
