"""Work folders live below the session's checkpoint folder; checkpoints are reliable."""

from __future__ import annotations

from minelab import session


def test_work_paths_below_checkpoint_dir(spark):
    base = spark.sparkContext.getCheckpointDir()
    assert base
    assert session.shared_dir(spark) == base.rstrip("/")
    a = session.fresh_path(spark, "x")
    b = session.fresh_path(spark, "x")
    assert a.startswith(base.rstrip("/") + "/minelab/x/") and a != b


def test_materialize_is_a_reliable_checkpoint(spark):
    df = session.materialize(spark.range(10))
    assert df.count() == 10
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan" not in plan and "Scan ExistingRDD" in plan
