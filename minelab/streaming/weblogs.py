"""Access-log streams: continuous ingest and running counts.

Each job reads ``access_log`` from ``data_dir`` as a stream (new files in a
table folder are new input), keeps state in ``<root>/checkpoint`` and writes
through an idempotent sink below ``root``.  ``plan_*`` functions return a
:class:`~minelab.streaming.runner.StreamPlan` that can run once over what is
available or start as a long-running query; the ``stream_*`` jobs run it once
and return the current result, so calling them again with the same ``root``
resumes the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minelab.functions.weblog import asset_name, day_of_week, log_date, log_timestamp
from minelab.operators import weblog as ops
from minelab.plans.ingest import LogStore
from minelab.session import fresh_path
from minelab.sources.sinks import EpochTable
from minelab.sources.tables import read_table_stream
from minelab.streaming.runner import StreamPlan


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return (root or fresh_path(spark, "streams", name)).rstrip("/")


def _lines(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    return read_table_stream(spark, data_dir, "access_log", max_files)


def plan_log_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                    max_files_per_trigger: int | None = None) -> StreamPlan:
    """Ingest log lines as they arrive into the typed table partitioned by date.

    Each micro-batch is one run of the log store, named after its epoch, so a
    replayed epoch is skipped.  Lines already stored by an earlier batch (a
    redelivery) are removed by an anti-join against the stored keys of the
    batch's dates only, which partition pruning keeps small.
    """
    base = _root(spark, root, "log_ingest")
    store = LogStore(spark, f"{base}/store")

    def handle(batch: DataFrame, epoch: int) -> None:
        run_id = f"epoch-{epoch:012d}"
        if run_id in store.table.commits():
            return
        batch = batch.persist()
        try:
            # The distinct dates of one micro-batch: a handful of days.
            dates = [r[0] for r in batch.select(log_date(log_timestamp("value")).alias("d"))
                     .where(F.col("d").isNotNull()).distinct().collect()]
            stored = store.table.read().where(F.col("date").isin(dates)).select("file_name", "line_no")
            stored = stored.unionByName(store.quarantine.read().select("file_name", "line_no"))
            fresh = batch.join(stored, ["file_name", "line_no"], "left_anti")
            store.load(fresh, run_id=run_id)
        finally:
            batch.unpersist()

    return StreamPlan(_lines(spark, data_dir, max_files_per_trigger), f"{base}/checkpoint", handle, "append",
                      store.table.read)


def stream_log_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the available log lines into the typed table; returns the table."""
    return plan_log_ingest(spark, data_dir, root, max_files_per_trigger).run_available()


def _count_plan(spark: SparkSession, stream: DataFrame, keys: list[str], base: str, key_types: dict,
                result) -> StreamPlan:
    """A keyed count in update mode; each epoch's changed totals go to an epoch table."""
    schema = T.StructType([T.StructField(k, key_types[k]) for k in keys] + [T.StructField("n", T.LongType())])
    sink = EpochTable(spark, f"{base}/counts", schema, keys=keys)
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return StreamPlan(counts, f"{base}/checkpoint", sink.write, "update", lambda: result(sink.latest()),
                      after=sink.compact)


def _daily(latest: DataFrame) -> DataFrame:
    return latest.select("date", day_of_week("date").cast("int").alias("day_of_week"), F.col("n").alias("requests"))


def plan_daily_request_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                              max_files_per_trigger: int | None = None, result=_daily) -> StreamPlan:
    """Requests per date kept current from the log stream; late lines count toward their own date."""
    base = _root(spark, root, "daily_counts")
    log = ops.parse_access_log(_lines(spark, data_dir, max_files_per_trigger))
    dated = log.where(F.col("date").isNotNull()).select("date")
    return _count_plan(spark, dated, ["date"], base, {"date": T.DateType()}, result)


def stream_daily_request_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests per date from the log read as a stream, with the weekday of each date."""
    return plan_daily_request_counts(spark, data_dir, root, max_files_per_trigger).run_available()


def _weekday(latest: DataFrame) -> DataFrame:
    return ops.weekday_extremes(_daily(latest)).select(
        F.col("day_of_week").cast("int"), "max_requests", "min_requests")


def plan_weekday_extremes(spark: SparkSession, data_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamPlan:
    """Busiest and quietest daily totals per weekday, from the current streamed daily totals."""
    return plan_daily_request_counts(spark, data_dir, root or fresh_path(spark, "streams", "weekday"),
                                     max_files_per_trigger, _weekday)


def stream_weekday_extremes(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Busiest and quietest daily totals per weekday, kept current as log lines stream in."""
    return plan_weekday_extremes(spark, data_dir, root, max_files_per_trigger).run_available()


def plan_video_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamPlan:
    """Running requests per video file name."""
    base = _root(spark, root, "video_counts")
    log = ops.parse_access_log(_lines(spark, data_dir, max_files_per_trigger))
    names = log.select(asset_name("request", ".mpg").alias("name")).where(F.col("name").isNotNull())
    return _count_plan(spark, names, ["name"], base, {"name": T.StringType()},
                       lambda latest: latest.select("name", F.col("n").alias("requests")))


def stream_video_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running requests per video file name as log lines stream in."""
    return plan_video_counts(spark, data_dir, root, max_files_per_trigger).run_available()


WINDOWS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("requests", T.LongType()),
])


def plan_hourly_traffic(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None, lateness: str = "6 hours") -> StreamPlan:
    """Requests per one-hour event-time window, emitted once each window closes.

    A window closes when the watermark (latest request time seen minus
    ``lateness``) passes its end; lines later than that are dropped by the
    watermark, and windows still open when the input ends are not emitted yet.
    """
    base = _root(spark, root, "hourly_traffic")
    log = ops.parse_access_log(_lines(spark, data_dir, max_files_per_trigger)).where(F.col("ts").isNotNull())
    # Watermarks need an instant: read the wall-clock time as UTC, which has no
    # shifts, so each one-hour window is exactly one local clock hour.
    ts = F.col("ts")
    event = F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                             F.second(ts), F.lit("UTC"))
    windowed = (
        log.select(event.alias("event"), (ts - F.make_dt_interval(mins=F.minute(ts), secs=F.second(ts))).alias("hour_start"))
        .withWatermark("event", lateness)
        .groupBy(F.window("event", "1 hour").alias("w"), "hour_start")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("hour_start").alias("window_start"),
                (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                "requests")
    )
    sink = EpochTable(spark, f"{base}/windows", WINDOWS)
    return StreamPlan(windowed, f"{base}/checkpoint", sink.write, "append",
                      lambda: sink.read_all().drop("epoch"), close_windows=True)


def stream_hourly_traffic(spark: SparkSession, data_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None, lateness: str = "6 hours") -> DataFrame:
    """Hourly request counts in event-time windows with a watermark, as closed so far."""
    return plan_hourly_traffic(spark, data_dir, root, max_files_per_trigger, lateness).run_available()
