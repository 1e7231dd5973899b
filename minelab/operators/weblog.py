"""DataFrame operators over raw and parsed access-log lines.

``parse_access_log`` is one projection of the column functions in
:mod:`minelab.functions.weblog`; everything else aggregates its output.  The
aggregations are hash aggregations with a partial (map-side) step, so a host or
a file that sends a third of all lines is pre-counted inside each task before
anything is shuffled; what crosses the network is one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minelab.functions import weblog as W
from minelab.operators.ranking import top_and_bottom, top_k

PARSED_COLUMNS = ["file_name", "line_no", "host", "ts", "date", "request", "status", "bytes"]


def parse_access_log(lines: DataFrame, line_col: str = "value", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One typed row per raw line: ``host, ts, date, request, status, bytes``.

    Fields fail independently to NULL and no line is dropped.  ``keep`` lists
    input columns copied through (file name and line number by default).
    """
    line = F.col(line_col)
    ts = W.log_timestamp(line)
    return lines.select(
        *[c for c in keep if c in lines.columns],
        W.log_host(line).alias("host"),
        ts.alias("ts"),
        W.log_date(ts).alias("date"),
        W.log_request(line).alias("request"),
        W.log_status(line).alias("status"),
        W.log_bytes(line).alias("bytes"),
    )


def daily_request_counts(log: DataFrame) -> DataFrame:
    """Requests per calendar date with its weekday; undated rows are left out, empty days absent."""
    counts = log.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("requests"))
    return counts.select("date", W.day_of_week("date").alias("day_of_week"), "requests")


def weekday_extremes(daily: DataFrame) -> DataFrame:
    """Largest and smallest daily total per weekday, from :func:`daily_request_counts` rows."""
    return daily.groupBy("day_of_week").agg(
        F.max("requests").alias("max_requests"), F.min("requests").alias("min_requests")
    )


def asset_counts(log: DataFrame, extension: str = ".mpg") -> DataFrame:
    """Requests per file name with ``extension``, any method or status, directories ignored."""
    named = log.select(W.asset_name("request", extension).alias("name")).where(F.col("name").isNotNull())
    return named.groupBy("name").agg(F.count(F.lit(1)).alias("requests"))


def asset_popularity(log: DataFrame, extension: str = ".mpg", k: int = 12) -> DataFrame:
    """The k most ('top') and k least ('bottom') requested names, ties by name ascending.

    The counts are computed once and both ends are taken from them.
    """
    counts = asset_counts(log, extension)
    return top_and_bottom(counts, "requests", k, ["name"]).select("side", "rank", "name", "requests")


def host_visits(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each host's requests as visits: a new one begins after more than ``gap_minutes`` without a request.

    Requests of the same second are added up first, so no day of a host has more than
    86,400 rows, however busy it is.  Visits are found within each day, and those that
    go on past midnight are joined afterwards, when a day has few rows left.
    """
    seconds = log.where(F.col("host").isNotNull() & F.col("ts").isNotNull()).groupBy("host", "ts").agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes_total"))
    pieces = seconds.select("host", F.to_date("ts").alias("day"), F.col("ts").alias("visit_start"), F.col("ts").alias("visit_end"),
                            "requests", "bytes_total")
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    for keys in (["host", "day"], ["host"]):
        in_order = Window.partitionBy(*keys).orderBy("visit_start")
        begins = F.coalesce(F.col("visit_start") - F.lag("visit_end").over(in_order) > gap, F.lit(True))
        pieces = pieces.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_order))
        pieces = pieces.groupBy(*keys, "visit").agg(
            F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("requests").alias("requests"),
            F.sum("bytes_total").alias("bytes_total"))
    return pieces.select("host", "visit_start", "visit_end", "requests", "bytes_total")


#: Where a visit comes from before its first file, and goes to after its last.  Paths begin with a slash.
VISIT_START, VISIT_END = "(start)", "(end)"


def visit_flow(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often each path directly follows another within a visit: ``from_path, to_path, steps``.

    Visits are those of :func:`host_visits`, over requests for a path only; requests of
    the same second are in the order of file and line.  A visit also takes a step from
    ``(start)`` to its first path and one from its last path to ``(end)``.  Copies of a
    line count once.

    Requests are put in order within each minute of a host, so a busy host is spread
    over many tasks; then the last request of each minute meets the first of the next one.
    """
    path = F.substring_index(W.request_target("request"), "?", 1)
    lines = log.select("host", "ts", "file_name", "line_no", path.alias("path")).where(
        F.col("host").isNotNull() & F.col("ts").isNotNull() & F.col("path").startswith("/"))
    lines = lines.withColumn("minute", F.col("ts") - F.make_dt_interval(secs=F.second("ts")))
    in_order = Window.partitionBy("host", "minute").orderBy("ts", "file_name", "line_no")
    line = F.struct("ts", "file_name", "line_no", "path")
    lines = lines.withColumn("before", F.lag(line).over(in_order)).withColumn("is_last", F.lead("path").over(in_order).isNull())
    # Copies of a line follow each other.
    copied = (F.col("before.file_name") == F.col("file_name")) & (F.col("before.line_no") == F.col("line_no"))
    inside = lines.where(F.col("before").isNotNull() & ~copied).select(
        F.col("before.ts").alias("from_ts"), F.col("before.path").alias("from_path"), F.col("ts").alias("to_ts"), F.col("path").alias("to_path"))

    ends = lines.where(F.col("before").isNull() | F.col("is_last")).groupBy("host", "minute").agg(
        F.max(F.when(F.col("before").isNull(), F.struct("ts", "path"))).alias("first"),
        F.max(F.when(F.col("is_last"), F.struct("ts", "path"))).alias("last"))
    by_minute = Window.partitionBy("host").orderBy("minute")
    ends = ends.withColumn("before", F.lag("last").over(by_minute)).withColumn("is_last", F.lead("minute").over(by_minute).isNull())
    nothing = F.lit(None).cast("struct<ts:timestamp_ntz,path:string>")
    across = ends.select(F.explode(F.when(F.col("is_last"), F.array(F.struct("before", F.col("first").alias("after")), F.struct(
        F.col("last").alias("before"), nothing.alias("after")))).otherwise(F.array(F.struct("before", F.col("first").alias("after"))))).alias("s"))
    across = across.select("s.before.ts", "s.before.path", "s.after.ts", "s.after.path").toDF(*inside.columns)

    goes_on = F.coalesce(F.col("to_ts") - F.col("from_ts") <= F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(False))
    steps = inside.unionByName(across).groupBy("from_path", "to_path", goes_on.alias("goes_on")).agg(F.count(F.lit(1)).alias("steps"))

    def step(a: F.Column, b: F.Column) -> F.Column:
        return F.struct(a.alias("a"), b.alias("b"))

    a, b = F.col("from_path"), F.col("to_path")
    taken = F.when(F.col("goes_on"), F.array(step(a, b))).otherwise(F.array(step(a, F.lit(VISIT_END)), step(F.lit(VISIT_START), b)))
    steps = steps.select("steps", F.explode(taken).alias("s")).select("s.*", "steps").toDF("from_path", "to_path", "steps")
    return steps.where("from_path is not null and to_path is not null").groupBy("from_path", "to_path").agg(F.sum("steps").alias("steps"))


def status_code_counts(log: DataFrame) -> DataFrame:
    """Requests per status code; NULL status is one group."""
    return log.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def daily_bytes(log: DataFrame) -> DataFrame:
    """Requests, bytes served and rows without a byte count, per date."""
    return (
        log.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes_total"),
            F.count_if(F.col("bytes").isNull()).alias("no_bytes"),
        )
    )


def hourly_request_counts(log: DataFrame) -> DataFrame:
    """Requests per (date, local hour)."""
    return (
        log.where(F.col("ts").isNotNull())
        .groupBy("date", F.hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def weekday_hourly_profile(log: DataFrame) -> DataFrame:
    """Mean requests per (weekday, hour) over the dates falling on that weekday.

    Hours without requests on a date count as zero for that date, so the mean
    is the hour's requests divided by the number of dates of that weekday
    present in the log.
    """
    hourly = hourly_request_counts(log)
    dates = hourly.select("date").distinct().groupBy(W.day_of_week("date").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("dates"))
    totals = hourly.groupBy(W.day_of_week("date").alias("day_of_week"), "hour").agg(
        F.sum("requests").alias("requests"))
    return totals.join(dates, "day_of_week").select(
        F.col("day_of_week").cast("int"), F.col("hour").cast("int"), "dates", "requests",
        (F.col("requests") / F.col("dates")).alias("mean_requests"))


def host_counts(log: DataFrame) -> DataFrame:
    return log.where(F.col("host").isNotNull()).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))


def top_hosts(log: DataFrame, k: int = 12) -> DataFrame:
    """The k hosts with most requests, ties by host ascending."""
    return top_k(host_counts(log), "requests", k, ["host"]).select("rank", "host", "requests")


def distinct_hosts_per_day(log: DataFrame) -> DataFrame:
    """Exact number of distinct host texts per date.

    Planned as two aggregations, (date, host) then date, so the partial step
    removes repeats of a busy host before the shuffle.
    """
    dated = log.where(F.col("date").isNotNull() & F.col("host").isNotNull())
    return dated.groupBy("date").agg(F.countDistinct("host").alias("hosts"))


# Order in which missing fields are reported, and the reason written for each.
MALFORMED_REASONS = [("ts", "no_time"), ("request", "no_request"), ("status", "no_status"), ("host", "no_host")]


def failure_reason() -> F.Column:
    """Name of the first missing field among ts, request, status, host; NULL for a usable line."""
    expr = None
    for field, reason in reversed(MALFORMED_REASONS):
        expr = F.when(F.col(field).isNull(), F.lit(reason)) if expr is None else F.when(
            F.col(field).isNull(), F.lit(reason)
        ).otherwise(expr)
    return expr






def distinct_lines(lines: DataFrame) -> DataFrame:
    """Raw lines with redelivered copies removed, before any parsing.

    Copies repeat file name, line number and text, so a keys-only ``distinct``
    suffices: a hash aggregation whose partial step drops copies inside each
    task, shuffling only the raw text.
    """
    return lines.select("file_name", "line_no", "value").distinct()


def malformed_log_lines(lines: DataFrame) -> DataFrame:
    """Distinct raw lines that lack ts, request, status or host, with the first missing field."""
    parsed = parse_access_log(lines, keep=("file_name", "line_no", "value"))
    bad = parsed.select("file_name", "line_no", "value", failure_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )
    # Copies are identical, so a keys-only distinct (hash aggregation) keeps one.
    return bad.distinct()


def log_parse_report(lines: DataFrame) -> DataFrame:
    """Per file: rows, distinct lines, lines failing each field, and the time range."""
    parsed = parse_access_log(lines)
    # Collapse redelivered copies first (partial aggregation keeps this map-side),
    # then count lines with a plain count instead of four distinct counts.
    per_line = parsed.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("ts").isNull().cast("int")).alias("bad_time"),
        F.max(F.col("request").isNull().cast("int")).alias("bad_request"),
        F.max(F.col("status").isNull().cast("int")).alias("bad_status"),
        F.max(F.col("bytes").isNull().cast("int")).alias("bad_bytes"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    return per_line.groupBy("file_name").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("bad_time").cast("long").alias("bad_time"),
        F.sum("bad_request").cast("long").alias("bad_request"),
        F.sum("bad_status").cast("long").alias("bad_status"),
        F.sum("bad_bytes").cast("long").alias("bad_bytes"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    )


__all__ = [
    "PARSED_COLUMNS",
    "parse_access_log",
    "daily_request_counts",
    "weekday_extremes",
    "asset_counts",
    "asset_popularity",
    "host_visits",
    "visit_flow",
    "status_code_counts",
    "daily_bytes",
    "hourly_request_counts",
    "weekday_hourly_profile",
    "host_counts",
    "top_hosts",
    "distinct_hosts_per_day",
    "MALFORMED_REASONS",
    "failure_reason",
    "distinct_lines",
    "malformed_log_lines",
    "log_parse_report",
]
