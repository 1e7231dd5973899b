"""Property tests: formatting a log record and parsing it back is the identity."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from minelab.operators import weblog as ops

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

hosts = st.from_regex(r"[a-z][a-z0-9.\-]{0,20}", fullmatch=True)
paths = st.from_regex(r"/[A-Za-z0-9_./\-]{0,30}", fullmatch=True)
records = st.tuples(
    hosts,
    st.sampled_from(["-", "alice", "bob"]),
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 12, 31)),
    st.sampled_from(["GET", "HEAD", "POST"]),
    paths,
    st.sampled_from(["", " HTTP/1.0", " HTTP/1.1"]),
    st.integers(min_value=100, max_value=599),
    st.one_of(st.none(), st.integers(min_value=0, max_value=10**12)),
)


def _line(r) -> str:
    host, user, when, method, path, proto, status, size = r
    stamp = f"{when.day:02d}/{MONTHS[when.month - 1]}/{when.year:04d}:{when:%H:%M:%S} -0400"
    return f'{host} - {user} [{stamp}] "{method} {path}{proto}" {status} {"-" if size is None else size}'


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(records, min_size=1, max_size=40))
def test_format_then_parse_is_identity(spark, rs):
    # Made-up log records generated for the test.
    rows = [(f"f{i}", i, _line(r)) for i, r in enumerate(rs)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    got = {r["line_no"]: r for r in ops.parse_access_log(df).collect()}
    for i, (host, _user, when, method, path, proto, status, size) in enumerate(rs):
        r = got[i]
        assert r["host"] == host
        assert r["ts"] == when.replace(microsecond=0)
        assert r["date"] == when.date()
        assert r["request"] == f"{method} {path}{proto}"
        assert r["status"] == status
        assert r["bytes"] == size
