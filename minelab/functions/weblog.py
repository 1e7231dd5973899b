"""Column functions that pull fields out of Common Log Format lines.

Each field fails on its own: a line with a broken timestamp still yields its
host, request, status and bytes.  All of them are built-in Spark expressions
(``split``, ``regexp_extract``, ``try_*``), so they run inside whole-stage code
generation, never raise under ANSI mode, and give the same values in any
session time zone.

Line shape::

    host ident user [dd/MMM/yyyy:HH:mm:ss -0400] "METHOD /path HTTP/1.0" status bytes
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January to December, as written in log timestamps.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# dd/MMM/yyyy:HH:mm:ss, the local wall-clock part of a log timestamp.
_CLOCK = r"^\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}$"
# Text before the first [ ] pair, the pair, anything up to the first double quote
# after it, then the request up to the last double quote of the line.
_REQUEST = r'(?s)^[^\[]*\[[^\]]*\][^"]*"(.*)"[^"]*$'
# \z, not $, which in Java also matches before a final line ending.
_PLAIN_INT = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _tokens(line: Column | str) -> Column:
    return F.split(_col(line), " ")


def log_host(line: Column | str) -> Column:
    """First space-separated token of the line; NULL when it is empty."""
    first = F.split_part(_col(line), F.lit(" "), F.lit(1))
    return F.nullif(first, F.lit(""))


def log_timestamp(line: Column | str) -> Column:
    """Local wall-clock time of the request as ``timestamp_ntz``; the zone offset is ignored.

    The first space-separated token inside the first [ ] pair must be
    ``dd/MMM/yyyy:HH:mm:ss``: 20 characters right after the ``[``, followed by a
    space (then the zone and a closing ``]``) or by the ``]`` itself.  Its parts
    are cut at fixed offsets from one ``instr``, so the expression stays cheap
    even where Catalyst copies it into filters.  ``try_make_timestamp_ntz``
    turns a bad day, month or hour into NULL, and the session time zone cannot
    move the value.
    """
    line = _col(line)
    opening = F.instr(line, "[")

    def part(offset: int, length: int) -> Column:
        return line.substr(opening + offset, F.lit(length))

    clock = part(1, 20)
    follower = part(21, 1)
    closed = (follower == "]") | (
        (follower == " ") & (F.instr(line.substr(opening + 21, F.length(line)), "]") > 0)
    )
    month = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(part(4, 3))
    ).cast("int")
    second = part(19, 2).try_cast("int")
    ts = F.try_make_timestamp_ntz(
        part(8, 4).try_cast("int"),
        month,
        part(1, 2).try_cast("int"),
        part(13, 2).try_cast("int"),
        part(16, 2).try_cast("int"),
        second,
    )
    return F.when((opening > 0) & closed & clock.rlike(_CLOCK) & (second < 60), ts)


def log_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def log_request(line: Column | str) -> Column:
    """Text from the first double quote after the timestamp to the last double quote.

    Quotes inside the request are kept; NULL when the line has no such pair.
    """
    line = _col(line)
    return F.when(line.rlike(_REQUEST), F.regexp_extract(line, _REQUEST, 1))


def _int_token(token: Column, type_name: str) -> Column:
    return F.when(token.rlike(_PLAIN_INT), token.try_cast(type_name))


def log_status(line: Column | str) -> Column:
    """Second-to-last space-separated token as an int; NULL unless it is a plain integer."""
    return _int_token(F.try_element_at(_tokens(line), F.lit(-2)), "int")


def log_bytes(line: Column | str) -> Column:
    """Last space-separated token as a bigint; ``-`` and other non-integers give NULL."""
    return _int_token(F.try_element_at(_tokens(line), F.lit(-1)), "bigint")


def day_of_week(date: Column | str) -> Column:
    """1 = Sunday … 7 = Saturday."""
    return F.dayofweek(_col(date))


def request_target(request: Column | str) -> Column:
    """Second space-separated token of a request line (the path and query)."""
    target = F.split_part(_col(request), F.lit(" "), F.lit(2))
    return F.nullif(target, F.lit(""))


def asset_name(request: Column | str, extension: str = ".mpg") -> Column:
    """File name (last path segment, query removed) of a request for ``extension`` files.

    ``/a/x.mpg``, ``/b/x.mpg`` and ``/a/x.mpg?t=1`` all give ``x.mpg``; the match is
    case-sensitive, so ``x.MPG`` and ``x.mpeg`` give NULL, as do requests for other
    files.
    """
    pattern = r"^(?:[^?]*/)?([^/?]*" + re.escape(extension) + r")(?:\?.*)?\z"
    target = request_target(request)
    return F.when(target.rlike(pattern), F.regexp_extract(target, pattern, 1))


__all__ = [
    "MONTH_ABBREVIATIONS",
    "log_host",
    "log_timestamp",
    "log_date",
    "log_request",
    "log_status",
    "log_bytes",
    "day_of_week",
    "request_target",
    "asset_name",
]
