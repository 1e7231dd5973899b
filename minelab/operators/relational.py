"""Typing raw text columns.

Tables read from CSV arrive as text.  ``try_cast`` turns text that is not a
number into NULL instead of failing the job under ANSI mode, so a bad value
stays visible and can be quarantined by the validation that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns (e.g. ``{"user_id": "bigint", "rating": "double"}``); bad text gives NULL."""
    return df.withColumns({name: F.col(name).try_cast(type_name) for name, type_name in types.items()})


__all__ = ["cast_columns"]
