"""Gaps-and-islands helpers for time series with at most one row per key and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import count_if, row_number, unix_date


def calendar_day_window(keys: Sequence[str], date_col: str) -> WindowSpec:
    """Return a per-key window ordered by date, with range frames in days. The date range bounds partition size."""
    return Window.partitionBy(*keys).orderBy(unix_date(date_col))


def consecutive_days_id(keys: Sequence[str], date_col: str) -> Column:
    """Return a group ID for each run of consecutive calendar days within a key."""
    return unix_date(date_col) - row_number().over(calendar_day_window(keys, date_col))


def streak_id(keys: Sequence[str], date_col: str, condition: Column) -> Column:
    """Return a group ID for each run of a key's adjacent rows matching ``condition``. Valid only on matching rows."""
    return count_if(~condition).over(calendar_day_window(keys, date_col))
