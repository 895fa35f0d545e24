"""The impression log: one row per item shown in a list request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.schemas import LOG_COLUMNS


def scan_log(log: DataFrame, date: str | None = None) -> DataFrame:
    """The six columns sample building needs, for one ``date`` partition.

    The date is compared as a string, so the predicate reaches the Parquet
    scan (and prunes partitions of a date-partitioned table). Rows logged late
    stay in the partition they were logged in. ``date=None`` keeps all days.
    """
    if date is not None:
        log = log.where(F.col("date") == F.lit(date))
    return log.select(*LOG_COLUMNS)


def log_order() -> list[Column]:
    """The order that makes log rows a reproducible learning sequence (strings by code point, nulls first)."""
    return [F.col(c) for c in ("log_time", "request_id", "pos", "item_feat", "user_feat", "action_type")]
