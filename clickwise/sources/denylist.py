"""Slot denylist: one integer slot number per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_denylist(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One ``slot`` row per distinct slot; a line that is not an integer fails the job."""
    body = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    slot = body.try_cast("bigint")
    ok = F.coalesce(body.rlike(r"^[+-]?[0-9]+$"), F.lit(False)) & slot.isNotNull()
    bad = F.raise_error(F.concat(F.lit("denylist line is not an integer: "), F.coalesce(F.col(line_col), F.lit("<null>"))))
    return lines.select(F.when(ok, slot).otherwise(bad).alias("slot")).distinct()
