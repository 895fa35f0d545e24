"""Broadcasting only what a count proves small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-file and per-split tables (one small row each) up to this many rows are broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a capped count shows at most ``max_rows`` rows.

    Larger tables are left to a shuffle join, where adaptive execution splits
    skewed partitions.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
