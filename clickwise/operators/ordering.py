"""Positions and running totals in a global order, without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task.
These helpers instead range-partition the rows, number them inside each
partition while they stream out of the sort, and add the sizes of all earlier
partitions from a table with one row per partition. That table is bounded by
the partition count, so broadcasting it is always safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.workspace import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df: DataFrame, order: Sequence[Column], num_partitions: int | None) -> DataFrame:
    n = _num_partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    return ranged.withColumn("_cw_mid", mid).select(
        "*",
        F.shiftright(F.col("_cw_mid"), _LOCAL_BITS).alias("_cw_part"),
        (F.col("_cw_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("_cw_local"),
    ).drop("_cw_mid")


def numbered_by_partition(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort rows; add their partition ``_cw_part`` and 0-based place ``_cw_local`` in it.

    The numbers hold only for one evaluation, so materialise the result before
    reading it twice. A per-row tiebreak lets the range partitioner split a run of
    equal keys (for example many copies of one row) over several partitions.
    """
    tagged = df.withColumn("_cw_tie", F.monotonically_increasing_id())
    return _ranged(tagged, [*order, F.col("_cw_tie")], num_partitions).drop("_cw_tie")


def _earlier_partitions(table: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Per partition, the totals over all earlier partitions (one row per partition)."""
    per_part = table.groupBy("_cw_part").agg(*[expr.alias(name) for name, expr in sums.items()])
    before = Window.orderBy("_cw_part").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(
        "_cw_part",
        *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_cw_before_{name}") for name in sums],
    )


def with_row_index(
    df: DataFrame,
    order: Sequence[Column | str],
    index_col: str = "row_index",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of every row in the total order ``order``.

    Rows equal in every ordering column get distinct, adjacent positions in an
    arbitrary order. The cost is one range shuffle plus a tiny aggregate; the
    numbered rows are checkpointed once, so every later reader (and every
    retried task) sees the same positions.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = cut_lineage(numbered_by_partition(df, order_cols, num_partitions))
    offsets = _earlier_partitions(ranged, {"rows": F.count(F.lit(1))})
    return (
        ranged.join(F.broadcast(offsets), "_cw_part", "left")
        .withColumn(index_col, F.coalesce(F.col("_cw_before_rows"), F.lit(0)) + F.col("_cw_local") + F.lit(1))
        .drop("_cw_part", "_cw_local", "_cw_before_rows")
    )


def with_running_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    sums: dict[str, str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of columns in the total order ``order``.

    ``sums`` maps an output column to the column it accumulates. Rows must be
    unique in ``order`` (for example one row per distinct score), so that the
    running total at a row is well defined.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Range bounds come from a sample that differs between evaluations, so the
    # offsets and the result must read the same materialised partitions.
    ranged = cut_lineage(_ranged(df, order_cols, num_partitions))
    offsets = _earlier_partitions(ranged, {out: F.sum(src) for out, src in sums.items()})
    within = Window.partitionBy("_cw_part").orderBy("_cw_local").rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), "_cw_part", "left")
    for name, src in sums.items():
        out = out.withColumn(name, F.coalesce(F.col(f"_cw_before_{name}"), F.lit(0)) + F.sum(src).over(within))
    return out.drop("_cw_part", "_cw_local", *[f"_cw_before_{name}" for name in sums])
