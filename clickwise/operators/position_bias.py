"""How likely a position is seen, apart from how much an item is liked.

An item is clicked if its position is seen and the item is then liked, so the chance
of a click is the product of both. Expectation-maximisation separates them: each
round shares out every view without a click between "not seen" and "not liked" by
the current chances, then takes means per position and per item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.features import click_label
from clickwise.operators.lookup import fits_broadcast
from clickwise.workspace import cut_lineage


def _expected(own: str, other: str) -> Column:
    """Views in which ``own`` held: all clicks, and of the rest the share in which only ``other`` failed."""
    missed, both = F.col("views") - F.col("clicks"), F.col("seen") * F.col("liked")
    unclicked = F.when((missed > 0) & (both < 1), missed * F.col(own) * (1 - F.col(other)) / (1 - both))
    return F.col("clicks") + F.coalesce(unclicked, F.lit(0.0))


def separate_position_bias(log: DataFrame, rounds: int = 20) -> tuple[DataFrame, DataFrame]:
    """``(items, positions)`` after ``rounds`` rounds that start from one half everywhere.

    ``items``: ``item_id, impressions, clicks, liked``; ``positions``: ``pos,
    impressions, clicks, seen``. ``log`` needs ``item_id``, ``pos`` and
    ``action_type``. Repeated rows count each time; a null position is one of its
    own, and so is a null item. The log is read once: rounds work on its counts by
    item and position, which stay partitioned by item.
    """
    counts = log.groupBy("item_id", "pos").agg(F.count("*").alias("views"), F.sum(click_label("action_type")).alias("clicks"))
    half = F.lit(0.5)
    pairs = cut_lineage(counts.repartition("item_id").select("*", half.alias("seen"), half.alias("liked")))
    small = fits_broadcast(pairs.select("pos").distinct())
    by_item = Window.partitionBy("item_id")
    for _ in range(rounds):
        positions = pairs.groupBy(F.col("pos").alias("_pos")).agg((F.sum(_expected("seen", "liked")) / F.sum("views")).alias("_seen"))
        liked = F.sum(_expected("liked", "seen")).over(by_item) / F.sum("views").over(by_item)
        pairs = cut_lineage(
            pairs.withColumn("_liked", liked)
            .join(F.broadcast(positions) if small else positions, F.col("pos").eqNullSafe(F.col("_pos")))
            .select("item_id", "pos", "views", "clicks", F.col("_seen").alias("seen"), F.col("_liked").alias("liked"))
        )

    def totals(key: str, chance: str) -> DataFrame:
        return pairs.groupBy(key).agg(F.sum("views").alias("impressions"), F.sum("clicks").alias("clicks"), F.first(chance).alias(chance))

    return totals("item_id", "liked"), totals("pos", "seen")
