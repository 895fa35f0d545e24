"""Per-feature lookups of model state, safe under hot feature ids.

Every sample carries the bias id, and a promoted item can sit in a tenth of
all samples, so a plain shuffle join on ``feature_id`` would send those ids'
rows to one task. The lookup therefore takes one of two exact routes:

* the model (only the columns needed) is broadcast when a count shows it is
  within ``BROADCAST_MODEL_ROWS``;
* otherwise ids holding more than ``1 / (2 * partitions)`` of the occurrences
  are found with a partially aggregated count (there are at most
  ``2 * partitions`` of them) and salted: their occurrences are spread over
  ``partitions`` salt values and their state rows copied once per salt, so a
  single shuffle join on ``(feature_id, salt)`` keeps every task small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BROADCAST_MODEL_ROWS = 2_000_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def fits_broadcast(state: DataFrame, broadcast_rows: int = BROADCAST_MODEL_ROWS) -> bool:
    """Whether a model table is within the broadcast bound (a count capped at the bound)."""
    return state.limit(broadcast_rows + 1).count() <= broadcast_rows


def lookup_state(
    occurrences: DataFrame,
    model: DataFrame,
    state_cols: Sequence[str] = ("w", "z", "n"),
    broadcast_rows: int = BROADCAST_MODEL_ROWS,
    broadcastable: bool | None = None,
) -> DataFrame:
    """Left-join ``occurrences`` (with a ``feature_id`` column) to the model's state.

    Unknown ids get nulls in ``state_cols``; callers coalesce them to 0.
    ``broadcastable`` passes on a size check the caller already made.
    """
    state = model.select("feature_id", *state_cols)
    if broadcastable is None:
        broadcastable = fits_broadcast(state, broadcast_rows)
    if broadcastable:
        return occurrences.join(F.broadcast(state), "feature_id", "left")

    # Ids holding at least 1 / (2 * partitions) of the occurrences: at most
    # 2 * partitions of them, found with a partially aggregated count.
    parts = _partitions(occurrences)
    per_id = occurrences.groupBy("feature_id").agg(F.count(F.lit(1)).alias("_cw_cnt"))
    total = per_id.agg(F.sum("_cw_cnt")).collect()[0][0] or 0
    threshold = max(1, -(-total // (2 * parts)))
    hot_ids = per_id.where(F.col("_cw_cnt") >= threshold).select("feature_id", F.lit(True).alias("_cw_hot"))
    # Each hot id's occurrences are spread over ``parts`` salts, and its state
    # row is copied once per salt (at most 2 * parts * parts small rows); any
    # salt finds the same state, so the salt may be drawn at random.
    salted_occ = occurrences.join(F.broadcast(hot_ids), "feature_id", "left").withColumn(
        "_cw_salt",
        F.when(F.col("_cw_hot").isNotNull(), F.floor(F.rand(17) * F.lit(parts)).cast("int")).otherwise(F.lit(0)),
    )
    salted_state = state.join(F.broadcast(hot_ids), "feature_id", "left").withColumn(
        "_cw_salt",
        F.explode(
            F.when(F.col("_cw_hot").isNotNull(), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
        ),
    )
    return salted_occ.drop("_cw_hot").join(salted_state.drop("_cw_hot"), ["feature_id", "_cw_salt"], "left").drop(
        "_cw_salt"
    )
