"""Scoring samples with a model, and per-occurrence state lookups.

``predict`` explodes the feature arrays, looks up ``w`` (see ``lookup``),
and regroups by sample. The margin is added in feature-array order, so two
identical samples always get bit-identical scores, which the exact-tie metrics
rely on. Only features with ``w != 0`` take part in the lookup, which usually
makes the serving model small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.operators.lookup import BROADCAST_MODEL_ROWS, fits_broadcast, lookup_state

MARGIN_LIMIT = 50.0


def probability(margin: Column) -> Column:
    """``1 / (1 + exp(-clamp(margin, -50, 50)))``."""
    clamped = F.least(F.greatest(margin, F.lit(-MARGIN_LIMIT)), F.lit(MARGIN_LIMIT))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-clamped))


def feature_occurrences(samples: DataFrame, carry: Sequence[str], features_col: str = "features") -> DataFrame:
    """One row per feature occurrence: ``carry`` columns, ``idx`` (0-based), ``feature_id``, ``value``.

    Samples without features keep one row with null ``idx``.
    """
    return samples.select(
        *carry, F.posexplode_outer(features_col).alias("idx", "_cw_f")
    ).select(*carry, F.col("idx").cast("int").alias("idx"), F.col("_cw_f.id").alias("feature_id"), F.col("_cw_f.value").alias("value"))


def attach_state(samples: DataFrame, model: DataFrame, key_cols: Sequence[str], features_col: str = "features") -> DataFrame:
    """The state ``(w, z, n)`` of every feature occurrence, zeros for unknown ids.

    One row per occurrence with ``key_cols``, ``idx``, ``feature_id`` and
    ``value``; repeated ids give one row each.
    """
    occ = feature_occurrences(samples, key_cols, features_col).where(F.col("idx").isNotNull())
    joined = lookup_state(occ, model, ("w", "z", "n"))
    return joined.select(
        *key_cols,
        "idx",
        "feature_id",
        "value",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("w", "z", "n")],
    )


def predict(
    samples: DataFrame, model: DataFrame, features_col: str = "features", broadcast_rows: int = BROADCAST_MODEL_ROWS
) -> DataFrame:
    """Score every sample: all input columns but the features, plus ``margin`` and ``p``.

    ``margin`` is the sum of ``w * value`` over the feature array (unknown ids
    count 0, repeated ids count every time), added in array order.

    When the non-zero weights fit the broadcast bound, the samples are
    hash-partitioned by a row id first; exploding and the broadcast join keep
    that partitioning, so the regrouping needs no second shuffle and only the
    sample rows (not every feature occurrence) cross the network. Otherwise
    the occurrences take the hot-id-aware lookup and are regrouped by row id.
    """
    carry = [c for c in samples.columns if c != features_col]
    weights = model.where(F.col("w") != 0).select("feature_id", "w")
    small = fits_broadcast(weights, broadcast_rows)
    tagged = samples.withColumn("_cw_sid", F.monotonically_increasing_id())
    if small:
        parts = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        tagged = tagged.repartition(parts, "_cw_sid")
    occ = feature_occurrences(tagged, ["_cw_sid", *carry], features_col)
    joined = lookup_state(occ, weights, ("w",), broadcastable=small)
    term = F.when(
        F.col("idx").isNotNull(),
        F.struct(F.col("idx"), (F.coalesce(F.col("w"), F.lit(0.0)) * F.col("value")).alias("t")),
    )
    scored = joined.groupBy("_cw_sid").agg(
        *[F.first(c).alias(c) for c in carry],
        F.aggregate(F.array_sort(F.collect_list(term)), F.lit(0.0), lambda acc, x: acc + x["t"]).alias("margin"),
    )
    return scored.select(*carry, "margin", probability(F.col("margin")).alias("p"))
