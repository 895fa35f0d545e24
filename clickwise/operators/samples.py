"""Sample building: impression rows become labelled sparse samples.

``build_samples`` is a single projection over the log (parse both JSON lists,
drop city rates and user interest features, hash the position, derive the
label), so it runs as one narrow stage with no shuffle and no Python worker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.features import (
    click_label,
    drop_city_rates,
    drop_key_prefixes,
    ids_and_values,
    complete_named_features,
    position_feature_id,
    raw_named_features,
    slot_of,
    typed_named_features,
    with_bias,
)
from clickwise.operators.selection import rows_where
from clickwise.schemas import FEATURES
from clickwise.workspace import cut_lineage

# What identifies a rejected row, as far as the log has it.
REJECT_KEYS = ("request_id", "pos", "date")
# A denylist up to this size becomes a literal set in the plan; a longer one is joined.
MAX_DENIED_SLOTS = 100_000
# Distinct positions hashed once and broadcast back, up to this many.
MAX_BROADCAST_POSITIONS = 1_000_000


def parse_log_features(log: DataFrame) -> DataFrame:
    """Add ``item`` and ``user`` (parsed JSON lists) and ``valid`` to the log rows.

    Each parsing step is its own projection, so the JSON is parsed and cast
    once per row even though the interpreted higher-order functions would
    otherwise re-evaluate shared inputs.
    """
    return (
        log.withColumn("_cw_item", raw_named_features("item_feat"))
        .withColumn("_cw_user", raw_named_features("user_feat"))
        .withColumn("_cw_item", typed_named_features(F.col("_cw_item")))
        .withColumn("_cw_user", typed_named_features(F.col("_cw_user")))
        .withColumn("item", complete_named_features(F.col("_cw_item")))
        .withColumn("user", complete_named_features(F.col("_cw_user")))
        .drop("_cw_item", "_cw_user")
        .withColumn("valid", F.col("item").isNotNull() & F.col("user").isNotNull())
    )


def position_ids(log: DataFrame, pos_col: str = "pos") -> DataFrame | None:
    """``(pos, _cw_pos_id)`` for every distinct position, or None when there are too many to broadcast.

    Positions are few, so hashing each distinct value once and joining the
    ids back is far cheaper than hashing every row; the count check bounds
    what is broadcast.
    """
    distinct = log.select(pos_col).distinct()
    if distinct.limit(MAX_BROADCAST_POSITIONS + 1).count() > MAX_BROADCAST_POSITIONS:
        return None
    return distinct.select(F.col(pos_col), position_feature_id(pos_col).alias("_cw_pos_id"))


def _reject_reason() -> Column:
    item_bad = F.col("item").isNull()
    user_bad = F.col("user").isNull()
    return (
        F.when(item_bad & user_bad, F.lit("item_feat,user_feat"))
        .when(item_bad, F.lit("item_feat"))
        .otherwise(F.lit("user_feat"))
    )


def sample_features(item: Column, user: Column, pos_id: Column) -> Column:
    """Kept item features, then kept user features, then the position feature (if ``pos_id`` is not null)."""
    pos_feature = F.when(
        pos_id.isNotNull(),
        F.array(F.struct(pos_id.alias("id"), F.lit(1.0).alias("value"))),
    ).otherwise(F.array().cast(FEATURES))
    return F.concat(
        ids_and_values(drop_city_rates(item)),
        ids_and_values(drop_key_prefixes(user)),
        pos_feature,
    ).cast(FEATURES)


def build_samples(
    log: DataFrame, keep_cols: Sequence[str] = ("request_id", "pos", "date")
) -> tuple[DataFrame, DataFrame]:
    """Build ``(samples, rejects)`` from impression rows.

    ``samples``: ``keep_cols``, ``label`` and ``features`` for every row whose
    two feature lists are valid; repeated rows give repeated samples and
    features are not deduplicated. ``rejects``: ``request_id``, ``date`` and
    ``reason`` (which list failed) for the other rows.
    """
    parsed = parse_log_features(log)
    ids = position_ids(log)
    valid = rows_where(parsed, "valid", keep=True)
    if ids is None:
        valid = valid.withColumn("_cw_pos_id", position_feature_id("pos"))
    else:
        ids = ids.withColumnRenamed("pos", "_cw_pos")
        valid = valid.join(F.broadcast(ids), F.col("pos").eqNullSafe(F.col("_cw_pos")), "left").drop("_cw_pos")
    samples = valid.select(
        *keep_cols,
        click_label("action_type").alias("label"),
        sample_features(F.col("item"), F.col("user"), F.col("_cw_pos_id")).alias("features"),
    )
    reject_cols = [c for c in ("request_id", "pos", "date") if c in log.columns]
    rejects = parsed.select(*reject_cols, "item", "user", "valid")
    rejects = rows_where(rejects, "valid", keep=False).select(*reject_cols, _reject_reason().alias("reason"))
    return samples, rejects


def build_and_store_samples(
    log: DataFrame, path: str, keep_cols: Sequence[str] = ("request_id", "pos", "date")
) -> tuple[DataFrame, DataFrame]:
    """Build samples and rejects in one pass and store both under ``path``.

    Every row is parsed once and written with a ``valid`` partition column, so
    the JSON is not parsed a second time for the rejects; the returned
    ``(samples, rejects)`` read the two partitions back (partition pruning).
    """
    stored = samples_with_rejects(log, keep_cols, position_ids(log))
    stored.write.mode("errorifexists").partitionBy("valid").parquet(path)
    return split_stored_samples(log.sparkSession.read.schema(stored.schema).parquet(path), keep_cols)


def samples_with_rejects(log: DataFrame, keep_cols: Sequence[str], ids: DataFrame | None = None) -> DataFrame:
    """One row per impression: its sample if ``valid``, else the ``reason``; works on streams too.

    ``ids`` is the table of ``position_ids``; without it every row hashes its position.
    """
    parsed = parse_log_features(log)
    if ids is None:
        parsed = parsed.withColumn("_cw_pos_id", position_feature_id("pos"))
    else:
        ids = ids.withColumnRenamed("pos", "_cw_pos")
        parsed = parsed.join(F.broadcast(ids), F.col("pos").eqNullSafe(F.col("_cw_pos")), "left").drop("_cw_pos")
    return parsed.select(
        *keep_cols,
        *[c for c in REJECT_KEYS if c in log.columns and c not in keep_cols],
        click_label("action_type").alias("label"),
        F.when(F.col("valid"), sample_features(F.col("item"), F.col("user"), F.col("_cw_pos_id"))).alias("features"),
        F.when(~F.col("valid"), _reject_reason()).alias("reason"),
        F.col("valid"),
    )


def split_stored_samples(
    stored: DataFrame, keep_cols: Sequence[str] = ("request_id", "pos", "date")
) -> tuple[DataFrame, DataFrame]:
    """``(samples, rejects)`` of stored rows of ``samples_with_rejects``, each from its own partition."""
    samples = stored.where(F.col("valid")).select(*keep_cols, "label", "features")
    rejects = stored.where(~F.col("valid")).select(*[c for c in REJECT_KEYS if c in stored.columns], "reason")
    return samples, rejects


def replicate_samples(
    df: DataFrame, times_by_action: Mapping[str, int] | None = None, action_col: str = "action_type"
) -> DataFrame:
    """Emit every row ``times`` times with a 1-based ``copy`` column.

    ``times`` comes from ``times_by_action`` by action code; other codes,
    null included, give 1. The copies are generated in place (no shuffle).
    """
    times: Column = F.lit(1)
    for code, t in (times_by_action or {}).items():
        if int(t) < 1:
            raise ValueError("replication counts must be positive")
        times = F.when(F.col(action_col) == F.lit(code), F.lit(int(t))).otherwise(times)
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), times))).withColumn("copy", F.col("copy").cast("int"))


def sample_negatives(samples: DataFrame, key_cols: Sequence[str], sixteenths: int = 4, seed: int = 1) -> DataFrame:
    """All samples with label 1 and ``sixteenths`` / 16 of those with label 0, with a ``weight``.

    A kept label 0 weighs as much as all it stands for, so predictions stay
    calibrated. The choice follows from the MD5 of the seed and the sample's
    keys (not null), joined by colons: it is the same on every run.
    """
    if not 1 <= sixteenths <= 16:
        raise ValueError("sixteenths must be between 1 and 16")
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in key_cols]))
    clicked = F.col("label") == 1
    kept = samples.where(clicked | (F.conv(F.substring(digest, 1, 1), 16, 10).cast("int") < sixteenths))
    return kept.withColumn("weight", F.when(clicked, 1.0).otherwise(16.0 / sixteenths))


def add_bias(samples: DataFrame, features_col: str = "features") -> DataFrame:
    """Prepend the bias feature ``(0, 1.0)`` to every sample."""
    return samples.withColumn(features_col, with_bias(features_col))


def denied_slot_list(slots: DataFrame | Sequence[int]) -> list[int] | None:
    """The denied slots as a Python list, or None when there are too many to inline."""
    if isinstance(slots, DataFrame):
        rows = slots.select(F.col("slot").cast("bigint")).distinct().limit(MAX_DENIED_SLOTS + 1).collect()
        values = [r[0] for r in rows if r[0] is not None]
    else:
        values = sorted({int(s) for s in slots})
    if len(values) > MAX_DENIED_SLOTS:
        return None
    return sorted(values)


def drop_slots_by_join(samples: DataFrame, slots: DataFrame, features_col: str = "features") -> DataFrame:
    """``drop_slots`` for a denylist of any length: features are anti-joined and put back in order."""
    numbered = cut_lineage(samples.withColumn("_cw_row", F.monotonically_increasing_id()))
    kept = (
        numbered.select("_cw_row", F.posexplode(features_col).alias("_cw_at", "_cw_feature"))
        .withColumn("_cw_slot", slot_of(F.col("_cw_feature.id")))
        .join(slots.select(F.col("slot").cast("bigint").alias("_cw_slot")).distinct(), "_cw_slot", "left_anti")
        .groupBy("_cw_row")
        .agg(F.array_sort(F.collect_list(F.struct("_cw_at", "_cw_feature"))).alias("_cw_kept"))
    )
    features = F.when(
        F.col(features_col).isNotNull(),
        F.coalesce(F.transform("_cw_kept", lambda f: f["_cw_feature"]), F.array().cast(samples.schema[features_col].dataType)),
    )
    return numbered.join(kept, "_cw_row", "left").withColumn(features_col, features).select(*samples.columns)


def drop_slots(samples: DataFrame, slots: DataFrame | Sequence[int], features_col: str = "features") -> DataFrame:
    """Remove features whose slot (``id >> 32``, with sign) is denied.

    Order and repeats of the other features are kept; samples left with no
    features stay. Apply it before ``add_bias`` so denying slot 0 never removes
    the bias.
    """
    denied = denied_slot_list(slots)
    if denied is None:
        if not isinstance(slots, DataFrame):
            slots = samples.sparkSession.createDataFrame([(int(s),) for s in slots], "slot bigint")
        return drop_slots_by_join(samples, slots, features_col)
    if not denied:
        return samples
    return samples.withColumn(
        features_col,
        F.filter(F.col(features_col), lambda f: ~slot_of(f["id"]).isin(denied)),
    )
