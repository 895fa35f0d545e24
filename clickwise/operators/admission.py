"""Feature admission: only features that enough samples carry enter the model.

Most ids of a click log occur once or twice. They teach the model nothing that
lasts, but would make up most of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.lookup import lookup_state
from clickwise.workspace import cut_lineage


def frequent_features(samples: DataFrame, least_samples: int) -> DataFrame:
    """``feature_id, samples`` of all features that at least ``least_samples`` samples carry.

    Repeats within a sample count once. Tasks count their own samples first, so a
    feature that every sample carries sends one row per task.
    """
    ids = samples.select(F.explode(F.array_distinct(F.transform("features", lambda f: f["id"]))).alias("feature_id"))
    return ids.groupBy("feature_id").agg(F.count("*").alias("samples")).where(F.col("samples") >= least_samples)


def keep_frequent_features(samples: DataFrame, key_cols: Sequence[str], least_samples: int) -> DataFrame:
    """``key_cols, label, features`` without rare features; order and repeats stay, and so does id 0.

    Samples left without features are kept. Repeated rows stay separate samples.
    """
    frequent = cut_lineage(frequent_features(samples, least_samples).select("feature_id", F.lit(True).alias("frequent")))
    rows = cut_lineage(samples.select(*key_cols, "label", "features", F.monotonically_increasing_id().alias("_row")))
    occurrences = rows.select("_row", F.posexplode("features").alias("idx", "feature")).select(
        "_row", "idx", "feature", F.col("feature.id").alias("feature_id")
    )
    kept = lookup_state(occurrences, frequent, ("frequent",)).where(F.col("frequent") | (F.col("feature_id") == 0))
    lists = kept.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("idx", "feature"))).alias("_kept"))
    features = F.coalesce(F.transform("_kept", lambda f: f["feature"]), F.slice("features", 1, 0))
    return rows.join(lists, "_row", "left").select(*key_cols, "label", features.alias("features"))
