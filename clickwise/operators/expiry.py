"""Dropping features that no recent sample carries, to keep the model small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_feature_dates(samples: DataFrame, date_col: str = "date") -> DataFrame:
    """``(feature_id, last_date)``: the latest date with a sample that carries the feature, whatever its value."""
    carried = samples.select(F.col(date_col).alias("last_date"), F.explode("features.id").alias("feature_id"))
    return carried.groupBy("feature_id").agg(F.max("last_date").alias("last_date"))


def drop_stale_features(
    model: DataFrame, last_dates: DataFrame, first_date: str | None, newest_date: str | None, days_kept: int
) -> DataFrame:
    """The features last updated at most ``days_kept`` days before ``newest_date``, with their ``last_date``.

    A feature without a date counts as updated on the day before
    ``first_date``. Weights play no part. Without dates at all nothing is stale.
    """
    before = F.date_sub(F.lit(first_date).cast("date"), 1).cast("string")
    dated = model.join(last_dates, "feature_id", "left").select(
        "feature_id", "w", "z", "n", F.coalesce("last_date", before).alias("last_date")
    )
    age = F.date_diff(F.lit(newest_date).cast("date"), F.col("last_date").cast("date"))
    return dated.where(F.coalesce(age <= F.lit(days_kept), F.lit(True)))
