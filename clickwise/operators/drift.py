"""How much the features of a day differ from those of the day before, per slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.features import slot_of

# Sketches of this size rank values within about 0.1 % of the entries.
SKETCH_SIZE = 3200
# Distributions are compared at this many evenly spaced ranks of each day.
RANKS = 500


def _per_date(entries: DataFrame, following: DataFrame) -> DataFrame:
    """Rows of a date twice: as ``now``, and as what comes before the next date."""
    both = F.array(F.struct("date", F.lit(True).alias("now")), F.struct(F.col("next_date").alias("date"), F.lit(False).alias("now")))
    other = [c for c in entries.columns if c != "date"]
    return entries.join(F.broadcast(following), "date").select(*other, F.explode(both).alias("_at")).select("_at.*", *other)


def _largest_gap(before: Column, now: Column) -> Column:
    """The largest difference between the shares of two days' values at evenly spaced ranks, up to any value."""

    def up_to(values: Column, limit: Column) -> Column:
        return F.size(F.filter(values, lambda v: v <= limit))

    seen = F.array_distinct(F.concat(before, now))
    return F.array_max(F.transform(seen, lambda v: F.abs(up_to(before, v) - up_to(now, v)))) / RANKS


def feature_drift(samples: DataFrame, dates: DataFrame) -> DataFrame:
    """Compare every date but the first with the one before it, slot by slot.

    ``samples`` has ``date`` and ``features``; ``dates`` lists the dates to compare
    in a column ``date`` (nulls and repeats are ignored; one small row per day).
    Returns ``date, slot, n_before, n_now, id_shift, value_shift`` for each slot on
    either date. ``id_shift`` is half the sum of the differences between the ids'
    shares of the slot's entries, exactly. ``value_shift`` is the largest difference
    between the shares of entries up to any value, within 0.01: values are summed up
    in mergeable quantile sketches, so no slot is sorted or gathered in one task.
    Both are null where a date lacks the slot.
    """
    days = dates.select("date").where("date is not null").distinct()
    following = days.withColumn("next_date", F.lead("date").over(Window.orderBy("date")))
    first = days.agg(F.min("date").alias("first")).first()["first"]
    entries = samples.select("date", F.explode("features").alias("f")).select("date", F.col("f.id").alias("id"), F.col("f.value").alias("value"))
    slot = slot_of(F.col("id")).alias("slot")
    counts = _per_date(entries.groupBy("date", "id").agg(F.count("*").alias("n")), following)
    by_id = counts.groupBy("date", slot, "id").agg(
        *[F.coalesce(F.sum(F.when(F.col("now") == now, F.col("n"))), F.lit(0)).alias(name) for name, now in (("before", False), ("today", True))]
    )
    ranks = F.array(*[F.lit((i + 0.5) / RANKS) for i in range(RANKS)])
    values = F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double("value", SKETCH_SIZE), ranks)
    summaries = entries.groupBy("date", slot).agg(F.count("*").alias("n"), values.alias("values"))
    pairs = _per_date(summaries, following).groupBy("date", "slot").agg(
        *[F.coalesce(F.max(F.when(F.col("now") == now, F.col("n"))), F.lit(0)).alias(name) for name, now in (("n_before", False), ("n_now", True))],
        *[F.max(F.when(F.col("now") == now, F.col("values"))).alias(name) for name, now in (("old", False), ("new", True))],
    )
    compared = pairs.where(F.col("date") > F.lit(first))
    comparable = (F.col("n_before") > 0) & (F.col("n_now") > 0)
    shares = by_id.join(compared.where(comparable).select("date", "slot", "n_before", "n_now"), ["date", "slot"])
    shifts = shares.groupBy("date", "slot").agg(
        (F.sum(F.abs(F.col("before") / F.col("n_before") - F.col("today") / F.col("n_now"))) / 2).alias("id_shift")
    )
    return compared.join(shifts, ["date", "slot"], "left").select(
        "date", "slot", "n_before", "n_now", "id_shift", F.when(comparable, _largest_gap(F.col("old"), F.col("new"))).alias("value_shift")
    )
