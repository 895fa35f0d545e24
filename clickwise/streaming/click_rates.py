"""Recent click rates of items, kept up to date as the log arrives day by day.

An item's state is what it was shown and clicked before the last day it had rows on,
and on that day. Days that pass are applied when the item turns up again, so a
micro-batch touches only its own items' counts. What was known before a day began is
returned for every item of the day, and never depends on the day itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.features import click_label
from clickwise.streaming import epochs
from clickwise.workspace import cut_lineage

STATE_SCHEMA = "item_id bigint, day int, date string, shown double, clicked double, shown_today bigint, clicked_today bigint"
RATE_SCHEMA = "date string, item_id bigint, shown double, clicked double"


def next_day(state: DataFrame, counts: DataFrame, day: int, date: str, kept: float) -> DataFrame:
    """The state after more rows of ``day``: ``counts`` holds ``item_id, shown_today, clicked_today``.

    The day before has weight 1 and every one before it ``kept`` times that of the
    day after it.
    """
    new = counts.select("item_id", F.col("shown_today").alias("more_shown"), F.col("clicked_today").alias("more_clicked"))
    both = state.join(new, "item_id", "full_outer")
    same_day, seen = F.col("day") == day, F.col("more_shown").isNotNull()
    aged = F.pow(F.lit(kept), F.lit(day - 1) - F.col("day"))

    def before(c: str) -> F.Column:
        passed = (F.col(f"{c}_today") + F.col(c) * kept) * aged
        return F.when(~seen | same_day, F.col(c)).otherwise(F.coalesce(passed, F.lit(0.0))).alias(c)

    def today(c: str) -> F.Column:
        more = F.coalesce(f"more_{c}", F.lit(0))
        return F.when(~seen | same_day, F.col(f"{c}_today") + more).otherwise(more).alias(f"{c}_today")

    return both.select(
        "item_id",
        F.when(seen, F.lit(day)).otherwise(F.col("day")).alias("day"),
        F.when(seen, F.lit(date)).otherwise(F.col("date")).alias("date"),
        before("shown"), before("clicked"), today("shown"), today("clicked"),
    )


def start_click_rate_stream(
    log: DataFrame, state_root: str, rates_root: str, checkpoint_dir: str, kept: float = 0.5, available_now: bool = True
) -> StreamingQuery:
    """Append the rates known before each day, for the day's items, and carry the state on.

    ``log`` is a stream of ``date``, ``item_id`` and ``action_type``. Dates must
    arrive in ascending order; one date may be spread over several micro-batches. A
    date before the last one is an error, since its rates are already in use.
    """
    spark = log.sparkSession

    def step(batch: DataFrame, epoch: int) -> None:
        if epochs.is_committed(spark, state_root, epoch):
            return
        last = epochs.latest_commit(spark, state_root, below=epoch)
        state = spark.createDataFrame([], STATE_SCHEMA) if last is None else spark.read.schema(STATE_SCHEMA).parquet(last[1])
        clicked = F.sum(click_label("action_type")).alias("clicked_today")
        counts = cut_lineage(batch.groupBy("date", "item_id").agg(F.count("*").alias("shown_today"), clicked))
        day, newest = state.agg(F.coalesce(F.max("day"), F.lit(-1)), F.max("date")).first()
        rates = []
        for (date,) in counts.select("date").distinct().orderBy("date").collect():
            if newest is not None and date < newest:
                raise ValueError(f"rows of {date} arrived after those of {newest}")
            day, newest = day + (date != newest), date
            today = counts.where(F.col("date") == date)
            state = cut_lineage(next_day(state, today, day, date, kept))
            rates.append(state.join(today.select("item_id"), "item_id", "left_semi").select("date", "item_id", "shown", "clicked"))
        for root, tables in ((rates_root, rates), (state_root, [state])):
            path = epochs.attempt_path(root, epoch)
            for table in tables:
                table.write.mode("append").parquet(path)
            epochs.commit(spark, root, epoch, path if tables else None)

    writer = log.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def click_rates(spark: SparkSession, rates_root: str) -> DataFrame:
    """``date, item_id, shown, clicked, rate`` so far; the rate is null for an item that no earlier day showed."""
    known = epochs.read_committed(spark, rates_root, RATE_SCHEMA).distinct()
    return known.withColumn("rate", F.when(F.col("shown") > 0, F.col("clicked") / F.col("shown")))
