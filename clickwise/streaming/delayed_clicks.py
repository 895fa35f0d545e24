"""Labels for views whose clicks arrive later, by a join of two streams.

A view is positive if its user clicks within a given time. Both events come from
one stream in any order, so neither side can wait for the other: views are
appended to one table as they arrive, and every pair of a view and a click in time
to another, whichever of the two came last. Reading both tables gives the samples
as far as they are known; a label turns from 0 to 1 when a late click arrives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

VIEW, CLICK = "view", "click"


def _event_time(ts: str) -> F.Column:
    """A watermark needs a timestamp with a time zone; the offset is irrelevant here."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts).cast("timestamp_ntz")))


def start_delayed_click_streams(
    events: DataFrame,
    output: str,
    checkpoint_dir: str,
    seconds: int = 3600,
    late: str | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Append arriving views, and the clicks that belong to them, to tables under ``output``.

    ``events`` is a stream with ``event_type``, ``user_id`` and ``ts``; views keep
    all their columns. A click belongs to the views of its user up to ``seconds``
    earlier. With ``late``, a duration like ``2 days``, events that arrive later
    than that are ignored and the state stays small; without it every click counts
    and all views and clicks stay in the state store.
    """
    known = events.where("user_id is not null and ts is not null")
    sides = [known.where(F.col("event_type") == t).select(F.col("user_id").alias(f"{t}_user"), F.col("ts").alias(f"{t}_ts")) for t in (VIEW, CLICK)]
    if late is not None:
        sides = [side.withColumn(f"{t}_time", _event_time(f"{t}_ts")).withWatermark(f"{t}_time", late) for t, side in zip((VIEW, CLICK), sides)]
    suffix = "ts" if late is None else "time"
    start, end = F.col(f"view_{suffix}"), F.col(f"click_{suffix}")
    in_time = (end >= start) & (end <= start + F.make_dt_interval(secs=F.lit(seconds)))
    clicks = sides[0].join(sides[1], (F.col("view_user") == F.col("click_user")) & in_time)
    tables = {
        "views": events.where(F.col("event_type") == VIEW),
        "clicks": clicks.select(F.col("view_user").alias("user_id"), F.col("view_ts").alias("ts"), "click_ts"),
    }
    queries = []
    for name, rows in tables.items():
        writer = rows.writeStream.format("parquet").option("checkpointLocation", os.path.join(checkpoint_dir, name))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start(os.path.join(output, name)))
    return queries


def delayed_click_views(spark: SparkSession, output: str) -> DataFrame:
    """Every view so far with its ``label`` and ``first_click``, the earliest click that belongs to it (or null)."""
    views = spark.read.parquet(os.path.join(output, "views"))
    clicks = spark.read.parquet(os.path.join(output, "clicks"))
    first = clicks.groupBy("user_id", "ts").agg(F.min("click_ts").alias("first_click"))
    return views.join(first, ["user_id", "ts"], "left").withColumn("label", F.col("first_click").isNotNull().cast("int"))
