"""Jobs over the impression log: feature extraction, sample building, log reports.

Every function takes ``(spark, folder)`` where ``folder`` holds the tables as
Parquet files, and returns a DataFrame. Side outputs (rejected rows, written
sample files) go to a fresh folder under the session's shared checkpoint
folder unless an output path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.features import click_label, drop_city_rates, drop_key_prefixes, position_feature_id
from clickwise.operators.drift import feature_drift
from clickwise.operators.position_bias import separate_position_bias
from clickwise.operators.samples import build_and_store_samples, parse_log_features, replicate_samples
from clickwise.operators.selection import rows_where
from clickwise.plans.tables import DEFAULT_DATE, read_table
from clickwise.sources.impression_log import scan_log
from clickwise.sources.sample_text import sample_line, write_sample_lines
from clickwise.workspace import new_run_dir

# The replication the daily job can be configured with: purchases (3, 7, 18) twice.
PURCHASE_TWICE = {"3": 2, "7": 2, "18": 2}


def scan_log_rows(spark: SparkSession, folder: str, date: str = DEFAULT_DATE) -> DataFrame:
    """The six sample-building columns of one day of the log, rows unchanged."""
    return scan_log(read_table(spark, folder, "impression_log"), date)


def parsed_feature_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Both JSON feature lists of every log row as ordered ``(key, id, value)`` arrays, with validity."""
    parsed = parse_log_features(read_table(spark, folder, "impression_log"))
    return parsed.select("request_id", "pos", "item", "user", "valid")


def item_features_without_city_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Item features of valid rows with the city click and conversion rates removed."""
    parsed = parse_log_features(read_table(spark, folder, "impression_log"))
    valid = rows_where(parsed.select("request_id", "pos", "item", "valid"), "valid")
    return valid.select("request_id", "pos", drop_city_rates("item").alias("item"))


def user_features_without_interests(spark: SparkSession, folder: str) -> DataFrame:
    """User features of valid rows without price, short- and long-term interest features."""
    parsed = parse_log_features(read_table(spark, folder, "impression_log"))
    valid = rows_where(parsed.select("request_id", "pos", "user", "valid"), "valid")
    return valid.select("request_id", "pos", drop_key_prefixes("user").alias("user"))


def position_feature_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct ``pos`` (null included): its hashed feature id and row count.

    Rows are counted first (partial aggregation absorbs hot positions), so the
    hash runs once per distinct value.
    """
    log = read_table(spark, folder, "impression_log")
    counts = log.groupBy("pos").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("pos", position_feature_id("pos").alias("feature_id"), "n")


def labelled_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row with its click label (1 for the click and purchase codes, else 0)."""
    log = read_table(spark, folder, "impression_log")
    return log.select("request_id", "pos", "action_type", click_label("action_type").alias("label"))


def replicated_impressions(spark: SparkSession, folder: str, times_by_action: dict | None = None) -> DataFrame:
    """Every log row repeated per its action code (purchases twice by default), with a copy number."""
    log = read_table(spark, folder, "impression_log").select("request_id", "pos", "action_type")
    times = PURCHASE_TWICE if times_by_action is None else times_by_action
    return replicate_samples(log, times)


def samples_from_log(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Samples of every log row with two valid feature lists.

    Samples and rejected rows (with the list that failed) are stored together
    under ``output_path``, partitioned by validity, in one pass over the log.
    """
    log = read_table(spark, folder, "impression_log")
    samples, _ = build_and_store_samples(log, output_path or new_run_dir(spark, "log-samples"))
    return samples


def daily_sample_lines(
    spark: SparkSession,
    folder: str,
    date: str = DEFAULT_DATE,
    output_path: str | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """The daily sample job: one day of the log becomes sample text files.

    Reads only ``date`` (the predicate reaches the scan), writes the sample
    lines to ``output_path``, keeps the parsed rows with the rejected ones
    (and their reason) under ``rejects_path``, and returns
    ``(request_id, pos, label, line)``.
    """
    day = scan_log(read_table(spark, folder, "impression_log"), date)
    samples, _ = build_and_store_samples(day, rejects_path or new_run_dir(spark, "daily-parsed"), ("request_id", "pos"))
    lines = samples.select("request_id", "pos", "label", sample_line("label", "features").alias("line"))
    write_sample_lines(lines, output_path or new_run_dir(spark, "daily-samples"))
    return lines


def label_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks and click rate per day and displayed position."""
    log = read_table(spark, folder, "impression_log")
    return log.groupBy("date", "pos").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum(click_label("action_type")).cast("bigint").alias("clicks")
    ).withColumn("rate", F.col("clicks") / F.col("impressions"))


def _utc_day(ts_col: str):
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily data-quality counts of the log, before sample building.

    ``distinct_rows`` counts rows after removing exact copies (all columns
    equal, nulls equal); ``late`` counts rows whose UTC log day is before their
    partition date.
    """
    log = read_table(spark, folder, "impression_log")
    parsed = parse_log_features(log)
    counts = parsed.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("request_id").alias("requests"),
        F.sum(F.col("pos").isNull().cast("bigint")).alias("null_pos"),
        F.sum(F.col("item").isNull().cast("bigint")).alias("invalid_item"),
        F.sum(F.col("user").isNull().cast("bigint")).alias("invalid_user"),
        F.sum((F.col("item").isNotNull() & (F.size("item") == 0)).cast("bigint")).alias("empty_item"),
        F.sum((_utc_day("log_time") < F.to_date("date")).cast("bigint")).alias("late"),
    )
    distinct_rows = log.distinct().groupBy("date").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return counts.join(distinct_rows, "date", "left").select(
        "date", "rows", "distinct_rows", "requests", "null_pos", "invalid_item", "invalid_user", "empty_item", "late"
    )


# Reference SQL (DuckDB, tables as views of the same names) for the jobs above.

# One day of the log, six columns, rows unchanged.
SCAN_LOG_ROWS_SQL = """
SELECT request_id, pos, item_feat, user_feat, action_type, date
FROM impression_log WHERE date = '2026-03-05'
"""

# Label 1 exactly for the click and purchase codes.
LABELLED_IMPRESSIONS_SQL = """
SELECT request_id, pos, action_type,
       CAST(CASE WHEN action_type IN ('2', '21', '3', '7', '18') THEN 1 ELSE 0 END AS INTEGER) AS label
FROM impression_log
"""

# Purchases (3, 7, 18) twice, everything else once.
REPLICATED_IMPRESSIONS_SQL = """
SELECT request_id, pos, action_type, CAST(copy AS INTEGER) AS copy
FROM (SELECT request_id, pos, action_type,
             unnest(range(1, CASE WHEN action_type IN ('3', '7', '18') THEN 3 ELSE 2 END)) AS copy
      FROM impression_log)
"""

# Impressions, clicks and click rate per day and position.
LABEL_RATES_SQL = """
SELECT date, pos, count(*) AS impressions,
       CAST(sum(CASE WHEN action_type IN ('2', '21', '3', '7', '18') THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       sum(CASE WHEN action_type IN ('2', '21', '3', '7', '18') THEN 1 ELSE 0 END) / count(*) AS rate
FROM impression_log GROUP BY date, pos
"""


def liked_items(spark: SparkSession, folder: str, positions_path: str | None = None) -> DataFrame:
    """How much each item of the log is liked once seen; the positions' chances go to ``positions_path``."""
    log = read_table(spark, folder, "impression_log").select("item_id", "pos", "action_type")
    items, positions = separate_position_bias(log)
    positions.write.parquet(positions_path or new_run_dir(spark, "positions"))
    return items


def daily_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per slot, how the features of each day of the log differ from the day before."""
    log = read_table(spark, folder, "impression_log")
    samples, _ = build_and_store_samples(log, new_run_dir(spark, "drift-samples"), keep_cols=("date",))
    return feature_drift(samples, log)
