"""Jobs that score samples with a saved model and report its quality."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.operators.metrics import approx_auc, evaluate_scored, roc_points, score_counts
from clickwise.operators.samples import add_bias, build_and_store_samples, build_samples, parse_log_features, sample_features
from clickwise.operators.scoring import attach_state, predict
from clickwise.operators.selection import rows_where
from clickwise.plans.tables import SAVED_MODEL_SQL, TEST_SAMPLES_WITH_BIAS_SQL, read_table, samples_of, saved_model
from clickwise.schemas import METRIC_COLUMNS
from clickwise.sources.metrics_text import write_metrics
from clickwise.sources.sample_text import store_samples
from clickwise.workspace import new_run_dir

KEYS = ["path", "line_no"]
SCORE_QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def test_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, line_no, label, margin, p)`` for every valid test line, bias added, no denylist."""
    return predict(samples_of(spark, folder, "test_lines", bias=True), saved_model(spark, folder))


def test_feature_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature occurrence of the test samples with its saved state (zeros when unknown)."""
    samples = samples_of(spark, folder, "test_lines", bias=True)
    return attach_state(samples, saved_model(spark, folder), KEYS)


def test_score_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Negatives and positives per distinct score of the saved model on the test folder."""
    return score_counts(test_scores(spark, folder))


def test_roc_points(spark: SparkSession, folder: str) -> DataFrame:
    """Running negative and positive totals over the test scores, from high to low."""
    return roc_points(test_score_counts(spark, folder))


def test_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """AUC, O/E, MAE and class counts of the saved model on the test folder."""
    return evaluate_scored(test_scores(spark, folder))


def test_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of the saved model on the test folder, with the class totals."""
    return test_metrics(spark, folder).select("auc", "n_pos", "n_neg")


def test_observed_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Observed over expected positives on the test folder (both variants)."""
    return test_metrics(spark, folder).select("oe", "oe_compat")


def test_mean_abs_error(spark: SparkSession, folder: str) -> DataFrame:
    """Count-weighted gap between score and positive rate on the test folder (both variants)."""
    return test_metrics(spark, folder).select("mae", "mae_compat")


def test_metrics_file(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Write the three-line metrics file for the saved model on the test folder; return its lines."""
    metrics = test_metrics(spark, folder).cache()
    lines = write_metrics(metrics, output_path or new_run_dir(spark, "metrics"))
    return lines


def evaluate_saved_model(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Score the test folder with the saved model, write the metrics file, count invalid lines.

    The test lines are parsed once and stored with the invalid ones set apart,
    so scoring and the invalid count read the same parsed table.
    """
    run = output_path or new_run_dir(spark, "evaluation")
    samples, rejects = store_samples(read_table(spark, folder, "test_lines"), os.path.join(run, "parsed"))
    metrics = evaluate_scored(predict(add_bias(samples), saved_model(spark, folder))).cache()
    write_metrics(metrics, os.path.join(run, "metrics"))
    n_invalid = rejects.count()
    return metrics.select(*METRIC_COLUMNS, F.lit(n_invalid).cast("bigint").alias("n_invalid"))


def test_approx_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Binned AUC of the saved model on the test folder, for cheap monitoring."""
    return approx_auc(test_scores(spark, folder))


def test_score_quantiles(spark: SparkSession, folder: str, qs=SCORE_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``p`` (rank error at most ``1 / accuracy`` of the rows)."""
    scores = test_scores(spark, folder)
    values = scores.agg(F.percentile_approx("p", list(qs), accuracy).alias("v"))
    return values.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value")))
    )


def impression_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Click probability of every valid impression row, straight from the log."""
    samples, _ = build_samples(read_table(spark, folder, "impression_log"))
    scored = predict(add_bias(samples), saved_model(spark, folder))
    return scored.select("request_id", "pos", "date", "label", "p")


def ranked_request_items(spark: SparkSession, folder: str) -> DataFrame:
    """The items of every list request by click probability, as the list page would order them.

    The position shown is no feature here, since the ranking decides it. Log
    rows that repeat in every column count once; rows with an invalid feature
    list are left out. Items of equal probability share a rank.
    """
    log = read_table(spark, folder, "impression_log").distinct()
    valid = rows_where(parse_log_features(log), "valid", keep=True)
    no_position = F.lit(None).cast("bigint")
    samples = valid.select(
        "request_id", "item_id", "pos", sample_features(F.col("item"), F.col("user"), no_position).alias("features")
    )
    scored = predict(add_bias(samples), saved_model(spark, folder))
    best_first = Window.partitionBy("request_id").orderBy(F.col("p").desc())
    return scored.select("request_id", "item_id", "pos", "p", F.rank().over(best_first).alias("rank"))


def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per log date: the metrics of the saved model on that day's rows, and the rows rejected."""
    log = read_table(spark, folder, "impression_log")
    samples, rejects = build_and_store_samples(log, new_run_dir(spark, "log-samples"))
    scored = predict(add_bias(samples), saved_model(spark, folder))
    metrics = evaluate_scored(scored, ["date"])
    rejected = rejects.groupBy("date").agg(F.count(F.lit(1)).alias("n_rejected"))
    return metrics.join(rejected, "date", "left").select(
        "date", *METRIC_COLUMNS, F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected")
    )


# Reference SQL (DuckDB, tables as views of the same names) for the jobs above.

# Every feature occurrence of the test samples with its saved state, zeros when unknown.
TEST_FEATURE_STATE_SQL = f"""
WITH s AS ({TEST_SAMPLES_WITH_BIAS_SQL}), m AS ({SAVED_MODEL_SQL}),
     o AS (SELECT path, line_no, unnest(features) AS f,
                  CAST(unnest(generate_series(0, len(features) - 1)) AS INTEGER) AS idx FROM s)
SELECT o.path, o.line_no, o.idx, o.f.id AS feature_id, o.f.value AS value,
       coalesce(m.w, 0.0) AS w, coalesce(m.z, 0.0) AS z, coalesce(m.n, 0.0) AS n
FROM o LEFT JOIN m ON m.feature_id = o.f.id
"""

# Margin (added in feature order) and click probability of every valid test sample.
TEST_SCORES_SQL = f"""
WITH s AS ({TEST_SAMPLES_WITH_BIAS_SQL}), m AS ({SAVED_MODEL_SQL}),
     o AS (SELECT path, line_no, label, unnest(features) AS f,
                  unnest(generate_series(0, len(features) - 1)) AS idx FROM s),
     t AS (SELECT o.path, o.line_no, o.label, o.idx, coalesce(m.w, 0.0) * o.f.value AS term
           FROM o LEFT JOIN m ON m.feature_id = o.f.id),
     g AS (SELECT path, line_no, any_value(label) AS label,
                  list_reduce(list_prepend(CAST(0.0 AS DOUBLE), list(term ORDER BY idx)), lambda a, b: a + b) AS margin
           FROM t GROUP BY path, line_no)
SELECT path, line_no, label, margin, 1.0 / (1.0 + exp(-greatest(-50.0, least(50.0, margin)))) AS p FROM g
"""

# Negatives and positives per distinct score.
TEST_SCORE_COUNTS_SQL = f"""
SELECT p, CAST(sum(1 - label) AS BIGINT) AS neg, CAST(sum(label) AS BIGINT) AS pos
FROM ({TEST_SCORES_SQL}) GROUP BY p
"""

# Running totals over scores from high to low.
TEST_ROC_POINTS_SQL = f"""
SELECT p, neg, pos,
       CAST(sum(neg) OVER (ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum_neg,
       CAST(sum(pos) OVER (ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum_pos
FROM ({TEST_SCORE_COUNTS_SQL})
"""

# AUC, O/E and MAE (both variants of each) and class totals.
TEST_METRICS_SQL = f"""
SELECT sum(neg * (cum_pos - pos + pos / 2.0)) / NULLIF(CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE), 0) AS auc,
       sum(pos) / NULLIF(sum(p * (neg + pos)), 0) AS oe,
       sum(abs(p - pos / (neg + pos)) * (neg + pos)) / NULLIF(sum(neg + pos), 0) AS mae,
       sum(pos) / NULLIF(sum(p), 0) AS oe_compat,
       sum(abs(p - pos // (neg + pos)) * (neg + pos)) / NULLIF(sum(neg + pos), 0) AS mae_compat,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos,
       CAST(coalesce(sum(neg), 0) AS BIGINT) AS n_neg
FROM ({TEST_ROC_POINTS_SQL})
"""

TEST_AUC_SQL = f"SELECT auc, n_pos, n_neg FROM ({TEST_METRICS_SQL})"
TEST_OBSERVED_EXPECTED_SQL = f"SELECT oe, oe_compat FROM ({TEST_METRICS_SQL})"
TEST_MEAN_ABS_ERROR_SQL = f"SELECT mae, mae_compat FROM ({TEST_METRICS_SQL})"

# The three lines of the metrics file.
TEST_METRICS_FILE_SQL = f"""
SELECT 1 AS line_no, 'auc' AS name, auc AS value FROM ({TEST_METRICS_SQL})
UNION ALL SELECT 2, 'oe', oe_compat FROM ({TEST_METRICS_SQL})
UNION ALL SELECT 3, 'mae', mae_compat FROM ({TEST_METRICS_SQL})
"""

# The metrics plus the number of invalid test lines.
EVALUATE_SAVED_MODEL_SQL = f"""
SELECT m.*, CAST((SELECT count(*) FROM test_lines) - (SELECT count(*) FROM ({TEST_SAMPLES_WITH_BIAS_SQL})) AS BIGINT)
       AS n_invalid
FROM ({TEST_METRICS_SQL}) m
"""
