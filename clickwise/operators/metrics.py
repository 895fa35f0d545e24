"""Exact ranking and calibration metrics over distinct scores.

Scores are grouped by exact value (``score_counts``); running totals over the
distinct scores in descending order come from a range-partitioned prefix sum
(``ordering.with_running_sums``), never from a window that holds every score
in one task. Every metric can be computed per group (a date, a batch) in the
same pass.

Formulas, with ``cnt = neg + pos`` per distinct score ``p``, class totals
``N`` and ``P``, and ``above`` the positives with a strictly higher score::

    auc        = sum(neg * (above + pos / 2)) / (N * P)
    oe         = P / sum(p * cnt)
    oe_compat  = P / sum(p)                  each distinct score once
    mae        = sum(|p - pos / cnt| * cnt) / (N + P)
    mae_compat = sum(|p - (pos div cnt)| * cnt) / (N + P)

``oe_compat`` counts each distinct score once and ``mae_compat`` takes the
positive rate by integer division; both are kept for comparison with
reports computed that way.
Divisions by zero give null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.ordering import with_running_sums
from clickwise.operators.scoring import predict

# A per-group table with at most this many groups is broadcast back to the scores.
MAX_BROADCAST_GROUPS = 100_000


def score_counts(scored: DataFrame, group_cols: Sequence[str] = (), p_col: str = "p", label_col: str = "label") -> DataFrame:
    """Negatives and positives per exactly equal score (and group)."""
    label = F.col(label_col).cast("bigint")
    return scored.groupBy(*group_cols, F.col(p_col).alias("p")).agg(
        F.sum(F.lit(1) - label).alias("neg"), F.sum(label).alias("pos")
    )


def roc_points(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``cum_neg`` and ``cum_pos``: totals over scores ``>=`` this one within the group."""
    order = [F.col(c).asc_nulls_first() for c in group_cols] + [F.col("p").desc()]
    cum = with_running_sums(counts, order, {"_cw_cneg": "neg", "_cw_cpos": "pos"})
    if not group_cols:
        return cum.select(
            "p", "neg", "pos", F.col("_cw_cneg").alias("cum_neg"), F.col("_cw_cpos").alias("cum_pos")
        )
    # The first (highest) score of a group carries the totals of all earlier groups.
    starts = cum.groupBy(*group_cols).agg(
        F.min(F.col("_cw_cneg") - F.col("neg")).alias("_cw_sneg"),
        F.min(F.col("_cw_cpos") - F.col("pos")).alias("_cw_spos"),
    )
    n_groups = starts.limit(MAX_BROADCAST_GROUPS + 1).count()
    starts = F.broadcast(starts) if n_groups <= MAX_BROADCAST_GROUPS else starts
    return cum.join(starts, list(group_cols), "left").select(
        *group_cols,
        "p",
        "neg",
        "pos",
        (F.col("_cw_cneg") - F.col("_cw_sneg")).alias("cum_neg"),
        (F.col("_cw_cpos") - F.col("_cw_spos")).alias("cum_pos"),
    )


def metrics_from_points(points: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row (per group) with ``auc, oe, mae, oe_compat, mae_compat, n_pos, n_neg``."""
    neg, pos, p = F.col("neg"), F.col("pos"), F.col("p")
    cnt = neg + pos
    above = F.col("cum_pos") - pos
    n_pos = F.coalesce(F.sum(pos), F.lit(0)).cast("bigint")
    n_neg = F.coalesce(F.sum(neg), F.lit(0)).cast("bigint")
    agg = points.groupBy(*group_cols).agg(
        F.sum(neg * (above + pos / F.lit(2.0))).alias("_cw_auc_num"),
        F.sum(p * cnt).alias("_cw_expected"),
        F.sum(p).alias("_cw_p_once"),
        F.sum(F.abs(p - pos / cnt) * cnt).alias("_cw_abs"),
        F.sum(F.abs(p - (pos / cnt).cast("bigint")) * cnt).alias("_cw_abs_compat"),
        n_pos.alias("n_pos"),
        n_neg.alias("n_neg"),
    )
    total = (F.col("n_pos") + F.col("n_neg")).cast("double")
    return agg.select(
        *group_cols,
        F.try_divide(F.col("_cw_auc_num"), F.col("n_pos").cast("double") * F.col("n_neg").cast("double")).alias("auc"),
        F.try_divide(F.col("n_pos").cast("double"), F.col("_cw_expected")).alias("oe"),
        F.try_divide(F.col("_cw_abs"), total).alias("mae"),
        F.try_divide(F.col("n_pos").cast("double"), F.col("_cw_p_once")).alias("oe_compat"),
        F.try_divide(F.col("_cw_abs_compat"), total).alias("mae_compat"),
        "n_pos",
        "n_neg",
    )


def evaluate_scored(scored: DataFrame, group_cols: Sequence[str] = (), p_col: str = "p", label_col: str = "label") -> DataFrame:
    """All metrics from scored rows ``(p, label)``, globally or per group."""
    counts = score_counts(scored, group_cols, p_col, label_col)
    points = roc_points(counts, group_cols)
    return metrics_from_points(points, group_cols)


def auc(points: DataFrame) -> DataFrame:
    """Exact AUC (ties count one half) and class totals from ``roc_points``."""
    return metrics_from_points(points).select("auc", "n_pos", "n_neg")


def observed_expected(counts: DataFrame) -> DataFrame:
    """``oe = P / sum(p * cnt)`` and ``oe_compat = P / sum(p)`` (each distinct score once) from ``score_counts``."""
    cnt = F.col("neg") + F.col("pos")
    agg = counts.agg(F.sum("pos").alias("_cw_p"), F.sum(F.col("p") * cnt).alias("_cw_e"), F.sum("p").alias("_cw_once"))
    return agg.select(
        F.try_divide(F.col("_cw_p").cast("double"), F.col("_cw_e")).alias("oe"),
        F.try_divide(F.col("_cw_p").cast("double"), F.col("_cw_once")).alias("oe_compat"),
    )


def mean_abs_error(counts: DataFrame) -> DataFrame:
    """Count-weighted ``|p - positive rate|``: ``mae`` and ``mae_compat`` (rate by integer division)."""
    cnt = F.col("neg") + F.col("pos")
    rate = F.col("pos") / cnt
    agg = counts.agg(
        F.sum(F.abs(F.col("p") - rate) * cnt).alias("_cw_a"),
        F.sum(F.abs(F.col("p") - rate.cast("bigint")) * cnt).alias("_cw_c"),
        F.sum(cnt).cast("double").alias("_cw_n"),
    )
    return agg.select(
        F.try_divide(F.col("_cw_a"), F.col("_cw_n")).alias("mae"),
        F.try_divide(F.col("_cw_c"), F.col("_cw_n")).alias("mae_compat"),
    )


def evaluate(samples: DataFrame, model: DataFrame) -> DataFrame:
    """Score ``samples`` (bias already added) with ``model`` and return the one-row metrics."""
    return evaluate_scored(predict(samples, model))


def approx_auc(scored: DataFrame, step: float = 0.001, p_col: str = "p", label_col: str = "label") -> DataFrame:
    """AUC over scores rounded to a grid of log-odds, plus exact class totals.

    Pairs whose scores fall on the same grid point count one half, so the error
    is at most half the share of such pairs. Equal scores always share a point.
    The grid has about ``100 / step`` points at most, whatever the number of
    scores, so after one partially aggregated count the rest is a small table.
    """
    p = F.col(p_col).cast("double")
    tiny = F.lit(1e-22)
    log_odds = F.log(F.greatest(p, tiny)) - F.log(F.greatest(F.lit(1.0) - p, tiny))
    binned = scored.select(F.round(log_odds / F.lit(step)).alias("p"), F.col(label_col).alias("label"))
    above = Window.orderBy(F.col("p").desc()).rowsBetween(Window.unboundedPreceding, 0)
    points = score_counts(binned).withColumn("cum_pos", F.sum("pos").over(above))
    return metrics_from_points(points).select("auc", "n_pos", "n_neg")
