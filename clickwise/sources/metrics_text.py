"""Metrics file: three text lines, AUC, then O/E, then MAE."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def metrics_lines(metrics: DataFrame) -> DataFrame:
    """``(line_no, name, value)`` of the metrics file: ``auc``, ``oe`` (``oe_compat``), ``mae`` (``mae_compat``)."""
    return metrics.select(
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("line_no"), F.lit("auc").alias("name"), F.col("auc").alias("value")),
                F.struct(F.lit(2).alias("line_no"), F.lit("oe").alias("name"), F.col("oe_compat").alias("value")),
                F.struct(F.lit(3).alias("line_no"), F.lit("mae").alias("name"), F.col("mae_compat").alias("value")),
            )
        )
    )


def write_metrics(metrics: DataFrame, path: str) -> DataFrame:
    """Write the metrics row as one text file of three lines into a new folder; return the lines.

    An undefined metric is written as ``NaN``.
    """
    lines = metrics_lines(metrics)
    ordered = lines.coalesce(1).sortWithinPartitions("line_no")
    text = ordered.select(F.coalesce(F.col("value").cast("string"), F.lit("NaN")).alias("value"))
    text.write.mode("errorifexists").text(path)
    return lines
