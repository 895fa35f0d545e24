"""Loading the workflow's tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table: ``impression_log``,
``train_lines``, ``train_files``, ``test_lines``, ``model_lines`` and
``slot_denylist``. The text tables hold one row per line of a file, exactly as
the jobs would read the files themselves (``path``, ``line_no``, ``line``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators.samples import add_bias
from clickwise.sources.denylist import read_denylist
from clickwise.sources.model_text import read_model
from clickwise.sources.sample_text import read_samples

DEFAULT_DATE = "2026-03-05"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; how it is split is left to Spark's file settings."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def samples_of(spark: SparkSession, folder: str, table: str = "train_lines", bias: bool = False) -> DataFrame:
    """Valid samples ``(path, line_no, label, features)`` of a sample-line table."""
    samples, _ = read_samples(read_table(spark, folder, table))
    return add_bias(samples) if bias else samples


def saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """The saved model of ``model_lines``, one row per feature (last line wins)."""
    return read_model(read_table(spark, folder, "model_lines"))


def denied_slots(spark: SparkSession, folder: str) -> DataFrame:
    return read_denylist(read_table(spark, folder, "slot_denylist"))


# Reference SQL (DuckDB, over the tables as views of the same names) stating
# what the jobs compute. Tests run it beside the Spark jobs and compare.

_SAMPLE_LINE_REGEX = r"[01](?: [+-]?[0-9]+:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)* *"


def _valid_samples_sql(table: str, bias: bool) -> str:
    features = (
        "list_prepend({'id': 0::BIGINT, 'value': 1.0::DOUBLE}, features)" if bias else "features"
    )
    return f"""
    SELECT path, line_no, label, {features} AS features FROM (
      SELECT path, line_no, CAST(substr(line, 1, 1) AS INTEGER) AS label, features,
             coalesce(list_bool_and(list_transform(features, lambda f:
                 f.id IS NOT NULL AND f.value IS NOT NULL AND isfinite(f.value))), true) AS values_ok
      FROM (
        SELECT path, line_no, line,
               list_transform(string_split(rtrim(line, ' '), ' ')[2:], lambda t: {{
                   'id': TRY_CAST(split_part(t, ':', 1) AS BIGINT),
                   'value': TRY_CAST(split_part(t, ':', 2) AS DOUBLE)}}) AS features
        FROM {table}
        WHERE regexp_full_match(line, '{_SAMPLE_LINE_REGEX}')
      )
    ) WHERE values_ok
    """


# Valid training samples, without and with the bias feature.
TRAIN_SAMPLES_SQL = _valid_samples_sql("train_lines", bias=False)
TRAIN_SAMPLES_WITH_BIAS_SQL = _valid_samples_sql("train_lines", bias=True)
# Valid test samples with the bias feature.
TEST_SAMPLES_WITH_BIAS_SQL = _valid_samples_sql("test_lines", bias=True)

# The saved model: one row per id, the line last in (path, line_no) order wins.
SAVED_MODEL_SQL = r"""
    SELECT feature_id, w, z, n FROM (
      SELECT CAST(string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ' ')[1] AS BIGINT) AS feature_id,
             CAST(string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ' ')[2] AS DOUBLE) AS w,
             CAST(string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ' ')[3] AS DOUBLE) AS z,
             CAST(string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ' ')[4] AS DOUBLE) AS n,
             row_number() OVER (PARTITION BY CAST(string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ' ')[1] AS BIGINT)
                                ORDER BY path DESC, line_no DESC) AS rn
      FROM model_lines
    ) WHERE rn = 1
"""

# The denied slots: one row per distinct trimmed integer line.
DENIED_SLOTS_SQL = r"SELECT DISTINCT CAST(regexp_replace(line, '^\s+|\s+$', '', 'g') AS BIGINT) AS slot FROM slot_denylist"
