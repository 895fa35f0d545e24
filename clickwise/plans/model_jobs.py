"""Jobs over a saved model: loading, converting, writing and inspecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.functions.features import slot_of
from clickwise.plans.tables import SAVED_MODEL_SQL, read_table, saved_model
from clickwise.sources.model_text import model_with_source, read_model, write_model
from clickwise.sources.sample_text import lines_from_folder
from clickwise.workspace import new_run_dir

# Default number of text files a saved model is written as.
MODEL_FILES = 100


def load_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """The saved model, one state row per feature (the last line of an id wins)."""
    return saved_model(spark, folder)


def model_table_with_sources(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """The saved model as a columnar table, with the winning line's file and line number and the copy count.

    The table is written as Parquet and returned as read back.
    """
    table = model_with_source(read_table(spark, folder, "model_lines")).select(
        "feature_id",
        "w",
        "z",
        "n",
        F.col("source_path"),
        F.col("source_line_no"),
        "copies",
    )
    path = output_path or new_run_dir(spark, "model-table")
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def rewrite_saved_model(
    spark: SparkSession, folder: str, output_path: str | None = None, num_files: int = MODEL_FILES
) -> DataFrame:
    """Write the saved model back as ``id w z n`` text (every feature) into a new folder."""
    return write_model(saved_model(spark, folder), output_path or new_run_dir(spark, "model-text"), num_files)


def saved_model_round_trip(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Write the saved model as text and return what the written files hold."""
    target = output_path or new_run_dir(spark, "model-text")
    write_model(saved_model(spark, folder), target)
    return read_model(lines_from_folder(spark, target))


def serving_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The sparse serving model: features with ``w != 0`` and their slot."""
    model = saved_model(spark, folder)
    return model.where(F.col("w") != 0).select("feature_id", slot_of(F.col("feature_id")).alias("slot"), "w")


def slot_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per slot: features, non-zero weights, sum and max of ``|w|`` and mean ``n``."""
    model = saved_model(spark, folder)
    return model.groupBy(slot_of(F.col("feature_id")).alias("slot")).agg(
        F.count(F.lit(1)).alias("n_features"),
        F.sum((F.col("w") != 0).cast("bigint")).alias("n_nonzero"),
        F.sum(F.abs("w")).alias("sum_abs_w"),
        F.max(F.abs("w")).alias("max_abs_w"),
        F.avg("n").alias("mean_n"),
    )


def top_weights(spark: SparkSession, folder: str, per_slot: int = 10) -> DataFrame:
    """The ``per_slot`` largest ``|w|`` of each slot (ties by id), ranked from 1.

    A slot can hold most of the model, so ranking is two-stage: first within
    ``(slot, hash bucket of the id)``, which splits a large slot over many
    tasks, keeping ``per_slot`` candidates per bucket; then within the slot over
    at most ``buckets * per_slot`` candidates.
    """
    model = saved_model(spark, folder).where(F.col("w") != 0)
    keyed = model.select(
        slot_of(F.col("feature_id")).alias("slot"),
        F.struct((-F.abs("w")).alias("neg_abs"), F.col("feature_id"), F.col("w")).alias("e"),
    )
    buckets = 64
    bucketed = keyed.withColumn("_cw_b", F.pmod(F.xxhash64(F.col("e.feature_id")), F.lit(buckets)))
    local_rank = F.row_number().over(Window.partitionBy("slot", "_cw_b").orderBy("e"))
    candidates = bucketed.withColumn("_cw_r", local_rank).where(F.col("_cw_r") <= per_slot)
    final_rank = F.row_number().over(Window.partitionBy("slot").orderBy("e"))
    ranked = candidates.withColumn("rank", final_rank).where(F.col("rank") <= per_slot)
    return ranked.select(
        "slot", F.col("rank").cast("int").alias("rank"), F.col("e.feature_id").alias("feature_id"), F.col("e.w").alias("w")
    )


# Reference SQL (DuckDB, tables as views of the same names) for the jobs above.

# The saved model, one row per id.
LOAD_SAVED_MODEL_SQL = SAVED_MODEL_SQL

# The saved model with the winning line's origin and the number of lines per id.
MODEL_TABLE_WITH_SOURCES_SQL = r"""
SELECT feature_id, w, z, n, path AS source_path, line_no AS source_line_no, CAST(copies AS INTEGER) AS copies FROM (
  SELECT CAST(string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ' ')[1] AS BIGINT) AS feature_id,
         CAST(string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ' ')[2] AS DOUBLE) AS w,
         CAST(string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ' ')[3] AS DOUBLE) AS z,
         CAST(string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ' ')[4] AS DOUBLE) AS n,
         path, line_no,
         count(*) OVER (PARTITION BY CAST(string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ' ')[1] AS BIGINT)) AS copies,
         row_number() OVER (PARTITION BY CAST(string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ' ')[1] AS BIGINT)
                            ORDER BY path DESC, line_no DESC) AS rn
  FROM model_lines
) WHERE rn = 1
"""

# Features with a non-zero weight and their slot.
SERVING_WEIGHTS_SQL = f"SELECT feature_id, feature_id >> 32 AS slot, w FROM ({SAVED_MODEL_SQL}) WHERE w <> 0"

# Per slot: size, sparsity and weight magnitude.
SLOT_SUMMARY_SQL = f"""
SELECT feature_id >> 32 AS slot, count(*) AS n_features, CAST(sum(CASE WHEN w <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_nonzero,
       sum(abs(w)) AS sum_abs_w, max(abs(w)) AS max_abs_w, avg(n) AS mean_n
FROM ({SAVED_MODEL_SQL}) GROUP BY feature_id >> 32
"""

# The ten largest |w| per slot, ties by id.
TOP_WEIGHTS_SQL = f"""
SELECT slot, CAST(rank AS INTEGER) AS rank, feature_id, w FROM (
  SELECT feature_id >> 32 AS slot, feature_id, w,
         row_number() OVER (PARTITION BY feature_id >> 32 ORDER BY abs(w) DESC, feature_id) AS rank
  FROM ({SAVED_MODEL_SQL}) WHERE w <> 0
) WHERE rank <= 10
"""
