"""Jobs over the sample folders: parsing, validation, profiles and the batch plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.features import slot_of
from clickwise.operators.batches import plan_file_batches
from clickwise.operators.samples import add_bias, drop_slots
from clickwise.operators.sizing import broadcast_if_small
from clickwise.plans.tables import DENIED_SLOTS_SQL, TRAIN_SAMPLES_SQL, denied_slots, read_table, samples_of
from clickwise.sources.sample_text import sample_line, store_samples, write_sample_lines
from clickwise.workspace import cut_lineage, new_run_dir

KEYS = ["path", "line_no"]


def parse_training_lines(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Valid training samples; every line is parsed once and stored with the invalid ones set aside."""
    samples, _ = store_samples(read_table(spark, folder, "train_lines"), output_path or new_run_dir(spark, "samples"))
    return samples


def training_samples_with_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Valid training samples with the bias feature (id 0, value 1) in front."""
    return add_bias(samples_of(spark, folder))


def training_samples_without_denied_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Valid training samples with the features of denied slots removed (no bias yet)."""
    return drop_slots(samples_of(spark, folder), denied_slots(spark, folder))


def denied_slot_set(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct denied slots of the denylist table."""
    return denied_slots(spark, folder)


def rewrite_training_samples(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Write the valid training samples back as text and return ``(path, line_no, line)``."""
    samples = samples_of(spark, folder)
    lines = samples.select(*KEYS, sample_line("label", "features").alias("line"))
    write_sample_lines(lines, output_path or new_run_dir(spark, "samples-text"))
    return lines


def file_batches(spark: SparkSession, folder: str, files_per_batch: int = 1, byte_limit: int | None = None) -> DataFrame:
    """The ordered file batches of the training folder listing."""
    return plan_file_batches(read_table(spark, folder, "train_files"), files_per_batch, byte_limit)


def ingest_report(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Per eligible training file: line, validity, positive and feature-token counts.

    The lines of the eligible files are parsed once and stored as a columnar
    table (valid samples with ``path`` and ``line_no``, invalid lines set apart
    by a validity partition); the per-file counts are read from that table.
    Files with no lines still get a row of zeros.
    """
    files = plan_file_batches(read_table(spark, folder, "train_files")).select("path", "bytes")
    lines = read_table(spark, folder, "train_lines").join(broadcast_if_small(files.select("path")), "path", "left_semi")
    samples, rejects = store_samples(lines, output_path or new_run_dir(spark, "ingested"))
    valid = samples.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.sum("label").cast("bigint").alias("n_pos"),
        F.sum(F.size("features")).cast("bigint").alias("n_features"),
    )
    invalid = rejects.groupBy("path").agg(F.count(F.lit(1)).alias("n_invalid"))
    zero = F.lit(0).cast("bigint")
    n_valid = F.coalesce(F.col("n_valid"), zero)
    n_invalid = F.coalesce(F.col("n_invalid"), zero)
    return files.join(valid, "path", "left").join(invalid, "path", "left").select(
        "path",
        "bytes",
        (n_valid + n_invalid).alias("n_lines"),
        n_valid.alias("n_valid"),
        n_invalid.alias("n_invalid"),
        F.coalesce(F.col("n_pos"), zero).alias("n_pos"),
        F.coalesce(F.col("n_features"), zero).alias("n_features"),
    )


def _ids(features: str = "features") -> F.Column:
    return F.transform(features, lambda f: f["id"])


def _tagged_occurrences(samples: DataFrame) -> DataFrame:
    """``(_cw_sid, label, feature_id, slot)`` for every token, with a per-sample row id."""
    tagged = samples.withColumn("_cw_sid", F.monotonically_increasing_id())
    return tagged.select("_cw_sid", "label", F.explode(_ids()).alias("feature_id")).withColumn(
        "slot", slot_of(F.col("feature_id"))
    )


def slot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per slot of the training samples: tokens, distinct ids, samples with it and positives among them.

    Tokens are first counted per ``(slot, sample)`` (keys spread evenly), then
    per slot with map-side partial aggregation, so a slot present in every
    sample collapses before the shuffle instead of landing in one task.
    """
    occ = _tagged_occurrences(samples_of(spark, folder))
    per_sample = occ.groupBy("slot", "_cw_sid").agg(F.count(F.lit(1)).alias("k"), F.first("label").alias("label"))
    per_slot = per_sample.groupBy("slot").agg(
        F.sum("k").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("samples_with"),
        F.sum("label").cast("bigint").alias("positives_with"),
    )
    distinct_ids = (
        occ.select("slot", "feature_id").distinct().groupBy("slot").agg(F.count(F.lit(1)).alias("distinct_ids"))
    )
    return per_slot.join(distinct_ids, "slot").select(
        "slot", "occurrences", "distinct_ids", "samples_with", "positives_with"
    )


def feature_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature id: samples carrying it, token occurrences and positives among those samples.

    Two aggregates, both linear in the tokens: per ``(feature id, sample)``
    (keys spread evenly, since every sample differs), then per feature id with
    map-side partial aggregation, which collapses an id present in every
    sample before the shuffle.
    """
    occ = _tagged_occurrences(samples_of(spark, folder))
    per_sample = occ.groupBy("feature_id", "_cw_sid").agg(
        F.count(F.lit(1)).alias("k"), F.first("label").alias("label")
    )
    return per_sample.groupBy("feature_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum("k").cast("bigint").alias("n_occurrences"),
        F.sum("label").cast("bigint").alias("n_pos"),
    )


def denylist_effect(spark: SparkSession, folder: str) -> DataFrame:
    """What the denylist removes: per denied slot, and a total row with ``slot`` null."""
    slots = denied_slots(spark, folder)
    samples = samples_of(spark, folder)
    occ = _tagged_occurrences(samples).join(slots.select("slot"), "slot", "left_semi")
    per_sample_slot = occ.groupBy("slot", "_cw_sid").agg(F.count(F.lit(1)).alias("k"))
    per_slot = per_sample_slot.groupBy("slot").agg(
        F.sum("k").cast("bigint").alias("removed"), F.count(F.lit(1)).alias("samples_hit")
    )
    rows = slots.join(per_slot, "slot", "left").select(
        F.col("slot"),
        F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
        F.coalesce("samples_hit", F.lit(0)).cast("bigint").alias("samples_hit"),
        F.lit(None).cast("bigint").alias("emptied"),
    )
    left = drop_slots(samples.withColumn("before", F.size("features")), slots)
    flagged = left.select("before", (F.col("before") - F.size("features")).alias("n_denied"))
    n_denied = F.col("n_denied")
    total = flagged.agg(
        F.lit(None).cast("bigint").alias("slot"),
        F.coalesce(F.sum(n_denied), F.lit(0)).cast("bigint").alias("removed"),
        F.coalesce(F.sum((n_denied > 0).cast("bigint")), F.lit(0)).alias("samples_hit"),
        F.coalesce(F.sum(((F.col("before") > 0) & (n_denied == F.col("before"))).cast("bigint")), F.lit(0)).alias(
            "emptied"
        ),
    )
    return rows.unionByName(total)


def _slot_occurrences(samples: DataFrame) -> DataFrame:
    return samples.select(F.explode(_ids()).alias("feature_id")).select(
        "feature_id", slot_of(F.col("feature_id")).alias("slot")
    )


def approx_distinct_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Per slot: estimated distinct ids (a HyperLogLog sketch of 2^14 registers) and exact occurrences."""
    return (
        _slot_occurrences(samples_of(spark, folder))
        .groupBy("slot")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("feature_id", 14)).alias("distinct_ids"),
            F.count(F.lit(1)).alias("occurrences"),
        )
    )


def hot_features(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Feature ids carried by at least ``min_share`` of the training samples, with their sample counts.

    Ids are made distinct within each sample, counted with a partial + final
    aggregate (hot ids collapse map-side), and kept when their count reaches
    the share; the result is exact, which is within any tolerance.
    """
    samples = samples_of(spark, folder)
    n = samples.count()
    threshold = min_share * n
    ids = samples.select(F.explode(F.array_distinct(F.transform("features", lambda f: f["id"]))).alias("feature_id"))
    counts = ids.groupBy("feature_id").agg(F.count(F.lit(1)).alias("n_samples"))
    return counts.where(F.col("n_samples") >= F.lit(threshold))


# Reference SQL (DuckDB, tables as views of the same names) for the jobs above.

# The denied slots.
DENIED_SLOT_SET_SQL = DENIED_SLOTS_SQL

# One file per batch, eligible files in path order.
FILE_BATCHES_SQL = """
SELECT path, bytes, CAST(row_number() OVER (ORDER BY path) - 1 AS BIGINT) AS batch_id, CAST(0 AS INTEGER) AS file_order
FROM train_files WHERE NOT is_dir AND bytes > 0
"""

# Per eligible training file: line, validity, positive and feature-token counts.
INGEST_REPORT_SQL = f"""
WITH v AS ({TRAIN_SAMPLES_SQL}),
     f AS (SELECT path, bytes FROM train_files WHERE NOT is_dir AND bytes > 0),
     nl AS (SELECT path, count(*) AS n_lines FROM train_lines GROUP BY path),
     nv AS (SELECT path, count(*) AS n_valid, sum(label) AS n_pos, sum(len(features)) AS n_features
            FROM v GROUP BY path)
SELECT f.path, f.bytes,
       CAST(coalesce(n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(n_valid, 0) AS BIGINT) AS n_valid,
       CAST(coalesce(n_lines, 0) - coalesce(n_valid, 0) AS BIGINT) AS n_invalid,
       CAST(coalesce(n_pos, 0) AS BIGINT) AS n_pos,
       CAST(coalesce(n_features, 0) AS BIGINT) AS n_features
FROM f LEFT JOIN nl USING (path) LEFT JOIN nv USING (path)
"""

_TRAIN_OCCURRENCES_SQL = f"""
SELECT path, line_no, label, f.id AS feature_id, f.id >> 32 AS slot
FROM (SELECT path, line_no, label, unnest(features) AS f FROM ({TRAIN_SAMPLES_SQL}))
"""

# Per slot: tokens, distinct ids, samples with the slot, positives among them.
SLOT_PROFILE_SQL = f"""
SELECT slot, count(*) AS occurrences, count(DISTINCT feature_id) AS distinct_ids,
       count(DISTINCT (path, line_no)) AS samples_with,
       count(DISTINCT CASE WHEN label = 1 THEN (path, line_no) END) AS positives_with
FROM ({_TRAIN_OCCURRENCES_SQL}) GROUP BY slot
"""

# Per feature id: samples carrying it, tokens, positives among those samples.
FEATURE_COUNTS_SQL = f"""
SELECT feature_id, count(DISTINCT (path, line_no)) AS n_samples, count(*) AS n_occurrences,
       count(DISTINCT CASE WHEN label = 1 THEN (path, line_no) END) AS n_pos
FROM ({_TRAIN_OCCURRENCES_SQL}) GROUP BY feature_id
"""

# What the denylist removes, per denied slot and in total (slot null).
DENYLIST_EFFECT_SQL = f"""
WITH s AS ({TRAIN_SAMPLES_SQL}),
     d AS ({DENIED_SLOTS_SQL}),
     o AS ({_TRAIN_OCCURRENCES_SQL}),
     per AS (SELECT d.slot, count(o.slot) AS removed,
                    count(DISTINCT CASE WHEN o.slot IS NOT NULL THEN (o.path, o.line_no) END) AS samples_hit
             FROM d LEFT JOIN o ON o.slot = d.slot GROUP BY d.slot),
     hits AS (SELECT o.path, o.line_no, count(*) AS k FROM o JOIN d ON o.slot = d.slot
              GROUP BY o.path, o.line_no)
SELECT slot, CAST(removed AS BIGINT) AS removed, CAST(samples_hit AS BIGINT) AS samples_hit,
       CAST(NULL AS BIGINT) AS emptied FROM per
UNION ALL
SELECT CAST(NULL AS BIGINT), CAST(coalesce(sum(h.k), 0) AS BIGINT), CAST(count(h.k) AS BIGINT),
       CAST(coalesce(sum(CASE WHEN h.k = len(s.features) AND len(s.features) > 0 THEN 1 ELSE 0 END), 0) AS BIGINT)
FROM s LEFT JOIN hits h USING (path, line_no)
"""
