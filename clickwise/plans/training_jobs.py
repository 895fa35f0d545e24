"""Training jobs: single rounds, whole fits, batch runs, restarts and reports.

All use the example hyperparameters (alpha 0.15, beta 1, L1 1, L2 1, bias on)
unless stated otherwise. Samples are ranked by ``(path, line_no)`` and rank
``r`` goes to shard ``(r - 1) mod k``, learning in rank order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.features import slot_of
from clickwise.operators.admission import keep_frequent_features
from clickwise.operators.batch_training import fit_batches
from clickwise.operators.batches import plan_file_batches, tag_batches
from clickwise.operators.interactions import InteractionParams, fit_interactions, predict_interactions
from clickwise.operators.metrics import evaluate, evaluate_scored
from clickwise.operators.samples import add_bias, build_and_store_samples, build_samples, drop_slots, sample_negatives
from clickwise.operators.scoring import predict
from clickwise.operators.training import (
    assign_shards,
    average_states,
    empty_model,
    fit,
    rank_samples,
    reconcile_state,
    shuffle_order,
    train_shards,
    training_round,
    upsert_model,
)
from clickwise.params import EXAMPLE_PARAMS, FtrlParams
from clickwise.plans.tables import DEFAULT_DATE, denied_slots, read_table, samples_of, saved_model
from clickwise.schemas import METRIC_COLUMNS
from clickwise.sources.impression_log import log_order
from clickwise.sources.metrics_text import write_metrics
from clickwise.sources.model_text import read_model, write_model
from clickwise.sources.sample_text import lines_from_folder, list_files, store_samples
from clickwise.workspace import cut_lineage, new_run_dir

KEYS = ["path", "line_no"]
SAMPLE_ORDER = ("path", "line_no")


def with_bias_if(samples: DataFrame, params: FtrlParams) -> DataFrame:
    """Prepend the bias feature when ``params.fit_bias`` is set."""
    return add_bias(samples) if params.fit_bias else samples


def _ranked_training(spark: SparkSession, folder: str) -> DataFrame:
    samples = samples_of(spark, folder, bias=True)
    return rank_samples(samples, SAMPLE_ORDER)


def shard_assignment(spark: SparkSession, folder: str, k: int = 8, seed: int = 7, pass_no: int = 0) -> DataFrame:
    """Shard and per-pass order of every training sample."""
    sharded = assign_shards(_ranked_training(spark, folder), k)
    return shuffle_order(sharded, seed, pass_no).select(*KEYS, "shard", "ord")


def one_round_states(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """One pass per shard from the saved model: the touched state of each shard."""
    sharded = assign_shards(_ranked_training(spark, folder), k)
    return train_shards(sharded, saved_model(spark, folder), EXAMPLE_PARAMS.with_(num_shards=k))


def averaged_states(spark: SparkSession, folder: str) -> DataFrame:
    """One round from the saved model, merged: per feature, the mean state over the shards that touched it."""
    return average_states(one_round_states(spark, folder))


def reconciled_states(spark: SparkSession, folder: str) -> DataFrame:
    """The averaged states of one round with ``z`` realigned to the averaged weights."""
    return reconcile_state(averaged_states(spark, folder).select("feature_id", "w", "z", "n"), EXAMPLE_PARAMS)


def upserted_model(spark: SparkSession, folder: str) -> DataFrame:
    """The saved model after merging one averaged round into it."""
    updates = averaged_states(spark, folder).select("feature_id", "w", "z", "n")
    return upsert_model(saved_model(spark, folder), updates)


def fit_training_folder(
    spark: SparkSession, folder: str, k: int = 8, passes: int = 2, reconcile: bool = False
) -> DataFrame:
    """``fit`` on all valid training samples as one batch, from an empty model."""
    params = EXAMPLE_PARAMS.with_(num_shards=k, passes=passes, reconcile=reconcile)
    return fit(_ranked_training(spark, folder), params, empty_model(spark), rank_col="rank")


def fit_shuffled(spark: SparkSession, folder: str, seed: int = 1, k: int = 8, passes: int = 2) -> DataFrame:
    """``fit`` with a fresh order in every pass: samples sorted by the MD5 of ``seed:pass:path:line_no``."""
    sharded = assign_shards(_ranked_training(spark, folder), k)
    model = empty_model(spark)
    for pass_no in range(1, passes + 1):
        digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(str(pass_no)), "path", F.col("line_no").cast("string")))
        # 15 hexadecimal digits fit a long and sort like the text.
        place = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
        model = training_round(sharded.withColumn("ord", place), model, EXAMPLE_PARAMS.with_(num_shards=k))
    return model


def fit_one_pass(spark: SparkSession, folder: str) -> DataFrame:
    """One pass of 8-shard training over all training samples from an empty model."""
    return fit_training_folder(spark, folder, k=8, passes=1)


def fit_one_pass_reconciled(spark: SparkSession, folder: str) -> DataFrame:
    """One pass of 8-shard training with ``z`` realigned after the merge."""
    return fit_training_folder(spark, folder, k=8, passes=1, reconcile=True)


def _batched_training(spark: SparkSession, folder: str, files_per_batch: int, slots: DataFrame | None = None) -> DataFrame:
    plan = plan_file_batches(read_table(spark, folder, "train_files"), files_per_batch)
    samples = samples_of(spark, folder)
    if slots is not None:
        samples = drop_slots(samples, slots)
    return tag_batches(add_bias(samples), plan)


def fit_by_batches(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = 2,
    passes: int = 1,
    warm: bool = False,
    **kwargs,
) -> DataFrame:
    """Batch-by-batch training over the training folder (optionally from the saved model)."""
    samples = _batched_training(spark, folder, files_per_batch)
    init = saved_model(spark, folder) if warm else empty_model(spark)
    return fit_batches(samples, EXAMPLE_PARAMS.with_(passes=passes), init, SAMPLE_ORDER, **kwargs)


def fit_two_files_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch training with two files per batch, one pass each, from an empty model."""
    return fit_by_batches(spark, folder, files_per_batch=2, passes=1)


def fit_two_passes_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch training with one file per batch and two passes per batch, from an empty model."""
    return fit_by_batches(spark, folder, files_per_batch=1, passes=2)


def warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Continue the saved model over the training batches, one file per batch."""
    return fit_by_batches(spark, folder, files_per_batch=1, passes=1, warm=True)


def resumed_warm_start(spark: SparkSession, folder: str, stop_after: int = 1, model_dir: str | None = None) -> DataFrame:
    """Warm start stopped after ``stop_after``, then restarted from its saved model."""
    model_dir = model_dir or new_run_dir(spark, "model-versions")
    fit_by_batches(spark, folder, files_per_batch=1, warm=True, model_dir=model_dir, stop_after=stop_after)
    return fit_by_batches(spark, folder, files_per_batch=1, warm=True, model_dir=model_dir, resume=True)


def progressive_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Score each batch with the model learned before it, then train on it.

    The scores are kept in a table, which gives the metrics of all batches at once.
    """
    samples = _batched_training(spark, folder, 1)
    plan = plan_file_batches(read_table(spark, folder, "train_files"), 1)
    target = new_run_dir(spark, "batch-scores")
    schema = "batch_id bigint, label int, p double"
    spark.createDataFrame([], schema).write.parquet(target)
    fit_batches(samples, EXAMPLE_PARAMS, saved_model(spark, folder), SAMPLE_ORDER, scores_path=target)
    metrics = evaluate_scored(spark.read.schema(schema).parquet(target), ["batch_id"])
    files = plan.groupBy("batch_id").agg(F.count(F.lit(1)).cast("int").alias("n_files"))
    # A batch without valid samples has no metrics, but keeps its row.
    return files.join(metrics, "batch_id", "left").na.fill(0, ["n_pos", "n_neg"]).select("batch_id", "n_files", *METRIC_COLUMNS)


def model_changes(spark: SparkSession, folder: str, tol: float = 1e-9) -> DataFrame:
    """Per slot, how a warm-started run changed the saved model."""
    before = saved_model(spark, folder)
    after = warm_start(spark, folder)
    b = before.select("feature_id", *[F.col(c).alias(f"b_{c}") for c in ("w", "z", "n")])
    a = after.select("feature_id", *[F.col(c).alias(f"a_{c}") for c in ("w", "z", "n")])
    both = b.join(a, "feature_id", "full_outer")

    def differs(c: str):
        x, y = F.col(f"b_{c}"), F.col(f"a_{c}")
        return F.abs(x - y) > F.lit(tol) * F.greatest(F.abs(x), F.abs(y))

    in_both = F.col("b_w").isNotNull() & F.col("a_w").isNotNull()
    changed = in_both & (differs("w") | differs("z") | differs("n"))
    return both.groupBy(slot_of(F.col("feature_id")).alias("slot")).agg(
        F.sum((F.col("b_w").isNull()).cast("bigint")).alias("n_new"),
        F.sum(changed.cast("bigint")).alias("n_changed"),
        F.sum((in_both & ~changed).cast("bigint")).alias("n_unchanged"),
        F.sum((in_both & (F.col("b_w") != 0) & (F.col("a_w") == 0)).cast("bigint")).alias("n_zeroed"),
        F.sum(((F.coalesce(F.col("b_w"), F.lit(0.0)) == 0) & (F.col("a_w") != 0)).cast("bigint")).alias("n_activated"),
        F.avg(F.when(in_both, F.abs(F.col("a_w") - F.col("b_w")))).alias("mean_abs_dw"),
    )


def train_and_evaluate_frames(
    train: DataFrame,
    test: DataFrame | None = None,
    init_model: DataFrame | None = None,
    denylist=None,
    params: FtrlParams = EXAMPLE_PARAMS,
    batch_col: str | None = "batch_id",
    model_path: str | None = None,
    metrics_path: str | None = None,
    order=SAMPLE_ORDER,
) -> tuple[DataFrame, DataFrame | None]:
    """Filter, train, save and evaluate, on DataFrames.

    ``train`` holds valid samples (``label``, ``features``, the ``order``
    columns and, for batch training, ``batch_col``). Denied slots are dropped
    from the training samples only, the bias is added (``params.fit_bias``),
    and the model is trained batch by batch (or as one batch when
    ``batch_col`` is None) from ``init_model``. The model, every feature
    included, is written to ``model_path`` and the metrics of ``test``
    (scored without the denylist) to ``metrics_path``. With no training rows
    the initial model is written back unchanged.
    """
    spark = train.sparkSession
    samples = train if denylist is None else drop_slots(train, denylist)
    samples = with_bias_if(samples, params)
    start = init_model if init_model is not None else empty_model(spark)
    if batch_col is None:
        model = fit(samples, params, start, rank_col=None, order=list(order))
    else:
        model = fit_batches(samples, params, start, order, batch_col=batch_col)
    if model_path is not None:
        write_model(model, model_path)
    if test is None:
        return model, None
    metrics = evaluate_scored(predict(with_bias_if(test, params), model)).cache()
    if metrics_path is not None:
        write_metrics(metrics, metrics_path)
    return model, metrics.select(*METRIC_COLUMNS)


def train_and_evaluate(
    spark: SparkSession,
    folder: str,
    params: FtrlParams = EXAMPLE_PARAMS,
    files_per_batch: int = 1,
    model_path: str | None = None,
    metrics_path: str | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """The whole training job over a folder of tables.

    Training and test lines are validated once and stored with the invalid
    ones set apart (under ``rejects_path``),
    denied slots dropped from training, the bias added, and the saved model
    warm-started over the file batches. The final model (every feature) and
    the test metrics are written; the test samples are scored without the
    denylist.
    """
    parsed_dir = rejects_path or new_run_dir(spark, "parsed-lines")
    samples, _ = store_samples(read_table(spark, folder, "train_lines"), os.path.join(parsed_dir, "train"))
    test_samples, _ = store_samples(read_table(spark, folder, "test_lines"), os.path.join(parsed_dir, "test"))
    plan = plan_file_batches(read_table(spark, folder, "train_files"), files_per_batch)
    _, metrics = train_and_evaluate_frames(
        tag_batches(samples, plan),
        test_samples,
        saved_model(spark, folder),
        denied_slots(spark, folder),
        params,
        model_path=model_path or new_run_dir(spark, "final-model"),
        metrics_path=metrics_path or new_run_dir(spark, "metrics"),
    )
    return metrics


def train_from_folders(
    spark: SparkSession,
    train_folder: str,
    output: str,
    test_folder: str | None = None,
    model_folder: str | None = None,
    denylist=None,
    params: FtrlParams = EXAMPLE_PARAMS,
    files_per_batch: int = 1,
    byte_limit: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """The whole training job over folders of text files; returns ``(model, metrics)``.

    The files of ``train_folder`` are listed, split into batches of at most
    ``files_per_batch`` files that close at ``byte_limit`` bytes, and trained
    from the model in ``model_folder`` (or from nothing). The new folder
    ``output`` gets ``model``, ``metrics`` and the parsed lines with the invalid
    ones set apart (``train/valid=false``). Without training files the model
    comes back unchanged.
    """
    plan = plan_file_batches(list_files(spark, train_folder), files_per_batch, byte_limit)
    samples, _ = store_samples(lines_from_folder(spark, train_folder), os.path.join(output, "train"))
    test = None
    if test_folder is not None:
        test, _ = store_samples(lines_from_folder(spark, test_folder), os.path.join(output, "test"))
    return train_and_evaluate_frames(
        tag_batches(samples, plan),
        test,
        None if model_folder is None else read_model(lines_from_folder(spark, model_folder)),
        denylist,
        params,
        model_path=os.path.join(output, "model"),
        metrics_path=None if test is None else os.path.join(output, "metrics"),
    )


def daily_train_from_log(
    spark: SparkSession,
    folder: str,
    date: str = DEFAULT_DATE,
    params: FtrlParams = EXAMPLE_PARAMS,
    model_path: str | None = None,
    metrics_path: str | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """Daily refresh: one day's log rows become samples that continue the saved model."""
    day = read_table(spark, folder, "impression_log").where(F.col("date") == F.lit(date))
    samples, _ = build_and_store_samples(
        day,
        rejects_path or new_run_dir(spark, "daily-parsed"),
        keep_cols=("log_time", "request_id", "pos", "item_feat", "user_feat", "action_type"),
    )
    samples = with_bias_if(drop_slots(samples, denied_slots(spark, folder)), params)
    ranked = rank_samples(samples, log_order())
    model = fit(ranked, params, saved_model(spark, folder), rank_col="rank")
    write_model(model, model_path or new_run_dir(spark, "daily-model"))
    test = samples_of(spark, folder, "test_lines", bias=params.fit_bias)
    metrics = evaluate_scored(predict(test, model)).cache()
    write_metrics(metrics, metrics_path or new_run_dir(spark, "metrics"))
    return metrics.select(*METRIC_COLUMNS)


def learn_click_model(
    spark: SparkSession,
    folder: str,
    train_dates: tuple[str, str] = ("2026-03-02", "2026-03-07"),
    test_date: str = "2026-03-08",
    params: FtrlParams = EXAMPLE_PARAMS,
) -> DataFrame:
    """Learn from six days of the log and report the metrics on the seventh."""
    log = read_table(spark, folder, "impression_log")
    keep = ("log_time", "request_id", "pos", "item_feat", "user_feat", "action_type")
    train_rows = log.where(F.col("date").between(train_dates[0], train_dates[1]))
    test_rows = log.where(F.col("date") == F.lit(test_date))
    train, _ = build_samples(train_rows, keep_cols=keep)
    test, _ = build_samples(test_rows, keep_cols=("request_id",))
    model = fit(rank_samples(with_bias_if(train, params), log_order()), params, empty_model(spark), rank_col="rank")
    return evaluate_scored(predict(with_bias_if(test, params), model)).select(*METRIC_COLUMNS)


def train_on_sampled_negatives(spark: SparkSession, folder: str, sixteenths: int = 4, model_path: str | None = None) -> DataFrame:
    """Train on all clicks and a quarter of the non-clicks, weighted, and evaluate on all test samples.

    One row: the training samples kept, the features of the model, and its
    metrics. Clicks are rare, so most of the training work goes while
    predictions stay calibrated.
    """
    kept = sample_negatives(samples_of(spark, folder, bias=True), KEYS, sixteenths)
    ranked = cut_lineage(rank_samples(kept, SAMPLE_ORDER))
    model = fit(ranked, EXAMPLE_PARAMS, empty_model(spark))
    write_model(model, model_path or new_run_dir(spark, "sampled-model"))
    metrics = evaluate(samples_of(spark, folder, "test_lines", bias=True), model)
    sizes = [F.lit(table.count()).cast("bigint").alias(name) for name, table in (("n_train", ranked), ("n_features", model))]
    return metrics.select(*sizes, *METRIC_COLUMNS)


def learn_interactions(
    spark: SparkSession, folder: str, params: InteractionParams = InteractionParams(), model_path: str | None = None
) -> DataFrame:
    """Learn a click model with feature pairs from the training folder; its metrics on the test folder.

    The model (``feature_id, weight, vector``) goes to ``model_path`` as Parquet.
    """
    model = fit_interactions(_ranked_training(spark, folder), params)
    weights = model.select("feature_id", F.col("params")[0].alias("weight"), F.slice("params", 2, params.size).alias("vector"))
    weights.write.parquet(model_path or new_run_dir(spark, "interaction-model"))
    scored = predict_interactions(samples_of(spark, folder, "test_lines", bias=True), model, params.size)
    return evaluate_scored(scored).select(*METRIC_COLUMNS)


def train_without_rare_features(spark: SparkSession, folder: str, least_samples: int = 5, model_path: str | None = None) -> DataFrame:
    """One pass of training in which features of fewer than ``least_samples`` samples never enter the model."""
    samples = cut_lineage(samples_of(spark, folder))
    admitted = add_bias(keep_frequent_features(samples, KEYS, least_samples))
    model = fit(rank_samples(admitted, SAMPLE_ORDER), EXAMPLE_PARAMS, empty_model(spark))
    write_model(model, model_path or new_run_dir(spark, "admitted-model"))
    return model
