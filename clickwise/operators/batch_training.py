"""Training over ordered batches, with saved model versions and restarts.

``fit_batches`` stores all samples once as Parquet partitioned by ``batch_id``, so
each batch is read by partition pruning rather than a scan of everything, and then
trains the batches in order, carrying the model forward. Small batches in a row learn
in one job (``small_batches``).

The model is kept in layers (``model_store``): a batch reads the state of its own
features and writes only those back. Every finished batch is a version under
``model_dir``; those of batches that learn in one job are recorded together after it. A restarted run continues from the last one and stages and trains
only the later batches, so no batch is trained twice or skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.model_store import read_layers, starting_layers, train_layers, version_layers
from clickwise.operators.small_batches import plan_runs, sample_size
from clickwise.operators.training import empty_model
from clickwise.params import FtrlParams
from clickwise.streaming import epochs
from clickwise.workspace import new_run_dir


def stage_batches(samples: DataFrame, order: Sequence[Column | str], path: str, batch_col: str = "batch_id") -> DataFrame:
    """Write ``label``, ``features`` and the ``order`` (``place0`` and so on) partitioned by batch, and read them back."""
    places = [(F.col(c) if isinstance(c, str) else c).alias(f"place{i}") for i, c in enumerate(order)]
    staged = samples.where(F.col(batch_col).isNotNull()).select("label", "features", *places, batch_col)
    # Gathers a batch in few files, but divides a large one.
    staged.hint("rebalance", batch_col).write.mode("errorifexists").partitionBy(batch_col).parquet(path)
    return samples.sparkSession.read.schema(staged.schema).parquet(path)


def last_finished_batch(spark: SparkSession, model_dir: str) -> int | None:
    """The highest batch recorded as finished under ``model_dir``, or None."""
    last = epochs.latest_commit(spark, model_dir)
    return None if last is None else last[0]


def load_version(spark: SparkSession, model_dir: str, batch_id: int) -> DataFrame:
    """The model after ``batch_id``; empty if no batch up to it was finished."""
    return read_layers(spark, version_layers(spark, model_dir, below=int(batch_id) + 1) or [])


def fit_batches(
    samples: DataFrame,
    params: FtrlParams,
    init_model: DataFrame | None = None,
    order: Sequence[Column | str] = ("path", "line_no"),
    batch_col: str = "batch_id",
    model_dir: str | None = None,
    stop_after: int | None = None,
    resume: bool = False,
    scores_path: str | None = None,
    staging_path: str | None = None,
) -> DataFrame:
    """Train batch by batch in ``batch_col`` order and return the final model.

    ``samples`` has ``batch_col``, ``label``, ``features`` (bias added) and
    the ``order`` columns. Each batch is ranked by ``order`` within itself,
    sharded by rank and trained for ``params.passes`` passes from the model of
    the previous batch (the first from ``init_model``, or empty). With
    ``model_dir`` every finished batch can be restarted from: ``stop_after``
    ends the run after that batch, and ``resume`` continues from the last saved
    one. A folder with finished batches is refused unless ``resume`` is set.
    With ``scores_path`` every sample is scored before its batch trains; the table
    there gets ``batch_id, label, p``.
    """
    spark = samples.sparkSession
    init_model = empty_model(spark) if init_model is None else init_model
    done = None if model_dir is None else last_finished_batch(spark, model_dir)
    if done is not None:
        if not resume:
            raise ValueError(f"{model_dir} holds batches up to {done}: set resume to continue, or name a new folder")
        samples = samples.where(F.col(batch_col) > F.lit(done))
    if stop_after is not None:
        samples = samples.where(F.col(batch_col) <= F.lit(stop_after))
    layers = starting_layers(init_model, model_dir)
    staged = stage_batches(samples, order, staging_path or new_run_dir(spark, "staged-batches"), batch_col)
    sizes = staged.groupBy(batch_col).agg(sample_size()).orderBy(batch_col).collect()
    places = [c for c in staged.columns if c.startswith("place")]
    for batches, size in plan_runs(sizes):
        run = staged.where(F.col(batch_col).between(batches[0], batches[-1]))
        layers = train_layers(
            run,
            params,
            layers,
            places,
            root=model_dir,
            version=batches[-1],
            size=size,
            batch_col=batch_col,
            scores_path=scores_path,
            earlier=batches[:-1],
        )
    return read_layers(spark, layers)
