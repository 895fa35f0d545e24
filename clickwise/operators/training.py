"""Sharded FTRL-Proximal training with per-feature averaging, over DataFrames.

One round of training on a batch of samples:

1. ``assign_shards``: every sample gets a shard (local learner) and an order.
2. ``train_shards``: the distinct ``(shard, feature_id)`` pairs are joined to
   the model to give each shard only the state it needs; state and samples are
   sorted into one partition per shard, and each shard learns sequentially as
   its rows stream by (``ftrl_kernel``). Only touched features come back.
3. ``average_states``: per feature, the plain mean of ``w``, ``z`` and ``n``
   over the shards that touched it (a partial + final hash aggregate).
4. optional ``reconcile_state``, then ``upsert_model`` into the model.

The model is a DataFrame ``(feature_id, w, z, n)`` hash-partitioned by
``feature_id`` and cut from its lineage after every round, so neither the
driver nor any single task ever holds it whole. A worker holds the state of its
shard's features and one Arrow batch of samples, however many samples there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark import cloudpickle

from clickwise.operators import ftrl_kernel
from clickwise.operators.ftrl_kernel import shard_learner
from clickwise.operators.ordering import with_row_index
from clickwise.params import FtrlParams
from clickwise.schemas import MODEL_SCHEMA, SHARD_STATE_SCHEMA
from clickwise.workspace import cut_lineage

# Ship the kernel's code with each task, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(ftrl_kernel)


def empty_model(spark: SparkSession) -> DataFrame:
    """A model with no features: every feature starts at ``w = z = n = 0``."""
    return spark.createDataFrame([], MODEL_SCHEMA)


def model_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def rank_samples(samples: DataFrame, order: Sequence[Column | str], rank_col: str = "rank") -> DataFrame:
    """Add the 1-based rank of every sample in ``order`` (ties broken arbitrarily)."""
    return with_row_index(samples, order, rank_col)


def assign_shards(samples: DataFrame, num_shards: int, rank_col: str = "rank") -> DataFrame:
    """``shard = (rank - 1) mod k`` and ``ord = rank``: rank order within every shard.

    Interleaving by rank gives every non-empty shard at least ``floor(N / k)``
    samples and keeps shard membership independent of the pass.
    """
    return samples.withColumn("shard", F.pmod(F.col(rank_col) - 1, F.lit(num_shards)).cast("int")).withColumn(
        "ord", F.col(rank_col).cast("bigint")
    )


def shuffle_order(samples: DataFrame, seed: int, pass_no: int, rank_col: str = "rank") -> DataFrame:
    """A fresh within-shard order per ``(seed, pass_no)``, reproducible across runs.

    ``ord`` is a 64-bit hash of the seed, the pass and the rank, so the same
    pair always gives the same order and another pass gives another; the
    kernel breaks the (vanishingly rare) hash ties by rank.
    """
    return samples.withColumn("ord", F.xxhash64(F.lit(int(seed)), F.lit(int(pass_no)), F.col(rank_col)))


def _learner_rows(sharded: DataFrame, model: DataFrame) -> DataFrame:
    """State and samples in one table, ready to sort into learning order.

    ``tie`` orders samples that share an ``ord`` by content, so the learning
    order never depends on the order rows arrive from the shuffle.
    """
    samples = sharded.select(
        F.col("shard").cast("int").alias("shard"),
        F.lit(True).alias("is_sample"),
        F.col("ord").cast("bigint").alias("ord"),
        F.xxhash64("label", "features").alias("tie"),
        F.col("label").cast("double").alias("label"),
        (F.col("weight").cast("double") if "weight" in sharded.columns else F.lit(1.0)).alias("weight"),
        F.transform("features", lambda f: f["id"]).alias("ids"),
        F.transform("features", lambda f: f["value"]).alias("vals"),
    )
    state = state_slices(sharded, model).select(
        "shard",
        F.lit(False).alias("is_sample"),
        F.col("feature_id").alias("ord"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("w", "z", "n")],
    )
    return state.unionByName(samples, allowMissingColumns=True)


def state_slices(sharded: DataFrame, model: DataFrame) -> DataFrame:
    """The model state of every distinct ``(shard, feature_id)`` pair; new ids get nulls.

    A hot id appears at most once per shard here, so this join cannot skew.
    """
    pairs = sharded.select(
        F.col("shard").cast("int").alias("shard"),
        F.explode(F.transform("features", lambda f: f["id"])).alias("feature_id"),
    ).distinct()
    return pairs.join(model.select("feature_id", "w", "z", "n"), "feature_id", "left").select(
        "shard", "feature_id", "w", "z", "n"
    )


# Keys per shard count; Spark's partitioning hash is fixed, so they never change.
_SHARD_KEYS: dict[int, list[int]] = {}


def shard_partition_keys(spark: SparkSession, num_shards: int) -> list[int]:
    """One integer key per shard such that hash-partitioning the keys into
    ``num_shards`` partitions puts every shard in its own partition.

    Hashing the shard numbers themselves lets several shards collide in one
    task (8 shards fill only 5 of 8 partitions), which serialises their
    learners. The keys are found by hashing a small range of candidates with
    Spark's own partitioning hash; the result has ``num_shards`` entries.
    """
    k = int(num_shards)
    if k in _SHARD_KEYS:
        return _SHARD_KEYS[k]
    candidates = spark.range(0, 64 * k).select(F.col("id").cast("int").alias("key"))
    parts = candidates.select("key", F.pmod(F.hash("key"), F.lit(k)).alias("part"))
    firsts = {r["part"]: r["key"] for r in parts.groupBy("part").agg(F.min("key").alias("key")).collect()}
    keys = list(range(k)) if len(firsts) < k else [int(firsts[s]) for s in range(k)]
    _SHARD_KEYS[k] = keys
    return keys


def train_shards(sharded: DataFrame, model: DataFrame, params: FtrlParams) -> DataFrame:
    """One sequential pass per shard from the same starting model.

    ``sharded`` needs ``shard`` (``0 .. num_shards - 1``), ``ord``, ``label``
    and ``features``; a column ``weight`` scales each sample's gradient. State and samples are partitioned into exactly one
    partition per shard (an explicit repartition, which adaptive execution does
    not merge), so all learners run in parallel; the sort spills to disk, so a
    shard may hold more samples than fit in memory. Returns
    ``(shard, feature_id, w, z, n)`` for every feature each shard touched.
    """
    k = params.num_shards
    keys = shard_partition_keys(sharded.sparkSession, k)
    key_of = F.element_at(F.array(*[F.lit(x) for x in keys]), F.col("shard") + 1)
    return (
        _learner_rows(sharded, model)
        .repartition(k, key_of)
        .sortWithinPartitions("shard", "is_sample", "ord", "tie")
        .mapInArrow(shard_learner(params.alpha, params.beta, params.l1, params.l2), SHARD_STATE_SCHEMA)
    )


def average_states(shard_states: DataFrame) -> DataFrame:
    """Per feature, the unweighted mean of ``w``, ``z`` and ``n`` over the shards that touched it."""
    return shard_states.groupBy("feature_id").agg(
        F.avg("w").alias("w"), F.avg("z").alias("z"), F.avg("n").alias("n"), F.count(F.lit(1)).cast("int").alias("shards")
    )


def reconcile_state(updates: DataFrame, params: FtrlParams) -> DataFrame:
    """Rewrite ``z`` so that it yields the averaged ``w``; ``n`` is unchanged.

    With ``D(n) = (beta + sqrt(n)) / alpha + l2``: if ``w != 0``, ``t = -D(n) w``
    and ``z = t + l1`` when ``t > 0`` else ``t - l1``; then ``w = 0`` where the
    rewritten ``|z| <= l1``. Rows with ``w = 0`` keep their ``z``.
    """
    d = (F.lit(params.beta) + F.sqrt("n")) / F.lit(params.alpha) + F.lit(params.l2)
    t = -d * F.col("w")
    new_z = F.when(F.col("w") != 0, F.when(t > 0, t + F.lit(params.l1)).otherwise(t - F.lit(params.l1))).otherwise(
        F.col("z")
    )
    out = updates.withColumn("z", new_z)
    return out.withColumn("w", F.when(F.abs(F.col("z")) <= F.lit(params.l1), F.lit(0.0)).otherwise(F.col("w")))


def upsert_model(model: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace updated features, insert new ones, keep all others unchanged."""
    m = model.select("feature_id", "w", "z", "n").alias("m")
    u = updates.select("feature_id", "w", "z", "n").alias("u")
    joined = m.join(u, F.col("m.feature_id") == F.col("u.feature_id"), "full_outer")
    has_update = F.col("u.feature_id").isNotNull()
    return joined.select(
        F.coalesce(F.col("u.feature_id"), F.col("m.feature_id")).alias("feature_id"),
        *[F.when(has_update, F.col(f"u.{c}")).otherwise(F.col(f"m.{c}")).alias(c) for c in ("w", "z", "n")],
    )


def learn_updates(sharded: DataFrame, model: DataFrame, params: FtrlParams) -> DataFrame:
    """Train shards, average and optionally reconcile: the new states of all touched features."""
    updates = average_states(train_shards(sharded, model, params)).select("feature_id", "w", "z", "n")
    return reconcile_state(updates, params) if params.reconcile else updates


def training_round(sharded: DataFrame, model: DataFrame, params: FtrlParams) -> DataFrame:
    """Upsert what one pass over the shards learns; the new model is checkpointed."""
    new_model = upsert_model(model, learn_updates(sharded, model, params))
    return cut_lineage(new_model.repartition(model_partitions(model.sparkSession), "feature_id"))


def sample_weight(samples: DataFrame) -> list[str]:
    """The column of importance weights, if the samples have one."""
    return [c for c in samples.columns if c == "weight"]


def fit_sharded(
    sharded: DataFrame,
    params: FtrlParams,
    init_model: DataFrame | None = None,
    shuffle_seed: int | None = None,
    rank_col: str = "ord",
) -> DataFrame:
    """Train pre-sharded samples (``shard``, ``ord``, ``label``, ``features``) for ``params.passes`` passes.

    Every pass learns each shard in ``ord`` order, or, with ``shuffle_seed``,
    in a reproducible order drawn from ``(seed, pass, rank_col)``.
    """
    model = init_model if init_model is not None else empty_model(sharded.sparkSession)
    cols = dict.fromkeys(["shard", "ord", "label", "features", rank_col, *sample_weight(sharded)])
    data = sharded.select(*cols)
    # Several passes reread the samples, so they are cached; one pass reads them once per branch.
    cached = params.passes > 1
    if cached:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for pass_no in range(params.passes):
            this_pass = data if shuffle_seed is None else shuffle_order(data, shuffle_seed, pass_no, rank_col)
            model = training_round(this_pass, model, params)
    finally:
        if cached:
            data.unpersist()
    return model


def fit(
    samples: DataFrame,
    params: FtrlParams,
    init_model: DataFrame | None = None,
    rank_col: str | None = "rank",
    order: Sequence[Column | str] | None = None,
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Train on one batch for ``params.passes`` passes and return the model.

    ``samples`` needs ``label`` and ``features`` (bias already added), may have a
    ``weight`` per sample (see ``sample_negatives``), and needs either a 1-based ``rank_col`` or an ``order`` to rank by. Rank ``r`` goes
    to shard ``(r - 1) mod k``, so membership is fixed for every pass; each
    pass learns in rank order, or in a fresh reproducible order per pass when
    ``shuffle_seed`` is given. The model holds every feature of
    ``init_model`` plus every feature ever touched.
    """
    if order is not None:
        samples = rank_samples(samples, order, "rank")
        rank_col = "rank"
    if rank_col is None or rank_col not in samples.columns:
        raise ValueError("fit needs a rank column or an order to rank the samples by")
    sharded = assign_shards(samples.select(rank_col, "label", "features", *sample_weight(samples)), params.num_shards, rank_col)
    return fit_sharded(sharded, params, init_model, shuffle_seed, rank_col)
