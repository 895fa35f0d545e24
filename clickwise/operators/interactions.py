"""A click model in which pairs of features count too: a sharded factorisation machine.

Every feature has a weight and a short vector; a pair of features adds the inner
product of their vectors to the margin. Vectors start at random numbers that follow
from the seed and the feature id, so the model is the same however the samples are
stored. As in ``training``, each round sends every shard the state of its own
features, lets all shards learn in parallel, and averages what they learned.

The model is a table ``feature_id, params, squares``: ``params`` holds the weight,
then the vector, and ``squares`` the sums of squared gradients.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.operators import interaction_kernel
from clickwise.operators.lookup import BROADCAST_MODEL_ROWS, lookup_state
from clickwise.operators.scoring import feature_occurrences, probability
from clickwise.operators.training import assign_shards, model_partitions, shard_partition_keys
from clickwise.workspace import cut_lineage

cloudpickle.register_pickle_by_value(interaction_kernel)

_STATE = "params array<double>, squares array<double>"


@dataclass(frozen=True)
class InteractionParams:
    """Settings: vectors of ``size`` numbers that start within ``spread`` of 0, AdaGrad steps, passes and shards."""

    size: int = 4
    spread: float = 0.05
    seed: int = 1
    alpha: float = 0.1
    beta: float = 1.0
    l2: float = 1e-4
    passes: int = 4
    num_shards: int = 8


def starting_params(feature_id: Column, params: InteractionParams) -> Column:
    """Weight 0, then numbers drawn evenly from ``-spread .. spread`` by hashing seed, feature and place."""
    drawn = [F.xxhash64(F.lit(params.seed), feature_id, F.lit(i)) / F.lit(2.0**63) * params.spread for i in range(params.size)]
    return F.array(F.lit(0.0), *drawn)


def _learn(sharded: DataFrame, model: DataFrame, params: InteractionParams) -> DataFrame:
    """One pass per shard from the same model, averaged over the shards that used a feature."""
    width, k = params.size + 1, params.num_shards
    ids = F.transform("features", lambda f: f["id"])
    samples = sharded.select(
        "shard",
        F.lit(True).alias("is_sample"),
        "ord",
        F.xxhash64("label", "features").alias("tie"),
        F.col("label").cast("double").alias("label"),
        ids.alias("ids"),
        F.transform("features", lambda f: f["value"]).alias("vals"),
    )
    used = sharded.select("shard", F.explode(ids).alias("feature_id")).distinct()
    state = used.join(model, "feature_id").select("shard", F.lit(False).alias("is_sample"), F.col("feature_id").alias("ord"), "params", "squares")
    keys = F.array(*[F.lit(key) for key in shard_partition_keys(sharded.sparkSession, k)])
    learned = (
        state.unionByName(samples, allowMissingColumns=True)
        .repartition(k, F.element_at(keys, F.col("shard") + 1))
        .sortWithinPartitions("shard", "is_sample", "ord", "tie")
        .mapInArrow(
            interaction_kernel.interaction_learner(width, params.alpha, params.beta, params.l2),
            f"shard int, feature_id long, {_STATE}",
        )
    )
    # Shards are added up in their order, so that the last digits don't depend on which ends first.
    states = F.array_sort(F.collect_list(F.struct("shard", "params", "squares")))

    def mean(column: str) -> Column:
        return F.array(*[F.aggregate("_states", F.lit(0.0), lambda total, s: total + s[column][i]) / F.size("_states") for i in range(width)])

    merged = learned.groupBy("feature_id").agg(states.alias("_states"))
    return merged.select("feature_id", mean("params").alias("params"), mean("squares").alias("squares"))


def fit_interactions(samples: DataFrame, params: InteractionParams = InteractionParams(), rank_col: str = "rank") -> DataFrame:
    """Learn from samples with a 1-based ``rank_col``, ``label`` and ``features`` (bias already added).

    Samples without features change nothing; without samples the model is empty.
    """
    sharded = cut_lineage(assign_shards(samples.select(rank_col, "label", "features"), params.num_shards, rank_col))
    features = sharded.select(F.explode(F.transform("features", lambda f: f["id"])).alias("feature_id")).distinct()
    zeros = F.array(*[F.lit(0.0)] * (params.size + 1))
    model = features.select("feature_id", starting_params(F.col("feature_id"), params).alias("params"), zeros.alias("squares"))
    for _ in range(params.passes):
        # Every feature is in a shard, so what the shards learned is the whole model.
        model = cut_lineage(_learn(sharded, model, params).repartition(model_partitions(samples.sparkSession), "feature_id"))
    return model


def predict_interactions(samples: DataFrame, model: DataFrame, size: int = 4) -> DataFrame:
    """All columns but the features, plus ``margin`` and ``p``; unknown features add nothing.

    Terms are added in feature order, so equal samples get equal scores.
    """
    carry = [c for c in samples.columns if c != "features"]
    tagged = cut_lineage(samples.withColumn("_row", F.monotonically_increasing_id()))
    occurrences = feature_occurrences(tagged.select("_row", "features"), ["_row"]).where(F.col("idx").isNotNull())
    known = lookup_state(occurrences, model, ("params",), broadcast_rows=BROADCAST_MODEL_ROWS // 8).where(F.col("params").isNotNull())
    term = F.struct("idx", F.transform("params", lambda p: p * F.col("value")).alias("t"))
    terms = known.groupBy("_row").agg(F.array_sort(F.collect_list(term)).alias("_terms"))

    def total(of) -> Column:
        return F.aggregate("_terms", F.lit(0.0), lambda so_far, term: so_far + of(term["t"]))

    pairs = [(total(lambda t: t[i]) ** 2 - total(lambda t: t[i] * t[i])) / 2 for i in range(1, size + 1)]
    margins = terms.select("_row", sum(pairs, total(lambda t: t[0])).alias("_margin"))
    margin = F.coalesce("_margin", F.lit(0.0))
    return tagged.join(margins, "_row", "left").select(*carry, margin.alias("margin"), probability(margin).alias("p"))
