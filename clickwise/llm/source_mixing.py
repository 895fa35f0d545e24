"""Temperature mixing of sources, realised as budgeted block permutations.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they come). Bisection finds the exponent that meets
the target: a minimum entropy of the mixture, or a limit on how often any
source may repeat. The normalised weights times the token budget say how many
passes each source makes.

A pass visits a source in the order of a seeded 64-bit hash, cut into blocks of
equal hash ranges, so every pass is another permutation of documents. Whole
passes take every document; the last, partial pass ends at the document that
fills the budget. That point is one hash value per source, found from block
totals, so choosing documents needs no shuffle of the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.length_buckets import word_count
from clickwise.workspace import cut_lineage

_BLOCK_BITS = 14


def tempered_weights(tokens: Mapping, exponent: float) -> dict:
    """Token shares raised to ``exponent`` and normalised; sources without tokens weigh nothing."""
    total = sum(tokens.values())
    powered = {s: (t / total) ** exponent if t else 0.0 for s, t in tokens.items()}
    norm = sum(powered.values())
    return {s: w / norm if norm else 0.0 for s, w in powered.items()}


def entropy(weights: Mapping) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def _bisect(meets: Callable[[float], bool], rising: bool) -> float:
    """The exponent in [0, 1] at the edge of ``meets``, on its side; ``rising``: it holds from some value on."""
    inside, outside = (1.0, 0.0) if rising else (0.0, 1.0)
    if meets(outside) or not meets(inside):
        return outside if meets(outside) else inside
    for _ in range(60):
        middle = (inside + outside) / 2
        inside, outside = (middle, outside) if meets(middle) else (inside, middle)
    return inside


def passes_per_source(
    tokens: Mapping, max_passes: float | None = None, min_entropy: float | None = None, budget: float | None = None
) -> dict:
    """How often each source is passed (a real number), by source.

    With ``max_passes`` the exponent is the smallest whose mixture repeats no
    source more often; with ``min_entropy`` (in nats) the largest whose mixture
    still has that entropy. Where no exponent meets the target, the nearest end
    of the range is taken. Without a ``budget`` (in tokens) the budget is the
    smallest that passes every source at least once.
    """
    used = {s: t for s, t in tokens.items() if t}
    if not used:
        return {s: 1.0 for s in tokens}

    def passes(exponent: float) -> dict:
        weights = tempered_weights(used, exponent)
        size = budget if budget is not None else max(t / weights[s] for s, t in used.items())
        return {s: weights[s] * size / t for s, t in used.items()}

    if min_entropy is not None:
        exponent = _bisect(lambda a: entropy(tempered_weights(used, a)) >= min_entropy, rising=False)
    elif max_passes is not None:
        exponent = _bisect(lambda a: max(passes(a).values()) <= max_passes * (1 + 1e-12), rising=True)
    else:
        raise ValueError("give max_passes or min_entropy")
    return {s: 1.0 for s in tokens} | passes(exponent)


def _order(id_col: str, seed: int, pass_no: Column) -> Column:
    """The place of a document in a pass: a non-negative 63-bit hash."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed), pass_no.cast("int")), 1)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    length: Column | None = None,
    max_passes: float | None = 2.0,
    min_entropy: float | None = None,
    budget: float | None = None,
    seed: int = 17,
) -> DataFrame:
    """All columns of ``docs`` for every visit, plus ``_pass`` and ``_order``.

    A document appears once per pass that reaches it; ``(_pass, _order)``
    ascending is the order in which a source's documents are visited. A null
    source is a source of its own; documents without tokens are visited in
    whole passes, and in the partial pass where their turn comes before its
    end. Rows that repeat an identifier go together. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    length = word_count(F.col("text")) if length is None else length
    sized = cut_lineage(docs.select(F.col(id_col), F.col(source_col).alias("_source"), length.cast("long").alias("_tokens")))
    totals = sized.groupBy("_source").agg(F.coalesce(F.sum("_tokens"), F.lit(0)).alias("t")).collect()
    tokens = {r._source: r.t for r in totals}
    passes = passes_per_source(tokens, max_passes, min_entropy, budget) if tokens else {}
    plan = []
    for source, times in passes.items():
        whole = math.floor(times + 1e-9)
        plan.append((source, whole, max(0.0, (times - whole) * tokens[source])))
    source_type = sized.schema["_source"].dataType.simpleString()
    table = spark.createDataFrame(plan, f"_source {source_type}, _whole int, _rest double")

    # The block in which each source's partial pass ends, then the document within it.
    last = (
        sized.join(F.broadcast(table.where("_rest >= 1")), sized["_source"].eqNullSafe(table["_source"]))
        .select(table["_source"], "_whole", "_rest", "_tokens", _order(id_col, seed, F.col("_whole")).alias("_order"))
        .withColumn("_block", F.shiftright("_order", 63 - _BLOCK_BITS))
    )
    so_far = Window.partitionBy("_source").orderBy("_block")
    ends = (
        last.groupBy("_source", "_rest", "_block")
        .agg(F.sum("_tokens").alias("_in_block"))
        .withColumn("_before", F.sum("_in_block").over(so_far) - F.col("_in_block"))
        .where("_before < _rest and _before + _in_block >= _rest")
        .select(F.col("_source").alias("_s"), F.col("_block").alias("_b"), "_before")
    )
    within = Window.partitionBy("_source").orderBy("_order")
    cut = (
        last.join(F.broadcast(ends), F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")))
        .withColumn("_sum", F.col("_before") + F.sum("_tokens").over(within))
        .where("_sum >= _rest")
        .groupBy("_source")
        .agg(F.min("_order").alias("_cut"))
        .collect()
    )
    cuts = {r._source: r._cut for r in cut}
    table = spark.createDataFrame(
        [(source, whole, cuts.get(source, -1)) for source, whole, _ in plan],
        f"_source {source_type}, _whole int, _cut long",
    )
    partial = _order(id_col, seed, F.col("_whole")) <= F.col("_cut")
    visits = F.col("_whole") + F.when(partial, 1).otherwise(0)
    return (
        docs.join(F.broadcast(table), docs[source_col].eqNullSafe(table["_source"]))
        .where(visits > 0)
        .withColumn("_pass", F.explode(F.sequence(F.lit(0), visits - 1)))
        .withColumn("_order", _order(id_col, seed, F.col("_pass")))
        .drop("_source", "_whole", "_cut")
    )
