"""Padding-optimal length buckets and token-budget batches.

The histogram of all document lengths is computed exactly with one grouped
count. Dynamic programming over it chooses the bucket boundaries that minimise
the padding of the whole table; documents are then dealt into batches inside
their bucket so that a batch, padded to the bucket's boundary, fits the token
budget.

Lengths up to 512 have a histogram row each; longer ones share a row with
lengths within 1/256 of theirs. That bounds the histogram at 512 rows plus 256
per doubling of the longest length, whatever the size of the table. The boundaries
are optimal for these rounded lengths, and close to optimal for the exact ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.workspace import cut_lineage

WORD = "[^\\x20\\x09-\\x0D]+"
_EXACT_BITS = 9
_CHUNK_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Number of words between white space; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def length_level(length: Column) -> Column:
    """The histogram row of a length: itself up to 512, else rounded up in steps of 1/256."""
    below = F.greatest(length, F.lit(1)) - 1
    step = F.expr("1L").cast("long") * F.pow(F.lit(2), F.greatest(F.length(F.bin(below)) - _EXACT_BITS, F.lit(0))).cast("long")
    return (F.floor(below / step) + 1).cast("long") * step


def optimal_boundaries(lengths: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """Upper boundaries of at most ``buckets`` buckets with the least total padding.

    ``lengths`` ascend and ``counts`` say how many documents have each. The sum
    of padded lengths is minimised: ``best[k][j] = min over i of best[k-1][i] +
    lengths[j] * (documents between i and j)``.
    """
    n = len(lengths)
    if not n:
        return []
    buckets = min(buckets, n)
    size = np.asarray(lengths, np.float64)
    before = np.concatenate([[0.0], np.cumsum(np.asarray(counts, np.float64))])
    best = np.concatenate([[0.0], np.full(n, np.inf)])
    choices = []
    for _ in range(buckets):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        new[0] = 0.0
        for j in range(1, n + 1):
            cost = best[:j] + size[j - 1] * (before[j] - before[:j])
            choice[j] = int(np.argmin(cost))
            new[j] = cost[choice[j]]
        best = new
        choices.append(choice)
    bounds, j = [], n
    for choice in reversed(choices):
        if j == 0:
            break
        bounds.append(int(lengths[j - 1]))
        j = int(choice[j])
    return bounds[::-1]


def pack_batches(
    docs: DataFrame,
    id_col: str = "doc_id",
    length: Column | None = None,
    buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """One row per document: ``id, n_tokens, bucket, padded_length, batch_id, slot``.

    ``length`` counts a document's tokens (default: the words of ``text``). A
    batch holds ``token_budget // padded_length`` documents, and one where a
    document alone exceeds the budget. A null length counts as zero, and an
    empty document takes a slot of the first bucket. Repeated rows are packed
    as often as they occur. Other columns are ignored; an empty table gives an
    empty result.
    """
    length = word_count(F.col("text")) if length is None else length
    sized = cut_lineage(docs.select(F.col(id_col), F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens")))
    levels = (
        sized.groupBy(length_level(F.col("n_tokens")).alias("level"))
        .agg(F.count("*").alias("n"), F.greatest(F.max("n_tokens"), F.lit(1)).alias("longest"))
        .orderBy("level")
        .collect()
    )
    bounds = optimal_boundaries([r.longest for r in levels], [r.n for r in levels], buckets)
    rows, low = [], -1
    for number, bound in enumerate(bounds):
        n = sum(r.n for r in levels if low < r.longest <= bound)
        rows.append((number, bound, max(1, token_budget // bound), -(-n // _CHUNK_ROWS)))
        low = bound
    spark = docs.sparkSession
    table = spark.createDataFrame(rows, "bucket int, padded_length long, batch_size long, chunks long")

    bucket = F.lit(0)
    for number, bound in enumerate(bounds[:-1]):
        bucket = F.when(F.col("n_tokens") > bound, number + 1).otherwise(bucket) if number else F.when(
            F.col("n_tokens") > bound, 1
        ).otherwise(0)
    dealt = (
        sized.withColumn("bucket", bucket)
        .join(F.broadcast(table), "bucket")
        .withColumn("_chunk", F.pmod(F.xxhash64(id_col), F.col("chunks")))
    )
    # Slots count on from chunk to chunk, so only each bucket's last batch can be short.
    before = Window.partitionBy("bucket").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("bucket", "_chunk")
        .agg(F.count("*").alias("_n"))
        .select("bucket", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy("bucket", "_chunk").orderBy(F.xxhash64(id_col, F.lit(1)), id_col, "n_tokens")
    place = F.col("_before") + F.row_number().over(inside) - 1
    return (
        dealt.join(offsets, ["bucket", "_chunk"])
        .withColumn("_place", place)
        .select(
            id_col,
            "n_tokens",
            "bucket",
            "padded_length",
            (F.col("bucket").cast("long") * F.lit(1 << 40) + F.floor(F.col("_place") / F.col("batch_size"))).alias("batch_id"),
            (F.col("_place") % F.col("batch_size")).cast("int").alias("slot"),
        )
    )
