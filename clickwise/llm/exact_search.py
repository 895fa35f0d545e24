"""Exact nearest vectors by inner product, from an impact-ordered index.

The index holds integer vectors in blocks. Within a block, the postings (a
member and its component in one dimension) are sorted into segments by quantised
impact, the bit length of the component, and a segment keeps one posting list a
dimension. A search takes a block score at a time: it adds up the segments by
falling impact, for many queries at once. What the remaining segments can still
add to a score is bounded by the norm of what they hold of the member. A block is
left only once that bound proves that all but a few pairs can't be among the
best; those few are then scored exactly. The best scores of earlier blocks are
the bar for later ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.workspace import cut_lineage

_BLOCK, _CHUNK, _STRIPE = 2048, 1024, 8  # vectors a block, queries a chunk, blocks that one task searches in turn
_FEW = 0.01  # scoring this share of the pairs one by one costs about as much as one more segment for all
_INDEX = "block long, ids array<long>, width int, segments array<struct<impact:int,starts:array<int>,members:binary,components:binary>>"


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    """Integer vectors as rows, the shorter ones padded with zeros."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1])[None, :] < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _component_type(impact: int) -> np.dtype:
    return np.min_scalar_type(-(1 << min(impact, 63)))


def _index_block(key: tuple, members: pa.Table) -> pa.Table:
    rows = _rows(members["x"])
    # Bit lengths from exact comparisons: doubles can't tell 2**62 from 2**62 - 1.
    impact = np.searchsorted(2 ** np.arange(63, dtype=np.uint64), np.abs(rows).astype(np.uint64), "right")
    segments = []
    for level in np.unique(impact[impact > 0])[::-1]:
        dimension, member = np.nonzero((impact == level).T)
        segments.append(
            {
                "impact": int(level),
                "starts": np.searchsorted(dimension, np.arange(rows.shape[1] + 1)).tolist(),
                "members": member.astype(np.int16).tobytes(),
                "components": rows[member, dimension].astype(_component_type(int(level))).tobytes(),
            }
        )
    block = {"block": key[0].as_py(), "ids": members["id"].to_pylist(), "width": rows.shape[1], "segments": segments}
    return pa.Table.from_pylist([block], schema=_ARROW_INDEX)


_ARROW_INDEX = pa.schema(
    [
        ("block", pa.int64()),
        ("ids", pa.list_(pa.int64())),
        ("width", pa.int32()),
        ("segments", pa.list_(pa.struct([("impact", pa.int32()), ("starts", pa.list_(pa.int32())), ("members", pa.binary()), ("components", pa.binary())]))),
    ]
)
_ARROW_FOUND = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


def build_index(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One row per block of about 2,048 integer vectors (``array<long>``), to be searched or stored as Parquet.

    Rows whose identifier or vector is null stay out. Of several vectors with one
    identifier, the smallest counts. Other columns are ignored; an empty table
    gives an empty index.
    """
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("x")).where("id is not null and x is not null")
    single = cut_lineage(named.groupBy("id").agg(F.min("x").alias("x")))
    blocks = -(-single.count() // _BLOCK)
    block = F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1)))
    return single.withColumn("block", block).groupBy("block").applyInArrow(_index_block, _INDEX)


class _Best:
    """The ``k`` best members of every query so far, and the score that a new one must reach."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.bar = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(c) for c in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, ~score, query))  # ~score falls as score rises, without overflow
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.id, self.score = (c[rank < self.k] for c in (query, ids, score))
        last = rank == self.k - 1
        self.bar[query[last]] = score[last]


def _search_block(block: dict, queries: np.ndarray, names: np.ndarray, best: _Best) -> None:
    ids, width = np.array(block["ids"], np.int64), block["width"]
    asked = np.zeros((len(names), width), np.int64)
    asked[:, : queries.shape[1]] = queries[:, :width]
    weights = asked.T.astype(float)
    lengths = np.sqrt((weights**2).sum(axis=0))
    segments = []
    whole = np.zeros((len(ids), width), np.int64)
    for s in block["segments"]:
        member = np.frombuffer(s["members"], np.int16)
        dimension = np.repeat(np.arange(width), np.diff(s["starts"]))
        whole[member, dimension] = np.frombuffer(s["components"], _component_type(s["impact"]))
        segments.append((member, dimension))
    score = np.zeros((len(ids), len(names)))
    rest = whole.astype(float)
    rounding = width * 2.0**-50 * np.sqrt((rest**2).sum(axis=1))
    possible = np.ones(score.shape, bool)
    for member, dimension in segments:
        segment = np.zeros(rest.shape)
        segment[member, dimension] = rest[member, dimension]
        rest[member, dimension] = 0
        score += segment @ weights
        reach = np.outer(np.sqrt((rest**2).sum(axis=1)) + rounding, lengths)
        bar = best.bar
        if len(ids) > best.k and np.isinf(bar).any():
            # One more than k, since the query itself may be among the members.
            bar = np.maximum(bar, np.partition(score - reach, -best.k - 1, axis=0)[-best.k - 1])
        possible = score + reach >= bar
        if possible.mean() <= _FEW:
            break
    member, query = np.nonzero(possible & (ids[:, None] != names[None, :]))
    for begin in range(0, len(member), 1 << 16):
        m, q = member[begin : begin + (1 << 16)], query[begin : begin + (1 << 16)]
        best.add(q, ids[m], np.einsum("ij,ij->i", whole[m], asked[q]))


def search_index(index: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int = 20) -> DataFrame:
    """``query_id, rank, id, score`` of the ``k`` highest inner products of every query, or of all if there are fewer.

    Ties go to the smaller identifier, and a query never finds its own identifier.
    Shorter vectors count as padded with zeros. Queries with a null identifier or
    vector find nothing; of several with one identifier, the smallest vector
    counts. Scores must fit in a long.
    """
    named = queries.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("x")).where("id is not null and x is not null")
    single = cut_lineage(named.groupBy("id").agg(F.min("x").alias("x")))
    chunks = max(1, -(-single.count() // _CHUNK))
    stripes = index.agg(F.coalesce(F.max("block"), F.lit(0))).first()[0] // _STRIPE + 1

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    asked = single.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks))).withColumn("stripe", each(stripes))
    held = index.withColumn("stripe", F.floor(F.col("block") / _STRIPE)).withColumn("chunk", each(chunks))

    def search(asked: pa.Table, blocks: pa.Table) -> pa.Table:
        if not asked.num_rows or not blocks.num_rows:
            return _ARROW_FOUND.empty_table()
        names, rows = asked["id"].to_numpy(), _rows(asked["x"])
        best = _Best(len(names), k)
        for at in range(blocks.num_rows):
            _search_block(blocks.slice(at, 1).to_pylist()[0], rows, names, best)
        return pa.Table.from_arrays([pa.array(names[best.query]), pa.array(best.id), pa.array(best.score)], schema=_ARROW_FOUND)

    found = asked.groupBy("stripe", "chunk").cogroup(held.groupBy("stripe", "chunk")).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
