"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with a cosine of at least ``c`` are at most ``sqrt(2 - 2c)`` apart.
The vectors are rotated onto their principal axes and cut into blocks of few
dimensions. The squared-distance budget is split over the blocks in proportion
to their variance; a close pair must then be within budget in at least one
block. Each block is range-joined on its own, the candidates of all blocks are
united, and every candidate is verified exactly.

A range join assigns vectors to the leaves of a k-d tree of the block: to the
leaf they lie in, and to every leaf within the block's radius. The rotation and
the trees come from a bounded sample; they affect speed, never which pairs are
found. Equal vectors are joined once, and crowded leaves are compared in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.graph import connected_components
from clickwise.workspace import cut_lineage

_LEAF, _TILE, _MOST_LEVELS = 4096, 4096, 10


class BlockTree:
    """A k-d tree over one block: ``2 ** levels`` leaves from a sample's medians."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels = levels
        self.axis = np.zeros(1 << levels, np.int64)
        self.value = np.zeros(1 << levels)
        parts = {1: sample}
        for node in range(1, 1 << levels):
            part = parts.pop(node)
            if len(part):
                self.axis[node] = int(np.argmax(part.var(axis=0)))
                self.value[node] = np.median(part[:, self.axis[node]])
            right = part[:, self.axis[node]] > self.value[node]
            parts[2 * node], parts[2 * node + 1] = part[~right], part[right]

    def leaves(self, points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """``(point, leaf)`` for every leaf that a ball around the point may touch."""
        point, node = np.arange(len(points)), np.ones(len(points), np.int64)
        for _ in range(self.levels):
            gap = points[point, self.axis[node]] - self.value[node]
            left, right = gap <= radius, gap > -radius
            point, node = np.concatenate([point[left], point[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return point, node


def _unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Float64 unit vectors, padded with zeros to ``width``."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width)[None, :] < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.95,
    blocks: int = 4,
    sample_rows: int = 20_000,
) -> DataFrame:
    """One row per vector: ``id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``cosine``;
    ``component_id`` is the smallest identifier reachable by links, and that
    vector is kept. Vectors that are null, empty, all zero or hold a null or
    non-finite component link with nothing, as do vectors of different lengths.
    Identifiers must be integers; repeated rows count as equal vectors. Other
    columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = (
        F.col("v").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0)
    )
    named = named.withColumn("v", F.when(usable, F.transform("v", lambda x: x + F.lit(0.0))))
    classes = cut_lineage(
        named.where("v is not null and id is not null").groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    count, width = classes.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    budget = 2 - 2 * cosine

    # Rotation and budgets: principal axes are dealt over the blocks in turn.
    sample = classes.select("v").orderBy(F.xxhash64("v")).limit(sample_rows).toArrow().column("v").combine_chunks()
    points = _unit_rows(sample, width) if count else np.zeros((1, width))
    _, axes = np.linalg.eigh(np.atleast_2d(np.cov(points.T)) if len(points) > 1 else np.eye(width))
    blocks = min(blocks, width)
    rotations = [axes[:, ::-1][:, b::blocks] for b in range(blocks)]
    variance = np.array([(points @ r).var(axis=0).sum() + 1e-6 for r in rotations])
    radii = np.sqrt(budget * variance / variance.sum()) + 1e-5
    levels = min(_MOST_LEVELS, max(0, int(np.ceil(np.log2(max(count, 1) / _LEAF)))))
    trees = [BlockTree(points @ r, levels) for r in rotations]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit, names = _unit_rows(batch.column("v"), width), batch.column("id").to_numpy()
            for b, (rotation, radius, tree) in enumerate(zip(rotations, radii, trees)):
                part = unit @ rotation
                _, home = tree.leaves(part, 0.0)
                home_of = np.zeros(len(part), np.int64)
                home_of[_] = home
                point, leaf = tree.leaves(part, radius)
                rows = part[point].astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(point), b, np.int32)),
                        pa.array(leaf),
                        pa.array(home_of[point] == leaf),
                        pa.array(names[point]),
                        pa.array([r.tobytes() for r in rows], pa.binary()),
                    ],
                    names=["block", "leaf", "home", "id", "part"],
                )

    placed = cut_lineage(classes.select("id", "v").mapInArrow(place, "block int, leaf long, home boolean, id long, part binary"))
    sizes = placed.groupBy("block", "leaf").agg(  # at most one row per block and leaf
        F.ceil(F.sum(F.col("home").cast("int")) / _TILE).alias("homes"), F.ceil(F.count("*") / (4 * _TILE)).alias("guests")
    )
    sized = placed.join(F.broadcast(sizes), ["block", "leaf"]).where("homes > 0")
    spread = F.xxhash64("id")

    def sequence(n: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    columns = ["block", "leaf", "h", "g", "home", "id", "part"]
    homes = sized.where("home").withColumn("h", F.pmod(spread, F.col("homes"))).withColumn("g", sequence("guests"))
    guests = sized.withColumn("home", F.lit(False)).withColumn("g", F.pmod(spread, F.col("guests"))).withColumn("h", sequence("homes"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        limit = np.float32(radii[int(tile["block"].iloc[0])] ** 2 + 1e-5)
        sides = []
        for side in (tile[tile["home"]], tile[~tile["home"]]):
            rows = np.frombuffer(b"".join(side["part"]), np.float32).reshape(len(side), -1) if len(side) else None
            sides.append((side["id"].to_numpy(), rows))
        (ids, rows), (others, guests_rows) = sides
        found = []
        if rows is not None and guests_rows is not None:
            length = (rows**2).sum(axis=1)
            for begin in range(0, len(others), 1024):
                part = guests_rows[begin : begin + 1024]
                apart = length[:, None] + (part**2).sum(axis=1)[None, :] - 2 * (rows @ part.T)
                i, j = np.nonzero(apart <= limit)
                a, b = ids[i], others[begin + j]
                found.append(np.stack([a[a < b], b[a < b]], axis=1))
        pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    candidates = (
        homes.select(columns).unionByName(guests.select(columns)).groupBy("block", "leaf", "h", "g").applyInPandas(compare, "a long, b long")
    ).distinct()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = _unit_rows(batch.column("va"), width), _unit_rows(batch.column("vb"), width)
                close = pa.array(np.einsum("ij,ij->i", a, b) >= cosine)
                yield batch.select(["a", "b", "ca", "cb"]).filter(close)

    left = classes.select(F.col("id").alias("a"), F.col("v").alias("va"), F.col("copies").alias("ca"))
    right = classes.select(F.col("id").alias("b"), F.col("v").alias("vb"), F.col("copies").alias("cb"))
    pairs = candidates.join(left, "a").join(right, "b").where(F.size("va") == F.size("vb"))
    links = cut_lineage(pairs.select("a", "b", "ca", "cb", "va", "vb").mapInArrow(verify, "a long, b long, ca long, cb long"))

    components = connected_components(links).withColumnRenamed("node", "id")
    both = links.select(F.col("a").alias("id"), F.col("cb").alias("n")).unionByName(links.select(F.col("b").alias("id"), F.col("ca").alias("n")))
    resolved = (
        classes.join(both.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
        .join(components, "id", "left")
        .select(
            "v",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return (
        named.join(resolved, "v", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
