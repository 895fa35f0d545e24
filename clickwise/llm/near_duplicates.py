"""Jaccard similarity join of documents on word shingles, with a MinHash LSH forest.

A document is the set of its shingles (five consecutive words). Its MinHash
signature is cut into one string of hashes per tree; documents that share a
prefix of a tree's string meet in a node of that tree's sorted prefix trie. The
matched prefix starts at full length and is shortened hash by hash until pairs
at the similarity threshold meet in some tree with the target recall.

Pairs that meet are verified exactly on their shingle sets. Documents with equal
sets are joined once, as one class, and the pairs of a large node are compared
in tiles of bounded size, so a group of near copies is spread over tasks and
its links are counted without writing them out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.graph import connected_components
from clickwise.llm.words import find_words, hash_ranges, mix, shingle_hashes, text_slices
from clickwise.workspace import cut_lineage

_TILE = 512
_COLUMNS = 4096


class Forest(NamedTuple):
    """Number of trees, hashes per tree and the recall to reach."""

    trees: int = 24
    depth: int = 8
    recall: float = 0.999

    def recall_at(self, similarity: float, prefix: int) -> float:
        """Chance that a pair of this similarity shares a prefix of this length in some tree."""
        return 1.0 - (1.0 - similarity**prefix) ** self.trees

    def matched_prefix(self, similarity: float) -> int:
        """The longest prefix that still meets the recall at this similarity."""
        prefix = self.depth
        while prefix > 1 and self.recall_at(similarity, prefix) < self.recall:
            prefix -= 1
        return prefix


def document_shingles(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingle hashes)`` of every text that has words."""
    for piece in text_slices(column):
        words = find_words(piece)
        shingles, row = shingle_hashes(words, hash_ranges(piece.data, words.start, words.end), size)
        edges = np.flatnonzero(np.diff(row, prepend=-1))
        for begin, end in zip(edges.tolist(), [*edges[1:].tolist(), len(row)]):
            yield piece.first + int(row[begin]), np.unique(shingles[begin:end])


def _tree_keys(shingles: np.ndarray, factors: np.ndarray, prefix: int) -> np.ndarray:
    """The hashed prefix of each tree. ``factors`` has one odd multiplier per tree and hash."""
    low = np.full(factors.shape, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for begin in range(0, len(short), 256):
        np.minimum(low, (short[begin : begin + 256, None, None] * factors).min(axis=0), out=low)
    key = np.zeros(len(factors), np.uint64)
    for k in range(prefix):
        key = mix(key * np.uint64(31) + low[:, k].astype(np.uint64) + np.uint64(1))
    return key


def _sign(docs: DataFrame, forest: Forest, prefix: int, size: int) -> DataFrame:
    """``id, digest (of the shingle set), keys (of the trees)`` of documents with words."""
    random = np.random.default_rng(20_240_229)
    factors = (random.integers(0, 1 << 32, (forest.trees, forest.depth), np.uint32) | np.uint32(1))[:, :prefix]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0)
            rows, digests, keys = [], [], []
            for row, shingles in document_shingles(batch.column(1), size):
                rows.append(row)
                digests.append((int(mix(shingles).sum()), int(np.bitwise_xor.reduce(shingles)), len(shingles)))
                keys.append(_tree_keys(shingles, factors, prefix).view(np.int64))
            digest = pa.array([f"{a:x}.{b:x}.{n}" for a, b, n in digests], pa.string())
            flat = pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * forest.trees, flat)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(rows, pa.int64())), digest, lists], names=["id", "digest", "keys"])

    return docs.mapInArrow(sign, "id long, digest string, keys array<long>")


def _shared_nodes(classes: DataFrame) -> DataFrame:
    """``id, tree, node, n`` for the trie nodes where classes meet, each set of members once.

    Near copies mostly meet in the same company in every tree. Of the nodes
    with the same members, only the one of the first tree is kept.
    """
    places = classes.select("id", F.posexplode("keys").alias("tree", "node"))
    nodes = (
        places.groupBy("tree", "node")
        .agg(F.count("*").alias("n"), F.min("id").alias("low"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"))
        .where("n > 1")
    )
    first = nodes.groupBy("low", "n", "members").agg(F.min(F.struct("tree", "node")).alias("at"))
    return places.join(first.select("at.tree", "at.node", "n"), ["tree", "node"])


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of incidence blocks."""
    n = len(sets)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner = owner[shared]
    column = np.cumsum(new[shared]) - 1 if shared.any() else column[shared]
    common = np.zeros((n, n), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        lo, hi = np.searchsorted(column, [begin, begin + _COLUMNS])
        block = np.zeros((n, min(_COLUMNS, int(column[hi - 1]) - begin + 1)), np.float32)
        block[owner[lo:hi], column[lo:hi] - begin] = 1
        common += block @ block.T
    return common


def _links_in_tile(rows: dict[str, list], tree: int, two_chunks: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Which classes of one tile are linked, and how many documents that links to each.

    In a tile of two chunks only pairs across them count. A pair counts in the
    first tree where it meets.
    """
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    size = np.array([len(s) for s in sets], np.float32)
    common = _intersections(sets)
    similarity = common / (size[:, None] + size[None, :] - common)
    linked = similarity >= np.float32(threshold) - 1e-6
    np.fill_diagonal(linked, False)
    if two_chunks:
        side = np.array(rows["side"])
        linked &= side[:, None] != side[None, :]
    keys = np.array(rows["keys"])
    for earlier in range(tree):
        linked &= keys[:, earlier][:, None] != keys[:, earlier][None, :]
    return linked, (linked @ np.array(rows["copies"], np.float64)).astype(np.int64)


def _tile_edges(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """A parent for every class so that parents connect exactly what the links connect."""
    parent = ids.copy()
    while True:
        least = np.where(linked, parent[None, :], np.iinfo(np.int64).max).min(axis=1)
        new = np.minimum(parent, least)
        if (new == parent).all():
            return parent
        parent = new


def _verified(docs: DataFrame, nodes: DataFrame, threshold: float, size: int) -> DataFrame:
    """``id, links, parent`` per linked class and tile, from exact shingle sets."""

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles in document_shingles(batch.column("text"), size):
                sets = pa.array([shingles.tobytes()], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, 1) for c in ("id", "copies", "keys", "nodes")), sets],
                    names=["id", "copies", "keys", "nodes", "shingles"],
                )

    members = nodes.groupBy("id").agg(
        F.first("copies").alias("copies"), F.first("keys").alias("keys"), F.collect_list(F.struct("tree", "node", "n")).alias("nodes")
    )
    node_type = "array<struct<tree:int,node:bigint,n:bigint>>"
    with_sets = docs.join(members, "id").mapInArrow(
        attach, f"id long, copies long, keys array<long>, nodes {node_type}, shingles binary"
    )
    # A node of n classes has k chunks; a class goes to the k tiles that pair its chunk with each chunk.
    chunk = F.pmod(F.xxhash64("id"), F.col("k"))
    tiles = (
        with_sets.withColumn("at", F.explode("nodes"))
        .select("id", "copies", "keys", "shingles", "at.tree", "at.node", F.ceil(F.col("at.n") / F.lit(_TILE)).alias("k"))
        .withColumn("side", chunk)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("k") - 1)))
        .withColumn("low", F.least("side", "other"))
        .withColumn("high", F.greatest("side", "other"))
        .drop("k", "other")
    )
    group = ["tree", "node", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links_of(rows: dict[str, list], tile: tuple) -> pa.RecordBatch | None:
            _, once = np.unique(rows["id"], return_index=True)  # rows that repeat an identifier
            if len(once) < 2:
                return None
            if len(once) < len(rows["id"]):
                rows = {c: [values[i] for i in once] for c, values in rows.items()}
            ids = np.array(rows["id"])
            linked, counts = _links_in_tile(rows, tile[0], tile[2] != tile[3], threshold)
            hit = linked.any(axis=1)
            columns = [ids[hit], counts[hit], _tile_edges(ids, linked)[hit]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "links", "parent"])

        current, rows = None, {}
        for batch in batches:
            table = batch.to_pydict()
            for i, tile in enumerate(zip(*(table[c] for c in group))):
                if tile != current:
                    if current is not None and (out := links_of(rows, current)):
                        yield out
                    current, rows = tile, {c: [] for c in ("id", "copies", "keys", "side", "shingles")}
                for c in rows:
                    rows[c].append(table[c][i])
        if current is not None and (out := links_of(rows, current)):
            yield out

    return tiles.repartition(*group).sortWithinPartitions(*group).mapInArrow(
        compare, "id long, links long, parent long"
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    shingle: int = 5,
    forest: Forest = Forest(),
) -> DataFrame:
    """One row per document: ``id, class_id, n_links, kept``.

    Two documents are linked when the Jaccard similarity of their shingle sets
    is at least ``threshold``. ``n_links`` counts the documents linked to this
    one; ``class_id`` is the smallest identifier reachable by links, and the
    document that has it is kept. A text of fewer words than a shingle has one
    shingle, of all its words. Null, empty and blank texts link with nothing
    and are kept. Identifiers must be integers and not null; repeated rows of
    one identifier count as copies of each other but share one result row.
    Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    prefix = forest.matched_prefix(threshold)
    signed = cut_lineage(_sign(docs, forest, prefix, shingle))
    classes = signed.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("keys").alias("keys"))
    classes = cut_lineage(classes)
    nodes = _shared_nodes(classes).join(classes.select("id", "copies", "keys"), "id")
    found = cut_lineage(_verified(docs, nodes, threshold, shingle))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("parent").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    resolved = (
        classes.join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "digest",
            F.coalesce("component", "id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    with_words = signed.select("id", "digest").join(resolved, "digest").groupBy("id").agg(
        F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links")
    )
    return (
        docs.select("id")
        .distinct()
        .join(with_words, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("class_id", "id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce(F.col("class_id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
