"""A Merkle tree over a dataset, with a proof for every row.

Rows become leaves (``row_digest``). The leaves of each group stand in a fixed
order; every ``fanout`` consecutive nodes are hashed into their parent until one
is left, the group's subroot. The subroots, ordered by group, are hashed to the
root in the same way. Whoever knows the root can check one row with its proof
alone (``fold_proof``), without reading any other row.

The proofs come from pointer jumping. At first every node knows its parent and
the nodes beside it. Each self-join then links a node to the ancestor of its
ancestor and appends that one's segment, so the distance doubles until all reach
the root: a tree of ``h`` levels takes ``log2(h)`` joins. Rows with one parent
share all that lies above it, so they travel as one record.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.operators.ordering import with_row_index
from clickwise.workspace import cut_lineage

_HEX = 64  # characters of a digest
_LEVELS = 256  # a node's key is its first leaf's number times this, plus its level
_ABOVE_GROUPS = 128  # levels from here on belong to the tree over the subroots


def row_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of a row in lowercase hex; nulls, empty texts and shifted borders all give different digests.

    A value enters as its UTF-8 length, a colon and the value, a null as ``-``.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _joined(members: Column) -> Column:
    return F.array_join(F.transform(members, lambda m: m["digest"]), "")


def _climb(nodes: DataFrame, span: int, most: int, level: int, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash trees level by level; return every node's link to its parent, and the top of each tree.

    ``nodes`` holds ``node, n, first, size, digest``: key, number of the first
    leaf below, and the first leaf and size of the tree. A node spans ``span``
    leaves; the largest tree has ``most``.
    """
    links, tops = [], nodes.where(F.col("size") <= span)
    while span < most:
        nodes, span, level = nodes.where(F.col("size") > span), span * fanout, level + 1
        start = F.col("n") - (F.col("n") - F.col("first")) % span
        runs = nodes.groupBy(start.alias("at"), "first", "size").agg(F.array_sort(F.collect_list(F.struct("n", "node", "digest"))).alias("members"))
        runs = cut_lineage(runs.select((F.col("at") * _LEVELS + level).alias("up"), "at", "first", "size", "members", _joined(F.col("members")).alias("run")))
        links.append(
            runs.select("up", "run", F.posexplode("members").alias("place", "member")).select(
                F.col("member.node").alias("node"), "up", F.array(F.struct("place", "run")).alias("path")
            )
        )
        nodes = runs.select(F.col("up").alias("node"), F.col("at").alias("n"), "first", "size", F.sha2("run", 256).alias("digest"))
        tops = tops.unionByName(nodes.where(F.col("size") <= span))
    return links, tops


def _jump(links: list[DataFrame]) -> DataFrame:
    """``(node, path)`` from every node to the root, by doubling the distance to the known ancestor."""
    hops = cut_lineage(reduce(DataFrame.unionByName, links))
    distance = 1
    while distance < len(links):
        # An ancestor at this distance is at least so many levels up, which leaves few rows to join with.
        ancestors = hops.where(F.col("node") % _LEVELS > distance).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest")
        )
        hops = cut_lineage(
            hops.join(ancestors, "up", "left").select(
                "node", F.coalesce("next", "up").alias("up"), F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest")).alias("path")
            )
        )
        distance *= 2
    return hops.select("node", "path")


def merkle_proofs(rows: DataFrame, id_col: str, group_col: str, leaf_col: str = "leaf", fanout: int = 16) -> DataFrame:
    """All columns of ``rows`` with ``subroot``, ``root`` and ``path``, the proof of the row.

    ``leaf_col`` holds the rows' digests in hex. Leaves ascend by ``id_col``
    within a group, and groups by ``group_col``; nulls come first and form a
    group of their own. Rows with the same identifier ascend by digest, so
    repeated rows change nothing. ``path`` lists, from the leaf upwards, each run
    of digests with the place of the own one in it. A group of one row has its
    leaf as subroot. An empty table gives an empty result; columns of ``rows``
    named like the new ones are replaced.
    """
    added = ("subroot", "root", "path")
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in added])
    leaves = rows.select(kept.alias("row"), F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"))
    order = [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest")]
    # Numbering reads its input twice; the digests should be computed once.
    numbered = with_row_index(cut_lineage(leaves), order, "n").drop("id")
    groups = cut_lineage(numbered.groupBy("group").agg(F.min("n").alias("first"), F.count("*").alias("size")))
    count, most = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()

    named = groups.withColumnRenamed("group", "of")
    start = F.col("n") - (F.col("n") - F.col("first")) % fanout
    runs = cut_lineage(
        numbered.join(named, F.col("group").eqNullSafe(F.col("of")))
        .groupBy(start.alias("at"), "first", "size")
        .agg(F.array_sort(F.collect_list(F.struct("n", "digest", "row"))).alias("members"))
        .withColumn("run", _joined(F.col("members")))
        .withColumn("node", F.col("at") * _LEVELS + 1)
    )
    alone = F.col("size") == 1
    nodes = runs.select("node", F.col("at").alias("n"), "first", "size", F.when(alone, F.col("run")).otherwise(F.sha2("run", 256)).alias("digest"))
    links, subroots = _climb(nodes, fanout, most, 1, fanout)
    subroots = with_row_index(subroots, ["first"], "rank")
    upper, root = _climb(
        subroots.select("node", F.col("rank").alias("n"), F.lit(1).cast("long").alias("first"), F.lit(count).alias("size"), "digest"),
        1, count, _ABOVE_GROUPS, fanout,
    )
    top = root.first()
    joined = runs.join(subroots.select("first", F.col("digest").alias("subroot")), "first")
    if links or upper:
        joined = joined.join(_jump(links + upper), "node", "left")
    else:
        joined = joined.withColumn("path", F.lit(None).cast("array<struct<place:int,run:string>>"))
    above = F.coalesce("path", F.array().cast("array<struct<place:int,run:string>>"))
    own = F.array(F.struct(F.col("place"), F.col("run")))
    return joined.select("size", "run", "subroot", above.alias("above"), F.posexplode("members").alias("place", "member")).select(
        "member.row.*",
        "subroot",
        F.lit(top["digest"] if top else None).cast("string").alias("root"),
        F.when(alone, F.col("above")).otherwise(F.concat(own, "above")).alias("path"),
    )


def fold_proof(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; it differs from the true one if the row was changed."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.overlay(step["run"], own, step["place"] * _HEX + 1), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings in a proof, level by level and from left to right."""
    siblings = F.transform(path, lambda step: F.overlay(step["run"], F.lit(""), step["place"] * _HEX + 1, F.lit(_HEX)))
    return F.sha2(F.array_join(siblings, ""), 256)
