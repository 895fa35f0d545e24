"""Merkle proofs against a recursive plain-Python tree. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from clickwise.llm.merkle_manifest import fold_proof, merkle_proofs, proof_digest, row_digest


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(values):
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(digests, fanout):
    """The top digest, and for every leaf its siblings' digests from the leaf upwards."""
    proofs, below, level = [""] * len(digests), [[i] for i in range(len(digests))], digests
    while len(level) > 1:
        parents, spans = [], []
        for at in range(0, len(level), fanout):
            run = level[at : at + fanout]
            for k in range(len(run)):
                for leaf in below[at + k]:
                    proofs[leaf] += "".join(run[:k] + run[k + 1 :])
            parents.append(_h("".join(run)))
            spans.append(sum(below[at : at + fanout], []))
        level, below = parents, spans
    return level[0], proofs


def _expected(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([m[2] for m in sorted(groups[g])], fanout) for g in names}
    root, above = _tree([trees[g][0] for g in names], fanout)
    out = []
    for g, upper in zip(names, above):
        for (known, i, leaf), proof in zip(sorted(groups[g]), trees[g][1]):
            out.append((i if known else None, leaf, trees[g][0], root, _h(proof + upper)))
    return sorted(out, key=repr)


ODD = [(None, None, None), (None, "a", "x"), (5, "a", ""), (5, "a", None), (5, "a", None), (6, "ä", "y" * 70_000), (7, "", "z")]


@pytest.mark.parametrize(
    ("rows", "fanout"),
    [
        ([(i, f"g{i % 3}", f"text {i}") for i in range(41)] + [(100, "one", "alone")] + ODD, 2),
        ([(i, "hot" if i % 2 else f"g{i % 40}", str(i)) for i in range(600)], 4),
        ([(i, "only", "t") for i in range(17)], 16),
        ([(3, "only", "t")], 16),
        ([(i, f"g{i}", "t") for i in range(5)], 16),
    ],
)
def test_proofs(spark, rows, fanout):
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "id long, source string, text string, size int, path string")
    leaves = frame.withColumn("leaf", row_digest(["id", "source", "text"]))
    found = merkle_proofs(leaves, "id", "source", fanout=fanout)
    assert found.columns == ["id", "source", "text", "size", "leaf", "subroot", "root", "path"]
    got = found.select("id", "leaf", "subroot", "root", proof_digest(F.col("path")), fold_proof(F.col("leaf"), F.col("path"))).collect()
    assert all(r[5] == r.root for r in got)
    assert sorted([tuple(r)[:5] for r in got], key=repr) == _expected(rows, fanout)


def test_changed_row_fails(spark):
    leaves = spark.createDataFrame([(i, "g", str(i)) for i in range(40)], "id int, source string, leaf string")
    proofs = merkle_proofs(leaves.withColumn("leaf", row_digest(["leaf"])), "id", "source")
    assert proofs.where(fold_proof(row_digest([F.lit("changed")]), F.col("path")) == F.col("root")).count() == 0


def test_no_rows(spark):
    assert merkle_proofs(spark.createDataFrame([], "id int, source string, leaf string"), "id", "source").count() == 0
