"""Exact and near deduplication against plain-Python versions. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.llm.exact_dedup import exact_duplicates, normal_text
from clickwise.llm.graph import connected_components
from clickwise.llm.near_duplicates import Forest, near_duplicates
from clickwise.llm.near_vectors import near_vectors

DOCS = "doc_id long, text string, keep_id string, digest int"


def _docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS)


def _exact(texts):
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    out = {}
    for text, members in groups.items():
        for _, i in members:
            keep = min(members)[1]
            out[i] = (keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest())
    return out


def test_exact_duplicates(spark):
    texts = [(1, "a b"), (2, "ab"), (3, "a  b"), (4, None), (5, ""), (6, " \n"), (7, "a b"), (8, "é" * 50_000), (9, "é " * 50_000)]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(_docs(spark, texts)).collect()}
    assert got == _exact(texts)
    assert exact_duplicates(_docs(spark, [])).count() == 0


def test_texts_with_one_digest_are_told_apart(spark):
    texts = [(1, "ab"), (2, "a b"), (3, "ac"), (4, "b")]
    got = exact_duplicates(_docs(spark, texts), digest=lambda t: F.substring(t, 1, 1)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {1: (2, 2), 2: (2, 2), 3: (3, 1), 4: (4, 1)}


def test_later_arrivals_meet_earlier_state(spark, tmp_path):
    first = _docs(spark, [(5, "same text"), (6, "other")])
    exact_duplicates(first, state_dir=str(tmp_path / "s")).collect()
    got = exact_duplicates(first.limit(0).union(_docs(spark, [(2, "same text")])), state_dir=str(tmp_path / "s")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {5: (2, 2), 2: (2, 2), 6: (6, 1)}


def _near(texts, threshold=0.8):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])} for i in sets}
    out = {}
    for i in sets:
        seen, stack = {i}, [i]
        while stack:
            new = links[stack.pop()] - seen
            seen |= new
            stack += new
        out[i] = (min(seen), len(links[i]))
    return out


@pytest.mark.parametrize("tile", [512, 7])
def test_near_duplicates(spark, monkeypatch, tile):
    monkeypatch.setattr("clickwise.llm.near_duplicates._TILE", tile)
    rng = random.Random(3)
    words = [f"w{k}" for k in range(500)]
    texts = [(0, None), (1, ""), (2, "one two"), (3, "one two"), (4, " \n "), (5, "a b c d e")]
    for group in range(12):
        base = [rng.choice(words) for _ in range(300)]
        for _ in range(25 if group == 0 else 4):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 3, 6])):
                copy[rng.randrange(300)] = "new"
            texts.append((len(texts), " ".join(copy)))
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(_docs(spark, texts)).collect()}
    assert got == _near(texts)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(_docs(spark, [])).count() == 0


def test_forest_shortens_prefixes_until_recall_is_met():
    forest = Forest(trees=24, depth=8, recall=0.999)
    prefix = forest.matched_prefix(0.8)
    assert forest.recall_at(0.8, prefix) >= 0.999 > forest.recall_at(0.8, prefix + 1)
    assert forest.matched_prefix(0.99) == 8


def test_near_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(0, None), (1, [0.0] * 8), (2, [1.0, None] + [0.0] * 6), (3, [float("nan")] * 8), (4, [1.0, 0.0]), (5, [2.0, 0.0, 0.0])]
    for _ in range(40):
        center = rng.normal(size=8)
        for _ in range(5):
            rows.append((len(rows), [float(x) for x in center + rng.normal(size=8) * 0.15]))
        rows.append((len(rows), rows[-1][1]))
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, copies int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(frame).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows[6:]}
    links = {i: {j for j in unit if i != j and unit[i] @ unit[j] >= 0.95} for i in unit}
    for i, _ in rows:
        seen, stack = {i}, [i]
        while stack:
            new = links.get(stack.pop(), set()) - seen
            seen |= new
            stack += new
        assert got[i] == (len(links.get(i, ())), min(seen)), i
    assert near_vectors(frame.limit(0)).count() == 0


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (101, 100)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {k: 100 for k in range(100, 130)}


def test_normal_text_keeps_other_white_space(spark):
    row = spark.createDataFrame([("a \t\n\x0b\x0c\r\x1c\x85 b",)], "t string").select(normal_text(F.col("t"))).first()
    assert row[0] == "a\x1c\x85 b"
