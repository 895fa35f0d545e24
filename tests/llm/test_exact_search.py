"""Impact-ordered search against brute force. All vectors are made up for the tests."""

import numpy as np
import pytest

from clickwise.llm.exact_search import build_index, search_index


def _brute(vectors, queries, k):
    out = []
    for q, x in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in vectors.items() if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def _search(spark, vectors, queries, k):
    frames = [spark.createDataFrame([(i, x, 7) for i, x in rows], "vec_id long, x array<long>, block int") for rows in (vectors, queries)]
    return sorted(tuple(r) for r in search_index(build_index(frames[0], "vec_id", "x"), frames[1], "vec_id", "x", k).collect())


@pytest.mark.parametrize("block", [2048, 50])
@pytest.mark.parametrize("spread", [1, 40, 10**7])
def test_same_as_brute_force(spark, monkeypatch, block, spread):
    monkeypatch.setattr("clickwise.llm.exact_search._BLOCK", block)
    rng = np.random.default_rng(block + spread)
    rows = np.floor(rng.normal(size=(700, 12)) * spread).astype(int)
    rows[300:400] = rows[300]  # a large group of copies
    rows[400:420] = 0
    vectors = {i * 3 - 90: r.tolist() for i, r in enumerate(rows)}
    queries = {i: x for i, x in vectors.items() if i % 20 == 0}
    assert _search(spark, vectors.items(), queries.items(), 20) == _brute(vectors, queries, 20)


def test_odd_rows(spark):
    big = 2**31
    vectors = [(1, [3, 1]), (2, None), (None, [1, 1]), (3, [1]), (4, []), (5, [-2, 5, 9]), (5, [4, 4]), (6, [big, -big]), (1, [3, 1])]
    clean = {1: [3, 1, 0], 3: [1, 0, 0], 4: [0, 0, 0], 5: [-2, 5, 9], 6: [big, -big, 0]}
    assert _search(spark, vectors, vectors, 3) == _brute(clean, clean, 3)
    assert _search(spark, [], vectors, 3) == []
    assert _search(spark, vectors, [], 3) == []
    assert _search(spark, [(1, [1])], [(1, [1])], 3) == []
