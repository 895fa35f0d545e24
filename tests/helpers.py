"""Comparison helpers and brute-force reference implementations for the tests."""

from __future__ import annotations

import math
import os
import struct

import duckdb
import numpy as np
import pandas as pd


def _normal(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9):
    a = spark_df.toPandas()
    assert list(a.columns) == list(duck_df.columns), (list(a.columns), list(duck_df.columns))
    ra, rb = rows_of(a), rows_of(duck_df)
    assert len(ra) == len(rb), (len(ra), len(rb))
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (x, y)
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


def ftrl_sequential(samples, alpha, beta, l1, l2, state=None):
    """Plain sequential FTRL-Proximal over ``[(label, [(id, value), ...]), ...]``.

    Returns ``{id: [w, z, n]}`` for the touched ids (merged into ``state``).
    """
    state = {k: list(v) for k, v in (state or {}).items()}
    touched = {}
    for y, feats in samples:
        m = sum(state.get(i, [0.0, 0.0, 0.0])[0] * x for i, x in feats)
        m = max(-50.0, min(50.0, m))
        p = 1.0 / (1.0 + math.exp(-m))
        for i, x in feats:
            w, z, n = state.get(i, [0.0, 0.0, 0.0])
            g = (p - y) * x
            sigma = (math.sqrt(n + g * g) - math.sqrt(n)) / alpha
            z = z + g - sigma * w
            n = n + g * g
            w = 0.0 if abs(z) <= l1 else ((l1 if z > 0 else -l1) - z) / ((beta + math.sqrt(n)) / alpha + l2)
            state[i] = [w, z, n]
            touched[i] = True
    return state, touched


def ftrl_sharded(samples, k, alpha, beta, l1, l2, state=None):
    """One pass of k interleaved shards from the same start, averaged over touching shards."""
    state = {i: list(v) for i, v in (state or {}).items()}
    sums: dict = {}
    for s in range(k):
        shard = samples[s::k]
        if not shard:
            continue
        local, touched = ftrl_sequential(shard, alpha, beta, l1, l2, state)
        for i in touched:
            acc = sums.setdefault(i, [0.0, 0.0, 0.0, 0])
            for j in range(3):
                acc[j] += local[i][j]
            acc[3] += 1
    for i, (w, z, n, c) in sums.items():
        state[i] = [w / c, z / c, n / c]
    return state


def murmur3_32(data: bytes, seed: int) -> int:
    """Reference MurmurHash3 x86_32 (unsigned)."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data)
    rounded = n - n % 4
    for i in range(0, rounded, 4):
        (k,) = struct.unpack_from("<I", data, i)
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = n % 4
    if tail >= 3:
        k ^= data[rounded + 2] << 16
    if tail >= 2:
        k ^= data[rounded + 1] << 8
    if tail >= 1:
        k ^= data[rounded]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h


def duck_for(folder):
    """A DuckDB connection with every table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            path = os.path.join(folder, name)
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con
