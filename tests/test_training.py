"""FTRL-Proximal training: worked examples, brute-force agreement and restart laws."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.operators import ftrl_kernel
from clickwise.operators.batch_training import fit_batches, last_finished_batch, load_version
from clickwise.operators.samples import add_bias
from clickwise.operators.training import (
    assign_shards,
    average_states,
    empty_model,
    fit,
    rank_samples,
    reconcile_state,
    shuffle_order,
    train_shards,
    upsert_model,
)
from clickwise.params import FtrlParams
from clickwise.schemas import MODEL_SCHEMA
from clickwise.sources.model_text import write_model
from clickwise.sources.sample_text import read_samples
from helpers import ftrl_sequential, ftrl_sharded

LINES_SCHEMA = "path string, line_no bigint, line string"
SMALL = FtrlParams(alpha=0.5, beta=1.0, l1=0.25, l2=1.0)


def _samples(spark, rows, bias=True):
    samples, _ = read_samples(spark.createDataFrame(rows, LINES_SCHEMA))
    return add_bias(samples) if bias else samples


def _model(df):
    return {r.feature_id: (r.w, r.z, r.n) for r in df.collect()}


def _close(got, want, tol=1e-8):
    assert set(got) == set(want), (sorted(got), sorted(want))
    for k in want:
        for a, b in zip(got[k], want[k]):
            assert a == pytest.approx(b, abs=tol), (k, got[k], want[k])


# Made-up sample lines of two files, A and B.
A = [("A", 1, "1 1:1 2:2"), ("A", 2, "1 1:1")]
B = [("B", 1, "0 2:1 3:1"), ("B", 2, "1 1:0.5")]


def test_two_shards_average_and_reconcile(spark):
    samples = _samples(spark, A + B)
    sharded = samples.withColumn("shard", F.when(F.col("path") == "A", 0).otherwise(1)).withColumn("ord", F.col("line_no"))
    states = {(r.shard, r.feature_id): (r.w, r.z, r.n) for r in train_shards(sharded, empty_model(spark), SMALL).collect()}
    assert states[(0, 0)] == pytest.approx((0.169755413, -0.991964851, 0.469764652), abs=1e-8)
    assert states[(1, 1)] == pytest.approx((0.002221502, -0.257809958, 0.066465974), abs=1e-8)
    assert (0, 3) not in states
    avg = average_states(train_shards(sharded, empty_model(spark), SMALL))
    _close(
        _model(avg),
        {
            0: (0.084877706, -0.490152592, 0.492814275),
            1: (0.085988458, -0.624887404, 0.268115313),
            2: (0.04375, -0.25, 0.625),
            3: (-0.0625, 0.5, 0.25),
        },
    )
    shards = {r.feature_id: r.shards for r in avg.collect()}
    assert shards == {0: 2, 1: 2, 2: 2, 3: 1}
    rec = _model(reconcile_state(avg.select("feature_id", "w", "z", "n"), SMALL))
    _close(
        rec,
        {
            0: (0.084877706, -0.623802661, 0.492814275),
            1: (0.085988458, -0.597014766, 0.268115313),
            2: (0.04375, -0.450424824, 0.625),
            3: (-0.0625, 0.5, 0.25),
        },
    )


def test_batches_in_order_and_pass_order(spark):
    samples = _samples(spark, A + B).withColumn("batch_id", F.when(F.col("path") == "A", 0).otherwise(1))
    one_shard = SMALL.with_(num_shards=1)
    model = _model(fit_batches(samples, one_shard))
    _close(
        model,
        {
            0: (0.141837578, -0.96243477, 1.023022525),
            1: (0.22220506, -1.23837309, 0.524192238),
            2: (0.04093768, -0.467433031, 1.335547527),
            3: (-0.079178147, 0.579264643, 0.335547527),
        },
    )
    two_passes = _model(fit_batches(samples, one_shard.with_(passes=2)))
    assert two_passes[0][0] == pytest.approx(0.245127743, abs=1e-8)


def test_repeated_id_and_threshold(spark):
    no_bias = SMALL.with_(num_shards=1)
    rep = _model(fit(_samples(spark, [("f", 1, "1 1:1 1:1")], bias=False), no_bias, order=["path", "line_no"]))
    assert rep[1] == pytest.approx((0.17577046, -1.025888348, 0.5), abs=1e-8)
    one = _model(fit(_samples(spark, [("f", 1, "1 1:2")], bias=False), no_bias, order=["path", "line_no"]))
    assert one[1] == pytest.approx((0.15, -1.0, 1.0), abs=1e-8)
    example = FtrlParams(alpha=0.15, num_shards=1)
    first = _model(fit(_samples(spark, [("f", 1, "1 1:1 2:2")]), example, order=["path", "line_no"]))
    assert all(v[0] == 0.0 for v in first.values())
    assert first[2][1] == pytest.approx(-1.0)


def _random_rows(n, seed, n_ids=25):
    # Made-up training lines with repeated ids, zero values and empty samples.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        k = rng.randint(0, 6)
        feats = [f"{rng.randint(1, n_ids) + (rng.randint(0, 3) << 32)}:{rng.choice(['1', '0.5', '2', '0', '-1.5'])}" for _ in range(k)]
        rows.append((f"p{i % 3}", i, " ".join([str(rng.randint(0, 1))] + feats)))
    return rows


def _parsed(rows):
    out = []
    for path, line_no, line in sorted(rows, key=lambda r: (r[0], r[1])):
        toks = line.split(" ")
        out.append((int(toks[0]), [(0, 1.0)] + [(int(t.split(":")[0]), float(t.split(":")[1])) for t in toks[1:]]))
    return out


@pytest.mark.parametrize("k", [1, 3])
def test_fit_matches_brute_force(spark, k):
    rows = _random_rows(120, seed=k)
    params = FtrlParams(alpha=0.15, num_shards=k, passes=2)
    got = _model(fit(_samples(spark, rows), params, order=["path", "line_no"]))
    state = {}
    for _ in range(2):
        state = ftrl_sharded(_parsed(rows), k, 0.15, 1.0, 1.0, 1.0, state)
    _close(got, {i: tuple(v) for i, v in state.items()}, tol=1e-9)


def test_shards_stream_in_small_arrow_batches(spark):
    rows = _random_rows(90, seed=4)
    params = FtrlParams(alpha=0.15, num_shards=3, passes=2)
    samples = _samples(spark, rows)
    whole = _model(fit(samples, params, order=["path", "line_no"]))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    try:
        _close(_model(fit(samples, params, order=["path", "line_no"])), whole, tol=0)
    finally:
        spark.conf.set(setting, before)


def test_sequential_equals_one_shard(spark):
    rows = _random_rows(80, seed=11)
    got = _model(fit(_samples(spark, rows), FtrlParams(alpha=0.15, num_shards=1), order=["path", "line_no"]))
    want, _ = ftrl_sequential(_parsed(rows), 0.15, 1.0, 1.0, 1.0)
    _close(got, {i: tuple(v) for i, v in want.items()}, tol=1e-9)


def test_same_result_under_any_partitioning(spark):
    rows = _random_rows(90, seed=5)
    params = FtrlParams(alpha=0.15, num_shards=4)
    a = _model(fit(_samples(spark, rows), params, order=["path", "line_no"]))
    b = _model(fit(_samples(spark, rows).repartition(7), params, order=["path", "line_no"]))
    _close(a, b, tol=0)


def test_warm_start_keeps_untouched_features(spark):
    rows = _random_rows(40, seed=2, n_ids=5)
    init = spark.createDataFrame([(999, 0.5, -2.0, 3.0), (1, 0.1, -1.2, 0.4)], "feature_id bigint, w double, z double, n double")
    got = _model(fit(_samples(spark, rows), FtrlParams(alpha=0.15, num_shards=2), init, order=["path", "line_no"]))
    assert got[999] == (0.5, -2.0, 3.0)
    want = ftrl_sharded(_parsed(rows), 2, 0.15, 1.0, 1.0, 1.0, {999: [0.5, -2.0, 3.0], 1: [0.1, -1.2, 0.4]})
    _close(got, {i: tuple(v) for i, v in want.items()}, tol=1e-9)


def _half_written(spark):
    return spark.createDataFrame([(1, 9.0, 9.0, 9.0)], MODEL_SCHEMA)


def test_resume_equals_unbroken_run(spark, tmp_path):
    rows = _random_rows(150, seed=9)
    samples = _samples(spark, rows).withColumn("batch_id", F.pmod(F.col("line_no"), F.lit(4)).cast("bigint"))
    params = FtrlParams(alpha=0.15, num_shards=3)
    unbroken = _model(fit_batches(samples, params))
    model_dir = str(tmp_path / "versions")
    fit_batches(samples, params, model_dir=model_dir, stop_after=1)
    # A run that died while it wrote batch 2 leaves a folder without a record.
    write_model(_half_written(spark), os.path.join(model_dir, "batch=2", "half-written"))
    resumed = _model(fit_batches(samples, params, model_dir=model_dir, resume=True))
    _close(resumed, unbroken, tol=0)
    assert last_finished_batch(spark, model_dir) == 3
    _close(_model(load_version(spark, model_dir, 3)), unbroken, tol=0)
    again = _model(fit_batches(samples, params, model_dir=model_dir, resume=True))
    _close(again, unbroken, tol=0)


@pytest.mark.parametrize("shards", [1, 3])
def test_shards_in_step_learn_as_one_by_one(shards):
    """Made-up samples, some empty and some with an id twice, learn to the state of the sequential learner."""
    rng = np.random.default_rng(8)
    sizes, features, rates = rng.integers(0, 6, 50), 7, (0.15, 1.0, 0.1, 1.0)
    labels, ids, values = rng.integers(0, 2, 50), rng.integers(0, features, sizes.sum()), rng.random(sizes.sum())
    shard = np.repeat(np.arange(50) % shards, sizes)
    rows = np.append(labels, np.zeros(-50 % shards)).reshape(-1, shards)
    ends = np.cumsum(sizes)[np.minimum(np.arange(1, len(rows) + 1) * shards, 50) - 1]
    state = np.zeros((3, shards * features))
    ftrl_kernel.learn_in_step(ends, rows, shard, shard * features + ids, values, state, *rates)
    for s in range(shards):
        alone, mine = [[0.0] * features for _ in range(3)], shard == s
        ftrl_kernel.learn(sizes[s::shards], labels[s::shards], np.ones(50), ids[mine].tolist(), values[mine].tolist(), *alone, *rates)
        np.testing.assert_allclose(state[:, s * features : (s + 1) * features], alone, rtol=1e-9, atol=1e-12)


def test_upsert_keeps_replaces_and_inserts(spark):
    model = spark.createDataFrame([(1, 0.0, 1.0, 1.0), (2, 0.2, 2.0, 2.0)], "feature_id bigint, w double, z double, n double")
    updates = spark.createDataFrame([(2, 0.3, 3.0, 3.0), (3, 0.4, 4.0, 4.0)], "feature_id bigint, w double, z double, n double")
    assert _model(upsert_model(model, updates)) == {1: (0.0, 1.0, 1.0), 2: (0.3, 3.0, 3.0), 3: (0.4, 4.0, 4.0)}


def test_shard_and_order_laws(spark):
    rows = _random_rows(53, seed=1)
    ranked = rank_samples(_samples(spark, rows), ["path", "line_no"])
    sharded = assign_shards(ranked, 8)
    a = {(r.path, r.line_no): (r.shard, r.ord) for r in shuffle_order(sharded, 7, 0).collect()}
    b = {(r.path, r.line_no): (r.shard, r.ord) for r in shuffle_order(sharded, 7, 1).collect()}
    sizes = {}
    for shard, _ in a.values():
        sizes[shard] = sizes.get(shard, 0) + 1
    assert min(sizes.values()) >= 53 // 8 and set(sizes) <= set(range(8))
    assert {k: v[0] for k, v in a.items()} == {k: v[0] for k, v in b.items()}
    assert a != b
    for s in sizes:
        ords = [v[1] for v in a.values() if v[0] == s]
        assert len(ords) == len(set(ords))
    ranks = sorted(r["rank"] for r in ranked.collect())
    assert ranks == list(range(1, 54))
