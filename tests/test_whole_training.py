"""Whole training jobs: from folders of text files, in a fresh order per pass, and through saved text."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest

from clickwise.operators import ftrl_kernel
from clickwise.params import FtrlParams
from clickwise.plans import model_jobs, training_jobs
from clickwise.plans.tables import samples_of, saved_model
from helpers import ftrl_sharded

# Made-up sample files: "a" and "b" fill the first batch by bytes, "c" makes the second.
FILES = {"a": "1 1:1 2:1\n0 2:1\n", "b": "0 1:2\nbad line\n", "c": "1 3:1 5:1\n", "_SUCCESS": "", "empty": ""}


def _model(df):
    return {r.feature_id: (r.w, r.z, r.n) for r in df.collect()}


def _close(got, want):
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(tuple(want[k]), abs=1e-9)


def test_training_from_text_folders(spark, tmp_path):
    folder = tmp_path / "train"
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_text(text)
    out = str(tmp_path / "out")
    params = FtrlParams(alpha=0.5, l1=0.1, num_shards=2)
    model, metrics = training_jobs.train_from_folders(
        spark, str(folder), out, str(folder), denylist=None, params=params, files_per_batch=5, byte_limit=20
    )
    first = [(1, [(0, 1.0), (1, 1.0), (2, 1.0)]), (0, [(0, 1.0), (2, 1.0)]), (0, [(0, 1.0), (1, 2.0)])]
    state = ftrl_sharded(first, 2, 0.5, 1.0, 0.1, 1.0)
    state = ftrl_sharded([(1, [(0, 1.0), (3, 1.0), (5, 1.0)])], 2, 0.5, 1.0, 0.1, 1.0, state)
    _close(_model(model), state)
    row = metrics.collect()[0]
    assert (row.n_pos, row.n_neg) == (2, 2)
    assert spark.read.text(os.path.join(out, "model")).count() == len(state)
    assert [r.line for r in spark.read.parquet(os.path.join(out, "train")).where("not valid").collect()] == ["bad line"]


def test_shuffled_passes_match_python(spark, sf0001):
    rows = sorted(samples_of(spark, sf0001, bias=True).collect(), key=lambda r: (r.path, r.line_no))
    state = {}
    for pass_no in (1, 2):
        ordered = [None] * len(rows)
        for shard in range(8):
            ordered[shard::8] = sorted(
                rows[shard::8], key=lambda r: hashlib.md5(f"1:{pass_no}:{r.path}:{r.line_no}".encode()).hexdigest()
            )
        samples = [(r.label, [(f.id, f.value) for f in r.features]) for r in ordered]
        state = ftrl_sharded(samples, 8, 0.15, 1.0, 1.0, 1.0, state)
    _close(_model(training_jobs.fit_shuffled(spark, sf0001)), state)


def test_saved_text_keeps_every_double(spark, sf0001):
    assert _model(model_jobs.saved_model_round_trip(spark, sf0001)) == _model(saved_model(spark, sf0001))


def test_a_learner_turns_few_features_at_a_time_into_python_numbers(monkeypatch):
    """Made-up samples with many features each, as texts have: pieces give the state of one whole batch."""
    n, size = 40, 300
    ids = np.random.default_rng(3).integers(0, 500, n * size)
    lists = [pa.ListArray.from_arrays(np.arange(0, n * size + 1, size, dtype=np.int32), pa.array(v)) for v in (ids, np.ones(n * size))]
    samples = pa.RecordBatch.from_arrays(
        [pa.array(np.arange(n) % 2.0), pa.array(np.ones(n)), *lists], names=["label", "weight", "ids", "vals"]
    )
    none = pa.array(np.zeros(500))
    state = pa.RecordBatch.from_arrays([pa.array(np.arange(500)), none, none, none], names=["ord", "w", "z", "n"])
    held, learn = [], ftrl_kernel.learn
    monkeypatch.setattr(ftrl_kernel, "learn", lambda *a: held.append(len(a[3])) or learn(*a))

    def learned(most):
        monkeypatch.setattr(ftrl_kernel, "LEARNED_FEATURES", most)
        held.clear()
        shard = ftrl_kernel.ShardState(0)
        shard.add(state)
        shard.learn(samples, (0.15, 1.0, 1.0, 1.0))
        return pa.Table.from_batches(shard.output()), max(held), sum(held)

    whole, pieces, single = learned(n * size), learned(1000), learned(1)
    assert whole[1:] == (n * size, n * size) and pieces[1:] == (900, n * size) and single[1:] == (size, n * size)
    assert whole[0] == pieces[0] == single[0]
