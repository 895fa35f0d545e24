"""The sequential pass of one local learner of a factorisation machine.

Spark streams each shard as Arrow batches: first the state of exactly the features
the shard uses, then its samples in learning order. A feature's parameters are its
weight and its vector, side by side in one row. Per sample with label ``y``::

    s = sum(v[i] * x);  m = clamp(sum(w[i] * x) + (s.s - sum(|v[i] * x|^2)) / 2, -50, 50)
    gradient of w[i]: (p - y) * x;  of v[i]: (p - y) * x * (s - v[i] * x);  both plus l2 times the parameter
    n += gradient^2;  parameter -= alpha * gradient / (beta + sqrt(n))

which is the factorisation machine of Rendle (ICDM 2010) with AdaGrad steps.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

OUTPUT_ROWS = 100_000


def learn(lengths, labels, pos, vals, params, squares, alpha: float, beta: float, l2: float) -> None:
    """Learn samples in order, updating the rows of ``params`` and ``squares`` in place."""
    start = 0
    for length, y in zip(lengths, labels):
        end = start + length
        at, x = pos[start:end], vals[start:end, None]
        start = end
        if not length:
            continue
        own = params[at]
        terms = own * x
        total = terms.sum(axis=0)
        vectors = terms[:, 1:]
        margin = total[0] + 0.5 * (total[1:] @ total[1:] - np.vdot(vectors, vectors))
        error = 1.0 / (1.0 + math.exp(-min(max(margin, -50.0), 50.0))) - y
        slope = total - terms
        slope[:, 0] = 1.0
        gradient = error * x * slope + l2 * own
        # A repeated id takes a step for each of its occurrences.
        np.add.at(squares, at, gradient * gradient)
        np.add.at(params, at, -alpha * gradient / (beta + np.sqrt(squares[at])))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _output(shard: int, ids: np.ndarray, params: np.ndarray, squares: np.ndarray):
    for start in range(0, len(ids), OUTPUT_ROWS):
        part = slice(start, start + OUTPUT_ROWS)
        ends = np.arange(len(ids[part]) + 1, dtype=np.int32) * params.shape[1]
        lists = [pa.ListArray.from_arrays(ends, pa.array(m[part].ravel())) for m in (params, squares)]
        shards = pa.array(np.full(len(ids[part]), shard, np.int32))
        yield pa.RecordBatch.from_arrays([shards, pa.array(ids[part]), *lists], names=["shard", "feature_id", "params", "squares"])


def interaction_learner(width: int, alpha: float, beta: float, l2: float):
    """A function for ``mapInArrow`` that learns the shards of a partition one after another.

    Rows arrive sorted by ``shard``, state before samples (``is_sample``), then
    ``ord``: the feature id of a state row, the learning order of a sample.
    """

    def learn_partition(batches):
        shard, parts, state = None, [], None
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            is_sample = batch.column("is_sample").to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((np.diff(shards) != 0) | (is_sample[1:] != is_sample[:-1])) + 1
            for start, end in zip([0, *changes], [*changes, batch.num_rows]):
                if start == end:
                    continue
                run = batch.slice(start, end - start)
                if shard != shards[start]:
                    if state is not None:
                        yield from _output(shard, *state)
                    shard, parts, state = int(shards[start]), [], None
                if not is_sample[start]:
                    parts.append((run.column("ord").to_numpy(), *[_matrix(run.column(c), width) for c in ("params", "squares")]))
                    continue
                if state is None:
                    empty = (np.empty(0, np.int64), np.empty((0, width)), np.empty((0, width)))
                    state, parts = [np.concatenate(c) for c in zip(*(parts or [empty]))], []
                ids = run.column("ids")
                at = np.searchsorted(state[0], ids.flatten().to_numpy())
                values = run.column("vals").flatten().to_numpy()
                learn(ids.value_lengths().to_pylist(), run.column("label").to_pylist(), at, values, *state[1:], alpha, beta, l2)
        if state is not None:
            yield from _output(shard, *state)

    return learn_partition
