"""The sequential FTRL-Proximal pass of one shard (one local learner).

Each sample's update depends on the one before, so no aggregate or window can
express it; this is the only step of training that runs in Python. Spark streams
each shard to the kernel as Arrow batches: first the state of exactly the
features that shard uses (never the whole model), then its samples in learning
order. Only that state and one batch of samples are in memory at a time. The
update is that of McMahan et al., "Ad Click Prediction: a View from the
Trenches" (KDD 2013), with the weight ``w`` stored in the state rather than
re-derived, because averaged states keep their averaged ``w``.

Per sample with label ``y`` and an importance ``weight`` (1 unless given)::

    m = clamp(sum(w[i] * x), -50, 50);  p = 1 / (1 + exp(-m))
    for each feature (i, x) in array order (a repeated id is updated twice):
        g = weight * (p - y) * x
        z[i] += g - (sqrt(n[i] + g*g) - sqrt(n[i])) / alpha * w[i]
        n[i] += g*g
        w[i] = 0 if |z[i]| <= l1 else (sign(z[i]) * l1 - z[i]) / ((beta + sqrt(n[i])) / alpha + l2)
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

OUTPUT_ROWS = 100_000
LEARNED_FEATURES = 200_000


def learn(lengths, labels, weights, pos, vals, w, z, n, alpha: float, beta: float, l1: float, l2: float) -> None:
    """Learn samples in order, updating the lists ``w``, ``z`` and ``n`` in place.

    Sample ``i`` has ``lengths[i]`` features; ``pos`` and ``vals`` hold the
    features of all samples one after another, ``pos`` as positions in the state.
    """
    sqrt, exp = math.sqrt, math.exp
    roots = list(map(sqrt, n))
    start = 0
    for length, y, weight in zip(lengths, labels, weights):
        end = start + length
        features = list(zip(pos[start:end], vals[start:end]))
        m = 0.0
        for i, x in features:
            m += w[i] * x
        if m > 50.0:
            m = 50.0
        elif m < -50.0:
            m = -50.0
        d = weight * (1.0 / (1.0 + exp(-m)) - y)
        for i, x in features:
            g = d * x
            n[i] = ni = n[i] + g * g
            root = sqrt(ni)
            z[i] = zi = z[i] + g - (root - roots[i]) / alpha * w[i]
            roots[i] = root
            if -l1 <= zi <= l1:
                w[i] = 0.0
            else:
                w[i] = ((l1 if zi > 0 else -l1) - zi) / ((beta + root) / alpha + l2)
        start = end


def learn_in_step(ends, labels, shard, pos, vals, state: np.ndarray, alpha: float, beta: float, l1: float, l2: float) -> None:
    """Let several shards learn at once, each its next sample in every step: the same updates as ``learn``.

    Row ``i`` of ``labels`` has those of step ``i``, one per shard, and ``ends[i]`` is
    where the features of that step end in ``shard``, ``pos`` and ``vals``. ``state`` has the
    rows ``w``, ``z`` and ``n``, with a position of its own for every feature of every shard.
    """
    sqrt, exp, most, least, bincount = np.sqrt, np.exp, np.minimum, np.maximum, np.bincount
    shards = labels.shape[1]

    def update(at: np.ndarray, g: np.ndarray) -> None:
        learned = state.take(at, 1)
        w, z, n = learned
        before = sqrt(n)
        n += g * g
        root = sqrt(n)
        z += g - (root - before) / alpha * w
        w[:] = (least(most(z, l1), -l1) - z) / ((beta + root) / alpha + l2)
        state[:, at] = learned

    step = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    places = np.sort(step * state.shape[1] + pos)
    repeats = np.zeros(len(ends), bool)
    repeats[places[1:][places[1:] == places[:-1]] // max(state.shape[1], 1)] = True
    start = 0
    for end, y, repeated in zip(ends.tolist(), labels, repeats.tolist()):
        at, x, own = pos[start:end], vals[start:end], shard[start:end]
        start = end
        margin = least(most(bincount(own, state[0].take(at) * x, shards), 50.0), -50.0)
        g = (1.0 / (1.0 + exp(-margin)) - y).take(own) * x
        while repeated and len(at):  # an id that a sample repeats is updated once for each time
            _, first = np.unique(at, return_index=True)
            update(at[first], g[first])
            at, g = np.delete(at, first), np.delete(g, first)
        if len(at):
            update(at, g)


class ShardState:
    """The state of one shard's features: arrays in ascending feature id."""

    def __init__(self, shard: int):
        self.shard = shard
        self.parts: list[tuple] = []
        self.columns: list[np.ndarray] | None = None

    def add(self, rows: pa.RecordBatch) -> None:
        """Take state rows; all of them come before the first sample."""
        self.parts.append(tuple(rows.column(c).to_numpy(zero_copy_only=False) for c in ("ord", "w", "z", "n")))

    def arrays(self) -> list[np.ndarray]:
        if self.columns is None:
            self.columns = [np.concatenate(c) for c in zip(*self.parts)] or [np.empty(0, np.int64)] + [np.empty(0)] * 3
            self.parts = []
        return self.columns

    def learn(self, rows: pa.RecordBatch, rates: tuple[float, float, float, float]) -> None:
        """Learn a run of samples, a bounded number of features at a time: as Python numbers they take much memory."""
        ends = np.cumsum(rows.column("ids").value_lengths().fill_null(0).to_numpy())
        start = 0
        while start < len(ends):
            taken = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, taken + LEARNED_FEATURES, "right")))
            self.learn_piece(rows.slice(start, end - start), rates)
            start = end

    def learn_piece(self, rows: pa.RecordBatch, rates: tuple[float, float, float, float]) -> None:
        """Learn some samples; only the features they use become Python numbers."""
        ids, *state = self.arrays()
        used, pos = np.unique(rows.column("ids").flatten().to_numpy(), return_inverse=True)
        at = np.searchsorted(ids, used)
        if len(used) and (at[-1] >= len(ids) or np.any(ids[at] != used)):
            raise ValueError("the state does not cover every feature of the shard")
        lengths = rows.column("ids").value_lengths().fill_null(0).to_pylist()
        local = [column[at].tolist() for column in state]
        labels, weights = (rows.column(c).to_pylist() for c in ("label", "weight"))
        learn(lengths, labels, weights, pos.tolist(), rows.column("vals").flatten().to_pylist(), *local, *rates)
        for column, values in zip(state, local):
            column[at] = values

    def output(self):
        """The learned state as record batches."""
        columns = self.arrays()
        for start in range(0, len(columns[0]), OUTPUT_ROWS):
            ids, w, z, n = (c[start : start + OUTPUT_ROWS] for c in columns)
            shard = np.full(len(ids), self.shard, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (shard, ids, w, z, n)], names=["shard", "feature_id", "w", "z", "n"]
            )


def shard_learner(alpha: float, beta: float, l1: float, l2: float):
    """A function for ``mapInArrow`` that learns the shards of a partition one after another.

    Rows arrive sorted by ``shard``, state before samples (``is_sample``), then
    ``ord``: the feature id of a state row, the learning order of a sample.
    """

    def learn_partition(batches):
        current = None
        for batch in batches:
            if not batch.num_rows:
                continue
            shards = batch.column("shard").to_numpy()
            is_sample = batch.column("is_sample").to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((np.diff(shards) != 0) | (is_sample[1:] != is_sample[:-1])) + 1
            starts = [0, *changes.tolist()]
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                if current is None or current.shard != shards[start]:
                    if current is not None:
                        yield from current.output()
                    current = ShardState(int(shards[start]))
                run = batch.slice(start, end - start)
                if is_sample[start]:
                    current.learn(run, (alpha, beta, l1, l2))
                else:
                    current.add(run)
        if current is not None:
            yield from current.output()

    return learn_partition
