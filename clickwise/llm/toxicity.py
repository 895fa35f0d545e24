"""Toxicity categories from a chain of linear classifiers.

Categories are predicted one after another. Each model is a sparse logistic
regression on the presence of words and word beginnings; from the second on it
also sees the earlier categories' log-odds. In training those come from
out-of-fold models, so that a later model meets earlier predictions as
uncertain as they will be on new texts.

Training uses a bounded sample of labelled documents (``max_labelled``) and
yields small models; scoring visits every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.words import PUNCTUATION, TextSlice, find_words, hash_ranges, text_slices

FEATURE_BITS = 20
_PREFIXES = (4, 5, 6)


class LinearModel(NamedTuple):
    """``weights`` by feature, the bias, and a weight for each earlier category's log-odds."""

    weights: np.ndarray
    bias: float
    earlier: np.ndarray


def present_features(piece: TextSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and feature of every word and of its first 4, 5 and 6 bytes; A-Z counts as a-z."""
    words = find_words(piece, PUNCTUATION)
    shift = np.uint64(64 - FEATURE_BITS)
    yield words.row, (hash_ranges(piece.data, words.start, words.end, lower=True) >> shift).astype(np.int64)
    for n in _PREFIXES:
        longer = words.end - words.start > n
        start = words.start[longer]
        hashes = hash_ranges(piece.data, start, start + n, lower=True) * np.uint64(2 * n + 1)
        yield words.row[longer], (hashes >> shift).astype(np.int64)


def _pairs(piece: TextSlice, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, feature)`` pairs of a slice, only ``wanted`` features if given."""
    keys = []
    for row, feature in present_features(piece):
        if wanted is not None:
            hit = wanted[feature]
            row, feature = row[hit], feature[hit]
        keys.append((row << FEATURE_BITS) | feature)
    both = np.unique(np.concatenate(keys))
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


def _log_odds(rows: np.ndarray, features: np.ndarray, n: int, model: LinearModel, earlier: np.ndarray) -> np.ndarray:
    return np.bincount(rows, model.weights[features], n) + model.bias + earlier @ model.earlier


def telling_features(
    rows: np.ndarray, features: np.ndarray, labels: np.ndarray, least_z: float = 3.0, most: int = 2_000
) -> np.ndarray:
    """The ``most`` features whose presence differs most between the classes, in standard errors of the log-odds."""
    size = 1 << FEATURE_BITS
    with_label = np.bincount(features, labels[rows], size)
    without = np.bincount(features, 1 - labels[rows], size)
    n1, n0 = labels.sum(), len(labels) - labels.sum()
    odds = np.log((with_label + 0.5) / (n1 - with_label + 0.5)) - np.log((without + 0.5) / (n0 - without + 0.5))
    error = np.sqrt(1 / (with_label + 0.5) + 1 / (without + 0.5) + 1 / (n1 - with_label + 0.5) + 1 / (n0 - without + 0.5))
    z = np.where(with_label + without >= 3, np.abs(odds) / error, 0.0)
    return np.sort(np.argsort(-z, kind="stable")[: min(most, int((z >= least_z).sum()))])


def fit_linear(
    rows: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    earlier: np.ndarray,
    l1: float = 2e-4,
    steps: int = 300,
) -> LinearModel:
    """Lasso logistic regression on the telling features, by accelerated proximal gradient steps."""
    size, n = 1 << FEATURE_BITS, len(labels)
    weights = np.zeros(size)
    if not n or labels.min() == labels.max():
        share = (labels.sum() + 0.5) / (n + 1.0)
        return LinearModel(weights, float(np.log(share / (1 - share))), np.zeros(earlier.shape[1]))
    names = telling_features(rows, features, labels)
    place = np.full(size, -1)
    place[names] = np.arange(len(names))
    col = place[features]
    row, col = rows[col >= 0], col[col >= 0]
    k, extra = len(names), earlier.shape[1]

    def forward(v: np.ndarray) -> np.ndarray:
        return np.bincount(row, v[col], n) + earlier @ v[k : k + extra] + v[-1]

    def backward(r: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(col, r[row], k), earlier.T @ r, [r.sum()]])

    # The step is the inverse of the curvature, found by power iteration.
    direction = np.ones(k + extra + 1)
    for _ in range(12):
        direction = backward(forward(direction))
        curvature = np.linalg.norm(direction)
        direction /= curvature
    step_size = 1 / (0.25 * 1.1 * curvature / n)
    shrink = np.append(np.full(k + extra, l1 * step_size), 0.0)
    theta = np.zeros(k + extra + 1)
    look = theta.copy()
    for step in range(steps):
        error = (1 / (1 + np.exp(-np.clip(forward(look), -50, 50))) - labels) / n
        new = look - step_size * backward(error)
        new = np.sign(new) * np.maximum(np.abs(new) - shrink, 0)
        look = new + step / (step + 3) * (new - theta)
        moved, theta = np.abs(new - theta).max(), new
        if moved < 1e-3:
            break
    weights[names] = theta[:k]
    return LinearModel(weights, float(theta[-1]), theta[k : k + extra])


def fit_chain(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, fold: np.ndarray) -> list[LinearModel]:
    """One model per column of ``labels``, each fed the earlier columns' out-of-fold log-odds."""
    n = len(labels)
    earlier = np.zeros((n, 0))
    chain = []
    for column in range(labels.shape[1]):
        y = labels[:, column].astype(np.float64)
        chain.append(fit_linear(rows, features, y, earlier))
        held_out = np.zeros(n)
        for number in np.unique(fold):
            inside = fold != number
            place = np.cumsum(inside) - 1
            hit = inside[rows]
            model = fit_linear(place[rows[hit]], features[hit], y[inside], earlier[inside])
            held_out[~inside] = _log_odds(rows, features, n, model, earlier)[~inside]
        earlier = np.column_stack([earlier, np.clip(held_out, -10, 10)])
    return chain


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    max_labelled: int = 6_000,
    folds: int = 4,
) -> list[LinearModel]:
    """Fit the chain on labelled documents; ``labels`` has the identifier and a 0/1 column per category.

    Identifiers must be integers. Rows with a null label are left out. Of more than ``max_labelled`` rows, a
    sample by a hash of the identifier is used.
    """
    names = list(categories)
    marked = labels.select(F.col(id_col).alias("_id"), *[F.col(c).cast("double").alias(f"_y{i}") for i, c in enumerate(names)])
    marked = marked.dropna().orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column("_text")):
                row, feature = _pairs(piece)
                counts = np.bincount(row, minlength=piece.last - piece.first)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), feature.astype(np.int32))
                part = batch.slice(piece.first, piece.last - piece.first)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), lists], schema=out_schema)

    kept = ["_id", *[f"_y{i}" for i in range(len(names))]]
    joined = texts.join(F.broadcast(marked), "_id").select(*kept, "_text")  # at most max_labelled rows
    id_type = pa.int64()
    out_schema = pa.schema([("_id", id_type), *[(c, pa.float64()) for c in kept[1:]], ("features", pa.list_(pa.int32()))])
    spark_schema = ", ".join(["_id long", *[f"{c} double" for c in kept[1:]], "features array<int>"])
    table = joined.withColumn("_id", F.col("_id").cast("long")).mapInArrow(extract, spark_schema).toArrow().sort_by("_id")
    lists = table.column("features").combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    features = lists.flatten().to_numpy(zero_copy_only=False)
    # A feature of one or two documents is never telling; most are.
    common = np.bincount(features, minlength=1 << FEATURE_BITS)[features] >= 3
    rows, features = rows[common].astype(np.int32), features[common]
    targets = np.column_stack([table.column(c).to_numpy() for c in kept[1:]]) if len(lengths) else np.zeros((0, len(names)))
    return fit_chain(rows, features, targets, np.arange(len(lengths)) % folds)


def predict_categories(
    docs: DataFrame, chain: Sequence[LinearModel], categories: Sequence[str], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id`` and one probability ``p_<category>`` per category for every row of ``docs``.

    Null texts count as empty; repeated rows are scored each; other columns
    are ignored. An empty table gives an empty result.
    """
    wanted = np.zeros(1 << FEATURE_BITS, bool)
    sparse = []
    for model in chain:
        names = np.flatnonzero(model.weights)
        wanted[names] = True
        sparse.append((names, model.weights[names], model.bias, model.earlier))
    used = np.flatnonzero(wanted)
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look = np.zeros(1 << FEATURE_BITS, bool)
        look[used] = True
        models = []
        for names, values, bias, earlier in sparse:
            weights = np.zeros(1 << FEATURE_BITS)
            weights[names] = values
            models.append(LinearModel(weights, bias, earlier))
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                n = piece.last - piece.first
                row, feature = _pairs(piece, look)
                odds = np.zeros((n, 0))
                for model in models:
                    odds = np.column_stack([odds, np.clip(_log_odds(row, feature, n, model, odds), -10, 10)])
                chances = 1 / (1 + np.exp(-odds))
                columns = [pa.array(chances[:, i]) for i in range(len(models))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, n), *columns], names=[id_col, *[f"p_{c}" for c in categories]]
                )

    schema = ", ".join([f"`{id_col}` {id_type}", *[f"`p_{c}` double" for c in categories]])
    return docs.select(id_col, text_col).mapInArrow(score, schema)
