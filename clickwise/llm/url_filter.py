"""URL verdicts from rules and a character n-gram classifier.

A logistic regression on hashed character n-grams of host and path learns from
a small labelled table of URLs. Rules on hosts and paths come first; the
classifier decides where none fits.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DIMENSIONS = 1 << 15


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, as columns; null where none fits.

    A rule is ``(verdict, "host/path")``. It fits its host and all subdomains
    where the URL's path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def gram_indices(host: str, path: str, sizes: Sequence[int] = (3, 4, 5)) -> list[int]:
    """Distinct hashed character n-grams; those of host and path differ."""
    found = set()
    for kind, text in (("h", f"^{host}$"), ("p", f"^{path}$")):
        for n in sizes:
            for i in range(len(text) - n + 1):
                found.add(zlib.crc32(f"{kind}{text[i : i + n]}".encode()) % DIMENSIONS)
    return sorted(found)


def fit_logistic(rows: Sequence[Sequence[int]], labels: Sequence[int], l2: float = 1e-3, steps: int = 400) -> np.ndarray:
    """Weights (bias last) of a logistic regression on length-normalised binary features."""
    weights = np.zeros(DIMENSIONS + 1)
    if not len(rows):
        return weights
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    col = np.concatenate([np.asarray(r, np.int64) for r in rows]) if len(row) else np.zeros(0, np.int64)
    scale = np.array([1 / np.sqrt(max(len(r), 1)) for r in rows])
    y = np.asarray(labels, np.float64)
    positive = max(y.sum(), 1.0)
    importance = np.where(y > 0, len(y) / (2 * positive), len(y) / (2 * max(len(y) - y.sum(), 1.0))) / len(y)
    look = weights.copy()
    for step in range(steps):
        margin = np.bincount(row, look[col], len(rows)) * scale + look[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - y) * importance
        gradient = np.append(np.bincount(col, (error * scale)[row], DIMENSIONS), error.sum()) + l2 * np.append(look[:-1], 0)
        new = look - 2.0 * gradient
        look = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


def train_url_classifier(labelled: DataFrame, max_labelled: int = 20_000) -> np.ndarray:
    """Learn from ``(url, blocked)`` rows; more than ``max_labelled`` are sampled by a hash of the url.

    Rows with a null label are ignored; without rows the classifier allows all.
    """
    rows = (
        labelled.where("blocked is not null")
        .select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "blocked", F.xxhash64("url").alias("h"))
        .orderBy("h", "host", "path", "blocked")
        .limit(max_labelled)
        .collect()
    )
    return fit_logistic([gram_indices(r.host, r.path) for r in rows], [int(r.blocked) for r in rows])


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per page: ``id, host, path, rule, verdict, block_probability``.

    Null URLs and those without ``://`` have an empty host and path and are
    judged like any other. Repeated rows are judged each; other columns are
    ignored.
    """
    weights = train_url_classifier(labelled)

    @F.pandas_udf("double")
    def probability(host: pd.Series, path: pd.Series) -> pd.Series:
        out = np.empty(len(host))
        for i, (h, p) in enumerate(zip(host, path)):
            grams = gram_indices(h, p)
            out[i] = weights[grams].sum() / np.sqrt(max(len(grams), 1)) + weights[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -50, 50))))

    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return parts.withColumn("block_probability", probability("host", "path")).select(
        id_col, "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "block_probability"
    )
