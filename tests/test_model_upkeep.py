"""Ranking of request items, expiry of stale features, slot ablation and parameter tuning."""

import datetime
import math

import pytest

from clickwise.operators.expiry import drop_stale_features, last_feature_dates
from clickwise.plans import scoring_jobs
from clickwise.operators.metrics import evaluate
from helpers import ftrl_sharded

LOG_SCHEMA = (
    "request_id string, pos string, item_feat string, user_feat string, action_type string, "
    "date string, log_time timestamp, user_id bigint, item_id bigint"
)


def _item(feature_id):
    return f'[{{"key": "ITEM#{feature_id}", "id": {feature_id}, "value": 1}}]'


def test_rank_request_items(spark, tmp_path):
    now = datetime.datetime(2026, 3, 2)
    # Made-up impressions: "r" spans two dates and repeats a row, "s" has an invalid list.
    rows = [
        ("r", "0", _item(1), "[]", "1", "2026-03-02", now, 1, 1),
        ("r", "0", _item(1), "[]", "1", "2026-03-02", now, 1, 1),
        ("r", "1", _item(2), "[]", "2", "2026-03-03", now, 1, 2),
        ("r", None, _item(2), "[]", None, "2026-03-02", now, None, 2),
        ("r", "3", _item(3), "[]", "1", "2026-03-02", now, 1, 3),
        ("s", "0", _item(3), "[]", "1", "2026-03-02", now, 1, 3),
        ("s", "1", "[", "[]", "1", "2026-03-02", now, 1, 9),
    ]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(str(tmp_path / "impression_log.parquet"))
    lines = [("m", 1, "0 0.5 1 1"), ("m", 2, "1 1.0 1 1"), ("m", 3, "2 2.0 1 1")]
    spark.createDataFrame(lines, "path string, line_no bigint, line string").write.parquet(str(tmp_path / "model_lines.parquet"))
    got = {(r.request_id, r.item_id, r.pos): (r.p, r["rank"]) for r in scoring_jobs.ranked_request_items(spark, str(tmp_path)).collect()}
    want = {("r", 2, "1"): (2.5, 1), ("r", 2, None): (2.5, 1), ("r", 1, "0"): (1.5, 3), ("r", 3, "3"): (0.5, 4), ("s", 3, "0"): (0.5, 1)}
    assert set(got) == set(want)
    for key, (margin, rank) in want.items():
        assert got[key] == (pytest.approx(1 / (1 + math.exp(-margin))), rank)


def test_stale_features_go(spark):
    samples = spark.createDataFrame(
        [("2026-03-02", [(1, 1.0), (2, 0.0)]), ("2026-03-05", [(2, 0.0)]), ("2026-03-08", [(3, 1.0)]), ("2026-03-08", [])],
        "date string, features array<struct<id bigint, value double>>",
    )
    model = spark.createDataFrame([(i, float(i), 0.0, 0.0) for i in range(1, 5)], "feature_id bigint, w double, z double, n double")

    def kept(days):
        left = drop_stale_features(model, last_feature_dates(samples), "2026-03-02", "2026-03-08", days)
        return {r.feature_id: r.last_date for r in left.collect()}

    assert kept(3) == {2: "2026-03-05", 3: "2026-03-08"}
    assert kept(6) == {1: "2026-03-02", 2: "2026-03-05", 3: "2026-03-08"}
    assert kept(7)[4] == "2026-03-01"
    assert drop_stale_features(model, last_feature_dates(samples.limit(0)), None, None, 3).count() == 4


def _python_model(rows, alpha=0.15, l1=1.0):
    ordered = sorted(rows, key=lambda r: (r.path, r.line_no))
    return ftrl_sharded([(r.label, [(f.id, f.value) for f in r.features]) for r in ordered], 8, alpha, 1.0, l1, 1.0)
