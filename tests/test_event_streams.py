"""Delayed clicks and running click rates: arrival order, micro-batches and restarts change nothing. Events are made up."""

import os
import random
from datetime import datetime, timedelta

import pytest

from clickwise.streaming.click_rates import click_rates, start_click_rate_stream
from clickwise.streaming.delayed_clicks import delayed_click_views, start_delayed_click_streams

EVENT = "event_id bigint, event_type string, user_id bigint, ts timestamp_ntz"
NOON = datetime(2026, 3, 1, 12)


def _append(frame, folder):
    frame.coalesce(1).write.mode("append").parquet(folder)


def _events():
    rng = random.Random(8)
    edges = [(0, "view", 1, 0), (1, "click", 1, 3600), (2, "view", 2, 0), (3, "click", 2, 3601), (4, "view", 3, 5), (5, "click", 3, 5)]
    edges += [(6, "view", None, 0), (7, "click", None, 1), (8, "view", 4, None), (9, "Click", 5, 1), (10, "view", 5, 0), (0, "view", 1, 0)]
    events = edges + [(i, rng.choice(["view", "click", "buy"]), rng.randrange(10, 16), rng.randrange(20_000)) for i in range(20, 200)]
    return [(i, t, u, None if s is None else NOON + timedelta(seconds=s)) for i, t, u, s in events]


def _labelled(events):
    out = []
    for i, kind, user, ts in events:
        if kind == "view":
            known = user is not None and ts is not None
            clicks = [c for _, k, u, c in events if k == "click" and known and u == user and c and ts <= c <= ts + timedelta(hours=1)]
            out.append((i, int(bool(clicks)), min(clicks, default=None)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("late", [None, "2 days"])
def test_delayed_clicks(spark, tmp_path, late):
    events, folder, out = _events(), str(tmp_path / "events"), str(tmp_path / "out")
    want = _labelled(events)
    random.Random(late).shuffle(events)

    def run():
        stream = spark.readStream.schema(EVENT).option("maxFilesPerTrigger", 1).parquet(folder)
        for query in start_delayed_click_streams(stream, out, str(tmp_path / "checkpoint"), late=late):
            query.awaitTermination()
        return sorted([(r.event_id, r.label, r.first_click) for r in delayed_click_views(spark, out).collect()], key=repr)

    for part in (events[:70], events[70:120]):
        _append(spark.createDataFrame(part, EVENT), folder)
    assert run() == _labelled(events[:120])
    _append(spark.createDataFrame(events[120:], EVENT), folder)
    assert run() == want
    assert run() == want


def test_running_click_rates(spark, tmp_path):
    rng = random.Random(3)
    days = ["2026-03-01", "2026-03-02", "2026-03-04", "2026-03-05", "2026-03-09"]
    log = [(d, rng.randrange(6) if d != days[2] else 7, rng.choice(["1", "2", "21", None])) for d in days for _ in range(30)]
    folder, state, rates = (str(tmp_path / name) for name in ("log", "state", "rates"))
    schema = "date string, item_id bigint, action_type string"

    def run(checkpoint="checkpoint"):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        start_click_rate_stream(stream, state, rates, str(tmp_path / checkpoint)).awaitTermination()
        return {(r.date, r.item_id): (r.shown, r.clicked, r.rate) for r in click_rates(spark, rates).collect()}

    def want(rows):
        out = {}
        for date, item, _ in rows:
            weight = {d: 0.5 ** (days.index(date) - k - 1) for k, d in enumerate(days) if d < date}
            shown = sum(weight.get(d, 0) for d, i, _ in rows if i == item)
            clicked = sum(weight.get(d, 0) for d, i, a in rows if i == item and a in ("2", "21"))
            out[date, item] = (shown, clicked, clicked / shown if shown else None)
        return out

    # The second day is split over two micro-batches, the last holds two days.
    for begin, end in ((0, 30), (30, 41), (41, 60), (60, 90)):
        _append(spark.createDataFrame(log[begin:end], schema), folder)
    assert run() == want(log[:90])
    _append(spark.createDataFrame(log[90:], schema), folder)
    assert run() == want(log)
    assert run() == want(log)
    assert run("lost-checkpoint") == want(log)  # replays commit nothing new
    assert os.path.isdir(state)


def test_days_must_arrive_in_order(spark, tmp_path):
    folder = str(tmp_path / "log")
    for date in ("2026-03-02", "2026-03-01"):
        _append(spark.createDataFrame([(date, 1, "1")], "date string, item_id bigint, action_type string"), folder)
    stream = spark.readStream.schema("date string, item_id bigint, action_type string").option("maxFilesPerTrigger", 1).parquet(folder)
    query = start_click_rate_stream(stream, *(str(tmp_path / n) for n in ("state", "rates", "checkpoint")))
    with pytest.raises(Exception, match="arrived after"):
        query.awaitTermination()
