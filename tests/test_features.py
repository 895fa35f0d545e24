"""Sample building: JSON features, key rules, the position hash, labels, bias and slots."""

import json
import random

import pytest

from pyspark.sql import functions as F

from clickwise.functions.features import position_feature_id
from clickwise.functions.murmur3 import murmur3_32
from clickwise.operators.samples import add_bias, build_samples, drop_slots, replicate_samples
from clickwise.sources.sample_text import read_samples
from helpers import murmur3_32 as murmur_reference

HASH_VECTORS = {
    "POS#": 1636031743,
    "POS#0": 3378711523,
    "POS#1": 15917725,
    "POS#2": 345525156,
    "POS#10": 2159024715,
    "POS#100": 531769179,
    "POS#1000": 905710394,
    "POS#首": 4154398150,
}


def test_hash_vectors(spark):
    df = spark.createDataFrame([(k,) for k in HASH_VECTORS], "s string")
    got = {r.s: r.h for r in df.select("s", murmur3_32("s", 12345).alias("h")).collect()}
    assert got == HASH_VECTORS


def test_hash_matches_reference_on_random_strings(spark):
    rng = random.Random(3)
    alphabet = "ab#Z09é首\U0001f600 "
    strings = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 13))) for _ in range(300)]
    df = spark.createDataFrame([(s,) for s in strings] + [(None,)], "s string")
    rows = df.select("s", murmur3_32("s", 12345).alias("h"), murmur3_32("s", 0).alias("h0")).collect()
    for r in rows:
        if r.s is None:
            assert r.h is None
        else:
            assert r.h == murmur_reference(r.s.encode("utf-8"), 12345)
            assert r.h0 == murmur_reference(r.s.encode("utf-8"), 0)


def test_position_id_modulo_and_null(spark):
    df = spark.createDataFrame([("1",), ("10",), (None,), ("-1",), (" 1",)], "pos string")
    got = [r.f for r in df.select(position_feature_id("pos").alias("f")).collect()]
    assert got[0] == 15917725 and got[1] == 159024715 and got[2] is None
    assert got[3] == murmur_reference(b"POS#-1", 12345) % 10**9
    assert got[4] == murmur_reference(b"POS# 1", 12345) % 10**9


def _named(*items):
    return json.dumps([{"key": k, "id": i, "value": v} for k, i, v in items])


def _log(spark, rows):
    schema = "request_id string, pos string, item_feat string, user_feat string, action_type string, date string"
    return spark.createDataFrame(rows, schema)


def test_build_samples_worked_rows(spark):
    # Made-up impression rows for the worked examples.
    rows = [
        ("r1", "1", _named(("CITY#1_CTR", 11, 0.3), ("CITY#1", 12, 1.0), ("SHOP#CTR", 13, 0.2)),
         _named(("PRICE#avg", 21, 9.5), ("AGE#30", 22, 1.0)), "2", "d"),
        ("r2", None, _named(("PRICE#x", 14, 2.0), ("CITY#2_CVR", 15, 0.1)),
         _named(("CITY#1_CTR", 23, 0.4), ("LONG#a", 24, 1.0), ("SHORT#b", 25, 1.0)), "18", "d"),
        ("r3", "2", "[]", "[]", "1", "d"),
        ("r4", None, "[]", "[]", None, "d"),
    ]
    samples, rejects = build_samples(_log(spark, rows))
    got = {r.request_id: (r.label, [(f.id, f.value) for f in r.features]) for r in samples.collect()}
    assert got["r1"] == (1, [(12, 1.0), (13, 0.2), (22, 1.0), (15917725, 1.0)])
    assert got["r2"] == (1, [(14, 2.0), (23, 0.4)])
    assert got["r3"] == (0, [(345525156, 1.0)])
    assert got["r4"] == (0, [])
    assert rejects.count() == 0


def test_build_samples_rejects_and_json_forms(spark):
    # Made-up log rows: quoted numbers, compact integers, a truncated list, a missing field, a null list.
    rows = [
        ("q", "0", '[{"key":"ITEM#1","id":"4294967297","value":"0.5"}]', '[{"key": "AGE#1", "id": 7, "value": 1}]', "3", "d"),
        ("t", "0", '[{"key":"ITEM#1","id":4294967297,"val', "[]", "2", "d"),
        ("m", "0", '[{"key":"ITEM#1","value":1.0}]', "[]", "2", "d"),
        ("n", "0", "[]", None, "2", "d"),
        ("x", "0", '[{"key":"city#3_ctr","id":5,"value":1,"extra":true},{"key":"CITY#3_CTR_x","id":6,"value":1}]', "[]", "21", "d"),
    ]
    samples, rejects = build_samples(_log(spark, rows))
    got = {r.request_id: [(f.id, f.value) for f in r.features] for r in samples.collect()}
    pos0 = murmur_reference(b"POS#0", 12345) % 10**9
    assert got["q"] == [(4294967297, 0.5), (7, 1.0), (pos0, 1.0)]
    assert got["x"] == [(5, 1.0), (6, 1.0), (pos0, 1.0)]
    reasons = {r.request_id: r.reason for r in rejects.collect()}
    assert reasons == {"t": "item_feat", "m": "item_feat", "n": "user_feat"}


def test_replicate_samples(spark):
    # Made-up request ids and action codes.
    df = spark.createDataFrame([("a", "3"), ("b", "1"), ("c", None), ("a", "3")], "request_id string, action_type string")
    out = replicate_samples(df, {"3": 2, "7": 2, "18": 2})
    assert sorted((r.request_id, r.copy) for r in out.collect()) == [
        ("a", 1), ("a", 1), ("a", 2), ("a", 2), ("b", 1), ("c", 1)
    ]


# A made-up sample line with features in slots 0, 1, 2 and -1.
LINE = "1 5:1 4294967297:2 8589934593:3 -1:4"


@pytest.mark.parametrize(
    "denied, ids",
    [
        ([], [0, 5, 4294967297, 8589934593, -1]),
        ([1], [0, 5, 8589934593, -1]),
        ([0, -1], [0, 4294967297, 8589934593]),
        ([0, 1, 2, -1], [0]),
    ],
)
def test_slots_then_bias(spark, denied, ids):
    lines = spark.createDataFrame([("f", 1, LINE)], "path string, line_no bigint, line string")
    samples, _ = read_samples(lines)
    out = add_bias(drop_slots(samples, denied)).collect()[0]
    assert [f.id for f in out.features] == ids


def test_drop_slots_from_table_keeps_empty_samples(spark):
    lines = spark.createDataFrame([("f", 1, "0 4294967297:1"), ("f", 2, "1")], "path string, line_no bigint, line string")
    samples, _ = read_samples(lines)
    slots = spark.createDataFrame([(1,), (1,)], "slot bigint")
    got = sorted((r.line_no, len(r.features)) for r in drop_slots(samples, slots).collect())
    assert got == [(1, 0), (2, 0)]


def test_build_samples_has_no_python_in_plan(spark):
    samples, _ = build_samples(_log(spark, [("r", "1", "[]", "[]", "2", "d")]))
    plan = samples._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_daily_lines_read_back_as_built(spark, request, where):
    from clickwise.plans.log_jobs import daily_sample_lines
    from clickwise.plans.tables import read_table

    sf001 = request.getfixturevalue(where)
    lines = daily_sample_lines(spark, sf001, "2026-03-05")
    parsed, rejects = read_samples(
        lines.select(F.col("request_id").alias("path"), F.monotonically_increasing_id().alias("line_no"), "line")
    )
    assert rejects.count() == 0
    day = read_table(spark, sf001, "impression_log").where(F.col("date") == "2026-03-05")
    built, _ = build_samples(day)

    def bag(df):
        return sorted((r.label, tuple((f.id, f.value) for f in r.features)) for r in df.collect())

    assert bag(parsed) == bag(built)
