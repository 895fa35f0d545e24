"""Scoring and metrics: worked examples, nulls, ordering helpers and the approximate AUC."""

import math
import random

import pytest
from pyspark.sql import functions as F

from clickwise.operators.metrics import approx_auc, evaluate_scored, metrics_from_points, roc_points, score_counts
from clickwise.params import FtrlParams
from clickwise.operators.ordering import with_row_index, with_running_sums
from clickwise.operators.samples import add_bias
from clickwise.operators.scoring import attach_state, predict
from clickwise.sources.sample_text import read_samples

LINES_SCHEMA = "path string, line_no bigint, line string"
MODEL_SCHEMA = "feature_id bigint, w double, z double, n double"
AVERAGED = [
    (0, 0.084877706378081985, -0.4901525920921464, 0.49281427455141796),
    (1, 0.08598845754696958, -0.6248874043122893, 0.26811531299258934),
    (2, 0.04375, -0.25, 0.625),
    (3, -0.0625, 0.5, 0.25),
]


def test_predict_worked_rows(spark):
    # Made-up sample lines for the worked scoring examples.
    rows = [("A", 1, "1 1:1 2:2"), ("A", 2, "1 1:1"), ("B", 1, "0 2:1 3:1"), ("B", 2, "1 1:0.5"), ("C", 1, "0 9:1")]
    samples, _ = read_samples(spark.createDataFrame(rows, LINES_SCHEMA))
    model = spark.createDataFrame(AVERAGED, MODEL_SCHEMA)
    got = {(r.path, r.line_no): r.p for r in predict(add_bias(samples), model).collect()}
    assert got[("A", 1)] == pytest.approx(0.564234616, abs=1e-9)
    assert got[("B", 2)] == pytest.approx(0.531924495, abs=1e-9)
    assert got[("C", 1)] == pytest.approx(0.521206697, abs=1e-9)
    bare = {r.line_no: r.p for r in predict(samples.where("path = 'C'"), spark.createDataFrame([], MODEL_SCHEMA)).collect()}
    assert bare == {1: 0.5}


def test_predict_clamps(spark):
    rows = [("f", 1, "1 1:60"), ("f", 2, "0 1:-60"), ("f", 3, "1")]
    samples, _ = read_samples(spark.createDataFrame(rows, LINES_SCHEMA))
    model = spark.createDataFrame([(1, 1.0, 0.0, 0.0)], MODEL_SCHEMA)
    got = {r.line_no: r.p for r in predict(samples, model).collect()}
    assert got[1] == 1.0 and got[2] == 1.928749847963918e-22 and got[3] == 0.5


def test_identical_samples_score_identically(spark):
    line = "1 " + " ".join(f"{i}:0.{i}" for i in range(1, 40))
    samples, _ = read_samples(spark.createDataFrame([("f", i, line) for i in range(30)], LINES_SCHEMA))
    model = spark.createDataFrame([(i, 0.1 * i / 3, 0.0, 0.0) for i in range(1, 40)], MODEL_SCHEMA)
    assert predict(samples.repartition(5), model).select("p").distinct().count() == 1


def test_attach_state_rows(spark):
    samples, _ = read_samples(spark.createDataFrame([("f", 1, "1 3:1 3:2 9:1"), ("f", 2, "0")], LINES_SCHEMA))
    model = spark.createDataFrame(AVERAGED, MODEL_SCHEMA)
    got = sorted((r.line_no, r.idx, r.feature_id, r.w) for r in attach_state(add_bias(samples), model, ["path", "line_no"]).collect())
    assert got == [(1, 0, 0, AVERAGED[0][1]), (1, 1, 3, -0.0625), (1, 2, 3, -0.0625), (1, 3, 9, 0.0), (2, 0, 0, AVERAGED[0][1])]


def test_metrics_worked_example(spark):
    scored = spark.createDataFrame([(0.8, 1), (0.8, 1), (0.8, 0), (0.5, 1), (0.2, 0), (0.2, 0)], "p double, label int")
    points = sorted(tuple(r) for r in roc_points(score_counts(scored)).collect())
    assert points == [(0.2, 2, 0, 3, 3), (0.5, 0, 1, 1, 3), (0.8, 1, 2, 1, 2)]
    m = evaluate_scored(scored).collect()[0]
    assert m.auc == pytest.approx(7 / 9) and m.oe == pytest.approx(3 / 3.3) and m.oe_compat == pytest.approx(2.0)
    assert m.mae == pytest.approx(1.3 / 6) and m.mae_compat == pytest.approx(0.55)
    assert (m.n_pos, m.n_neg) == (3, 3)


def test_metrics_nulls(spark):
    one_class = evaluate_scored(spark.createDataFrame([(0.3, 1), (0.6, 1)], "p double, label int")).collect()[0]
    assert one_class.auc is None and one_class.n_neg == 0 and one_class.oe is not None
    empty = evaluate_scored(spark.createDataFrame([], "p double, label int")).collect()[0]
    assert empty.asDict() == {"auc": None, "oe": None, "mae": None, "oe_compat": None, "mae_compat": None, "n_pos": 0, "n_neg": 0}


def _brute_auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    total = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return total / (len(pos) * len(neg))


def test_auc_matches_pairwise_definition_per_group(spark):
    rng = random.Random(4)
    rows = [(rng.choice("abc"), round(rng.random(), 2), rng.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, p double, label int")
    got = {r.g: r.auc for r in evaluate_scored(df, ["g"]).collect()}
    for g in "abc":
        assert got[g] == pytest.approx(_brute_auc([(p, y) for gg, p, y in rows if gg == g]), abs=1e-12)


def test_approx_auc_close(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(5000):
        y = rng.randint(0, 1)
        rows.append((1 / (1 + math.exp(-(rng.gauss(0, 1) + 0.8 * y))), y))
    df = spark.createDataFrame(rows, "p double, label int")
    exact = evaluate_scored(df).collect()[0].auc
    approx = approx_auc(df).collect()[0]
    assert abs(approx.auc - exact) < 0.01 and approx.n_pos + approx.n_neg == 5000


def test_row_index_and_running_sums(spark):
    rng = random.Random(1)
    rows = [(rng.randint(0, 30), rng.randint(1, 5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k int, v int")
    idx = sorted(r.row_index for r in with_row_index(df, ["k"], num_partitions=6).collect())
    assert idx == list(range(1, 501))
    distinct = df.groupBy("k").sum("v").withColumnRenamed("sum(v)", "v")
    got = {r.k: r.cum for r in with_running_sums(distinct, ["k"], {"cum": "v"}, num_partitions=4).collect()}
    totals = {}
    for k, v in rows:
        totals[k] = totals.get(k, 0) + v
    running = 0
    for k in sorted(totals):
        running += totals[k]
        assert got[k] == running


def test_hot_id_split_lookup_matches_broadcast(spark):
    from clickwise.operators.lookup import lookup_state

    rng = random.Random(6)
    # Made-up occurrences: id 0 in every row, id 1 in a third of them, the rest spread thin.
    occ_rows = []
    for i in range(3000):
        occ_rows.append((i, 0, 1.0))
        if i % 3 == 0:
            occ_rows.append((i, 1, 2.0))
        occ_rows.append((i, rng.randint(2, 400), 0.5))
    occ = spark.createDataFrame(occ_rows, "sid bigint, feature_id bigint, value double")
    model = spark.createDataFrame([(i, i / 10.0, 0.0, 0.0) for i in range(0, 300)], MODEL_SCHEMA)
    small = sorted(tuple(r) for r in lookup_state(occ, model, ("w",), broadcast_rows=10).collect())
    large = sorted(tuple(r) for r in lookup_state(occ, model, ("w",)).collect())
    assert small == large and len(small) == len(occ_rows)


def test_predict_large_model_route_matches(spark, sf001):
    from clickwise.plans.tables import samples_of, saved_model

    samples = samples_of(spark, sf001, "test_lines", bias=True)
    model = saved_model(spark, sf001)
    small = sorted(tuple(r) for r in predict(samples, model).collect())
    large = sorted(tuple(r) for r in predict(samples, model, broadcast_rows=5).collect())
    assert small == large


def test_auc_agrees_with_mllib_exact_evaluator(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from clickwise.plans.tables import samples_of, saved_model

    scored = predict(samples_of(spark, sf001, "test_lines", bias=True), saved_model(spark, sf001))
    ours = evaluate_scored(scored).collect()[0].auc
    frame = scored.select(F.col("p").alias("rawPrediction"), F.col("label").cast("double").alias("label"))
    theirs = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(frame)
    assert ours == pytest.approx(theirs, abs=1e-12)


def test_empty_inputs(spark):
    from clickwise.operators.batches import plan_file_batches
    from clickwise.operators.samples import build_samples
    from clickwise.operators.training import empty_model, fit

    empty_scores = spark.createDataFrame([], "p double, label int")
    row = approx_auc(empty_scores).collect()[0]
    assert row.auc is None and (row.n_pos, row.n_neg) == (0, 0)
    no_lines = spark.createDataFrame([], LINES_SCHEMA)
    samples, rejects = read_samples(no_lines)
    assert samples.count() == 0 and rejects.count() == 0
    model = fit(add_bias(samples), FtrlParams(alpha=0.15), empty_model(spark), order=["path", "line_no"])
    assert model.count() == 0
    log = spark.createDataFrame(
        [], "request_id string, pos string, item_feat string, user_feat string, action_type string, date string"
    )
    built, bad = build_samples(log)
    assert built.count() == 0 and bad.count() == 0
    assert evaluate_scored(predict(add_bias(samples), model)).collect()[0].n_pos == 0
    assert plan_file_batches(spark.createDataFrame([], "path string, bytes bigint, is_dir boolean"), 1, 100).count() == 0


def test_metric_pieces_agree_with_evaluate(spark):
    from clickwise.operators.metrics import auc, mean_abs_error, observed_expected

    scored = spark.createDataFrame([(0.8, 1), (0.8, 1), (0.8, 0), (0.5, 1), (0.2, 0), (0.2, 0)], "p double, label int")
    counts = score_counts(scored)
    whole = evaluate_scored(scored).collect()[0]
    assert auc(roc_points(counts)).collect()[0].auc == pytest.approx(whole.auc)
    oe = observed_expected(counts).collect()[0]
    assert (oe.oe, oe.oe_compat) == pytest.approx((whole.oe, whole.oe_compat))
    mae = mean_abs_error(counts).collect()[0]
    assert (mae.mae, mae.mae_compat) == pytest.approx((whole.mae, whole.mae_compat))


def test_running_totals_over_many_scores(spark):
    # More scores than the range partitioner samples, in groups, so its bounds differ from one evaluation to the next.
    counts = spark.range(60_000).select(
        (F.col("id") % 3).alias("g"), (F.xxhash64("id") / 2.0**63).alias("p"), F.lit(1).cast("bigint").alias("neg"), (F.col("id") % 5).alias("pos")
    )
    for groups in ([], ["g"]):
        got = roc_points(counts.select(*groups, "p", "neg", "pos"), groups).toPandas()
        got = got.sort_values([*groups, "p"], ascending=[True] * len(groups) + [False])
        running = got.groupby(groups)[["neg", "pos"]].cumsum() if groups else got[["neg", "pos"]].cumsum()
        assert (got["cum_neg"] == running["neg"]).all()
        assert (got["cum_pos"] == running["pos"]).all()
    # The last table is the grouped one.
    for r in metrics_from_points(roc_points(counts, ["g"]), ["g"]).select("g", "auc").collect():
        rows = got[got["g"] == r.g]
        above = rows["pos"].cumsum() - rows["pos"] / 2
        assert r.auc == pytest.approx((rows["neg"] * above).sum() / (rows["neg"].sum() * rows["pos"].sum()))
