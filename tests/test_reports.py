"""Reports and approximate queries against exact or brute-force answers."""

import random

import pytest
from pyspark.sql import functions as F

from clickwise.operators.batches import plan_file_batches
from clickwise.operators.metrics import evaluate
from clickwise.operators.samples import add_bias, build_samples, drop_slots
from clickwise.plans import sample_jobs, scoring_jobs, training_jobs
from clickwise.plans.tables import denied_slots, read_table, samples_of, saved_model
from clickwise.sources.model_text import read_model
from clickwise.sources.sample_text import lines_from_folder
from helpers import ftrl_sharded

LISTING = "path string, bytes bigint, is_dir boolean"


def _brute_batches(rows, files_per_batch, byte_limit):
    eligible = sorted((p, b) for p, b, d in rows if not d and b > 0)
    out, batch, count, size = [], 0, 0, 0
    for p, b in eligible:
        full = count >= files_per_batch or (byte_limit is not None and size >= byte_limit)
        if full and count > 0:
            batch, count, size = batch + 1, 0, 0
        out.append((p, b, batch, count))
        count, size = count + 1, size + b
    return out


@pytest.mark.parametrize("files_per_batch, byte_limit", [(1, None), (2, None), (3, 250), (10, 100), (2, 1)])
def test_file_batches_match_brute_force(spark, files_per_batch, byte_limit):
    rng = random.Random(files_per_batch * 7 + (byte_limit or 0))
    # A made-up folder listing with empty files, a marker and sub-folders.
    rows = [(f"d/part-{i:03d}", rng.choice([0, 10, 60, 120, 300]), False) for i in range(17)]
    rows += [("d/_SUCCESS", 0, False), ("d/_temporary", 0, True), ("d/x-dir", 50, True)]
    rng.shuffle(rows)
    got = sorted(tuple(r) for r in plan_file_batches(spark.createDataFrame(rows, LISTING), files_per_batch, byte_limit).collect())
    assert got == _brute_batches(rows, files_per_batch, byte_limit)


def test_empty_listing_gives_no_batches(spark):
    assert plan_file_batches(spark.createDataFrame([("d/_SUCCESS", 0, False)], LISTING), 2).count() == 0


def test_approximations_within_tolerance(spark, sf001):
    exact = {r.slot: r.distinct_ids for r in sample_jobs.slot_profile(spark, sf001).collect()}
    approx = {r.slot: r.distinct_ids for r in sample_jobs.approx_distinct_per_slot(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[s] - exact[s]) <= 0.05 * exact[s] for s in exact)

    counts = {r.feature_id: r.n_samples for r in sample_jobs.feature_counts(spark, sf001).collect()}
    hot = {r.feature_id: r.n_samples for r in sample_jobs.hot_features(spark, sf001).collect()}
    valid = samples_of(spark, sf001).count()
    assert all(counts[f] >= 0.005 * valid for f in hot)
    assert {f for f, c in counts.items() if c >= 0.01 * valid} <= set(hot)
    assert all(abs(hot[f] - counts[f]) <= 0.002 * valid for f in hot)

    scores = sorted(r.p for r in scoring_jobs.test_scores(spark, sf001).collect())
    quantiles = scoring_jobs.test_score_quantiles(spark, sf001).orderBy("q").collect()
    values = [r.value for r in quantiles]
    assert values == sorted(values)
    for r in quantiles:
        ranks = [i for i, p in enumerate(scores) if p == r.value]
        assert ranks and min(abs(i - r.q * len(scores)) for i in ranks) <= 0.01 * len(scores) + 1

    exact_auc = scoring_jobs.test_auc(spark, sf001).collect()[0]
    approx_auc = scoring_jobs.test_approx_auc(spark, sf001).collect()[0]
    assert abs(exact_auc.auc - approx_auc.auc) <= 0.01
    assert (exact_auc.n_pos, exact_auc.n_neg) == (approx_auc.n_pos, approx_auc.n_neg)


def test_daily_training_matches_brute_force(spark, sf0001, tmp_path):
    date = "2026-03-05"
    log = read_table(spark, sf0001, "impression_log").where(F.col("date") == date)
    samples, _ = build_samples(log, keep_cols=("log_time", "request_id", "pos", "item_feat", "user_feat", "action_type"))
    samples = add_bias(drop_slots(samples, denied_slots(spark, sf0001)))
    ordered = samples.orderBy(*training_jobs.log_order()).collect()
    data = [(r.label, [(f.id, f.value) for f in r.features]) for r in ordered]
    init = {r.feature_id: [r.w, r.z, r.n] for r in saved_model(spark, sf0001).collect()}
    want = ftrl_sharded(data, 8, 0.15, 1.0, 1.0, 1.0, init)
    model_path = str(tmp_path / "model")
    training_jobs.daily_train_from_log(spark, sf0001, date, model_path=model_path, metrics_path=str(tmp_path / "m"),
                                       rejects_path=str(tmp_path / "r")).collect()
    got = {r.feature_id: (r.w, r.z, r.n) for r in read_model(lines_from_folder(spark, model_path)).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(tuple(v), abs=1e-9)


def test_progressive_validation_first_batch_uses_saved_model(spark, sf0001):
    rows = training_jobs.progressive_validation(spark, sf0001).orderBy("batch_id").collect()
    plan = plan_file_batches(read_table(spark, sf0001, "train_files"), 1).orderBy("batch_id").collect()
    assert [r.batch_id for r in rows] == [r.batch_id for r in plan]
    first_path = plan[0].path
    first = samples_of(spark, sf0001, bias=True).where(F.col("path") == first_path)
    expected = evaluate(first, saved_model(spark, sf0001)).collect()[0]
    assert rows[0].auc == pytest.approx(expected.auc) and rows[0].n_pos == expected.n_pos


def test_model_change_report_matches_python(spark, sf0001):
    before = {r.feature_id: (r.w, r.z, r.n) for r in saved_model(spark, sf0001).collect()}
    after = {r.feature_id: (r.w, r.z, r.n) for r in training_jobs.warm_start(spark, sf0001).collect()}
    want = {}
    for fid in set(before) | set(after):
        slot = fid >> 32
        row = want.setdefault(slot, [0, 0, 0, 0, 0, []])
        b, a = before.get(fid), after.get(fid)
        if b is None:
            row[0] += 1
        else:
            changed = any(abs(x - y) > 1e-9 * max(abs(x), abs(y)) for x, y in zip(b, a))
            row[1 if changed else 2] += 1
            if b[0] != 0 and a[0] == 0:
                row[3] += 1
            row[5].append(abs(a[0] - b[0]))
        if (b is None or b[0] == 0) and a[0] != 0:
            row[4] += 1
    got = {r.slot: r for r in training_jobs.model_changes(spark, sf0001).collect()}
    assert set(got) == set(want)
    for slot, (new, changed, same, zeroed, activated, diffs) in want.items():
        r = got[slot]
        assert (r.n_new, r.n_changed, r.n_unchanged, r.n_zeroed, r.n_activated) == (new, changed, same, zeroed, activated)
        if diffs:
            assert r.mean_abs_dw == pytest.approx(sum(diffs) / len(diffs), abs=1e-12)
        else:
            assert r.mean_abs_dw is None
