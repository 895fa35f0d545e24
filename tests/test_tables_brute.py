"""Jobs over the tables against plain-Python computations of the same rules."""

import json
import math

import pytest
from pyspark.sql import functions as F

from clickwise.plans import log_jobs, scoring_jobs, training_jobs
from clickwise.plans.tables import TRAIN_SAMPLES_SQL, read_table, saved_model
from clickwise.sources.sample_text import read_samples
from helpers import duck_for, ftrl_sharded, murmur3_32

POSITIVE = {"2", "21", "3", "7", "18"}


def _to_id(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    if isinstance(v, str):
        try:
            return int(v)
        except ValueError:
            pass
    return int(f) if math.isfinite(f) and f == int(f) else None


def _to_value(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def parse_list(text):
    """The feature-list rules in plain Python: None when invalid."""
    if text is None:
        return None
    try:
        items = json.loads(text)
    except ValueError:
        return None
    if not isinstance(items, list):
        return None
    out = []
    for it in items:
        if not isinstance(it, dict) or any(k not in it for k in ("key", "id", "value")):
            return None
        key = it["key"] if isinstance(it["key"], str) else (None if it["key"] is None else json.dumps(it["key"]))
        fid, val = _to_id(it["id"]), _to_value(it["value"])
        if key is None or fid is None or val is None:
            return None
        out.append((key, fid, val))
    return out


def brute_sample(row):
    item, user = parse_list(row.item_feat), parse_list(row.user_feat)
    if item is None or user is None:
        return None
    feats = [(i, v) for k, i, v in item if not (k.startswith("CITY#") and (k.endswith("CTR") or k.endswith("CVR")))]
    feats += [(i, v) for k, i, v in user if not k.startswith(("PRICE#", "SHORT#", "LONG#"))]
    if row.pos is not None:
        feats.append((murmur3_32(("POS#" + row.pos).encode("utf-8"), 12345) % 10**9, 1.0))
    return (1 if row.action_type in POSITIVE else 0, tuple(feats))


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_build_samples_matches_python(spark, request, where):
    folder = request.getfixturevalue(where)
    log = read_table(spark, folder, "impression_log").collect()
    want = sorted(s for s in (brute_sample(r) for r in log) if s is not None)
    got = sorted(
        (r.label, tuple((f.id, f.value) for f in r.features)) for r in log_jobs.samples_from_log(spark, folder).collect()
    )
    assert got == want
    parsed = log_jobs.parsed_feature_lists(spark, folder).collect()
    assert sum(1 for r in parsed if r.valid) == len(want)


def test_read_samples_matches_sql(spark, sf001):
    samples, _ = read_samples(read_table(spark, sf001, "train_lines"))
    got = sorted((r.path, r.line_no, r.label, tuple((f.id, f.value) for f in r.features)) for r in samples.collect())
    rows = duck_for(sf001).sql(TRAIN_SAMPLES_SQL).fetchall()
    want = sorted((p, ln, lab, tuple((f["id"], f["value"]) for f in feats)) for p, ln, lab, feats in rows)
    assert got == want


def _train_rows(spark, folder):
    samples, _ = read_samples(read_table(spark, folder, "train_lines"))
    rows = sorted(samples.collect(), key=lambda r: (r.path, r.line_no))
    return [(r.path, r.label, [(0, 1.0)] + [(f.id, f.value) for f in r.features]) for r in rows]


def _close(got_df, want, tol=1e-9):
    got = {r.feature_id: (r.w, r.z, r.n) for r in got_df.collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(tuple(v), abs=tol), k


def test_fit_on_table_matches_python(spark, sf0001):
    data = [(y, f) for _, y, f in _train_rows(spark, sf0001)]
    state = {}
    for _ in range(2):
        state = ftrl_sharded(data, 8, 0.15, 1.0, 1.0, 1.0, state)
    _close(training_jobs.fit_training_folder(spark, sf0001), state)


def test_warm_start_on_table_matches_python(spark, sf0001):
    rows = _train_rows(spark, sf0001)
    state = {r.feature_id: [r.w, r.z, r.n] for r in saved_model(spark, sf0001).collect()}
    files = sorted(
        r.path for r in read_table(spark, sf0001, "train_files").where(~F.col("is_dir") & (F.col("bytes") > 0)).collect()
    )
    for path in files:
        state = ftrl_sharded([(y, f) for p, y, f in rows if p == path], 8, 0.15, 1.0, 1.0, 1.0, state)
    _close(training_jobs.warm_start(spark, sf0001), state)


def _pair_auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    if not pos or not neg:
        return None
    return sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))


def test_metrics_per_date_match_pairwise_auc(spark, sf0001):
    scores = scoring_jobs.impression_scores(spark, sf0001).collect()
    per_date = {r.date: r for r in scoring_jobs.daily_metrics(spark, sf0001).collect()}
    dates = {r.date for r in scores}
    assert set(per_date) == dates
    for d in dates:
        pairs = [(r.p, r.label) for r in scores if r.date == d]
        want = _pair_auc(pairs)
        got = per_date[d].auc
        assert (got is None and want is None) or got == pytest.approx(want, abs=1e-12)
        assert per_date[d].n_pos == sum(y for _, y in pairs)
    log = read_table(spark, sf0001, "impression_log").collect()
    for d in dates:
        bad = sum(1 for r in log if r.date == d and (parse_list(r.item_feat) is None or parse_list(r.user_feat) is None))
        assert per_date[d].n_rejected == bad


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_log_quality_report_matches_python(spark, request, where):
    import datetime

    folder = request.getfixturevalue(where)
    rows = read_table(spark, folder, "impression_log").collect()
    want = {}
    for r in rows:
        d = want.setdefault(r.date, {"rows": 0, "distinct": set(), "requests": set(), "null_pos": 0,
                                     "invalid_item": 0, "invalid_user": 0, "empty_item": 0, "late": 0})
        d["rows"] += 1
        d["distinct"].add(tuple(r))
        d["requests"].add(r.request_id)
        d["null_pos"] += r.pos is None
        item, user = parse_list(r.item_feat), parse_list(r.user_feat)
        d["invalid_item"] += item is None
        d["invalid_user"] += user is None
        d["empty_item"] += item == []
        utc_day = r.log_time.astimezone(datetime.timezone.utc).date()
        d["late"] += utc_day < datetime.date.fromisoformat(r.date)
    got = {r.date: r for r in log_jobs.quality_report(spark, folder).collect()}
    assert set(got) == set(want)
    for date, d in want.items():
        g = got[date]
        assert (g.rows, g.distinct_rows, g.requests, g.null_pos) == (d["rows"], len(d["distinct"]), len(d["requests"]), d["null_pos"])
        assert (g.invalid_item, g.invalid_user, g.empty_item, g.late) == (
            d["invalid_item"], d["invalid_user"], d["empty_item"], d["late"]
        )


def test_position_ids_match_python(spark, odd):
    rows = read_table(spark, odd, "impression_log").select("pos").collect()
    counts = {}
    for r in rows:
        counts[r.pos] = counts.get(r.pos, 0) + 1
    got = {r.pos: (r.feature_id, r.n) for r in log_jobs.position_feature_ids(spark, odd).collect()}
    assert set(got) == set(counts)
    for pos, n in counts.items():
        fid = None if pos is None else murmur3_32(("POS#" + pos).encode("utf-8"), 12345) % 10**9
        assert got[pos] == (fid, n)


def test_fit_with_reconcile_matches_python(spark, sf0001):
    from helpers import duck_for, ftrl_sequential

    data = [(y, f) for _, y, f in _train_rows(spark, sf0001)]
    alpha, beta, l1, l2, k = 0.15, 1.0, 1.0, 1.0, 8
    sums = {}
    for s in range(k):
        local, touched = ftrl_sequential(data[s::k], alpha, beta, l1, l2, {})
        for i in touched:
            acc = sums.setdefault(i, [0.0, 0.0, 0.0, 0])
            for j in range(3):
                acc[j] += local[i][j]
            acc[3] += 1
    want = {}
    for i, (w, z, n, c) in sums.items():
        w, z, n = w / c, z / c, n / c
        if w != 0:
            t = -((beta + math.sqrt(n)) / alpha + l2) * w
            z = t + l1 if t > 0 else t - l1
        if abs(z) <= l1:
            w = 0.0
        want[i] = [w, z, n]
    _close(training_jobs.fit_one_pass_reconciled(spark, sf0001), want)


@pytest.mark.parametrize("files_per_batch, passes", [(2, 1), (1, 2)])
def test_batch_training_on_table_matches_python(spark, sf0001, files_per_batch, passes):
    rows = _train_rows(spark, sf0001)
    files = sorted(
        r.path for r in read_table(spark, sf0001, "train_files").where(~F.col("is_dir") & (F.col("bytes") > 0)).collect()
    )
    batches = [files[i : i + files_per_batch] for i in range(0, len(files), files_per_batch)]
    state = {}
    for batch in batches:
        data = [(y, f) for p, y, f in rows if p in batch]
        for _ in range(passes):
            state = ftrl_sharded(data, 8, 0.15, 1.0, 1.0, 1.0, state)
    job = training_jobs.fit_two_files_per_batch if files_per_batch == 2 else training_jobs.fit_two_passes_per_batch
    _close(job(spark, sf0001), state)


def test_one_round_from_saved_model_matches_python(spark, sf0001):
    from helpers import duck_for, ftrl_sequential

    data = [(y, f) for _, y, f in _train_rows(spark, sf0001)]
    init = {r.feature_id: [r.w, r.z, r.n] for r in saved_model(spark, sf0001).collect()}
    want = {}
    for s in range(8):
        local, touched = ftrl_sequential(data[s::8], 0.15, 1.0, 1.0, 1.0, init)
        for i in touched:
            want[(s, i)] = local[i]
    got = {(r.shard, r.feature_id): (r.w, r.z, r.n) for r in training_jobs.one_round_states(spark, sf0001).collect()}
    assert set(got) == set(want)
    for key, v in want.items():
        assert got[key] == pytest.approx(tuple(v), abs=1e-9)
    averaged = {r.feature_id: r.shards for r in training_jobs.averaged_states(spark, sf0001).collect()}
    counts = {}
    for _, i in want:
        counts[i] = counts.get(i, 0) + 1
    assert averaged == counts


def test_saved_model_and_samples_round_trip_through_text(spark, odd, tmp_path):
    from clickwise.plans import model_jobs, sample_jobs
    from clickwise.sources.model_text import read_model
    from clickwise.sources.sample_text import lines_from_folder

    out = str(tmp_path / "model")
    lines = model_jobs.rewrite_saved_model(spark, odd, out, num_files=7)
    assert lines.count() == saved_model(spark, odd).count()
    back = sorted(tuple(r) for r in read_model(lines_from_folder(spark, out)).collect())
    assert back == sorted(tuple(r) for r in saved_model(spark, odd).collect())

    text = str(tmp_path / "samples")
    written = sample_jobs.rewrite_training_samples(spark, odd, text)
    again, rejects = read_samples(lines_from_folder(spark, text))
    assert rejects.count() == 0 and again.count() == written.count()
    original, _ = read_samples(read_table(spark, odd, "train_lines"))

    def bag(df):
        return sorted((r.label, tuple((f.id, f.value) for f in r.features)) for r in df.collect())

    assert bag(again) == bag(original)
