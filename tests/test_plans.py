"""Physical plans: no Python outside the learner, pushed-down scans, no single-task window over scores."""

from clickwise.operators.metrics import roc_points, score_counts
from clickwise.operators.samples import add_bias
from clickwise.operators.scoring import predict
from clickwise.plans.tables import samples_of, saved_model
from clickwise.sources.impression_log import scan_log


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_predict_runs_in_the_jvm(spark, sf001):
    plan = _plan(predict(samples_of(spark, sf001, "test_lines", bias=True), saved_model(spark, sf001)))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_log_pushes_the_date_and_prunes_columns(spark, sf001):
    df = scan_log(spark.read.parquet(f"{sf001}/impression_log.parquet"), "2026-03-05")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(date), EqualTo(date,2026-03-05)]" in plan
    assert "log_time" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_running_totals_use_no_single_task_window_over_scores(spark, sf001):
    scored = predict(add_bias(samples_of(spark, sf001, "test_lines")), saved_model(spark, sf001))
    plan = _plan(roc_points(score_counts(scored)))
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            # Only the table with one row per range partition is gathered in one place.
            assert any("_cw_part" in later for later in lines[i : i + 4]), line
