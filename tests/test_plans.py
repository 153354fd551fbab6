"""Physical plans stay in the JVM and avoid quadratic joins; profiles round-trip through JSON."""

import re
import tempfile

import pytest

from clearwell.operators import history as hist
from clearwell.plans import capture, matching, monitoring

from conftest import normalise

JOBS = [
    matching.build_history, matching.generate_candidates, matching.customer_profiles, matching.clean_ledger,
    monitoring.topk_report, monitoring.miss_analysis, monitoring.cheque_report_by_month,
    capture.capture_remittance_lines, capture.line_item_features,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_rows_or_nested_loops(spark, data_dir, job):
    plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython", plan)


@pytest.mark.parametrize("job", [capture.mark_body, capture.line_item_features, capture.invoice_columns], ids=lambda job: job.__name__)
def test_labelled_pages_are_not_shuffled(spark, data_dir, job):
    assert "Exchange" not in job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()


def test_history_join_is_an_equi_join_on_month(spark, data_dir):
    plan = matching.build_history(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.split("\n") if "Join Inner" in line and "probe_date" in line]
    assert joins and all(re.search(r"account_id.*customer.*_month#\d+ = _month", j) for j in joins)


def test_profiles_round_trip_json(spark, data_dir):
    prof = matching.customer_profiles(spark, data_dir)
    path = tempfile.mkdtemp(prefix="profiles-") + "/p"
    hist.write_profiles(prof, path)
    back = hist.read_profiles(spark, path)
    assert normalise(back.toPandas()) == normalise(prof.toPandas())
