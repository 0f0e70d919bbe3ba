"""Physical plans: no Python in the tasks, no Cartesian products, and
scans that read only the needed columns."""

import pytest

from hrlake.plans import corpus, feed, hr

REPORTS = [
    hr.department_salary_avg,
    hr.employee_project_summary,
    hr.project_hours_total,
    hr.department_hours,
    hr.latest_salary_per_employee,
    hr.hr_conformance_report,
    hr.salary_quantiles_by_department,
    feed.conform_timesheet_feed,
    corpus.statement_catalog,
    corpus.release_deploy_report,
    corpus.ddl_snapshot,
    corpus.normalized_script_statements,
    corpus.deploy_order_by_category,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_python_or_cartesian(spark, small_dir, report):
    plan = _plan(report(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_prune_columns(spark, small_dir):
    plan = _plan(hr.department_salary_avg(spark, small_dir))
    assert "old_salary" not in plan and "change_date" not in plan and "join_date" not in plan
    plan = _plan(hr.project_hours_total(spark, small_dir))
    assert "work_date" not in plan


def test_join_keys_filter_at_scan(spark, small_dir):
    plan = _plan(hr.employee_project_summary(spark, small_dir))
    assert "PushedFilters: [IsNotNull(employee_id)" in plan or "IsNotNull(employee_id)" in plan


def test_hot_keys_are_combined_before_the_shuffle(spark, small_dir):
    # Distinct employees per project: first per (project, employee), then
    # per project, each with a partial aggregate before its exchange.
    plan = _plan(hr.project_hours_total(spark, small_dir))
    assert "keys=[project_id#" in plan and "partial_count(1)" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    # The salary report reduces history to one row per employee before joining.
    plan = _plan(hr.department_salary_avg(spark, small_dir))
    first_join = plan.index("HashJoin")
    assert "partial_sum(new_salary" in plan[first_join:]


def test_deploy_numbering_has_no_window_over_rows(spark, small_dir):
    plan = _plan(corpus.deploy_order_by_category(spark, small_dir))
    # The range-sorted rows are stored, and the numbering starts from them.
    assert "Scan ExistingRDD" in plan
    assert "row_number" not in plan
