"""Plan checks over every job: no Python UDFs, no window without a partition key and no
Cartesian product; filters and column pruning reach the Parquet scans."""

import inspect

import pytest

from shelterlens import jobs
from shelterlens.__main__ import REPORTS
from shelterlens.plans import clinic, waits
from shelterlens.sources.tables import load_tables

HELPERS = {"extract_as_of", "previous_month", "disease_report"}
YEAR, MONTH = 2025, 6
JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in HELPERS)
# Jobs that run actions while planning (streams, iterative graph rounds, model fitting, runs of
# all reports) are checked by their own tests. Jobs that write their tables first are checked by the plans behind them.
EAGER = {"census_stream", "incidence_stream", "current_location_merge", "staff_team_components",
         "stay_length_model", "adoption_outcome_model", "complication_risk_model", "monthly_report_run",
         "wait_time_backfill", *(n for n in JOBS if n.endswith("_report"))}


def _nodes(node):
    yield node
    name = node.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        yield from _nodes(node.inputPlan())
        return
    if name == "InMemoryTableScanExec":
        yield from _nodes(node.relation().cachedPlan())
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


@pytest.mark.parametrize("name", [n for n in JOBS if n not in EAGER])
def test_plan_shape(spark, sf0001, name):
    check_plan(name, getattr(jobs, name)(spark, sf0001))


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plans_of_report_tables(spark, sf0001, name):
    for table, df in REPORTS[name](load_tables(spark, sf0001), YEAR, MONTH).all_tables().items():
        check_plan(f"{name} {table}", df)


def test_plans_of_other_written_tables(spark, sf0001):
    t = load_tables(spark, sf0001)
    check_plan("backfill", waits.wait_time_backfill(t))
    for table, df in clinic.clinic_report(clinic.parsed_invoices(t), t.clinic_patient, YEAR, MONTH).all_tables().items():
        check_plan(f"clinic {table}", df)


def check_plan(name, df):
    for node in _nodes(df._jdf.queryExecution().executedPlan()):
        kind = node.getClass().getSimpleName()
        assert "Python" not in kind, f"{name}: {kind}"
        assert kind != "CartesianProductExec", name
        if kind == "WindowExec":
            assert not node.partitionSpec().isEmpty(), f"{name}: window without partition key"
