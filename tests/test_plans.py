"""Physical plans: filters reach the scan, nested columns are pruned, no Python runs, no stray shuffles."""

from __future__ import annotations

import os

from loglift.plans.spec import apply_spec
from loglift.plans.specs import BATTLE_PLAYS, LEVEL_PROGRESS, SCENE_LOGINS
from loglift.reports import accounts as account_reports
from loglift.reports import gameplay as gameplay_reports
from loglift.reports import match3


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scene_load_plan(spark, sf_dir):
    raw = spark.read.parquet(os.path.join(sf_dir, "scene_log.parquet"))
    plan = plan_text(apply_spec(raw, SCENE_LOGINS))
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,MAIN_SCENE)]" in plan
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "_corrupt_record" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "WholeStageCodegen" in plan or "*(" in plan


def read_schema(df) -> str:
    """The schema the file scan actually reads, in full."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return scan.requiredSchema().simpleString()


def test_nested_columns_pruned(spark, sf_dir):
    raw = spark.read.parquet(os.path.join(sf_dir, "gameplay_log.parquet"))
    schema = read_schema(apply_spec(raw, BATTLE_PLAYS))
    assert "attribute" not in schema and "deaths" not in schema and "battleResult" in schema


def test_record_load_plan(spark, sf_dir):
    raw = spark.read.parquet(os.path.join(sf_dir, "record_feed.parquet"))
    plan = plan_text(apply_spec(raw, LEVEL_PROGRESS))
    assert "EqualTo(name,BurPointRecord)" in plan and "Exchange" not in plan
    assert "createTime" not in read_schema(apply_spec(raw, LEVEL_PROGRESS))


def test_reports_have_no_python(spark, sf_dir):
    for df in (gameplay_reports.gameplay_sessionize(spark, sf_dir), match3.top_spenders(spark, sf_dir),
               gameplay_reports.login_gameplay_asof(spark, sf_dir)):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_shared_use_sweeps_only_accounts_on_several_machines(spark):
    """One made-up account shares for five seconds; fifty others, one without a name, stay on a machine each."""
    rows = [(0, "a", 0, 10), (0, "b", 5, 15), (0, "b", 5, 15), *((i or None, f"m{i}", 0, 10) for i in range(50) if i != 1), (1, "m", 0, 9), (1, "m", 3, 12)]
    shared = account_reports.shared_use_of(spark.createDataFrame(rows, "gameuserid long, machinecode string, starttime long, endtime long"))
    assert [tuple(r) for r in shared.collect()] == [(0, 5, 2, 5)]
    optimized = shared._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.index("Join LeftSemi") > optimized.index("Window")  # below the sweeps, which get only what it lets through
