"""Table jobs stay on the JVM and never funnel raw rows through one partition."""

import inspect
import os

import pytest

from tributary.plans import clicks, lists, logins, sensors, text, topics
from tributary.sources.files import LISTING_TASKS, read_lines

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
# jobs that write files or run streams first; their returned frame reads the output back
SKIP = {"sensor_ingest", "csv_sink", "text_sink", "side_output", "parse_records", "processing_timer",
        "click_processing_timers", "rising_alert_wallclock", "water_level_alerts",
        "login_attack_incidents"}


def _jobs():
    for mod in (clicks, logins, sensors, text, lists, topics):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in SKIP:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                yield pytest.param(fn, id=f"{mod.__name__.rsplit('.', 1)[1]}.{name}")


# what may feed an exchange into one partition: rows already reduced to one
# per task (partial aggregates) or to a bounded top-k
REDUCED = ("HashAggregateExec", "ObjectHashAggregateExec", "SortAggregateExec", "TakeOrderedAndProjectExec",
           "LocalLimitExec", "CollectLimitExec")


def _nodes(plan):
    stack = [plan]
    while stack:
        node = stack.pop()
        yield node
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))


def _physical(df):
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.initialPlan()
    return plan


@pytest.mark.parametrize("fn", list(_jobs()))
def test_plan_shape(spark, data_dir, fn):
    plan = _physical(fn(spark, f"{data_dir}/sf0.001"))
    for node in _nodes(plan):
        name = node.getClass().getSimpleName()
        assert not any(p in name for p in PYTHON_NODES), plan.toString()
        if name == "ShuffleExchangeExec" and "SinglePartition" in node.outputPartitioning().toString():
            child = node.children().apply(0)
            while child.getClass().getSimpleName() in ("ProjectExec", "FilterExec", "WholeStageCodegenExec", "InputAdapter"):
                child = child.children().apply(0)
            assert child.getClass().getSimpleName() in REDUCED, plan.toString()


def test_repeated_last_steps_shuffle_no_pairs(spark, data_dir):
    # as with large tables, where no side of a join is small enough to be sent to every task
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _physical(logins.sequence_repeat_full(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = [n.output().toString() for n in _nodes(plan) if n.getClass().getSimpleName() == "ShuffleExchangeExec"]
    assert any("last_no#" in columns for columns in shuffled)
    # a match and a later event in one row
    assert not any("last_no#" in columns and "_jts#" in columns for columns in shuffled), plan.toString()


def test_counts_of_many_keys_hold_few_rows_a_task(spark, monkeypatch):
    from tributary.operators import windows

    monkeypatch.setattr(windows, "ROWS_PER_TASK", 100)
    spark.range(5000).selectExpr("id AS seq", "concat('u', id) AS user", "'/' AS url", "id * 40 AS ts_ms").createOrReplaceTempView("clicks_of_many")
    monkeypatch.setattr(clicks, "_clicks", lambda spark, folder: spark.table("clicks_of_many"))
    plan = _physical(clicks.sliding_user_views(spark, ""))
    counts = [n for n in _nodes(plan) if n.getClass().getSimpleName() == "HashAggregateExec"]
    assert counts and all(n.outputPartitioning().numPartitions() == 50 for n in counts), plan.toString()


def test_many_folders_are_listed_in_few_tasks(spark, scratch):
    most = max(200, 4 * spark.sparkContext.defaultParallelism)
    folders = most + 40
    for i in range(folders):
        os.makedirs(f"{scratch}/{i}")
        with open(f"{scratch}/{i}/lines.txt", "w") as f:
            f.write(f"line {i}\n")
    limit = spark.conf.get(LISTING_TASKS)
    spark.sparkContext.setJobGroup(scratch, "list folders")
    lines = read_lines(spark, scratch)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [s for j in status.getJobIdsForGroup(scratch) for s in status.getJobInfo(j).stageIds]
    assert stages and all(status.getStageInfo(s).numTasks <= most for s in stages)
    assert spark.conf.get(LISTING_TASKS) == limit
    assert sorted(r.value for r in lines.collect()) == sorted(f"line {i}" for i in range(folders))
