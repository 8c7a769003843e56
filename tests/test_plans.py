"""Physical-plan checks: the main jobs stay JVM-side and never run a window in one task."""

import pytest

from clickworth.plans import profiles, quality
from clickworth.sources.events import EventTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(df) -> list[str]:
    """Window operators of the physical plan that have no partition key (one task for all rows)."""
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.inputPlan()
    stack, bad = [plan], []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            bad.append(node.toString())
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
    return bad


def test_window_check_sees_a_one_task_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).select(F.lag("id").over(Window.orderBy("id")))
    assert len(unpartitioned_windows(df)) == 1


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    plan = _plan(profiles.user_profile_job(spark, f"{data_root}/sf0.001"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(user_id)]" in scan
    assert "event_time" not in scan.split("ReadSchema:")[1] and "session_value" not in scan.split("ReadSchema:")[1]


def test_quality_report_copies_no_rows(spark, data_root):
    log = EventTables(f"{data_root}/sf0.001")
    assert "Expand" not in _plan(quality.event_log_quality_report([("train_events", log.train(spark))]))


def test_row_copies_counts_nulls_as_equal(spark):
    rows = [("t", None, "p", 1.0), ("t", None, "p", 1.0), ("t", None, "p", None), (None, None, None, None), (None,) * 4]
    log = spark.createDataFrame(rows, "event_time string, user_session string, product_id string, session_value double")
    assert sorted(map(str, quality.row_copies(log).collect())) == sorted(
        f"Row(event_time={t!r}, user_session=None, product_id={p!r}, session_value={v}, copies={n})"
        for t, p, v, n in (("t", "p", 1.0, 2), ("t", "p", None, 1), (None, None, None, 2)))
