"""Filled gaps of the event logs: against DuckDB and hand-worked rows."""

from clickworth.plans.restoration import RESTORED_EVENT_LOG_SQL, restored_event_log, restored_event_log_job
from tests.compare import assert_same

EVENTS = "event_time string, event_type string, product_id string, category_id string, user_id string, user_session string"


def test_job_matches_statement(spark, data_dir):
    assert_same(restored_event_log_job(spark, data_dir), RESTORED_EVENT_LOG_SQL, data_dir)


def _log(spark, rows):
    """Rows of (minute, product, category, user, session) on one day; made up for these tests."""
    return spark.createDataFrame([(t and f"2025-06-01 10:{t}:00", "view", *rest) for t, *rest in rows], EVENTS)


def test_only_a_single_fitting_value_fills(spark):
    train = _log(spark, [
        ("00", "p1", "c1", "u1", "s1"), ("10", "p2", "c1", "u1", "s1"),  # s1 runs from 10:00 to 10:10
        ("10", "p2", "c2", "u1", "s2"), ("30", "p3", None, None, "s2"),  # s2 from 10:10 to 10:30; p2 has two categories
        ("05", "p1", None, "u1", None), ("10", "p2", None, "u1", None), ("30", None, None, "u1", None),
        ("31", "p4", None, "u1", None), (None, "p1", "c1", "u1", None), ("05", "p1", "c1", None, None)])
    test = _log(spark, [("05", "p4", "c4", "u1", None), ("06", "p1", None, None, "s1")])
    labelled = train.selectExpr("*", "1.5D AS session_value")
    got = restored_event_log(labelled, test)
    assert got.count() == 12
    filled = got.where("category_filled OR user_filled OR session_filled").collect()
    assert len(filled) == 5
    assert {(r["split"], r["event_time"][14:16], *r[3:7]) for r in filled} == {
        ("test", "06", "p1", "c1", None, "s1"), ("train", "05", "p1", "c1", "u1", "s1"), ("train", "30", None, None, "u1", "s2"),
        ("train", "30", "p3", None, "u1", "s2"), ("train", "31", "p4", "c4", "u1", None)}


def test_empty_logs(spark):
    train = _log(spark, []).selectExpr("*", "1.5D AS session_value")
    assert restored_event_log(train, _log(spark, [])).count() == 0
