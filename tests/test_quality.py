"""Data-quality reports against their DuckDB statements."""

import pytest

from clickworth.plans import quality as Q
from tests.compare import assert_same

CASES = ["event_type_vocabulary", "test_label_coverage", "heavy_users", "train_test_overlap",
         "duplicate_events", "invalid_event_times", "irregular_ids", "orphan_events", "out_of_window_events",
         "shared_sessions", "label_consistency", "product_category_conflicts", "event_log_quality_report",
         "session_event_type_counts", "event_log_load"]


@pytest.mark.parametrize("name", CASES)
def test_report(spark, data_dir, name):
    job = getattr(Q, f"{name}_job")
    assert_same(job(spark, data_dir), getattr(Q, f"{name.upper()}_SQL"), data_dir)


def test_event_log_load_keeps_every_row(spark, data_dir, tmp_path):
    counts = Q.write_event_log(spark, data_dir, str(tmp_path / "events"))
    from tests.compare import duckdb_frame
    want = duckdb_frame("SELECT (SELECT count(*) FROM train_events) + (SELECT count(*) FROM test_events) AS n",
                        data_dir)["n"][0]
    assert counts["rows"] == want
    assert counts["unparseable_times"] > 0


def test_each_log_is_written_on_its_own(spark, data_root, tmp_path):
    """One write of both would have to sort every task's rows by log first."""
    Q.write_event_log(spark, f"{data_root}/sf0.001", str(tmp_path / "log"))
    assert all((tmp_path / "log" / "events" / f"split={split}" / "_SUCCESS").exists() for split in ("train", "test"))
