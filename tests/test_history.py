"""Past-only user features, product pairs and the clean log: against DuckDB and hand-worked rows."""

import pytest
from pyspark.sql import functions as F

from clickworth.plans import baskets, history
from tests.compare import assert_same

EVENTS = ("event_time string, event_type string, product_id string, category_id string, user_id string, "
          "user_session string, session_value double")


@pytest.mark.parametrize("job, sql", [
    (history.past_only_user_features_job, history.PAST_ONLY_USER_FEATURES_SQL),
    (baskets.products_bought_together_job, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ])
def test_job_matches_statement(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)


def test_past_excludes_sessions_still_open(spark):
    # made-up log: s2 begins in the second s1 ends, s3 an hour later
    rows = [("2025-06-01 10:00:00", "view", "p", "c", "u", "s1", 5.0), ("2025-06-01 10:30:00", "buy", "p", "c", "u", "s1", 5.0),
            ("2025-06-01 10:30:00", "view", "p", "c", "u", "s2", 7.0), ("2025-06-01 11:30:00", "view", "p", "c", "u", "s3", 9.0),
            ("never", "view", "p", "c", "u", "s4", 1.0)]
    got = {r["user_session"]: r for r in history.past_only_user_features(spark.createDataFrame(rows, EVENTS)).collect()}
    assert [got[s]["past_sessions"] for s in ("s1", "s2", "s3", "s4")] == [0, 0, 2, 0]
    assert got["s3"]["past_avg_events"] == 1.5 and got["s3"]["past_buy_count"] == 1
    assert got["s3"]["prev_session_value"] == 7.0 and got["s4"]["prev_session_value"] is None


def test_pairs_of_a_large_basket_are_whole(spark):
    rows = spark.range(30).select(F.lit("t").alias("event_time"), F.lit("buy").alias("event_type"),
                                  F.format_string("p%02d", "id").alias("product_id"), F.lit("s").alias("user_session"))
    got = baskets.products_bought_together(rows, part_size=4)
    assert got.count() == 30 * 29 // 2 and got.where("baskets_both = 1 AND lift = 1").count() == 435
