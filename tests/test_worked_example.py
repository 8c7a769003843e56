"""A made-up log small enough to work out by hand, delivered as CSV, through the feature code."""

import math

import pytest

from clickworth.operators.profiles import session_profile
from clickworth.plans.features import prepared_feature_tables, session_features_v2
from clickworth.sources.events import EventTables

# s1 is a full funnel; s2 came before it; s3 has two users and crosses midnight; s4 has no valid
# time or product; s5 has no user; the last row has no session.
LOG = """event_time,event_type,product_id,category_id,user_id,user_session,session_value
2025-01-07 10:00:00,view,p1,c1,u1,s1,30.0
2025-01-07 10:00:30,add_to_cart,p1,c1,u1,s1,30.0
2025-01-07 10:01:40,buy,p2,c1,u1,s1,30.0
2025-01-06 09:00:00,view,p3,c2,u1,s2,10.0
2025-01-12 23:59:50,view,p1,c1,u1,s3,20.0
2025-01-13 00:00:10,view,p4,c2,u2,s3,20.0
not-a-date,view,,,u2,s4,5.0
2025-02-01 12:00:00,buy,p5,c3,,s5,40.0
2025-02-02 12:00:00,view,p1,c1,u1,,99.0
"""


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivery")
    (folder / "train_events.csv").write_text(LOG)
    (folder / "test_events.csv").write_text(
        "".join(line.rsplit(",", 1)[0] + "\n" for line in LOG.splitlines() if "add_to_cart" not in line))
    return str(folder)


def test_session_profile(spark, delivery):
    got = {r["user_session"]: r for r in session_profile(EventTables(delivery).train(spark)).collect()}
    want = {  # events, products, categories, cart, buy, view, seconds, per second, cart rate, buy rate
        "s1": (3, 2, 1, 1, 1, 1, 100, 0.03, 0.5, 0.5, 2 / 3, 1 / 3, 10, 1, 1, 30),
        "s2": (1, 1, 1, 0, 0, 1, 0, 1, 0, 0, 1, 1, 9, 0, 1, 10),
        "s3": (2, 2, 2, 0, 0, 2, 20, 0.1, 0, 0, 1, 1, 23, 6, 1, 20),
        "s4": (0, 0, 0, 0, 0, 1, None, None, 0, 0, None, None, None, None, None, 5),
        "s5": (1, 1, 1, 0, 1, 0, 0, 1, 0, 1, 1, 1, 12, 5, 2, 40)}
    names = ("total_events", "unique_products", "unique_categories", "add_to_cart", "buy", "view", "session_duration_sec",
             "events_per_sec", "view_to_cart_rate", "cart_to_buy_rate", "product_diversity", "category_diversity",
             "start_hour", "start_day_of_week", "start_month", "session_value")
    assert set(got) == set(want)
    for session, values in want.items():
        assert [got[session][n] for n in names] == pytest.approx(list(values)), session


def test_user_features_and_lag(spark, delivery):
    rows = session_features_v2(EventTables(delivery).train(spark)).collect()
    got = {(r["user_session"], r["user_id"]): (r["user_avg_events"], r["user_add_to_cart_count"], r["user_buy_count"],
                                               r["user_view_count"], r["prev_session_value"]) for r in rows}
    assert len(rows) == 6 and got == {
        ("s1", "u1"): (2, 1, 1, 4, None), ("s2", "u1"): (2, 1, 1, 4, 30), ("s3", "u1"): (2, 1, 1, 4, None),
        ("s3", "u2"): (0.5, 0, 0, 2, None), ("s4", "u2"): (0.5, 0, 0, 2, 20), ("s5", None): (None, None, None, None, None)}


def test_prepared_tables(spark, delivery):
    tables = EventTables(delivery)
    prepared, medians = prepared_feature_tables(tables.train(spark), tables.test(spark))
    assert medians == {"session_duration_sec": 20, "events_per_sec": 0.1, "view_to_cart_rate": 0, "cart_to_buy_rate": 0,
                       "product_diversity": 1, "category_diversity": 1, "user_avg_events": 2, "prev_session_value": 25}
    rows = prepared.collect()
    assert {r["prev_session_value"] for r in rows if r["split"] == "test"} == {25}
    assert {r["add_to_cart"] for r in rows if r["split"] == "test"} == {0}
    assert [r["session_duration_sec"] for r in rows if r["user_session"] == "s4"] == pytest.approx([math.log(21)] * 2)
