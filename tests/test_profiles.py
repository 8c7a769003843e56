"""Session profiles: one shuffle for ordinary sessions, and the same measures for very large ones."""

import pytest

from clickworth.operators import profiles
from clickworth.sources.events import TRAIN_EVENT_SCHEMA


@pytest.fixture
def events(spark):
    # made-up events: repeated rows, nulls in every column, an unknown type and a time that is none
    rows = [("2025-06-01 10:00:00", "view", "p1", "c1", "u1", "s1", 1.0),
            ("2025-06-01 10:00:00", "view", "p1", "c1", "u1", "s1", 1.0),
            ("2025-06-01 10:00:30", "buy", "p2", "c1", "u2", "s1", 4.0),
            ("no time", "View", None, "c2", None, "s1", None),
            ("2025-06-01 11:00:00", "add_to_cart", "p1", None, None, "s2", None),
            (None, None, None, None, "u1", "s3", None),
            ("2025-06-01 12:00:00", "buy", "p9", "c9", "u1", None, 7.0)]
    return spark.createDataFrame(rows, TRAIN_EVENT_SCHEMA)


@pytest.mark.parametrize("least", [1, 4, 1000])  # all sessions count as very large, one does, or none
def test_measures_do_not_depend_on_the_size_of_a_session(events, monkeypatch, least):
    monkeypatch.setattr(profiles, "DRAWN_OF", 1)
    monkeypatch.setattr(profiles, "LARGE_DRAWN", least)
    measures = ("total_events", "unique_products", "unique_categories", "view", "buy", "session_duration_sec", "session_value")
    expected = {"s1": (3, 2, 2, 2, 1, 30.0, 2.0), "s2": (1, 1, 0, 0, 0, 0.0, None), "s3": (0, 0, 0, 0, 0, None, None)}
    users = {"s1": {"u1", "u2", None}, "s2": {None}, "s3": {"u1"}}
    got = profiles.session_profile(events).collect()
    assert sorted((r["user_session"], *[r[m] for m in measures]) for r in got) == [(s, *v) for s, v in expected.items()]
    per_user = profiles.session_profile(events, per_user=True).collect()
    assert len(per_user) == 5
    assert {(r["user_session"], r["user_id"], *[r[m] for m in measures]) for r in per_user} == {
        (s, u, *v) for s, v in expected.items() for u in users[s]}


@pytest.mark.parametrize("per_user", [False, True])
def test_events_of_ordinary_sessions_are_shuffled_once_and_not_copied(events, monkeypatch, capsys, per_user):
    monkeypatch.setattr(profiles, "_aggregated_first", lambda ev, *_: profiles._by_session(ev.limit(0), *_))
    profiles.session_profile(events, per_user=per_user).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(user_session") <= 3  # the events, the draw, and the branch left empty
    assert "Expand" not in plan
