"""Prepared tables, summaries, approximate reports and the submission path."""

import math
import os

import pytest

from clickworth.plans import features as FE
from clickworth.plans import profiles as P
from clickworth.plans import submission as SU
from clickworth.plans import summaries as SM
from tests.compare import assert_same, duckdb_frame


def test_prepared_feature_tables(spark, data_dir):
    assert_same(FE.prepared_feature_tables_job(spark, data_dir), P.PREPARED_FEATURE_TABLES_SQL, data_dir)


@pytest.mark.parametrize("name", ["feature_summary_train_test", "feature_label_correlation"])
def test_summaries(spark, data_dir, name):
    assert_same(getattr(SM, f"{name}_job")(spark, data_dir), getattr(SM, f"{name.upper()}_SQL"), data_dir)


@pytest.mark.parametrize("name", ["submission_export", "submission_holdout_mse"])
def test_submission(spark, data_dir, name):
    assert_same(getattr(SU, f"{name}_job")(spark, data_dir), getattr(SU, f"{name.upper()}_SQL"), data_dir)


def test_finalize_rounding_and_floor(spark):
    rows = spark.createDataFrame(
        [("a", -3.0), ("a", 1.0), ("b", 0.125), ("c", 1.015), ("d", 0.545), ("e", float("nan")),
         ("f", 10.0), ("f", 20.0)], "user_session string, prediction double")
    got = {r["user_session"]: r["session_value"] for r in SU.finalize_submission(rows).collect()}
    assert got == {"a": 0.0, "b": 0.12, "c": 1.01, "d": 0.55, "e": 0.0, "f": 15.0}


def test_submission_csv_has_no_exponent(spark, tmp_path):
    df = spark.createDataFrame([("s1", 12345678.9), ("s2", 0.1)], "user_session string, session_value double")
    SU.write_submission_csv(df, str(tmp_path / "sub"), single_file=True)
    text = "".join(open(os.path.join(tmp_path, "sub", f)).read() for f in os.listdir(tmp_path / "sub")
                   if f.endswith(".csv"))
    assert text.splitlines()[0] == "user_session,session_value"
    assert "12345678.90" in text and "E" not in text


def test_approx_daily_distinct_users_within_5pct(spark, data_dir):
    from clickworth.functions.times import VALID_TS_SQL
    got = SM.approx_daily_distinct_users_job(spark, data_dir).toPandas()
    got = got.set_index(got["day"].astype(str).str[:10])
    want = duckdb_frame(f"""SELECT CAST(ts AS DATE) AS day, count(*) AS events, count(DISTINCT user_id) AS u,
        count(DISTINCT user_session) AS s FROM (SELECT *, {VALID_TS_SQL} AS ts FROM train_events)
        WHERE ts IS NOT NULL GROUP BY 1""", data_dir)
    want = want.set_index(want["day"].astype(str).str[:10])
    assert len(got) == len(want)
    for day, w in want.iterrows():
        g = got.loc[day]
        assert g["events"] == w["events"]
        assert abs(g["users_estimate"] - w["u"]) <= 0.05 * w["u"]
        assert abs(g["sessions_estimate"] - w["s"]) <= 0.05 * w["s"]


def test_approx_products_per_category_within_5pct(spark, data_dir):
    got = SM.approx_distinct_products_per_category_job(spark, data_dir).toPandas().set_index("category_id")
    want = duckdb_frame("""SELECT category_id, count(*) AS n, count(DISTINCT product_id) AS p,
        count(DISTINCT user_session) AS s, count(DISTINCT user_id) AS u FROM train_events
        WHERE category_id IS NOT NULL GROUP BY 1""", data_dir).set_index("category_id")
    assert len(got) == len(want)
    for cat, w in want.iterrows():
        g = got.loc[cat]
        assert g["event_rows"] == w["n"]
        for a, b in (("products_estimate", "p"), ("sessions_estimate", "s"), ("users_estimate", "u")):
            assert abs(g[a] - w[b]) <= 0.05 * w[b]


def _check_rank_bounds(values, v, q, n, tol):
    below = sum(1 for x in values if x < v)
    above = sum(1 for x in values if x > v)
    assert v in values
    assert below <= (q + tol) * n and above <= (1 - q + tol) * n


def test_approx_session_quantiles(spark, data_dir):
    prof = P.session_profile_job(spark, data_dir).toPandas()
    got = SM.approx_session_quantiles_job(spark, data_dir).collect()
    assert len(got) == 21
    for r in got:
        vals = [float(x) for x in prof[r["metric"]].dropna()]
        assert r["n"] == len(vals)
        _check_rank_bounds(set(vals) and vals, r["value"], r["q"], r["n"], 0.01)


def test_train_feature_medians_approx(spark, data_dir):
    rows = P.session_features_v2_job(spark, data_dir).toPandas()
    for r in SM.train_feature_medians_approx_job(spark, data_dir).collect():
        vals = [float(x) for x in rows[r["feature"]].dropna() if not math.isnan(x)]
        assert r["non_null"] == len(vals)
        if vals:
            _check_rank_bounds(vals, r["median"], 0.5, len(vals), 0.001)
