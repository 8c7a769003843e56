"""Profile jobs over a delivery folder, with the DuckDB statements that restate them.

The ``*_SQL`` constants compute the same tables in DuckDB over views named
``train_events``, ``test_events`` and ``test_labels``; the tests compare each
job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickworth.functions.times import VALID_TS_SQL
from clickworth.operators.profiles import session_profile, user_profile
from clickworth.plans.features import session_features_v1, session_features_v2, test_session_features
from clickworth.runtime import written
from clickworth.sources.events import EventTables


def session_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session activity, funnel, timing and mean label of the training log."""
    return session_profile(EventTables(data_dir).train(spark))


def user_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user sessions, product events, events per session and type counts of the training log."""
    return user_profile(EventTables(data_dir).train(spark))


def session_features_v1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-version training feature table (no lag), written to the shared folder."""
    return written(session_features_v1(EventTables(data_dir).train(spark)), "session_features_v1")


def session_features_v2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training feature table with the id-order previous-session label, written to the shared folder."""
    return written(session_features_v2(EventTables(data_dir).train(spark)), "session_features_v2")


def test_session_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of the unlabelled test log, built from that log alone and written to the shared folder."""
    return written(test_session_features(EventTables(data_dir).test(spark)), "test_session_features")


def _session_profile_sql(table: str, labelled: bool) -> str:
    label_agg = ", avg(session_value) AS session_value" if labelled else ""
    label_col = ", session_value" if labelled else ""
    return f"""
WITH ev AS (SELECT *, {VALID_TS_SQL} AS ts FROM {table} WHERE user_session IS NOT NULL),
s AS (
  SELECT user_session, count(product_id) AS total_events,
         count(DISTINCT product_id) AS unique_products, count(DISTINCT category_id) AS unique_categories,
         count(*) FILTER (WHERE event_type = 'view') AS "view",
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart,
         count(*) FILTER (WHERE event_type = 'remove_from_cart') AS remove_from_cart,
         count(*) FILTER (WHERE event_type = 'buy') AS buy,
         min(ts) AS t0, max(ts) AS t1{label_agg}
  FROM ev GROUP BY user_session)
SELECT user_session, total_events, unique_products, unique_categories, "view", add_to_cart,
       remove_from_cart, buy,
       CAST(date_diff('second', t0, t1) AS DOUBLE) AS session_duration_sec,
       total_events / CASE WHEN date_diff('second', t0, t1) = 0 THEN 1.0
                           ELSE CAST(date_diff('second', t0, t1) AS DOUBLE) END AS events_per_sec,
       add_to_cart / ("view" + 1) AS view_to_cart_rate,
       buy / (add_to_cart + 1) AS cart_to_buy_rate,
       CASE WHEN total_events > 0 THEN unique_products / total_events END AS product_diversity,
       CASE WHEN total_events > 0 THEN unique_categories / total_events END AS category_diversity,
       CAST(hour(t0) AS INTEGER) AS start_hour, CAST(isodow(t0) - 1 AS INTEGER) AS start_day_of_week,
       CAST(month(t0) AS INTEGER) AS start_month{label_col}
FROM s"""


def _user_profile_sql(table: str) -> str:
    return f"""
SELECT user_id, count(DISTINCT user_session) AS user_sessions, count(product_id) AS user_events,
       CASE WHEN count(DISTINCT user_session) > 0
            THEN count(product_id) / count(DISTINCT user_session) END AS user_avg_events,
       count(*) FILTER (WHERE event_type = 'view') AS user_view_count,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS user_add_to_cart_count,
       count(*) FILTER (WHERE event_type = 'remove_from_cart') AS user_remove_from_cart_count,
       count(*) FILTER (WHERE event_type = 'buy') AS user_buy_count
FROM {table} WHERE user_id IS NOT NULL GROUP BY user_id"""


def _features_v1_sql(table: str, labelled: bool) -> str:
    label_col = ", p.session_value" if labelled else ""
    return f"""
WITH p AS ({_session_profile_sql(table, labelled)}),
u AS ({_user_profile_sql(table)}),
pairs AS (SELECT DISTINCT user_session, user_id FROM {table} WHERE user_session IS NOT NULL)
SELECT pairs.user_session, pairs.user_id, p.total_events, p.unique_products, p.unique_categories,
       p."view", p.add_to_cart, p.remove_from_cart, p.buy, p.session_duration_sec, p.events_per_sec,
       p.view_to_cart_rate, p.cart_to_buy_rate, p.product_diversity, p.category_diversity,
       p.start_hour, p.start_day_of_week, p.start_month{label_col}, u.user_avg_events,
       u.user_view_count, u.user_add_to_cart_count, u.user_remove_from_cart_count, u.user_buy_count
FROM pairs JOIN p USING (user_session) LEFT JOIN u ON pairs.user_id = u.user_id"""


SESSION_PROFILE_SQL = _session_profile_sql("train_events", True)
USER_PROFILE_SQL = _user_profile_sql("train_events")
SESSION_FEATURES_V1_SQL = _features_v1_sql("train_events", True)

# The id-order lag: each user's sessions sorted by id; per session the lag of the
# greatest user id wins, a null one included (arg_max_null keeps a null value).
SESSION_FEATURES_V2_SQL = f"""
WITH f AS ({SESSION_FEATURES_V1_SQL}),
lagged AS (
  SELECT user_session, user_id,
         lag(session_value) OVER (PARTITION BY user_id ORDER BY user_session) AS prev
  FROM f WHERE user_id IS NOT NULL),
per_session AS (SELECT user_session, arg_max_null(prev, user_id) AS prev_session_value
                FROM lagged GROUP BY user_session)
SELECT f.*, per_session.prev_session_value FROM f LEFT JOIN per_session USING (user_session)"""

TEST_SESSION_FEATURES_SQL = f"""
SELECT *, CAST(NULL AS DOUBLE) AS prev_session_value FROM ({_features_v1_sql("test_events", False)})"""

_V2_COLUMNS = ("user_session, user_id, total_events, unique_products, unique_categories, \"view\", add_to_cart, "
               "remove_from_cart, buy, session_duration_sec, events_per_sec, view_to_cart_rate, cart_to_buy_rate, "
               "product_diversity, category_diversity, start_hour, start_day_of_week, start_month, {label}, "
               "user_avg_events, user_view_count, user_add_to_cart_count, user_remove_from_cart_count, "
               "user_buy_count, prev_session_value")

# Training medians (DuckDB's median averages the two middle values) fill both splits.
PREPARED_FEATURE_TABLES_SQL = f"""
WITH tr AS ({SESSION_FEATURES_V2_SQL}), te AS ({TEST_SESSION_FEATURES_SQL}),
m AS (SELECT median(session_duration_sec) AS m_d, median(events_per_sec) AS m_e, median(view_to_cart_rate) AS m_vc,
             median(cart_to_buy_rate) AS m_cb, median(product_diversity) AS m_pd, median(category_diversity) AS m_cd,
             median(user_avg_events) AS m_u, median(prev_session_value) AS m_p FROM tr),
b AS (SELECT 'train' AS split, {_V2_COLUMNS.format(label="session_value")} FROM tr
      UNION ALL
      SELECT 'test', {_V2_COLUMNS.format(label="CAST(NULL AS DOUBLE) AS session_value")} FROM te)
SELECT split, user_session, user_id, total_events, unique_products, unique_categories, "view", add_to_cart,
       remove_from_cart, buy, ln(1 + greatest(0, coalesce(session_duration_sec, m_d))) AS session_duration_sec,
       coalesce(events_per_sec, m_e) AS events_per_sec, coalesce(view_to_cart_rate, m_vc) AS view_to_cart_rate,
       coalesce(cart_to_buy_rate, m_cb) AS cart_to_buy_rate, coalesce(product_diversity, m_pd) AS product_diversity,
       coalesce(category_diversity, m_cd) AS category_diversity, start_hour, start_day_of_week, start_month,
       session_value, coalesce(user_avg_events, m_u) AS user_avg_events, user_view_count, user_add_to_cart_count,
       user_remove_from_cart_count, user_buy_count, coalesce(prev_session_value, m_p) AS prev_session_value
FROM b, m"""
