"""Traffic and value reports over the training log.

Days, hours and weekdays are those of valid event times (UTC); a session starts at
its earliest valid time over all its rows.  Event types match by exact spelling.
Each job has a DuckDB statement (``*_SQL``) that restates it for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickworth.functions.measures import smoothed_rate
from clickworth.functions.times import VALID_TS_SQL, valid_time_ntz
from clickworth.operators.profiles import session_summary
from clickworth.sources.events import EventTables

_SESSIONS_SQL = f"""
  SELECT user_session, min(ts) AS start_ts, count(*) AS rows, avg(session_value) AS value,
         count(*) FILTER (WHERE event_type = 'buy') AS buys,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts
  FROM (SELECT *, {VALID_TS_SQL} AS ts FROM train_events) WHERE user_session IS NOT NULL
  GROUP BY user_session"""


def daily_activity(events: DataFrame) -> DataFrame:
    """Per day of valid time: events, sessions, users, buys, and the sessions starting that day
    with the sum of their mean labels."""
    day = F.to_date(valid_time_ntz("event_time"))
    per_day = (events.withColumn("day", day).where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_session").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("event_type") == "buy").alias("buys")))
    starting = (session_summary(events).where(F.col("start_ts").isNotNull())
                .groupBy(F.to_date("start_ts").alias("day"))
                .agg(F.count(F.lit(1)).alias("starting_sessions"), F.sum("value").alias("starting_value")))
    # both sides hold one row per day: a tiny join
    return per_day.join(starting, "day", "left").select(
        "day", "events", "sessions", "users", "buys",
        F.coalesce("starting_sessions", F.lit(0)).cast("bigint").alias("starting_sessions"),
        F.coalesce("starting_value", F.lit(0.0)).alias("starting_value"))


DAILY_ACTIVITY_SQL = f"""
WITH ev AS (SELECT *, {VALID_TS_SQL} AS ts FROM train_events),
d AS (SELECT CAST(ts AS DATE) AS day, count(*) AS events, count(DISTINCT user_session) AS sessions,
             count(DISTINCT user_id) AS users, count(*) FILTER (WHERE event_type = 'buy') AS buys
      FROM ev WHERE ts IS NOT NULL GROUP BY 1),
s AS ({_SESSIONS_SQL}),
st AS (SELECT CAST(start_ts AS DATE) AS day, count(*) AS starting_sessions, sum(value) AS starting_value
       FROM s WHERE start_ts IS NOT NULL GROUP BY 1)
SELECT d.day, events, sessions, users, buys, coalesce(starting_sessions, 0) AS starting_sessions,
       coalesce(starting_value, 0.0) AS starting_value
FROM d LEFT JOIN st USING (day)"""


def hourly_weekday_activity(events: DataFrame) -> DataFrame:
    """Sessions by weekday (Monday 0) and hour of their start, buying sessions and mean value."""
    s = session_summary(events).where(F.col("start_ts").isNotNull())
    return s.groupBy(F.weekday("start_ts").alias("start_day_of_week"),
                     F.hour("start_ts").alias("start_hour")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("buys") > 0).alias("buying_sessions"),
        F.avg("value").alias("mean_value"))


HOURLY_WEEKDAY_ACTIVITY_SQL = f"""
WITH s AS ({_SESSIONS_SQL})
SELECT CAST(isodow(start_ts) - 1 AS INTEGER) AS start_day_of_week, CAST(hour(start_ts) AS INTEGER) AS start_hour,
       count(*) AS sessions, count(*) FILTER (WHERE buys > 0) AS buying_sessions, avg(value) AS mean_value
FROM s WHERE start_ts IS NOT NULL GROUP BY 1, 2"""


def category_funnel(events: DataFrame) -> DataFrame:
    """Per category: exact-type counts, distinct sessions and the smoothed funnel rates."""
    agg = events.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        *[F.count_if(F.col("event_type") == t).alias(t) for t in ("view", "add_to_cart", "remove_from_cart", "buy")],
        F.count_distinct("user_session").alias("sessions"))
    return agg.select("*", smoothed_rate(F.col("add_to_cart"), F.col("view")).alias("view_to_cart_rate"),
                      smoothed_rate(F.col("buy"), F.col("add_to_cart")).alias("cart_to_buy_rate"))


CATEGORY_FUNNEL_SQL = """
SELECT category_id, "view", add_to_cart, remove_from_cart, buy, sessions,
       add_to_cart / ("view" + 1) AS view_to_cart_rate, buy / (add_to_cart + 1) AS cart_to_buy_rate
FROM (SELECT category_id,
             count(*) FILTER (WHERE event_type = 'view') AS "view",
             count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart,
             count(*) FILTER (WHERE event_type = 'remove_from_cart') AS remove_from_cart,
             count(*) FILTER (WHERE event_type = 'buy') AS buy,
             count(DISTINCT user_session) AS sessions
      FROM train_events WHERE category_id IS NOT NULL GROUP BY category_id)"""


def top_products_by_buys(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most bought products (ties: more buying sessions, then product id), ranked from 1."""
    is_buy = F.col("event_type") == "buy"
    agg = events.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_if(is_buy).alias("buys"),
        F.count_distinct(F.when(is_buy, F.col("user_session"))).alias("buying_sessions"),
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("carts"))
    order = [F.col("buys").desc(), F.col("buying_sessions").desc(), F.col("product_id").asc()]
    # distributed top-k; the window below only sees the k survivors
    top = agg.where(F.col("buys") > 0).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_id", "buys", "buying_sessions", "views", "carts")


TOP_PRODUCTS_BY_BUYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY buys DESC, buying_sessions DESC, product_id) AS INTEGER) AS rank,
       product_id, buys, buying_sessions, views, carts
FROM (SELECT product_id, count(*) FILTER (WHERE event_type = 'buy') AS buys,
             count(DISTINCT user_session) FILTER (WHERE event_type = 'buy') AS buying_sessions,
             count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts
      FROM train_events WHERE product_id IS NOT NULL GROUP BY product_id)
WHERE buys > 0 ORDER BY buys DESC, buying_sessions DESC, product_id LIMIT 100"""


def user_value_summary(events: DataFrame) -> DataFrame:
    """Per user: sessions, valued sessions, total/mean/max session value, buying sessions.

    A session's value is its mean label over all its rows whichever the user; a shared
    session counts fully for each of its users.
    """
    pairs = events.where(F.col("user_id").isNotNull()).groupBy("user_id", "user_session").agg(
        F.max(F.col("event_type") == "buy").alias("user_bought"))
    values = session_summary(events).select("user_session", "value")
    joined = pairs.join(values, "user_session", "left")
    return joined.groupBy("user_id").agg(
        F.count("user_session").alias("sessions"),
        F.count("value").alias("valued_sessions"),
        F.sum("value").alias("total_value"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        F.count_if(F.col("user_session").isNotNull() & F.coalesce(F.col("user_bought"), F.lit(False)))
        .alias("buying_sessions"))


USER_VALUE_SUMMARY_SQL = f"""
WITH s AS ({_SESSIONS_SQL}),
p AS (SELECT user_id, user_session, bool_or(coalesce(event_type = 'buy', false)) AS bought
      FROM train_events WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, count(p.user_session) AS sessions, count(value) AS valued_sessions, sum(value) AS total_value,
       avg(value) AS mean_value, max(value) AS max_value,
       count(*) FILTER (WHERE p.user_session IS NOT NULL AND bought) AS buying_sessions
FROM p LEFT JOIN s USING (user_session) GROUP BY user_id"""


def label_by_buy_count(events: DataFrame) -> DataFrame:
    """Sessions with a label grouped by their number of buy rows: count and value statistics."""
    s = session_summary(events).where(F.col("value").isNotNull())
    return s.groupBy(F.col("buys")).agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("stddev_value"))


LABEL_BY_BUY_COUNT_SQL = f"""
WITH s AS ({_SESSIONS_SQL})
SELECT buys, count(*) AS sessions, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value) AS stddev_value
FROM s WHERE value IS NOT NULL GROUP BY buys"""


def session_size_distribution(events: DataFrame) -> DataFrame:
    """How many sessions have each number of rows, their rows in total and their mean value."""
    s = session_summary(events)
    return s.groupBy(F.col("rows").alias("size")).agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("value").alias("mean_value")
    ).select("size", "sessions", (F.col("size") * F.col("sessions")).alias("events"), "mean_value")


SESSION_SIZE_DISTRIBUTION_SQL = f"""
WITH s AS ({_SESSIONS_SQL})
SELECT rows AS size, count(*) AS sessions, rows * count(*) AS events, avg(value) AS mean_value
FROM s GROUP BY rows"""


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Per start day: sessions, sessions with a cart add, those of them without a buy, and the rate."""
    s = session_summary(events).where(F.col("start_ts").isNotNull())
    agg = s.groupBy(F.to_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("carts") > 0).alias("carting"),
        F.count_if((F.col("carts") > 0) & (F.col("buys") == 0)).alias("abandoned"))
    return agg.select("*", F.try_divide(F.col("abandoned").cast("double"), F.col("carting")).alias("rate"))


CART_ABANDONMENT_SQL = f"""
WITH s AS ({_SESSIONS_SQL})
SELECT day, sessions, carting, abandoned, CASE WHEN carting > 0 THEN abandoned / carting END AS rate
FROM (SELECT CAST(start_ts AS DATE) AS day, count(*) AS sessions, count(*) FILTER (WHERE carts > 0) AS carting,
             count(*) FILTER (WHERE carts > 0 AND buys = 0) AS abandoned
      FROM s WHERE start_ts IS NOT NULL GROUP BY 1)"""


def _job(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(EventTables(data_dir).train(spark))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"{fn.__doc__.splitlines()[0]} (training log under ``data_dir``)"
    return run


daily_activity_job = _job(daily_activity)
hourly_weekday_activity_job = _job(hourly_weekday_activity)
category_funnel_job = _job(category_funnel)
top_products_by_buys_job = _job(top_products_by_buys)
user_value_summary_job = _job(user_value_summary)
label_by_buy_count_job = _job(label_by_buy_count)
session_size_distribution_job = _job(session_size_distribution)
cart_abandonment_job = _job(cart_abandonment)


def first_touch_paths(events: DataFrame) -> DataFrame:
    """Sessions grouped by the order in which the four canonical event types first appear.

    A session's path lists the types it contains ordered by their earliest valid time
    (types seen only at invalid times last, ties by name), joined with '>', e.g.
    ``view>add_to_cart>buy``.  Per path: sessions, sessions that bought, and the mean of the
    sessions' mean labels.  Sessions without any canonical type are left out.
    """
    from clickworth.functions.measures import EVENT_TYPES
    ev = events.where(F.col("user_session").isNotNull() & F.col("event_type").isin(*EVENT_TYPES))
    firsts = ev.groupBy("user_session", "event_type").agg(F.min(valid_time_ntz("event_time")).alias("first_ts"))
    # at most four rows per session: the list below is bounded
    paths = firsts.groupBy("user_session").agg(F.array_sort(F.collect_list(F.struct(
        F.col("first_ts").isNull().alias("undated"), F.col("first_ts"), F.col("event_type")))).alias("steps"))
    paths = paths.select("user_session", F.array_join(F.transform("steps", lambda s: s["event_type"]), ">")
                         .alias("path"))
    values = session_summary(events).select("user_session", "value", "buys")
    return paths.join(values, "user_session").groupBy("path").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("buys") > 0).alias("buying_sessions"),
        F.avg("value").alias("mean_value"))


FIRST_TOUCH_PATHS_SQL = f"""
WITH ev AS (SELECT *, {VALID_TS_SQL} AS ts FROM train_events
            WHERE user_session IS NOT NULL AND event_type IN ('view', 'add_to_cart', 'remove_from_cart', 'buy')),
f AS (SELECT user_session, event_type, min(ts) AS first_ts FROM ev GROUP BY 1, 2),
p AS (SELECT user_session, string_agg(event_type, '>' ORDER BY first_ts IS NULL, first_ts, event_type) AS path
      FROM f GROUP BY 1),
s AS ({_SESSIONS_SQL})
SELECT path, count(*) AS sessions, count(*) FILTER (WHERE buys > 0) AS buying_sessions, avg(value) AS mean_value
FROM p JOIN s USING (user_session) GROUP BY path"""


def category_value_share(events: DataFrame) -> DataFrame:
    """Session value attributed to categories in proportion to each session's rows per category.

    For every session with a mean label, its value is split over the categories of its rows
    (rows without a category ignored) by row count.  Per category: sessions that carry it,
    attributed value, and its share of all attributed value.
    """
    per_pair = events.where(F.col("user_session").isNotNull() & F.col("category_id").isNotNull()) \
        .groupBy("user_session", "category_id").agg(F.count(F.lit(1)).alias("n"))
    values = session_summary(events).where(F.col("value").isNotNull()).select("user_session", "value")
    totals = per_pair.groupBy("user_session").agg(F.sum("n").alias("n_session"))
    attributed = per_pair.join(totals, "user_session").join(values, "user_session").select(
        "category_id", (F.col("value") * F.col("n") / F.col("n_session")).alias("part"))
    per_cat = attributed.groupBy("category_id").agg(F.count(F.lit(1)).alias("sessions"),
                                                    F.sum("part").alias("attributed_value"))
    total = per_cat.agg(F.sum("attributed_value")).first()[0]
    return per_cat.select("category_id", "sessions", "attributed_value",
                          F.try_divide(F.col("attributed_value"), F.lit(total)).alias("value_share"))


CATEGORY_VALUE_SHARE_SQL = f"""
WITH pc AS (SELECT user_session, category_id, count(*) AS n FROM train_events
            WHERE user_session IS NOT NULL AND category_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT user_session, sum(n) AS n_session FROM pc GROUP BY 1),
s AS ({_SESSIONS_SQL}),
a AS (SELECT category_id, count(*) AS sessions, sum(value * n / n_session) AS attributed_value
      FROM pc JOIN t USING (user_session) JOIN s USING (user_session) WHERE value IS NOT NULL GROUP BY 1)
SELECT category_id, sessions, attributed_value, attributed_value / sum(attributed_value) OVER () AS value_share FROM a"""

first_touch_paths_job = _job(first_touch_paths)
category_value_share_job = _job(category_value_share)


def session_value_by_first_touch_hour(events: DataFrame) -> DataFrame:
    """Per hour (UTC) of a session's first cart add: sessions, buying sessions and mean session value."""
    kind = F.col("event_type")
    sessions = events.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.min(F.when(kind == "add_to_cart", valid_time_ntz("event_time"))).alias("first_add"),
        F.count_if(kind == "buy").alias("buys"), F.avg("session_value").alias("value"))
    return (sessions.where(F.col("first_add").isNotNull()).groupBy(F.hour("first_add").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("buys") > 0).alias("buying_sessions"),
                 F.avg("value").alias("mean_value"))
            .select("hour", "sessions", "buying_sessions",
                    (F.col("buying_sessions") / F.col("sessions")).alias("buying_rate"), "mean_value"))


SESSION_VALUE_BY_FIRST_TOUCH_HOUR_SQL = f"""
WITH s AS (SELECT user_session, min(ts) FILTER (event_type = 'add_to_cart') AS t,
                  count(*) FILTER (event_type = 'buy') > 0 AS buys, avg(session_value) AS value
           FROM (SELECT *, {VALID_TS_SQL} AS ts FROM train_events) WHERE user_session IS NOT NULL GROUP BY 1)
SELECT CAST(hour(t) AS INTEGER) AS hour, count(*) AS sessions, count(*) FILTER (buys) AS buying_sessions,
       count(*) FILTER (buys) / count(*) AS buying_rate, avg(value) AS mean_value
FROM s WHERE t IS NOT NULL GROUP BY 1"""

session_value_by_first_touch_hour_job = _job(session_value_by_first_touch_hour)
