"""User history as it was known when each session began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.functions.measures import EVENT_TYPES, share
from clickworth.functions.times import VALID_TS_SQL, valid_time_ntz
from clickworth.operators.ordered import hour_bucket, running_within_groups
from clickworth.operators.profiles import LABEL
from clickworth.sources.events import EventTables


def past_only_user_features(events: DataFrame) -> DataFrame:
    """Per (session, user): the user's activity and latest value in sessions over before this one began.

    Each session enters its user's timeline twice: at its start, where the totals so far are read,
    and at its end, where its own rows are added.  Running totals over the timeline give every
    session's past without comparing sessions with each other.  A session without a valid time has
    no past and belongs to none.
    """
    counts = {"events": F.count("product_id"), **{t: F.count_if(F.col("event_type") == t) for t in EVENT_TYPES}}
    sessions = events.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.min(valid_time_ntz("event_time")).alias("start"), F.max(valid_time_ntz("event_time")).alias("end"),
        F.avg(LABEL).alias("value"))
    pairs = (events.where(F.col("user_session").isNotNull() & F.col("user_id").isNotNull())
             .groupBy("user_session", "user_id").agg(*[c.alias(n) for n, c in counts.items()]))
    steps = F.array(F.struct(F.col("start").alias("at"), F.lit(False).alias("over")),
                    F.struct(F.col("end").alias("at"), F.lit(True).alias("over")))
    timeline = pairs.join(sessions, "user_session").select("*", F.explode(steps).alias("step")).select(
        "user_session", "user_id", "step.*",
        F.when(F.col("step.over"), 1).otherwise(0).alias("sessions"),
        *[F.when(F.col("step.over"), F.col(n)).otherwise(0).alias(n) for n in counts],
        F.when(F.col("step.over"), F.struct("start", "user_session", "value")).alias("latest"))
    # at equal times the start comes first: a session ending in that second is not yet over
    order = [F.col("at").asc_nulls_last(), F.col("over").asc()]
    running = {f"past_{n}": (n, "sum") for n in ("sessions", *counts)} | {"past_latest": ("latest", "max")}
    known = running_within_groups(timeline, ["user_id"], order, hour_bucket("at"), running).where(~F.col("over"))
    timed = F.col("at").isNotNull()

    def past(name: str):
        return F.when(timed, F.col(f"past_{name}")).otherwise(0).cast("bigint")

    return known.select("user_session", "user_id", past("sessions").alias("past_sessions"),
                        share(past("events"), past("sessions")).alias("past_avg_events"),
                        *[past(t).alias(f"past_{t}_count") for t in EVENT_TYPES],
                        F.when(timed, F.col("past_latest.value")).alias("prev_session_value"))


PAST_ONLY_USER_FEATURES_SQL = f"""
WITH e AS (SELECT *, {VALID_TS_SQL} AS ts FROM train_events WHERE user_session IS NOT NULL),
s AS (SELECT user_session, min(ts) AS a, max(ts) AS z, avg(session_value) AS value FROM e GROUP BY 1),
p AS (SELECT user_session, user_id, count(product_id) AS n, count(*) FILTER (event_type = 'view') AS v,
             count(*) FILTER (event_type = 'add_to_cart') AS c, count(*) FILTER (event_type = 'remove_from_cart') AS r,
             count(*) FILTER (event_type = 'buy') AS b
      FROM e WHERE user_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT * FROM p JOIN s USING (user_session))
SELECT x.user_session, x.user_id, count(y.user_session) AS past_sessions,
       CASE WHEN count(y.user_session) > 0 THEN sum(y.n) / count(y.user_session) END AS past_avg_events,
       CAST(coalesce(sum(y.v), 0) AS BIGINT) AS past_view_count,
       CAST(coalesce(sum(y.c), 0) AS BIGINT) AS past_add_to_cart_count,
       CAST(coalesce(sum(y.r), 0) AS BIGINT) AS past_remove_from_cart_count,
       CAST(coalesce(sum(y.b), 0) AS BIGINT) AS past_buy_count,
       first(y.value ORDER BY y.a DESC, y.user_session DESC) AS prev_session_value
FROM t x LEFT JOIN t y ON x.user_id = y.user_id AND y.z < x.a
GROUP BY 1, 2"""


def past_only_user_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each training session's user when the session began."""
    return past_only_user_features(EventTables(data_dir).train(spark))
