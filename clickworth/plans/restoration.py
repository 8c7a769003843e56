"""Fill ids that an event lost from what the rest of the logs says about it.

* The category of a product is the one that its other events carry.
* The user of a session is the one that its other events carry.
* The session of an event is the one session of its user that was running at that time.

A gap is filled only where exactly one value fits, and only values as delivered count as evidence.
Complete events, nearly all of a log, are passed through without a shuffle; each kind of gap is then
one lookup.  Running sessions are found by walking each user's timeline once, in hourly parts, not by
comparing events with sessions, so a user with a large share of the log costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.functions.times import VALID_TS_SQL, valid_time_ntz
from clickworth.operators.joins import skew_split_join
from clickworth.operators.ordered import hour_bucket, running_within_groups
from clickworth.runtime import written
from clickworth.sources.events import EVENT_COLUMNS, LABEL, EventTables

JOB = "restored_event_log"


def _gap() -> Column:
    return F.col("category_id").isNull() | F.col("user_id").isNull() | F.col("user_session").isNull()


def product_categories(events: DataFrame) -> DataFrame:
    """The category of each product that has exactly one, with the number of incomplete ``events`` to look it up."""
    seen = events.where(F.col("product_id").isNotNull()).groupBy("product_id", "category_id") \
        .agg(F.count_if(_gap()).alias("gaps"))
    return seen.groupBy("product_id").agg(F.count("category_id").alias("n"), F.max("category_id").alias("known_category"),
                                          F.sum("gaps").alias("gaps")).where("n = 1").drop("n")


def session_visits(events: DataFrame) -> DataFrame:
    """One row per session and user of one log (null users too), with its time span and number of incomplete events."""
    return events.where(F.col("user_session").isNotNull()).withColumn("_ts", valid_time_ntz("event_time")) \
        .groupBy("user_session", "user_id") \
        .agg(F.min("_ts").alias("first_ts"), F.max("_ts").alias("last_ts"), F.count_if(_gap()).alias("gaps"))


def session_users(visits: DataFrame) -> DataFrame:
    """The user of each session that has exactly one."""
    return visits.groupBy("user_session").agg(F.count("user_id").alias("n"), F.max("user_id").alias("known_user"),
                                              F.sum("gaps").alias("gaps")).where("n = 1").drop("n")


def running_sessions(visits: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` (``user_id``, ``ts`` and more) at which exactly one session of the user runs, with its id.

    A session runs from its first to its last valid time, both included.  Along a user's timeline a
    session opens at its first time and closes after its last; where one is open, it is the one among
    those begun so far that ends last.
    """
    spans = visits.groupBy("user_session").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    theirs = visits.where(F.col("user_id").isNotNull()).select("user_id", "user_session") \
        .join(spans.where(F.col("first_ts").isNotNull()), "user_session")
    session = F.struct("last_ts", "user_session")
    opens = theirs.select("user_id", F.col("first_ts").alias("ts"), F.lit(0).alias("step"), F.lit(1).alias("change"),
                          session.alias("session"))
    closes = theirs.select("user_id", F.col("last_ts").alias("ts"), F.lit(2).alias("step"), F.lit(-1).alias("change"))
    asked = moments.withColumns({"step": F.lit(1), "change": F.lit(0)})
    timeline = opens.unionByName(closes, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    walked = running_within_groups(timeline, ["user_id"], [F.col("ts"), F.col("step")], hour_bucket("ts"),
                                   {"running": ("change", "sum"), "latest": ("session", "max")})
    return walked.where("step = 1 AND running = 1").select(*moments.columns, F.col("latest.user_session").alias("known_session"))


def restore_log(events: DataFrame, categories: DataFrame) -> DataFrame:
    """One log with its gaps filled and a flag for each value filled; every row is kept."""
    flags = ("category_filled", "user_filled", "session_filled")
    complete = events.where(~_gap()).select("*", *[F.lit(False).alias(f) for f in flags])
    visits = written(session_visits(events), JOB)
    # a time has a fixed length, so time and user together are one unambiguous key
    moment = F.when(F.col("user_session").isNull() & valid_time_ntz("event_time").isNotNull(), F.concat("event_time", "user_id"))
    gaps = events.where(_gap()).withColumn("moment", moment)
    moments = gaps.where(F.col("moment").isNotNull()) \
        .groupBy("moment", "user_id", valid_time_ntz("event_time").alias("ts")).agg(F.count(F.lit(1)).alias("gaps"))
    running = written(running_sessions(visits, moments).select("moment", "known_session", "gaps"), JOB)
    found = skew_split_join(gaps, categories, "product_id", "gaps")
    found = skew_split_join(found, written(session_users(visits), JOB), "user_session", "gaps")
    found = skew_split_join(found, running, "moment", "gaps")
    lookups = {"category_id": "known_category", "user_id": "known_user", "user_session": "known_session"}
    filled = [(F.col(c).isNull() & F.col(known).isNotNull()).alias(flag) for (c, known), flag in zip(lookups.items(), flags)]
    values = [F.coalesce(c, lookups[c]).alias(c) if c in lookups else F.col(c) for c in events.columns]
    return complete.unionByName(found.select(*values, *filled))


def restored_event_log(train: DataFrame, test: DataFrame) -> DataFrame:
    """Both logs with their gaps filled; categories are looked up in both, users and sessions in the row's own log."""
    test = test.withColumn(LABEL, F.lit(None).cast("double"))
    both = train.unionByName(test)
    categories = written(product_categories(both), JOB)
    parts = [restore_log(log.select(F.lit(split).alias("split"), *EVENT_COLUMNS, LABEL), categories)
             for split, log in (("train", train), ("test", test))]
    return parts[0].unionByName(parts[1])


RESTORED_EVENT_LOG_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS row, *, {VALID_TS_SQL} AS ts
           FROM (SELECT 'train' AS split, * FROM train_events
                 UNION ALL BY NAME SELECT 'test' AS split, *, CAST(NULL AS DOUBLE) AS session_value FROM test_events)),
c AS (SELECT product_id, min(category_id) AS category FROM e GROUP BY 1 HAVING count(DISTINCT category_id) = 1),
u AS (SELECT split, user_session, min(user_id) AS visitor FROM e GROUP BY 1, 2 HAVING count(DISTINCT user_id) = 1),
spans AS (SELECT split, user_session, min(ts) AS first_ts, max(ts) AS last_ts FROM e GROUP BY 1, 2),
visits AS (SELECT DISTINCT split, user_id, user_session FROM e WHERE user_session IS NOT NULL),
s AS (SELECT e.row, min(v.user_session) AS visit
      FROM e JOIN visits v ON e.split = v.split AND e.user_id = v.user_id
      JOIN spans p ON p.split = v.split AND p.user_session = v.user_session AND e.ts BETWEEN p.first_ts AND p.last_ts
      WHERE e.user_session IS NULL GROUP BY 1 HAVING count(*) = 1)
SELECT e.split, event_time, event_type, e.product_id, coalesce(category_id, category) AS category_id,
       coalesce(user_id, visitor) AS user_id, coalesce(e.user_session, visit) AS user_session, session_value,
       category_id IS NULL AND category IS NOT NULL AS category_filled,
       user_id IS NULL AND visitor IS NOT NULL AS user_filled,
       e.user_session IS NULL AND visit IS NOT NULL AS session_filled
FROM e LEFT JOIN c ON e.product_id = c.product_id
LEFT JOIN u ON e.split = u.split AND e.user_session = u.user_session
LEFT JOIN s ON e.row = s.row"""


def restored_event_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both logs with missing categories, users and sessions filled where the rest of the logs leaves no doubt."""
    tables = EventTables(data_dir)
    return restored_event_log(tables.train(spark), tables.test(spark))
