"""Data-quality reports over the raw train and test logs.

They make the log's dirt visible before it reaches the features: odd event-type
spellings, bad times, irregular ids, repeated rows, shared and anonymous sessions,
inconsistent labels, and how the held-out labels line up with the test log.
Every comparison is exact (no trimming or case folding) unless a report says so.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickworth.functions.measures import EVENT_TYPES
from clickworth.functions.times import VALID_TS_SQL, valid_time, valid_time_ntz
from clickworth.operators.joins import skew_split_join
from clickworth.runtime import new_folder, written
from clickworth.sources.events import EVENT_COLUMNS, LABEL, EventTables

# Documented id forms (whole value, ASCII digits).
ID_FORMS = {
    "product_id": r"SKU-[0-9]{8}",
    "category_id": r"C[0-9]{4}",
    "user_id": r"U[0-9]{10}",
    "user_session": r"[0-9a-f]{32}",
}
# Nominal period of each log: [start, end) in UTC.
LOG_PERIODS = {
    "train_events": ("2025-06-01 00:00:00", "2025-06-22 00:00:00"),
    "test_events": ("2025-06-22 00:00:00", "2025-07-01 00:00:00"),
}


def _both(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    t = EventTables(data_dir)
    return [("train_events", t.train(spark)), ("test_events", t.test(spark))]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def event_type_vocabulary(train: DataFrame, test: DataFrame) -> DataFrame:
    """Every raw event type of both logs (null included) with per-log counts and flags."""
    tagged = (train.select("event_type", F.lit(True).alias("_train"))
              .unionByName(test.select("event_type", F.lit(False).alias("_train"))))
    agg = tagged.groupBy("event_type").agg(F.count_if(F.col("_train")).alias("train_rows"),
                                           F.count_if(~F.col("_train")).alias("test_rows"))
    return agg.select(
        "event_type", "train_rows", "test_rows",
        F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)).alias("canonical"),
        F.lower(F.btrim(F.col("event_type"), F.lit(" \t\r\n"))).alias("normalized"),
        F.when(F.col("test_rows") == 0, "train").when(F.col("train_rows") == 0, "test").alias("only_in"))


EVENT_TYPE_VOCABULARY_SQL = """
WITH t AS (SELECT event_type, true AS tr FROM train_events UNION ALL SELECT event_type, false FROM test_events),
a AS (SELECT event_type, count(*) FILTER (WHERE tr) AS train_rows, count(*) FILTER (WHERE NOT tr) AS test_rows
      FROM t GROUP BY event_type)
SELECT event_type, train_rows, test_rows,
       coalesce(event_type IN ('view', 'add_to_cart', 'remove_from_cart', 'buy'), false) AS canonical,
       lower(trim(event_type, ' ' || chr(9) || chr(13) || chr(10))) AS normalized,
       CASE WHEN test_rows = 0 THEN 'train' WHEN train_rows = 0 THEN 'test' END AS only_in
FROM a"""


def test_label_coverage(test: DataFrame, labels: DataFrame) -> DataFrame:
    """Every session id of the test log or the labels, where it appears, its rows and label."""
    ev = test.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.count(F.lit(1)).alias("events"))
    lab = labels.select("user_session", F.col(LABEL).alias("label"), F.lit(True).alias("in_labels"))
    j = ev.join(lab, "user_session", "full_outer")
    return j.select("user_session", F.col("events").isNotNull().alias("in_events"),
                    F.coalesce("in_labels", F.lit(False)).alias("in_labels"),
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events"), "label")


TEST_LABEL_COVERAGE_SQL = """
WITH e AS (SELECT user_session, count(*) AS events FROM test_events WHERE user_session IS NOT NULL GROUP BY 1)
SELECT coalesce(e.user_session, l.user_session) AS user_session, e.user_session IS NOT NULL AS in_events,
       l.user_session IS NOT NULL AS in_labels, coalesce(e.events, 0) AS events, l.session_value AS label
FROM e FULL OUTER JOIN test_labels l ON e.user_session = l.user_session"""


def heavy_users(sources: list[tuple[str, DataFrame]], k: int = 20) -> DataFrame:
    """Per log, the ``k`` users with most rows (ties by id), their sessions, view share and row share."""
    out = []
    for name, df in sources:
        total = df.count()
        agg = df.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
            F.count(F.lit(1)).alias("events"), F.count_distinct("user_session").alias("sessions"),
            F.count_if(F.col("event_type") == "view").alias("views"))
        order = [F.col("events").desc(), F.col("user_id").asc()]
        top = agg.orderBy(*order).limit(k)
        out.append(top.select(
            F.lit(name).alias("source"), F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "user_id", "events", "sessions", (F.col("views") / F.col("events")).alias("view_share"),
            (F.col("events") / F.lit(float(total))).alias("share")))
    return _union(out)


HEAVY_USERS_SQL = " UNION ALL ".join(f"""
SELECT * FROM (SELECT '{t}' AS source,
       CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events, sessions,
       views / events AS view_share, events / (SELECT count(*) FROM {t}) AS share
FROM (SELECT user_id, count(*) AS events, count(DISTINCT user_session) AS sessions,
             count(*) FILTER (WHERE event_type = 'view') AS views
      FROM {t} WHERE user_id IS NOT NULL GROUP BY user_id) QUALIFY rank <= 20)""" for t in ("train_events", "test_events"))


def _one_row(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Combine one-row, one-column aggregates into a single row without a join."""
    long = _union([p.select(F.lit(n).alias("_m"), F.col(p.columns[0]).cast("bigint").alias("_v"))
                   for n, p in zip(names, parts)])
    return long.agg(*[F.max(F.when(F.col("_m") == n, F.col("_v"))).alias(n) for n in names])


def train_test_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """Sessions in both logs, test users, returning and new users, and sessions of returning users."""
    sess = (train.select("user_session", F.lit(True).alias("_tr"))
            .unionByName(test.select("user_session", F.lit(False).alias("_tr")))
            .where(F.col("user_session").isNotNull())
            .groupBy("user_session").agg(F.max("_tr").alias("tr"), F.max(~F.col("_tr")).alias("te")))
    users = (train.select("user_id", F.lit(True).alias("_tr"))
             .unionByName(test.select("user_id", F.lit(False).alias("_tr")))
             .where(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.max("_tr").alias("tr"), F.max(~F.col("_tr")).alias("te")))
    test_pairs = test.where(F.col("user_session").isNotNull() & F.col("user_id").isNotNull()) \
        .select("user_session", "user_id").distinct()
    # returning users weighted by their test sessions: a heavy user is split off the shuffle join
    weights = test_pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("_pairs"))
    returning = users.where(F.col("tr") & F.col("te")).select("user_id").join(weights, "user_id")
    sessions_of_returning = skew_split_join(test_pairs, returning, "user_id", "_pairs", "inner") \
        .agg(F.count_distinct("user_session"))
    return _one_row(
        [sess.agg(F.count_if(F.col("tr") & F.col("te"))),
         users.agg(F.count_if(F.col("te"))),
         users.agg(F.count_if(F.col("te") & F.col("tr"))),
         users.agg(F.count_if(F.col("te") & ~F.col("tr"))),
         sessions_of_returning],
        ["shared_sessions", "test_users", "returning_users", "new_users", "sessions_of_returning"])


TRAIN_TEST_OVERLAP_SQL = """
WITH tu AS (SELECT DISTINCT user_id FROM train_events WHERE user_id IS NOT NULL),
eu AS (SELECT DISTINCT user_id FROM test_events WHERE user_id IS NOT NULL)
SELECT (SELECT count(*) FROM (SELECT DISTINCT user_session FROM train_events WHERE user_session IS NOT NULL)
        JOIN (SELECT DISTINCT user_session FROM test_events) USING (user_session)) AS shared_sessions,
       (SELECT count(*) FROM eu) AS test_users,
       (SELECT count(*) FROM eu JOIN tu USING (user_id)) AS returning_users,
       (SELECT count(*) FROM eu ANTI JOIN tu USING (user_id)) AS new_users,
       (SELECT count(DISTINCT user_session) FROM test_events e JOIN tu USING (user_id)
        WHERE e.user_session IS NOT NULL) AS sessions_of_returning"""


def row_copies(rows: DataFrame, name: str = "copies") -> DataFrame:
    """The distinct ``rows`` (null equal to null), with the number of their copies.

    Few rows of a log repeat, so grouping them in each task before the shuffle would keep nearly all rows of the task
    in memory.  They are shuffled as they are, and copies counted where they lie side by side.
    """
    keys = ["user_session", "event_time", "product_id"]
    same = Window.partitionBy(*keys, *[c for c in rows.columns if c not in keys]).orderBy("event_time")
    counted = rows.repartition(*keys).select(
        "*", F.count(F.lit(1)).over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(name),
        F.row_number().over(same).alias("_nth"))
    return counted.where(F.col("_nth") == 1).drop("_nth")


def duplicate_events(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row contents logged two or more times per log (null equal to null), with the copy count."""
    out = []
    for name, df in sources:
        cols = [*EVENT_COLUMNS, LABEL] if LABEL in df.columns else list(EVENT_COLUMNS)
        agg = row_copies(df.select(*cols)).where(F.col("copies") >= 2)
        if LABEL not in df.columns:
            agg = agg.withColumn(LABEL, F.lit(None).cast("double"))
        out.append(agg.select(F.lit(name).alias("source"), *EVENT_COLUMNS, LABEL, "copies"))
    return _union(out)


DUPLICATE_EVENTS_SQL = """
SELECT 'train_events' AS source, event_time, event_type, product_id, category_id, user_id, user_session,
       session_value, count(*) AS copies
FROM train_events GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'test_events', event_time, event_type, product_id, category_id, user_id, user_session,
       CAST(NULL AS DOUBLE), count(*)
FROM test_events GROUP BY event_time, event_type, product_id, category_id, user_id, user_session
HAVING count(*) >= 2"""


def invalid_event_times(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """Each distinct event-time text that is not a valid time (null included), rows and sessions."""
    return _union([
        df.where(valid_time_ntz("event_time").isNull()).groupBy("event_time").agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("user_session").alias("sessions"))
        .select(F.lit(name).alias("source"), "event_time", "row_count", "sessions")
        for name, df in sources])


INVALID_EVENT_TIMES_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS source, event_time, count(*) AS row_count, count(DISTINCT user_session) AS sessions
FROM (SELECT *, {VALID_TS_SQL} AS ts FROM {t}) WHERE ts IS NULL GROUP BY event_time""" for t in ("train_events", "test_events"))


def irregular_ids(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """Distinct non-null id values not of their documented form, with rows and length."""
    # null unless the value breaks its form: most rows give nothing to group
    broken = F.array_compact(F.array(*[
        F.when(~F.col(col).rlike(rf"^{pattern}\z"), F.struct(F.lit(col).alias("id_column"), F.col(col).alias("value")))
        for col, pattern in ID_FORMS.items()]))
    return _union([
        df.select(F.explode(broken).alias("_id")).select("_id.*")
        .groupBy("id_column", "value").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("source"), "id_column", "value", "row_count", F.length("value").alias("value_length"))
        for name, df in sources])


IRREGULAR_IDS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, '{c}' AS id_column, {c} AS value, count(*) AS row_count,
       CAST(length({c}) AS INTEGER) AS value_length
FROM {t} WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '{p}') GROUP BY {c}"""
    for t in ("train_events", "test_events") for c, p in ID_FORMS.items())


def orphan_events(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows missing a session, a user or both, per log, valid-time day (null without one) and kind."""
    kind = (F.when(F.col("user_session").isNull() & F.col("user_id").isNull(), "neither")
            .when(F.col("user_session").isNull(), "no_session")
            .when(F.col("user_id").isNull(), "no_user"))
    return _union([
        df.select(F.to_date(valid_time_ntz("event_time")).alias("day"), kind.alias("kind"))
        .where(F.col("kind").isNotNull()).groupBy("day", "kind").agg(F.count(F.lit(1)).alias("events"))
        .select(F.lit(name).alias("source"), "day", "kind", "events")
        for name, df in sources])


ORPHAN_EVENTS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS source, CAST(ts AS DATE) AS day, kind, count(*) AS events
FROM (SELECT {VALID_TS_SQL} AS ts,
             CASE WHEN user_session IS NULL AND user_id IS NULL THEN 'neither'
                  WHEN user_session IS NULL THEN 'no_session' WHEN user_id IS NULL THEN 'no_user' END AS kind
      FROM {t}) WHERE kind IS NOT NULL GROUP BY 1, 2, 3""" for t in ("train_events", "test_events"))


def out_of_window_events(sources: list[tuple[str, DataFrame]],
                         periods: dict[str, tuple[str, str]] = LOG_PERIODS) -> DataFrame:
    """Rows whose valid time falls outside their log's nominal period, per log and day."""
    parts = []
    for name, df in sources:
        start, end = periods[name]
        ts = valid_time_ntz("event_time")
        outside = (ts < F.to_timestamp_ntz(F.lit(start))) | (ts >= F.to_timestamp_ntz(F.lit(end)))
        parts.append(df.where(outside).groupBy(F.to_date(ts).alias("day")).agg(
            F.count(F.lit(1)).alias("events"), F.count_distinct("user_session").alias("sessions"))
            .select(F.lit(name).alias("source"), "day", "events", "sessions"))
    return _union(parts)


OUT_OF_WINDOW_EVENTS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS source, CAST(ts AS DATE) AS day, count(*) AS events, count(DISTINCT user_session) AS sessions
FROM (SELECT *, {VALID_TS_SQL} AS ts FROM {t})
WHERE ts < TIMESTAMP '{s}' OR ts >= TIMESTAMP '{e}' GROUP BY 1, 2""" for t, (s, e) in LOG_PERIODS.items())


def shared_sessions(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """Sessions with two or more users: one row per user with its rows, the session's user
    count and the session's anonymous rows."""
    parts = []
    for name, df in sources:
        pairs = df.where(F.col("user_session").isNotNull()).groupBy("user_session", "user_id").agg(
            F.count(F.lit(1)).alias("events"))
        # the window sees one row per (session, user), already aggregated
        w = Window.partitionBy("user_session")
        pairs = pairs.select(
            "*", F.count("user_id").over(w).alias("session_users"),
            F.coalesce(F.sum(F.when(F.col("user_id").isNull(), F.col("events"))).over(w), F.lit(0))
            .alias("anonymous_events"))
        parts.append(pairs.where((F.col("session_users") >= 2) & F.col("user_id").isNotNull()).select(
            F.lit(name).alias("source"), "user_session", "user_id", "events", "session_users",
            F.col("anonymous_events").cast("bigint").alias("anonymous_events")))
    return _union(parts)


SHARED_SESSIONS_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  SELECT '{t}' AS source, user_session, user_id, events,
         count(user_id) OVER (PARTITION BY user_session) AS session_users,
         CAST(coalesce(sum(CASE WHEN user_id IS NULL THEN events END) OVER (PARTITION BY user_session), 0) AS BIGINT)
           AS anonymous_events
  FROM (SELECT user_session, user_id, count(*) AS events FROM {t} WHERE user_session IS NOT NULL GROUP BY 1, 2))
WHERE session_users >= 2 AND user_id IS NOT NULL""" for t in ("train_events", "test_events"))


def label_consistency(train: DataFrame) -> DataFrame:
    """Training sessions whose label is missing on some rows or takes two or more values."""
    agg = train.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(LABEL).isNull()).alias("null_labels"),
        F.count_distinct(LABEL).alias("distinct_labels"), F.min(LABEL).alias("min_label"),
        F.max(LABEL).alias("max_label"), F.avg(LABEL).alias("mean_label"))
    return agg.where((F.col("null_labels") > 0) | (F.col("distinct_labels") >= 2))


LABEL_CONSISTENCY_SQL = """
SELECT * FROM (SELECT user_session, count(*) AS row_count, count(*) FILTER (WHERE session_value IS NULL) AS null_labels,
       count(DISTINCT session_value) AS distinct_labels, min(session_value) AS min_label,
       max(session_value) AS max_label, avg(session_value) AS mean_label
FROM train_events WHERE user_session IS NOT NULL GROUP BY 1) WHERE null_labels > 0 OR distinct_labels >= 2"""


def product_category_conflicts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Products seen with two or more categories over both logs: sorted categories and row count."""
    both = train.select("product_id", "category_id").unionByName(test.select("product_id", "category_id"))
    per_pair = both.where(F.col("product_id").isNotNull()).groupBy("product_id", "category_id").agg(
        F.count(F.lit(1)).alias("n"))
    agg = per_pair.groupBy("product_id").agg(
        F.array_sort(F.collect_list("category_id")).alias("categories"), F.sum("n").alias("row_count"))
    return agg.where(F.size("categories") >= 2)


PRODUCT_CATEGORY_CONFLICTS_SQL = """
WITH b AS (SELECT product_id, category_id FROM train_events UNION ALL SELECT product_id, category_id FROM test_events)
SELECT product_id, list_sort(list(DISTINCT category_id) FILTER (WHERE category_id IS NOT NULL)) AS categories,
       count(*) AS row_count
FROM b WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(DISTINCT category_id) >= 2"""


def event_log_quality_report(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """Long table of (source, measure, value) counts profiling each raw log."""
    parts = []
    for name, df in sources:
        labelled = LABEL in df.columns
        cols = [*EVENT_COLUMNS, LABEL] if labelled else list(EVENT_COLUMNS)
        row_measures = {
            "rows": F.count(F.lit(1)),
            **{f"null_{c}": F.count_if(F.col(c).isNull()) for c in cols},
            "invalid_time": F.count_if(F.col("event_time").isNotNull() & valid_time_ntz("event_time").isNull()),
            "unknown_type": F.count_if(F.col("event_type").isNotNull() & ~F.col("event_type").isin(*EVENT_TYPES)),
        }
        distinct_rows = row_copies(df.select(*cols)).agg(F.sum(F.col("copies") - 1).alias("repeated_rows"))
        # a second distinct count would copy every row
        per_session = df.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
            F.count_distinct("user_id").alias("u"), *([(F.min(LABEL) < F.max(LABEL)).alias("l")] if labelled else []))
        session_measures = {"sessions": F.count(F.lit(1)),
                            "multi_user_sessions": F.count_if(F.col("u") >= 2)}
        if labelled:
            session_measures["label_mismatch_sessions"] = F.count_if("l")
        for frame, measures in ((df, row_measures), (per_session, session_measures)):
            one = frame.agg(*[e.alias(k) for k, e in measures.items()])
            parts.append(_long(one, name, list(measures)))
        parts.append(_long(distinct_rows.select(F.coalesce("repeated_rows", F.lit(0)).alias("repeated_rows")),
                           name, ["repeated_rows"]))
    return _union(parts)


def _long(one_row: DataFrame, source: str, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return one_row.select(F.lit(source).alias("source"),
                          F.expr(f"stack({len(names)}, {pairs}) AS (measure, value)"))


def _quality_sql(t: str, labelled: bool) -> str:
    cols = [*EVENT_COLUMNS, LABEL] if labelled else list(EVENT_COLUMNS)
    measures = [("rows", f"SELECT count(*) FROM {t}")]
    measures += [(f"null_{c}", f"SELECT count(*) FROM {t} WHERE {c} IS NULL") for c in cols]
    measures += [
        ("invalid_time", f"SELECT count(*) FROM {t} WHERE event_time IS NOT NULL AND ({VALID_TS_SQL}) IS NULL"),
        ("unknown_type", f"SELECT count(*) FROM {t} WHERE event_type IS NOT NULL AND "
                         "event_type NOT IN ('view', 'add_to_cart', 'remove_from_cart', 'buy')"),
        ("repeated_rows", f"SELECT (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))"),
        ("sessions", f"SELECT count(DISTINCT user_session) FROM {t}"),
        ("multi_user_sessions", f"SELECT count(*) FROM (SELECT user_session FROM {t} WHERE user_session IS NOT NULL "
                                "GROUP BY 1 HAVING count(DISTINCT user_id) >= 2)"),
    ]
    if labelled:
        measures.append(("label_mismatch_sessions",
                         f"SELECT count(*) FROM (SELECT user_session FROM {t} WHERE user_session IS NOT NULL "
                         "GROUP BY 1 HAVING count(DISTINCT session_value) >= 2)"))
    return " UNION ALL ".join(f"SELECT '{t}' AS source, '{m}' AS measure, CAST(({q}) AS BIGINT) AS value"
                              for m, q in measures)


EVENT_LOG_QUALITY_REPORT_SQL = _quality_sql("train_events", True) + " UNION ALL " + _quality_sql("test_events", False)


def session_event_type_counts(train: DataFrame) -> DataFrame:
    """Rows per raw event-type spelling (null its own type), per session and per user."""
    s = train.where(F.col("user_session").isNotNull()).groupBy(F.col("user_session").alias("id"), "event_type") \
        .agg(F.count(F.lit(1)).alias("events")).select(F.lit("session").alias("level"), "id", "event_type", "events")
    u = train.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id"), "event_type") \
        .agg(F.count(F.lit(1)).alias("events")).select(F.lit("user").alias("level"), "id", "event_type", "events")
    return s.unionByName(u)


SESSION_EVENT_TYPE_COUNTS_SQL = """
SELECT 'session' AS level, user_session AS id, event_type, count(*) AS events
FROM train_events WHERE user_session IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'user', user_id, event_type, count(*) FROM train_events WHERE user_id IS NOT NULL GROUP BY 2, 3"""


def event_log(train: DataFrame, test: DataFrame) -> DataFrame:
    """Both logs as one typed table: ``split``, the raw columns, and ``event_ts`` (valid time, UTC)."""
    def typed(df: DataFrame, split: str) -> DataFrame:
        label = F.col(LABEL) if LABEL in df.columns else F.lit(None).cast("double")
        return df.select(F.lit(split).alias("split"), "event_time", valid_time("event_time").alias("event_ts"),
                         "event_type", "product_id", "category_id", "user_id", "user_session", label.alias(LABEL))
    return typed(train, "train").unionByName(typed(test, "test"))


EVENT_LOG_LOAD_SQL = f"""
SELECT 'train' AS split, event_time, {VALID_TS_SQL} AS event_ts, event_type, product_id, category_id, user_id,
       user_session, session_value FROM train_events
UNION ALL
SELECT 'test', event_time, {VALID_TS_SQL}, event_type, product_id, category_id, user_id, user_session,
       CAST(NULL AS DOUBLE) FROM test_events"""


def write_event_log(spark: SparkSession, data_dir: str, out_path: str) -> dict[str, int]:
    """Write the typed event table to ``out_path``, which must be new.

    ``events`` holds a folder per split; ``counts`` has one row with the number of rows and of those
    whose event time is not a valid time.  Returns the counts.
    """
    (_, train), (_, test) = _both(spark, data_dir)
    events = event_log(train, test)
    for split in ("train", "test"):  # each as it is read; writing both folders at once would sort the rows of every task
        events.where(F.col("split") == split).drop("split").write.parquet(f"{out_path}/events/split={split}")
    counts = spark.read.parquet(f"{out_path}/events").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("event_ts").isNull()).alias("unparseable_times"))
    counts.write.parquet(f"{out_path}/counts")
    return spark.read.parquet(f"{out_path}/counts").first().asDict()


def event_type_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event-type spellings of both logs with counts and flags."""
    (_, tr), (_, te) = _both(spark, data_dir)
    return event_type_vocabulary(tr, te)


def test_label_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the test log and of the held-out labels, side by side."""
    t = EventTables(data_dir)
    return test_label_coverage(t.test(spark), t.labels(spark))


def heavy_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 users by rows in each log."""
    return heavy_users(_both(spark, data_dir))


def train_test_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sessions and users carry over from the training to the test log."""
    (_, tr), (_, te) = _both(spark, data_dir)
    return train_test_overlap(tr, te)


def duplicate_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows of each log with their copy counts."""
    return duplicate_events(_both(spark, data_dir))


def invalid_event_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid event-time texts of each log."""
    return invalid_event_times(_both(spark, data_dir))


def irregular_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id values not of their documented form, per log and column."""
    return irregular_ids(_both(spark, data_dir))


def orphan_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows lacking a session and/or a user, per log, day and kind."""
    return orphan_events(_both(spark, data_dir))


def out_of_window_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows outside their log's nominal period, per log and day."""
    return out_of_window_events(_both(spark, data_dir))


def shared_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions carrying two or more users, per log."""
    return shared_sessions(_both(spark, data_dir))


def label_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sessions with missing or conflicting labels."""
    return label_consistency(EventTables(data_dir).train(spark))


def product_category_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products seen under two or more categories."""
    (_, tr), (_, te) = _both(spark, data_dir)
    return product_category_conflicts(tr, te)


def event_log_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of both logs in long form, written to the shared folder."""
    return written(event_log_quality_report(_both(spark, data_dir)).coalesce(1), "event_log_quality_report")


def session_event_type_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session and per user, rows of each raw event-type spelling."""
    return session_event_type_counts(EventTables(data_dir).train(spark))


def event_log_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both logs as one typed event table keeping every row, written to the shared folder.

    The number of unparseable times is logged and written beside the table.
    """
    folder = new_folder(spark, "event_log")
    counts = write_event_log(spark, data_dir, folder)
    logging.getLogger(__name__).info("%(unparseable_times)d of %(rows)d events have no valid time", counts)
    events = spark.read.parquet(f"{folder}/events")
    return events.select("split", *[c for c in events.columns if c != "split"])
