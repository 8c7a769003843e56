"""Session and user profiles: one aggregate per key over the raw event log.

A session profile counts distinct products and distinct categories.  Events are therefore shuffled once, by
session, and everything about a session is counted where its rows then lie; ``count(distinct)`` of two
columns would copy and shuffle every row several times.  The few very large sessions (a crawler) are aggregated in
every map task before the shuffle instead, as users are.  Event types are matched by exact spelling;
other spellings are simply not counted in the typed columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickworth.functions.measures import EVENT_TYPES, events_per_sec, share, smoothed_rate
from clickworth.functions.times import seconds_between, valid_time_ntz

LABEL = "session_value"

SESSION_PROFILE_COLUMNS = (
    "user_session", "total_events", "unique_products", "unique_categories",
    "view", "add_to_cart", "remove_from_cart", "buy",
    "session_duration_sec", "events_per_sec", "view_to_cart_rate", "cart_to_buy_rate",
    "product_diversity", "category_diversity", "start_hour", "start_day_of_week", "start_month",
)

USER_PROFILE_COLUMNS = (
    "user_id", "user_sessions", "user_events", "user_avg_events",
    "user_view_count", "user_add_to_cart_count", "user_remove_from_cart_count", "user_buy_count",
)

# A session is large from about LARGE_DRAWN * DRAWN_OF events on.  It is told by a draw of one event in DRAWN_OF.
DRAWN_OF = 64
LARGE_DRAWN = 4096


def _check_types(event_types: Sequence[str]) -> None:
    reserved = {c.lower() for c in SESSION_PROFILE_COLUMNS if c not in EVENT_TYPES} | {"user_id", LABEL}
    clash = [t for t in event_types if t.lower() in reserved]
    if clash:
        raise ValueError(f"event types collide with feature names: {clash}")


def session_aggregates(events: DataFrame, event_types: Sequence[str] = EVENT_TYPES, per_user: bool = False) -> DataFrame:
    """Raw per-session measures: counts, time bounds and mean label.

    ``start_ts``/``end_ts`` are the earliest and latest valid times (wall clock, UTC).  With ``per_user`` there is a row
    for each ``user_id`` of the session, null included, all with the measures of the whole session.
    """
    _check_types(event_types)
    users = ["user_id"] if per_user else []
    labels = [F.col(LABEL).cast("double").alias(LABEL)] if LABEL in events.columns else []
    ev = events.where(F.col("user_session").isNotNull()).select(
        "user_session", *users, "product_id", "category_id", valid_time_ntz("event_time").alias("ts"),
        F.array_position(F.array(*[F.lit(t) for t in event_types]), F.col("event_type")).cast("int").alias("type"), *labels)
    drawn = ev.where(F.pmod(F.xxhash64("user_session", "product_id", "ts"), F.lit(DRAWN_OF)) == 0)
    # at most one session per LARGE_DRAWN * DRAWN_OF events or so: a small broadcast
    large = F.broadcast(drawn.groupBy("user_session").count().where(F.col("count") >= LARGE_DRAWN).select("user_session"))
    return (_by_session(ev.join(large, "user_session", "left_anti"), event_types, users)
            .unionByName(_aggregated_first(ev.join(large, "user_session", "left_semi"), event_types, users)))


def _measures(event_types: Sequence[str]) -> list[Column]:
    return [F.count("product_id").alias("total_events"),
            *[F.count_if(F.col("type") == i).alias(t) for i, t in enumerate(event_types, 1)],
            F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts")]


def _by_session(ev: DataFrame, event_types: Sequence[str], users: list[str]) -> DataFrame:
    """Measures of sessions of which each fits into one task: a single shuffle."""
    whole = Window.partitionBy("user_session")
    rows = ev.repartition("user_session")
    for c in ("product", "category"):  # marks the first row of each value; nulls come first and are not counted
        value = F.col(f"{c}_id")
        rows = rows.withColumn(f"new_{c}", value.isNotNull() & ~value.eqNullSafe(F.lag(value).over(whole.orderBy(value))))
    distinct = [F.count_if("new_product").alias("unique_products"), F.count_if("new_category").alias("unique_categories")]
    label = [F.sum(LABEL).alias("label_sum"), F.count(LABEL).alias("label_n")] if LABEL in ev.columns else []
    agg = rows.groupBy("user_session", *users).agg(*_measures(event_types), *distinct, *label)
    if users:
        bounds = {"start_ts": F.min, "end_ts": F.max}
        agg = agg.select("user_session", *users, *[bounds.get(c, F.sum)(c).over(whole).alias(c)
                                                   for c in agg.columns if c not in ("user_session", *users)])
    return agg.withColumn(LABEL, F.try_divide("label_sum", "label_n")).drop("label_sum", "label_n") if label else agg


def _aggregated_first(ev: DataFrame, event_types: Sequence[str], users: list[str]) -> DataFrame:
    """The same measures for sessions of any size, aggregated before every shuffle."""
    label = [F.avg(LABEL).alias(LABEL)] if LABEL in ev.columns else []
    agg = ev.groupBy("user_session").agg(
        *_measures(event_types), F.count_distinct("product_id").alias("unique_products"),
        F.count_distinct("category_id").alias("unique_categories"), *label)
    # few sessions, of which each may have very many users
    rows = ev.select("user_session", *users).distinct().join(F.broadcast(agg), "user_session") if users else agg
    return rows.repartition("user_session")  # as the other sessions lie, so that joins by session need no shuffle


def profile_from_aggregates(agg: DataFrame, event_types: Sequence[str] = EVENT_TYPES,
                            keep: Sequence[str] = ()) -> DataFrame:
    """Derive the session profile columns from :func:`session_aggregates` output."""
    duration = seconds_between(F.col("start_ts"), F.col("end_ts"))
    counts = {t: F.col(t) if t in agg.columns else F.lit(0).cast("bigint") for t in EVENT_TYPES}
    cols = [
        F.col("user_session"), F.col("total_events"), F.col("unique_products"), F.col("unique_categories"),
        *[F.col(t) for t in event_types],
        duration.alias("session_duration_sec"),
        events_per_sec(F.col("total_events"), duration).alias("events_per_sec"),
        smoothed_rate(counts["add_to_cart"], counts["view"]).alias("view_to_cart_rate"),
        smoothed_rate(counts["buy"], counts["add_to_cart"]).alias("cart_to_buy_rate"),
        share(F.col("unique_products"), F.col("total_events")).alias("product_diversity"),
        share(F.col("unique_categories"), F.col("total_events")).alias("category_diversity"),
        F.hour("start_ts").alias("start_hour"),
        F.weekday("start_ts").alias("start_day_of_week"),
        F.month("start_ts").alias("start_month"),
    ]
    if LABEL in agg.columns:
        cols.append(F.col(LABEL))
    cols += [F.col(c) for c in keep]
    return agg.select(*cols)


def session_profile(events: DataFrame, event_types: Sequence[str] = EVENT_TYPES, per_user: bool = False) -> DataFrame:
    """One row per non-null ``user_session``: activity, funnel, timing and mean label.

    With ``per_user``, one per session and ``user_id`` seen in it (null included), which comes last.

    ``total_events`` counts rows with a product (not all rows); the type columns count
    rows of each exact type; the duration spans the earliest to latest valid time;
    ``events_per_sec`` reads an exact 0 s duration as 1 s; diversities divide the
    distinct counts by ``total_events`` (null when it is 0); calendar fields are those
    of the earliest valid time with Monday = 0; ``session_value`` is the mean non-null
    label when the log is labelled.
    """
    return profile_from_aggregates(session_aggregates(events, event_types, per_user), event_types,
                                   keep=("user_id",) if per_user else ())


def user_profile(events: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """One row per non-null ``user_id`` over all the user's rows, with or without a session.

    ``user_sessions`` = distinct non-null sessions, ``user_events`` = rows with a product,
    ``user_avg_events`` = their ratio (null without sessions), plus an exact-spelling count
    per event type named ``user_<type>_count``.
    """
    ev = events.where(F.col("user_id").isNotNull())
    agg = ev.groupBy("user_id").agg(
        F.count_distinct("user_session").alias("user_sessions"),
        F.count("product_id").alias("user_events"),
        *[F.count_if(F.col("event_type") == F.lit(t)).alias(f"user_{t}_count") for t in event_types],
    )
    return agg.select(
        "user_id", "user_sessions", "user_events",
        share(F.col("user_events"), F.col("user_sessions")).alias("user_avg_events"),
        *[f"user_{t}_count" for t in event_types],
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Compact per-session facts many reports share.

    One row per non-null ``user_session``: ``start_ts`` (earliest valid time, wall clock
    UTC, null if none), ``rows`` (all rows, repeats counted), ``value`` (mean non-null
    label, null if none or unlabelled), ``buys`` and ``carts`` (rows of exact type
    ``buy`` / ``add_to_cart``).
    """
    ev = events.where(F.col("user_session").isNotNull())
    value = F.avg(LABEL) if LABEL in events.columns else F.lit(None).cast("double")
    return ev.groupBy("user_session").agg(
        F.min(valid_time_ntz("event_time")).alias("start_ts"),
        F.count(F.lit(1)).alias("rows"),
        value.alias("value"),
        F.count_if(F.col("event_type") == "buy").alias("buys"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("carts"),
    )
