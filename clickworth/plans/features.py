"""Model feature tables.

A feature row is one (session, user) pair: every session is fanned out to each
user seen in it (and to a null user when it has anonymous rows), so a session
shared by two users has two rows with the same session columns.  The user
columns describe the user's activity in the same log, all sessions included.

* :func:`session_features_v1` - session profile plus user activity.
* :func:`session_features_v2` - v1 plus ``prev_session_value``: the label of the
  user's previous session in *session-id* order (not time order), one lag per
  session, the greatest user id winning when several users share it.  On an
  unlabelled log the lag is null everywhere.
* :func:`test_session_features` - v2 over the unlabelled log.
* :func:`prepared_feature_tables` - both splits, nulls filled with training
  medians and the duration log-scaled, ready for fitting and scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.functions.measures import EVENT_TYPES, log1p_floor
from clickworth.operators.joins import skew_split_join
from clickworth.operators.medians import exact_medians
from clickworth.operators.ordered import lag_within_groups, with_id_bucket
from clickworth.operators.profiles import LABEL, session_profile, user_profile
from clickworth.runtime import new_folder, reliable_checkpoint
from clickworth.sources.events import EventTables

# Columns filled with the training median before fitting.
FILL_COLUMNS = ("session_duration_sec", "events_per_sec", "view_to_cart_rate", "cart_to_buy_rate",
                "product_diversity", "category_diversity", "user_avg_events", "prev_session_value")
KEY_COLUMNS = ("user_session", "user_id")


def _user_columns(event_types: Sequence[str]) -> list[str]:
    return ["user_avg_events", *[f"user_{t}_count" for t in event_types]]


def session_features_v1(events: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Session profile fanned out to each (session, user) pair, with that user's activity.

    The pairs come with the profile, from the same shuffle of the events by session.
    """
    return _with_user_columns(session_profile(events, event_types, per_user=True), events, event_types)


def _with_user_columns(rows: DataFrame, events: DataFrame, event_types: Sequence[str], last: Sequence[str] = ()) -> DataFrame:
    """Feature rows with the activity of their user, followed by the columns ``last`` of ``rows``.

    User features join through :func:`skew_split_join`, so a user owning a large share of all sessions is joined
    map-side, not in one task.
    """
    # user_sessions is exactly the number of (session, user) rows each user will meet
    users_df = user_profile(events, event_types).select("user_id", "user_sessions", *_user_columns(event_types))
    session_cols = [c for c in rows.columns if c not in (*KEY_COLUMNS, *last)]
    return skew_split_join(rows, users_df, "user_id", "user_sessions", "left").select(
        *KEY_COLUMNS, *session_cols, *_user_columns(event_types), *last)


def session_lag_by_id(events: DataFrame) -> DataFrame:
    """Per session, the label of the user's previous session in id order (one lag per session).

    Each user's distinct sessions are ordered by id (byte order) and carry their mean
    label; when several users share a session, the lag computed for the greatest user id
    is kept, even a null one.  Built from the events directly, so it needs only the
    (user, session) pairs and one mean per session.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("user_session").isNotNull()).select("user_id", "user_session")
    pairs = with_id_bucket(known.distinct(), "user_id", "user_session", "part", known)
    values = events.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(F.avg(LABEL).alias(LABEL))
    lagged = lag_within_groups(pairs.join(values, "user_session"), ["user_id"], [F.col("user_session").asc()],
                               F.struct("user_session"), [LABEL], F.col("part"))
    return lagged.groupBy("user_session").agg(
        F.max_by(f"prev_{LABEL}", "user_id").alias("prev_session_value"))


def session_features_v2(events: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """v1 plus ``prev_session_value`` (null everywhere on an unlabelled log)."""
    if LABEL not in events.columns:
        return session_features_v1(events, event_types).withColumn("prev_session_value", F.lit(None).cast("double"))
    # joined while the rows still lie by session, before they are shuffled by user
    rows = session_profile(events, event_types, per_user=True).join(session_lag_by_id(events), "user_session", "left")
    return _with_user_columns(rows, events, event_types, last=["prev_session_value"])


def test_session_features(events: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Feature table of an unlabelled log, from that log alone (no label column, null lag)."""
    if LABEL in events.columns:
        events = events.drop(LABEL)
    return session_features_v2(events, event_types)


def fill_and_scale(table: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Replace nulls with the given medians and log-scale the duration: ln(1 + max(0, x))."""
    out = table
    for c, m in medians.items():
        if c in out.columns and m is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(float(m))))
    return out.withColumn("session_duration_sec", log1p_floor(F.col("session_duration_sec")))


def train_medians(train_rows: DataFrame, cols: Sequence[str] = FILL_COLUMNS) -> dict[str, float | None]:
    """Exact medians of the fill columns over all training feature rows, fan-out included."""
    present = [c for c in cols if c in train_rows.columns]
    return exact_medians(train_rows, present)


def medians_table(spark: SparkSession, medians: dict[str, float | None]) -> DataFrame:
    """The medians as a one-row table, one double column per feature."""
    cols = list(medians)
    return spark.createDataFrame([tuple(medians[c] for c in cols)],
                                 ", ".join(f"{c} double" for c in cols))


def training_features(events: DataFrame, with_lag: bool = True, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Feature rows of the labelled log; ``with_lag=False`` leaves out ``prev_session_value``."""
    return session_features_v2(events, event_types) if with_lag else session_features_v1(events, event_types)


def scoring_features(events: DataFrame, with_lag: bool = True, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Feature rows of the unlabelled log, with the columns of :func:`training_features` (null label)."""
    return training_features(events.drop(LABEL), with_lag, event_types).withColumn(LABEL, F.lit(None).cast("double"))


def prepared_feature_tables(train_events: DataFrame, test_events: DataFrame, with_lag: bool = True,
                            event_types: Sequence[str] = EVENT_TYPES) -> tuple[DataFrame, dict]:
    """Training and test feature rows in one table with a ``split`` column, filled and scaled.

    Medians come from the training rows only and fill both splits.  ``with_lag=False``
    gives the first version's tables (no ``prev_session_value``).  Returns the table and
    the medians used.
    """
    # the medians take two passes and the output a third: compute the training rows once
    train = reliable_checkpoint(training_features(train_events, with_lag, event_types))
    test = scoring_features(test_events, with_lag, event_types).select(*train.columns)
    medians = train_medians(train)
    both = (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test"))))
    both = fill_and_scale(both, medians)
    return both.select("split", *train.columns), medians


def prepared_feature_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared tables of the train and test logs under ``data_dir`` (lag version).

    Writes ``prepared`` (a folder per split) and the one-row table ``medians`` to a new shared folder.
    """
    tables = EventTables(data_dir)
    table, medians = prepared_feature_tables(tables.train(spark), tables.test(spark))
    folder = new_folder(spark, "prepared_feature_tables")
    medians_table(spark, medians).coalesce(1).write.parquet(f"{folder}/medians")
    table.write.partitionBy("split").parquet(f"{folder}/prepared")
    return spark.read.parquet(f"{folder}/prepared").select(*table.columns)
