"""Distribution summaries of the features and sketch-based reports that stay cheap at any size.

The approximate reports use HyperLogLog++ (``approx_count_distinct``) and the
Greenwald-Khanna sketch (``percentile_approx``): both aggregate partially in every map
task and merge fixed-size sketches, so memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.functions.times import valid_time_ntz
from clickworth.operators.profiles import LABEL, session_profile
from clickworth.plans.features import (
    FILL_COLUMNS, fill_and_scale, prepared_feature_tables, session_features_v2, train_medians, training_features,
)
from clickworth.runtime import reliable_checkpoint
from clickworth.sources.events import EventTables

# Numeric feature columns of the prepared tables (everything but keys, split and label).
FEATURE_COLUMNS = (
    "total_events", "unique_products", "unique_categories", "view", "add_to_cart", "remove_from_cart", "buy",
    "session_duration_sec", "events_per_sec", "view_to_cart_rate", "cart_to_buy_rate", "product_diversity",
    "category_diversity", "start_hour", "start_day_of_week", "start_month", "user_avg_events", "user_view_count",
    "user_add_to_cart_count", "user_remove_from_cart_count", "user_buy_count", "prev_session_value",
)
QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def feature_columns(table: DataFrame) -> list[str]:
    """Model inputs of a prepared table: every column but split, keys and label."""
    return [c for c in table.columns if c not in ("split", "user_session", "user_id", LABEL)]


def feature_summary_train_test(prepared: DataFrame) -> DataFrame:
    """Per (feature, split): rows, nulls, mean, min, max and population standard deviation."""
    feats = [c for c in FEATURE_COLUMNS if c in prepared.columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in feats:
        x = F.col(c).cast("double")
        aggs += [F.count_if(x.isNull()).alias(f"{c}__nulls"), F.avg(x).alias(f"{c}__mean"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.stddev_pop(x).alias(f"{c}__std")]
    per_split = prepared.groupBy("split").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}__nulls").alias("nulls"),
                              F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__min").alias("min_value"),
                              F.col(f"{c}__max").alias("max_value"), F.col(f"{c}__std").alias("stddev"))
                     for c in feats])
    return per_split.select("split", "_rows", F.explode(rows).alias("r")).select(
        "r.feature", "split", F.col("_rows").alias("row_count"), "r.nulls", "r.mean", "r.min_value",
        "r.max_value", "r.stddev")


def feature_label_correlation(prepared: DataFrame) -> DataFrame:
    """Pearson correlation of each training feature with the label over rows where both are present."""
    train = prepared.where(F.col("split") == "train") if "split" in prepared.columns else prepared
    feats = feature_columns(train)
    y = F.col(LABEL)
    aggs = []
    for c in feats:
        x = F.col(c).cast("double")
        both = x.isNotNull() & y.isNotNull()
        # covar_pop skips rows with a null on either side; the variances are taken over the same rows
        aggs += [F.count_if(both).alias(f"{c}__n"), F.covar_pop(x, y).alias(f"{c}__cov"),
                 F.var_pop(F.when(both, x)).alias(f"{c}__vx"), F.var_pop(F.when(both, y)).alias(f"{c}__vy")]
    one = train.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("feature"), F.col(f"{c}__n").alias("pairs"),
        F.when((F.col(f"{c}__n") >= 2) & (F.col(f"{c}__vx") > 0) & (F.col(f"{c}__vy") > 0),
               F.try_divide(F.col(f"{c}__cov"), F.sqrt(F.col(f"{c}__vx") * F.col(f"{c}__vy"))))
        .alias("correlation")) for c in feats])
    return one.select(F.explode(rows).alias("r")).select("r.*")


def approx_daily_distinct_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per valid-time day: exact rows, approximate distinct users and sessions (HLL++, ``rsd``)."""
    day = F.to_date(valid_time_ntz("event_time"))
    return events.select(day.alias("day"), "user_id", "user_session").where(F.col("day").isNotNull()) \
        .groupBy("day").agg(F.count(F.lit(1)).alias("events"),
                            F.approx_count_distinct("user_id", rsd).alias("users_estimate"),
                            F.approx_count_distinct("user_session", rsd).alias("sessions_estimate"))


def approx_distinct_products_per_category(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per category: exact rows and approximate distinct products, sessions and users."""
    return events.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.approx_count_distinct("product_id", rsd).alias("products_estimate"),
        F.approx_count_distinct("user_session", rsd).alias("sessions_estimate"),
        F.approx_count_distinct("user_id", rsd).alias("users_estimate"))


def approx_quantiles_long(table: DataFrame, metrics: list[str], qs=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """(metric, q, n, value) with ``percentile_approx`` quantiles (rank error at most n / accuracy)."""
    aggs = []
    for m in metrics:
        x = F.col(m).cast("double")
        aggs += [F.count(x).alias(f"{m}__n"), F.percentile_approx(x, list(qs), accuracy).alias(f"{m}__v")]
    one = table.agg(*aggs)
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}__n").alias("n"),
                              F.arrays_zip(q_arr.alias("q"), F.col(f"{m}__v").alias("value")).alias("qv"))
                     for m in metrics])
    return one.select(F.explode(rows).alias("r")).select("r.metric", "r.n", F.explode("r.qv").alias("p")) \
        .select("metric", F.col("p.q").alias("q"), "n", F.col("p.value").alias("value"))


def approx_session_quantiles(events: DataFrame) -> DataFrame:
    """Approximate quantiles of session value, duration and product-event count over the sessions."""
    prof = session_profile(events)
    return approx_quantiles_long(prof, [LABEL, "session_duration_sec", "total_events"])


def train_feature_medians_approx(events: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate medians of the eight fill columns over the unfilled training feature rows."""
    rows = session_features_v2(events)
    aggs = []
    for c in FILL_COLUMNS:
        aggs += [F.count(c).alias(f"{c}__n"), F.percentile_approx(F.col(c), 0.5, accuracy).alias(f"{c}__m")]
    one = rows.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("non_null"),
                             F.col(f"{c}__m").cast("double").alias("median")) for c in FILL_COLUMNS])
    return one.select(F.explode(arr).alias("r")).select("r.*")


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    t = EventTables(data_dir)
    return prepared_feature_tables(t.train(spark), t.test(spark))[0]


def feature_summary_train_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test distribution of every prepared feature."""
    return feature_summary_train_test(_prepared(spark, data_dir))


def feature_label_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each prepared training feature with the label."""
    rows = reliable_checkpoint(training_features(EventTables(data_dir).train(spark)))
    return feature_label_correlation(fill_and_scale(rows, train_medians(rows)).withColumn("split", F.lit("train")))


def approx_daily_distinct_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily distinct users and sessions of the training log."""
    return approx_daily_distinct_users(EventTables(data_dir).train(spark))


def approx_distinct_products_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate reach of each category in the training log."""
    return approx_distinct_products_per_category(EventTables(data_dir).train(spark))


def approx_session_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of training session value, duration and size."""
    return approx_session_quantiles(EventTables(data_dir).train(spark))


def train_feature_medians_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the fill columns of the training feature table."""
    return train_feature_medians_approx(EventTables(data_dir).train(spark))


def _summary_sql() -> str:
    from clickworth.plans.profiles import PREPARED_FEATURE_TABLES_SQL
    parts = []
    for c in FEATURE_COLUMNS:
        q = '"view"' if c == "view" else c
        parts.append(f"""SELECT '{c}' AS feature, split, count(*) AS row_count, count(*) FILTER (WHERE {q} IS NULL) AS nulls,
       avg({q}) AS mean, CAST(min({q}) AS DOUBLE) AS min_value, CAST(max({q}) AS DOUBLE) AS max_value,
       stddev_pop({q}) AS stddev FROM p GROUP BY split""")
    return f"WITH p AS ({PREPARED_FEATURE_TABLES_SQL}) " + " UNION ALL ".join(parts)


def _correlation_sql() -> str:
    from clickworth.plans.profiles import PREPARED_FEATURE_TABLES_SQL
    parts = []
    for c in FEATURE_COLUMNS:
        q = '"view"' if c == "view" else c
        parts.append(f"""SELECT '{c}' AS feature, count(*) FILTER (WHERE {q} IS NOT NULL AND session_value IS NOT NULL) AS pairs,
       CASE WHEN count(*) FILTER (WHERE {q} IS NOT NULL AND session_value IS NOT NULL) >= 2
             AND var_pop({q}) FILTER (WHERE session_value IS NOT NULL) > 0
             AND var_pop(session_value) FILTER (WHERE {q} IS NOT NULL) > 0
            THEN corr({q}, session_value) END AS correlation FROM p""")
    return f"WITH p AS (SELECT * FROM ({PREPARED_FEATURE_TABLES_SQL}) WHERE split = 'train') " + " UNION ALL ".join(parts)


FEATURE_SUMMARY_TRAIN_TEST_SQL = _summary_sql()
FEATURE_LABEL_CORRELATION_SQL = _correlation_sql()
