"""From per-row predictions to the submission file, and its held-out score.

A test session can have several feature rows (one per user), so predictions are
averaged per session, then negatives and NaN become 0, then values are rounded half to
even at two decimals.  The CSV prints plain decimals, never an exponent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.functions.measures import floor_at_zero, round_half_even_2
from clickworth.operators.profiles import LABEL
from clickworth.plans.features import test_session_features
from clickworth.plans.profiles import TEST_SESSION_FEATURES_SQL
from clickworth.runtime import new_folder
from clickworth.sources.events import LABEL_SCHEMA, EventTables

# Stand-in scoring rule for checking the export path without a model: weights per exact-type count.
STAND_IN_WEIGHTS = {"buy": 1.015, "add_to_cart": 0.125, "remove_from_cart": -0.5, "view": -0.25}


def finalize_submission(rows: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Mean prediction per non-null session, floored at 0 (NaN too), rounded half to even to 2 places."""
    per_session = rows.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.avg(prediction_col).alias("_mean"))
    return per_session.select("user_session", round_half_even_2(floor_at_zero(F.col("_mean"))).alias(LABEL))


def write_submission_csv(submission: DataFrame, path: str, single_file: bool = False) -> None:
    """Headered CSV ``user_session,session_value`` with plain two-decimal values, in session-id order.

    Values go through ``decimal(38,2)`` so large ones never print with an exponent.  The
    order comes from a range-partitioned sort, so part files are in key order too.
    ``single_file`` gathers the output in one task; leave it off for large outputs.  ``path`` must be new.
    """
    out = submission.select("user_session", F.col(LABEL).cast("decimal(38,2)").alias(LABEL)).orderBy("user_session")
    if single_file:
        out = out.coalesce(1)
    out.write.option("header", True).csv(path)


def stand_in_predictions(test_events: DataFrame) -> DataFrame:
    """Per test feature row, a fixed linear score of its session's exact-type counts."""
    feats = test_session_features(test_events)
    raw = sum(F.lit(w) * F.col(t) for t, w in STAND_IN_WEIGHTS.items())
    return feats.select("user_session", "user_id", raw.alias("prediction"))


def submission_export(test_events: DataFrame) -> DataFrame:
    """Submission of the stand-in scores: one rounded, non-negative value per test session."""
    return finalize_submission(stand_in_predictions(test_events))


def submission_holdout_mse(submission: DataFrame, labels: DataFrame) -> DataFrame:
    """Scored, missing and unexpected sessions, and the MSE over the scored ones."""
    s = submission.select("user_session", F.col(LABEL).alias("_pred"), F.lit(True).alias("_in_sub"))
    lab = labels.select("user_session", F.col(LABEL).alias("_label"), F.lit(True).alias("_in_lab"))
    j = s.join(lab, "user_session", "full_outer")
    both = F.col("_in_sub").isNotNull() & F.col("_in_lab").isNotNull()
    return j.agg(F.count_if(both).alias("scored"),
                 F.count_if(F.col("_in_sub").isNull()).alias("missing"),
                 F.count_if(F.col("_in_lab").isNull()).alias("extra"),
                 F.avg(F.when(both, F.pow(F.col("_pred") - F.col("_label"), 2))).alias("mse"))


def submission_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in submission of the test log under ``data_dir``, written as CSV and read back."""
    path = new_folder(spark, "submission_export")
    write_submission_csv(submission_export(EventTables(data_dir).test(spark)), path)
    return spark.read.option("header", True).schema(LABEL_SCHEMA).csv(path)


def submission_holdout_mse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out score of the stand-in submission."""
    t = EventTables(data_dir)
    return submission_holdout_mse(submission_export(t.test(spark)), t.labels(spark))


SUBMISSION_EXPORT_SQL = f"""
WITH f AS ({TEST_SESSION_FEATURES_SQL})
SELECT user_session,
       round_even(greatest(0, avg(1.015::DOUBLE * buy + 0.125::DOUBLE * add_to_cart - 0.5::DOUBLE * remove_from_cart
                                 - 0.25::DOUBLE * "view")) * 100, 0)
         / 100 AS session_value
FROM f GROUP BY user_session"""

SUBMISSION_HOLDOUT_MSE_SQL = f"""
WITH s AS ({SUBMISSION_EXPORT_SQL})
SELECT count(*) FILTER (WHERE s.user_session IS NOT NULL AND l.user_session IS NOT NULL) AS scored,
       count(*) FILTER (WHERE s.user_session IS NULL) AS missing,
       count(*) FILTER (WHERE l.user_session IS NULL) AS extra,
       avg(power(s.session_value - l.session_value, 2)) AS mse
FROM s FULL OUTER JOIN test_labels l ON s.user_session = l.user_session"""
