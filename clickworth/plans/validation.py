"""How well session values can be predicted: by week ahead, and without each feature."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.operators.linear import LinearFit, normal_equations, solve_min_norm
from clickworth.operators.profiles import LABEL, profile_from_aggregates, session_aggregates
from clickworth.plans.modelling import NULL_AS, ModelTables, model_tables
from clickworth.runtime import new_folder, reliable_checkpoint
from clickworth.sources.events import EventTables


def feature_ablation_holdout(mt: ModelTables, labels: DataFrame) -> DataFrame:
    """Held-out error of the least-squares baseline without each feature, and of the full model (null).

    All fits come from one pass over the training rows: leaving a feature out drops its row and
    column from the normal equations.  All are scored in one pass over the test rows.
    """
    xtx, xty, _ = normal_equations(mt.train, mt.features, LABEL, None, NULL_AS)[None]
    fits = []
    for left_out in (None, *mt.features):
        names = tuple(f for f in mt.features if f != left_out)
        keep = [0, *[1 + mt.features.index(f) for f in names]]
        beta = solve_min_norm(xtx[np.ix_(keep, keep)], xty[keep])
        fits.append((left_out, LinearFit(float(beta[0]), tuple(map(float, beta[1:])), names)))
    # the models are linear: the mean of a session's predictions is the prediction for its mean row
    sessions = mt.test.groupBy("user_session").agg(
        *[F.avg(F.coalesce(F.col(f).cast("double"), F.lit(NULL_AS))).alias(f) for f in mt.features])
    truth = labels.where(F.col(LABEL).isNotNull()).groupBy("user_session").agg(F.avg(LABEL).alias(LABEL))
    names = F.array(*[F.lit(name).cast("string") for name, _ in fits])
    predictions = F.array(*[fit.predict() for _, fit in fits])
    errors = sessions.join(truth, "user_session").select(LABEL, F.posexplode(predictions).alias("model", "prediction"))
    return errors.groupBy("model").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg(F.pow(F.col("prediction") - F.col(LABEL), 2)).alias("holdout_mse")
    ).select(F.get(names, F.col("model")).alias("left_out"), "sessions", "holdout_mse")


def weekly_forward_validation(events: DataFrame) -> DataFrame:
    """Each labelled session from the second week on, predicted by a fit on all earlier weeks.

    ``baseline`` is the mean value of those earlier sessions.  One pass gives the normal equations
    of every week; their running sums are the training sets.
    """
    profile = profile_from_aggregates(session_aggregates(events), keep=["start_ts"])
    dated = profile.where(F.col(LABEL).isNotNull() & F.col("start_ts").isNotNull())
    features = [c for c in profile.columns if c not in ("user_session", LABEL, "start_ts")]
    dated = reliable_checkpoint(dated)
    first = dated.agg(F.min(F.to_date("start_ts"))).scalar()
    rows = dated.withColumn("week", F.floor(F.date_diff(F.to_date("start_ts"), first) / 7).cast("int"))
    weeks = normal_equations(rows, features, LABEL, "week", NULL_AS)
    xtx, xty, n, models = 0.0, 0.0, 0, []
    for week in sorted(weeks):
        if n:
            models.append((week, float(xty[0] / n), [float(b) for b in solve_min_norm(xtx, xty)]))
        xtx, xty, n = xtx + weeks[week][0], xty + weeks[week][1], n + weeks[week][2]
    fits = events.sparkSession.createDataFrame(models, "week int, baseline double, weights array<double>")
    x = F.array(F.lit(1.0), *[F.coalesce(F.col(c).cast("double"), F.lit(NULL_AS)) for c in features])
    terms = F.zip_with(x, "weights", lambda value, weight: value * weight)
    # one row per week: a bounded broadcast
    return rows.join(F.broadcast(fits), "week").select(
        "user_session", "week", LABEL, "baseline",
        F.aggregate(terms, F.lit(0.0), lambda total, term: total + term).alias("prediction"))


def weekly_errors(predictions: DataFrame) -> DataFrame:
    """Per predicted week: sessions, and mean squared error of the model and of the baseline."""
    return predictions.groupBy("week").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(F.pow(F.col("prediction") - F.col(LABEL), 2)).alias("model_mse"),
        F.avg(F.pow(F.col("baseline") - F.col(LABEL), 2)).alias("baseline_mse")).orderBy("week")


def feature_ablation_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the least-squares baseline with each feature left out."""
    return feature_ablation_holdout(model_tables(spark, data_dir), EventTables(data_dir).labels(spark))


def weekly_forward_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward predictions of the training sessions by week; writes them and the errors per week."""
    folder = new_folder(spark, "weekly_forward_validation")
    weekly_forward_validation(EventTables(data_dir).train(spark)).write.parquet(f"{folder}/predictions")
    predictions = spark.read.parquet(f"{folder}/predictions")
    weekly_errors(predictions).coalesce(1).write.parquet(f"{folder}/errors")
    for week in spark.read.parquet(f"{folder}/errors").collect():
        logging.getLogger(__name__).info("week %(week)d: model %(model_mse).2f, baseline %(baseline_mse).2f", week.asDict())
    return predictions
