"""Values of running sessions, predicted anew whenever events of a session arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.operators.boosters import BoostedTrees, Settings, fit_boosters, load_models, predictions, save_models
from clickworth.operators.profiles import LABEL, SESSION_PROFILE_COLUMNS, profile_from_aggregates, session_profile
from clickworth.runtime import input_signature, run_folder, stored, written
from clickworth.sources.events import EventTables
from clickworth.streaming.incremental import IncrementalAggregate, IncrementalTable
from clickworth.streaming.profiles import run_stream, session_spec

SETTINGS = Settings(trees=150, learning_rate=0.1, depth=6, leaf_penalty=0.5)
MISSING = -1.0


def fit_session_model(events: DataFrame, settings: Settings = SETTINGS) -> BoostedTrees:
    """A booster that predicts a session's value from its profile alone, so it can score a session under way."""
    rows = written(session_profile(events).where(F.col(LABEL).isNotNull()), "session_model")
    features = [c for c in SESSION_PROFILE_COLUMNS if c != "user_session"]
    return fit_boosters(rows, features, [(settings, None)], LABEL, keys=("user_session",), null_as=MISSING)[0]


def score_spec(model: BoostedTrees) -> IncrementalAggregate:
    """Per session: rows so far and the predicted value, from the same partials as the session profile."""
    profile = session_spec()
    measures = {n: m for n, m in profile.measures.items() if not n.startswith("label_")}

    def finish(agg: DataFrame) -> DataFrame:
        rows = profile_from_aggregates(agg, keep=("events",))
        return rows.select("user_session", "events", F.get(predictions([model], MISSING), F.lit(0)).alias("prediction"))

    return IncrementalAggregate(profile.key, {**measures, "events": (F.count("*"), "sum")}, profile.distinct, finish,
                                profile.prepare)


def live_session_value_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted value of every test session, kept current while its events arrive."""
    t = EventTables(data_dir)
    train, test = t.path(spark, "train_events"), t.path(spark, "test_events")
    saved = stored(spark, run_folder(spark, "session_model", input_signature(spark, train)),
                   lambda: save_models(spark, {"session": fit_session_model(t.train(spark))}).coalesce(1))
    model = load_models(spark.read.parquet(saved))["session"]
    root = run_folder(spark, "live_scores", saved, input_signature(spark, test))
    table = IncrementalTable(spark, f"{root}/state", score_spec(model))
    run_stream(spark, test, table, f"{root}/checkpoint", labelled=False)
    current = table.current()
    return current if current is not None else spark.createDataFrame(
        [], "user_session string, events bigint, prediction double")
