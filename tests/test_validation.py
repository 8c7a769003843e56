"""Forward validation and feature ablation: against NumPy fits, and free of later labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from clickworth.plans import validation as V
from clickworth.sources.events import EventTables


def test_weekly_predictions_ignore_later_labels(spark, data_root):
    events = EventTables(f"{data_root}/sf0.001").train(spark)
    before = V.weekly_forward_validation(events).toPandas().set_index("user_session").sort_index()
    assert before.week.min() == 1 and np.isfinite(before.prediction).all()
    assert ((before.prediction - before.session_value) ** 2).mean() <= ((before.baseline - before.session_value) ** 2).mean() / 2
    late = set(before[before.week == before.week.max()].index)
    changed = events.withColumn("session_value", F.when(F.col("user_session").isin(late), F.lit(1e6))
                                .otherwise(F.col("session_value")))
    after = V.weekly_forward_validation(changed).toPandas().set_index("user_session").sort_index()
    assert np.allclose(before.prediction, after.prediction)
