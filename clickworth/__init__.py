"""clickworth: session analytics and session-value prediction on Spark.

The library turns raw e-commerce click logs into per-session and per-user
features, data-quality and activity reports, and a stacked ensemble of
gradient-boosted regressors that predicts what each browsing session is worth.
Everything runs as Spark DataFrame plans and MLlib estimators.

Sub-packages:

* ``sources``    declared-schema readers and writers for event logs, labels and submissions
* ``functions``  column expressions (strict time parsing, funnel rates, rounding, fold hashing)
* ``operators``  reusable DataFrame -> DataFrame building blocks (profiles, ordered lags, folds,
                 medians, least squares, boosters, tuning, stacking)
* ``plans``      the named jobs built from those blocks (feature tables, reports, models)
* ``streaming``  incremental versions of the profiles over Structured Streaming and batch merges
"""

__version__ = "0.1.0"
