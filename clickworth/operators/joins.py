"""A many-to-one join that keeps hot keys out of the shuffle.

When a few keys carry a large share of the left rows (a crawler account's sessions), a
shuffle join sends all of them to one task.  Here the right side carries, per key, the
number of left rows it will meet (``weight``).  A key is hot when it meets at least one in
``1 / share`` of them all.  There can be no more than ``1 / share`` such keys, so their right rows
form a table of bounded size that is broadcast and joined map-side.  In the shuffle join
that follows, hot rows (and rows with a null key) get a join key that matches nothing,
spread over ``salt`` deterministic values, so no task receives a whole hot key.  The left
side is computed once; the result equals the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_split_join(left: DataFrame, right: DataFrame, key: str, weight: str, how: str = "left",
                    share: float = 0.001, salt: int = 1024) -> DataFrame:
    """``left.join(right, key, how)`` for a right side with one row per key and a ``weight`` column.

    ``weight`` (dropped from the result) should count, per key, the left rows that will
    match it; it only decides which keys are split off, never the result.  ``how`` is
    ``left`` or ``inner``.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    cols = [c for c in right.columns if c not in (key, weight)]
    least = right.agg(F.sum(weight) * share).scalar()
    hot = (right.where(F.col(key).isNotNull() & (F.col(weight) > 0) & (F.col(weight) >= least))
           .select(F.col(key).alias("_hot_key"), F.lit(True).alias("_hot"), *[F.col(c).alias(f"_h_{c}") for c in cols]))
    # at most 1 / share rows: a bounded broadcast
    flagged = left.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left").drop("_hot_key")
    spread = F.concat(F.lit("\u0000"), F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salt)).cast("string"))
    join_key = F.when(F.col("_hot").isNull() & F.col(key).isNotNull(), F.col(key).cast("string")).otherwise(spread)
    cold = right.select(F.col(key).cast("string").alias("_jk"), F.lit(True).alias("_cold"),
                        *[F.col(c).alias(f"_c_{c}") for c in cols])
    joined = flagged.withColumn("_jk", join_key).join(cold, "_jk", "left")
    if how == "inner":
        joined = joined.where(F.col("_hot").isNotNull() | F.col("_cold").isNotNull())
    return joined.select(*left.columns, *[F.when(F.col("_hot").isNotNull(), F.col(f"_h_{c}"))
                                          .otherwise(F.col(f"_c_{c}")).alias(c) for c in cols])
