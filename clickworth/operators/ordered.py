"""Order-dependent operators that stay parallel when one group is huge.

A plain ``Window.partitionBy(group)`` puts every row of a group in one task.
The log has groups that can hold a large share of all rows (a crawler user, its
very long sessions), so these operators split each group into sub-groups with a
*bucket* value that never decreases along the order (the split points below an
id, the hour of a time).  Rows are ordered inside each (group, bucket); a small table
with one row per (group, bucket) then carries the last row / the row count of
each bucket into the next one.  Results equal the plain window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickworth.runtime import reliable_checkpoint

_B = "_bucket"


def with_id_bucket(df: DataFrame, group: str, col: str, name: str, rows: DataFrame, points: int = 1024) -> DataFrame:
    """Add the order-preserving bucket ``name`` of a text id: the number of the group's split points up to it.

    Split points are ids that ``rows`` holds for the group, at most about ``points`` in all, drawn by hash and so
    evenly over the distinct (group, id) pairs: a group with a third of them gets a third of the points,
    wherever its ids differ, and a small group mostly none.  ``rows`` may repeat pairs that ``df`` holds once.
    """
    total = rows.agg(F.greatest(F.count(F.lit(1)), F.lit(1))).scalar()
    drawn = rows.where(F.pmod(F.xxhash64(group, col), total) < points).select(group, col).distinct()
    # the number of points does not grow with the data: a bounded broadcast
    limits = drawn.groupBy(group).agg(F.collect_list(col).alias("_limits"))
    below = F.size(F.filter("_limits", lambda limit: limit <= F.col(col)))
    return df.join(F.broadcast(limits), group, "left").select(*df.columns, F.greatest(below, F.lit(0)).alias(name))


def hour_bucket(ntz_col: str) -> Column:
    """Order-preserving bucket of a ``TIMESTAMP_NTZ`` with nulls last: hours since 1970, nulls at the top."""
    hours = F.timestamp_diff("HOUR", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), F.col(ntz_col))
    return F.coalesce(hours, F.lit(2**62)).cast("bigint")


def lag_within_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                      order_key: Column, carry_cols: Sequence[str], bucket: Column,
                      prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each carry column: its value on the row just before, within the group.

    ``order_cols`` are the window orderings (with null placement); ``order_key`` is one
    struct comparing the same way with plain ascending struct order, used to find the
    last row of each bucket.  ``bucket`` must be non-decreasing along the order and must
    not be null.  The first row of each group gets nulls.
    """
    d = df.withColumn(_B, bucket)
    w_in = Window.partitionBy(*group_cols, _B).orderBy(*order_cols)
    d = d.withColumn("_first_in_bucket", F.row_number().over(w_in) == 1)
    for c in carry_cols:
        d = d.withColumn(prefix + c, F.lag(c).over(w_in))
    last = (d.groupBy(*group_cols, _B)
            .agg(F.max_by(F.struct(*carry_cols), order_key).alias("_last")))
    w_b = Window.partitionBy(*group_cols).orderBy(_B)
    last = last.select(*group_cols, _B, F.lag("_last").over(w_b).alias("_prev_bucket_last"))
    d = d.join(last, [*group_cols, _B], "left")
    for c in carry_cols:
        d = d.withColumn(prefix + c, F.when(F.col("_first_in_bucket"), F.col("_prev_bucket_last")[c])
                         .otherwise(F.col(prefix + c)))
    return d.drop(_B, "_first_in_bucket", "_prev_bucket_last")


def rank_within_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                       bucket: Column, name: str = "rank") -> DataFrame:
    """SQL ``rank()`` within each group (ties share the lowest rank, the next one skips).

    Equal order values must fall in the same bucket, which holds for any bucket that is a
    function of the order value.
    """
    d = df.withColumn(_B, bucket)
    w_in = Window.partitionBy(*group_cols, _B).orderBy(*order_cols)
    d = d.withColumn("_rank_in_bucket", F.rank().over(w_in))
    sizes = d.groupBy(*group_cols, _B).agg(F.count(F.lit(1)).alias("_n"))
    w_b = Window.partitionBy(*group_cols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*group_cols, _B, F.coalesce(F.sum("_n").over(w_b), F.lit(0)).alias("_offset"))
    d = d.join(sizes, [*group_cols, _B], "left")
    return (d.withColumn(name, (F.col("_offset") + F.col("_rank_in_bucket")).cast("int"))
            .drop(_B, "_rank_in_bucket", "_offset"))


def running_within_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], bucket: Column,
                          running: dict[str, tuple[str, str]]) -> DataFrame:
    """Add running totals within each group: per new name, a (column, ``sum`` or ``max``) over the row and all before it.

    Rows of equal order must have the same bucket; among them the running order is arbitrary.
    """
    how = {"sum": F.sum, "max": F.max}
    d = df.withColumn(_B, bucket)
    w_in = Window.partitionBy(*group_cols, _B).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    totals = d.groupBy(*group_cols, _B).agg(*[how[h](c).alias(f"_t_{n}") for n, (c, h) in running.items()])
    w_b = Window.partitionBy(*group_cols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*group_cols, _B, *[how[h](f"_t_{n}").over(w_b).alias(f"_e_{n}")
                                              for n, (_, h) in running.items()])
    d = d.select("*", *[how[h](c).over(w_in).alias(n) for n, (c, h) in running.items()])
    d = d.join(before, [*group_cols, _B], "left")
    both = {n: F.greatest(n, f"_e_{n}") if h == "max" else F.coalesce(n, F.lit(0)) + F.coalesce(f"_e_{n}", F.lit(0))
            for n, (_, h) in running.items()}
    return d.select(*df.columns, *[c.alias(n) for n, c in both.items()])


def global_positions(df: DataFrame, order_cols: Sequence[Column], name: str = "position") -> DataFrame:
    """0-based position of every row in a total order, without a one-partition window.

    The rows are range-partitioned and sorted (Spark samples the keys, so partitions are
    balanced), positions inside a partition come from ``monotonically_increasing_id``,
    and the row counts of all earlier partitions are added.  The sorted rows are
    checkpointed to the shared folder first, so the counts and the positions are taken
    from the very same partitioning even when tasks are retried.
    """
    ordered = df.orderBy(*order_cols).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    ordered = reliable_checkpoint(ordered)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                          F.min("_mid").alias("_first_mid"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: its size is bounded by the partition count, not the data
    offsets = counts.select("_part", "_first_mid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    out = ordered.join(F.broadcast(offsets), "_part")
    return (out.withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first_mid"))
            .drop("_part", "_mid", "_first_mid", "_offset"))


def contiguous_fold(position: Column, total: Column, folds: int = 5) -> Column:
    """Fold of a 0-based position when ``total`` rows are cut into ``folds`` unshuffled blocks.

    The first ``total % folds`` blocks hold one extra row (12 rows -> 3, 3, 2, 2, 2).
    """
    q = F.floor(total / folds)
    r = total % folds
    big = (q + 1) * r
    return F.when(position < big, F.floor(position / (q + 1))) \
        .otherwise(r + F.floor((position - big) / F.greatest(q, F.lit(1)))).cast("int")
