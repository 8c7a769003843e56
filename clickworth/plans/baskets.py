"""Products bought in the same session, with confidence and lift, and carts left open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.functions.times import VALID_TS_SQL, valid_time
from clickworth.sources.events import EventTables


def products_bought_together(events: DataFrame, part_size: int = 256) -> DataFrame:
    """One row per pair of products that at least one session bought together.

    A basket is the set of distinct products on a session's rows of exact type ``buy``.  ``lift``
    compares the baskets holding both with what independent purchases would give.  The pairs of a
    large basket are formed in parts of about ``part_size`` products, so no task forms them all.
    """
    items = (events.where((F.col("event_type") == "buy") & F.col("user_session").isNotNull()
                          & F.col("product_id").isNotNull()).select("user_session", "product_id").distinct())
    sizes = items.groupBy("user_session").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / part_size).cast("int")
    sized = items.join(sizes, "user_session").withColumn("_parts", parts)
    one = sized.select("user_session", F.col("product_id").alias("product_a"),
                       F.pmod(F.hash("product_id"), "_parts").alias("_part"))
    other = sized.select("user_session", F.col("product_id").alias("product_b"),
                         F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    pairs = (one.join(other, ["user_session", "_part"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_both")))
    held = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_held"))
    baskets = items.agg(F.count_distinct("user_session").cast("double")).scalar()
    both, a, b = F.col("baskets_both"), F.col("baskets_a"), F.col("baskets_b")
    return (pairs.join(held.select(F.col("product_id").alias("product_a"), F.col("_held").alias("baskets_a")), "product_a")
            .join(held.select(F.col("product_id").alias("product_b"), F.col("_held").alias("baskets_b")), "product_b")
            .select("product_a", "product_b", "baskets_a", "baskets_b", "baskets_both",
                    (both / a).alias("confidence_ab"), (both / b).alias("confidence_ba"),
                    (both * baskets / (a.cast("double") * b)).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT user_session AS s, product_id AS p FROM train_events
           WHERE event_type = 'buy' AND user_session IS NOT NULL AND product_id IS NOT NULL),
h AS (SELECT p, count(*) AS n FROM i GROUP BY p),
b AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS baskets_both
      FROM i x JOIN i y ON x.s = y.s AND x.p < y.p GROUP BY 1, 2)
SELECT product_a, product_b, ha.n AS baskets_a, hb.n AS baskets_b, baskets_both,
       baskets_both / ha.n AS confidence_ab, baskets_both / hb.n AS confidence_ba,
       baskets_both * (SELECT count(DISTINCT s) FROM i) / (ha.n * hb.n) AS lift
FROM b JOIN h ha ON ha.p = product_a JOIN h hb ON hb.p = product_b"""


def products_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in the same training session, with confidence and lift."""
    return products_bought_together(EventTables(data_dir).train(spark))


def open_carts(events: DataFrame) -> DataFrame:
    """Products that lie in each user's cart after the last event, with the time each was last added.

    A cart belongs to the user, whatever the session.  Taking a product out or buying it empties its place,
    in the same second too.  Rows without a user or a valid time are left out.
    """
    timed = events.select("user_id", "product_id", "event_type", valid_time("event_time").alias("ts")) \
        .where("user_id is not null and ts is not null")

    def latest(*types: str):
        return F.max(F.when(F.col("event_type").isin(*types), F.col("ts")))

    carts = (timed.where("product_id is not null").groupBy("user_id", "product_id")
             .agg(latest("add_to_cart").alias("added_at"), latest("remove_from_cart", "buy").alias("gone_at"))
             .where("added_at is not null and (gone_at is null or gone_at < added_at)"))
    seen = timed.groupBy("user_id").agg(F.max("ts").alias("last_seen"))
    return carts.join(seen, "user_id").select("user_id", "product_id", "added_at", "last_seen")


OPEN_CARTS_SQL = f"""
WITH e AS (SELECT *, {VALID_TS_SQL} AS ts FROM (SELECT event_time, event_type, product_id, user_id FROM train_events
           UNION ALL SELECT event_time, event_type, product_id, user_id FROM test_events)),
a AS (SELECT user_id, product_id, max(ts) AS added_at FROM e
      WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT user_id, product_id, added_at, (SELECT max(ts) FROM e WHERE e.user_id = a.user_id) AS last_seen FROM a
WHERE NOT EXISTS (FROM e WHERE e.user_id = a.user_id AND e.product_id = a.product_id AND e.ts >= a.added_at
                  AND e.event_type IN ('remove_from_cart', 'buy'))"""


def open_carts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What still lies in each user's cart at the end of both logs."""
    t = EventTables(data_dir)
    return open_carts(t.train(spark).unionByName(t.test(spark), allowMissingColumns=True))
