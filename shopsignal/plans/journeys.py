"""What shoppers do before they buy: frequent paths and shopping phases."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.operators.cleaning import dedup
from shopsignal.session import materialize
from shopsignal.sources import tables

#: Share of shoppers that must follow a path.
LEAST_SHARE = 0.2

#: Days without an interaction that end a visit.
QUIET_DAYS = 7

#: More steps than any path has.
ANY_LENGTH = 2**31 - 1

#: Steps after one path that a single task may hold; more are searched by all tasks together.
LOCAL_STEPS = 1_000_000


def shopper_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``customer_id``, ``date`` and ``step`` (such as ``view:Books``) of all interactions and purchases."""
    done = tables.product_interactions(spark, data_dir).select("customer_id", "product_id", F.col("interaction_type").alias("kind"), F.col("interaction_date").alias("date"))
    bought = tables.purchases(spark, data_dir).where("quantity > 0").select("customer_id", "product_id", F.lit("purchase").alias("kind"), F.col("transaction_date").alias("date"))
    catalog = tables.product_catalog(spark, data_dir).select("product_id", "product_category")
    steps = done.union(bought).join(catalog, "product_id").select("customer_id", "date", F.concat("kind", F.lit(":"), "product_category").alias("step"))
    return steps.where("customer_id is not null and date is not null and step is not null").distinct()


def frequent_paths(steps: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Every list of steps that at least ``least_share`` of the shoppers take in this order: ``pattern``, ``length``, ``support``, ``share``.

    Other steps may lie between; steps of the same date never follow each other. One shopper's steps
    are held together, at most one of each kind per date. A task holds at most LOCAL_STEPS steps of
    several shoppers at once, however many shoppers there are.
    """
    days = steps.groupBy("customer_id", "date").agg(F.collect_set("step").alias("steps"))
    paths = days.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("date", "steps"))).alias("days"))
    paths = materialize(paths.select(F.col("days.steps").alias("sequence")), "shopper-paths")
    shoppers = paths.count()
    miner = PrefixSpan(minSupport=least_share * (1 - 1e-9), maxPatternLength=ANY_LENGTH, maxLocalProjDBSize=LOCAL_STEPS)
    found = miner.findFrequentSequentialPatterns(paths)
    single = found.where(F.forall("sequence", lambda together: F.size(together) == 1)).select(F.flatten("sequence").alias("steps"), F.col("freq").alias("support"))
    share = F.col("support") / F.lit(max(shoppers, 1))
    return single.where(share >= least_share).select(F.array_join("steps", " > ").alias("pattern"), F.size("steps").alias("length"), "support", share.alias("share"))


def journey_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths of views, carts, wishlists, reviews and purchases that at least a fifth of all active shoppers follow."""
    return frequent_paths(shopper_steps(spark, data_dir))


def interaction_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's interactions as visits that end with a quiet week, and whether one led to a purchase.

    Visits are cut on distinct dates only, and purchases are matched by shopper and product, so an
    account with very many events adds few rows to any one task.
    """
    events = dedup(tables.product_interactions(spark, data_dir)).groupBy("customer_id", "product_id", "interaction_date").agg(F.count("*").alias("events"))
    events = materialize(events, "interaction-dates")
    quiet = F.expr(f"interval {QUIET_DAYS} days")
    order = Window.partitionBy("customer_id").orderBy("interaction_date")
    dates = events.select("customer_id", "interaction_date").distinct().withColumn("before", F.lag("interaction_date").over(order))
    opens = F.when(F.col("before").isNull() | (F.col("interaction_date") >= F.col("before") + quiet), F.col("interaction_date"))
    dates = dates.select("customer_id", "interaction_date", F.last(opens, ignorenulls=True).over(order).alias("visit_start"))
    dates = dates.withColumn("visit_end", F.max("interaction_date").over(Window.partitionBy("customer_id", "visit_start")))
    visits = events.join(dates, ["customer_id", "interaction_date"]).groupBy("customer_id", "visit_start", "visit_end", "product_id").agg(F.sum("events").alias("events"))
    bought = tables.purchases(spark, data_dir).where("quantity > 0").select("customer_id", "product_id", "transaction_date").distinct()
    in_time = (F.col("transaction_date") >= F.col("visit_start")) & (F.col("transaction_date") < F.col("visit_end") + quiet)
    visit = ["customer_id", "visit_start", "visit_end"]
    seen = visits.join(bought, ["customer_id", "product_id"], "left").groupBy(*visit, "product_id").agg(F.first("events").alias("events"), F.bool_or(in_time).alias("bought"))
    return seen.groupBy(*visit).agg(
        F.sum("events").alias("events"), F.count("product_id").alias("products"), F.coalesce(F.bool_or("bought"), F.lit(False)).alias("bought")
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over views named after the tables.

INTERACTION_VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM product_interactions),
o AS (
    SELECT *, coalesce(interaction_date - lag(interaction_date) OVER w >= INTERVAL 7 DAY, true) AS opens
    FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY interaction_date)
), n AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY customer_id ORDER BY interaction_date) AS visit FROM o),
v AS (
    SELECT customer_id, min(interaction_date) AS visit_start, max(interaction_date) AS visit_end, count(*) AS events,
           count(DISTINCT product_id) AS products, list(DISTINCT product_id) AS seen
    FROM n GROUP BY customer_id, visit
)
SELECT customer_id, visit_start, visit_end, events, products, EXISTS (
    SELECT 1 FROM purchases p WHERE p.customer_id = v.customer_id AND p.quantity > 0 AND list_contains(v.seen, p.product_id)
    AND p.transaction_date >= v.visit_start AND p.transaction_date < v.visit_end + INTERVAL 7 DAY
) AS bought
FROM v
"""
