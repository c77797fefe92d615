"""Customer value segments and the product interaction funnel.

- ``customer_value_segments`` scores every buyer 1-5 on recency, frequency
  and spend against exact quintile cut points of all buyers, and names the
  usual recency/frequency segments used to target campaigns.
- ``product_funnel`` follows each product from views to carts, wishlists,
  reviews and clean purchases, with conversion rates between the steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators.cleaning import clean_purchases
from shopsignal.operators.statistics import exact_quantiles
from shopsignal.plans.features import features_for
from shopsignal.session import materialize
from shopsignal.sources import tables

#: Quintile cut points of the value scores.
SCORE_CUTS = (0.2, 0.4, 0.6, 0.8)

#: Segment rules, first match wins: (segment name, condition on the scores).
SEGMENT_RULES = (
    ("champions", "r_score >= 4 AND f_score >= 4"),
    ("loyal", "f_score >= 4"),
    ("new", "r_score >= 4 AND f_score <= 2"),
    ("at_risk", "r_score <= 2 AND f_score >= 3"),
    ("hibernating", "r_score <= 2"),
)


def _score(value: Column, cuts: list[float | None], higher_is_better: bool = True) -> Column:
    """1 plus the number of cut points the value beats (strictly)."""
    beats = [(value > F.lit(c)) if higher_is_better else (value < F.lit(c)) for c in cuts if c is not None]
    total = F.lit(1)
    for b in beats:
        total = total + b.cast("int")
    return total.cast("int")


def value_segments(features: DataFrame) -> DataFrame:
    """Recency, frequency and spend scores (1-5) and a segment per shopper.

    Cut points are exact quintiles over shoppers with a purchase; shoppers
    without one get null scores and the segment ``never_purchased``.
    """
    data = materialize(
        features.select("customer_id", "last_purchase_date", "recency_days", "purchase_frequency", "total_spent"),
        "value_segments",
    )
    buyers = data.where(F.col("last_purchase_date").isNotNull())
    cuts = exact_quantiles(buyers, ["recency_days", "purchase_frequency", "total_spent"], SCORE_CUTS)
    bought = F.col("last_purchase_date").isNotNull()
    scored = data.select(
        "customer_id",
        "recency_days",
        "purchase_frequency",
        "total_spent",
        F.when(bought, _score(F.col("recency_days"), cuts["recency_days"], higher_is_better=False)).alias("r_score"),
        F.when(bought, _score(F.col("purchase_frequency"), cuts["purchase_frequency"])).alias("f_score"),
        F.when(bought, _score(F.col("total_spent"), cuts["total_spent"])).alias("m_score"),
    )
    segment = F.when(~F.col("r_score").isNotNull(), F.lit("never_purchased"))
    for name, rule in SEGMENT_RULES:
        segment = segment.when(F.expr(rule), F.lit(name))
    return scored.withColumn("segment", segment.otherwise(F.lit("potential")))


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value scores and segment of every shopper, from the feature table."""
    return value_segments(features_for(spark, data_dir))


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, (F.col(num) / F.col(den)).cast("double"))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: views, carts, wishlists, reviews, mean rating, clean purchases, units, revenue, conversions.

    Interactions and purchases are each aggregated per product first (partial
    aggregation absorbs hot products), then the small per-product tables are
    joined with the catalog. Products outside the catalog are kept with
    ``in_catalog`` false.
    """
    kind = F.col("interaction_type")
    interactions = (
        tables.product_interactions(spark, data_dir)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_if(kind == "view").alias("views"),
            F.count_if(kind == "add_to_cart").alias("carts"),
            F.count_if(kind == "add_to_wishlist").alias("wishlists"),
            F.count_if(kind == "review").alias("reviews"),
            F.avg(F.when(kind == "review", F.col("rating"))).alias("avg_rating"),
        )
    )
    bought = (
        clean_purchases(tables.purchases(spark, data_dir))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum(F.col("quantity").cast("long")).alias("units"),
            F.sum("total_amount").cast("decimal(18,2)").alias("revenue"),
        )
    )
    catalog = tables.product_catalog(spark, data_dir).select(
        "product_id", "product_category", "product_name", F.lit(True).alias("in_catalog")
    ).dropDuplicates(["product_id"])
    joined = catalog.join(interactions, "product_id", "full").join(bought, "product_id", "full")
    counts = ["views", "carts", "wishlists", "reviews", "purchases", "units"]
    filled = joined.select(
        "product_id",
        "product_category",
        "product_name",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts[:4]],
        "avg_rating",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts[4:]],
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(18,2)")).alias("revenue"),
    )
    return filled.select(
        "*",
        _ratio("carts", "views").alias("view_to_cart"),
        _ratio("purchases", "carts").alias("cart_to_purchase"),
        _ratio("purchases", "views").alias("view_to_purchase"),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over views named after the tables; the tests
# run it in DuckDB as an independent check of the job above.

PRODUCT_FUNNEL_SQL = """
WITH i AS (
    SELECT product_id,
           count(*) FILTER (WHERE interaction_type = 'view') AS views,
           count(*) FILTER (WHERE interaction_type = 'add_to_cart') AS carts,
           count(*) FILTER (WHERE interaction_type = 'add_to_wishlist') AS wishlists,
           count(*) FILTER (WHERE interaction_type = 'review') AS reviews,
           avg(CASE WHEN interaction_type = 'review' THEN rating END) AS avg_rating
    FROM product_interactions WHERE product_id IS NOT NULL GROUP BY product_id
), b AS (
    SELECT product_id, count(*) AS purchases, sum(quantity)::BIGINT AS units,
           CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
    FROM (SELECT * FROM (SELECT DISTINCT * FROM purchases) WHERE quantity > 0)
    WHERE product_id IS NOT NULL GROUP BY product_id
), c AS (
    SELECT product_id, any_value(product_category) AS product_category, any_value(product_name) AS product_name
    FROM product_catalog GROUP BY product_id
), ids AS (
    SELECT product_id FROM c UNION SELECT product_id FROM i UNION SELECT product_id FROM b
)
SELECT ids.product_id, c.product_category, c.product_name, c.product_id IS NOT NULL AS in_catalog,
       coalesce(views, 0) AS views, coalesce(carts, 0) AS carts, coalesce(wishlists, 0) AS wishlists,
       coalesce(reviews, 0) AS reviews, avg_rating, coalesce(purchases, 0) AS purchases,
       coalesce(units, 0) AS units, coalesce(revenue, 0)::DECIMAL(18,2) AS revenue,
       CASE WHEN coalesce(views, 0) > 0 THEN coalesce(carts, 0) / views END AS view_to_cart,
       CASE WHEN coalesce(carts, 0) > 0 THEN coalesce(purchases, 0) / carts END AS cart_to_purchase,
       CASE WHEN coalesce(views, 0) > 0 THEN coalesce(purchases, 0) / views END AS view_to_purchase
FROM ids LEFT JOIN c USING (product_id) LEFT JOIN i USING (product_id) LEFT JOIN b USING (product_id)
"""
