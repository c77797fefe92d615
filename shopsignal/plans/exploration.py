"""Exploration and segmentation jobs over purchases and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal import schemas
from shopsignal.operators import profiling
from shopsignal.operators.joins import enrich
from shopsignal.operators.cleaning import clean_purchases
from shopsignal.operators.statistics import exact_medians
from shopsignal.plans.features import (
    CUSTOMER_FEATURES_SQL,
    EXPORT_AS_OF,
    features_for,
    labelled_features,
)
from shopsignal.session import materialize
from shopsignal.sources import tables

#: Countries of the payment-mix report.
PAYMENT_MIX_COUNTRIES = ("Ghana", "South Africa")

#: Inactivity marks (days) of the re-engagement stages.
REENGAGEMENT_MARKS = (21, 45, 60)


def payment_counts(purchases: DataFrame, shoppers: DataFrame, countries=PAYMENT_MIX_COUNTRIES) -> DataFrame:
    """Purchases per (buyer country, payment method) for shoppers in ``countries``.

    Purchases are first counted per (customer, method) so the join carries
    one row per pair instead of every purchase: a reseller holding a third
    of all rows costs a handful of rows in the join shuffle.
    """
    per_customer = (
        purchases.where(F.col("payment_method").isNotNull())
        .groupBy("customer_id", "payment_method")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    buyers = shoppers.where(F.col("country").isin(*countries)).select("customer_id", "country")
    return (
        per_customer.join(buyers, "customer_id")
        .groupBy("country", "payment_method")
        .agg(F.sum("n").cast("long").alias("purchases"))
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchases per buyer country and payment method, for Ghana and South Africa."""
    return payment_counts(clean_purchases(tables.purchases(spark, data_dir)), tables.shoppers(spark, data_dir))


def payment_mix_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`payment_mix` over raw purchases: copies and invalid quantities count."""
    return payment_counts(tables.purchases(spark, data_dir), tables.shoppers(spark, data_dir))


def transactions_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw purchase row of a known shopper with that shopper's country.

    Every row is kept, so nothing can be pre-aggregated; customers holding a
    large share of purchases are joined through a broadcast of just their
    shopper rows so no single task receives their purchases.
    """
    buyers = tables.shoppers(spark, data_dir).select("customer_id", "country")
    return enrich(tables.purchases(spark, data_dir), buyers, "customer_id").select(
        *schemas.PURCHASES.fieldNames(), "country"
    )


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers, churned shoppers and their share."""
    return labelled_features(spark, data_dir).agg(
        F.count(F.lit(1)).alias("shoppers"),
        F.sum("is_churned").cast("long").alias("churned"),
    ).select("shoppers", "churned", (F.col("churned") / F.col("shoppers")).cast("double").alias("churn_rate"))


def churn_rate_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per membership tier (a null tier is its own row)."""
    return (
        labelled_features(spark, data_dir)
        .groupBy("membership_tier")
        .agg(F.count(F.lit(1)).alias("shoppers"), F.sum("is_churned").cast("long").alias("churned"))
        .select("membership_tier", "shoppers", "churned", (F.col("churned") / F.col("shoppers")).cast("double").alias("churn_rate"))
    )


#: Numeric feature columns correlated with the label, recency included.
CORRELATED_COLUMNS = schemas.NUMERIC_INPUTS[:-1] + ["recency_days", "customer_tenure_days"]


def churn_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each numeric feature with the churn label (pairwise complete)."""
    return profiling.target_correlations(labelled_features(spark, data_dir), "is_churned", CORRELATED_COLUMNS)


def customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers per non-null country, ranked by count then name.

    The rank window runs over the already aggregated table (one row per
    country), not over shoppers.
    """
    counts = profiling.value_counts(tables.shoppers(spark, data_dir), "country", "shoppers")
    order = Window.orderBy(F.col("shoppers").desc(), F.col("country").asc())
    return counts.select("country", F.col("shoppers").cast("long"), F.row_number().over(order).cast("int").alias("rank"))


def stage_of(recency: str = "recency_days", last_purchase: str = "last_purchase_date", marks=REENGAGEMENT_MARKS):
    """Last inactivity mark passed: active, day_<m> for each mark, past_<last mark>."""
    first, second, last = marks
    r = F.col(recency)
    return (
        F.when(F.col(last_purchase).isNull(), "never_purchased")
        .when(r < first, "active")
        .when(r < second, f"day_{first}")
        .when(r <= last, f"day_{second}")
        .otherwise(f"past_{last}")
    )


def reengagement_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's re-engagement stage from recency (tenure ignored)."""
    return features_for(spark, data_dir).select("customer_id", "recency_days", stage_of().alias("stage"))


def upgrade_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze shoppers browsing longer than the median shopper while buying less often.

    Cut-offs are exact medians over all shoppers, so the feature table is
    checkpointed once and read by both the median passes and the filter.
    """
    features = materialize(features_for(spark, data_dir).select("customer_id", "membership_tier", "avg_session_duration", "purchase_frequency"))
    med = exact_medians(features, ["avg_session_duration", "purchase_frequency"])
    if med["avg_session_duration"] is None or med["purchase_frequency"] is None:
        return features.where(F.lit(False)).select("customer_id", "avg_session_duration", "purchase_frequency")
    return features.where(
        (F.col("membership_tier") == "Bronze")
        & (F.col("avg_session_duration") > F.lit(med["avg_session_duration"]))
        & (F.col("purchase_frequency") < F.lit(med["purchase_frequency"]))
    ).select("customer_id", "avg_session_duration", "purchase_frequency")


def never_purchased_shoppers(spark: SparkSession, data_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    """Shoppers without any clean purchase, with tenure for a first-order campaign."""
    buyers = clean_purchases(tables.purchases(spark, data_dir)).select("customer_id").distinct()
    return (
        tables.shoppers(spark, data_dir)
        .join(buyers, "customer_id", "left_anti")
        .select(
            "customer_id",
            "signup_date",
            "membership_tier",
            F.datediff(F.to_date(F.lit(as_of)), F.col("signup_date")).cast("long").alias("tenure_days"),
        )
    )


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchases, units, revenue and returns per calendar month and category."""
    return (
        clean_purchases(tables.purchases(spark, data_dir))
        .groupBy(F.trunc(F.to_date("transaction_date"), "month").alias("month"), "product_category")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum(F.col("quantity").cast("long")).alias("units"),
            F.sum("total_amount").cast("decimal(14,2)").alias("revenue"),
            F.count_if(F.col("is_returned")).alias("returned"),
        )
    )


def column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model role of each feature-table column, derived from its Spark type."""
    from pyspark.sql import types as T

    features = features_for(spark, data_dir)
    rows = []
    for pos, field in enumerate(features.schema.fields):
        if isinstance(field.dataType, T.NumericType):
            kind = "numeric"
        elif isinstance(field.dataType, T.StringType):
            kind = "categorical"
        else:
            kind = "other"
        role = "excluded" if field.name in schemas.EXCLUDED_FROM_MODEL else "input"
        rows.append((field.name, kind, role, pos))
    return spark.createDataFrame(rows, "column_name string, kind string, role string, position int")


def approx_distinct_buyers_by_country(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers (clean purchases) per shopper country, from HyperLogLog sketches."""
    buyers = clean_purchases(tables.purchases(spark, data_dir)).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    shoppers = tables.shoppers(spark, data_dir).select("customer_id", "country")
    return (
        buyers.join(shoppers, "customer_id")
        .groupBy("country")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_buyers"))
    )


def approx_median_age(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median age (rank error at most n / accuracy) and the count of known ages."""
    return tables.shoppers(spark, data_dir).agg(
        F.percentile_approx("age", 0.5, accuracy).cast("double").alias("approx_median_age"),
        F.count("age").alias("non_null_ages"),
    )


#: Quantiles reported per device type.
DURATION_QUANTILES = (0.25, 0.5, 0.75, 0.95)


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate duration quartiles and 95th percentile per device type (mergeable sketches)."""
    qs = list(DURATION_QUANTILES)
    agg = (
        tables.browse_sessions(spark, data_dir)
        .where(F.col("duration_minutes").isNotNull() & F.col("device_type").isNotNull())
        .groupBy("device_type")
        .agg(
            F.percentile_approx("duration_minutes", F.array(*[F.lit(q) for q in qs]), accuracy).alias("values"),
            F.count(F.lit(1)).alias("sessions"),
        )
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))
    return agg.select("device_type", F.explode(pairs).alias("p"), "sessions").select(
        "device_type", F.col("p.q").cast("double").alias("q"), F.col("p.value").cast("double").alias("value"), "sessions"
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over views named after the tables; the tests
# run it in DuckDB as an independent check of the job above.

PAYMENT_MIX_SQL = """
SELECT s.country, p.payment_method, count(*) AS purchases
FROM (SELECT * FROM (SELECT DISTINCT * FROM purchases) WHERE quantity > 0) p
JOIN shoppers s ON p.customer_id = s.customer_id
WHERE s.country IN ('Ghana', 'South Africa') AND p.payment_method IS NOT NULL
GROUP BY s.country, p.payment_method
"""

PAYMENT_MIX_RAW_SQL = """
SELECT s.country, p.payment_method, count(*) AS purchases
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
WHERE s.country IN ('Ghana', 'South Africa') AND p.payment_method IS NOT NULL
GROUP BY s.country, p.payment_method
"""

TRANSACTIONS_WITH_COUNTRY_SQL = """
SELECT p.*, s.country FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
"""

CHURN_RATE_SQL = f"""
SELECT count(*) AS shoppers, sum(is_churned)::BIGINT AS churned, avg(is_churned)::DOUBLE AS churn_rate
FROM (SELECT CASE WHEN recency_days > 60 AND customer_tenure_days > 60 THEN 1 ELSE 0 END AS is_churned
      FROM ({CUSTOMER_FEATURES_SQL}) f) l
"""

CHURN_RATE_BY_TIER_SQL = f"""
SELECT membership_tier, count(*) AS shoppers, sum(is_churned)::BIGINT AS churned,
       (sum(is_churned) / count(*))::DOUBLE AS churn_rate
FROM (SELECT membership_tier,
             CASE WHEN recency_days > 60 AND customer_tenure_days > 60 THEN 1 ELSE 0 END AS is_churned
      FROM ({CUSTOMER_FEATURES_SQL}) f) l
GROUP BY membership_tier
"""

CUSTOMERS_PER_COUNTRY_SQL = """
SELECT country, count(*) AS shoppers,
       CAST(row_number() OVER (ORDER BY count(*) DESC, country ASC) AS INTEGER) AS rank
FROM shoppers WHERE country IS NOT NULL GROUP BY country
"""

REENGAGEMENT_STAGE_SQL = f"""
SELECT customer_id, recency_days,
       CASE WHEN last_purchase_date IS NULL THEN 'never_purchased'
            WHEN recency_days < 21 THEN 'active'
            WHEN recency_days < 45 THEN 'day_21'
            WHEN recency_days <= 60 THEN 'day_45'
            ELSE 'past_60' END AS stage
FROM ({CUSTOMER_FEATURES_SQL}) f
"""

UPGRADE_CANDIDATES_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL})
SELECT customer_id, avg_session_duration, purchase_frequency FROM f
WHERE membership_tier = 'Bronze'
  AND avg_session_duration > (SELECT median(avg_session_duration) FROM f)
  AND purchase_frequency < (SELECT median(purchase_frequency) FROM f)
"""

NEVER_PURCHASED_SHOPPERS_SQL = """
SELECT customer_id, signup_date, membership_tier, CAST(DATE '2026-06-01' - signup_date AS BIGINT) AS tenure_days
FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = s.customer_id AND p.quantity > 0)
"""

MONTHLY_SALES_TREND_SQL = """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, product_category,
       count(*) AS purchases, sum(quantity)::BIGINT AS units, CAST(sum(total_amount) AS DECIMAL(14,2)) AS revenue,
       count(*) FILTER (WHERE is_returned) AS returned
FROM (SELECT * FROM (SELECT DISTINCT * FROM purchases) WHERE quantity > 0)
GROUP BY ALL
"""

CHURN_TARGET_CORRELATIONS_SQL = f"""
WITH l AS (
    SELECT *, CASE WHEN recency_days > 60 AND customer_tenure_days > 60 THEN 1 ELSE 0 END AS is_churned
    FROM ({CUSTOMER_FEATURES_SQL}) f
), a AS (
        SELECT
               CASE WHEN var_pop(age) > 0 AND var_pop(is_churned) FILTER (WHERE age IS NOT NULL) > 0
                    THEN corr(age, is_churned) END AS age,
               CASE WHEN var_pop(purchase_frequency) > 0 AND var_pop(is_churned) FILTER (WHERE purchase_frequency IS NOT NULL) > 0
                    THEN corr(purchase_frequency, is_churned) END AS purchase_frequency,
               CASE WHEN var_pop(total_spent) > 0 AND var_pop(is_churned) FILTER (WHERE total_spent IS NOT NULL) > 0
                    THEN corr(total_spent, is_churned) END AS total_spent,
               CASE WHEN var_pop(avg_order_value) > 0 AND var_pop(is_churned) FILTER (WHERE avg_order_value IS NOT NULL) > 0
                    THEN corr(avg_order_value, is_churned) END AS avg_order_value,
               CASE WHEN var_pop(total_returns) > 0 AND var_pop(is_churned) FILTER (WHERE total_returns IS NOT NULL) > 0
                    THEN corr(total_returns, is_churned) END AS total_returns,
               CASE WHEN var_pop(unique_categories) > 0 AND var_pop(is_churned) FILTER (WHERE unique_categories IS NOT NULL) > 0
                    THEN corr(unique_categories, is_churned) END AS unique_categories,
               CASE WHEN var_pop(return_rate) > 0 AND var_pop(is_churned) FILTER (WHERE return_rate IS NOT NULL) > 0
                    THEN corr(return_rate, is_churned) END AS return_rate,
               CASE WHEN var_pop(avg_session_duration) > 0 AND var_pop(is_churned) FILTER (WHERE avg_session_duration IS NOT NULL) > 0
                    THEN corr(avg_session_duration, is_churned) END AS avg_session_duration,
               CASE WHEN var_pop(avg_pages_per_session) > 0 AND var_pop(is_churned) FILTER (WHERE avg_pages_per_session IS NOT NULL) > 0
                    THEN corr(avg_pages_per_session, is_churned) END AS avg_pages_per_session,
               CASE WHEN var_pop(total_sessions) > 0 AND var_pop(is_churned) FILTER (WHERE total_sessions IS NOT NULL) > 0
                    THEN corr(total_sessions, is_churned) END AS total_sessions,
               CASE WHEN var_pop(bounce_rate) > 0 AND var_pop(is_churned) FILTER (WHERE bounce_rate IS NOT NULL) > 0
                    THEN corr(bounce_rate, is_churned) END AS bounce_rate,
               CASE WHEN var_pop(recency_days) > 0 AND var_pop(is_churned) FILTER (WHERE recency_days IS NOT NULL) > 0
                    THEN corr(recency_days, is_churned) END AS recency_days,
               CASE WHEN var_pop(customer_tenure_days) > 0 AND var_pop(is_churned) FILTER (WHERE customer_tenure_days IS NOT NULL) > 0
                    THEN corr(customer_tenure_days, is_churned) END AS customer_tenure_days
        FROM l
)
SELECT 'age' AS feature, age::DOUBLE AS correlation FROM a
UNION ALL SELECT 'purchase_frequency' AS feature, purchase_frequency::DOUBLE AS correlation FROM a
UNION ALL SELECT 'total_spent' AS feature, total_spent::DOUBLE AS correlation FROM a
UNION ALL SELECT 'avg_order_value' AS feature, avg_order_value::DOUBLE AS correlation FROM a
UNION ALL SELECT 'total_returns' AS feature, total_returns::DOUBLE AS correlation FROM a
UNION ALL SELECT 'unique_categories' AS feature, unique_categories::DOUBLE AS correlation FROM a
UNION ALL SELECT 'return_rate' AS feature, return_rate::DOUBLE AS correlation FROM a
UNION ALL SELECT 'avg_session_duration' AS feature, avg_session_duration::DOUBLE AS correlation FROM a
UNION ALL SELECT 'avg_pages_per_session' AS feature, avg_pages_per_session::DOUBLE AS correlation FROM a
UNION ALL SELECT 'total_sessions' AS feature, total_sessions::DOUBLE AS correlation FROM a
UNION ALL SELECT 'bounce_rate' AS feature, bounce_rate::DOUBLE AS correlation FROM a
UNION ALL SELECT 'recency_days' AS feature, recency_days::DOUBLE AS correlation FROM a
UNION ALL SELECT 'customer_tenure_days' AS feature, customer_tenure_days::DOUBLE AS correlation FROM a
"""
