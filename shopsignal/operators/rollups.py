"""Per-shopper roll-ups of purchases and browsing sessions.

Each roll-up is built in two mergeable steps:

1. *partials*: sums, counts and maxima per (customer, category) for
   purchases and per customer for sessions. Partials from different batches
   or micro-batches merge by summing (and taking maxima), which is what the
   incremental and streaming jobs rely on.
2. *finalize*: one row per customer with rounded means and rates.

Spark aggregates partially inside every map task before each shuffle, so an
account holding a third of all rows (a reseller, a store kiosk) costs one
pre-aggregated row per task rather than a third of the data in one reducer.

Means and rates are rounded exactly: sums are kept as whole cents (or whole
page counts) in ``long`` and divided with integer arithmetic, so the result
does not depend on float summation order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.expressions import HALF_EVEN, rate, rounded_mean, scaled_long

def purchase_partials(clean: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per (customer, category): latest date, rows, cents, non-null amounts, returns."""
    return clean.groupBy(key, "product_category").agg(
        F.max("transaction_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(scaled_long("total_amount", 2)).alias("cents"),
        F.count("total_amount").alias("amounts"),
        F.count_if(F.col("is_returned")).alias("returns"),
    )


def merge_partials(partials: DataFrame, keys: list[str], spec: dict) -> DataFrame:
    """Merge partial aggregates that share ``keys`` (e.g. from two batches).

    ``spec`` maps each partial column to its merge function, such as
    ``F.sum`` for counts and sums or ``F.max`` for latest dates.
    """
    return partials.groupBy(*keys).agg(*[fn(c).alias(c) for c, fn in spec.items()])


def finalize_purchases(partials: DataFrame, key: str = "customer_id", rounding: str = HALF_EVEN, amount_sum_default: float | None = 0.0) -> DataFrame:
    """One row per buyer from purchase partials; categories are the non-null category keys."""
    agg = partials.groupBy(key).agg(
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.sum("rows").cast("long").alias("purchase_frequency"),
        F.sum("cents").alias("_cents"),
        F.sum("amounts").alias("_amounts"),
        F.sum("returns").cast("long").alias("total_returns"),
        F.count("product_category").alias("unique_categories"),
    )
    spent = (F.col("_cents") / F.lit(100)).cast("double")
    if amount_sum_default is not None:
        spent = F.coalesce(spent, F.lit(float(amount_sum_default)))
    return agg.select(
        key,
        "last_purchase_date",
        "purchase_frequency",
        spent.alias("total_spent"),
        rounded_mean("_cents", "_amounts", 2, rounding).alias("avg_order_value"),
        "total_returns",
        "unique_categories",
        rate("total_returns", "purchase_frequency", 4, rounding).alias("return_rate"),
    )


def purchase_features(clean: DataFrame, key: str = "customer_id", rounding: str = HALF_EVEN, amount_sum_default: float | None = 0.0) -> DataFrame:
    """One row per buyer: last purchase, frequency, spend, average order, returns, categories, return rate.

    ``clean`` is a cleaned purchase table. Spend includes returned purchases.
    ``avg_order_value`` is null for a buyer with no known amount, and
    ``total_spent`` is then ``amount_sum_default`` (0, as a sum over nothing).
    """
    return finalize_purchases(purchase_partials(clean, key), key, rounding, amount_sum_default)


def session_partials(sessions: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per visitor: duration cents and count, pages and count, sessions, bounces."""
    return sessions.groupBy(key).agg(
        F.sum(scaled_long("duration_minutes", 2)).alias("dur_cents"),
        F.count("duration_minutes").alias("durs"),
        F.sum(F.col("pages_viewed").cast("long")).alias("pages"),
        F.count("pages_viewed").alias("page_rows"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("bounced")).alias("bounced"),
    )


def finalize_sessions(partials: DataFrame, key: str = "customer_id", rounding: str = HALF_EVEN) -> DataFrame:
    """One row per visitor from (already merged) session partials."""
    return partials.select(
        key,
        rounded_mean("dur_cents", "durs", 2, rounding).alias("avg_session_duration"),
        rounded_mean(F.col("pages") * F.lit(100), "page_rows", 2, rounding).alias("avg_pages_per_session"),
        F.col("sessions").cast("long").alias("total_sessions"),
        F.col("bounced").cast("long").alias("bounced_sessions"),
        rate("bounced", "sessions", 4, rounding).alias("bounce_rate"),
    )


def session_features(sessions: DataFrame, key: str = "customer_id", rounding: str = HALF_EVEN) -> DataFrame:
    """One row per visitor: mean duration and pages, session count, bounces and bounce rate.

    Sessions are used as stored (no cleaning). Means ignore nulls and are
    null when a visitor has no value.
    """
    return finalize_sessions(session_partials(sessions, key), key, rounding)
