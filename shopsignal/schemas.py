"""Declared schemas of the shop tables and of the derived feature table.

Jobs read their inputs with these schemas instead of inferring types, so a
changed export fails loudly rather than silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHOPPERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("membership_tier", T.StringType()),
        T.StructField("preferred_device", T.StringType()),
        T.StructField("referral_source", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(14, 2)),
        T.StructField("total_amount", T.DecimalType(14, 2)),
        T.StructField("payment_method", T.StringType()),
        T.StructField("discount_percent", T.DoubleType()),
        T.StructField("is_returned", T.BooleanType()),
    ]
)

BROWSE_SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("session_date", T.TimestampNTZType()),
        T.StructField("duration_minutes", T.DoubleType()),
        T.StructField("pages_viewed", T.IntegerType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("bounced", T.BooleanType()),
    ]
)

PRODUCT_INTERACTIONS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("interaction_type", T.StringType()),
        T.StructField("interaction_date", T.TimestampNTZType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("base_price", T.IntegerType()),
    ]
)

#: Accounts opened on paper at a shop counter; profiling leaves them out.
STORE_ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

#: Input tables by name, in the order profiling reports them.
TABLES: dict[str, T.StructType] = {
    "shoppers": SHOPPERS,
    "purchases": PURCHASES,
    "browse_sessions": BROWSE_SESSIONS,
    "product_interactions": PRODUCT_INTERACTIONS,
    "product_catalog": PRODUCT_CATALOG,
}

#: The 13 metric columns that the feature job appends to the shopper columns.
FEATURE_METRICS = T.StructType(
    [
        T.StructField("last_purchase_date", T.TimestampNTZType()),
        T.StructField("purchase_frequency", T.LongType()),
        T.StructField("total_spent", T.DoubleType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("total_returns", T.LongType()),
        T.StructField("unique_categories", T.LongType()),
        T.StructField("return_rate", T.DoubleType()),
        T.StructField("avg_session_duration", T.DoubleType()),
        T.StructField("avg_pages_per_session", T.DoubleType()),
        T.StructField("total_sessions", T.LongType()),
        T.StructField("bounce_rate", T.DoubleType()),
        T.StructField("recency_days", T.LongType()),
        T.StructField("customer_tenure_days", T.LongType()),
    ]
)

#: The 25-column customer feature table.
CUSTOMER_FEATURES = T.StructType(SHOPPERS.fields + FEATURE_METRICS.fields)

#: Numeric model inputs, in vector-slot order.
NUMERIC_INPUTS = [
    "age",
    "purchase_frequency",
    "total_spent",
    "avg_order_value",
    "total_returns",
    "unique_categories",
    "return_rate",
    "avg_session_duration",
    "avg_pages_per_session",
    "total_sessions",
    "bounce_rate",
    "customer_tenure_days",
]

#: Categorical model inputs, in vector-slot order.
CATEGORICAL_INPUTS = [
    "gender",
    "city",
    "country",
    "membership_tier",
    "preferred_device",
    "referral_source",
]

#: Feature-table columns that never enter a model.
EXCLUDED_FROM_MODEL = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "signup_date",
    "last_purchase_date",
    "recency_days",
]

