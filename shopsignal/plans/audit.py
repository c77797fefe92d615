"""Audit and cleaning jobs: defect counts, profiles, data-quality checks and cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal import schemas
from shopsignal.operators import checks, profiling
from shopsignal.operators.cleaning import clean_purchases, clean_shoppers, split_by_shared_hash
from shopsignal.sources import tables

#: Documented key forms: prefix and a fixed number of ASCII digits.
KEY_PATTERNS = {
    "customer_id": r"^CUST-[0-9]{9}\z",
    "transaction_id": r"^TXN-[0-9]{10}\z",
    "session_id": r"^SESS-[0-9]{10}\z",
    "product_id": r"^PROD-[0-9]{4}\z",
}

#: Key columns checked per table, in report order.
KEY_COLUMNS = {
    "shoppers": ["customer_id"],
    "purchases": ["transaction_id", "customer_id", "product_id"],
    "browse_sessions": ["session_id", "customer_id"],
    "product_interactions": ["customer_id", "product_id"],
    "product_catalog": ["product_id"],
}

#: Foreign references checked by the orphan report: (table, column, key table).
REFERENCES = [
    ("purchases", "customer_id", "shoppers"),
    ("browse_sessions", "customer_id", "shoppers"),
    ("product_interactions", "customer_id", "shoppers"),
    ("purchases", "product_id", "product_catalog"),
    ("product_interactions", "product_id", "product_catalog"),
]


def _audit_table(df: DataFrame, name: str, negative_col: str | None) -> DataFrame:
    """Rows, nulls per column, surplus duplicates and (optionally) negatives after dedup.

    Everything comes from distinct rows with their copy counts: rows and null
    counts are sums of copies and the post-dedup checks count distinct rows.
    Only rows that may have copies are grouped by all columns.
    """
    alone, others = split_by_shared_hash(df)
    copies = alone.withColumn("copies", F.lit(1).cast("long")).union(profiling.row_copies(others))
    aggs = [
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("duplicates"),
    ]
    aggs += [F.sum(F.when(F.col(c).isNull(), F.col("copies")).otherwise(0)).alias(f"null__{c}") for c in df.columns]
    if negative_col:
        aggs.append(F.count_if(F.col(negative_col) < 0).alias("negative"))
    wide = copies.agg(*aggs)
    none = F.lit(None).cast("string")
    entries = [
        F.struct(F.lit("rows").alias("check"), none.alias("column_name"), F.col("rows").alias("defect_count")),
        F.struct(F.lit("duplicates").alias("check"), none.alias("column_name"), F.col("duplicates").alias("defect_count")),
    ]
    entries += [
        F.struct(F.lit("nulls").alias("check"), F.lit(c).alias("column_name"), F.col(f"null__{c}").alias("defect_count"))
        for c in df.columns
    ]
    if negative_col:
        entries.append(
            F.struct(F.lit("negative_quantity").alias("check"), F.lit(negative_col).alias("column_name"), F.col("negative").alias("defect_count"))
        )
    rows = wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return rows.where((F.col("check") != "nulls") | (F.col("defect_count") > 0)).select(
        F.lit(name).alias("table_name"),
        "check",
        "column_name",
        F.coalesce(F.col("defect_count").cast("long"), F.lit(0).cast("long")).alias("defect_count"),
    )


def transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of raw shoppers and purchases: rows, nulls, duplicates, negative quantities."""
    return _audit_table(tables.shoppers(spark, data_dir), "shoppers", None).unionByName(
        _audit_table(tables.purchases(spark, data_dir), "purchases", "quantity")
    )


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of every input table."""
    return profiling.union_all([profiling.table_shape(tables.read_table(spark, data_dir, n), n) for n in schemas.TABLES])


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per column with nulls, over every input table (NaN counts as null)."""
    return profiling.union_all([profiling.null_profile(tables.read_table(spark, data_dir, n), n) for n in schemas.TABLES])


def key_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked, malformed and null counts of every key column against its documented form."""
    parts = []
    for name, cols in KEY_COLUMNS.items():
        df = tables.read_table(spark, data_dir, name)
        parts.append(checks.key_format_counts(df, name, {c: KEY_PATTERNS[c] for c in cols}))
    return profiling.union_all(parts)


def orphan_activity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows and distinct values referring to unknown shoppers or products."""
    parts = []
    for table, col, key_table in REFERENCES:
        facts = tables.read_table(spark, data_dir, table)
        keys = tables.read_table(spark, data_dir, key_table)
        parts.append(checks.orphan_counts(facts, col, keys, col, table))
    return profiling.union_all(parts)


def interaction_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per interaction type: events, distinct shoppers and mean review rating."""
    df = tables.product_interactions(spark, data_dir)
    return (
        df.where(F.col("interaction_type").isNotNull())
        .groupBy("interaction_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("customer_id").alias("shoppers"),
            F.avg("rating").alias("avg_rating"),
        )
    )


def conflicting_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids stored in two or more rows that are not fully equal.

    Only rows of ids stored more than once are compared. They are collapsed
    to distinct rows with copy counts (skew-safe whole-row grouping), then
    grouped by id; a column differs when its minimum and maximum differ or it
    mixes null and non-null values.
    """
    df = tables.purchases(spark, data_dir)
    repeated = df.groupBy(F.col("transaction_id").alias("_id")).count().where("count > 1").select("_id")
    distinct = profiling.row_copies(df.join(repeated, F.col("transaction_id").eqNullSafe(F.col("_id")), "left_semi"))
    names = sorted(df.columns)
    aggs = [F.sum("copies").alias("stored_rows"), F.count(F.lit(1)).alias("versions")]
    for c in names:
        aggs += [
            F.min(c).alias(f"min__{c}"),
            F.max(c).alias(f"max__{c}"),
            F.count(c).alias(f"n__{c}"),
        ]
    grouped = distinct.groupBy("transaction_id").agg(*aggs).where(F.col("versions") >= 2)
    flags = [
        F.when(
            (F.col(f"min__{c}") != F.col(f"max__{c}"))
            | ((F.col(f"n__{c}") > 0) & (F.col(f"n__{c}") < F.col("versions"))),
            F.lit(c),
        )
        for c in names
    ]
    return grouped.select(
        "transaction_id",
        F.col("stored_rows").cast("long"),
        F.col("versions").cast("long"),
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("columns_differing"),
    )


def latest_transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction id: the row stored last (file order, then row position)."""
    df = tables.read_table_with_position(spark, data_dir, "purchases")
    cols = schemas.PURCHASES.fieldNames()
    latest = df.groupBy("transaction_id").agg(
        F.max_by(F.struct(*cols), F.struct(F.length("_file"), "_file", "_row")).alias("row")
    )
    return latest.select(*[F.col(f"row.{c}").alias(c) for c in cols])


def email_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers whose email is missing or not ``first.last<1-99>@example.com`` from their names."""
    return (
        tables.shoppers(spark, data_dir)
        .where(~checks.email_matches_names())
        .select("customer_id", "first_name", "last_name", "email")
    )


def line_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored purchase rows whose amount is not quantity x unit price less discount."""
    return checks.line_total_mismatches(tables.purchases(spark, data_dir))


def bounce_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose stored bounce flag disagrees with duration < 1 minute and one page."""
    return (
        tables.browse_sessions(spark, data_dir)
        .withColumn("recomputed", checks.bounce_flag())
        .where(~F.col("bounced").eqNullSafe(F.col("recomputed")))
        .select("session_id", "duration_minutes", "pages_viewed", "bounced", "recomputed")
    )


def clean_transactions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the cleaned purchase table (replacing earlier output) and return it as written."""
    from shopsignal.session import new_work_dir

    path = output or new_work_dir(spark, "clean_transactions") + "/purchases"
    clean_purchases(tables.purchases(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.PURCHASES).parquet(path)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers with a null age filled by the exact median age and a null gender by 'Unknown'."""
    return clean_shoppers(tables.shoppers(spark, data_dir))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over views named after the tables; the tests
# run it in DuckDB as an independent check of the job above.

TABLE_SHAPES_SQL = """
SELECT 'shoppers' AS table_name, count(*) AS row_count, 12 AS column_count FROM shoppers
UNION ALL SELECT 'purchases', count(*), 12 FROM purchases
UNION ALL SELECT 'browse_sessions', count(*), 7 FROM browse_sessions
UNION ALL SELECT 'product_interactions', count(*), 5 FROM product_interactions
UNION ALL SELECT 'product_catalog', count(*), 4 FROM product_catalog
"""

CLEAN_TRANSACTIONS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM purchases) WHERE quantity > 0
"""

CLEAN_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, coalesce(gender, 'Unknown') AS gender,
       coalesce(age, (SELECT median(age) FROM shoppers)) AS age,
       city, country, signup_date, membership_tier, preferred_device, referral_source, email
FROM shoppers
"""

INTERACTION_TYPE_COUNTS_SQL = """
SELECT interaction_type, count(*) AS events, count(DISTINCT customer_id) AS shoppers,
       avg(rating) AS avg_rating
FROM product_interactions WHERE interaction_type IS NOT NULL GROUP BY interaction_type
"""

BOUNCE_FLAG_CHECK_SQL = """
SELECT session_id, duration_minutes, pages_viewed, bounced, recomputed
FROM (SELECT *, coalesce(duration_minutes < 1.0 AND pages_viewed = 1, false) AS recomputed FROM browse_sessions)
WHERE bounced IS DISTINCT FROM recomputed
"""

LINE_TOTAL_CHECK_SQL = """
SELECT transaction_id, customer_id, quantity, unit_price, discount_percent, total_amount, expected_amount,
       CASE WHEN expected_amount <> 0 THEN CAST(total_amount AS DOUBLE) / CAST(expected_amount AS DOUBLE) END AS ratio
FROM (
    SELECT *, CAST(round_even(quantity * unit_price * (1 - CAST(discount_percent AS DECIMAL(5,2))), 2)
                   AS DECIMAL(14,2)) AS expected_amount
    FROM purchases
    WHERE total_amount IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
)
WHERE total_amount <> expected_amount
"""

KEY_FORMAT_CHECK_SQL = """
SELECT 'shoppers' AS table_name, 'customer_id' AS column_name, count(customer_id) AS checked,
       count(*) FILTER (WHERE NOT regexp_full_match(customer_id, 'CUST-[0-9]{9}')) AS bad,
       count(*) FILTER (WHERE customer_id IS NULL) AS nulls FROM shoppers
UNION ALL SELECT 'purchases', 'transaction_id', count(transaction_id),
       count(*) FILTER (WHERE NOT regexp_full_match(transaction_id, 'TXN-[0-9]{10}')),
       count(*) FILTER (WHERE transaction_id IS NULL) FROM purchases
UNION ALL SELECT 'purchases', 'customer_id', count(customer_id),
       count(*) FILTER (WHERE NOT regexp_full_match(customer_id, 'CUST-[0-9]{9}')),
       count(*) FILTER (WHERE customer_id IS NULL) FROM purchases
UNION ALL SELECT 'purchases', 'product_id', count(product_id),
       count(*) FILTER (WHERE NOT regexp_full_match(product_id, 'PROD-[0-9]{4}')),
       count(*) FILTER (WHERE product_id IS NULL) FROM purchases
UNION ALL SELECT 'browse_sessions', 'session_id', count(session_id),
       count(*) FILTER (WHERE NOT regexp_full_match(session_id, 'SESS-[0-9]{10}')),
       count(*) FILTER (WHERE session_id IS NULL) FROM browse_sessions
UNION ALL SELECT 'browse_sessions', 'customer_id', count(customer_id),
       count(*) FILTER (WHERE NOT regexp_full_match(customer_id, 'CUST-[0-9]{9}')),
       count(*) FILTER (WHERE customer_id IS NULL) FROM browse_sessions
UNION ALL SELECT 'product_interactions', 'customer_id', count(customer_id),
       count(*) FILTER (WHERE NOT regexp_full_match(customer_id, 'CUST-[0-9]{9}')),
       count(*) FILTER (WHERE customer_id IS NULL) FROM product_interactions
UNION ALL SELECT 'product_interactions', 'product_id', count(product_id),
       count(*) FILTER (WHERE NOT regexp_full_match(product_id, 'PROD-[0-9]{4}')),
       count(*) FILTER (WHERE product_id IS NULL) FROM product_interactions
UNION ALL SELECT 'product_catalog', 'product_id', count(product_id),
       count(*) FILTER (WHERE NOT regexp_full_match(product_id, 'PROD-[0-9]{4}')),
       count(*) FILTER (WHERE product_id IS NULL) FROM product_catalog
"""

ORPHAN_ACTIVITY_CHECK_SQL = """
SELECT 'purchases' AS table_name, 'customer_id' AS column_name, count(*) AS orphan_rows,
       count(DISTINCT customer_id) AS orphan_values
FROM purchases WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'browse_sessions', 'customer_id', count(*), count(DISTINCT customer_id)
FROM browse_sessions WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'product_interactions', 'customer_id', count(*), count(DISTINCT customer_id)
FROM product_interactions WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'purchases', 'product_id', count(*), count(DISTINCT product_id)
FROM purchases WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
UNION ALL SELECT 'product_interactions', 'product_id', count(*), count(DISTINCT product_id)
FROM product_interactions WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
"""

TRANSACTION_AUDIT_SQL = """
WITH pd AS (SELECT DISTINCT * FROM purchases)
SELECT 'shoppers' AS table_name, 'rows' AS "check", NULL::VARCHAR AS column_name, count(*) AS defect_count FROM shoppers
UNION ALL SELECT 'purchases', 'rows', NULL, count(*) FROM purchases
UNION ALL SELECT 'shoppers', 'duplicates', NULL, (SELECT count(*) FROM shoppers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers))
UNION ALL SELECT 'purchases', 'duplicates', NULL, (SELECT count(*) FROM purchases) - (SELECT count(*) FROM pd)
UNION ALL SELECT 'purchases', 'negative_quantity', 'quantity', count(*) FROM pd WHERE quantity < 0
UNION ALL SELECT * FROM (
    SELECT 'shoppers', 'nulls', column_name, nulls FROM (
        UNPIVOT (SELECT count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                        count(*) FILTER (WHERE first_name IS NULL) AS first_name,
                        count(*) FILTER (WHERE last_name IS NULL) AS last_name,
                        count(*) FILTER (WHERE gender IS NULL) AS gender,
                        count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS age,
                        count(*) FILTER (WHERE city IS NULL) AS city,
                        count(*) FILTER (WHERE country IS NULL) AS country,
                        count(*) FILTER (WHERE signup_date IS NULL) AS signup_date,
                        count(*) FILTER (WHERE membership_tier IS NULL) AS membership_tier,
                        count(*) FILTER (WHERE preferred_device IS NULL) AS preferred_device,
                        count(*) FILTER (WHERE referral_source IS NULL) AS referral_source,
                        count(*) FILTER (WHERE email IS NULL) AS email
                 FROM shoppers)
        ON COLUMNS(*) INTO NAME column_name VALUE nulls)
    WHERE nulls > 0)
UNION ALL SELECT * FROM (
    SELECT 'purchases', 'nulls', column_name, nulls FROM (
        UNPIVOT (SELECT count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id,
                        count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                        count(*) FILTER (WHERE transaction_date IS NULL) AS transaction_date,
                        count(*) FILTER (WHERE product_id IS NULL) AS product_id,
                        count(*) FILTER (WHERE product_category IS NULL) AS product_category,
                        count(*) FILTER (WHERE product_name IS NULL) AS product_name,
                        count(*) FILTER (WHERE quantity IS NULL) AS quantity,
                        count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
                        count(*) FILTER (WHERE total_amount IS NULL) AS total_amount,
                        count(*) FILTER (WHERE payment_method IS NULL) AS payment_method,
                        count(*) FILTER (WHERE discount_percent IS NULL OR isnan(discount_percent)) AS discount_percent,
                        count(*) FILTER (WHERE is_returned IS NULL) AS is_returned
                 FROM purchases)
        ON COLUMNS(*) INTO NAME column_name VALUE nulls)
    WHERE nulls > 0)
"""

EMAIL_NAME_CHECK_SQL = """
SELECT customer_id, first_name, last_name, email FROM shoppers
WHERE NOT coalesce(
    starts_with(email, lower(first_name) || '.' || lower(last_name))
    AND ends_with(email, '@example.com')
    AND length(email) - length(lower(first_name) || '.' || lower(last_name)) - 12 >= 1
    AND regexp_full_match(
        substr(email, length(lower(first_name) || '.' || lower(last_name)) + 1,
               length(email) - length(lower(first_name) || '.' || lower(last_name)) - 12),
        '[1-9][0-9]?'),
    false)
"""

CONFLICTING_TRANSACTION_IDS_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM purchases GROUP BY ALL)
SELECT transaction_id, sum(copies)::BIGINT AS stored_rows, count(*) AS versions,
       list_filter([
         CASE WHEN count(DISTINCT customer_id) > 1 OR (count(customer_id) > 0 AND count(customer_id) < count(*)) THEN 'customer_id' END,
         CASE WHEN count(DISTINCT discount_percent) > 1 OR (count(discount_percent) > 0 AND count(discount_percent) < count(*)) THEN 'discount_percent' END,
         CASE WHEN count(DISTINCT is_returned) > 1 OR (count(is_returned) > 0 AND count(is_returned) < count(*)) THEN 'is_returned' END,
         CASE WHEN count(DISTINCT payment_method) > 1 OR (count(payment_method) > 0 AND count(payment_method) < count(*)) THEN 'payment_method' END,
         CASE WHEN count(DISTINCT product_category) > 1 OR (count(product_category) > 0 AND count(product_category) < count(*)) THEN 'product_category' END,
         CASE WHEN count(DISTINCT product_id) > 1 OR (count(product_id) > 0 AND count(product_id) < count(*)) THEN 'product_id' END,
         CASE WHEN count(DISTINCT product_name) > 1 OR (count(product_name) > 0 AND count(product_name) < count(*)) THEN 'product_name' END,
         CASE WHEN count(DISTINCT quantity) > 1 OR (count(quantity) > 0 AND count(quantity) < count(*)) THEN 'quantity' END,
         CASE WHEN count(DISTINCT total_amount) > 1 OR (count(total_amount) > 0 AND count(total_amount) < count(*)) THEN 'total_amount' END,
         CASE WHEN count(DISTINCT transaction_date) > 1 OR (count(transaction_date) > 0 AND count(transaction_date) < count(*)) THEN 'transaction_date' END,
         CASE WHEN count(DISTINCT unit_price) > 1 OR (count(unit_price) > 0 AND count(unit_price) < count(*)) THEN 'unit_price' END
       ], lambda x: x IS NOT NULL) AS columns_differing
FROM d GROUP BY transaction_id HAVING count(*) >= 2
"""

NULL_PROFILE_SQL = """
WITH counts AS (
    SELECT 'shoppers' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS nulls,
           count(*) AS rows FROM shoppers
    UNION ALL SELECT 'shoppers', 'age', count(*) FILTER (WHERE age IS NULL OR isnan(age)), count(*) FROM shoppers
    UNION ALL SELECT 'shoppers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM shoppers
    UNION ALL SELECT 'shoppers', 'first_name', count(*) FILTER (WHERE first_name IS NULL), count(*) FROM shoppers
    UNION ALL SELECT 'shoppers', 'last_name', count(*) FILTER (WHERE last_name IS NULL), count(*) FROM shoppers
    UNION ALL SELECT 'shoppers', 'city', count(*) FILTER (WHERE city IS NULL), count(*) FROM shoppers
    UNION ALL SELECT 'shoppers', 'country', count(*) FILTER (WHERE country IS NULL), count(*) FROM shoppers
    UNION ALL SELECT 'shoppers', 'signup_date', count(*) FILTER (WHERE signup_date IS NULL), count(*) FROM shoppers
    UNION ALL SELECT 'shoppers', 'membership_tier', count(*) FILTER (WHERE membership_tier IS NULL), count(*) FROM shoppers
    UNION ALL SELECT 'shoppers', 'preferred_device', count(*) FILTER (WHERE preferred_device IS NULL), count(*) FROM shoppers
    UNION ALL SELECT 'shoppers', 'referral_source', count(*) FILTER (WHERE referral_source IS NULL), count(*) FROM shoppers
    UNION ALL SELECT 'shoppers', 'email', count(*) FILTER (WHERE email IS NULL), count(*) FROM shoppers
    UNION ALL SELECT 'purchases', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL), count(*) FROM purchases
    UNION ALL SELECT 'purchases', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM purchases
    UNION ALL SELECT 'purchases', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL), count(*) FROM purchases
    UNION ALL SELECT 'purchases', 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(*) FROM purchases
    UNION ALL SELECT 'purchases', 'product_category', count(*) FILTER (WHERE product_category IS NULL), count(*) FROM purchases
    UNION ALL SELECT 'purchases', 'product_name', count(*) FILTER (WHERE product_name IS NULL), count(*) FROM purchases
    UNION ALL SELECT 'purchases', 'quantity', count(*) FILTER (WHERE quantity IS NULL), count(*) FROM purchases
    UNION ALL SELECT 'purchases', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL), count(*) FROM purchases
    UNION ALL SELECT 'purchases', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL), count(*) FROM purchases
    UNION ALL SELECT 'purchases', 'payment_method', count(*) FILTER (WHERE payment_method IS NULL), count(*) FROM purchases
    UNION ALL SELECT 'purchases', 'discount_percent', count(*) FILTER (WHERE discount_percent IS NULL OR isnan(discount_percent)), count(*) FROM purchases
    UNION ALL SELECT 'purchases', 'is_returned', count(*) FILTER (WHERE is_returned IS NULL), count(*) FROM purchases
    UNION ALL SELECT 'browse_sessions', 'session_id', count(*) FILTER (WHERE session_id IS NULL), count(*) FROM browse_sessions
    UNION ALL SELECT 'browse_sessions', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM browse_sessions
    UNION ALL SELECT 'browse_sessions', 'session_date', count(*) FILTER (WHERE session_date IS NULL), count(*) FROM browse_sessions
    UNION ALL SELECT 'browse_sessions', 'duration_minutes', count(*) FILTER (WHERE duration_minutes IS NULL OR isnan(duration_minutes)), count(*) FROM browse_sessions
    UNION ALL SELECT 'browse_sessions', 'pages_viewed', count(*) FILTER (WHERE pages_viewed IS NULL), count(*) FROM browse_sessions
    UNION ALL SELECT 'browse_sessions', 'device_type', count(*) FILTER (WHERE device_type IS NULL), count(*) FROM browse_sessions
    UNION ALL SELECT 'browse_sessions', 'bounced', count(*) FILTER (WHERE bounced IS NULL), count(*) FROM browse_sessions
    UNION ALL SELECT 'product_interactions', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM product_interactions
    UNION ALL SELECT 'product_interactions', 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(*) FROM product_interactions
    UNION ALL SELECT 'product_interactions', 'interaction_type', count(*) FILTER (WHERE interaction_type IS NULL), count(*) FROM product_interactions
    UNION ALL SELECT 'product_interactions', 'interaction_date', count(*) FILTER (WHERE interaction_date IS NULL), count(*) FROM product_interactions
    UNION ALL SELECT 'product_interactions', 'rating', count(*) FILTER (WHERE rating IS NULL OR isnan(rating)), count(*) FROM product_interactions
    UNION ALL SELECT 'product_catalog', 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(*) FROM product_catalog
    UNION ALL SELECT 'product_catalog', 'product_category', count(*) FILTER (WHERE product_category IS NULL), count(*) FROM product_catalog
    UNION ALL SELECT 'product_catalog', 'product_name', count(*) FILTER (WHERE product_name IS NULL), count(*) FROM product_catalog
    UNION ALL SELECT 'product_catalog', 'base_price', count(*) FILTER (WHERE base_price IS NULL), count(*) FROM product_catalog
)
SELECT table_name, column_name, nulls, (nulls / rows)::DOUBLE AS share FROM counts WHERE nulls > 0
"""
