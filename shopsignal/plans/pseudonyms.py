"""A copy of the shop's tables for use outside the company, without names, emails or real keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsignal.functions.expressions import format_id, placeholder_email, shift_time
from shopsignal.operators.sampling import rank_by_draw
from shopsignal.session import materialize, new_work_dir
from shopsignal.sources import tables

#: Tables that are copied; each holds a ``customer_id``.
SHARED_TABLES = ("shoppers", "purchases", "browse_sessions", "product_interactions")

#: Whole weeks, so that weekdays stay.
DAYS_BACK = 364


def numbered_customers(customers: DataFrame) -> DataFrame:
    """Every distinct ``customer_id`` with a number from 1, in the order of a hash that hides the old order."""
    hashed = customers.select("customer_id", F.sha2(F.concat(F.lit("pseudo:"), "customer_id"), 256).alias("_hash"))
    # the first 52 bits of the hash spread the ranking evenly over many tasks
    draw = F.conv(F.substring("_hash", 1, 13), 16, 10).cast("double") / F.lit(float(1 << 52))
    ranked = rank_by_draw(hashed.withColumn("_draw", draw), "_draw", ["_hash"])
    return ranked.select("customer_id", (F.col("_rank") + 1).alias("number"))


def moved_back(field: T.StructField) -> Column:
    """A column with its dates and times DAYS_BACK earlier; other types as they are."""
    if isinstance(field.dataType, T.DateType):
        return F.date_sub(field.name, DAYS_BACK).alias(field.name)
    if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
        return shift_time(field.name, days=-DAYS_BACK).alias(field.name)
    return F.col(field.name)


def pseudonymized_export(spark: SparkSession, data_dir: str, output: str | None = None, key_map: str | None = None) -> DataFrame:
    """Write all SHARED_TABLES with new customer keys and earlier dates to ``output``; return the shoppers written.

    Rows share a new key exactly when they shared the old one. The map from old to new keys goes to
    ``key_map``, apart from the export, and must not be handed out. Both default to fresh work folders.
    A customer with a large share of a table's rows is split by adaptive execution, as the map has one
    row per customer.
    """
    stored = {name: tables.stored_table(spark, data_dir, name) for name in SHARED_TABLES}
    customers = [table.select("customer_id").where("customer_id is not null").distinct() for table in stored.values()]
    every = customers[0]
    for more in customers[1:]:
        every = every.union(more)
    numbered = numbered_customers(materialize(every.distinct(), "customer-keys"))
    map_path = key_map or new_work_dir(spark, "pseudonym-keys") + "/keys"
    numbered.withColumn("new_id", format_id("CUST-", "number", 9)).write.mode("overwrite").parquet(map_path)
    keys = spark.read.parquet(map_path)

    folder = output or new_work_dir(spark, "pseudonymized")
    for name, table in stored.items():
        copy = table.select(*[moved_back(field) for field in table.schema.fields]).join(keys, "customer_id", "left")
        new = {"customer_id": F.col("new_id")}
        if name == "shoppers":
            first, last = F.lit("Test"), F.lit("Shopper")
            new |= {"first_name": first, "last_name": last, "email": placeholder_email(first, last, "number")}
        copy = copy.select(*[new.get(column, F.col(column)).alias(column) for column in table.columns])
        copy.write.mode("overwrite").parquet(tables.table_path(folder, name))
    return spark.read.parquet(tables.table_path(folder, "shoppers"))


# Equivalent SQL (DuckDB dialect) over views named after the tables.
PSEUDONYMIZED_EXPORT_SQL = """
WITH c AS (
    SELECT customer_id FROM shoppers UNION SELECT customer_id FROM purchases
    UNION SELECT customer_id FROM browse_sessions UNION SELECT customer_id FROM product_interactions
), k AS (SELECT customer_id, row_number() OVER (ORDER BY sha256('pseudo:' || customer_id)) AS n FROM c WHERE customer_id IS NOT NULL)
SELECT 'CUST-' || CASE WHEN n < 1000000000 THEN lpad(n::VARCHAR, 9, '0') ELSE n::VARCHAR END AS customer_id,
       'Test' AS first_name, 'Shopper' AS last_name, gender, age, city, country, (signup_date - INTERVAL 364 DAY)::DATE AS signup_date,
       membership_tier, preferred_device, referral_source, 'test.shopper' || n || '@example.com' AS email
FROM shoppers JOIN k USING (customer_id)
"""
