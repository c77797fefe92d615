"""Sales by every combination of month, country, category and payment method."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators.cleaning import clean_purchases
from shopsignal.session import materialize
from shopsignal.sources import tables

#: Dimensions of the cube, in the order in which ``level`` names them.
DIMENSIONS = ["month", "country", "product_category", "payment_method"]


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, units, revenue and distinct buyers at all 16 levels; ``level`` tells a subtotal from a missing value.

    Purchases are added up per buyer first, so a buyer of a third of all rows is a few rows when the
    country is joined and the levels are formed.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    per_buyer = clean_purchases(tables.purchases(spark, data_dir)).groupBy(month, "customer_id", "product_category", "payment_method")
    sold = per_buyer.agg(F.count("*").alias("purchases"), F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue"))
    countries = tables.shoppers(spark, data_dir).select("customer_id", "country")
    sold = materialize(sold.join(countries, "customer_id", "left"), "sales-per-buyer")
    sums = [F.sum(name).alias(name) for name in ("purchases", "units", "revenue")]
    level = F.concat_ws("+", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in DIMENSIONS])
    totals = sold.groupBy(*DIMENSIONS).agg(*sums).cube(*DIMENSIONS).agg(F.when(level == "", "all").otherwise(level).alias("level"), *sums)
    cube = totals.unionByName(buyers_by_level(sold), allowMissingColumns=True).groupBy("level", *DIMENSIONS).agg(*sums, F.sum("buyers").alias("buyers"))
    return cube.where("purchases > 0").select(
        "level", *DIMENSIONS, "purchases", "units", F.coalesce("revenue", F.lit(0)).cast("decimal(24,2)").alias("revenue"), F.coalesce("buyers", F.lit(0)).alias("buyers")
    )


def buyers_by_level(sold: DataFrame) -> DataFrame:
    """Distinct buyers for every combination of values at each of the 16 levels.

    The combinations of one buyer are made distinct within the buyer's own rows, so that only counts
    per combination are shuffled, not every buyer at every level.
    """
    levels = [names for size in range(len(DIMENSIONS) + 1) for names in itertools.combinations(DIMENSIONS, size)]
    types = {name: sold.schema[name].dataType for name in DIMENSIONS}
    found = []
    for names in levels:
        values = [F.col(name) if name in names else F.lit(None).cast(types[name]).alias(name) for name in DIMENSIONS]
        found.append(F.collect_set(F.struct(F.lit("+".join(names) or "all").alias("level"), *values)))
    own = sold.where("customer_id is not null").select("customer_id", *DIMENSIONS).repartition("customer_id")
    combinations = own.groupBy("customer_id").agg(F.concat(*found).alias("found")).select(F.inline("found"))
    return combinations.groupBy("level", *DIMENSIONS).agg(F.count("*").alias("buyers"))


#: Equivalent SQL (DuckDB dialect) over views named after the tables.
SALES_CUBE_SQL = """
WITH clean AS (SELECT DISTINCT * FROM purchases WHERE quantity > 0),
sold AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month, country, product_category, payment_method, quantity, total_amount, customer_id
    FROM clean LEFT JOIN shoppers USING (customer_id)
)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
           CASE WHEN grouping(product_category) = 0 THEN 'product_category' END, CASE WHEN grouping(payment_method) = 0 THEN 'payment_method' END), ''), 'all') AS level,
       month, country, product_category, payment_method, count(*) AS purchases, sum(quantity)::BIGINT AS units,
       coalesce(sum(total_amount), 0)::DECIMAL(24,2) AS revenue, count(DISTINCT customer_id) AS buyers
FROM sold GROUP BY CUBE (month, country, product_category, payment_method)
HAVING count(*) > 0
"""
