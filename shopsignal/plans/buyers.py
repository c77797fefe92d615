"""Distinct buyers of any period from small daily summaries, without reading purchases again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.session import new_work_dir
from shopsignal.sources import tables

#: Logarithm of the ids that a summary keeps; the standard error is about 1 / sqrt(2 ** SKETCH_SIZE), 0.8%.
SKETCH_SIZE = 14

#: Months that are reported.
FIRST_MONTH, LAST_MONTH = "2023-01-01", "2026-05-01"


def add_purchases(purchases: DataFrame, store: str) -> None:
    """Add one summary (a theta sketch) of the buyers of each day to the Parquet table ``store``.

    Nothing that is stored gets read or rewritten. A day may have several summaries, from late or
    repeated rows: merging them counts every buyer once, in any order.
    """
    daily = purchases.where("quantity > 0").groupBy(F.to_date("transaction_date").alias("day"))
    daily.agg(F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("buyers")).write.mode("append").parquet(store)


def estimate(sketch: Column) -> Column:
    """Distinct buyers that a summary stands for; 0 without one."""
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0))


def buyers_between(summaries: DataFrame, first: str, last: str) -> int:
    """Estimated distinct buyers from day ``first`` to day ``last``, both included."""
    merged = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(F.theta_union_agg("buyers", SKETCH_SIZE).alias("buyers"))
    return merged.select(estimate(F.col("buyers"))).first()[0]


def month_pairs(summaries: DataFrame, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """Buyers from each month to each later one (``buyers_between``), and those who bought in both (``buyers_both``)."""
    monthly = summaries.groupBy(F.trunc("day", "month").alias("month")).agg(F.theta_union_agg("buyers", SKETCH_SIZE).alias("buyers"))
    first, last = (F.lit(month).cast("date") for month in (first_month, last_month))
    every = summaries.sparkSession.range(1).select(F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    # from here on one row per month, or per pair of months
    months = every.join(monthly, "month", "left")
    pairs = months.select(F.explode(F.sequence(first, "month", F.expr("interval 1 month"))).alias("first_month"), F.col("month").alias("last_month"), "buyers")
    so_far = Window.partitionBy("first_month").orderBy("last_month")
    opening = F.first("buyers").over(so_far)
    both = F.when(opening.isNotNull() & F.col("buyers").isNotNull(), F.theta_intersection(opening, "buyers"))
    merged = F.theta_union_agg("buyers", SKETCH_SIZE).over(so_far)
    return pairs.select("first_month", "last_month", estimate(merged).alias("buyers_between"), estimate(both).alias("buyers_both"))


def buyer_sketch_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store a summary of every day's buyers, then report all pairs of months from the summaries alone."""
    path = store or new_work_dir(spark, "buyer_summaries") + "/days"
    add_purchases(tables.purchases(spark, data_dir), path)
    return month_pairs(spark.read.parquet(path))
