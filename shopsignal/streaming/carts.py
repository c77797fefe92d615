"""Abandoned carts: a stream of carts joined to a stream of purchases, with expiring state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopsignal import schemas
from shopsignal.plans.features import EXPORT_AS_OF
from shopsignal.streaming.jobs import await_end, read_stream, use_rocksdb_state

#: Days that a row may arrive after the latest date seen and still count.
DAYS_LATE = 7

#: Hours in which a cart must be bought.
HOURS_TO_BUY = 24

CARTS = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("product_id", T.StringType()), T.StructField("cart_date", T.TimestampNTZType())]
)


def moment(time: Column) -> Column:
    """The second at which a clock in UTC shows a zone-less time; watermarks need moments."""
    days = F.unix_date(F.to_date(time)).cast("long")
    return F.timestamp_seconds(((days * 24 + F.hour(time)) * 60 + F.minute(time)) * 60 + F.second(time))


def abandoned_carts(interactions: DataFrame, purchases: DataFrame, until: str = EXPORT_AS_OF) -> DataFrame:
    """Carts of the interaction stream that the purchase stream does not hold within HOURS_TO_BUY hours.

    Copies of a cart event are one cart. A cart comes out once its hours and DAYS_LATE have passed on
    both streams, so late purchases still count; after that neither the cart nor the purchases that
    could match it are kept. Carts whose hours end after ``until`` are left out.
    """
    # rows exactly DAYS_LATE old must not count as late, hence the day more
    delay = f"{DAYS_LATE + 1} days"
    hours = F.expr(f"interval {HOURS_TO_BUY} hours")
    carts = (
        interactions.where("interaction_type = 'add_to_cart'")
        .select("customer_id", "product_id", F.col("interaction_date").alias("cart_date"))
        .withColumn("carted", moment(F.col("cart_date")))
        .withWatermark("carted", delay)
        .where(F.col("carted") <= moment(F.lit(until).cast("timestamp_ntz") - hours))
        .dropDuplicates(["customer_id", "product_id", "cart_date", "carted"])
    )
    bought = (
        purchases.where("quantity > 0")
        .select(F.col("customer_id").alias("buyer"), F.col("product_id").alias("product"), "transaction_date")
        .withColumn("bought", moment(F.col("transaction_date")))
        .withWatermark("bought", delay)
    )
    in_time = (F.col("transaction_date") >= F.col("cart_date")) & (F.col("transaction_date") <= F.col("cart_date") + hours)
    # the same bounds once more, wide enough for any change of clocks: they tell Spark what state to drop
    in_state = F.expr(f"bought >= carted - interval 6 hours and bought <= carted + interval {HOURS_TO_BUY + 6} hours")
    found = carts.join(bought, F.expr("buyer = customer_id and product = product_id") & in_time & in_state, "left")
    return found.where("buyer is null").select("customer_id", "product_id", "cart_date")


def start_cart_abandonment(
    spark: SparkSession,
    interactions_source: str,
    purchases_source: str,
    sink: str,
    checkpoint: str,
    until: str = EXPORT_AS_OF,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every abandoned cart once to the Parquet files in ``sink``.

    A restart from ``checkpoint`` goes on where the stream stopped. The last carts wait for later dates
    on both feeds; :func:`end_feeds` supplies them when no more rows will come.
    """
    use_rocksdb_state(spark)
    spark.conf.set("spark.sql.streaming.join.stateFormatVersion", "3")  # one state store per partition instead of four
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # state expires, so most stores are small
    found = abandoned_carts(
        read_stream(spark, interactions_source, schemas.PRODUCT_INTERACTIONS, max_files_per_trigger),
        read_stream(spark, purchases_source, schemas.PURCHASES, max_files_per_trigger),
        until,
    )
    writer = found.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return await_end(writer.start(), available_now)


def end_feeds(spark: SparkSession, interactions_source: str, purchases_source: str, until: str = EXPORT_AS_OF) -> None:
    """Land one row of no shopper in each feed, dated late enough for all carts up to ``until`` to come out."""
    later = dt.datetime.fromisoformat(until) + dt.timedelta(days=DAYS_LATE + 3, hours=HOURS_TO_BUY)
    for folder, schema, values in (
        (interactions_source, schemas.PRODUCT_INTERACTIONS, {"interaction_type": "add_to_cart", "interaction_date": later}),
        (purchases_source, schemas.PURCHASES, {"quantity": 1, "transaction_date": later}),
    ):
        values |= {"customer_id": "", "product_id": ""}  # rows with null keys would be dropped before their date is seen
        row = tuple(values.get(name) for name in schema.fieldNames())
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)
