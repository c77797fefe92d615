"""Streaming jobs over append-only purchase and session feeds.

Streams are read from folders of files with declared schemas. Exact
deduplication across micro-batches uses ``dropDuplicates`` over every column
with no watermark: by design, late or future-dated rows are never
dropped, so the state keeps every distinct purchase row. That state lives in
the RocksDB state store (on local disk, snapshotted to the checkpoint), not
in executor memory.

Every query checkpoints its progress and state, so a stop and restart from
the same checkpoint neither loses nor double-counts a row. Published tables
are written per micro-batch into ``v=<batch id>`` folders, each with a small
record of its own that is written last; a replayed batch rewrites its own
folder and record with the same content and touches no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsignal import schemas
from shopsignal.functions.expressions import scaled_long
from shopsignal.operators.rollups import finalize_purchases, finalize_sessions
from shopsignal.plans.exploration import PAYMENT_MIX_COUNTRIES
from shopsignal.plans.features import EXPORT_AS_OF, assemble_features
from shopsignal.sources.tables import nan_to_null

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB unless the session already chose a provider."""
    current = spark.conf.get(_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``path`` with a declared schema (NaN read as null)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return nan_to_null(reader.parquet(path))


def clean_purchase_stream(purchases: DataFrame) -> DataFrame:
    """Rows with a positive quantity, each distinct full row once across the whole stream.

    Filtering before deduplicating gives the same rows as dedup-then-filter
    (the filter looks at one of the deduplicated columns) with less state.
    """
    return purchases.where(F.col("quantity") > 0).dropDuplicates()


def _publish(df: DataFrame, output: str, batch_id: int) -> None:
    """Write version ``v=<batch_id>``, then its record; records of other versions stay as they are."""
    df.write.mode("overwrite").parquet(f"{output}/v={batch_id:012d}")
    record = df.sparkSession.createDataFrame([(batch_id,)], "batch_id long").coalesce(1)
    record.write.mode("overwrite").json(f"{output}/published/batch={batch_id}")


def _latest(spark: SparkSession, output: str, before: int | None = None) -> int | None:
    """The last published version, or the last one before a batch; None if there is none."""
    try:
        found = spark.read.schema("batch_id long").option("recursiveFileLookup", "true").json(f"{output}/published")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if before is not None:
        found = found.where(F.col("batch_id") < before)
    return found.agg(F.max("batch_id")).first()[0]


def published(spark: SparkSession, output: str) -> DataFrame:
    """The latest table published by a streaming job into ``output``."""
    latest = _latest(spark, output)
    if latest is None:
        raise FileNotFoundError(f"nothing published yet in {output}")
    return spark.read.parquet(f"{output}/v={latest:012d}")


def await_end(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    """Wait for a query that stops by itself and raise its error; return others at once."""
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# ---------------------------------------------------------------------------
# Clean purchase feed


def start_purchase_dedup(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each distinct valid purchase row exactly once to a Parquet sink folder.

    The file sink records committed batches in its own log, so after a
    restart from ``checkpoint`` no row is written twice.
    """
    use_rocksdb_state(spark)
    clean = clean_purchase_stream(read_stream(spark, source, schemas.PURCHASES, max_files_per_trigger))
    writer = (
        clean.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return await_end(writer.start(), available_now)


# ---------------------------------------------------------------------------
# Payment mix


def start_payment_mix(
    spark: SparkSession,
    source: str,
    shoppers: DataFrame,
    output: str,
    checkpoint: str,
    countries=PAYMENT_MIX_COUNTRIES,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep purchase counts per (country, payment method) current over a purchase stream.

    The stream itself only holds the exact deduplication state. Each
    micro-batch of new clean rows is then handled as a batch plan: counted per
    (customer, method) first, so a customer with a third of the rows adds one
    row per task to the join, joined to the shoppers of the chosen countries,
    and added to the previous totals (counts are additive because every row
    arrives once). Version ``v=<batch id>`` is built from the last version
    before it, so a replay produces the same table.
    """
    use_rocksdb_state(spark)
    clean = clean_purchase_stream(read_stream(spark, source, schemas.PURCHASES, max_files_per_trigger))
    buyers = shoppers.where(F.col("country").isin(*countries)).select("customer_id", "country")

    def merge(batch: DataFrame, batch_id: int) -> None:
        per_customer = (
            batch.where(F.col("payment_method").isNotNull())
            .groupBy("customer_id", "payment_method")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        increments = (
            per_customer.join(buyers, "customer_id")
            .groupBy("country", "payment_method")
            .agg(F.sum("n").cast("long").alias("purchases"))
        )
        base = _latest(batch.sparkSession, output, before=batch_id)
        totals = increments
        if base is not None:
            totals = batch.sparkSession.read.parquet(f"{output}/v={base:012d}").unionByName(increments)
        totals = totals.groupBy("country", "payment_method").agg(F.sum("purchases").cast("long").alias("purchases"))
        _publish(totals, output, batch_id)

    writer = clean.writeStream.outputMode("append").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return await_end(writer.start(), available_now)


# ---------------------------------------------------------------------------
# Customer features

def activity_stream(purchases: DataFrame, sessions: DataFrame) -> DataFrame:
    """Clean purchases and sessions as one stream of partial-aggregate inputs.

    ``kind`` 'p' rows carry purchase values (cents, known amounts, returns)
    keyed by category; 's' rows carry session values (duration cents, known
    durations, bounces, pages, known pages).
    """
    one = F.lit(1).cast("long")

    def flag(c):
        return F.when(c, 1).otherwise(0).cast("long")

    p = clean_purchase_stream(purchases).select(
        "customer_id",
        F.lit("p").alias("kind"),
        "product_category",
        F.col("transaction_date").alias("last_date"),
        one.alias("rows"),
        scaled_long("total_amount", 2).alias("sum1"),
        flag(F.col("total_amount").isNotNull()).alias("cnt1"),
        flag(F.col("is_returned")).alias("flags"),
        F.lit(None).cast("long").alias("sum2"),
        F.lit(None).cast("long").alias("cnt2"),
    )
    s = sessions.select(
        "customer_id",
        F.lit("s").alias("kind"),
        F.lit(None).cast("string").alias("product_category"),
        F.lit(None).cast("timestamp_ntz").alias("last_date"),
        one.alias("rows"),
        scaled_long("duration_minutes", 2).alias("sum1"),
        flag(F.col("duration_minutes").isNotNull()).alias("cnt1"),
        flag(F.col("bounced")).alias("flags"),
        F.col("pages_viewed").cast("long").alias("sum2"),
        flag(F.col("pages_viewed").isNotNull()).alias("cnt2"),
    )
    return p.unionByName(s)


def activity_partials(activity: DataFrame) -> DataFrame:
    """Running partial aggregates per (customer, kind, category)."""
    return activity.groupBy("customer_id", "kind", "product_category").agg(
        F.max("last_date").alias("last_date"),
        F.sum("rows").alias("rows"),
        F.sum("sum1").alias("sum1"),
        F.sum("cnt1").alias("cnt1"),
        F.sum("flags").alias("flags"),
        F.sum("sum2").alias("sum2"),
        F.sum("cnt2").alias("cnt2"),
    )


def features_from_partials(shoppers: DataFrame, partials: DataFrame, as_of: str = EXPORT_AS_OF) -> DataFrame:
    """The customer feature table from merged activity partials."""
    p = partials.where(F.col("kind") == "p").select(
        "customer_id",
        "product_category",
        F.col("last_date").alias("last_purchase_date"),
        "rows",
        F.col("sum1").alias("cents"),
        F.col("cnt1").alias("amounts"),
        F.col("flags").alias("returns"),
    )
    s = partials.where(F.col("kind") == "s").select(
        "customer_id",
        F.col("sum1").alias("dur_cents"),
        F.col("cnt1").alias("durs"),
        F.col("sum2").alias("pages"),
        F.col("cnt2").alias("page_rows"),
        F.col("rows").alias("sessions"),
        F.col("flags").alias("bounced"),
    )
    return assemble_features(shoppers, finalize_purchases(p), finalize_sessions(s), as_of)


def start_customer_features(
    spark: SparkSession,
    shoppers: DataFrame,
    purchases_source: str,
    sessions_source: str,
    output: str,
    checkpoint: str,
    as_of: str = EXPORT_AS_OF,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the customer feature table current over purchase and session streams.

    One streaming query holds the deduplication state of purchases and the
    running partial aggregates of both feeds; after every trigger the full
    feature table is rebuilt from the partials (never from raw rows) and
    published.
    """
    use_rocksdb_state(spark)
    purchases = read_stream(spark, purchases_source, schemas.PURCHASES, max_files_per_trigger)
    sessions = read_stream(spark, sessions_source, schemas.BROWSE_SESSIONS, max_files_per_trigger)
    partials = activity_partials(activity_stream(purchases, sessions))

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshot = batch.persist()
        try:
            _publish(features_from_partials(shoppers, snapshot, as_of), output, batch_id)
        finally:
            snapshot.unpersist()

    writer = partials.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return await_end(writer.start(), available_now)
