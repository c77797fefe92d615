"""Incremental refresh of the feature table from batches of new activity.

Instead of rebuilding every shopper's features, each batch:

1. drops purchase rows already stored by an earlier batch (exact, null-safe
   full-row match, checked only against the customers the batch touches);
2. turns the new clean purchases and the new sessions into partial
   aggregates and merges them with the stored partials;
3. recomputes features for the touched shoppers only and replaces their
   rows, keeping every other row as it was.

Clean purchases, partials and features all lie in the same customer-hash
buckets. A batch reads and rewrites only the buckets it touches; a small
manifest per batch names the folder that holds each bucket's current rows.

Each step writes a new version folder; a batch counts as applied once its
ledger entry is written, and only folders of applied batches are read. So
re-applying a batch is a no-op, and a batch that stopped halfway leaves the
previous version current and can be applied again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsignal import schemas
from shopsignal.operators.cleaning import clean_purchases
from shopsignal.operators.rollups import merge_partials
from shopsignal.plans.features import EXPORT_AS_OF
from shopsignal.streaming.jobs import activity_partials, activity_stream, features_from_partials

#: Customer-hash buckets of all stored tables; a batch rewrites only the buckets it touches.
FEATURE_BUCKETS = 64

#: How stored and new activity partials combine.
_MERGE = {"last_date": F.max, **{c: F.sum for c in ("rows", "sum1", "cnt1", "flags", "sum2", "cnt2")}}

#: Bucket -> batch folder that holds the bucket's current rows.
Manifest = dict[int, str]


def _bucket() -> Column:
    return F.pmod(F.xxhash64(F.col("customer_id")), F.lit(FEATURE_BUCKETS)).cast("int")


def _safe(batch_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
        raise ValueError(f"batch id {batch_id!r} must be letters, digits, '_', '.' or '-'")
    return batch_id


class IncrementalFeatureStore:
    """A feature table under ``root`` kept current by :meth:`apply`."""

    def __init__(self, spark: SparkSession, root: str, shoppers: DataFrame, as_of: str = EXPORT_AS_OF):
        self.spark = spark
        self.root = root.rstrip("/")
        self.shoppers = shoppers
        self.as_of = as_of

    # -- stored state ------------------------------------------------------
    def _applied(self) -> list[str]:
        try:
            rows = self.spark.read.schema("batch_id string, seq long").parquet(f"{self.root}/ledger").collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return [r["batch_id"] for r in sorted(rows, key=lambda r: r["seq"])]

    def _manifest(self, table: str, batch: str) -> Manifest:
        rows = self.spark.read.schema("bucket int, source string").parquet(f"{self.root}/manifest/{table}/batch={batch}").collect()
        return {r["bucket"]: r["source"] for r in rows}

    def _current(self, table: str, schema: T.StructType, manifest: Manifest, buckets: set[int] | None = None) -> DataFrame:
        """Current rows of a table, in all or in some buckets."""
        paths = [f"{self.root}/{table}/batch={src}/bucket={b}" for b, src in sorted(manifest.items()) if buckets is None or b in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, table: str, rows: DataFrame, batch: str) -> set[int]:
        """Write a batch's rows by bucket; return the buckets that hold any."""
        path = f"{self.root}/{table}/batch={batch}"
        rows.withColumn("bucket", _bucket()).write.mode("overwrite").partitionBy("bucket").parquet(path)
        written = T.StructType([*rows.schema.fields, T.StructField("bucket", T.IntegerType())])
        return {r[0] for r in self.spark.read.schema(written).parquet(path).select("bucket").distinct().collect()}

    def _replace(self, table: str, rows: DataFrame, batch: str, manifest: Manifest, touched: set[int]) -> Manifest:
        """Write the touched buckets anew and return the manifest with them, which is stored too."""
        written = self._write(table, rows, batch)
        manifest = {b: src for b, src in manifest.items() if b not in touched} | dict.fromkeys(written, batch)
        stored = self.spark.createDataFrame(sorted(manifest.items()), "bucket int, source string").coalesce(1)
        stored.write.mode("overwrite").parquet(f"{self.root}/manifest/{table}/batch={batch}")
        return manifest

    def current(self) -> DataFrame:
        """The feature table as of the last applied batch."""
        applied = self._applied()
        if not applied:
            raise FileNotFoundError(f"no batch applied in {self.root}")
        return self._current("features", schemas.CUSTOMER_FEATURES, self._manifest("features", applied[-1]))

    def _stored_clean(self, applied: list[str], buckets: set[int]) -> DataFrame:
        """Clean purchases of applied batches in some buckets."""
        schema = T.StructType([*schemas.PURCHASES.fields, T.StructField("bucket", T.IntegerType())])
        stored = self.spark.read.schema(schema).parquet(*[f"{self.root}/clean/batch={batch}" for batch in applied])
        return stored.where(F.col("bucket").isin(sorted(buckets))).drop("bucket")

    # -- applying a batch --------------------------------------------------
    def apply(self, batch_id: str, purchases: DataFrame, sessions: DataFrame) -> DataFrame:
        """Merge a batch of raw purchases and sessions; return the refreshed feature table."""
        batch_id = _safe(batch_id)
        applied = self._applied()
        if batch_id in applied:
            return self.current()

        customers = purchases.select("customer_id").unionByName(sessions.select("customer_id")).distinct()
        buckets = {r[0] for r in customers.select(_bucket()).distinct().collect()}
        touched = customers.where(F.col("customer_id").isNotNull())

        new_clean = clean_purchases(purchases)
        if applied:
            stored = self._stored_clean(applied, buckets).join(touched, "customer_id", "left_semi")
            same = [new_clean[c].eqNullSafe(stored[c]) for c in schemas.PURCHASES.fieldNames()]
            new_clean = new_clean.join(stored, same, "left_anti")
        self._write("clean", new_clean, batch_id)
        new_clean = self._stored_clean([batch_id], buckets)

        partials = activity_partials(activity_stream(new_clean, sessions))
        schema = partials.schema
        old: Manifest = self._manifest("partials", applied[-1]) if applied else {}
        if applied:
            both = self._current("partials", schema, old, buckets).unionByName(partials)
            partials = merge_partials(both, ["customer_id", "kind", "product_category"], _MERGE)
        manifest = self._replace("partials", partials, batch_id, old, buckets)
        partials = self._current("partials", schema, manifest, buckets)

        if applied:
            old = self._manifest("features", applied[-1])
            kept = self._current("features", schemas.CUSTOMER_FEATURES, old, buckets).join(touched, "customer_id", "left_anti")
            shoppers = self.shoppers.join(touched, "customer_id", "left_semi")
            features = kept.unionByName(features_from_partials(shoppers, partials.join(touched, "customer_id", "left_semi"), self.as_of))
        else:
            old, features = {}, features_from_partials(self.shoppers, partials, self.as_of)
        self._replace("features", features, batch_id, old, buckets)

        entry = self.spark.createDataFrame([(batch_id, len(applied))], "batch_id string, seq long").coalesce(1)
        entry.write.mode("append").parquet(f"{self.root}/ledger")
        return self.current()
