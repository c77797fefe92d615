"""Export jobs: search documents, bulk index loads and CSV round trips."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal import schemas
from shopsignal.operators.sampling import sample_exact
from shopsignal.plans.features import EXPORT_AS_OF, features_for
from shopsignal.plans.quality import SEED, TRANSACTION_SAMPLE, raw_purchases_with_identity
from shopsignal.session import materialize, new_work_dir
from shopsignal.sources import bulk, documents, tables
from shopsignal.sources.csv_io import CORRUPT_COLUMN, read_csv_dir, write_csv

log = logging.getLogger(__name__)

CUSTOMER_INDEX = "customers"
TRANSACTION_INDEX = "transactions"
CUSTOMER_CHUNK = 500
TRANSACTION_CHUNK = 1_000

#: Groups of rows in which the two sides of a CSV round trip are compared.
ROW_GROUPS = 4096


def customer_documents(spark: SparkSession, data_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    """Every feature row as a document keyed by ``customer_id``."""
    return documents.to_documents(features_for(spark, data_dir, as_of), CUSTOMER_INDEX, "customer_id", documents.CUSTOMER_MAPPING)


def transaction_documents(spark: SparkSession, data_dir: str, n: int = TRANSACTION_SAMPLE, seed: int = SEED) -> DataFrame:
    """A seeded sample of raw purchase rows as documents; repeated ids keep the last one sent.

    Documents are sent in draw order, so among sampled rows sharing a
    ``transaction_id`` the one drawn last is the one an id-keyed index keeps.
    """
    raw = raw_purchases_with_identity(spark, data_dir)
    sampled = sample_exact(raw, n, ["_source", "_row"], seed, "transactions", order_col="_sent")
    typed = documents.conform_to_mapping(sampled.select(*schemas.PURCHASES.fieldNames(), "_sent"), documents.TRANSACTION_MAPPING)
    with_order = typed.select(
        F.lit(TRANSACTION_INDEX).alias("index_name"),
        F.col("transaction_id").alias("doc_id"),
        documents.document_json(schemas.PURCHASES.fieldNames()).alias("document"),
        "_sent",
    )
    return documents.latest_by_id(with_order, "_sent").select("index_name", "doc_id", "document")


def load_index(docs: DataFrame, index: str, mapping: dict, chunk: int, transport=None, output: str | None = None) -> dict:
    """Replace an index, send it ``docs`` in chunks and log the counts, which are returned.

    Without a transport the chunks are written as bulk request files under ``output`` or a fresh
    folder of the checkpoint root. A target that does not answer is skipped.
    """
    if transport is None:
        report = bulk.write_bulk_files(docs, output or new_work_dir(docs.sparkSession, "search_index"), index, mapping, chunk)
    else:
        report = bulk.bulk_load(docs, transport, index, mapping, chunk)
    if report["skipped"]:
        log.warning("%s: the target does not answer; nothing was sent", index)
    else:
        log.info("%s: %d documents indexed, %d failed", index, report["success"], report["failed"])
    return report


def export_customer_documents(spark: SparkSession, data_dir: str, transport=None, output: str | None = None) -> DataFrame:
    """Refresh the customer index from the feature table and return the documents."""
    docs = materialize(customer_documents(spark, data_dir), "customer_documents")
    load_index(docs, CUSTOMER_INDEX, documents.CUSTOMER_MAPPING, CUSTOMER_CHUNK, transport, output)
    return docs


def export_transaction_documents(spark: SparkSession, data_dir: str, transport=None, output: str | None = None) -> DataFrame:
    """Refresh the transaction index from a 50,000-row seeded sample of raw purchases and return the documents."""
    docs = materialize(transaction_documents(spark, data_dir), "transaction_documents")
    load_index(docs, TRANSACTION_INDEX, documents.TRANSACTION_MAPPING, TRANSACTION_CHUNK, transport, output)
    return docs


def search_index_bulk_load(spark: SparkSession, data_dir: str, transport=None, output: str | None = None) -> DataFrame:
    """Replace both indexes and load them in chunks of 500 and 1,000; report the counts.

    With a transport (for example :class:`shopsignal.sources.bulk.HttpTransport`)
    the chunks are sent from every partition. Without one, the chunks are
    written as bulk request files (many chunks to a file) under ``output`` or a
    fresh folder of the session's checkpoint root, ready to be sent later.
    """
    loads = [
        (customer_documents(spark, data_dir), CUSTOMER_INDEX, documents.CUSTOMER_MAPPING, CUSTOMER_CHUNK),
        (transaction_documents(spark, data_dir), TRANSACTION_INDEX, documents.TRANSACTION_MAPPING, TRANSACTION_CHUNK),
    ]
    results = [load_index(*load, transport, output) for load in loads]
    return spark.createDataFrame(
        [(r["index_name"], r["chunk_size"], r["documents"], r["chunks"], r["success"], r["failed"], r["skipped"]) for r in results],
        "index_name string, chunk_size int, documents bigint, chunks bigint, success bigint, failed bigint, skipped boolean",
    )


def roundtrip_counts(original: DataFrame, back: DataFrame, name: str) -> DataFrame:
    """Written, read, rejected and matched row counts of a CSV round trip.

    ``back`` is a ``PERMISSIVE`` read with a corrupt-record column. ``rows_matched`` counts the two
    sides as multisets with null equal to null. Rows are dealt into ``ROW_GROUPS`` by a hash of all
    their values, and every group's sums of two 64-bit hashes are compared first: only rows of groups
    in which the sides differ are shuffled and compared value by value.
    """
    cols = [*original.columns, CORRUPT_COLUMN]
    rows = original.withColumn(CORRUPT_COLUMN, F.lit(None).cast("string")).withColumn("_side", F.lit(1))
    rows = rows.unionByName(back.select(*cols, F.lit(-1).alias("_side")))
    values = [value for c in cols for value in (F.col(c), F.col(c).isNull())]  # the hash passes over nulls
    rows = rows.withColumns({f"_hash{seed}": F.xxhash64(F.lit(seed), *values) for seed in (1, 2)})
    rows = rows.withColumn("_group", F.pmod("_hash1", F.lit(ROW_GROUPS)))
    halves = [half for h in ("_hash1", "_hash2") for half in (F.shiftright(h, 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)))]
    written, good = F.col("_side") == 1, F.col(CORRUPT_COLUMN).isNull()
    groups = rows.groupBy("_group").agg(
        F.count_if(written).alias("written"),
        F.count_if(~written & good).alias("read"),
        F.count_if(~written & ~good).alias("rejected"),
        F.greatest(*[F.abs(F.sum(half * F.col("_side"))) for half in halves]).alias("apart"),
    ).collect()
    matched = sum(g["written"] for g in groups if not g["apart"])
    differing = [g["_group"] for g in groups if g["apart"]]
    if differing:
        copies = rows.where(F.col("_group").isin(differing) & good).groupBy(*cols).agg(F.count_if(written).alias("_written"), F.count_if(~written).alias("_read"))
        matched += copies.agg(F.sum(F.least("_written", "_read"))).first()[0] or 0
    counts = (name, *(sum(g[c] for g in groups) for c in ("written", "read", "rejected")), matched)
    return original.sparkSession.createDataFrame(
        [counts], "table_name string, rows_written bigint, rows_read bigint, rows_rejected bigint, rows_matched bigint"
    )


def csv_ingest_roundtrip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write every table as headered CSV, read it back with declared schemas, count what survived.

    Each CSV folder is compared with its source right after it is written.
    """
    root = output or new_work_dir(spark, "csv_roundtrip")
    parts = []
    for name, schema in schemas.TABLES.items():
        original = tables.read_table(spark, data_dir, name)
        path = f"{root}/{name}"
        write_csv(original, path)
        back = read_csv_dir(spark, path, schema, mode="PERMISSIVE", multiline=True)
        parts.append(roundtrip_counts(original, back, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_csv_export(spark: SparkSession, data_dir: str, output: str | None = None, single_file: bool = False) -> DataFrame:
    """Write the feature table as a headered CSV folder and return it as read back with declared types."""
    path = output or new_work_dir(spark, "feature_csv") + "/features"
    write_csv(features_for(spark, data_dir), path, single_file=single_file)
    return read_csv_dir(spark, path, schemas.CUSTOMER_FEATURES)
