"""Sampling, resampling and fault-injection jobs for testing the cleaning pipeline at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal import schemas
from shopsignal.functions.expressions import as_of_timestamp, line_total, map_values
from shopsignal.operators import faults
from shopsignal.operators.cleaning import clean_purchases
from shopsignal.operators.profiling import row_copies
from shopsignal.operators.sampling import resample_by_weight, sample_exact
from shopsignal.plans.features import EXPORT_AS_OF
from shopsignal.session import materialize
from shopsignal.sources import tables

SEED = 42

#: Sample size of the transaction export.
TRANSACTION_SAMPLE = 50_000

#: Purchase weight of each membership tier: higher tiers buy more often.
TIER_WEIGHTS = {"Bronze": 1, "Silver": 2, "Gold": 4, "Platinum": 8}

#: Null rates planted into shopper attributes.
NULL_RATES = {"age": 0.02, "gender": 0.01}


def raw_purchases_with_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchases plus ``_source`` (file name) and ``_row`` (row in file): a stored-row identity."""
    df = tables.read_table_with_position(spark, data_dir, "purchases")
    return df.withColumn("_source", F.element_at(F.split("_file", "/"), -1)).drop("_file")


def sample_transactions(spark: SparkSession, data_dir: str, n: int = TRANSACTION_SAMPLE, seed: int = SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` raw purchase rows drawn without replacement (copies are separate rows)."""
    df = raw_purchases_with_identity(spark, data_dir)
    return sample_exact(df, n, ["_source", "_row"], seed, "transactions").select(*schemas.PURCHASES.fieldNames())


def weighted_resample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """One stand-in buyer per purchase row, drawn with replacement by tier weight."""
    n = tables.purchases(spark, data_dir).count()
    shoppers = tables.shoppers(spark, data_dir)
    return resample_by_weight(shoppers, n, "customer_id", map_values("membership_tier", TIER_WEIGHTS), seed, "buyers")


def uniform_bootstrap(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """One stand-in visitor per session row, drawn uniformly with replacement."""
    n = tables.browse_sessions(spark, data_dir).count()
    shoppers = tables.shoppers(spark, data_dir)
    return resample_by_weight(shoppers, n, "customer_id", F.lit(1.0), seed, "visitors")


def inject_nulls(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Shoppers with about 2% of ages and 1% of genders blanked."""
    return faults.inject_nulls(tables.shoppers(spark, data_dir), NULL_RATES, "customer_id", seed)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(clean_purchases(tables.purchases(spark, data_dir)))


def inject_duplicates(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Clean purchases plus one copy of each of 400 distinct rows."""
    return faults.inject_duplicates(_clean(spark, data_dir), 400, seed)


def inject_sign_flips(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Clean purchases with 50 quantities negated."""
    return faults.inject_sign_flips(_clean(spark, data_dir), "quantity", 50, seed)


def inject_future_dates(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Clean purchases with 30 dates moved 1-100 days past the reporting date."""
    return faults.inject_future_dates(_clean(spark, data_dir), "transaction_date", 30, EXPORT_AS_OF, 100, seed)


def inject_outliers(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Clean purchases with 10 amounts multiplied by one shared factor of 10, 50 or 100."""
    return faults.inject_outliers(_clean(spark, data_dir), "total_amount", 10, faults.OUTLIER_FACTORS, seed)


def _mismatch():
    return (F.col("quantity") > 0) & (F.col("total_amount") != line_total("quantity", "unit_price", "discount_percent"))


def purchase_defects(df: DataFrame, as_of: str = EXPORT_AS_OF) -> dict[str, int]:
    """Audit counts in one pass: surplus copies, and after dedup negative quantities,
    future dates and amounts that differ from the line total."""
    copies = row_copies(df)
    row = copies.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("duplicates"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantity"),
        F.count_if(F.col("transaction_date") > as_of_timestamp(as_of)).alias("future_date"),
        F.count_if(_mismatch()).alias("amount_mismatch"),
    ).first()
    return {k: int(row[k]) for k in ("rows", "duplicates", "negative_quantity", "future_date", "amount_mismatch")}


def fault_injection_roundtrip(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Plant known defects into clean purchases, re-audit, and report baseline, injected and found."""
    clean = _clean(spark, data_dir)
    baseline = purchase_defects(clean)
    eligible = (F.col("transaction_date") <= as_of_timestamp(EXPORT_AS_OF)) & F.coalesce(~_mismatch(), F.lit(False)) & F.col("total_amount").isNotNull()
    planted = faults.plant_defects(clean, eligible, EXPORT_AS_OF, 50, 30, 10, 400, seed, rows=baseline["rows"])
    found = purchase_defects(planted)
    injected = {
        "duplicates": 400 if baseline["rows"] > 400 else 0,
        "negative_quantity": 50,
        "future_date": 30,
        "amount_mismatch": 10,
    }
    rows = [(k, baseline[k], injected[k], found[k]) for k in ("duplicates", "negative_quantity", "future_date", "amount_mismatch")]
    return spark.createDataFrame(rows, "check string, baseline bigint, injected bigint, found bigint")
