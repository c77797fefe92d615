"""Fault injection plants exactly the documented defects and the audit finds them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopsignal import schemas
from shopsignal.operators import faults
from shopsignal.plans import quality


def _clean(spark, small_dir):
    return quality._clean(spark, small_dir)


def test_sign_flips_change_only_quantity(spark, small_dir):
    clean = _clean(spark, small_dir)
    out = faults.inject_sign_flips(clean, "quantity", 50, 42)
    assert out.count() == clean.count()
    diff = out.exceptAll(clean)
    assert diff.count() == 50 and diff.where("quantity < 0").count() == 50
    restored = diff.withColumn("quantity", -F.col("quantity"))
    assert restored.exceptAll(clean).count() == 0
    assert out.where("quantity > 0").count() == clean.count() - 50


def test_future_dates_land_after_as_of(spark, small_dir):
    clean = _clean(spark, small_dir)
    out = faults.inject_future_dates(clean, "transaction_date", 30, "2026-06-01", 100, 42)
    diff = out.exceptAll(clean).collect()
    assert len(diff) == 30
    assert all(dt.datetime(2026, 6, 1) < r["transaction_date"] <= dt.datetime(2026, 9, 9) for r in diff)
    assert all(r["transaction_date"].time() == dt.time(0) for r in diff)


def test_outliers_share_one_factor(spark, small_dir):
    clean = _clean(spark, small_dir)
    out = faults.inject_outliers(clean, "total_amount", 10, faults.OUTLIER_FACTORS, 42)
    cols = [c for c in schemas.PURCHASES.fieldNames() if c != "total_amount"]
    new = out.exceptAll(clean).withColumnRenamed("total_amount", "new_amount")
    old = clean.exceptAll(out).withColumnRenamed("total_amount", "old_amount")
    joined = new.join(old, cols).select("new_amount", "old_amount").collect()
    assert len(joined) == 10
    ratios = {round(float(r["new_amount"]) / float(r["old_amount"]), 6) for r in joined}
    assert len(ratios) == 1 and ratios.pop() in (10.0, 50.0, 100.0)


def test_duplicates_and_nulls(spark, small_dir):
    clean = _clean(spark, small_dir)
    out = faults.inject_duplicates(clean, 400, 42)
    assert out.count() == clean.count() + 400 and out.distinct().exceptAll(clean).count() == 0
    tiny = clean.limit(10)
    assert faults.inject_duplicates(tiny, 400, 42).count() == tiny.count()
    shoppers = spark.read.parquet(f"{small_dir}/shoppers.parquet")
    blanked = faults.inject_nulls(shoppers, {"age": 0.5}, "customer_id", 1)
    assert blanked.count() == shoppers.count()
    assert blanked.where("age IS NULL").count() > shoppers.where("age IS NULL").count()
    assert blanked.drop("age").exceptAll(shoppers.drop("age")).count() == 0


def test_roundtrip_finds_every_planted_defect(spark, small_dir):
    rows = {r["check"]: r for r in quality.fault_injection_roundtrip(spark, small_dir).collect()}
    assert set(rows) == {"duplicates", "negative_quantity", "future_date", "amount_mismatch"}
    for r in rows.values():
        assert r["found"] == r["baseline"] + r["injected"]
