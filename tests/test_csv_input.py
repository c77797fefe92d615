"""Jobs give the same rows from raw CSV exports as from Parquet."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopsignal.plans import audit, features
from shopsignal.sources import tables
from shopsignal.sources.csv_io import write_csv


def test_features_from_csv_equal_those_from_parquet(spark, small_dir, tmp_path):
    for name in ("shoppers", "purchases", "browse_sessions"):
        table = tables.read_table(spark, small_dir, name)
        if name == "shoppers":  # one made-up name holds a line break
            table = table.withColumn("city", F.when(F.col("customer_id") == "CUST-000000017", 'New\n"Town", x').otherwise(F.col("city")))
        write_csv(table, str(tmp_path / "csv" / f"{name}.csv"))
        table.write.parquet(str(tmp_path / "parquet" / f"{name}.parquet"))
    csv, parquet = (features.customer_features(spark, str(tmp_path / kind)) for kind in ("csv", "parquet"))
    assert csv.count() == parquet.count() and csv.exceptAll(parquet).count() == 0
    assert csv.where(F.col("city").contains("\n")).count() == 1
    latest = audit.latest_transaction_versions(spark, str(tmp_path / "csv"))
    assert latest.count() == latest.select("transaction_id").distinct().count() > 0


def test_malformed_records_are_set_aside(spark, small_dir, tmp_path):
    for name in ("shoppers", "purchases", "browse_sessions"):
        write_csv(tables.read_table(spark, small_dir, name), str(tmp_path / f"{name}.csv"))
    # made-up records: one with text for a number, one with too few fields
    bad = ["TXN-1,CUST-000000017,2026-01-01 00:00:00,PROD-0001,Toys,x,n/a,1.00,1.00,Card,0.0,false", "TXN-2,CUST-000000017"]
    header = ",".join(tables.read_table(spark, small_dir, "purchases").columns)
    (tmp_path / "purchases.csv" / "late.csv").write_text("\n".join([header, *bad]) + "\n")
    found = features.features_from_exports(spark, str(tmp_path), quarantine=str(tmp_path / "aside"))
    want = features.features_for(spark, small_dir)
    assert found.count() == want.count() and found.exceptAll(want).count() == 0
    aside = spark.read.parquet(str(tmp_path / "aside" / "purchases")).collect()
    assert sorted(row["record"] for row in aside) == bad and all(row["file"].endswith("late.csv") for row in aside)
