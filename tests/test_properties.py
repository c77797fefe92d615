"""Laws of the cleaning and feature jobs: idempotence, one row per shopper, bounded rates, layout independence."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopsignal.operators.cleaning import clean_purchases
from shopsignal.plans.features import EXPORT_AS_OF, build_customer_features
from shopsignal.sources import tables


def test_cleaning_is_idempotent(spark, odd_dir):
    once = clean_purchases(tables.purchases(spark, odd_dir))
    twice = clean_purchases(once)
    assert once.count() == twice.count() and once.exceptAll(twice).count() == 0
    assert once.where(F.col("quantity").isNull() | (F.col("quantity") <= 0)).count() == 0
    assert once.count() == once.distinct().count()


def test_one_feature_row_per_shopper_with_bounded_rates(spark, odd_dir):
    shoppers = tables.shoppers(spark, odd_dir)
    feats = build_customer_features(shoppers, tables.purchases(spark, odd_dir), tables.browse_sessions(spark, odd_dir), EXPORT_AS_OF)
    assert feats.count() == shoppers.count()
    assert feats.select("customer_id").distinct().count() == shoppers.select("customer_id").distinct().count()
    bad = feats.where(
        (F.col("return_rate") < 0) | (F.col("return_rate") > 1) | (F.col("bounce_rate") < 0) | (F.col("bounce_rate") > 1)
        | (F.col("total_returns") > F.col("purchase_frequency"))
    )
    assert bad.count() == 0
    never = feats.where(F.col("last_purchase_date").isNull())
    assert never.where((F.col("recency_days") != 999) | (F.col("purchase_frequency") != 0)).count() == 0


def test_features_do_not_depend_on_partitioning(spark, odd_dir):
    inputs = [tables.shoppers(spark, odd_dir), tables.purchases(spark, odd_dir), tables.browse_sessions(spark, odd_dir)]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = build_customer_features(*[df.repartition(1) for df in inputs], EXPORT_AS_OF).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = build_customer_features(*[df.repartition(7) for df in inputs], EXPORT_AS_OF).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(a, key=lambda r: r["customer_id"]) == sorted(b, key=lambda r: r["customer_id"])


def test_feature_table_reuse_follows_input_changes(spark, small_dir, tmp_path):
    import shutil

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from shopsignal.plans.features import features_for

    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("shoppers", "purchases", "browse_sessions"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", folder / f"{name}.parquet")
    first = features_for(spark, str(folder))
    assert features_for(spark, str(folder)) is first
    spent = first.agg(F.sum("purchase_frequency")).first()[0]
    purchases = pq.read_table(folder / "purchases.parquet")
    pq.write_table(purchases.filter(pc.field("quantity") > 1), folder / "purchases.parquet")
    second = features_for(spark, str(folder))
    assert second is not first
    assert second.agg(F.sum("purchase_frequency")).first()[0] < spent


def test_results_do_not_depend_on_session_time_zone(spark, small_dir, tmp_path):
    from shopsignal.plans import exploration, export

    def run():
        feats = build_customer_features(
            tables.shoppers(spark, small_dir), tables.purchases(spark, small_dir), tables.browse_sessions(spark, small_dir), EXPORT_AS_OF
        ).collect()
        trend = exploration.monthly_sales_trend(spark, small_dir).collect()
        docs = export.customer_documents(spark, small_dir).collect()
        return sorted(map(repr, feats)), sorted(map(repr, trend)), sorted(map(repr, docs))

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = run()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = run()
        back = export.feature_csv_export(spark, small_dir, str(tmp_path / "csv"))
        assert back.count() == len(utc[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == la
