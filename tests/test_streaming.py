"""Streaming and incremental jobs equal the batch jobs, across batches and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopsignal import schemas
from shopsignal.plans import exploration, features
from shopsignal.operators.cleaning import clean_purchases
from shopsignal.sources import tables
from shopsignal.streaming import jobs
from shopsignal.streaming.incremental import IncrementalFeatureStore


def _equal(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _stage(df, folder, parts):
    """Split a table into ``parts`` staged folders by a hash of the whole row."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts))
    paths = []
    for i in range(parts):
        path = f"{folder}/s{i}"
        df.withColumn("_b", bucket).where(F.col("_b") == i).drop("_b").write.parquet(path)
        paths.append(path)
    return paths


def _arrive(spark, staged, landing, idx):
    for i in idx:
        spark.read.parquet(staged[i]).coalesce(1).write.mode("append").parquet(landing)


def test_purchase_dedup_stream_survives_restart(spark, odd_dir, tmp_path):
    raw = tables.purchases(spark, odd_dir)
    # Re-send some rows in a later file so copies span micro-batches.
    resent = raw.where(F.col("transaction_id").endswith("7"))
    staged = _stage(raw.unionByName(resent), str(tmp_path / "staged"), 4)
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _arrive(spark, staged, landing, [0, 1])
    jobs.start_purchase_dedup(spark, landing, sink, ckpt, max_files_per_trigger=1)
    _arrive(spark, staged, landing, [2, 3])
    jobs.start_purchase_dedup(spark, landing, sink, ckpt, max_files_per_trigger=1)
    jobs.start_purchase_dedup(spark, landing, sink, ckpt, max_files_per_trigger=1)
    out = spark.read.schema(schemas.PURCHASES).parquet(sink)
    assert out.count() == clean_purchases(raw).count()
    assert _equal(out, clean_purchases(raw))


def test_feature_stream_equals_batch_features(spark, odd_dir, tmp_path):
    p = _stage(tables.purchases(spark, odd_dir), str(tmp_path / "p"), 3)
    s = _stage(tables.browse_sessions(spark, odd_dir), str(tmp_path / "s"), 3)
    pl, sl, out, ck = (str(tmp_path / x) for x in ("pl", "sl", "out", "ck"))
    shoppers = tables.shoppers(spark, odd_dir)
    _arrive(spark, p, pl, [2])
    _arrive(spark, s, sl, [0])
    jobs.start_customer_features(spark, shoppers, pl, sl, out, ck, max_files_per_trigger=1)
    _arrive(spark, p, pl, [0, 1])
    _arrive(spark, s, sl, [1, 2])
    jobs.start_customer_features(spark, shoppers, pl, sl, out, ck, max_files_per_trigger=1)
    assert _equal(jobs.published(spark, out), features.features_for(spark, odd_dir))


def test_payment_mix_stream_equals_batch(spark, odd_dir, tmp_path):
    p = _stage(tables.purchases(spark, odd_dir), str(tmp_path / "p"), 3)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    shoppers = tables.shoppers(spark, odd_dir)
    _arrive(spark, p, landing, [1])
    jobs.start_payment_mix(spark, landing, shoppers, out, ck)
    _arrive(spark, p, landing, [0, 2])
    jobs.start_payment_mix(spark, landing, shoppers, out, ck)
    assert _equal(jobs.published(spark, out), exploration.payment_mix(spark, odd_dir))


def test_incremental_refresh_equals_rebuild_and_is_idempotent(spark, odd_dir, tmp_path):
    cutoff = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    purchases = tables.purchases(spark, odd_dir)
    sessions = tables.browse_sessions(spark, odd_dir)
    store = IncrementalFeatureStore(spark, str(tmp_path / "store"), tables.shoppers(spark, odd_dir))
    first = store.apply("b1", purchases.where(F.col("transaction_date") < cutoff), sessions.where(F.col("session_date") < cutoff))
    assert first.count() == tables.shoppers(spark, odd_dir).count()
    # The second batch also re-sends every first-batch purchase: they must not count twice.
    b2 = (purchases, sessions.where(~(F.col("session_date") < cutoff)))
    after = store.apply("b2", *b2)
    again = store.apply("b2", *b2)
    expected = features.features_for(spark, odd_dir)
    assert _equal(after, expected) and _equal(again, expected)


def test_replayed_batch_builds_on_the_same_base(spark, tmp_path):
    out = str(tmp_path / "versions")
    table = spark.createDataFrame([("Ghana", "Cash", 1)], "country string, payment_method string, purchases long")
    assert jobs._latest(spark, out, before=0) is None
    jobs._publish(table, out, 0)
    assert jobs._latest(spark, out, before=1) == 0
    jobs._publish(table, out, 1)
    assert jobs._latest(spark, out, before=1) == 0
    assert jobs._latest(spark, out, before=2) == 1
    assert jobs.published(spark, out).count() == 1


def test_payment_mix_survives_a_lost_record(spark, odd_dir, tmp_path):
    """A batch that stopped while its record was rewritten is replayed from the version before it."""
    p = _stage(tables.purchases(spark, odd_dir), str(tmp_path / "p"), 3)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    shoppers = tables.shoppers(spark, odd_dir)
    for part in range(2):
        _arrive(spark, p, landing, [part])
        jobs.start_payment_mix(spark, landing, shoppers, out, ck)
    # the last batch is not committed, and its record is half written
    (tmp_path / "ck" / "commits" / "1").rename(tmp_path / "lost-commit")
    (tmp_path / "ck" / "commits" / ".1.crc").rename(tmp_path / "lost-commit.crc")
    for file in (tmp_path / "out" / "published" / "batch=1").glob("part-*"):
        file.write_text("")
    _arrive(spark, p, landing, [2])
    jobs.start_payment_mix(spark, landing, shoppers, out, ck)
    assert _equal(jobs.published(spark, out), exploration.payment_mix(spark, odd_dir))


def test_small_batch_rewrites_only_its_bucket(spark, small_dir, tmp_path):
    import os

    purchases = tables.purchases(spark, small_dir)
    sessions = tables.browse_sessions(spark, small_dir)
    shoppers = tables.shoppers(spark, small_dir)
    one = shoppers.select("customer_id").orderBy("customer_id").first()["customer_id"]
    first_p = purchases.where(F.col("customer_id") != one)
    first_s = sessions.where(F.col("customer_id") != one)
    store = IncrementalFeatureStore(spark, str(tmp_path / "store"), shoppers)
    store.apply("b1", first_p, first_s)
    after = store.apply("b2", purchases.where(F.col("customer_id") == one), sessions.where(F.col("customer_id") == one))
    written = [d for d in os.listdir(tmp_path / "store" / "features" / "batch=b2") if d.startswith("bucket=")]
    assert len(written) == 1
    assert _equal(after, features.build_customer_features(shoppers, purchases, sessions, features.EXPORT_AS_OF))
