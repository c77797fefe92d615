"""Seeded sampling, ranking and resampling: exact sizes, brute-force ranks, partition independence."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopsignal.functions.expressions import uniform
from shopsignal.operators import sampling
from shopsignal.operators.sampling import rank_by_draw, resample_by_weight, sample_exact, stratified_quotas


def test_bucketed_rank_equals_global_row_number(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3).alias("g"))
    df = df.withColumn("u", uniform(1, "t", "k"))
    ranked = rank_by_draw(df, "u", ["k"], by=["g"], buckets=64).select("k", "_rank")
    brute = df.select("k", (F.row_number().over(Window.partitionBy("g").orderBy("u", "k")) - 1).alias("_rank"))
    assert ranked.exceptAll(brute).count() == 0 and ranked.count() == 5000


def test_sample_is_exact_subset_and_independent_of_partitioning(spark):
    rows = [(i // 2, i % 7) for i in range(3000)]
    df = spark.createDataFrame(rows, "a long, b long").withColumn("pos", F.monotonically_increasing_id())
    one = sample_exact(df.repartition(1), 1000, ["a", "b", "pos"], 42)
    many = sample_exact(df.repartition(9), 1000, ["a", "b", "pos"], 42)
    assert one.count() == 1000
    assert one.exceptAll(many).count() == 0
    assert one.select("pos").distinct().count() == 1000
    assert sample_exact(df, 10**6, ["pos"], 42).count() == 3000


def test_stratified_quotas_largest_remainder():
    assert stratified_quotas({0: 1121, 1: 1481}, 0.2) == {0: 224, 1: 297}
    q = stratified_quotas({0: 1, 1: 1, 2: 1}, 0.5)
    assert sum(q.values()) == 2
    assert stratified_quotas({0: 5}, 0.2) == {0: 1}


def test_weighted_resample_proportions(spark):
    rows = [(f"c{i}", ["Bronze", "Silver", "Gold", "Platinum", None][i % 5]) for i in range(500)]
    df = spark.createDataFrame(rows, "customer_id string, tier string")
    weight = F.when(F.col("tier") == "Bronze", 1).when(F.col("tier") == "Silver", 2).when(F.col("tier") == "Gold", 4).when(F.col("tier") == "Platinum", 8)
    n = 20000
    draws = resample_by_weight(df, n, "customer_id", weight, 7)
    assert draws.count() == n and draws.select("draw").distinct().count() == n
    got = {r["tier"]: r["n"] for r in draws.join(df, "customer_id").groupBy("tier").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert None not in got
    for tier, w in {"Bronze": 1, "Silver": 2, "Gold": 4, "Platinum": 8}.items():
        p = w / 15
        assert abs(got[tier] / n - p) < 4 * math.sqrt(p * (1 - p) / n)


def test_every_row_may_have_its_own_weight(spark, monkeypatch):
    monkeypatch.setattr(sampling, "DRAWS_PER_TASK", 5000)
    size, n = 12_000, 60_000
    df = spark.range(size).select("id", F.when(F.col("id") == 7, F.lit(size * size / 4)).otherwise(F.col("id").cast("double")).alias("w"))
    draws = resample_by_weight(df, n, "id", F.col("w"), 5)
    total = size * (size - 1) / 2 - 7 + size * size / 4
    found = draws.agg(F.count("*"), F.count_distinct("draw"), F.count_if(F.col("id") == 7), F.count_if(F.col("id") >= size // 2), F.min("id")).first()
    assert found[0] == found[1] == n and found[4] > 0
    for count, share in ((found[2], size * size / 4 / total), (found[3], sum(range(size // 2, size)) / total)):
        assert abs(count / n - share) < 4 * math.sqrt(share * (1 - share) / n)


def test_uniform_bootstrap_distinct_count(spark):
    n_shoppers, n = 1000, 3000
    df = spark.range(n_shoppers).select(F.col("id").cast("string").alias("customer_id"))
    draws = resample_by_weight(df, n, "customer_id", F.lit(1.0), 3)
    expected = n_shoppers * (1 - (1 - 1 / n_shoppers) ** n)
    assert abs(draws.select("customer_id").distinct().count() - expected) / expected < 0.02
    again = resample_by_weight(df.repartition(5), n, "customer_id", F.lit(1.0), 3)
    assert draws.exceptAll(again).count() == 0
