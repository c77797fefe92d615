"""Column expressions: exact rounding, day counts, line totals, keys and seeded draws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopsignal.functions import expressions as E


def test_round_ratio_half_even_and_half_up(spark):
    rows = [(1, 32), (3, 2), (5, 2), (-3, 2), (-5, 2), (2025, 2), (7, 3), (0, 5)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = df.select(
        E.round_ratio("a", "b", E.HALF_EVEN).alias("even"), E.round_ratio("a", "b", E.HALF_UP).alias("up")
    ).collect()
    assert [r["even"] for r in got] == [0, 2, 2, -2, -2, 1012, 2, 0]
    assert [r["up"] for r in got] == [0, 2, 3, -2, -3, 1013, 2, 0]


def test_rate_and_rounded_mean(spark):
    df = spark.createDataFrame([(1, 32, 2025, 2)], "part long, whole long, cents long, n long")
    row = df.select(
        E.rate("part", "whole", 4).alias("even"),
        E.rate("part", "whole", 4, E.HALF_UP).alias("up"),
        E.rounded_mean("cents", "n", 2).alias("mean"),
    ).first()
    assert row["even"] == 0.0312 and row["up"] == 0.0313 and row["mean"] == 10.12


def test_rate_of_zero_whole_is_null(spark):
    row = spark.createDataFrame([(0, 0)], "a long, b long").select(E.rate("a", "b").alias("r")).first()
    assert row["r"] is None


def test_elapsed_days_floors_and_goes_negative(spark):
    rows = [
        (dt.datetime(2026, 4, 1, 12, 0),),
        (dt.datetime(2026, 4, 2),),
        (dt.datetime(2026, 6, 11),),
        (dt.datetime(2026, 6, 10, 12, 0),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(E.elapsed_days("t", E.as_of_timestamp("2026-06-01"))).collect()]
    assert got == [60, 60, -10, -10, None]
    cal = [r[0] for r in df.select(E.calendar_days("t", E.as_of_timestamp("2026-06-01"))).collect()]
    assert cal == [61, 60, -10, -9, None]


def test_elapsed_days_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 1, 30),)], "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(E.elapsed_days("t", E.as_of_timestamp("2026-04-01 01:00:00"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == 30


def test_line_total_reads_discount_as_decimal(spark):
    df = spark.createDataFrame([(3, 16.0, 0.08), (1, 25.0, 0.13), (2, 8.0, 0.0)], "q int, p double, d double")
    df = df.withColumn("p", F.col("p").cast("decimal(14,2)"))
    got = [str(r[0]) for r in df.select(E.line_total("q", "p", "d")).collect()]
    assert got == ["44.16", "21.75", "16.00"]


def test_format_id_map_values_and_email(spark):
    df = spark.createDataFrame([(17, "Gold", "Ada", "Obi", 7), (1234567890, None, "ÉLO", "Ng", 42)], "n long, tier string, f string, l string, k int")
    got = df.select(
        E.format_id("CUST-", "n", 9).alias("id"),
        E.map_values("tier", {"Bronze": 1, "Silver": 2, "Gold": 4, "Platinum": 8}).alias("w"),
        E.placeholder_email("f", "l", "k").alias("e"),
    ).collect()
    assert got[0]["id"] == "CUST-000000017" and got[1]["id"] == "CUST-1234567890"
    assert got[0]["w"] == 4 and got[1]["w"] is None
    assert got[0]["e"] == "ada.obi7@example.com" and got[1]["e"] == "élo.ng42@example.com"


def test_shift_time(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 6, 1),)], "t timestamp_ntz")
    assert df.select(E.shift_time("t", 3, 4, 5)).first()[0] == dt.datetime(2026, 6, 4, 4, 5)


def test_uniform_is_in_unit_interval_and_ignores_partitioning(spark):
    base = spark.range(2000).withColumn("k", F.col("id").cast("string"))
    a = base.repartition(1).select("k", E.uniform(42, "x", "k").alias("u"))
    b = base.repartition(7).select("k", E.uniform(42, "x", "k").alias("u"))
    da = {r["k"]: r["u"] for r in a.collect()}
    db = {r["k"]: r["u"] for r in b.collect()}
    assert da == db
    assert all(0.0 <= u < 1.0 for u in da.values())
    mean = sum(da.values()) / len(da)
    assert abs(mean - 0.5) < 0.05
