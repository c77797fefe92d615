"""Small table operators: filters, kinds, violations, pivots, ordering, rounding and time text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopsignal.functions import expressions as E
from shopsignal.operators import cleaning, profiling
from shopsignal.plans import audit
from shopsignal.sources import csv_io


def test_keep_in_and_select_by_kind(spark):
    df = spark.createDataFrame([("Ghana", 1, 2.0), ("ghana", 2, 3.0), (None, 3, None)], "country string, n int, x double")
    assert [r[0] for r in cleaning.keep_in(df, "country", ["Ghana", "South Africa"]).collect()] == ["Ghana"]
    assert profiling.select_by_kind(df, "numeric").columns == ["n", "x"]
    assert profiling.select_by_kind(df, "categorical").columns == ["country"]


def test_violation_counts_treat_unknown_as_valid(spark):
    df = spark.createDataFrame([(-1,), (0,), (2,), (None,)], "q int")
    got = {r["rule"]: r["violations"] for r in profiling.violation_counts(df, {"negative": F.col("q") < 0, "not_positive": F.col("q") <= 0}).collect()}
    assert got == {"negative": 1, "not_positive": 2}


def test_pair_counts_long_and_wide(spark):
    df = spark.createDataFrame([("GH", "Card"), ("GH", "Card"), ("GH", "Cash"), ("ZA", "Cash"), ("ZA", None)], "country string, method string")
    long = {(r[0], r[1]): r[2] for r in profiling.pair_counts(df, "country", "method").collect()}
    assert long == {("GH", "Card"): 2, ("GH", "Cash"): 1, ("ZA", "Cash"): 1}
    wide = {r["country"]: (r["Card"], r["Cash"]) for r in profiling.pair_counts(df, "country", "method", wide=True, b_values=["Card", "Cash"]).collect()}
    assert wide == {"GH": (2, 1), "ZA": (0, 1)}


def test_sort_desc_and_top_k(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", None), ("d", 3.0)], "name string, v double")
    assert [r[0] for r in profiling.sort_desc(df, "v", "name").collect()] == ["d", "a", "b", "c"]
    assert [r[0] for r in profiling.top_k(df, "v", 2, "name").collect()] == ["d", "a"]


def test_round_to_and_time_text(spark):
    df = spark.createDataFrame([(1.015, "2026-06-01", "2026-06-01 10:20:30")], "x double, d string, t string")
    row = df.select(
        E.round_to("x", 2).alias("even"),
        E.round_to("x", 2, E.HALF_UP).alias("up"),
        E.parse_time("d").alias("pd"),
        E.parse_time("t").alias("pt"),
        E.format_time(E.parse_time("t")).alias("ft"),
        E.format_time(F.lit(None).cast("timestamp_ntz")).alias("fn"),
    ).first()
    assert row["even"] == 1.01 and row["up"] == 1.02
    assert row["pd"] == dt.datetime(2026, 6, 1) and row["pt"] == dt.datetime(2026, 6, 1, 10, 20, 30)
    assert row["ft"] == "2026-06-01 10:20:30" and row["fn"] is None


def test_read_csv_with_and_without_schema(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, 2.5)], "s string, n int, x double")
    csv_io.write_csv(df, str(tmp_path / "t"))
    assert csv_io.read_csv(spark, str(tmp_path / "t"), df.schema).collect() == df.collect()
    inferred = csv_io.read_csv(spark, str(tmp_path / "t"))
    assert dict(inferred.dtypes) == {"s": "string", "n": "int", "x": "double"}


@pytest.mark.parametrize("most", [0, 1000])
def test_rare_copies_are_found_without_grouping_distinct_rows(spark, monkeypatch, most):
    monkeypatch.setattr(cleaning, "MAX_BROADCAST_HASHES", most)
    # the third and fourth row have the same hash but are no copies
    rows = [(1, "a", None), (1, "a", None), (2, None, "b"), (2, "b", None), (3, None, None)] + [(n, "c", "d") for n in range(4, 50)]
    table = spark.createDataFrame(rows, "n int, x string, y string")
    alone, others = cleaning.split_by_shared_hash(table)
    assert (alone.count(), others.count()) == ((0, 51) if most == 0 else (47, 4))
    assert sorted(map(str, cleaning.dedup_rare_copies(table).collect())) == sorted(map(str, table.distinct().collect()))


def test_audit_groups_only_rows_that_may_have_copies(spark, monkeypatch):
    grouped, row_copies = [], profiling.row_copies
    monkeypatch.setattr(profiling, "row_copies", lambda df: grouped.append(df.count()) or row_copies(df))
    table = spark.createDataFrame([(1, -2), (1, -2), (1, -2), (2, None), (3, -1), (4, 5)], "id int, quantity int")
    found = {(r["check"], r["column_name"]): r["defect_count"] for r in audit._audit_table(table, "orders", "quantity").collect()}
    assert found == {("rows", None): 6, ("duplicates", None): 2, ("nulls", "quantity"): 1, ("negative_quantity", "quantity"): 2}
    assert grouped == [3]
