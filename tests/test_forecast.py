"""Models that look ahead see nothing of the time that they predict."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopsignal.plans import pseudonyms
from shopsignal.plans.features import read_inputs
from shopsignal.sources import tables


@pytest.mark.parametrize("name,column", [("purchases", "transaction_date"), ("browse_sessions", "session_date"), ("product_interactions", "interaction_date")])
def test_pseudonyms_keep_all_links(spark, small_dir, tmp_path, name, column):
    pseudonyms.pseudonymized_export(spark, small_dir, str(tmp_path / "out"), str(tmp_path / "keys"))
    keys = spark.read.parquet(str(tmp_path / "keys"))
    assert keys.count() == keys.select("new_id").distinct().count()
    old = tables.stored_table(spark, small_dir, name).join(keys, "customer_id")
    new = tables.stored_table(spark, str(tmp_path / "out"), name)
    want = old.withColumn("customer_id", F.col("new_id")).withColumn(column, F.col(column) - F.expr("interval 364 days")).select(new.columns)
    assert new.count() == want.count() and new.exceptAll(want).count() == 0
