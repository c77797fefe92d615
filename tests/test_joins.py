"""The hot-key join returns exactly the rows of the plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopsignal.operators import joins
from shopsignal.operators.joins import enrich, hot_keys


@pytest.mark.parametrize("most_broadcast", [joins.MAX_HOT_DIMENSION_ROWS, 0])
def test_hot_keys_are_found_and_join_is_unchanged(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(joins, "MAX_HOT_DIMENSION_ROWS", most_broadcast)
    # Made-up facts: key "k0" holds a third of the rows, one fact key is unknown, some keys are null.
    facts = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("k0"))
        .when(F.col("id") % 97 == 0, F.lit(None))
        .when(F.col("id") % 101 == 0, F.lit("unknown"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 200).cast("string")))
        .alias("key"),
        F.col("id").alias("fact"),
    )
    dim = spark.range(200).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"), (F.col("id") * 10).alias("attr"))
    assert "k0" in hot_keys(facts, "key", 0.05)
    for how in ("inner", "left"):
        fast = enrich(facts, dim, "key", how, share=0.05)
        plain = facts.join(dim, "key", how)
        assert fast.count() == plain.count()
        assert fast.exceptAll(plain).count() == 0 and plain.exceptAll(fast).count() == 0
