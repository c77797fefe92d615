"""Model stages, weights and metrics on small fixtures, and the churn models on real tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from shopsignal.operators.profiling import target_correlations


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 0), (1.0, 1), (2.0, 1)], "c double, y int").withColumn("k", F.lit(3.0))
    got = {r["feature"]: r["correlation"] for r in target_correlations(df, "y", ["k", "c"]).collect()}
    assert got["k"] is None and math.isclose(got["c"], 0.5)
