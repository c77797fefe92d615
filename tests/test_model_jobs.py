"""The churn model jobs: reports agree with recomputed figures, and new input is never missed."""

from __future__ import annotations

import shutil

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shopsignal.operators.profiling import target_correlations
from shopsignal.operators.sampling import flag_first_n, stratified_split


def test_marks_and_splits_rank_no_whole_table(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 7 > 0, F.col("id")).alias("other"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    flagged = flag_first_n(rows, 40, ["id", "other"])
    assert sorted(r["_pick"] for r in flagged.where("_pick is not null").collect()) == list(range(40)) and flagged.count() == 5000
    split = stratified_split(rows, "label", "id", 0.2)
    assert "Window" not in split._jdf.queryExecution().executedPlan().toString()
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    assert counts == {(0, "test"): 667, (0, "train"): 2666, (1, "test"): 333, (1, "train"): 1334}
