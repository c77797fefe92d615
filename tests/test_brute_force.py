"""Queries without equivalent SQL, checked against straightforward pandas recomputations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from shopsignal import schemas
from shopsignal.plans import audit, exploration


def test_latest_versions_follow_stored_order(spark, odd_dir):
    stored = pq.read_table(f"{odd_dir}/purchases.parquet").to_pandas()
    expected = stored.groupby("transaction_id", sort=False).tail(1).set_index("transaction_id")
    got = audit.latest_transaction_versions(spark, odd_dir).toPandas().set_index("transaction_id")
    assert len(got) == len(expected)
    cols = [c for c in schemas.PURCHASES.fieldNames() if c != "transaction_id"]
    for tid, row in got.iterrows():
        want = expected.loc[tid]
        for c in cols:
            a, b = row[c], want[c]
            assert (pd.isna(a) and pd.isna(b)) or a == b, (tid, c, a, b)


def test_approximate_queries_stay_within_their_error(spark, mid_dir):
    buyers = exploration.approx_distinct_buyers_by_country(spark, mid_dir).toPandas().set_index("country")
    clean = pq.read_table(f"{mid_dir}/purchases.parquet").to_pandas().drop_duplicates()
    clean = clean[clean["quantity"] > 0]
    shoppers = pq.read_table(f"{mid_dir}/shoppers.parquet").to_pandas()
    exact = clean[["customer_id"]].drop_duplicates().merge(shoppers[["customer_id", "country"]]).groupby("country").size()
    assert set(buyers.index) == set(exact.index)
    for country, n in exact.items():
        assert abs(buyers.loc[country, "approx_buyers"] - n) <= 0.05 * n

    ages = shoppers["age"].dropna().sort_values().to_numpy()
    row = exploration.approx_median_age(spark, mid_dir).first()
    assert row["non_null_ages"] == len(ages)
    lo, hi = np.searchsorted(ages, row["approx_median_age"], "left"), np.searchsorted(ages, row["approx_median_age"], "right")
    n = len(ages)
    assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n

    sessions = pq.read_table(f"{mid_dir}/browse_sessions.parquet").to_pandas().dropna(subset=["duration_minutes", "device_type"])
    for r in exploration.approx_session_duration_quantiles(spark, mid_dir).collect():
        values = np.sort(sessions.loc[sessions["device_type"] == r["device_type"], "duration_minutes"].to_numpy())
        m = len(values)
        assert r["sessions"] == m
        lo, hi = np.searchsorted(values, r["value"], "left"), np.searchsorted(values, r["value"], "right")
        assert lo - 0.01 * m <= r["q"] * m <= hi + 0.01 * m + 1
        assert math.isfinite(r["value"])
