"""A hand-worked feature case pinning the 60-day boundaries, the sentinel and a rounding tie.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopsignal import schemas
from shopsignal.operators.cleaning import clean_shoppers
from shopsignal.plans.features import build_customer_features, label_churn
from shopsignal.plans.audit import _audit_table

AS_OF = "2026-06-01"


def _shoppers(spark):
    rows = [
        ("C1", "Female", 30.0, "Ghana", dt.date(2025, 6, 1)),
        ("C2", "Male", None, "South Africa", dt.date(2025, 6, 1)),
        ("C3", None, 41.0, "Ghana", dt.date(2026, 1, 1)),
        ("C4", "Female", 25.0, "Kenya", dt.date(2026, 4, 2)),
        ("C5", "Male", 50.0, "Nigeria", dt.date(2025, 6, 1)),
    ]
    full = [(c, "F", "L", g, a, "City", country, d, "Bronze", "Mobile", "Organic", "f.l1@example.com") for c, g, a, country, d in rows]
    return spark.createDataFrame(full, schemas.SHOPPERS)


def _purchases(spark):
    def t(day):
        return dt.datetime.fromisoformat(day)

    rows = [
        ("T1", "C1", t("2026-04-02"), "Books", 1, "10.00", "Mobile Money", False),
        ("T1", "C1", t("2026-04-02"), "Books", 1, "10.00", "Mobile Money", False),
        ("T2", "C1", t("2026-01-10"), "Beauty", 1, "10.25", "Mobile Money", True),
        ("T3", "C2", t("2026-04-01"), "Books", 2, "24.00", "Credit Card", False),
        ("T4", "C2", t("2026-05-30"), "Sports", -1, "20.00", "Credit Card", False),
        ("T5", "C4", t("2026-05-01"), "Books", 0, "0.00", "Mobile Money", False),
        ("T6", "C5", t("2026-06-11"), "Electronics", 1, "8000.00", "Bank Transfer", False),
        ("T7", "C9", t("2026-05-01"), "Books", 1, "12.00", "Credit Card", False),
    ]
    full = [
        (tid, cid, ts, "PROD-0001", cat, "Item", q, Decimal("1.00"), Decimal(amt), pay, 0.0, ret)
        for tid, cid, ts, cat, q, amt, pay, ret in rows
    ]
    return spark.createDataFrame(full, schemas.PURCHASES)


def _sessions(spark):
    rows = [("S1", "C1", 0.7, 1, True), ("S2", "C1", 15.05, 9, False), ("S3", "C1", 20.0, 12, False), ("S4", "C3", 4.0, 3, False)]
    full = [(s, c, dt.datetime(2026, 1, 1), d, p, "Mobile", b) for s, c, d, p, b in rows]
    return spark.createDataFrame(full, schemas.BROWSE_SESSIONS)


EXPECTED = {
    # customer: frequency, spent, aov, returns, categories, return_rate, dur, pages, sessions, bounce, recency, tenure, churned
    "C1": (2, 20.25, 10.12, 1, 2, 0.5, 11.92, 7.33, 3, 0.3333, 60, 365, 0),
    "C2": (1, 24.0, 24.0, 0, 1, 0.0, 0.0, 0.0, 0, 0.0, 61, 365, 1),
    "C3": (0, 0.0, 0.0, 0, 0, 0.0, 4.0, 3.0, 1, 0.0, 999, 151, 1),
    "C4": (0, 0.0, 0.0, 0, 0, 0.0, 0.0, 0.0, 0, 0.0, 999, 60, 0),
    "C5": (1, 8000.0, 8000.0, 0, 1, 0.0, 0.0, 0.0, 0, 0.0, -10, 365, 0),
}
COLS = [
    "purchase_frequency", "total_spent", "avg_order_value", "total_returns", "unique_categories", "return_rate",
    "avg_session_duration", "avg_pages_per_session", "total_sessions", "bounce_rate", "recency_days",
    "customer_tenure_days", "is_churned",
]


@pytest.fixture(scope="module")
def inputs(spark):
    return _shoppers(spark), _purchases(spark), _sessions(spark)


def test_features_and_label(inputs):
    got = label_churn(build_customer_features(*inputs, AS_OF)).collect()
    assert len(got) == 5
    for row in got:
        assert tuple(row[c] for c in COLS) == EXPECTED[row["customer_id"]], row["customer_id"]
    assert [f.name for f in build_customer_features(*inputs, AS_OF).schema.fields] == schemas.CUSTOMER_FEATURES.fieldNames()


def test_last_purchase_date_only_for_buyers(inputs):
    got = {r["customer_id"]: r["last_purchase_date"] for r in build_customer_features(*inputs, AS_OF).collect()}
    assert got["C1"] == dt.datetime(2026, 4, 2) and got["C2"] == dt.datetime(2026, 4, 1)
    assert got["C3"] is None and got["C4"] is None


def test_half_up_rounding_breaks_the_tie_upwards(inputs):
    got = {r["customer_id"]: r for r in build_customer_features(*inputs, AS_OF, rounding="half_up").collect()}
    assert got["C1"]["avg_order_value"] == 10.13


def test_null_recency_for_non_buyers_gives_no_churn(inputs):
    rows = {r["customer_id"]: r for r in label_churn(build_customer_features(*inputs, AS_OF, never_purchased=None)).collect()}
    assert rows["C3"]["recency_days"] is None and rows["C3"]["is_churned"] == 0


def test_kept_bounced_sessions_are_null_without_sessions(inputs):
    df = build_customer_features(*inputs, AS_OF, keep_bounced=True)
    cols = df.columns
    assert cols.index("bounced_sessions") == cols.index("total_sessions") + 1
    got = {r["customer_id"]: r["bounced_sessions"] for r in df.collect()}
    assert got == {"C1": 1, "C2": None, "C3": 0, "C4": None, "C5": None}


def test_audit_and_median(inputs):
    shoppers, purchases, _ = inputs
    audit = {(r["check"], r["column_name"]): r["defect_count"] for r in _audit_table(shoppers, "shoppers", None).collect()}
    assert audit[("nulls", "age")] == 1 and audit[("nulls", "gender")] == 1 and audit[("duplicates", None)] == 0
    p = {(r["check"], r["column_name"]): r["defect_count"] for r in _audit_table(purchases, "purchases", "quantity").collect()}
    assert p[("duplicates", None)] == 1 and p[("negative_quantity", "quantity")] == 1 and p[("rows", None)] == 8
    filled = {r["customer_id"]: (r["age"], r["gender"]) for r in clean_shoppers(shoppers).collect()}
    assert filled["C2"][0] == 35.5 and filled["C3"][1] == "Unknown" and filled["C1"] == (30.0, "Female")
