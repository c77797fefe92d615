"""Frequent paths, visits, duplicate accounts and buyer summaries against plain searches over small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from shopsignal.plans import accounts, behaviour, buyers, journeys, sales
from shopsignal.sources import tables


def follows(dated: list[tuple[int, str]], pattern: tuple[str, ...]) -> bool:
    """Whether the steps occur in this order on rising dates: each as early as possible."""
    now = -1
    for step in pattern:
        later = [date for date, own in dated if own == step and date > now]
        if not later:
            return False
        now = min(later)
    return True


def test_paths_equal_a_plain_count(spark):
    rng = random.Random(8)
    steps = {f"C{c}": [(rng.randrange(6), rng.choice("abc")) for _ in range(rng.randrange(1, 9))] for c in range(20)}
    start = dt.datetime(2026, 1, 1)
    rows = [(c, start + dt.timedelta(days=date), step) for c, own in steps.items() for date, step in own]
    frame = spark.createDataFrame(rows + rows[:5], "customer_id string, date timestamp_ntz, step string")
    found = {r["pattern"]: (r["length"], r["support"], r["share"]) for r in journeys.frequent_paths(frame, 0.2).collect()}
    expected = {}
    for length in range(1, 7):
        for pattern in itertools.product("abc", repeat=length):
            support = sum(follows(own, pattern) for own in steps.values())
            if support / len(steps) >= 0.2:
                expected[" > ".join(pattern)] = (length, support, support / len(steps))
    assert found == expected and max(length for length, _, _ in found.values()) > 2
    assert journeys.frequent_paths(frame.limit(0)).count() == 0


def test_paths_are_the_same_when_no_task_may_hold_the_steps_of_many_shoppers(spark, odd_dir, monkeypatch):
    steps = journeys.shopper_steps(spark, odd_dir)
    expected = sorted(tuple(row) for row in journeys.frequent_paths(steps).collect())
    limits = []
    miner = journeys.PrefixSpan
    monkeypatch.setattr(journeys, "LOCAL_STEPS", 1)
    monkeypatch.setattr(journeys, "PrefixSpan", lambda **params: limits.append(params["maxLocalProjDBSize"]) or miner(**params))
    assert sorted(tuple(row) for row in journeys.frequent_paths(steps).collect()) == expected != []
    assert limits == [1]


def test_steps_follow_the_catalog(spark, odd_dir):
    steps = journeys.shopper_steps(spark, odd_dir)
    assert steps.count() == steps.distinct().count() > 0
    categories = {r[0] for r in tables.product_catalog(spark, odd_dir).select("product_category").collect()}
    assert {r[0] for r in steps.select(F.split_part("step", F.lit(":"), F.lit(2))).distinct().collect()} <= categories
    assert steps.where("step like 'purchase:%'").count() > 0


def edits(a: str, b: str) -> int:
    if a == b:
        return 0
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return 1 if sum(x != y for x, y in zip(a, b, strict=True)) == 1 else 2
    return 1 if any(long[:at] + long[at + 1 :] == short for at in range(len(long))) else 2


def test_accounts_equal_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(6))) for _ in range(80)] + [None, "éa", "éa", "ab@x.org", "ba@x.org"]
    left = [(f"L{at}", rng.choice(["x", "y", None]), word) for at, word in enumerate(words)]
    right = [(f"R{at}", rng.choice(["x", "y", None]), rng.choice(words)) for at in range(60)]
    frames = [spark.createDataFrame(rows, f"{name} string, city string, email string") for rows, name in ((left, "one"), (right, "other"))]
    found = {tuple(row) for row in accounts.one_edit_pairs(*frames, "one", "other", "city", "email").collect()}
    expected = {
        (a, b, edits(text, other))
        for a, city, text in left
        for b, place, other in right
        if None not in (city, text, other) and city == place and edits(text, other) < 2
    }
    assert found == expected and {0, 1} == {count for _, _, count in found}


def test_store_accounts_ignore_case_and_outer_spaces(spark, odd_dir):
    plain = {
        name: [(r[0], (r["email"] or "").strip(" ").lower() if r["email"] is not None else None, r["city"].strip(" ").lower() if r["city"] else None) for r in frame.collect()]
        for name, frame in (("shoppers", tables.shoppers(spark, odd_dir).select("customer_id", "email", "city")), ("accounts", tables.store_accounts(spark, odd_dir).select("account_id", "email", "city")))
    }
    by_city: dict = {}
    for own, email, city in plain["shoppers"]:
        by_city.setdefault(city, []).append((own, email))
    expected = {
        (own, account, edits(email, other))
        for account, other, city in plain["accounts"]
        if other is not None and city is not None
        for own, email in by_city.get(city, [])
        if email is not None and abs(len(email) - len(other)) < 2 and edits(email, other) < 2
    }
    assert {tuple(row) for row in accounts.duplicate_shopper_accounts(spark, odd_dir).collect()} == expected
    assert len(expected) > 100


def test_summaries_answer_for_any_days_in_any_order(spark, mid_dir, tmp_path):
    purchases = tables.purchases(spark, mid_dir)
    store = str(tmp_path / "days")
    late = purchases.where("transaction_date >= timestamp_ntz'2025-01-01'")
    for part in (late, purchases.where("transaction_date < timestamp_ntz'2025-01-01'"), late.where("hash(transaction_id) % 3 = 0")):
        buyers.add_purchases(part, store)
    stored = spark.read.parquet(store)
    valid = purchases.where("quantity > 0").select("customer_id", F.to_date("transaction_date").alias("day"))
    for first, last in (("2024-02-10", "2024-02-10"), ("2024-11-28", "2025-03-02"), ("2023-01-01", "2026-05-31"), ("2030-01-01", "2030-01-02")):
        exact = valid.where(F.col("day").between(first, last)).select("customer_id").distinct().count()
        assert buyers.buyers_between(stored, first, last) == pytest.approx(exact, rel=0.05, abs=1)

    months = valid.select("customer_id", F.trunc("day", "month").alias("month")).distinct().collect()
    by_month: dict[dt.date, set] = {}
    for customer, month in months:
        by_month.setdefault(month, set()).add(customer)
    rows = buyers.month_pairs(stored).collect()
    assert len(rows) == 41 * 42 // 2
    for row in rows:
        span = set().union(*[own for month, own in by_month.items() if row["first_month"] <= month <= row["last_month"]])
        one, other = (by_month.get(row[name], set()) for name in ("first_month", "last_month"))
        assert abs(row["buyers_between"] - len(span)) <= 0.05 * len(span) + 1
        assert abs(row["buyers_both"] - len(one & other)) <= 0.05 * len(one | other) + 1


def test_a_week_without_interactions_ends_a_visit(spark, monkeypatch):
    day = dt.datetime(2026, 1, 1)
    # made-up events: 6 days apart, then exactly 7; the second is re-sent
    events = [("C", "P1", "view", day, None), ("C", "P2", "review", day + dt.timedelta(6), 4.0), ("C", "P2", "review", day + dt.timedelta(6), 4.0), ("C", "P1", "view", day + dt.timedelta(13), None)]
    bought = [("C", "P1", day + dt.timedelta(13), 1), ("C", "P2", day + dt.timedelta(14), 1), ("C", "P1", day + dt.timedelta(12), 0)]
    from shopsignal import schemas

    monkeypatch.setattr(journeys.tables, "product_interactions", lambda *_: spark.createDataFrame(events, schemas.PRODUCT_INTERACTIONS))
    monkeypatch.setattr(journeys.tables, "purchases", lambda *_: spark.createDataFrame(bought, "customer_id string, product_id string, transaction_date timestamp_ntz, quantity int"))
    found = sorted(tuple(row) for row in journeys.interaction_visits(spark, "").collect())
    assert found == [("C", day, day + dt.timedelta(6), 2, 2, False), ("C", day + dt.timedelta(13), day + dt.timedelta(13), 1, 1, True)]


def test_buyers_of_a_level_are_counted_without_a_row_per_buyer_and_level(spark):
    day = dt.date(2026, 1, 1)
    rows = [("C1", day, "Ghana", "Books", "card"), ("C1", day, "Ghana", "Toys", "card"), ("C1", day, "Kenya", "Toys", None), ("C2", day, None, "Toys", None), (None, day, None, "Toys", None)]
    sold = spark.createDataFrame(rows, "customer_id string, month date, country string, product_category string, payment_method string")
    found = {tuple(row)[:-1]: row["buyers"] for row in sales.buyers_by_level(sold).collect()}
    expected = {}
    for customer, *values in rows:
        for kept in itertools.product([True, False], repeat=4):
            level = "+".join(name for name, own in zip(sales.DIMENSIONS, kept, strict=True) if own) or "all"
            key = (level, *[value if own else None for value, own in zip(values, kept, strict=True)])
            expected.setdefault(key, set()).update({customer} - {None})
    assert found == {key: len(buyers) for key, buyers in expected.items() if buyers}


def test_recommendations_take_more_tasks_when_there_are_more_purchases(spark, small_dir, monkeypatch):
    def ranks(found):
        return sorted((row["customer_id"], row["rank"], row["product_id"]) for row in found.collect())

    expected = ranks(behaviour.product_recommendations(spark, small_dir))
    monkeypatch.setattr(behaviour, "TASK_PURCHASES", 100)
    found = behaviour.product_recommendations(spark, small_dir)
    bought = tables.purchases(spark, small_dir).where("quantity > 0").select("customer_id", "product_id").distinct().count()
    assert found.rdd.getNumPartitions() >= bought // 100 > 8
    assert ranks(found) == expected != []
