"""Lifetime value, demand levels and forecasts: known parameters, planted changes and held-out weeks."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsignal.plans import demand, lifetime


def test_known_parameters_are_recovered(spark):
    """Made-up buyers do what the model assumes."""
    rng = np.random.default_rng(11)
    r, alpha, a, b = 1.5, 40.0, 1.2, 3.0
    count = 20_000
    rates, leaving, ages = rng.gamma(r, 1 / alpha, count), rng.beta(a, b, count), rng.integers(200, 900, count)
    rows = []
    for rate, leaves, age in zip(rates, leaving, ages.tolist(), strict=True):
        now, last, repeats = 0.0, 0.0, 0
        while (now := now + rng.exponential(1 / rate)) <= age:
            last, repeats = now, repeats + 1
            if rng.random() < leaves:
                break
        rows.append((repeats, last, float(age)))
    histories = spark.createDataFrame(rows, "repeats long, recency double, age double")
    found = lifetime.fit(histories)
    assert found["r"] == pytest.approx(r, rel=0.1) and found["alpha"] == pytest.approx(alpha, rel=0.1)
    assert found["a"] / (found["a"] + found["b"]) == pytest.approx(a / (a + b), rel=0.1)


def test_gradient_and_expectation():
    rng = np.random.default_rng(2)
    repeats, age = np.array([0, 0, 1, 5, 40, 3]), np.array([0.0, 300, 300, 500, 900, 100])
    recency, buyers = np.array([0.0, 0, 120, 480, 899, 20]), rng.integers(1, 9, 6)
    logs = np.log([0.8, 30, 1.4, 2.5])
    _, gradient = lifetime.log_likelihood(logs, repeats, recency, age, buyers)
    for at in range(4):
        step = 1e-5 * np.eye(4)[at]
        slope = (lifetime.log_likelihood(logs + step, repeats, recency, age, buyers)[0] - lifetime.log_likelihood(logs - step, repeats, recency, age, buyers)[0]) / 2e-5
        assert gradient[at] == pytest.approx(slope, rel=1e-5)
    # a new buyer's expectation, by summing over rates and chances of leaving
    parameters = dict(zip(lifetime.PARAMETERS, np.exp(logs), strict=True))
    rates, leaving = rng.gamma(0.8, 1 / 30, 400_000), rng.beta(1.4, 2.5, 400_000)
    ahead = (1 - np.exp(-leaving * rates * 365)) / leaving
    got = lifetime.expected_repeats(parameters, np.array([0]), np.array([0.0]), np.array([0.0]))[0]
    published = (1.4 + 2.5 - 1) / (1.4 - 1) * (1 - (30 / 395) ** 0.8 * series(0.8, 2.5, 2.9, 365 / 395))
    assert got == pytest.approx(published, rel=1e-9)
    assert got == pytest.approx(ahead.mean(), rel=0.02)
    assert lifetime.expected_repeats(parameters | {"a": 1.0}, repeats, recency, age).min() > 0


def series(a: float, b: float, c: float, x: float) -> float:
    """Gaussian hypergeometric function by its definition."""
    total = term = 1.0
    for at in range(20_000):
        term *= (a + at) * (b + at) / ((c + at) * (at + 1)) * x
        total += term
    return total


def test_estimates_beat_the_mean_and_know_no_future(spark, mid_dir, tmp_path):
    found = lifetime.shopper_lifetime_value(spark, mid_dir, str(tmp_path))
    errors = [json.loads(line) for file in (tmp_path / "backtest").glob("part-*") for line in file.read_text().splitlines()]
    assert len(errors) == 1 and errors[0]["squared_error"] < 0.9 * errors[0]["squared_error_of_mean"]
    assert len(spark.read.json(f"{tmp_path}/parameters").collect()) == 2
    assert found.where("cutoff = '2026-06-01' and actual_days is not null").count() == 0
    assert found.where("expected_days is null or expected_days < 0 or expected_spend is null").count() == 0
    # without all that came after the first cutoff the estimates are the same
    from shopsignal.operators.cleaning import clean_purchases
    from shopsignal.sources import tables

    past = clean_purchases(tables.purchases(spark, mid_dir)).where("transaction_date <= timestamp_ntz'2025-06-01'")
    alone, _ = lifetime.estimates_at(past.select("customer_id", "transaction_date", F.col("total_amount").alias("amount")), "2025-06-01")
    both = alone.select("customer_id", F.col("expected_days").alias("again")).join(found.where("cutoff = '2025-06-01'"), "customer_id", "full")
    assert both.where("again is null or expected_days is null or abs(again - expected_days) > 1e-6 * (1 + expected_days)").count() == 0


def cost(sales: np.ndarray, starts: tuple[int, ...]) -> float:
    spread = np.mean(np.diff(sales) ** 2) / 2
    cuts = [*starts, len(sales)]
    return sum(((sales[a:b] - sales[a:b].mean()) ** 2).sum() + demand.RUN_PENALTY * math.log(len(sales)) * spread for a, b in itertools.pairwise(cuts))


def test_runs_have_the_lowest_cost():
    rng = np.random.default_rng(4)
    for _ in range(40):
        sales = np.concatenate([np.full(int(rng.integers(1, 6)), int(rng.integers(0, 30))) for _ in range(3)])[:11] + rng.integers(0, 2, 1)
        if len(sales) < 2:
            continue
        every = [(0, *cuts) for size in range(len(sales)) for cuts in itertools.combinations(range(1, len(sales)), size)]
        lowest = min(cost(sales, cuts) for cuts in every)
        best = min((cuts for cuts in every if cost(sales, cuts) <= lowest * (1 + 1e-9)), key=lambda cuts: (len(cuts), cuts))
        assert demand.level_runs(sales) == list(best)
    assert demand.level_runs(np.full(50, 3)) == [0] and demand.level_runs(np.array([7])) == [0]


def test_planted_change_is_found(spark, small_dir, monkeypatch):
    from shopsignal.sources import tables

    # made-up sales: from 2024-03-01 on five purchases a day instead of one
    days = spark.sql("select explode(sequence(date'2023-01-01', date'2026-05-31')) as day")
    rows = days.select("day", F.explode(F.expr("sequence(1, if(day < '2024-03-01', 1, 5) + cast(hash(day) % 2 = 0 as int))")).alias("number"))
    made_up = tables.purchases(spark, small_dir).limit(1).drop("transaction_id", "transaction_date", "product_id", "quantity").crossJoin(rows)
    made_up = made_up.selectExpr("*", "concat(day, '-', number) as transaction_id", "cast(day as timestamp_ntz) as transaction_date", "'P' as product_id", "1 as quantity").drop("day", "number")
    monkeypatch.setattr(demand.tables, "purchases", lambda *_: made_up)
    found = demand.demand_changepoints(spark, small_dir).orderBy("start_date").collect()
    assert [str(row["start_date"]) for row in found] == ["2023-01-01", "2024-03-01"]
    assert found[0]["change"] is None and found[1]["change"] == pytest.approx(4, abs=0.3)
    assert str(found[0]["end_date"]) == "2024-02-29" and str(found[1]["end_date"]) == "2026-05-31"


def test_forecast_beats_last_year_and_knows_no_future(spark, mid_dir, monkeypatch, tmp_path):
    found = {(r["product_category"], r["week"]): r for r in demand.category_demand_forecast(spark, mid_dir, str(tmp_path)).collect()}
    errors = json.loads(next((tmp_path / "backtest").glob("part-*.json")).read_text())
    assert errors["error"] < 0.9 * errors["error_of_last_year"]
    assert all((r["units"] is None) == (r["week"] >= demand.KNOWN_UNTIL) and r["forecast"] >= 0 for r in found.values())
    assert len(found) == 56 * len({category for category, _ in found})

    from shopsignal.sources import tables

    week = dt.date(2025, 11, 3)
    past = tables.purchases(spark, mid_dir).where(F.col("transaction_date") < F.lit(week - dt.timedelta(weeks=3)))
    monkeypatch.setattr(demand.tables, "purchases", lambda *_: past)
    for row in demand.category_demand_forecast(spark, mid_dir, str(tmp_path / "again")).where(F.col("week") == F.lit(week)).collect():
        assert row["forecast"] == pytest.approx(found[row["product_category"], week]["forecast"], rel=1e-9)
