"""Lasting changes in each product's sales, and weekly forecasts per category."""

from __future__ import annotations

import datetime as dt
import logging
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators.cleaning import clean_purchases
from shopsignal.session import materialize, new_work_dir
from shopsignal.sources import tables

log = logging.getLogger(__name__)

#: Days over which sales are followed.
FIRST_DAY, LAST_DAY = dt.date(2023, 1, 1), dt.date(2026, 5, 31)

#: Cost of a further run, in multiples of the logarithm of the number of days and the day-to-day variance.
RUN_PENALTY = 3

#: Weeks that are forecast, by their Mondays; outcomes are known before KNOWN_UNTIL.
FIRST_WEEK, LAST_WEEK, KNOWN_UNTIL = dt.date(2025, 6, 2), dt.date(2026, 6, 22), dt.date(2026, 6, 1)

#: Weeks between the last purchase that a forecast may use and the end of its week.
WEEKS_AHEAD = 4

#: Waves that make up the yearly season.
WAVES = 6

#: Weight of a week beside one that is a year younger.
YEARLY_FADE = 0.7


def level_runs(sales: np.ndarray) -> list[int]:
    """Starts of the runs that cut ``sales`` (whole numbers) at the lowest total cost.

    A run costs the squared distances to its mean plus a penalty. Every best cut ends with a run
    whose start splits off a best cut of the days before it, so days are added one at a time. Costs that
    agree to nine digits are equal: fewer runs win, then earlier starts.
    """
    count = len(sales)
    sums = np.concatenate([[0], np.cumsum(sales, dtype=np.int64)])
    squares = np.concatenate([[0], np.cumsum(sales.astype(np.int64) ** 2)])
    spread = np.mean(np.diff(sales.astype(float)) ** 2) / 2 if count > 1 else 0.0
    penalty = RUN_PENALTY * math.log(count) * spread
    best = np.zeros(count + 1)
    cuts: list[tuple[int, ...]] = [()]
    for end in range(1, count + 1):
        sizes = np.arange(end, 0, -1)
        within = (sizes * (squares[end] - squares[:end]) - (sums[end] - sums[:end]) ** 2) / sizes
        costs = best[:end] + within + penalty
        lowest = costs.min()
        equal = np.flatnonzero(costs <= lowest + 1e-9 * abs(lowest))
        start = min(equal.tolist(), key=lambda at: (len(cuts[at]), (*cuts[at], at)))
        best[end] = costs[start]
        cuts.append((*cuts[start], start))
    return list(cuts[-1])


def demand_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days on which each product sold at one level: dates, mean daily sales and the change from the run before.

    Purchases are counted per product and day first, so a product is one row per day for its task.
    """
    day = F.to_date("transaction_date").alias("day")
    sold = clean_purchases(tables.purchases(spark, data_dir)).groupBy("product_id", day).agg(F.count("*").alias("sales"))
    sold = sold.where(F.col("day").between(F.lit(FIRST_DAY), F.lit(LAST_DAY)) & F.col("product_id").isNotNull())

    def runs(rows: pd.DataFrame) -> pd.DataFrame:
        sales = np.zeros((LAST_DAY - FIRST_DAY).days + 1, np.int64)
        sales[[(when - FIRST_DAY).days for when in rows["day"]]] = rows["sales"]
        starts = level_runs(sales)
        ends = [*starts[1:], len(sales)]
        means = pd.Series([sales[start:end].mean() for start, end in zip(starts, ends, strict=True)])
        return pd.DataFrame(
            {
                "product_id": rows["product_id"].iloc[0],
                "start_date": [FIRST_DAY + dt.timedelta(start) for start in starts],
                "end_date": [FIRST_DAY + dt.timedelta(end - 1) for end in ends],
                "mean_sales": means,
                "change": means.diff().astype(object).where(means.diff().notna(), None),
            }
        )

    return sold.groupBy("product_id").applyInPandas(runs, "product_id string, start_date date, end_date date, mean_sales double, change double")


def seasonal_forecast(units: np.ndarray, ahead: int) -> float:
    """Value expected ``ahead`` weeks after the last of ``units``, at least 0.

    A level, a trend and a yearly season of WAVES waves are fitted by least squares, in which older
    weeks count less. The season and the trend are held back a little, so that a short past cannot
    bend them.
    """
    if not units.any():
        return 0.0
    weeks = np.arange(len(units) + ahead) - len(units) + 1
    angles = 2 * np.pi * weeks[:, None] * np.arange(1, WAVES + 1) / (365.25 / 7)
    terms = np.hstack([np.ones((len(weeks), 1)), weeks[:, None] / 52, np.sin(angles), np.cos(angles)])
    weights = YEARLY_FADE ** (-weeks[: len(units)] / 52)
    held = np.diag([0.0, *[1.0] * (terms.shape[1] - 1)])
    known = terms[: len(units)]
    fitted = np.linalg.solve(known.T @ (weights[:, None] * known) + held, known.T @ (weights * units))
    return max(0.0, float(terms[-1] @ fitted))


def category_demand_forecast(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Units per category and week, the same week of last year, and a forecast made four weeks before the week's end.

    The absolute errors of the forecast and of last year's value are written to ``output``, by default a
    fresh folder of the checkpoint root. Purchases are added up per category and week before any model sees them.
    """
    week = F.to_date(F.date_trunc("week", F.to_date("transaction_date"))).alias("week")
    sold = clean_purchases(tables.purchases(spark, data_dir)).where(F.col("product_category").isNotNull() & (F.col("transaction_date") < F.lit(KNOWN_UNTIL)))
    weekly = sold.groupBy("product_category", week).agg(F.sum("quantity").alias("units"))

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        start = min(rows["week"].min(), FIRST_WEEK - dt.timedelta(weeks=52))
        units = np.zeros((LAST_WEEK - start).days // 7 + 1)
        units[[(when - start).days // 7 for when in rows["week"]]] = rows["units"]
        numbers = range((FIRST_WEEK - start).days // 7, len(units))
        known = (KNOWN_UNTIL - start).days // 7
        return pd.DataFrame(
            {
                "product_category": rows["product_category"].iloc[0],
                "week": [start + dt.timedelta(weeks=at) for at in numbers],
                "units": pd.array([int(units[at]) if at < known else None for at in numbers], "Int64"),
                "last_year": [int(units[at - 52]) for at in numbers],
                "forecast": [seasonal_forecast(units[1 : at - WEEKS_AHEAD + 1], WEEKS_AHEAD) for at in numbers],  # the first week may be cut short
            }
        )

    found = weekly.groupBy("product_category").applyInPandas(forecast, "product_category string, week date, units long, last_year long, forecast double")
    found = materialize(found, "demand-forecast")
    errors = found.where("units is not null").agg(
        F.sum(F.abs(F.col("forecast") - F.col("units"))).alias("error"), F.sum(F.abs(F.col("last_year") - F.col("units"))).alias("error_of_last_year")
    )
    errors.coalesce(1).write.json((output or new_work_dir(spark, "demand_forecast")) + "/backtest")
    log.info("absolute error, and that of last year: %s", errors.first())
    return found
