"""How often buyers will come back and what that is worth: a BG/NBD model fitted on the cluster.

While active, a buyer's purchase days follow each other at a constant rate, and after each repeat purchase the
buyer may leave for good. Rates vary between buyers by a gamma distribution (``r``, ``alpha``), the chances of
leaving by a beta distribution (``a``, ``b``).
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators.cleaning import clean_purchases
from shopsignal.session import materialize, new_work_dir
from shopsignal.sources import tables

log = logging.getLogger(__name__)

#: Dates at which the future is estimated; a year after the first one is known.
CUTOFFS = ("2025-06-01", "2026-06-01")

#: Days that an estimate looks ahead.
HORIZON = 365

#: Names of the model's parameters.
PARAMETERS = ("r", "alpha", "a", "b")


def log_likelihood(logs: np.ndarray, repeats: np.ndarray, recency: np.ndarray, age: np.ndarray, buyers: np.ndarray) -> tuple[float, np.ndarray]:
    """Log-likelihood of buyer histories and its gradient, both by the logarithms of the parameters.

    As repeats are whole numbers, ratios of gamma functions are products, taken from running sums.
    """
    r, alpha, a, b = np.exp(logs)
    steps = np.arange(int(repeats.max(initial=0)))

    def rising(start: float) -> tuple[np.ndarray, np.ndarray]:
        sums = [np.concatenate([[0.0], np.cumsum(terms)])[repeats] for terms in (np.log(start + steps), 1 / (start + steps))]
        return sums[0], sums[1]

    (log_r, by_r), (log_b, by_b), (log_ab, by_ab) = rising(r), rising(b), rising(a + b)
    again = repeats > 0
    chance = np.maximum(b + repeats - 1, 1e-300)  # only used where there are repeats
    active = -(r + repeats) * np.log(alpha + age)
    left = np.where(again, np.log(a) - np.log(chance) - (r + repeats) * np.log(alpha + recency), -np.inf)
    either = np.logaddexp(active, left)
    stays, leaves = np.exp(active - either), np.exp(left - either)
    value = log_r + r * np.log(alpha) + log_b - log_ab + either
    gradient = (
        r * (by_r + np.log(alpha) - stays * np.log(alpha + age) - leaves * np.log(alpha + recency)),
        r - alpha * (r + repeats) * (stays / (alpha + age) + leaves / (alpha + recency)),
        leaves - a * by_ab,
        b * (by_b - by_ab - np.where(again, leaves / chance, 0)),
    )
    return float(value @ buyers), np.array([part @ buyers for part in gradient])


def fit(histories: DataFrame, precision: float = 1e-10) -> dict[str, float]:
    """Parameters with the highest likelihood of ``histories`` (``repeats``, ``recency``, ``age``), by Newton's method.

    Equal histories are counted once. Every pass sums the likelihood and its gradient over the cluster,
    at the new parameters and close beside them, which gives the second derivatives. It ends when a
    further step promises a gain of less than ``precision`` per buyer.
    """
    counted = materialize(histories.groupBy("repeats", "recency", "age").agg(F.count("*").alias("buyers")), "buyer-histories")
    totals = counted.agg(F.sum("buyers"), F.sum(F.col("buyers") * F.col("repeats")), F.sum(F.col("buyers") * F.col("age"))).first()
    if not totals[0]:
        return {}
    size = len(PARAMETERS)
    nearby = np.vstack([np.zeros(size), 1e-4 * np.eye(size), -1e-4 * np.eye(size)])

    def sums_at(logs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        points = logs + nearby

        def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = [column.to_numpy() for column in batch.columns]
                found = [log_likelihood(point, *columns) for point in points]
                yield pa.RecordBatch.from_pydict({f"v{at}": [x] for at, x in enumerate(np.concatenate([[value, *gradient] for value, gradient in found]))})

        names = [f"v{at}" for at in range(len(points) * (size + 1))]
        summed = counted.mapInArrow(evaluate, ", ".join(f"{name} double" for name in names)).agg(*[F.sum(name) for name in names]).first()
        rows = np.array(summed).reshape(len(points), size + 1) / totals[0]
        curves = (rows[1 : size + 1, 1:] - rows[size + 1 :, 1:]) / 2e-4
        return rows[0, 0], rows[0, 1:], (curves + curves.T) / 2

    logs = np.log([1, max(totals[2], 1) / max(totals[1], 1), 1, 3])
    value, gradient, curves = sums_at(logs)
    damping = 0.0
    for _ in range(200):
        lowest = np.linalg.eigvalsh(-curves)[0]
        step = np.linalg.solve(-curves + (damping + max(0.0, 1e-6 - lowest)) * np.eye(size), gradient)
        step *= min(1, 2 / np.abs(step).max(initial=1e-300))
        if gradient @ step < precision:
            break
        following = sums_at(logs + step)
        if following[0] >= value:
            logs, (value, gradient, curves), damping = logs + step, following, damping / 10 if damping > 1e-8 else 0.0
        else:
            damping = max(10 * damping, 1e-4)
    return dict(zip(PARAMETERS, np.exp(logs).tolist(), strict=True))


def expected_repeats(parameters: dict[str, float], repeats: np.ndarray, recency: np.ndarray, age: np.ndarray, days: float = HORIZON) -> np.ndarray:
    """Expected purchase days in the next ``days`` days, given each buyer's history."""
    r, alpha, a, b = (parameters[name] for name in PARAMETERS)
    if abs(a - 1) < 1e-6:
        a = 1 + 1e-6  # the formula has a removable gap at 1
    share = days / (alpha + age + days)
    top, low = a + b + repeats - 1, (a + b - 1 - r, a - 1)
    series, term, at = np.ones(len(share)), np.ones(len(share)), 0
    while at < 100_000 and np.abs(term).max(initial=0) > 1e-16:
        term = term * (low[0] + at) * (low[1] + at) / ((top + at) * (at + 1)) * share
        series += term
        at += 1
    ahead = top / (a - 1) * (1 - (1 - share) ** (a - 1) * series)
    odds = np.where(repeats > 0, a / np.maximum(b + repeats - 1, 1e-300) * ((alpha + age) / (alpha + recency)) ** (r + repeats), 0)
    return ahead / (1 + odds)


def estimates_at(spent: DataFrame, cutoff: str) -> tuple[DataFrame, dict[str, float]]:
    """One row per buyer up to ``cutoff`` with the expected purchase days and spend of the next HORIZON days.

    ``spent`` has ``customer_id``, ``transaction_date`` and ``amount``. Only rows up to the cutoff enter
    the model; those after it are merely counted as ``actual_days``, null if the horizon has not passed.
    """
    end = F.lit(cutoff).cast("timestamp_ntz")
    day, known = F.to_date("transaction_date"), F.col("transaction_date") <= end
    ahead = ~known & (F.col("transaction_date") <= end + F.expr(f"interval {HORIZON} days"))
    days = spent.groupBy("customer_id", day.alias("day")).agg(
        F.bool_or(known).alias("known"), F.bool_or(ahead).alias("ahead"), F.sum(F.when(known, F.col("amount"))).alias("amount")
    )
    first, last = (pick(F.when(F.col("known"), F.col("day"))) for pick in (F.min, F.max))
    buyers = days.groupBy("customer_id").agg(
        F.count_if("known").alias("purchase_days"),
        F.datediff(last, first).alias("recency"),
        F.datediff(F.lit(cutoff).cast("date"), first).alias("age"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("amount"),
        F.count_if("ahead").alias("actual_days"),
    )
    buyers = materialize(buyers.where("purchase_days > 0").withColumn("repeats", F.col("purchase_days") - 1), "buyers")
    parameters = fit(buyers)

    @F.pandas_udf("double")
    def expect(repeats: pd.Series, recency: pd.Series, age: pd.Series) -> pd.Series:
        return pd.Series(expected_repeats(parameters, *(values.to_numpy(float) for values in (repeats, recency, age))))

    found = buyers.withColumn("expected_days", expect("repeats", "recency", "age"))
    over = F.lit(cutoff < CUTOFFS[-1])
    return found.select(
        F.lit(cutoff).cast("date").alias("cutoff"),
        "customer_id",
        "purchase_days",
        "expected_days",
        (F.col("expected_days") * F.col("amount") / F.col("purchase_days")).alias("expected_spend"),
        F.when(over, F.col("actual_days")).alias("actual_days"),
    ), parameters


def backtest(estimates: DataFrame) -> DataFrame:
    """Mean squared error of ``expected_days`` per cutoff, beside that of expecting the mean of every buyer."""
    known = estimates.where("actual_days is not null")
    error = F.avg(F.pow(F.col("expected_days") - F.col("actual_days"), F.lit(2)))
    return known.groupBy("cutoff").agg(F.count("*").alias("buyers"), error.alias("squared_error"), F.var_pop("actual_days").alias("squared_error_of_mean"))


def shopper_lifetime_value(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Expected purchase days and spend of every buyer in the next year, at both CUTOFFS.

    The fitted parameters and the backtest errors are written to ``parameters`` and ``backtest`` in
    ``output``, by default a fresh folder of the checkpoint root.
    """
    root = output or new_work_dir(spark, "lifetime_value")
    spent = clean_purchases(tables.purchases(spark, data_dir)).groupBy("customer_id", "transaction_date").agg(F.sum("total_amount").alias("amount"))
    spent = materialize(spent, "purchase-times")
    results = [estimates_at(spent, cutoff) for cutoff in CUTOFFS]
    fitted = [(cutoff, *[parameters[name] for name in PARAMETERS]) for cutoff, (_, parameters) in zip(CUTOFFS, results, strict=True) if parameters]
    spark.createDataFrame(fitted, "cutoff string, " + ", ".join(f"{name} double" for name in PARAMETERS)).coalesce(1).write.json(f"{root}/parameters")
    estimates = materialize(results[0][0].union(results[1][0]), "lifetime-value")
    errors = backtest(estimates)
    errors.coalesce(1).write.json(f"{root}/backtest")
    for row in errors.collect():  # one row per cutoff
        log.info("%s: squared error %.3f, of the mean %.3f", row["cutoff"], row["squared_error"], row["squared_error_of_mean"])
    return estimates
