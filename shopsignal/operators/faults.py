"""Fault injection: return a dirtied copy of a table to test cleaning at scale.

Every injector is seeded and picks rows by a draw on their values, so the
same seed and data give the same output on any cluster layout. Only the
chosen rows change, and only in the documented way.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.expressions import as_of_date, uniform
from shopsignal.operators.sampling import flag_first_n, sample_exact
from shopsignal.session import materialize

#: Factors one of which multiplies every injected outlier amount.
OUTLIER_FACTORS = (10, 50, 100)


def inject_nulls(df: DataFrame, rates: dict[str, float], key: str, seed: int = 42) -> DataFrame:
    """Blank each listed column independently with its probability, by a draw on ``key``."""
    out = []
    for c in df.columns:
        if c in rates:
            keep = uniform(seed, f"null:{c}", F.col(key)) >= F.lit(rates[c])
            out.append(F.when(keep, F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def inject_duplicates(df: DataFrame, n: int = 400, seed: int = 42, rows: int | None = None) -> DataFrame:
    """Append one copy of each of ``n`` distinct rows when the table has more than ``n`` rows.

    ``df`` must hold distinct rows (for example a cleaned table); rows are
    identified by all their columns. Pass ``rows`` when the row count is
    already known to skip counting.
    """
    if rows is None:
        rows = df.limit(n + 1).count()
    if rows <= n:
        return df
    copies = sample_exact(df, n, df.columns, seed, "duplicates")
    return df.unionByName(copies)


def _pick(df: DataFrame, n: int, seed: int, salt: str) -> DataFrame:
    return flag_first_n(df, n, df.columns, seed, salt)


def inject_sign_flips(df: DataFrame, col: str = "quantity", n: int = 50, seed: int = 42) -> DataFrame:
    """Negate ``col`` on exactly ``min(n, rows)`` distinct rows; other columns stay."""
    cols = df.columns
    picked = _pick(df, n, seed, "sign")
    return picked.select(*[F.when(F.col("_pick").isNotNull(), -F.col(c)).otherwise(F.col(c)).alias(c) if c == col else F.col(c) for c in cols])


def inject_future_dates(df: DataFrame, col: str = "transaction_date", n: int = 30, as_of: str | dt.date = "2026-06-01", max_days: int = 100, seed: int = 42) -> DataFrame:
    """Move ``col`` of ``min(n, rows)`` rows to midnight 1..``max_days`` days after ``as_of``."""
    cols = df.columns
    picked = _pick(df, n, seed, "future")
    days = (F.floor(uniform(seed, "future:days", *[F.col(c) for c in cols]) * max_days) + 1).cast("int")
    moved = F.date_add(as_of_date(as_of), days).cast("timestamp_ntz")
    return picked.select(*[F.when(F.col("_pick").isNotNull(), moved).otherwise(F.col(c)).alias(c) if c == col else F.col(c) for c in cols])


def outlier_factor(seed: int = 42, factors=OUTLIER_FACTORS) -> int:
    """The one factor used for all outliers of a seed."""
    return random.Random(f"{seed}:outlier").choice(list(factors))


def inject_outliers(df: DataFrame, col: str = "total_amount", n: int = 10, factors=OUTLIER_FACTORS, seed: int = 42) -> DataFrame:
    """Multiply ``col`` of ``min(n, rows)`` rows by one shared factor drawn from ``factors``."""
    cols = df.columns
    factor = outlier_factor(seed, factors)
    picked = _pick(df, n, seed, "outlier")
    dtype = df.schema[col].dataType
    return picked.select(
        *[
            F.when(F.col("_pick").isNotNull(), (F.col(c) * F.lit(factor)).cast(dtype)).otherwise(F.col(c)).alias(c) if c == col else F.col(c)
            for c in cols
        ]
    )


def plant_defects(
    df: DataFrame,
    eligible,
    as_of: str = "2026-06-01",
    flips: int = 50,
    future: int = 30,
    outliers: int = 10,
    duplicates: int = 400,
    seed: int = 42,
    rows: int | None = None,
) -> DataFrame:
    """Plant sign flips, future dates and outliers on distinct eligible rows, then append copies.

    ``eligible`` is a boolean column: rows no audit check flags yet. The
    first ``flips`` picks lose their quantity sign, the next ``future`` move
    past ``as_of``, the next ``outliers`` get one shared factor; then copies of
    ``duplicates`` distinct rows are appended. ``rows`` is the row count of
    ``df`` when already known.
    """
    cols = df.columns
    total = flips + future + outliers
    factor = outlier_factor(seed)
    base = df.withColumn("_ok", F.coalesce(eligible, F.lit(False)))
    ok = flag_first_n(base.where("_ok").drop("_ok"), total, cols, seed, "plant")
    rest = base.where(~F.col("_ok")).drop("_ok").withColumn("_pick", F.lit(None).cast("long"))
    marked = ok.unionByName(rest)
    p = F.col("_pick")
    days = (F.floor(uniform(seed, "plant:days", *[F.col(c) for c in cols]) * 100) + 1).cast("int")
    changed = marked.select(
        F.when(p < flips, -F.col("quantity")).otherwise(F.col("quantity")).alias("quantity"),
        F.when((p >= flips) & (p < flips + future), F.date_add(as_of_date(as_of), days).cast("timestamp_ntz"))
        .otherwise(F.col("transaction_date"))
        .alias("transaction_date"),
        F.when((p >= flips + future) & (p < total), (F.col("total_amount") * F.lit(factor)).cast(df.schema["total_amount"].dataType))
        .otherwise(F.col("total_amount"))
        .alias("total_amount"),
        *[F.col(c) for c in cols if c not in ("quantity", "transaction_date", "total_amount")],
    ).select(*cols)
    # The changed table feeds both the copy sample and the union; write it once.
    changed = materialize(changed, "planted")
    return inject_duplicates(changed, duplicates, seed, rows)
