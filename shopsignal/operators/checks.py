"""Data-quality checks: key formats, orphan references, email form, line totals, bounce flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.expressions import line_total


def key_format_counts(df: DataFrame, table: str, patterns: dict[str, str]) -> DataFrame:
    """Per key column: non-null values checked, values not fully matching the regex, and nulls.

    One aggregation pass over ``df`` for all of its key columns.
    """
    aggs = []
    for col, pattern in patterns.items():
        c = F.col(col)
        aggs += [
            F.count(c).alias(f"{col}__checked"),
            F.count_if(c.isNotNull() & ~c.rlike(pattern)).alias(f"{col}__bad"),
            F.count_if(c.isNull()).alias(f"{col}__nulls"),
        ]
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"),
            *[F.col(f"{col}__{name}").cast("long").alias(name) for name in ("checked", "bad", "nulls")],
        )
        for col in patterns
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def orphan_counts(facts: DataFrame, ref_col: str, keys: DataFrame, key_col: str, table: str) -> DataFrame:
    """Rows (copies included) and distinct values of ``ref_col`` that match no key.

    Facts are first reduced to one row per referenced value with its row
    count, so a hot value costs one row before the anti-join shuffle.
    """
    per_value = (
        facts.where(F.col(ref_col).isNotNull())
        .groupBy(F.col(ref_col).alias("_ref"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    known = keys.select(F.col(key_col).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    orphans = per_value.join(known, "_ref", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).cast("long").alias("orphan_values"),
    ).select(F.lit(table).alias("table_name"), F.lit(ref_col).alias("column_name"), "orphan_rows", "orphan_values")


def email_matches_names(first: str = "first_name", last: str = "last_name", email: str = "email", domain: str = "example.com"):
    """True when ``email`` is lower(first) '.' lower(last), a number 1-99 without leading zero, '@domain'."""
    prefix = F.concat(F.lower(F.col(first)), F.lit("."), F.lower(F.col(last)))
    suffix = F.lit("@" + domain)
    e = F.col(email)
    middle_len = F.length(e) - F.length(prefix) - F.length(suffix)
    middle = F.substr(e, F.length(prefix) + 1, middle_len)
    ok = (
        e.isNotNull()
        & (middle_len >= 1)
        & F.startswith(e, prefix)
        & F.endswith(e, suffix)
        & middle.rlike(r"^[1-9][0-9]?\z")
    )
    return F.coalesce(ok, F.lit(False))


def line_total_mismatches(purchases: DataFrame) -> DataFrame:
    """Stored rows whose amount differs from quantity x unit price x (1 - discount), to the cent."""
    expected = line_total("quantity", "unit_price", "discount_percent")
    return (
        purchases.where(F.col("total_amount").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
        .withColumn("expected_amount", expected)
        .where(F.col("total_amount") != F.col("expected_amount"))
        .select(
            "transaction_id",
            "customer_id",
            "quantity",
            "unit_price",
            "discount_percent",
            "total_amount",
            "expected_amount",
            F.when(
                F.col("expected_amount") != 0,
                (F.col("total_amount").cast("double") / F.col("expected_amount").cast("double")),
            ).alias("ratio"),
        )
    )


def bounce_flag(duration: str = "duration_minutes", pages: str = "pages_viewed", max_minutes: float = 1.0):
    """A session bounced when it lasted under ``max_minutes`` and viewed exactly one page; unknown is false."""
    return F.coalesce((F.col(duration) < F.lit(max_minutes)) & (F.col(pages) == 1), F.lit(False))
