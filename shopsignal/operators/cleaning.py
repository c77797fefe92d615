"""Cleaning: whole-row deduplication, validity filters and null filling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.statistics import exact_medians
from shopsignal.session import materialize

#: Most hashes of repeated rows that are broadcast to find those rows.
MAX_BROADCAST_HASHES = 1_000_000


def dedup(df: DataFrame) -> DataFrame:
    """Keep one copy of each row equal in every column (nulls compare equal).

    Rows that share only a key, such as a late return record that repeats a
    transaction id, are different rows and both survive. The shuffle hashes
    all columns, so one busy customer does not pile up in a single task.
    """
    return df.dropDuplicates()


def split_by_shared_hash(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that surely have no copy, and all others, for tables in which few rows have copies.

    Rows are counted by a hash, at once, so ``df`` should be a stored table. Only those that share theirs
    can be equal. With more than MAX_BROADCAST_HASHES such hashes all rows are among the others.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    shared = materialize(hashed.groupBy("_hash").count().where("count > 1").select("_hash"), "shared-hashes")
    if shared.count() > MAX_BROADCAST_HASHES:
        return df.where(F.lit(False)), df
    alone, others = (hashed.join(F.broadcast(shared), "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return alone, others


def dedup_rare_copies(df: DataFrame) -> DataFrame:
    """The rows of :func:`dedup`; only rows that may have copies are shuffled whole (see :func:`split_by_shared_hash`)."""
    alone, others = split_by_shared_hash(df)
    return alone.union(dedup(others))


def keep_positive(df: DataFrame, col: str = "quantity") -> DataFrame:
    """Keep rows whose ``col`` is strictly positive; zero and null are dropped."""
    return df.where(F.col(col) > 0)


def keep_in(df: DataFrame, col: str, values) -> DataFrame:
    """Keep rows whose ``col`` is one of ``values`` (exact, case-sensitive)."""
    return df.where(F.col(col).isin(list(values)))


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Deduplicate whole rows, then keep only positive quantities.

    Future-dated rows, outlier amounts, null amounts or categories and rows
    of unknown customers all pass through unchanged.
    """
    return keep_positive(dedup(purchases), "quantity")


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls column by column with the given default values."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


def fill_category(df: DataFrame, cols: list[str], token: str = "Unknown") -> DataFrame:
    """Replace nulls in text columns by a category of their own."""
    return fill_defaults(df, {c: token for c in cols})


def fill_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace nulls in numeric columns by the column's exact median.

    Columns with no value at all stay null.
    """
    medians = exact_medians(df, cols)
    return fill_defaults(df, {c: m for c, m in medians.items() if m is not None})


def clean_shoppers(shoppers: DataFrame, median_cols: tuple[str, ...] = ("age",), category_cols: tuple[str, ...] = ("gender",), token: str = "Unknown") -> DataFrame:
    """Fill a null age with the exact median age and a null gender with ``Unknown``."""
    return fill_category(fill_median(shoppers, list(median_cols)), list(category_cols), token)
