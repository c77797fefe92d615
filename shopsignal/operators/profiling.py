"""Table profiling: shapes, null counts, duplicate counts and value counts.

Each profile is one aggregation pass over its table; per-column results are
computed as columns of a single ``agg`` and turned into rows with
``unpivot`` afterwards, so a wide table is still scanned once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name``, ``row_count`` (all stored rows) and ``column_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"),
        F.col("row_count").cast("long"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Rows of (``column_name``, ``nulls``, ``rows``) for every column of ``df`` (NaN is already null)."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    return (
        wide.unpivot(["__rows"], df.columns, "column_name", "nulls")
        .withColumnRenamed("__rows", "rows")
        .select("column_name", F.col("nulls").cast("long"), F.col("rows").cast("long"))
    )


def null_profile(df: DataFrame, name: str) -> DataFrame:
    """Columns of ``df`` holding at least one null: ``nulls`` and their ``share`` of rows."""
    return (
        null_counts(df)
        .where(F.col("nulls") > 0)
        .select(
            F.lit(name).alias("table_name"),
            "column_name",
            "nulls",
            (F.col("nulls") / F.col("rows")).cast("double").alias("share"),
        )
    )


def row_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows of ``df`` with the number of stored copies of each.

    The grouping hashes every column, and partial aggregation collapses
    copies inside each map task, so heavy duplication does not skew.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Rows per non-null value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def pair_counts(df: DataFrame, a: str, b: str, count_name: str = "count", wide: bool = False, b_values: list | None = None) -> DataFrame:
    """Rows per (``a``, ``b``) pair where both are non-null.

    ``wide=True`` pivots ``b`` into columns (one row per ``a``, 0 for absent
    pairs); pass ``b_values`` to fix the columns and skip the pass that finds
    them.
    """
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    if not wide:
        return pairs.groupBy(a, b).agg(F.count(F.lit(1)).alias(count_name))
    return pairs.groupBy(a).pivot(b, b_values).agg(F.count(F.lit(1))).na.fill(0)


def select_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Keep the ``numeric`` or the ``categorical`` (text) columns of ``df``."""
    if kind == "numeric":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    elif kind == "categorical":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return df.select(*keep)


def violation_counts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows breaking each rule (a rule column is true for a violating row), in one pass."""
    wide = df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()])
    return wide.unpivot([], list(rules), "rule", "violations").select("rule", F.col("violations").cast("long"))


def sort_desc(df: DataFrame, metric: str, tie: str) -> DataFrame:
    """Order by ``metric`` descending (nulls last), ties by ``tie`` ascending."""
    return df.orderBy(F.col(metric).desc_nulls_last(), F.col(tie).asc())


def top_k(df: DataFrame, metric: str, k: int, tie: str) -> DataFrame:
    """The ``k`` rows with the largest ``metric`` (ties by ``tie``); planned as a per-partition top-k."""
    return sort_desc(df, metric, tie).limit(k)


def target_correlations(df: DataFrame, target: str, cols: list[str]) -> DataFrame:
    """Pearson r of each column with ``target`` over pairwise-complete rows.

    Computed in one pass from co-moments (``regr_sxy`` and friends); r is
    null rather than an error when either side is constant over those rows.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        y = F.col(target).cast("double")
        sxy = F.regr_sxy(y, x)
        sxx = F.regr_sxx(y, x)
        syy = F.regr_syy(y, x)
        own, other = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
        varied = (F.min(own) != F.max(own)) & (F.min(other) != F.max(other))
        r = F.when(varied, sxy / F.sqrt(sxx * syy))
        aggs.append(r.alias(c))
    wide = df.agg(*aggs)
    return wide.unpivot([], cols, "feature", "correlation").select(
        "feature", F.col("correlation").cast("double")
    )
