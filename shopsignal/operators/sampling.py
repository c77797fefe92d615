"""Seeded, exact sampling and splitting that do not depend on partitioning.

Every row gets a reproducible draw ``u`` in [0, 1) from a seed, a purpose
salt and the row's identity (see :func:`shopsignal.functions.uniform`).
Exact sizes come from ranking rows by ``u``. A global ``row_number`` would
put all rows in one task, so ranks are built in two steps:

1. rows fall into ``FINE_BUCKETS`` buckets by ``u``; the per-bucket counts form
   a small table (bounded by the bucket count, whatever the data size) whose
   running sums give each bucket's starting rank;
2. ``row_number`` runs only inside each bucket, in parallel.

Bucket start + rank in bucket equals the global rank by (``u``, tie-breaker).
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.expressions import uniform
from shopsignal.session import materialize

#: Buckets used to spread an exact ranking over many tasks.
FINE_BUCKETS = 1 << 16

#: Most picked rows that are broadcast to mark them in their table.
MAX_BROADCAST_PICKS = 10_000

#: Draws with replacement that one task handles.
DRAWS_PER_TASK = 1_000_000


def _bucket_offsets(df: DataFrame, by: list[str], draw: str, buckets: int) -> DataFrame:
    """Per (group, bucket): row count and the number of group rows in earlier buckets."""
    counts = df.groupBy(*by, F.floor(F.col(draw) * buckets).cast("int").alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_in_bucket")
    )
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_start", F.coalesce(F.sum("_in_bucket").over(before), F.lit(0)).cast("long"))


def buckets_for(groups: int) -> int:
    """Bucket count that keeps the offsets table at most ``FINE_BUCKETS`` rows over ``groups`` groups."""
    return max(16, FINE_BUCKETS // max(1, groups))


def rank_by_draw(
    df: DataFrame,
    draw: str,
    tiebreak: list[str],
    by: list[str] | None = None,
    max_rank: Column | None = None,
    buckets: int = FINE_BUCKETS,
) -> DataFrame:
    """Add ``_rank`` (0-based) = position of each row within its ``by`` group ordered by (draw, tiebreak).

    With ``max_rank`` (a column expression over ``by`` columns, e.g. a
    quota), rows of buckets that start at or beyond it get a null rank. The
    offsets table has ``buckets`` rows per group at most; callers with many
    groups pass :func:`buckets_for` so the broadcast stays bounded.
    """
    by = by or []
    offsets = _bucket_offsets(df, by, draw, buckets)
    rows = df.withColumn("_bucket", F.floor(F.col(draw) * buckets).cast("int"))
    joined = rows.join(F.broadcast(offsets), by + ["_bucket"])
    order = Window.partitionBy(*by, "_bucket").orderBy(F.col(draw), *[F.col(c) for c in tiebreak])
    rank = F.col("_start") + F.row_number().over(order) - 1
    if max_rank is not None:
        rank = F.when(F.col("_start") < max_rank, rank)
    return joined.withColumn("_rank", rank.cast("long")).drop("_bucket", "_in_bucket", "_start")


def sample_exact(df: DataFrame, n: int, identity: list[str], seed: int = 42, salt: str = "sample", order_col: str | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement, every row equally likely.

    ``identity`` must tell stored rows apart (for raw tables with exact
    copies, use the stored position). Only buckets that can hold one of the
    first ``n`` draws are ranked; the rest are dropped before any sort.
    ``order_col`` keeps each row's draw order (0-based) under that name.
    """
    with_draw = df.withColumn("_u", uniform(seed, salt, *identity))
    offsets = _bucket_offsets(with_draw, [], "_u", FINE_BUCKETS).where(F.col("_start") < n)
    rows = with_draw.withColumn("_bucket", F.floor(F.col("_u") * FINE_BUCKETS).cast("int"))
    kept = rows.join(F.broadcast(offsets.select("_bucket", "_start")), "_bucket")
    order = Window.partitionBy("_bucket").orderBy(F.col("_u"), *[F.col(c) for c in identity])
    ranked = kept.withColumn("_rank", F.col("_start") + F.row_number().over(order) - 1)
    picked = ranked.where(F.col("_rank") < n).drop("_bucket", "_start", "_u")
    if order_col:
        return picked.withColumnRenamed("_rank", order_col)
    return picked.drop("_rank")


def stratified_quotas(class_counts: dict, test_fraction: float) -> dict:
    """Test rows per class: ceil(fraction x n) in total, shared by largest remainder.

    Each class gets floor(t x n_c / n); leftover rows go one each to the
    classes with the largest fractional parts (ties to the smaller label).
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    total = math.ceil(round(test_fraction * n, 9))
    exact = {c: total * k / n for c, k in class_counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(class_counts, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label: str, key: str, test_fraction: float = 0.2, seed: int = 42, salt: str = "split") -> DataFrame:
    """Add ``split`` = 'train' or 'test' with exact per-class test quotas.

    Within each class, the first quota rows by a seeded draw on ``key`` (unique)
    are 'test'. Only the bucket of draws in which a class reaches its quota is
    ranked, to find the row where 'train' begins; per class, its counts and
    that row reach the driver.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = stratified_quotas(counts, test_fraction)
    quota_col = F.lit(0)
    for c, q in quotas.items():
        quota_col = F.when(F.col(label).eqNullSafe(F.lit(c)), F.lit(q)).otherwise(quota_col)
    with_draw = df.withColumn("_u", uniform(seed, salt, F.col(key)))
    buckets = buckets_for(len(quotas))
    offsets = _bucket_offsets(with_draw, [label], "_u", buckets)
    reached = offsets.where((F.col("_start") <= quota_col) & (F.col("_start") + F.col("_in_bucket") > quota_col))
    rows = with_draw.select(label, key, "_u", F.floor(F.col("_u") * buckets).cast("int").alias("_bucket"))
    order = Window.partitionBy(label, "_bucket").orderBy("_u", key)
    ranked = rows.join(F.broadcast(reached), [label, "_bucket"]).withColumn("_rank", F.col("_start") + F.row_number().over(order) - 1)
    is_test = F.lit(True)  # a class without a first training row is all test
    for first in ranked.where(F.col("_rank") == quota_col).select(label, key, "_u").collect():
        before = (F.col("_u") < first["_u"]) | ((F.col("_u") == first["_u"]) & (F.col(key) < F.lit(first[key])))
        is_test = F.when(F.col(label) == first[label], before).otherwise(is_test)
    return with_draw.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_u")


def flag_first_n(df: DataFrame, n: int, identity: list[str], seed: int = 42, salt: str = "flag") -> DataFrame:
    """Add ``_pick`` (0-based draw order, or null) to exactly ``min(n, rows)`` rows.

    Rows are ordered by a seeded draw on ``identity``; picks are the first
    ``n``. The choice is the same at any partitioning. ``df`` is read twice:
    once to draw the picks, once to mark them by a join that broadcasts them
    up to MAX_BROADCAST_PICKS.
    """
    keys = [F.col(name).alias(f"_key{at}") for at, name in enumerate(identity)]
    picks = sample_exact(df, n, identity, seed, salt, order_col="_pick").select("_pick", *keys)
    same = reduce(and_, [df[name].eqNullSafe(picks[f"_key{at}"]) for at, name in enumerate(identity)])
    return df.join(F.broadcast(picks) if n <= MAX_BROADCAST_PICKS else picks, same, "left").select(*df.columns, "_pick")


def alias_table(weights: list[float]) -> list[tuple[float, int]]:
    """For every item a share and another item, so that two draws pick any item in proportion to its weight.

    The first draw picks an item evenly; the second keeps it if it falls below the share, else takes the other.
    """
    scale = len(weights) / sum(weights)
    left = [weight * scale for weight in weights]
    table = [(1.0, at) for at in range(len(weights))]
    small = [at for at, share in enumerate(left) if share < 1]
    large = [at for at, share in enumerate(left) if share >= 1]
    while small and large:
        low, high = small.pop(), large[-1]
        table[low] = (left[low], high)
        left[high] -= 1 - left[low]
        if left[high] < 1:
            small.append(large.pop())
    return table


def resample_by_weight(df: DataFrame, n: int, key: str, weight: Column, seed: int = 42, salt: str = "resample") -> DataFrame:
    """Exactly ``n`` draws with replacement, row r picked with probability w_r / sum(w).

    Rows fall into up to FINE_BUCKETS buckets by a hash of ``key``. Each draw picks a bucket in proportion to
    its total weight and then a point of that total; the row whose share covers the point is drawn. Only
    the bucket totals reach the driver. Buckets with many draws, such as that of a row with a third of all
    weight, are dealt to several tasks. Rows of weight 0 or null never appear. Output: ``draw``
    (0..n-1) and ``key``.
    """
    spark = df.sparkSession
    weighted = df.select(F.col(key), weight.cast("double").alias("_w"), uniform(seed, salt + ":index", F.col(key)).alias("_u")).where(F.col("_w") > 0)
    order = Window.partitionBy("_bucket").orderBy("_u", key, "_w").rowsBetween(Window.unboundedPreceding, 0)
    rows = weighted.withColumn("_bucket", F.floor(F.col("_u") * FINE_BUCKETS).cast("int")).withColumn("_end", F.sum("_w").over(order))
    rows = materialize(rows.select(key, "_bucket", (F.col("_end") - F.col("_w")).alias("_at"), "_end"), "resample")
    totals = sorted((r["_bucket"], r["total"]) for r in rows.groupBy("_bucket").agg(F.max("_end").alias("total")).collect())
    if not totals or n <= 0:
        return rows.limit(0).select(F.lit(0).cast("long").alias("draw"), key)
    every = sum(total for _, total in totals)
    buckets = [(bucket, total, math.ceil(n * total / every / DRAWS_PER_TASK)) for bucket, total in totals]
    choices = [(at, share, *buckets[at], *buckets[other]) for at, (share, other) in enumerate(alias_table([total for _, total in totals]))]
    names = ("_bucket", "_total", "_tasks")
    schema = "_slot int, _share double, " + ", ".join(f"{name}{side} {kind}" for side in "ab" for name, kind in zip(names, ("int", "double", "int")))
    table = F.broadcast(spark.createDataFrame(choices, schema))

    draws = spark.range(0, n, 1, max(1, math.ceil(n / DRAWS_PER_TASK))).withColumnRenamed("id", "draw")
    draws = draws.withColumn("_slot", F.floor(uniform(seed, salt + ":bucket", "draw") * len(choices)).cast("int")).join(table, "_slot")
    own = uniform(seed, salt + ":share", "draw") < F.col("_share")
    draws = draws.select("draw", *[F.when(own, F.col(f"{name}a")).otherwise(F.col(f"{name}b")).alias(name) for name in names])
    points = draws.select(
        "_bucket", F.pmod("draw", "_tasks").cast("int").alias("_task"), (uniform(seed, salt + ":row", "draw") * F.col("_total")).alias("_at"), "draw", F.lit(None).alias("_row")
    )
    tasks = F.broadcast(spark.createDataFrame([(bucket, count) for bucket, _, count in buckets], "_bucket int, _tasks int"))
    copies = rows.join(tasks, "_bucket").withColumn("_task", F.explode(F.sequence(F.lit(0), F.col("_tasks") - 1)))
    starts = copies.select("_bucket", "_task", "_at", F.lit(None).cast("long").alias("draw"), F.struct(key).alias("_row"))
    before = Window.partitionBy("_bucket", "_task").orderBy("_at", F.col("draw").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    found = starts.union(points).withColumn("_row", F.last("_row", ignorenulls=True).over(before))
    return found.where("draw is not null").select("draw", F.col(f"_row.{key}").alias(key))
