"""Mixing documents to target token weights by iterative proportional fitting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.session import materialize

#: Category that stands for every value without a target of its own.
REST = "*"

#: Passes over all dimensions between two looks at the remaining deviation.
CYCLES = 8

#: Deviation from a target share at which fitting ends.
TOLERANCE = 1e-4

#: Change of every weight between two looks at which fitting ends though scarce cells keep a target out of reach.
SETTLED = 1e-6

Targets = Mapping[str, Mapping[str, float]]


def category(column: str, targets: Mapping[str, float]) -> Column:
    """The value of a dimension if it has a target, else REST (null values too)."""
    return F.when(F.col(column).isin([name for name in targets if name != REST]), F.col(column)).otherwise(F.lit(REST))


def add_level(rows: DataFrame, wanted: Column, most: Column) -> DataFrame:
    """Add ``level``, the factor for ``wanted`` at which the sum of all rows is 1 though none exceeds ``most``.

    The scarcest rows are full first. Were the first k rows full and no others, the rest would need a
    certain factor; the largest of these factors is the right one.
    """
    everything = Window.partitionBy(F.lit(0))
    scarcest_first = everything.orderBy(F.try_divide(most, wanted).asc_nulls_last())
    full = F.coalesce(F.sum(most).over(scarcest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum(wanted).over(scarcest_first.rowsBetween(0, Window.unboundedFollowing))
    return rows.withColumn("level", F.try_divide(1 - full, others)).withColumn("level", F.max("level").over(everything))


def fit_weights(cells: DataFrame, targets: Targets, least_share: float) -> DataFrame:
    """Rake the ``tokens`` of every cell to ``weight``, whose sums match the target share of every category.

    ``cells`` has one row per combination of categories, so its size is bounded by the numbers of
    targets; it is fitted in one partition without a shuffle. Each pass scales the cells of every
    category to its target, one dimension after the other. Targets of a dimension are scaled to sum to
    1 over the categories that have tokens. Without a target, REST gets what the others leave of 1, or keeps
    its own share if they leave nothing.

    No weight exceeds ``most``, the share that the whole cell has in a mix of ``least_share`` of all
    tokens. What a category lacks for its target is spread over the others of its dimension by their targets.
    Fitting ends when all targets are met, or when the weights no longer move because some are out of reach.
    ``_goal_<dimension>`` is the target share of the cell's category before scarce ones were lowered.
    """
    fitted = cells.where("tokens > 0").coalesce(1).withColumn("weight", F.col("tokens") / F.sum("tokens").over(Window.partitionBy(F.lit(0))))
    fitted = fitted.withColumn("most", F.col("weight") / least_share)
    for dimension, shares in targets.items():
        of_category = Window.partitionBy(dimension)
        left = 1 - sum(shares.values())
        shares = {REST: left, **shares} if left > TOLERANCE else shares
        target = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(dimension)]
        fitted = fitted.withColumn(f"_{dimension}", F.coalesce(target.cast("double"), F.sum("weight").over(of_category)))
        fitted = fitted.withColumn("_most", F.sum("most").over(of_category))
        fitted = fitted.withColumn("_once", (F.row_number().over(of_category.orderBy(*targets)) == 1).cast("double"))
        whole = F.sum(F.col(f"_{dimension}") * F.col("_once")).over(Window.partitionBy(F.lit(0)))
        fitted = fitted.withColumn(f"_goal_{dimension}", F.col(f"_{dimension}") / whole)
        fitted = add_level(fitted, F.col(f"_{dimension}") * F.col("_once"), F.col("_most") * F.col("_once"))
        fitted = fitted.withColumn(f"_{dimension}", F.least("_most", F.col(f"_{dimension}") * F.col("level"))).drop("_most", "_once", "level")
    while True:
        fitted = fitted.withColumn("_before", F.col("weight"))
        for _ in range(CYCLES):
            for dimension in targets:
                now = F.sum("weight").over(Window.partitionBy(dimension))
                fitted = fitted.withColumn("weight", F.least("most", F.coalesce(F.try_divide(F.col("weight") * F.col(f"_{dimension}"), now), F.lit(0.0))))
        fitted = materialize(fitted, "mixing").coalesce(1)
        off = [F.abs(F.sum("weight").over(Window.partitionBy(name)) - F.col(f"_{name}")) for name in targets]
        looked = fitted.select(F.greatest(*off, F.lit(0.0)).alias("off"), F.abs(F.col("weight") - F.col("_before")).alias("moved"))
        worst = looked.agg(F.max("off"), F.max("moved")).first()
        if (worst[0] or 0) < TOLERANCE or worst[1] < SETTLED:
            return fitted.select(*targets, *[f"_goal_{name}" for name in targets], "tokens", "weight", "most")


def mix_documents(docs: DataFrame, targets: Targets, tokens: Column, key: str = "doc_id", text_column: str = "text", seed: int = 0, least_share: float = 0.25) -> DataFrame:
    """Sample whole documents so that their tokens meet the target shares of every dimension.

    ``targets`` names columns of ``docs`` and gives shares to their values; REST stands for all other
    values. ``tokens`` counts a document's tokens. Every document of a cell is kept with the same
    probability, the cell's fitted weight over its tokens. Documents without tokens in a cell that has
    none are all kept. ``n_tokens``, ``probability`` and ``target_gap`` are added; columns of these names are
    replaced. ``target_gap`` is the largest difference between target and expected share in the mix among the
    document's categories (null in a cell without tokens): above TOLERANCE, some category is too scarce.

    The mix holds about ``least_share`` of all tokens. Cells too scarce for their weight in it are kept
    whole, and the others make up for what they lack, so one scarce category does not shrink the mix.
    If no cell is too scarce, the mix grows until the first one is kept whole.

    The draw depends on the seed, the key and the text alone, so a task that runs again keeps the same
    documents; repeated rows are kept or dropped together.
    """
    own = [name for name in docs.columns if name not in ("n_tokens", "probability", "target_gap")]
    cell = {f"_{name}": category(name, shares) for name, shares in targets.items()}
    counted = docs.select(*own, F.coalesce(tokens, F.lit(0)).cast("long").alias("n_tokens"), *[value.alias(name) for name, value in cell.items()])
    cells = counted.groupBy(*[F.col(f"_{name}").alias(name) for name in targets]).agg(F.sum("n_tokens").alias("tokens"))
    fitted = fit_weights(materialize(cells, "mixing"), targets, least_share)
    rate = F.col("weight") / F.col("most")
    level = F.greatest("level", 1 / F.max(rate).over(Window.partitionBy(F.lit(0))))
    rates = add_level(fitted, F.col("weight"), F.col("most")).withColumn("probability", F.least(F.lit(1.0), rate * level))
    expected = F.col("tokens") * F.col("probability")
    share = {name: F.try_divide(F.sum(expected).over(Window.partitionBy(name)), F.sum(expected).over(Window.partitionBy(F.lit(0)))) for name in targets}
    gap = F.greatest(F.lit(0.0), *[F.abs(value - F.col(f"_goal_{name}")) for name, value in share.items()])
    rates = materialize(rates.select(*[F.col(name).alias(f"_{name}") for name in targets], "probability", gap.alias("target_gap")), "mixing")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, text_column), 11) / F.lit(float(1 << 53))
    judged = counted.join(F.broadcast(rates), list(cell), "left").withColumn("probability", F.coalesce("probability", F.lit(1.0)))
    return judged.where(draw < F.col("probability")).select(*own, "n_tokens", "probability", "target_gap")
