"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.session import materialize

#: Hash bits looked at beyond those that shards of equal size would need.
SPARE_BITS = 4

#: Sizes and numbers of documents by hash prefix.
Sizes = dict[int, tuple[int, int]]


def split_buckets(cells: Sizes, bits: int, limit: int) -> list[tuple[str, int, bool]]:
    """For every cell its bucket as a string of bits, and whether the bucket is still too large.

    ``cells`` are keyed by the first ``bits`` bits of the hash. Starting from one bucket for all, a
    bucket splits on its next bit while it is over the limit and holds more than one document.
    """
    by_depth = [cells]
    for _ in range(bits):
        wider: Sizes = {}
        for prefix, (size, count) in by_depth[0].items():
            before = wider.get(prefix >> 1, (0, 0))
            wider[prefix >> 1] = (before[0] + size, before[1] + count)
        by_depth.insert(0, wider)
    found = []
    for cell in cells:
        for depth in range(bits + 1):
            size, count = by_depth[depth][cell >> (bits - depth)]
            fits = size <= limit or count == 1
            if fits or depth == bits:
                found.append((f"{cell >> (bits - depth):b}".zfill(depth)[-depth:] if depth else "", cell, not fits))
                break
    return found


def split_groups(cells: DataFrame, bits: int, limit: int) -> DataFrame:
    """Split the ``cells`` of every (``shard``, ``top``) in a task: ``name`` of each one's bucket, and if it is still ``open``."""

    def split(table: pa.Table) -> pa.Table:
        sizes = {cell: (size, count) for cell, size, count in zip(*(table.column(name).to_pylist() for name in ("cell", "size", "count")), strict=True)}
        names, found, still_open = zip(*split_buckets(sizes, bits, limit), strict=True)
        first = table.slice(0, 1)
        rows = {name: first.column(name).to_pylist() * len(found) for name in ("shard", "top")}
        return pa.table({**rows, "cell": found, "name": names, "open": still_open})

    return cells.groupBy("shard", "top").applyInArrow(split, "shard string, top long, cell long, name string, open boolean")


def build_directory(cells: DataFrame, bits: int, limit: int) -> DataFrame:
    """Bucket (``name``) of every ``cell`` of every shard, and whether it is still ``open``, as too large at all ``bits``.

    ``cells`` has ``shard``, ``cell``, ``size`` and ``count``. The upper half of the bits is split first,
    then the lower half within each upper prefix that is still too large, so no task holds more than
    about the root of all cells.
    """
    low = bits - bits // 2
    cells = cells.withColumn("top", F.shiftright("cell", low))
    upper = cells.groupBy("shard", F.lit(0).cast("long").alias("top"), F.col("top").alias("cell")).agg(F.sum("size").alias("size"), F.sum("count").alias("count"))
    upper = split_groups(upper, bits - low, limit).select("shard", F.col("cell").alias("top"), F.col("name").alias("prefix"), "open")
    upper = materialize(upper, "shard-directory")
    placed = cells.join(upper, ["shard", "top"])
    inner = F.col("cell").bitwiseAND(F.lit((1 << low) - 1))
    lower = split_groups(placed.where("open").withColumn("cell", inner), low, limit).join(upper.drop("open"), ["shard", "top"])
    return placed.where("not open").select("shard", "cell", F.col("prefix").alias("name"), "open").union(
        lower.select("shard", F.shiftleft("top", low).bitwiseOR(F.col("cell")), F.concat("prefix", "name"), "open")
    )


def assign_shards(docs: DataFrame, size: Column, limit: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``n_bytes`` to every row; columns of these names are replaced.

    A shard holds at most ``limit`` bytes by ``size`` (null: 0), or one larger document. Its name starts
    with the bits that the hashes of its keys begin with. Only buckets over the limit split on another
    bit, so shards differ in depth, and a table that grows splits only the shards that fill up.

    Rows with equal keys (null ones too) cannot part by the key's hash. A bucket that they fill splits
    on by hashes of row numbers, whose bits follow after a dot. For this, ``docs`` must give its
    rows in the same order each time it is read, as a stored table does.

    The directory has about 2 ** SPARE_BITS cells for each shard that the data fill. It is a table,
    built by tasks and joined to the rows, which are not shuffled while it is small.
    """
    own = [name for name in docs.columns if name not in ("shard", "n_bytes")]
    rows = docs.select(
        *own, F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"), F.xxhash64(key).alias("_hash"), F.monotonically_increasing_id().alias("_row")
    )
    rows = rows.withColumns({"shard": F.lit(""), "_open": F.lit(True)})
    level = 0
    while True:
        largest = rows.where("_open").groupBy("shard").agg(F.sum("n_bytes").alias("size")).agg(F.max("size")).first()[0] or 0
        bits = max(1, math.ceil(math.log2(max(1, largest / limit)))) + SPARE_BITS
        cell = F.when(F.col("_open"), F.shiftrightunsigned("_hash", 64 - bits))
        rows = rows.withColumn("_cell", cell)
        cells = rows.where("_open").groupBy("shard", F.col("_cell").alias("cell")).agg(F.sum("n_bytes").alias("size"), F.count("*").alias("count"))
        found = build_directory(materialize(cells, "shard-cells"), bits, limit)
        name = F.concat("shard", F.lit("." * (level > 0)), "name")
        directory = materialize(found.select("shard", F.col("cell").alias("_cell"), name.alias("_new"), F.col("open").alias("_still")), "shard-directory")
        rows = rows.join(directory, ["shard", "_cell"], "left")
        rows = rows.withColumns({"shard": F.coalesce("_new", "shard"), "_open": F.coalesce("_still", F.lit(False))}).drop("_new", "_still", "_cell")
        if directory.where("_still").isEmpty():
            return rows.select(*own, "shard", "n_bytes")
        level += 1
        rows = rows.withColumn("_hash", F.xxhash64("_row", F.lit(level)))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one file in a folder of its own under ``path``, which must not exist."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
