"""Best-fit packing of token pieces into fixed-length sequences.

The lengths of all pieces form a histogram of at most ``capacity`` counts, however large the corpus.
A linear program over configurations (multisets of lengths that fit one sequence) is solved on that
histogram, rounded to whole sequences, and the pieces are then dealt to the planned places by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.session import materialize

#: Rounds of price updates; each adds up to one configuration per length.
PRICE_ROUNDS = 40

#: The program is solved again for the pieces left over by rounding until they are this share of all.
LEFT_SHARE = 0.03

#: It is not solved again after placing less than this share of the pieces it was given.
PLACED_SHARE = 0.1

#: Sequences over the lower bound, as a share, from which sequences with room to spare are planned too.
SPARE_SHARE = 0.001

#: How strongly a round's coverage lowers the prices of the lengths it served.
PRICE_STEP = 0.25

#: A configuration joins a round if its value is within this share of the best one.
NEAR_BEST = 0.02


@dataclass(frozen=True)
class PackingPlan:
    """Runs of places: pieces of ``length`` with ranks from ``rank`` on go to sequences from ``sequence`` on.

    The arrays are sorted by (length, rank). Their size depends on the capacity, not on the corpus.
    """

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def _knapsack(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best total price that fits each size up to the capacity, and the length to take first (0: none)."""
    best = np.zeros(capacity + 1)
    first = np.zeros(capacity + 1, dtype=np.int64)
    upto = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for size in range(1, capacity + 1):
        best[size], first[size] = best[size - 1], 0
        if count := upto[size]:
            value = prices[:count] + best[size - lengths[:count]]
            at = int(value.argmax())
            if value[at] > best[size] + 1e-12:
                best[size], first[size] = value[at], lengths[at]
    return best, first


def _fill(first: np.ndarray, size: int) -> list[int]:
    """Lengths of the best filling of ``size`` tokens."""
    found = []
    while size > 0:
        if first[size]:
            found.append(int(first[size]))
            size -= found[-1]
        else:
            size -= 1
    return found


def configurations(counts: np.ndarray, capacity: int, rounds: int = PRICE_ROUNDS) -> list[tuple[float, list[int]]]:
    """Configurations with their fractional numbers of sequences, by multiplicative weights.

    Each round prices every length by how far it is from being served, solves the pricing problem (an
    unbounded knapsack) by dynamic programming and adds, for every length, the best configuration
    that holds it, if that is close to the best of all.
    """
    lengths = np.flatnonzero(counts)
    need = counts[lengths].astype(float)
    served = np.zeros(len(lengths))
    place = {int(length): at for at, length in enumerate(lengths)}
    found: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        prices = lengths * np.exp(-PRICE_STEP * (served / need - (served / need).min()))
        best, first = _knapsack(prices, lengths, capacity)
        value = prices + best[capacity - lengths]
        for at in np.flatnonzero(value >= (1 - NEAR_BEST) * value.max()):
            items = tuple(sorted([int(lengths[at]), *_fill(first, capacity - int(lengths[at]))], reverse=True))
            rows = [place[item] for item in items]
            amount = need[at] / items.count(int(lengths[at]))
            amount = min(amount, *(need[row] / items.count(item) for row, item in zip(rows, items, strict=True)))
            found[items] = found.get(items, 0.0) + amount
            for row in rows:
                served[row] += amount
    scale = 1.0 / max(1.0, float((served / need).min()))
    return sorted(((amount * scale, list(items)) for items, amount in found.items()), key=lambda x: (-x[1][0], -sum(x[1]), -x[0], x[1]))


def plan_packing(counts: np.ndarray, capacity: int) -> PackingPlan:
    """Whole sequences for ``counts[length]`` pieces of every length up to the capacity.

    Where long pieces dominate, filling sequences to the last token uses up the short ones too early. If
    a plan of full sequences needs clearly more of them than the tokens do, one that allows room is made
    as well, and the smaller plan is taken.
    """
    plan = round_program(counts, capacity, room=0)
    if plan.sequences > (1 + SPARE_SHARE) * (counts @ np.arange(capacity + 1)) / capacity + 1:
        plan = min(plan, round_program(counts, capacity, room=capacity), key=lambda x: x.sequences)
    return plan


def round_program(counts: np.ndarray, capacity: int, room: int) -> PackingPlan:
    """Round the linear program to whole sequences, of which planned ones leave at most ``room`` tokens free.

    The sequences of the fractional solution are rounded up as far as pieces are left, and the
    program is solved again for the rest until few remain. Those are packed from the longest length
    down, each time with the fullest completion that the remaining lengths allow.
    """
    left = counts.astype(np.int64).copy()
    runs: list[tuple[int, int, int, int]] = []
    sequences = 0

    def use(items: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for item in items:
            runs.append((item, int(counts[item] - left[item]), sequences, offset))
            left[item] -= times
            offset += item
        sequences += times

    if left[capacity]:
        use([capacity], int(left[capacity]))
    short = before = int(left.sum())
    while before > LEFT_SHARE * short:
        for amount, items in configurations(left, capacity):
            if sum(items) < capacity - room:
                continue
            most = min(int(left[item]) // items.count(item) for item in set(items))
            if times := min(most, int(np.ceil(amount))):
                use(items, times)
        if left.sum() > (1 - PLACED_SHARE) * before:
            break
        before = int(left.sum())
    while left.any():
        items = _fullest(left, capacity)
        use(items, min(int(left[item]) // items.count(item) for item in set(items)))
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    return PackingPlan(table[:, 0], table[:, 1], table[:, 2], table[:, 3], sequences)


def _fullest(left: np.ndarray, capacity: int) -> list[int]:
    """The longest remaining length with a completion that leaves as little room as possible.

    Sums that the remaining pieces can reach are kept as the bits of one integer per step, longest
    lengths first, until some sum fills the sequence.
    """
    longest = int(np.flatnonzero(left)[-1])
    room = capacity - longest
    every = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in np.flatnonzero(left[: room + 1])[::-1].tolist():
        for _ in range(min(int(left[length]) - (length == longest), room // length)):
            steps.append((length, reach))
            wider = (reach | (reach << length)) & every
            if wider == reach:
                steps.pop()
                break
            reach = wider
        if reach >> room:
            break
    total, items = reach.bit_length() - 1, [longest]
    for length, before in reversed(steps):
        if not (before >> total) & 1:
            items.append(length)
            total -= length
    return items


def pack(pieces: DataFrame, capacity: int = 2048, length_column: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row, using as few sequences as the plan finds.

    Every row is a piece of 1 to ``capacity`` tokens (a length that is null or outside fails the job).
    No piece is cut; places within a sequence are gapless from 0. Earlier columns of these two names are
    replaced, all others are kept, repeated rows each get a place of their own, and an empty table stays empty. The table is written once to
    the shared work folder, since it is read both for the histogram and for the result.

    A piece finds its place by its rank among pieces of its length. Ranks are counted within hash
    buckets and then shifted by the counts of the buckets before, so a length that a third of all
    pieces share is still ranked by many tasks.
    """
    spark = pieces.sparkSession
    stored = materialize(pieces.drop("sequence_id", "offset"), "packing")
    length = F.col(length_column).cast("long")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    histogram = stored.groupBy(length.alias("length")).count()
    for row in histogram.limit(capacity + 2).collect():
        if row["length"] is None or not 1 <= row["length"] <= capacity:
            raise ValueError(f"a piece holds {row['length']} tokens; 1 to {capacity} are allowed")
        counts[row["length"]] = row["count"]
    plan = plan_packing(counts, capacity)

    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(counts.sum() // 500_000))
    row = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    placed = stored.select("*", length.alias("_length"), row.alias("_row")).withColumn("_bucket", F.pmod("_row", F.lit(buckets)))
    ranked = placed.withColumn("_rank", F.row_number().over(Window.partitionBy("_length", "_bucket").orderBy("_row")) - 1)
    before = Window.partitionBy("_length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        placed.groupBy("_length", "_bucket")
        .count()
        .select("_length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    )
    ranked = ranked.join(shifts, ["_length", "_bucket"]).withColumn("_rank", F.col("_rank") + F.col("_shift"))
    shared = spark.sparkContext.broadcast(plan)
    columns = stored.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        keys = runs.length << 48 | runs.rank
        for batch in batches:
            lengths = batch.column("_length").to_numpy()
            ranks = batch.column("_rank").to_numpy()
            run = np.searchsorted(keys, lengths << 48 | ranks, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(name) for name in columns],
                    pa.array(runs.sequence[run] + ranks - runs.rank[run]),
                    pa.array(runs.offset[run]),
                ],
                [*columns, "sequence_id", "offset"],
            )

    schema = stored.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.select(*columns, "_length", F.col("_rank").cast("long").alias("_rank")).mapInArrow(place, schema)
