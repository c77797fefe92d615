"""Removal of lines that many documents share, by a sharded minimal perfect hash over line hashes."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.session import materialize

#: Line hashes per shard of the index, on average.
SHARD_KEYS = 1_000_000

#: Bytes of index shards sent to the executors at once.
SLICE_BYTES = 256 * 1024 * 1024

#: Slots per key and level of the hash; more slots need fewer levels.
SLOTS_PER_KEY = 2


def mix(keys: np.ndarray, level: int) -> np.ndarray:
    """A fresh hash of 64-bit keys for every level."""
    mixed = keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    mixed = (mixed ^ mixed >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    mixed = (mixed ^ mixed >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return mixed ^ mixed >> np.uint64(33)


@dataclass
class CountIndex:
    """Minimal perfect hash of distinct 64-bit keys to places in a fingerprint and a count array.

    At each level a key takes the slot that it shares with no other key; the rest go to the next
    level. A key's place is the number of taken slots before its own.
    """

    levels: list[tuple[int, int]]
    words: np.ndarray
    before: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> CountIndex:
        """Index distinct keys (unsigned 64-bit)."""
        levels, bits, start, left = [], [np.zeros(0, bool)], 0, keys
        while len(left):
            slots = -(-len(left) * SLOTS_PER_KEY // 64) * 64
            at = (mix(left, len(levels)) % np.uint64(slots)).astype(np.int64)
            alone = np.bincount(at, minlength=slots) == 1
            levels.append((start, slots))
            bits.append(alone)
            start += slots
            left = left[~alone[at]]
        words = np.packbits(np.concatenate(bits), bitorder="little").view("<u8")
        taken = np.bitwise_count(words).astype(np.uint32)
        found = cls(levels, words, np.cumsum(taken, dtype=np.uint32) - taken, np.zeros_like(keys), np.zeros(len(keys), np.uint32))
        places = found._places(keys)
        found.fingerprints[places] = keys
        found.counts[places] = np.minimum(counts, np.iinfo(np.uint32).max)
        return found

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Place of every key; -1 for keys that reach no taken slot."""
        places = np.full(len(keys), -1, np.int64)
        open_rows = np.arange(len(keys))
        for level, (start, slots) in enumerate(self.levels):
            at = (mix(keys[open_rows], level) % np.uint64(slots)).astype(np.int64) + start
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            taken = (word >> bit & np.uint64(1)).astype(bool)
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            rank = self.before[at >> 6] + np.bitwise_count(lower)
            places[open_rows[taken]] = rank[taken]
            open_rows = open_rows[~taken]
        return places

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Counts of the keys; 0 for keys that were not indexed."""
        found = np.zeros(len(keys), np.int64)
        if len(self.counts):
            places = self._places(keys)
            held = (places >= 0) & (self.fingerprints[places] == keys)
            found[held] = self.counts[places[held]]
        return found


def line_keys(text: str) -> list[int]:
    """Hash of each line without the blanks, tabs and breaks at its ends, A-Z lower-cased; 0 if nothing is left."""
    from xxhash import xxh64_intdigest

    stripped = map(bytes.strip, text.encode("utf-8", "replace").lower().split(b"\n"))
    return [xxh64_intdigest(line) if line else 0 for line in stripped]


def common_lines(docs: DataFrame, least_docs: int, text_column: str = "text") -> DataFrame:
    """Hash (``key``) and number of documents (``docs``) of every line found in at least ``least_docs`` documents.

    A line counts once per document. Each task adds up its own documents first, so a line that all
    documents hold costs one row per task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.unique(np.array(line_keys(text), np.uint64)) for text in batch.column(0).to_pylist()]
            found, counts = np.unique(np.concatenate([*keys, np.zeros(0, np.uint64)]), return_counts=True)
            known = found != 0
            yield pa.RecordBatch.from_arrays([pa.array(found[known].view(np.int64)), pa.array(counts[known])], ["key", "docs"])

    texts = docs.select(F.col(text_column)).where(F.col(text_column) != "")
    counted = texts.mapInArrow(count, "key long, docs long").groupBy("key").agg(F.sum("docs").alias("docs"))
    return counted.where(F.col("docs") >= least_docs)


def build_index(lines: DataFrame) -> tuple[DataFrame, int]:
    """One row per shard of the minimal perfect hash (``shard``, ``size``, ``data``), and the number of shards."""
    lines = materialize(lines, "common-lines")
    shards = lines.count() // SHARD_KEYS + 1

    def build(table: pa.Table) -> pa.Table:
        keys, counts = table.column("key").to_numpy().view(np.uint64), table.column("docs").to_numpy()
        data = pickle.dumps(CountIndex.build(keys, counts))
        return pa.table({"shard": [table.column("shard")[0].as_py()], "size": [len(data)], "data": [data]})

    placed = lines.withColumn("shard", F.pmod("key", F.lit(shards)))
    return materialize(placed.groupBy("shard").applyInArrow(build, "shard long, size long, data binary"), "line-index"), shards


def drop_common_lines(docs: DataFrame, least_docs: int = 10, text_column: str = "text") -> DataFrame:
    """Drop every line that at least ``least_docs`` documents hold, in all of them.

    Lines are compared without white space at their ends and without regard to the case of A-Z. Lines
    with nothing else are never dropped. The other lines stay as they are, joined by line breaks.
    ``n_lines`` (before dropping) and ``n_dropped`` are added; columns of these names are replaced. A
    null text stays null and counts as one line, as an empty one does. Repeated rows count as
    documents of their own.

    Documents are read in place and probe the index in memory. Only shards up to SLICE_BYTES are in
    memory at once: a larger index is probed in several passes, each over a written table.
    """
    spark = docs.sparkSession
    index, shards = build_index(common_lines(docs, least_docs, text_column))
    slices: list[list[int]] = [[]]
    size = 0
    for row in index.select("shard", "size").orderBy("shard").toLocalIterator():
        if slices[-1] and size + row["size"] > SLICE_BYTES:
            slices.append([])
            size = 0
        slices[-1].append(row["shard"])
        size += row["size"]
    own = [name for name in docs.columns if name not in ("n_lines", "n_dropped")]
    found = docs.select(*own, F.lit(None).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    for number, part in enumerate(slices):
        found = materialize(found, "line-dedup") if number else found
        rows = index.where(F.col("shard").isin(part)).collect() if part else []
        shared = spark.sparkContext.broadcast({row["shard"]: bytes(row["data"]) for row in rows})
        found = found.mapInArrow(_dropper(shared, shards, text_column), found.schema)
    return found


def _dropper(shared, shards: int, text_column: str):
    """Function that removes the lines held by the broadcast shards."""

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = {shard: pickle.loads(data) for shard, data in shared.value.items()}
        for batch in batches:
            texts = batch.column(text_column).to_pylist()
            keys = [line_keys(text or "") for text in texts]
            flat = np.array([key for own in keys for key in own], np.uint64)
            shard = flat.view(np.int64) % shards
            common = np.zeros(len(flat), bool)
            for number, index in indexes.items():
                rows = np.flatnonzero(shard == number) if shards > 1 else slice(None)
                common[rows] = index.count(flat[rows]) > 0
            common &= flat != 0
            ends = np.cumsum([len(own) for own in keys])
            dropped = np.diff(np.concatenate([[0], np.cumsum(common)])[np.concatenate([[0], ends])])
            for row in np.flatnonzero(dropped):
                gone = common[ends[row] - len(keys[row]) : ends[row]].tolist()
                texts[row] = "\n".join([line for line, out in zip(texts[row].split("\n"), gone, strict=True) if not out])
            new = {
                text_column: pa.array(texts, pa.string()),
                "n_lines": pa.array([len(own) if old is None else old for own, old in zip(keys, batch.column("n_lines").to_pylist(), strict=True)], pa.int64()),
                "n_dropped": pa.array(batch.column("n_dropped").to_numpy() + dropped, pa.int64()),
            }
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([new.get(name, batch.column(name)) for name in names], names)

    return drop
