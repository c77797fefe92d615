"""SimHash fingerprints and the groups of documents whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.components import connected_components, link_labels
from shopsignal.operators.joins import enrich
from shopsignal.session import materialize

#: Seed of the shingle hash.
SEED = 42

#: Reference fingerprints whose distances prune pairs.
PIVOTS = np.random.default_rng(7).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Fingerprints of one bucket that one task compares with each other.
BLOCK_ROWS = 4096

#: Documents are fingerprinted together in groups of so many rows.
GROUP_ROWS = 64


def fingerprints(texts: list[str | None], shingle_words: int) -> np.ndarray:
    """64-bit SimHash of each text (unsigned).

    A-Z are lower-cased and words are split at ASCII white space. Every run of ``shingle_words``
    words counts, repeats included; a shorter text is one run. A bit is set if over half of the runs'
    hashes have it set. Texts without words get 0.
    """
    from xxhash import xxh64_intdigest

    hashes: list[int] = []
    starts, owners, totals = [], [], np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts):
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        firsts = [0, *(ends[:-1] + 1).tolist()]
        first = len(hashes)
        hashes += [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(firsts, ends[shingle_words - 1 :].tolist() or [len(joined)], strict=False)]
        totals[row] = len(hashes) - first
        blocks = range(first, len(hashes), 255)
        starts += blocks
        owners += [row] * len(blocks)
    found = np.zeros(len(texts), np.uint64)
    if hashes:
        # bits are counted in bytes, eight to a 64-bit word; 255 rows cannot overflow one
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").view("<u8")
        counts = np.add.reduceat(bits, starts, axis=0).view(np.uint8).astype(np.int64)
        per_text = np.zeros((len(texts), 64), np.int64)
        np.add.at(per_text, owners, counts)
        found = np.packbits(per_text * 2 > totals[:, None], axis=1, bitorder="little").view("<u8").ravel()
    return found


def add_fingerprint(docs: DataFrame, shingle_words: int, text_column: str = "text") -> DataFrame:
    """Keep all columns but the text and add ``fingerprint`` (the 64 bits as a signed long)."""
    columns = [name for name in docs.columns if name not in (text_column, "fingerprint")]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_column)
            found = [fingerprints(texts.slice(at, GROUP_ROWS).to_pylist(), shingle_words) for at in range(0, len(texts), GROUP_ROWS)]
            values = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in columns], pa.array(values)], [*columns, "fingerprint"])

    return docs.select(*columns, text_column).mapInArrow(add, docs.select(*columns).schema.add("fingerprint", "long"))


def bucket_masks(max_distance: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_distance`` bits agree on at least one.

    Of ``max_distance + 1`` blocks one must agree; the same holds for as many blocks of the other
    bits, so each mask joins one block with one block of the rest.
    """

    def blocks(bits: list[int]) -> list[list[int]]:
        return [part.tolist() for part in np.array_split(bits, max_distance + 1)]

    every = list(range(64))
    pairs = [(outer, inner) for outer in blocks(every) for inner in blocks([bit for bit in every if bit not in outer])]
    return [int(np.array(sum(1 << bit for bit in outer + inner), np.uint64).view(np.int64)) for outer, inner in pairs]


def bucket_links(buckets: np.ndarray, prints: np.ndarray, max_distance: int) -> np.ndarray:
    """Label of every row: the first row that links within its bucket connect it to.

    Rows are sorted by bucket. Each row is compared with the one after it, then with the one after
    that, and so on to the end of the bucket. The table of distances to the pivots discards a pair
    when any of them differs by more than ``max_distance``; the bits of the others are counted.
    """
    labels = np.arange(len(prints))
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    rows, shift = labels[:-1], 1
    while len(rows := rows[: np.searchsorted(rows, len(prints) - shift)]):
        rows = rows[buckets[rows] == buckets[rows + shift]]
        pairs = rows[labels[rows] != labels[rows + shift]]
        pairs = pairs[np.abs(table[pairs] - table[pairs + shift]).max(axis=1, initial=0) <= max_distance]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + shift]) <= max_distance]
        labels = link_labels(labels, pairs, pairs + shift)
        shift += 1
    return labels


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_distance`` bits of each other.

    Of the pairs in a bucket only as many as connect them are returned. Buckets with one fingerprint
    are dropped early; in those with more than BLOCK_ROWS, pairs of blocks are compared by tasks of
    their own.
    """
    masks = [F.struct(F.lit(at).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")) for at, mask in enumerate(bucket_masks(max_distance))]
    rows = prints.select("fingerprint", F.explode(F.array(*masks)).alias("bucket")).select("fingerprint", "bucket.*")
    sizes = rows.groupBy("mask", "bits").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), F.count("*").alias("size")).where("size > 1")
    rows = rows.join(sizes, ["mask", "bits"]).withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    bucket = F.xxhash64("mask", "bits", F.least("own", "other"), F.greatest("own", "other"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(batch.column("bucket").to_numpy(), batch.column("fingerprint").to_numpy()) for batch in batches]
        buckets, found = (np.concatenate([*values, np.zeros(0, np.int64)]) for values in (zip(*columns, strict=True) if columns else ([], [])))
        labels = bucket_links(buckets, found.view(np.uint64), max_distance)
        linked = labels != np.arange(len(labels))
        yield pa.RecordBatch.from_arrays([pa.array(found[linked]), pa.array(found[labels[linked]])], ["a", "b"])

    dealt = rows.select(bucket.alias("bucket"), "fingerprint").repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(link, "a long, b long")


def near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``fingerprint`` and ``component_id`` of every row, with its id.

    Rows whose fingerprints differ in at most ``max_distance`` bits are linked; ``component_id`` is the
    smallest id that links reach, the row's own included (null only if all those ids are null). Texts
    without words, null ones too, share fingerprint 0. Repeated rows and copies are compared once, and a
    large group of copies finds its id in many tasks.
    """
    rows = materialize(add_fingerprint(docs.select(id_column, text_column), shingle_words, text_column), "simhash")
    prints = rows.groupBy("fingerprint").agg(F.min(id_column).alias("first"))
    reached = connected_components(fingerprint_links(prints, max_distance)).withColumnRenamed("node", "fingerprint")
    members = prints.join(reached, "fingerprint")
    smallest = members.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = members.join(smallest, "component").select("fingerprint", "smallest")
    groups = prints.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return enrich(rows, materialize(groups, "simhash"), "fingerprint").select(id_column, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, text_column: str = "text") -> DataFrame:
    """Keep the first row of every group of near copies, with all its columns.

    ``docs`` is read twice and must give its rows in the same order both times, as a stored table does.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    kept = near_copies(rows, shingle_words, max_distance, "_row", text_column).where("_row = component_id").select("_row")
    return rows.join(kept, "_row", "left_semi").drop("_row")
