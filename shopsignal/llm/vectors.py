"""Near-duplicate vectors by cross-polytope hashing after fast Hadamard rotations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.components import connected_components, link_labels
from shopsignal.llm.sorted_rows import whole_groups
from shopsignal.session import materialize

#: Hash tables; each vector has a few buckets in every one.
TABLES = 12

#: Cross-polytope hashes joined into one bucket key.
HASHES = 3

#: Vectors of one bucket that one task compares with each other.
BLOCK_ROWS = 2048

#: Buckets of at most so many vectors are compared together.
FEW_ROWS = 16


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-random rotation of the rows: three rounds of random signs and a fast Hadamard transform."""
    rows, size = vectors.shape
    signs = np.random.default_rng(seed).choice(np.array([-1.0, 1.0], vectors.dtype), (3, size))
    for sign in signs:
        vectors = vectors * sign
        width = 1
        while width < size:
            pairs = vectors.reshape(rows, -1, 2, width)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
            width *= 2
    return vectors


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """Keys of the buckets of each row, by table: first its own, then the probes.

    A hash is the axis, with its sign, nearest to the rotated vector. A probe takes the second nearest
    in one of the hashes of the key. The table's number is part of the key.
    """
    rows, size = vectors.shape
    wide = 1 << max(1, (size - 1).bit_length())
    padded = np.zeros((rows, wide), np.float32)
    padded[:, :size] = vectors
    keys = np.empty((rows, TABLES, HASHES + 1), np.int64)
    every = np.arange(rows)
    for table in range(TABLES):
        codes = np.empty((HASHES, 2, rows), np.int64)
        for at in range(HASHES):
            turned = rotate(padded, table * HASHES + at)
            for choice in range(2):
                axis = np.abs(turned).argmax(axis=1)
                codes[at, choice] = 2 * axis + (turned[every, axis] < 0)
                turned[every, axis] = 0
        for probe in range(HASHES + 1):
            key = np.full(rows, table)
            for at in range(HASHES):
                key = key * (2 * wide) + codes[at, int(probe == at + 1)]
            keys[:, table, probe] = key
    return keys


def near_pairs(vectors: np.ndarray, buckets: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with the same number in ``buckets``, by which they are sorted, that are similar enough.

    Small buckets are compared all at once, as there are many of them: each row with the next one, then with
    the second next, and so on. A bucket of more than ``FEW_ROWS`` is compared by a matrix product of its own.
    """
    starts, counts = np.unique(buckets, return_index=True, return_counts=True)[1:]
    found = []
    for start, count in zip(starts[counts > FEW_ROWS], counts[counts > FEW_ROWS], strict=True):
        own = vectors[start : start + count]
        a, b = np.nonzero(np.triu(own @ own.T >= least_cosine, 1))
        found.append((a + start, b + start))
    rows_after = np.repeat(starts + counts, counts) - np.arange(len(buckets)) - 1
    rows_after[np.repeat(counts > FEW_ROWS, counts)] = 0
    for step in range(1, FEW_ROWS):
        a = np.flatnonzero(rows_after >= step)
        a = a[np.einsum("ij,ij->i", vectors[a], vectors[a + step]) >= least_cosine]
        found.append((a, a + step))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def first_shared(keys: np.ndarray, own: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that share no bucket with a smaller key than the one they were found in, the ``own`` key of both."""
    for table in range(TABLES):
        one, other = keys[a, table], keys[b, table]
        shared = (one[:, :, None] == other[:, None, :]) & (one < own[a, None])[:, :, None]
        fresh = ~shared.any(axis=(1, 2))
        a, b = a[fresh], b[fresh]
    return a, b


def near_vectors(vectors: DataFrame, least_cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``n_links`` and ``component_id`` of every row, with its id.

    Rows are linked if the cosine of their vectors, in double precision, is at least ``least_cosine``
    and they share a bucket. ``n_links`` counts the other rows that a row is linked with;
    ``component_id`` is the smallest id that links reach, the row's own included. A vector that is
    null, empty or zero, or holds a null, NaN or infinite component, links with nothing. Vectors of
    different lengths do not link. Equal vectors are compared once and counted as often as they occur.

    Verified pairs are only counted, never written: each bucket returns one row per linked vector.
    """
    values = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).alias("id"), F.transform(values, lambda x: x + F.lit(0.0)).alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    id_type = rows.schema["id"].dataType.simpleString()

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("vector")
            sizes = np.diff(found.offsets.to_numpy())
            keys = np.empty((len(sizes), TABLES * (HASHES + 1)), np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                keys[own] = bucket_keys(unit(found.take(pa.array(own)), size)).reshape(len(own), -1)
            lists = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * keys.shape[1], pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copies"), found, lists], ["id", "copies", "vector", "keys"])

    schema = f"id {id_type}, copies long, vector array<double>, keys array<long>"
    hashed = materialize(distinct.select("id", "copies", "vector").mapInArrow(hash_rows, schema), "vector-buckets")
    members = hashed.select(F.explode(F.array_distinct("keys")).alias("key"), F.size("vector").alias("size"), "id")
    sizes = members.groupBy("key", "size").count().where("count > 1")
    members = members.join(sizes, ["key", "size"]).withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS))
    members = members.withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("key", "size", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id")

    def link(table: pa.Table, size: int) -> pa.RecordBatch:
        key, low, high, own, copies = (table.column(name).to_numpy() for name in ("key", "low", "high", "own", "copies"))
        keys = pc.list_flatten(table.column("keys")).to_numpy().reshape(len(key), TABLES, -1)
        changes = (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        a, b = near_pairs(unit(table.column("vector").combine_chunks(), size), np.append(0, np.cumsum(changes)), least_cosine)
        elsewhere = (low[a] != high[a]) & (own[a] == own[b])  # pairs within a block are compared where it meets itself
        a, b = first_shared(keys, key, a[~elsewhere], b[~elsewhere])
        links = np.bincount(a, copies[b], len(own)) + np.bincount(b, copies[a], len(own))
        labels = link_labels(np.arange(len(own)), a, b)
        linked = np.flatnonzero(links)
        ids = table.column("id").combine_chunks()
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(linked)), ids.take(pa.array(labels[linked])), pa.array(links[linked].astype(np.int64))], ["a", "b", "links"]
        )

    def link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, bucket):
            sizes = table.column("size").to_numpy()
            for size in np.unique(sizes):
                yield link(table.filter(pa.array(sizes == size)), size)

    bucket = ["size", "key", "low", "high"]
    groups = members.join(hashed, "id").repartition(*bucket).sortWithinPartitions(*bucket)
    links = materialize(groups.mapInArrow(link_buckets, f"a {id_type}, b {id_type}, links long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    reached = connected_components(links.select("a", "b")).select(F.col("node").alias("id"), "component")
    found = (
        distinct.join(counts, "id", "left")
        .join(reached, "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    joined = rows.join(found, "vector", "left")
    return joined.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def unit(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of one length as rows of length 1, scaled first so that squares neither overflow nor vanish."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, int(size))
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
