"""Prefix trie of conversations: which first turns they share, and what it saves to process those once."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.session import materialize

#: Conversations of one shard; a bitset has as many bits.
SHARD_CONVERSATIONS = 4096

#: Turns after which a shard takes no further conversation.
SHARD_TURNS = 65_536


def shard_nodes(turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """Trie nodes of a shard's conversations, each with its subtree right behind it.

    ``turns`` holds a digest and a length for every turn of each conversation. Postings map a place and
    a turn to the bitset of the conversations that have it there. The children of a node come from
    cutting its own bitset with the postings of the next place, depth first. A node is its parent's
    number (-1 for the root), depth, digest of all turns so far, length of the last turn, members and
    those members that end there, both as bitsets.
    """
    lengths = sorted(map(len, turns))
    shared = lengths[-2] if len(lengths) > 1 else 0  # only one conversation goes on from here
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for at, own in enumerate(turns):
        bit = 1 << at
        ending[len(own)] = ending.get(len(own), 0) | bit
        for place, (digest, _) in enumerate(own[:shared]):
            postings[place, digest] = postings.get((place, digest), 0) | bit
    stack = [(-1, 0, b"", 0, (1 << len(turns)) - 1)]
    number = 0
    while stack:
        parent, depth, path, length, members = stack.pop()
        ended = members & ending.get(depth, 0)
        yield parent, depth, path, length, members, ended
        left = members ^ ended
        while left:
            digest, size = turns[(left & -left).bit_length() - 1][depth]
            child = left & postings[depth, digest] if depth < shared else left
            left ^= child
            stack.append((number, depth + 1, blake2b(path + digest, digest_size=16).digest(), size, child))
        number += 1


def bits(members: int) -> Iterator[int]:
    """Positions of the bits that are set, lowest first."""
    while members:
        lowest = members & -members
        yield lowest.bit_length() - 1
        members ^= lowest


def node_rows(ids: list, turns: list[list[tuple[bytes, int]]], id_type: pa.DataType) -> pa.RecordBatch:
    """The nodes of a shard as rows, numbered in order; ``last`` is the last number of a node's subtree."""
    parents, depths, paths, lengths, members, ended = zip(*shard_nodes(turns), strict=True)
    last = list(range(len(parents)))
    for at in range(len(parents) - 1, 0, -1):
        last[parents[at]] = max(last[parents[at]], last[at])
    return pa.RecordBatch.from_arrays(
        [
            pa.array([ids[0]] * len(parents), id_type),
            *[pa.array(values, pa.int64()) for values in (range(len(parents)), last, parents, depths, lengths)],
            pa.array(paths, pa.binary()),
            pa.array([ids[(own & -own).bit_length() - 1] for own in members], id_type),
            pa.array([own.bit_count() for own in members], pa.int64()),
            pa.array([[ids[at] for at in bits(own)] for own in ended], pa.list_(id_type)),
        ],
        ["shard", "at", "last", "up", "depth", "length", "node", "first", "members", "ends"],
    )


def subtree_sums(shard: pa.Table) -> pa.Table:
    """What one shard adds to the totals of its nodes.

    A node of several shards is counted by the shard that holds its smallest member. As a subtree
    follows its top without a gap, its sums are differences of running totals.
    """
    shard = shard.sort_by("at").combine_chunks()
    column = {name: shard.column(name).to_numpy() for name in ("at", "last", "up", "length", "n_convs", "n_ends")}
    top, members = shard.column("top").combine_chunks(), shard.column("first").combine_chunks()
    own = np.array(top.to_pylist(), object) == np.array(members.to_pylist(), object)
    counted = own & (column["up"] >= 0)
    children = np.bincount(column["up"][counted], minlength=len(own))

    def below(values: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(values)])
        return running[column["last"] + 1] - running[column["at"]]

    leaves = below(own & (column["n_convs"] == column["n_ends"]))
    saved = below(own * (column["n_convs"] - 1) * column["length"])
    parents = top.take(pa.array(np.maximum(column["up"], 0), mask=column["up"] < 0))
    return pa.Table.from_arrays(
        [shard.column("node"), shard.column("depth"), top, parents, shard.column("n_convs")]
        + [pa.array(values.astype(np.int64)) for values in (children, leaves, saved)],
        ["node", "depth", "top", "parent", "n_convs", "n_children", "n_leaves", "saved"],
    )


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of all conversations, and the node where each conversation ends.

    ``turns`` has one row per turn. Turns are equal if their role and text are. The first table has one
    row per distinct sequence of first turns, the empty one (the root) included:

    - ``node``: digest of the sequence; ``depth``: its number of turns;
    - the id column: smallest conversation that starts with it; ``parent_`` and the id column: that of
      the sequence without its last turn, null for the root;
    - ``n_convs``: conversations that start with it; ``n_children``: sequences that add one turn;
      ``n_leaves``: sequences without children in its subtree, itself included;
    - ``saved_tokens``: characters that need no processing if every sequence of its subtree is processed
      once instead of once per conversation.

    The second table has ``node`` and the id column, one row per conversation.

    A null role or text counts as empty. Null turn numbers come first; equal numbers are ordered by role
    and text digest, so repeated rows are turns of their own. Rows without an id are left out.
    ``conversations`` may name further ids (in the id column) that have no turn at all. Extra columns are
    ignored; empty tables give empty tables.

    Shards of some thousand conversations build tries of their own, so no group of conversations is
    too large for a task; equal nodes are then merged. A single conversation must fit into a task with
    some hundred bytes per turn.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role_column, text_column))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("length"))
    if conversations is not None:
        missing = [F.lit(None).cast(rows.schema[name].dataType).alias(name) for name in ("turn", "role", "digest", "length")]
        rows = rows.union(conversations.select(F.col(id_column).alias("id"), *missing))
    id_type = rows.schema["id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []
        held: list[list[tuple[bytes, int]]] = []
        n_turns = 0
        for batch in batches:
            for own, digest, length in zip(*(batch.column(name).to_pylist() for name in ("id", "digest", "length")), strict=True):
                if not ids or own != ids[-1]:
                    if len(ids) >= SHARD_CONVERSATIONS or n_turns >= SHARD_TURNS:
                        yield node_rows(ids, held, batch.column("id").type)
                        ids, held, n_turns = [], [], 0
                    ids.append(own)
                    held.append([])
                if digest is not None:
                    held[-1].append((digest, length))
                    n_turns += 1
        if ids:
            yield node_rows(ids, held, batch.column("id").type)

    dealt = rows.where("id is not null").repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "digest").select("id", "digest", "length")
    schema = f"shard {id_type}, at long, last long, up long, depth long, length long, node binary, first {id_type}, members long, ends array<{id_type}>"
    local = materialize(dealt.mapInArrow(build, schema), "conversation-trie")

    alike = Window.partitionBy("node")
    merged = local.select(
        *["shard", "at", "last", "up", "depth", "length", "node", "first"],
        F.min("first").over(alike).alias("top"),
        F.sum("members").over(alike).alias("n_convs"),
        F.sum(F.size("ends")).over(alike).alias("n_ends"),
    )
    schema = f"node binary, depth long, top {id_type}, parent {id_type}, n_convs long, n_children long, n_leaves long, saved long"
    nodes = merged.groupBy("shard").applyInArrow(subtree_sums, schema).groupBy("node").agg(
        F.first("depth").alias("depth"),
        F.first("top").alias(id_column),
        F.first("parent").alias(f"parent_{id_column}"),
        F.first("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    return nodes, local.select("node", F.explode("ends").alias(id_column))
