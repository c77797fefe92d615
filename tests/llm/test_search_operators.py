"""Conversation trie, spelling variants and top-k search, compared with plain recomputations over made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from shopsignal.llm import spelling, top_scores, trie


def plain_trie(paths: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    """Every node by its turns: smallest member, parent's, members, children, leaves, saved characters and ends."""
    members, ends = defaultdict(set), defaultdict(list)
    for conversation, turns in paths.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conversation)
        ends[tuple(turns)].append(conversation)
    found = {}
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(other[:-1] == leaf for other in below if other)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        found[node] = (min(own), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved, sorted(ends[node]))
    return found


@pytest.mark.parametrize("shard", [1, 3, 4096])
def test_trie_equals_plain_prefixes(spark, monkeypatch, shard):
    monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", shard)
    rng = np.random.default_rng(shard)
    # made-up turns; many conversations are alike, one is long
    paths = {c: [(("user", "assistant")[d % 2], "é" * int(rng.integers(0, 3))) for d in range(int(rng.integers(0, 5)))] for c in range(5, 65)}
    paths[7] = [("user", str(at)) for at in range(300)]
    rows = [(c, at, None if role == "user" and not text else role, text or None, "x") for c, turns in paths.items() for at, (role, text) in enumerate(turns)]
    paths = {c: [("" if role == "user" and not text else role, text) for role, text in turns] for c, turns in paths.items()}
    rows.append((None, 0, "user", "no id", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    nodes, ends = trie.conversation_trie(turns, ids)
    ended = defaultdict(list)
    for row in ends.collect():
        ended[bytes(row["node"])].append(row["conv_id"])
    found = Counter(
        (r["depth"], r["conv_id"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], tuple(sorted(ended[bytes(r["node"])])))
        for r in nodes.collect()
    )
    expected = Counter((len(node), *values[:-1], tuple(values[-1])) for node, values in plain_trie(paths).items())
    assert found == expected


def test_trie_of_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    nodes, ends = trie.conversation_trie(spark.createDataFrame([], schema))
    assert nodes.count() == 0 and ends.count() == 0
    # a repeated row is a turn of its own, and a null turn comes first
    rows = [(1, 1, "user", "b"), (1, 1, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a")]
    nodes, _ = trie.conversation_trie(spark.createDataFrame(rows, schema))
    assert sorted((r["depth"], r["n_convs"]) for r in nodes.collect()) == [(0, 2), (1, 2), (2, 1), (3, 1)]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:at] + long[at + 1 :] == short for at in range(len(long)))


@pytest.mark.parametrize("block", [3, 4096])
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = np.random.default_rng(block)
    counts = {"".join(rng.choice(list("abé"), int(rng.integers(1, 8)))): int(rng.integers(0, 40)) for _ in range(300)}
    counts |= {"x" * 300: 9, "x" * 299: 2, "x" * 150 + "y" + "x" * 149: 1, "żółć": 5, "żółw": 1}
    rows = [(word, n, "other") for word, n in counts.items()] + [(None, 3, "other"), ("onlyonce", None, "other")]
    counts["onlyonce"] = 0
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, form string")).collect()
    forms, expected = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= 2 * n and counts[best]:
            forms[word] = best
        expected[word] = (forms.get(word), n, len(near), counts[best] if word in forms else None)
    assert {r["word"]: (r["form"], r["n"], r["n_near"], r["form_n"]) for r in found} == expected
    for row in found:
        root = row["word"]
        while root in forms:
            root = forms[root]
        assert row["root"] == root
    assert len(forms) > 50


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 4)
    texts = ["Straße STRASSE straße, naïve×naïve", None, "", "x" * 100_000, "É3Été été", "Straße"]
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, word int")
    found = {r["word"]: r["n"] for r in spelling.count_words(docs, least_length=3, least_count=1).collect()}
    assert found == {"straße": 3, "strasse": 1, "naïve×naïve": 1, "x" * 100_000: 1, "Été": 1, "été": 1}
    assert spelling.count_words(docs, least_length=3, least_count=2).count() == 1
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).count() == 0
    with pytest.raises(ValueError, match="factor"):
        spelling.spelling_variants(docs, factor=1)


def test_top_scores_equal_a_full_scan(spark):
    rng = np.random.default_rng(3)
    vectors = [(int(at), rng.normal(0, 0.2, 8).round(2).tolist()) for at in rng.permutation(400)]
    vectors += [(at, [0.1] * 8) for at in range(1000, 1030)]  # ties
    vectors += [(20, [50.0, -3.0] * 4), (None, [0.3] * 8), (2000, [1.0, 2.0]), (2001, [2.0, 1.0])]  # a repeated id, no id, another length
    unusable = [(2020, None), (2040, []), (2060, [None] * 8), (2080, [float("nan")] * 8), (2100, [float("inf")] + [0.0] * 7), (2120, [1e30] * 8)]
    frame = spark.createDataFrame([(*row, 1) for row in vectors + unusable], "vec_id long, embedding array<double>, rank int")
    found = defaultdict(list)
    for row in top_scores.top_scores(frame, frame["vec_id"] % 20 == 0, k=5).collect():
        found[row["query_id"]].append((row["rank"], row["vec_id"], row["score"]))
    scaled = [(vec_id, np.floor(64 * np.array(vector)).astype(int)) for vec_id, vector in vectors]
    expected = defaultdict(list)
    for at, (query_id, query) in enumerate(scaled):
        if query_id is None or query_id % 20:
            continue
        scores = [(-int(query @ other), vec_id is None, vec_id) for row, (vec_id, other) in enumerate(scaled) if row != at and len(other) == len(query)]
        expected[query_id] += [(rank + 1, vec_id, -score) for rank, (score, _, vec_id) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:5])]
    assert {key: sorted(rows, key=str) for key, rows in found.items()} == {key: sorted(rows, key=str) for key, rows in expected.items()}
    assert len(found[2000]) == 1


def test_few_exact_vectors_are_read():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-1000, 1000, (5000, 16)).astype(np.int32)
    import pyarrow as pa

    candidates = top_scores.Approximations(np.arange(5000), pa.array(np.arange(5000)), vectors)

    class Counting(np.ndarray):
        read = 0

        def __getitem__(self, key):
            Counting.read += len(key) if isinstance(key, np.ndarray) else 0
            return np.asarray(self).__getitem__(key)

    candidates.vectors = vectors.view(Counting)
    found = list(candidates.best(np.arange(50), vectors[:50], 10))
    assert len(found) == 50 and Counting.read < 50 * 500
    exact = vectors.astype(np.int64) @ vectors[0]
    exact[0] = np.iinfo(np.int64).min
    assert sorted(found[0][2].tolist(), reverse=True) == np.sort(exact)[::-1][:10].tolist()
