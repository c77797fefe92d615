"""Operators on whole texts, compared with plain recomputations over small tables made up here."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopsignal.llm import language, lines, minhash, packing, sharding, simhash, tokens

#: Made-up words of two invented languages.
WORDS = {"aa": ["tarro", "velli", "sonna", "quaro", "mirri"], "bb": ["schkur", "wropf", "dlinz", "groft", "zwick"]}


def invented_text(rng: np.random.Generator, lang: str, words: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + str(rng.integers(3)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = np.random.default_rng(3)
    found: dict[int, str | None] = {at: invented_text(rng, "aa", int(rng.integers(1, 60))) for at in range(60)}
    found |= {60: None, 61: "", 62: " \t ", 63: "One", 64: "one", 65: found[5], 66: found[5], 67: "a\n\n b \nA\r\n" * 40}
    found[68] = invented_text(rng, "bb", 9000)
    found[69] = found[68].replace("wropf0", "wropf1", 1)
    # Made-up texts that hold the name of a special token
    found |= {70: "<|endoftext|>", 71: f"{found[7]} <|endoftext|>\n<|endoftext|>{found[8]}<|endoftext" * 5}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def test_pieces_hold_the_tokens_that_the_tokenizer_gives(docs, texts):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = tokens.tokenize(docs, capacity=64).orderBy("doc_id", "piece").collect()
    found: dict[int, list[int]] = {}
    for row in pieces:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["start"], row["length"]) == (len(found.get(row["doc_id"], [])), len(ids))
        assert len(ids) == 64 or row["piece"] == 0
        found.setdefault(row["doc_id"], []).extend(ids)
    assert found == {at: [*reference.encode(text or "", add_special_tokens=False).ids, 0] for at, text in texts.items()}


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Sequences that plain best fit needs, from the longest piece down."""
    room = np.zeros(capacity + 1, int)
    opened = 0
    for length in sorted(lengths, reverse=True):
        fitting = np.flatnonzero(room[length:])
        if len(fitting):
            room[fitting[0] + length] -= 1
            room[fitting[0]] += 1
        else:
            room[capacity - length] += 1
            opened += 1
    return opened


def test_very_long_blanks_are_tokenized(spark):
    from tokenizers import Tokenizer

    text = "a" + " " * 2_000_000 + "b\n" + "\n\t" * 700_000
    pieces = tokens.tokenize(spark.createDataFrame([(1, text), (2, "a")], "doc_id long, text string"), capacity=2048).orderBy("doc_id", "start").collect()
    ids = np.frombuffer(b"".join(bytes(row["ids"]) for row in pieces if row["doc_id"] == 1), "<u4")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    assert pieces[-1]["length"] == 2


def test_packing_replaces_earlier_places(spark):
    pieces = spark.createDataFrame([(at, "old", 7, 100) for at in range(40)], "doc_id long, sequence_id string, offset int, length int")
    packed = packing.pack(pieces, 200)
    assert packed.columns == ["doc_id", "length", "sequence_id", "offset"]
    assert packed.select("sequence_id", "offset").distinct().count() == 40 and packed.select("sequence_id").distinct().count() == 20


def test_packing_places_every_piece_without_gaps(spark):
    rng = np.random.default_rng(1)
    lengths = [*rng.integers(1, 101, 3000).tolist(), *[37] * 2000, 100, 100]
    rows = spark.createDataFrame([(at, length, "kept") for at, length in enumerate(lengths)], "id long, length int, note string")
    packed = packing.pack(rows, capacity=100).collect()
    assert sorted((row["id"], row["length"], row["note"]) for row in packed) == [(at, length, "kept") for at, length in enumerate(lengths)]
    sequences: dict[int, list[tuple[int, int]]] = {}
    for row in packed:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 100
    assert len(sequences) <= 1.02 * best_fit_decreasing(lengths, 100)


def test_packing_plan_does_not_grow_with_the_corpus():
    counts = np.zeros(513, np.int64)
    counts[1:] = np.random.default_rng(0).integers(0, 50, 512)
    small, large = packing.plan_packing(counts, 512), packing.plan_packing(counts * 100_000, 512)
    assert large.sequences <= 1.02 * 100_000 * best_fit_decreasing(np.repeat(np.arange(513), counts).tolist(), 512)
    assert len(large.rank) < 5 * len(small.rank)


@pytest.mark.parametrize("times", [1, 1000])
def test_packing_program_places_nearly_all_pieces(monkeypatch, times):
    lengths = np.random.default_rng(3).lognormal(5.5, 0.8, 6000).astype(int).clip(1, 1024)
    counts = np.bincount(lengths, minlength=1025) * times
    counts[1024] = 0
    greedy = []
    fullest = packing._fullest
    monkeypatch.setattr(packing, "_fullest", lambda left, capacity: greedy.append(left.sum()) or fullest(left, capacity))
    plan = packing.plan_packing(counts, 1024)
    assert max(greedy, default=0) < 0.05 * counts.sum()
    assert plan.sequences <= 1.001 * (counts @ np.arange(1025)) / 1024 + 1


def test_packing_empty_table_and_wrong_length(spark):
    assert packing.pack(spark.createDataFrame([], "length long"), 10).count() == 0
    with pytest.raises(ValueError, match="11 tokens"):
        packing.pack(spark.createDataFrame([(11,)], "length long"), 10)


def plain_keys(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda x: x.group().lower(), line.strip(" \t\n\r\x0b\x0c")) for line in (text or "").split("\n")]


@pytest.mark.parametrize("slice_bytes", [lines.SLICE_BYTES, 1])
def test_common_lines_go_everywhere(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(lines, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(lines, "SHARD_KEYS", 3)
    rng = np.random.default_rng(5)
    pool = ["Share this", " share THIS\t", "É", "é", "", "  ", *[f"line {at}" for at in range(30)]]
    rows = [(at, "\n".join(rng.choice(pool, int(rng.integers(1, 12))))) for at in range(80)] + [(80, None), (81, ""), (81, "")]
    held = Counter(key for _, text in rows for key in set(plain_keys(text)))
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, n_lines int")
    found = lines.drop_common_lines(docs, least_docs=12).collect()
    expected = []
    for at, text in rows:
        keys = plain_keys(text)
        kept = [line for line, key in zip((text or "").split("\n"), keys, strict=True) if not key or held[key] < 12]
        expected.append((at, None if text is None else "\n".join(kept), len(keys), len(keys) - len(kept)))
    assert Counter((row["doc_id"], row["text"], row["n_lines"], row["n_dropped"]) for row in found) == Counter(expected)
    assert sum(row["n_dropped"] for row in found) > 50


def test_count_index_knows_its_keys_only():
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(1, 1 << 63, 20_000, dtype=np.uint64))
    counts = rng.integers(1, 1000, len(keys))
    index = lines.CountIndex.build(keys, counts)
    assert np.array_equal(index.count(keys), counts) and len(index.counts) == len(keys)
    assert not index.count(keys + np.uint64(1) << np.uint64(1)).any()
    assert lines.CountIndex.build(keys[:0], counts[:0]).count(keys[:3]).tolist() == [0, 0, 0]


def brute_fingerprint(text: str | None, size: int) -> int:
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[at : at + size]) for at in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def smallest_reachable(values: dict[int, int], distance: int) -> dict[int, int]:
    found = {node: node for node in values}
    changed = True
    while changed:
        changed = False
        for one in values:
            for other in values:
                if found[other] < found[one] and (values[one] ^ values[other]).bit_count() <= distance:
                    found[one], changed = found[other], True
    return found


def test_near_copies_match_all_pairs(spark, docs, texts):
    prints = {at: brute_fingerprint(text, 3) for at, text in texts.items()}
    found = simhash.near_copies(docs, 3, 3).collect()
    assert {row["doc_id"]: row["fingerprint"] % (1 << 64) for row in found} == prints
    assert {row["doc_id"]: row["component_id"] for row in found} == smallest_reachable(prints, 3)
    kept = simhash.drop_near_copies(docs.coalesce(1), 3, 3)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(smallest_reachable(prints, 3).values()))


def test_large_group_of_copies_keeps_one_id(spark):
    rows = [(at, "the same words again" if at % 3 else f"text {at} of its own {at * 7} kind {at * 13}") for at in range(600)]
    found = {row["doc_id"]: row["component_id"] for row in simhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == 600 and {found[at] for at in range(600) if at % 3} == {1}


@pytest.mark.parametrize("distance", [1, 3])
def test_fingerprint_links_connect_chains_in_split_buckets(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 4)
    rng = np.random.default_rng(distance)
    values = [int(value) for value in rng.integers(0, 1 << 62, 40)]
    for value in values[:10]:
        for _ in range(12):
            for bit in rng.integers(0, 64, distance):
                value ^= 1 << int(bit)
            values.append(value)
    values = sorted(set(values))
    signed = [(value - (1 << 64) if value >> 63 else value,) for value in values]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), distance).collect()
    label = {value: value for (value,) in signed}
    for _ in signed:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    groups = smallest_reachable(dict(enumerate(values)), distance)
    assert len(set(label.values())) == len(set(groups.values()))
    assert all((a % (1 << 64)) != (b % (1 << 64)) for a, b in links)


def runs_of(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[at : at + size]) for at in range(max(1, len(words) - size + 1))} if words else set()


def test_minhash_estimates_the_share_of_common_runs(spark):
    rng = np.random.default_rng(8)
    pairs: list[tuple[int, str | None, str | None]] = [(0, None, ""), (1, " ", "word"), (2, "b  c", "b c"), (3, "b c", "c b")]
    for at in range(4, 150):
        words = [f"w{value}" for value in rng.integers(0, 10**6, int(rng.integers(1, 700)))]
        cut = int(rng.integers(0, len(words) + 1))
        pairs.append((at, " ".join(words), " ".join(words[:cut] + [f"v{at}"] * int(rng.integers(0, 3)) + words[cut + 3 :])))
    frame = spark.createDataFrame(pairs, "id long, one string, other string")
    frame = minhash.add_fingerprint(minhash.add_fingerprint(frame, "one", "a"), "other", "b")
    found = frame.select("id", minhash.likeness(F.col("a"), F.col("b")), minhash.packed(F.col("a")), minhash.packed(F.col("b"))).collect()
    errors = []
    for (_, one, other), (_, share, one_print, other_print) in zip(pairs, sorted(found), strict=True):
        a, b = runs_of(one), runs_of(other)
        errors.append(share - (len(a & b) / len(a | b) if a | b else 1.0))
        assert len(one_print) in (0, minhash.BINS * minhash.BIN_BITS // 4)
        assert a != b or one_print == other_print
    assert found[0][1] == 1.0 and found[1][1] == 0.0 and found[2][1] == 1.0
    assert abs(np.mean(errors)) < 0.02 and np.max(np.abs(errors)) < 0.2


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(4)
    rows = [(at, lang := ("aa", "bb")[at % 2], invented_text(rng, lang, 30)) for at in range(200)]
    learned = spark.createDataFrame([*rows[:100], (900, None, "tarro"), (901, "bb", None)], "doc_id long, lang string, text string")
    filters = language.fit_language_filters(learned)
    assert filters.languages == ("aa", "bb")
    odd = [(500, "x", None), (501, "x", ""), (502, "x", "12 34 !!"), (503, "x", "tarro1"), (504, "x", "ЖЖЖ")]
    found = language.predict_language(spark.createDataFrame([*rows[100:], *odd], "doc_id long, lang_pred string, text string"), filters).collect()
    predicted = {row["doc_id"]: row["lang_pred"] for row in found}
    assert [predicted[at] for at, *_ in odd] == ["und", "und", "und", "aa", "aa"]
    assert {row["score"] for row in found if row["doc_id"] in (500, 501, 502, 504)} == {0.0}
    assert all(predicted[at] == lang for at, lang, _ in rows[100:])
    assert all(0 <= row["score"] <= 1 for row in found)


def test_copies_of_a_text_do_not_displace_what_a_language_holds(spark):
    rng = np.random.default_rng(6)
    rows = [(("aa", "bb")[at % 2], invented_text(rng, ("aa", "bb")[at % 2], 30)) for at in range(100)]
    plain = language.fit_language_filters(spark.createDataFrame(rows, "lang string, text string"))
    copied = language.fit_language_filters(spark.createDataFrame(rows + [rows[0]] * 900, "lang string, text string"))
    assert np.array_equal(plain.slots, copied.slots)


def test_more_languages_than_bits_in_a_word(spark):
    # made-up languages, each with words of its own
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [f"{letters[at // 26]}{letters[at % 26]}" * 4 for at in range(70)]
    rows = [(f"l{at:02}", f"{word} {word} {number}") for at, word in enumerate(words) for number in range(5)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = language.predict_language(docs, language.fit_language_filters(docs)).collect()
    assert len(found) == 350 and all(row["lang_pred"] == row["lang"] for row in found)


def test_language_without_labels_is_undetermined(spark, docs):
    filters = language.fit_language_filters(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {row["lang_pred"] for row in language.predict_language(docs, filters).collect()} == {"und"}


def test_corpus_keeps_texts_in_languages_that_were_not_learned(spark):
    rows = [(1, "tarro velli", "aa"), (2, "schkur wropf", "bb"), (3, "ЖЖЖ", None), (4, "12 34 !!", None), (5, None, "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {row["doc_id"] for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2, 3}


def test_shards_fit_their_limit_even_for_one_hot_key(spark):
    rows = [(at if at % 3 else None, 10 + at % 7) for at in range(3000)] + [(5000, 900), (5001, None)]
    docs = spark.createDataFrame(rows, "doc_id long, size long")
    found = sharding.assign_shards(docs, F.col("size"), limit=500)
    shards: dict[str, list[int]] = {}
    for row in found.collect():
        shards.setdefault(row["shard"], []).append(row["n_bytes"])
    assert sum(map(len, shards.values())) == len(rows)
    assert all(sum(sizes) <= 500 or len(sizes) == 1 for sizes in shards.values())
    names = sorted(shards)
    assert not any(other.startswith(one) for one, other in zip(names, names[1:], strict=False) if "." not in other)
    by_key: dict[int, set[str]] = {}
    for row in found.where("doc_id is not null").collect():
        by_key.setdefault(row["doc_id"], set()).add(row["shard"])
    assert all(len(own) == 1 for own in by_key.values())


def test_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert lines.drop_common_lines(docs).count() == 0
    assert simhash.near_copies(docs).count() == 0
    assert sharding.assign_shards(docs, F.length("text"), 10).count() == 0
    assert tokens.tokenize(docs).count() == 0
    assert language.predict_language(docs, language.fit_language_filters(docs)).count() == 0
    assert minhash.add_fingerprint(docs, "text", "bins").count() == 0
