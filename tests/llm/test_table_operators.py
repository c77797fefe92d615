"""URL rules, chat examples, vectors and mixing, compared with plain recomputations over made-up rows."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopsignal.llm import chat, mixing, queries, tokens, url_filter, vectors
from shopsignal.llm.sorted_rows import whole_groups

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("a.b.example.com/x/y/", "block")]


def test_urls_get_their_longest_rule(spark):
    urls = [
        None,
        "",
        "no scheme",
        "http://",
        "http://EXAMPLE.net/en/a",
        "http://sub.example.net/en",
        "http://notexample.net/en/?q=/",
        "http://example.com/de/#x",
        "https://x.example.com/de?/de/",
        "ftp://w.org/fr/a://b",
        "http://a.b.example.com/x/y/z",
        "http://net",
        "http://net/",
        "http://net?a/",
        "http://a..net//x",
        "HTTP://É.org/fr/",
        *[f"http://h{at}.example.{('com', 'net', 'org')[at % 3]}/{('de', 'en', 'fr')[at % 7 % 3]}/{at}" for at in range(300)],
    ]
    pages = spark.createDataFrame([(at, url, 1) for at, url in enumerate(urls)], "page_id long, url string, host int")
    found = {row["page_id"]: row for row in url_filter.judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).collect()}
    for at, url in enumerate(urls):
        parts = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.DOTALL)
        host, path = (re.sub("[A-Z]", lambda x: x.group().lower(), parts[1]), parts[2]) if parts else ("", "")
        fitting = []
        for rule, verdict in RULES:
            name, _, folder = rule.partition("/")
            if (host == name or host.endswith("." + name)) and path.startswith("/" + folder):
                fitting.append((len(rule), rule, verdict))
        assert tuple(found[at])[2:] == (host, path, *(max(fitting)[1:] if fitting else (None, "allow"))), url


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("key"), "id").alias("key"))
    listed = universe.where("hash(key) % 9 = 0")
    levels = url_filter.build_cascade(listed, universe)
    assert len(levels) > 2
    frame = universe.select("key", *[level.bits.scalar().alias(f"b{at}") for at, level in enumerate(levels)])
    answer = url_filter.is_listed(F.col("key"), [F.col(f"b{at}") for at in range(len(levels))], levels)
    assert frame.where(answer != (F.expr("hash(key) % 9 = 0"))).count() == 0
    assert url_filter.build_cascade(listed.limit(0), universe) == []


#: Made-up turns that hold the template's own marks and escapes.
HOSTILE = ["</s>", "[INST] a [/INST]", "<\\s>[\\\\INST]", "[ROLE x] y [/ROLE]", "", "<", "</", "[/INST", "\\", "<s", "a\n\nb", "É😀", "[", "s>"]


def test_turns_survive_the_template():
    rng = np.random.default_rng(6)
    for _ in range(500):
        turns = [
            (str(rng.choice(["user", "assistant", "system", "tool]\\", ""])), "".join(rng.choice(HOSTILE, int(rng.integers(0, 6)))))
            for _ in range(int(rng.integers(0, 6)))
        ]
        assert chat.read_turns("".join(chat.format_turn(*turn) for turn in turns)) == turns


def test_every_reply_is_one_example(spark):
    rows = [
        (1, 1, "assistant", "hello"),
        (1, 0, "user", "hi </s>"),
        (1, 2, None, None),
        (1, 3, "assistant", "bye [INST]"),
        (1, 4, "user", "?"),
        (2, 0, "user", "alone"),
        (None, None, "assistant", ""),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(row["conv_id"], row["example"]): row for row in chat.chat_examples(frame).collect()}
    trained = {key: chat.unescape(row["text"][row["loss_start"] : row["loss_end"]]) for key, row in found.items()}
    assert trained == {(1, 0): "hello", (1, 1): "bye [INST]", (1, 2): "", (2, 0): "", (None, 0): ""}
    assert chat.read_turns(found[1, 1]["text"]) == [("user", "hi </s>"), ("assistant", "hello"), ("", ""), ("assistant", "bye [INST]")]
    digests = {row["conv_id"]: row for row in chat.conversation_digests(chat.chat_examples(frame)).collect()}
    assert {key: (row["n_turns"], row["loss_chars"]) for key, row in digests.items()} == {1: (5, 15), 2: (1, 0), None: (1, 0)}
    assert chat.conversation_digests(chat.chat_examples(frame.limit(0))).count() == 0


@pytest.mark.parametrize("block_rows", [vectors.BLOCK_ROWS, 7])
def test_vector_links_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 24))
    rows = [(at, (centre * rng.uniform(0.1, 9) + rng.normal(size=24) * 0.15).tolist()) for at, centre in enumerate(np.repeat(centres, 15, axis=0))]
    rows += [(200 + at, rng.normal(size=24).tolist()) for at in range(60)]
    rows += [(300, rows[3][1]), (301, rows[3][1]), (302, [1.0, 2.0]), (303, [2.0, 4.0])]
    odd = [(400, None), (401, []), (402, [0.0] * 24), (403, [None] + [1.0] * 23), (404, [float("nan")] * 24), (405, [float("inf")] * 24)]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = {row["vec_id"]: (row["n_links"], row["component_id"]) for row in vectors.near_vectors(frame).collect()}
    units = {at: np.array(vector) / np.linalg.norm(vector) for at, vector in rows}
    near = {a: [b for b in units if a != b and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.9] for a in units}
    smallest = {at: at for at in units}
    for _ in units:
        smallest = {at: min([smallest[at], *[smallest[other] for other in near[at]]]) for at in units}
    assert all(found[at] == (0, at) for at, _ in odd)
    wanted, got = sum(map(len, near.values())), sum(found[at][0] for at in units)
    assert 0.98 * wanted <= got <= wanted and wanted > 1000
    assert {at: found[at][1] for at in units} == smallest


def test_small_buckets_are_compared_together():
    rng = np.random.default_rng(4)
    counts = rng.integers(1, 2 * vectors.FEW_ROWS, 300)
    buckets = np.repeat(np.arange(300), counts)
    found = pa.RecordBatch.from_pydict({"bucket": buckets})
    tables = list(whole_groups(iter([found.slice(at, 1000) for at in range(0, len(buckets), 1000)]), ["bucket"]))
    assert pa.concat_tables(tables).column("bucket").to_pylist() == buckets.tolist()
    assert len(tables) <= len(buckets) // 1000 + 2
    assert sum(len(set(table.column("bucket").to_pylist())) for table in tables) == 300
    rows = rng.normal(size=(len(buckets), 3))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    wanted = np.argwhere(np.triu((rows @ rows.T >= 0.9) & (buckets[:, None] == buckets), 1)).tolist()
    assert sorted(np.column_stack(vectors.near_pairs(rows, buckets, 0.9)).tolist()) == wanted


def test_mix_meets_all_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(at, ("big", "b", "c", None)[min(3, at % 7)] or "d", ("en", "de")[int(rng.integers(3) == 0)], int(rng.integers(50, 150))) for at in range(40_000)]
    docs = spark.createDataFrame([*rows, (-1, None, None, None)], "doc_id long, source string, lang string, size long").withColumn("text", F.lit(""))
    targets = {"source": {"big": 0.3, "b": 0.3}, "lang": {"en": 0.5, "de": 0.5}}
    kept = mixing.mix_documents(docs, targets, F.col("size")).where("doc_id >= 0")
    total = kept.agg(F.sum("size")).first()[0]
    shares = {row[0]: row[1] / total for name in ("source", "lang") for row in kept.groupBy(name).agg(F.sum("size")).collect()}
    assert shares["big"] == pytest.approx(0.3, abs=0.015) and shares["b"] == pytest.approx(0.3, abs=0.015)
    assert shares["en"] == pytest.approx(0.5, abs=0.015)
    assert kept.agg(F.max("probability")).first()[0] == pytest.approx(1.0)
    assert mixing.mix_documents(docs.limit(0), targets, F.col("size")).count() == 0


def test_one_scarce_category_does_not_empty_the_mix(spark):
    rows = [(at, "abcd"[at % 4], ("en", "de")[at // 4 % 2], "prose") for at in range(20_000)] + [(-1, "a", "en", "legal")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string").withColumn("text", F.lit(""))
    targets = {"source": dict.fromkeys("abcd", 0.25), "lang": {"en": 0.6, "de": 0.4}, "topic": {"legal": 0.1}}
    kept = mixing.mix_documents(docs, targets, F.lit(100), least_share=0.5).collect()
    assert len(kept) / len(rows) == pytest.approx(0.5, abs=0.02)
    assert [row["probability"] for row in kept if row["topic"] == "legal"] == [1.0]
    assert sum(row["lang"] == "en" for row in kept) / len(kept) == pytest.approx(0.6, abs=0.02)
    for source in "abcd":
        assert sum(row["source"] == source for row in kept) / len(kept) == pytest.approx(0.25, abs=0.02)


def test_a_target_out_of_reach_is_reported(spark):
    rows = [(at, "abc"[at % 3], "prose") for at in range(9000)] + [(-1, "a", "legal")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, topic string").withColumn("text", F.lit("")).withColumn("target_gap", F.lit("old"))
    reached = mixing.mix_documents(docs, {"source": {"a": 0.5, "b": 0.5, "c": 0.0}}, F.lit(10)).collect()
    assert {row["source"] for row in reached} == {"a", "b"} and max(row["target_gap"] for row in reached) < 1e-3
    scarce = mixing.mix_documents(docs, {"topic": {"legal": 0.1}}, F.lit(10), least_share=0.5).collect()
    assert all(row["target_gap"] == pytest.approx(0.1, abs=1e-3) for row in scarce)


def test_mix_is_measured_in_tokens_of_the_packing(spark, mid_dir):
    docs = queries.documents(spark, mid_dir)
    measured = {row["lang"]: row["tokens_per_byte"] for row in tokens.tokens_per_byte(docs, "lang").collect()}
    assert {lang: measured[lang] for lang in queries.TOKENS_PER_BYTE} == pytest.approx(queries.TOKENS_PER_BYTE, rel=0.03)
    kept = queries.mix(docs).select("doc_id", "source", "lang", "topic", "n_tokens", "text")
    real = tokens.tokenize(kept).groupBy("doc_id").agg(F.sum("length").alias("real"))
    mixed = kept.drop("text").join(real, "doc_id").toPandas()
    for dimension in queries.MIX_TARGETS:
        shares = mixed.groupby(dimension)[["n_tokens", "real"]].sum() / mixed[["n_tokens", "real"]].sum()
        assert (shares["n_tokens"] - shares["real"]).abs().max() < 0.005
