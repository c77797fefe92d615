"""Allow and block rules for URLs, held in cascades of Bloom filters that are exact for a corpus."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Level:
    """A Bloom filter: one row holding its bits as an array of 64-bit words."""

    bits: DataFrame
    size: int
    hashes: int


def bit_positions(key: Column, level: int, size: int, hashes: int) -> list[Column]:
    """Bits of a key in a filter of ``size`` bits."""
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(at)), F.lit(size)) for at in range(hashes)]


def build_level(keys: DataFrame, count: int, level: int, rate: float) -> Level:
    """Bloom filter over ``key`` with about the given rate of false positives."""
    hashes = max(1, round(-math.log2(rate)))
    size = 64 * math.ceil(count * hashes / math.log(2) / 64)
    positions = keys.select(F.explode(F.array(*bit_positions(F.col("key"), level, size, hashes))).alias("bit"))
    words = positions.groupBy(F.floor(F.col("bit") / 64).cast("long").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits")
    )
    every = keys.sparkSession.range(size // 64).select(F.col("id").alias("word")).join(words, "word", "left")
    rows = every.groupBy().agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("rows"))
    return Level(materialize(rows.select(F.col("rows.bits").alias("bits")), "bloom-level"), size, hashes)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Bloom filters that tell exactly which keys of ``universe`` are listed (both have a ``key`` column).

    The first level encodes the listed keys. Each further one encodes the keys that the level before
    it wrongly reports: by turns keys that are not listed and keys that are. The last level reports
    none wrongly. The size follows the number of listed keys, not that of the universe.
    """
    encoded = materialize(listed.select("key").where("key is not null").distinct(), "bloom-keys")
    others = materialize(universe.select("key").distinct().join(encoded, "key", "left_anti"), "bloom-keys")
    count, rest = encoded.count(), others.count()
    levels: list[Level] = []
    rate = min(0.5, count / max(1, rest) * math.sqrt(0.5))
    while count:
        levels.append(build_level(encoded, count, len(levels), rate))
        wrong = others.select("key", levels[-1].bits.scalar().alias("bits")).where(held(F.col("key"), F.col("bits"), len(levels) - 1, levels[-1]))
        encoded, others, rate = materialize(wrong.select("key"), "bloom-keys"), encoded, 0.5
        count = encoded.count()
    return levels


def held(key: Column, bits: Column, number: int, level: Level) -> Column:
    """Whether a filter reports a key."""
    found = F.lit(True)
    for position in bit_positions(key, number, level.size, level.hashes):
        word = F.get(bits, F.floor(position / 64).cast("int"))
        found = found & (F.getbit(word, F.pmod(position, F.lit(64)).cast("int")) == 1)
    return found


def is_listed(key: Column, bits: list[Column], levels: list[Level]) -> Column:
    """Whether a key of the universe is listed: the first level that does not report it decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for number in reversed(range(len(levels))):
        answer = F.when(held(key, bits[number], number, levels[number]), answer).otherwise(F.lit(number % 2 == 1))
    return answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    pattern = r"(?s)://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, at), F.lit("")) for at in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def candidate_rules(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Every rule that would fit a URL, longest first: a host suffix of whole labels and a path prefix of whole folders."""
    names, folders = F.split(host, r"\."), F.split(path, "/")

    def rules(count: Column) -> Column:
        suffix = F.array_join(F.slice(names, F.size(names) - count + 1, count), ".")
        prefixes = F.sequence(F.lit(1), F.least(F.size(folders) - 1, F.lit(depth)))
        return F.transform(prefixes, lambda at: F.concat(suffix, F.array_join(F.slice(folders, F.lit(1), at), "/"), F.lit("/")))

    found = F.flatten(F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), rules))
    ranked = F.sort_array(F.transform(found, lambda rule: F.struct(F.length(rule).alias("size"), rule.alias("rule"))), asc=False)
    return F.when((host != "") & (F.size(folders) > 1), ranked["rule"]).otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page; columns of these names are replaced.

    ``rules`` has a ``rule`` (a host and a folder, such as ``example.org/private/``; the folder ends in
    ``/``) and a ``verdict`` (allow or block). A rule fits its host and all subdomains where the path
    starts with its folder. The longest fitting rule decides; if one is both allowed and blocked it is
    allowed. Pages that no rule fits, those with a null or odd URL too, get a null rule and ``default``.

    All rules that would fit some page of the corpus are the universe of two cascades, one over all
    rules and one over the allowed ones. Pages are then judged in place, without a join.
    """
    own = [name for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    host, path = url_parts(F.col(url_column))
    depths = rules.agg(F.max(F.size(F.split(F.split("rule", "/", 2)[0], r"\."))), F.max(F.size(F.split("rule", "/")) - 1)).first()
    labels, depth = (value or 1 for value in depths)
    parts = pages.select(*own, host.alias("host"), path.alias("path"))
    fitting = parts.withColumn("_fitting", candidate_rules(F.col("host"), F.col("path"), labels, depth))
    universe = materialize(fitting.select(F.explode("_fitting").alias("key")).distinct(), "url-keys")
    listed = rules.select(F.col("rule").alias("key"), "verdict")
    every, allowed = build_cascade(listed, universe), build_cascade(listed.where("verdict = 'allow'"), universe)

    levels = [*every, *allowed]
    fitting = fitting.select("*", *[level.bits.scalar().alias(f"_bits{at}") for at, level in enumerate(levels)])
    bits = [F.col(f"_bits{at}") for at in range(len(levels))]
    rule = F.get(F.filter("_fitting", lambda key: is_listed(key, bits[: len(every)], every)), F.lit(0))
    judged = fitting.withColumn("rule", rule)
    verdict = F.when(F.col("rule").isNull(), F.lit(default)).when(is_listed(F.col("rule"), bits[len(every) :], allowed), "allow").otherwise("block")
    return judged.select(*own, "host", "path", "rule", verdict.alias("verdict"))
