"""Spelling variants: words that differ by one letter, and the usual form of each."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.sorted_rows import sorted_groups
from shopsignal.session import materialize

#: A word is a longest run of these letters.
WORD = re.compile("[A-Za-zÀ-ÿ]+")

#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000

#: Words of one bucket that are compared with each other at a time; larger buckets are split.
BLOCK_WORDS = 4096

#: Pairs of words in one tile.
TILE_PAIRS = 1 << 21


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3, text_column: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts.

    Only A-Z are lower-cased. Words of fewer than ``least_length`` characters or ``least_count``
    occurrences are left out. Null texts have no words; repeated rows count again; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(WORD.findall(text.as_py().encode().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield as_rows(counts)
                    counts.clear()
        yield as_rows(counts)

    def as_rows(counts: Counter[str]) -> pa.RecordBatch:
        kept = {word: n for word, n in counts.items() if len(word) >= least_length}
        return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

    texts = docs.select(F.col(text_column).alias("text")).where("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def code_points(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words as rows of ``width``, padded with zeros behind and in front."""
    behind = np.array(words, f"<U{width}").view("<u4").reshape(len(words), width)
    sizes = np.array([len(word) for word in words])
    front = np.take_along_axis(behind, (np.arange(width) - (width - sizes)[:, None]) % width, axis=1)
    kind = np.uint8 if behind.max() < 256 else np.uint32
    return behind.astype(kind), front.astype(kind)


def shared_ends(one: np.ndarray, other: np.ndarray, columns: range) -> np.ndarray:
    """For every pair of rows, in how many ``columns`` they agree before the first in which they differ."""
    same = np.ones((len(one), len(other)), bool)
    shared = np.zeros(same.shape, np.uint8 if len(columns) < 256 else np.uint32)
    for column in columns:
        same &= one[:, None, column] == other[None, :, column]
        shared += same
    return shared


def near_tiles(words: list[str], others: list[str], width: int, by_prefix: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Tiles of a table of all pairs: the first row and, for each pair, whether this bucket links it.

    Two words are one edit apart if their common prefix and suffix together reach the longer length
    (``width``) less one. Pairs with a shorter longest word belong to another bucket. So do pairs of a
    suffix bucket that share the first half as well.
    """
    behind, front = code_points(words, width)
    other_behind, other_front = (behind, front) if others is words else code_points(others, width)
    full, other_full = behind[:, -1] > 0, other_behind[:, -1] > 0
    step = max(1, TILE_PAIRS // len(others))
    for start in range(0, len(words), step):
        rows = slice(start, start + step)
        prefix = shared_ends(behind[rows], other_behind, range(width))
        suffix = shared_ends(front[rows], other_front, range(width - 1, -1, -1))
        near = prefix.astype(np.uint32) + suffix >= width - 1
        near &= (prefix < width) & (full[rows, None] | other_full)
        if not by_prefix:
            near &= prefix < width // 2
        yield start, near


def bucket_links(bucket: pa.Table) -> pa.Table:
    """``word``, number of near words and the most frequent of them, for each word that has any in the bucket."""
    width, by_prefix = bucket.column("width")[0].as_py(), bucket.column("by_prefix")[0].as_py()
    rows = zip(*(bucket.column(name).to_pylist() for name in ("own", "n", "word")), strict=True)
    blocks: dict[int, list[tuple[int, str]]] = {}
    for own, n, word in rows:
        blocks.setdefault(own, []).append((-n, word))
    sides = [sorted(block) for block in blocks.values()]  # the first near word is then the most frequent one
    found: list[tuple[str, int, int, str]] = []
    if bucket.column("low")[0] == bucket.column("high")[0]:
        pairs = [(sides[0], sides[0])]
    else:
        pairs = [(sides[0], sides[1]), (sides[1], sides[0])] if len(sides) == 2 else []
    for side, other in pairs:
        words = [word for _, word in side]
        others = words if other is side else [word for _, word in other]
        for start, near in near_tiles(words, others, width, by_prefix):
            first, counts = near.argmax(axis=1), near.sum(axis=1)
            found += [(words[start + at], int(counts[at]), -other[first[at]][0], other[first[at]][1]) for at in np.flatnonzero(counts)]
    columns = zip(*found, strict=True) if found else ([], [], [], [])
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.Table.from_arrays([pa.array(values, kind) for values, kind in zip(columns, types, strict=True)], ["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``nearest`` (the most frequent near word and its ``n``) of all words with near ones.

    ``words`` holds distinct words with their ``n``. Of two words one edit apart, the longer one with
    ``width`` letters, either the first ``width // 2`` letters agree or the last of the rest. So words are
    compared only within buckets of equal halves. A large bucket is cut into blocks, and every pair of
    blocks is a group of its own.
    """
    half = F.expr("width div 2")
    sides = F.array(
        F.struct(F.lit(True).alias("by_prefix"), F.substring("word", F.lit(1), half).alias("part")),
        F.struct(F.lit(False).alias("by_prefix"), F.expr("right(word, width - width div 2)").alias("part")),
    )
    rows = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("width"))
    rows = rows.select("word", "n", "width", F.explode(sides).alias("side")).select("word", "n", "width", "side.*")
    bucket = ["width", "by_prefix", "part"]
    sizes = rows.groupBy(*bucket).agg(F.count("*").alias("size")).where("size > 1")
    rows = rows.join(sizes, bucket).withColumn("blocks", F.ceil(F.col("size") / BLOCK_WORDS))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("word"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    rows = rows.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    rows = rows.select(F.xxhash64(*bucket, "low", "high").alias("bucket"), "width", "by_prefix", "low", "high", "own", "word", "n")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "bucket"):
            yield from bucket_links(group).to_batches()

    links = rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "word string, n_near long, form_n long, form string")
    most = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word")))
    return links.groupBy("word").agg(F.sum("n_near").alias("n_near"), most.alias("nearest"))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that is reached from ``form`` to form; ``forms`` must have no circles."""
    steps = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        following = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = materialize(
            steps.join(following, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "spelling-roots",
        )
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def spelling_variants(words: DataFrame, factor: float = 2) -> DataFrame:
    """The usual spelling of every word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` holds words with their count ``n``; rows of the same word are added up, null words are left
    out, a null count is 0 and other columns are ignored. Two words are near if one becomes the other by
    inserting, deleting or replacing one character. ``form`` is the near word with the largest ``n``, the
    smaller word if equal, provided that it occurs at least ``factor`` times as often; otherwise it and
    ``form_n`` are null. ``root`` is what following the forms leads to, the word itself without a form.
    A ``factor`` of 1 or less could lead in circles and is refused.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1")
    counts = words.where("word is not null").groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    counts = materialize(counts, "spelling-words")
    usual = (F.col("n") * F.lit(factor) <= -F.col("nearest.n")) & (F.col("nearest.n") < 0)
    found = counts.join(near_words(counts), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("nearest.word")).alias("form"),
        F.when(usual, -F.col("nearest.n")).alias("form_n"),
    )
    found = materialize(found, "spelling-forms")
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
