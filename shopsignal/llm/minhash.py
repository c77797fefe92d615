"""One-permutation MinHash fingerprints of texts, built from DataFrame expressions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bins of a fingerprint, a power of two, and the low-order bits kept of each.
BINS, BIN_BITS = 256, 8

#: Random bins that an empty bin tries before it takes the nearest filled one in its own random order.
TRIES = 32

_SHIFT = 64 - (BINS - 1).bit_length()
_REST = (1 << _SHIFT) - 1


def add_fingerprint(docs: DataFrame, text_column: str, bins_column: str, shingle_words: int = 5) -> DataFrame:
    """Add the fingerprint of a whole text as ``bins_column``, an array of BINS small numbers.

    Words are split at ASCII white space. Every run of ``shingle_words`` words is hashed once; a shorter
    text is one run. The hash's high bits choose a bin, which keeps its smallest hash. Each empty bin
    copies a filled one that it picks at random, in an order that is the same for all texts, so two
    texts still agree in a bin with the probability of their likeness. Of each bin the low-order bits
    are stored. Null texts and texts without words give an empty array.
    """
    space = " \t\n\x0b\f\r"
    words = F.split(F.btrim(F.col(text_column), F.lit(space)), r"[\x20\x09-\x0D]+")
    every = F.sequence(F.lit(0), F.lit(BINS - 1))
    own = [name for name in docs.columns if name != bins_column]

    hashed = docs.select("*", F.transform(words, lambda word: F.xxhash64(word)).alias("_words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - shingle_words, F.lit(0)))
    runs = F.transform(starts, lambda at: F.xxhash64(*[F.get("_words", at + step) for step in range(shingle_words)]))
    # one largest possible hash for every bin marks it, and stays only where the bin is empty
    marks = F.transform(every, lambda at: F.shiftleft(at.cast("long"), _SHIFT).bitwiseOR(F.lit(_REST)))
    sorted_runs = hashed.select("*", F.sort_array(F.concat(runs, marks)).alias("_runs"))

    def opens_bin(value: Column, at: Column) -> Column:
        return (at == 0) | (F.shiftright(value, _SHIFT) != F.shiftright(F.get("_runs", at - 1), _SHIFT))

    low = F.lit((1 << BIN_BITS) - 1)
    smallest = F.filter("_runs", opens_bin)
    kept = F.transform(smallest, lambda value: F.when(value.bitwiseAND(F.lit(_REST)) != _REST, value.bitwiseAND(low).cast("short")))
    binned = sorted_runs.select("*", kept.alias("_bins"))
    filled = F.filter(F.transform("_bins", lambda value, at: F.struct(at.alias("at"), value.alias("value"))), lambda x: x["value"].isNotNull())
    binned = binned.select("*", filled.alias("_filled"))

    def fill(value: Column, at: Column) -> Column:
        tries = [F.get("_bins", F.pmod(F.xxhash64(at, F.lit(number)), F.lit(BINS)).cast("int")) for number in range(TRIES)]
        nearest = F.array_min(F.transform("_filled", lambda x: F.struct(F.xxhash64(at, x["at"]).alias("order"), x["value"].alias("value"))))
        return F.coalesce(value, *tries, nearest["value"])

    found = F.when(F.btrim(F.col(text_column), F.lit(space)) != "", F.transform("_bins", fill)).otherwise(F.array().cast("array<smallint>"))
    return binned.select(*own, found.alias(bins_column))


def packed(bins: Column) -> Column:
    """The fingerprint as a string of hexadecimal digits; empty for texts without words."""
    return F.lower(F.array_join(F.transform(bins, lambda value: F.lpad(F.hex(value), BIN_BITS // 4, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of runs that two texts have in common (0 to 1).

    The share of equal bins is corrected for low-order bits that agree by chance. Two texts without
    words are alike (1); one without words is unlike any other text (0).
    """
    chance = 1 / (1 << BIN_BITS)
    equal = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / BINS
    corrected = F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))
    return F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0).when((F.size(one) == 0) | (F.size(other) == 0), 0.0).otherwise(corrected)
