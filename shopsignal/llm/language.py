"""Language identification with n-gram filters that hold a bitmask of languages in every slot."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of an n-gram, at most 8.
GRAM_BYTES = 5

#: Odd multipliers, one per hash function of the filter.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

#: Prediction for texts without letters, and for all texts when nothing was learned.
UNKNOWN = "und"

#: Languages in one word of a slot, and the most that can be learned; each word adds 8 MB to the filters.
WORD_LANGUAGES, MOST_LANGUAGES = 64, 1024

#: Texts are judged together until they reach so many bytes.
GROUP_BYTES = 4_000_000


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit ``l % 64`` of a slot in row ``l // 64`` belongs to the filter of ``languages[l]``."""

    languages: tuple[str, ...]
    slots: np.ndarray
    slot_bits: int

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """Bitmasks of the languages whose filters hold each n-gram, one row per 64 languages."""
        found = None
        for multiplier in MULTIPLIERS:
            masks = self.slots[:, slot_of(grams, multiplier, self.slot_bits)]
            found = masks if found is None else found & masks
        return found

    def false_positive_rates(self) -> np.ndarray:
        """Chance, per language, that its filter reports an n-gram that it does not hold."""
        filled = [np.count_nonzero(bit_of(self.slots, at)) / self.slots.shape[1] for at in range(len(self.languages))]
        return np.array(filled) ** len(MULTIPLIERS)


def bit_of(masks: np.ndarray, language: int) -> np.ndarray:
    """The bit of one language in every column of the masks."""
    row, bit = divmod(language, WORD_LANGUAGES)
    return masks[row] >> masks.dtype.type(bit) & masks.dtype.type(1)


def slot_of(grams: np.ndarray, multiplier: int, slot_bits: int) -> np.ndarray:
    return (grams * np.uint64(multiplier)) >> np.uint64(64 - slot_bits)


def text_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of all texts in a row, and where those of each text start.

    A-Z are lower-cased. Each text is framed by blanks, so that even an empty one has an n-gram.
    """
    framed = [b" " + text.encode("utf-8", "replace").lower() + b" " * (GRAM_BYTES - 1) for text in texts]
    sizes = np.fromiter(map(len, framed), np.int64, len(framed))
    data = b"".join([*framed, bytes(8)])
    every = np.ndarray((int(sizes.sum()),), "<u8", data, strides=(1,)) & np.uint64((1 << (8 * GRAM_BYTES)) - 1)
    ends = np.cumsum(sizes)
    whole = np.ones(len(every), dtype=bool)
    whole[(ends[:, None] - np.arange(1, GRAM_BYTES)).ravel()] = False
    return every[whole], ends - sizes - np.arange(len(framed)) * (GRAM_BYTES - 1)


def fit_language_filters(
    labelled: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    sample_per_language: int = 1000,
    least_share: float = 0.02,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Learn the n-grams of every language among the non-null labels, of which there may be MOST_LANGUAGES.

    About ``sample_per_language`` texts of each language are read, chosen by a hash of the text; copies
    of a text count once. An n-gram belongs to a language if at least ``least_share`` of its sampled texts
    hold it, which also bounds the learned n-grams whatever the corpus. Null texts are left out;
    without labelled texts the filters know no language.
    """
    known = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    distinct_texts = known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text", "lang")).alias("count"))
    totals = {row["lang"]: row["count"] for row in distinct_texts.limit(MOST_LANGUAGES + 1).collect()}
    if len(totals) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    languages = tuple(sorted(totals))
    if not languages:
        return LanguageFilters((), np.zeros((1, 1 << slot_bits), np.uint8), slot_bits)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample_per_language / totals[lang])])
    draw = F.pmod(F.xxhash64("text", "lang"), F.lit(1 << 30)) / (1 << 30)
    sampled = known.where(draw < share[F.col("lang")]).distinct()

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                grams = np.unique(text_grams([text.as_py()])[0]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(grams)), pa.array(grams)], ["lang", "gram"])

    sizes = sampled.groupBy("lang").agg(F.count("*").alias("texts"))
    grams = sampled.mapInArrow(distinct, "lang string, gram long").groupBy("lang", "gram").count()
    kept = grams.join(F.broadcast(sizes), "lang").where(F.col("count") >= F.col("texts") * least_share).select("lang", "gram")
    learned = kept.toPandas()
    words = -(-len(languages) // WORD_LANGUAGES)
    slots = np.zeros((words, 1 << slot_bits), np.min_scalar_type((1 << min(len(languages), WORD_LANGUAGES)) - 1))
    for at, lang in enumerate(languages):
        own = learned.loc[learned["lang"] == lang, "gram"].to_numpy(np.int64).astype(np.uint64)
        for multiplier in MULTIPLIERS:
            slots[at // WORD_LANGUAGES, slot_of(own, multiplier, slot_bits)] |= slots.dtype.type(1 << at % WORD_LANGUAGES)
    return LanguageFilters(languages, slots, slot_bits)


def predict_language(docs: DataFrame, filters: LanguageFilters, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; columns of these names are replaced.

    Every n-gram of the whole text is looked up once for all languages. A language's count, less the
    false positives expected of its filter, over the number of n-grams is its score (0 to 1); the
    highest wins, the first in alphabetical order on a tie, even at score 0, which tells that no
    language's n-grams were found. A text that is null or has no letter gets ``und`` and score 0.
    """
    columns = [name for name in docs.columns if name not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        wrong = known.false_positive_rates()
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = [text or "" for text in batch.column(text_column).to_pylist()]
            best, scores = [], []
            for at, end in groups(texts):
                grams, starts = text_grams(texts[at:end])
                masks = known.containing(grams)
                totals = np.diff(np.append(starts, len(grams)))
                share = np.zeros((len(wrong) + 1, end - at))
                for row, rate in enumerate(wrong):
                    held = np.add.reduceat(bit_of(masks, row), starts, dtype=np.int64)
                    share[row] = np.clip((held / totals - rate) / (1 - rate), 0, 1)
                lettered = [any(map(str.isalpha, text)) for text in texts[at:end]]
                choice = np.where(lettered, share.argmax(axis=0), len(wrong))
                best.extend(names[choice])
                scores.append(share[choice, np.arange(end - at)])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in columns], pa.array(best, pa.string()), pa.array(np.concatenate(scores))],
                [*columns, "lang_pred", "score"],
            )

    schema = docs.select(*columns).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*columns).mapInArrow(judge, schema)


def groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts that hold about GROUP_BYTES characters together, or one longer text."""
    start = size = 0
    for at, text in enumerate(texts):
        if size and size + len(text) > GROUP_BYTES:
            yield start, at
            start, size = at, 0
        size += len(text) + GRAM_BYTES
    if texts:
        yield start, len(texts)
