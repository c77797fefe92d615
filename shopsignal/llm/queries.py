"""Jobs over the text and vector tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm import language, lines, mixing, packing, sharding, simhash, tokens, top_scores, vectors
from shopsignal.sources.tables import table_path

#: Tokens of a training sequence.
SEQUENCE_TOKENS = 2048

#: Documents that must hold a line before it is dropped everywhere.
COMMON_LINE_DOCS = 10

#: Bytes of text in a shard.
SHARD_BYTES = 32 * 1024 * 1024

#: Kinds of content by what a text mentions, the first that fits.
TOPICS = {
    "legal": r"(?i)licen[cs]e|copyright|all rights reserved",
    "contact": r"[\w.+-]@[\w-]+\.\w|\+?\d[\d ()-]{8,}\d",
}

#: Token shares of the training mix: every source the same, and less English than the corpus has.
MIX_TARGETS = {
    "source": {f"src{number}": 0.05 for number in range(20)},
    "lang": {"en": 0.5, "de": 0.18, "fr": 0.18},
    "topic": {"legal": 0.03, "contact": 0.05},
}

#: Tokens per byte of text in each language, as ``tokens.tokens_per_byte`` measures them for the packing's vocabulary.
TOKENS_PER_BYTE = {"en": 0.381, "de": 0.407, "fr": 0.421, "es": 0.448}

#: Tokens per byte in languages that were not measured.
OTHER_TOKENS_PER_BYTE = 0.42

#: Share of all tokens that the training mix holds at least.
MIX_SHARE = 0.5


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def estimated_tokens() -> Column:
    """Tokens of a document in the packing, its end included, from the size and language of its text."""
    rate = F.lit(OTHER_TOKENS_PER_BYTE)
    for lang, measured in TOKENS_PER_BYTE.items():
        rate = F.when(F.col("lang") == lang, measured).otherwise(rate)
    return F.round(F.coalesce(F.octet_length("text"), F.lit(0)) * rate) + 1


def mix(docs: DataFrame) -> DataFrame:
    """Sample at least MIX_SHARE of all tokens to MIX_TARGETS; ``topic`` and the columns of ``mix_documents`` are added."""
    topic = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        topic = F.when(F.col("text").rlike(pattern), name).otherwise(topic)
    return mixing.mix_documents(docs.withColumn("topic", topic), MIX_TARGETS, estimated_tokens(), least_share=MIX_SHARE)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled to the token shares of the training mix, with the probability that each had.

    ``target_gap`` tells how far the mix stays from the target of any of a document's categories.
    """
    return mix(documents(spark, data_dir)).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "target_gap")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Places of all pieces of the documents in training sequences, with a checksum of their tokens."""
    pieces = tokens.tokenize(docs, capacity=SEQUENCE_TOKENS)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of SEQUENCE_TOKENS tokens."""
    return pack_documents(documents(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings whose cosine is at least 0.9; ``kept`` marks one vector of each group."""
    found = vectors.near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), 0.9)
    return found.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = documents(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    filters = language.fit_language_filters(docs.where("not held_out"))
    return language.predict_language(docs.select("doc_id", "held_out", "text"), filters).drop("text")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, none over SHARD_BYTES of text unless it holds a single document."""
    docs = documents(spark, data_dir)
    return sharding.assign_shards(docs.select("doc_id", F.octet_length("text").alias("size")), F.col("size"), SHARD_BYTES).drop("size")


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many were dropped as common, and a digest of what is left."""
    found = lines.drop_common_lines(documents(spark, data_dir).select("doc_id", "text"), COMMON_LINE_DOCS)
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return found.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near copies."""
    found = simhash.near_copies(documents(spark, data_dir), shingle_words=3, max_distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th embedding."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return top_scores.top_scores(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64)
