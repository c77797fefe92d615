"""Token ids of whole documents, cut into pieces that fit a sequence."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.session import materialize

#: How the byte-level BPE vocabulary splits text before it merges bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Documents whose pieces are handed on together.
GROUP_ROWS = 512


@cache
def load_encoder(path: str):
    """Encoder for a byte-level BPE vocabulary stored as a ``tokenizers`` JSON file, loaded once per worker.

    Such a file writes each byte as one printable character and numbers tokens in merge order, which
    is what ``tiktoken`` needs; it gives the same ids several times faster. A string in a text that
    names one of the file's added tokens gets that token's id.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    special = {token["content"]: token["id"] for token in vocabulary["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    as_byte = {chr(byte): byte for byte in printable} | {chr(256 + at): byte for at, byte in enumerate(others)}
    ranks = {
        bytes(as_byte[character] for character in token): number
        for token, number in vocabulary["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@cache
def load_tokenizer(path: str):
    """The vocabulary's own, slower tokenizer, loaded once per worker when a text needs it."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def encode(path: str, text: str) -> list[int]:
    """Token ids of a text of any kind and length."""
    try:
        return load_encoder(path).encode(text, allowed_special="all")
    except ValueError:  # runs of about a million blanks are too long for the encoder's pattern search
        return load_tokenizer(path).encode(text, add_special_tokens=False).ids


def tokens_per_byte(docs: DataFrame, group: str, tokenizer: str | None = None, text_column: str = "text") -> DataFrame:
    """Tokens over bytes of all texts of each value of ``group``: what a plain estimate of token counts needs."""
    numbered = docs.select(F.monotonically_increasing_id().alias("doc_id"), F.col(group), F.col(text_column).alias("text"))
    stored = materialize(numbered.where(F.octet_length("text") > 0), "token-rates")
    found = tokenize(stored, tokenizer).groupBy("doc_id").agg((F.sum("length") - 1).alias("n_tokens"))
    sizes = stored.select("doc_id", group, F.octet_length("text").alias("size"))
    return sizes.join(found, "doc_id").groupBy(group).agg((F.sum("n_tokens") / F.sum("size")).alias("tokens_per_byte"))


def cut_points(length: int, capacity: int) -> list[int]:
    """Starts of the pieces of a document: all hold ``capacity`` tokens, only the first may be shorter."""
    return [0, *range(length % capacity or capacity, length, capacity)]


def tokenize(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 0,
) -> DataFrame:
    """One row per piece of each document: its id, ``piece``, ``start``, ``length`` and ``ids``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read (by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names). Each document ends with
    ``end_id``; a null or empty text is that id alone. Documents of more than ``capacity`` tokens
    are cut into full pieces, of which the first takes what is left over. ``ids`` holds
    little-endian unsigned 32-bit integers. Other columns are left out; repeated rows stay apart.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    narrow = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = narrow.schema["id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP_ROWS):
                group = batch.slice(at, GROUP_ROWS)
                rows, numbers, starts, lengths, ids = [], [], [], [], []
                for row, text in enumerate(group.column(1)):
                    tokens = array("I", encode(path, text.as_py()))
                    tokens.append(end_id)
                    cuts = cut_points(len(tokens), capacity)
                    for number, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(tokens)], strict=True)):
                        rows.append(row)
                        numbers.append(number)
                        starts.append(a)
                        lengths.append(b - a)
                        ids.append(tokens[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        group.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(numbers, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["id", "piece", "start", "length", "ids"],
                )

    found = narrow.mapInArrow(pieces, f"id {id_type}, piece int, start long, length long, ids binary")
    return found.withColumnRenamed("id", id_column)
