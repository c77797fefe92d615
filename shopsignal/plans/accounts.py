"""Accounts of the same person in the online shop and at shop counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.session import materialize
from shopsignal.sources import tables


def one_edit_pairs(left: DataFrame, right: DataFrame, left_id: str, right_id: str, within: str, text: str) -> DataFrame:
    """``left_id``, ``right_id`` and ``edits`` (0 or 1) of all rows with equal ``within`` and at most one edit between their ``text``.

    An edit inserts, deletes or replaces one character. Two such texts have a form in common: the text
    itself or one without a single character. Only hashes of these forms are shuffled, and nearly every
    hash is met by a few rows only, so no group of similar texts is compared pair by pair. The texts of
    the pairs found are then compared. Null values match nothing.
    """

    def forms(rows: DataFrame, own: str) -> DataFrame:
        without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))
        every = F.when(F.length(text) > 0, F.concat(F.array(text), without)).otherwise(F.array(text))
        hashes = F.array_distinct(F.transform(every, lambda form: F.xxhash64(within, form)))
        return rows.where(F.col(within).isNotNull() & F.col(text).isNotNull()).select(own, F.explode(hashes).alias("form"))

    pairs = materialize(forms(left, left_id).join(forms(right, right_id), "form").select(left_id, right_id).distinct(), "alike-accounts")
    sides = [rows.select(own, F.col(within).alias(f"{side}_within"), F.col(text).alias(f"{side}_text")) for rows, own, side in ((left, left_id, "left"), (right, right_id, "right"))]
    edits = F.levenshtein("left_text", "right_text", 1)
    return pairs.join(sides[0], left_id).join(sides[1], right_id).where("left_within = right_within").select(left_id, right_id, edits.alias("edits")).where("edits >= 0")


def duplicate_shopper_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers who seem to have opened an account at a shop counter too: same city, and emails at most one slip apart."""
    plain = [F.lower(F.trim(name)).alias(name) for name in ("email", "city")]
    shoppers = tables.shoppers(spark, data_dir).select("customer_id", *plain)
    accounts = tables.store_accounts(spark, data_dir).select("account_id", *plain)
    return one_edit_pairs(shoppers, accounts, "customer_id", "account_id", "city", "email")
