"""Joins that stay balanced when one key holds a large share of the fact rows.

A fact table joined to a dimension on a key shuffles every fact row to the
task that owns its key, so a key holding a third of all rows (a reseller, a
store kiosk) would put a third of the data in one task. :func:`enrich`
finds such hot keys from a cheap partial count, sends the facts of hot keys
through a broadcast join against only the dimension rows of those keys (a
set whose size is checked; beyond it, hot facts are dealt to SALTS tasks per
key instead), and joins the remaining facts normally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.session import materialize

#: A key is hot when it holds at least this share of the fact rows.
HOT_SHARE = 0.01

#: Most dimension rows that may be broadcast for hot keys.
MAX_HOT_DIMENSION_ROWS = 100_000

#: Tasks that share the facts of one hot key if its dimension rows are too many to broadcast.
SALTS = 64


def hot_keys(facts: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys holding at least ``share`` of the rows of ``facts`` (at most 1 / share keys).

    The count is a partially aggregated ``groupBy``, so computing it is
    itself skew-safe. It is written once, so the facts are read once; only
    the hot keys reach the driver.
    """
    counts = materialize(facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")), "key-counts")
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return []
    limit = int(1 / share) + 1
    rows = counts.where(F.col("_n") >= F.lit(share * total)).limit(limit).collect()
    return [r[key] for r in rows]


def enrich(facts: DataFrame, dim: DataFrame, key: str, how: str = "inner", share: float = HOT_SHARE) -> DataFrame:
    """``facts.join(dim, key, how)`` with hot keys routed through a broadcast join.

    ``how`` is ``inner`` or ``left``. The result has the same rows as the
    plain join; only the physical plan differs.
    """
    if how not in ("inner", "left"):
        raise ValueError("enrich supports inner and left joins")
    hot = hot_keys(facts, key, share)
    if not hot:
        return facts.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    hot_dim = dim.where(is_hot)
    if hot_dim.limit(MAX_HOT_DIMENSION_ROWS + 1).count() > MAX_HOT_DIMENSION_ROWS:
        salted = facts.where(is_hot).withColumn("_salt", F.monotonically_increasing_id() % SALTS)
        copies = hot_dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        hot_part = salted.join(copies, [key, "_salt"], how).drop("_salt")
    else:
        hot_part = facts.where(is_hot).join(F.broadcast(hot_dim), key, how)
    cold_part = facts.where(~is_hot | F.col(key).isNull()).join(dim.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
