"""Search-index documents: one JSON object per row, keyed by an id column.

Documents leave out null fields, write zone-less timestamps and dates in the
index mapping's formats, keep numbers as JSON numbers and text unchanged
(Unicode included). Fields named in a mapping are first given that index
type; other fields keep their Spark types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

#: Index field types of the customer index.
CUSTOMER_MAPPING = {
    "customer_id": "keyword",
    "signup_date": "date",
    "last_purchase_date": "date",
    "total_spent": "double",
    "purchase_frequency": "integer",
    "country": "keyword",
    "city": "keyword",
    "membership_tier": "keyword",
    "preferred_device": "keyword",
    "referral_source": "keyword",
}

#: Index field types of the transaction index.
TRANSACTION_MAPPING = {
    "transaction_id": "keyword",
    "transaction_date": "date",
    "total_amount": "double",
    "unit_price": "double",
    "quantity": "integer",
    "product_category": "keyword",
    "payment_method": "keyword",
}


def conform_to_mapping(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Cast mapped fields to their index type; dates keep their date or timestamp type.

    ``integer`` becomes a whole JSON number, ``double`` a JSON number (exact
    decimals stay decimals so no digits are lost), ``keyword`` text.
    """
    cols = []
    for f in df.schema.fields:
        kind = mapping.get(f.name)
        c = F.col(f.name)
        if kind == "integer":
            c = c.cast("long")
        elif kind == "double" and f.dataType.typeName() not in ("decimal", "double"):
            c = c.cast("double")
        elif kind == "keyword":
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def document_json(cols: list[str]):
    """JSON object of ``cols`` without null fields, times in the mapping's formats."""
    return F.to_json(
        F.struct(*[F.col(c) for c in cols]),
        {"ignoreNullFields": "true", "timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT, "dateFormat": DATE_FORMAT},
    )


def to_documents(df: DataFrame, index: str, id_col: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """One row per input row: ``index_name``, ``doc_id`` and ``document`` (JSON text)."""
    data = conform_to_mapping(df, mapping or {})
    return data.select(
        F.lit(index).alias("index_name"),
        F.col(id_col).cast("string").alias("doc_id"),
        document_json(data.columns).alias("document"),
    )


def latest_by_id(docs: DataFrame, order_col: str) -> DataFrame:
    """Collapse documents sharing a ``doc_id`` to the one with the largest ``order_col`` (last sent wins)."""
    return docs.groupBy("index_name", "doc_id").agg(F.max_by("document", order_col).alias("document"))
