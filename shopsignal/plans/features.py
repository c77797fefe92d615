"""The customer feature job and the views built directly on it.

One plan reads shoppers, purchases and sessions, cleans purchases, rolls
both fact tables up per shopper, left-joins the roll-ups onto the shopper
table and derives recency and tenure as of a reporting date.

Aggregating before joining matters: joining purchases to sessions first would
multiply rows. Both roll-ups come out hash-partitioned by ``customer_id``,
so the two left joins reuse that partitioning and only the shopper table is
shuffled for them.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal import schemas
from shopsignal.functions.expressions import (
    HALF_EVEN,
    as_of_date,
    as_of_timestamp,
    calendar_days,
    elapsed_days,
    indicator,
)
from shopsignal.operators.cleaning import clean_purchases, dedup_rare_copies, keep_positive
from shopsignal.operators.rollups import purchase_features, session_features
from shopsignal.session import materialize, new_work_dir
from shopsignal.sources import tables
from shopsignal.sources.csv_io import CORRUPT_COLUMN, read_csv_dir, split_rejected, write_csv

log = logging.getLogger(__name__)

#: Reporting date of the shop export: activity runs up to this day.
EXPORT_AS_OF = "2026-06-01"

#: Recency given to shoppers who never bought (a sentinel, not a cap).
NEVER_PURCHASED_RECENCY = 999

#: Inactivity and tenure limits (days) of the churn label; both must be exceeded.
CHURN_INACTIVE_DAYS = 60
CHURN_MIN_TENURE_DAYS = 60

_ZERO_FILLS = {
    "purchase_frequency": 0,
    "total_spent": 0.0,
    "avg_order_value": 0.0,
    "total_returns": 0,
    "unique_categories": 0,
    "return_rate": 0.0,
    "avg_session_duration": 0.0,
    "avg_pages_per_session": 0.0,
    "total_sessions": 0,
    "bounce_rate": 0.0,
}


def build_customer_features(
    shoppers: DataFrame,
    purchases: DataFrame,
    sessions: DataFrame,
    as_of: str | dt.date | dt.datetime,
    *,
    rounding: str = HALF_EVEN,
    day_count: str = "elapsed",
    never_purchased: int | None = NEVER_PURCHASED_RECENCY,
    keep_bounced: bool = False,
) -> DataFrame:
    """One feature row per shopper row, as of ``as_of``.

    Options select between the two historical variants of the job:

    - ``rounding``: ``half_even`` (default) or ``half_up`` for means and rates.
    - ``day_count``: ``elapsed`` whole days, floored (default), or ``calendar``
      date differences.
    - ``never_purchased``: recency for shoppers without a clean purchase
      (999 by default; ``None`` leaves it null).
    - ``keep_bounced``: keep the ``bounced_sessions`` count (null without
      sessions) before ``bounce_rate``.

    Features and any label built on them describe the same period, so a
    model trained on them explains present churn rather than forecasting it.
    """
    buys = purchase_features(dedup_rare_copies(keep_positive(purchases)), rounding=rounding)
    visits = session_features(sessions, rounding=rounding)
    return assemble_features(
        shoppers, buys, visits, as_of, day_count=day_count, never_purchased=never_purchased, keep_bounced=keep_bounced
    )


def assemble_features(
    shoppers: DataFrame,
    buys: DataFrame,
    visits: DataFrame,
    as_of: str | dt.date | dt.datetime,
    *,
    day_count: str = "elapsed",
    never_purchased: int | None = NEVER_PURCHASED_RECENCY,
    keep_bounced: bool = False,
) -> DataFrame:
    """Left-join per-customer purchase and session metrics onto shoppers; derive recency and tenure."""
    joined = shoppers.join(buys, "customer_id", "left").join(visits, "customer_id", "left")

    end = as_of_timestamp(as_of)
    if day_count == "elapsed":
        recency = elapsed_days("last_purchase_date", end)
        tenure = F.datediff(as_of_date(as_of), F.col("signup_date")).cast("long")
    elif day_count == "calendar":
        recency = calendar_days("last_purchase_date", end)
        tenure = calendar_days("signup_date", end)
    else:
        raise ValueError(f"unknown day_count {day_count!r}")
    if never_purchased is not None:
        recency = F.coalesce(recency, F.lit(never_purchased).cast("long"))

    metrics = []
    for field in schemas.FEATURE_METRICS.fields:
        name = field.name
        if name == "recency_days":
            expr = recency
        elif name == "customer_tenure_days":
            expr = tenure
        elif name in _ZERO_FILLS:
            expr = F.coalesce(F.col(name), F.lit(_ZERO_FILLS[name]))
        else:
            expr = F.col(name)
        metrics.append(expr.cast(field.dataType).alias(name))
        if keep_bounced and name == "total_sessions":
            metrics.append(F.col("bounced_sessions").cast("long").alias("bounced_sessions"))
    return joined.select(*[F.col(c) for c in schemas.SHOPPERS.fieldNames()], *metrics)


def churn_label(recency: str = "recency_days", tenure: str = "customer_tenure_days", inactive_days: int = CHURN_INACTIVE_DAYS, min_tenure_days: int = CHURN_MIN_TENURE_DAYS):
    """1 when recency and tenure both strictly exceed their limits, else 0 (null counts as 0)."""
    return indicator((F.col(recency) > inactive_days) & (F.col(tenure) > min_tenure_days)).cast("int")


def label_churn(features: DataFrame, inactive_days: int = CHURN_INACTIVE_DAYS, min_tenure_days: int = CHURN_MIN_TENURE_DAYS) -> DataFrame:
    """Add ``is_churned`` to a feature table."""
    return features.withColumn("is_churned", churn_label(inactive_days=inactive_days, min_tenure_days=min_tenure_days))


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Shoppers, purchases and sessions from ``data_dir``."""
    return (
        tables.shoppers(spark, data_dir),
        tables.purchases(spark, data_dir),
        tables.browse_sessions(spark, data_dir),
    )


_FEATURE_TABLES: dict[tuple, DataFrame] = {}


def input_fingerprint(data_dir: str) -> tuple | None:
    """Sizes and modification times of the feature inputs, or None when they are not local files."""
    import os

    root = data_dir[len("file:"):] if data_dir.startswith("file:") else data_dir
    if "://" in root or not os.path.isdir(root):
        return None
    stamp = []
    for name in ("shoppers", "purchases", "browse_sessions"):
        path = tables.table_path(root, name)
        if not os.path.exists(path):
            return None
        entries = [path] if os.path.isfile(path) else sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs)
        stamp.extend((e, os.stat(e).st_size, os.stat(e).st_mtime_ns) for e in entries)
    return tuple(stamp)


def features_for(spark: SparkSession, data_dir: str, as_of: str = EXPORT_AS_OF, **options) -> DataFrame:
    """The feature table of the tables in ``data_dir`` (no output written).

    Many jobs start from the same feature table, so within a session it is
    built once, written as Parquet under the checkpoint root and read from
    there, keyed by the inputs' sizes and modification times, the reporting
    date and the options. Inputs that cannot be fingerprinted (remote
    storage) are rebuilt on every call.
    """
    fingerprint = input_fingerprint(data_dir)
    if fingerprint is None:
        return build_customer_features(*read_inputs(spark, data_dir), as_of, **options)
    key = (spark.sparkContext.applicationId, str(as_of), tuple(sorted(options.items())), fingerprint)
    if key not in _FEATURE_TABLES:
        built = build_customer_features(*read_inputs(spark, data_dir), as_of, **options)
        _FEATURE_TABLES[key] = materialize(built, "feature_table")
    return _FEATURE_TABLES[key]


def labelled_features(spark: SparkSession, data_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    """Feature table plus the ``is_churned`` label."""
    return label_churn(features_for(spark, data_dir, as_of))


# ---------------------------------------------------------------------------
# Jobs


def customer_features(spark: SparkSession, data_dir: str, as_of: str = EXPORT_AS_OF, output: str | None = None) -> DataFrame:
    """Build the feature table, write it (replacing earlier output) and return it.

    The table is written as headered CSV with ``yyyy-MM-dd HH:mm:ss``
    timestamps to ``output`` (a fresh folder under the session's checkpoint
    root by default) and returned as read back from that folder, so
    downstream steps start from the written table instead of recomputing it.
    """
    features = features_for(spark, data_dir, as_of)
    path = output or new_work_dir(spark, "customer_features") + "/features"
    write_csv(features, path)
    return read_csv_dir(spark, path, schemas.CUSTOMER_FEATURES)


def features_from_exports(spark: SparkSession, exports: str, as_of: str = EXPORT_AS_OF, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Build, write and return the feature table from raw CSV exports in the folders ``<table>.csv`` of ``exports``.

    Records that do not fit their table's columns or types take no part. Each is written to
    ``quarantine`` as it stands in its file, with the file's path; the accepted and quarantined records
    of every table are logged. A missing folder, or one without CSV files, is an error. ``output`` and
    ``quarantine`` default to fresh work folders; earlier output is replaced.
    """
    work = new_work_dir(spark, "features_from_exports")
    accepted = []
    for name in ("shoppers", "purchases", "browse_sessions"):
        read = read_csv_dir(spark, f"{exports.rstrip('/')}/{name}.csv", schemas.TABLES[name], mode="PERMISSIVE", file_column="file")
        good, bad = split_rejected(materialize(read, name))
        bad.select("file", F.col(CORRUPT_COLUMN).alias("record")).write.mode("overwrite").parquet(f"{quarantine or work + '/quarantine'}/{name}")
        log.info("%s: %d records accepted, %d quarantined", name, good.count(), bad.count())
        accepted.append(tables.nan_to_null(good.drop("file")))
    path = output or work + "/features"
    write_csv(build_customer_features(*accepted, as_of), path)
    return read_csv_dir(spark, path, schemas.CUSTOMER_FEATURES)


def customer_features_legacy(spark: SparkSession, data_dir: str, as_of: str = EXPORT_AS_OF, output: str | None = None) -> DataFrame:
    """The alternative feature job, written as Parquet and returned as read back.

    It differs from :func:`customer_features` in half-up rounding,
    calendar-day recency, null recency for non-buyers and a kept
    ``bounced_sessions`` count. Earlier output is replaced.
    """
    features = features_for(
        spark, data_dir, as_of, rounding="half_up", day_count="calendar", never_purchased=None, keep_bounced=True
    )
    path = output or new_work_dir(spark, "customer_features_legacy") + "/features"
    features.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def churn_labels(spark: SparkSession, data_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    """Recency, tenure and the churn label of every shopper."""
    return labelled_features(spark, data_dir, as_of).select(
        "customer_id", "recency_days", "customer_tenure_days", "is_churned"
    )


def purchase_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-buyer purchase roll-up over clean purchases, before any join."""
    return purchase_features(clean_purchases(tables.purchases(spark, data_dir)))


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-visitor session roll-up over all stored sessions."""
    return session_features(tables.browse_sessions(spark, data_dir))


def feature_preview(spark: SparkSession, data_dir: str, n: int = 5, as_of: str = EXPORT_AS_OF) -> DataFrame:
    """The first ``n`` feature rows by ``customer_id`` (a top-n, not a full sort)."""
    return (
        features_for(spark, data_dir, as_of)
        .orderBy("customer_id")
        .limit(n)
        .select("customer_id", "purchase_frequency", "total_spent", "return_rate", "total_sessions", "bounce_rate")
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over views named after the tables; the tests
# run it in DuckDB as an independent check of the job above.

#: Exact half-even rounding of a/b for a >= 0, b > 0 is written inline as
#: a // b + (2 * (a % b) > b OR (2 * (a % b) = b AND (a // b) % 2 = 1)).
CUSTOMER_FEATURES_SQL = """
WITH clean AS (
    SELECT * FROM (SELECT DISTINCT * FROM purchases) WHERE quantity > 0
), pf AS (
    SELECT customer_id,
           max(transaction_date) AS last_purchase_date,
           count(*) AS purchase_frequency,
           sum(CAST(total_amount * 100 AS BIGINT)) AS cents,
           count(total_amount) AS amounts,
           count(*) FILTER (WHERE is_returned) AS total_returns,
           count(DISTINCT product_category) AS unique_categories
    FROM clean GROUP BY customer_id
), sf AS (
    SELECT customer_id,
           sum(CAST(round(duration_minutes * 100) AS BIGINT)) AS dur_cents,
           count(duration_minutes) AS durs,
           sum(pages_viewed) * 100 AS pages100,
           count(pages_viewed) AS page_rows,
           count(*) AS total_sessions,
           count(*) FILTER (WHERE bounced) AS bounced_sessions
    FROM browse_sessions GROUP BY customer_id
), r AS (
    SELECT s.*, pf.last_purchase_date, pf.purchase_frequency, pf.cents, pf.amounts, pf.total_returns,
           pf.unique_categories, sf.dur_cents, sf.durs, sf.pages100, sf.page_rows, sf.total_sessions,
           sf.bounced_sessions,
           pf.total_returns * 10000 AS ret10k
    FROM shoppers s
    LEFT JOIN pf ON s.customer_id = pf.customer_id
    LEFT JOIN sf ON s.customer_id = sf.customer_id
)
SELECT customer_id, first_name, last_name, gender, age, city, country, signup_date, membership_tier,
       preferred_device, referral_source, email, last_purchase_date,
       coalesce(purchase_frequency, 0) AS purchase_frequency,
       coalesce(cents / 100.0, 0.0)::DOUBLE AS total_spent,
       coalesce((cents // amounts + CASE WHEN 2 * (cents % amounts) > amounts
                 OR (2 * (cents % amounts) = amounts AND (cents // amounts) % 2 = 1) THEN 1 ELSE 0 END) / 100.0,
                0.0)::DOUBLE AS avg_order_value,
       coalesce(total_returns, 0) AS total_returns,
       coalesce(unique_categories, 0) AS unique_categories,
       coalesce((ret10k // purchase_frequency + CASE WHEN 2 * (ret10k % purchase_frequency) > purchase_frequency
                 OR (2 * (ret10k % purchase_frequency) = purchase_frequency
                     AND (ret10k // purchase_frequency) % 2 = 1) THEN 1 ELSE 0 END) / 10000.0,
                0.0)::DOUBLE AS return_rate,
       coalesce((dur_cents // durs + CASE WHEN 2 * (dur_cents % durs) > durs
                 OR (2 * (dur_cents % durs) = durs AND (dur_cents // durs) % 2 = 1) THEN 1 ELSE 0 END) / 100.0,
                0.0)::DOUBLE AS avg_session_duration,
       coalesce((pages100 // page_rows + CASE WHEN 2 * (pages100 % page_rows) > page_rows
                 OR (2 * (pages100 % page_rows) = page_rows AND (pages100 // page_rows) % 2 = 1) THEN 1 ELSE 0 END)
                / 100.0, 0.0)::DOUBLE AS avg_pages_per_session,
       coalesce(total_sessions, 0) AS total_sessions,
       coalesce((bounced_sessions * 10000 // total_sessions
                 + CASE WHEN 2 * (bounced_sessions * 10000 % total_sessions) > total_sessions
                 OR (2 * (bounced_sessions * 10000 % total_sessions) = total_sessions
                     AND (bounced_sessions * 10000 // total_sessions) % 2 = 1) THEN 1 ELSE 0 END) / 10000.0,
                0.0)::DOUBLE AS bounce_rate,
       coalesce(CAST(floor((epoch_us(TIMESTAMP '2026-06-01') - epoch_us(last_purchase_date)) / 86400000000.0)
                     AS BIGINT), 999) AS recency_days,
       CAST(DATE '2026-06-01' - signup_date AS BIGINT) AS customer_tenure_days
FROM r
"""

CHURN_LABELS_SQL = f"""
SELECT customer_id, recency_days, customer_tenure_days,
       CAST(CASE WHEN recency_days > 60 AND customer_tenure_days > 60 THEN 1 ELSE 0 END AS INTEGER) AS is_churned
FROM ({CUSTOMER_FEATURES_SQL}) f
"""

FEATURE_PREVIEW_SQL = f"""
SELECT customer_id, purchase_frequency, total_spent, return_rate, total_sessions, bounce_rate
FROM ({CUSTOMER_FEATURES_SQL}) f
ORDER BY customer_id
LIMIT 5
"""

PURCHASE_FEATURES_SQL = """
WITH pf AS (
    SELECT customer_id,
           max(transaction_date) AS last_purchase_date,
           count(*) AS purchase_frequency,
           sum(CAST(total_amount * 100 AS BIGINT)) AS cents,
           count(total_amount) AS amounts,
           count(*) FILTER (WHERE is_returned) AS total_returns,
           count(DISTINCT product_category) AS unique_categories
    FROM (SELECT * FROM (SELECT DISTINCT * FROM purchases) WHERE quantity > 0)
    GROUP BY customer_id
)
SELECT customer_id, last_purchase_date, purchase_frequency,
       coalesce(cents / 100.0, 0.0)::DOUBLE AS total_spent,
       ((cents // amounts + CASE WHEN 2 * (cents % amounts) > amounts
         OR (2 * (cents % amounts) = amounts AND (cents // amounts) % 2 = 1) THEN 1 ELSE 0 END) / 100.0)::DOUBLE
           AS avg_order_value,
       total_returns, unique_categories,
       ((total_returns * 10000 // purchase_frequency
         + CASE WHEN 2 * (total_returns * 10000 % purchase_frequency) > purchase_frequency
         OR (2 * (total_returns * 10000 % purchase_frequency) = purchase_frequency
             AND (total_returns * 10000 // purchase_frequency) % 2 = 1) THEN 1 ELSE 0 END) / 10000.0)::DOUBLE AS return_rate
FROM pf
"""

SESSION_FEATURES_SQL = """
WITH sf AS (
    SELECT customer_id,
           sum(CAST(round(duration_minutes * 100) AS BIGINT)) AS dur_cents,
           count(duration_minutes) AS durs,
           sum(pages_viewed) * 100 AS pages100,
           count(pages_viewed) AS page_rows,
           count(*) AS total_sessions,
           count(*) FILTER (WHERE bounced) AS bounced_sessions
    FROM browse_sessions GROUP BY customer_id
)
SELECT customer_id,
       ((dur_cents // durs + CASE WHEN 2 * (dur_cents % durs) > durs
         OR (2 * (dur_cents % durs) = durs AND (dur_cents // durs) % 2 = 1) THEN 1 ELSE 0 END) / 100.0)::DOUBLE
           AS avg_session_duration,
       ((pages100 // page_rows + CASE WHEN 2 * (pages100 % page_rows) > page_rows
         OR (2 * (pages100 % page_rows) = page_rows AND (pages100 // page_rows) % 2 = 1) THEN 1 ELSE 0 END) / 100.0)::DOUBLE
           AS avg_pages_per_session,
       total_sessions, bounced_sessions,
       ((bounced_sessions * 10000 // total_sessions
         + CASE WHEN 2 * (bounced_sessions * 10000 % total_sessions) > total_sessions
         OR (2 * (bounced_sessions * 10000 % total_sessions) = total_sessions
             AND (bounced_sessions * 10000 // total_sessions) % 2 = 1) THEN 1 ELSE 0 END) / 10000.0)::DOUBLE AS bounce_rate
FROM sf
"""

#: Half-up variant of the rounding (ties away from zero, for a >= 0, b > 0):
#: a // b + (2 * (a % b) >= b).
CUSTOMER_FEATURES_LEGACY_SQL = """
WITH clean AS (
    SELECT * FROM (SELECT DISTINCT * FROM purchases) WHERE quantity > 0
), pf AS (
    SELECT customer_id, max(transaction_date) AS last_purchase_date, count(*) AS purchase_frequency,
           sum(CAST(total_amount * 100 AS BIGINT)) AS cents, count(total_amount) AS amounts,
           count(*) FILTER (WHERE is_returned) AS total_returns,
           count(DISTINCT product_category) AS unique_categories
    FROM clean GROUP BY customer_id
), sf AS (
    SELECT customer_id, sum(CAST(round(duration_minutes * 100) AS BIGINT)) AS dur_cents,
           count(duration_minutes) AS durs, sum(pages_viewed) * 100 AS pages100, count(pages_viewed) AS page_rows,
           count(*) AS total_sessions, count(*) FILTER (WHERE bounced) AS bounced_sessions
    FROM browse_sessions GROUP BY customer_id
), r AS (
    SELECT s.*, pf.last_purchase_date, pf.purchase_frequency, pf.cents, pf.amounts, pf.total_returns,
           pf.unique_categories, sf.dur_cents, sf.durs, sf.pages100, sf.page_rows, sf.total_sessions,
           sf.bounced_sessions, pf.total_returns * 10000 AS ret10k, sf.bounced_sessions * 10000 AS bnc10k
    FROM shoppers s
    LEFT JOIN pf ON s.customer_id = pf.customer_id
    LEFT JOIN sf ON s.customer_id = sf.customer_id
)
SELECT customer_id, first_name, last_name, gender, age, city, country, signup_date, membership_tier,
       preferred_device, referral_source, email, last_purchase_date,
       coalesce(purchase_frequency, 0) AS purchase_frequency,
       coalesce(cents / 100.0, 0.0)::DOUBLE AS total_spent,
       coalesce((cents // amounts + CASE WHEN 2 * (cents % amounts) >= amounts THEN 1 ELSE 0 END) / 100.0, 0.0)::DOUBLE
           AS avg_order_value,
       coalesce(total_returns, 0) AS total_returns,
       coalesce(unique_categories, 0) AS unique_categories,
       coalesce((ret10k // purchase_frequency + CASE WHEN 2 * (ret10k % purchase_frequency) >= purchase_frequency
                 THEN 1 ELSE 0 END) / 10000.0, 0.0)::DOUBLE AS return_rate,
       coalesce((dur_cents // durs + CASE WHEN 2 * (dur_cents % durs) >= durs THEN 1 ELSE 0 END) / 100.0, 0.0)::DOUBLE
           AS avg_session_duration,
       coalesce((pages100 // page_rows + CASE WHEN 2 * (pages100 % page_rows) >= page_rows THEN 1 ELSE 0 END) / 100.0,
                0.0)::DOUBLE AS avg_pages_per_session,
       coalesce(total_sessions, 0) AS total_sessions,
       bounced_sessions,
       coalesce((bnc10k // total_sessions + CASE WHEN 2 * (bnc10k % total_sessions) >= total_sessions
                 THEN 1 ELSE 0 END) / 10000.0, 0.0)::DOUBLE AS bounce_rate,
       CAST(DATE '2026-06-01' - CAST(last_purchase_date AS DATE) AS BIGINT) AS recency_days,
       CAST(DATE '2026-06-01' - signup_date AS BIGINT) AS customer_tenure_days
FROM r
"""
