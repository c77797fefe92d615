"""Shopping behaviour over time: carts, visits, cohorts, repurchases and re-engagement messages.

Activity is first reduced to one row per shopper and day (or moment), so an account
with a third of all rows adds a bounded number of rows to the windows below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.operators.cleaning import clean_purchases
from shopsignal.plans.features import EXPORT_AS_OF
from shopsignal.session import materialize
from shopsignal.sources import tables

#: Days without a purchase after which a message is due.
MESSAGE_MARKS = (21, 45)

#: A shopper who buys again after fewer days than this never counted as churned.
CHURNED_FROM_DAY = 61

#: Products bought, each counted once per shopper, whose candidates one task scores.
TASK_PURCHASES = 200_000


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that a shopper put in the cart and has not bought since, with the catalog's name and price."""
    carts = (
        tables.product_interactions(spark, data_dir)
        .where("interaction_type = 'add_to_cart'")
        .groupBy("customer_id", "product_id")
        .agg(F.max("interaction_date").alias("cart_date"))
    )
    bought = (
        tables.purchases(spark, data_dir).where("quantity > 0").groupBy("customer_id", "product_id").agg(F.max("transaction_date").alias("bought"))
    )
    still_open = carts.join(bought, ["customer_id", "product_id"], "left").where("bought is null or bought < cart_date")
    catalog = tables.product_catalog(spark, data_dir).select("product_id", "product_name", "base_price")
    return still_open.join(catalog, "product_id").select("customer_id", "product_id", "cart_date", "product_name", "base_price")


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers in common of every two product categories, and how far they exceed chance.

    Buyers with the same set of categories are counted together before sets are split into pairs.
    """
    bought = tables.purchases(spark, data_dir).where("quantity > 0 and product_category is not null")
    sets = (
        bought.groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("product_category")).alias("categories"))
        .groupBy("categories")
        .agg(F.count("*").alias("buyers"))
    )
    single = sets.select(F.explode("categories").alias("category"), "buyers").groupBy("category").agg(F.sum("buyers").alias("buyers"))
    first = sets.select(F.explode("categories").alias("category_a"), "categories", "buyers")
    pairs = first.select("category_a", F.explode("categories").alias("category_b"), "buyers").where("category_a < category_b")
    both = pairs.groupBy("category_a", "category_b").agg(F.sum("buyers").alias("buyers_both"))
    total = sets.agg(F.sum("buyers").alias("buyers"))
    return (
        both.join(single.select(F.col("category").alias("category_a"), F.col("buyers").alias("buyers_a")), "category_a")
        .join(single.select(F.col("category").alias("category_b"), F.col("buyers").alias("buyers_b")), "category_b")
        .withColumn("lift", F.col("buyers_both") * total.scalar() / (F.col("buyers_a").cast("double") * F.col("buyers_b")))
        .select("category_a", "category_b", "buyers_both", "buyers_a", "buyers_b", "lift")
    )


def visit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, revenue and days since the visit by the device of each buyer's last visit up to that day."""
    bought = (
        clean_purchases(tables.purchases(spark, data_dir))
        .groupBy("customer_id", F.to_date("transaction_date").alias("day"))
        .agg(F.count("*").alias("purchases"), F.sum("total_amount").alias("revenue"))
    )
    visit = F.struct("session_date", "session_id", "device_type")
    visits = (
        tables.browse_sessions(spark, data_dir)
        .where("session_date is not null")
        .groupBy("customer_id", F.to_date("session_date").alias("day"))
        .agg(F.max(visit).alias("visit"))
    )
    so_far = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = bought.join(visits, ["customer_id", "day"], "full").withColumn("last", F.last("visit", ignorenulls=True).over(so_far))
    device = F.when(F.col("last").isNull(), "no visit").otherwise(F.coalesce("last.device_type", F.lit("unknown")))
    waited = F.datediff("day", F.to_date("last.session_date"))
    return (
        days.where("purchases is not null")
        .groupBy(device.alias("device_type"))
        .agg(
            F.sum("purchases").alias("purchases"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(24,2)").alias("revenue"),
            (F.sum(waited * F.col("purchases")) / F.sum("purchases")).alias("avg_days"),
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str, until: str = EXPORT_AS_OF) -> DataFrame:
    """Share of each signup month's shoppers who buy in every later calendar month that ended by ``until``."""
    members = tables.shoppers(spark, data_dir).select("customer_id", F.trunc("signup_date", "month").alias("cohort"))
    last = F.add_months(F.trunc(F.lit(until).cast("date"), "month"), -1)

    def number(month):
        return F.months_between(month, F.col("cohort")).cast("int").alias("month_number")

    months = (
        tables.purchases(spark, data_dir).where("quantity > 0").select("customer_id", F.trunc("transaction_date", "month").alias("month")).distinct()
    )
    buyers = (
        months.where(F.col("month") <= last).join(members, "customer_id").where("month >= cohort").groupBy("cohort", number(F.col("month"))).agg(F.count("*").alias("buyers"))
    )
    sizes = members.groupBy("cohort").agg(F.count("*").alias("cohort_size")).where(F.col("cohort") <= last)
    every = sizes.select("cohort", F.explode(F.sequence(F.lit(0), number(last))).alias("month_number"), "cohort_size")
    return every.join(buyers, ["cohort", "month_number"], "left").select(
        "cohort",
        "month_number",
        "cohort_size",
        F.coalesce("buyers", F.lit(0)).alias("buyers"),
        (F.coalesce("buyers", F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


def repurchase_curve(spark: SparkSession, data_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    """Estimated share of buyers who stay away for each number of days (a product-limit survival curve)."""
    end = F.lit(as_of).cast("date")
    days = tables.purchases(spark, data_dir).where("quantity > 0").select("customer_id", F.to_date("transaction_date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    spells = days.where(F.col("day") <= end).select("day", following.alias("next"))
    lengths = (
        spells.groupBy(F.datediff(F.coalesce("next", end), "day").alias("days"))
        .agg(F.count("*").alias("spells"), F.count("next").alias("bought"))
        .where("days > 0")
    )
    # from here on one row per number of days
    every = lengths.agg(F.max("days").alias("longest")).where("longest is not null").select(F.explode(F.expr("sequence(1, longest)")).alias("days"))
    filled = every.join(lengths, "days", "left").fillna(0, ["spells", "bought"])
    at_risk = F.sum("spells").over(Window.orderBy(F.desc("days")))
    curve = filled.select("days", at_risk.alias("at_risk"), "bought")
    return curve.withColumn("still_away", F.product(1 - F.col("bought") / F.col("at_risk")).over(Window.orderBy("days")))


def reengagement_trigger_log(spark: SparkSession, data_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    """Every message due after 21 and 45 days without a purchase, and whether the shopper came back in time.

    ``came_back`` is null while the shopper can still return before day 61.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    known = tables.shoppers(spark, data_dir).select("customer_id")
    times = tables.purchases(spark, data_dir).where("quantity > 0").select("customer_id", F.col("transaction_date").alias("last_purchase")).distinct()
    following = F.lead("last_purchase").over(Window.partitionBy("customer_id").orderBy("last_purchase"))
    spells = times.where(F.col("last_purchase") <= end).join(known, "customer_id", "left_semi").withColumn("next_purchase", following)
    due = spells.withColumn("mark", F.explode(F.array(*[F.lit(mark) for mark in MESSAGE_MARKS])))
    due = due.withColumn("due_date", F.expr("last_purchase + make_dt_interval(mark)"))
    due = due.where((F.col("due_date") <= end) & (F.col("next_purchase").isNull() | (F.col("next_purchase") > F.col("due_date"))))
    churned = F.expr(f"last_purchase + make_dt_interval({CHURNED_FROM_DAY})")
    came_back = F.when(F.col("next_purchase") < churned, True).when(F.col("next_purchase").isNotNull() | (churned <= end), False)
    return due.select("customer_id", "last_purchase", "mark", "due_date", "next_purchase", came_back.alias("came_back"))


def product_recommendations(spark: SparkSession, data_dir: str, most: int = 3) -> DataFrame:
    """Up to ``most`` catalog products per shopper that buyers of the shopper's products also bought.

    Two products are similar by their buyers in common over the root of the product of their numbers of
    buyers. A product's score is its similarity to all that the shopper bought. What a shopper can add
    to any step is bounded by the catalog: repeated purchases collapse before the first join. All
    candidates of a shopper are scored and ranked in one task, which takes about TASK_PURCHASES purchases.
    """
    bought = tables.purchases(spark, data_dir).where("quantity > 0").groupBy("customer_id", "product_id").agg(F.lit(1).alias("one")).drop("one")
    bought = materialize(bought.where("customer_id is not null and product_id is not null"), "bought")
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    baskets = bought.groupBy("customer_id").agg(F.collect_list("product_id").alias("products"))
    pairs = baskets.select(F.explode("products").alias("product_id"), "products").select("product_id", F.explode("products").alias("other"))
    both = pairs.where("product_id <> other").groupBy("product_id", "other").agg(F.count("*").alias("both"))
    root = F.sqrt(F.col("buyers").cast("double") * F.col("other_buyers"))
    similar = (
        both.join(buyers, "product_id")
        .join(buyers.select(F.col("product_id").alias("other"), F.col("buyers").alias("other_buyers")), "other")
        .select("product_id", "other", (F.col("both") / root).alias("similarity"))
    )
    catalog = tables.product_catalog(spark, data_dir).select(F.col("product_id").alias("other")).distinct()
    # each product with itself marks what a shopper has bought already
    itself = buyers.select("product_id", F.col("product_id").alias("other"), F.lit(None).cast("double").alias("similarity"), F.lit(True).alias("own"))
    similar = similar.join(catalog, "other", "left_semi").withColumn("own", F.lit(False)).unionByName(itself)
    similar = materialize(similar, "similar-products")
    tasks = max(spark.sparkContext.defaultParallelism, -(-bought.count() // TASK_PURCHASES))
    known = bought.repartition(tasks, "customer_id").join(tables.shoppers(spark, data_dir).select("customer_id"), "customer_id", "left_semi")
    scored = known.join(similar, "product_id").groupBy("customer_id", F.col("other").alias("product_id")).agg(F.sum("similarity").alias("score"), F.bool_or("own").alias("own"))
    order = Window.partitionBy("customer_id").orderBy(F.round("score", 9).desc(), "product_id")
    ranked = scored.where("not own").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("customer_id", "rank", "product_id", "score")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over views named after the tables.

_CLEAN = "clean AS (SELECT DISTINCT * FROM purchases WHERE quantity > 0)"

OPEN_CARTS_SQL = f"""
WITH {_CLEAN}, carts AS (
    SELECT customer_id, product_id, max(interaction_date) AS cart_date
    FROM product_interactions WHERE interaction_type = 'add_to_cart' GROUP BY ALL
)
SELECT customer_id, product_id, cart_date, product_name, base_price
FROM carts JOIN product_catalog USING (product_id)
WHERE NOT EXISTS (
    SELECT 1 FROM clean p
    WHERE p.customer_id = carts.customer_id AND p.product_id = carts.product_id AND p.transaction_date >= carts.cart_date
)
"""

PRODUCT_AFFINITY_SQL = f"""
WITH {_CLEAN}, b AS (SELECT DISTINCT customer_id, product_category AS c FROM clean WHERE product_category IS NOT NULL),
n AS (SELECT c, count(*) AS n FROM b GROUP BY c)
SELECT x.c AS category_a, y.c AS category_b, count(*) AS buyers_both, any_value(nx.n) AS buyers_a, any_value(ny.n) AS buyers_b,
       count(*) * (SELECT count(DISTINCT customer_id) FROM b) / (any_value(nx.n)::DOUBLE * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.c < y.c JOIN n nx ON nx.c = x.c JOIN n ny ON ny.c = y.c
GROUP BY x.c, y.c
"""

VISIT_ATTRIBUTION_SQL = f"""
WITH {_CLEAN}, p AS (SELECT row_number() OVER () AS id, customer_id, transaction_date, total_amount FROM clean),
v AS (
    SELECT p.id, arg_max(struct_pack(d := coalesce(device_type, 'unknown'), t := session_date), struct_pack(a := session_date, b := session_id)) AS s
    FROM p JOIN browse_sessions s ON s.customer_id = p.customer_id AND s.session_date < p.transaction_date::DATE + INTERVAL 1 DAY
    GROUP BY p.id
)
SELECT coalesce(v.s.d, 'no visit') AS device_type, count(*) AS purchases, coalesce(sum(total_amount), 0)::DECIMAL(24,2) AS revenue,
       avg(date_diff('day', v.s.t::DATE, transaction_date::DATE)) AS avg_days
FROM p LEFT JOIN v USING (id) GROUP BY 1
"""

COHORT_RETENTION_SQL = f"""
WITH {_CLEAN}, m AS (SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort FROM shoppers),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM m GROUP BY cohort),
months AS (SELECT cohort, cohort_size, unnest(range(0, 1 + date_diff('month', cohort, DATE '2026-05-01')))::INTEGER AS month_number FROM sizes),
b AS (
    SELECT cohort, date_diff('month', cohort, transaction_date::DATE)::INTEGER AS month_number, count(DISTINCT customer_id) AS buyers
    FROM m JOIN clean USING (customer_id) GROUP BY ALL
)
SELECT cohort, month_number, cohort_size, coalesce(buyers, 0) AS buyers, coalesce(buyers, 0) / cohort_size AS retention
FROM months LEFT JOIN b USING (cohort, month_number)
"""

REPURCHASE_CURVE_SQL = f"""
WITH {_CLEAN}, d AS (SELECT DISTINCT customer_id, transaction_date::DATE AS day FROM clean WHERE transaction_date::DATE <= DATE '2026-06-01'),
s AS (SELECT day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next FROM d),
l AS (SELECT date_diff('day', day, coalesce(next, DATE '2026-06-01')) AS n, next IS NOT NULL AS ended FROM s),
r AS (SELECT unnest(range(1, (SELECT max(n) FROM l) + 1))::INTEGER AS days),
c AS (SELECT days, count(*) FILTER (n >= days) AS at_risk, count(*) FILTER (n = days AND ended) AS bought FROM r, l GROUP BY days)
SELECT days, at_risk, bought, product(1 - bought / at_risk) OVER (ORDER BY days) AS still_away FROM c
"""

REENGAGEMENT_TRIGGER_LOG_SQL = f"""
WITH {_CLEAN}, t AS (
    SELECT DISTINCT customer_id, transaction_date AS last_purchase FROM clean
    WHERE transaction_date <= TIMESTAMP '2026-06-01' AND customer_id IN (SELECT customer_id FROM shoppers)
), s AS (SELECT *, lead(last_purchase) OVER (PARTITION BY customer_id ORDER BY last_purchase) AS next_purchase FROM t)
SELECT customer_id, last_purchase, mark, last_purchase + to_days(mark) AS due_date, next_purchase,
       CASE WHEN next_purchase < last_purchase + INTERVAL 61 DAY THEN true
            WHEN next_purchase IS NULL AND last_purchase + INTERVAL 61 DAY > TIMESTAMP '2026-06-01' THEN NULL
            ELSE false END AS came_back
FROM s, (VALUES (21), (45)) AS m(mark)
WHERE last_purchase + to_days(mark) <= TIMESTAMP '2026-06-01'
  AND (next_purchase IS NULL OR next_purchase > last_purchase + to_days(mark))
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {_CLEAN}, b AS (SELECT DISTINCT customer_id, product_id FROM clean),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
s AS (
    SELECT x.product_id AS a, y.product_id AS c, count(*) / sqrt(any_value(nx.n)::DOUBLE * any_value(ny.n)) AS similarity
    FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
    JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id GROUP BY ALL
), r AS (
    SELECT customer_id, c AS product_id, sum(similarity) AS score FROM b JOIN s ON s.a = b.product_id
    WHERE customer_id IN (SELECT customer_id FROM shoppers) AND c IN (SELECT product_id FROM product_catalog)
      AND NOT EXISTS (SELECT 1 FROM b o WHERE o.customer_id = b.customer_id AND o.product_id = s.c)
    GROUP BY ALL
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id)::INTEGER AS rank, product_id, score
FROM r QUALIFY rank <= 3
"""
