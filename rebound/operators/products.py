"""Per-product views and row-level exploration of the purchase table.

"First" always means the lowest ``id`` (load order).  Per-product results use
``groupBy(product_id)`` with map-side partial aggregation, so a product holding a large
share of all rows is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.functions import reason_present, rounded_quotient
from rebound.operators.statistics import returned, top_value
from rebound.schema import MODEL_INPUTS, PURCHASE_SCHEMA

PURCHASE_FIELDS = [f.name for f in PURCHASE_SCHEMA.fields]


def top_reason_per_product(purchases: DataFrame, missing_label: str = "Not recorded") -> DataFrame:
    """Most frequent reason among each product's returned rows (ties to the smallest text).

    A NULL reason counts as ``missing_label``.  Products never returned get no row.
    """
    counts = (
        purchases.where(returned() & F.col("product_id").isNotNull())
        .groupBy("product_id", F.coalesce("return_reason", F.lit(missing_label)).alias("reason"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    best = counts.groupBy("product_id").agg(
        F.min_by(F.struct("reason", "count"), F.struct(-F.col("count"), F.col("reason"))).alias("top")
    )
    return best.select("product_id", F.col("top.reason").alias("top_reason"), F.col("top.count").cast("bigint").alias("count"))


def product_profile(purchases: DataFrame) -> DataFrame:
    """Every product: rows, returns, return %, mean price and rating, top non-NULL reason
    ('N/A' if none) and category and brand of its lowest-id row.

    One scan: rows are first aggregated by (product, reason of a returned row, category, brand), which
    map-side combining keeps cheap even for a product holding a large share of all rows; the small
    result is then rolled up per reason and per product, where the reason groups give the top reason.
    Category and brand are group keys because a first value of texts would make each task sort all its
    rows in memory.
    """
    decimal = "decimal(24,6)"
    reason = F.when(returned(), F.col("return_reason"))
    groups = (
        purchases.where(F.col("product_id").isNotNull())
        .groupBy("product_id", reason.alias("reason"), "category", "brand")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(returned()).alias("r"),
            F.sum(F.col("current_price").try_cast(decimal)).alias("price_sum"),
            F.count("current_price").alias("price_n"),
            F.sum(F.col("customer_rating").try_cast(decimal)).alias("rating_sum"),
            F.count("customer_rating").alias("rating_n"),
            F.min("id").alias("first_id"),
        )
    )
    sums = [F.sum(c).alias(c) for c in ("n", "r", "price_sum", "price_n", "rating_sum", "rating_n")]
    first = F.min_by(F.struct("category", "brand"), "first_id").alias("first")
    groups = groups.groupBy("product_id", "reason").agg(*sums, F.min("first_id").alias("first_id"), first)
    rank = F.when(F.col("reason").isNotNull(), F.struct(-F.col("r"), F.col("reason")))
    per_product = groups.groupBy("product_id").agg(
        F.sum("n").alias("records"),
        F.sum("r").alias("returns"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_n").alias("rating_n"),
        F.min_by("first", "first_id").alias("first"),
        F.min_by("reason", rank).alias("top_reason"),
    )

    return per_product.select(
        "product_id",
        F.col("records").cast("bigint").alias("records"),
        F.col("returns").cast("bigint").alias("returns"),
        rounded_quotient(F.col("returns") * 100, "records", 1).alias("return_pct"),
        rounded_quotient("price_sum", "price_n", 2).alias("avg_price"),
        rounded_quotient("rating_sum", "rating_n", 1).alias("avg_rating"),
        F.coalesce("top_reason", F.lit("N/A")).alias("top_reason"),
        F.col("first.category").alias("category"),
        F.col("first.brand").alias("brand"),
    )


def product_catalog(purchases: DataFrame) -> DataFrame:
    """One record per product code: the ten attributes of its lowest-id row, taken together.

    The lowest ids are found first.  Aggregating texts would make each task sort all its rows in memory.
    """
    first = purchases.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.min("id").alias("id"))
    return first.join(purchases, ["product_id", "id"], "left").select("product_id", *MODEL_INPUTS).dropDuplicates(["product_id"])


def return_reason_audit(purchases: DataFrame) -> DataFrame:
    """Rows breaking "a reason is given exactly when the item was returned"."""
    present = reason_present(F.col("return_reason"))
    violation = (
        F.when(returned() & ~present, F.lit("missing_reason"))
        .when((F.col("is_returned") == 0) & present, F.lit("unexpected_reason"))
    )
    return purchases.select("id", violation.alias("violation")).where(F.col("violation").isNotNull())


def product_lookup(purchases: DataFrame, product_code: str, max_rows: int = 50) -> DataFrame:
    """The first ``max_rows`` rows (lowest ids) of one product code as typed by a user."""
    code = (product_code or "").strip()
    if not code:
        raise ValueError("a product code is required")
    return purchases.where(F.col("product_id") == F.lit(code)).orderBy("id").limit(max_rows)


def preview_rows(purchases: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` lowest-id rows with the table's total row count."""
    total = purchases.agg(F.count(F.lit(1))).scalar()
    return purchases.orderBy("id").limit(n).select(*PURCHASE_FIELDS, total.cast("bigint").alias("total_rows"))


def feature_values(purchases: DataFrame) -> DataFrame:
    """Each row's id and its ten model inputs exactly as stored."""
    return purchases.select("id", *MODEL_INPUTS)


def row_digest() -> list[Column]:
    """128 bits in two columns, ``digest_1`` and ``digest_2``, that are equal for rows equal in all 15 purchase columns."""
    columns = [c for c in PURCHASE_FIELDS if c != "id"]
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])  # hashes skip NULLs
    return [F.xxhash64(F.lit(seed), missing, *columns).alias(f"digest_{seed}") for seed in (1, 2)]


def repeat_imports(purchases: DataFrame) -> DataFrame:
    """Rows equal to an earlier-loaded row in all 15 purchase columns, with that row's id.

    Rows are compared by a 128-bit digest, so only ids and digests are shuffled.  The first copy is found
    by a grouped minimum (partial aggregation keeps a much-repeated row cheap).
    """
    digests = ["digest_1", "digest_2"]
    keyed = purchases.select("id", *row_digest())
    first = keyed.groupBy(*digests).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    repeated = first.where("last_id > first_id").drop("last_id")
    return keyed.join(repeated, digests).where("id > first_id").select("id", "first_id")
