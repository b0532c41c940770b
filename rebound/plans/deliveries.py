"""Jobs that check deliveries and keep a clean purchase table with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.context import run_dir
from rebound.operators.cleaning import clean_purchases as clean
from rebound.operators.products import product_profile
from rebound.schema import PURCHASE_COLUMNS
from rebound.sources.feed import checked_feed
from rebound.sources.tables import read_feed_lines, read_purchases


def clean_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the purchase table; impossible rows go to a quarantine table."""
    return clean(read_purchases(spark, tables_dir), run_dir(spark, "clean_purchases"))


def import_checked(feed: DataFrame, target: str, above: int = 0) -> DataFrame:
    """Import a feed's sound lines and set the faulty ones aside, both below ``target``.

    Ids start above ``above``.  Returns one row per faulty line and fault.
    """
    spark = feed.sparkSession
    checked = checked_feed(feed).withColumn("id", F.col("id") + F.lit(above))
    # A folder each for sound and faulty lines would make each task sort all its lines before writing.
    checked.withColumn("sound", F.size("faults") == 0).write.parquet(f"{target}/checked_lines")
    rows = spark.read.schema(checked.schema.add("sound", "boolean")).parquet(f"{target}/checked_lines")
    rows.where("sound").select("id", *PURCHASE_COLUMNS).write.mode("append").parquet(f"{target}/purchases")
    return rows.where("not sound").select("file_name", "line_number", F.inline("faults"))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fault of every delivered line; only lines without any are imported."""
    return import_checked(read_feed_lines(spark, tables_dir), run_dir(spark, "feed_quarantine"))


def refresh_profiles(purchases: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """Import a delivery's sound lines, clean the table with them and publish product profiles.

    All results are written below ``target``.  Lines delivered again are repeats, which cleaning
    removes, so a delivery can be imported any number of times.
    """
    spark = purchases.sparkSession
    highest = purchases.agg(F.max("id")).first()[0] or 0
    faults = import_checked(feed, target, int(highest))
    faults.write.parquet(f"{target}/faults")
    imported = spark.read.schema(purchases.schema).parquet(f"{target}/purchases")
    profiles = product_profile(clean(purchases.unionByName(imported), target))
    profiles.write.parquet(f"{target}/product_profiles")
    return spark.read.parquet(f"{target}/product_profiles")


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly batch over the purchase table and all delivered files."""
    return refresh_profiles(read_purchases(spark, tables_dir), read_feed_lines(spark, tables_dir), run_dir(spark, "nightly_refresh"))


_TRIMMED = r"regexp_replace({0}, '^[\s\x{{0B}}\x{{85}}\p{{Z}}]+|[\s\x{{0B}}\x{{85}}\p{{Z}}]+$', '', 'g')"
_NAMES = ("product_id", "category", "brand", "season", "size", "color")

# The clean purchase table.
CLEAN_PURCHASES_SQL = (
    "WITH possible AS (SELECT * FROM purchase_history WHERE coalesce(markdown_percentage BETWEEN 0 AND 100, true) "
    "AND coalesce(customer_rating BETWEEN 0 AND 5, true) AND coalesce(return_date >= purchase_date, true)), "
    "different AS (SELECT DISTINCT * EXCLUDE (id) FROM possible), "
    + ", ".join(
        f"spelt_{c} AS (SELECT lower(s) AS value, arg_min(s, (-n, s)) AS preferred FROM "
        f"(SELECT {_TRIMMED.format(c)} AS s, count(*) AS n FROM different WHERE {c} IS NOT NULL GROUP BY s) WHERE s <> '' GROUP BY value)"
        for c in _NAMES
    )
    + ", merged AS (SELECT p.id, "
    + ", ".join(f"spelt_{c}.preferred AS {c}" for c in _NAMES)
    + ", "
    + ", ".join(c for c in PURCHASE_COLUMNS if c not in _NAMES)
    + " FROM possible p "
    + " ".join(f"LEFT JOIN spelt_{c} ON lower({_TRIMMED.format('p.' + c)}) = spelt_{c}.value" for c in _NAMES)
    + f") SELECT min(id) AS id, {', '.join(PURCHASE_COLUMNS)} FROM merged GROUP BY ALL"
)
