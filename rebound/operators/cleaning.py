"""A clean purchase table: impossible rows set aside, spellings merged, repeat imports removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.context import run_dir
from rebound.functions.parsing import WHITE_SPACE_CLASS, strip_white_space
from rebound.operators.products import row_digest
from rebound.schema import FILTER_DIMENSIONS, PURCHASE_COLUMNS, PURCHASE_TYPES

# What a purchase row can't be; NULLs break no rule.
RULES: dict[str, str] = {
    "markdown_range": "markdown_percentage NOT BETWEEN 0 AND 100",
    "rating_range": "customer_rating NOT BETWEEN 0 AND 5",
    "returned_before_purchase": "return_date < purchase_date",
}


def broken_rules(purchases: DataFrame) -> DataFrame:
    """``purchases`` with ``broken_rules``, the names of the rules that each row breaks."""
    names = F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in RULES.items()])
    return purchases.withColumn("broken_rules", F.filter(names, lambda name: name.isNotNull()))


def same_value(text: Column) -> Column:
    """Spellings of one value agree in this: case and white space at the ends are ignored."""
    return F.lower(strip_white_space(text))


def may_repeat(rows: DataFrame) -> DataFrame:
    """Store ``rows`` with ``may_repeat``: false if no other row can equal theirs once spellings are merged.

    Rows are compared by one number each, so that a task holds no texts of the rows it has seen.  Different
    rows that share a number are only marked needlessly.
    """
    spark = rows.sparkSession
    # Without case and white space all spellings of a value agree, and so do NULL and empty text.
    names = F.regexp_replace(F.concat_ws("", *[F.lower(c) for c in FILTER_DIMENSIONS]), f"{WHITE_SPACE_CLASS}+", "")
    others = [c for c in PURCHASE_COLUMNS if c not in FILTER_DIMENSIONS]
    numbered = rows.withColumn("number", F.xxhash64(names, *others))
    path = run_dir(spark, "may_repeat")
    shared = numbered.groupBy("number").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared.select("number", F.lit(True).alias("shared")).write.parquet(f"{path}/numbers")
    marked = numbered.join(spark.read.parquet(f"{path}/numbers"), "number", "left")
    marked.select(*rows.columns, F.col("shared").isNotNull().alias("may_repeat")).write.parquet(f"{path}/rows")
    return spark.read.parquet(f"{path}/rows")


def respellings(rows: DataFrame, columns: tuple[str, ...] = FILTER_DIMENSIONS, unique: DataFrame | None = None) -> DataFrame:
    """(column_name, spelling, preferred) for trimmed spellings that aren't the preferred one.

    That is the most frequent spelling of a value in its column, the smallest among equals, over
    rows that differ in more than their id.  Rows known to do so can be given as ``unique``; they are
    counted without being compared.
    """
    different = rows.select(*row_digest(), *columns).distinct().select(*columns)
    if unique is not None:
        different = different.union(unique.select(*columns))
    # Texts are counted as stored first, so that each is trimmed once and not in every row.
    texts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in columns])
    stored = different.select(F.inline(texts)).groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("n"))
    spelt = stored.withColumn("spelling", strip_white_space(F.col("text"))).where("spelling <> ''")
    counts = spelt.groupBy("column_name", "spelling").agg(F.sum("n").alias("n"))
    values = counts.groupBy("column_name", same_value(F.col("spelling")).alias("value"))
    best = values.agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("preferred"), F.collect_list("spelling").alias("spellings"))
    return best.select("column_name", F.explode("spellings").alias("spelling"), "preferred").where("spelling <> preferred")


def merge_spellings(rows: DataFrame, respelt: DataFrame, columns: tuple[str, ...] = FILTER_DIMENSIONS) -> DataFrame:
    """``rows`` with every value in its preferred spelling; text left empty becomes NULL.

    Only spellings that change are joined, so the joined side stays small.
    """
    for column in columns:
        changes = respelt.where(F.col("column_name") == column).select(F.col("spelling").alias(column), "preferred")
        trimmed = F.nullif(strip_white_space(F.col(column)), F.lit(""))
        rows = rows.withColumn(column, trimmed).join(changes, column, "left")
        rows = rows.withColumn(column, F.coalesce("preferred", column)).drop("preferred")
    return rows


def without_repeats(rows: DataFrame) -> DataFrame:
    """Of rows equal in all columns but ``id``, the one with the lowest."""
    return rows.groupBy(*PURCHASE_COLUMNS).agg(F.min("id").alias("id")).select("id", *PURCHASE_COLUMNS)


def with_plain_zeros(rows: DataFrame) -> DataFrame:
    """``rows`` with 0.0 for -0.0, as grouping them would give."""
    plain = [F.col(c) + F.lit(0.0) if PURCHASE_TYPES[c].simpleString() == "double" else F.col(c) for c in PURCHASE_COLUMNS]
    return rows.select("id", *[value.alias(c) for value, c in zip(plain, PURCHASE_COLUMNS)])


def clean_purchases(purchases: DataFrame, target: str) -> DataFrame:
    """Write the clean table and the quarantined rows below ``target``; return the clean rows.

    Cleaning the result again changes nothing.
    """
    spark = purchases.sparkSession
    checked = broken_rules(purchases.select("id", *PURCHASE_COLUMNS))
    checked.where(F.size("broken_rules") > 0).write.parquet(f"{target}/quarantined_purchases")
    possible = checked.where(F.size("broken_rules") == 0).drop("broken_rules")
    marked = may_repeat(possible)
    repeats, unique = marked.where("may_repeat"), marked.where("not may_repeat")
    path = run_dir(spark, "respellings")
    respellings(repeats, unique=unique).write.parquet(path)
    respelt = spark.read.parquet(path)
    clean = without_repeats(merge_spellings(repeats, respelt)).union(with_plain_zeros(merge_spellings(unique, respelt)))
    clean.write.parquet(f"{target}/clean_purchases")
    return spark.read.parquet(f"{target}/clean_purchases")
