"""The purchase table's schema and the column groups the analytics refer to."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 purchase columns of a delivered export, in their standard order.
PURCHASE_COLUMNS: tuple[str, ...] = (
    "product_id",
    "category",
    "brand",
    "season",
    "size",
    "color",
    "original_price",
    "markdown_percentage",
    "current_price",
    "purchase_date",
    "stock_quantity",
    "customer_rating",
    "is_returned",
    "return_reason",
    "return_date",
)

PURCHASE_TYPES: dict[str, T.DataType] = {
    "id": T.LongType(),
    "product_id": T.StringType(),
    "category": T.StringType(),
    "brand": T.StringType(),
    "season": T.StringType(),
    "size": T.StringType(),
    "color": T.StringType(),
    "original_price": T.DoubleType(),
    "markdown_percentage": T.DoubleType(),
    "current_price": T.DoubleType(),
    "purchase_date": T.DateType(),
    "stock_quantity": T.IntegerType(),
    "customer_rating": T.DoubleType(),
    "is_returned": T.IntegerType(),
    "return_reason": T.StringType(),
    "return_date": T.DateType(),
}

PURCHASE_SCHEMA = T.StructType(
    [T.StructField(name, PURCHASE_TYPES[name], name != "id") for name in ("id", *PURCHASE_COLUMNS)]
)

# Model inputs: five product attributes one-hot encoded, then five numerics.
CATEGORICAL_FEATURES: tuple[str, ...] = ("category", "brand", "season", "size", "color")
NUMERIC_FEATURES: tuple[str, ...] = (
    "original_price",
    "markdown_percentage",
    "current_price",
    "stock_quantity",
    "customer_rating",
)
MODEL_INPUTS: tuple[str, ...] = CATEGORICAL_FEATURES + NUMERIC_FEATURES

# Columns a dashboard filter may pin to one value.
FILTER_DIMENSIONS: tuple[str, ...] = ("category", "brand", "season", "size", "color", "product_id")
# Dimensions where the literal value 'All' also means "no condition".
ALL_MEANS_ANY: tuple[str, ...] = ("category", "brand", "season")

LABEL = "is_returned"


def purchase_ddl() -> str:
    """The purchase schema as a DDL column list, for CREATE TABLE."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in PURCHASE_SCHEMA.fields)
