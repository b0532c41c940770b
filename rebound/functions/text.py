"""Text helpers for return reasons and feature labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rebound.functions.parsing import WHITE_SPACE_CLASS


def normalise_reason(reason: Column) -> Column:
    """Fold a free-text reason: NULL as '', Unicode lower case, each white-space run to
    one space, trimmed.  Punctuation, accents and language are left alone."""
    folded = F.regexp_replace(F.lower(F.coalesce(reason, F.lit(""))), f"{WHITE_SPACE_CLASS}+", " ")
    return F.regexp_replace(folded, r"^ | $", "")


def reason_present(reason: Column) -> Column:
    """A reason counts as given when it is not NULL and not blank after trimming."""
    stripped = F.regexp_replace(reason, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")
    return reason.isNotNull() & (F.length(stripped) > 0)


# Readable prefixes for one-hot feature names, by source column.
FEATURE_PREFIXES: tuple[tuple[str, str], ...] = (
    ("category_", "Category: "),
    ("brand_", "Brand: "),
    ("season_", "Season: "),
    ("size_", "Size: "),
    ("color_", "Color: "),
)


def feature_label(name: Column) -> Column:
    """'brand_Acme' -> 'Brand: Acme'; 'current_price' -> 'Current Price'."""
    expr = F.initcap(F.regexp_replace(name, "_", " "))
    for prefix, label in reversed(FEATURE_PREFIXES):
        expr = F.when(
            name.startswith(prefix),
            F.concat(F.lit(label), F.substring(name, len(prefix) + 1, 1 << 30)),
        ).otherwise(expr)
    return expr
