"""Small parameter tables (saved filters, policy scenarios) read as configuration.

Saved filters and policy scenarios do not grow with the purchase table.  Instead of a
nested-loop join against every purchase row, they are read once, checked against a row
limit, and compiled into per-column lookup tables of bit masks (see
:mod:`rebound.operators.signatures`) that generated code evaluates per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

# Parameter tables larger than this are refused: they are not configuration any more.
MAX_PARAMETER_ROWS = 100_000


def collect_parameters(df: DataFrame, order_by: str, max_rows: int = MAX_PARAMETER_ROWS) -> list[Row]:
    """Read a parameter table in a stable order, refusing more than ``max_rows`` rows."""
    rows = df.orderBy(order_by).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"parameter table has more than {max_rows} rows")
    return rows
