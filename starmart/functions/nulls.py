"""Missing-value handling for raw feed cells.

Feeds arrive as text. A cell counts as missing when it is a true null or is
exactly one of the tokens below (case and spaces matter), which are the
default NA markers of the pandas CSV reader the feeds were designed for.
Everything else, including ' ', 'NONE', ' NA' and '-', stays text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell values read as missing: the empty string and pandas' default NA tokens.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the cell is null or an NA token; never null itself."""
    c = _col(c)
    return c.isNull() | c.isin(*NA_TOKENS)


def normalize_nulls(c: Column | str) -> Column:
    """The cell, or null when it is missing."""
    c = _col(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def normalize_frame(df: DataFrame, columns: list[str]) -> DataFrame:
    """Apply normalize_nulls to the named columns, keeping the others."""
    return df.select(
        *[normalize_nulls(c).alias(c) if c in columns else F.col(c) for c in df.columns]
    )
