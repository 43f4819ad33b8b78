"""Money amounts: decimal(10,2), rounded half away from zero.

A present cell is a number when it is a plain decimal (optional sign, digits
with an optional point and fraction, optional exponent), with surrounding
white space ignored. It is valid when its two-place rounding is at most
99,999,999.99 in absolute value, the range of NUMERIC(10,2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_LIMIT = "99999999.99"
NUMBER_PATTERN = r"^[ \t\n\r\f\x0B]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\r\f\x0B]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_amount(c: Column | str) -> Column:
    """The cell as decimal(10,2), or null when missing, not a number or out of range.

    decimal(38,29) keeps nine integer digits (anything larger is out of range
    anyway); the cast ignores surrounding white space and reads the exponent.
    ROUND on a decimal rounds halves away from zero, and the final try_cast
    to decimal(10,2) is null exactly when the rounded value exceeds its range.
    """
    c = _col(c)
    exact = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("decimal(38,29)"))
    return F.round(exact, 2).try_cast(MONEY)


def invalid_amount(c: Column | str) -> Column:
    """The text of a present cell that is not a number or is out of range, else null.

    Beside the amount itself this is all that a check needs, and takes less room than every cell's text.
    """
    c = _col(c)
    return F.when(money_amount(c).isNull(), c)


def money_valid(c: Column | str) -> Column:
    """False for a present cell that is not a number or is out of range."""
    c = _col(c)
    return c.isNull() | money_amount(c).isNotNull()
