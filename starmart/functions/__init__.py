"""Column expressions: null tokens, day-first date parsing, money, calendar."""

from starmart.functions.nulls import NA_TOKENS, is_missing, normalize_nulls
from starmart.functions.dates import (
    calendar_columns,
    elapsed_seconds,
    elapsed_minutes,
    iso_date_text,
    month_name,
    parse_date,
    parse_timestamp,
)
from starmart.functions.money import MONEY, MONEY_LIMIT, money_amount, money_valid

__all__ = [
    "NA_TOKENS",
    "is_missing",
    "normalize_nulls",
    "calendar_columns",
    "elapsed_seconds",
    "elapsed_minutes",
    "iso_date_text",
    "month_name",
    "parse_date",
    "parse_timestamp",
    "MONEY",
    "MONEY_LIMIT",
    "money_amount",
    "money_valid",
]
