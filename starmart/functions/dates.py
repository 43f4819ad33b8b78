"""Day-first date and time parsing, and calendar attributes.

The feeds carry dates meant as DD/MM/YYYY and times as DD/MM/YYYY HH:MM:SS,
wall clock without zone. Parsing is done with native column expressions:
a strict regular expression checks the shape and rewrites the text in ISO
field order, and a try_cast to date or timestamp_ntz checks that it names a
real moment, so nothing depends on the session time zone or on ANSI mode, no
Python runs per row, and each cell is read by one short expression.

Field rules (the same as C strptime with %d/%m/%Y):
  day    one or two digits, or a space and one digit
  month  one or two digits
  year   exactly four digits, 1 to 9999
  hour   0-23, minute and second 0-59, each one or two digits
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day is one or two digits, or a space and one digit (the space is kept
# out of the captured field); a year is four digits other than 0000.
_DAY = r"(?: (?=[0-9](?:[^0-9]|\z)))?([0-9]{1,2})"
_MONTH = r"([0-9]{1,2})"
_YEAR = r"(?!0000)([0-9]{4})"
_CLOCK = r"([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9])"
# \z anchors at the very end, so a trailing line break does not pass.
DMY_PATTERN = rf"^{_DAY}/{_MONTH}/{_YEAR}\z"
YMD_PATTERN = rf"^{_YEAR}-{_MONTH}-{_DAY}\z"
DMY_HMS_PATTERN = rf"^{_DAY}/{_MONTH}/{_YEAR}(?U)\s+{_CLOCK}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _reorder(c: Column, pattern: str, template: str, to: str) -> Column:
    # When the text has the pattern's shape, rewrite it in ISO field order and
    # let the cast reject days that do not exist; the cast is time-zone free.
    return F.when(c.rlike(pattern), F.regexp_replace(c, pattern, template).try_cast(to))


def parse_date(c: Column | str) -> Column:
    """D/M/YYYY, else YYYY-M-D, else null. Returns a DateType column."""
    c = _col(c)
    return F.coalesce(_reorder(c, DMY_PATTERN, "$3-$2-$1", "date"), _reorder(c, YMD_PATTERN, "$1-$2-$3", "date"))


def parse_timestamp(c: Column | str) -> Column:
    """D/M/YYYY H:M:S, else D/M/YYYY at midnight, else null (TimestampNTZ).

    ISO text, missing seconds and fractional seconds are rejected.
    """
    c = _col(c)
    full = _reorder(c, DMY_HMS_PATTERN, "$3-$2-$1 $4:$5:$6", "timestamp_ntz")
    date_only = _reorder(c, DMY_PATTERN, "$3-$2-$1", "date").cast("timestamp_ntz")
    return F.coalesce(full, date_only)


def iso_date_text(c: Column | str) -> Column:
    """A date as YYYY-MM-DD text (time-zone independent)."""
    return _col(c).cast("date").cast("string")


def month_name(month: Column | str, pad: bool = True) -> Column:
    """English month name of a month number, right-padded to nine characters."""
    name = F.date_format(F.make_date(F.lit(2000), _col(month), F.lit(1)), "MMMM")
    return F.rpad(name, 9, " ") if pad else name


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date: Monday is day 0, names are full English."""
    d = _col(d)
    dow = F.weekday(d)
    return {
        "day_of_week": dow,
        "day_name": F.date_format(d, "EEEE"),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "is_weekend": dow >= 5,
    }


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from start to end (wall-clock timestamps)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Signed fractional minutes from start to end."""
    return elapsed_seconds(start, end) / F.lit(60.0)
