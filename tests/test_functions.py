import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions import NA_TOKENS, money_amount, money_valid, normalize_nulls, parse_date, parse_timestamp

# (input, date, timestamp)
PARSER_CASES = [
    ("06/10/2023", dt.date(2023, 10, 6), dt.datetime(2023, 10, 6)),
    ("6/1/2023", dt.date(2023, 1, 6), dt.datetime(2023, 1, 6)),
    ("29/02/2024", dt.date(2024, 2, 29), dt.datetime(2024, 2, 29)),
    ("2023-1-6", dt.date(2023, 1, 6), None),
    ("6/1/2023 1:2:3", None, dt.datetime(2023, 1, 6, 1, 2, 3)),
    ("10/03/2024 02:30:00", None, dt.datetime(2024, 3, 10, 2, 30)),
    ("06/01/2023 10:02", None, None),
    ("31/02/2023", None, None),
    ("10/13/2023", None, None),
    ("06/10/23", None, None),
    ("01/01/0000", None, None),
    (" 6/1/2023", dt.date(2023, 1, 6), dt.datetime(2023, 1, 6)),
    (" 06/10/2023", None, None),
    ("06/10/2023 ", None, None),
    ("2023-05-07 09:30:00", None, None),
    ("07/05/2023 09:30:00.5", None, None),
    ("07/05/2023 24:00:00", None, None),
    ("07/05/2023 09:60:00", None, None),
    ("TBD", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parsers_ignore_time_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in PARSER_CASES], "s string")
        got = df.select(parse_date("s").alias("d"), parse_timestamp("s").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for (text, want_d, want_t), row in zip(PARSER_CASES, got):
        assert row["d"] == want_d, text
        assert row["t"] == want_t, text


MONEY_CASES = [
    ("4.505", "4.51", True),
    ("-2.345", "-2.35", True),
    ("12", "12.00", True),
    (" 7.5 ", "7.50", True),
    ("1.5e2", "150.00", True),
    ("99999999.99", "99999999.99", True),
    ("99999999.995", None, False),
    ("100000000", None, False),
    ("$12,50", None, False),
    ("EUR 3,10", None, False),
    ("-", None, False),
    (None, None, True),
]


def test_money(spark):
    df = spark.createDataFrame([(c[0],) for c in MONEY_CASES], "s string")
    got = df.select(money_amount("s").alias("a"), money_valid("s").alias("v")).collect()
    for (text, amount, valid), row in zip(MONEY_CASES, got):
        assert (None if row["a"] is None else str(row["a"])) == amount, text
        assert row["v"] == valid, text


def test_na_tokens_become_null_and_other_text_stays(spark):
    kept = [" ", "NONE", " NA", "-", "na", "Null"]
    df = spark.createDataFrame([(t,) for t in [*NA_TOKENS, *kept]], "s string")
    got = [r[0] for r in df.select(normalize_nulls("s")).collect()]
    assert got[: len(NA_TOKENS)] == [None] * len(NA_TOKENS)
    assert got[len(NA_TOKENS):] == kept


def test_no_python_in_parsers(spark):
    df = spark.createDataFrame([("06/10/2023",)], "s string").select(parse_timestamp("s"), money_amount(F.col("s")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
