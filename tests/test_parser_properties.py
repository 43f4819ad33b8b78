"""Day-first parsers against Python's strptime on thousands of generated near-miss strings."""

import datetime as dt
import random

from starmart.functions import parse_date, parse_timestamp


def _strptime(s, formats, as_date):
    if s is None:
        return None
    for fmt in formats:
        try:
            v = dt.datetime.strptime(s, fmt)
        except ValueError:
            continue
        return v.date() if as_date else v
    return None


def _field(rng, widths=(0, 1, 2, 3, 4, 5)):
    w = rng.choice(widths)
    s = "".join(rng.choice("0123456789") for _ in range(w))
    if rng.random() < 0.1:
        s = " " + s
    return s


def _candidates(rng, n):
    out = []
    for _ in range(n):
        kind = rng.random()
        d, m, y = _field(rng, (1, 2, 3)), _field(rng, (1, 2, 3)), rng.choice(["2024", "2023", "0000", "0001", "24", "20245", "9999"])
        if kind < 0.4:
            s = f"{d}/{m}/{y}"
        elif kind < 0.6:
            s = f"{y}-{m}-{d}"
        else:
            clock = ":".join(_field(rng, (1, 2, 3)) for _ in range(rng.choice([2, 3, 3, 3])))
            s = f"{d}/{m}/{y}{rng.choice([' ', '  ', chr(9), 'T', ''])}{clock}"
        if rng.random() < 0.05:
            s = rng.choice([" ", "x", "\n"]) + s
        if rng.random() < 0.05:
            s = s + rng.choice([" ", ".5", "\n"])
        out.append(s)
    return out


def test_parsers_agree_with_strptime(spark):
    rng = random.Random(20240229)
    values = _candidates(rng, 4000) + ["29/02/2024", "29/02/2023", "31/04/2024", " 6/1/2023", "2023-1- 6", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", parse_date("s").alias("d"), parse_timestamp("s").alias("t")).collect()
    bad = []
    for r in got:
        want_d = _strptime(r.s, ("%d/%m/%Y", "%Y-%m-%d"), True)
        want_t = _strptime(r.s, ("%d/%m/%Y %H:%M:%S", "%d/%m/%Y"), False)
        if r.d != want_d or r.t != want_t:
            bad.append((r.s, r.d, want_d, r.t, want_t))
    assert not bad, bad[:10]
