"""Secret scans and language answers on odd texts. All credentials are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm import language_id, secret_scan


def _python_spans(text, rules):
    found = []
    for rank, rule in enumerate(rules):
        found += [(m.start(), m.end(), rank, rule.kind) for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least]
    return sorted(found)


def test_secrets_equal_pythons_regular_expressions(spark):
    rng = random.Random(4)
    parts = ["token=", "API_KEY: '", "passwd =", "AKIA", "0123456789abcdef", "xoxb-", "-----BEGIN PRIVATE KEY-----", " ", "\n", "Zz9_", "é", "\U0001f600"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = secret_scan.scan_secrets(rows.withColumn("has", secret_scan.has_secret(F.col("text")))).collect()
    assert any(r.secrets for r in found)
    for r in found:
        assert r.has == bool(r.secrets)
        assert [tuple(s) for s in r.secrets] == _python_spans(texts[r.id], secret_scan.RULES), texts[r.id]


def test_many_secrets_in_one_text(spark):
    line = "token=abcdefgh1 é\n"
    rows = spark.createDataFrame([(1, line * 100_000, "own")], "id int, text string, secrets string")
    found = secret_scan.scan_secrets(rows, into="found").first()
    assert found.secrets == "own" and len(found.found) == 100_000
    assert found.found[-1].start == 99_999 * len(line)


def test_secrets_of_an_empty_table(spark):
    assert secret_scan.scan_secrets(spark.createDataFrame([], "id int, text string")).collect() == []


@pytest.mark.parametrize("text", ["½ ² 12", "Ⅷ", "12_34", "١٢", " ", "½" * 200_000])
def test_numbers_have_no_language(text):
    assert not language_id._has_letter(text)
    assert language_id._has_letter(text + "語")
