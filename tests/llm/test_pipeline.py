"""Every stage of the corpus pipeline on odd documents, on none, and on the small tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    """The small table with odd rows and a column named like one that stages work with."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    last = docs.agg(F.max("doc_id")).first()[0]
    texts = [None, "", "  \n", "½ ² 12"]
    odd = spark.createDataFrame([(last + n, t) for n, t in enumerate(texts, 1)], "doc_id bigint, text string")
    return docs.unionByName(odd, allowMissingColumns=True).withColumn("secrets", F.lit("own column")).cache()


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stage_keeps_rows_as_they_are(spark, small_dir, documents, stage):
    kept = stage(spark, documents, small_dir)
    assert set(documents.columns) <= set(kept.columns)
    assert 0 < kept.count() <= documents.count()
    assert kept.select(documents.columns).exceptAll(documents).isEmpty()
    assert {r.secrets for r in kept.select("secrets").distinct().collect()} == {"own column"}
    assert stage(spark, documents.limit(0), small_dir).count() == 0


def test_secrets_go_and_other_rows_stay(spark, small_dir):
    # Made-up credentials.
    rows = [(1, "password = hunter2hunter2"), (2, "AKIA" + "Q" * 16), (3, "the password is long"), (4, None), (5, ""), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_secrets(spark, docs, small_dir).collect()) == [3, 4, 5, 5]


def test_one_of_each_group_stays(spark, small_dir):
    text = " ".join(f"word{i}" for i in range(120))
    rows = [(1, text), (2, text), (3, text.replace("word60", "other")), (4, " ".join(f"else{i}" for i in range(120))), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, small_dir).collect()}
    assert len(kept & {1, 2, 3}) == 1 and {4, 5} <= kept
