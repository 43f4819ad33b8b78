"""From raw documents to a training mix: five stages, each kept as Parquet for the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, jaccard_join, queries, secret_scan, toxicity
from starmart.llm.samples import labelled_sample
from starmart.session import job_dir
from starmart.sources.sinks import new_run_id


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic, by a model of all labelled documents."""
    labels = queries.read(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(labelled_sample(docs, labels, queries.TOXIC_SAMPLE))
    return docs.where(toxicity.toxicity(model)("text") < queries.TOXIC_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return jaccard_join.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not in good part benchmark text."""
    key = F.xxhash64("doc_id", "text")
    overlap = decontamination.benchmark_overlap(
        docs.select(key.alias("key"), "text"), queries.read(spark, sf_dir, "benchmark"), key="key"
    )
    bad = overlap.where(decontamination.contaminated()).select(F.col("key").alias("_key")).distinct()
    return docs.join(bad, key == F.col("_key"), "left_anti")


def drop_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no secret is found."""
    return docs.where(~secret_scan.has_secret(F.col("text")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix with their domain and number of copies."""
    return queries.mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", drop_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Results are kept in the shared folder."""
    docs, folder = queries.read(spark, sf_dir, "documents"), f"{job_dir(spark, 'corpus', sf_dir)}/{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
