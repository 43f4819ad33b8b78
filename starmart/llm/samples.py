"""Bounded labelled samples that classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 64


def held_out(fold: int, folds: int):
    """Whether a document belongs to the fold kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int) -> list[tuple[str, str]]:
    """(text, label) of at most `per_label` documents of each label, chosen by a hash of doc_id.

    `labels` has doc_id and label; nulls in either, and null texts, are left out.
    Only ids are ranked, so texts outside the sample are never shuffled. They are
    ranked in slices first, as one label may have most of the rows.
    """
    order = [F.xxhash64("doc_id"), "doc_id"]
    ranked = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("slice", F.crc32(F.col("doc_id").cast("string").cast("binary")) % SLICES)
        .withColumn("rank", ranked("label", "slice"))
        .where(F.col("rank") <= per_label)
        .withColumn("rank", ranked("label"))
        .where(F.col("rank") <= per_label)
        .select("doc_id", "label")
    )
    rows = (
        documents.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")
        .select(F.xxhash64("doc_id").alias("at"), "text", F.col("label").cast("string").alias("label"))
        .collect()
    )
    return [(r["text"], r["label"]) for r in sorted(rows)]
