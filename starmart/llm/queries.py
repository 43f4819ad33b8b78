"""The package's operators applied to whole tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    decontamination,
    divergence,
    jaccard_join,
    language_id,
    main_text,
    mixing,
    repeated_spans,
    secret_scan,
    syncmers,
    token_counts,
    toxicity,
    whitening,
)
from starmart.llm.samples import held_out, labelled_sample

TOXIC_SAMPLE = 4000
LANGUAGE_SAMPLE = 1500
TOXIC_SCORE = 0.7
TOKEN_LIMIT = 2048
TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def digest(strings) -> F.Column:
    """SHA-256 of strings joined by commas."""
    return F.sha2(F.array_join(strings, ",").cast("binary"), 256)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out third."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    learn = labels.where(~held_out(1, 3)).select("doc_id", F.col("toxic").alias("label"))
    score = toxicity.toxicity(toxicity.fit(labelled_sample(documents, learn, TOXIC_SAMPLE)))
    return documents.select("doc_id", held_out(1, 3).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = decontamination.benchmark_overlap(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        digest(F.col("items")).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document. `tokenizers` is the folder of tokenizer files ($TOKENIZER_DIR)."""
    count = token_counts.token_count(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read(spark, folder, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        count("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of those that have one."""
    documents = read(spark, folder, "documents")
    learn = documents.where(~held_out(0, 5)).select("doc_id", F.col("lang").alias("label"))
    guess = language_id.language(language_id.fit(labelled_sample(documents, learn, LANGUAGE_SAMPLE)))
    return documents.select("doc_id", held_out(0, 5).alias("held_out"), guess("text").alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score", "guess.accepted"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, counted and listed by position."""
    base = [r.kind for r in secret_scan.BASE_RULES]
    listed = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return secret_scan.scan_secrets(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        digest(listed(F.filter("secrets", lambda s: s["kind"].isin(base)))).alias("base_sha256"),
        F.array_join(listed(F.col("secrets")), ",").alias("spans"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Anchors and sketch of every document, and what it shares with two other texts.

    One is its own text with the latter half replaced by the beginning of the next
    document by descending doc_id; the other is that next document.
    """
    documents = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next.text", F.lit(1), half)
    )
    return (
        syncmers.with_next(documents, buckets, ["text"])
        .withColumn("edited", edited)
        .withColumns({
            "anchors": syncmers.anchors(F.col("text")),
            "edited_anchors": syncmers.anchors(F.col("edited")),
            "next_anchors": syncmers.anchors(F.col("next.text")),
        })
        .withColumns({f"{of}sketch": syncmers.smallest(F.col(f"{of}anchors")) for of in ("", "edited_", "next_")})
        .select(
            "doc_id",
            F.length("text").cast("bigint").alias("n_chars"),
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            syncmers.fingerprint(F.col("sketch")).alias("fingerprint"),
            syncmers.fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
            syncmers.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
            syncmers.likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
            "anchors",
            syncmers.shared_passages(F.col("anchors"), F.col("edited_anchors")).alias("shared_edited"),
            syncmers.shared_passages(F.col("anchors"), F.col("next_anchors")).alias("shared_next"),
        )
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document and its number of near duplicates."""
    found = jaccard_join.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", "class_id", "n_links")


# Weights of the mix: long texts count double, and so do languages other than English.
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {"domain": {"long": 2.0, "short": 1.0}, "lang": {"en": 1.0, "de": 2.0, "es": 2.0, "fr": 2.0}}
LONG_TEXT_BYTES = 2000


def mixed(documents: DataFrame) -> DataFrame:
    """Documents by target weights, with `domain` (long or short texts) and `copies`.

    Tokens are estimated as a quarter of the bytes.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    domain = F.when(size >= LONG_TEXT_BYTES, "long").otherwise("short")
    return mixing.mix(documents.withColumn("domain", domain), F.ceil(size / 4), MIX_LEVELS, MIX_WEIGHTS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training mix holds, and how often."""
    return mixed(read(spark, folder, "documents")).select("doc_id", *MIX_LEVELS, "copies")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removal of passages that occur earlier in the corpus."""
    return repeated_spans.without_repeats(read(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of each source differs from that of the other sources of its language."""
    return divergence.source_divergence(read(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    found = whitening.whiten(read(spark, folder, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))
