"""How far the word use of each source lies from that of every other source of its language.

Terms are counted per source and smoothed into integer shares, between which a
triangular divergence is summed term by term. For pairs of sources the sums are cut
like a cube: a task has the cell of one block of sources, another block of sources and
one block of terms. It gets copies of the two slices of the counts that meet there, and
its partial sums are added along the terms. So no task needs a source's whole
vocabulary or all sources of a term.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_dir

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SHARE_SCALE = 1_000_000_000
BLOCK_SOURCES = 32
BLOCK_TERMS = 4096

# In UTF-8, every byte of a character beyond ASCII belongs to a term.
_TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_REST = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]*")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SLICE_BYTES = 1 << 20
_HELD_TERMS = 300_000


def _terms(text: str) -> Iterator[list[bytes]]:
    """The text's terms, in slices that end between terms, so that a huge text needs no huge list."""
    data, at = text.encode().translate(_LOWER), 0
    while at < len(data):
        end = _REST.match(data, min(at + _SLICE_BYTES, len(data))).end()
        yield _TERM.findall(data, at, end)
        at = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences (n) and documents of each lang, source and term; flushed when many are held."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in held.items():
            terms = list(n)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(terms), pa.string()),
                "source": pa.array([source] * len(terms), pa.string()),
                "term": pa.array([t.decode() for t in terms], pa.string()),
                "n": pa.array([n[t] for t in terms], pa.int64()),
                "documents": pa.array([documents[t] for t in terms], pa.int64()),
            })
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            n, documents = held[lang, source]
            seen: set[bytes] = set()
            for terms in _terms(text):
                n.update(terms)
                seen.update(terms)
            documents.update(seen)
            if sum(len(n) for n, _ in held.values()) > _HELD_TERMS:
                yield from flush()
    yield from flush()


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences and documents of each term of each source.

    A term is a run of ASCII letters and characters beyond ASCII, with A-Z in lower case.
    """
    parts = documents.mapInArrow(_count, "lang string, source string, term string, n bigint, documents bigint")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: Column, tokens: str, terms: str) -> Column:
    """A term's smoothed share of a source's tokens, scaled to an integer; exact at any count."""
    parts = (n + 2).cast("decimal(20,0)") * F.lit(SHARE_SCALE).cast("decimal(10,0)")
    return F.call_function("div", parts, F.greatest(F.col(tokens) + 2 * F.col(terms), F.lit(1)).cast("decimal(20,0)")) + 1


def _divergence(p, q):
    return (p - q) * (p - q) // (p + q)


def _cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Partial divergences of the cell's pairs of sources over its block of terms.

    A row without a term stands for a source: its `share` is that of a term which it
    lacks, and `terms` is how many terms the block has.
    """
    sources = rows[rows["term"].isna()].sort_values(["block", "source"]).reset_index(drop=True)
    counted = rows[rows["term"].notna()]
    codes, seen = pd.factorize(counted["term"])
    absent = sources["share"].to_numpy()
    shares = np.repeat(absent[:, None], len(seen), axis=1)
    shares[pd.Index(sources["source"]).get_indexer(counted["source"]), codes] = counted["share"].to_numpy()
    unseen = sources["terms"].to_numpy() - len(seen)
    blocks, i, j = sources["block"].to_numpy(), rows["i"].iat[0], rows["j"].iat[0]
    names = sources["source"].to_numpy(dtype=object)
    left, right, values = [names[:0]], [names[:0]], [absent[:0]]
    for a in np.flatnonzero(blocks == i):
        others = np.arange(a + 1, len(sources)) if i == j else np.flatnonzero(blocks == j)
        left.append(names[np.full(len(others), a)])
        right.append(names[others])
        values.append(_divergence(shares[a], shares[others]).sum(axis=1) + unseen[a] * _divergence(absent[a], absent[others]))
    pairs = {"source": np.concatenate(left), "other": np.concatenate(right), "value": np.concatenate(values)}
    return pd.DataFrame({"lang": rows["lang"].iat[0], **pairs})


def _pair_sums(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, other, value): each pair of sources of a language once, summed over all its terms."""
    term_block = F.pmod(F.xxhash64("term"), F.col("term_blocks"))
    blocks = counts.where("first").groupBy("lang", term_block.alias("k")).agg(F.count("*").alias("here"))
    own = ["lang", "source", "block", "source_blocks", "k"]
    marks = (
        sources.withColumn("k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("term_blocks") - 1)))
        .join(blocks, ["lang", "k"], "left")
        .select(*own, F.lit(None).cast("string").alias("term"), _share(F.lit(0), "tokens", "terms").alias("share"),
                F.coalesce("here", F.lit(0)).alias("terms"))
    )
    slices = counts.withColumn("k", term_block).select(*own, "term", "share", F.lit(0).cast("bigint").alias("terms"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("source_blocks") - 1))
    return (
        marks.unionByName(slices)
        .withColumn("other", other)
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .drop("other", "source_blocks")
        .groupBy("lang", "i", "j", "k")
        .applyInPandas(_cell, "lang string, source string, other string, value bigint")
        .groupBy("lang", "source", "other")
        .agg(F.sum("value").alias("value"))
    )


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part `pair` ranks all other sources of the language by their divergence from the
    source; part `term` ranks up to `top_terms` terms that the source uses more than its
    language does. Ranks fall with the value, then follow the item's UTF-8 bytes. A
    language keeps the terms that at least `least_documents` of its documents have; one
    without any has pairs of value 0. Null text, lang and source count as empty, and
    repeated rows each count. An empty table gives no rows. Other columns are not read.
    """
    shared_dir(documents.sparkSession)
    documents = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    of_term = Window.partitionBy("lang", "term")
    kept = (
        term_counts(documents)
        .withColumns({
            "in_lang": F.sum("n").over(of_term),
            "documents": F.sum("documents").over(of_term),
            "first": F.col("source") == F.min("source").over(of_term),
        })
        .where(F.col("documents") >= least_documents)
        .drop("documents")
        .checkpoint()
    )
    tokens = kept.groupBy("lang", "source").agg(F.sum("n").alias("tokens"), F.count_if("first").alias("own"))
    of_lang = Window.partitionBy("lang")
    sources = documents.select("lang", "source").distinct().join(tokens, ["lang", "source"], "left")
    sources = sources.fillna(0, ["tokens", "own"]).withColumns({
        "terms": F.sum("own").over(of_lang),
        "lang_tokens": F.sum("tokens").over(of_lang),
        "source_blocks": F.ceil(F.count("*").over(of_lang) / BLOCK_SOURCES),
    }).withColumns({
        "block": F.pmod(F.xxhash64("source"), "source_blocks"),
        "term_blocks": F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1).cast("bigint")),
    }).drop("own").checkpoint()
    counts = kept.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), "tokens", "terms"))

    sums = _pair_sums(counts, sources)
    both = sums.unionByName(sums.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    pairs = both.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    p, q = F.col("share"), F.col("usual")
    terms = (
        counts.withColumn("usual", _share(F.col("in_lang"), "lang_tokens", "terms"))
        .where(p > q)
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                F.call_function("div", (p - q) * (p - q), p + q).alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))
