"""Benchmark decontamination by winnowing.

Both sides are cut into windows of 13 consecutive words. Each window keeps
the minimum hash of the 7-word grams inside it as its fingerprint; equal
windows choose equal fingerprints, so joining on fingerprints misses no shared
span of 13 words or more. A join hit is extended to the whole window by its own
hash. A benchmark text of fewer words is one window, with grams half as long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.hashing import grams, text_slices, words

WINDOW_WORDS = 13
# The filter that documents' fingerprints pass before the join: 8 MB whatever the benchmark's size.
FILTER_BITS = 26

_WINDOW = "struct<fingerprint:bigint,window:bigint,start:int,length:int>"
_SCAN = f"struct<n_words:bigint,windows:array<{_WINDOW}>>"


def _windows(hashes: np.ndarray, offsets: np.ndarray, length: int):
    """Start, row, fingerprint and hash of each window of `length` words within one row."""
    k = (length + 1) // 2
    inner, whole = grams(hashes, k), grams(hashes, length)
    n = len(whole)
    fingerprint = inner[:n].copy()
    for j in range(1, length - k + 1):
        np.minimum(fingerprint, inner[j : j + n], out=fingerprint)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + length <= offsets[1:][row]
    return np.flatnonzero(inside), row[inside], fingerprint[inside], whole[inside]


def _scanner(lengths: list[int] | None, passes: np.ndarray | None):
    """Windows of each text: of every given length where `passes` has the fingerprint's bit,
    or, for benchmark texts, of the one length that the text calls for."""

    def scan(column: pa.Array) -> pa.Array:
        n_words, parts, base = [], [], 0
        for first, _, data, at in text_slices(column):
            hashes, offsets = words(data, at)
            counts = np.diff(offsets)
            n_words.append(counts)
            own = np.minimum(counts, WINDOW_WORDS)
            for length in lengths if lengths is not None else np.unique(own[own > 0]).tolist():
                start, row, fingerprint, whole = _windows(hashes, offsets, length)
                if passes is None:
                    keep = own[row] == length
                else:
                    bit = fingerprint >> np.uint64(64 - FILTER_BITS)
                    keep = (passes[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
                parts.append(
                    np.stack(
                        (
                            row[keep] + first,
                            fingerprint[keep].view(np.int64),
                            whole[keep].view(np.int64),
                            start[keep] - offsets[row[keep]],
                            np.full(int(keep.sum()), length),
                        )
                    )
                )
            base += len(counts)
        found = np.concatenate(parts, axis=1) if parts else np.empty((5, 0), dtype=np.int64)
        found = found[:, np.argsort(found[0], kind="stable")]
        fields = pa.StructArray.from_arrays(
            [pa.array(found[1]), pa.array(found[2]), pa.array(found[3].astype(np.int32)), pa.array(found[4].astype(np.int32))],
            ["fingerprint", "window", "start", "length"],
        )
        lists = pa.ListArray.from_arrays(np.searchsorted(found[0], np.arange(base + 1)).astype(np.int32), fields)
        counts = np.concatenate(n_words).astype(np.int64) if n_words else np.empty(0, dtype=np.int64)
        return pa.StructArray.from_arrays([pa.array(counts), lists], ["n_words", "windows"])

    def run(column: pa.Array) -> pa.Array:
        return scan(column)

    return F.arrow_udf(run, _SCAN)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Every distinct window of the benchmark's texts with the ids of the items that hold it."""
    scan = _scanner(None, None)
    return (
        benchmark.select(F.col("item_id").alias("item"), scan("text").alias("scan"))
        .select("item", F.explode("scan.windows").alias("w"))
        .groupBy("w.fingerprint", "w.window", "w.length")
        .agg(F.collect_set(F.col("item").cast("string")).alias("items"))
    )


def _fingerprint_filter(windows: DataFrame) -> np.ndarray:
    """One bit per fingerprint prefix, gathered as at most 2**(FILTER_BITS - 6) words."""
    bit = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    rows = (
        windows.groupBy(F.shiftright(bit, 6).alias("at"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
        .toPandas()
    )
    passes = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    passes[rows["at"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return passes


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """For each document: its words, the words inside benchmark windows, and the items found.

    Returns one row per row of `documents`: `key`, n_words, n_hit (words covered
    by at least one window that a benchmark text also has) and items (ids as
    sorted strings). Null and empty texts have no words. Items with a null id
    count for n_hit but are not listed. Other columns are ignored.
    """
    windows = benchmark_windows(benchmark)
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    scan = _scanner(lengths, _fingerprint_filter(windows))
    found = (
        documents.select(F.col(key).alias("key"), scan("text").alias("scan"))
        .select("key", "scan", F.monotonically_increasing_id().alias("row"))
        .select("key", "row", "scan.n_words", F.explode_outer("scan.windows").alias("w"))
        # Rows without a hit get their own number in place of a null, which would meet in one task.
        .select("key", "row", "n_words", F.coalesce("w.fingerprint", "row").alias("fingerprint"), "w.window", "w.start", "w.length")
    )
    span = F.when(
        F.col("items").isNotNull(), F.struct(F.col("start"), (F.col("start") + F.col("length")).alias("end"))
    )
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["end"], s["start"]))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    return (
        found.join(windows, ["fingerprint", "window", "length"], "left")
        .groupBy("row")
        .agg(
            F.first("key").alias(key),
            F.first("n_words").alias("n_words"),
            F.collect_list(span).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select(key, "n_words", covered.alias("n_hit"), "items")
    )


def contaminated():
    """True where benchmark windows cover at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
