"""Exact removal of repeated passages of at least `LENGTH` bytes.

Sorting every suffix would write many times the corpus. Instead, suffixes are
sampled as in induced sorting, and the others follow from the samples. Each
window of LENGTH bytes is represented by its anchor: the position in it whose next
GRAM bytes hash lowest. Equal windows have equal anchors at equal places. Spark's
external sort brings anchors with equal bytes together, over all documents:

- an anchor that occurs once proves that none of its windows is repeated;
- of anchors whose windows are all equal, each after the first is repeated whole;
- where only a part may be equal, at the edges of a repeated passage, the first
  anchor of each kind has its windows compared one by one in a second sort.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.hashing import mix, prefix_hashes, text_slices
from starmart.session import shared_dir

LENGTH = 100
GRAM = 24
# A longer text is cut here, with LENGTH - 1 bytes of overlap, so that positions fit beside hashes.
_PIECE_BITS = 25
_START_BITS = 40


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shift, bytes, offsets) of a slice; only a single huge text makes more than one piece."""
    step = 1 << _PIECE_BITS
    if len(data) <= step:
        yield 0, data, offsets
        return
    for at in range(0, len(data) - LENGTH + 1, step):
        piece = data[at : at + step + LENGTH - 1]
        yield at, piece, np.array([0, len(piece)])


def _anchors(data: np.ndarray, offsets: np.ndarray):
    """Runs of windows with one anchor: row, first start, number of starts, hashes of anchor and of all bytes."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return None
    sums, undo = prefix_hashes(data)
    hashed = mix((sums[GRAM:] - sums[:-GRAM]) * undo[: len(data) - GRAM + 1])
    bits = np.uint64(_PIECE_BITS + 1)
    lowest = (hashed >> bits << bits) | np.arange(len(hashed), dtype=np.uint64)
    reach, width = 1, LENGTH - GRAM + 1
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    lowest = np.minimum(lowest[:n], lowest[width - reach : width - reach + n])
    anchor = (lowest & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.flatnonzero(np.arange(n) + LENGTH <= offsets[1:][row])
    if len(inside) == 0:
        return None
    anchor, row = anchor[inside], row[inside]
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))))
    count = np.diff(np.append(first, len(inside)))
    start = inside[first]
    end = start + count + LENGTH - 1
    # Both the bytes and the anchor's place in them decide which windows are equal. It is only
    # compared between equal grams, for which 48 bits are enough.
    around = mix((sums[end] - sums[start]) * undo[start] + mix(((anchor[first] - start) * 1000 + count).astype(np.uint64))) >> np.uint64(16)
    return row[first], start, count, hashed[anchor[first]], around


def _join(parts: list[np.ndarray], kind=np.int64) -> np.ndarray:
    return np.concatenate(parts).astype(kind) if parts else np.empty(0, dtype=kind)


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of each text. Those that repeat an earlier one of their batch whole are marked `again`;
    they get a spread-out hash, so a passage that every document has sends one row per batch to its task."""
    for batch in batches:
        doc = batch["doc"].to_numpy(zero_copy_only=False)
        part = batch["part"].to_numpy(zero_copy_only=False)
        found = [[], [], [], [], []]
        for low, _, data, offsets in text_slices(batch["text"]):
            for shift, piece, at in _pieces(data, offsets):
                got = _anchors(piece, at)
                if got is None:
                    continue
                row, start, count, gram, around = got
                start = start - offsets[row] + shift
                for to, values in zip(found, (doc[row + low], (part[row + low] << _START_BITS) | start, count, gram, around), strict=True):
                    to.append(values)
        doc_id, place, count = (_join(x) for x in found[:3])
        gram, around = (_join(x, np.uint64) for x in found[3:])
        order = np.lexsort((place, doc_id, gram, around))
        doc_id, place, count, gram, around = (x[order] for x in (doc_id, place, count, gram, around))
        first = np.ones(len(order), dtype=bool)
        first[1:] = (around[1:] != around[:-1]) | (gram[1:] != gram[:-1])
        head = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0)) if len(order) else order
        again = (doc_id != doc_id[head]) | (place != place[head])
        spread = mix(place.view(np.uint64) ^ mix(doc_id.view(np.uint64))) >> np.uint64(48)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.where(again, spread, gram).view(np.int64)), pa.array(np.where(again, 0, around).astype(np.int64)),
                pa.array(doc_id), pa.array(place), pa.array(count.astype(np.int16)), pa.array(again),
            ],
            ["gram", "around", "doc", "place", "count", "again"],
        )


def _list_windows(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """For each of a text's runs (start, count, gram): the gram, the start, and every window's hash."""
    grams, starts, hashes, sizes, per_text = [], [], [], [], []
    lists = runs.to_pylist()
    for low, _, data, offsets in text_slices(texts):
        sums, undo = prefix_hashes(data)
        for i, base in enumerate(offsets[:-1]):
            per_text.append(len(lists[low + i]))
            for run in lists[low + i]:
                at = np.arange(base + run["start"], base + run["start"] + run["count"])
                hashes.append(mix((sums[at + LENGTH] - sums[at]) * undo[at]))
                grams.append(run["gram"])
                starts.append(run["start"])
                sizes.append(run["count"])
    edges = lambda counts: np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    windows = pa.ListArray.from_arrays(edges(sizes), pa.array(_join(hashes, np.uint64).view(np.int64)))
    fields = pa.StructArray.from_arrays([pa.array(grams, pa.int64()), pa.array(starts, pa.int64()), windows], ["gram", "start", "windows"])
    return pa.ListArray.from_arrays(edges(per_text), fields)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc, part, spans): per document, runs of window starts (start, count) that occur earlier.

    `documents` has doc (an order), part (tells texts with one doc apart) and text.
    """
    kind = "gram bigint, around bigint, doc bigint, place bigint, count smallint, again boolean"
    of_gram = Window.partitionBy("gram")
    same = Window.partitionBy("gram", "around")
    place = F.struct("doc", "place")
    listed = (
        documents.mapInArrow(_list_anchors, kind)
        .repartition("gram")
        .withColumn("n", F.count("*").over(of_gram))
        .where("n > 1 OR again")
        .withColumn("first", F.min(place).over(same))
        .withColumn("mixed", F.min("around").over(of_gram) != F.max("around").over(of_gram))
        .withColumn("again", F.col("again") | (place > F.col("first")))
        .where("again OR mixed")
        .select("gram", "doc", "place", F.col("count").cast("bigint").alias("count"), "again")
        .checkpoint()
    )
    start = F.expr(f"place & {(1 << _START_BITS) - 1}").alias("start")
    part = F.shiftright("place", _START_BITS).alias("part")
    run = F.struct(start, "count", "gram")
    unsure = listed.where("NOT again").distinct().groupBy("doc", part).agg(F.collect_list(run).alias("runs"))

    def windows(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return _list_windows(texts, runs)

    compare = F.arrow_udf(windows, "array<struct<gram:bigint,start:bigint,windows:array<bigint>>>")
    # Equal windows have equal grams: runs travel packed, and are unpacked where they meet.
    whole = Window.partitionBy("gram", "window")
    at = F.struct("doc", "part", "start")
    edges = (
        documents.join(unsure, ["doc", "part"])
        .select("doc", "part", F.explode(compare("text", "runs")).alias("r"))
        .select("doc", "part", "r.*")
        .repartition("gram")
        .select("doc", "part", "gram", "start", F.posexplode("windows").alias("shift", "window"))
        .select("doc", "part", "gram", (F.col("start") + F.col("shift")).alias("start"), "window")
        .withColumn("first", F.min(at).over(whole))
        .where(at > F.col("first"))
        .select("doc", "part", "start", F.lit(1).cast("bigint").alias("count"))
    )
    return (
        listed.where("again").select("doc", part, start, "count")
        .unionByName(edges)
        .groupBy("doc", "part")
        .agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    )


def _remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text, and what was taken."""
    sizes, removed, runs, digests = [], [], [], []
    bounds = spans.offsets.to_numpy()
    flat_start, flat_count = (spans.values.field(k).to_numpy(zero_copy_only=False) for k in ("start", "count"))
    empty = spans.is_null().to_numpy(zero_copy_only=False)
    for low, _, data, offsets in text_slices(texts):
        for i in range(len(offsets) - 1):
            own = data[offsets[i] : offsets[i + 1]]
            sizes.append(len(own))
            a, b = (0, 0) if empty[low + i] else bounds[low + i : low + i + 2]
            if a == b:
                removed.append(0)
                runs.append(0)
                digests.append(hashlib.sha256(own).hexdigest())
                continue
            change = np.zeros(len(own) + 1, dtype=np.int32)
            np.add.at(change, flat_start[a:b], 1)
            np.add.at(change, flat_start[a:b] + flat_count[a:b] + LENGTH - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            removed.append(int(gone.sum()))
            runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            digests.append(hashlib.sha256(own[~gone].tobytes()).hexdigest())
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digests, pa.string())],
        ["n_bytes", "n_removed", "n_spans", "kept_sha256"],
    )


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256), one row per row of `documents`.

    Removed is each UTF-8 byte inside a string of LENGTH bytes that also starts
    earlier: in a smaller doc_id, or before it in the same text. Null ids come
    first, null texts are empty. Rows that repeat both doc_id and text are one
    document; other texts that share a doc_id follow each other in a fixed order.
    """
    shared_dir(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType
    null_id = F.lit(-(1 << 63))
    # One projection for both joins with the texts, so that they share one shuffle of them.
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("bigint"), null_id).alias("doc"),
        F.expr("xxhash64(text) & 65535").alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove(texts, spans)

    cut = F.arrow_udf(remove, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>")
    doc_id = F.when(F.col("doc") != null_id, F.col("doc")).cast(kind).alias("doc_id")
    return texts.join(repeated_spans(texts), ["doc", "part"], "left").select(doc_id, cut("text", "spans").alias("c")).select("doc_id", "c.*")
