"""Near duplicates: a chosen-path join on the Jaccard similarity of five-word shingles.

Documents with equal shingle sets are one node. Nodes are split recursively on
randomly chosen coordinates of their minhash signatures: nodes that share the
chosen token stay together. Small buckets are compared by brute force; the whole
recursion is repeated, each time with other choices, until a pair at the
threshold is found with the target recall. That yields groups that may be
similar. Within them, whole shingle sets are compared exactly, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.hashing import mix, shingle_sets, text_slices, words
from starmart.session import shared_dir

SHINGLE_WORDS = 5
COORDINATES = 64
BUCKET = 512
# A split bucket that keeps this share of its nodes is not split further.
DENSE = 0.7
BLOCK = 256
# Signatures as alike as this are candidates: four standard errors below a similarity of 0.8.
CANDIDATE = 0.6

_MULTIPLIERS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, _, data, offsets in text_slices(column):
        yield shingle_sets(*words(data, offsets), SHINGLE_WORDS)


def _first_choices(similarity: float, runs: int) -> list[tuple[int, int]]:
    """(run, coordinate) pairs that the runs split all nodes on; about 1 / similarity for each run, at least one."""
    chance = (1 << 64) / (similarity * COORDINATES)
    choices = []
    for run in range(runs):
        lot = mix(np.arange(COORDINATES, dtype=np.uint64) + np.uint64((run + 1) << 32))
        choices += [(run, int(j)) for j in np.flatnonzero((lot < chance) | (lot == lot.min()))]
    return choices


def _signer(choices: list[tuple[int, int]]):
    """Per text: its node (a hash of its shingle set, null without words), 64 short tokens, and its first paths."""

    def sign(column: pa.Array) -> pa.Array:
        keys, signatures, paths = [], [], []
        run = np.array([r for r, _ in choices], dtype=np.uint64)
        chosen = [j for _, j in choices]
        for values, offsets in _sets(column):
            size = np.diff(offsets)
            full = np.flatnonzero(size)
            key = np.zeros(len(size), dtype=np.uint64)
            lowest = np.zeros((len(size), COORDINATES), dtype=np.uint64)
            if len(full):
                at = offsets[full]
                key[full] = mix(np.add.reduceat(mix(values), at) + size[full].astype(np.uint64))
                for j, by in enumerate(_MULTIPLIERS):
                    lowest[full, j] = mix(np.minimum.reduceat(values * by, at))
            keys.append(pa.array(key.view(np.int64), mask=size == 0))
            signatures += [row.tobytes() for row in (lowest >> np.uint64(48)).astype(np.uint16)]
            paths.append(mix(lowest[:, chosen] + mix(run * np.uint64(COORDINATES) + np.array(chosen, dtype=np.uint64))).ravel())
        flat = np.concatenate(paths) if paths else np.empty(0, dtype=np.uint64)
        lists = pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * len(choices), pa.array(flat.view(np.int64)))
        return pa.StructArray.from_arrays(
            [pa.concat_arrays(keys) if keys else pa.array([], pa.int64()), pa.array(signatures, pa.binary()), lists],
            ["node", "signature", "paths"],
        )

    def run_on(column: pa.Array) -> pa.Array:
        return sign(column)

    return F.arrow_udf(run_on, "struct<node:bigint,signature:binary,paths:array<bigint>>")


def _as_matrix(signatures) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), dtype=np.uint16).reshape(-1, COORDINATES)


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row's next path: its token at the coordinate that its path draws from those not in `used`, a bit for each."""
    for rows in batches:
        tokens = _as_matrix(rows["signature"]).astype(np.uint64)
        draw = mix(rows["path"].to_numpy(dtype=np.int64).view(np.uint64))
        used = rows["used"].to_numpy(dtype=np.int64).view(np.uint64)
        fresh = np.cumsum((used[:, None] >> np.arange(COORDINATES, dtype=np.uint64)) & np.uint64(1) == 0, axis=1)
        chosen = (fresh > (draw % fresh[:, -1].astype(np.uint64)).astype(np.int64)[:, None]).argmax(1)
        token = tokens[np.arange(len(rows)), chosen]
        used = used | np.uint64(1) << chosen.astype(np.uint64)
        yield rows.assign(path=mix(draw + token).view(np.int64), used=used.view(np.int64), before=rows["n"])[
            ["path", "used", "node", "signature", "before"]
        ]


def _smallest_linked(alike: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the lowest index connected with each."""
    label = np.arange(len(alike))
    while True:
        lower = np.minimum(label, np.where(alike, label[None, :], len(alike)).min(1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _compare_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between alike signatures of each bucket; rows arrive sorted by path, buckets stay whole."""
    rest = None
    for rows in batches:
        rows = rows if rest is None else pd.concat((rest, rows), ignore_index=True)
        last = rows["path"].to_numpy() == rows["path"].iloc[-1] if len(rows) else np.empty(0, bool)
        rest = rows[last]
        yield _bucket_links(rows[~last])
    if rest is not None:
        yield _bucket_links(rest)


def _bucket_links(rows: pd.DataFrame) -> pd.DataFrame:
    u, v = [], []
    if len(rows):
        path, node, tokens = rows["path"].to_numpy(), rows["node"].to_numpy(), _as_matrix(rows["signature"])
        starts = np.flatnonzero(np.concatenate(([True], path[1:] != path[:-1])))
        ends = np.append(starts[1:], len(path))
        pairs = starts[ends - starts == 2]
        pairs = pairs[(tokens[pairs] == tokens[pairs + 1]).mean(1) >= CANDIDATE]
        u.append(node[pairs])
        v.append(node[pairs + 1])
        for a, b in zip(starts[ends - starts > 2], ends[ends - starts > 2], strict=True):
            own = tokens[a:b]
            alike = np.stack([(own == one).mean(1) >= CANDIDATE for one in own])
            root = _smallest_linked(alike)
            moved = root != np.arange(b - a)
            u.append(node[a:b][moved])
            v.append(node[a:b][root[moved]])
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0, dtype=np.int64)
    return pd.DataFrame({"u": join(u), "v": join(v)})


def candidate_links(nodes: DataFrame, choices: list[tuple[int, int]]) -> DataFrame:
    """(u, v) that connect all nodes (node, signature, paths by `choices`) which may be similar.

    Buckets of more than BUCKET nodes are split again, on one token each time. One
    that a split on another coordinate leaves nearly whole holds nodes that are nearly equal: it is linked
    as it is, and the exact comparison decides.
    """
    size = F.count("*").over(Window.partitionBy("path"))
    split_on = F.array(*[F.shiftleft(F.lit(1).cast("bigint"), j) for _, j in choices])
    level = (
        nodes.select("node", F.posexplode("paths").alias("choice", "path"))
        .select("node", "path", F.get(split_on, F.col("choice")).alias("used"))
        .withColumn("n", size)
        .where("n > 1")
        .join(nodes.select("node", "signature"), "node")
        .withColumn("before", F.lit(None).cast("bigint"))
    )
    links = []
    while True:
        level = level.checkpoint()
        small = level.where(F.col("n") <= BUCKET).select("path", "node", "signature")
        links.append(
            small.repartition("path").sortWithinPartitions("path").mapInPandas(_compare_buckets, "u bigint, v bigint")
        )
        large = level.where(F.col("n") > BUCKET)
        if large.isEmpty():
            break
        dense = F.coalesce(F.col("n") >= DENSE * F.col("before"), F.lit(False))
        whole = large.where(dense)
        head = whole.groupBy("path").agg(F.min("node").alias("v"))
        links.append(whole.join(head, "path").select(F.col("node").alias("u"), "v"))
        level = (
            large.where(~dense)
            .select("path", "used", "node", "signature", "n")
            .mapInPandas(_split, "path bigint, used bigint, node bigint, signature binary, before bigint")
            .withColumn("n", size)
            .where("n > 1")
        )
    out = links[0]
    for more in links[1:]:
        out = out.unionByName(more)
    return out.distinct().checkpoint()


def _compare_blocks(similarity: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Exact links between two blocks of a group, or within one: per node their number and a root."""
        rows = rows.sort_values("node", ignore_index=True)
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
        size = np.array([len(s) for s in sets])
        at = np.concatenate(([0], np.cumsum(size)[:-1]))
        distinct, ids = np.unique(np.concatenate(sets), return_inverse=True)
        block, copies = rows["block"].to_numpy(), rows["copies"].to_numpy()
        within = rows["i"].iloc[0] == rows["j"].iloc[0]
        alike = np.zeros((len(rows), len(rows)), dtype=bool)
        has = np.zeros(len(distinct), dtype=bool)
        for r in range(len(rows)):
            own = ids[at[r] : at[r] + size[r]]
            has[own] = True
            common = np.add.reduceat(has[ids], at, dtype=np.int64)
            has[own] = False
            # Whole numbers for the threshold's thousandths: 4 of 5 is exactly 0.8.
            alike[r] = 1000 * common >= round(1000 * similarity) * (size[r] + size - common)
            alike[r] &= True if within else block != block[r]
            alike[r, r] = False
        node = rows["node"].to_numpy()
        return pd.DataFrame({"node": node, "links": alike @ copies, "root": node[_smallest_linked(alike)]})

    return compare


def near_duplicates(documents: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """(doc_id, class_id, n_links, class_key, text_hash), one row per row of `documents`.

    n_links counts the other rows whose shingle sets have at least `similarity`
    in common, equal texts included. class_id is the smallest doc_id that is
    connected through links. Case and punctuation don't count; a text of one to four
    words is one shingle. Texts without words have no links and their own id.
    class_key tells classes apart where ids are null; it is null without links.
    """
    shared_dir(documents.sparkSession)
    # A run brings a pair at the threshold into one bucket with a chance of 1 - 1/e, or 0.4 after two more splits.
    runs = math.ceil(math.log(1 - recall) / math.log(1 - 0.4))
    choices = _first_choices(similarity, runs)
    sign = _signer(choices)
    signed = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), sign("text").alias("s")).select(
        "doc_id", "text_hash", "s.*"
    ).checkpoint()
    nodes = (
        signed.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.count("*").alias("copies"),
            F.first("signature").alias("signature"),
            F.first("paths").alias("paths"),
            F.min(F.struct("doc_id", "text_hash")).alias("one"),
            F.min("doc_id").alias("doc_id"),
        )
        .checkpoint()
    )
    groups = components(candidate_links(nodes, choices))

    # Number each group's nodes into blocks, and bring every pair of blocks together once.
    member = Window.partitionBy("root").orderBy("node")
    blocks = F.ceil(F.count("*").over(Window.partitionBy("root")) / BLOCK).cast("int")
    placed = (
        groups.withColumn("block", F.floor((F.row_number().over(member) - 1) / BLOCK).cast("int"))
        .withColumn("blocks", blocks)
        .join(nodes.select("node", "copies", "one"), "node")
    )

    def pack(column: pa.Array) -> pa.Array:
        return pa.array(
            [values[a:b].tobytes() for values, at in _sets(column) for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary()
        )

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    same = texts["doc_id"].eqNullSafe(F.col("one.doc_id")) & (texts["text_hash"] == F.col("one.text_hash"))
    compared = (
        placed.join(texts, same)
        .dropDuplicates(["node"])
        .withColumn("shingles", F.arrow_udf(pack, "binary")("text"))
        .select("root", "node", "copies", "block", "shingles", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .withColumn("i", F.least("block", "other"))
        .withColumn("j", F.greatest("block", "other"))
        .groupBy("root", "i", "j")
        .applyInPandas(_compare_blocks(similarity), "node bigint, links bigint, root bigint")
        .checkpoint()
    )
    classes = components(compared.select(F.col("node").alias("u"), F.col("root").alias("v")))
    named = classes.join(nodes.select("node", "doc_id"), "node")
    first = named.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    linked = (
        compared.groupBy("node").agg(F.sum("links").alias("links"))
        .join(classes.join(first, "root").select("node", "class_id", "root"), "node")
    )
    per_node = nodes.select("node", "copies", "doc_id").join(linked, "node", "left").select(
        "node",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "node").alias("class_key"),
    )
    return signed.join(per_node.where("n_links > 0").drop("doc_id"), "node", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        "class_key",
        "text_hash",
    )


def one_of_each(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """`documents` with one row of each near-duplicate class, that of the smallest doc_id."""
    linked = near_duplicates(documents, similarity).where("class_key IS NOT NULL").checkpoint()
    row = F.struct("doc_id", "text_hash")
    chosen = linked.groupBy("class_key").agg(
        F.coalesce(F.min(F.when(F.col("doc_id").isNotNull(), row)), F.min(row)).alias("one")
    ).select("one.*")
    named = lambda rows: rows.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
    is_row = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    alone = documents.join(named(linked).distinct(), is_row, "left_anti")
    return alone.unionByName(documents.join(named(chosen), is_row, "left_semi").dropDuplicates(["doc_id", "text"]))
