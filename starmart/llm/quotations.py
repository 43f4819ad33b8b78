"""Conversations rebuilt from quotations.

Messages quote others in lines that start with `>`, once for each level. Quoted
lines are normalised and hashed, and joined to the messages that wrote them; a
message answers the one that wrote most of the lines it quotes. Messages then
stand in reply order, without their quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_dir

_MARKS = r"^[ \t]*((?:>[ \t]*)*)"


def quote_level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"[ \t]", ""))


def normalised(line: Column) -> Column:
    """A line without its marks, in lower case, with single spaces."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"\s+", " "))


def own_text(text: Column) -> Column:
    """A message without its quoted lines."""
    return F.trim(F.array_join(F.filter(F.split(text, "\n"), lambda line: quote_level(line) == 0), "\n"))


def _parents(messages: DataFrame) -> DataFrame:
    """(node, parent) of messages that quote an earlier one of their conversation."""
    lines = messages.select(
        "conv_id", "turn", "node", F.explode(F.split("text", "\n")).alias("line")
    ).select("conv_id", "turn", "node", quote_level(F.col("line")).alias("level"), normalised(F.col("line")).alias("line"))
    lines = lines.where("line <> ''").select("conv_id", F.xxhash64("line").alias("passage"), "turn", "node", "level")
    # The latest earlier writer of each quoted line: one row per line, however common it is.
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    wrote = F.when(F.col("level") == 0, F.struct("turn", "node"))
    linked = lines.withColumn("by", F.max(wrote).over(earlier)).where("level > 0 AND by IS NOT NULL")
    # The outermost quotes are the answered message's own; deeper ones stand for it only without them.
    votes = linked.groupBy("node", "level", "by").agg(F.count("*").alias("n"))
    best = F.max(F.struct(-F.col("level"), "n", "by")).alias("best")
    return votes.groupBy("node").agg(best).select("node", F.col("best.by.node").alias("parent"))


def _positions(placed: DataFrame) -> DataFrame:
    """`placed` with the `first` position of each node in its thread, by depth, turn and node.

    The nodes of all threads are sorted together and numbered in slices of that order, so
    that a thread of any length is spread over many tasks.
    """
    order = ["depth", "turn", "node"]
    sliced = placed.repartitionByRange("up", *order).withColumn("slice", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("up").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("up", "slice").agg(F.sum("copies").alias("rows")).select(
        "up", "slice", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("up", "slice").orderBy(*order)
    first = F.col("offset") + F.sum("copies").over(within) - F.col("copies") + 1
    return sliced.join(offsets, ["up", "slice"]).withColumn("first", first).drop("slice", "offset")


def reply_order(messages: DataFrame) -> DataFrame:
    """Messages (conv_id, turn, role, text) with their place in reply order and without quotes.

    Returns one row per row: conv_id, turn, role, text, parent_turn (null for a
    message that quotes none), thread (the turn of the first message), depth, and
    position in the thread, where every message follows the one it answers. A null
    text is empty; messages with a null conv_id or turn quote nothing.
    """
    shared_dir(messages.sparkSession)
    messages = messages.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", F.coalesce("text", F.lit("")).alias("text"))
    messages = messages.withColumn("node", F.xxhash64("conv_id", "turn", "role", "text"))
    parents = _parents(messages.where("conv_id IS NOT NULL AND turn IS NOT NULL").dropDuplicates(["node"]))
    counted = messages.groupBy("node").agg(F.first("turn").alias("turn"), F.count("*").alias("copies")).checkpoint()
    turns = counted.drop("copies")
    # Every message points to the one it answers; each pass doubles the distance.
    tree = (
        turns.join(parents, "node", "left")
        .select("node", "turn", F.coalesce("parent", "node").alias("up"), F.col("parent").isNotNull().cast("int").alias("depth"), "parent")
        .checkpoint()
    )
    while True:
        above = tree.select(F.col("node").alias("up"), F.col("up").alias("higher"), F.col("depth").alias("more"))
        further = tree.join(above, "up").select(
            "node", "turn", F.col("higher").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), "parent",
            (F.col("more") > 0).alias("moved"),
        ).checkpoint()
        tree = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    turn_of = lambda name, alias: turns.select(F.col("node").alias(name), F.col("turn").alias(alias))
    placed = tree.join(turn_of("up", "thread"), "up").join(turn_of("parent", "parent_turn"), "parent", "left")
    placed = _positions(placed.join(counted.select("node", "copies"), "node"))
    copy = F.row_number().over(Window.partitionBy("node").orderBy("node"))
    return (
        messages.join(placed.select("node", "thread", "parent_turn", "depth", "first"), "node")
        .withColumn("position", F.col("first") + copy - 1)
        .select("conv_id", "turn", "role", own_text(F.col("text")).alias("text"), "parent_turn", "thread", "depth", "position")
    )
