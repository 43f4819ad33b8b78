"""Document fingerprints from closed syncmers, made of DataFrame functions only.

A text is a row of hashed words. Five consecutive words are an anchor if the
smallest of their hashes stands first or last. That depends on those five words
alone, so equal passages have equal anchors wherever they stand, and an edit
changes only the anchors that it touches. Anchors of two texts that have equal
hashes and lie equally far apart show where a passage stands in both. The smallest
anchor hashes of a text are its sketch, from which the Jaccard likeness of two
texts is estimated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.columns import let

ANCHOR_WORDS = 5
SKETCH_SIZE = 64
# Parts text that is written without spaces: after each character of these scripts, or after 16.
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|\S{16})"


def word_hashes(text: Column) -> Column:
    spaced = F.regexp_replace(F.translate(F.lower(text), "\n\t\r", "   "), _UNSPACED, "$1 ")
    return F.transform(F.filter(F.split(spaced, " "), lambda w: w != ""), lambda w: F.xxhash64(w))


def anchors(text: Column) -> Column:
    """Array of struct(at, hash): closed syncmers with the index of their first word.

    A text without any, which can happen below eight words, is one anchor at 0.
    Only a text without words has none.
    """
    last = ANCHOR_WORDS - 1

    def closed(h: Column, i: Column) -> Column:
        at = [F.get(h, i + j) for j in range(ANCHOR_WORDS)]
        return F.least(at[0], at[last]) <= F.least(*at[1:last])

    def found(h: Column) -> Column:
        return F.when(
            F.size(h) >= ANCHOR_WORDS,
            F.transform(
                F.filter(F.sequence(F.lit(0), F.size(h) - ANCHOR_WORDS), lambda i: closed(h, i)),
                lambda i: F.struct(i.alias("at"), F.xxhash64(*[F.get(h, i + j) for j in range(ANCHOR_WORDS)]).alias("hash")),
            ),
        )

    def whole(h: Column) -> Column:
        return F.when(F.size(h) > 0, F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(h).alias("hash")))).otherwise(
            F.array().cast("array<struct<at:int,hash:bigint>>")
        )

    return let(word_hashes(text), lambda h: let(found(h), lambda a: F.when(F.size(a) > 0, a).otherwise(whole(h))))


def _groups(items: Column, key: str) -> Column:
    """A sorted array of structs cut into arrays of equal `key`."""
    starts = F.filter(
        F.transform(items, lambda _, i: i), lambda i: (i == 0) | (F.get(items, i)[key] != F.get(items, i - 1)[key])
    )
    return let(
        starts,
        lambda s: F.transform(s, lambda i, k: F.slice(items, i + 1, F.coalesce(F.get(s, k + 1), F.size(items)) - i)),
    )


def _common(a: Column, b: Column) -> Column:
    """Anchors that stand in both texts: where each stands in one and in the other, in the order of the first.

    A place is the index of the anchor's first word, and the anchor's number in its text.
    """
    kind = "array<struct<here:array<struct<at:int,n:int>>,there:array<struct<at:int,n:int>>>>"
    listed = lambda own, side: F.transform(
        own, lambda x, n: F.struct(x["hash"].alias("hash"), F.lit(side).alias("side"), x["at"].alias("at"), n.alias("n"))
    )
    hashes = lambda own: F.transform(own, lambda x: x["hash"])
    side = lambda same, which: F.transform(
        F.filter(same, lambda x: x["side"] == which), lambda x: F.struct(x["at"].alias("at"), x["n"].alias("n"))
    )

    def met(items: Column) -> Column:
        beside = lambda x, i: F.get(items, i)["hash"].eqNullSafe(x["hash"])
        return F.filter(items, lambda x, i: beside(x, i - 1) | beside(x, i + 1))

    def both(items: Column) -> Column:
        groups = F.filter(_groups(items, "hash"), lambda g: F.get(g, F.lit(0))["side"] < F.element_at(g, -1)["side"])
        return F.sort_array(F.transform(groups, lambda g: F.struct(side(g, 0).alias("here"), side(g, 1).alias("there"))))

    # Most pairs of texts have nothing in common, which is found without sorting them.
    return F.when(
        F.arrays_overlap(hashes(a), hashes(b)), let(let(F.sort_array(F.concat(listed(a, 0), listed(b, 1))), met), both)
    ).otherwise(F.array().cast(kind))


def shared_passages(a: Column, b: Column) -> Column:
    """Every passage that two texts share, from their anchors: array of struct(places, other_places, last).

    A passage begins at each of the words `places` of the first text and at each of
    `other_places` of the second; the last anchor of the first of them begins at word `last`.
    A phrase that is repeated is one passage with all its places, so there are never more
    passages than anchors. A passage ends where a neighbour isn't shared, or stands in
    more or fewer places. As no eight words are without an anchor, none that is
    shared is missed if it has eight words or more.
    """

    def follows(x: Column, y: Column) -> Column:
        """Whether y is the next anchor after x, in the same distance, at all their places."""
        step = F.get(y["here"], F.lit(0))["at"] - F.get(x["here"], F.lit(0))["at"]
        back = lambda places: F.transform(places, lambda p: F.struct((p["at"] - step).alias("at"), (p["n"] - 1).alias("n")))
        return (back(y["here"]) == x["here"]) & (back(y["there"]) == x["there"])

    def passages(common: Column) -> Column:
        starts = F.filter(
            F.transform(common, lambda _, i: i), lambda i: (i == 0) | ~follows(F.get(common, i - 1), F.get(common, i))
        )
        at = lambda places: F.transform(places, lambda p: p["at"])
        return let(
            starts,
            lambda s: F.transform(
                s,
                lambda i, k: F.struct(
                    at(F.get(common, i)["here"]).alias("places"),
                    at(F.get(common, i)["there"]).alias("other_places"),
                    F.get(F.get(common, F.coalesce(F.get(s, k + 1), F.size(common)) - 1)["here"], F.lit(0))["at"].alias("last"),
                ),
            ),
        )

    return let(_common(a, b), passages)


def smallest(found: Column) -> Column:
    """The sketch of a text with these anchors: their 64 smallest hashes, as 32-bit numbers."""
    hashes = F.transform(found, lambda a: F.shiftrightunsigned(a["hash"], 32))
    return F.slice(F.array_sort(F.array_distinct(hashes)), 1, SKETCH_SIZE)


def sketch(text: Column) -> Column:
    """The sketch of a text; null counts as empty."""
    return smallest(anchors(F.coalesce(text, F.lit(""))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two sketches' texts, 0 to 1; two empty sketches are alike."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH_SIZE)
    return let(
        union,
        lambda u: F.when(F.size(u) == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(u, F.array_intersect(a, b))) / F.size(u)
        ),
    )


def fingerprint(sketched: Column) -> Column:
    """A sketch as text: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def with_next(documents: DataFrame, buckets: int, carried: list[str]) -> DataFrame:
    """Each document with `carried` columns of the next one, by descending doc_id, as `next`.

    After the last document comes the first. Null ids come last; rows that share
    an id follow each other in the order of the carried columns. Ids are cut into
    ranges of about equal size, and each range also gets the row that follows it,
    so no task sorts more than a range.
    """
    ids = documents.select("doc_id")
    cuts = ids.select(
        F.percentile_approx("doc_id", [i / buckets for i in range(1, buckets)] or [0.5], 100 * buckets).alias("c")
    ).first()["c"]
    cuts = F.array(*[F.lit(c).cast("bigint") for c in sorted(set(cuts or []))]).cast("array<bigint>")
    bucket = F.coalesce(F.size(F.filter(cuts, lambda c: c < F.col("doc_id"))), F.lit(0)) if buckets > 1 else F.lit(0)
    ranged = documents.withColumn("range", F.when(F.col("doc_id").isNull(), 0).otherwise(bucket))

    # One row per range: its first document follows the last one of the range above.
    tops = ranged.groupBy("range").agg(F.max("doc_id").alias("top")).orderBy("range").collect()
    above = {tops[i]["range"]: tops[(i + 1) % len(tops)]["range"] for i in range(len(tops))}
    heads = [r["top"] for r in tops]
    target = F.create_map(*[F.lit(x) for pair in above.items() for x in pair]) if above else F.lit(None)
    followers = ranged.where(
        F.col("doc_id").isin([h for h in heads if h is not None])
        | (F.col("doc_id").isNull() & F.lit(heads == [None]))
    ).withColumn("range", target[F.col("range")] if above else F.col("range"))
    order = Window.partitionBy("range").orderBy("follows", F.desc_nulls_last("doc_id"), *[F.desc_nulls_last(c) for c in carried])
    return (
        ranged.withColumn("follows", F.lit(False))
        .unionByName(followers.withColumn("follows", F.lit(True)))
        .withColumn("next", F.lead(F.struct(*carried)).over(order))
        .where(~F.col("follows"))
        .drop("range", "follows")
    )
