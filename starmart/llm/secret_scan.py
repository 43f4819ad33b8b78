"""Secret scans with a trigram index.

A text can match a rule only if it has the trigrams of the rule's literal parts,
so a Boolean query over trigrams is derived from each regular expression. The
index lists, beside each document, which of the rules' trigrams it has: postings
stay in their document's partition and intersecting them moves no rows. Only
candidates are searched with the expression itself. A rule without mandatory
trigrams searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import chain
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import let

MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts if its `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of common credentials.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that a matching text meets, over lower-case trigrams.

    Each clause is a list of alternatives; one of them must be present whole.
    No clause means that the pattern has no mandatory trigram.
    """
    clauses: list[list[frozenset[str]]] = []

    def close(runs: set[str]) -> set[str]:
        sets = {frozenset(r[i : i + 3] for i in range(len(r) - 2)) for r in runs}
        if frozenset() not in sets:
            clauses.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))
        return {""}

    def exact(items) -> set[str] | None:
        """Every string that the items match, or None if there are too many to list."""
        runs = {""}
        for kind, value in items:
            step = one(kind, value)
            if step is None or len(runs) * len(step) > MOST_ALTERNATIVES:
                return None
            runs = {a + b for a in runs for b in step}
        return runs

    def one(kind, value) -> set[str] | None:
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN and all(k is op.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is op.SUBPATTERN:
            return exact(value[3])
        if kind is op.BRANCH:
            parts = [exact(b) for b in value[1]]
            return None if None in parts else set(chain(*parts))
        if kind is op.MAX_REPEAT and value[1] == 1:
            part = exact(value[2])
            return None if part is None else part | {""} if value[0] == 0 else part
        return None

    runs = {""}
    for kind, value in _parser.parse(pattern):
        step = one(kind, value)
        if step is None or len(runs) * len(step) > MOST_ALTERNATIVES:
            runs = close(runs)
            if step is None:
                continue
        runs = {a + b for a in runs for b in step}
    close(runs)
    return clauses


def trigram_postings(text: Column, trigrams: list[str]) -> Column:
    """Those of the given trigrams that a text has, in any case of its letters."""
    listed = F.array(*[F.lit(t) for t in trigrams]) if trigrams else F.array().cast("array<string>")
    return let(F.lower(text), lambda low: F.filter(listed, lambda t: F.contains(low, t)))


def _is_candidate(rule: Rule, postings: Column, text: Column) -> Column:
    clauses = trigram_query(rule.pattern)
    if not clauses:
        return F.regexp_like(text, F.lit(rule.pattern))
    has = lambda all_of: F.size(F.array_intersect(postings, F.array(*[F.lit(t) for t in sorted(all_of)]))) == len(all_of)
    return reduce(Column.__and__, [reduce(Column.__or__, map(has, clause)) for clause in clauses])


def _matches(rule: Rule, text: Column) -> Column:
    """The rule's matches in order: array of n, size and gap.

    Those are the lengths of the match, of the group that counts, and of the text
    between the match and the one before it.
    """
    pattern = F.lit(rule.pattern)
    lengths = lambda parts: F.transform(parts, F.length)
    parts = F.arrays_zip(
        lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("n"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("size"),
        lengths(F.split(text, rule.pattern, -1)).alias("gap"),
    )
    return F.filter(parts, lambda p: p["n"].isNotNull())


def _ends(lengths: Column, start: Column) -> Column:
    """Running sums of n and gap after `start`, which comes first."""
    return F.aggregate(
        lengths, F.array(start), lambda sums, p: F.concat(sums, F.array(F.element_at(sums, -1) + p["n"] + p["gap"]))
    )


def scan_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, into: str = "secrets") -> DataFrame:
    """`documents` with a column `into`: array of start, end, rank, kind, by start and rule order.

    Positions count code points of `text`; matches of one rule never overlap.
    Null and empty texts have none. An existing column of that name is replaced.
    """
    own = [c for c in documents.columns if c != into]
    needed = sorted({t for r in rules for clause in trigram_query(r.pattern) for s in clause for t in s})
    text = F.coalesce(F.col("text"), F.lit(""))
    column = lambda name, i: f"_secret_{name}_{i}"
    each = lambda name, make: {column(name, i): make(i) for i in range(len(rules))}

    # Positions are running sums of lengths. They are made in slices of about the root of the
    # number of matches: appending to an array copies it, so one walk would take quadratic time.
    def slices(i: int) -> Column:
        found = F.col(column("matches", i))
        width = (F.floor(F.sqrt(F.size(found))) + 1).cast("int")
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), width), lambda at: F.slice(found, at, width))

    def offsets(i: int) -> Column:
        total = lambda one: F.aggregate(one, F.lit(0), lambda a, p: a + p["n"] + p["gap"])
        return _ends(F.transform(column("slices", i), lambda one: F.struct(total(one).alias("n"), F.lit(0).alias("gap"))), F.lit(0))

    def spans(i: int) -> Column:
        rule = rules[i]
        rank = RULES.index(rule) if rule in RULES else len(RULES)
        ends = lambda one, k: F.slice(_ends(one, F.get(F.col(column("offsets", i)), k)), 2, F.greatest(F.size(one), F.lit(1)))
        placed = F.flatten(
            F.transform(
                column("slices", i),
                lambda one, k: F.zip_with(one, ends(one, k), lambda p, end: F.struct(p["n"].alias("n"), p["size"].alias("size"), end.alias("end"))),
            )
        )
        return F.transform(
            F.filter(placed, lambda p: p["size"] >= rule.least),
            lambda p: F.struct(
                (p["end"] - p["n"]).alias("start"), p["end"].alias("end"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind")
            ),
        )

    none = F.array().cast("array<struct<start:int,end:int,rank:int,kind:string>>")
    postings = F.col("_secret_postings")
    return (
        documents.select(*own, trigram_postings(text, needed).alias("_secret_postings"))
        .withColumns(each("matches", lambda i: F.when(_is_candidate(rules[i], postings, text), _matches(rules[i], text))))
        .withColumns(each("slices", slices))
        .withColumns(each("offsets", offsets))
        .withColumns(each("spans", spans))
        .select(*own, F.array_sort(F.concat(*[F.coalesce(F.col(column("spans", i)), none) for i in range(len(rules))])).alias(into))
    )


def has_secret(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether `scan_secrets` would find anything in a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    needed = sorted({t for r in rules for clause in trigram_query(r.pattern) for s in clause for t in s})

    def matches(rule: Rule) -> Column:
        return F.exists(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), lambda m: F.length(m) >= rule.least)

    return let(
        trigram_postings(text, needed),
        lambda postings: reduce(Column.__or__, [_is_candidate(r, postings, text) & matches(r) for r in rules]),
    )
