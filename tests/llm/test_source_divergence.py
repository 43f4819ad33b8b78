"""Source divergence against brute force, on small texts made up here."""

import random
import re
from collections import Counter, defaultdict

import pytest

from starmart.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id int, text string, lang string, source string, term string, value string"


def expected(rows, least, top):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source, terms = lang or "", source or "", TERM.findall((text or "").translate(LOWER))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang, own in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        usual = Counter({t: sum(counts[lang, s][t] for s in own) for t in kept})

        def shares(of):
            total = sum(of[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (of[t] + 2) // total for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(counts[lang, s]) for s in own}, shares(usual)
        for s in own:
            pairs = [(o, sum(apart(p[s][t], p[o][t]) for t in kept)) for o in own - {s}]
            terms = [(t, apart(p[s][t], q[t])) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, i, v, n) for n, (i, v) in enumerate(items, 1) if part == "pair" or n <= top}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["the", "The", "éclair", "ÉCLAIR", "語", "x1y", "don't", "\U0001f600", *(f"w{chr(97 + i)}" for i in range(20))]
    out = []
    for i in range(240):
        lang, source = rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "d", "ß", None])
        out.append((i, " ".join(rng.choices(words, k=rng.randint(0, 12))), lang, source, "clash", "clash"))
    out += [out[0], out[0], (900, None, "en", "silent", None, None), (901, "alone here", "de", "only", None, None)]
    return [*out, (902, "one", "it", "p", None, None), (903, "two", "it", "q", None, None)]


@pytest.mark.parametrize(("sources", "terms"), [(32, 4096), (2, 5)])
def test_equals_brute_force_however_the_cube_is_cut(spark, monkeypatch, rows, sources, terms):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", sources)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", terms)
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), least_documents=4, top_terms=3)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, 4, 3)


def test_slices_of_a_long_text_end_between_terms(monkeypatch):
    text = "Ab é" * 50 + "語" * 40
    whole = [t for part in divergence._terms(text) for t in part]
    monkeypatch.setattr(divergence, "_SLICE_BYTES", 3)
    assert [t for part in divergence._terms(text) for t in part] == whole


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
