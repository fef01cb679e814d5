"""Word differences between sources against a plain Python version."""

import collections
import random
import re

from wardsignal.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, value int, place int"


def plain_divergence(rows, least, top):
    term, lowered = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), {c: c + 32 for c in range(65, 91)}
    held, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, *_ in rows:
        terms = term.findall((text or "").translate(lowered))
        held[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in held[lang].items() if n >= least]
        sources = [s for a, s in counts if a == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        differ = lambda p, q: (p - q) ** 2 // (p + q)
        by = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), collections.Counter()))
        for s in sources:
            pairs = sorted((-sum(differ(by[s][t], by[o][t]) for t in kept), o) for o in sources if o != s)
            own = sorted((-differ(by[s][t], whole[t]), t) for t in kept if counts[lang, s][t] and by[s][t] > whole[t])[:top]
            for part, found in (("pair", pairs), ("term", own)):
                out |= {(lang, s, part, item, -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


def test_equals_a_plain_version(spark, monkeypatch):
    rng = random.Random(4)
    words = ["the", "The", "éa", "É", "x1y", "don't", "漢字", "rare"] + [f"w{c}" for c in "abcdefghij"]
    rows = [(i, " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(0, 30))),
             rng.choice(["en", "de x", None, ""]), rng.choice(["a", "b", "c", None]), "t", 1, 2) for i in range(150)]
    rows += [(900, None, "en", "silent", "t", 1, 2), (901, "seldom seen", "fr", "a", "t", 1, 2), (902, "never", "fr", "b", "t", 1, 2), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = plain_divergence(rows, 5, 3)
    assert {tuple(r) for r in source_divergence(docs, 5, 3).collect()} == want
    # Terms are compared in blocks; their number changes nothing.
    monkeypatch.setattr("wardsignal.llm.divergence.BLOCK_CELLS", 7)
    got = source_divergence(docs, 5, 3).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_empty_tables_and_tables_without_terms(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
    few = spark.createDataFrame([(1, "a b", "en", "x", "", 0, 0), (2, None, "en", "y", "", 0, 0)], SCHEMA)
    assert {tuple(r) for r in source_divergence(few).collect()} == {("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)}
