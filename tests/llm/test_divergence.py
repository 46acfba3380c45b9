"""The source audit against a plain-Python version, term by term."""

import re
from collections import Counter, defaultdict

import pytest
from corpora import prose

from panelkit.llm.divergence import audit_sources


def plain_audit(rows, min_docs, top):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (other, s), c in uses.items() if other == lang}
        whole = sum(groups.values(), Counter())

        def chances(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 2) // (total + 2 * len(kept)) for w in kept}

        p, q = {s: chances(c) for s, c in groups.items()}, chances(whole)
        for s in groups:
            pairs = [(o, sum((p[s][w] - p[o][w]) ** 2 // (p[s][w] + p[o][w]) for w in kept)) for o in groups if o != s]
            terms = [(w, (p[s][w] - q[w]) ** 2 // (p[s][w] + q[w])) for w in kept if groups[s][w] and p[s][w] > q[w]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, *x, i) for i, x in enumerate(found[:most], 1)]
    return sorted(out)


ROWS = [(prose(i, 20 + 9 * i, 60 + 40 * (i % 3)), ["en", "fr", None][i % 3], f"site{i % 5}") for i in range(45)]
ROWS += [(None, "en", "silent"), ("", "en", None), ("Éa ÉA éa Zz" * 3, "fr", "site1"), ("one", "xx", "a"), ("two", "xx", "b"),
         ("alone", "yy", "a"), ("a " * 4000, "en", "site0"), *[("tie break", "en", "site4")] * 3]


@pytest.mark.parametrize("block", [1_000_000, 150])
@pytest.mark.parametrize("min_docs", [1, 3])
def test_audit_matches_brute_force(spark, min_docs, block):
    docs = spark.createDataFrame([(*r, 7) for r in ROWS], "text string, lang string, source string, value int")
    got = sorted(map(tuple, audit_sources(docs, min_docs, 4, block).collect()))
    assert got == plain_audit(ROWS, min_docs, 4)


def test_audit_of_an_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
