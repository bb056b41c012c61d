"""Distances between sources against a count in plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from cellarlake.llm.term_divergence import source_divergence


def plain_divergence(rows, least_docs, top):
    count, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        lower = "".join(c.lower() if c.isascii() else c for c in text)
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        sources[lang].add(source)
        count[lang, source].update(words)
        docs[lang].update(set(words))
    out = []
    for lang, names in sources.items():
        kept = [w for w, n in docs[lang].items() if n >= least_docs]
        total = {s: sum(count[lang, s][w] for w in kept) for s in names}

        def share(n, whole):
            return 1 + 10**9 * (n + 2) // (whole + 2 * len(kept))
        for source in names:
            mine = {w: share(count[lang, source][w], total[source]) for w in kept}
            pairs, terms = [], []
            for other in names - {source}:
                q = {w: share(count[lang, other][w], total[other]) for w in kept}
                pairs.append((other, sum((mine[w] - q[w]) ** 2 // (mine[w] + q[w]) for w in kept)))
            for w in kept:
                q = share(sum(count[lang, s][w] for s in names), sum(total.values()))
                if count[lang, source][w] and mine[w] > q:
                    terms.append((w, (mine[w] - q) ** 2 // (mine[w] + q)))
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, source, part, item, value, rank)
                        for rank, (item, value) in enumerate(found[:most], 1)]
    return sorted(out)


# Made-up documents: shared and own words, ties, accents, nulls and blanks.
ROWS = [(f"The cat{'s' * (i % 3)} sat; THE mat-{'abcdef'[i % 6]} Été ÉTÉ x{i % 4}y", "en",
         f"s{i % 5}") for i in range(60)]
ROWS += [("a b c " * (i % 7), "de", "s1") for i in range(12)] + ROWS[:9]
ROWS += [(None, "de", "none"), ("", "fr", None), ("42 !?", None, "s1"), (None, None, None)]


@pytest.mark.parametrize("digest_bits", [64, 2])
def test_divergence_equals_a_plain_count(spark, digest_bits):
    """Also if nearly all words share their digest with others."""
    df = spark.createDataFrame([(*r, "old", 1) for r in ROWS],
                               "text string, lang string, source string, item string, n int")
    got = source_divergence(df.repartition(5), least_docs=4, top=3, digest_bits=digest_bits)
    assert sorted(map(tuple, got.collect())) == plain_divergence(ROWS, 4, 3)


def test_no_rows_give_no_distances(spark):
    df = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence(df).collect() == []
