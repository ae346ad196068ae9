import re
from collections import Counter, defaultdict

from flowsentry.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, value long, rank string"


def by_hand(rows, min_docs, top):
    """The definition over plain dictionaries."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                 for w in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    expected = []
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        share = lambda c: {w: 1 + 10 ** 9 * (c[w] + 1) // (sum(c[v] for v in kept) + len(kept)) for w in kept}
        p, q = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s, c in groups.items():
            apart = [(sum((p[s][w] - p[o][w]) ** 2 // p[o][w] for w in kept), o) for o in groups if o != s]
            more = [((p[s][w] - q[w]) ** 2 // q[w], w) for w in kept if c[w] and p[s][w] > q[w]]
            for part, found, limit in (("pair", apart, None), ("term", more, top)):
                order = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
                expected += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(order)]
    return sorted(expected)


def test_equals_the_definition_on_odd_rows(spark):
    # made-up texts: nulls, no terms, ties, other scripts, capitals beyond ASCII, a repeated row and a hot source
    texts = ["The cat saw the CAT", "a dog; a cat, a bird!", None, "", " 12 34 ", "Ünï ünï ÜNÏ cat", "日本 の 日本", "dog dog the",
             "x" * 3000 + " cat", "the\x00dog\nbird"]
    rows = [(i, texts[i % 10], ("en", "de", None)[i % 7 % 3], ("a", "a", "b", "c", None)[i % 5], i, "t", 1, "r")
            for i in range(70)]
    rows += [(70, "only here", "fr", "a", 0, None, None, None)] + rows[:1]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = source_divergence(docs, top=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == by_hand(rows, 3, 4)


def test_groups_without_terms_and_empty_tables(spark):
    rows = [(1, "few words", "en", "a"), (2, None, "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(map(tuple, source_divergence(docs).collect())) == [("en", "a", "pair", "b", 0, 1),
                                                                     ("en", "b", "pair", "a", 0, 1)]
    assert source_divergence(docs.limit(0)).count() == 0
