"""The source comparison against a plain count of all words of all sources."""

import random
import re
from collections import Counter, defaultdict

from roadlens.llm import source_divergence


def brute_force(rows, least_docs=3, top=200):
    groups, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    kept = {lang: {w for w, n in words.items() if n >= least_docs} for lang, words in holders.items()}
    every = defaultdict(Counter)
    for (lang, _), words in groups.items():
        every[lang].update(words)

    def shares(lang, words):
        total = sum(words[w] for w in kept[lang]) + len(kept[lang])
        return {w: 1 + 1_000_000_000 * (words[w] + 1) // total for w in kept[lang]}

    p = {group: shares(group[0], words) for group, words in groups.items()}
    q = {lang: shares(lang, words) for lang, words in every.items()}
    apart = lambda a, b: (a - b) ** 2 // b
    out = set()
    for lang, source in groups:
        own = p[lang, source]
        pair = [(sum(apart(own[w], p[lang, other][w]) for w in kept[lang]), other) for at, other in groups if at == lang and other != source]
        term = [(apart(own[w], q[lang][w]), w) for w in kept[lang] if groups[lang, source][w] and own[w] > q[lang][w]]
        for part, found in (("pair", pair), ("term", term)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            out |= {(lang, source, part, item, value, k) for k, (value, item) in enumerate(found, 1) if part == "pair" or k <= top}
    return out


def made_up_rows(n=400):
    """Texts of invented words, with odd ones: null, empty, of signs only, and very long."""
    rnd = random.Random(21)
    words = ["".join(rnd.choice("abéßЖ漢") for _ in range(rnd.randint(1, 3))) for _ in range(120)]
    rows = [(rnd.choice(["en", "en", "fr", None]), rnd.choice(["a", "a", "b", "c", None, "é"]),
             " ".join(rnd.choice(words).upper() if rnd.random() < 0.2 else rnd.choice(words) for _ in range(rnd.randint(0, 40)))) for _ in range(n)]
    return rows + [("en", "silent", None), ("en", "silent", "12 _ []"), ("de", "x", "one"), ("de", "y", "two"), ("it", "alone", "uno uno")] + rows[:3] + [("en", "a", "the-end " * 300_000)]


def test_sources_against_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, value int").repartition(7)
    got = [tuple(r) for r in source_divergence.compare_sources(docs, top=20).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, top=20)


def test_small_blocks_give_the_same_postings(spark):
    docs = spark.createDataFrame([(lang or "", source or "", text or "") for lang, source, text in made_up_rows(100)], "lang string, source string, text string")
    found = [{(r.lang, bytes(r.term), r.n, tuple(sorted(map(tuple, r.sources)))) for r in
              source_divergence.merged_postings(source_divergence.sorted_runs(docs, **block), 3).collect()} for block in ({}, {"most_terms": 50}, {"most_text": 90})]
    assert found[0] and found[0] == found[1] == found[2]


def test_an_empty_table_gives_no_rows(spark):
    assert source_divergence.compare_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shares_of_very_large_counts(spark):
    rows = [(0, 1), (7, 13), (10 ** 15, 3 * 10 ** 15), (9 * 10 ** 15 - 1, 9 * 10 ** 15)]
    got = spark.createDataFrame(rows, "n long, total long").select(source_divergence.share(*(source_divergence.F.col(c) for c in ("n", "total")))).collect()
    assert [r[0] for r in got] == [1 + 10 ** 9 * (n + 1) // total for n, total in rows]
