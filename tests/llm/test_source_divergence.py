"""Source divergence against a plain version that scores every term."""

import os
import random
import re
from collections import Counter

import numpy as np

from pitchlab.llm.source_divergence import document_source_divergence, share, source_divergence, undominated


def plain_divergence(rows, least=30, top=50):
    rows = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for lang, source, text in rows]
    found = set()
    for lang in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == lang]
        documents = Counter(t for r in own for t in set(r[2]))
        kept = [t for t, n in documents.items() if n >= least]
        counts = {None: Counter(t for r in own for t in r[2])}
        for source in {r[1] for r in own}:
            counts[source] = Counter(t for r in own if r[1] == source for t in r[2])
        p = {s: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[u] for u in kept) + 5 * len(kept)) for t in kept} for s, c in counts.items()}
        for source in counts.keys() - {None}:
            pairs = {o: sum(abs(p[source][t] - p[o][t]) for t in kept) for o in counts.keys() - {None, source}}
            terms = {t: p[source][t] - p[None][t] for t in kept if counts[source][t] and p[source][t] > p[None][t]}
            for part, values, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                order = sorted(values, key=lambda item: (-values[item], item.encode()))[:most]
                found |= {(lang, source, part, item, values[item], rank) for rank, item in enumerate(order, 1)}
    return found


def test_shares_are_exact_for_large_counts():
    draw = random.Random(1)
    for _ in range(200):
        total = draw.randint(10, 8 * 10**15)
        count = draw.randint(0, total - 5)
        assert share(np.array([count]), np.array([total]))[0] == 1 + 10**9 * (count + 5) // total


def test_only_terms_with_k_dominators_go():
    rng = np.random.default_rng(3)
    counts, totals = rng.integers(0, 12, 1500), rng.integers(0, 12, 1500)
    terms = np.array([f"t{k:05}" for k in rng.permutation(1500)], object)
    above = [((counts >= counts[k]) & (totals <= totals[k]) & (terms < terms[k])).sum() for k in range(1500)]
    assert sorted(undominated(counts, totals, terms, 9)) == [k for k in range(1500) if above[k] < 9]


def test_divergence_equals_the_plain_version(spark):
    # Made-up texts: sources prefer some words, one holds a third of the rows, some have no terms.
    draw = random.Random(8)
    words = [f"{a}{b}" for a in ("Ab", "cd", "é", "漢", "zZ") for b in "abcdefghijklmnop"]
    rows = []
    for k in range(900):
        source = draw.choice(["big", "big", "s1", "s2", "s3", None, "é"])
        favoured = words[len(source or "") * 9 :] if draw.random() < 0.6 else words
        rows.append((draw.choice(["en", "en", "de", None]), source, " 1-".join(draw.choices(favoured, k=draw.randint(0, 30)))))
    rows += [("en", "bare", None), ("en", "bare", "12 34"), ("xx", "p", "few words"), ("xx", "q", ""), ("xx", None, None), ("yy", "alone", "w")]
    rows += [("en", "long", "cda " * 200_000)]
    table = spark.createDataFrame([(*r, "t", 1, 2, 3) for r in rows], "lang string, source string, text string, term string, count int, total int, size int").repartition(4)
    found = source_divergence(table, top=7)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, top=7)
    assert source_divergence(table.limit(0)).count() == 0


def test_stored_documents(spark, sf_mid):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("lang", "source", "text").collect()]
    assert {tuple(r) for r in document_source_divergence(spark, sf_mid).collect()} == plain_divergence(rows)
