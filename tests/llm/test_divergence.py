"""Source divergence against a plain version on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kinrate.llm import divergence
from tests.llm.test_documents import lower, made_up_texts

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain(rows: list[tuple], min_docs: int) -> list[tuple]:
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall(lower(text))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang, n_docs in documents.items():
        kept = [t for t, n in n_docs.items() if n >= min_docs]
        sources = {s: c for (other, s), c in counts.items() if other == lang}

        def share(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        p, q = {s: share(c) for s, c in sources.items()}, share(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(items)]
    return out


@pytest.mark.parametrize("block_bytes", [1, 50_000, 1 << 24])
def test_same_rows_as_plain_version(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(divergence, "BLOCK_BYTES", block_bytes)
    rows = [(("a", "b", None)[i % 3], (None, "x", "y", "")[i % 4], t) for i, t in enumerate(made_up_texts())]
    rows += [("c", "lone", "It,it (it) IT's it-it")] * 12 + [("c", "wordless", None), ("d", "x", "1 2"), ("d", "y", "")]
    docs = spark.createDataFrame([(*r, 1, None) for r in rows],
                                 "lang string, source string, text string, docs long, term string").repartition(4)
    out = divergence.source_divergence(docs)
    assert out.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, out.collect())) == sorted(plain(rows, 10))


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_shares_of_large_counts_are_exact():
    counts, total = [0, 1, 7 * 10**14, 9 * 10**15 - 1], 9 * 10**15
    assert divergence.shares(np.array(counts), np.int64(total)).tolist() == [1 + 10**9 * c // total for c in counts]
