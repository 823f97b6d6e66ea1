"""Importance resampling against a plain version on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from kinrate.llm.resampling import bisect, resample
from tests.llm.test_documents import lower, made_up_texts

SCHEMA = "doc_id long, text string, score string, rank string, tie string, n_words string"
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall(lower(text))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(rows: list, targets: list[str | None], percent: int) -> list[tuple]:
    s = Counter(f for r in rows for f in features(r[1])[1])
    t = Counter(f for text in targets for f in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
            for b in range(10_000)]
    scored, candidates = [], []
    for doc, text, *_ in rows:
        n_words, found = features(text)
        weight = sum(gain[f] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        scored.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        if n_words >= 20:
            candidates.append(scored[-1])
    candidates.sort(key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for i in range(percent * len(candidates) // 100):
        candidates[i][4] = i + 1
    return scored


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda r: [(v is None, v or 0) for v in r])


@pytest.mark.parametrize("percent", [0, 25, 100])
def test_same_rows_as_plain_version(spark, percent):
    texts = made_up_texts()
    rows = [(i, t, None, "r", None, "w") for i, t in enumerate(texts)]
    rows += [(None, texts[20], None, "r", None, "w")] + [(3_000_000_000, texts[12], "s", None, None, None)] * 60
    targets = [None, "", *texts[12:20]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    assert in_order(resample(docs, target, percent).collect()) == in_order(plain(rows, targets, percent))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], SCHEMA.split(", score")[0])
    assert resample(docs.limit(0), docs).collect() == []
    assert [r["rank"] for r in resample(docs, docs.limit(0)).collect()] == [None]


def test_bisection_finds_the_first_number_reached():
    for wanted in (-7, 0, 12):
        assert bisect(-7, 12, lambda i: i >= wanted) == wanted
