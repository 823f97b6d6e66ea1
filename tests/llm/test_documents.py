"""Each document operator against a brute-force version on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from kinrate.llm import (exact_dedup, near_dedup, packing, personal_data, pieces,
                         repeated_text, toxicity)

# Columns whose names the operators use themselves, and a null in each.
SCHEMA = "doc_id long, text string, source string, id long, n string, sha string, word string"


def made_up_texts() -> list[str | None]:
    r = random.Random(4)
    vocabulary = ["".join(r.choice("abcdeäö") for _ in range(r.randint(1, 7))) for _ in range(300)]
    passage = " ".join(r.choice(vocabulary) for _ in range(120))
    texts: list[str | None] = [None, "", " ", "\n\n", "one", "One two", "one two", "x" * 900, "ab" * 600]
    for _ in range(40):
        words = [r.choice(vocabulary) for _ in range(r.randint(1, 200))]
        texts.append(" ".join(words))
        for _ in range(r.randint(0, 3)):  # near copies
            copy = words.copy()
            for _ in range(r.randint(0, 3)):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            texts.append(" ".join(copy).upper() if r.random() < 0.2 else " ".join(copy))
        texts.append(" ".join(words[:30]) + "\n" + passage + "\n" + " ".join(words[30:60]))
    texts.append(" ".join(r.choice(vocabulary) for _ in range(30_000)))
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", None, "n", None, "w") for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_mixture_holds_its_target_in_every_window():
    totals, window = {"a": 400_000, "b": 100_000, "c": 7}, 8192
    mixture = packing.Mixture(totals, {"a": 1, "b": 1, "c": 1}, window)
    placed = sorted((at, n, s) for s, total in totals.items() for at, n in mixture.pieces(s, 0, total))
    assert [at for at, _, _ in placed] == list(np.cumsum([0, *(n for _, n, _ in placed)])[:-1])
    share = Counter()
    for at, n, s in placed:
        if 4 * window <= at < 20 * window:
            share[s] += n
    assert abs(share["a"] - share["b"]) <= window


def test_unusual_addresses_in_whole_texts():
    field, prose = personal_data.trained_field(), "we went home to read a book and had tea with bread " * 5
    # Made-up addresses; the last has a part longer than most sentences.
    for address in ("ann(at)mail.org", "ann [at] mail.org", "ann[AT]mail[DOT]org", "ann (at) mail (dot) org",
                    "ann [at] " + "mail" * 20 + " [dot] org"):
        text = f"{prose}write to {address} {prose}"
        start = text.index(address)
        assert personal_data.find_spans(text, field)[1] == [(start, start + len(address), "email")], address
    for seed in range(20):  # reading only around numbers and "at" loses nothing
        text = " ".join(t for t, _ in personal_data.made_up_examples(12, seed))
        if not personal_data.pattern_spans(text):
            assert personal_data.find_spans(text, field)[1] == field.decode(text)


def test_rims_of_repeated_text_store_no_row_per_string(spark, monkeypatch):
    r = random.Random(5)  # made-up texts that share a passage in different surroundings
    letters = ["".join(r.choices("abcdefgh ", k=500)) for _ in range(21)]
    table = spark.createDataFrame([(i, own + letters[20] + own[::-1]) for i, own in enumerate(letters[:20])],
                                  "doc_id long, text string")
    written, rows = repeated_text.written, []

    def counted(df, job):
        out = written(df, job)
        rows.append(out.count())
        return out

    monkeypatch.setattr(repeated_text, "written", counted)
    assert [r.n_removed >= 500 for r in repeated_text.remove_repeated_text(table).collect()] == [True] * 20
    assert max(rows) < 20 * 50  # each text has some twenty regions, and hundreds of strings at its rims


def test_toxicity_on_unseen_documents(spark):
    r = random.Random(1)
    rows = []
    for i in range(600):  # made-up words stand for abuse
        words = [r.choice(["sun", "tree", "walk", "blue", "home"]) for _ in range(20)]
        if i % 4 == 0:
            words[3:3 + r.randint(1, 4)] = r.sample(["grok", "snarf", "blet", "vorp"], r.randint(1, 4))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known, new = table.where("doc_id < 400"), table.where("doc_id >= 400").drop("toxic")
    chain = toxicity.train_toxicity(known.drop("toxic"), known.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(new, chain).collect()
    assert chain.categories == ["toxic", "severe"] and all(s.toxic == (s.doc_id % 4 == 0) for s in scored)


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[lower(text)].append(i)
    for blocks in (1, exact_dedup.FILTER_BLOCKS):  # a crowded filter changes no result
        got = {r.doc_id: r for r in exact_dedup.mark_exact_duplicates(docs, blocks=blocks).collect()}
        for text, ids in groups.items():
            for i in ids:
                assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
                assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert {r.doc_id for r in exact_dedup.drop_exact_duplicates(docs).collect()} == {max(g) for g in groups.values()}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, rows, size, percent):
    sets, group = {}, {}
    for i, text, *_ in rows:
        words = lower(text).encode().split()
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
        group[i] = i
    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = near_dedup.near_duplicate_groups(docs, near_dedup.Similarity(size, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}
