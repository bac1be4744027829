"""Ranked search, importance resampling and personal data against plain versions of their rules.

All texts, names, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kantor.llm import disclosure, resampling, search

SCHEMA = "doc_id long, text string, id string, n string, word string, rank string, key string"  # clashing names among the further columns
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "x", "x", "x", "x") for i, t in rows], SCHEMA)


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _texts(seed, n):
    rnd = random.Random(seed)
    words = ["the", "The", "of", "naïve", "日本", "x1", *[f"w{i}" for i in range(60)]]
    weights = [40, 10, 30, 3, 2, 5, *[60 / (i + 1) for i in range(60)]]
    rows = [(i, " ".join(rnd.choices(words, weights, k=rnd.randint(1, 60)))) for i in range(n)]
    return rows + [(n, None), (n + 1, ""), (n + 2, "?!"), (n + 3, "w1 " * 30_000), (n + 4, rows[0][1]), (n + 5, rows[0][1]), (None, rows[0][1])]


def _best(docs, text, best):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    found = []
    for i, c in counts:
        norm, score = 50 + 50 * c.total() * n_docs // n_terms, 0
        for term in set(_terms(text)) & c.keys():
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in d for _, d in counts) + 1)))
            score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * norm))
        if score > 0:
            found.append((i, score))
    return sorted(found, key=lambda f: (-f[1], f[0] is None, f[0]))[:best]


@pytest.mark.parametrize("at_once", [16, 1024])
def test_search_equals_scoring_every_document(spark, monkeypatch, at_once):
    monkeypatch.setattr(search, "DOCS_AT_ONCE", at_once)
    monkeypatch.setattr(search, "SLICE_ENTRIES", 900)
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", 3)
    rows = _texts(3, 400)
    items = [(1, "The w40 w50 of"), (2, "w0 w1 w2 w3 w59"), (3, None), (4, "unheard of"), (4, "unheard of"), (5, "日本 NAÏVE naïve"), (None, "w7")]
    found = search.search(_docs(spark, rows).repartition(3), spark.createDataFrame(items, "item_id int, text string"), best=7).collect()
    for item, text in set(items):
        mine = sorted((r.rank, r.doc_id, r.score) for r in found if r.item_id == item)
        assert mine == [(rank, i, score) for rank, (i, score) in enumerate(_best(rows, text, 7), 1)]


def test_search_of_and_for_nothing(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(_docs(spark, []), items).count() == 0
    assert search.search(_docs(spark, [(1, "a")]), items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_direct_hashing(spark, monkeypatch, longest):
    rows, target, size = _texts(5, 300), [("w3 the w9 W9 w44",), (None,), ("w9 of 日本",)], 500

    def features(text):
        words = _terms(text)
        return [f.encode() for f in words + ([" ".join(p) for p in zip(words, words[1:])] if longest == 2 else [])]

    def totals(texts):
        return Counter(zlib.crc32(f) % size for t in texts for f in features(t))

    source, wanted = totals(t for _, t in rows), totals(t for t, in target)
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + size) / ((source[b] + 1) * (wanted.total() + size)))) for b in range(size)]
    expected = []
    for i, text in rows:
        found = features(text)
        weight = sum(gains[zlib.crc32(f) % size] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        expected.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fit = sorted((e for e, (_, t) in zip(expected, rows) if len(_terms(t)) >= 20), key=lambda e: (-e[3], e[0] is None, e[0]))
    ranks = {e[0]: rank for rank, e in enumerate(fit[:len(fit) * 25 // 100], 1)}
    few = resampling.frequent_features

    def short_head(docs, text_col, longest, buckets):  # most features fall into the tail
        return few(docs, text_col, longest, 5, buckets)

    for head in (few, short_head):
        monkeypatch.setattr(resampling, "frequent_features", head)
        drawn = resampling.resample(_docs(spark, rows), spark.createDataFrame(target, "text string"), 25, longest, seed=7, buckets=size)
        assert {tuple(r) for r in drawn.collect()} == {(*e, ranks.get(e[0])) for e in expected}


def test_resampling_without_rows(spark):
    none = spark.createDataFrame([], "text string")
    assert resampling.resample(_docs(spark, []), none, 10).count() == 0
    assert resampling.resample(_docs(spark, [(1, "a"), (2, None)]), none, 10).count() == 2


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _counts(kind, value):
    digits = re.sub("[^0-9]", "", value)
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None, "phone": 9 <= len(digits) <= 15,
            "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0}[kind]


def test_personal_data_equals_plain_patterns(spark):
    rnd = random.Random(11)
    parts = ["a", "B.c", "@", ".", "%", "-", " ", "+", "+1", "(", ")", "0", "12", "255", "256", "4111111111111111", "10.0.0.1", "x@y.z", "é", "日", "😀", "\n"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(1, 14))) for _ in range(3000)]
    texts += [None, "", "a@b.c%d@e.f", "1.2.3.4.5.6.7.8", "7 " * 50_000, "a" * 2000, "5" * 2000, "10.0.0.1 x@y.z " * 2500, "+1 " * 30_000]
    for row in disclosure.sanitise(_docs(spark, list(enumerate(texts)))).drop("clean_text").collect():
        text = texts[row.doc_id] or ""
        for kind, pattern in PLAIN.items():
            assert [(s.start, s.end) for s in row[kind]] == [m.span() for m in re.finditer(pattern, text) if _counts(kind, m[0])], text[:80]


def test_long_runs_of_one_character(spark):
    texts = ["a" * 500_000, "5" * 500_000 + " x@y.z"]
    found = {r.doc_id: r for r in disclosure.sanitise(_docs(spark, list(enumerate(texts)))).collect()}
    assert not any(found[0][kind] for kind in PLAIN) and found[0].clean_text == texts[0]
    assert [tuple(s) for s in found[1].email] == [(500_001, 500_006)] and not found[1].card


def test_words_that_reveal_an_entity_go(spark):
    rnd = random.Random(2)
    fill = [f"common{i}" for i in range(40)] + ["ask", "at", "mail", "or", "again"]
    rows = [" ".join(rnd.choices(fill, k=30)) for _ in range(400)]
    secret = [f"{rnd.choice(fill)} {rnd.choice(fill)} ask zorbo99 at 4711 mail zo@example.org or {' '.join(rnd.choices(fill, k=20))} Zorbo99 again" for _ in range(6)]
    quoted = ["quoted passage with quirkword beside +1 (310) 555-4510 as printed everywhere"] * 50  # one observation
    lone = ["only here onceword writes to once@example.org today"]
    others = [f"{rnd.choice(fill)} {n} {rnd.choice(fill)}" for n in range(4000, 4700)]  # 4### is a common form
    texts = rows + secret + quoted + lone + others
    found = disclosure.sanitise(_docs(spark, list(enumerate(texts)))).where(F.size("term") > 0).collect()
    assert {texts[r.doc_id] for r in found} == set(secret)
    for row in found:
        text = texts[row.doc_id]
        assert {text[s.start:s.end].lower() for s in row.term} >= {"zorbo99", "4711"} and not any("common" in text[s.start:s.end] for s in row.term)
        assert "orbo99" not in row.clean_text and "ask  at 4### mail <email> or" in row.clean_text and row.clean_text.endswith(" again")


def test_personal_data_of_no_documents(spark):
    assert disclosure.sanitise(_docs(spark, [])).count() == 0
