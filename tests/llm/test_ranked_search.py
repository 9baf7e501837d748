"""Ranked search against scoring every document, on small random texts made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest

from matchlens.llm import ranked_search

TERM = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, items, k=20):
    counted = [(i, Counter(terms_of(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
    rows = []
    for item, text in items:
        scored = []
        for i, c in counted:
            damping = 12 * (75 + 25 * c.total() * n_docs // n_terms)
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + damping)) for t in terms_of(text))
            if score > 0:
                scored.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)] + ["Éa", "éa", "x-Y", "don't"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(1500)]
    docs += [(1500 + i, docs[7][1]) for i in range(40)] + [(1600, None), (1601, ""), (1602, "... !")]
    items = [(i, text(rng.randrange(1, 30))) for i in range(30)] + [(30, docs[7][1]), (31, "unseen"), (32, None), (33, "w1 w1 w1")]
    return docs, items


def test_results_equal_scoring_every_document(spark, corpus, monkeypatch):
    docs, items = corpus
    # Small groups and passes, so that blocks are skipped and results of several tasks and passes meet.
    monkeypatch.setattr(ranked_search, "BLOCK", 8)
    monkeypatch.setattr(ranked_search, "PASS_TERMS", 150)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    found = ranked_search.search_ranked(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items)


def test_blocks_that_cannot_reach_the_results_are_skipped(corpus, monkeypatch):
    import numpy as np

    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    rng = np.random.default_rng(1)
    ranking = ranked_search.Ranking(ranked_search.Queries([1], ["a", "b"], np.array([[1, 1]])), np.array([10, 10]), k=2)
    scored = []
    keep = ranking.keep
    monkeypatch.setattr(ranking, "keep", lambda q, scores, ids: (scored.append(len(ids)), keep(q, scores, ids)))
    # Documents hold "a" alone or with "b"; only those with both can enter once two of them are known.
    both = rng.random(400) < 0.2
    both[:3] = True
    owner, term = np.nonzero(np.stack([np.ones(400, bool), both], axis=1))
    for part in (slice(0, 10), slice(10, 400)):
        mine = (owner >= part.start) & (owner < part.stop)
        ranking.add(np.arange(400)[part], np.zeros(part.stop - part.start, int), owner[mine] - part.start, term[mine], np.ones(mine.sum(), int))
    assert scored[-1] <= both[10:].sum() < 390 and ranking.best[0][1].tolist() == [0, 1]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "same words", "x"), (3, "same words", "x"), (3, "same words", "x"), (2, None, "y"), (4, "other", "y"), (5, "more", "y"), (6, "even", "z")], "doc_id long, text string, score string")
    items = spark.createDataFrame([(1, "words", 1), (1, "words", 1), (None, "same", 2), (2, None, 3)], "item_id long, text string, doc_id long")
    found = ranked_search.search_ranked(docs, items).orderBy("item_id", "rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(1, 1, 3), (1, 2, 3), (1, 3, None)]
    assert ranked_search.search_ranked(docs.limit(0), items).count() == 0
    assert ranked_search.search_ranked(docs, items.limit(0)).count() == 0
