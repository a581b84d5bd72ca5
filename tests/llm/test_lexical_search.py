"""Ranked search against scores worked out term by term; documents are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from coverwise.llm import lexical_search
from coverwise.llm.ball_tree import BallTree, SparseRows
from coverwise.llm.lexical_search import rank_documents, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, item_id string, score int"
ITEMS = "item_id long, text string, doc_id int"


def words(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, top):
    counts = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n, total, held = len(counts), sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(words(text))
    rows = []
    for item, terms in asked.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                                for t in terms if c[t]), i is not None, i))
        rows += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:top], 1) if s < 0]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    vocabulary = ["Ärger", "ärger", "漢字", "a1", "STOP", "x"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=rng.randint(1, 60))) for _ in range(700)]
    rows = list(enumerate(texts))
    odd = [(700, None), (701, ""), (702, "?! -- \x7f"), (703, texts[5]), (704, texts[5]), (None, texts[5]), (705, "w1 " * 400_000)]
    return rows + odd + rows[:4]


@pytest.mark.parametrize("query_terms", [200_000, 20])
def test_ranking_equals_brute_force(spark, docs, monkeypatch, query_terms):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", query_terms)
    monkeypatch.setattr(lexical_search, "TREE_DOCS", 50)
    items = [(1, "w1, W2; stop"), (1, "w50"), (2, None), (3, "?"), (4, "unheard-of"), (5, docs[5][1]), (None, "漢字 Ärger x"), (5, docs[5][1])]
    got = rank_documents(spark.createDataFrame([(*d, "clash", 0) for d in docs], DOCS),
                         spark.createDataFrame([(*i, 0) for i in items], ITEMS), 10)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, items, 10)


def test_empty_tables(spark, docs):
    given, items = spark.createDataFrame([(1, "one", "", 0)], DOCS), spark.createDataFrame([(1, "one", 0)], ITEMS)
    assert rank_documents(given.limit(0), items).count() == 0
    assert rank_documents(given, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert rank_documents(given, items).count() == 1


def test_terms_of_long_texts_do_not_break(monkeypatch):
    monkeypatch.setattr(lexical_search, "_PART", 5)
    text = "One two-three, FOUR " + "x" * 40 + " é9 "
    assert [t.decode() for part in terms_of(text) for t in part] == words(text)


def test_tree_skips_leaves_and_keeps_ties():
    rng = np.random.default_rng(4)
    lengths = np.full(2000, 3)
    terms = (np.repeat(np.arange(2000) // 200, 3) * 3 + np.tile(np.arange(3), 2000))  # ten groups that share no term
    docs = SparseRows(terms, rng.integers(1, 50, 6000), lengths)
    weights = rng.integers(1, 9, 30)
    tree = BallTree(docs, weights, leaf=20)
    opened = []
    tree.leaves = type("Seen", (dict,), {"__getitem__": lambda self, k: opened.append(k) or dict.__getitem__(self, k)})(tree.leaves)
    found = dict(tree.search(np.array([3, 4, 5]), 1, 5))
    scores = np.add.reduceat(docs.values * np.where((terms >= 3) & (terms < 6), weights[terms], 0), docs.first)
    kth = np.sort(scores)[-5]
    assert found == {i: scores[i] for i in np.flatnonzero(scores >= kth)}
    assert len(opened) < len(tree.leaves) / 5
