import math
import re
from collections import Counter

import numpy as np
import pytest

from postlane.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def scores(docs, query):
    """Score of every document, straight from the definition."""
    held = [Counter(terms(text)) for _, text in docs]
    sizes = [sum(h.values()) for h in held]
    n, total = sum(map(bool, sizes)), sum(sizes)
    for h, size in zip(held, sizes):
        m = 100 - 25 + (25 * size * n) // max(total, 1)
        yield sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in x for x in held) + 1)))
                  * ((1_000_000_000 * h[t]) // (1000 * h[t] + 12 * m)) for t in terms(query) if h[t])


def expected(docs, queries, top):
    for item, query in queries:
        rows = sorted((-s, i is None, i or 0) for (i, _), s in zip(docs, scores(docs, query)) if s > 0)
        yield from ((item, rank, None if no_id else i, -s) for rank, (s, no_id, i) in enumerate(rows[:top], 1))


QUERIES = [(1, "The RIVER stone, été 東京"), (2, None), (3, ""), (4, "absent words only?"), (5, "ship ship ship lamp"),
           (5, "walks"), (None, "x42 end"), (6, "a b c"), (7, "one")]


@pytest.mark.parametrize("block, width", [(1 << 13, 256), (7, 2)])
def test_equals_scoring_every_document(docs, rows, spark, monkeypatch, block, width):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "WIDTH", width)
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    found = lexical_search.search(docs, queries, top=6)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(expected([(r[0], r[1]) for r in rows], QUERIES, 6))


def test_many_queries_take_several_passes(docs, spark, monkeypatch):
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    once = Counter(map(tuple, lexical_search.search(docs, queries).collect()))
    monkeypatch.setattr(lexical_search, "QUERIES", 4)
    assert Counter(map(tuple, lexical_search.search(docs, queries).collect())) == once


def test_empty_tables(docs, no_docs, spark):
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert lexical_search.search(no_docs, queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0


def test_few_documents_are_scored():
    """One document that holds all terms is found without a look at most of the others."""
    rnd = np.random.default_rng(1)
    size, n_terms = 4000, 12
    place = np.concatenate([np.flatnonzero(rnd.random(size) < 0.2) for _ in range(n_terms)])
    term = np.repeat(np.arange(n_terms), size // 5 * 2)[:len(place)]
    term, place = np.unique(np.column_stack((term, place)), axis=0).T
    value = rnd.integers(1, 100, len(term))
    value[place == 1234] = 10_000
    block = lexical_search.Block(size, term, place, value, n_terms)
    dense = np.zeros((size, n_terms), np.int64)
    dense[place, term] = value
    places, found = block.best(np.arange(n_terms), np.ones(n_terms, np.int64), 1, 1)
    assert places.tolist() == [dense.sum(axis=1).argmax()] and found.tolist() == [dense.sum(axis=1).max()]
