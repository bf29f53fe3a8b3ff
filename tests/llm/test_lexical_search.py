import math
import re
from collections import Counter

import numpy as np
import pytest

from chiplab.llm import lexical_search, text as texts_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").encode().lower().decode())


def brute_force(docs, items, k=10):
    counts = [(doc_id, Counter(terms(t))) for doc_id, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    wanted = {}
    for item_id, t in items:
        wanted.setdefault(item_id, set()).update(terms(t))
    out = []
    for item_id, asked in wanted.items():
        found = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in asked if w in c)
            found += [(-score, doc_id is not None, doc_id)] * (score > 0)
        out += [(item_id, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(found)[:k], 1)]
    return Counter(out)


@pytest.fixture(scope="module")
def items(texts):
    return [(k, t) for k, t in enumerate(texts[::5])] + [(0, texts[0]), (100, texts[1]), (100, "word LONG"), (200, "nowhere"), (None, "same")]


@pytest.mark.parametrize("block_bytes", [4 << 20, 3000])
def test_ranks_are_those_of_brute_force(spark, docs, items, block_bytes, monkeypatch):
    """With all documents in one block, and in many."""
    whole = texts_of.slices
    monkeypatch.setattr(lexical_search, "slices", lambda batch: whole(batch, most=block_bytes))
    index = lexical_search.build_index(docs)
    found = lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"))
    assert Counter(map(tuple, found.collect())) == brute_force([(r.doc_id, r.text) for r in docs.collect()], items)


def test_rounds_of_items_give_the_same(spark, docs, items, monkeypatch):
    index, asked = lexical_search.build_index(docs), spark.createDataFrame(items, "item_id long, text string")
    whole = Counter(map(tuple, lexical_search.search(index, asked).collect()))
    monkeypatch.setattr(lexical_search, "PAIRS_A_ROUND", 200)
    assert Counter(map(tuple, lexical_search.search(index, asked).collect())) == whole


def test_empty_tables(spark, docs, empty):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(docs), nothing).count() == 0
    assert lexical_search.search(lexical_search.build_index(empty), docs, id_col="doc_id").count() == 0


def test_treap_holds_every_cell():
    rng = np.random.default_rng(4)
    for rows, columns in ((1, 1), (5, 300), (300, 5), (64, 64)):
        cells = np.unique(rng.integers(0, rows * columns, 200))
        row, column, impact = cells // columns, cells % columns, rng.integers(1, 1000, len(cells))
        treap = lexical_search.Treap.load(*lexical_search.build_treap(row, column, impact))
        assert treap.maxima[0] == impact.max()
        assert sorted(treap.maxima[-len(cells):].tolist()) == sorted(impact.tolist())
        for r in np.unique(row).tolist():
            best = lexical_search.Best(1, columns)
            lexical_search.search_treap(treap, np.arange(columns), np.array([0]), np.array([r]), np.array([3]), best)
            assert dict(zip(best.doc.tolist(), best.score.tolist())) == {
                c: 3 * v for a, c, v in zip(row.tolist(), column.tolist(), impact.tolist()) if a == r}
