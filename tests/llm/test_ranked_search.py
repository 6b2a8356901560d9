"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from fleetlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(documents, items, k):
    docs = [(i, Counter(words), len(words)) for i, text in documents if i is not None and (words := terms(text))]
    n, total, held = len(docs), sum(d[2] for d in docs), Counter(w for _, c, _ in docs for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, counts, length in docs:
            damping = 50 + 50 * length * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 20 * damping)) for w in set(terms(text)) if counts[w])
            scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    some = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(60)], k=rng.randint(1, 90))) for _ in range(400)]
    odd = [None, "", " ,;", "W1 É é日本 w1_w2", "w5 " * 30_000, *[some[0]] * 120, *["w0"] * 300]
    return [*enumerate(some + odd), (None, "w1 w2"), (7, "w3 w4")]


@pytest.mark.parametrize("block,group", [(16_384, 16 << 20), (50, 30)])
def test_equals_scoring_every_document(spark, monkeypatch, texts, block, group):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", group)
    items = [(1, "w50 w3 W3, w0 w59"), (2, texts[0][1]), (3, None), (4, "unheard"), (5, "É w0"), (6, ""), (2, "w7")]
    documents = spark.createDataFrame([(*d, "clash") for d in texts], "doc_id long, text string, score string").repartition(3)
    got = ranked_search.rank_documents(documents, spark.createDataFrame(items, "item_id long, text string"), 20)
    assert sorted(tuple(r) for r in got.collect()) == brute(texts, items, 20)


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(documents.limit(0), items).collect() == []
    assert ranked_search.rank_documents(documents, items.limit(0)).collect() == []


def test_accumulators_are_limited():
    """A frequent term adds little, so documents that hold it alone get no accumulator."""
    import numpy as np

    rare, common = np.arange(30), np.arange(1000)
    holders, gains = np.concatenate([rare, common]), np.concatenate([np.full(30, 100), np.full(1000, 3)])
    best = [ranked_search._Best(10)]
    made = ranked_search.search_block([np.array([0, 1])], best, np.array([0, 30, 1030]), holders, gains, np.arange(1000))
    assert made == 30 and best[0].ids.tolist() == list(range(10)) and set(best[0].scores) == {103}
