"""Repeated passages and near copies against brute force on small odd tables."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import ngram_join, substring_dedup
from fleetlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, id long, tag int, spans string"


def corpus(spark, texts):
    """Texts in a table with nulls and with columns whose names clash with inner ones."""
    return spark.createDataFrame([(i, t, None, 7, "x") for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcde") for _ in range(rng.randint(1, 4)))
    base = [word() for _ in range(120)]
    texts = [None, "", "  \n\t ", "one", "One", "one two", "ONE\ttwo ", " ".join(base), " ".join(base), "\n".join(base)]
    for _ in range(40):
        edited = list(base)
        for _ in range(rng.randint(0, 5)):
            edited[rng.randrange(len(edited))] = word()
        texts.append(" ".join(edited))
    texts += [" ".join(word() for _ in range(30)) + " " + " ".join(base[20:60]) for _ in range(5)]
    texts += ["a b " * 60, "é x " * 50, "w" * 70_000 + " end", " ".join(word() for _ in range(9000))]
    return texts


def words(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("window", [5, 35])
def test_remove_repeated(spark, window):
    texts = odd_texts()
    count = Counter(tuple(w[k:k + window]) for w in map(words, texts) for k in range(len(w) - window + 1))
    docs = corpus(spark, texts)
    got = {r.doc_id: r for r in substring_dedup.remove_repeated(docs, window=window).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w = words(text)
        gone = {j for k in range(len(w) - window + 1) if count[tuple(w[k:k + window])] > 1 for j in range(k, k + window)}
        expected = text if not gone else b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
        assert got[i].text == expected and got[i].tag == 7 and got[i].spans == "x"


def test_remove_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "a b"), (2, text + " more"), (2, "short")], "doc_id long, text string")
    got = sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in substring_dedup.remove_repeated(docs).collect())
    assert got == [(False, 1, ""), (False, 1, ""), (False, 2, "more"), (False, 2, "short"), (True, 0, "a b")]
    assert substring_dedup.remove_repeated(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(("size", "percent", "block", "shared"), [(4, 85, 4000, 20), (5, 80, 7, 20), (4, 85, 3, 1)])
def test_near_copy_classes(spark, monkeypatch, size, percent, block, shared):
    monkeypatch.setattr(ngram_join, "BLOCK", block)  # a small one cuts the group of copies into blocks
    monkeypatch.setattr(ngram_join, "SHARED", shared)  # few shared members leave links to be found across blocks
    texts = odd_texts()
    sets = []
    for text in texts:
        w = [x.lower() for x in words(text)]
        sets.append({tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = corpus(spark, texts)
    got = {r.id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_classes(spark, docs, size=size, percent=percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = ngram_join.drop_near_copies(spark, docs, size=size, percent=percent)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_texts_outside_all_groups_are_not_shuffled(spark):
    docs = spark.range(-5000, 5000).withColumn("text", F.lit("x"))
    members = docs.filter("id % 10 = 0").select("id")
    sent = ngram_join._likely_members(docs, members)
    assert sent.columns == docs.columns and sent.count() < 1100
    assert sent.join(members, "id").count() == members.count()


def test_near_copies_of_odd_rows(spark):
    docs = spark.createDataFrame([(3, "a b c d e"), (3, "a b c d e"), (None, "a b c d e"), (1, "A b\nc d e")], "doc_id long, text string")
    got = ngram_join.ngram_classes(spark, docs)
    assert sorted((r.id or -1, r.component_id) for r in got.collect() if r.id) == [(1, 1), (3, 1), (3, 1)]
    assert got.filter("id is null").select("component_id").collect()[0][0] is None
    assert ngram_join.ngram_classes(spark, docs.limit(0)).isEmpty()


def test_repeated_rows_stay_once(spark):
    copied, other = "a b c d e f", "g h i j k l"
    rows = [(3, copied), (3, copied), (4, copied), (None, copied), (None, copied), (None, other), (7, other), (7, "m n o p q r"), (8, None), (8, None), (9, "")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, id string, n int")
    kept = ngram_join.drop_near_copies(spark, docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(set(rows) - {(4, copied)})


def test_components_of_long_chains(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    other = spark.createDataFrame([(100, 101), (101, 100), (102, 102), (None, 3)], "a long, b long")
    got = {r.vertex: r.component for r in connected_components(spark, chain.union(other)).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
