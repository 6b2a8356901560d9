"""The whole pipeline, and each stage alone, on small tables with odd rows.
All texts are made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, tag int"
KEY = "q8Zr2LmX0vTn5KcWb7Yd3HsJ"


def made_up_rows():
    """Clean texts, a third of them from one source; and their labels."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(5))
    rows, labels = [], []
    for i in range(400):
        words = [word() for _ in range(60)]
        if i % 4 == 0:
            words[rng.randrange(60)] = "moron"
        rows.append((i, " ".join(words), "en", "hot" if i % 3 else f"s{i}", None, "x", 1))
        labels.append((i, int(i % 4 == 0)))
    return rows, labels


def odd_rows(text):
    passage = " ".join(f"w{i}" for i in range(60))
    texts = {1000: text, 1001: text.upper(), 1002: None, 1003: "", 1004: f"one {passage} tail", 1005: f"two {passage} other words that differ " + "z y x w v u t s " * 10,
             1006: f"token={KEY} stays"}
    return [(i, t, None, None, None, None, None) for i, t in texts.items()] + [(1000, text, None, None, None, None, None), (None, "no id", None, None, None, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows, labels = made_up_rows()
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows + odd_rows(rows[1][1]), SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([*labels, (5, None), (None, 1)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_decisions_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        docs = spark.createDataFrame(rows, SCHEMA)
        texts[name] = [(r.doc_id, r.text) for r in rows]
    clean = {i for i in range(400) if i % 4}
    first = {i for i, _ in texts["toxicity"]}
    assert clean <= first and not any(i in first for i in range(0, 400, 4))
    left = [i for i, _ in texts["near copies"]]
    assert clean <= set(left) and not {1000, 1001} & set(left) and len(left) == len(set(left))
    assert {None, 1002, 1003, 1004, 1005, 1006} <= set(left)
    last = dict(texts["secrets"])
    assert last[1002] is None and last[1003] == "" and last[1004] == "one tail" and last[1006] == "[secret] stays"


def test_run_places_every_kept_document(spark, folder):
    placed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in placed.select("doc_id").distinct().collect()} >= {i for i in range(400) if i % 4}
    sequences = {}
    for r in placed.orderBy("sequence_id", "begin", "length").collect():
        sequence = sequences.setdefault(r.sequence_id, bytearray())
        assert r.begin == len(sequence) and r.length == len(r.content)
        sequence += r.content
    assert max(map(len, sequences.values())) <= 8192
    whole = b"|".join(sequences.values())
    assert b"[secret] stays" in whole and KEY.encode() not in whole and b"one tail" in whole and b"w7 w8" not in whole


def test_stages_of_empty_tables(spark, folder):
    empty = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).isEmpty(), name
