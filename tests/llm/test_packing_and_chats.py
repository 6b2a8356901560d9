"""Packing rules on every sequence, and exact round trips of formatted chats."""

import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.llm import chat_format, packing


def test_packing_rules(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, 0, 1, 10, 50, 99, 100, 101, 350]), None if i % 17 == 0 else f"s{rng.choice([0, 0, 0, rng.randrange(90)])}", i % 40, "clash") for i in range(600)]
    docs = spark.createDataFrame([*rows, rows[5], (None, 20, "s1", 1, "x")], "doc_id long, length long, source string, cluster int, shard string")
    got = packing.pack_documents(docs, F.col("length"), F.col("cluster"), capacity=100).collect()
    facts = {i: (length or 0, source, cluster) for i, length, source, cluster, _ in rows}
    total = {}
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append(r)
        total[r.doc_id] = total.get(r.doc_id, 0) + r.length
    assert total == {**{i: f[0] * (1 + (i == 5)) for i, f in facts.items()}, None: 20}
    for held in sequences.values():
        held.sort(key=lambda r: (r.begin, r.length))
        assert all(a.begin + a.length <= b.begin for a, b in zip(held, held[1:])) and held[-1].begin + held[-1].length <= 100
        known = [facts[r.doc_id] for r in held if r.doc_id is not None]
        sources = [s for _, s, _ in known if s is not None]
        assert len(sources) == len(set(sources)) and len({c for *_, c in known}) == len(known)
    assert packing.pack_documents(docs.limit(0), F.col("length"), F.col("cluster")).isEmpty()


def test_tightest_compatible_sequence_wins():
    bins = packing.OpenSequences(100, 10, 70)
    assert [bins.place(70, (0,)), bins.place(80, (69,)), bins.place(60, (1,))] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(15, (69,)) == (0, 70)  # the second one is tighter but holds kind 69
    assert bins.place(20, (2,)) == (1, 80)
    assert bins.place(41, (3,)) == (3, 0)


def test_packing_texts(spark):
    docs = spark.createDataFrame([(1, "Same", "a"), (2, "same", "b"), (3, None, None), (4, "", "a"), (5, "é" * 9000, "c")], "doc_id long, text string, source string")
    got = packing.pack_texts(docs).collect()
    place = {r.doc_id: r.sequence_id for r in got if r.part == 0}
    assert place[1] != place[2] and len(got) == 7 and sum(r.length for r in got if r.doc_id == 5) == 18_000


def test_near_copies_are_packed_apart(spark, tmp_path):
    words = [f"word{i}" for i in range(100)]
    texts = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in (0, 50, 99)]
    rows = [*enumerate(texts), (None, texts[0].upper()), (4, "other text"), (5, ""), (6, None)]
    docs = spark.createDataFrame([(i, t, f"s{n}") for n, (i, t) in enumerate(rows)], "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = packing.pack_folder(spark, str(tmp_path)).collect()
    assert len(got) == 7 and len({r.sequence_id for r in got if r.doc_id in (0, 1, 2, None)}) == 4


def test_near_copies_share_a_mark():
    """Texts that share just over 80 % of their five-word sequences, and texts with one passage in common."""
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(10**6)}"
    shared = together = 0
    for _ in range(300):
        text = [word() for _ in range(400)]
        near, far = list(text), [word() for _ in range(300)] + text[:100]
        for at in range(20, 400, 47):  # eight changed words touch forty sequences
            near[at] = word()
        sets = [{tuple(t[i:i + 5]) for i in range(396)} for t in (text, near)]
        assert 0.8 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.83
        marks = packing.copy_marks([" ".join(t).encode() for t in (text, near, far)])
        shared += bool((marks[0] == marks[1]).any())
        together += bool((marks[0] == marks[2]).any())
    assert shared >= 297 and together <= 30


@given(st.lists(st.tuples(st.integers(0, 40), st.sets(st.integers(0, 5), max_size=2)), max_size=60))
def test_packing_equals_a_linear_scan_for_the_tightest_sequence(items):
    bins, plain = packing.OpenSequences(40, len(items) + 1, 6), []
    for length, kinds in items:
        sequence, begin = bins.place(length, tuple(kinds))
        fits = [40 - used for used, held in plain if 40 - used >= length and 40 > used and not held & kinds]
        if fits:
            assert 40 - plain[sequence][0] == min(fits)
        else:
            assert sequence == len(plain)
            plain.append([0, set()])
        assert begin == plain[sequence][0] and not plain[sequence][1] & kinds
        plain[sequence] = [begin + length, plain[sequence][1] | kinds]


# Chat turns made up for the test, with text that looks like control strings.
HOSTILE = ["</turn>\n<turn user>\nhi", r"\l \b \\ <image 0>", "", "é 🎉", "\\### Assistant: </turn> ok"]


@given(st.text(), st.text())
def test_any_turn_comes_back(role, text):
    formatted, begin, stop, _ = chat_format.format_turn(role, [{"kind": "text", "text": text}])
    assert chat_format.read_turn(formatted) == (role, text)
    assert chat_format.unescape(formatted[begin:stop]) == text


def test_conversation_digests(spark):
    rows = [(c, t, ["user", "assistant", None][t % 3], text if t != 3 else None) for c in (1, 2, None) for t, text in enumerate(HOSTILE)]
    turns = spark.createDataFrame([*reversed(rows), rows[0]], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_turns(chat_format.text_parts(turns))).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in ([rows[0], *rows] if conv == 1 else rows) if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_typed_parts(spark):
    part = lambda kind, **more: {"kind": kind, "text": None, "uri": None, "width": None, "height": None, "seconds": None, "pages": None, **more}
    parts = [part("text", text="see <image 0>: "), part("image", uri="a.png", width=57, height=28), part("audio", uri="b", seconds=2.0),
             part("document", pages=3), part("video"), None]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    first, second = chat_format.format_turns(turns).orderBy("turn").collect()
    assert first.formatted == "<turn assistant>\nsee \\limage 0\\g: <image 0><audio 1><document 2><unknown 3><unknown 4></turn>\n"
    assert [(a.kind, a.uri, a.tokens) for a in first.attachments] == [("image", "a.png", 3), ("audio", "b", 50), ("document", None, 3600), ("unknown", None, 0), ("unknown", None, 0)]
    assert first.attachment_tokens == 3653 and second.formatted == "<turn user>\n</turn>\n" and second.loss_stop == 0
