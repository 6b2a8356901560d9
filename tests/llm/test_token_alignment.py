"""Alignment of two tokenizers against a plain comparison of byte ranges."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetlens.llm import token_alignment as alignment

# Made-up texts that hold the names of special tokens, marks and odd spaces.
ODD = [None, "", " ", "  ", "a", "a ", " a  b \n c\n\nd", "\t\n x", "don't 12,5 é 日本語 🎉", "<|endoftext|> </s> <0x0A>", "a▁b c", "nul \x00 end", "x" * 3000, "a\x1c b\u00a0 c", "\u3000 a"]


def overlaps(a, b):
    """Pairs of overlapping ranges, and the ends that both lists have."""
    ranges = lambda ends: list(zip([0, *ends[:-1]], ends))
    pairs = [(i, j) for i, (s, e) in enumerate(ranges(a)) for j, (t, f) in enumerate(ranges(b)) if s < f and t < e]
    return pairs, sorted(set(a) & set(b))


@pytest.mark.parametrize("size", [1, 3, 256])
def test_pieces_of_a_merge_fit_together(size):
    rng = random.Random(size)
    for _ in range(60):
        end = rng.randint(1, 40)
        a, b = (sorted({end, *(rng.randint(1, end) for _ in range(rng.randint(0, 30)))}) for _ in range(2))
        link_a, link_b, group_a, group_b = alignment.merge_ends(np.array(a), np.array(b), size)
        pairs, cuts = overlaps(a, b)
        assert sorted(zip(link_a.tolist(), link_b.tolist())) == pairs
        assert group_a.tolist() == np.searchsorted(cuts, a).tolist() and group_b.tolist() == np.searchsorted(cuts, b).tolist()


def plain(texts, models):
    byte_level = Tokenizer.from_file(os.path.join(models, alignment.BYTE_MODEL))
    byte_level.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_file=os.path.join(models, alignment.PIECE_MODEL))
    byte_of = alignment._byte_level()
    bytes_of = {i: bytes(byte_of.get(c, 0) for c in t) for t, i in byte_level.get_vocab().items()}
    piece_bytes = lambda i: bytes([int(piece.id_to_piece(i)[3:5], 16)]) if piece.is_byte(i) else piece.id_to_piece(i).replace("▁", " ").encode()
    rows = []
    for text in texts:
        a, b = (byte_level.encode(" " + text, add_special_tokens=False).ids, piece.encode(text)) if text else ([], [])
        parts = [bytes_of[i] for i in a], [piece_bytes(i) for i in b]
        if any(b"".join(p) != (" " + (text or "")).encode() for p in parts):
            a, b, parts = [], [], ([], [])
        ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
        pairs, cuts = overlaps(*ends)
        groups = ["|".join(",".join(str(i) for i, e in zip(ids, own) if begin < e <= end) for ids, own in ((a, ends[0]), (b, ends[1]))) for begin, end in zip([0, *cuts], cuts)]
        rows.append((len(a), len(b), len(cuts), [(a[i], b[j]) for i, j in pairs], hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    counts = Counter(p for r in rows for p in r[3])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*r[:3], len(r[3]), sum(counts[p] == best[p[1]] for p in r[3]), sum(counts[p] for p in r[3]), r[4]) for r in rows]


@pytest.mark.parametrize("common", [2_000_000, 20, 0])
def test_documents_equal_a_plain_alignment(spark, common):
    models = os.environ["TOKENIZER_DIR"]
    rng = random.Random(12)
    texts = [*ODD, *("".join(rng.choices(["the ", "stone ", "ing", "\n", "é", "don't ", "42", " ", ","], k=60)) for _ in range(80)), "twice", "twice"]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    got = alignment.align_documents(documents, os.path.join(models, alignment.BYTE_MODEL), os.path.join(models, alignment.PIECE_MODEL), common)
    assert [tuple(r)[1:] for r in got.orderBy("doc_id").collect()] == plain(texts, models)
    assert alignment.align_documents(documents.limit(0), os.path.join(models, alignment.BYTE_MODEL), os.path.join(models, alignment.PIECE_MODEL), common).collect() == []
