"""Encode and decode texts with a SentencePiece model, run by ``tokenizers``.

The model file is parsed and its parts are rebuilt for the faster library:
the normaliser, the space mark, the scores (or the merges of a BPE model) and
byte fallback.  Each batch encodes its distinct words once, on all threads that
the worker has.  Every word's ids are verified with the original library.  Where the
two differ, as BPE ties can make them, the original's are taken and the word counts
as differing.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from fleetlens.llm.piece_model import BPE, BYTE, CONTROL, MARK, UNIGRAM, UNKNOWN, PieceModel, parse_piece_model

MODEL = "piece_bpe_32k.model"
#: Distinct words whose ids a Python worker remembers at most.
REMEMBERED = 600_000


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every way to build a piece from two others, best pieces first."""
    own = model.ordinary
    return [(p[:i], p[i:]) for p in sorted(own, key=own.get, reverse=True) for i in range(1, len(p)) if p[:i] in own and p[i:] in own]


def rebuild(model: PieceModel) -> Tokenizer:
    """A tokenizer for words that are normalised already."""
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.kind == BPE:
        core = models.BPE({p: i for i, (p, _, _) in enumerate(model.pieces)}, _merges(model), unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    elif model.kind == UNIGRAM:
        core = models.Unigram([(p, score) for p, score, _ in model.pieces], unknown, byte_fallback=model.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer


def normaliser(model: PieceModel) -> normalizers.Normalizer:
    steps: list = [normalizers.Precompiled(model.char_map)] if model.char_map else []
    if model.remove_extra_spaces:
        steps += [normalizers.Replace(Regex(" +"), " "), normalizers.Replace(Regex("^ | $"), "")]
    return normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])


class PieceCodec:
    def __init__(self, proto: bytes) -> None:
        self.model = parse_piece_model(proto)
        self.original = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.tokenizer = rebuild(self.model)
        self.pieces = [p for p, _, _ in self.model.pieces]
        plain = not self.model.char_map and not self.model.remove_extra_spaces
        self.normal = (lambda t: t.replace(" ", MARK)) if plain else normaliser(self.model).normalize_str
        self.words = re.compile(f"(?s){MARK}+[^{MARK}]*" if self.model.words_stand_alone and self.model.dummy_prefix else r"(?s).+")
        self.known: dict[str, bytes] = {}  # 32-bit ids of words met before
        self.back: dict[str, str] = {}  # what they decode to, if not to themselves
        self.unlike: set[str] = set()  # those of which the two libraries make different ids

    @property
    def differing(self) -> int:
        return len(self.unlike)

    def _learn(self, words: list[str]) -> None:
        skip = len(MARK) if self.model.dummy_prefix else 0
        odd = []
        for word, fast, sure in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False),
                                    self.original.encode([w[skip:].replace(MARK, " ") for w in words], num_threads=1), strict=True):
            ids = fast.ids
            # Alone, the original would strip or drop a word's spaces.
            if ids != sure and word[skip:] and not self.model.remove_extra_spaces:
                self.unlike.add(word)
                ids = sure
            self.known[word] = array("i", ids).tobytes()
            if "".join(map(self.pieces.__getitem__, ids)) != word:  # it holds bytes or unknown characters
                odd.append((word, ids))
        if odd:
            texts = self.tokenizer.decode_batch([ids for _, ids in odd], skip_special_tokens=False)
            self.back |= {word: text for (word, _), text in zip(odd, texts, strict=True) if text != word.replace(MARK, " ")}

    def split(self, texts: list[str]) -> list[list[str]]:
        """The words of each text, all of them known afterwards."""
        prefix = MARK if self.model.dummy_prefix else ""
        split = [self.words.findall(prefix + normal) if (normal := self.normal(t)) else [] for t in texts]
        fresh = set(chain.from_iterable(split))
        if len(self.known) > REMEMBERED:
            for kept in (self.known, self.back, self.unlike):
                kept.clear()
        if fresh := fresh - self.known.keys():
            self._learn(list(fresh))
        return split

    def ids(self, words: list[str]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decoded(self, words: list[str]) -> str:
        """What the ids of a text's words decode to, put together from its distinct words."""
        text = "".join([self.back.get(w, w) for w in words] if self.back else words).replace(MARK, " ")
        return text.removeprefix(" ") if self.model.dummy_prefix else text

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without begin and end tokens."""
        return [self.ids(words) for words in self.split(texts)]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """Texts of id lists.  Begin, end and unknown tokens give no text."""
        texts = self.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)
        return [t.removeprefix(" ") if self.model.dummy_prefix else t for t in texts]


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """One codec per Python worker and model."""
    with open(path, "rb") as file:
        return PieceCodec(file.read())


def encode_text(text: Column, model: str) -> Column:
    """Token ids of each whole text; none for null and empty ones.  ``model`` is
    a file that every executor can open under that path."""

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(codec(model).encode([t or "" for t in batch]), dtype=object)

    return run(text)


def decode_ids(ids: Column, model: str) -> Column:
    """The text of each list of token ids; empty for null and empty ones."""

    @F.pandas_udf(T.StringType())
    def run(lists: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in lists:
            yield pd.Series(codec(model).decode([np.zeros(0, np.int32) if x is None else x for x in batch]), dtype=object)

    return run(ids)


_CODED = (T.StructType().add("n_tokens", T.LongType()).add("ids_sha256", T.StringType()).add("same_text", T.BooleanType())
          .add("differing_words", T.LongType()))


def code_texts(text: Column, model: str) -> Column:
    """Encode each text and decode it again: its number of tokens, the SHA-256 of its ids (32-bit,
    little-endian), whether the text came back, and how many of its words have other ids in the
    rebuilt tokenizer than in the original.  Null texts count as empty."""

    @F.pandas_udf(_CODED)
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            coder, rows = codec(model), []
            for begin in range(0, len(batch), 500):
                part = [t or "" for t in batch[begin:begin + 500]]
                for text, words in zip(part, coder.split(part), strict=True):
                    ids = coder.ids(words)
                    unlike = sum(w in coder.unlike for w in words) if coder.unlike else 0
                    rows.append((len(ids), hashlib.sha256(ids.astype("<i4").tobytes()).hexdigest(), coder.decoded(words) == text, unlike))
            yield pd.DataFrame(rows, columns=_CODED.names)

    return run(text)


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """``code_texts`` of all documents."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", code_texts(F.col("text"), model).alias("c")).select("doc_id", "c.*")
