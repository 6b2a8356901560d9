"""Count the tokens of texts under a byte-pair vocabulary, without encoding.

The adjacent pair of lowest rank is merged again and again: a heap holds the
pairs, a linked list the symbols.  The count is the number of symbols at the
start minus the number of merges, so no token ids are made.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.piece_model import BPE, MARK, read_piece_model

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
#: Distinct words whose counts a Python worker remembers at most.
REMEMBERED = 400_000


class TokenCounter:
    """Token counts under one SentencePiece BPE model, without begin and end
    tokens.  Strings of special tokens inside a text are ordinary text."""

    def __init__(self, path: str) -> None:
        model = read_piece_model(path)
        if model.kind != BPE or model.char_map or model.remove_extra_spaces:
            raise ValueError("needs a BPE model that leaves its text as it is")
        self.prefix = MARK if model.dummy_prefix else ""
        self.ranks = {p: -score for p, score in model.ordinary.items()}
        self.fallback = model.byte_fallback
        # No merge crosses a place where no piece has its characters side by
        # side.  So words count alone, and so do control characters.
        loose = "".join(re.escape(chr(c)) for c in range(32) if not any(chr(c) in p for p in self.ranks))
        self.words = re.compile(f"[{loose}]|{MARK}*[^{MARK}{loose}]+|{MARK}+" if loose else f"{MARK}*[^{MARK}]+|{MARK}+") if model.words_stand_alone else re.compile(r"(?s).+")
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        if not text:
            return 0
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, total = self.known, 0
        for word, n in Counter(self.words.findall(self.prefix + text.replace(" ", MARK))).items():
            tokens = known.get(word)
            if tokens is None:
                tokens = self.merged(word)
                if len(word) < 64:
                    known[word] = tokens
            total += n * tokens
        return total

    def merged(self, word: str) -> int:
        """Symbols left after all merges.  A character outside the vocabulary
        takes a token for each of its bytes, if the model has byte tokens."""
        ranks, size = self.ranks, len(word)
        if word in ranks and size == 1:
            return 1
        tokens = [1 if c in ranks or not self.fallback else len(c.encode()) for c in word]
        count = sum(tokens)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, left, end = heapq.heappop(heap)
            right = after[left]
            if right < 0 or right >= size or after[right] != end:
                continue  # one of the two was merged meanwhile
            count -= tokens[left] + tokens[right] - 1
            tokens[left], after[left], after[right] = 1, end, -1
            if end < size:
                before[end] = left
                if (rank := ranks.get(word[left:after[end]])) is not None:
                    heapq.heappush(heap, (rank, left, after[end]))
            if (start := before[left]) >= 0 and (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))
        return count


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter per Python worker and model."""
    return TokenCounter(path)


def token_count(text: Column, model: str) -> Column:
    """The number of tokens of each whole text; 0 for null and empty ones.
    ``model`` is a file that every executor can open under that path."""

    @F.pandas_udf(T.LongType())
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(model).count
        for batch in texts:
            yield pd.Series([count(t or "") for t in batch], dtype="int64")

    return run(text)


def count_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context
    window.  ``tokenizers`` is the folder of the model, by default the one that
    the environment variable TOKENIZER_DIR names."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col("text"), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
