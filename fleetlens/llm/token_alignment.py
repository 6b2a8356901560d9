"""Align the tokens that two tokenizers make of the same text.

Both lists of token ends are merged in order.  The merge is cut into pieces of
equal length: a binary search along each diagonal of the merge path finds how many
ends of either list lie before it.  So all pieces run at once and independently,
however the tokens are spread.  A piece emits the overlaps that it meets.  Where
two ends are equal a group of tokens closes, and a group that is open at the end of
a piece goes on in the next one.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.piece_model import BYTE, MARK, parse_piece_model
from fleetlens.llm.words import pieces
from fleetlens.session import run_folder

BYTE_MODEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Ends that one piece of a merge holds.
PIECE_ENDS = 256
#: Distinct chunks of text whose tokens a Python worker remembers at most.
REMEMBERED = 300_000
#: Pairs of ids whose counts every task gets; rarer ones are joined.
COMMON_PAIRS = 2_000_000
#: Links that a task counts at a time.
COUNTED_LINKS = 4_000_000


# -- merging --------------------------------------------------------------------

def split_merge(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many ends of ``a`` are among the first ``d`` of the merge, for each diagonal
    ``d``.  Equal ends of ``a`` come first."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        ahead = np.zeros(len(low), bool)
        ahead[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(open_ & ahead, middle + 1, low), np.where(open_ & ~ahead, middle, high)
    return low


def merge_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlaps of two token lists that cover the same bytes, given by their ascending ends: positions in
    ``a`` and in ``b``; and the number of the group of each token of ``a`` and of ``b``."""
    total = len(a) + len(b)
    starts = np.arange(0, total, size)
    i = split_merge(a, b, starts)
    j = starts - i
    endless = np.iinfo(np.int64).max
    a, b = np.append(a, endless), np.append(b, endless)
    steps = min(size, total)
    at_a, at_b = np.empty((steps, len(starts)), np.int32), np.empty((steps, len(starts)), np.int32)
    from_a, closes = np.empty((steps, len(starts)), bool), np.empty((steps, len(starts)), bool)
    for step in range(steps):  # one step of all pieces
        at_a[step], at_b[step] = i, j
        end_b = b[j]
        from_a[step] = takes = a[i] <= end_b
        closes[step] = ~takes & (i > 0) & (a[i - 1] == end_b)  # its equal came just before
        i = np.minimum(i + takes, len(a) - 1)
        j = np.minimum(j + ~takes, len(b) - 1)
    at_a, at_b, from_a, closes = (x.T.ravel()[:total] for x in (at_a, at_b, from_a, closes))
    group = np.cumsum(closes) - closes  # running over all pieces, which stitches them together
    return at_a[~closes], at_b[~closes], group[from_a], group[~from_a]


# -- tokens -----------------------------------------------------------------------

class _Tokens:
    """Ids and byte lengths of the tokens of numbered chunks."""

    def __init__(self) -> None:
        self.ids, self.sizes, self.first = array("i"), array("i"), array("q", [0])

    def add(self, ids: list[int], sizes: list[int]) -> None:
        self.ids.extend(ids)
        self.sizes.extend(sizes)
        self.first.append(len(self.ids))

    def of(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and lengths of the tokens of these chunks, in order, and each chunk's number of tokens."""
        first = np.frombuffer(self.first, np.int64)
        begin, counts = first[chunks], first[chunks + 1] - first[chunks]
        at = np.arange(counts.sum()) + np.repeat(begin - (np.cumsum(counts) - counts), counts)
        return np.frombuffer(self.ids, np.int32)[at], np.frombuffer(self.sizes, np.int32)[at], counts


def _byte_level() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: visible Latin-1
    characters for themselves, the others in order from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairedTokenizers:
    """Tokens of a byte-level BPE model (A) and of a SentencePiece model that puts a space in front (B).

    Both cut a text before a space that follows no white space, so chunks between such places are
    encoded once and remembered."""

    CHUNKS = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*")

    def __init__(self, byte_model: str, piece_model: str) -> None:
        with open(piece_model, "rb") as file:
            proto = file.read()
        model = parse_piece_model(proto)
        if model.char_map or model.remove_extra_spaces or not model.dummy_prefix or not model.words_stand_alone:
            raise ValueError("needs a SentencePiece model that only adds a space and joins no words")
        self.b = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(MARK, " ").encode() for p, _, kind in model.pieces]
        self.a = Tokenizer.from_file(byte_model)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        of = _byte_level()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(of[c] for c in token) if all(c in of for c in token) else token.encode()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens_a, self.tokens_b, self.same = _Tokens(), _Tokens(), bytearray()

    def _learn(self, chunks: list[str]) -> None:
        coded_a = self.a.encode_batch_fast(chunks, add_special_tokens=False)
        for chunk, a, b in zip(chunks, coded_a, self.b.encode([c[1:] for c in chunks], num_threads=1), strict=True):
            b = b or [self.b.piece_to_id(MARK)]  # a space alone: the one that the model puts in front
            parts_a, parts_b = [self.a_bytes[x] for x in a.ids], [self.b_bytes[x] for x in b]
            self.known[chunk] = len(self.known)
            self.tokens_a.add(a.ids, list(map(len, parts_a)))
            self.tokens_b.add(b, list(map(len, parts_b)))
            self.same.append(b"".join(parts_a) == b"".join(parts_b) == chunk.encode())

    def encode(self, texts: list[str]) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]:
        """For A and for B: ids, ends in bytes over all texts, and the first token of each text and after
        the last one.  Texts that are empty or whose tokens don't give them back have no tokens."""
        split = [self.CHUNKS.findall(" " + t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self._forget()
        fresh = list({c for chunks in split for c in chunks if c not in self.known})
        if fresh:
            self._learn(fresh)
        numbers = np.fromiter((self.known[c] for chunks in split for c in chunks), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(chunks) for chunks in split])
        bad = np.zeros(len(texts), bool)
        bad[text[np.frombuffer(self.same, np.uint8)[numbers] == 0]] = True
        text, numbers = text[~bad[text]], numbers[~bad[text]]
        out = []
        for tokens in (self.tokens_a, self.tokens_b):
            ids, sizes, counts = tokens.of(numbers)
            per_text = np.bincount(text, counts, len(texts)).astype(np.int64)
            out.append((ids, np.cumsum(sizes, dtype=np.int64), np.concatenate([[0], np.cumsum(per_text)])))
        return tuple(out)


@lru_cache(maxsize=1)
def paired_tokenizers(byte_model: str, piece_model: str) -> PairedTokenizers:
    """One pair per Python worker."""
    return PairedTokenizers(byte_model, piece_model)


# -- documents -----------------------------------------------------------------------

class Aligner:
    """Groups and links of the tokens of many texts."""

    def __init__(self, tokenizers: PairedTokenizers) -> None:
        self.tokenizers, self.ids_b = tokenizers, len(tokenizers.b_bytes)
        # Written ids, each with what can follow it in its group, at the group's end, and at the text's end.
        self.written = [f"{i}{c}" for i in range(len(tokenizers.a_bytes)) for c in ",||"] + [f"{i}{c}" for i in range(self.ids_b) for c in (",", ";", "")]

    def align(self, texts: list[str]) -> dict[str, list]:
        (ids_a, ends_a, first_a), (ids_b, ends_b, first_b) = self.tokenizers.encode(texts)
        link_a, link_b, group_a, group_b = merge_ends(ends_a, ends_b)
        groups = int(group_a[-1]) + 1 if len(group_a) else 0
        in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        last_a = np.append(np.diff(group_a) > 0, True)[:len(group_a)]
        last_b = np.append(np.diff(group_b) > 0, True)[:len(group_b)].astype(np.int64)
        last_b[first_b[1:][np.diff(first_b) > 0] - 1] = 2
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[group_a]] = ids_a * np.int64(3) + last_a
        order[np.arange(len(ids_b)) + np.cumsum(in_a)[group_b]] = (ids_b + np.int64(len(self.tokenizers.a_bytes))) * 3 + last_b
        pairs = ids_a[link_a] * np.int64(self.ids_b) + ids_b[link_b]
        links = np.searchsorted(link_a, first_a)
        group_of = np.append(group_a, groups)[first_a]  # each text begins a group
        out: dict[str, list] = {"n_a": np.diff(first_a), "n_b": np.diff(first_b), "n_groups": np.diff(group_of), "n_links": np.diff(links), "groups_sha256": [], "pairs": [], "times": []}
        tokens = first_a + first_b
        for i in range(len(texts)):
            text = "".join(map(self.written.__getitem__, order[tokens[i]:tokens[i + 1]].tolist()))
            out["groups_sha256"].append(hashlib.sha256(text.encode()).hexdigest() if text else "")
            distinct, times = np.unique(pairs[links[i]:links[i + 1]], return_counts=True)
            out["pairs"].append(distinct.tobytes())
            out["times"].append(times.astype(np.int32).tobytes())
        return out


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


def align_texts(documents: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    """Per row: numbers of tokens, groups and links; the SHA-256 of the written groups; and the distinct
    linked id pairs (id of A times B's number of ids, plus id of B) with how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(paired_tokenizers(byte_model, piece_model))
        for rows, texts in pieces(batches):
            yield pa.record_batch({"doc_id": rows["doc_id"]} | aligner.align([t.decode() for t in texts]))

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _ALIGNED)


def _pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct pairs and their counts, a bounded number of entries at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def counted() -> tuple[np.ndarray, np.ndarray]:
        pairs, place = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
        return pairs, np.bincount(place, np.concatenate([n for _, n in held]), len(pairs)).astype(np.int64)

    for batch in batches:
        for pairs, times in zip(batch["pairs"], batch["times"], strict=True):
            held.append((np.frombuffer(pairs.as_buffer(), np.int64), np.frombuffer(times.as_buffer(), np.int32)))
            size += len(held[-1][0])
            if size >= COUNTED_LINKS:
                held, size = [counted()], 0
                if len(held[0][0]) > COUNTED_LINKS // 2:
                    yield held.pop()
    if held:
        yield counted()


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many links hold each id pair: ``pair`` and ``links``.  Tasks add up their own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, links in _pairs_of(batches):
            yield pa.record_batch({"pair": pa.array(pairs), "links": pa.array(links)})

    return aligned.select("pairs", "times").mapInArrow(run, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def align_documents(documents: DataFrame, byte_model: str, piece_model: str, common: int = COMMON_PAIRS) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose id pair is
    the one most often linked for its B id, ties included), ``count_sum`` (how often each link's pair is
    linked in all documents, added up) and ``groups_sha256``.

    Null and empty texts, and those that the tokens of one model don't give back, have no tokens: zeros and an
    empty string.  Rows with equal ids stay apart."""
    spark = documents.sparkSession
    aligned = _stored(align_texts(documents, byte_model, piece_model), "aligned_texts")
    counts = _stored(count_pairs(aligned), "linked_pairs")
    ids_b = len(parse_piece_model(open(piece_model, "rb").read()).pieces)
    # At most one row per id of B.
    highest = counts.groupBy((F.col("pair") % ids_b).alias("b")).agg(F.max("links").alias("links")).toArrow()
    best = np.zeros(ids_b, np.int64)
    best[highest["b"].to_numpy()] = highest["links"].to_numpy()
    # The lowest power of two from which on at most ``common`` pairs are counted.
    power, held, least = F.floor(F.log2("links")).cast("int"), 0, 64
    for row in sorted(counts.groupBy(power.alias("power")).count().collect(), reverse=True):
        held += row["count"]
        if held > common:
            break
        least = row.power
    frequent = counts.filter(power >= least).toArrow()
    order = np.argsort(frequent["pair"].to_numpy())
    known = spark.sparkContext.broadcast((frequent["pair"].to_numpy()[order], frequent["links"].to_numpy()[order], best))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, highest = known.value
        for batch in batches:
            n_best, count_sum, rare, rare_times = [], [], [], []
            for own, times in zip(batch["pairs"], batch["times"], strict=True):
                own, times = np.frombuffer(own.as_buffer(), np.int64), np.frombuffer(times.as_buffer(), np.int32)
                at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1) if len(pairs) else np.zeros(len(own), int)
                found = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
                n = links[at[found]]
                n_best.append(int(times[found][n == highest[own[found] % ids_b]].sum()))
                count_sum.append(int((n * times[found]).sum()))
                rare.append(own[~found])
                rare_times.append(times[~found])
            yield pa.record_batch({
                **{c: batch[c] for c in ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")},
                "n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64()),
                "rare": pa.array(rare, pa.list_(pa.int64())), "rare_times": pa.array(rare_times, pa.list_(pa.int32()))})

    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long, rare array<long>, rare_times array<int>"
    scored = _stored(aligned.withColumn("row", F.monotonically_increasing_id()).mapInArrow(score, schema), "scored_texts")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    if held <= common:  # every pair was among the common ones
        return scored.select(columns)
    tops = spark.createDataFrame(highest.rename_columns(["b", "top"]))
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("p")).select("row", F.col("p.rare").alias("pair"), F.col("p.rare_times").alias("times"))
    rest = (rare.join(counts.filter(power < least), "pair").withColumn("b", F.col("pair") % ids_b).join(tops, "b").groupBy("row")
            .agg(F.sum(F.when(F.col("links") == F.col("top"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("times")).alias("more_sum")))
    both = scored.join(rest, "row", "left")
    return (both.withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).select(columns))


def align_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align the byte-level and the SentencePiece tokens of all documents.  ``tokenizers`` is the folder of both
    models, by default the one that the environment variable TOKENIZER_DIR names."""
    models = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(models, BYTE_MODEL), os.path.join(models, PIECE_MODEL))
