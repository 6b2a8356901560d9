"""A toxicity classifier that does not punish the mention of a group.

A logistic model over words and word beginnings.  For each labelled text that
names a group, the terms are swapped for others of the same kind, and training
penalises any change of the score.  So the terms themselves gain no weight,
even where they stand mostly in toxic texts of the sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.words import split_words
from fleetlens.session import run_folder

#: Labelled texts used for training, at most; which ones, a hash of the id decides.
SAMPLE = 12_000
THRESHOLD = 0.3
#: Words that only name a group, by kind.  A swap takes the next one of its line.
IDENTITY_TERMS = [
    "women men girls boys", "woman man girl boy", "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist", "gay straight lesbian bisexual transgender",
    "black white asian latino arab african european", "immigrants refugees foreigners citizens", "disabled deaf blind autistic",
    "frauen männer", "muslime christen juden", "femmes hommes", "musulmans chrétiens juifs", "mujeres hombres", "musulmanes cristianos judíos",
]
#: Word beginnings of so many bytes are features too: they join the forms of a word.
BEGINNINGS = (4, 5, 6)
#: A feature stands in at least so many texts of the sample and differs between
#: the classes by at least this chi-square value (1 in 10,000 by chance).
MIN_TEXTS, MIN_CHI = 5, 15.1
SWAP_PENALTY, SHRINK, ROUNDS = 4.0, 0.02, 400

_SWAPS = {a: b for line in IDENTITY_TERMS for a, b in zip(line.split(), [*line.split()[1:], line.split()[0]], strict=True)}
_GROUP = re.compile(r"\b(?:" + "|".join(_SWAPS) + r")\b")
_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


@dataclass
class ToxicityModel:
    """Sorted features with their weights, and the weight of any text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all texts and the text of each; repeats are not removed."""
    words = split_words([t.translate(_LETTERS) for t in texts])
    doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
    found, owners = [words.hashes | np.uint64(1 << 63)], [doc]
    raw = np.frombuffer(words.data, np.uint8)
    begin, value = words.starts, np.zeros(len(words.starts), np.uint64)
    for i in range(max(BEGINNINGS)):
        long = words.ends - words.starts > i
        begin, value, doc = (x[long[: len(x)]] if len(x) == len(long) else x for x in (begin, value, doc))
        words.starts, words.ends = words.starts[long], words.ends[long]
        value = value << np.uint64(8) | raw[begin + i]
        if i + 1 in BEGINNINGS:
            found.append(value)
            owners.append(doc)
    return np.concatenate(found), np.concatenate(owners)


def swap_groups(text: str) -> str:
    """The text in lower case with each group term replaced by another one."""
    return _GROUP.sub(lambda m: _SWAPS[m[0]], text.lower())


def _distinct(texts: list[bytes]) -> list[np.ndarray]:
    features, doc = text_features(texts)
    order = np.argsort(doc, kind="stable")
    return [np.unique(x) for x in np.split(features[order], np.searchsorted(doc[order], np.arange(1, len(texts))))]


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 100):
            part = batch.slice(i, 100)
            texts = [t or "" for t in part.column("text").to_pylist()]
            swapped = [swap_groups(t) if _GROUP.search(t.lower()) else None for t in texts]
            yield pa.record_batch({
                "toxic": part.column("toxic"), "features": pa.array([x.view(np.int64) for x in _distinct([t.encode() for t in texts])], pa.list_(pa.int64())),
                "swapped": pa.array([None if s is None else _distinct([s.encode()])[0].view(np.int64) for s in swapped], pa.list_(pa.int64()))})


def _chosen_features(rows: DataFrame, count: int, share: float) -> np.ndarray:
    """Sorted features that are frequent enough and differ between the classes."""
    n, expected = F.col("n"), F.col("n") * share
    chi = (F.col("positive") - expected) ** 2 / (expected * (1 - share)) / F.greatest(1 - n / count, F.lit(1e-9))
    counted = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("positive"))
    chosen = counted.filter((n >= MIN_TEXTS) & (chi >= MIN_CHI)).select("feature").toArrow()
    return np.sort(chosen["feature"].to_numpy().view(np.uint64))


def _keep_features(names: np.ndarray):
    """Leave only the features ``names`` in the rows of a sample."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(names.view(np.int64))
        for batch in batches:
            kept = [batch.column("toxic")]
            for lists in (batch.column("features"), batch.column("swapped")):
                own = pc.is_in(lists.flatten(), value_set=known)
                lengths = lists.value_lengths().fill_null(0).to_numpy()
                before = np.append(0, np.cumsum(own.to_numpy(zero_copy_only=False)))
                offsets = before[np.append(0, np.cumsum(lengths))]
                kept.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lists.flatten().filter(own), mask=lists.is_null()))
            yield pa.record_batch(kept, names=["toxic", "features", "swapped"])
    return run


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit the model on at most ``sample`` labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic`` (0 or 1;
    null ones are left out).  Without both classes, every text gets the share of
    toxic labels, or 0 without labels."""
    chosen = (labels.filter("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample))
    path = run_folder(spark := docs.sparkSession, "toxicity_sample")
    (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
     .mapInArrow(_sample_features, "toxic int, features array<long>, swapped array<long>").write.parquet(path))
    sample_rows = spark.read.parquet(path)
    count, positive = sample_rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = positive / count if count else 0.0
    if not 0 < share < 1:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 40.0 if share else -40.0)
    names = _chosen_features(sample_rows, count, share)
    rows = sample_rows.mapInArrow(_keep_features(names), sample_rows.schema).toArrow()
    y = rows["toxic"].to_numpy().astype(np.float64)
    texts, flat = _flat(rows["features"])
    a = _Rows(texts, flat, names, len(y))
    changed = np.flatnonzero(~rows["swapped"].combine_chunks().is_null().to_numpy(zero_copy_only=False))
    swaps, swapped = _flat(rows["swapped"])
    b = _Rows(swaps, swapped, names, len(y))
    return _fit(a, b, changed, y, names, share)


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    one = lists.combine_chunks()
    return one.value_parent_indices().to_numpy() if hasattr(one, "value_parent_indices") else np.repeat(np.arange(len(one)), one.value_lengths().fill_null(0).to_numpy()), one.flatten().to_numpy().view(np.uint64)


class _Rows:
    """A sparse 0/1 matrix: one row per text, one column per chosen feature."""

    def __init__(self, text: np.ndarray, feature: np.ndarray, names: np.ndarray, texts: int) -> None:
        column = np.searchsorted(names, feature).clip(max=max(len(names) - 1, 0))
        own = names[column] == feature if len(names) else np.zeros(len(feature), bool)
        self.row, self.column, self.shape = text[own], column[own], (texts, len(names))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights=weights[self.column], minlength=self.shape[0])

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, weights=errors[self.row], minlength=self.shape[1])


def _fit(a: _Rows, b: _Rows, changed: np.ndarray, y: np.ndarray, names: np.ndarray, share: float) -> ToxicityModel:
    """Adam on the mean log loss, plus the squared change of the score (before
    the logistic function) under swaps, plus a small pull to zero."""
    w, bias = np.zeros(len(names)), float(np.log(share / (1 - share)))
    m, v = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, ROUNDS + 1):
        scores = a.times(w)
        error = 1 / (1 + np.exp(-np.clip(scores + bias, -40, 40))) - y
        slope = a.back(error) / len(y) + SHRINK * w / len(y)
        if len(changed):
            shift = np.zeros(len(y))
            shift[changed] = (scores - b.times(w))[changed]
            slope += SWAP_PENALTY * 2 / len(changed) * (a.back(shift) - b.back(shift))
        slope = np.append(slope, error.mean())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        change = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        w, bias = w - change[:-1], bias - change[-1]
    used = np.abs(w) > 1e-3
    return ToxicityModel(names[used], w[used], bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of each whole text, 0 to 1; null texts count as empty ones."""

    @F.pandas_udf(T.DoubleType())
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = [np.zeros(0)]
            texts, held, size = [], [], 0
            for t in batch:
                held.append((t or "").encode())
                size += len(held[-1])
                if size > 1 << 21:
                    texts, held, size = [*texts, held], [], 0
            for part in [*texts, held]:
                if part:
                    features, doc = text_features(part)
                    hits = _Rows(doc, features, model.features, len(part))
                    cells = np.unique(hits.row * max(len(model.features), 1) + hits.column)
                    row, column = np.divmod(cells, max(len(model.features), 1))
                    z = np.bincount(row, weights=model.weights[column], minlength=len(part)) + model.bias
                    out.append(1 / (1 + np.exp(-np.clip(z, -40, 40))))
            yield pd.Series(np.concatenate(out))

    return run(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring, never for learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train_on_folder(spark: SparkSession, folder: str) -> ToxicityModel:
    """The model of a folder's labels, without the held-out quarter."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return train(spark.read.parquet(f"{folder}/documents.parquet"), labels)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a model learned from the same folder's labels."""
    model = train_on_folder(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
