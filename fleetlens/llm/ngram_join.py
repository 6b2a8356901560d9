"""Link documents whose word n-gram sets are nearly equal (Jaccard join).

1. Documents with equal n-gram sets are linked anyway; one of them stands for all.
2. Each remaining document gets a sketch of min-hashes.  Two documents agree on one
   with a chance equal to their similarity.  Documents that agree on two
   neighbouring ones compare sketches, and those that agree on enough of them
   form a group.  There are so many min-hashes that a pair at the threshold is
   overlooked with a chance of at most ``MISSED`` in either step, and more similar
   pairs still less often.  Groups don't overlap, so each text travels to one.
3. Within a group an exact search answers, for each document, which others reach
   the required overlap (DivideSkip): the long inverted lists are set aside, the
   short ones merged with a heap, and what may still qualify is probed in the
   long lists by binary search.

No task holds a whole hot group.  A large one is cut into blocks that are searched
alone, with a few members of the group in all of them, so its copies end up in
one class.  What then lies outside the group's largest class is searched against
all blocks.  Two members of the largest class are linked already, so no link
between classes is left out, and a group of n copies takes time in proportion to
n.  Only a large group of documents that differ takes more.
"""

from __future__ import annotations

import hashlib
import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, groupby
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.words import Words, counts_of, gram_hashes, mix, pieces, split_words, window_starts
from fleetlens.session import run_folder

SHINGLE = 4
#: Similarity in hundredths: 100 * intersection >= PERCENT * union.
PERCENT = 85
#: Chance that a pair at the threshold gets no common key, or too few common min-hashes.
MISSED = 1e-9
#: Documents per block of a group, and how many of them, about, stand in all its blocks.
BLOCK, SHARED = 2000, 20
#: A document counts as one more for so many shingles, so very long ones get smaller blocks.
LONG = 1000
#: Documents with a common key whose sketches are compared with each other; more form a group at once.
COMPARED = 4096
#: Bits of the map that tells which documents are sent to a group; 4 MB, however many documents there are.
MAP_BITS = 1 << 25


def sketch_size(percent: int) -> tuple[int, int]:
    """How many pairs of min-hashes a document gets, and on how many single
    min-hashes two documents of a group must agree."""
    share = percent / 100
    keys = ceil(log(MISSED) / log(1 - share ** 2)) if share < 1 else 1
    chances = accumulate(comb(2 * keys, n) * share ** n * (1 - share) ** (2 * keys - n) for n in range(2 * keys + 1))
    return keys, max(2, next(n for n, chance in enumerate(chances) if chance > MISSED))


def _shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and where each text's begin.  A
    text of fewer than ``size`` words has one, its whole word sequence."""
    at = window_starts(words.first, size)
    grams = gram_hashes(words.hashes, size)[at]
    doc = np.repeat(np.arange(len(words.first) - 1), counts_of(words.first, size))
    length = np.diff(words.first)
    short = np.flatnonzero((length > 0) & (length < size))
    if len(short):
        whole = [gram_hashes(words.hashes[words.first[i]:words.first[i + 1]], int(length[i])) ^ np.uint64(length[i]) for i in short.tolist()]
        grams, doc = np.concatenate([grams, *whole]), np.concatenate([doc, short])
        order = np.argsort(doc, kind="stable")
        grams, doc = grams[order], doc[order]
    bounds = np.searchsorted(doc, np.arange(len(words.first))).tolist()
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
    grams, doc = grams[new], doc[new]
    return grams, np.searchsorted(doc, np.arange(len(words.first)))


def _signatures(size: int, n_keys: int):
    salts = mix(np.arange(1, 2 * n_keys + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in pieces(batches):
            grams, first = _shingle_sets(split_words(texts, lower=True), size)
            n = np.diff(first)
            full = np.flatnonzero(n)
            least = np.zeros((len(texts), len(salts)), np.uint64)
            if len(full):
                for k, salt in enumerate(salts):
                    least[full, k] = np.minimum.reduceat(grams * salt, first[:-1][full])
            least = mix(least)
            keys = mix(least[:, ::2] + (least[:, 1::2] >> np.uint64(1)) + np.arange(n_keys, dtype=np.uint64)).view(np.int64)
            data = grams.tobytes()
            digests = [hashlib.blake2b(data[8 * a:8 * b], digest_size=16).digest() if b > a else None
                       for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
            yield pa.record_batch({"id": rows.column("id"), "n": pa.array(n, pa.int64()), "digest": pa.array(digests, pa.binary()),
                                   "keys": pa.array(list(keys), pa.list_(pa.int64())),
                                   "sketch": pa.array([row.tobytes() for row in least.astype(np.uint16)], pa.binary())})
    return run


def alike(ids: list[int], sketches: list[bytes], least: int) -> list[tuple[int, int]]:
    """Pairs that connect all documents whose sketches agree in ``least`` places: a forest."""
    values = np.frombuffer(b"".join(sketches), np.uint16).reshape(len(ids), -1)
    label, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        others = np.flatnonzero(label[i + 1:] != label[i]) + i + 1
        for j in others[np.count_nonzero(values[others] == values[i], axis=1) >= least].tolist():
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                links.append((ids[i], ids[j]))
    return links


def _compare_sketches(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key."""
        held: int | None = None
        ids: list[int] = []
        sketches: list[bytes] = []
        for batch in batches:
            links = []
            for key, i, sketch in zip(*(batch.column(c).to_pylist() for c in ("key", "id", "sketch")), strict=True):
                if key != held:
                    links += alike(ids, sketches, least) if ids else []
                    held, ids, sketches = key, [], []
                ids.append(i)
                sketches.append(sketch)
            yield pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
        links = alike(ids, sketches, least) if ids else []
        yield pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return run


def _linked_within(ids: list[int], texts: list[bytes], known: list[int], size: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect the similar documents of one group, or of two blocks
    of one: a forest, not all pairs.  Documents of one ``known`` class count as
    linked."""
    grams, first = _shingle_sets(split_words(texts, lower=True), size)
    order = np.argsort(np.diff(first), kind="stable").tolist()
    sets = [grams[first[i]:first[i + 1]] for i in order]
    sizes = [len(s) for s in sets]
    token = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_token = np.lexsort((owner, token))
    lists_at = np.flatnonzero(np.diff(token[by_token], prepend=~token[by_token[:1]]))
    bounds = np.append(lists_at, len(token)).tolist()
    member = owner[by_token].tolist()
    which = np.empty(len(token), np.int64)
    which[by_token] = np.repeat(np.arange(len(lists_at)), np.diff(bounds))
    classes: dict[int, int] = {}
    root = [classes.setdefault(known[i], place) for place, i in enumerate(order)]

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links, left, begin = [], len(classes) - 1, 0
    for x, n in enumerate(sizes):
        own = which[begin:begin + n].tolist()
        begin += n
        if not n or not left:
            continue
        # Each pair is searched from its smaller set x.  |x & y| >= percent / (100 + percent) * (|x| + |y|), and |y| >= |x|.
        least = -(-2 * percent * n // (100 + percent))
        own.sort(key=lambda t: bounds[t + 1] - bounds[t])
        short, long = own[:n - least + 1], own[n - least + 1:]
        merged = heapq.merge(*(member[bisect_left(member, x + 1, bounds[t], bounds[t + 1]):bounds[t + 1]] for t in short if bounds[t + 1] - bounds[t] > 1))
        mine = find(x)
        for y, hits in groupby(merged):
            if (other := find(y)) == mine:
                continue
            need = -(-percent * (n + sizes[y]) // (100 + percent))
            if need > n:
                continue
            overlap = sum(1 for _ in hits)
            for done, t in enumerate(long):
                if overlap + len(long) - done < need:
                    break
                at = bisect_left(member, y, bounds[t], bounds[t + 1])
                overlap += at < bounds[t + 1] and member[at] == y
            if overlap >= need:
                root[other] = mine
                links.append((ids[order[x]], ids[order[y]]))
                left -= 1
    return links


def _search(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group and part."""
        held: tuple | None = None
        ids: list[int] = []
        texts: list[bytes] = []
        known: list[int] = []

        def found() -> pa.RecordBatch:
            links = _linked_within(ids, texts, known, size, percent) if len(ids) > 1 else []
            return pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("group", "part", "id", "known")]
            for group, part, i, known_class, text in zip(*columns, batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                if (group, part) != held:
                    yield found()
                    held, ids, texts, known = (group, part), [], [], []
                ids.append(i)
                texts.append(text)
                known.append(known_class)
        yield found()
    return run


def _likely_members(keyed: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose id is in ``members``, and a few others.  Only a bitmap of the
    hashed ids is sent to the texts, so those of documents in no group are never shuffled."""
    bit = F.pmod(F.xxhash64("id"), F.lit(MAP_BITS)) + 1
    place, at = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    bits = members.groupBy(place.alias("place")).agg(F.bitmap_construct_agg(at).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return keyed.withColumn("place", place).join(F.broadcast(bits), "place").filter(F.getbit(byte, at % 8) == 1).select(keyed.columns)


def _links(keyed: DataFrame, places: DataFrame, size: int, percent: int) -> DataFrame:
    """Search each part of each group.  ``places`` has ``id``, ``known``, ``group`` and ``parts``."""
    members = (places.select("id", "known", "group", F.explode("parts").alias("part"))
               .groupBy("id", "known").agg(F.collect_set(F.struct("group", "part")).alias("places")))
    sent = _likely_members(keyed, places).join(members, "id").select("id", "known", "text", F.explode("places").alias("p")).select("p.group", "p.part", "id", "known", "text")
    return sent.repartition("group", "part").sortWithinPartitions("group", "part", "id").mapInArrow(_search(size, percent), "a long, b long")


def _within_blocks(grouped: DataFrame) -> DataFrame:
    """Each member's block, and all blocks for the few shared members."""
    blocks, place = F.ceil(F.col("members") / BLOCK), F.xxhash64("id", "group")
    shared = F.pmod(F.xxhash64("group", "id"), F.ceil(F.col("members") / SHARED)) == 0
    return grouped.select("id", F.col("id").alias("known"), "group",
                          F.when(shared, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(F.pmod(place, blocks))).alias("parts"))


def _across_blocks(large: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of blocks for large groups that hold several classes.  The blocks of
    the largest class come last and are not paired with each other."""
    placed = large.join(classes, large.id == classes.vertex, "left").select("id", "group", "weight", F.coalesce("component", "id").alias("known"))
    per_group = (placed.groupBy("group", "known").agg(F.sum("weight").alias("n"))
                 .groupBy("group").agg(F.max(F.struct("n", "known")).alias("largest"), F.sum("n").alias("members"))
                 .filter("largest.n < members")
                 .select("group", F.col("largest.known").alias("largest"), F.ceil((F.col("members") - F.col("largest.n")) / BLOCK).alias("others"),
                         F.ceil(F.col("largest.n") / BLOCK).alias("blocks")))
    place, inside = F.xxhash64("id", "group"), F.col("known") == F.col("largest")
    every = F.col("others") + F.col("blocks")
    own = F.when(inside, F.col("others") + F.pmod(place, "blocks")).otherwise(F.pmod(place, "others"))
    partners = F.sequence(F.lit(0).cast("long"), F.when(inside, F.col("others")).otherwise(every) - 1)
    return (placed.join(per_group, "group").withColumn("own", own)
            .select("id", "known", "group", F.transform(F.filter(partners, lambda o: o != F.col("own")),
                                                        lambda o: F.least("own", o) * every + F.greatest("own", o)).alias("parts")))


def _groups(spark: SparkSession, sets: DataFrame, least: int) -> DataFrame:
    """Documents that may have links: ``id``, ``group``, ``weight`` and the ``members`` of
    the group, by weight.  No two groups share a document."""
    keys = sets.select("id", F.explode("keys").alias("key"))
    # Keys with the same documents need only one comparison.
    shared = (keys.groupBy("key").agg(F.count("*").alias("held"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"), F.min("id").alias("first"))
              .filter("held > 1").groupBy("held", "who").agg(F.min(F.struct("key", "first")).alias("k")).select("held", "k.key", "k.first"))
    path = run_folder(spark, "shingle_keys")
    keys.join(shared, "key").write.parquet(path)
    keys = spark.read.parquet(path)
    compared = (keys.filter(F.col("held") <= COMPARED).join(sets.select("id", "sketch"), "id").select("key", "id", "sketch")
                .repartition("key").sortWithinPartitions("key", "id").mapInArrow(_compare_sketches(least), "a long, b long"))
    common = keys.filter(F.col("held") > COMPARED).select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(spark, compared.union(common))
    weights = sets.groupBy("id").agg(F.sum(1 + F.floor(F.col("n") / LONG)).alias("weight"))
    placed = groups.select(F.col("vertex").alias("id"), F.col("component").alias("group")).join(weights, "id")
    path = run_folder(spark, "shingle_groups")
    placed.join(placed.groupBy("group").agg(F.sum("weight").alias("members")), "group").write.parquet(path)
    return spark.read.parquet(path)


def ngram_classes(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_shingles`` and ``component_id``,
    the smallest id that it reaches over links.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  Two documents are linked if ``100 * intersection >= percent * union``
    of their sets of distinct ``size``-word shingles.  A shorter text has its
    whole word sequence as one shingle.  Null and empty texts have none and are
    linked with nothing.  Ids must be whole numbers; rows of one id count as one
    document for the links, and rows with a null id keep a null class."""
    keyed = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    n_keys, least = sketch_size(percent)
    path = run_folder(spark, "shingle_signatures")
    keyed.mapInArrow(_signatures(size, n_keys), "id long, n long, digest binary, keys array<long>, sketch binary").write.parquet(path)
    signed = spark.read.parquet(path)
    filled = signed.filter("n > 0 and id is not null")

    # One document of each set, and the edges from the others to it.
    first = filled.groupBy("digest").agg(F.min("id").alias("b"), F.count("*").alias("copies"))
    equal = filled.join(first.filter("copies > 1"), "digest").select(F.col("id").alias("a"), "b")
    path = run_folder(spark, "shingle_sets")
    filled.join(first, (filled.digest == first.digest) & (filled.id == first.b)).select("id", "n", "keys", "sketch").write.parquet(path)
    grouped = _groups(spark, spark.read.parquet(path), least)

    classes = connected_components(spark, _links(keyed, _within_blocks(grouped), size, percent).union(equal))
    large = grouped.filter(F.col("members") > BLOCK)
    if not large.isEmpty():
        across = _links(keyed, _across_blocks(large, classes), size, percent)
        classes = connected_components(spark, across.union(classes))
    return (signed.join(classes, signed.id == classes.vertex, "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each class of near copies: the
    one with the smallest id.  Rows with a null id or an empty text stay, but of
    rows that agree in both id and text only one does."""
    classes = ngram_classes(spark, docs, id_col, text_col, size, percent)
    copies = classes.filter("id <> component_id").select(F.col("id").alias(id_col)).distinct()
    kept = docs.join(copies, id_col, "left_anti").select(docs.columns)
    repeated = classes.groupBy(F.col("id").alias("repeated_id")).agg(F.count("*").alias("n")).filter("n > 1").select("repeated_id")
    if repeated.isEmpty():
        return kept
    same = kept[id_col].cast("long").eqNullSafe(repeated["repeated_id"])
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col]))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of 4-word shingles and its class at 85 %."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return ngram_classes(spark, docs).withColumnRenamed("id", "doc_id")
