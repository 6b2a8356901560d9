"""Judge URLs by lists of rules for hosts and paths.

All rules lie in flat files: their 64-bit xxhash digests in ascending order, and
the rules themselves as text.  Each executor fetches the files once and maps them
into memory, so its Python workers share them and a long list costs little of it.
A batch of URLs is looked up by binary search, all at once, and a found rule
counts only if its text is equal too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.session import run_folder

ALLOW, BLOCK = "allow", "block"
#: Entries of one file at most, on average.
FILE_ENTRIES = 4_000_000
# What an entry says.  A host with rules for paths only has an entry of its own
# too, so that paths are looked up for listed hosts alone.
_VERDICTS = [None, ALLOW, BLOCK]

#: The rules of ``judge_pages``: host, path, verdict.
RULES = [("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW)]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case;
    empty for null and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _digests(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))


def pack_entries(entries: list[tuple[bytes, int]], file: int = 0, files: int = 1) -> bytes:
    """One file: its number, the number of files and of entries; digests, ends of the texts, and
    verdicts, as 64-bit numbers; then the texts."""
    digests = _digests([key for key, _ in entries])
    order = np.argsort(digests, kind="stable")
    texts = [entries[i][0] for i in order]
    parts = [np.array([file, files, len(entries)]), digests[order], np.cumsum([len(t) for t in texts], dtype=np.int64), np.array([entries[i][1] for i in order], np.int64)]
    return b"".join([*(p.tobytes() for p in parts), *texts])


class DigestArray:
    """One file of entries, mapped into memory."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.uint8, "r")
        self.file, self.files, n = data[:24].view(np.int64).tolist()
        self.digests, self.ends, self.values = data[24:24 + 8 * n].view(np.uint64), data[24 + 8 * n:24 + 16 * n].view(np.int64), data[24 + 16 * n:24 + 24 * n].view(np.int64)
        self.texts = data[24 + 24 * n:]

    def text(self, i: int) -> bytes:
        return self.texts[self.ends[i - 1] if i else 0:self.ends[i]].tobytes()

    def find(self, keys: list[bytes], digests: np.ndarray) -> np.ndarray:
        """The verdict number of each key, -1 for keys that are not listed."""
        out = np.full(len(keys), -1)
        mine = np.flatnonzero(digests % np.uint64(self.files) == self.file)
        begin, end = (np.searchsorted(self.digests, digests[mine], side) for side in ("left", "right"))
        for hit in np.flatnonzero(begin < end):
            key = keys[mine[hit]]  # texts of one digest may differ
            for i in range(begin[hit], end[hit]):
                if self.text(i) == key:
                    out[mine[hit]] = self.values[i]
        return out


@lru_cache(maxsize=8)
def _mapped(name: str) -> DigestArray:
    """One mapping per Python worker and file."""
    return DigestArray(SparkFiles.get(name))


def look_up(arrays: list[DigestArray], keys: list[bytes]) -> np.ndarray:
    """The verdict number of each key in all files, -1 for keys that are not listed."""
    digests = _digests(keys)
    return np.max([np.full(len(keys), -1), *(a.find(keys, digests) for a in arrays)], axis=0)


def longest_rules(arrays: list[DigestArray], lengths: list[int], hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str | None]]:
    """The longest rule that fits each URL, and its verdict.  ``lengths`` are those that the paths of rules have."""
    rows, owners = [], []
    for row, host in enumerate(hosts):
        name = host.encode()
        while True:
            rows.append(row)
            owners.append(name)
            if b"." not in name:
                break
            name = name.split(b".", 1)[1]
    listed = np.flatnonzero(look_up(arrays, owners) >= 0)
    whole = {row: paths[row].encode() for row in {rows[i] for i in listed}}
    tried = [(rows[i], owners[i], owners[i] + whole[rows[i]][:n]) for i in listed for n in lengths if n <= len(whole[rows[i]])]
    best: dict[int, tuple] = {}
    for (row, owner, rule), value in zip(tried, look_up(arrays, [rule for _, _, rule in tried]).tolist(), strict=True):
        if value > 0:
            best[row] = max(best.get(row, (0,)), (len(rule), len(owner), rule, value))
    found = [best.get(row) for row in range(len(hosts))]
    return [f and f[2].decode() for f in found], [f and _VERDICTS[f[3]] for f in found]


class UrlFilter:
    """Rules in files that every executor gets.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` ('allow' or 'block').  A rule fits its
    host and all subdomains if the URL's path starts with the rule's path, byte by byte; an empty path
    fits all.  The longest rule (host and path together, then host) wins, and of equal rules with
    different verdicts the blocking one.  Rows with a null or another verdict are no rules."""

    def __init__(self, spark: SparkSession, rules: DataFrame, file_entries: int = FILE_ENTRIES) -> None:
        number = F.when(F.col("verdict") == ALLOW, 1).when(F.col("verdict") == BLOCK, 2)
        usable = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", number.alias("value")).dropna()
        entries = (usable.select(F.concat("host", "path").alias("key"), "value").union(usable.select("host", F.lit(0)))
                   .groupBy("key").agg(F.max("value").alias("value")))
        self.lengths = sorted(row[0] for row in usable.select(F.octet_length("path")).distinct().collect())
        files = -(-entries.count() // file_entries)
        self.names: list[str] = []
        if not files:
            return

        def number_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                file = _digests(batch["key"].cast(pa.binary()).to_pylist()) % np.uint64(files)
                yield pa.record_batch({"file": pa.array(file.astype(np.int32)), "key": batch["key"], "value": batch["value"]})

        def pack(table: pa.Table) -> pa.Table:
            content = pack_entries(list(zip(table["key"].cast(pa.binary()).to_pylist(), table["value"].to_pylist(), strict=True)), table["file"][0].as_py(), files)
            return pa.table({"content": pa.array([content], pa.binary())})

        path = run_folder(spark, "url_filter")
        packed = entries.mapInArrow(number_files, "file int, key string, value int").groupBy("file").applyInArrow(pack, "content binary")
        # The text writer stores the bytes as they are; one row makes one file.
        packed.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)
        # A task without rows may leave an empty file.
        for row in spark.read.format("binaryFile").load(path).filter("length > 0").select("path").collect():
            spark.sparkContext.addFile(row.path)
            self.names.append(row.path.rsplit("/", 1)[1])

    def judge(self, host: Column, path: Column) -> Column:
        """``rule`` and ``verdict`` of the longest rule that fits; null without one."""
        names, lengths = self.names, self.lengths

        @F.pandas_udf(T.StructType().add("rule", T.StringType()).add("verdict", T.StringType()))
        def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            for hosts, paths in batches:
                rule, verdict = longest_rules([_mapped(n) for n in names], lengths, hosts.fillna("").tolist(), paths.fillna("").tolist())
                yield pd.DataFrame({"rule": pd.Series(rule, dtype=object), "verdict": pd.Series(verdict, dtype=object)})

        return run(host, path)


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row's ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.  URLs that no rule fits are allowed; null
    ones and ones without ``://`` have an empty host and path."""
    found = UrlFilter(pages.sparkSession, rules).judge(F.col("host"), F.col("path"))
    return (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).withColumn("r", found)
            .select("page_id", "host", "path", "r.rule", F.coalesce("r.verdict", F.lit(ALLOW)).alias("verdict")))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URLs of all pages by ``RULES``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), spark.createDataFrame(RULES, "host string, path string, verdict string"))


# DuckDB SQL over ``pages``, stating what ``judge_pages`` returns.
JUDGE_PAGES_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
urls AS (SELECT row_number() OVER () AS n, page_id,
                coalesce(translate(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
                coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 2), '') AS path FROM pages),
fits AS (SELECT u.*, r.host || r.path AS rule, r.verdict,
                row_number() OVER (PARTITION BY u.n ORDER BY length(r.host || r.path) DESC, length(r.host) DESC) AS place
         FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path))
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM fits WHERE place = 1"""
