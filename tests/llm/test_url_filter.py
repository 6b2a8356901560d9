"""URL rules against plain loops and SQL."""

import os

import duckdb
import numpy as np
import pytest

from fleetlens.llm import url_filter
from rows import spark_rows

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("EXAMPLE.net", "/en/", "block"), ("a.org", "", "block"), ("a.org", "/x", "allow"),
         ("b.a.org", "/", "block"), (None, "/", "block"), ("c.org", None, "block"), ("c.org", "/", "unknown"), ("bücher.org", "/é", "block"), ("net", "/", "block")]
URLS = [None, "", "no scheme.net/", "http://x.NET/a?b", "http://x.net", "https://m.example.net/en/1#t", "ftp://notexample.net/en/", "http://a.org", "http://b.a.org/xy",
        "http://c.org/", "http://bücher.org/étage", "x://y://z.net/", "http:///path", "http://a.org./x", "http://" + "s." * 300 + "net/" + "p" * 9000, "http://x.net/\nnext", "http://x.NET/a?b"]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    whole = rest.split("?")[0].split("#")[0]
    host, slash, path = whole.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [(len((h.lower() + p).encode()), len(h), v == "block", h.lower() + p, v) for h, p, v in RULES
            if h and p is not None and v != "unknown" and f".{host}".endswith(f".{h.lower()}") and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


@pytest.mark.parametrize("file_entries", [1000, 2])
def test_longest_rule_wins(spark, file_entries, monkeypatch):
    monkeypatch.setattr(url_filter.UrlFilter.__init__, "__defaults__", (file_entries,))
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(URLS)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [plain(url) for url in URLS]


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert [tuple(r) for r in url_filter.judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.net", "/", None, "allow")]
    assert url_filter.judge_urls(pages.limit(0), rules).collect() == []


def test_equal_digests_are_told_apart_by_text(monkeypatch, tmp_path):
    monkeypatch.setattr(url_filter, "_digests", lambda keys: np.array([len(k) for k in keys], np.uint64))
    (tmp_path / "entries").write_bytes(url_filter.pack_entries([(b"aa", 1), (b"bb", 2), (b"c", 1)]) + b"\n")
    found = url_filter.look_up([url_filter.DigestArray(str(tmp_path / "entries"))], [b"bb", b"cc", b"aa", b"c", b"dddd"])
    assert found.tolist() == [2, -1, 1, 1, -1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_equal_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    columns, got = spark_rows(url_filter.judge_pages(spark, path))
    pages = duckdb.connect()
    pages.execute(f"CREATE VIEW pages AS SELECT * FROM '{path}/pages.parquet'")
    assert got == sorted(pages.execute(f"SELECT {', '.join(columns)} FROM ({url_filter.JUDGE_PAGES_SQL})").fetchall(), key=repr)
