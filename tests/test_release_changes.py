"""Comparison of neighbouring releases, and which archives are opened at all."""

import hashlib
import io
import os
import random
import re
import warnings
import zipfile

import pytest
from pyspark.sql import functions as F

from fleetlens import audits
from fleetlens.functions import http, reuse
from fleetlens.operators import artifacts, release_changes, releases
from fleetlens.sources import tables


def archive(*members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z, warnings.catch_warnings():
        warnings.simplefilter("ignore")  # some archives repeat a name
        for name, data in members:
            z.writestr(name, data)
    return out.getvalue()


def path(tag, product="core", arch="64", site="a"):
    return f"/{site}/owner/{product}/releases/download/{tag}/{product}-linux-{arch}.zip"


def files_of(spark, contents):
    return spark.createDataFrame([(p, None, len(c), c) for p, c in contents.items()], tables.ARTIFACT_FILES)


def test_member_diff_between_neighbours(spark):
    contents = {
        path("v1.9.0"): archive(("bin", "1"), ("same", "s"), ("old", "o"), ("twice", "a"), ("twice", "b")),
        path("v1.10.0"): archive(("bin", "2"), ("same", "s"), ("new", "n"), ("twice", "b"), ("twice", "a")),
        path("1.10.0"): archive(("bin", "2"), ("same", "s")),  # the same version under another tag: first in text order
        path("nightly"): archive(("bin", "9")),  # no valid version: skipped
        path("v1.10.0", site="b"): archive(("bin", "8")),  # a later path of the same release
        path("v1.11.0"): archive(("bin", "2"), ("same", "s"), ("new", "n"), ("twice", "a")),
        path("v1.9.0", arch="32"): archive(("bin", "1")),
        "/a/owner/other/releases/download/v1.9.1/core-linux-64.zip": archive(("bin", "7"))}
    expanded = artifacts.expand_archives(files_of(spark, contents))
    rows = release_changes.release_member_diff(expanded, release_changes.release_steps(expanded.select("path"))).collect()
    assert sorted((r.from_tag, r.to_tag, r.member, r.change) for r in rows) == sorted([
        ("v1.9.0", "1.10.0", "bin", "changed"), ("v1.9.0", "1.10.0", "old", "removed"), ("v1.9.0", "1.10.0", "twice", "removed"),
        ("1.10.0", "v1.10.0", "new", "added"), ("1.10.0", "v1.10.0", "twice", "added"), ("v1.10.0", "v1.11.0", "twice", "changed")])


def plain_reuse(later, earlier, run):
    windows = {e[i:i + run] for e in earlier for i in range(len(e) - run + 1)}
    return sum(len({j for i in range(len(d) - run + 1) if d[i:i + run] in windows for j in range(i, i + run)}) for d in later)


@pytest.mark.parametrize("run", [1, 3, 8])
def test_reused_bytes_equal_a_plain_search(run):
    rng = random.Random(run)
    for _ in range(60):
        earlier, later = ([bytes(rng.choices(b"ab", k=rng.randint(0, 40))) for _ in range(rng.randint(0, 3))] for _ in range(2))
        assert reuse.reused_bytes(later, earlier, run) == plain_reuse(later, earlier, run)


def test_delta_savings(spark):
    rng = random.Random(5)
    body, other = rng.randbytes(5000), rng.randbytes(300)
    contents = {path("v1.0.0"): archive(("bin", body), ("tiny", "t")),
                path("v1.1.0"): archive(("moved", b"inserted" + body), ("fresh", other), ("d/", "")),
                path("v1.2.0"): archive(("moved", b"inserted" + body), ("fresh", other))}
    rows = release_changes.release_delta_savings(files_of(spark, contents), release_changes.release_steps(files_of(spark, contents).select("path"))).collect()
    assert sorted(tuple(r) for r in rows) == [("core", "64", "v1.0.0", "v1.1.0", 5308, 5000), ("core", "64", "v1.1.0", "v1.2.0", 5308, 5308)]


@pytest.mark.parametrize("at_once", [100, 1])
def test_only_verified_archives_are_opened(spark, at_once):
    contents = {path(f"v1.0.{i}"): archive(("bin", str(i))) for i in range(6)}
    digests = [(f"{p}.dgst", None, f"SHA2-256= {hashlib.sha256(c).hexdigest() if i % 2 else 'wrong'}\n") for i, (p, c) in enumerate(contents.items())]
    files = files_of(spark, contents)
    verification = artifacts.verify_checksums(files, spark.createDataFrame(digests, tables.ARTIFACT_DIGESTS))
    good = {p for i, p in enumerate(contents) if i % 2}
    assert {r.path for r in artifacts.verified_files(files, verification, at_once).select("path").collect()} == good
    assert {r.path for r in artifacts.verified_members(files, verification).collect()} == good


@pytest.mark.parametrize("body,tag", [
    ('{"tag_name":"v1"}', "v1"), (' {"a":[1],"tag_name":"v1"}\n', "v1"), ('{"tag_name":"v1"}]', None), ('{"tag_name":"v1"}] junk {', None), ('{"tag_name":"v1"},{"_end":"1"}]', None),
    ('{"tag_name":"v1"},{}', None), ('[{"tag_name":"v1"}]', None), ('{"tag_name":"v1"} x', None), ("", None), ('{"a":{"tag_name":"v1"}}', None), (None, None)])
def test_body_has_to_be_one_object(spark, body, tag):
    row = spark.createDataFrame([(body,)], "body string").select(http.top_level_string(F.col("body"), "tag_name").alias("tag")).first()
    assert row.tag == tag


HEADERS = "HTTP/1.1 200 OK\r\na: b\r\n\r\n"


@pytest.mark.parametrize("raw", [
    HEADERS + "{}", HEADERS + HEADERS + "{}\r\n\r\n", HEADERS, "HTTP/1.1 200 OK\r\n{}", HEADERS + "HTTP/ no end", "{}\r\n\r\n{}", "", None, " " + HEADERS,
    "HTTP/2 200\r\nlong: " + "é" * 20_000 + "\r\n\r\n{}", HEADERS + "é\r\n\r\nHTTP/"])
def test_body_follows_all_header_blocks(spark, raw):
    """Responses made up for the test."""
    row = spark.createDataFrame([(raw,)], "raw string").select(http.response_body(F.col("raw")).alias("body")).first()
    assert row.body == (None if raw is None else re.sub(http.HEADER_BLOCKS, "", raw))


def test_headers_are_split_off_once(spark):
    """The JSON step looks at the body several times, so it must not search the whole response each time."""
    captures = releases.classify_captures(spark.createDataFrame([], tables.API_RESPONSES).repartition(2))
    plan = captures._jdf.queryExecution().optimizedPlan().toString()
    step = next(line for line in plan.splitlines() if "from_json" in line)
    assert "_body#" in step and "raw#" not in step


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_savings_of_whole_tables(spark, data_root, folder):
    rows = audits.release_delta_savings(spark, os.path.join(data_root, folder)).collect()
    changed = {(r["product"], r.arch, r.to_tag) for r in audits.release_member_diff(spark, os.path.join(data_root, folder)).collect()}
    assert rows and changed <= {(r["product"], r.arch, r.to_tag) for r in rows}
    assert all(0 <= r.reused_bytes <= r.total_bytes for r in rows)


def test_repair_plan(spark):
    digest = lambda content: f"SHA2-256= {hashlib.sha256(content).hexdigest()}\n".encode()
    good, other, one, gone = (path("v1.0.0", site=s) for s in ("good", "other", "one", "gone"))
    files = {good: b"right", f"{good}.dgst": digest(b"right"), other: b"rotten", f"{other}.dgst": digest(b"right"), one: b"right",
             f"{gone}.dgst": digest(b"right"), path("v2.0.0"): b"", "/stray.zip": b"x", "/notes.txt.dgst": b"x"}
    audit = artifacts.folder_audit(artifacts.folder_listing(files_of(spark, files)))
    asset = "core/releases/download/v1.0.0/core-linux-64.zip"
    assert {r.path: tuple(r)[1:] for r in artifacts.repair_plan(audit).collect()} == {
        other: (asset, "mismatch", 1, False, good), one: (asset, "no_digest", 1, True, good), gone: (asset, "missing", 1, False, good),
        path("v2.0.0"): (asset.replace("v1", "v2"), "no_digest", 0, False, None)}
