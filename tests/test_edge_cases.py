"""Edge cases of the installer's rules, on literal rows built here."""

import datetime
import hashlib

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import artifacts, installs, releases
from fleetlens.sources import tables

T0 = datetime.datetime(2025, 1, 1)
HEAD = "HTTP/2 200 \r\ncontent-type: application/json\r\n\r\n"


def captures(spark, raws):
    rows = [(i, "p", T0 + datetime.timedelta(hours=i), T0 + datetime.timedelta(hours=i), raw)
            for i, raw in enumerate(raws)]
    return spark.createDataFrame(rows, tables.API_RESPONSES)


# Captured responses made up for the test, including broken ones.
RELEASE_CASES = [
    (HEAD + '{"id":1,"tag_name":"v5.1.0"}', "ok", "v5.1.0", 200),
    ("HTTP/1.1 299 OK\r\n\r\n{\n  \"tag_name\": \"5.1.0\",\n  \"name\": \"x\"\n}", "ok", "v5.1.0", 299),
    ("HTTP/2 403 \r\n\r\n{\"message\":\"rate limited\"}", "http_error", None, 403),
    ("HTTP/1.1 301 Moved\r\nlocation: x\r\n\r\n" + HEAD + '{"tag_name":"v5.1.0"}', "http_error", None, 301),
    ("HTTP/1.1 200 Connection established\r\n\r\nHTTP/2 403 \r\n\r\n", "no_tag", None, 200),
    (HEAD + "{}", "no_tag", None, 200),
    ("", "http_error", None, None),
    (None, "http_error", None, None),
    (HEAD + '{"tag_name":null}', "no_tag", None, 200),
    (HEAD + '{"tag_name":""}', "no_tag", None, 200),
    (HEAD + '{"assets":[{"tag_name":"v9.9.9"}]}', "no_tag", None, 200),
    (HEAD + "<html>busy</html>", "no_tag", None, 200),
    (HEAD + '{"tag_name":"vv5.1.0"}', "ok", "vv5.1.0", 200),
    (HEAD + '{"tag_name":"V5.1.0"}', "ok", "vV5.1.0", 200),
    (HEAD + '{"tag_name":" 5.1.0"}', "ok", "v 5.1.0", 200),
    (HEAD + '{"tag_name":"v5.1.0-rc.2"}', "ok", "v5.1.0-rc.2", 200),
    ("HTTP/2 2000 \r\n\r\n{\"tag_name\":\"v1.0.0\"}", "http_error", None, None),
    ("HTTP/2 304 \r\n\r\n", "http_error", None, 304),
    # header blocks longer than the prefix the parser searches first
    ("HTTP/1.1 200 Connection established\r\nx-pad: " + "a" * 20000 + "\r\n\r\n" + HEAD + '{"tag_name":"v1.2.3"}',
     "ok", "v1.2.3", 200),
    ("HTTP/1.1 200 OK\r\n\r\nHTTP/2 200 \r\nx-pad: " + "b" * 20000 + "\r\n\r\n{\"tag_name\":\"v2.0.0\"}",
     "ok", "v2.0.0", 200),
    (HEAD + '{"notes":"' + "n\u00e9 " * 10000 + '","tag_name":"v3.0.0"}', "ok", "v3.0.0", 200),
    ("HTTP/2 200 \r\nx-pad: " + "c" * 20000, "no_tag", None, 200),
    # bodies that are not exactly one JSON object
    (HEAD + '{"tag_name":"v1.0.0"} trailing', "no_tag", None, 200),
    (HEAD + '{"tag_name":"v1.0.0"}\n{"tag_name":"v2.0.0"}', "no_tag", None, 200),
    (HEAD + '{"tag_name":"v1.0.0"},{"tag_name":"v2.0.0"}', "no_tag", None, 200),
    (HEAD + "{'tag_name':'v1.0.0'}", "no_tag", None, 200),
]


def test_release_rules(spark):
    got = releases.extract_releases(captures(spark, [c[0] for c in RELEASE_CASES])).orderBy("response_id").collect()
    assert [(r.outcome, r.release_version, r.http_status) for r in got] == [c[1:] for c in RELEASE_CASES]


def test_latest_is_most_recent_not_highest(spark):
    raws = [HEAD + '{"tag_name":"v5.9.0"}', HEAD + '{"tag_name":"v5.10.0"}', HEAD + '{"tag_name":"v5.2.0"}',
            "HTTP/2 500 \r\n\r\n"]
    latest = releases.latest_releases(releases.classify_captures(captures(spark, raws))).collect()
    assert [(r.product, r.release_version, r.response_id) for r in latest] == [("p", "v5.2.0", 2)]


def install_rows(spark, cases):
    rows = [(i, i, "p", T0, T0, banner, pin, force, True, True, False, None)
            for i, (banner, _, pin, force, _) in enumerate(cases)]
    return spark.createDataFrame(rows, tables.INSTALL_REPORTS)


# (banner, latest release, pin, force, expected action)
AUDIT_CASES = [
    ("tool 4.45.2 (build)", "v5.1.0", None, False, "upgrade"),
    ("tool 5.9.0 (build)", "v5.10.0", None, False, "upgrade"),
    ("tool v5.1.0 (build)", "v5.1.1", None, False, "upgrade"),
    ("tool 5.1.0 (build)", "v5.1.0", None, False, "keep"),
    ("tool 6.0.0 (build)", "v5.9.9", None, False, "keep"),
    ("tool 5.1.0-beta (build)", "v5.1.0", None, False, "keep"),
    (None, "v5.1.0", None, False, "install"),
    ("tool 5.1.0 (build)", "v5.1.0", "4.18.0", False, "pinned"),
    ("tool 6.0.0 (build)", "v5.1.0", None, True, "forced"),
    ("tool 5.1.0 (build)", None, None, True, "no_release"),
    ("tool 5.1.0 (build)", "v5.1", None, False, "invalid_version"),
    ("tool 5.9.0 (build)", "v5.010.0", None, False, "invalid_version"),
    ("tool 5.1.0 (build)", "v5.1.0-rc.2", None, False, "keep"),
    (None, "v0.0.0", None, False, "install"),
    ("tool 5.1.0 (build)", "v5.1.0", " ", False, "pinned"),
    ("tool 5.1.0 (build)", "v5.1.0", "", False, "keep"),
    ("error: no such file", "v5.1.0", None, False, "invalid_version"),
    ("\t Tool 5.1.0 (x)\r\nline two", "v5.2.0", None, False, "upgrade"),
    ("Tool 5.1.0\r\n", "v5.2.0", None, False, "invalid_version"),
    ("tool 5.1.0 (build)", "v5.1.0", None, None, "keep"),
]


def test_audit_actions(spark):
    reports = install_rows(spark, AUDIT_CASES)
    per_host = [(i, latest) for i, (_, latest, _, _, _) in enumerate(AUDIT_CASES)]
    results = []
    for host, latest in per_host:
        rel = spark.createDataFrame([("p", latest, T0, 1)] if latest else [],
                                    "product string, release_version string, fetched_at timestamp, response_id bigint")
        got = installs.audit_versions(reports.filter(F.col("host_id") == host), rel).collect()
        results.append(got[0].action)
    assert results == [c[4] for c in AUDIT_CASES]


def test_audit_targets(spark):
    cases = [("tool 5.1.0 (build)", "v5.1.0", "4.18.0", False, "pinned"),
             ("tool 5.1.0 (build)", "v5.1.0", "v4.18.0", False, "pinned"),
             ("tool 5.1.0 (build)", "v5.2.0", None, False, "upgrade"),
             ("tool 5.2.0 (build)", "v5.2.0", None, False, "keep")]
    rel = spark.createDataFrame([("p", "v5.2.0", T0, 1)],
                                "product string, release_version string, fetched_at timestamp, response_id bigint")
    got = installs.audit_versions(install_rows(spark, cases), rel).orderBy("host_id").collect()
    assert [r.target_version for r in got] == ["v4.18.0", "v4.18.0", "v5.2.0", None]
    assert [r.current_version for r in got] == ["v5.1.0", "v5.1.0", "v5.1.0", "v5.2.0"]


def host_rows(spark, cases):
    rows = [(i, i, T0, T0, "h", os_, machine, features, True, in_container, systemctl, systemd, managers, [])
            for i, (os_, machine, features, in_container, systemctl, systemd, managers, _) in enumerate(cases)]
    return spark.createDataFrame(rows, tables.HOST_REPORTS)


# (os, machine, cpu features, in container, has systemctl, systemd init, managers, expected)
PLATFORM_CASES = [
    ("Linux", "armv7l", "half vfp edsp", False, False, True, ["apt"], ("arm32-v7a", "apt", "ok")),
    ("Linux", "armv7l", "half vfpv3", False, False, True, ["apt"], ("arm32-v5", "apt", "ok")),
    ("Linux", "armv7l", None, False, False, True, ["apt"], ("arm32-v5", "apt", "ok")),
    ("Linux", "armv6l", "vfp", False, False, True, ["apt"], ("arm32-v6", "apt", "ok")),
    ("Linux", "x86_64", "sse vfp", False, False, True, ["yum", "dnf"], ("64", "dnf", "ok")),
    ("Linux", "x86_64", "", False, False, True, ["apk"], (None, None, "no_package_manager")),
    ("Linux", "x86_64", "", False, False, True, None, (None, None, "no_package_manager")),
    ("Linux", "x86_64", "", False, False, True, ["APT"], (None, None, "no_package_manager")),
    ("Linux", "x86_64", "", True, False, False, ["apt"], (None, None, "no_systemd")),
    ("Linux", "x86_64", "", True, True, False, ["apt"], ("64", "apt", "ok")),
    ("Linux", "x86_64", "", None, None, None, ["apt"], (None, None, "no_systemd")),
    ("Darwin", "sparc64", "", False, False, True, ["apt"], (None, None, "unsupported_os")),
    ("linux", "x86_64", "", False, False, True, ["apt"], (None, None, "unsupported_os")),
    (None, "x86_64", "", False, False, True, ["apt"], (None, None, "unsupported_os")),
    ("Linux", "X86_64", "", False, False, True, ["apt"], (None, None, "unsupported_arch")),
    ("Linux", "x86_64 ", "", False, False, True, ["apt"], (None, None, "unsupported_arch")),
    ("Linux", "s390x", "", False, False, True, ["pacman", "zypper"], ("s390x", "zypper", "ok")),
    ("Linux", "mipsle", "", False, False, True, ["pacman"], ("mips32le", "pacman", "ok")),
]


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_digest_rules(spark):
    content = b"abc"
    h = sha(content)
    assert h == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    bodies = {
        "ok-plain": f"SHA256= {h}",
        "ok-listed": f"MD5= 0\nSHA2-256= {h}\n",
        "crlf": f"SHA256= {h}\r\n",
        "no-space": f"SHA256={h}\n",
        "upper": f"SHA2-256= {h.upper()}\n",
        "md5-only": "MD5= 0\n",
        "two": f"SHA2-256= {h}\nSHA3-256= 00\n",
        "not-found": "Not Found\n\n",
        "other": f"SHA2-256= {sha(b'abcx')}\n",
    }
    expected = {"ok-plain": "ok", "ok-listed": "ok", "crlf": "mismatch", "no-space": "mismatch",
                "upper": "mismatch", "md5-only": "mismatch", "two": "mismatch", "not-found": "unverifiable",
                "other": "mismatch", "missing": "no_digest"}
    files = spark.createDataFrame([(f"d/{k}.zip", T0, 3, bytearray(content)) for k in expected],
                                  tables.ARTIFACT_FILES)
    digests = spark.createDataFrame([(f"d/{k}.zip.dgst", T0, body) for k, body in bodies.items()],
                                    tables.ARTIFACT_DIGESTS)
    got = {r.path[2:-4]: r for r in artifacts.verify_checksums(files, digests).collect()}
    assert {k: r.outcome for k, r in got.items()} == expected
    assert got["not-found"].expected_sha256 is None and got["missing"].expected_sha256 is None
    assert got["two"].expected_sha256 == f"{h}\n00"
    assert got["no-space"].expected_sha256 == ""
    assert got["crlf"].expected_sha256 == f"{h}\r"


def test_digest_without_suffix_is_not_a_digest(spark):
    files = spark.createDataFrame([("d/a.zip", T0, 3, bytearray(b"abc"))], tables.ARTIFACT_FILES)
    digests = spark.createDataFrame([("d/a.zip", T0, f"SHA256= {sha(b'abc')}")], tables.ARTIFACT_DIGESTS)
    assert artifacts.verify_checksums(files, digests).collect()[0].outcome == "no_digest"


def test_reconciliation_reports_orphans(spark):
    files = spark.createDataFrame([("d/a.zip", T0, 3, bytearray(b"abc"))], tables.ARTIFACT_FILES)
    digests = spark.createDataFrame([("d/b.zip.dgst", T0, "Not Found")], tables.ARTIFACT_DIGESTS)
    got = sorted(tuple(r) for r in artifacts.digest_reconciliation(files, digests).collect())
    assert got == [("d/a.zip", True, False, "no_digest"), ("d/b.zip", False, True, "orphan_digest")]
