"""Archive expansion against archives built here with Python's zipfile,
including damaged ones; results are checked against the bytes zipped."""

import datetime
import hashlib
import io
import zipfile
from hypothesis import strategies as st
from fleetlens.operators import artifacts
from fleetlens.sources import tables

T0 = datetime.datetime(2025, 1, 1)


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression) as z:
        for name, data in members:
            if name.endswith("/"):
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data)
    return buf.getvalue()


def bad_crc_in_last(members):
    """A stored (uncompressed) archive whose last member's bytes are altered
    after the CRC was written -- deliberately damaged, made up for the test."""
    data = bytearray(make_zip(members, zipfile.ZIP_STORED))
    last = members[-1][1]
    pos = bytes(data).rfind(last)
    data[pos] ^= 0xFF
    return bytes(data)


def files_df(spark, named):
    return spark.createDataFrame([(p, T0, len(c), bytearray(c)) for p, c in named], tables.ARTIFACT_FILES)


def sha(b):
    return hashlib.sha256(b).hexdigest()


def test_verified_members_only_for_ok(spark):
    z = make_zip([("p", b"bin")])
    files = files_df(spark, [("a.zip", z), ("b.zip", z)])
    digests = spark.createDataFrame([("a.zip.dgst", T0, f"SHA2-256= {sha(z)}\n"), ("b.zip.dgst", T0, "Not Found")],
                                    tables.ARTIFACT_DIGESTS)
    got = artifacts.verified_members(files, artifacts.verify_checksums(files, digests)).collect()
    assert [(r.path, r.member, r.outcome) for r in got] == [("a.zip", "p", "ok")]


def test_local_install_placements(spark):
    members = [("core", b"1"), ("corectl", b"2"), ("geoip.dat", b"3"), ("geosite.dat", b"4"),
               ("systemd/system/core.service", b"5"), ("systemd/system/core@.service", b"6"),
               ("config.json", b"{}"), ("README", b"r")]
    named = [("m/core/releases/download/v5.1.0/core-linux-64.zip", make_zip(members)),
             ("m/core/releases/download/v5.1.0/core-linux-32.zip", make_zip([("README", b"r")])),
             ("m/core/releases/download/v5.1.0/core-linux-arm64-v8a.zip", b"junk")]
    placed = artifacts.local_archive_install(artifacts.expand_archives(files_df(spark, named))).collect()
    by_path = {}
    for r in placed:
        by_path.setdefault(r.path.split("-linux-")[1], []).append((r.member, r.destination, r.mode, r.outcome))
    assert sorted(by_path["64.zip"]) == sorted([
        ("core", "/usr/local/bin/core", "755", "ok"), ("corectl", "/usr/local/bin/corectl", "755", "ok"),
        ("geoip.dat", "/usr/local/share/core/geoip.dat", "644", "ok"),
        ("geosite.dat", "/usr/local/share/core/geosite.dat", "644", "ok"),
        ("systemd/system/core.service", "/etc/systemd/system/core.service", "644", "ok"),
        ("systemd/system/core@.service", "/etc/systemd/system/core@.service", "644", "ok")])
    assert by_path["32.zip"] == [(None, None, None, "nothing_to_install")]
    assert by_path["arm64-v8a.zip"] == [(None, None, None, "corrupt")]
    complete = {r.path.split("-linux-")[1]: r for r in
                artifacts.archive_completeness(artifacts.expand_archives(files_df(spark, named))).collect()}
    assert complete["64.zip"].complete and complete["64.zip"].members == 8
    assert not complete["32.zip"].complete and complete["32.zip"].product == "core"
    assert "arm64-v8a.zip" not in complete


names = st.text(alphabet="abcxyz/._-é", min_size=1, max_size=12).filter(lambda n: not n.endswith("/"))
