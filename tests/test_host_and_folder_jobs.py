"""Removal lists, service drop-ins, tool history and folder audits with
hand-written expected rows."""

import datetime
import hashlib

from fleetlens.operators import artifacts, installs
from fleetlens.sources import tables

T0 = datetime.datetime(2025, 1, 1)
DAY = datetime.timedelta(days=1)


def test_removal_manifest(spark):
    rows = [(1, 1, "core", T0, T0, None, None, None, True, None, None, "/etc/own"), (2, 2, "core", T0, T0, None, None, None, True, None, None, ""),
            (3, 3, "core", T0, T0, None, None, None, None, None, None, None), (4, 4, "core", T0, T0, None, None, None, True, None, None, "/var/log/core/")]
    got = {}
    for r in installs.removal_manifest(spark.createDataFrame(rows, tables.INSTALL_REPORTS)).collect():
        got.setdefault(r.host_id, []).append((r.path, r.action))
    unit = "/etc/systemd/system/core"
    fixed = [*((p, "remove") for p in ("/usr/local/bin/core", "/usr/local/share/core", f"{unit}.service", f"{unit}@.service", f"{unit}.service.d", f"{unit}@.service.d")),
             ("/usr/local/bin/corectl", "remove_if_present"), ("/var/log/core/", "keep")]
    assert got == {1: [*fixed, ("/etc/own", "keep")], 2: [*fixed, ("/usr/local/etc/core", "keep")], 4: fixed}


def test_folder_audit(spark):
    sha = lambda data: hashlib.sha256(data).hexdigest()
    files = {"m/a.zip": b"a", "m/a.zip.dgst": f"SHA2-256= {sha(b'a')}\n".encode(), "m/b.zip": b"", "m/b.zip.dgst": b"", "m/.c d%20.zip": b"c",
             "m/_lost.zip.dgst": b"Not Found", "m/x.ZIP": b"\xff", "m/empty": b""}
    listed = spark.createDataFrame([(p, T0, len(c), bytearray(c)) for p, c in files.items()], tables.MIRROR_FILES)
    got = {r.path: (r.kind, r.hidden, r.length, r.sha256, r.outcome) for r in artifacts.folder_audit(artifacts.folder_listing(listed)).collect()}
    outcomes = {"m/a.zip": ("archive", False, "ok"), "m/a.zip.dgst": ("digest", False, "ok"), "m/b.zip": ("archive", False, "mismatch"), "m/b.zip.dgst": ("digest", False, "ok"),
                "m/.c d%20.zip": ("archive", True, "no_digest"), "m/_lost.zip.dgst": ("digest", True, "orphan_digest"), "m/x.ZIP": ("stray", False, None), "m/empty": ("stray", False, None)}
    assert got == {p: (kind, hidden, len(files[p]), sha(files[p]), outcome) for p, (kind, hidden, outcome) in outcomes.items()}
