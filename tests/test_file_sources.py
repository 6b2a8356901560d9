"""Verification and expansion over real files written to a fresh folder and
read back with the folder readers."""

import hashlib
import io
import os
import tempfile
import zipfile

from fleetlens.operators import artifacts
from fleetlens.sources import files


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def test_folder_round_trip(spark):
    root = tempfile.mkdtemp(prefix="fleetlens-files-")
    release = os.path.join(root, "mirror", "core", "releases", "download", "v5.1.0")
    os.makedirs(release)
    good = make_zip([("core", b"binary"), ("geoip.dat", b"geo")])
    other = make_zip([("core", b"other build")])
    paths = {"core-linux-64.zip": good, "core-linux-32.zip": other, "core-linux-arm64-v8a.zip": good,
             "core-linux-s390x.zip": b"<html>Not Found</html>"}  # made-up error page saved as an archive
    for name, data in paths.items():
        with open(os.path.join(release, name), "wb") as f:
            f.write(data)
    digests = {"core-linux-64.zip": f"MD5= 0\nSHA2-256= {hashlib.sha256(good).hexdigest()}\n",
               "core-linux-32.zip": f"SHA2-256= {hashlib.sha256(good).hexdigest()}\n",
               "core-linux-s390x.zip": "Not Found"}
    for name, body in digests.items():
        with open(os.path.join(release, name + ".dgst"), "w") as f:
            f.write(body)
    # names Spark's readers skip: a hidden file and an empty one
    with open(os.path.join(release, ".core-linux-64.zip"), "wb") as f:
        f.write(good)
    open(os.path.join(release, "core-linux-mips32.zip"), "wb").close()

    found = files.release_files(spark, root)
    described = files.digest_files(spark, root)
    outcome = {os.path.basename(r.path): r.outcome for r in artifacts.verify_checksums(found, described).collect()}
    assert outcome == {"core-linux-64.zip": "ok", "core-linux-32.zip": "mismatch",
                       "core-linux-arm64-v8a.zip": "no_digest", "core-linux-s390x.zip": "unverifiable"}
    members = {(os.path.basename(r.path), r.member, r.outcome)
               for r in artifacts.expand_archives(found).collect()}
    assert ("core-linux-64.zip", "geoip.dat", "ok") in members
    assert ("core-linux-s390x.zip", None, "corrupt") in members
    assert {m[0] for m in members} == set(paths)
