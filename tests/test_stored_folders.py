"""Real folders: complete listings, hashes in chunks, and archives expanded by several tasks."""

import hashlib
import io
import os
import random
import warnings
import zipfile

import pytest

from fleetlens import audits
from fleetlens.operators import artifacts, large_archives
from fleetlens.sources import folders, tables

from rows import spark_rows


@pytest.fixture()
def mirror(tmp_path):
    """A made-up mirror with odd names, hidden, empty and stray files."""
    files = {"site/a b/core/releases/download/v1/core-linux-64.zip": b"zip", "site/a b/core/releases/download/v1/core-linux-64.zip.dgst": f"SHA2-256= {hashlib.sha256(b'zip').hexdigest()}\n".encode(),
             ".hidden.zip": b"x", "_SUCCESS": b"", "site/.zip": b"", "site/100%20é 日.txt": b"t", "site/lost.zip.dgst": b"Not Found", "site/deep/er/UPPER.ZIP": b"u" * 100_000}
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    (tmp_path / "empty folder").mkdir()
    return str(tmp_path), {f"{tmp_path}/{name}": content for name, content in files.items()}


@pytest.mark.parametrize("tasks", [1, 3, 256])
def test_listing_is_complete(spark, mirror, tasks):
    root, files = mirror
    folders.list_folder(spark, root)
    rows = spark.read.format("complete_folder").option("tasks", tasks).load(f"{root}/").collect()
    assert sorted((r.path, r.length) for r in rows) == sorted((p, len(c)) for p, c in files.items())


def test_audit_equals_that_of_a_table(spark, mirror):
    root, files = mirror
    table = spark.createDataFrame([(p, None, len(c), c) for p, c in files.items()], tables.MIRROR_FILES)
    assert spark_rows(audits.audit_stored_folder(spark, root)) == spark_rows(artifacts.folder_audit(artifacts.folder_listing(table)))


def archive(members, damage=None):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z, warnings.catch_warnings():
        warnings.simplefilter("ignore")  # some archives repeat a name
        for name, data in members:
            z.writestr(name, data)
    return out.getvalue().replace(damage, damage[::-1]) if damage else out.getvalue()


@pytest.mark.parametrize("task_bytes", [1 << 30, 50])
def test_archives_in_parts_equal_whole_ones(spark, tmp_path, task_bytes):
    rng = random.Random(3)
    member = lambda i, n: (f"m{i % 7}", rng.randbytes(n))
    contents = {"many.zip": archive([member(i, 20) for i in range(40)]), "damaged.zip": archive([("a", b"1" * 50), ("b", b"damaged!"), ("c", b"2")], b"damaged!"),
                "large.zip": archive([member(i, 300) for i in range(5)]), "large, then damaged.zip": archive([("a", b"1" * 1001), ("b", b"damaged!")], b"damaged!"),
                "damaged, then large.zip": archive([("b", b"damaged!"), ("a", b"1" * 1001)], b"damaged!"), "limit.zip": archive([("a", b"1" * 1000)]),
                "folders only.zip": archive([("d/", b"")]), "empty.zip": b"", "text.zip": b"Not Found", "cut.zip": archive([member(1, 90)])[:-30], "nothing.zip": archive([("z", b""), ("d/", b"")])}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    root = str(tmp_path)
    files = spark.createDataFrame([(f"{root}/{n}", None, len(c), c) for n, c in contents.items()], tables.ARTIFACT_FILES)
    table = large_archives.read_contents(folders.list_folder(spark, root), root)
    members = large_archives.read_members(table, root, 1000, task_bytes)
    assert spark_rows(large_archives.expand_large_archives(table, members, 1000)) == spark_rows(artifacts.expand_archives(files, 1000))


def test_stored_archives_of_the_tables(spark, data_root, tmp_path):
    files = tables.artifact_files(spark, os.path.join(data_root, "sf0.01"))
    names = {}
    for i, row in enumerate(files.select("path", "content").toLocalIterator()):
        names[row.path] = f"{tmp_path}/{i:04}.zip"
        (tmp_path / f"{i:04}.zip").write_bytes(row.content)
    _, whole = spark_rows(artifacts.expand_archives(files))
    _, parts = spark_rows(audits.expand_stored_archives(spark, str(tmp_path)))
    assert parts == sorted(((names[r[0]], *r[1:]) for r in whole), key=repr)
