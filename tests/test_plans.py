"""Plan shapes: the release, install, platform and checksum jobs stay in the
JVM, scans read only the columns they need, and file content never enters
a shuffle."""

import contextlib
import io
import os
import re

import pytest

from fleetlens.operators import artifacts, releases
from fleetlens.sources import tables


def formatted(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def node_sections(plan, node):
    """The detail sections of every plan node whose name starts with ``node``."""
    return [m.group(0) for m in re.finditer(rf"\(\d+\) \w*{node}[^\n]*\n(?:[^\n(][^\n]*\n|\n)*?(?=\(\d+\)|\Z)", plan)]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_verified_expansion_shuffles_no_content(spark, folder):
    files = tables.artifact_files(spark, folder)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        verification = artifacts.verify_checksums(files, tables.artifact_digests(spark, folder))
        plan = formatted(artifacts.verified_members(files, verification))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = node_sections(plan, "Exchange")
    assert exchanges and all("content" not in section.split("Arguments")[0] for section in exchanges)
