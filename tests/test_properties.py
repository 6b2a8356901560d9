"""Properties: row counts kept, version order equals integer tuple order,
one changed byte fails verification, results independent of partitioning."""

import datetime
import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens import audits
from fleetlens.functions import versions
from fleetlens.operators import artifacts, releases
from fleetlens.sources import tables

from rows import spark_rows

T0 = datetime.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


parts = st.integers(min_value=0, max_value=2_000_000)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(parts, parts, parts, parts, parts, parts), min_size=1, max_size=20))
def test_version_order_is_integer_order(spark, pairs):
    rows = [(f"v{a}.{b}.{c}", f"v{d}.{e}.{f}-rc.1") for a, b, c, d, e, f in pairs]
    df = spark.createDataFrame(rows, "x string, y string")
    got = [r[0] for r in df.select(versions.version_key(F.col("x")) > versions.version_key(F.col("y"))).collect()]
    assert got == [(a, b, c) > (d, e, f) for a, b, c, d, e, f in pairs]


@settings(max_examples=15, deadline=None)
@given(st.binary(min_size=1, max_size=200), st.data())
def test_changed_byte_fails_verification(spark, content, data):
    i = data.draw(st.integers(min_value=0, max_value=len(content) - 1))
    changed = bytearray(content)
    changed[i] ^= 0x01
    body = f"SHA2-256= {hashlib.sha256(content).hexdigest()}\n"
    files = spark.createDataFrame([("a.zip", T0, len(content), bytearray(content)), ("b.zip", T0, len(content), changed)],
                                  tables.ARTIFACT_FILES)
    digests = spark.createDataFrame([("a.zip.dgst", T0, body), ("b.zip.dgst", T0, body)], tables.ARTIFACT_DIGESTS)
    got = {r.path: r.outcome for r in artifacts.verify_checksums(files, digests).collect()}
    assert got == {"a.zip": "ok", "b.zip": "mismatch"}


@pytest.mark.parametrize("name", ["audit_versions", "classify_platforms", "latest_version_regressions",
                                  "host_fact_history", "fleet_install_run"])
def test_partitioning_never_changes_a_result(spark, odd, name):
    before = spark_rows(getattr(audits, name)(spark, odd))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        after = spark_rows(getattr(audits, name)(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert before == after
