"""Current-row tables and streaming jobs: any batch order, replays, a stop at
any point of a write, late rows and restarts from a checkpoint."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens import audits
from fleetlens.operators import installs, releases
from fleetlens.sinks.current import CurrentTable
from fleetlens.sources import tables
from fleetlens.streaming import jobs

from rows import spark_rows


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="fleetlens-test-")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def batches(df, key, n=4):
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(n))
    return [df.filter(bucket == i) for i in range(n)]


def test_stop_during_a_write_loses_nothing(spark, folder, scratch):
    reports = tables.install_reports(spark, folder)
    table = audits.install_state_table(spark, f"{scratch}/installs")
    parts = batches(reports, "report_id", 2)
    # what a stop leaves: a task's unfinished folder, before and after other batches
    os.makedirs(f"{scratch}/installs/_temporary/0/_temporary/attempt_0")
    assert table.read().isEmpty()
    table.merge(parts[0])
    table.merge(parts[1].limit(40))  # a batch of which only some files were moved into place
    os.makedirs(f"{scratch}/installs/_temporary/0/task_1", exist_ok=True)
    parts[1].write.parquet(f"{scratch}/installs/_temporary/0/task_1/files")
    table.merge(parts[1])
    expected = installs.current_installs(reports).select(*table.read().columns)
    assert spark_rows(table.read()) == spark_rows(expected)


def test_a_merge_writes_no_more_than_its_batch(spark, folder, scratch):
    reports = tables.host_reports(spark, folder)
    table = audits.host_state_table(spark, f"{scratch}/hosts")
    table.merge(reports)
    before = spark.read.parquet(table.path).count()
    table.merge(reports.limit(5))
    assert spark.read.parquet(table.path).count() <= before + 5


def test_release_tables(spark, folder, scratch):
    captures = tables.api_responses(spark, folder)
    rel = audits.release_tables(spark, f"{scratch}/rel")
    parts = batches(captures, "response_id", 3)
    for i in [2, 0, 1, 0]:
        rel.merge(parts[i])
    assert spark_rows(rel.releases.read()) == spark_rows(releases.extract_releases(captures))
    assert spark.read.parquet(rel.releases.path).count() == rel.releases.read().count()  # a replay stores nothing again
    latest = releases.latest_releases(releases.classify_captures(captures))
    assert spark_rows(rel.latest.read()) == spark_rows(latest.select(*rel.latest.read().columns))


def land(spark, df, landing, name, pieces):
    """Append arrival-ordered pieces of a table to a landing folder, one write
    after another so that file times follow arrival."""
    ordered = df.withColumn("_t", F.unix_micros("received_at"))
    bounds = ordered.approxQuantile("_t", [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col("_t") >= F.lit(int(lo))
        if hi is not None:
            cond &= F.col("_t") < F.lit(int(hi))
        ordered.filter(cond).drop("_t").coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")


def test_stream_restart_neither_skips_nor_repeats(spark, folder, scratch):
    captures = tables.api_responses(spark, folder)
    first = captures.filter(F.col("received_at") < "2025-10-01")
    second = captures.filter(F.col("received_at") >= "2025-10-01")
    landing, root = f"{scratch}/landing", f"{scratch}/stream"
    land(spark, first, landing, "api_responses", 2)
    audits.streaming_release_extract(spark, landing, root, max_files_per_trigger=1)
    land(spark, second, landing, "api_responses", 2)
    got = audits.streaming_release_extract(spark, landing, root, max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(releases.extract_releases(captures))


def test_streaming_fetch_health_counts_each_capture_once(spark, folder, scratch):
    captures = tables.api_responses(spark, folder)
    landing = f"{scratch}/landing"
    land(spark, captures, landing, "api_responses", 3)
    got = audits.streaming_fetch_health(spark, landing, f"{scratch}/h", max_files_per_trigger=1)
    total = got.select(F.sum(F.col("ok") + F.col("http_error") + F.col("no_tag") + F.col("late"))).first()[0]
    assert total == captures.select("response_id").distinct().count()


def test_fetch_health_forgets_old_arrivals_and_survives_a_stop(spark, scratch, monkeypatch):
    """Made-up captures of one hour each; the stream stops after it has written a batch."""
    import datetime
    t0 = datetime.datetime(2025, 3, 1)
    landing, root = f"{scratch}/landing", f"{scratch}/health"
    for i in range(6):
        at = t0 + datetime.timedelta(days=5 * i)
        rows = [(10 * i + j, "core", at, at, "HTTP/1.1 500 x\r\n\r\n") for j in (0, 1, 1)]
        spark.createDataFrame(rows, tables.API_RESPONSES).coalesce(1).write.mode("append").parquet(f"{landing}/api_responses.parquet")
    merge, calls = CurrentTable.merge, []

    def stop_after_writing(self, batch):
        merge(self, batch)
        calls.append(self.path)
        if len(calls) == 3:
            raise RuntimeError("stopped")

    monkeypatch.setattr(CurrentTable, "merge", stop_after_writing)
    with pytest.raises(Exception):
        audits.streaming_fetch_health(spark, landing, root, max_files_per_trigger=1)
    monkeypatch.undo()
    query = jobs.fetch_health(tables.stream_table(spark, landing, "api_responses", 1), root)
    query.awaitTermination()
    assert [r.http_error for r in jobs.read_fetch_health(spark, root).collect()] == [2] * 6
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4  # ids of the last eight days


def test_streaming_audit_resumes_after_stop_between_merges(spark, folder, scratch, monkeypatch):
    reports, captures = tables.install_reports(spark, folder), tables.api_responses(spark, folder)
    landing, root = f"{scratch}/landing", f"{scratch}/audit"
    land(spark, reports, landing, "install_reports", 2)
    land(spark, captures, landing, "api_responses", 2)
    merge = CurrentTable.merge
    calls = {"actions": 0}

    def stop_before_actions(self, batch):
        if self.path.endswith("/actions"):
            calls["actions"] += 1
            if calls["actions"] == 2:
                raise RuntimeError("stopped")  # simulated crash inside the second micro-batch
        return merge(self, batch)

    monkeypatch.setattr(CurrentTable, "merge", stop_before_actions)
    with pytest.raises(Exception):
        audits.streaming_fleet_audit(spark, landing, root, max_files_per_trigger=1)
    monkeypatch.undo()
    got = audits.streaming_fleet_audit(spark, landing, root, max_files_per_trigger=1)
    latest = releases.latest_releases(releases.classify_captures(captures))
    assert spark_rows(got) == spark_rows(installs.audit_versions(reports, latest))


def test_captures_that_land_days_late_count(spark, scratch):
    import datetime
    day = datetime.datetime(2025, 3, 1)

    def capture(i, lands):  # made up for the test
        raw = "HTTP/1.1 200 OK\r\n\r\n" + '{"tag_name": "v1.0.%d"}' % i
        return (i, "core", day, day + datetime.timedelta(days=lands), raw)

    landing = f"{scratch}/landing"
    for row in (capture(1, 0), capture(3, 9), capture(2, 3), capture(1, 0)):
        spark.createDataFrame([row], tables.API_RESPONSES).coalesce(1).write.mode("append").parquet(f"{landing}/api_responses.parquet")
    got = audits.streaming_release_extract(spark, landing, f"{scratch}/r", max_files_per_trigger=1)
    assert sorted(r.response_id for r in got.collect()) == [1, 2, 3]
    health = audits.streaming_fetch_health(spark, landing, f"{scratch}/h", max_files_per_trigger=1)
    assert [tuple(r) for r in health.collect()] == [("core", day, 1, 0, 0, 2)]


def test_streaming_checksums_digest_after_file(spark, folder, scratch):
    from fleetlens.operators import artifacts
    files, digests = tables.artifact_files(spark, folder), tables.artifact_digests(spark, folder)
    landing, root = f"{scratch}/landing", f"{scratch}/sums"
    files.write.parquet(f"{landing}/artifact_files.parquet")
    digests.limit(0).write.parquet(f"{landing}/artifact_digests.parquet")
    first = audits.streaming_checksum_verify(spark, landing, root)
    assert {r.outcome for r in first.collect()} == {"no_digest"}
    digests.write.mode("append").parquet(f"{landing}/artifact_digests.parquet")
    final = audits.streaming_checksum_verify(spark, landing, root)
    assert spark_rows(final) == spark_rows(artifacts.verify_checksums(files, digests))


def test_hot_key_batch(spark, scratch):
    import datetime
    t0 = datetime.datetime(2025, 1, 1)
    # one host holding most of a batch's reports, made up for the test
    rows = [(i, 7 if i % 3 else i, t0 + datetime.timedelta(minutes=i), t0, "h", "Linux", "x86_64", "", True,
             False, False, True, ["apt"], []) for i in range(300)]
    reports = spark.createDataFrame(rows, tables.HOST_REPORTS)
    table = audits.host_state_table(spark, f"{scratch}/hot")
    table.merge(reports)
    got = {r.host_id: r.report_id for r in table.read().collect()}
    assert got[7] == 299 and len(got) == 1 + len([i for i in range(300) if i % 3 == 0])


def test_stream_drops_copies_in_later_batches(spark, folder, scratch):
    captures = tables.api_responses(spark, folder)
    landing, root = f"{scratch}/landing", f"{scratch}/dups"
    land(spark, captures, landing, "api_responses", 2)
    audits.streaming_release_extract(spark, landing, root, max_files_per_trigger=1)
    # repeated deliveries of the newest and of some old captures, landing later
    newest = captures.orderBy(F.col("received_at").desc()).limit(50)
    old = captures.orderBy("received_at").limit(50)
    newest.unionByName(old).coalesce(1).write.mode("append").parquet(f"{landing}/api_responses.parquet")
    got = audits.streaming_release_extract(spark, landing, root, max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(releases.extract_releases(captures))
    health = audits.streaming_fetch_health(spark, landing, f"{scratch}/dup-health", max_files_per_trigger=1)
    total = health.select(F.sum(F.col("ok") + F.col("http_error") + F.col("no_tag") + F.col("late"))).first()[0]
    assert total == captures.select("response_id").distinct().count()
