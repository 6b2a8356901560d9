"""Audit jobs over a folder of input tables.

Each function takes a session and the folder holding ``api_responses``,
``host_reports``, ``install_reports``, ``artifact_files`` and
``artifact_digests`` (one Parquet dataset each) and returns the job's
result as a DataFrame.  Jobs that produce a table other jobs build on
(releases, checksum verification, the version audit, the install run) write
it under the session's checkpoint folder and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import archives
from fleetlens.operators import artifacts, installs, large_archives, platforms, release_changes, releases, rollouts
from fleetlens.plans import fleet
from fleetlens.plans.release_tables import ReleaseTables
from fleetlens.session import run_folder
from fleetlens.sinks.current import CurrentTable
from fleetlens.sinks.tables import write_table
from fleetlens.sources import folders, tables
from fleetlens.streaming import jobs

# -- releases ---------------------------------------------------------------

def _releases(spark: SparkSession, folder: str) -> DataFrame:
    """The releases table, written once per run.  Jobs that filter releases
    before ordering them read the stored rows: a filter on parsed columns
    would otherwise be pushed into the parsing step and repeat it."""
    rows = releases.extract_releases(tables.api_responses(spark, folder))
    return write_table(rows, run_folder(spark, "releases"))


def extract_releases(spark: SparkSession, folder: str) -> DataFrame:
    return _releases(spark, folder)


def _captures(spark: SparkSession, folder: str) -> DataFrame:
    return releases.classify_captures(tables.api_responses(spark, folder))


def latest_releases(spark: SparkSession, folder: str) -> DataFrame:
    return releases.latest_releases(_captures(spark, folder))


def release_history(spark: SparkSession, folder: str) -> DataFrame:
    return releases.release_history(_captures(spark, folder))


def fetch_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    return releases.fetch_health_daily(releases.extract_releases(tables.api_responses(spark, folder)))


def latest_version_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return releases.latest_version_regressions(_releases(spark, folder))


def approx_capture_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return releases.capture_lag_quantiles(tables.api_responses(spark, folder))


# -- installs ---------------------------------------------------------------

def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return releases.latest_releases(_captures(spark, folder))


def parse_version_banners(spark: SparkSession, folder: str) -> DataFrame:
    return installs.parse_version_banners(tables.install_reports(spark, folder))


def audit_versions(spark: SparkSession, folder: str) -> DataFrame:
    audit = installs.audit_versions(tables.install_reports(spark, folder), _latest(spark, folder))
    return write_table(audit, run_folder(spark, "audit"))


def fleet_update_check(spark: SparkSession, folder: str) -> DataFrame:
    return installs.fleet_update_check(tables.install_reports(spark, folder), _latest(spark, folder))


def fleet_removal_check(spark: SparkSession, folder: str) -> DataFrame:
    return installs.fleet_removal_check(tables.install_reports(spark, folder))


def removal_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return installs.removal_manifest(tables.install_reports(spark, folder))


def pinned_downgrades(spark: SparkSession, folder: str) -> DataFrame:
    return installs.pinned_downgrades(
        installs.audit_versions(tables.install_reports(spark, folder), _latest(spark, folder)))


def hosts_ahead(spark: SparkSession, folder: str) -> DataFrame:
    return installs.hosts_ahead(tables.install_reports(spark, folder), _latest(spark, folder))


def version_adoption(spark: SparkSession, folder: str) -> DataFrame:
    return installs.version_adoption(tables.install_reports(spark, folder))


def action_summary(spark: SparkSession, folder: str) -> DataFrame:
    return installs.action_summary(
        installs.audit_versions(tables.install_reports(spark, folder), _latest(spark, folder)))


def upgrade_waves(spark: SparkSession, folder: str) -> DataFrame:
    return installs.upgrade_waves(
        installs.audit_versions(tables.install_reports(spark, folder), _latest(spark, folder)))


def approx_version_reach(spark: SparkSession, folder: str) -> DataFrame:
    return installs.approx_version_reach(tables.install_reports(spark, folder))


# -- rollouts over time --------------------------------------------------------

def release_uptake(spark: SparkSession, folder: str) -> DataFrame:
    history = write_table(releases.release_history(_captures(spark, folder)), run_folder(spark, "release_history"))
    lags = write_table(rollouts.uptake_lags(tables.install_reports(spark, folder), history), run_folder(spark, "uptake_lags"))
    return rollouts.release_uptake(history, lags)


def fleet_action_trend(spark: SparkSession, folder: str) -> DataFrame:
    return rollouts.fleet_action_trend(tables.install_reports(spark, folder), _captures(spark, folder))


def report_time_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return rollouts.report_time_decisions(tables.install_reports(spark, folder), _releases(spark, folder))


def version_rollbacks(spark: SparkSession, folder: str) -> DataFrame:
    return rollouts.version_rollbacks(tables.install_reports(spark, folder))


def release_service_impact(spark: SparkSession, folder: str) -> DataFrame:
    return rollouts.release_service_impact(tables.install_reports(spark, folder))


def blocked_updates(spark: SparkSession, folder: str) -> DataFrame:
    return rollouts.blocked_updates(tables.host_reports(spark, folder), tables.install_reports(spark, folder), _releases(spark, folder),
                                    lambda rows, name: write_table(rows, run_folder(spark, name)))


# -- platforms --------------------------------------------------------------

def classify_platforms(spark: SparkSession, folder: str) -> DataFrame:
    return platforms.classify_platforms(tables.host_reports(spark, folder))


def platform_summary(spark: SparkSession, folder: str) -> DataFrame:
    return platforms.platform_summary(platforms.classify_platforms(tables.host_reports(spark, folder)))


def missing_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    return platforms.missing_dependencies(tables.host_reports(spark, folder))


def approx_daily_reporting_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return platforms.approx_daily_reporting_hosts(tables.host_reports(spark, folder))


def host_fact_history(spark: SparkSession, folder: str) -> DataFrame:
    return platforms.host_fact_history(tables.host_reports(spark, folder))


def host_tool_history(spark: SparkSession, folder: str) -> DataFrame:
    return platforms.host_tool_history(tables.host_reports(spark, folder))


# -- artifacts --------------------------------------------------------------

def artifact_listing(spark: SparkSession, folder: str) -> DataFrame:
    return artifacts.artifact_listing(tables.artifact_files(spark, folder))


def parse_digests(spark: SparkSession, folder: str) -> DataFrame:
    return artifacts.parse_digests(tables.artifact_digests(spark, folder))


def digest_algorithm_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return artifacts.digest_algorithm_coverage(tables.artifact_digests(spark, folder))


def _verification(spark: SparkSession, folder: str) -> DataFrame:
    rows = artifacts.verify_checksums(tables.artifact_files(spark, folder), tables.artifact_digests(spark, folder))
    return write_table(rows, run_folder(spark, "verification"))


def verify_checksums(spark: SparkSession, folder: str) -> DataFrame:
    return _verification(spark, folder)


def expand_archives(spark: SparkSession, folder: str, limit: int = archives.DEFAULT_LIMIT) -> DataFrame:
    return artifacts.expand_archives(tables.artifact_files(spark, folder), limit)


def verified_members(spark: SparkSession, folder: str, limit: int = archives.DEFAULT_LIMIT) -> DataFrame:
    return artifacts.verified_members(tables.artifact_files(spark, folder), _verification(spark, folder), limit)


def archive_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return artifacts.archive_completeness(artifacts.expand_archives(tables.artifact_files(spark, folder)))


def digest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return artifacts.digest_reconciliation(tables.artifact_files(spark, folder),
                                           tables.artifact_digests(spark, folder))


def mirror_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return artifacts.mirror_consistency(tables.artifact_files(spark, folder))


def mirror_folder_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Files are read and hashed once; the audit works on the stored listing."""
    listing = write_table(artifacts.folder_listing(tables.mirror_files(spark, folder)), run_folder(spark, "folder_listing"))
    return write_table(artifacts.folder_audit(listing), run_folder(spark, "folder_audit"))


def audit_stored_folder(spark: SparkSession, root: str) -> DataFrame:
    """``mirror_folder_audit`` of a real folder: every file below ``root``, hidden and empty ones too."""
    listing = write_table(folders.list_folder(spark, root), run_folder(spark, "files"))
    hashed = write_table(artifacts.with_kind(folders.hash_files(listing, root)), run_folder(spark, "folder_listing"))
    return write_table(artifacts.folder_audit(hashed), run_folder(spark, "folder_audit"))


def expand_stored_archives(spark: SparkSession, root: str, limit: int = archives.DEFAULT_LIMIT) -> DataFrame:
    """``expand_archives`` of the archives below a real folder, each by several tasks if it is large."""
    listing = folders.list_folder(spark, root).filter(F.col("path").endswith(".zip"))
    contents = write_table(large_archives.read_contents(write_table(listing, run_folder(spark, "files")), root), run_folder(spark, "archive_contents"))
    members = write_table(large_archives.read_members(contents, root, limit), run_folder(spark, "archive_members"))
    return large_archives.expand_large_archives(contents, members, limit)


def mirror_repair_plan(spark: SparkSession, folder: str) -> DataFrame:
    return artifacts.repair_plan(mirror_folder_audit(spark, folder))


def local_archive_install(spark: SparkSession, folder: str) -> DataFrame:
    return artifacts.local_archive_install(artifacts.expand_archives(tables.artifact_files(spark, folder)))


def archive_member_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return artifacts.archive_member_conflicts(artifacts.expand_archives(tables.artifact_files(spark, folder)))


def _expanded(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(verification of all files, expansion of the verified archives), both stored."""
    verification = _verification(spark, folder)
    return verification, write_table(artifacts.verified_members(tables.artifact_files(spark, folder), verification), run_folder(spark, "verified_members"))


def release_member_diff(spark: SparkSession, folder: str) -> DataFrame:
    _, expanded = _expanded(spark, folder)
    return release_changes.release_member_diff(expanded, _steps(expanded))


def release_delta_savings(spark: SparkSession, folder: str, run: int = 64) -> DataFrame:
    """Archives that could not be expanded take no part, so only expandable ones are opened again."""
    _, expanded = _expanded(spark, folder)
    usable = artifacts.verified_files(tables.artifact_files(spark, folder), expanded.select("path", "outcome"))
    return release_changes.release_delta_savings(usable, _steps(expanded), run)


def _steps(expanded: DataFrame) -> DataFrame:
    return release_changes.release_steps(expanded.filter(F.col("outcome") == archives.OK).select("path"))


# -- fleet plans -------------------------------------------------------------

def _archive_status(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(status per file, expansion of the verified archives)."""
    verification, expanded = _expanded(spark, folder)
    return fleet.archive_status(verification, expanded), expanded


def _decisions(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.fleet_decisions(tables.host_reports(spark, folder), tables.install_reports(spark, folder),
                                 _latest(spark, folder))


def _run(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    status, expanded = _archive_status(spark, folder)
    run = fleet.fleet_install_run(_decisions(spark, folder), status)
    stored = write_table(run.select(*fleet.RUN_COLUMNS, "skip_geo_data", "config_dir"),
                         run_folder(spark, "install_run"))
    return stored, expanded


def fleet_install_run(spark: SparkSession, folder: str) -> DataFrame:
    run, _ = _run(spark, folder)
    return run.select(*fleet.RUN_COLUMNS)


def install_manifest(spark: SparkSession, folder: str) -> DataFrame:
    run, expanded = _run(spark, folder)
    return fleet.install_manifest(run, artifacts.local_archive_install(expanded))


def service_start_command(spark: SparkSession, folder: str) -> DataFrame:
    run, _ = _run(spark, folder)
    return fleet.service_start_command(run)


def service_dropin_files(spark: SparkSession, folder: str) -> DataFrame:
    run, _ = _run(spark, folder)
    return fleet.service_dropin_files(run)


def host_download_targets(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.host_download_targets(_decisions(spark, folder))


def archive_demand(spark: SparkSession, folder: str) -> DataFrame:
    status, _ = _archive_status(spark, folder)
    return fleet.archive_demand(fleet.host_download_targets(_decisions(spark, folder)), status)


# -- incremental tables ------------------------------------------------------

def host_state_table(spark: SparkSession, root: str):
    """The current host facts table under ``root``: one row per host."""
    return CurrentTable(spark, root, tables.HOST_REPORTS, ["host_id"], ["reported_at", "report_id"])


def install_state_table(spark: SparkSession, root: str):
    """The current install state table under ``root``: one row per host and product."""
    return CurrentTable(spark, root, tables.INSTALL_REPORTS, installs.STATE_KEYS, installs.REPORT_ORDER)


def release_tables(spark: SparkSession, root: str):
    """The releases and latest-release tables under ``root``."""
    return ReleaseTables(spark, root)


# -- streams -------------------------------------------------------------------

def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_release_extract(spark: SparkSession, landing: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract releases from the captures landed under ``landing`` (a folder of
    api_responses files) and return the release table."""
    root = root or run_folder(spark, "stream_releases")
    _drain(jobs.release_extract(tables.stream_table(spark, landing, "api_responses", max_files_per_trigger), root))
    return jobs.releases_table(spark, f"{root.rstrip('/')}/table").read()


def streaming_latest_releases(spark: SparkSession, landing: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream_latest")
    _drain(jobs.latest_releases(tables.stream_table(spark, landing, "api_responses", max_files_per_trigger), root))
    return jobs.latest_table(spark, f"{root.rstrip('/')}/table").read()


def streaming_fetch_health(spark: SparkSession, landing: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream_health")
    _drain(jobs.fetch_health(tables.stream_table(spark, landing, "api_responses", max_files_per_trigger), root))
    return jobs.read_fetch_health(spark, root)


def streaming_platform_classify(spark: SparkSession, landing: str, root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream_platforms")
    _drain(jobs.platform_classify(tables.stream_table(spark, landing, "host_reports", max_files_per_trigger), root))
    return jobs.read_platforms(spark, root)


def streaming_checksum_verify(spark: SparkSession, landing: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream_checksums")
    _drain(jobs.checksum_verify(tables.stream_table(spark, landing, "artifact_files", max_files_per_trigger),
                                tables.stream_table(spark, landing, "artifact_digests", max_files_per_trigger), root))
    return jobs.read_verification(spark, root)


def streaming_fleet_audit(spark: SparkSession, landing: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream_audit")
    _drain(jobs.fleet_audit(tables.stream_table(spark, landing, "install_reports", max_files_per_trigger),
                            tables.stream_table(spark, landing, "api_responses", max_files_per_trigger), root))
    return jobs.read_actions(spark, root)
