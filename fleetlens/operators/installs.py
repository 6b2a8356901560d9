"""Install state: banners, the current state per host and product, and the
installer's version decision for every host at once.

The installer reads one host's banner, asks for the latest release and
decides.  Here install reports from the whole fleet are reduced to the
current state per (host, product) and joined to the latest release of each
product -- one small row per product, so the join never fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import versions
from fleetlens.operators.releases import CAPTURES_SQL, LATEST_SQL, greater_sql, version_parts_sql
from fleetlens.operators.state import distinct_estimate, latest_per_key

PINNED, NO_RELEASE, FORCED, INVALID_VERSION, INSTALL, UPGRADE, KEEP = (
    "pinned", "no_release", "forced", "invalid_version", "install", "upgrade", "keep")
ACTIONS = (PINNED, NO_RELEASE, FORCED, INVALID_VERSION, INSTALL, UPGRADE, KEEP)

STATE_KEYS = ["host_id", "product"]
REPORT_ORDER = ["reported_at", "report_id"]


def parse_version_banners(install_reports: DataFrame) -> DataFrame:
    """One row per distinct report: the installed version its banner shows,
    whether it is a valid three-part version, and its parts."""
    current = versions.banner_version(F.col("version_banner"))
    reports = install_reports.select("report_id", "host_id", "product", "version_banner").distinct()
    return (reports.withColumn("current_version", current)
            .select("report_id", "host_id", "product", "current_version",
                    versions.is_valid(F.col("current_version")).alias("version_valid"),
                    versions.part(F.col("current_version"), 1).alias("major"),
                    versions.part(F.col("current_version"), 2).alias("minor"),
                    versions.part(F.col("current_version"), 3).alias("patch")))


DECISION_INPUTS = ["version_banner", "pinned_version", "force"]


def current_installs(install_reports: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The newest report per (host_id, product), by (reported_at, report_id).

    A newer report without a banner (the product was removed) replaces an
    older installed state.  ``columns`` limits the carried columns so the scan
    reads only those.
    """
    if columns is not None:
        install_reports = install_reports.select(*STATE_KEYS, *REPORT_ORDER,
                                                 *[c for c in columns if c not in REPORT_ORDER])
    return latest_per_key(install_reports, STATE_KEYS, REPORT_ORDER)


def with_latest(installs: DataFrame, latest: DataFrame) -> DataFrame:
    """Attach each product's latest release as ``latest_version`` (null when
    the product has none).  ``latest`` has one row per product."""
    return installs.join(latest.select("product", F.col("release_version").alias("latest_version")),
                         "product", "left")


def _decision_columns(df: DataFrame) -> DataFrame:
    """Add current_version, the validity flags and the version comparison."""
    current = versions.banner_version(F.col("version_banner"))
    return (df.withColumn("current_version", current)
            .withColumn("_current_key", versions.version_key(F.col("current_version")))
            .withColumn("_latest_key", versions.version_key(F.col("latest_version")))
            .withColumn("_bad_version",
                        ~F.coalesce(versions.is_valid(F.col("latest_version")), F.lit(False))
                        | (F.col("version_banner").isNotNull()
                           & ~F.coalesce(versions.is_valid(F.col("current_version")), F.lit(False)))))


def _has_pin(pin):
    return pin.isNotNull() & (pin != "")


def decide(installs: DataFrame) -> DataFrame:
    """The installer's decision for install states that carry the release to compare with as
    ``latest_version`` (null if there is none); keeps the state's other columns."""
    df = _decision_columns(installs)
    pin = F.col("pinned_version")
    action = (F.when(_has_pin(pin), F.lit(PINNED))
              .when(F.col("latest_version").isNull(), F.lit(NO_RELEASE))
              .when(F.coalesce(F.col("force"), F.lit(False)), F.lit(FORCED))
              .when(F.col("_bad_version"), F.lit(INVALID_VERSION))
              .when(F.col("version_banner").isNull(), F.lit(INSTALL))
              .when(F.col("_latest_key") > F.col("_current_key"), F.lit(UPGRADE))
              .otherwise(F.lit(KEEP)))
    target = (F.when(F.col("action") == PINNED, versions.normalize_version(pin))
              .when(F.col("action").isin(FORCED, INSTALL, UPGRADE), F.col("latest_version")))
    return (df.withColumn("action", action)
            .withColumn("target_version", target)
            .drop("_current_key", "_latest_key", "_bad_version"))


def decide_actions(installs: DataFrame, latest: DataFrame) -> DataFrame:
    """The installer's decision per current install state; keeps the state's
    other columns so later steps (platform checks, service restarts) can use
    them."""
    return decide(with_latest(installs, latest))


AUDIT_COLUMNS = ["host_id", "product", "current_version", "target_version", "action"]


def audit_versions(install_reports: DataFrame, latest: DataFrame) -> DataFrame:
    """Keep, install, upgrade, force or pin, for every current install state."""
    return decide_actions(current_installs(install_reports, DECISION_INPUTS), latest).select(*AUDIT_COLUMNS)


NOT_INSTALLED, LOOKUP_FAILED, UPDATE_AVAILABLE, NO_NEW_VERSION = (
    "not_installed", "lookup_failed", "update_available", "no_new_version")


def fleet_update_check(install_reports: DataFrame, latest: DataFrame) -> DataFrame:
    """The installer's check mode for every current install state.  Unlike
    the install decision it ignores ``force`` and first needs the service unit."""
    df = _decision_columns(with_latest(current_installs(install_reports, [*DECISION_INPUTS, "unit_installed"]),
                                       latest))
    verdict = (F.when(~F.coalesce(F.col("unit_installed"), F.lit(False)), F.lit(NOT_INSTALLED))
               .when(_has_pin(F.col("pinned_version")), F.lit(PINNED))
               .when(F.col("latest_version").isNull(), F.lit(LOOKUP_FAILED))
               .when(F.col("_bad_version"), F.lit(INVALID_VERSION))
               .when(F.col("version_banner").isNull() | (F.col("_latest_key") > F.col("_current_key")),
                     F.lit(UPDATE_AVAILABLE))
               .otherwise(F.lit(NO_NEW_VERSION)))
    return df.select("host_id", "product", "current_version", "latest_version", verdict.alias("verdict"))


REMOVE = "remove"


def fleet_removal_check(install_reports: DataFrame) -> DataFrame:
    """The installer's remove mode for every current install state."""
    unit = F.coalesce(F.col("unit_installed"), F.lit(False))
    running = F.coalesce(F.col("service_running"), F.lit(False))
    return (current_installs(install_reports, ["unit_installed", "service_running"])
            .select("host_id", "product",
                    F.when(unit, F.lit(REMOVE)).otherwise(F.lit(NOT_INSTALLED)).alias("verdict"),
                    (unit & running).alias("stop_first")))


def removal_manifest(install_reports: DataFrame) -> DataFrame:
    """Every path that removing a product deletes from a host ('remove', or
    'remove_if_present') and every one left for manual cleanup ('keep')."""
    states = (current_installs(install_reports, ["unit_installed", "config_dir"])
              .filter(F.coalesce(F.col("unit_installed"), F.lit(False))))
    product, unit = F.col("product"), "/etc/systemd/system/"
    named = lambda before, after="": F.concat(F.lit(before), product, F.lit(after))
    configuration = F.coalesce(F.nullif(F.col("config_dir"), F.lit("")), named("/usr/local/etc/"))
    entries = [
        *((path, "remove") for path in (named("/usr/local/bin/"), named("/usr/local/share/"), named(unit, ".service"), named(unit, "@.service"),
                                        named(unit, ".service.d"), named(unit, "@.service.d"))),
        (named("/usr/local/bin/", "ctl"), "remove_if_present"), (named("/var/log/", "/"), "keep"), (configuration, "keep")]
    rows = F.array_distinct(F.array(*(F.struct(path.alias("path"), F.lit(action).alias("action")) for path, action in entries)))
    return states.select("host_id", "product", F.explode(rows).alias("r")).select("host_id", "product", "r.path", "r.action")


def pinned_downgrades(audit: DataFrame) -> DataFrame:
    """Pinned states whose pin is an older valid version than the valid installed one."""
    target = versions.version_key(F.col("target_version"))
    current = versions.version_key(F.col("current_version"))
    return (audit.filter((F.col("action") == PINNED) & (target < current))
            .select("host_id", "product", "current_version", "target_version"))


def hosts_ahead(install_reports: DataFrame, latest: DataFrame) -> DataFrame:
    """Current states running a valid version above the product's valid latest release."""
    df = with_latest(current_installs(install_reports, ["version_banner"]), latest)
    df = df.withColumn("current_version", versions.banner_version(F.col("version_banner")))
    ahead = versions.version_key(F.col("current_version")) > versions.version_key(F.col("latest_version"))
    return df.filter(ahead).select("host_id", "product", "current_version", "latest_version")


def version_adoption(install_reports: DataFrame) -> DataFrame:
    """Installed states per product and installed version, with each version's share.

    The share divides by a per-product total computed on the already grouped
    rows, so the window holds one row per version, never one per host.
    """
    installed = (current_installs(install_reports, ["version_banner"])
                 .filter(F.col("version_banner").isNotNull())
                 .select("product", versions.banner_version(F.col("version_banner")).alias("current_version")))
    counts = installed.groupBy("product", "current_version").agg(F.count(F.lit(1)).alias("hosts"))
    total = F.sum("hosts").over(Window.partitionBy("product"))
    return counts.withColumn("share", F.col("hosts") / total)


def upgrade_waves(audit: DataFrame) -> DataFrame:
    """Hosts per product and version step (installed version to target) among
    states that would fetch a release: install, upgrade, pinned or forced.
    Each step is one rollout wave; ``hosts`` sizes it and ``actions`` lists
    the actions behind it, sorted."""
    moving = audit.filter(F.col("action").isin(INSTALL, UPGRADE, PINNED, FORCED))
    return (moving.groupBy("product", "current_version", "target_version")
            .agg(F.count(F.lit(1)).alias("hosts"), F.array_sort(F.collect_set("action")).alias("actions")))


def action_summary(audit: DataFrame) -> DataFrame:
    """Hosts per product and audit action."""
    return audit.groupBy("product", "action").agg(F.count(F.lit(1)).alias("hosts"))


def approx_version_reach(install_reports: DataFrame) -> DataFrame:
    """Distinct hosts that ever reported each installed version."""
    rows = (install_reports.filter(F.col("version_banner").isNotNull())
            .select("product", versions.banner_version(F.col("version_banner")).alias("current_version"),
                    "host_id"))
    return distinct_estimate(rows, ["product", "current_version"], "host_id", "hosts")

# DuckDB SQL over the input tables, stating what the install jobs return.

BANNER_VERSION_SQL = (r"CASE WHEN version_banner IS NOT NULL THEN 'v' || regexp_replace("
                      r"regexp_extract(version_banner, '^[ \t]*[^ \t\n]+[ \t]+([^ \t\n]+)', 1), '^v', '') END")

CURRENT_INSTALLS_SQL = """
current_installs AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY host_id, product ORDER BY reported_at DESC, report_id DESC) AS rn
        FROM install_reports)
  WHERE rn = 1)"""

DECISIONS_SQL = f"""
states AS (
  SELECT s.*, l.release_version AS latest_version, {BANNER_VERSION_SQL} AS current_version
  FROM current_installs s LEFT JOIN latest l USING (product)),
parts AS (
  SELECT *, {version_parts_sql('current_version', 'c_')}, {version_parts_sql('latest_version', 'l_')}
  FROM states),
compared AS (
  SELECT *, NOT coalesce(l_ok, false) OR (version_banner IS NOT NULL AND NOT coalesce(c_ok, false)) AS bad_version
  FROM parts),
actions AS (
  SELECT *,
         CASE WHEN pinned_version IS NOT NULL AND pinned_version <> '' THEN 'pinned'
              WHEN latest_version IS NULL THEN 'no_release'
              WHEN coalesce(force, false) THEN 'forced'
              WHEN bad_version THEN 'invalid_version'
              WHEN version_banner IS NULL THEN 'install'
              WHEN {greater_sql('l_', 'c_')} THEN 'upgrade'
              ELSE 'keep' END AS action
  FROM compared),
decisions AS (
  SELECT *,
         CASE WHEN action = 'pinned' THEN 'v' || regexp_replace(pinned_version, '^v', '')
              WHEN action IN ('forced', 'install', 'upgrade') THEN latest_version END AS target_version
  FROM actions)"""

DECISIONS_WITH = f"WITH {CAPTURES_SQL}, {LATEST_SQL}, {CURRENT_INSTALLS_SQL}, {DECISIONS_SQL}"

PARSE_VERSION_BANNERS_SQL = f"""
WITH reports AS (SELECT DISTINCT report_id, host_id, product, version_banner FROM install_reports),
banners AS (SELECT report_id, host_id, product, {BANNER_VERSION_SQL} AS current_version FROM reports),
parts AS (SELECT *, {version_parts_sql('current_version', 'c_')} FROM banners)
SELECT report_id, host_id, product, current_version, c_ok AS version_valid,
       c_maj AS major, c_min AS minor, c_pat AS patch
FROM parts"""

AUDIT_VERSIONS_SQL = f"""{DECISIONS_WITH}
SELECT host_id, product, current_version, target_version, action FROM decisions"""

FLEET_UPDATE_CHECK_SQL = f"""{DECISIONS_WITH}
SELECT host_id, product, current_version, latest_version,
       CASE WHEN NOT coalesce(unit_installed, false) THEN 'not_installed'
            WHEN pinned_version IS NOT NULL AND pinned_version <> '' THEN 'pinned'
            WHEN latest_version IS NULL THEN 'lookup_failed'
            WHEN bad_version THEN 'invalid_version'
            WHEN version_banner IS NULL OR {greater_sql('l_', 'c_')} THEN 'update_available'
            ELSE 'no_new_version' END AS verdict
FROM decisions"""

FLEET_REMOVAL_CHECK_SQL = f"""WITH {CURRENT_INSTALLS_SQL}
SELECT host_id, product,
       CASE WHEN coalesce(unit_installed, false) THEN 'remove' ELSE 'not_installed' END AS verdict,
       coalesce(unit_installed, false) AND coalesce(service_running, false) AS stop_first
FROM current_installs"""

PINNED_DOWNGRADES_SQL = f"""{DECISIONS_WITH},
pins AS (SELECT *, {version_parts_sql('target_version', 't_')} FROM decisions WHERE action = 'pinned')
SELECT host_id, product, current_version, target_version
FROM pins WHERE c_ok AND t_ok AND {greater_sql('c_', 't_')}"""

HOSTS_AHEAD_SQL = f"""{DECISIONS_WITH}
SELECT host_id, product, current_version, latest_version
FROM decisions WHERE c_ok AND l_ok AND {greater_sql('c_', 'l_')}"""

VERSION_ADOPTION_SQL = f"""WITH {CURRENT_INSTALLS_SQL},
counts AS (SELECT product, {BANNER_VERSION_SQL} AS current_version, count(*) AS hosts
           FROM current_installs WHERE version_banner IS NOT NULL GROUP BY 1, 2)
SELECT product, current_version, hosts, hosts / sum(hosts) OVER (PARTITION BY product) AS share FROM counts"""

ACTION_SUMMARY_SQL = f"""{DECISIONS_WITH}
SELECT product, action, count(*) AS hosts FROM decisions GROUP BY 1, 2"""

INSTALL_STATE_SQL = f"""WITH {CURRENT_INSTALLS_SQL}
SELECT host_id, product, report_id, reported_at, received_at, version_banner, pinned_version, force,
       unit_installed, service_running, skip_geo_data, config_dir
FROM current_installs"""

UPGRADE_WAVES_SQL = f"""{DECISIONS_WITH}
SELECT product, current_version, target_version, count(*) AS hosts, list_sort(list_distinct(list(action))) AS actions
FROM decisions WHERE action IN ('install', 'upgrade', 'pinned', 'forced') GROUP BY 1, 2, 3"""
