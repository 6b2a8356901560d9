"""How releases spread over the fleet in the course of time.

The installer compares one host with one release once.  These jobs replay that
comparison for the past: who took a release up and when, what the fleet looked like at
every month's end, what was decided at the time of each report, and where a host
fell back to an older version or was kept from an update.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import versions
from fleetlens.functions.times import hour_index
from fleetlens.operators import installs, platforms, releases
from fleetlens.operators.median import exact_median
from fleetlens.operators.state import with_neighbour
from fleetlens.operators.timelines import as_of, running, span_of

# Reports of one host are ordered within spans of so many hours (four weeks).
SPAN_HOURS = 24 * 28


# -- uptake ---------------------------------------------------------------------

def uptake_lags(install_reports: DataFrame, history: DataFrame) -> DataFrame:
    """When each host first reported each announced release, relative to the announcement: one row
    per ``product``, ``release_version`` and host with the lag in microseconds."""
    current = versions.banner_version(F.col("version_banner"))
    first = (install_reports.select("host_id", "product", current.alias("release_version"), "reported_at").filter(F.col("release_version").isNotNull())
             .groupBy("product", "release_version", "host_id").agg(F.min("reported_at").alias("taken_at")))
    return (first.join(history.select("product", "release_version", "first_seen"), ["product", "release_version"])
            .select("product", "release_version", (F.unix_micros("taken_at") - F.unix_micros("first_seen")).alias("lag")))


def release_uptake(history: DataFrame, lags: DataFrame) -> DataFrame:
    """Hosts that took up each release, those that had it before it was announced, and the exact median
    time that the others took.  ``lags`` is read several times, so pass stored rows."""
    keys = ["product", "release_version"]
    counts = lags.groupBy(*keys).agg(F.count(F.lit(1)).alias("hosts"), F.count_if(F.col("lag") < 0).alias("early_hosts"))
    median = exact_median(lags.filter("lag >= 0"), keys, "lag", "_median")
    return (history.join(counts, keys, "left").join(median, keys, "left")
            .select(*keys, F.col("first_seen").alias("announced_at"), F.coalesce("hosts", F.lit(0)).alias("hosts"),
                    F.coalesce("early_hosts", F.lit(0)).alias("early_hosts"), (F.col("_median") / 1_000_000).alias("median_lag_seconds")))


# -- the fleet at every month's end -------------------------------------------------

def _month(at: Column) -> Column:
    """Months since year 0, in UTC."""
    day = F.date_from_unix_date(F.floor(hour_index(at) / 24).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def fleet_action_trend(install_reports: DataFrame, captures: DataFrame) -> DataFrame:
    """Hosts per month, product and action, as of each month's end.

    The decision depends only on a few facts of an install state, not on the host.  So each host adds
    one to the number of hosts with the same facts in the month of a report, and takes it away in the
    month of its next one.  Summed up over the months this gives the hosts per set of facts, and only these
    few rows are repeated for every month and compared with the release that was the latest then."""
    first, last = install_reports.agg(F.min(_month(F.col("reported_at"))), F.max(_month(F.col("reported_at")))).first()
    if first is None:
        first, last = 0, -1

    # The last report of a host in a month stands for the month.
    order = F.struct(*installs.REPORT_ORDER)
    monthly = (install_reports.groupBy(*installs.STATE_KEYS, _month(F.col("reported_at")).alias("m"))
               .agg(F.max_by(F.struct(*installs.DECISION_INPUTS), order).alias("s")))
    key = versions.version_key(versions.banner_version(F.col("s.version_banner")))
    # Facts that lead to the same decision, written in one way.
    facts = [F.when(F.col("s.pinned_version") != "", F.lit("v")).alias("pinned_version"),
             F.coalesce("s.force", F.lit(False)).alias("force"),
             F.when(F.col("s.version_banner").isNotNull(), F.concat(F.lit("x "), F.concat_ws(".", key.major, key.minor, key.patch))).alias("version_banner")]
    following = F.lead("m").over(Window.partitionBy(*installs.STATE_KEYS).orderBy("m"))  # one row per month at most
    changes = (monthly.select("product", *facts, "m", following.alias("until"))
               .withColumn("c", F.explode(F.array(F.struct("m", F.lit(1).alias("n")), F.struct(F.col("until").alias("m"), F.lit(-1).alias("n"))))).filter("c.m is not null"))
    group = ["product", "pinned_version", "force", "version_banner"]
    steps = changes.groupBy(*group, F.col("c.m").alias("m")).agg(F.sum("c.n").alias("n"))
    along = Window.partitionBy(*group).orderBy("m")
    held = (steps.select(*group, "m", F.sum("n").over(along).alias("hosts"), F.coalesce(F.lead("m").over(along), F.lit(last + 1)).alias("until"))
            .filter("hosts > 0").select(*group, "hosts", F.explode(F.sequence("m", F.col("until") - 1)).alias("m")))

    # The latest release as of each month's end, for as long as no later capture succeeded.
    ok = F.when(F.col("outcome") == releases.OK, F.struct("fetched_at", "response_id"))
    fetched = captures.groupBy("product", _month(F.col("fetched_at")).alias("m")).agg(F.max_by("release_version", ok).alias("latest_version")).filter("latest_version is not null")
    after = F.coalesce(F.lead("m").over(Window.partitionBy("product").orderBy("m")), F.lit(last + 1))
    latest = (fetched.select("product", "latest_version", F.greatest("m", F.lit(first)).alias("m"), F.least(after, F.lit(last + 1)).alias("until"))
              .filter("m < until").select("product", "latest_version", F.explode(F.sequence("m", F.col("until") - 1)).alias("m")))

    decided = installs.decide(held.join(latest, ["product", "m"], "left"))
    month = F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1))
    return decided.groupBy(month.alias("month"), "product", "action").agg(F.sum("hosts").alias("hosts"))


# -- decisions at the time of a report --------------------------------------------------

def report_time_decisions(install_reports: DataFrame, captures: DataFrame) -> DataFrame:
    """What the installer would have decided at each report, against the release known then, and since
    when that release had been announced.  ``captures`` is read twice, so pass stored rows."""
    columns = ["report_id", "host_id", "product", "reported_at", *installs.DECISION_INPUTS]
    ok = captures.filter(F.col("outcome") == releases.OK)
    known = as_of(install_reports.select(*columns).distinct(), ok.withColumnRenamed("release_version", "latest_version"),
                  ["product"], "reported_at", "fetched_at", ["response_id"], ["latest_version"])
    since = releases.release_history(captures).select("product", F.col("release_version").alias("latest_version"), F.col("first_seen").alias("latest_since"))
    return (installs.decide(known.join(since, ["product", "latest_version"], "left"))
            .select("report_id", "host_id", "product", "reported_at", "current_version", "latest_version", "latest_since", "action"))


# -- rollbacks -----------------------------------------------------------------------

def version_rollbacks(install_reports: DataFrame) -> DataFrame:
    """Each unbroken run of reports in which a host ran an older version than it once had: where it
    began, the version before it, the lowest version in it and when the host had caught up again.

    What is known of a history is its greatest version, its number of runs and its last report.  These are
    handed on from span to span, so a very long history is worked on by several tasks."""
    keys, order = installs.STATE_KEYS, installs.REPORT_ORDER
    current = versions.banner_version(F.col("version_banner"))
    reports = (install_reports.select(*keys, *order, current.alias("current_version")).filter(versions.is_valid(F.col("current_version"))).distinct()
               .withColumn("version", versions.version_key(F.col("current_version"))).withColumn("span", span_of(F.col("reported_at"), SPAN_HOURS)))
    highest = running(reports, keys, order, "span", "version", "highest", "max").withColumn("behind", F.col("version") < F.col("highest"))
    steps = with_neighbour(highest, keys, order, ["behind", "current_version"], F.col("span"))
    was_behind = F.coalesce("prev_behind", F.lit(False))
    steps = steps.withColumn("starts", (F.col("behind") & ~was_behind).cast("int"))
    runs = running(steps.filter(F.col("behind") | was_behind), keys, order, "span", "starts", "run", "sum")
    behind, at = F.col("behind"), F.struct(*order)
    lowest = F.min_by("current_version", F.when(behind, F.struct("version", *order)))
    return (runs.groupBy(*keys, "run").agg(
        F.min_by(F.struct("report_id", "reported_at", "prev_current_version"), F.when(behind, at)).alias("f"), lowest.alias("lowest_version"),
        F.max(F.when(~behind, F.col("reported_at"))).alias("recovered_at"))
        .select(*keys, "f.report_id", F.col("f.reported_at").alias("fell_at"), F.col("f.prev_current_version").alias("from_version"), "lowest_version", "recovered_at"))


# -- services after an update --------------------------------------------------------

def release_service_impact(install_reports: DataFrame) -> DataFrame:
    """How often a running service was found stopped after its host moved to each version, beside the
    product's usual share: that between two reports of one version.

    A report counts if its version is valid and it says whether the service ran."""
    current = versions.banner_version(F.col("version_banner"))
    reports = (install_reports.select(*installs.STATE_KEYS, *installs.REPORT_ORDER, current.alias("current_version"), "service_running")
               .filter(versions.is_valid(F.col("current_version")) & F.col("service_running").isNotNull()).distinct())
    steps = with_neighbour(reports, installs.STATE_KEYS, installs.REPORT_ORDER, ["current_version", "service_running"], span_of(F.col("reported_at"), SPAN_HOURS))
    now, before = versions.version_key(F.col("current_version")), versions.version_key(F.col("prev_current_version"))
    stopped = F.count_if(~F.col("service_running"))
    counts = (steps.filter(F.col("prev_service_running") & (now >= before)).groupBy("product", (now > before).alias("update"), "current_version")
              .agg(F.count(F.lit(1)).alias("updates"), stopped.alias("stopped")))
    usual = counts.filter(~F.col("update")).groupBy("product").agg((F.sum("stopped") / F.sum("updates")).alias("usual_share"))
    return (counts.filter("update").join(usual, "product", "left")
            .select("product", "current_version", "updates", "stopped", (F.col("stopped") / F.col("updates")).alias("stopped_share"), "usual_share"))


# -- blocked updates -----------------------------------------------------------------

def _periods(rows: DataFrame, keys: list[str], at: str, tie: str, facts: list[str]) -> DataFrame:
    """Periods of equal facts per key: ``start`` and ``stop`` (null if still open).  Of rows with equal
    times the one with the greatest ``tie`` counts."""
    moments = rows.groupBy(*keys, F.col(at).alias("start")).agg(F.max_by(F.struct(*facts), tie).alias("f"))
    changes = with_neighbour(moments, keys, ["start"], ["f"], span_of(F.col("start"), SPAN_HOURS)).filter((F.col("seq") == 1) | ~F.col("f").eqNullSafe(F.col("prev_f")))
    following = with_neighbour(changes.select(*keys, "start", "f"), keys, ["start"], ["start"], span_of(F.col("start"), SPAN_HOURS), reverse=True, prefix="next_")
    return following.select(*keys, "start", F.col("next_start").alias("stop"), "f.*")


def _overlap(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Common parts of the periods of both tables with equal keys."""
    right = right.withColumnsRenamed({"start": "_start", "stop": "_stop"})
    both = left.join(right, keys).filter((F.col("stop").isNull() | (F.col("_start") < F.col("stop"))) & (F.col("_stop").isNull() | (F.col("start") < F.col("_stop"))))
    return both.withColumn("start", F.greatest("start", "_start")).withColumn("stop", F.least("stop", "_stop")).drop("_start", "_stop")


def blocked_updates(host_reports: DataFrame, install_reports: DataFrame, captures: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Periods in which a host was due for an upgrade while its platform was unsupported, with the reason.

    Whether a version is due depends on the product's releases alone, so its due periods are found once
    per installed version.  They are then laid over the periods of the hosts that ran it, and those over the
    periods in which the host was unsupported.  Neighbouring parts with one reason are one period.
    ``store`` writes the rows of a step under a name and returns the stored rows."""
    reason = platforms.classify(host_reports.select("host_id", "reported_at", "report_id", *platforms.FACTS))
    checked = _periods(reason, ["host_id"], "reported_at", "report_id", ["outcome"])
    unsupported = store(checked.filter(F.col("outcome") != platforms.OK).withColumnRenamed("outcome", "reason"), "unsupported_periods")

    # States that are upgraded as soon as a newer valid release is out.
    waiting = F.coalesce(F.col("pinned_version") == "", F.lit(True)) & ~F.coalesce("force", F.lit(False))
    version = F.when(waiting, versions.version_key(versions.banner_version(F.col("version_banner"))))
    states = _periods(install_reports.withColumn("version", version), installs.STATE_KEYS, "reported_at", "report_id", ["version"]).filter("version is not null")
    states = store(states.join(unsupported.select("host_id").distinct(), "host_id", "left_semi"), "waiting_installs")

    ok = captures.filter(F.col("outcome") == releases.OK).withColumn("latest", versions.version_key(F.col("release_version")))
    latest = store(_periods(ok, ["product"], "fetched_at", "response_id", ["latest"]).filter("latest is not null"), "latest_periods")
    newer = (states.select("product", "version").distinct().join(latest, "product").filter(F.col("latest") > F.col("version")))
    due = store(_joined(newer, ["product", "version"], []), "due_periods")

    parts = store(_overlap(_overlap(states, due, ["product", "version"]), unsupported, ["host_id"]), "blocked_parts")
    return _joined(parts, installs.STATE_KEYS, ["reason"]).select(
        *installs.STATE_KEYS, F.col("start").alias("blocked_from"), F.col("stop").alias("blocked_to"), "reason")


def _joined(periods: DataFrame, keys: list[str], facts: list[str]) -> DataFrame:
    """Periods that follow each other without a gap and with equal facts, made one."""
    span = span_of(F.col("start"), SPAN_HOURS)
    steps = with_neighbour(periods.select(*keys, "start", "stop", *facts), keys, ["start"], ["stop", *facts], span).withColumn("span", span)
    goes_on = (F.col("seq") > 1) & F.col("start").eqNullSafe(F.col("prev_stop"))
    for fact in facts:
        goes_on &= F.col(fact) == F.col(f"prev_{fact}")
    numbered = running(steps.withColumn("new", (~goes_on).cast("int")), keys, ["start"], "span", "new", "number", "sum")
    return numbered.groupBy(*keys, "number", *facts).agg(F.min("start").alias("start"), F.max_by("stop", "start").alias("stop")).drop("number")


# DuckDB SQL over the input tables, stating what these jobs return.  It compares every row with every
# moment in question, where the jobs above work in order.

_HISTORY_SQL = "history AS (SELECT product, release_version, min(fetched_at) AS first_seen FROM captures WHERE outcome = 'ok' GROUP BY 1, 2)"
_BANNER = installs.BANNER_VERSION_SQL

RELEASE_UPTAKE_SQL = f"""WITH {releases.CAPTURES_SQL}, {_HISTORY_SQL},
taken AS (SELECT host_id, product, {_BANNER} AS release_version, min(reported_at) AS taken_at
          FROM install_reports WHERE version_banner IS NOT NULL GROUP BY 1, 2, 3),
lags AS (SELECT product, release_version, epoch_us(taken_at) - epoch_us(first_seen) AS lag
         FROM history JOIN taken USING (product, release_version))
SELECT product, release_version, any_value(first_seen) AS announced_at, count(lag) AS hosts, count(*) FILTER (WHERE lag < 0) AS early_hosts,
       median(lag) FILTER (WHERE lag >= 0) / 1000000 AS median_lag_seconds
FROM history LEFT JOIN lags USING (product, release_version) GROUP BY 1, 2"""


def _decisions_sql(states: str, latest: str) -> str:
    """``decisions`` of install states and their latest releases, both given as queries."""
    return f"""current_installs AS ({states}), latest AS ({latest}), {installs.DECISIONS_SQL}"""


# The product column carries the month, so that each month has states and a latest release of its own.
FLEET_ACTION_TREND_SQL = f"""WITH {releases.CAPTURES_SQL},
months AS (SELECT unnest(generate_series(date_trunc('month', min(reported_at)), date_trunc('month', max(reported_at)), INTERVAL 1 MONTH)) AS month FROM install_reports),
{_decisions_sql('''SELECT * REPLACE ({'p': product, 'm': month} AS product) FROM install_reports JOIN months ON reported_at < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, host_id, product ORDER BY reported_at DESC, report_id DESC) = 1''',
'''SELECT {'p': product, 'm': month} AS product, release_version FROM captures JOIN months ON fetched_at < month + INTERVAL 1 MONTH WHERE outcome = 'ok'
  QUALIFY row_number() OVER (PARTITION BY month, product ORDER BY fetched_at DESC, response_id DESC) = 1''')}
SELECT CAST(product.m AS DATE) AS month, product.p AS product, action, count(*) AS hosts FROM decisions GROUP BY 1, 2, 3"""

REPORT_TIME_DECISIONS_SQL = f"""WITH {releases.CAPTURES_SQL}, {_HISTORY_SQL},
reports AS (SELECT DISTINCT * EXCLUDE (received_at) FROM install_reports),
{_decisions_sql('''SELECT r.* REPLACE ({'p': r.product, 'r': r.report_id} AS product) FROM reports r''',
'''SELECT {'p': r.product, 'r': r.report_id} AS product, release_version FROM reports r JOIN captures c ON c.product = r.product AND fetched_at <= reported_at
  WHERE outcome = 'ok' QUALIFY row_number() OVER (PARTITION BY r.report_id ORDER BY fetched_at DESC, response_id DESC) = 1''')}
SELECT report_id, host_id, d.product.p AS product, reported_at, current_version, latest_version, first_seen AS latest_since, action
FROM decisions d LEFT JOIN history h ON h.product = d.product.p AND h.release_version = d.latest_version"""

VERSION_ROLLBACKS_SQL = f"""
WITH banners AS (SELECT DISTINCT host_id, product, report_id, reported_at, {_BANNER} AS current_version FROM install_reports),
parts AS (SELECT *, {releases.version_parts_sql('current_version', 'c_')} FROM banners),
valid AS (SELECT *, [c_maj, c_min, c_pat] AS version FROM parts WHERE c_ok),
compared AS (SELECT *, coalesce(version < max(version) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS behind,
                    lag(current_version) OVER w AS before, lead(reported_at) OVER w AS next_at
             FROM valid WINDOW w AS (PARTITION BY host_id, product ORDER BY reported_at, report_id)),
runs AS (SELECT *, count(*) FILTER (WHERE NOT behind) OVER (PARTITION BY host_id, product ORDER BY reported_at, report_id) AS run FROM compared)
SELECT host_id, product, min_by(report_id, (reported_at, report_id)) AS report_id, min(reported_at) AS fell_at, min_by(before, (reported_at, report_id)) AS from_version,
       min_by(current_version, (version, reported_at, report_id)) AS lowest_version,
       CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS recovered_at
FROM runs WHERE behind GROUP BY host_id, product, run"""

RELEASE_SERVICE_IMPACT_SQL = f"""
WITH banners AS (SELECT DISTINCT host_id, product, report_id, reported_at, service_running, {_BANNER} AS current_version FROM install_reports),
parts AS (SELECT *, {releases.version_parts_sql('current_version', 'c_')} FROM banners),
pairs AS (SELECT *, [c_maj, c_min, c_pat] AS v, lag([c_maj, c_min, c_pat]) OVER w AS u, lag(service_running) OVER w AS ran
          FROM parts WHERE c_ok AND service_running IS NOT NULL WINDOW w AS (PARTITION BY host_id, product ORDER BY reported_at, report_id)),
usual AS (SELECT product, count(*) FILTER (WHERE NOT service_running) / count(*) AS usual_share FROM pairs WHERE ran AND v = u GROUP BY 1)
SELECT product, current_version, count(*) AS updates, count(*) FILTER (WHERE NOT service_running) AS stopped,
       count(*) FILTER (WHERE NOT service_running) / count(*) AS stopped_share, any_value(usual_share) AS usual_share
FROM pairs LEFT JOIN usual USING (product) WHERE ran AND v > u GROUP BY 1, 2"""
