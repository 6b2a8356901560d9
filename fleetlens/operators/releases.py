"""Release lookups: from captured API responses to release tables.

A capture is one saved HTTP response of a product's "latest release"
endpoint.  The installer reads one such response and stops on bad input; here
every capture becomes a row with an outcome, so a whole archive of captures
can be audited at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import http, versions
from fleetlens.functions.times import hour_index, seconds_between, utc_date
from fleetlens.operators.state import with_neighbour

OK, HTTP_ERROR, NO_TAG = "ok", "http_error", "no_tag"

RELEASE_COLUMNS = ["response_id", "product", "fetched_at", "http_status", "release_version", "outcome"]


def classify_captures(api_responses: DataFrame) -> DataFrame:
    """Per-row release extraction, without removing repeated deliveries.

    Narrow (no shuffle): the large ``raw`` column is read, parsed and dropped
    in the same stage.  Body, status and tag are computed once as columns and
    later steps refer to them, so no parse is repeated per use.  Extra
    input columns such as ``received_at`` are kept.
    """
    keep = [c for c in api_responses.columns if c != "raw"]
    split = api_responses.select(
        *keep,
        http.http_status(F.col("raw")).alias("http_status"),
        http.response_body(F.col("raw")).alias("_body"))
    parsed = split.select(*keep, "http_status", http.top_level_string(F.col("_body"), "tag_name").alias("_tag"))
    status, tag = F.col("http_status"), F.col("_tag")
    outcome = (F.when(status.isNull() | (status < 200) | (status > 299), F.lit(HTTP_ERROR))
               .when(tag.isNull() | (tag == ""), F.lit(NO_TAG))
               .otherwise(F.lit(OK)))
    return (parsed.withColumn("outcome", outcome)
            .withColumn("release_version", F.when(F.col("outcome") == OK, versions.normalize_version(tag)))
            .select(*keep, "http_status", "release_version", "outcome"))


def extract_releases(api_responses: DataFrame) -> DataFrame:
    """One release row per distinct capture.

    Repeated deliveries of a capture are identical rows, so their extracted
    rows are identical too; removing them after extraction means only the small
    extracted columns are shuffled, never the raw response text.
    """
    return classify_captures(api_responses).select(*RELEASE_COLUMNS).distinct()


def latest_releases(releases: DataFrame) -> DataFrame:
    """Each product's latest release: the successful capture with the greatest
    (fetched_at, response_id) -- the most recently fetched, not the highest
    version.  Accepts extracted captures with or without repeated deliveries.

    Unsuccessful captures get a null ordering, which ``max_by`` ignores,
    instead of being filtered out: a filter would be pushed into the parsing
    step and repeat it.  Products with no successful capture are dropped
    after the aggregate.
    """
    ordering = F.when(F.col("outcome") == OK, F.struct("fetched_at", "response_id"))
    picked = F.max_by(F.struct("release_version", "fetched_at", "response_id"), ordering).alias("_latest")
    return (releases.groupBy("product").agg(picked)
            .filter(F.col("_latest").isNotNull())
            .select("product", "_latest.release_version", "_latest.fetched_at", "_latest.response_id"))


def release_history(releases: DataFrame) -> DataFrame:
    """Every release a product's API announced, first and last seen.  Only
    successful captures carry a version; the group of the others is dropped
    after the aggregate, for the same reason as in ``latest_releases``."""
    ok = F.col("outcome") == OK
    return (releases.groupBy("product", "release_version")
            .agg(F.min(F.when(ok, F.col("fetched_at"))).alias("first_seen"),
                 F.max(F.when(ok, F.col("fetched_at"))).alias("last_seen"),
                 F.count_distinct(F.when(ok, F.col("response_id"))).alias("captures"))
            .filter(F.col("captures") > 0))


def fetch_health_daily(releases: DataFrame) -> DataFrame:
    """Release lookups per product and UTC day, split by outcome."""
    counts = (releases.groupBy("product", utc_date(F.col("fetched_at")).alias("day"))
              .agg(F.count(F.lit(1)).alias("captures"),
                   F.count_if(F.col("outcome") == OK).alias("ok"),
                   F.count_if(F.col("outcome") == HTTP_ERROR).alias("http_error"),
                   F.count_if(F.col("outcome") == NO_TAG).alias("no_tag")))
    return counts.withColumn("error_share", F.col("http_error") / F.col("captures"))


def latest_version_regressions(releases: DataFrame) -> DataFrame:
    """Captures announcing an older release than the capture just before them
    (per product, by fetched_at then response_id), among successful captures
    with valid versions."""
    valid = (releases.filter((F.col("outcome") == OK) & versions.is_valid(F.col("release_version")))
             .select("response_id", "product", "fetched_at", "release_version"))
    ordered = with_neighbour(valid, ["product"], ["fetched_at", "response_id"], ["release_version"],
                             hour_index(F.col("fetched_at")))
    older = (versions.version_key(F.col("release_version"))
             < versions.version_key(F.col("prev_release_version")))
    return (ordered.filter((F.col("seq") > 1) & older)
            .select("response_id", "product", "fetched_at", "release_version",
                    F.col("prev_release_version").alias("previous_version")))


def capture_lag_quantiles(api_responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: distinct captures and estimated median, 95th and 99th
    percentile of the delay from fetch to capture landing, in seconds.

    ``percentile_approx`` merges sketches partially, so a product holding most
    captures is never sorted in one task; ``accuracy`` bounds the rank error
    to about 1/accuracy of the product's captures.
    """
    lag = seconds_between(F.col("fetched_at"), F.col("received_at"))
    per_capture = api_responses.select("response_id", "product", lag.alias("lag")).distinct()
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (per_capture.groupBy("product")
            .agg(F.count(F.lit(1)).alias("captures"), q.alias("_q"))
            .select("product", "captures", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))



# DuckDB SQL over the input tables (registered as views under their names),
# stating what the release jobs return.  Kept beside the jobs so tests can
# compare the two.

CAPTURES_SQL = r"""
captures AS (
  SELECT response_id, product, fetched_at, http_status,
         CASE WHEN outcome = 'ok' THEN 'v' || regexp_replace(tag, '^v', '') END AS release_version,
         outcome
  FROM (
    SELECT *,
           CASE WHEN http_status IS NULL OR http_status < 200 OR http_status > 299 THEN 'http_error'
                WHEN tag IS NULL OR tag = '' THEN 'no_tag'
                ELSE 'ok' END AS outcome
    FROM (
      SELECT response_id, product, fetched_at, http_status,
             CASE WHEN json_valid(body) THEN json_extract_string(body, '$.tag_name') END AS tag
      FROM (
        SELECT response_id, product, fetched_at,
               TRY_CAST(NULLIF(regexp_extract(raw, '^[^ \t\n]*[ \t]+([0-9]{3})([^0-9]|$)', 1), '')
                        AS INTEGER) AS http_status,
               regexp_replace(raw, '(?s)^(HTTP/.*?\r\n\r\n)+', '') AS body
        FROM (SELECT DISTINCT response_id, product, fetched_at, raw FROM api_responses)))))"""

LATEST_SQL = r"""
latest AS (
  SELECT product, release_version, fetched_at, response_id
  FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM captures WHERE outcome = 'ok')
  WHERE rn = 1)"""

EXTRACT_RELEASES_SQL = f"WITH {CAPTURES_SQL} SELECT * FROM captures"

LATEST_RELEASES_SQL = f"WITH {CAPTURES_SQL}, {LATEST_SQL} SELECT * FROM latest"

RELEASE_HISTORY_SQL = f"""WITH {CAPTURES_SQL}
SELECT product, release_version, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT response_id) AS captures
FROM captures WHERE outcome = 'ok' GROUP BY product, release_version"""

FETCH_HEALTH_DAILY_SQL = f"""WITH {CAPTURES_SQL}
SELECT product, CAST(fetched_at AS DATE) AS day, count(*) AS captures,
       count(*) FILTER (WHERE outcome = 'ok') AS ok,
       count(*) FILTER (WHERE outcome = 'http_error') AS http_error,
       count(*) FILTER (WHERE outcome = 'no_tag') AS no_tag,
       count(*) FILTER (WHERE outcome = 'http_error') / count(*) AS error_share
FROM captures GROUP BY 1, 2"""


# A valid version, in the SQL dialect: 'v', three decimal parts without
# leading zeros, optionally '-' and anything.
VALID_VERSION_SQL = r"(?s)^v(0|[1-9][0-9]{0,8})\.(0|[1-9][0-9]{0,8})\.(0|[1-9][0-9]{0,8})(-.*)?$"


def version_parts_sql(col: str, prefix: str) -> str:
    """SQL columns <prefix>ok, <prefix>maj, <prefix>min, <prefix>pat for a version column."""
    pattern = VALID_VERSION_SQL
    ok = f"regexp_matches({col}, '{pattern}')"
    parts = [f"CASE WHEN {ok} THEN CAST(regexp_extract({col}, '{pattern}', {i}) AS INTEGER) END AS {prefix}{n}"
             for i, n in ((1, "maj"), (2, "min"), (3, "pat"))]
    return ", ".join([f"{ok} AS {prefix}ok", *parts])


def greater_sql(a: str, b: str) -> str:
    """SQL: version parts ``a`` compare greater than ``b`` (major, minor, patch)."""
    return (f"({a}maj > {b}maj OR ({a}maj = {b}maj AND ({a}min > {b}min "
            f"OR ({a}min = {b}min AND {a}pat > {b}pat))))")


LATEST_VERSION_REGRESSIONS_SQL = f"""WITH {CAPTURES_SQL},
valid AS (SELECT response_id, product, fetched_at, release_version, {version_parts_sql('release_version', 'v_')}
          FROM captures WHERE outcome = 'ok'),
ordered AS (
  SELECT *, lag(release_version) OVER w AS previous_version, lag(v_maj) OVER w AS p_maj,
         lag(v_min) OVER w AS p_min, lag(v_pat) OVER w AS p_pat
  FROM valid WHERE v_ok
  WINDOW w AS (PARTITION BY product ORDER BY fetched_at, response_id))
SELECT response_id, product, fetched_at, release_version, previous_version
FROM ordered WHERE previous_version IS NOT NULL AND {greater_sql('p_', 'v_')}"""

STREAMING_FETCH_HEALTH_SQL = f"""WITH {CAPTURES_SQL},
arrivals AS (SELECT DISTINCT response_id, received_at FROM api_responses),
timed AS (SELECT c.*, date_trunc('hour', c.fetched_at) AS window_start, a.received_at
          FROM captures c JOIN arrivals a USING (response_id))
SELECT product, window_start,
       count(*) FILTER (WHERE received_at < window_start + INTERVAL 2 HOURS AND outcome = 'ok') AS ok,
       count(*) FILTER (WHERE received_at < window_start + INTERVAL 2 HOURS AND outcome = 'http_error') AS http_error,
       count(*) FILTER (WHERE received_at < window_start + INTERVAL 2 HOURS AND outcome = 'no_tag') AS no_tag,
       count(*) FILTER (WHERE received_at >= window_start + INTERVAL 2 HOURS) AS late
FROM timed GROUP BY 1, 2"""
