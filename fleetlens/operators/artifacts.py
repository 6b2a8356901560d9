"""Release files: listing, digest parsing, checksum verification, archive
expansion and what an install from an archive would place.

Content is hashed in the scan stage and dropped right away, so joins and
shuffles here only ever move paths and short hex strings, never file bytes.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import archives, digests, paths

OK, MISMATCH, UNVERIFIABLE, NO_DIGEST = "ok", "mismatch", "unverifiable", "no_digest"
# Paths whose hashes every task gets at a time: about 100 MB.
VERIFIED_AT_ONCE = 4_000_000
ORPHAN_DIGEST, NOTHING_TO_INSTALL, MISSING = "orphan_digest", "nothing_to_install", "missing"


def sha256_hex(content) -> F.Column:
    return F.sha2(content, 256)


def artifact_listing(files: DataFrame) -> DataFrame:
    """Each file with its byte length and SHA-256."""
    return files.select("path", F.octet_length("content").cast("bigint").alias("length"),
                        sha256_hex(F.col("content")).alias("sha256"))


def parse_digests(digest_files: DataFrame) -> DataFrame:
    """The archive each digest describes and the expected SHA-256 text,
    read exactly as the installer reads it."""
    unverifiable = digests.is_unverifiable(F.col("body"))
    return digest_files.select(
        digests.archive_path(F.col("path")).alias("archive_path"),
        unverifiable.alias("unverifiable"),
        F.when(~unverifiable, digests.expected_sha256(F.col("body"))).alias("expected_sha256"))


def digest_algorithm_coverage(digest_files: DataFrame) -> DataFrame:
    """Which digest algorithms each published digest file lists: the distinct
    names before ``=`` on its lines, sorted, and how many lines carry a
    256-bit digest (exactly one is needed for a file to verify)."""
    lines = F.split(F.col("body"), "\n")
    named = F.filter(lines, lambda line: line.contains("="))
    algorithms = F.array_sort(F.array_distinct(F.transform(named, lambda line: F.substring_index(line, "=", 1))))
    return digest_files.select(
        digests.archive_path(F.col("path")).alias("archive_path"),
        algorithms.alias("algorithms"),
        F.size(F.filter(lines, lambda line: line.contains("256="))).cast("bigint").alias("sha256_lines"))


def _hashed(files: DataFrame) -> DataFrame:
    return files.select("path", sha256_hex(F.col("content")).alias("actual_sha256"))


def verify_checksums(files: DataFrame, digest_files: DataFrame) -> DataFrame:
    """Every file with its checksum outcome against the digest published beside
    it (the digest file whose path is the file's path plus ``.dgst``).

    Digests without a file are ignored.  Files are hashed before the join, so
    the join moves (path, hash) pairs only.
    """
    return verify_hashed(_hashed(files), digest_files)


def verify_hashed(hashed: DataFrame, digest_files: DataFrame) -> DataFrame:
    """``verify_checksums`` for files already reduced to (path, actual_sha256)."""
    unverifiable = digests.is_unverifiable(F.col("body"))
    parsed = digest_files.select(
        F.col("path").alias("_digest_path"), unverifiable.alias("unverifiable"),
        F.when(~unverifiable, digests.expected_sha256(F.col("body"))).alias("expected_sha256"))
    joined = hashed.join(parsed, F.concat(hashed["path"], F.lit(digests.DIGEST_SUFFIX)) == parsed["_digest_path"],
                         "left")
    outcome = (F.when(F.col("_digest_path").isNull(), F.lit(NO_DIGEST))
               .when(F.col("unverifiable"), F.lit(UNVERIFIABLE))
               .when(F.col("expected_sha256") == F.col("actual_sha256"), F.lit(OK))
               .otherwise(F.lit(MISMATCH)))
    return joined.select("path", "expected_sha256", "actual_sha256", outcome.alias("outcome"))


def digest_reconciliation(files: DataFrame, digest_files: DataFrame) -> DataFrame:
    """Files and digests reconciled both ways: every archive path that is a
    file or is described by a digest, with the checksum outcome or
    'orphan_digest'."""
    verified = verify_checksums(files, digest_files).select("path", "outcome", F.lit(True).alias("has_file"))
    described = (digest_files.select(digests.archive_path(F.col("path")).alias("path"))
                 .distinct().withColumn("has_digest", F.lit(True)))
    both = verified.join(described, "path", "full")
    return both.select(
        "path",
        F.coalesce(F.col("has_file"), F.lit(False)).alias("has_file"),
        F.coalesce(F.col("has_digest"), F.lit(False)).alias("has_digest"),
        F.coalesce(F.col("outcome"), F.lit(ORPHAN_DIGEST)).alias("outcome"))


def with_kind(files: DataFrame) -> DataFrame:
    """Add what kind of file a path names by its suffix, and whether it is hidden."""
    path = F.col("path")
    kind = F.when(path.endswith(".zip"), F.lit("archive")).when(path.endswith(digests.DIGEST_SUFFIX), F.lit("digest")).otherwise(F.lit("stray"))
    return files.select("path", kind.alias("kind"), F.substring_index(path, "/", -1).rlike("^[._]").alias("hidden"), *(c for c in files.columns if c != "path"))


def folder_listing(files: DataFrame) -> DataFrame:
    """Every file of whole folders with length, hash and kind by its suffix,
    and the text of digest files."""
    return with_kind(files.select(
        "path", F.octet_length("content").cast("bigint").alias("length"), sha256_hex(F.col("content")).alias("sha256"),
        F.when(F.col("path").endswith(digests.DIGEST_SUFFIX), F.col("content").cast("string")).alias("body")))


def folder_audit(listing: DataFrame) -> DataFrame:
    """One row per listed file: archives with their checksum outcome against
    the digest file beside them, digests with whether their file exists."""
    described = listing.filter(F.col("kind") == "digest")
    archive = verify_hashed(listing.filter(F.col("kind") == "archive").select("path", F.col("sha256").alias("actual_sha256")),
                            described.select("path", "body")).select("path", "outcome")
    digest = (described.select("path", digests.archive_path(F.col("path")).alias("_file"))
              .join(listing.select(F.col("path").alias("_file"), F.lit(OK).alias("_found")), "_file", "left")
              .select("path", F.coalesce("_found", F.lit(ORPHAN_DIGEST)).alias("outcome")))
    return listing.drop("body").join(archive.unionByName(digest), "path", "left")


def repair_plan(audit: DataFrame) -> DataFrame:
    """Every archive of a folder audit that is damaged, unverifiable or lost, with the number of verified
    copies of the same asset and one that can replace it.

    ``digest_only`` says that the archive equals a verified copy, so only its digest has to be replaced.
    Copies are counted per asset before they are joined, so an asset on very many sites stays one row."""
    lost = (audit.filter((F.col("outcome") == ORPHAN_DIGEST) & F.col("path").endswith(f".zip{digests.DIGEST_SUFFIX}"))
            .select(digests.archive_path(F.col("path")).alias("path"), F.lit(None).cast("string").alias("sha256"), F.lit(MISSING).alias("outcome")))
    listed = audit.filter(F.col("kind") == "archive").select("path", "sha256", "outcome")
    broken = (listed.filter(F.col("outcome") != OK).union(lost)
              .select("path", paths.asset_of(F.col("path")).alias("asset"), F.col("outcome").alias("problem"), "sha256").filter("asset is not null"))
    good = listed.filter(F.col("outcome") == OK).select(paths.asset_of(F.col("path")).alias("asset"), "sha256", "path")
    equal = good.groupBy("asset", "sha256").agg(F.count(F.lit(1)).alias("n"), F.min("path").alias("equal_source"))
    copies = equal.groupBy("asset").agg(F.sum("n").alias("copies"), F.min("equal_source").alias("any_source"))
    return (broken.join(copies, "asset", "left").join(equal.drop("n"), ["asset", "sha256"], "left")
            .select("path", "asset", "problem", F.coalesce("copies", F.lit(0)).alias("copies"), F.col("equal_source").isNotNull().alias("digest_only"),
                    F.coalesce("equal_source", "any_source").alias("source")))


def expand_archives(files: DataFrame, limit: int = archives.DEFAULT_LIMIT) -> DataFrame:
    """One row per file member of each ZIP archive, or one 'corrupt' or
    'too_large' row for an archive that cannot be expanded in full.

    Runs in Python workers over Arrow batches (``mapInArrow``); the
    session's ``spark.sql.execution.arrow.maxBytesPerBatch`` keeps a batch of
    large archives within worker memory.  No shuffle: each archive is
    expanded where it is read.
    """
    return files.select("path", "content").mapInArrow(
        partial(archives.expand_batches, limit=limit), archives.MEMBER_DDL)


def expansion_outcomes(expanded: DataFrame) -> DataFrame:
    """One row per archive path with its expansion outcome.

    An archive's rows share one outcome, so any row's value will do; the
    aggregate runs partially before the shuffle.
    """
    return expanded.groupBy("path").agg(F.any_value("outcome").alias("expand_outcome"))


def verified_files(files: DataFrame, verification: DataFrame, at_once: int = VERIFIED_AT_ONCE) -> DataFrame:
    """The files that ``verification`` (of ``verify_checksums``) marks 'ok', picked where they are read.

    Tasks get the verified paths as 8-byte hashes, so no content is shuffled.  Of more than about
    ``at_once`` paths they get a share at a time, and the files are read once per share."""
    ok = verification.filter(F.col("outcome") == OK).select(F.xxhash64("path").alias("_key")).distinct()
    shares = max(1, -(-ok.count() // at_once))
    keyed = files.withColumn("_key", F.xxhash64("path"))
    picked = [keyed.join(F.broadcast(ok.filter(F.pmod("_key", F.lit(shares)) == i)), "_key", "left_semi") for i in range(shares)]
    return reduce(DataFrame.union, picked).drop("_key")


def verified_members(files: DataFrame, verification: DataFrame, limit: int = archives.DEFAULT_LIMIT) -> DataFrame:
    """Expansion of exactly the archives that ``verification`` marks 'ok'; no other one is opened.

    The small member rows are joined with the paths themselves too, in case two paths have one hash."""
    ok = verification.filter(F.col("outcome") == OK).select("path")
    return expand_archives(verified_files(files, verification), limit).join(ok, "path", "left_semi")


def archive_completeness(expanded: DataFrame) -> DataFrame:
    """For each fully expanded archive, which files an install needs are present."""
    ok = expanded.filter(F.col("outcome") == archives.OK).withColumn("_p", paths.product_of(F.col("path")))
    member, p = F.col("member"), F.col("_p")

    def has(name):
        return F.max(member == name)

    agg = ok.groupBy("path").agg(
        F.first("_p").alias("product"),
        has(p).alias("has_binary"),
        has(F.concat(p, F.lit("ctl"))).alias("has_ctl"),
        has(F.lit("geoip.dat")).alias("has_geoip"),
        has(F.lit("geosite.dat")).alias("has_geosite"),
        (has(F.concat(F.lit("systemd/system/"), p, F.lit(".service")))
         & has(F.concat(F.lit("systemd/system/"), p, F.lit("@.service")))).alias("has_units"),
        F.count(F.lit(1)).alias("members"),
        F.sum("size").alias("expanded_bytes"))
    complete = F.col("has_binary") & F.col("has_geoip") & F.col("has_geosite") & F.col("has_units")
    return agg.withColumn("complete", complete)


def placements(product, member):
    """Where the installer places a member of a product's archive, and its
    mode; null destination for members it does not place."""
    bin_dir, share_dir, unit_dir = "/usr/local/bin/", "/usr/local/share/", "/etc/systemd/system/"
    unit_prefix = F.concat(F.lit("systemd/system/"), product)
    is_bin = (member == product) | (member == F.concat(product, F.lit("ctl")))
    is_geo = member.isin("geoip.dat", "geosite.dat")
    is_unit = ((member == F.concat(unit_prefix, F.lit(".service")))
               | (member == F.concat(unit_prefix, F.lit("@.service"))))
    destination = (F.when(is_bin, F.concat(F.lit(bin_dir), member))
                   .when(is_geo, F.concat(F.lit(share_dir), product, F.lit("/"), member))
                   .when(is_unit, F.concat(F.lit(unit_dir), F.substring_index(member, "/", -1))))
    mode = F.when(is_bin, F.lit("755")).when(is_geo | is_unit, F.lit("644"))
    return destination, mode


def local_archive_install(expanded: DataFrame) -> DataFrame:
    """What an install from each local archive would place, without checksum:
    one row per placed member, or one row saying why nothing is placed.

    One pass over the expansion: a window per archive path tells whether any
    member is placed, so the (expensive) expansion is never evaluated twice.
    """
    product = paths.product_of(F.col("path"))
    destination, mode = placements(product, F.col("member"))
    per_archive = Window.partitionBy("path")
    rows = (expanded.select("path", "member", destination.alias("destination"), mode.alias("mode"), "outcome")
            .withColumn("_placed", F.max(F.col("destination").isNotNull()).over(per_archive))
            .withColumn("_rn", F.row_number().over(per_archive.orderBy("member"))))
    is_ok = F.col("outcome") == archives.OK
    keep = (~is_ok | F.col("destination").isNotNull() | (~F.col("_placed") & (F.col("_rn") == 1)))
    nothing = is_ok & ~F.col("_placed")
    return rows.filter(keep).select(
        "path",
        F.when(~nothing, F.col("member")).alias("member"),
        F.when(~nothing, F.col("destination")).alias("destination"),
        F.when(~nothing, F.col("mode")).alias("mode"),
        F.when(nothing, F.lit(NOTHING_TO_INSTALL)).otherwise(F.col("outcome")).alias("outcome"))


def archive_member_conflicts(expanded: DataFrame) -> DataFrame:
    """Member names that occur more than once in one fully expanded archive.
    Extracting such an archive keeps only the last copy, so the install
    depends on entry order; ``copies`` counts the entries and ``variants``
    their distinct contents."""
    ok = expanded.filter(F.col("outcome") == archives.OK)
    return (ok.groupBy("path", "member")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("member_sha256").alias("variants"))
            .filter(F.col("copies") > 1))


def mirror_consistency(files: DataFrame) -> DataFrame:
    """Release assets whose copies on different mirrors differ in content."""
    hashed = (files.select(paths.asset_of(F.col("path")).alias("asset"), sha256_hex(F.col("content")).alias("h"))
              .filter(F.col("asset").isNotNull()))  # files outside release folders are no assets
    return (hashed.groupBy("asset")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("h").alias("variants"))
            .withColumn("consistent", F.col("variants") == 1))


# DuckDB SQL over the input tables, stating what the file jobs return.

ARTIFACT_LISTING_SQL = "SELECT path, octet_length(content) AS length, sha256(content) AS sha256 FROM artifact_files"

PARSED_DIGESTS_SQL = r"""
parsed_digests AS (
  SELECT path AS digest_path, regexp_replace(path, '\.dgst$', '') AS archive_path,
         rtrim(body, chr(10)) = 'Not Found' AS unverifiable,
         CASE WHEN rtrim(body, chr(10)) <> 'Not Found' THEN
              rtrim(array_to_string(list_transform(
                  list_filter(string_split(body, chr(10)), lambda l: contains(l, '256=')),
                  lambda l: split_part(l, '= ', 2)), chr(10)), chr(10)) END AS expected_sha256
  FROM artifact_digests)"""

VERIFIED_SQL = f"""
{PARSED_DIGESTS_SQL},
verified AS (
  SELECT f.path, d.expected_sha256, f.actual_sha256,
         CASE WHEN d.digest_path IS NULL THEN 'no_digest'
              WHEN d.unverifiable THEN 'unverifiable'
              WHEN d.expected_sha256 = f.actual_sha256 THEN 'ok'
              ELSE 'mismatch' END AS outcome
  FROM (SELECT path, sha256(content) AS actual_sha256 FROM artifact_files) f
  LEFT JOIN parsed_digests d ON d.digest_path = f.path || '.dgst')"""

PARSE_DIGESTS_SQL = f"WITH {PARSED_DIGESTS_SQL} SELECT archive_path, unverifiable, expected_sha256 FROM parsed_digests"

VERIFY_CHECKSUMS_SQL = f"WITH {VERIFIED_SQL} SELECT * FROM verified"

DIGEST_RECONCILIATION_SQL = f"""WITH {VERIFIED_SQL},
described AS (SELECT DISTINCT archive_path AS path FROM parsed_digests)
SELECT coalesce(v.path, d.path) AS path, v.path IS NOT NULL AS has_file, d.path IS NOT NULL AS has_digest,
       coalesce(v.outcome, 'orphan_digest') AS outcome
FROM verified v FULL OUTER JOIN described d ON v.path = d.path"""

DIGEST_ALGORITHM_COVERAGE_SQL = r"""
SELECT regexp_replace(path, '\.dgst$', '') AS archive_path,
       list_sort(list_distinct(list_transform(
           list_filter(string_split(body, chr(10)), lambda l: contains(l, '=')),
           lambda l: split_part(l, '=', 1)))) AS algorithms,
       CAST(len(list_filter(string_split(body, chr(10)), lambda l: contains(l, '256='))) AS BIGINT) AS sha256_lines
FROM artifact_digests"""

MIRROR_CONSISTENCY_SQL = r"""
WITH assets AS (
  SELECT nullif(regexp_extract(path, '(?s)^(?:.*/)?([^/]*/releases/download/.*)$', 1), '') AS asset,
         sha256(content) AS h
  FROM artifact_files)
SELECT asset, count(*) AS copies, count(DISTINCT h) AS variants, count(DISTINCT h) = 1 AS consistent
FROM assets GROUP BY asset"""

# The SQL below also needs the archives' expansion, which SQL cannot compute:
# a view ``archive_members`` with the columns of ``expand_archives``.

PRODUCT_OF_PATH_SQL = (r"CASE WHEN contains(regexp_extract(path, '[^/]*$'), '-linux-') "
                       r"THEN regexp_extract(regexp_extract(path, '[^/]*$'), '(?s)^(.*)-linux-', 1) "
                       r"ELSE regexp_extract(path, '[^/]*$') END")

VERIFIED_MEMBERS_SQL = f"""WITH {VERIFIED_SQL}
SELECT m.* FROM archive_members m WHERE m.path IN (SELECT path FROM verified WHERE outcome = 'ok')"""

ARCHIVE_COMPLETENESS_SQL = f"""
WITH m AS (SELECT *, {PRODUCT_OF_PATH_SQL} AS p FROM archive_members WHERE outcome = 'ok')
SELECT path, any_value(p) AS product,
       bool_or(member = p) AS has_binary, bool_or(member = p || 'ctl') AS has_ctl,
       bool_or(member = 'geoip.dat') AS has_geoip, bool_or(member = 'geosite.dat') AS has_geosite,
       bool_or(member = 'systemd/system/' || p || '.service')
         AND bool_or(member = 'systemd/system/' || p || '@.service') AS has_units,
       count(*) AS members, sum(size) AS expanded_bytes,
       bool_or(member = p) AND bool_or(member = 'geoip.dat') AND bool_or(member = 'geosite.dat')
         AND bool_or(member = 'systemd/system/' || p || '.service')
         AND bool_or(member = 'systemd/system/' || p || '@.service') AS complete
FROM m GROUP BY path"""

PLACEMENTS_SQL = f"""
placements AS (
  SELECT path, member, outcome,
         CASE WHEN member = p OR member = p || 'ctl' THEN '/usr/local/bin/' || member
              WHEN member IN ('geoip.dat', 'geosite.dat') THEN '/usr/local/share/' || p || '/' || member
              WHEN member IN ('systemd/system/' || p || '.service', 'systemd/system/' || p || '@.service')
                THEN '/etc/systemd/system/' || regexp_extract(member, '[^/]*$') END AS destination,
         CASE WHEN member = p OR member = p || 'ctl' THEN '755'
              WHEN member IN ('geoip.dat', 'geosite.dat', 'systemd/system/' || p || '.service',
                              'systemd/system/' || p || '@.service') THEN '644' END AS mode
  FROM (SELECT *, {PRODUCT_OF_PATH_SQL} AS p FROM archive_members)),
local_install AS (
  SELECT path, member, destination, mode, outcome FROM placements
  WHERE outcome <> 'ok' OR destination IS NOT NULL
  UNION ALL
  SELECT path, NULL, NULL, NULL, 'nothing_to_install' FROM placements
  WHERE outcome = 'ok' GROUP BY path HAVING count(destination) = 0)"""

LOCAL_ARCHIVE_INSTALL_SQL = f"WITH {PLACEMENTS_SQL} SELECT * FROM local_install"

ARCHIVE_MEMBER_CONFLICTS_SQL = """
SELECT path, member, count(*) AS copies, count(DISTINCT member_sha256) AS variants
FROM archive_members WHERE outcome = 'ok' GROUP BY path, member HAVING count(*) > 1"""
