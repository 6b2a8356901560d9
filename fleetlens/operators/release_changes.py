"""What changes inside a product's archive from one mirrored release to the next."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import archives, reuse, versions
from fleetlens.operators import artifacts, releases

# ".../<product>/releases/download/<tag>/<product>-linux-<arch>.zip"
RELEASE_PATH = r"(?s)^.*/([^/]*)/releases/download/([^/]*)/\1-linux-([^/]*)\.zip\z"
STEP = ["product", "arch", "from_tag", "to_tag"]


def release_steps(paths: DataFrame) -> DataFrame:
    """Neighbouring releases of each product and architecture, in version order, then by tag:
    ``from_path`` and ``to_path`` besides the ``STEP`` columns.

    Of several archives of one release the first path counts.  Tags that are no valid version are left out."""
    part = lambda i: F.regexp_extract("path", RELEASE_PATH, i)
    found = (paths.filter(F.col("path").rlike(RELEASE_PATH)).select("path", part(1).alias("product"), part(2).alias("tag"), part(3).alias("arch"))
             .groupBy("product", "arch", "tag").agg(F.min("path").alias("path"))
             .withColumn("version", versions.version_key(versions.normalize_version(F.col("tag")))).filter("version is not null"))
    order = Window.partitionBy("product", "arch").orderBy("version", "tag")  # one row per release
    steps = found.select("product", "arch", F.lag("tag").over(order).alias("from_tag"), F.col("tag").alias("to_tag"), F.lag("path").over(order).alias("from_path"), F.col("path").alias("to_path"))
    return steps.filter("from_path is not null")


def _sides(steps: DataFrame) -> DataFrame:
    """Each archive as the later one of its own step and as the earlier one of the next."""
    side = lambda path, later: F.struct(F.col(path).alias("path"), F.lit(later).alias("later"))
    return steps.select(*STEP, F.explode(F.array(side("from_path", False), side("to_path", True))).alias("s")).select(*STEP, "s.*")


def release_member_diff(expanded: DataFrame, steps: DataFrame) -> DataFrame:
    """Members that a release adds, removes or changes.  A name that an archive repeats stands for the
    set of its contents."""
    contents = (expanded.filter(F.col("outcome") == archives.OK).groupBy("path", "member")
                .agg(F.array_sort(F.collect_set("member_sha256")).alias("contents")))
    side = lambda later: F.max(F.when(F.col("later") == later, F.col("contents")))
    both = contents.join(_sides(steps), "path").groupBy(*STEP, "member").agg(side(False).alias("before"), side(True).alias("after"))
    change = F.when(F.col("before").isNull(), F.lit("added")).when(F.col("after").isNull(), F.lit("removed")).otherwise(F.lit("changed"))
    return both.filter(~F.col("before").eqNullSafe(F.col("after"))).select(*STEP, "member", change.alias("change"))


def release_delta_savings(files: DataFrame, steps: DataFrame, run: int = 64) -> DataFrame:
    """Bytes of each release, and those that lie in a stretch of at least ``run`` bytes that the release
    before holds too, wherever it lies there.

    ``files`` are the verified archives.  Two of them meet in a task, still packed; expansion keeps
    within the limit that they were verified with.  Stretches are compared by 64-bit hashes."""

    def compare(key: tuple, pair: pa.Table) -> pa.Table:
        earlier, later = [], []
        for content, is_later in zip(pair["content"], pair["later"].to_pylist(), strict=True):
            (later if is_later else earlier).extend(reuse.members(content.as_py()))
        row = dict(zip(STEP, (k.as_py() for k in key), strict=True)) | {"total_bytes": sum(map(len, later)), "reused_bytes": reuse.reused_bytes(later, earlier, run)}
        return pa.Table.from_pylist([row], schema)

    schema = pa.schema([*((c, pa.string()) for c in STEP), ("total_bytes", pa.int64()), ("reused_bytes", pa.int64())])
    pairs = files.select("path", "content").join(_sides(steps), "path").select(*STEP, "later", "content")
    return pairs.groupBy(*STEP).applyInArrow(compare, ", ".join(f"{c} string" for c in STEP) + ", total_bytes long, reused_bytes long")


# DuckDB SQL over ``artifact_files``, ``artifact_digests`` and a view ``archive_members`` with the archives' expansion
# (see ``artifacts.VERIFIED_MEMBERS_SQL``), stating what the comparison of members returns.

RELEASE_MEMBER_DIFF_SQL = rf"""WITH {artifacts.VERIFIED_SQL},
m AS (SELECT a.*, regexp_extract(path, '(?s)/([^/]*)/releases/download/([^/]*)/([^/]*)\.zip$', ['p', 't', 'f']) AS x FROM archive_members a
      WHERE outcome = 'ok' AND path IN (SELECT path FROM verified WHERE outcome = 'ok')),
named AS (SELECT path, member, member_sha256, x.p AS product, x.t AS tag, substr(x.f, length(x.p) + 8) AS arch, 'v' || regexp_replace(x.t, '^v', '') AS version
          FROM m WHERE starts_with(x.f, x.p || '-linux-')),
parts AS (SELECT *, {releases.version_parts_sql('version', 'v_')} FROM named),
chosen AS (SELECT product, arch, tag, min(path) AS path, any_value([v_maj, v_min, v_pat]) AS v FROM parts WHERE v_ok GROUP BY 1, 2, 3),
steps AS (SELECT product, arch, tag AS to_tag, path AS to_path, lag(tag) OVER w AS from_tag, lag(path) OVER w AS from_path
          FROM chosen WINDOW w AS (PARTITION BY product, arch ORDER BY v, tag)),
sets AS (SELECT path, member, list_sort(list_distinct(list(member_sha256))) AS c FROM m GROUP BY 1, 2),
names AS (SELECT DISTINCT s.*, member FROM steps s JOIN sets ON path IN (from_path, to_path) WHERE from_path IS NOT NULL)
SELECT n.product, n.arch, n.from_tag, n.to_tag, n.member,
       CASE WHEN a.c IS NULL THEN 'added' WHEN b.c IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM names n LEFT JOIN sets a ON a.path = n.from_path AND a.member = n.member LEFT JOIN sets b ON b.path = n.to_path AND b.member = n.member
WHERE a.c IS DISTINCT FROM b.c"""
