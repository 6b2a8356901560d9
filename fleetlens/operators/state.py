"""Reducing report streams to state: the newest row per key, and ordered
neighbours per key that stay balanced when one key holds a large share of
the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``max_by`` aggregates partially on the map side, so a hot key is reduced
    to one row per input partition before the shuffle.
    """
    values = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*values), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def distinct_estimate(rows: DataFrame, groups: Sequence[str], key: str, name: str) -> DataFrame:
    """About how many distinct ``key`` values each group has.  Every task sends
    one sketch per group of at most 16 KB, not its keys.  The standard error is
    below 1 %, and small groups are counted exactly."""
    return rows.groupBy(*groups).agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, F.lit(14))).alias(name))


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                   bucket: Column, reverse: bool = False, prefix: str = "prev_") -> DataFrame:
    """Add, per key in ``order``, the position ``seq`` (1-based) and the
    previous row's ``carry`` columns as ``<prefix><name>``.

    With ``reverse`` the order is descending, so the "previous" row is the
    next one in ascending order.  ``bucket`` must be a non-decreasing function
    of the order (for example the hour of a timestamp that leads the order).
    Rows are windowed per (key, bucket) instead of per key, so no task has to
    sort all rows of a hot key; a small per-bucket summary carries positions
    and boundary rows across buckets.
    """
    b = "_nb_bucket"
    data = df.withColumn(b, bucket)
    sort = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    inner_w = Window.partitionBy(*keys, b).orderBy(*sort)
    inner = data.withColumn("_nb_rn", F.row_number().over(inner_w))
    for c in carry:
        inner = inner.withColumn(f"_nb_lag_{c}", F.lag(c).over(inner_w))

    # The per-bucket summary is taken from the windowed rows, which are already
    # partitioned by (key, bucket): no second shuffle of the input, and the
    # join below reuses the same exchange.
    last = (F.max_by if not reverse else F.min_by)(F.struct(*carry), F.struct(*order))
    stats = inner.groupBy(*keys, b).agg(F.max("_nb_rn").alias("_nb_n"), last.alias("_nb_last"))
    bucket_w = Window.partitionBy(*keys).orderBy(F.col(b).desc() if reverse else F.col(b).asc())
    stats = stats.select(
        *keys, b,
        F.coalesce(F.sum("_nb_n").over(bucket_w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_nb_offset"),
        F.lag("_nb_last").over(bucket_w).alias("_nb_prev_last"),
    )

    out = inner.join(stats, [*keys, b], "inner").withColumn("seq", F.col("_nb_offset") + F.col("_nb_rn"))
    for c in carry:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_nb_rn") == 1, F.col(f"_nb_prev_last.{c}")).otherwise(F.col(f"_nb_lag_{c}")))
    return out.drop(b, "_nb_rn", "_nb_offset", "_nb_prev_last", *[f"_nb_lag_{c}" for c in carry])
