"""Exact medians of groups of any size.

A group is never sorted.  Its values are counted in ranges; the range that holds the
middle is counted again in finer ones, until a range is a single value.  So a task
sees at most a range's number of counts per group, however many rows the group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values are told apart by these numbers of low bits left out: microseconds in ranges
# of about 18 minutes, then of 33 milliseconds, then one by one.
STEPS = (30, 15, 0)


def exact_median(rows: DataFrame, keys: Sequence[str], value: str, name: str, steps: Sequence[int] = STEPS) -> DataFrame:
    """The median of the whole-numbered column ``value`` per group, as a double: of an even number of
    rows the mean of the two middle ones.  Null values don't count, and groups without others have no row.

    ``rows`` is read once per step and once to count the groups, so pass stored rows."""
    rows = rows.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("long").alias("_value"))
    n = F.count(F.lit(1))
    # Ranks of the two middle rows, from 0; the same one twice for an odd number.
    middle = (rows.groupBy(*keys).agg(F.array(F.floor((n - 1) / 2), F.floor(n / 2)).alias("_ranks"))
              .select(*keys, F.posexplode("_ranks").alias("_half", "_rank")))
    group = [*keys, "_half"]
    before = Window.partitionBy(*group).orderBy("_range")
    for i, step in enumerate(steps):
        inside = rows.join(middle, list(keys))
        if i:
            inside = inside.filter(F.shiftright("_value", steps[i - 1]) == F.col("_within"))
        counts = inside.groupBy(*group, "_rank", F.shiftright("_value", step).alias("_range")).agg(n.alias("_n"))
        # The range whose rows reach over the rank, and the rank within it.
        counts = counts.withColumn("_rank", F.col("_rank") - (F.sum("_n").over(before) - F.col("_n")))
        middle = counts.filter("_rank >= 0 and _rank < _n").select(*group, "_rank", F.col("_range").alias("_within"))
    return middle.groupBy(*keys).agg((F.sum("_within") / F.count(F.lit(1))).alias(name))
