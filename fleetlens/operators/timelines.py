"""Ordered work on histories that may be very long for one key.

Rows of a key are cut into spans of time, each handled by a task of its own, and a
small summary per span carries what the later ones need to know.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import hour_index


def span_of(at: Column, hours: int) -> Column:
    """The number of the span, ``hours`` long, that holds a time."""
    return F.floor(hour_index(at) / F.lit(hours)).cast("long")


def as_of(rows: DataFrame, history: DataFrame, keys: Sequence[str], at: str, since: str, order: Sequence[str],
          values: Sequence[str], hours: int = 24) -> DataFrame:
    """Add to each row the ``values`` of the newest entry of ``history`` with the same keys whose time
    ``since`` is at or before the row's time ``at``; null where there is none.

    ``order`` breaks ties of ``since``: the greatest counts.  Rows and entries are merged in time order
    within spans of ``hours``, and each span hands its newest entry on, so a key with most of the rows is
    never in one task and no row meets more than one entry.  Rows keep their number and other columns."""
    names = [c for c in rows.columns if c not in keys]
    none = lambda df, c: F.lit(None).cast(df.schema[c].dataType)
    entry = F.struct(F.col(since).alias("since"), *(F.col(c).alias(f"o{i}") for i, c in enumerate(order)), *(F.col(c).alias(f"v{i}") for i, c in enumerate(values)))
    asked = rows.select(*keys, F.struct(*names).alias("_row"), F.col(at).alias("_at"))
    known = history.select(*keys, F.col(since).alias("_at"), entry.alias("_entry"))
    both = (asked.withColumn("_entry", none(known, "_entry")).unionByName(known.withColumn("_row", none(asked, "_row")))
            .withColumn("_span", span_of(F.col("_at"), hours)))
    # Entries come before rows of the same time.
    within = Window.partitionBy(*keys, "_span").orderBy("_at", F.col("_row").isNotNull(), "_entry").rowsBetween(Window.unboundedPreceding, 0)
    filled = both.withColumn("_found", F.last("_entry", ignorenulls=True).over(within))
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (filled.groupBy(*keys, "_span").agg(F.max("_entry").alias("_newest"))
               .select(*keys, "_span", F.last("_newest", ignorenulls=True).over(earlier).alias("_carried")))
    joined = filled.filter(F.col("_row").isNotNull()).join(carried, [*keys, "_span"], "left")
    found = F.coalesce("_found", "_carried")
    return joined.select(*keys, "_row.*", *(found[f"v{i}"].alias(c) for i, c in enumerate(values)))


def running(rows: DataFrame, keys: Sequence[str], order: Sequence[str], span: str, column: str, name: str, kind: str) -> DataFrame:
    """Add the greatest value (``kind`` 'max') or the sum ('sum') of ``column`` over all earlier rows of
    the key and the row itself as ``name``.  ``span`` is a column that never falls along ``order``."""
    total = {"max": F.max, "sum": F.sum}[kind]
    within = Window.partitionBy(*keys, span).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = rows.withColumn("_own", total(column).over(within))
    earlier = Window.partitionBy(*keys).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    carried = inner.groupBy(*keys, span).agg(total(column).alias("_total")).select(*keys, span, total("_total").over(earlier).alias("_before"))
    own, before = F.col("_own"), F.col("_before")
    both = F.greatest(own, before) if kind == "max" else F.coalesce(own, F.lit(0)) + F.coalesce(before, F.lit(0))
    return inner.join(carried, [*keys, span]).withColumn(name, both).drop("_own", "_before")
