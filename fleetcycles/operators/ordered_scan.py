"""Running fills over per-key ordered event sequences, split into time buckets.

The cycle model needs, for every event of a vehicle, the nearest event of some
kind before it or after it (an as-of match in both directions) and the event's
rank in the vehicle's order.  A window over the whole vehicle would sort all
of one vehicle's events in a single task, which breaks down when one vehicle
holds a large share of the data.

Instead the order is cut into time buckets.  Rows are shuffled once by
(key, bucket) and scanned inside each bucket with running windows.  A grouped
summary of each bucket (its greatest and least marked values and its row count),
one row per non-empty (key, bucket), is scanned per key to get what earlier and
later buckets contribute, and joined back.  The summary grows with the number of
buckets, not with the events inside them, so a hot key spreads over many tasks.

A fill value is a struct whose leading fields are the ordering columns, NULL on
rows that are not marked.  Because the order is total, "the nearest marked row
before" is the greatest value among earlier rows, and "the nearest after" is
the least among later rows, so the fills are associative max/min scans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage

BEFORE = "before"
AFTER = "after"


@dataclass(frozen=True)
class Fill:
    """Nearest marked row in one direction.

    ``value`` is NULL on unmarked rows and otherwise a struct that starts with
    the ordering columns, followed by any payload.  ``inclusive`` lets a
    marked row see itself.
    """

    name: str
    value: Column
    direction: str
    inclusive: bool


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Bucket number of an instant: whole ``bucket_seconds`` since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def ordered_scan(df: DataFrame, key: str, bucket: str, order: Sequence[str],
                 fills: Sequence[Fill], position: str | None = None,
                 materialize_input: bool = True) -> DataFrame:
    """Add each fill (and a 1-based ``position`` per key) to every row.

    ``bucket`` must not decrease along ``order`` within a key, and ``order``
    must be unique within a key.  Rows with a NULL key are not supported.
    The input feeds both the bucket scans and the bucket summaries, so it is
    stored once (see ``session.stage``) unless the caller says that it is cheap to
    read twice.  Fill values are made on either side of the shuffle, not moved by it.
    """
    staged = stage(df) if materialize_input else df
    values = {f"_v_{f.name}": f.value for f in fills}
    part = [key, bucket]
    asc = Window.partitionBy(*part).orderBy(*[F.col(c).asc() for c in order])
    desc = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])

    inner = {}
    for f in fills:
        end = Window.currentRow if f.inclusive else -1
        v = F.col(f"_v_{f.name}")
        if f.direction == BEFORE:
            inner[f"_in_{f.name}"] = F.max(v).over(asc.rowsBetween(Window.unboundedPreceding, end))
        else:
            inner[f"_in_{f.name}"] = F.min(v).over(desc.rowsBetween(Window.unboundedPreceding, end))
    if position:
        inner["_in_pos"] = F.row_number().over(asc)
    scanned = staged.repartition(*part).withColumns(values).withColumns(inner)

    # One summary row per (key, bucket); scanning them per key gives the
    # carry-in from strictly earlier and strictly later buckets.
    aggs = [(F.max if f.direction == BEFORE else F.min)(f"_v_{f.name}").alias(f"_b_{f.name}")
            for f in fills]
    if position:
        aggs.append(F.count(F.lit(1)).alias("_b_rows"))
    summary = staged.withColumns(values).groupBy(*part).agg(*aggs)
    s_asc = Window.partitionBy(key).orderBy(F.col(bucket).asc())
    s_desc = Window.partitionBy(key).orderBy(F.col(bucket).desc())
    prior = (Window.unboundedPreceding, -1)
    carries = {}
    for f in fills:
        b = F.col(f"_b_{f.name}")
        if f.direction == BEFORE:
            carries[f"_c_{f.name}"] = F.max(b).over(s_asc.rowsBetween(*prior))
        else:
            carries[f"_c_{f.name}"] = F.min(b).over(s_desc.rowsBetween(*prior))
    if position:
        carries["_c_rows"] = F.coalesce(F.sum("_b_rows").over(s_asc.rowsBetween(*prior)), F.lit(0))
    carry = summary.select(*part, *[e.alias(n) for n, e in carries.items()])

    out = scanned.join(carry, part, "inner")
    final = {f.name: F.coalesce(F.col(f"_in_{f.name}"), F.col(f"_c_{f.name}")) for f in fills}
    if position:
        final[position] = (F.col("_in_pos") + F.col("_c_rows")).cast("long")
    drop = [c for c in out.columns if c.startswith(("_v_", "_in_", "_c_"))]
    return out.withColumns(final).drop(*drop)
