"""Ride and cycle measures as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used by the haversine distance.
EARTH_RADIUS_M = 6_371_000.0


def diff_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``.

    Each instant loses its fraction before the subtraction, so 0.9 s to 1.1 s
    counts as one second.  NULL if either side is NULL.
    """
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def haversine_m(start_lat: Column | str, start_lng: Column | str,
                end_lat: Column | str, end_lng: Column | str) -> Column:
    """Great-circle distance in metres between two points in degrees.

    a = sin²(Δφ/2) + cos φ1 cos φ2 sin²(Δλ/2), d = 2R·atan2(√a, √(1−a)).
    Rounding can push ``a`` just above 1 for antipodal points; it is clamped
    to 1 so the result is never NaN.  ``least`` is avoided because it would
    turn a NULL ``a`` into 1.
    """
    phi1 = F.radians(_col(start_lat))
    phi2 = F.radians(_col(end_lat))
    d_phi = F.radians(_col(end_lat) - _col(start_lat))
    d_lambda = F.radians(_col(end_lng) - _col(start_lng))
    a = (F.pow(F.sin(d_phi / 2), 2)
         + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(d_lambda / 2), 2))
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Money and distances are summed as decimals with ten places and read back as
# doubles, so a sum does not depend on the order rows are added in: reruns and
# differently partitioned runs give identical values.  Values that such decimals
# cannot hold, infinities included, are summed as doubles, so they show.
EXACT_SUM_TYPE = "decimal(38,10)"
EXACT_LIMIT = 1e15


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a double column (NULL if no non-NULL values)."""
    exact = F.try_sum(_col(c).try_cast(EXACT_SUM_TYPE)).cast("double")
    return F.when(F.max(F.abs(_col(c))) >= EXACT_LIMIT, F.sum(_col(c))).otherwise(exact)


def exact_avg(c: Column | str) -> Column:
    """Order-independent mean of a double column."""
    exact = (F.try_sum(_col(c).try_cast(EXACT_SUM_TYPE)) / F.nullif(F.count(_col(c)), F.lit(0))).cast("double")
    return F.when(F.max(F.abs(_col(c))) >= EXACT_LIMIT, F.avg(_col(c))).otherwise(exact)
