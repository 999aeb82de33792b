"""Order rows along a space-filling curve, so that files hold rows that are near in several columns at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def curve_position(columns: Sequence[str], bits: int = 16) -> Column:
    """Place on the Z-order curve of integer columns from 0 to ``2 ** bits - 1``, of which NULL counts as 0.

    The bits of all columns are interleaved, the highest first: rows near on the
    curve are near in every column, and a range of the curve is a box or a few.
    At most 63 bits fit in total.
    """
    if len(columns) * bits > 63:
        raise ValueError(f"{len(columns)} columns of {bits} bits do not fit")
    width = len(columns)
    return F.expr(" | ".join(
        f"shiftleft(shiftright(coalesce(CAST(`{c}` AS BIGINT), 0), {bit}) & 1L, {bit * width + width - 1 - i})"
        for bit in range(bits) for i, c in enumerate(columns)))
