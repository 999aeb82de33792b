"""Per-key top-k and latest-row selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each key under ``order``, ranked from 1.

    A filter on ``row_number() <= k`` lets Spark insert a partial group limit
    before the shuffle, so each map task sends at most ``k`` rows per key and
    a key with very many rows stays cheap.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
