"""Generic DataFrame reshaping: renames, conforming, casts and unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename all at once, keeping column order; unknown keys are ignored.

    Renames are simultaneous, so a swap ``{a: b, b: a}`` really swaps.
    """
    return df.toDF(*[renames.get(c, c) for c in df.columns])


def conform(df: DataFrame, columns: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Project to exactly ``columns``; absent ones become typed NULLs."""
    types = {f.name: f.dataType for f in schema.fields} if schema else {}
    present = set(df.columns)
    return df.select(*[
        F.col(c) if c in present else F.lit(None).cast(types.get(c, "string")).alias(c)
        for c in columns])


def add_columns(df: DataFrame, derived: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add or replace columns one after another, so later ones may use earlier ones."""
    for name, expr in derived:
        df = df.withColumn(name, expr)
    return df


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in its order, cast to its types.

    Values that do not convert become NULL instead of failing the job.
    """
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by position of one or more DataFrames."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce(DataFrame.union, dfs)


def merge_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns in first-seen order, gaps NULL."""
    if not dfs:
        raise ValueError("merge_by_name needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
