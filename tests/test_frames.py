from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from fleetcycles.operators.frames import (
    add_columns, cast_to_schema, conform, merge_by_name, rename_columns, union_all)


def test_rename_is_simultaneous_and_ignores_unknown_keys(spark):
    df = spark.createDataFrame([("k", 1)], "key string, order int")
    assert rename_columns(df, {"key": "order", "order": "key", "x": "y"}).columns == ["order", "key"]
    assert rename_columns(df, {}).columns == ["key", "order"]


def test_conform_adds_typed_nulls(spark):
    df = spark.createDataFrame([("k", 1)], "key string, order int")
    out = conform(df, ["new", "key", "order"])
    assert out.columns == ["new", "key", "order"]
    assert out.first()["new"] is None


def test_add_columns_is_sequential(spark):
    df = spark.createDataFrame([(1,)], "input int")
    out = add_columns(df, [("plus1", F.col("input") + 1), ("times5", F.col("plus1") * 5 - 5)])
    assert out.first().asDict() == {"input": 1, "plus1": 2, "times5": 5}


def test_cast_to_schema_selects_by_name_and_nulls_bad_values(spark):
    df = spark.createDataFrame([("7", "x"), ("abc", "y")], "input string, other string")
    out = cast_to_schema(df, StructType([StructField("input", IntegerType())]))
    assert out.dtypes == [("input", "int")]
    assert [r[0] for r in out.collect()] == [7, None]


def test_unions(spark):
    a = spark.createDataFrame([("a", 1)] * 3, "key string, order int")
    assert union_all([a, a, a]).count() == 9
    b = spark.createDataFrame([(2, "x")], "order int, extra string")
    m = merge_by_name([a, b])
    assert m.columns == ["key", "order", "extra"] and m.count() == 4
