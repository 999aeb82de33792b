"""Profile the columns of delivered feeds, to notice broken or changed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_double_sql, parse_time_sql
from ..session import use_utc
from ..sources.feeds import FEEDS, Feed, feed_path, read_raw
from .quality import FEEDS_SQL


def column_profile(raw: DataFrame, feed: Feed) -> DataFrame:
    """Gaps, unreadable values, distinct and most frequent values of each column of a raw feed.

    Values are counted first, so a frequent one costs one row per task.  A feed
    without rows still gives a row per column.
    """
    columns = [*feed.columns, "source_file"]
    kinds = {f.name: f.dataType.typeName() for f in feed.schema.fields}
    of_kind = lambda kind: F.col("column_name").isin([c for c in columns if kinds.get(c) == kind])
    read = (F.when(of_kind("timestamp"), F.expr(parse_time_sql("value")).isNull())
            .when(of_kind("double"), F.expr(parse_double_sql("value")).isNull()).otherwise(False))
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns)))
    values = raw.select(cells.alias("c")).select("c.*").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    given = F.col("value").isNotNull()
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    # Most frequent first, then the lesser value.
    top = F.min(F.when(given, F.struct((-F.col("n")).alias("order"), "value")))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), count(~given).alias("nulls"), count(F.expr("trim(value) = ''")).alias("blanks"),
        count(given & read).alias("unreadable"), F.count("value").alias("distinct_values"), top.alias("top"),
        F.min(F.length("value")).alias("min_length"), F.max(F.length("value")).alias("max_length"))
    listed = raw.sparkSession.createDataFrame([(feed.name, c) for c in columns], "feed string, column_name string")
    counts = ["rows", "nulls", "blanks", "unreadable", "distinct_values"]
    return listed.join(found, "column_name", "left").fillna(0, counts).select(
        "feed", "column_name", *counts, F.col("top.value").alias("top_value"), (-F.col("top.order")).alias("top_rows"),
        "min_length", "max_length")


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column of the three feeds as delivered."""
    use_utc(spark)
    deployments, pickups, rides = (column_profile(read_raw(spark, feed_path(data_dir, name)), feed) for name, feed in FEEDS.items())
    return deployments.unionByName(pickups).unionByName(rides)


def _column_sql(feed: Feed, column: str) -> str:
    text = f"'{feed.name}' AS feed, '{column}' AS column_name"
    typed = column in feed.columns and feed.schema[column].dataType.typeName() != "string"
    unreadable = f"count({column}) - (SELECT count({column}) FROM typed_{feed.name})" if typed else "0"
    top = f"(SELECT {{}} FROM {feed.name} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"
    return (f"SELECT {text}, count(*) AS rows, count(*) - count({column}) AS nulls, "
            f"count(*) FILTER (trim({column}) = '') AS blanks, {unreadable} AS unreadable, count(DISTINCT {column}) AS distinct_values, "
            f"{top.format(column)} AS top_value, {top.format('count(*)')} AS top_rows, "
            f"min(length({column})) AS min_length, max(length({column})) AS max_length FROM {feed.name}")


#: Reference SQL (DuckDB) over the raw tables.
FEED_COLUMN_PROFILE_SQL = f"WITH {FEEDS_SQL} " + " UNION ALL ".join(
    _column_sql(feed, c) for feed in FEEDS.values() for c in [*feed.columns, "source_file"])
