"""The three raw feeds: where they are, their declared schemas, typed reading.

Feeds arrive as daily files whose values are all text.  A typed read selects
the declared columns by name (a missing column is an analysis error, an extra
one is dropped), parses times and numbers, and never drops a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from ..functions.parsing import parse_double_sql, parse_time_sql

ROW_UID = "_row_uid"

_TYPES = {"string": StringType(), "timestamp": TimestampType(), "double": DoubleType()}


def _schema(spec: str) -> StructType:
    """Schema from 'name type, name type, ...' with every field nullable."""
    fields = [item.split() for item in spec.split(",")]
    return StructType([StructField(n, _TYPES[t], True) for n, t in fields])


@dataclass(frozen=True)
class Feed:
    """One raw feed and its declared schema."""

    name: str
    schema: StructType
    id_col: str
    # Column that decides which copy of an id is the latest.
    version_col: str
    # Column that places the row on the vehicle's timeline.
    event_col: str

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


DEPLOYMENTS = Feed(
    name="deployments",
    schema=_schema("task_id string, vehicle_id string, time_task_created timestamp, "
                   "time_task_resolved timestamp"),
    id_col="task_id",
    version_col="time_task_created",
    event_col="time_task_resolved",
)

PICKUPS = Feed(
    name="pickups",
    schema=_schema("task_id string, vehicle_id string, qr_code string, "
                   "time_task_created timestamp, time_task_resolved timestamp"),
    id_col="task_id",
    version_col="time_task_created",
    event_col="time_task_created",
)

RIDES = Feed(
    name="rides",
    schema=_schema("ride_id string, vehicle_id string, time_ride_start timestamp, "
                   "time_ride_end timestamp, start_lat double, start_lng double, end_lat double, "
                   "end_lng double, gross_amount double"),
    id_col="ride_id",
    version_col="time_ride_start",
    event_col="time_ride_start",
)

FEEDS = {f.name: f for f in (DEPLOYMENTS, PICKUPS, RIDES)}


def feed_path(data_dir: str, name: str) -> str:
    """Location of a table named ``name`` in a data folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet", sep: str = ",") -> DataFrame:
    """Read raw feed rows with a stable per-row id in ``_row_uid``.

    ``fmt`` is 'parquet' for a landed table or 'csv' for the delivered daily
    files (a folder, file or glob, with a header and ``sep`` between values;
    every value stays text, and ``source_file`` is taken from the file name).
    The row id is the source file and the row's place in it, or for CSV the
    row's place in its split.  It is the same whenever the same files are read
    under the same settings, so it survives task retries.  CSV records that don't
    fit their header are padded or cut; ``intake`` sets them aside instead.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
        uid = F.struct(F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.row_index").alias("row"))
    elif fmt == "csv":
        # enforceSchema=False makes a file whose header order differs an error
        # instead of a silent misread; every column stays text.  Quoted values may
        # hold doubled quotes and line breaks.
        df = (spark.read.option("header", True).option("enforceSchema", False).option("escape", '"')
              .option("multiLine", True).option("inferSchema", False).option("sep", sep).csv(path))
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
        uid = F.struct(F.col("_metadata.file_path").alias("file"),
                       F.monotonically_increasing_id().alias("row"))
    else:
        raise ValueError(f"unknown raw format {fmt!r}")
    return df.withColumn(ROW_UID, uid)


def typed_columns(feed: Feed) -> list[Column]:
    """Declared columns, selected by name, parsed to their declared types."""
    out = []
    for field in feed.schema.fields:
        t = field.dataType.typeName()
        if t == "timestamp":
            expr = parse_time_sql(field.name)
        elif t == "double":
            expr = parse_double_sql(field.name)
        else:
            expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
        out.append(F.expr(f"{expr} AS `{field.name}`"))
    return out


def typed(raw: DataFrame, feed: Feed, keep_uid: bool = False) -> DataFrame:
    """The raw rows under the feed's declared schema; no row is dropped."""
    cols = typed_columns(feed)
    if keep_uid:
        cols.append(F.col(ROW_UID))
    return raw.select(*cols)


def read_typed(spark: SparkSession, data_dir: str, feed: Feed, keep_uid: bool = False) -> DataFrame:
    """Typed rows of a feed landed as a Parquet table in ``data_dir``."""
    return typed(read_raw(spark, feed_path(data_dir, feed.name)), feed, keep_uid)
