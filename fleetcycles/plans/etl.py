"""The batch job: raw feeds in; rejects, cycles and rides out.

``run_cycle_etl`` reads the three feeds, types and checks them, writes each
feed's rejects as JSON Lines, builds cycles from the clean rows and writes the
cycles and the published rides as CSV.  All five outputs of a run land in the
run's own folder and are published together by a commit marker (see
``sources.sinks``).  The checked feeds and the labelled timeline are cached
for the run, as each feeds more than one output, and released at the end;
a lost executor only costs recomputing its cached blocks from lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampType)

from ..functions.grid import CELLS_PER_DEGREE, cell_index
from ..operators.curve import curve_position
from ..session import checkpoint_root, use_utc
from ..sources.feeds import FEEDS, feed_path, read_raw, typed
from ..sources.sinks import (
    commit_run, latest_run, new_run, read_csv, read_json, write_csv, write_json)
from .cycles import (
    CYCLE_BASE_SQL, CYCLES_SQL, CYCLE_COLUMNS, CYCLE_RIDE_COLUMNS, cycle_rides_from_labelled, cycles_from_labelled,
    labelled_timeline)
from .quality import check_feed

_T = {"string": StringType(), "timestamp": TimestampType(), "double": DoubleType(),
      "long": LongType()}


def _schema(pairs: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(n, _T[t], True) for n, t in pairs])


CYCLES_SCHEMA = _schema(
    [("vehicle_id", "string"), ("deployment_id", "string"), ("qr_code", "string"),
     ("time_deployment_created", "timestamp"), ("time_cycle_started", "timestamp"),
     ("time_cycle_ended", "timestamp"), ("time_pickup_done", "timestamp"),
     ("total_rides", "long"), ("total_amount", "double"), ("total_distance", "double"),
     ("cycle_duration", "long"), ("deployment_duration", "long"), ("pickup_duration", "long")])
RIDES_SCHEMA = _schema(
    [("ride_id", "string"), ("vehicle_id", "string"), ("qr_code", "string"),
     ("deployment_id", "string"), ("pickup_id", "string"), ("time_ride_started", "timestamp"),
     ("time_ride_ended", "timestamp"), ("start_latitude", "double"), ("end_latitude", "double"),
     ("start_longitude", "double"), ("end_longitude", "double"), ("gross_amount", "double"),
     ("distance", "double")])
assert CYCLES_SCHEMA.fieldNames() == CYCLE_COLUMNS
assert RIDES_SCHEMA.fieldNames() == CYCLE_RIDE_COLUMNS

REJECT_FOLDERS = {"deployments": "deployment_rejects", "pickups": "pickup_rejects",
                  "rides": "ride_rejects"}


def reject_schema(feed_name: str) -> StructType:
    from pyspark.sql.types import ArrayType
    base = FEEDS[feed_name].schema
    return StructType(base.fields + [StructField("quality_checks", ArrayType(StringType()), True)])


def run_cycle_etl(spark: SparkSession, raw: dict[str, DataFrame], out_root: str) -> str:
    """Run the batch job on raw feed DataFrames (from ``read_raw``); returns the run folder."""
    use_utc(spark)
    run_id, folder = new_run(out_root)
    cached = []
    try:
        clean = {}
        for name, feed in FEEDS.items():
            checked = check_feed(typed(raw[name], feed, keep_uid=True), feed)
            checked.checked.persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(checked.checked)
            write_json(checked.rejects, f"{folder}/{REJECT_FOLDERS[name]}")
            clean[name] = checked.clean
        lab = labelled_timeline(clean, stored=True).drop("last_deployment", "prev_boundary", "next_boundary").persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(lab)
        write_csv(cycles_from_labelled(lab), f"{folder}/cycles")
        write_csv(cycle_rides_from_labelled(lab), f"{folder}/rides")
    finally:
        for df in cached:
            df.unpersist()
    commit_run(spark, out_root, run_id)
    return folder


def read_published(spark: SparkSession, out_root: str, folder: str | None = None) -> dict[str, DataFrame]:
    """Outputs of the run in ``folder``, by default the newest: cycles, rides and the three reject sets."""
    use_utc(spark)
    folder = folder or latest_run(spark, out_root)
    out = {"cycles": read_csv(spark, f"{folder}/cycles", CYCLES_SCHEMA),
           "rides": read_csv(spark, f"{folder}/rides", RIDES_SCHEMA)}
    for name, sub in REJECT_FOLDERS.items():
        out[sub] = read_json(spark, f"{folder}/{sub}", reject_schema(name))
    return out


def register_published(spark: SparkSession, out_root: str, prefix: str = "") -> dict[str, DataFrame]:
    """Register the newest published cycles and rides as temporary views for SQL."""
    tables = read_published(spark, out_root)
    tables["cycles"].createOrReplaceTempView(f"{prefix}cycles")
    tables["rides"].createOrReplaceTempView(f"{prefix}rides")
    return tables


def output_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable output folder of a job for one input folder, under the shared root."""
    import hashlib
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/fleetcycles/{job}/{key}"


def raw_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, feed_path(data_dir, name)) for name in FEEDS}


def cycle_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch job and return the published cycles as read back."""
    root = output_root(spark, "cycle_etl", data_dir)
    folder = run_cycle_etl(spark, raw_feeds(spark, data_dir), root)
    return read_published(spark, root, folder)["cycles"]


def published_tables_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feeds as they are now, and reload cycles and rides as typed tables for SQL."""
    root = output_root(spark, "cycle_etl", data_dir)
    run_cycle_etl(spark, raw_feeds(spark, data_dir), root)
    return register_published(spark, root)["cycles"]


def with_date(df: DataFrame, ts: str, name: str) -> DataFrame:
    return df.withColumn(name, F.to_date(F.col(ts)))


def write_by_date(df: DataFrame, path: str, date_col: str) -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``date_col`` to the new folder ``path``, and read it back.

    Rows are clustered by date before writing, so each task writes few files;
    a date with very many rows is spread over several tasks.
    """
    df.hint("rebalance", date_col).write.partitionBy(date_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_rides_by_place(rides: DataFrame, path: str, date_col: str) -> DataFrame:
    """Write rides as Parquet partitioned by ``date_col`` to the new folder ``path``, and read them back.

    Within a date, files follow a space-filling curve over start cell and hour.
    A filter on a part of the city then skips most files of a date, as their
    column ranges do not meet it; see ``starting_in_cell``.  The ride id splits
    places and hours with very many rides over several files.
    """
    # Cells count from the south pole and the date line, so that none is negative.
    curve = {"_lat": cell_index("start_latitude") + 90 * CELLS_PER_DEGREE,
             "_lng": cell_index("start_longitude") + 180 * CELLS_PER_DEGREE, "_hour": F.hour("time_ride_started")}
    order = [date_col, "_place", "ride_id"]
    placed = rides.withColumns(curve).withColumn("_place", curve_position(list(curve))).drop(*curve)
    (placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_place")
     .write.option("compression", "zstd").partitionBy(date_col).parquet(path))
    return rides.sparkSession.read.schema(rides.schema).parquet(path).select(rides.columns)


def starting_in_cell(rides: DataFrame, lat_index: int, lng_index: int) -> DataFrame:
    """Rides that start in one grid cell, with a filter that Parquet readers can check against column ranges."""
    out = rides
    for column, index in (("start_latitude", lat_index), ("start_longitude", lng_index)):
        # The range is a little wider than the cell, as its bounds are rounded.
        near = F.col(column).between((index - 0.001) / CELLS_PER_DEGREE, (index + 1.001) / CELLS_PER_DEGREE)
        out = out.where(near & (cell_index(column) == index))
    return out


def publish_by_date(spark: SparkSession, df: DataFrame, root: str, date_col: str, write=write_by_date) -> DataFrame:
    """Publish ``df`` by date in place of earlier runs under ``root``, and read it back."""
    run_id, folder = new_run(root)
    table = write(df, folder, date_col)
    commit_run(spark, root, run_id)
    return table


def cycles_by_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycles as Parquet partitioned by the UTC start date, read back."""
    from .cycles import cycles as cycles_job
    return publish_by_date(spark, with_date(cycles_job(spark, data_dir), "time_cycle_started", "cycle_date"),
                           output_root(spark, "cycles_by_start_date", data_dir), "cycle_date")


def rides_by_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rides as Parquet partitioned by the UTC ride start date and clustered by place, read back."""
    from .cycles import cycle_rides as rides_job
    return publish_by_date(spark, with_date(rides_job(spark, data_dir), "time_ride_started", "ride_date"),
                           output_root(spark, "rides_by_start_date", data_dir), "ride_date", write_rides_by_place)


# Reference SQL (DuckDB): the published tables, read back, equal the batch results.

CYCLE_ETL_RUN_SQL = CYCLES_SQL
PUBLISHED_TABLES_RELOAD_SQL = CYCLES_SQL
CYCLES_BY_START_DATE_SQL = CYCLE_BASE_SQL + (
    " SELECT *, CAST(time_cycle_started AS DATE) AS cycle_date FROM cycles")
RIDES_BY_START_DATE_SQL = CYCLE_BASE_SQL + (
    " SELECT *, CAST(time_ride_started AS DATE) AS ride_date FROM cycle_rides")
