"""Load of the star schema: dimensions and date-partitioned facts, stored together.

Every load writes a complete set of tables into a folder of its own and makes it
visible with a commit marker, so a stopped load changes nothing for readers.
Vehicle keys are kept from load to load in a table of all keys ever given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import exact_sum
from ..session import run_folder, use_utc
from ..sources.feeds import FEEDS, typed
from ..sources.sinks import commit_run, latest_run, new_run
from .cycles import cycle_rides_from_labelled, stored_timeline
from .etl import raw_feeds, write_by_date
from .incremental import DEFAULT_CUTOFF, delivered_before
from .marts import (
    KEY_SPREAD, cycle_facts_from, cycles_with_pickup, date_dimension_from, location_dimension_from, ride_facts_from,
    vehicles_from_events, with_vehicle_key)
from .quality import clean_rows

KEYS_SCHEMA = "vehicle_id string, vehicle_key long"
#: Fact columns and the dimension that must hold their values.
REFERENCES = {
    "ride_facts": {"vehicle_key": "vehicle", "date_key": "date", "start_cell_id": "location", "end_cell_id": "location"},
    "cycle_facts": {"vehicle_key": "vehicle", "date_key": "date"},
}
DIMENSION_KEYS = {"vehicle": "vehicle_key", "date": "date_key", "location": "cell_id"}


def extend_keys(known: DataFrame, vehicles: DataFrame) -> DataFrame:
    """``known`` (vehicle_id, vehicle_key) and keys that it does not use yet for further ``vehicles``.

    New vehicles are numbered after the last key of their hash group.
    """
    group = (F.col("vehicle_key") % KEY_SPREAD).alias("_group")
    last = known.groupBy(group).agg(F.max("vehicle_key").alias("_last"))
    new = with_vehicle_key(vehicles.select("vehicle_id").join(known, "vehicle_id", "left_anti"))
    new = new.select("*", group).join(last, "_group", "left")
    return known.unionByName(new.select(
        "vehicle_id", (F.col("vehicle_key") + F.coalesce(F.col("_last") - F.col("_group"), F.lit(0))).alias("vehicle_key")))


def unknown_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys in the facts that their dimension lacks: dimension, key."""
    used = None
    for fact, references in REFERENCES.items():
        pairs = F.array(*(F.struct(F.lit(dimension).alias("dimension"), F.col(column).cast("string").alias("key"))
                          for column, dimension in references.items()))
        part = tables[fact].select(F.inline(pairs)).distinct()
        used = part if used is None else used.unionByName(part)
    held = None
    for dimension, column in DIMENSION_KEYS.items():
        part = tables[f"{dimension}_dimension"].select(F.lit(dimension).alias("dimension"), F.col(column).cast("string").alias("key"))
        held = part if held is None else held.unionByName(part)
    return used.distinct().join(held, ["dimension", "key"], "left_anti")


def load_warehouse(spark: SparkSession, root: str, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Load the raw feeds as the new content of the warehouse at ``root``; returns its tables.

    Vehicles of earlier loads keep their keys, also those that were missing in
    between.  Loading the same feeds again gives the same tables.  Raises
    ValueError, and leaves the warehouse as it was, if a fact has a key that its
    dimension lacks.
    """
    use_utc(spark)
    try:
        known = spark.read.schema(KEYS_SCHEMA).parquet(f"{latest_run(spark, root)}/vehicle_keys")
    except FileNotFoundError:   # the first load
        known = spark.createDataFrame([], KEYS_SCHEMA)
    run_id, folder = new_run(root)
    labelled = stored_timeline({name: clean_rows(typed(raw[name], feed, keep_uid=True), feed) for name, feed in FEEDS.items()})
    rides, cycles = cycle_rides_from_labelled(labelled), cycles_with_pickup(labelled)
    tables = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        tables[name] = spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        return tables[name]

    vehicles = vehicles_from_events(labelled)
    keys = store("vehicle_keys", extend_keys(known, vehicles))
    vehicles = store("vehicle_dimension", vehicles.drop("vehicle_key").join(keys, "vehicle_id").select(vehicles.columns))
    store("date_dimension", date_dimension_from(cycles, rides))
    store("location_dimension", location_dimension_from(rides))
    for name, facts in (("ride_facts", ride_facts_from(rides, vehicles)), ("cycle_facts", cycle_facts_from(cycles, vehicles))):
        tables[name] = write_by_date(facts, f"{folder}/{name}", "date_key")
    if missing := unknown_keys(tables).head(5):
        raise ValueError(f"facts with keys that no dimension holds, such as {missing}")
    commit_run(spark, root, run_id)
    return tables


def vehicle_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Cycles, rides and revenue of every vehicle in the warehouse."""
    cycles = tables["cycle_facts"].groupBy("vehicle_key").agg(F.count("*").alias("cycles"))
    rides = tables["ride_facts"].groupBy("vehicle_key").agg(F.count("*").alias("rides"), exact_sum("gross_amount").alias("revenue"))
    return (tables["vehicle_dimension"].select("vehicle_id", "vehicle_key").join(cycles, "vehicle_key", "left")
            .join(rides, "vehicle_key", "left").fillna(0, ["cycles", "rides"]))


def star_schema_load(spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Load the files dated before ``cutoff``, then all files; each vehicle's keys after both and its totals."""
    raw = raw_feeds(spark, data_dir)
    root = run_folder(spark, "warehouse")
    first = load_warehouse(spark, root, {name: df.where(delivered_before(cutoff)) for name, df in raw.items()})
    before = first["vehicle_dimension"].select("vehicle_id", F.col("vehicle_key").alias("first_load_key"))
    return vehicle_totals(load_warehouse(spark, root, raw)).join(before, "vehicle_id", "left").select(
        "vehicle_id", "vehicle_key", "first_load_key", "cycles", "rides", "revenue")
