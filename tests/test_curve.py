"""Rides clustered by place and hour."""

import datetime as dt
import glob
import random

import pyarrow.parquet as pq
import pytest

from fleetcycles.operators.curve import curve_position
from fleetcycles.plans.etl import starting_in_cell, with_date, write_rides_by_place


def test_bits_are_interleaved(spark):
    rows = [(0, 0), (0, 1), (1, 0), (5, 3), (None, 2), (65535, 65535)]
    got = spark.createDataFrame(rows, "a int, b int").select("a", "b", curve_position(["a", "b"]).alias("p")).collect()
    for r in got:
        bits = [f"{v or 0:016b}" for v in (r.a, r.b)]
        assert r.p == int("".join(x + y for x, y in zip(*bits)), 2)
    with pytest.raises(ValueError):
        curve_position(["a"] * 4)


def rides(spark):
    """Rides made up for the test: two days over a city, a third of them in one cell at one hour, some without a place."""
    draw = random.Random(5)
    rows = []
    for i in range(9000):
        hot = i % 3 == 0
        start = dt.datetime(2026, 3, 2 + i % 2, 8 if hot else draw.randint(0, 23), draw.randint(0, 59))
        place = (-0.005, 8.615) if hot else (draw.uniform(-0.16, 0.16), draw.uniform(8.5, 8.82)) if i % 500 else (None, None)
        rows.append((f"r{i}", start, *place))
    return spark.createDataFrame(rows, "ride_id string, time_ride_started timestamp, start_latitude double, start_longitude double")


def test_a_cell_is_in_few_files_of_a_date(spark, scratch):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    shuffles = "spark.sql.shuffle.partitions"
    before = {c: spark.conf.get(c) for c in (coalesce, shuffles)}
    spark.conf.set(coalesce, "false")
    spark.conf.set(shuffles, "64")
    try:
        source = with_date(rides(spark), "time_ride_started", "ride_date").cache()
        table = write_rides_by_place(source, f"{scratch}/rides", "ride_date")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert table.columns == source.columns and sorted(table.collect(), key=str) == sorted(source.collect(), key=str)
    cell = starting_in_cell(table, 7, 870)
    want = [r for r in source.collect() if r.start_latitude is not None
            and 0.07 <= r.start_latitude < 0.08 and 8.70 <= r.start_longitude < 8.71]
    assert want and sorted(cell.collect(), key=str) == sorted(want, key=str)
    files = glob.glob(f"{scratch}/rides/ride_date=2026-03-02/*.parquet")
    sizes, meets = [], 0
    for name in files:
        meta = pq.read_metadata(name)
        sizes.append(meta.num_rows)
        group = meta.row_group(0)
        ranges = {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}
        meets += all(ranges[c].has_min_max and ranges[c].min < high and ranges[c].max >= low
                     for c, low, high in (("start_latitude", 0.07, 0.08), ("start_longitude", 8.70, 8.71)))
    assert len(files) > 20 and meets <= len(files) / 4
    assert max(sizes) < 4500 / 10   # the busy cell and hour is split
