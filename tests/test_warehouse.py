"""Repeated loads of the star schema."""

import pytest
from pyspark.sql import functions as F

from fleetcycles.plans import cycles, marts, warehouse
from fleetcycles.plans.etl import raw_feeds
from fleetcycles.sources.sinks import latest_run


def test_keys_are_kept_and_never_given_twice(spark):
    ids = lambda *names: spark.createDataFrame([(n,) for n in names], "vehicle_id string")
    none = spark.createDataFrame([], warehouse.KEYS_SCHEMA)
    read = lambda df: {r.vehicle_id: r.vehicle_key for r in df.collect()}
    # Enough vehicles for some to share a hash group.
    first = warehouse.extend_keys(none, ids(*(f"v{i}" for i in range(600)))).checkpoint()
    second = read(warehouse.extend_keys(first, ids(*(f"v{i}" for i in range(300, 3000)))))
    assert read(first).items() <= second.items()
    assert len(second) == len(set(second.values())) == 3000


def test_two_loads_hold_all_cycles_and_rides(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = warehouse.star_schema_load(spark, d).collect()
    assert len({r.vehicle_key for r in rows}) == len({r.vehicle_id for r in rows}) == len(rows)
    assert {r.vehicle_id for r in rows} == {r.vehicle_id for r in marts.vehicle_dimension(spark, d).collect()}
    assert all(r.first_load_key in (None, r.vehicle_key) for r in rows) and any(r.first_load_key for r in rows)
    rides = {r.vehicle_id: r for r in cycles.cycle_rides(spark, d).groupBy("vehicle_id").agg(
        F.count("*").alias("n"), F.sum("gross_amount").alias("revenue")).collect()}
    for r in rows:
        assert r.rides == (rides[r.vehicle_id].n if r.vehicle_id in rides else 0)
        assert r.revenue == (pytest.approx(rides[r.vehicle_id].revenue) if r.rides else None)
    assert sum(r.cycles for r in rows) == cycles.cycles(spark, d).count()


def test_same_feeds_again_and_a_stopped_load_change_nothing(spark, data_root, scratch, monkeypatch):
    raw = raw_feeds(spark, f"{data_root}/sf0.001")
    first = warehouse.load_warehouse(spark, scratch, raw)
    done = latest_run(spark, scratch)
    with monkeypatch.context() as m:
        m.setattr(warehouse, "unknown_keys", lambda tables: tables["vehicle_keys"])
        with pytest.raises(ValueError):
            warehouse.load_warehouse(spark, scratch, raw)
    assert latest_run(spark, scratch) == done
    again = warehouse.load_warehouse(spark, scratch, raw)
    for name, table in first.items():
        assert table.exceptAll(again[name]).isEmpty() and again[name].exceptAll(table).isEmpty()


def test_facts_without_a_dimension_row_are_found(spark):
    rows = lambda schema, *r: spark.createDataFrame(list(r), schema)
    tables = {
        "ride_facts": rows("vehicle_key long, date_key int, start_cell_id string, end_cell_id string", (1, 20260302, "a", "b"), (1, 20260302, "a", None)),
        "cycle_facts": rows("vehicle_key long, date_key int", (2, 20260302)),
        "vehicle_dimension": rows("vehicle_key long", (1,)), "date_dimension": rows("date_key int", (20260302,)),
        "location_dimension": rows("cell_id string", ("a",), ("b",))}
    assert {tuple(r) for r in warehouse.unknown_keys(tables).collect()} == {("vehicle", "2"), ("location", None)}
