import datetime as dt
import random

from helpers import BASE, feeds_from_events, parse_history
from pyspark.sql import functions as F

from fleetcycles.plans.cycles import labelled_timeline
from fleetcycles.plans.operations import (
    availability, cell_demand_forecast, cycle_gaps, overlaps)
from fleetcycles.plans.quality import check_feed
from fleetcycles.sources.feeds import RIDES, read_raw, typed


def test_gaps_name_the_lost_task(spark):
    events = parse_history("r0 D1 r1 r2 D2 r3 P1 r4 P2 D3 D4", "V1") + parse_history("D9 r9 P9", "V2")
    rows = cycle_gaps(labelled_timeline(feeds_from_events(spark, events))).orderBy("gap").collect()
    assert [(r.gap, r.missing_task, r.opened_by, r.closed_by, r.rides, r.amount) for r in rows] == [
        (1, "deployment", None, "D1", 1, 2.5), (2, "pickup", "D1", "D2", 2, 5.0), (3, "deployment", "P1", "P2", 1, 2.5),
        (4, "pickup", "D3", "D4", 0, None)]
    assert rows[0].gap_start is None and rows[1].gap_start == BASE + dt.timedelta(minutes=10)


def test_overlaps_as_in_brute_force(spark):
    draw = random.Random(4)
    rides = []
    for i in range(300):
        start = BASE + dt.timedelta(minutes=draw.randint(0, 300) * 7)
        end = start + dt.timedelta(minutes=draw.choice([0, 0, 7, 14, 21, 5000]))
        rides.append((f"r{i}", f"V{i % 4}", start, end, 1.0))
    df = spark.createDataFrame(rides, "ride_id string, vehicle_id string, time_ride_start timestamp, time_ride_end timestamp, "
                                      "gross_amount double")
    want = {a[0]: n for a in rides if (n := sum(a[1] == b[1] and a[2] < b[3] and b[2] < a[3] for b in rides if a is not b))}
    assert {r.ride_id: r.overlaps for r in overlaps(df).collect()} == want


def test_hours_hold_only_the_time_spent_in_them(spark):
    at = lambda h, m=0: dt.datetime(2026, 3, 2, h, m)
    cycles = spark.createDataFrame([("V1", at(8, 30), at(10)), ("V1", at(10, 15), None), ("V2", at(10), at(10))],
                                   "vehicle_id string, time_cycle_started timestamp, time_cycle_ended timestamp")
    rides = spark.createDataFrame([("V1", at(8, 50), at(9, 5)), ("V1", at(8, 55), at(9)), ("V2", at(20), at(21))],
                                  "vehicle_id string, time_ride_started timestamp, time_ride_ended timestamp")
    got = [tuple(r) for r in availability(cycles, rides, at(11, 30)).orderBy("hour").collect()]
    assert got == [(at(8), 1, 0.5, 1), (at(9), 1, 1.0, 1), (at(10), 1, 0.75, 0), (at(11), 1, 0.5, 0)]


def test_forecast_beats_last_week(spark, data_root):
    rows = cell_demand_forecast(spark, f"{data_root}/sf0.01").collect()
    assert len({r.cell_id for r in rows}) * 7 == len(rows) and all(0 <= r.predicted_rides < float("inf") for r in rows)
    clean = check_feed(typed(read_raw(spark, f"{data_root}/sf0.01/rides.parquet"), RIDES, keep_uid=True), RIDES).clean
    from fleetcycles.functions.grid import cell_id
    seen = {(r[0], r[1]): r[2] for r in clean.groupBy(cell_id("start_lat", "start_lng"), F.to_date("time_ride_start")).count().collect()}
    assert all(r.actual_rides == seen.get((r.cell_id, r.ride_date), 0) for r in rows)
    naive = sum((seen.get((r.cell_id, r.ride_date - dt.timedelta(days=7)), 0) - r.actual_rides) ** 2 for r in rows)
    assert sum((r.predicted_rides - r.actual_rides) ** 2 for r in rows) < naive
