"""Marts, reports and streams over a day of two vehicles, with results worked out by hand.

V1 is deployed, ridden twice, picked up, deployed again and ridden once more.
V2 is ridden before its deployment, which sees no ride until the pickup.  The
feeds are made up for the test.
"""

import datetime as dt

import pytest

from fleetcycles.plans import cycles
from fleetcycles.streaming.jobs import cycle_stream, cycle_updates, vehicle_states

DAY = dt.date(2026, 3, 2)
FIRST, NEXT = "20260302.csv", "20260303.csv"
TASKS = "task_id string, vehicle_id string, {}time_task_created string, time_task_resolved string, source_file string"
SCHEMAS = {
    "deployments": TASKS.format(""), "pickups": TASKS.format("qr_code string, "),
    "rides": "ride_id string, vehicle_id string, time_ride_start string, time_ride_end string, start_lat string, "
             "start_lng string, end_lat string, end_lng string, gross_amount string, source_file string"}


def at(clock: str) -> str:
    return f"{DAY} {clock} UTC"


def when(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, 2, hour, minute)


def ride(name, vehicle, start, end, amount, file=FIRST):
    return name, vehicle, at(start), at(end), "50.101", "8.601", "50.111", "8.601", amount, f"rides_{file}"


MORNING = {
    "deployments": [("D1", "V1", at("07:55:00"), at("08:00:00"), f"deployments_{FIRST}"),
                    ("D3", "V2", at("08:00:00"), at("08:30:00"), f"deployments_{FIRST}")],
    "pickups": [("P2", "V2", "Q2", at("12:30:00"), at("12:40:00"), f"pickups_{FIRST}")],
    "rides": [ride("r1", "V1", "08:05:00", "08:20:00", "9.0"),   # corrected by the next row
              ride("r1", "V1", "08:10:00", "08:20:00", "2.5"),
              ride("r2", "V1", "08:30:00", "08:35:00", "3.0"), ride("r2", "V1", "08:30:00", "08:35:00", "3.0", NEXT),
              ride("r4", "V2", "07:00:00", "07:30:00", "4.0"), ride("r5", "V2", "07:15:00", "07:45:00", "1.0")]}
LATER = {
    "deployments": [("D2", "V1", at("09:50:00"), at("10:00:00"), f"deployments_{FIRST}")],
    "pickups": [("P1", "V1", "Q1", at("09:00:00"), at("09:10:00"), f"pickups_{FIRST}")],
    "rides": [ride("r3", "V1", "10:30:00.9", "10:45:00.1", "1.25")]}   # 900 seconds, fractions dropped first


def store(spark, rows, folder):
    for name, feed in rows.items():
        spark.createDataFrame(feed, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("day"))
    return store(spark, LATER, store(spark, MORNING, folder))


def test_serving_table_and_updates_follow_each_delivery(spark, scratch):
    sources = {name: f"{scratch}/in/{name}.parquet" for name in SCHEMAS}
    states = []
    for rows in (MORNING, LATER):
        store(spark, rows, f"{scratch}/in")
        cycle_stream(spark, sources, f"{scratch}/out", outputs=("state", "updates"))
        states.append({tuple(r) for r in vehicle_states(spark, f"{scratch}/out").collect()})
    closed = ("V2", "D3", when(8, 30), 0, None, False)
    assert states == [{("V1", "D1", when(8), 2, 5.5, True), closed}, {("V1", "D2", when(10), 1, 1.25, True), closed}]
    updates = cycle_updates(spark, f"{scratch}/out").drop("distance_so_far").collect()
    assert sorted(map(tuple, updates)) == [(0, "V1", "D1", when(8), 2, 5.5), (1, "V1", "D2", when(10), 1, 1.25)]
