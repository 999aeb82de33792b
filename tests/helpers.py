"""Builders of small feeds for tests."""

import datetime as dt

BASE = dt.datetime(2026, 3, 2, 8, 0, 0)
KIND = {"D": "deployments", "P": "pickups", "r": "rides"}


def parse_history(spec: str, vehicle: str = "V1", step_minutes: int = 10):
    """Events from a spec like 'D1 r1=P1 D2': '=' puts events at the same instant."""
    events = []
    for i, group in enumerate(spec.split()):
        t = BASE + dt.timedelta(minutes=step_minutes * i)
        for name in group.split("="):
            events.append((KIND[name[0]], name, vehicle, t))
    return events


def feeds_from_events(spark, events):
    """Clean feeds (typed, as after the quality checks) for (kind, id, vehicle, time) events."""
    deps, picks, rides = [], [], []
    for kind, eid, vehicle, t in events:
        if kind == "deployments":
            deps.append((eid, vehicle, t - dt.timedelta(minutes=3), t))
        elif kind == "pickups":
            picks.append((eid, vehicle, "Q" + eid, t, t + dt.timedelta(minutes=5)))
        else:
            rides.append((eid, vehicle, t, t + dt.timedelta(minutes=4), 50.1, 8.6, 50.11, 8.61, 2.5))
    return {
        "deployments": spark.createDataFrame(
            deps, "task_id string, vehicle_id string, time_task_created timestamp, time_task_resolved timestamp"),
        "pickups": spark.createDataFrame(
            picks, "task_id string, vehicle_id string, qr_code string, time_task_created timestamp, "
                   "time_task_resolved timestamp"),
        "rides": spark.createDataFrame(
            rides, "ride_id string, vehicle_id string, time_ride_start timestamp, time_ride_end timestamp, "
                   "start_lat double, start_lng double, end_lat double, end_lng double, gross_amount double"),
    }
