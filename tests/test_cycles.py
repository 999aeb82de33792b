import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetcycles.plans.cycles import (
    build_timeline, cycles_from_labelled, label_events, labelled_timeline, scan_timeline)
from helpers import feeds_from_events, parse_history

# History, cycles (events of each), and the set-aside events with their status.
CASES = [
    ("D1 r1 r2 P1", [["D1", "r1", "r2", "P1"]], {}),
    ("D1 P1", [["D1", "P1"]], {}),
    ("D1 r1", [["D1", "r1"]], {}),
    ("r1 P1 D1 P2", [["D1", "P2"]], {"r1": "no_deployment", "P1": "no_deployment"}),
    ("D1 r1 P1 r2 P2", [["D1", "r1", "P1"]], {"r2": "after_pickup", "P2": "repeated_pickup"}),
    ("D1 r1 D2 r2 P1", [["D2", "r2", "P1"]], {"D1": "superseded", "r1": "superseded"}),
    ("D1 r1 D2 r2", [["D2", "r2"]], {"D1": "superseded", "r1": "superseded"}),
    ("D1 P1 r1", [["D1", "P1"]], {"r1": "after_pickup"}),
    ("D1 P1 r1 D2 r2 P2", [["D1", "P1"], ["D2", "r2", "P2"]], {"r1": "after_pickup"}),
    ("r1=D1 P1=r2", [["D1", "r1", "r2", "P1"]], {}),
    ("D1 r1 P1=D2", [["D2", "P1"]], {"D1": "superseded", "r1": "superseded"}),
    ("D1=D2 r1 P1", [["D2", "r1", "P1"]], {"D1": "superseded"}),
    ("D1 P1=P2", [["D1", "P1"]], {"P2": "repeated_pickup"}),
]


def _outcome(rows):
    cycles, dropped = {}, {}
    for r in rows:
        if r.status == "kept":
            cycles.setdefault(r.deployment_id, set()).add(r.event_id)
        else:
            dropped[r.event_id] = r.status
    return sorted(sorted(c) for c in cycles.values()), dropped


@pytest.mark.parametrize("bucket_seconds", [60, 10 ** 9])
def test_edge_case_timelines(spark, bucket_seconds):
    events = []
    for i, (spec, _, _) in enumerate(CASES):
        events += [(k, f"c{i}_{n}", f"V{i}", t) for k, n, _, t in parse_history(spec)]
    lab = labelled_timeline(feeds_from_events(spark, events), bucket_seconds=bucket_seconds).collect()
    for i, (spec, want_cycles, want_dropped) in enumerate(CASES):
        rows = [r for r in lab if r.vehicle_id == f"V{i}"]
        cycles, dropped = _outcome(rows)
        strip = lambda s: s.split("_", 1)[1]
        assert [sorted(strip(e) for e in c) for c in cycles] == [sorted(c) for c in want_cycles], spec
        assert {strip(k): v for k, v in dropped.items()} == want_dropped, spec


def test_one_closed_cycle_measures(spark):
    """Worked out by hand: whole seconds, fractions dropped first, and a ride due north by a hundredth of a degree."""
    t = lambda s: dt.datetime.fromisoformat(f"2026-03-{s}")
    feeds = {
        "deployments": spark.createDataFrame([("D", "V", t("03 07:40:00.9"), t("03 08:00:30.5"))],
                                             "task_id string, vehicle_id string, time_task_created timestamp, time_task_resolved timestamp"),
        "pickups": spark.createDataFrame([("P", "V", "QR0001", t("04 18:15:10.2"), t("04 19:00:00"))],
                                         "task_id string, vehicle_id string, qr_code string, time_task_created timestamp, time_task_resolved timestamp"),
        "rides": spark.createDataFrame([("R", "V", t("03 12:00:00"), t("03 12:09:00"), 50.0, 8.5, 50.01, 8.5, 3.5)],
                                       "ride_id string, vehicle_id string, time_ride_start timestamp, time_ride_end timestamp, "
                                       "start_lat double, start_lng double, end_lat double, end_lng double, gross_amount double"),
    }
    c = cycles_from_labelled(labelled_timeline(feeds)).first()
    assert (c.deployment_duration, c.cycle_duration, c.pickup_duration) == (20 * 60 + 30, 34 * 3600 + 14 * 60 + 40, 44 * 60 + 50)
    assert (c.total_rides, c.total_amount, round(c.total_distance, 3), c.qr_code) == (1, 3.5, 1111.949, "QR0001")


RANK = {"deployments": 0, "rides": 1, "pickups": 2}


def model_status(events):
    """Plain-Python statement of the cycle rules for one vehicle's events."""
    order = sorted(events, key=lambda e: (e[3], RANK[e[0]], e[1]))
    out = {}
    for i, (kind, eid, _, _) in enumerate(order):
        before = [e for e in order[:i] if e[0] != "rides"]
        after = [e for e in order[i + 1:] if e[0] != "rides"]
        prev_b = before[-1] if before else None
        next_b = after[0] if after else None
        has_dep = any(e[0] == "deployments" for e in order[:i])
        if kind != "deployments" and not has_dep:
            status = "no_deployment"
        elif kind == "pickups" and prev_b and prev_b[0] == "pickups":
            status = "repeated_pickup"
        elif kind == "rides" and prev_b and prev_b[0] == "pickups":
            status = "after_pickup"
        elif kind != "pickups" and next_b and next_b[0] == "deployments":
            status = "superseded"
        else:
            status = "kept"
        dep = pick = None
        if status == "kept":
            dep = eid if kind == "deployments" else prev_b[1]
            pick = eid if kind == "pickups" else (next_b[1] if next_b and next_b[0] == "pickups" else None)
        out[eid] = (status, dep, pick)
    return out


def test_random_timelines_match_the_rules_across_bucket_sizes(spark):
    rnd = random.Random(7)
    events = []
    base = dt.datetime(2026, 3, 2)
    for v in range(60):
        n = rnd.randint(1, 14)
        for j in range(n):
            kind = rnd.choice(["deployments", "pickups", "rides", "rides"])
            t = base + dt.timedelta(minutes=rnd.randint(0, 40) * 7)
            events.append((kind, f"{kind[0]}{v}_{j}", f"V{v}", t))
    feeds = feeds_from_events(spark, events)
    want = {}
    for v in range(60):
        want.update(model_status([e for e in events if e[2] == f"V{v}"]))
    for bucket in (1, 300, 3600, 10 ** 9):
        got = {r.event_id: (r.status, r.deployment_id, r.pickup_id)
               for r in labelled_timeline(feeds, bucket_seconds=bucket).collect()}
        assert got == want, bucket


def test_position_counts_across_buckets(spark):
    events = parse_history("D1 r1 r2 r3 P1 r4 D2 r5", step_minutes=45)
    feeds = feeds_from_events(spark, events)
    ev = build_timeline(feeds["deployments"], feeds["pickups"], feeds["rides"])
    rows = scan_timeline(ev, bucket_seconds=3600, with_position=True).orderBy("position").collect()
    assert [r.event_id for r in rows] == ["D1", "r1", "r2", "r3", "P1", "r4", "D2", "r5"]
    assert [r.position for r in rows] == list(range(1, 9))
