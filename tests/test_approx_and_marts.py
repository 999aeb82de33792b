"""Jobs without exact reference SQL, checked against brute-force results."""

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetcycles.plans import marts
from fleetcycles.sources.feeds import FEEDS


def _rank_ok(values, got, q):
    vals = sorted(values)
    n = len(vals)
    want = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return any(abs(r - want) <= 0.01 * n for r in ranks)


def test_duration_quantiles_are_within_rank_error(spark, data_root):
    from fleetcycles.plans import cycles, marts
    d = f"{data_root}/sf0.01"
    rides = cycles.cycle_rides(spark, d).select(
        F.to_date("time_ride_started").alias("day"),
        (F.unix_seconds("time_ride_ended") - F.unix_seconds("time_ride_started")).alias("s")).collect()
    by_day = defaultdict(list)
    for r in rides:
        by_day[r.day].append(r.s)
    for r in marts.approx_ride_duration_quantiles(spark, d).collect():
        vals = by_day[r.ride_date]
        assert r.rides == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, got, q), (r.ride_date, q)


def test_revenue_quartiles_and_active_vehicles(spark, data_root):
    from fleetcycles.plans import cycles, marts
    d = f"{data_root}/sf0.01"
    cyc = cycles.cycles(spark, d).where("time_cycle_ended IS NOT NULL AND total_rides > 0").select(
        F.to_date(F.date_trunc("week", "time_cycle_started")).alias("w"), "total_amount").collect()
    by_week = defaultdict(list)
    for r in cyc:
        by_week[r.w].append(r.total_amount)
    for r in marts.approx_cycle_revenue_quantiles(spark, d).collect():
        assert r.cycles == len(by_week[r.week_start])
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(by_week[r.week_start], got, q)
    rides = cycles.cycle_rides(spark, d).select(F.to_date("time_ride_started").alias("day"), "vehicle_id").collect()
    exact = defaultdict(set)
    for r in rides:
        exact[r.day].add(r.vehicle_id)
    for r in marts.approx_daily_active_vehicles(spark, d).collect():
        assert abs(r.active_vehicles - len(exact[r.ride_date])) <= 0.05 * len(exact[r.ride_date])


def test_heavy_hitters_bounds(spark, data_root):
    from fleetcycles.plans import activity
    d = f"{data_root}/sf0.01"
    reqs = {}
    for r in spark.read.parquet(f"{d}/lookups.parquet").collect():
        reqs[r.request_id] = r.vehicle
    counts = Counter(v for v in reqs.values() if v)
    n = sum(counts.values())
    got = {r.vehicle: r.requests for r in activity.approx_top_requested_vehicles(spark, d).collect()}
    assert {v for v, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[v] >= 0.005 * n and abs(c - counts[v]) <= 0.001 * n for v, c in got.items())


def test_json_responses_carry_the_feed_items(spark, data_root):
    from fleetcycles.plans import activity
    d = f"{data_root}/sf0.001"
    items = defaultdict(list)
    for r in activity.lookup_activity_feeds(spark, d).collect():
        items[r.request_id].append(r)
    resp = activity.lookup_responses_json(spark, d).collect()
    assert len(resp) == len(items)
    for r in resp:
        parsed = json.loads(r.response)
        feed = sorted(items[r.request_id], key=lambda x: x.position)
        assert r.items == len(parsed) == len(feed)
        for obj, it in zip(parsed, feed):
            if it.item_kind == "ride":
                assert obj["ride_id"] == it.ride_id and math.isclose(obj["distance"], it.distance)
            else:
                assert obj["deployment_id"] == it.deployment_id and set(obj) == {
                    "deployment_id", "time_deployment_created", "time_cycle_started",
                    "total_distance", "total_amount"}


def test_vehicle_dimension_and_facts(spark, data_root):
    from fleetcycles.plans import cycles, marts
    d = f"{data_root}/sf0.01"
    dim = marts.vehicle_dimension(spark, d).collect()
    keys = [r.vehicle_key for r in dim]
    assert len(set(keys)) == len(keys) and None not in keys
    by_key = {r.vehicle_key: r.vehicle_id for r in dim}
    rides = {r.ride_id: r.vehicle_id for r in cycles.cycle_rides(spark, d).collect()}
    facts = marts.ride_facts(spark, d).collect()
    assert len(facts) == len(rides)
    assert all(by_key[f.vehicle_key] == rides[f.ride_id] for f in facts)
    cyc = {r.deployment_id: r for r in cycles.cycles(spark, d).collect()}
    cfacts = marts.cycle_facts(spark, d).collect()
    assert len(cfacts) == len(cyc)
    for f in cfacts:
        c = cyc[f.deployment_id]
        assert by_key[f.vehicle_key] == c.vehicle_id and f.is_open == (c.time_cycle_ended is None)
        assert (f.pickup_id is None) == f.is_open


@pytest.mark.parametrize("job", [marts.ride_facts, marts.cycle_facts, marts.open_cycles])
def test_facts_read_the_stored_timeline_and_no_feed_again(spark, scratch, job):
    # made-up feeds: a closed cycle with a ride, and an open one
    day = lambda hour: f"2026-03-02 {hour:02}:00:00 UTC"
    feeds = {"deployments": [("D1", "V", day(7), day(8)), ("D2", "V", day(12), day(13))],
             "pickups": [("P1", "V", "Q1", day(11), day(12))],
             "rides": [("R1", "V", day(9), day(10), "50.1", "8.6", "50.2", "8.7", "2.5")]}
    for name, rows in feeds.items():
        schema = ", ".join(f"{c} string" for c in FEEDS[name].columns)
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    out = job(spark, scratch)
    assert scratch not in out._jdf.queryExecution().toString()
    ids = {marts.ride_facts: [("D1", "P1")], marts.cycle_facts: [("D1", "P1"), ("D2", None)], marts.open_cycles: [("D2", None)]}
    assert sorted((r.deployment_id, r.asDict().get("pickup_id")) for r in out.collect()) == ids[job]
