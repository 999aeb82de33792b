import datetime as dt
import json

import pytest
from helpers import feeds_from_events, parse_history
from pyspark.sql import functions as F

from fleetcycles.operators.components import connected_components
from fleetcycles.plans.activity import ITEM_COLUMNS, activity_for, answer_lookups, feed_json, look_up, store_for_lookup
from fleetcycles.plans.cycles import cycle_rides_from_labelled, cycles_from_labelled, labelled_timeline
from fleetcycles.plans.marts import vehicle_dimension_from
from fleetcycles.sources.sinks import latest_run


@pytest.fixture(scope="module")
def feeds(spark):
    events = parse_history("D1 r1 r2 P1 D2 r3 r4 P2", "V1") + parse_history("D3 P3", "V2") + parse_history("D4 r5", "V3")
    return feeds_from_events(spark, events)


def test_lookup_of_one_key_equals_the_logged_request(spark, feeds):
    lab = labelled_timeline(feeds).checkpoint()
    cycles, rides = cycles_from_labelled(lab), cycle_rides_from_labelled(lab)
    asked = [("V1", None), ("V2", ""), (None, "QP2"), ("V1", "QP1"), ("V1", "QP3"), ("v1", None)]
    log = spark.createDataFrame([(i, *keys, dt.datetime(2026, 3, 3)) for i, keys in enumerate(asked)],
                                "request_id long, vehicle string, qrcode string, requested_at timestamp")
    answers = answer_lookups(log, cycles, rides).orderBy("request_id", "position").collect()
    for i, (vehicle, code) in enumerate(asked):
        got = activity_for(cycles, rides, vehicle, code).orderBy("position").collect()
        assert [tuple(r) for r in got] == [tuple(r[c] for c in ITEM_COLUMNS) for r in answers if r.request_id == i]
    items = activity_for(cycles, rides, "V1").orderBy("position").collect()
    assert [r.ride_id or r.deployment_id for r in items] == ["r4", "r3", "D2", "D1"]
    for none in ((None, None), ("", ""), ("", None)):
        with pytest.raises(ValueError):
            activity_for(cycles, rides, *none)


def rows_read(table):
    """Rows that the scan of a collected table handed on."""
    table.collect()
    leaves = table._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_stored_lookup_reads_only_rows_near_the_key(spark, scratch):
    at = dt.datetime(2026, 3, 2)
    cycles = spark.range(200_000).select(
        F.format_string("v%06d", F.col("id") % 50_000).alias("vehicle_id"), F.format_string("d%06d", "id").alias("deployment_id"),
        F.when(F.col("id") % 4 > 0, F.format_string("q%06d", F.col("id") % 30_000)).alias("qr_code"),
        F.lit(at).alias("time_deployment_created"), (F.lit(at) + F.make_dt_interval(hours=F.col("id") % 1000)).alias("time_cycle_started"),
        F.lit(1).cast("long").alias("total_rides"), F.lit(1.0).alias("total_distance"), F.lit(2.0).alias("total_amount"))
    rides = cycles.select(F.concat(F.lit("r"), "deployment_id").alias("ride_id"), "deployment_id",
                          F.col("time_cycle_started").alias("time_ride_started"),
                          *[F.lit(1.0).alias(c) for c in ITEM_COLUMNS[7:13]])
    store_for_lookup(cycles, rides, scratch)
    for keys in ({"vehicle": "v000123"}, {"qrcode": "q000123"}, {"vehicle": "v000123", "qrcode": "q000123"}, {"vehicle": "v9"}):
        got = look_up(spark, scratch, **keys)
        found = got.orderBy("position").collect()
        assert found == activity_for(cycles, rides, **keys).orderBy("position").collect()
        assert bool(found) == (keys != {"vehicle": "v9"})
    folder = latest_run(spark, scratch)
    for table, key, value in (("by_vehicle", "vehicle_id", "v000123"), ("by_code", "qr_code", "q000123"), ("rides", "deployment_id", "d000123")):
        stored = spark.read.parquet(f"{folder}/{table}")
        assert rows_read(stored.where(F.col(key) == value)) < stored.count() / 5
        assert rows_read(stored.where(F.col(key) == f"{value}x")) < stored.count() / 5
    with pytest.raises(ValueError):
        look_up(spark, scratch, "", None)


def test_json_keeps_microseconds(spark, feeds):
    lab = labelled_timeline(feeds)
    rides = cycle_rides_from_labelled(lab).withColumn("time_ride_started", F.lit(
        dt.datetime(2026, 3, 2, 8, 0, 0, 123456)))
    items = activity_for(cycles_from_labelled(lab), rides, "V3")
    response = feed_json(items.withColumn("k", items.position * 0), ["k"]).first()["response"]
    assert json.loads(response)[0]["time_ride_started"].startswith("2026-03-02T08:00:00.123456")


def test_vehicle_keys_do_not_depend_on_shuffle_settings(spark, feeds):
    keys = []
    for parts in ("3", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        keys.append({r.vehicle_id: r.vehicle_key for r in vehicle_dimension_from(feeds).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert keys[0] == keys[1] and len(set(keys[0].values())) == 3


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200), (301, 300), (300, 301), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {300: 300, 301: 300}
