"""Stream jobs over feeds split into several files, stopped and restarted part way."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from fleetcycles.plans.activity import answer_lookups
from fleetcycles.plans.cycles import (
    cycle_rides_from_labelled, cycles_from_labelled, labelled_timeline, ride_measures)
from fleetcycles.plans.incremental import cycles_for, stored_cycles
from fleetcycles.plans.quality import check_feed
from fleetcycles.sources.feeds import FEEDS, RIDES, read_raw, typed
from fleetcycles.streaming.jobs import (
    closed_cycles_stream, cycle_stream, dedup_stream, hourly_ride_metrics_stream, latest_per_vehicle, lookup_stream,
    quality_stream, vehicle_states)
from fleetcycles.streaming.landing import land, landed

PARTS = 3


def split_table(spark, src, folder):
    """Write a table as PARTS files, ordered by delivering file, into ``folder``/staged."""
    df = spark.read.parquet(src)
    ranked = df.withColumn("_p", F.pmod(F.xxhash64(df.columns[0]), F.lit(PARTS)))
    staged = f"{folder}/staged"
    for i in range(PARTS):
        ranked.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{staged}/part{i}")
    return staged


def deliver(staged, live, i, suffix=""):
    """Copy part i's file into the watched folder, as a new delivery."""
    os.makedirs(live, exist_ok=True)
    for name in os.listdir(f"{staged}/part{i}"):
        if name.endswith(".parquet"):
            shutil.copy(f"{staged}/part{i}/{name}", f"{live}/part{i}{suffix}.parquet")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def feeds_split(spark, data_root, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("feeds"))
    d = f"{data_root}/sf0.001"
    out = {}
    for name in list(FEEDS) + ["lookups"]:
        out[name] = split_table(spark, f"{d}/{name}.parquet", f"{base}/{name}")
    return base, out


def _live(base, name):
    return f"{base}/{name}/live"


def test_ride_quality_stream_survives_restart(spark, feeds_split, scratch):
    base, staged = feeds_split
    live = _live(base, "rides_q")
    deliver(staged["rides"], live, 0)
    deliver(staged["rides"], live, 1)
    quality_stream(spark, RIDES, live, scratch, max_files=1)
    deliver(staged["rides"], live, 2)
    got = quality_stream(spark, RIDES, live, scratch, max_files=1)
    want = check_feed(typed(read_raw(spark, live), RIDES, keep_uid=True), RIDES).rejects
    assert got.count() > 0 and same(got.withColumn("q", F.array_join("quality_checks", "|")).drop("quality_checks"),
                                    want.withColumn("q", F.array_join("quality_checks", "|")).drop("quality_checks"))
    quarantined = landed(spark, f"{scratch}/quarantine", got.schema)
    assert quarantined.count() > 0 and quarantined.where("size(quality_checks) = 0").isEmpty()


def test_dedup_stream(spark, feeds_split, scratch):
    base, staged = feeds_split
    live = _live(base, "rides_d")
    deliver(staged["rides"], live, 0)
    dedup_stream(spark, live, scratch, max_files=1)
    deliver(staged["rides"], live, 1)
    deliver(staged["rides"], live, 2)
    got = dedup_stream(spark, live, scratch, max_files=1)
    assert same(got, typed(read_raw(spark, live), RIDES).distinct())


def test_hourly_metrics_stream(spark, feeds_split, scratch):
    base, staged = feeds_split
    live = _live(base, "rides_h")
    deliver(staged["rides"], live, 2)
    hourly_ride_metrics_stream(spark, live, scratch, max_files=1)
    deliver(staged["rides"], live, 0)
    deliver(staged["rides"], live, 1)
    got = hourly_ride_metrics_stream(spark, live, scratch, max_files=1)
    clean = check_feed(typed(read_raw(spark, live), RIDES, keep_uid=True), RIDES).clean
    from fleetcycles.functions.measures import exact_sum
    want = (ride_measures(clean).groupBy(F.date_trunc("hour", "time_ride_start").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("rides"), exact_sum("gross_amount").alias("revenue"),
                 exact_sum("distance").alias("distance")))
    assert same(got, want)


def _batch_cycles(spark, lives):
    clean = {n: check_feed(typed(read_raw(spark, lives[n]), f, keep_uid=True), f).clean
             for n, f in FEEDS.items()}
    return cycles_from_labelled(labelled_timeline(clean))


def test_closed_cycles_and_vehicle_state_streams(spark, feeds_split, scratch):
    base, staged = feeds_split
    lives = {n: _live(base, f"{n}_c") for n in FEEDS}
    for n in FEEDS:
        deliver(staged[n], lives[n], 0)
    closed_cycles_stream(spark, lives, scratch, max_files=1)
    for n in FEEDS:
        deliver(staged[n], lives[n], 1)
        deliver(staged[n], lives[n], 2)
    got = closed_cycles_stream(spark, lives, scratch, max_files=1)
    want = _batch_cycles(spark, lives)
    assert same(got, want.where(F.col("time_cycle_ended").isNotNull()))
    assert got.groupBy("deployment_id").count().where("count > 1").count() == 0


def test_lateness_sets_rows_aside(spark, feeds_split, scratch):
    base, staged = feeds_split
    lives = {n: _live(base, f"{n}_l") for n in FEEDS}
    for i in range(PARTS):
        for n in FEEDS:
            deliver(staged[n], lives[n], i)
    cycle_stream(spark, lives, scratch, lateness_seconds=0, max_files=1, outputs=("closed", "state"))
    admitted, late = {}, 0
    for n in FEEDS:
        raw = read_raw(spark, lives[n])
        aside = landed(spark, f"{scratch}/late/{n}", raw.schema)
        late += aside.count()
        admitted[n] = raw.join(aside.select("_row_uid"), "_row_uid", "left_anti")
        assert admitted[n].count() + aside.count() == raw.count()
    assert late > 0
    assert same(stored_cycles(spark, scratch).drop("cycle_date"), cycles_for(admitted))


def test_a_batch_reads_no_files_of_earlier_batches(spark, feeds_split, scratch):
    base, staged = feeds_split
    lives = {n: _live(base, f"{n}_f") for n in FEEDS}
    for n in FEEDS:
        deliver(staged[n], lives[n], 0)
    cycle_stream(spark, lives, scratch, outputs=("state", "updates"))
    for n in FEEDS:
        early = f"{lives[n]}/part0.parquet"
        os.rename(early, f"{early}.read")
        deliver(staged[n], lives[n], 1)
    cycle_stream(spark, lives, scratch, outputs=("state", "updates"))
    for n in FEEDS:
        os.rename(f"{lives[n]}/part0.parquet.read", f"{lives[n]}/part0.parquet")
    want = _batch_cycles(spark, lives)
    assert same(stored_cycles(spark, scratch).drop("cycle_date"), want)
    assert same(vehicle_states(spark, scratch), latest_per_vehicle(want))


def test_a_repeated_batch_replaces_its_own_rows(spark, scratch):
    rows = lambda *n: spark.createDataFrame([(i,) for i in n], "n long")
    land(rows(1, 2), scratch, 0)
    land(rows(3, 4), scratch, 1)
    land(rows(5), scratch, 1)
    land(rows(), scratch, 2)
    read = lambda **options: sorted(r.n for r in landed(spark, scratch, rows().schema, **options).collect())
    assert read() == [1, 2, 5] and read(upto=0) == [1, 2]


def test_lookup_stream(spark, data_root, feeds_split, scratch):
    base, staged = feeds_split
    d = f"{data_root}/sf0.001"
    lives = {n: f"{d}/{n}.parquet" for n in FEEDS}
    cycles = _batch_cycles(spark, lives)
    clean = {n: check_feed(typed(read_raw(spark, lives[n]), f, keep_uid=True), f).clean
             for n, f in FEEDS.items()}
    rides = cycle_rides_from_labelled(labelled_timeline(clean))
    live = _live(base, "lookups_s")
    deliver(staged["lookups"], live, 0)
    lookup_stream(spark, live, cycles, rides, scratch, max_files=1)
    deliver(staged["lookups"], live, 1)
    deliver(staged["lookups"], live, 2)
    deliver(staged["lookups"], live, 0, suffix="-again")
    got = lookup_stream(spark, live, cycles, rides, scratch, max_files=1)
    want = answer_lookups(spark.read.parquet(live), cycles, rides).select(got.columns)
    assert got.groupBy("request_id", "position").count().where("count > 1").count() == 0
    assert same(got, want)
