"""Jobs move and store each row few times."""

import pytest

from fleetcycles.operators import ordered_scan
from fleetcycles.operators.quality import mark_latest
from fleetcycles.plans import activity, cycles, etl, incremental
from fleetcycles.sources.feeds import FEEDS
from fleetcycles.sources.sinks import read_partitions, replace_partitions
from helpers import feeds_from_events, parse_history


@pytest.fixture()
def feeds(spark, scratch):
    # made-up feeds: one closed cycle with a ride that came twice, and a ride without an id
    day = lambda hour: f"2026-03-02 {hour:02}:00:00 UTC"
    ride = ("V", day(9), day(10), "50.1", "8.6", "50.2", "8.7", "2.5")
    rows = {"deployments": [("D1", "V", day(7), day(8))], "pickups": [("P1", "V", "Q1", day(11), day(12))],
            "rides": [("R1", *ride), ("R1", *ride), (None, *ride)]}
    for name, content in rows.items():
        schema = ", ".join(f"{c} string" for c in FEEDS[name].columns)
        spark.createDataFrame(content, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.fixture()
def no_stored_input(monkeypatch):
    def stage(df):
        raise AssertionError("the scan stores its input")
    monkeypatch.setattr(ordered_scan, "stage", stage)


def test_rides_by_start_date_scans_clean_rows_without_storing_them(spark, feeds, no_stored_input):
    assert [r.ride_id for r in etl.rides_by_start_date(spark, feeds).collect()] == ["R1"]


def test_publishing_scans_cached_rows_without_storing_them(spark, feeds, no_stored_input):
    assert [r.total_rides for r in etl.published_tables_reload(spark, feeds).collect()] == [1]


def test_first_load_scans_its_changes_without_storing_them(spark, feeds, scratch, no_stored_input):
    root = f"{scratch}/table"
    incremental.refresh_cycles_table(spark, root, etl.raw_feeds(spark, feeds))
    assert [r.total_rides for r in incremental.stored_cycles(spark, root).collect()] == [1]


def test_first_load_writes_its_rows_once(spark, feeds, scratch, monkeypatch):
    staged, stage = [], incremental.stage
    monkeypatch.setattr(incremental, "stage", lambda df: staged.append(df.columns) or stage(df))
    root = f"{scratch}/table"
    incremental.refresh_cycles_table(spark, root, etl.raw_feeds(spark, feeds))
    assert staged == [incremental.CYCLE_COLUMNS]
    events = incremental.stored_events(spark, root, lambda name: name != incremental.VEHICLES)
    assert sorted(r[0] for r in events.selectExpr("coalesce(ride_id, task_id)").collect()) == ["D1", "P1", "R1"]


def test_cycles_come_from_one_scan_of_the_events(spark, monkeypatch):
    events = parse_history("r0 P0 D1 r1=P1 r2 P2 D2 r3 D3=r4 r5 D4=P4 D5=D6 r6") + parse_history("D7 P7=r7 D8 r8 r9", "V2", 9000)
    clean = feeds_from_events(spark, events)
    want = cycles.cycles_from_labelled(cycles.labelled_timeline(clean, stored=True)).collect()
    scans, scan = [], cycles.ordered_scan
    monkeypatch.setattr(cycles, "ordered_scan", lambda *args, **options: scans.append(args) or scan(*args, **options))
    got = cycles.cycles_from_clean(clean, stored=True).collect()
    assert sorted(got, key=str) == sorted(want, key=str) and len(scans) == 1
    assert {r.deployment_id: r.total_rides for r in got} == {"D1": 1, "D4": 0, "D6": 1, "D7": 1, "D8": 2}


def test_only_rows_with_repeated_ids_are_compared(spark):
    old, new = (spark.createDataFrame([(i,) for i in ids], "id string") for ids in ("ab", "bccd"))
    marked = incremental.mark_repeated([old, new], "id")
    assert [sorted(map(tuple, df.collect())) for df in marked] == [
        [("a", False), ("b", True)], [("b", True), ("c", True), ("c", True), ("d", False)]]


def test_lookup_tables_hold_only_what_feeds_show(spark, feeds):
    _, rides = activity._cycle_tables(spark, feeds)
    assert rides.columns == ["deployment_id", *activity.RIDE_ITEM_FIELDS]
    assert [r.item_kind for r in activity.activity_lookup(spark, feeds).orderBy("position").collect()] == ["ride", "cycle"]


def test_latest_rows_are_found_with_one_shuffle_of_all_columns(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)   # as with large tables
    try:
        out = mark_latest(spark.range(100).selectExpr("id % 90 AS key", "id AS o", "id AS uid"), "key", ["o"], "uid")
        assert sum(r._is_latest for r in out.collect()) == 90
        assert "ReusedExchange" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)


def test_stored_partitions_are_well_compressed(spark, scratch):
    replace_partitions(spark.range(9).selectExpr("id", "id % 2 AS part"), scratch, "part", [0, 1])
    files = [f.rsplit("/", 1)[-1] for f in read_partitions(spark, scratch, "id long").inputFiles()]
    assert files and all(".zstd." in f for f in files)
