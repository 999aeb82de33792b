import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetcycles.plans.etl import CYCLES_SCHEMA, read_published, run_cycle_etl
from fleetcycles.sources.sinks import (
    commit_run, latest_run, live_partitions, new_run, read_csv, read_json, read_partitions, replace_partitions, write_csv)


def test_csv_round_trip_is_exact(spark, scratch):
    rows = [("V1", "D1", None, dt.datetime(2026, 3, 2, 8, 0, 0, 123456), dt.datetime(2026, 3, 2, 9, 0, 0, 1),
             None, None, 0, None, None, None, 3600, None),
            ("V,2", "D\"2", "", dt.datetime(1970, 1, 1, 0, 0, 1), dt.datetime(2026, 3, 2, 9, 0), 
             dt.datetime(2026, 3, 3, 9, 0), dt.datetime(2026, 3, 3, 9, 30), 2, 14.709999999999999,
             1272.005048155702, 86400, 1, 1800)]
    df = spark.createDataFrame(rows, CYCLES_SCHEMA)
    write_csv(df, f"{scratch}/c")
    back = read_csv(spark, f"{scratch}/c", CYCLES_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_with_another_column_order_is_rejected(spark, scratch):
    df = spark.createDataFrame([("a", "b")], "x string, y string")
    df.select("y", "x").write.option("header", True).csv(f"{scratch}/t")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/t", df.schema).collect()


def test_uncommitted_run_is_invisible(spark, scratch):
    root = f"{scratch}/out"
    run_id, folder = new_run(root)
    spark.range(1).write.parquet(f"{folder}/x")
    with pytest.raises(FileNotFoundError):
        latest_run(spark, root)
    commit_run(spark, root, run_id)
    run2, folder2 = new_run(root)
    spark.range(2).write.parquet(f"{folder2}/x")
    assert latest_run(spark, root).endswith(run_id)
    commit_run(spark, root, run2)
    assert latest_run(spark, root).endswith(run2)


def test_batch_job_outputs_equal_the_queries(spark, data_root, scratch):
    from fleetcycles.plans import cycles, quality
    from fleetcycles.plans.etl import raw_feeds
    d = f"{data_root}/sf0.001"
    run_cycle_etl(spark, raw_feeds(spark, d), f"{scratch}/pub")
    run_cycle_etl(spark, raw_feeds(spark, d), f"{scratch}/pub")
    out = read_published(spark, f"{scratch}/pub")
    assert out["cycles"].exceptAll(cycles.cycles(spark, d)).count() == 0
    assert cycles.cycles(spark, d).exceptAll(out["cycles"]).count() == 0
    assert out["rides"].exceptAll(cycles.cycle_rides(spark, d)).count() == 0
    assert out["rides"].count() == cycles.cycle_rides(spark, d).count()
    rej = out["ride_rejects"].select("ride_id", F.array_join("quality_checks", "|"))
    want = quality.ride_rejects(spark, d).select("ride_id", F.array_join("quality_checks", "|"))
    assert rej.exceptAll(want).count() == 0 and want.exceptAll(rej).count() == 0


def same(a, b):
    b = b.select(a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_refresh_and_upsert_rewrite_only_changed_dates(spark, data_root, scratch):
    from fleetcycles.plans.etl import raw_feeds
    from fleetcycles.plans.incremental import (
        cycles_for, deliveries, refresh_cycles_table, repair, stored_cycles, upsert_cycles_table)
    from fleetcycles.sources.feeds import FEEDS, typed
    d = f"{data_root}/sf0.001"
    full = cycles_for(raw_feeds(spark, d)).checkpoint()
    first, rest = deliveries(spark, d, dt.date(2026, 3, 28))
    early = cycles_for(first).checkpoint()
    for name in ("refresh", "upsert"):
        path = f"{scratch}/{name}"
        refresh_cycles_table(spark, path, first)
        before = live_partitions(spark, f"{path}/cycles")

        def update():
            if name == "refresh":
                return refresh_cycles_table(spark, path, rest)
            found = repair(spark, path, {n: typed(rest[n], f, keep_uid=True) for n, f in FEEDS.items()}, stored_cycles(spark, path))
            return upsert_cycles_table(spark, path, found.cycles, found.scope)

        # A run that stopped after writing some partitions, before its commit.
        early.withColumn("cycle_date", F.to_date("time_cycle_started")).limit(3).write.partitionBy("cycle_date").parquet(
            f"{path}/cycles/parts/version=9-stopped")
        assert same(stored_cycles(spark, path).drop("cycle_date"), early)
        changed = {f"cycle_date={d}" for d in update()}
        after = live_partitions(spark, f"{path}/cycles")
        assert changed and {k for k in before if before[k] == after.get(k)} == before.keys() - changed
        assert same(stored_cycles(spark, path).drop("cycle_date"), full)
        assert update() == [] and live_partitions(spark, f"{path}/cycles") == after


def test_partitions_are_replaced_and_removed(spark, scratch):
    table = lambda: sorted(map(tuple, read_partitions(spark, f"{scratch}/t", "a int, p int").collect()))
    assert table() == []
    replace_partitions(spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "a int, p int"), f"{scratch}/t", "p", [])
    replace_partitions(spark.createDataFrame([(4, 2)], "a int, p int"), f"{scratch}/t", "p", [2, 3])
    assert table() == [(1, 1), (4, 2)]
    replace_partitions(spark.createDataFrame([], "a int, p int"), f"{scratch}/t", "p", [1, 2])
    assert table() == []


def test_text_survives_csv(spark, scratch):
    texts = [" a ", "\\N", "\\", "\\\\x", "line\nbreak", "cr\r\nlf", 'say "hi"', '\\"', "", None, "\t", "a,b", "#x", "'q'"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, s string")
    write_csv(df, f"{scratch}/c")
    assert dict(map(tuple, read_csv(spark, f"{scratch}/c", df.schema).collect())) == dict(enumerate(texts))


def test_rejects_are_written_and_replaced(spark, data_root):
    from fleetcycles.plans import quality
    from fleetcycles.plans.etl import reject_schema
    from fleetcycles.session import checkpoint_root
    root = f"{checkpoint_root(spark)}/fleetcycles/rejects/pickups"
    want = quality.pickup_rejects(spark, f"{data_root}/sf0.001")
    first = latest_run(spark, root)
    assert same(read_json(spark, first, reject_schema("pickups")), want)
    quality.clean_pickups(spark, f"{data_root}/sf0.001")
    assert latest_run(spark, root) != first
    assert same(read_json(spark, latest_run(spark, root), reject_schema("pickups")), want)
