"""Cycles kept up to date delivery by delivery, against a full run over everything delivered."""

import datetime as dt
import random

from fleetcycles.plans.incremental import changed_events, cycles_for, refresh_cycles_table, stored_cycles
from fleetcycles.sources.feeds import FEEDS, RIDES, typed

START = dt.datetime(2026, 3, 2)
UID = "struct<file: string, row: bigint>"


def deliver(spark, draw, load, known):
    """Random rows made up for the test: few vehicles, versions that move ids in time and between vehicles, bad values."""
    rows = {name: [] for name in FEEDS}
    for i in range(40):
        name = draw.choice(["deployments", "pickups", "rides", "rides"])
        again = known[name] and draw.random() < 0.25
        key = draw.choice(known[name]) if again else f"{name[0]}{load}-{i}"
        known[name].append(key)
        day = load * 2 - (draw.randint(0, 6) if draw.random() < 0.2 else 0)
        at = START + dt.timedelta(days=day, minutes=draw.randint(0, 2 * 1440) // 30 * 30)
        text = lambda t: draw.choice([f"{t} UTC"] * 30 + ["N/A", None])
        vehicle = draw.choice(["A", "B", "C", None] + ["hot"] * 6)
        if name == "rides":
            row = (key, vehicle, text(at), text(at + dt.timedelta(minutes=5)), "50.1", "8.6", "50.2", "8.7", draw.choice(["2.5", "2.5", "x"]))
        else:
            row = (key, vehicle, *(["Q1"] if name == "pickups" else []), text(at), text(at + dt.timedelta(minutes=draw.choice([0, 3]))))
        rows[name] += [row] * draw.choice([1, 1, 1, 2])
    return {name: spark.createDataFrame(
        [(*r, (f"load{load}", n)) for n, r in enumerate(rows[name])],
        ", ".join(f"{c} string" for c in feed.columns) + f", _row_uid {UID}") for name, feed in FEEDS.items()}


def test_every_delivery_leaves_the_table_of_a_full_run(spark, scratch):
    draw, known, loads = random.Random(11), {name: [] for name in FEEDS}, []
    for load in range(4):
        loads.append(deliver(spark, draw, load, known))
        refresh_cycles_table(spark, scratch, loads[-1])
        if load % 2:
            so_far = {name: loads[0][name] for name in FEEDS}
            for later in loads[1:]:
                so_far = {name: df.unionByName(later[name]) for name, df in so_far.items()}
            want = sorted(map(tuple, cycles_for(so_far).collect()), key=str)
            got = sorted(map(tuple, stored_cycles(spark, scratch).drop("cycle_date").collect()), key=str)
            assert got == want and want
    assert refresh_cycles_table(spark, scratch, loads[1]) == []


def test_a_first_delivery_is_grouped_by_id_in_one_shuffle(spark, scratch):
    rows = deliver(spark, random.Random(5), 0, {name: [] for name in FEEDS})["rides"]
    changes = changed_events(spark, scratch, typed(rows, RIDES, keep_uid=True), RIDES)
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert changes.count() == rows.select("ride_id").distinct().count() and not changes.where("stored").count()
