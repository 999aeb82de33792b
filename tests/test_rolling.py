"""Rolling figures against exact ones, and days that change."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from fleetcycles.plans.rolling import rolling_metrics, store_days, stored_days

DAY = dt.date(2026, 3, 2)


def rides(spark, rows):
    """Rides made up for the test: (day number, vehicle, seconds, amount)."""
    start = dt.datetime.combine(DAY, dt.time(12))
    return spark.createDataFrame(
        [(v, start + dt.timedelta(days=d), start + dt.timedelta(days=d, seconds=s), a) for d, v, s, a in rows],
        "vehicle_id string, time_ride_started timestamp, time_ride_ended timestamp, gross_amount double")


def check(got, rows):
    days = {d for d, *_ in rows}
    assert {((r.ride_date - DAY).days, r.days) for r in got} == {(d, n) for d in days for n in (1, 7, 28)}
    for r in got:
        end = (r.ride_date - DAY).days
        own = [x for x in rows if end - r.days < x[0] <= end]
        assert r.rides == len(own) and math.isclose(r.revenue, sum(a for *_, a in own), rel_tol=1e-9)
        vehicles = len({v for _, v, *_ in own})
        assert abs(r.active_vehicles - vehicles) <= 0.05 * vehicles
        durations = sorted(s for _, _, s, _ in own)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            first, last = durations.index(value) + 1, len(durations) - durations[::-1].index(value)
            exact = math.ceil(q * len(own))
            assert first - 0.01 * len(own) <= exact <= last + 0.01 * len(own)


def test_windows_and_changed_days(spark, scratch):
    draw = random.Random(8)
    rows = [(d, f"v{draw.randint(0, 3000)}", int(draw.expovariate(0.002)), round(draw.random() * 9, 2))
            for d in [*range(9), 12, 45] for _ in range(draw.choice([1, 40, 5000]))]
    store_days(spark, scratch, rides(spark, rows))
    check(rolling_metrics(stored_days(spark, scratch)).collect(), rows)
    new = [(3, "late", 60, 1.5), (3, "late", 90, 1.5)]
    store_days(spark, scratch, rides(spark, new), [DAY + dt.timedelta(days=45)])
    rows = [r for r in rows if r[0] not in (3, 45)] + new
    check(rolling_metrics(stored_days(spark, scratch)).collect(), rows)


def test_no_rides(spark, scratch):
    store_days(spark, scratch, rides(spark, []))
    assert rolling_metrics(stored_days(spark, scratch)).collect() == []


def test_rides_are_not_read_again(spark, scratch):
    source = f"{scratch}/rides"
    rides(spark, [(0, "a", 10, 1.0), (1, "b", 20, 2.0)]).write.parquet(source)
    store_days(spark, f"{scratch}/days", spark.read.parquet(source))
    assert all(source not in f for f in rolling_metrics(stored_days(spark, f"{scratch}/days")).inputFiles())
    assert stored_days(spark, f"{scratch}/days").select(F.sum("rides")).first()[0] == 2
