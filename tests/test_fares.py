"""Prices learned from earlier rides."""

import datetime as dt

from pyspark.sql import functions as F

from fleetcycles.plans.fares import fare_audit, fares

CUTOFF = dt.date(2026, 3, 10)


def rides(spark, rows):
    """Rides made up for the test: (day of March, seconds, amount)."""
    start = dt.datetime(2026, 3, 1, 12)
    return spark.createDataFrame(
        [(f"r{i}", "V", start + dt.timedelta(days=d - 1), start + dt.timedelta(days=d - 1, seconds=s), a)
         for i, (d, s, a) in enumerate(rows)],
        "ride_id string, vehicle_id string, time_ride_start timestamp, time_ride_end timestamp, gross_amount double")


def test_free_rides_and_wrong_times_do_not_change_the_price(spark):
    price = lambda s: 1 + 0.25 * (s // 60 + 1)
    past = [(d % 9 + 1, s, 0.0 if d % 5 == 0 else price(s)) for s in (61, 119, 200, 320, 610) for d in range(40)]
    odd = [(2, 20 * 365 * 86400, 2.0), (3, 900, 77.0)]
    new = [(10, 100, 1.5), (11, 900, 5.0), (12, 599, 0.0), (12, 610, 3.75)]
    got = {r.ride_id: r for r in fares(rides(spark, past + odd + new), CUTOFF).collect()}
    assert len(got) == len(new)
    for i, (_, s, a) in enumerate(new, len(past + odd)):
        r = got[f"r{i}"]
        assert abs(r.expected_amount - price(s)) < 1e-9 and r.difference == a - r.expected_amount


def test_little_or_no_past(spark):
    new = [(10, 60, 1.5), (10, 600, 4.0)]
    assert [r.expected_amount for r in fares(rides(spark, new), CUTOFF).collect()] == [0, 0]
    assert [r.expected_amount for r in fares(rides(spark, [(1, 60, 2.0), *new]), CUTOFF).collect()] == [2, 2]
    assert fares(rides(spark, []), CUTOFF).count() == 0


def test_most_rides_cost_what_is_expected(spark, data_root):
    got = fare_audit(spark, f"{data_root}/sf0.001")
    assert got.agg(F.avg(F.when(F.abs("difference") <= 0.2, 1).otherwise(0))).first()[0] >= 0.9
