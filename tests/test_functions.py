import datetime as dt
import math

from pyspark.sql import functions as F

from fleetcycles.functions.grid import cell_id
from fleetcycles.functions.measures import diff_seconds, exact_avg, exact_sum, haversine_m
from fleetcycles.functions.parsing import clean_timestamp, parse_double, parse_time


def test_parse_time_reads_valid_text_and_nulls_the_rest(spark):
    rows = [("2019-05-02 22:08:13.39 UTC", dt.datetime(2019, 5, 2, 22, 8, 13, 390000)),
            ("2026-03-05 08:01:02", dt.datetime(2026, 3, 5, 8, 1, 2)),
            ("  2026-03-05 08:01:02.123456  ", dt.datetime(2026, 3, 5, 8, 1, 2, 123456)),
            ("\t2026-03-05 08:01:02 UTC\r\n", dt.datetime(2026, 3, 5, 8, 1, 2)),
            ("2026-03-05 08:01:02.1234567 UTC", dt.datetime(2026, 3, 5, 8, 1, 2, 123456)),
            ("1970-01-01 00:00:01 UTC", dt.datetime(1970, 1, 1, 0, 0, 1)),
            ("2026-02-30 10:00:00 UTC", None), ("2026-03-1O 10:00:00 UTC", None),
            ("N/A", None), ("", None), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_time("s")).collect()]
    assert got == [r[1] for r in rows]


def test_clean_timestamp_strips_every_utc_case_sensitively(spark):
    df = spark.createDataFrame([("2019-05-02 22:08:13 UTC",), ("2019-05-02 22:08:13",), ("x utc",)], "s string")
    assert [r[0] for r in df.select(clean_timestamp("s")).collect()] == [
        "2019-05-02 22:08:13", "2019-05-02 22:08:13", "x utc"]


def test_parse_double(spark):
    df = spark.createDataFrame([(v,) for v in ["2.9", " 3.10 ", "n/a", "2,50", "EUR 3.10", "", None, "-1",
                                                   "2.9f", "1d", "0x1p3", "\t7\
", "1e3", ".5", "5."]], "s string")
    assert [r[0] for r in df.select(parse_double("s")).collect()] == [
        2.9, 3.1, None, None, None, None, None, -1.0, None, None, None, 7.0, 1000.0, 0.5, 5.0]


def test_diff_seconds_drops_fractions_first(spark):
    df = spark.createDataFrame([
        (dt.datetime(2019, 1, 1, 0, 0, 40, 433000), dt.datetime(2019, 1, 1, 0, 0, 43, 434000)),
        (dt.datetime(2019, 1, 1, 0, 0, 43, 433000), dt.datetime(2019, 1, 1, 0, 0, 43, 434000)),
        (dt.datetime(2019, 1, 1, 0, 0, 0, 900000), dt.datetime(2019, 1, 1, 0, 0, 1, 100000)),
        (None, dt.datetime(2019, 1, 1))], "a timestamp, b timestamp")
    assert [r[0] for r in df.select(diff_seconds("a", "b")).collect()] == [3, 0, 1, None]


def test_haversine_golden_values(spark):
    cases = [((48.87001, 2.300956, 48.87224, 2.301074), 248.11483142199705),
             ((48.865447998046875, 2.2735934257507324, 48.85520553588867, 2.265850067138672), 1272.005048155702),
             ((48.86540222167969, 2.273803234100342, 48.86540985107422, 2.2738165855407715), 1.2936342956951168)]
    df = spark.createDataFrame([c[0] for c in cases], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    for g, (_, want) in zip(got, cases):
        assert math.isclose(g, want, rel_tol=1e-9)
    degree = spark.createDataFrame([(0.0, 8.0, 0.0, 9.0)], "a double, b double, c double, d double")
    assert math.isclose(degree.select(haversine_m("a", "b", "c", "d")).first()[0], 6371000 * math.pi / 180, rel_tol=1e-9)


def test_haversine_is_never_nan_for_antipodes_and_null_stays_null(spark):
    pts = [(float(la), float(lo), -float(la), float(lo) + 180.0) for la in range(-89, 90, 7) for lo in range(-179, 0, 13)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    vals = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    assert all(not math.isnan(v) for v in vals)
    assert all(abs(v - math.pi * 6371000) < 1 for v in vals)
    nulls = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    assert nulls.select(haversine_m("a", "b", "c", "d")).first()[0] is None


def test_cell_id(spark):
    df = spark.createDataFrame([(50.11, 8.68), (-0.001, -0.001)], "a double, b double")
    assert [r[0] for r in df.select(cell_id("a", "b")).collect()] == ["5011_868", "-1_-1"]


def test_sums_are_exact_and_show_values_beyond_decimals(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("a", None), ("b", 1e29), ("b", 1.0), ("c", float("inf")), ("d", None)],
                               "k string, x double")
    got = {r.k: (r.s, r.m) for r in df.groupBy("k").agg(exact_sum("x").alias("s"), exact_avg("x").alias("m")).collect()}
    assert got == {"a": (0.3, 0.15), "b": (1e29, 5e28), "c": (math.inf, math.inf), "d": (None, None)}
