import datetime as dt

from pyspark.sql import functions as F

from fleetcycles.operators.quality import (
    Rule, check, failed_rules, mark_latest, not_after, not_null, valid_latitude, valid_longitude)
from fleetcycles.plans.quality import DEPLOYMENT_RULE_NAMES, check_feed, clean_rows
from fleetcycles.sources.feeds import DEPLOYMENTS, RIDES, ROW_UID, typed


def test_range_rules_are_inclusive(spark):
    df = spark.createDataFrame([(v,) for v in [90.0, -90.0, 90.1, -90.1, 180.0, -180.0, 180.1, -180.1, None]], "x double")
    got = df.select(F.expr(valid_latitude("x")).alias("lat"), F.expr(valid_longitude("x")).alias("lng")).collect()
    assert [r.lat for r in got] == [True, True, False, False, False, False, False, False, None]
    assert [r.lng for r in got] == [True, True, True, True, True, True, False, False, None]


def test_null_condition_fails_and_names_keep_rule_order(spark):
    df = spark.createDataFrame([(0,), (None,)], "input int")
    as_columns = [Rule("positive", F.col("input") > 0), Rule("zero", F.col("input") == 0),
                  Rule("present", F.expr(not_null("input")))]
    as_sql = [Rule("positive", "input > 0"), Rule("zero", "input = 0"), Rule("present", not_null("input"))]
    for rules in (as_columns, as_sql):
        got = [r[0] for r in df.select(failed_rules(rules)).collect()]
        assert got == [["positive"], ["positive", "zero", "present"]]


def test_start_not_after_end(spark):
    t = dt.datetime(2019, 5, 1, 10, 0, 0, 5000)
    df = spark.createDataFrame([(t, t), (t, t + dt.timedelta(milliseconds=1)), (t, t - dt.timedelta(milliseconds=1))],
                               "a timestamp, b timestamp")
    assert [r[0] for r in df.select(F.expr(not_after("a", "b"))).collect()] == [True, True, False]


def test_mark_latest_keeps_one_row_per_key_including_null_keys_and_copies(spark):
    rows = [("k", 1, 1), ("k", 2, 2), ("k", 3, 3), ("j", 5, 4), ("j", 5, 5),
            (None, 1, 6), (None, 9, 7), ("m", None, 8), ("m", 0, 9)]
    df = spark.createDataFrame(rows, "key string, o int, uid int")
    got = {r.uid: r._is_latest for r in mark_latest(df, "key", ["o"], "uid").collect()}
    assert got == {1: False, 2: False, 3: True, 4: False, 5: True, 6: False, 7: True, 8: False, 9: True}


def _raw_deployments(spark, rows):
    df = spark.createDataFrame(rows, "task_id string, vehicle_id string, time_task_created string, "
                                     "time_task_resolved string, source_file string")
    return df.withColumn(ROW_UID, F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))


def test_deployment_checks(spark):
    # made-up rows for the test: one valid, one all-NULL, two exact copies, a swapped pair
    rows = [("A", "V", "2026-03-02 08:00:00 UTC", "2026-03-02 09:00:00 UTC", "f1"),
            (None, None, None, None, "f1"),
            ("B", "V", "2026-03-02 08:00:00", "2026-03-02 09:00:00", "f1"),
            ("B", "V", "2026-03-02 08:00:00", "2026-03-02 09:00:00", "f2"),
            ("C", "V", "2026-03-02 10:00:00", "2026-03-02 09:00:00", "f1")]
    checked = check_feed(typed(_raw_deployments(spark, rows), DEPLOYMENTS, keep_uid=True), DEPLOYMENTS)
    rejects = sorted((r.task_id or "", tuple(r.quality_checks)) for r in checked.rejects.collect())
    assert rejects == [("", tuple(DEPLOYMENT_RULE_NAMES[:5])),
                       ("B", ("duplicated task_id",)),
                       ("C", (DEPLOYMENT_RULE_NAMES[4],))]
    assert sorted(r.task_id for r in checked.clean.collect()) == ["A", "B"]


def test_ride_checks_and_newest_invalid_copy_hides_the_id(spark):
    raw = spark.createDataFrame([
        # made-up rides: NULL latitude, text amount, edge values, and two versions of R4
        ("R1", "V", "2026-03-02 08:00:00", "2026-03-02 08:10:00", None, "8.6", "50.1", "8.6", "2.0", "f"),
        ("R2", "V", "2026-03-02 08:00:00", "2026-03-02 08:10:00", "50.1", "8.6", "50.1", "8.6", "abc", "f"),
        ("R3", "V", "2026-03-02 08:00:00", "2026-03-02 08:00:00", "50.1", "-180", "50.1", "8.6", "0", "f"),
        ("R4", "V", "2026-03-02 08:00:00", "2026-03-02 08:10:00", "50.1", "8.6", "50.1", "8.6", "2.0", "f"),
        ("R4", "V", "2026-03-02 08:05:00", "2026-03-02 08:10:00", "50.1", "8.6", "50.1", "8.6", "-1", "f"),
    ], "ride_id string, vehicle_id string, time_ride_start string, time_ride_end string, start_lat string, "
       "start_lng string, end_lat string, end_lng string, gross_amount string, source_file string")
    raw = raw.withColumn(ROW_UID, F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))
    checked = check_feed(typed(raw, RIDES, keep_uid=True), RIDES)
    got = sorted((r.ride_id, str(r.time_ride_start), tuple(r.quality_checks)) for r in checked.rejects.collect())
    assert got == [
        ("R1", "2026-03-02 08:00:00", ("Null value on start_lat", "Invalid start_lat")),
        ("R2", "2026-03-02 08:00:00", ("Null value on gross_amount", "Invalid gross_amount")),
        ("R4", "2026-03-02 08:00:00", ("duplicated ride_id",)),
        ("R4", "2026-03-02 08:05:00", ("Invalid gross_amount",)),
    ]
    assert [r.ride_id for r in checked.clean.collect()] == ["R3"]


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_clean_rows_are_those_of_the_checked_feed_and_move_once(spark):
    # made-up rides: no id, copies that differ in the sign of a zero only, a newer invalid version, a single row
    at = lambda minute: (f"2026-03-02 08:{minute:02}:00", "2026-03-02 09:00:00")
    rows = [(None, "V", *at(1), "50.1", "8.6", "50.1", "8.6", "2"), (None, "V", *at(1), "50.1", "8.6", "50.1", "8.6", "2"),
            ("R1", "V", *at(1), "50.1", "0", "50.1", "8.6", "0"), ("R1", "V", *at(1), "50.1", "-0.0", "50.1", "8.6", "0"),
            ("R2", "V", *at(1), "50.1", "8.6", "50.1", "8.6", "2"), ("R2", "W", *at(2), "50.1", "8.6", "50.1", "8.6", "-2"),
            ("R3", "V", *at(3), "50.1", "8.6", "50.1", "8.6", "3")]
    raw = spark.createDataFrame([(*r, ("f", n)) for n, r in enumerate(rows)], ", ".join(
        f"{c} string" for c in RIDES.columns) + ", _row_uid struct<file: string, row: bigint>")
    rides = typed(raw, RIDES, keep_uid=True)
    got = clean_rows(rides, RIDES)
    assert shuffles(got) == 1
    want = check_feed(rides, RIDES).clean
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert sorted(r.ride_id for r in got.collect()) == ["R1", "R3"]
