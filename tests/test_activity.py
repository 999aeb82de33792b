import datetime as dt

from pyspark.sql import functions as F

from fleetcycles.plans.activity import (
    answer_lookups, feed_by_qr_code, feed_by_vehicle, unanswered_lookups)
from fleetcycles.plans.cycles import cycle_rides_from_labelled, cycles_from_labelled, labelled_timeline
from helpers import feeds_from_events, parse_history

HISTORIES = {
    "A": ("D1 r1 r2 r3 r4 r5 r6 P1", ["r6", "r5", "r4", "r3", "r2"]),
    "B": ("D1 P1 D2 r1 r2 P2", ["r2", "r1", "D2", "D1"]),
    "C": ("D1 r1 P1 D2 P2", ["D2", "D1"]),
    "E": ("D1 r1 P1 D2 r2", ["r2", "D2", "D1"]),
}


def _tables(spark):
    events = []
    for v, (spec, _) in HISTORIES.items():
        events += [(k, f"{v}{n}", v, t) for k, n, _, t in parse_history(spec)]
    lab = labelled_timeline(feeds_from_events(spark, events))
    return cycles_from_labelled(lab), cycle_rides_from_labelled(lab)


def _items(rows, key):
    out = {}
    for r in sorted(rows, key=lambda r: r.position):
        out.setdefault(r[key], []).append((r.item_kind, r.ride_id or r.deployment_id))
    return out


def test_feed_by_vehicle_cases(spark):
    cycles, rides = _tables(spark)
    got = _items(feed_by_vehicle(cycles, rides).collect(), "vehicle_id")
    for v, (_, want) in HISTORIES.items():
        assert [i[1] for i in got[v]] == [v + w for w in want], v
        assert [i[0] for i in got[v]] == ["ride" if w.startswith("r") else "cycle" for w in want]


def test_feed_by_code_spans_only_closed_cycles(spark):
    cycles, rides = _tables(spark)
    got = _items(feed_by_qr_code(cycles, rides).collect(), "qr_code")
    # The code of E's first pickup only ever closed E's first cycle.
    assert [i[1] for i in got["QEP1"]] == ["Er1", "ED1"]


def test_lookups_by_key_kind_and_not_found(spark):
    cycles, rides = _tables(spark)
    # made-up lookup requests for the test, including a repeated row, empty keys and an unknown code
    lookups = spark.createDataFrame([
        (1, "E", None), (2, None, "QEP1"), (3, "E", "QEP1"), (3, "E", "QEP1"), (4, "", ""),
        (5, "E", "qep1"), (6, " E", None), (7, "A", ""),
    ], "request_id bigint, vehicle string, qrcode string").withColumn(
        "requested_at", F.lit(dt.datetime(2026, 3, 5)))
    got = _items(answer_lookups(lookups, cycles, rides).collect(), "request_id")
    assert [i[1] for i in got[1]] == ["Er2", "ED2", "ED1"]
    assert [i[1] for i in got[2]] == ["Er1", "ED1"]
    assert [i[1] for i in got[3]] == ["Er1", "ED1"]
    assert len(got[7]) == 5
    missing = {r.request_id: r.reason for r in unanswered_lookups(lookups, cycles).collect()}
    assert missing == {4: "no key", 5: "not found", 6: "not found"}
