import datetime as dt
from collections import Counter

from fleetcycles.plans.qr_codes import code_history, shared_codes, vehicle_code_components
from fleetcycles.plans.qr_history import load_pickups, recorded_periods


def _pickups(spark, rows):
    t0 = dt.datetime(2026, 3, 2)
    return spark.createDataFrame(
        [(tid, v, q, t0 + dt.timedelta(hours=h), t0 + dt.timedelta(hours=h, minutes=5)) for tid, v, q, h in rows],
        "task_id string, vehicle_id string, qr_code string, time_task_created timestamp, time_task_resolved timestamp")


def test_history_runs_and_returning_codes(spark):
    rows = [("p1", "A", "Q1", 1), ("p2", "A", "Q1", 30), ("p3", "A", "Q2", 60), ("p4", "A", "Q1", 90),
            ("p5", "B", "Q9", 5)]
    got = [(r.vehicle_id, r.version, r.qr_code, r.is_current)
           for r in code_history(_pickups(spark, rows), bucket_seconds=3600).orderBy("vehicle_id", "version").collect()]
    assert got == [("A", 1, "Q1", False), ("A", 2, "Q2", False), ("A", 3, "Q1", True), ("B", 1, "Q9", True)]


def test_components_match_union_find(spark):
    import random
    rnd = random.Random(3)
    rows = [(f"p{i}", f"V{rnd.randint(0, 40):02d}", f"Q{rnd.randint(0, 45):02d}", i) for i in range(80)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for _, v, q, _ in rows:
        parent[find(v)] = find(q)
    groups = {}
    for _, v, _, _ in rows:
        groups.setdefault(find(v), set()).add(v)
    want = {v: min(g) for g in groups.values() for v in g}
    got = {r.vehicle_id: r.group_id for r in vehicle_code_components(_pickups(spark, rows)).collect()}
    assert got == want
    shared = {r.qr_code: r.vehicle_ids for r in shared_codes(_pickups(spark, rows)).collect()}
    by_code = {}
    for _, v, q, _ in rows:
        by_code.setdefault(q, set()).add(v)
    assert shared == {q: sorted(vs) for q, vs in by_code.items() if len(vs) > 1}


def test_late_pickups_end_periods_and_repeated_loads_change_nothing(spark, scratch):
    """Loads made up for the test: a late pickup shows another code between two known ones."""
    def load(day, *rows):
        raw = [(t, "V", q, f"2026-03-{d:02d} 08:00:00 UTC", f"2026-03-{d:02d} {h:02d}:00:00 UTC", (f"load{day}", i)) for i, (t, q, d, h) in enumerate(rows)]
        load_pickups(spark, scratch, spark.createDataFrame(raw, "task_id string, vehicle_id string, qr_code string, time_task_created string, "
                     "time_task_resolved string, _row_uid struct<file: string, row: bigint>"), dt.date(2026, 3, day))

    def history():
        return Counter((r.qr_code, r.valid_from.day, r.valid_to and r.valid_to.day, r.recorded_from.day, r.recorded_to and r.recorded_to.day)
                       for r in recorded_periods(spark, scratch).collect())

    load(2, ("a", "Q1", 3, 9))
    load(9, ("b", "Q2", 10, 9), ("a", "Q1", 3, 9))
    want = Counter([("Q1", 3, None, 2, 9), ("Q1", 3, 10, 9, None), ("Q2", 10, None, 9, None)])
    assert history() == want
    load(9, ("b", "Q2", 10, 9), ("a", "Q1", 3, 9))
    assert history() == want
    load(16, ("c", "Q3", 5, 9))
    assert history() == Counter([("Q1", 3, None, 2, 9), ("Q1", 3, 10, 9, 16), ("Q1", 3, 5, 16, None), ("Q3", 5, 10, 16, None),
                                 ("Q2", 10, None, 9, None)])
