"""Hard negatives against a plain search through all rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from fleetcycles.llm.hard_negatives import SortedLists, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, score int"


def by_hand(rows, positives=5, negatives=10):
    usable = sorted((i, label, [int(np.floor(256 * x)) for x in v]) for i, v, label, *_ in rows
                    if i is not None and label is not None and v is not None
                    and all(x is not None and np.isfinite(x) for x in v))
    out = []
    for i, label, v in usable:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, other) for j, other, w in usable)
        same = [(s, j) for s, j, other in scored if other == label and j != i][:positives]
        for s, j in same:
            fit = [(n, k) for n, k, other in scored if other != label and -30 * s <= -100 * n <= -90 * s]
            out += [(i, j, rank, k, -s, -n) for rank, (n, k) in enumerate(fit[:negatives], 1)]
    return sorted(out)


def found(spark, rows, **options):
    table = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0, **options).collect())


def test_matches_a_search_through_all_rows(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0.3, 0.5) for _ in range(6)], draw.choice([0, 0, 0, 1, 2]), "r", i) for i in range(300)]
    rows += [(i, rows[5][1], i % 3, "r", i) for i in range(300, 420)]   # a third share one vector: ties everywhere
    rows += [(500, None, 1, "r", 0), (510, rows[0][1], None, "r", 0), (520, [float("nan")] + [0.1] * 5, 1, "r", 0),
             (530, [None] + [0.1] * 5, 1, "r", 0), (540, [float("inf")] + [0.1] * 5, 1, "r", 0),
             (None, rows[0][1], 1, "r", 0), (550, [0.0] * 6, 1, "r", 0), (560, [3e5] * 6, 2, "r", 0), (561, [2e5] * 6, 2, "r", 0),
             (562, [1e5] * 6, 1, "r", 0)]
    expected = by_hand(rows)
    assert expected and found(spark, rows) == expected
    assert found(spark, rows + rows[:50]) == expected   # repeated rows count once


def test_several_blocks_give_the_same(spark, monkeypatch):
    from fleetcycles.llm import hard_negatives as module
    draw = random.Random(4)
    rows = [(i, [draw.random() for _ in range(4)], i % 4, "r", i) for i in range(200)]
    monkeypatch.setattr(module, "LEAST", 20)
    assert found(spark, rows) == by_hand(rows)


def test_nothing_to_find(spark):
    assert found(spark, []) == []
    assert found(spark, [(0, [1.0], 1, "r", 0)]) == []
    assert found(spark, [(0, [1.0], 1, "r", 0), (1, [1.0], 1, "r", 0), (2, [0.1], 2, "r", 0)]) == []
    assert found(spark, [(0, [], 1, "r", 0), (1, [], 1, "r", 0), (2, [], 2, "r", 0)]) == [(0, 1, 1, 2, 0, 0)]
    assert found(spark, [(0, [1.0, 1.0], 1, "r", 0), (1, [1.0], 1, "r", 0), (2, [0.5, 0.5], 2, "r", 0)]) == []


def test_reading_stops_before_the_end_of_the_lists():
    vectors = np.zeros((10_000, 2))
    vectors[:, 0] = np.arange(10_000)
    lists = SortedLists(np.arange(10_000), np.zeros(10_000, int), vectors)
    read = []
    lists.lists = type("Read", (np.ndarray,), {"__getitem__": lambda self, at: (
        read.append(at[1]), np.ndarray.__getitem__(self, at))[1]})(lists.lists.shape, lists.lists.dtype, lists.lists)
    rows, scores = lists.best(np.array([2.0, 0.0]), np.ones(10_000, bool), np.array([-np.inf]), np.array([np.inf]), 3)[0]
    assert rows.tolist() == [9999, 9998, 9997] and scores.tolist() == [19998, 19996, 19994]
    assert max(10_000 - at.start for at in read if isinstance(at, slice) and at.stop == 10_000) < 100
