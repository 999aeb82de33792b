"""Find which word windows occur more than once in a corpus.

Tasks that read texts send the hashes of their windows, packed into arrays, to
one task per range of hashes; that task answers with the places of those seen
twice or more.  Windows that a task has already seen twice itself are answered
there, and only one of them travels on, so a passage in a third of all
documents weighs no more than one in two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import materialize

PACKED = "bucket int, hashes binary, keys binary, places binary, known binary, runs binary"
PACKED_ARROW = pa.schema([("bucket", pa.int32()), *[(c, pa.binary()) for c in ("hashes", "keys", "places", "known", "runs")]])
RUNS = "key long, start int, stop int"
RUNS_ARROW = pa.schema([("key", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])
#: Windows that a task packs at a time.
CHUNK = 1_500_000
#: One document row in so many is looked at to find crowded routes.
SAMPLE = 32

#: hash, route (equal for equal hashes), key of the document row, place in words
Windows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def runs_of(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of each key joined into runs of consecutive ones: key, start, stop."""
    if not len(keys):
        return keys.astype(np.int64), places.astype(np.int32), places.astype(np.int32)
    order = np.lexsort((places, keys))
    keys, places = keys[order], places[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(keys) != 0) | (np.diff(places) > 1)]))
    last = np.concatenate([new[1:], [len(keys)]]) - 1
    return keys[new], places[new], places[last] + 1


def pack(windows: Windows, buckets: int) -> Iterator[pa.RecordBatch]:
    hashes, route, keys, places = windows
    order = np.argsort(hashes, kind="stable")
    hashes, route, keys, places = (x[order] for x in (hashes, route, keys, places))
    new = np.concatenate([[True], np.diff(hashes) != 0]) if len(hashes) else np.zeros(0, bool)
    count = np.diff(np.concatenate([np.flatnonzero(new), [len(hashes)]]))
    again = np.repeat(count > 1, count)
    runs = runs_of(keys[again], places[again])
    hashes, route, keys, places, known = (x[new] for x in (hashes, route, keys, places, again))
    bucket = ((route ^ (route >> np.uint64(32))) % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((places, keys, bucket))
    bucket = bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    # Steps between places repeat far more than places, which compresses well.
    split = [np.split(x[order], cuts) for x in (hashes, keys, places, known)]
    rows = [(int(b[0]), h.tobytes(), k.tobytes(), np.diff(p, prepend=np.int32(0)).tobytes(), w.tobytes(), None)
            for b, h, k, p, w in zip(np.split(bucket, cuts), *split, strict=True) if len(b)]
    for i in range(0, len(runs[0]), 50_000):
        part = [x[i:i + 50_000].astype(np.int64) for x in runs]
        rows.append((int((part[0][0] + i) % buckets), None, None, None, None, np.stack(part).tobytes()))
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), PACKED_ARROW, strict=True)], schema=PACKED_ARROW)


def packed(windows: Iterable[Windows], buckets: int) -> Iterator[pa.RecordBatch]:
    held: list[Windows] = []
    for w in windows:
        held.append(w)
        if sum(len(x[0]) for x in held) >= CHUNK:
            yield from pack(tuple(map(np.concatenate, zip(*held, strict=True))), buckets)
            held = []
    if held:
        yield from pack(tuple(map(np.concatenate, zip(*held, strict=True))), buckets)


def run_batch(keys, starts, stops) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(x, f.type) for x, f in zip((keys, starts.astype(np.int32), stops.astype(np.int32)), RUNS_ARROW, strict=True)],
        schema=RUNS_ARROW)


def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = []
    for batch in batches:
        for row in batch.to_pylist():
            if row["runs"] is not None:
                yield run_batch(*np.frombuffer(row["runs"], np.int64).reshape(3, -1))
            else:
                parts.append((np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["keys"], np.int64),
                              np.cumsum(np.frombuffer(row["places"], np.int32), dtype=np.int32),
                              np.frombuffer(row["known"], bool)))
    if parts:
        hashes, keys, places, known = map(np.concatenate, zip(*parts, strict=True))
        parts.clear()
        order = np.argsort(hashes, kind="stable")
        hashes, known = hashes[order], known[order]
        new = np.flatnonzero(np.concatenate([[True], np.diff(hashes) != 0]))
        size = np.diff(np.concatenate([new, [len(hashes)]]))
        again = np.repeat((size > 1) | np.logical_or.reduceat(known, new), size) & ~known
        yield run_batch(*runs_of(keys[order][again], places[order][again]))


def task_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(docs: DataFrame, windows: Callable[[Iterable[pa.RecordBatch]], Iterator[Windows]]) -> Callable:
    """The same ``windows``, with those of crowded routes sent by their own hash instead.

    A passage that very many documents go on from in different ways would
    otherwise send all those windows to one task.  A route is crowded if it has
    over a quarter of a task's share of the different windows in a sample of the
    rows of ``docs`` (by column _key).  That decides where windows meet, not
    which are found.
    """
    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, route, _, _ in windows(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (route, hashes)], names=["route", "hash"])

    def moved(batches: Iterable[pa.RecordBatch]) -> Iterator[Windows]:
        for hashes, route, keys, places in windows(batches):
            yield hashes, np.where(np.isin(route, crowded), hashes, route), keys, places

    sample = docs.where(F.pmod("_key", F.lit(SAMPLE)) == 0).mapInArrow(pairs, "route long, hash long")
    counts = materialize(sample.distinct().groupBy("route").count())
    most = (counts.agg(F.sum("count")).first()[0] or 0) / (4 * task_count(docs))
    crowded = np.array([r["route"] for r in counts.where(F.col("count") > most).collect()], np.int64).view(np.uint64)
    return moved


def repeated(docs: DataFrame, windows: Callable[[Iterable[pa.RecordBatch]], Iterator[Windows]]) -> DataFrame:
    """Runs of places (key, start, stop) whose windows occur more than once in ``docs``.

    ``windows`` turns batches of the rows into windows.  A run says that the
    windows starting at start, ..., stop - 1 are repeated.
    """
    buckets = task_count(docs)
    sent = docs.mapInArrow(lambda batches: packed(windows(batches), buckets), PACKED)
    return sent.repartitionById(buckets, "bucket").mapInArrow(answer, RUNS)
