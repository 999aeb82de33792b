"""Repeated passages from a sparse suffix array.

Of all suffixes only those stay that begin at the least gram of some full
window of words; equal passages choose equal places.  Suffixes whose gram is
unique in the corpus leave next.  The rest is sorted over the cluster by the
words that follow, so that the longest matches become neighbours, and each pair
of neighbours is extended to the left and to the right.  Where more suffixes
begin alike than are compared, a better match to the left may lie further off;
the windows around those places are therefore looked up by hash as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..session import materialize
from .repeats import repeated, spread
from .substring_dedup import by_document, first_level, keys_of, marks, next_level
from .words import Words, pieces, row_key

WIDTH = 50
#: Following rows in suffix order that each suffix is compared with.
NEAR = 4
SUFFIX = "after binary, before binary, row_key long, place int"
FOUND = f"row_key long, start int, stop int, other_key long, other_start int, {SUFFIX.replace('row_key', 'edge_key')}"


def packed_words(hashes: np.ndarray, at: np.ndarray, sizes: np.ndarray, step: int) -> pa.Array:
    """Per place, the 32-bit hashes of ``sizes`` words from it on, one ``step`` apart, most significant byte first."""
    most = int(sizes.max(initial=0))
    index = at[:, None] + step * np.arange(most)
    inside = np.arange(most) < sizes[:, None]
    data = (hashes[index[inside]] >> np.uint64(32)).astype(">u4").tobytes()
    offsets = np.concatenate([[0], np.cumsum(4 * sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data)])


def suffixes(width: int):
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=1 << 20):
            words = Words.of(batch["text"])
            at = np.flatnonzero(marks(words, batch["runs"]))
            text = words.text[at]
            place = at - words.starts[text]
            hashes = words.hashes()
            yield pa.RecordBatch.from_arrays(
                [packed_words(hashes, at, np.minimum(words.left[at], width), 1),
                 packed_words(hashes, at - 1, np.minimum(place, width // 2 + 1), -1),
                 pa.array(keys_of(batch)[text]), pa.array(place.astype(np.int32))],
                names=["after", "before", "row_key", "place"])
    return build


def matrix(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed words as rows of one matrix, and how many each row has."""
    rows = values.to_pylist()
    sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // 4
    most = int(sizes.max(initial=0))
    return np.frombuffer(b"".join(r.ljust(4 * most, b"\0") for r in rows), ">u4").reshape(len(rows), most), sizes


def common(a: tuple, step: int) -> np.ndarray:
    """Leading words that each row shares with the one ``step`` rows on."""
    words, sizes = a
    differ = np.hstack([words[:-step] != words[step:], np.ones((len(words) - step, 1), bool)])
    return np.minimum(differ.argmax(1), np.minimum(sizes[:-step], sizes[step:]))


def neighbours(width: int, edges: bool):
    """Matches of at least ``width`` words among rows in suffix order; with ``edges``, also the outermost rows.

    Rows without a stop are places where too many suffixes begin alike to be all
    compared.  Of suffixes with the same surroundings, which match each other,
    one stands for all.
    """
    def outer(table: pa.Table) -> pa.RecordBatch:
        none = [pa.nulls(len(table), t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32())]
        return pa.RecordBatch.from_arrays(
            [*none, *(c.combine_chunks() for c in table.columns)],
            names=["row_key", "start", "stop", "other_key", "other_start", "after", "before", "edge_key", "place"])

    def plain(*columns: np.ndarray | None) -> pa.RecordBatch:
        size = len(columns[0])
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.nulls(size, t) if c is None else pa.array(c).cast(t) for c, t in zip([*columns, *[None] * 4], kinds, strict=True)],
            names=["row_key", "start", "stop", "other_key", "other_start", "after", "before", "edge_key", "place"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first, last = None, True, np.zeros((5, 1), np.int64)
        for batch in batches:
            new = pa.Table.from_batches([batch])
            if edges and first and len(new):
                yield outer(new.slice(0, NEAR))
                first = False
            rows = new if held is None else pa.concat_tables([held, new])
            held = rows.slice(max(0, len(rows) - NEAR))
            rows = rows.combine_chunks()
            after, before = (matrix(rows[c].combine_chunks()) for c in ("after", "before"))
            key, place = (rows[c].to_numpy() for c in ("row_key", "place"))
            best = np.zeros((5, len(rows)), np.int64)   # words, start, stop, other key, other start
            crowded = np.zeros(len(rows), bool)
            for step in range(1, min(NEAR, len(rows) - 1) + 1):
                right, left = common(after, step), common(before, step)
                for own, other in ((slice(None, -step), slice(step, None)), (slice(step, None), slice(None, -step))):
                    found = np.stack([right + left, place[own] - left, place[own] + right, key[other], place[other] - left])
                    # Among equals the least key, so that a long passage keeps to one other document.
                    better = (found[0] > best[0, own]) | ((found[0] == best[0, own]) & (found[3] < best[3, own]))
                    best[:, own] = np.where(better, found, best[:, own])
                    if step == NEAR:
                        crowded[own] |= right >= width // 2
            if len(rows) > 1:
                crowded[:-1] &= ~np.logical_and.reduce(
                    [(x[1][:-1] == x[1][1:]) & (common(x, 1) == x[1][1:]) for x in (after, before)])
            at = np.flatnonzero(crowded)
            yield plain(key[at], place[at], None, None, None)
            at = np.flatnonzero(best[0] >= width)
            # Copies of a row are neighbours and find the same; one of them is enough.
            found = np.hstack([last, np.vstack([key[None, at], best[1:, at]])])
            last = found[:, -1:]
            yield plain(*found[:, 1:][:, (found[:, 1:] != found[:, :-1]).any(0)])
        if edges and held is not None:
            yield outer(held)
    return compare


def repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Passages of ``width`` or more words that occur more than once, in one document or several.

    Returns row_key, doc_id, start and stop (in words), other_doc_id, a document
    that holds the whole passage too, and other_start, its place there.  Matches
    with the same stretch of a document are joined where they overlap; others are
    not, so passages may overlap.  Where only a lookup by hash found repeats, the last
    two are NULL and every window of the passage occurs elsewhere, maybe in several
    documents.
    Repeated rows of the table match each other.  NULL and short texts match nothing.
    """
    texts = docs.select(row_key().alias("_key"), "text")
    places = by_document(repeated(texts, first_level(width // 2, width)))
    order = ["after", "before", "row_key", "place"]
    rows = texts.join(places, "_key").mapInArrow(suffixes(width), SUFFIX)
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    found = materialize(rows.mapInArrow(neighbours(width, edges=True), FOUND))
    # The ends of each sorted part, a few rows, meet their neighbours from the next one.
    ends = (found.where("edge_key IS NOT NULL").select("after", "before", F.col("edge_key").alias("row_key"), "place")
            .distinct().coalesce(1).sortWithinPartitions(*order).mapInArrow(neighbours(width, edges=False), FOUND))
    spans = found.where("edge_key IS NULL").unionByName(ends).select("row_key", "start", "stop", "other_key", "other_start")
    crowded = by_document(spans.where("stop IS NULL").select(F.col("row_key").alias("key"), "start", (F.col("start") + 1).alias("stop")))
    near = texts.join(crowded, "_key")
    more = repeated(near, spread(near, next_level(width // 2, width, width // 2))).select(
        F.col("key").alias("row_key"), "start", (F.col("stop") + (width - 1)).alias("stop"), F.lit(None).cast("long").alias("other_key"),
        F.lit(None).cast("int").alias("other_start"))
    # All that follows is per row of the table, so one shuffle does.
    spans = (spans.where("stop IS NOT NULL").unionByName(more.distinct()).repartition("row_key")
             .withColumn("shift", F.col("other_start") - F.col("start")))
    so_far = Window.partitionBy("row_key", "other_key", "shift").orderBy("start", "stop")
    new = F.col("start") > F.coalesce(F.max("stop").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    joined = (spans.withColumn("new", new.cast("int")).withColumn("passage", F.sum("new").over(so_far))
              .groupBy("row_key", "other_key", "shift", "passage").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    # What a lookup found within a passage of a known document is told already.
    known = F.max(F.when(F.col("other_key").isNotNull(), F.col("stop"))).over(
        Window.partitionBy("row_key").orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    joined = joined.withColumn("known", known).where("other_key IS NOT NULL OR known IS NULL OR known < stop")
    ids = docs.select(row_key().alias("row_key"), "doc_id").distinct()
    return joined.join(ids, "row_key").join(
        ids.select(F.col("row_key").alias("other_key"), F.col("doc_id").alias("other_doc_id")), "other_key", "left").select(
        "row_key", "doc_id", "start", "stop", "other_doc_id", (F.col("start") + F.col("shift")).alias("other_start"))


def corpus_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 or more words that documents share or repeat."""
    found = repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return found.drop("row_key")
