"""Hard negatives for contrastive training: rows of other labels that score somewhat below an anchor's positives.

Scores are inner products of whole numbers, so they are exact.  The rows are
dealt into blocks, and every anchor visits every block.  There the threshold
algorithm finds the best rows: each component has a list of the block's rows by
value, read from the top where the anchor's component is positive and from the
bottom where it is negative.  Rows met in any list are scored at once.  The sum
of the values that the lists have reached bounds the score of every row not met
yet, so reading stops once that bound is below everything still wanted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..operators.topk import top_k_per_key
from ..session import materialize

#: Vector components are multiplied by this and rounded down.
SCALE = 256
#: Rows of a block: at most so many, for memory; small tables get up to 64 blocks of at least so many.
MOST, LEAST = 250_000, 2_000
POSITIVE = ["anchor_id", "positive_id", "positive_score"]
NEGATIVE = [*POSITIVE, "negative_id", "negative_score"]


@dataclass
class SortedLists:
    """Rows of a block by rising id, with a list of them per component, by rising value."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lists: np.ndarray = field(init=False)
    by_label: dict[int, SortedLists] = field(init=False, default_factory=dict)

    def __post_init__(self):
        self.lists = np.argsort(self.vectors, axis=0, kind="stable").astype(np.int32).T.copy()
        self.reach = np.abs(self.vectors).max(initial=0) * self.vectors.shape[1]

    def of_label(self, label: int) -> SortedLists:
        if label not in self.by_label:
            own = self.labels == label
            self.by_label[label] = SortedLists(self.ids[own], self.labels[own], self.vectors[own])
        return self.by_label[label]

    def best(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
             count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores the first ``count`` allowed rows inside it, as places and scores.

        Higher scores come first, ties by smaller id.  A window includes both its ends.
        """
        size = len(self.ids)
        exact = self.reach * np.abs(anchor).max(initial=0) < 1 << 53   # else doubles would round
        kind = np.float64 if exact else np.int64
        used = np.flatnonzero(anchor) if anchor.any() else np.arange(len(anchor))
        up, down = used[anchor[used] > 0], used[anchor[used] <= 0]
        met, scores = np.zeros(size, bool), np.zeros(size, kind)
        depth = 0
        while depth < size:
            upto = min(size, 4 * depth or 4 * count)
            reached = met.copy()
            reached[self.lists[up, size - upto:size - depth]] = True
            reached[self.lists[down, depth:upto]] = True
            new = np.flatnonzero(reached > met)
            scores[new] = self.vectors[new].astype(kind, copy=False) @ anchor.astype(kind, copy=False)
            met, depth = reached, upto
            if met.all():
                break
            values = np.concatenate([self.vectors[self.lists[up, size - upto], up] * anchor[up],
                                     self.vectors[self.lists[down, upto - 1], down] * anchor[down]])
            bound = values.sum() if exact else values.sum() + 1e-9 * np.abs(values).sum()
            above = np.sort(scores[met & allowed & (scores > bound)])
            inside = np.searchsorted(above, high, "right") - np.searchsorted(above, low, "left")
            if np.all((inside >= count) | (low > bound)):
                break
        rows = np.flatnonzero(met & allowed)
        found = []
        for least, most in zip(low, high, strict=True):
            own = rows[(scores[rows] >= least) & (scores[rows] <= most)]
            if len(own) > count:
                own = own[scores[own] >= np.partition(scores[own], -count)[-count]]
            own = own[np.lexsort((own, -scores[own]))][:count]
            found.append((own, scores[own].astype(np.int64)))
        return found


def whole(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return values.reshape(len(vectors), -1) if len(values) else np.zeros((len(vectors), 1))


def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Sorted batches cut where the block or the part (rows, then anchors) changes."""
    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in ("length", "block", "part")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if stop > start:
                yield tuple(keys[:, start].tolist()), batch.slice(start, stop - start)


def visit(batches: Iterable[pa.RecordBatch], search) -> Iterator[pa.RecordBatch]:
    """``search(lists, anchors)`` for each block's rows and each batch of the anchors that follow them."""
    at, rows, lists = None, [], None
    for (*block, part), batch in runs(batches):
        if block != at:
            at, rows, lists = block, [], None
        if part == 0:
            rows.append(batch.select(["id", "label", "vector"]))
        elif rows:
            if lists is None:
                table = pa.Table.from_batches(rows).combine_chunks()
                ids, first = np.unique(table["id"].to_numpy(), return_index=True)
                table = table.take(first)
                lists = SortedLists(ids, table["label"].to_numpy(), whole(table["vector"].combine_chunks()))
            yield search(lists, batch)


def numbers(columns: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    arrays = [pa.array(np.concatenate([np.zeros(0, np.int64), *c]), pa.int64()) for c in columns]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def positives_of(count: int):
    def search(lists: SortedLists, anchors: pa.RecordBatch) -> pa.RecordBatch:
        out: list[list[np.ndarray]] = [[], [], []]
        for id_, label, anchor in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), whole(anchors["vector"]),
                                      strict=True):
            own = lists.of_label(label)
            rows, scores = own.best(anchor, own.ids != id_, np.array([-np.inf]), np.array([np.inf]), count)[0]
            for column, values in zip(out, (np.full(len(rows), id_), own.ids[rows], scores), strict=True):
                column.append(values)
        return numbers(out, POSITIVE)
    return search


def negatives_of(count: int, low: int, high: int):
    def search(lists: SortedLists, anchors: pa.RecordBatch) -> pa.RecordBatch:
        out: list[list[np.ndarray]] = [[], [], [], [], []]
        for id_, label, anchor, positives in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(),
                                                 whole(anchors["vector"]), anchors["positives"].to_pylist(), strict=True):
            scores = [p["positive_score"] for p in positives]
            found = lists.best(anchor, lists.labels != label, np.array([-(-low * s // 100) for s in scores]),
                               np.array([high * s // 100 for s in scores]), count)
            for p, (rows, negative) in zip(positives, found, strict=True):
                values = (np.full(len(rows), id_), np.full(len(rows), p["positive_id"]),
                          np.full(len(rows), p["positive_score"]), lists.ids[rows], negative)
                for column, part in zip(out, values, strict=True):
                    column.append(part)
        return numbers(out, NEGATIVE)
    return search


def search_blocks(rows: DataFrame, anchors: DataFrame, blocks: int, search, names: list[str]) -> DataFrame:
    """Send every anchor to every block of ``rows`` of its vector length and search there."""
    dealt = rows.select("length", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("part"),
                        "id", "label", "vector")
    copies = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("part", F.lit(1))
    both = dealt.unionByName(copies, allowMissingColumns=True)
    return (both.repartition(blocks, "length", "block").sortWithinPartitions("length", "block", "part", "id", "label", "vector")
            .mapInArrow(lambda batches: visit(batches, search), ", ".join(f"{n} long" for n in names)))


def hard_negatives(rows: DataFrame, is_anchor: Column, id_: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """The first ``negatives`` rows of other labels that score ``low`` to ``high`` percent of a positive's score.

    Anchors are the rows that fulfil ``is_anchor``; an anchor's positives are
    its ``positives`` best other rows of the same label.  A row's score is its
    inner product with the anchor, components times ``SCALE`` and rounded down.
    Higher scores come first, ties by smaller id.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without an id, a label or a vector, or with a component that is NULL or
    not finite, take no part; nor do vectors so large that their own score does
    not fit a long.  Vectors of different lengths are not compared.  Of rows
    with the same id and length, the one with the least label and vector counts.
    A positive without such negatives gives no rows.
    """
    size = F.aggregate(vector, F.lit(0.0), lambda s, x: s + F.pow(F.floor(F.lit(float(SCALE)) * x.cast("double")), F.lit(2.0)))
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col(id_).isNotNull() & F.col(label).isNotNull() & finite
    usable = F.when(usable, size < float(1 << 62)).otherwise(False)
    used = rows.where(usable).select(
        F.size(vector).alias("length"), F.col(id_).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.col(vector).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    total = used.count()
    blocks = max(1, -(-total // MOST), min(64, total // LEAST))
    anchors = used.where("is_anchor").groupBy("length", "id").agg(F.min(F.struct("label", "vector")).alias("own"))
    anchors = anchors.select("length", "id", "own.label", "own.vector")

    near = search_blocks(used, anchors, blocks, positives_of(positives), POSITIVE)
    order = [F.col("positive_score").desc(), F.col("positive_id")]
    near = top_k_per_key(near, ["anchor_id"], order, positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = materialize(anchors.join(near, "id"))

    found = search_blocks(used, anchors, blocks, negatives_of(negatives, low, high), NEGATIVE)
    order = [F.col("negative_score").desc(), F.col("negative_id")]
    return top_k_per_key(found, ["anchor_id", "positive_id"], order, negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
