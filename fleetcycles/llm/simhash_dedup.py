"""Near-duplicate groups by SimHash fingerprints a few bits apart.

Each fingerprint is embedded as the number of set bits in every two-bit
segment.  The Manhattan distance of two such vectors is never above the number
of differing bits, so fingerprints in reach also meet in a grid over the
vectors: of six groups of segments, at most four can differ, and at least two
are equal.  Fingerprints that share such a pair of groups form a cell, and are
compared exactly there.  Cells answer with links that keep their members
connected, not with every pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from ..operators.components import connected_components
from ..session import materialize
from .words import pieces, row_key, unused

SHINGLE, MAX_BITS = 4, 4
#: Fingerprints of one cell that one task compares with each other.
BLOCK = 4096
LINKS_ARROW = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of the word shingles, ASCII letters in lower case; zero without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    grams = map(b" ".join, zip(*(words[i:i + count] for i in range(min(shingle, len(words)))), strict=True))
    hashes = np.fromiter(map(lambda g: xxh64_intdigest(g, 42), grams), "<u8", count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One row per document row: doc_id, row key and fingerprint (a signed long)."""
    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [fingerprint(t, shingle) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["_key"], pa.array(np.array(found, np.uint64).view(np.int64))],
                names=["doc_id", "row_key", "fingerprint"])

    rows = docs.select("doc_id", row_key().alias("_key"), "text")
    return rows.mapInArrow(prints, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, fingerprint long")


def cells_of(prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Grid cells of each fingerprint, one array per pair of segment groups."""
    groups = max_bits + 2
    counts = prints - ((prints >> np.uint64(1)) & np.uint64(0x5555555555555555))   # two-bit segments
    edges = [2 * round(32 * i / groups) for i in range(groups + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    for i, (a, b) in enumerate(combinations(masks, 2)):
        mixed = ((counts & np.uint64(a | b)) + np.uint64(i + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        yield mixed ^ (mixed >> np.uint64(32))


def cells(prints: DataFrame, max_bits: int) -> DataFrame:
    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(zero_copy_only=False)
            for cell in cells_of(own.view(np.uint64), max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(own)], names=["cell", "fingerprint"])
    return prints.mapInArrow(spread, "cell long, fingerprint long")


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least node that each of ``n`` nodes reaches over the links a-b."""
    root = np.arange(n)
    while True:
        new = root.copy()
        least = np.minimum(root[a], root[b])
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(new, ends, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def cell_links(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``max_bits`` in a common cell, at most one per fingerprint."""
    order = np.argsort(cell, kind="stable")
    cell, (nodes, at) = cell[order], np.unique(prints[order], return_inverse=True)
    root = np.arange(len(nodes))
    new = np.flatnonzero(np.concatenate([[True], np.diff(cell) != 0]))
    stop = np.repeat(np.concatenate([new[1:], [len(cell)]]), np.diff(np.concatenate([new, [len(cell)]])))
    here, step, found, held = np.arange(len(cell)), 1, [], 0
    while True:
        here = here[here + step < stop[here]]
        if held > 1_000_000 or not len(here):
            a, b = (np.concatenate([x, *(f[i] for f in found)]) for i, x in enumerate((np.arange(len(nodes)), root)))
            root, found, held = roots(a, b, len(nodes)), [], 0
        if not len(here):
            break
        a, b = at[here], at[here + step]
        near = np.bitwise_count(nodes[a] ^ nodes[b]) <= max_bits
        found.append((a[near], b[near]))
        held += int(near.sum())
        step += 1
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all within ``max_bits`` of each other.

    Cells of more than ``block`` fingerprints are dealt into blocks, and every
    pair of blocks goes to a task of its own.
    """
    spark = prints.sparkSession
    found = cells(prints, max_bits)
    large = found.groupBy("cell").count().where(F.col("count") > block).select(
        "cell", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    dealt = (found.join(large, "cell", "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.expr("cast(pmod(xxhash64(fingerprint), blocks) as int)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fingerprint"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b["cell"].to_numpy(zero_copy_only=False), b["fingerprint"].to_numpy(zero_copy_only=False)) for b in batches]
        if held:
            cell, own = map(np.concatenate, zip(*held, strict=True))
            a, b = cell_links(cell, own.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], schema=LINKS_ARROW)

    return dealt.repartition(parts, "cell").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or through others.

    Returns doc_id, row_key, fingerprint (16 hex digits), component_id, the least
    doc_id of the group, and component, a number that no two groups share even if
    ids are NULL or reused.  One row per row of ``docs``.  Texts without words,
    NULL ones included, have fingerprint zero and are linked like any other.  A
    row with a NULL doc_id joins groups but names none, unless all of a group
    have NULL.
    """
    own = materialize(fingerprints(docs, shingle))
    # One row per distinct fingerprint: exact copies meet here, before any comparison.
    ids = own.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    found = connected_components(links(materialize(ids.select("fingerprint")), max_bits))
    member = ids.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    named = member.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = member.select("fingerprint", "component").join(named, "component").select("fingerprint", "component_id", "component")
    return own.join(groups, "fingerprint").select(
        "doc_id", "row_key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
        "component")


def keep_one(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents less near copies: of each group, the row with the least doc_id stays.

    Repeated rows are copies, too.  Columns stay as they are.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    first = groups.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")).alias("first"))
    key = unused(docs, "_row_key")
    keys = first.select(F.col("first.row_key").alias(key))
    return docs.withColumn(key, row_key()).join(keys, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "fingerprint", "component_id")
