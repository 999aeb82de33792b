"""Remove passages that a corpus holds more than once, by doubling window lengths.

Short windows come first: half the wanted length, and of those only the least
hash of every full window, which equal windows share.  Documents where such a
window is repeated are read again with windows twice as long, only around the
places that were repeated, until the wanted length is reached or nothing is
left.  Most documents leave after the first level.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..session import materialize
from .repeats import Windows, repeated, spread
from .words import SPACE, Words, anchors, behind, columns_but, least_grams, pieces, row_key, slide, window_hashes

WIDTH = 35


def levels(width: int) -> list[int]:
    """Window lengths: half the shortest passage worth a look, doubled up to ``width``."""
    lengths = [max(1, min((width + 1) // 2, 18))]
    while lengths[-1] < width:
        lengths.append(min(2 * lengths[-1], width))
    return lengths


def keys_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch["_key"].to_numpy(zero_copy_only=False).astype(np.int64)


def first_level(gram: int, width: int):
    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[Windows]:
        for batch in pieces(batches):
            words = Words.of(batch["text"])
            grams, left = window_hashes(words.hashes(), gram), words.left
            at = anchors(grams, least_grams(grams, left, gram, width), left, gram, width)
            text = words.text[at]
            yield grams[at], grams[at], keys_of(batch)[text], (at - words.starts[text]).astype(np.int32)
    return windows


def marks(words: Words, runs: pa.Array) -> np.ndarray:
    """Which words are starts in the runs of their text."""
    change = np.zeros(len(words.words) + 1, np.int32)
    offsets = runs.offsets.to_numpy()
    text = np.repeat(np.arange(len(runs)), np.diff(offsets))
    flat = runs.flatten()
    for name, step in (("start", 1), ("stop", -1)):
        np.add.at(change, words.starts[text] + flat.field(name).to_numpy(zero_copy_only=False), step)
    return np.cumsum(change[:-1]) > 0


def next_level(before: int, length: int, gram: int):
    """Windows of ``length`` words that hold a repeated one of ``before`` words."""
    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[Windows]:
        for batch in pieces(batches):
            words = Words.of(batch["text"])
            hashes, left = words.hashes(), words.left
            near = slide(marks(words, batch["runs"]), length - before + 1, np.logical_or)
            at = np.flatnonzero(near & (left >= length))
            # Neighbours mostly share their least gram and so travel together.
            least = least_grams(window_hashes(hashes, gram), left, gram, length)
            text = words.text[at]
            yield window_hashes(hashes, length)[at], least[at], keys_of(batch)[text], (at - words.starts[text]).astype(np.int32)
    return windows


def by_document(runs: DataFrame) -> DataFrame:
    """Runs gathered per document row; there are at most as many as it has words."""
    return runs.groupBy(F.col("key").alias("_key")).agg(F.collect_list(F.struct("start", "stop")).alias("runs"))


def repeated_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Runs (key, start, stop) of places where a window of ``width`` words starts that also starts elsewhere."""
    texts = docs.select(row_key().alias("_key"), "text")
    first, *rest = levels(width)
    runs = repeated(texts, first_level(first, width))
    for length in rest:
        near = texts.join(by_document(materialize(runs)), "_key")
        runs = repeated(near, spread(near, next_level(first, length, levels(width)[0])))
        first = length
    return runs


def without(text: bytes, gone: np.ndarray) -> bytes:
    """The text less the words marked gone, each with the white space after it."""
    lead, *parts = re.split(rb"(?:(?<=[ \t-\r])|^)(?=[^ \t-\r])", text) if gone.any() else (text,)
    return lead + b"".join(p for p, g in zip(parts, gone, strict=True) if not g) if gone.any() else text


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cut every word covered by a window of ``width`` words that occurs more than once.

    Every occurrence goes, the first included, in the same document or another;
    windows are judged on the input.  Returns the columns of ``docs`` with the
    remaining text, and ``n_words`` and ``n_removed`` (columns of these names in
    the input are replaced).  A NULL text stays NULL and has no words; a text
    that loses all its words is empty.  Repeated rows count as further
    occurrences.  Order and other columns do not matter.
    """
    runs = by_document(repeated_windows(docs, width))
    rest = columns_but(docs, "text", "n_words", "n_removed")
    joined = docs.select(F.struct(*rest).alias("_rest") if rest else F.lit(None).cast("int").alias("_rest"),
                         "text", row_key().alias("_key")).join(runs, "_key", "left")
    schema = StructType([StructField("_rest", joined.schema["_rest"].dataType), StructField("text", StringType()),
                         StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = Words.of(batch["text"])
            gone = slide(marks(words, batch["runs"]), width, np.logical_or, behind)
            texts = [None if t is None else without(t, gone[a:b]) for t, a, b in zip(
                batch["text"].cast(pa.binary()).to_pylist(), words.starts[:-1], words.starts[1:], strict=True)]
            lost = np.concatenate([[0], np.cumsum(gone)])
            yield pa.RecordBatch.from_arrays(
                [batch["_rest"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words.sizes),
                 pa.array(np.diff(lost[words.starts]))], names=["_rest", "text", "n_words", "n_removed"])

    out = joined.mapInArrow(cut, schema)
    kept = [F.col(f"_rest.`{c}`").alias(c) if c in rest else F.col(c) for c in columns_but(docs, "n_words", "n_removed")]
    return out.select(*kept, "n_words", "n_removed")


def kept_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many repeat elsewhere, and a digest of the others."""
    out = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
