"""Words of whole texts as arrays, hashed and windowed inside Spark tasks.

A word is a run of characters other than space and the controls tab to carriage
return.  Arrays cover many texts at once; ``Words.left`` keeps windows from
running over the end of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

#: The same words as a regular expression for Spark's functions.
SPACE = r"[ \t-\r]+"
#: Bytes of text that a task turns into words at a time.
PIECE = 4 << 20
BASE = 0x9E3779B97F4A7C15


def row_key(id_column: str = "doc_id", text: str = "text") -> Column:
    """A key of a document row that also tells apart rows with a NULL or reused id."""
    return F.xxhash64(F.col(id_column), F.col(text))


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(size // limit)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(int(start), int(stop - start))


@dataclass
class Words:
    words: list[bytes]
    starts: np.ndarray   # of each text, in words, and the total

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        words: list[bytes] = []
        starts = [0]
        for text in texts.cast(pa.binary()).to_pylist():
            words += (text or b"").split()
            starts.append(len(words))
        return cls(words, np.array(starts, np.int64))

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxh64_intdigest, self.words), np.uint64, len(self.words))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @property
    def left(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.starts[1:], self.sizes) - np.arange(len(self.words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of each ``width`` consecutive values, by doubling.

    As long as the input; the last ``width - 1`` values mean nothing.
    """
    total, done = np.zeros_like(hashes), 0
    part, size = hashes, 1
    while True:
        if width & size:
            total = total * np.uint64(pow(BASE, size, 1 << 64)) + ahead(part, done)
            done += size
        if 2 * size > width:
            return total
        part = part * np.uint64(pow(BASE, size, 1 << 64)) + ahead(part, size)
        size *= 2


def ahead(values: np.ndarray, by: int) -> np.ndarray:
    """Each place gets the value ``by`` places later, or zero."""
    return values if not by else np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def behind(values: np.ndarray, by: int) -> np.ndarray:
    return values if not by else np.concatenate([np.zeros(min(by, len(values)), values.dtype), values[:-by]])


def slide(values: np.ndarray, width: int, best: Callable, move: Callable = ahead) -> np.ndarray:
    """The best of ``width`` values from each place on (or up to it, with ``behind``)."""
    size = 1
    while 2 * size <= width:
        values = best(values, move(values, size))
        size *= 2
    return best(values, move(values, width - size))


def least_grams(grams: np.ndarray, left: np.ndarray, gram: int, width: int) -> np.ndarray:
    """For each window of ``width`` words the least hash of a gram inside it; zero where no window fits."""
    least = slide(grams, width - gram + 1, np.minimum)
    return np.where(left >= width, least, np.uint64(0))


def anchors(grams: np.ndarray, least: np.ndarray, left: np.ndarray, gram: int, width: int) -> np.ndarray:
    """Places whose gram is the least of some window of ``width`` words.

    The choice depends on the words alone, so equal windows choose equal grams,
    and every window holds one.
    """
    highest = slide(least, width - gram + 1, np.maximum, behind)
    return np.flatnonzero((highest == grams) & (left >= gram) & (highest > 0))


def unused(df: DataFrame, name: str) -> str:
    """``name``, led by as many underscores as it takes for ``df`` to have no such column."""
    while name in df.columns:
        name = f"_{name}"
    return name


def columns_but(df: DataFrame, *names: str) -> list[str]:
    return [c for c in df.columns if c not in names]
