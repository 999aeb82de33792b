"""Find benchmark questions in documents, also with other numbers, names and units.

Both sides are reduced to templates: numbers, units and capitalised words
become typed placeholders.  Windows of template words are joined by hash and added up
in order, and a match counts only if equal values of the question are equal in
the document, too.  Windows of the words as they stand, whatever their case, are
compared in the same way: they find questions of which most is unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from ..session import materialize
from .words import BASE, Words, pieces, row_key, unused, window_hashes

WIDTH = 8
#: Words in a window that must not be placeholders.
PLAIN = 4
#: Share of a question's windows that a document must hold.
SHARE = 0.5
#: Words that may be added or left out between two windows of a question.
NEARBY = 16

#: Units of measure, time and money, in singular and plural.
UNITS = frozenset("""
    mm cm m km inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer kilometers
    mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes
    ml l litre litres liter liters gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros percent degree degrees kmh mph
""".split())
NUMBER = re.compile(r"[$€£]?([+-]?\d[\d.,:/]*)(?:%|[a-z]{1,3})?$", re.I)
AROUND = ".,;:!?()[]{}\"'“”‘’«»"
#: Bits of the filter that spares most windows the shuffle; its size does not depend on the data.
FILTER_BITS = 24
WINDOWS = "row_key long, id long, as_is boolean, place int, hash long, slots array<string>"


def kind_hash(kind: str) -> int:
    """Hash of a placeholder; those of other words are even."""
    return xxh64_intdigest(kind) | 1


def value(word: bytes) -> str:
    """What a placeholder stands for: a number without its unit, a unit in the singular, or a name."""
    core = word.decode().strip(AROUND)
    if number := NUMBER.match(core):
        return number[1]
    if (unit := core.lower()) in UNITS:
        return {"feet": "foot", "inches": "inch"}.get(unit, unit[:-1] if unit[:-1] in UNITS else unit)
    return core


class Template(dict):
    """Hash of each word's template, odd for placeholders, and of the word itself in lower case."""

    def __missing__(self, word: bytes) -> tuple[int, int]:
        core = word.decode().strip(AROUND)
        kind = ("#number" if NUMBER.match(core) else "#unit" if core.lower() in UNITS
                else "#name" if core[:1].isupper() and not core.isupper() else None)
        if len(self) > 500_000:
            self.clear()
        own = xxh64_intdigest(core.lower())
        self[word] = found = (kind_hash(kind) if kind else own & ~1, own)
        return found


def template_windows(rows: DataFrame, width: int, plain: int, known: np.ndarray | None = None) -> DataFrame:
    """Windows of the texts (_key, id, text) as templates and as they are; with ``known``, only those that the filter may hold.

    In templates a name of several words is one placeholder, and so is a number with its unit.
    """
    number, unit, name = map(kind_hash, ("#number", "#unit", "#name"))
    as_is_seed = np.uint64(xxh64_intdigest("as is"))

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = Template()
        for batch in pieces(batches):
            words = Words.of(batch["text"])
            both = np.array([template[w] for w in words.words], np.uint64).reshape(-1, 2)
            hashes = both[:, 0]
            first = np.ones(len(hashes), bool)
            before, here = hashes[:-1], hashes[1:]
            first[1:] = ~((here == name) & (before == name) | (here == unit) & (before == number)) | (np.diff(words.text) > 0)
            short = Words(list(compress(words.words, first.tolist())), np.concatenate([[0], np.cumsum(first)])[words.starts])
            slot = (hashes & np.uint64(1)).astype(bool)
            yield found(batch, short, hashes[first], slot[first], False)
            yield found(batch, words, both[:, 1] ^ as_is_seed, slot, True)

    def found(batch: pa.RecordBatch, words: Words, hashes: np.ndarray, slot: np.ndarray, as_is: bool) -> pa.RecordBatch:
        own = window_hashes(hashes, width)
        good = words.left >= width
        if len(good) >= width and not (as_is and known is not None):   # other case can turn a document's words into names
            count = np.concatenate([[0], np.cumsum(~slot)])
            good[:len(good) - width + 1] &= count[width:] - count[:-width] >= plain
        if known is not None:
            good &= in_filter(known, own)
        at = np.flatnonzero(good)
        text = words.text[at]
        slots = [[value(words.words[j]) for j in range(i, i + width) if slot[j] and not as_is] for i in at.tolist()]
        return pa.RecordBatch.from_arrays(
            [pa.array(batch["_key"].to_numpy(zero_copy_only=False)[text], pa.int64()), batch["id"].take(pa.array(text)),
             pa.array(np.full(len(at), as_is)), pa.array((at - words.starts[text]).astype(np.int32)),
             pa.array(own[at].view(np.int64)), pa.array(slots, pa.list_(pa.string()))],
            names=["row_key", "id", "as_is", "place", "hash", "slots"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(windows, WINDOWS.replace("id long", f"id {kind}"))


def bit_filter(windows: DataFrame) -> np.ndarray:
    """Bits set for the hashes present, gathered as 64-bit words: two megabytes at most."""
    top = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for r in windows.groupBy(F.shiftright(top, 6).alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).collect():
        out[r["word"]] = r["bits"] & (1 << 64) - 1
    return out


def windows_in_order(matches):
    """Most windows of an item that a document holds in their order, at nearby offsets.

    ``matches`` have place, item_place, slots and item_slots.  A run of windows
    that puts different values for equal ones of the item does not count.
    """
    matches = sorted(matches, key=lambda m: (m["place"], m["item_place"]))
    before, count, last = [], [], {}   # of each match: the one it follows and the length of its run; the latest at each offset
    for i, m in enumerate(matches):
        shift = m["place"] - m["item_place"]
        best = max((j for by in range(-NEARBY, NEARBY + 1) if (j := last.get(shift + by)) is not None
                    and matches[j]["place"] < m["place"] and matches[j]["item_place"] < m["item_place"]),
                   key=lambda j: (count[j], j), default=None)
        before.append(best)
        count.append(1 if best is None else count[best] + 1)
        last[shift] = i
    for i in sorted(set(range(len(matches))) - set(before), key=lambda i: -count[i]):
        values: dict[str, str] = {}
        at = i
        while at is not None and all(values.setdefault(a, b) == b for a, b in
                                     zip(matches[at]["item_slots"], matches[at]["slots"], strict=True)):
            at = before[at]
        if at is None:
            return count[i]
    return 0


#: Letters of scripts that put no spaces between words.
LETTERS = (r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
           r"\U00020000-\U0003ffff")
LETTER, PARTS = re.compile(f"[{LETTERS}]"), re.compile(f"[{LETTERS}]|[^\\W{LETTERS}]+")


class Plain(dict):
    """A word as it stands, in lower case; letter by letter in scripts without spaces."""

    def __missing__(self, word: bytes) -> list[bytes]:
        core = word.decode().strip(AROUND).lower()
        parts = PARTS.findall(core) if LETTER.search(core) else [core] if core else []
        if len(self) > 500_000:
            self.clear()
        self[word] = found = [p.encode() for p in parts]
        return found


def plain_words(texts: pa.Array, plain: Plain) -> Words:
    words = Words.of(texts)
    parts = [plain[w] for w in words.words]
    ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))])
    return Words([p for own in parts for p in own], ends[words.starts])


def whole_hash(heads: np.ndarray, tails: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` words from those of the windows at their start and end, which together cover them."""
    return (heads * np.uint64(BASE) + tails) * np.uint64(BASE) + np.uint64(size)


def half(size: int) -> int:
    """The largest power of two up to ``size``."""
    return 1 << (size.bit_length() - 1)


def whole_items(items: DataFrame) -> DataFrame:
    """Each text (_key, id, text) that has words, with its size in words, the hash of its first ones and of all."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = Plain()
        for batch in pieces(batches):
            words = plain_words(batch["text"], plain)
            hashes, at = words.hashes(), np.flatnonzero(words.sizes)
            heads, wholes = [], []
            for start, size in zip(words.starts[at].tolist(), words.sizes[at].tolist(), strict=True):
                own = window_hashes(hashes[start:start + size], half(size))
                heads.append(own[:1])
                wholes.append(whole_hash(own[:1], own[size - half(size):][:1], size))
            head, whole = (np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in (heads, wholes))
            yield pa.RecordBatch.from_arrays(
                [batch["_key"].take(pa.array(at)), batch["id"].take(pa.array(at)), pa.array(words.sizes[at].astype(np.int32)),
                 pa.array(head), pa.array(whole)], names=["item_key", "item_id", "size", "head", "hash"])
    kind = items.schema["id"].dataType.simpleString()
    return items.mapInArrow(hashed, f"item_key long, item_id {kind}, size int, head long, hash long")


def in_filter(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return (known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) > 0


def word_for_word(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document (_key, id, text) and an item of whole_items() that it holds unchanged."""
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    known = bit_filter(items.select("hash").unionByName(items.select(F.col("head").alias("hash"))))

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = Plain()
        for batch in pieces(batches):
            words = plain_words(batch["text"], plain)
            hashes, left, text = words.hashes(), words.left, words.text
            for width in sorted({half(size) for size in sizes}):
                own = window_hashes(hashes, width)
                starts = np.flatnonzero((left >= width) & in_filter(known, own))
                for size in (s for s in sizes if half(s) == width):
                    at = starts[left[starts] >= size]
                    found = whole_hash(own[at], own[at + size - width], size)
                    good = in_filter(known, found)
                    of = pa.array(text[at[good]])
                    yield pa.RecordBatch.from_arrays([batch["_key"].take(of), batch["id"].take(of),
                                                      pa.array(found[good].view(np.int64))], names=["row_key", "doc_id", "hash"])
    kind = docs.schema["id"].dataType.simpleString()
    held = docs.mapInArrow(windows, f"row_key long, doc_id {kind}, hash long").distinct()
    return held.join(items, "hash").select("row_key", "doc_id", "item_id", F.lit(1.0).alias("share"))


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, plain: int = PLAIN, share: float = SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item it contains, whatever values fill the placeholders.

    Returns row_key and doc_id of the document, item_id, and the ``share`` of the
    item's windows found in it, in their order and with equal values for equal
    ones, or else unchanged but for upper and lower case; the greater share
    counts.  Windows with fewer than ``plain`` words beside placeholders are left
    out.  Items too short for a window, and texts in scripts without
    spaces, are found where a document holds all their words unchanged, even if
    that is a single word.
    Items without words, NULL ones included, match nothing.  Repeated documents
    and items are reported once per id.
    """
    texts = materialize(benchmark.select(row_key("item_id").alias("_key"), F.col("item_id").alias("id"), "text").distinct())
    own = materialize(template_windows(texts, width, plain))
    items = own.select(F.col("row_key").alias("item_key"), F.col("id").alias("item_id"), "as_is", F.col("place").alias("item_place"),
                       "hash", F.col("slots").alias("item_slots"))
    totals = items.groupBy("item_key", "as_is").agg(F.count("*").alias("total"))
    rows = docs.select(row_key().alias("_key"), F.col("doc_id").alias("id"), "text")
    met = template_windows(rows, width, plain, bit_filter(own)).join(items, ["hash", "as_is"]).where(
        F.size("slots") == F.size("item_slots"))
    pairs = met.groupBy("row_key", F.col("id").alias("doc_id"), "item_key", "item_id", "as_is").agg(
        F.collect_set(F.struct("place", "item_place", "slots", "item_slots")).alias("matches"))
    enough = pairs.join(totals, ["item_key", "as_is"]).where(F.size(F.array_distinct("matches.item_place")) >= share * F.col("total"))
    found = enough.withColumn("share", F.udf(windows_in_order, "int")("matches") / F.col("total")).where(F.col("share") >= share)
    found = found.select("row_key", "doc_id", "item_id", "share")
    others = materialize(whole_items(texts.join(own.select(F.col("row_key").alias("_key")).distinct(), "_key", "left_anti")))
    if not others.isEmpty():
        found = found.unionByName(word_for_word(rows, others))
    return found.groupBy("row_key", "doc_id", "item_id").agg(F.max("share").alias("share"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    key = unused(docs, "_row_key")
    keys = contaminated(docs, benchmark).select(F.col("row_key").alias(key))
    return docs.withColumn(key, row_key()).join(keys, key, "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id", "item_id", "share")
