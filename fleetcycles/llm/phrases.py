"""Phrases whose words belong together, from a weighted de Bruijn graph of each language's texts.

Texts fall into pieces at punctuation and line breaks.  Each word of a piece is
the start of one gram of up to ``LONGEST`` words.  Whole grams are the edges of
the graph: they lead from the node of their first words to that of their last
ones, and only they are counted from the texts.  How often a shorter gram occurs
is the flow out of its node plus the grams that end with it, so each length is
added up from the counts of the next longer one.  Where all that enters a node
leaves it by one edge, the edges form one path: a fixed expression or a passage.

Most grams are rare.  A first pass finds the word pairs that are frequent, as bits of a
table of fixed size, and grams end before any other pair.  No frequent phrase
holds one, so all counts of frequent phrases stay exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from ..operators.components import connected_components
from ..operators.topk import top_k_per_key
from ..session import materialize
from .words import ahead, pieces

LONGEST = 4
#: Grams that occur less often are no phrases.
LEAST = 30
#: Score of a phrase whose parts never occur apart from it.
FULL = 1_000_000
#: The table of frequent word pairs has 2 to the power of this many bits: 16 MB.
PAIR_BITS = 27
#: Upper case, white space inside a piece and everything that ends one, each to a single form.
END = b"\n"
FORMS = bytes.maketrans(f"{ascii_uppercase}\t.,;:!?\v\f\r".encode(), f"{ascii_lowercase} {'\n' * 9}".encode())


def spoken(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """The words of each language in a batch, with ``END`` after every piece, and hashes of each two neighbours.

    The hash is zero where a piece ends.
    """
    for batch in pieces(batches):
        texts = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
            texts[lang].append(text or b"")
        for lang, own in texts.items():
            text = END.join([*own, b""]).translate(FORMS).replace(END, b" \n ")
            words = [w for w in text.split(b" ") if w]
            hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
            last = np.fromiter((w == END for w in words), bool, len(words))
            pairs = (hashes * np.uint64(0x9E3779B97F4A7C15) + np.uint64(xxh64_intdigest(lang))) ^ ahead(hashes, 1)
            pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            yield lang, words, np.where(last | ahead(last, 1), np.uint64(0), pairs | np.uint64(1))


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A table of bits with a one for each pair of neighbouring words that occurs ``least`` times or more."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, pairs in spoken(batches):
            found, times = np.unique(pairs[pairs > 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["pair", "n"])

    counts = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    place = F.shiftrightunsigned("pair", 64 - PAIR_BITS)
    bits = counts.where(F.col("n") >= least).groupBy(F.shiftright(place, 5).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(pair, {64 - PAIR_BITS}) & 31 AS INT))")).alias("bits"))
    table = np.zeros(1 << (PAIR_BITS - 5), np.uint32)
    found = bits.toArrow()
    table[found["at"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return table


def gram_counts(texts: DataFrame, least: int) -> DataFrame:
    """How often each gram begins at a word: up to ``LONGEST`` words, cut at ends of pieces and before rare pairs."""
    table = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = table.value
        for lang, words, pairs in spoken(batches):
            place = pairs >> np.uint64(64 - PAIR_BITS)
            on = (frequent[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32) & 1).astype(bool) & (pairs > 0)
            sizes, going = np.ones(len(words), np.int64), on
            for i in range(1, LONGEST):
                sizes += going
                going = going & ahead(on, i)
            grams = Counter(words[i] for i in np.flatnonzero(sizes == 1).tolist())
            long_ = np.flatnonzero(sizes > 1)
            grams.update(b" ".join(words[i:i + n]) for i, n in zip(long_.tolist(), sizes[long_].tolist(), strict=True))
            del grams[END]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(list(grams), pa.binary()).cast(pa.string()),
                 pa.array(list(grams.values()), pa.int64())], names=["lang", "gram", "f"])

    return texts.mapInArrow(count, "lang string, gram string, f long").groupBy("lang", "gram").agg(F.sum("f").alias("f"))


def n_words(gram: str | Column = "gram") -> Column:
    return F.size(F.split(gram, " "))


def frequent_grams(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST) -> DataFrame:
    """Grams of one to ``LONGEST`` words that occur ``least`` times or more in a language.

    Returns lang, gram, size (in words) and f, and per language one row of size
    0 with the number of its words.
    """
    counts = gram_counts(docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                                     F.col(text).alias("text")), least)
    out = counts.where(F.col("f") >= least).withColumn("size", F.lit(LONGEST))
    for size in range(LONGEST - 1, 0, -1):
        counts = counts.groupBy("lang", F.substring_index("gram", " ", size).alias("gram")).agg(F.sum("f").alias("f"))
        out = out.unionByName(counts.where(F.col("f") >= least).withColumn("size", F.lit(size)))
    total = counts.groupBy("lang").agg(F.sum("f").alias("f"))
    out = out.unionByName(total.select("lang", F.lit("").alias("gram"), "f", F.lit(0).alias("size")))
    # A gram cut short is also among the counts of longer sizes, where it lacks the flow out of its node.
    return materialize(out).where((F.col("size") == 0) | (n_words() == F.col("size")))


def paths(grams: DataFrame) -> DataFrame:
    """Edges of ``frequent_grams`` that continue each other without a branch: lang, gram and words of the whole path."""
    name = F.concat("lang", F.lit("\n"), "gram")
    edges = grams.where(F.col("size") == LONGEST).select("lang", "gram", "f", name.alias("edge"))
    nodes = grams.where(F.col("size") == LONGEST - 1).select("lang", F.col("gram").alias("node"), "f")
    # An edge with as much flow as its node is the only one there.
    ends = edges.withColumn("node", F.substring_index("gram", " ", 1 - LONGEST)).join(nodes, ["lang", "node", "f"])
    starts = edges.withColumn("node", F.substring_index("gram", " ", LONGEST - 1)).join(nodes, ["lang", "node", "f"])
    links = ends.select("lang", "node", F.col("edge").alias("a")).join(
        starts.select("lang", "node", F.col("edge").alias("b")), ["lang", "node"]).select("a", "b")
    members = connected_components(links)
    sizes = members.groupBy("component").agg((F.count("*") + LONGEST - 1).alias("path_words"))
    parts = F.split("node", "\n")
    return members.join(sizes, "component").select(parts[0].alias("lang"), parts[1].alias("gram"), "path_words")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, share: int = 80,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together rather than apart.

    A phrase has two to ``LONGEST`` words and occurs ``least`` times or more (a).
    Cut in two, its parts occur l and r times; the score is ``FULL`` times
    2 a / (l + r), rounded down, at the cut where that is least, the first of
    several.  A phrase inside a longer one that occurs at least ``share`` percent
    as often is left out.  Higher scores come first, then higher a, then the
    lesser phrase in byte order.  Returns lang, rank, phrase, a, l, r, n (words
    of the language), score, and path_words: how long the fixed wording around
    the phrase is, where the same words always go before and after.

    A NULL text has no words; a NULL language is 'und'.
    """
    grams = frequent_grams(docs, text, lang, least)
    counts = grams.where("size > 0").select("lang", "gram", "f")
    phrases = grams.where("size > 1").select("lang", F.col("gram").alias("phrase"), "size", F.col("f").alias("a"))

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: part(start, length))))
    inside = phrases.where("size > 2").select("lang", F.explode(spans).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    wide = "CAST({} AS DECIMAL(38, 0))"
    kept = phrases.join(inside, ["lang", "phrase"], "left").where(
        f"longer IS NULL OR {wide.format('longer')} * 100 < {wide.format('a')} * {share}").drop("longer")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": part(F.lit(1), F.col("k")), "rest": part(F.col("k") + 1, F.col("size"))})
    cuts = cuts.join(counts.select("lang", F.col("gram").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("gram").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    score = F.expr(f"{wide.format('a')} * {2 * FULL} DIV {wide.format('l + r')}")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = top_k_per_key(scored, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], top)

    totals = grams.where("size = 0").select("lang", F.col("f").alias("n"))
    around = paths(grams).withColumnRenamed("gram", "phrase")
    return best.join(totals, "lang").join(around, ["lang", "phrase"], "left").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", F.coalesce("path_words", n_words("phrase")).alias("path_words"))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The leading phrases of the documents' languages."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
