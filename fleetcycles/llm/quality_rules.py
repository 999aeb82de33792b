"""Judge documents by quality rules that vote, weighed by how reliable they prove to be.

Each rule calls a text good or bad, or abstains.  Expectation-maximisation over
the votes alone estimates how often each rule says what about good and bad
texts, and from that the probability that a text is good.  One odd vote
therefore need not reject a document, as it would if every rule had to pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import materialize
from .words import SPACE

SYMBOLS = "#*$%&|<>"
WINDOW = 5
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Texts of fewer words are never kept.
LEAST_WORDS = 10


def bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(hashes: Column, width: int = WINDOW) -> Column:
    """Words of a text inside windows of ``width`` words that the text has twice or more."""
    def at(x, i):
        return F.get(x, i)

    def covered(windows):
        def of_sorted(s):
            again = F.filter(s, lambda x, i: F.coalesce(x.h == at(s, i - 1).h, F.lit(False))
                             | F.coalesce(x.h == at(s, i + 1).h, F.lit(False)))
            return bind(F.sort_array(F.transform(again, lambda x: x.i)), lambda p: F.aggregate(
                F.transform(p, lambda x, i: F.least(F.lit(width), F.coalesce(at(p, i + 1), x + width) - x)),
                F.lit(0), lambda a, x: a + x))
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bind(ordered, of_sorted))

    windows = F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (width - 1), F.lit(0))),
                          lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, width))))
    return bind(windows, covered)


def measures(text: Column) -> Column:
    """Counts over a whole text, as a struct; NULL counts as empty."""
    def of(t):
        marks = F.regexp_replace(t, f"[^{SYMBOLS}A-Z.!?]+", "")
        lines = F.split(t, "\n")
        filled = F.filter(lines, lambda x: x.rlike(r"[^ \t-\r]"))
        words = F.array_remove(F.split(t, SPACE), "")

        def count(kept, chars):
            return (F.length(kept) - F.length(F.translate(kept, chars, ""))).cast("long")

        return bind(F.struct(words.alias("w"), marks.alias("c")), lambda x: F.struct(
            F.size(x.w).cast("long").alias("n_words"),
            F.length(F.array_join(x.w, "")).cast("long").alias("word_chars"),
            count(x.c, SYMBOLS).alias("n_symbols"),
            bind(filled, lambda f: F.size(f) - F.size(F.array_distinct(f))).cast("long").alias("n_dup_lines"),
            bind(F.transform(x.w, lambda w: F.xxhash64(w)), lambda h: repeated_words(h)).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            count(x.c, UPPER).alias("n_capitals"), count(x.c, ".!?").alias("n_stops")))
    return bind(F.coalesce(text, F.lit("")), of)


def base_failed(m: Column) -> Column:
    """Texts that no vote can save: hardly any words, or many repeated ones."""
    return (m.n_words < LEAST_WORDS) | (100 * m.n_repeat_words > 20 * m.n_words)


def votes(m: Column) -> dict[str, Column]:
    """The rules over the measures: 1 calls the text good, -1 bad, 0 abstains."""
    words = F.greatest(m.n_words, F.lit(1))

    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    return {
        "length": vote(m.n_words >= 30, m.n_words < LEAST_WORDS),
        "word_length": vote((m.word_chars / words).between(3, 12), ~(m.word_chars / words).between(2, 20)),
        "symbols": vote(m.n_symbols * 10 < words, m.n_symbols * 2 > words),
        "symbol_share": vote(m.n_symbols * 50 < m.word_chars, m.n_symbols * 12 > m.word_chars),
        "lines": vote(m.n_dup_lines == 0, m.n_dup_lines * 3 > m.n_lines),
        "repeats": vote(m.n_repeat_words * 20 < words, m.n_repeat_words * 5 > words),
        "capitals": vote(m.n_capitals * 10 < m.word_chars, m.n_capitals * 3 > m.word_chars),
        "stops": vote(m.n_stops.between(words / 60, words / 2), m.n_stops > words),
    }


#: Of each rule, the probabilities of the votes -1, 0 and 1 on bad and on good texts; and the share of good texts.
Model = tuple[dict[str, dict[bool, list[float]]], float]


def probability_good(model: Model, cast: dict[str, Column]) -> Column:
    """Posterior probability that a text is good, given the votes cast."""
    rules, good = model
    odds = F.lit(math.log(good / (1 - good)))
    for name, p in rules.items():
        bad, none, fine = (math.log(p[True][v] / p[False][v]) for v in range(3))
        odds = odds + F.when(cast[name] == -1, bad).when(cast[name] == 1, fine).otherwise(none)
    return 1 / (1 + F.exp(-odds))


def fit(docs: DataFrame, rounds: int = 30, tolerance: float = 1e-3, doubt: float = 0.02) -> Model:
    """Estimate the rules' accuracies from the votes on all documents, without labels.

    Votes are counted by pattern first, so each round reads at most 3 to the
    number of rules rows.  The first guess calls a text bad if any rule does.
    Every vote keeps a probability of at least ``doubt`` on either kind of text,
    so no rule decides alone.
    """
    counted = docs.select(bind(measures(F.col("text")), lambda m: F.struct(
        *(v.alias(k) for k, v in votes(m).items()))).alias("v")).groupBy("v").count()
    patterns = materialize(counted.select("v.*", "count").coalesce(1))
    names = patterns.columns[:-1]
    cast = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.col(name).alias("vote")) for name in names)))
    good = F.when(F.array_contains(F.array(*names), -1), 0.1).otherwise(0.95)
    share = 0.0
    for _ in range(rounds):
        seen = {(r.rule, r.vote): {True: r.good, False: r.n - r.good} for r in (
            patterns.select("count", good.alias("good"), cast.alias("cast")).groupBy("cast.rule", "cast.vote")
            .agg(F.sum("count").alias("n"), F.sum(F.col("good") * F.col("count")).alias("good")).collect())}
        of = {y: sum(seen.get((names[0], v), {y: 0})[y] for v in (-1, 0, 1)) for y in (True, False)}
        rules = {name: {y: [max(doubt, (seen.get((name, v), {y: 0})[y] + 1) / (of[y] + 3)) for v in (-1, 0, 1)]
                        for y in (True, False)} for name in names}
        before, share = share, min(max((of[True] + 1) / (of[True] + of[False] + 2), 0.05), 0.95)
        good = probability_good((rules, share), {name: F.col(name) for name in names})
        if abs(share - before) < tolerance:
            break
    return rules, share


def verdict(model: Model, least: float = 0.5) -> Column:
    """Measures, base_failed, probability and kept for column text, as one struct."""
    def of(m):
        return bind(probability_good(model, votes(m)), lambda p: F.struct(
            m.alias("measures"), base_failed(m).alias("base_failed"), p.alias("probability"),
            (~base_failed(m) & (p >= least)).alias("kept")))
    return bind(measures(F.col("text")), of)


def judge(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Add a struct ``quality`` to the documents: measures, base_failed, probability, kept.

    ``probability`` says how likely the text is good; ``kept`` needs at least
    ``least`` and a text that passes the base rules.  A NULL text is an empty
    one and fails them.  Repeated rows vote as often as they occur; an empty
    table gives an empty one.
    """
    return docs.withColumn("quality", verdict(fit(docs), least))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with their own columns."""
    return docs.where(verdict(fit(docs)).kept)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    out = judge(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return out.select("doc_id", *(f"quality.measures.{c}" for c in counts),
                      "quality.base_failed", "quality.kept", "quality.probability")
