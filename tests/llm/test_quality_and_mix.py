import re
from collections import Counter, defaultdict

import pytest
from corpus import documents, odd_texts, words
from pyspark.sql import functions as F

from fleetcycles.llm.mixing import cheapest_flow, mix, mixed, quotas
from fleetcycles.llm.quality_rules import document_quality, judge, keep_good


def measures(text):
    text = text or ""
    split = re.findall(r"[^ \t-\r]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    seen = Counter(tuple(split[i:i + 5]) for i in range(len(split) - 4))
    again = {j for i in range(len(split) - 4) if seen[tuple(split[i:i + 5])] > 1 for j in range(i, i + 5)}
    return (len(split), sum(map(len, split)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_measures_as_in_brute_force(spark):
    texts = [*odd_texts(), (40, "a b c d e f a b c d e g\n\n# a\n# a\n \x0b\n<b>|$%&*"), (41, "x y z w v x y z w v x y z w v"),
             (42, "𝄞é \u00a0nbsp\u2003em"), (43, "AB. CD! " * 30)]
    got = judge(documents(spark, texts)).select("doc_id", "quality.*").collect()
    assert Counter((r.doc_id, *r.measures[:5]) for r in got) == Counter((i, *measures(t)) for i, t in texts)
    for r in got:
        m = r.measures
        assert r.base_failed == (m.n_words < 10 or 100 * m.n_repeat_words > 20 * m.n_words)
        assert not (r.base_failed and r.kept) and 0 <= r.probability <= 1


def test_votes_tell_junk_from_prose(spark):
    prose = [(i, ". ".join(words(7 * i + j, 12).capitalize() for j in range(6)) + ".") for i in range(60)]
    junk = [(100 + i, words(1000 + i, 80).replace(" ", "### ").upper()) for i in range(8)]
    assert {r.doc_id for r in keep_good(documents(spark, prose + junk)).collect()} == {i for i, _ in prose}


def test_quality_agrees_with_held_out_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("toxic = 0")
    seen = document_quality(spark, f"{data_root}/sf0.01").where("not base_failed").join(labels, "doc_id")
    assert seen.select(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.97


def test_quality_of_an_empty_table(spark):
    assert judge(documents(spark, [])).count() == 0


def test_quotas_stop_at_twice_the_size_and_share_the_rest():
    assert quotas({"b": 100, "a": 100, None: 100}, 300) == {"a": pytest.approx(187.5), "b": 75, None: 37.5}
    assert quotas({"a": 10, "b": 100, None: 100}, 315) == {"a": 20, "b": pytest.approx(590 / 3), None: pytest.approx(295 / 3)}
    assert quotas({}, 0) == {}


def test_flow_repeats_as_little_as_possible():
    used = cheapest_flow({"a": 10, "ab": 10, "b": 10}, {"a": ["a"], "ab": ["a", "b"], "b": ["b"]}, {"a": 18, "b": 12})
    assert used == {"a": 10, "ab": 10, "b": 10}
    assert cheapest_flow({"a": 10}, {"a": ["a"]}, {"a": 50}) == {"a": 20}


def test_sources_come_near_their_targets(spark):
    texts = [(i, words(i, 20 + i % 50)) for i in range(600)] + [(1000, words(1, 700)), (1001, None)]
    docs = documents(spark, texts)
    rows = mix(docs).select("source", "doc_id", "mix.*").collect()
    assert len(rows) == len(texts)
    taken, target, sizes = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r.copies in (0, 1, 2)
        taken[r.source] += r.size * r.copies
        sizes[r.source] += r.size
        target[r.source] = (r.target, r.source_size)
    assert set(target) == {"s0", "s1", "s2", None}
    for source, (wanted, size) in target.items():
        assert size == sizes[source] and abs(taken[source] - wanted) <= 0.01 * wanted
    again = mix(docs.repartition(5)).select("source", "doc_id", "mix.*").collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


@pytest.mark.parametrize("epochs, copies", [(0.4, 0), (0.9, 1), (1.9, 2)])
def test_a_single_document_is_taken_if_that_is_nearer(spark, epochs, copies):
    assert [r.mix.copies for r in mix(documents(spark, [(1, words(1, 100))]), epochs=epochs).collect()] == [copies]


@pytest.mark.parametrize("seed", range(4))
def test_a_very_long_document_does_not_keep_a_source_from_its_target(spark, seed):
    docs = documents(spark, [(0, words(0, 1000)), *((7 * i, words(i, 10)) for i in range(1, 51))])
    taken = sum(r.mix.size * r.mix.copies for r in mix(docs, epochs=0.7, seed=seed).collect())
    assert abs(taken - 0.7 * 1500) <= 5


def test_overlapping_sources_share_documents(spark):
    docs = documents(spark, [(i, words(i, 30)) for i in range(90)]).withColumn(
        "in", F.when(F.col("doc_id") < 30, F.array(F.lit("a"))).when(F.col("doc_id") < 60, F.array(F.lit("a"), F.lit("b")))
        .otherwise(F.array(F.lit("b"))))
    out = mixed(docs, sources=F.col("in"), epochs=1.0, weights=(1,))
    assert out.count() == 90 and out.where("copies > 1").count() == 0


def test_columns_named_like_those_of_the_mix(spark):
    names = ("mix", "copies", "set", "place", "size", "members", "row", "target", "quality", "measures", "v")
    docs = documents(spark).withColumns({c: F.lit(c) for c in names})
    plain = Counter((r.doc_id, r.mix) for r in mix(documents(spark)).collect())
    assert Counter((r.doc_id, r.mix) for r in mix(docs).collect()) == plain
    out = mixed(docs)
    assert out.columns == [c for c in docs.columns if c not in ("mix", "copies")] + ["copies"]
    assert {(r["set"], r.place, r.size, r.row) for r in out.collect()} == {("set", "place", "size", "row")}
    assert keep_good(docs).columns == docs.columns and judge(docs).count() == docs.count()


def test_mix_of_odd_and_of_no_rows(spark):
    assert mix(documents(spark)).count() == len(odd_texts())
    assert mix(documents(spark, [])).count() == mixed(documents(spark, [])).count() == 0
