import os
import sys

from corpus import documents, odd_texts, words

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def store(spark, scratch, texts):
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, words(77, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage_takes_effect(spark, scratch):
    prose = lambda i: ".\n".join(words(50 * i + j, 12).capitalize() for j in range(8)) + "."
    passage = words(99, 60)
    texts = [(i, prose(i)) for i in range(40)]
    texts += [(100, prose(1)), (101, prose(201) + " " + passage), (102, prose(202) + " " + passage),
              (103, prose(203) + " " + words(77, 30)), (104, "### " * 50)]
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, store(spark, scratch, [*texts, *odd_texts()[:4]])).collect()}
    assert out.keys() <= {*range(40), 101, 102}
    assert len(out) > 30 and all(passage not in r.text for r in out.values())


def test_texts_that_lose_their_words_go(spark, scratch):
    passages = [words(300 + i, 60) for i in range(3)]
    texts = [(i, f"{passages[i % 3]} {words(400 + i, i)}") for i in range(15)] + [(20, words(500, 9)), (21, None), (22, "")]
    out = corpus_pipeline.repeated_passages(spark, documents(spark, texts), scratch)
    # What is left of a cut text must be long enough; texts that lost nothing stay as they were.
    assert {r.doc_id: r.text for r in out.collect()} == {i: words(400 + i, i) for i in range(10, 15)} | {20: words(500, 9), 21: None, 22: ""}


def test_stages_keep_columns_and_take_odd_and_empty_tables(spark, scratch):
    folder = store(spark, scratch, odd_texts())
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns + ["copies"] * (i == 4)
        assert stage(spark, docs.limit(0), folder).count() == 0
        out.count()
