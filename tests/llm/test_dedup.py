from collections import Counter

import numpy as np
import pytest
from corpus import documents, odd_texts, words
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetcycles.llm.decontamination import without_contaminated
from fleetcycles.llm.simhash_dedup import cell_links, cells_of, keep_one, links, near_duplicates
from fleetcycles.llm.substring_dedup import remove_repeats
from fleetcycles.llm.suffix_repeats import repeated_passages
from fleetcycles.llm.words import window_hashes


def covered(texts, width):
    """Per text, which words lie in a window that starts more than once in the corpus."""
    split = [(t or "").split() for _, t in texts]
    seen = Counter(tuple(w[i:i + width]) for w in split for i in range(len(w) - width + 1))
    out = []
    for w in split:
        gone = [False] * len(w)
        for i in range(len(w) - width + 1):
            if seen[tuple(w[i:i + width])] > 1:
                gone[i:i + width] = [True] * width
        out.append((w, gone))
    return out


@pytest.mark.parametrize("width", [3, 35, 80])
def test_repeated_words_go_as_in_brute_force(spark, width):
    texts = odd_texts()
    got = remove_repeats(documents(spark, texts), width)
    assert got.columns == [*documents(spark, []).columns, "n_words", "n_removed"]
    expected = Counter((i, None if t is None else " ".join(x for x, g in zip(w, gone) if not g), len(w), sum(gone), "h")
                       for (i, t), (w, gone) in zip(texts, covered(texts, width)))
    assert Counter((r.doc_id, None if r.text is None else " ".join(r.text.split()), r.n_words, r.n_removed, r["hash"])
                   for r in got.collect()) == expected


def test_kept_text_keeps_its_white_space(spark):
    passage = words(1, 40)
    docs = documents(spark, [(1, f" a\n\nb  {passage}\nc"), (2, f"{passage}"), (3, " x\ty ")])
    assert {r.doc_id: r.text for r in remove_repeats(docs).collect()} == {1: " a\n\nb  c", 2: "", 3: " x\ty "}


def test_passages_cover_what_repeats(spark):
    texts = [(i, t) for i, t in enumerate(t for _, t in odd_texts())]
    found = [set() for _ in texts]
    for r in repeated_passages(documents(spark, texts)).collect():
        found[r.doc_id].update(range(r.start, r.stop))
    assert found == [{i for i, g in enumerate(gone) if g} for _, gone in covered(texts, 50)]


def test_passages_of_different_documents_stay_apart(spark):
    one, two = words(1, 60), words(2, 60)
    texts = [(1, f"{one} {two}"), (2, f"{one} {words(3, 20)}"), (3, f"{words(4, 20)} {two}"), *((i, words(5, 300)) for i in (4, 5, 6)),
             (7, f"{words(6, 70)} {words(7, 70)}"), (8, f"{words(7, 70)} {words(6, 70)}")]
    got = {(r.doc_id, r.start, r.stop, r.other_doc_id) for r in repeated_passages(documents(spark, texts)).collect()}
    assert {r for r in got if r[0] < 4} == {(1, 0, 60, 2), (1, 60, 120, 3), (2, 0, 60, 1), (3, 20, 80, 1)}
    assert {r[:3] for r in got if 3 < r[0] < 7} == {(i, 0, 300) for i in (4, 5, 6)}
    assert {r for r in got if r[0] > 6} == {(7, 0, 70, 8), (7, 70, 140, 8), (8, 0, 70, 7), (8, 70, 140, 7)} and len(got) == 11


def test_named_documents_hold_the_whole_passage(spark):
    texts = [(i, t) for i, t in enumerate(t for _, t in odd_texts())] + [(100 + i, t) for i, t in crowded_texts()]
    held = {i: (t or "").split() for i, t in texts}
    for r in repeated_passages(documents(spark, texts)).where("other_doc_id IS NOT NULL").collect():
        size = r.stop - r.start
        assert held[r.doc_id][r.start:r.stop] == held[r.other_doc_id][r.other_start:r.other_start + size] and size >= 50


def crowded_texts():
    """A passage that many texts go on from alike, hiding two texts that share more of what comes before it."""
    common, lead = words(1, 45), words(2, 6)
    alike = [f"{words(100 + i, 30)} {common} {words(3, 40)}" for i in range(12)]
    after = words(3, 40).split()
    pair = [f"{words(300 + i, 9)} {lead} {common} {' '.join(after[:k])} {words(400 + i, 40)}" for i, k in enumerate((0, 39))]
    apart = [f"{words(500 + i, 30)} {common} {words(600 + i, 40)}" for i in range(60)]
    return list(enumerate([*alike, *pair, *apart]))


def test_a_match_is_found_behind_many_others(spark):
    texts = crowded_texts()
    found = [set() for _ in texts]
    for r in repeated_passages(documents(spark, texts)).collect():
        found[r.doc_id].update(range(r.start, r.stop))
    assert found == [{i for i, g in enumerate(gone) if g} for _, gone in covered(texts, 50)]


def test_crowded_routes_lose_no_repeat(spark):
    texts = crowded_texts()
    got = {r.doc_id: r.n_removed for r in remove_repeats(documents(spark, texts)).collect()}
    assert got == {i: sum(gone) for (i, _), (_, gone) in zip(texts, covered(texts, 35))}


def test_nothing_repeats_in_an_empty_table(spark):
    empty = documents(spark, [])
    assert remove_repeats(empty).count() == repeated_passages(empty).count() == near_duplicates(empty).count() == 0
    assert keep_one(empty).count() == 0


def simhash(text):
    split = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    grams = [" ".join(split[i:i + 4]) for i in range(max(1, len(split) - 3))] if split else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits=4):
    """Group number of each fingerprint, from all pairs."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_as_in_brute_force(spark):
    texts = odd_texts()
    prints = [simhash(t) for _, t in texts]
    group = components(prints)
    least = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    got = Counter((r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(documents(spark, texts)).collect())
    assert got == Counter((i, f"{p:016x}", least[g]) for (i, _), p, g in zip(texts, prints, group))
    kept = keep_one(documents(spark, texts))
    assert kept.columns == documents(spark, []).columns
    assert kept.count() == len(set(group))


def test_groups_with_null_or_reused_ids_keep_one_document_each(spark):
    texts = [(i, words(seed, 60)) for i, seed in ((None, 1), (None, 2), (None, 2), (None, 3), (5, 4), (5, 5), (6, 5))]
    assert Counter(r.text for r in keep_one(documents(spark, texts)).collect()) == Counter({t for _, t in texts})


@pytest.mark.parametrize("block", [4096, 50])
def test_links_connect_all_close_fingerprints(spark, block):
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 63, 30, dtype=np.uint64)
    near = [c ^ np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, k, dtype=np.uint64)) for c in centres for k in (1, 2, 3, 4) * 5]
    prints = np.unique([*centres, *near]).tolist()
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    found = links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), block=block).collect()
    at = {p: i for i, p in enumerate(signed)}
    group = list(range(len(prints)))
    for r in found:
        old, new = group[at[r.a]], group[at[r.b]]
        group = [new if g == old else g for g in group]
    pairs = lambda g: {(i, g.index(x)) for i, x in enumerate(g)}
    assert pairs(group) == pairs(components(prints))


def test_columns_named_like_internal_ones_stay(spark):
    docs = documents(spark).withColumns({c: F.lit(c) for c in ("_row_key", "_key", "_rest", "key", "row_key", "runs", "fingerprint")})
    benchmark = spark.createDataFrame([(1, words(4, 50))], "item_id long, text string")
    for out in (keep_one(docs), without_contaminated(docs, benchmark), remove_repeats(docs).drop("n_words", "n_removed")):
        assert out.columns == docs.columns
        assert {(r._row_key, r._key, r._rest, r.runs) for r in out.collect()} == {("_row_key", "_key", "_rest", "runs")}


def test_fingerprints_four_bits_apart_share_a_cell():
    draw = np.random.default_rng(5)
    a = draw.integers(0, 1 << 63, 2000, dtype=np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << draw.integers(0, 64, len(a), dtype=np.uint64)
    shared = np.logical_or.reduce([x == y for x, y in zip(cells_of(a, 4), cells_of(b, 4))])
    assert shared.all()


def test_a_cell_answers_with_fewer_links_than_pairs():
    prints = np.arange(16, dtype=np.uint64)
    a, b = cell_links(np.zeros(16, np.int64), prints, 4)
    assert len(a) == len(b) == 15


@pytest.mark.parametrize("width", [1, 2, 5, 35])
def test_window_hashes_tell_windows_apart(width):
    values = np.array([3, 1, 4, 1, 5, 9, 2, 6] * 10, np.uint64)
    got = window_hashes(values, width)[:len(values) - width + 1]
    windows = [tuple(values[i:i + width]) for i in range(len(got))]
    assert len(set(windows)) == len(set(got.tolist())) == len(set(zip(windows, got.tolist())))
