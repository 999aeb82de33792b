"""Phrases against plain counting of every gram."""

import random
import re
from collections import Counter, defaultdict

from corpus import documents

from fleetcycles.llm.phrases import collocations


def by_hand(rows, least, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(" ".join(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if a >= least and " " in p}
        found = []
        for p, a in phrases.items():
            if any(f" {p} " in f" {q} " and p != q and 100 * b >= 80 * a for q, b in phrases.items()):
                continue
            words = p.split(" ")
            parts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
            found.append((-score, -a, p.encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def texts():
    draw = random.Random(5)
    words = ["red", "Ship", "ÄRGER", "é", "of", "the", "sea", "x y", "1"]
    rows = [(" ".join(draw.choices(words, [9, 3, 1, 2, 9, 9, 3, 1, 1], k=draw.randint(0, 60))), draw.choice(["en", None, "de"]))
            for _ in range(150)]
    rows = [(re.sub(" of", lambda _: draw.choice([" of", "  of", "\tof", ", of", "\nof", "\x0bof"]), t), lang) for t, lang in rows]
    fixed = "Once upon a time there was a king"
    return rows + [(f"{fixed}. {draw.choice(words)} {fixed}", "en") for _ in range(10)] + [
        (None, "en"), ("", None), (" .,;\n", "fr"), ("a " * 5000, "de"), ("b " * 200 + "b", "und")]


def test_matches_plain_counting(spark):
    rows = texts()
    table = spark.createDataFrame([(t, lang, "p", 1) for t, lang in rows], "text string, lang string, phrase string, f int")
    for least, top in ((5, 2000), (8, 3)):
        got = collocations(table, least=least, top=top).collect()
        assert sorted(tuple(r)[:8] for r in got) == by_hand(rows, least, top)


def test_fixed_wording_is_one_path(spark):
    rows = [("we shall overcome one day soon", "en")] * 6 + [("one day in may", "en")] * 6
    table = spark.createDataFrame(rows, "text string, lang string")
    got = {r["phrase"]: r["path_words"] for r in collocations(table, least=5).collect()}
    # 'one day' goes on in two ways, so the wording before it is fixed only up to the last whole gram.
    assert got["we shall overcome one"] == 6 and got["one day in may"] == 4


def test_no_texts(spark):
    assert collocations(documents(spark, [])).collect() == []
    assert collocations(documents(spark, [(1, None), (2, "a few words")])).collect() == []
