import os
import random
import time
from collections import Counter

import pytest
from corpus import documents, odd_texts, words
from pyspark.sql import functions as F

from fleetcycles.llm.decontamination import contaminated, without_contaminated
from fleetcycles.llm.licences import TEMPLATES, licence_matches
from fleetcycles.llm.main_text import extract, main_text, minimum_cut
from fleetcycles.llm.token_counts import bytes_within, token_prefixes, total_tokens
from fleetcycles.llm.url_trust import url_verdicts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
QUESTION = ("Tom has 12 apples and gives 5 of them to Mary, who walks 3 km home. How many apples does Tom still have "
            "after he has bought 12 more at the market?")


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_questions_are_found_with_other_values(spark):
    other = QUESTION.replace("Tom", "Ann").replace("Mary", "Ben").replace("12", "90").replace("3 km", "8 miles")
    mixed_up = QUESTION.replace("12 apples", "90 apples").replace("12 more", "17 more").replace("Tom still", "Eve still")
    docs = documents(spark, [*odd_texts(), (50, f"{words(8, 30)} {QUESTION} {words(9, 30)}"), (51, other), (52, mixed_up),
                             (53, " ".join(QUESTION.split()[:10])), (54, "1 2 3 4 5 6 7 8 9 10 11 12 " * 9)])
    items = benchmark(spark, [QUESTION, None, "", "too short", "1 2 3 4 5 6 7 8 9 10 11 12 13"])
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(50, 0), (51, 0)}
    left = without_contaminated(docs, items)
    assert left.columns == docs.columns and left.count() == docs.count() - 2
    assert contaminated(docs.limit(0), items).count() == contaminated(docs, items.limit(0)).count() == 0


def test_questions_are_found_with_words_added_and_values_of_other_lengths(spark):
    question = ("Tom can paint a wall in 1 hour and a fence in 3 hours if he works alone. "
                "How many walls does Tom paint while Mary walks 5 km to town?")
    others = [question.replace("Tom", "Ann Smith").replace("5 km", "7km"), question.replace("alone", "alone and slowly"),
              question.replace("1 hour", "2 hours").replace("3 hours", "5 hours"), question.replace("1 hour", "4 hours").replace("3", "4")]
    found = contaminated(documents(spark, list(enumerate(others))), benchmark(spark, [question])).collect()
    assert {r.doc_id for r in found} == {0, 1, 2, 3}


def test_questions_are_found_in_any_case_and_with_one_value_changed(spark):
    copies = [QUESTION.lower(), QUESTION.upper(), QUESTION.title(), QUESTION.replace("12 more", "13 more"),
              QUESTION.lower().replace("bought", "been given")]
    clean = [words(3, 60), " ".join(reversed(QUESTION.split())), QUESTION.lower()[:60]]
    docs = documents(spark, list(enumerate(f"{words(20 + i, 30)} {t} {words(40 + i, 30)}" for i, t in enumerate(copies + clean))))
    assert {r.doc_id for r in contaminated(docs, benchmark(spark, [QUESTION])).collect()} == set(range(len(copies)))


def test_short_items_and_other_scripts_are_found_word_for_word(spark):
    items = ["What is the capital of France?", "1 2 3 4 5 6 7 8 9 10 11 12 13", "法国的首都是哪里？", "Paris Rome Bonn", "?!"]
    texts = [f"{words(1, 20)} what is the capital of France? {words(2, 20)}", f"7 {items[1]} 5", f"请问：{items[2]}谢谢。", "(Paris, Rome, Bonn)",
             "What is the capital of Spain?", "1 2 3 4 5 6 7 8 9 10 11 12", "法国的首都在哪里？", "Paris Bonn Rome"]
    found = contaminated(documents(spark, [*enumerate(texts), (9, None)]), benchmark(spark, items)).collect()
    assert Counter((r.doc_id, r.item_id, r.share) for r in found) == Counter((i, i, 1.0) for i in range(4))


def test_licences_by_unit(spark):
    full = max((t for n, t in TEMPLATES if n == "MIT"), key=len)
    docs = documents(spark, [*odd_texts(), (60, f"{words(1, 50)}\nreleased under the MIT license\n{words(2, 9)}"),
                             (61, f"{words(3, 40)}\n\n{full}\n\n{words(4, 40)}"), (62, full + " " + full.upper()),
                             (63, "The licence of the driver was under the seat."), (64, "Licensed under\nCC BY-NC 4.0")])
    got = {(r.doc_id, r.licence, r.unit) for r in licence_matches(docs).collect()}
    assert got == {(60, "MIT", "line"), (61, "MIT", "paragraph"), (62, "MIT", "paragraph"), (64, "CC-BY-NC-4.0", "paragraph")}
    assert licence_matches(docs.limit(0)).count() == 0


def test_licences_are_told_apart(spark):
    header = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
              "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    by = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."
    texts = {"GPL-2.0-or-later": header.format("program", "General", 2), "LGPL-2.1-or-later": header.format("library", "Lesser General", "2.1"),
             "AGPL-3.0-or-later": header.format("program", "Affero General", 3), "CC-BY-SA-4.0": by.format("ShareAlike"),
             "CC-BY-NC-4.0": by.format("NonCommercial"), "MPL-2.0": "Licensed under the Mozilla Public License 2.0",
             "MIT": f"{words(1, 12)}. Released under the MIT License."}
    docs = documents(spark, [*enumerate(texts.values()), *((10 + i, f"{words(2, 30)} {t} {words(3, 30)}") for i, t in enumerate(texts.values()))])
    found = Counter((r.doc_id, r.licence) for r in licence_matches(docs).collect())
    assert found == Counter((k + i, name) for k in (0, 10) for i, name in enumerate(texts))


def test_other_wordings_of_licences(spark):
    texts = [("License: MIT", {"MIT"}), ("This project is licensed under the terms of the MIT license.", {"MIT"}),
             ("Apache License\nVersion 2.0, January 2004", {"Apache-2.0"}), ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", {"GPL-3.0"}),
             ("GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999", {"LGPL-2.1"}),
             ("// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x;", {"MIT", "Apache-2.0"}),
             ("Not licensed under a Creative Commons Attribution 4.0 International License.", set()),
             ("It is no longer released under the MIT License. It is released under the Mozilla Public License 2.0.", {"MPL-2.0"}),
             ("This is not released under the MIT License but released under the ISC License.", {"ISC"}),
             ("They got a license MIT had asked for.", set()), ("not licensed under " * 20_000, set())]
    found = {i: set() for i in range(len(texts))}
    for r in licence_matches(documents(spark, [(i, t) for i, (t, _) in enumerate(texts)])).collect():
        found[r.doc_id].add(r.licence)
    assert found == {i: names for i, (_, names) in enumerate(texts)}


def test_lines_match_as_in_brute_force(spark):
    draw = random.Random(3)
    templates = [(f"L{i}", words(i, draw.choice([4, 9, 30, 120]))) for i in range(12)]
    templates += [("near", " ".join(templates[0][1].split()[:-1] + ["other"])), ("long", f"{templates[1][1]} {words(50, 60)}")]
    texts = []
    for i in range(300):
        split = draw.choice(templates)[1].split()
        for _ in range(draw.randint(0, len(split) // 6 + 1)):
            split.pop(draw.randrange(len(split)))
            split.insert(draw.randrange(len(split) + 1), draw.choice("abc"))
        texts.append((i, " ".join(split)))
    grams = lambda t: set(zip(t.split(), t.split()[1:]))
    dice = lambda a, b: 2 * len(grams(a) & grams(b)) / (len(grams(a)) + len(grams(b)))
    want = {i: best for i, t in texts if (best := max((dice(t, u), name) for name, u in templates))[0] >= 0.8}
    got = {r.doc_id: (r.dice, r.licence) for r in licence_matches(documents(spark, texts), templates).where("unit = 'line'").collect()}
    assert got == want and 30 < len(want) < 300


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a vocabulary file")
def test_prefix_counts_equal_encoding_each_prefix(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    count = lambda t: len(tokenizer.encode(t, add_special_tokens=False))
    texts = [*odd_texts()[:4], (70, " It's 3.5 kg, isn't it?\n\n<|endoftext|>Ünïcode\u00a0é e\u0301 ΑΣ 你好 🙂🙂 end "), (71, "x" * 5000)]
    got = token_prefixes(documents(spark, texts), TOKENIZER).withColumn("n", total_tokens()).withColumn("fit", bytes_within(6)).collect()
    for r, (i, t) in zip(sorted(got, key=lambda r: r.doc_id), sorted(texts), strict=True):
        raw = (t or "").encode()
        assert (r.doc_id, r.n_bytes, r.n) == (i, len(raw), count(t or ""))
        assert r.prefix_tokens == [count(raw[:end].decode()) for end in r.prefix_bytes]
        assert r.fit == max((e for e, n in zip(r.prefix_bytes, r.prefix_tokens) if n <= 6), default=0)
    assert token_prefixes(documents(spark, []), TOKENIZER).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for you and all others.</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>
 line<br>goes on.<p>Short.<p>Caf&eacute; &#8212; the last one.</article>
<aside><p>Other stories that you may want to read today, every day.</p></aside>
<section id="comments"><article><p>I do not agree with any of this, sorry to say so.</p></article></section>
<form><label>Name</label></form><footer>&copy; Site</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    expected = "A & B\n\nFirst bold line goes on.\n\nShort.\n\nCafé — the last one."
    cut = PAGE[:PAGE.index("Short.") + 6] + "<p cla"
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "u", ""), (None, "u", "<nav>x</nav>"), (4, "u", cut)]
    out = extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in out] == [expected, expected, "", "", "", expected[:expected.index("\n\nCaf")]]
    assert all(r.n_chars == len(r.text) for r in out)


def test_pages_without_semantic_elements():
    prose = "This is a sentence of some length that tells the reader a little about the world, as texts do."
    html = "<div><a href=/1>One</a></div><div><a href=/2>Two</a></div>" + f"<div><p>{prose}</p><p>Yes.</p><p>{prose}</p></div>"
    assert main_text(html) == f"{prose}\n\nYes.\n\n{prose}"


@pytest.mark.parametrize("start, end", [
    ('<form id="aspnetForm">', "</form>"), ('<div class="site has-sidebar">', "</div>"), ('<div class="no-sidebar">', "</div>"),
    ('<div class="page comments-open">', "</div>")])
def test_a_wrapper_around_the_page_does_not_hide_it(start, end):
    prose = "This is a sentence of some length that tells the reader a little about the world, as texts do."
    side = '<div class="sidebar"><p>Read more stories of this kind every day.</p></div>'
    plain = f"<body>{start}<h1>A title of the page.</h1><div><p>{prose}</p><p>{prose}</p></div>{side}{end}</body>"
    assert main_text(plain).endswith(f"{prose}\n\n{prose}")
    article = f'<article><header class="entry-header"><h1>Title</h1></header><p>{prose}</p><p>{prose}</p></article>'
    assert main_text(f"<body>{start}{article}{side}{end}</body>") == f"Title\n\n{prose}\n\n{prose}"


def test_an_article_counts_in_a_small_wrapper_and_long_comments_do_not():
    prose = "This is a sentence of some length that tells the reader a little about the world, as texts do."
    comments = f'<div id="comments">{"<article><p>I do not agree with any of this, sorry to say so.</p></article>" * 9}</div>'
    assert main_text(f'<div class="with-sidebar"><article><p>{prose}</p></article></div>{comments}') == prose


@pytest.mark.parametrize("part, end", [("<p>some plain words and more</p><p><a>a link of words</a></p>", ""), ("<div>x", "</div>"),
                                       ("<b ", ""), ("<b ", ">"), ("<a b='", ""), ("<!-- x ", ""), ("<form><i2>", "</form></i3>")])
def test_broken_and_long_pages_take_time_in_proportion(part, end):
    """Pages made up for the test: very many blocks, and tags and comments that never end."""
    def seconds(count):
        start = time.process_time()
        main_text("<article><p>A sentence to begin with.</p>" + part * count + end * count)
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 12 * max(0.05, min(seconds(8_000), seconds(8_000)))


def test_minimum_cut_is_the_cheapest_labelling():
    lean, edges = [3.0, -1.0, 0.5, -2.0, 1.0], [(0, 1, 1.5), (1, 2, 1.0), (2, 3, 0.5), (3, 4, 0.7), (0, 4, 0.4)]

    def cost(labels):
        return (sum(abs(x) for x, y in zip(lean, labels) if (x > 0) != y)
                + sum(w for a, b, w in edges if labels[a] != labels[b]))
    best = min(cost([bool(k >> i & 1) for i in range(5)]) for k in range(32))
    assert cost(minimum_cut(lean, edges)) == pytest.approx(best)


def page(i, url, *links):
    return (i, url, "".join(f'<a href="{x}">x</a>' for x in links))


def test_rules_and_link_trust(spark):
    rows = [page(1, "http://Good.COM/x?q"), page(2, "http://a.org/", "https://spam.net/fr/1", "/local"), page(3, "https://spam.net/fr/2"),
            page(4, "x://www.example.com/en/1"), page(5, "x://m.example.com/en/1"), page(6, None), page(7, "no scheme"),
            page(8, "http://good.com/", "//b.org/x", "http://b.org/y"), page(9, "https://b.org#top", "http://spam.net/"),
            page(10, "http://c.org/a/b"), page(10, "http://c.org/a/b"), (11, "http://xcom/en/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    got = url_verdicts(pages).collect()
    assert Counter((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got) == Counter([
        (1, "good.com", "/x", "com/", "allow"), (2, "a.org", "/", None, "block"), (3, "spam.net", "/fr/2", "net/fr/", "block"),
        (4, "www.example.com", "/en/1", "www.example.com/en/", "allow"), (5, "m.example.com", "/en/1", "example.com/en/", "block"),
        (6, "", "", None, "allow"), (7, "", "", None, "allow"), (8, "good.com", "/", "com/", "allow"),
        (9, "b.org", "", None, "allow"), (10, "c.org", "/a/b", None, "allow"), (10, "c.org", "/a/b", None, "allow"),
        (11, "xcom", "/en/", None, "allow")])
    assert url_verdicts(pages.limit(0)).count() == 0


def plain_rank(links, seeds, damping):
    """Personalised PageRank of a small graph by plain iteration; links maps (source, target) to a count."""
    score = {}
    for _ in range(200):
        new = {h: (1 - damping) * m for h, m in seeds.items()}
        for (a, b), n in links.items():
            total = sum(m for (c, _), m in links.items() if c == a)
            new[b] = new.get(b, 0) + damping * score.get(a, 0) * n / total
        score = new
    return score


def test_trust_equals_plain_iteration(spark):
    draw = random.Random(12)
    hosts = [*(f"t{i}.com" for i in range(5)), *(f"b{i}.net" for i in range(5)), *(f"h{i}.org" for i in range(15))]
    rows, links, own = [], Counter(), {}
    for host in hosts:
        paths = ["/es/x" if i < draw.randint(0, 4) else "/y" for i in range(4)]
        own[host] = (host.endswith("com"), host.endswith("net") * paths.count("/es/x") / 4)
        for path in paths:
            found = set(draw.sample(hosts, 3)) - {host}
            links.update((host, other) for other in found)
            rows.append(page(len(rows), f"http://{host}{path}", *(f"http://{other}/" for other in found)))
    trust = plain_rank(links, {h: t for h, (t, _) in own.items()}, 0.5)
    distrust = plain_rank({(b, a): n for (a, b), n in links.items()}, {h: b for h, (_, b) in own.items()}, 0.5)
    got = url_verdicts(spark.createDataFrame(rows, "page_id long, url string, html string"), damping=0.5, tolerance=1e-7).collect()
    assert len(got) == len(rows)
    for r in got:
        assert abs(r.trust - trust.get(r.host, 0)) < 1e-6 and abs(r.distrust - distrust.get(r.host, 0)) < 1e-6


def test_one_bad_link_does_not_outweigh_many_good_ones(spark):
    rows = [page(i, f"http://t{i}.com/", "http://liked.org/") for i in range(200)]
    rows += [page(300, "http://liked.org/", "http://bad.net/"), page(301, "http://bad.net/es/1"), page(302, "http://farm.org/", "http://bad.net/"),
             *(page(310 + i, f"http://mixed.net/{p}") for i, p in enumerate(("es/1", "a", "b", "c"))), page(320, "http://fan.org/", "http://mixed.net/")]
    got = {r.page_id: (r.verdict, r.distrust) for r in url_verdicts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[300][0] == "allow" and got[302][0] == "block"
    assert [got[310 + i][0] for i in range(4)] == ["block", "allow", "allow", "allow"]
    # A host with one blocked page in four speaks against those that link there by that share.
    assert abs(got[320][1] - 0.15 * 0.85 / 4) < 1e-9 and got[320][0] == "block"
