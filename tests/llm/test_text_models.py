"""Classifiers, fingerprints, licence notices and page text on small made-up inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gridcast.llm import html_text, imatch, licenses, quality, toxicity


def test_quality_rules_separate_junk_and_score_odd_rows(spark, docs, rows):
    rng = random.Random(1)
    good = [(" ".join("".join(rng.choices("aeilnrst", k=rng.randint(2, 8))) for _ in range(40)) + ".", 1) for _ in range(150)]
    junk = [(t.replace(" ", " ### "), 0) for t, _ in good[:80]]
    train = spark.createDataFrame(good[20:] + junk[20:], "text string, label int")
    model = quality.fit_rules(quality.with_statistics(train, "label"), trees=5)
    assert model.rules
    test = spark.createDataFrame([(i, *r) for i, r in enumerate(good[:20] + junk[:20])], "doc_id long, text string, label int")
    marks = quality.score_quality(test, model).join(test, "doc_id")
    assert marks.where("predicted = label").count() >= 38
    assert quality.keep_good(test, model).columns == test.columns
    scored = quality.score_quality(docs, model)
    assert scored.count() == len(rows) and scored.where("score is null or score not between 0 and 1").count() == 0


def test_quality_without_labels(spark, docs):
    none = spark.createDataFrame([], "text string, label int")
    model = quality.fit_rules(quality.with_statistics(none, "label"))
    assert quality.score_quality(docs, model).where("score <> 0.5").count() == 0


def test_swap_penalty_frees_group_mentions(spark, docs, rows):
    """Made-up sentences in which one group is mostly named beside insults."""
    rng = random.Random(2)
    fill = ["table", "window", "garden", "river", "music", "paper"]

    def text(*extra):
        words = rng.choices(fill, k=8) + list(extra)
        rng.shuffle(words)
        return " ".join(words)

    data = [(text("women", "grumblehead"), 1) for _ in range(60)] + [(text("grumblehead"), 1) for _ in range(20)]
    data += [(text("men"), 0) for _ in range(60)] + [(text(), 0) for _ in range(100)] + [(text("women"), 0) for _ in range(6)]
    train = spark.createDataFrame(data, "text string, label int")
    steady, free = toxicity.fit(train, steadiness=20.0), toxicity.fit(train, steadiness=0.0)
    gap = [abs(m.score("the women met by the river") - m.score("the men met by the river")) for m in (steady, free)]
    assert gap[0] < 0.5 * gap[1]
    assert steady.score("you grumblehead") > 0.7 > steady.score("the women met")
    assert toxicity.score_toxicity(docs, steady).where("score is not null").count() == len(rows)
    assert toxicity.fit(train.limit(0)).score(None) == pytest.approx(0.5)


def test_subset_hashes_ignore_order_and_tell_likeness(spark):
    rng = random.Random(4)
    a = rng.sample(range(10**6), 200)
    near, far = a[:160] + rng.sample(range(10**6), 40), rng.sample(range(10**6), 200)
    table = spark.createDataFrame([(a, a[::-1], near, far, [])], "a array<int>, b array<int>, c array<int>, d array<int>, e array<int>")
    marks = table.select(*[imatch.subset_hashes(F.col(c)).alias(c) for c in "abcde"])
    same, close, apart, none = marks.select(*[imatch.likeness(F.col("a"), F.col(c)) for c in "bcde"]).first()
    assert same == 1 and 1 > close > 0.1 > apart and none == 0


def marks(spark, texts, known):
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = imatch.fingerprints(table, ["id"], ["text"], known)
    return {r["id"]: r["text"] for r in found.collect()}


def alike(a, b):
    return sum(x == y != 0 for x, y in zip(a, b)) / max(1, sum(bool(x or y) for x, y in zip(a, b)))


def test_likeness_fades_as_lexicon_terms_run_out(spark):
    """Texts that share 49 of 50 terms are alike, however many of these the lexicon has."""
    words = [f"w{i}" for i in range(50)]
    for size in (0, 1, 4, 5, 6, 31, 32, 33, 50):
        known = spark.createDataFrame([(w,) for w in words[:size]], "w string").select(
            F.xxhash64("w").alias("term"), F.hash(F.xxhash64("w")).alias("id"))
        found = marks(spark, [" ".join(words)] + [" ".join(words[:i] + ["new"] + words[i + 1:]) for i in (0, 3, 31, 49)], known)
        assert min(alike(found[0], found[i]) for i in range(1, 5)) > 0.4


def test_texts_outside_the_lexicon_are_told_apart(spark, docs, rows):
    """Made-up texts without a word in common; those without any word share the fingerprint of zeros."""
    none = imatch.lexicon(docs.limit(0))
    found = marks(spark, [" ".join(f"rare{k}x{i}" for i in range(40)) for k in range(2)] + ["one", None, "--"], none)
    assert alike(found[0], found[1]) < 0.1 and any(found[2]) and found[3] == found[4] and not any(found[3])
    numbered = docs.withColumn("key", F.monotonically_increasing_id())
    assert imatch.fingerprints(numbered, ["key"], ["text"], imatch.lexicon(docs)).count() == len(rows)


def test_copies_count_once_in_the_lexicon(spark):
    rows = [("copied text",)] * 200 + [(f"copied {i}",) for i in range(5)] + [(f"other {i}",) for i in range(200)]
    terms = spark.createDataFrame(rows, "text string")
    found = {r["term"] for r in imatch.lexicon(terms).collect()}
    assert spark.range(1).select(F.xxhash64(F.lit("copied"))).first()[0] in found


def test_license_notices(spark, docs, no_docs):
    filler = "some words that say nothing about it at all " * 30
    texts = [filler + "Released under the MIT License." + filler, "licensed under the\napache license version 2 0",
             filler, None, "", licenses.NOTICES[3][1].replace("free of charge", "at no cost"),
             "Released under the MIT License. Licensed under CC BY-NC 4.0."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["license"]): r["first_word"] for r in licenses.license_notices(table).collect()}
    assert found == {(0, "MIT"): 270, (1, "Apache-2.0"): 0, (5, "MIT"): 7, (6, "MIT"): 0, (6, "CC-BY-NC-4.0"): 5}
    assert licenses.license_notices(no_docs).count() == 0 == licenses.license_notices(docs).count()


def test_relatives_of_a_license_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
           "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
           "any later version. ")
    cc = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."
    texts = {gnu.format("General", 2): {"GPL-2.0"}, gnu.format("General", 3): {"GPL-3.0"},
             gnu.format("Lesser General", 3): {"LGPL-3.0"}, gnu.format("Affero General", 3): {"AGPL-3.0"},
             gnu.format("General", 2) + gnu.format("General", 3): {"GPL-2.0", "GPL-3.0"},
             cc.format("NonCommercial"): {"CC-BY-NC-4.0"}, cc.format("NonCommercial-NoDerivatives"): {"CC-BY-NC-ND-4.0"},
             "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
             "granted, provided that the above copyright notice and this permission notice appear in all copies.": {"ISC"}}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: set() for i in range(len(texts))}
    for row in licenses.license_notices(table).collect():
        found[row["doc_id"]].add(row["license"])
    assert list(found.values()) == list(texts.values())


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="wrap"><div class="side-bar sidebar"><p>Also read this long list of other things on the site</p></div>
<div class="post post-{n}"><h1>Head &amp; line</h1><p>First <b>part<br>of  it</b><p>Second &lt;part&gt;
<form><button>Send</button></form></div><div id="comments"><p>{noise}</p></div></div><footer>&copy; us</footer>"""


def test_page_text(spark):
    """The comment is longer than the article, and the numbered class differs from page to page."""
    pages = [(i, "https://a.example/x", PAGE.format(n=i, noise="I disagree. " * 50)) for i in range(4)]
    pages += [(10, None, None), (11, "https://a.example/y", ""), (12, "no url", "<nav>x</nav>"), (13, "https://b.example", "plain & simple")]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    article = "Head & line\nFirst part of it\nSecond <part>"
    assert found == {0: article, 1: article, 2: article, 3: article, 10: "", 11: "", 12: "", 13: "plain & simple"}


@pytest.mark.parametrize("page", [
    "<article><h1>Head</h1><p>Lead</p><div class='entry-content'><p>{long}</p></div></article><div>Other</div>",
    "<article><header class='entry-header'><h1>Head</h1><p>by me</p></header><div><p>Lead</p></div><div class='b'>{long}</div></article>",
    "<main><h1>Head</h1><article><p>Lead</p><div class='text'>{long}</div></article></main><div>Other</div>",
    "<div class='page'><div class='post-header'><h1>Head</h1></div><div class='lead'>Lead</div><div class='text'>{long}</div></div>"
    "<div class='more'><a href='/a'>Another article</a></div>"])
def test_article_keeps_headline_and_lead(page):
    long = "A sentence of the article. " * 40
    html = f"<html><body>{page.format(long=long)}</body></html>"
    path = html_text.article_path(html_text.blocks_of(html))
    for host_paths in (None, [path]):
        assert html_text.main_text(html, host_paths) == f"Head\nLead\n{long.strip()}"


@pytest.mark.parametrize("page", [
    "<form id='aspnetForm'><div class='sidebar'>Also read this</div><div>{article}</div><div class='comments'>{noise}</div></form>",
    "<div class='content with-sidebar'>{article}</div><div class='sidebar'>Also read this</div><div class='comments'>{noise}</div>",
    "<div class='no-sidebar'><div class='page-widget'>{article}</div></div><div>(c) us <a href='/'>and all our friends</a></div>",
    "<p>A long line about this site and those who write it. <a href='/'>{noise}</a></p><div class='page-widget'><main>{article}</main></div>"])
def test_layout_named_like_furniture_keeps_its_article(page):
    long = "A sentence of the article. " * 40
    html = page.format(article=f"<h1>Head</h1><p>{long}</p>", noise="I disagree. " * 120)
    assert html_text.main_text(f"<html><body>{html}</body></html>", None) == f"Head\n{long.strip()}"


def test_sections_named_after_their_topic_stay():
    """An id that is a title marks no furniture; real comments and side boxes do."""
    long = "A sentence of the manual. " * 30
    page = (f"<html><body><div class='sidebar' id='side'>Also read this</div><article><h1>Manual</h1><p>{long}</p>"
            "<section id='search-algorithms'><h2 id='comments'>Comments</h2><p>Text on comments</p></section>"
            "<h2 id='related-work'>Related work</h2><p>Others</p><section id='related-posts'>More posts</section></article>"
            "<section id='comments'><p>I disagree.</p></section><div id='site-footer'>(c) us</div></body></html>")
    assert html_text.main_text(page, None) == f"Manual\n{long.strip()}\nComments\nText on comments\nRelated work\nOthers"


@pytest.mark.parametrize("odd", ["<![x[b]]>", "<![1]>", "<![CDATA[x]]>", "<!x>", "<!>", "<?x?>", "</>", "<![if !IE]>"])
def test_malformed_declarations(odd):
    assert html_text.main_text(f"<body><p>One</p>{odd}<p>Two</p></body>", None).replace("]]>", "").split() == ["One", "Two"]
    assert html_text.main_text(f"<p>One</p>{odd[:-1]}", None).startswith("One")


def test_deeply_nested_pages_keep_all_text():
    page = "".join(f"<div class='c{'x' * (i % 7)}'>t{i} " for i in range(5_000))
    assert html_text.main_text(f"<body>{page}", None).split() == [f"t{i}" for i in range(5_000)]
