"""Quality ranking on made-up good and bad texts, and the main text of made-up pages."""

import random
import time

import numpy as np
import pytest

from paysift.llm.main_text import extract_main_text, main_text
from paysift.llm.quality import ACCEPTED, FEATURES, bradley_terry, fit_ranking, middle_after, paired, score_quality, text_features


def texts(count, seed):
    """Sentences for good documents; shouting and stray marks for bad ones."""
    draw = random.Random(seed)
    for k in range(count):
        words = ["".join(draw.choice("abcdeilnorst") for _ in range(draw.randint(2, 9))) for _ in range(draw.randint(20, 200))]
        good = k % 4 != 0
        yield k, " ".join(words).capitalize() + "." if good else " ".join(w.upper() + "!!" for w in words), int(good)


def test_ranking_separates_unseen_documents(spark):
    docs = spark.createDataFrame([(k, t) for k, t, _ in texts(300, 1)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q) for k, _, q in texts(300, 1)] + [(1, None), (None, 1), (9999, 0)], "doc_id long, quality int")
    ranking = fit_ranking(docs, labels)
    unseen = {k: (t, q) for k, t, q in texts(200, 2)}
    table = spark.createDataFrame([(k, t) for k, (t, _) in unseen.items()], "doc_id long, text string").selectExpr("text", "doc_id", "1 AS quality")
    scored = score_quality(table, ranking)
    assert scored.columns == [*table.columns, "quality_score"]
    for r in scored.collect():
        assert 0 <= r.quality_score <= 1
        assert (r.quality_score >= ACCEPTED) == bool(unseen[r.doc_id][1])


@pytest.mark.parametrize("text, marked, shouted", [
    (None, 0, 0), (" \n ", 0, 0), ("A", 0, 1), ("Ab cD! EF, \tG2# é é!", 3, 2), ("word " * 4001 + "END%", 1, 1)])
def test_every_word_counts(text, marked, shouted):
    found = dict(zip(FEATURES, text_features(text)))
    n = max(1, len((text or "").split()))
    assert (found["marked_words"], found["shouted_words"]) == (marked / n, shouted / n)


def test_nothing_to_learn_accepts_everything(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, ""), (4, "long " * 50000)], "doc_id long, text string")
    ranking = fit_ranking(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert all(r.quality_score > ACCEPTED for r in score_quality(docs, ranking).collect())
    assert score_quality(docs.limit(0), ranking).count() == 0


def test_every_labelled_document_is_fitted(spark, monkeypatch):
    import paysift.llm.quality as quality
    rows = list(texts(400, 4))
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q) for k, _, q in rows], "doc_id long, quality int")
    monkeypatch.setattr(quality, "BLOCK_ROWS", 50)
    monkeypatch.setattr(quality, "BLOCK_RARE", 20)
    ranking = quality.fit_ranking(docs, labels)
    strengths = sorted(float(ranking.weights @ text_features(t)) for _, t, _ in rows)
    assert ranking.threshold == pytest.approx((strengths[99] + strengths[100]) / 2, rel=1e-9)


def test_weights_come_from_all_pairs(spark):
    rows = list(texts(120, 5))
    ranking = fit_ranking(spark.createDataFrame([(k, t) for k, t, _ in rows], "doc_id long, text string"),
                          spark.createDataFrame([(k, q) for k, _, q in rows], "doc_id long, quality int"))
    features, good = np.array([text_features(t) for _, t, _ in rows]), np.array([q == 1 for *_, q in rows])
    spread = features.std(axis=0) + 1e-9
    better, worse = (features[good] / spread).repeat(30, axis=0), np.tile(features[~good] / spread, (90, 1))
    assert np.allclose(ranking.weights * spread, bradley_terry(better, worse), rtol=1e-6, atol=1e-8)


def test_every_row_is_paired():
    good, bad = np.arange(1.0, 8)[:, None] * 100, np.arange(3.0)[:, None]
    pairs = paired(good, bad)[:, 0]
    assert len(set(pairs)) == len(pairs) == 7 * 3 and {round(p / 100) * 100 for p in pairs} == set(good[:, 0]) and {-p % 100 for p in pairs} == {0, 1, 2}


@pytest.mark.parametrize("values, rank, middle", [([3, 1, 2, 9], 2, 2.5), ([1, 1, 1, 5], 2, 1), ([4, 4], 1, 4), ([0, 1e9, 1e-9, 3e-9], 2, 2e-9)])
def test_middle_after_a_rank(spark, values, rank, middle):
    assert middle_after(spark.createDataFrame([(float(v),) for v in values], "value double"), rank) == pytest.approx(middle, rel=1e-12)


def test_weights_recover_known_strengths():
    draw = np.random.default_rng(3)
    a, b, weights = draw.normal(size=(20000, 3)), draw.normal(size=(20000, 3)), np.array([1.5, -1.0, 0.0])
    a_wins = draw.random(20000) < 1 / (1 + np.exp(-(a - b) @ weights))
    better, worse = np.where(a_wins[:, None], a, b), np.where(a_wins[:, None], b, a)
    assert np.allclose(bradley_terry(better, worse), weights, atol=0.1)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page has-sidebar">
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies, for this, and that, and more, a lot of them, really.</div>{article}
<div class="sidebar"><p>Other things, that are long, with many, many commas, and more, and more, and more text.</p></div>
<section id="comments"><p>I think, you know, that this, well, is wrong, and so on, and on, and on.</p></section>
<form><p>Sign up, now</p><input></form><footer>&copy; us</footer></body>"""


@pytest.mark.parametrize("article, expected", [
    ("<article><h1>Title</h1><p>One &amp; two,<br>three.<p><b>Four\n five</b>.</article>", "Title One & two, three. Four five."),
    ("<main><h1>Title</h1><section><p>Short.</section><section><p>A long one, with commas, and text.</section></main>",
     "Title Short. A long one, with commas, and text."),
    ("<div id=content><h1>Title</h1><div class=body><p>First, <a href=x>link</a>ed.</p><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></div></div>",
     "Title First, linked. a b c d"),
    ("<article><header><h2>Head</h2></header><script>if (a < b) x('</p>')</script><p>T&#233;xt &lt;b&gt; 3 < 5<!-- no --> yes</p></article>",
     "Head Téxt <b> 3 < 5 yes"),
])
def test_article_only(article, expected):
    assert main_text(PAGE.replace("{article}", article)) == expected


def test_odd_pages(spark):
    pages = {1: None, 2: "", 3: "plain < text &amp; more", 4: "<p>a<!-- open", 5: "<nav>menu</nav>", 6: "<p>" + "word, " * 30000,
             7: "<div>a <span>b</span>c</div", 8: "<b>" * 3000 + "deep"}
    table = spark.createDataFrame(list(pages.items()), "page_id long, html string").selectExpr("'old' AS text", "html", "page_id")
    found = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert found == {1: "", 2: "", 3: "plain < text & more", 4: "a", 5: "", 6: ("word, " * 30000).strip(), 7: "a bc", 8: "deep"}
    assert extract_main_text(table.limit(0)).count() == 0


TEXT = "<p>One, two, three and more.</p><p>Next one, too.</p>"


@pytest.mark.parametrize("page", [
    f'<article class="post has-sidebar">{TEXT}</article>', f'<div class="elementor-widget-container"><article>{TEXT}</article></div>',
    f'<article class="tag-search">{TEXT}</article>', f'<div class="widget">{TEXT}</div><div class="share"><p>Share, now</p></div>',
    f'<div class="page comments-open"><main class="related">{TEXT}<div class="related"><p>See, also, this</p></div></main></div>'])
def test_names_alone_do_not_remove_an_article(page):
    assert main_text(page) == "One, two, three and more. Next one, too."


@pytest.mark.parametrize("page", [
    "<p>x<" + "a" * 1_000_000, "<p>x<" + "a " * 500_000, "<p>x" + "<!" * 300_000, "<div>" * 20_000 + "<p>a, b</p>" * 5_000,
    "<b>" * 20_000 + "<p>x</b>" * 20_000, "<p><table>" + "<div>" * 20_000 + "x"])
def test_long_broken_pages_take_linear_time(page):
    begin = time.process_time()
    assert main_text(page)
    assert time.process_time() - begin < 5
