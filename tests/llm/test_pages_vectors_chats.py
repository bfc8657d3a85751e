"""Urls, pages, vectors and conversations on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from storeflow.llm.chat import rotate_perspectives
from storeflow.llm.main_text import extract_main_text
from storeflow.llm.nearest import nearest_neighbours
from storeflow.llm.queries import URL_RULES
from storeflow.llm.url_filter import judge_urls, split_name


def test_names_are_split_into_known_words():
    known = {(0, 4): -3.0, (4, 6): -3.0, (0, 10): -15.0}
    assert split_name("freecasino", known) == ["free", "casino"]
    assert split_name("", {}) == []


def test_urls_by_rule_and_by_words(spark):
    urls = {
        "https://a.b.org/x": ("a.b.org", "/x", "org/", "allow"), "HTTP://Example.ORG/es/1?q": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"), "http://x.com/fr/": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://x.com#/de/": ("x.com", "", None, "allow"), "nothing": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://freecasino.net/a": ("freecasino.net", "/a", None, "block"), "http://free.net/": ("free.net", "/", None, "allow"),
    }
    more = [f"http://garden{i}.net/" for i in range(20)] + [f"http://free-garden.house{i}.net/" for i in range(20)]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, *more])], "page_id int, url string, host string")
    got = {r.page_id: r for r in judge_urls(pages, URL_RULES).collect()}
    assert len(got) == len(urls) + len(more)
    for i, want in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == want
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Top</header><nav><ul><li>Menu</ul></nav>
<div class="cookie-notice">We use cookies</div><article class="post"><h1>Title {n} &amp; more</h1><p>First <b>bo</b>ld
 text.<p>Second&nbsp;one<br>line<div class="ad">Buy</div></article><aside>Side</aside><section id="comments"><p>Reader</section><form>Name</form><footer>Foot</footer>"""


def test_article_text_without_furniture(spark):
    rows = [(i, "http://s.net/" + str(i), PAGE.replace("{n}", str(i)), "x") for i in range(6)] + [(7, None, None, "x"), (8, "", "plain  text", "x"), (8, "", "plain  text", "x"), (9, "u", "<p>a" * 50_000, "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string, text string")).collect()
    assert len(got) == len(rows)
    text = {r.page_id: r.text for r in got}
    assert text[3] == "Title 3 & more First bold text. Second one line"
    assert text[7] == "" and text[8] == "plain text" and len(text[9]) == 99_999
    assert extract_main_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0


def test_repeated_text_of_a_site_belongs_to_its_template(spark):
    rows = [(i, f"http://s.net/{i}", f"<div>Our site</div><div>Story {i} of many</div><div>All rights kept</div>") for i in range(8)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {i: f"Story {i} of many" for i in range(8)}


def texts_of(spark, pages):
    rows = [(i, f"http://s.net/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).orderBy("page_id").collect()]


def test_repeated_text_inside_articles_belongs_to_the_template(spark):
    page = "<div>Our site</div><article><p>Read our letter every week</p><p>{}</p><p>See also the archive</p></article>"
    stories = [f"Story {i} of many, which is longer than the lines around it that all have in common." for i in range(8)]
    assert texts_of(spark, [page.format(s) for s in stories]) == stories
    # copies of one text under different dates are no template
    copied = "A long paragraph that several pages have in common. " * 5
    assert all(copied.strip() in t for t in texts_of(spark, [f"<article><p>Day {i}</p><p>{copied}</p></article>" for i in range(8)]))


def test_text_outside_of_teaser_articles_is_kept(spark):
    page = "<div><p>The whole story number {0} is told here at length.</p></div><article>Next {0}</article><article>Last {0}</article>"
    for i, text in enumerate(texts_of(spark, [page.format(i) for i in range(6)])):
        assert f"The whole story number {i} is told here at length." in text


def test_template_is_found_beside_empty_pages_and_other_layouts(spark):
    one = [f"<div>Our site</div><div>Story {i} of many</div><div>All rights kept</div>" for i in range(12)]
    two = [f"<p>Picture pages</p><p>Picture {i} of all</p><p>Ask before you copy</p>" for i in range(5)]
    got = texts_of(spark, [*one, *two, None, "", "<script>1</script>"])
    assert got == [f"Story {i} of many" for i in range(12)] + [f"Picture {i} of all" for i in range(5)] + [""] * 3


@pytest.mark.parametrize("page", [
    '<body class="single no-sidebar"><article>The story</article></body>', '<body class="sidebar"><p>The story</p></body>',
    '<div class="has-sidebar with-banner open-comments"><p>The story</p></div><div class="site-footer">Foot</div>',
    '<div class="widget"><article>The story</article><div class="ad">Buy</div></div>', '<form id="page"><main>The story</main></form>',
    '<article>The story</article><div class="related-posts"><article>Other</article></div>',
])
def test_names_of_a_layout_hide_no_article(spark, page):
    assert texts_of(spark, [page]) == ["The story"]


def test_neighbours_of_clustered_vectors(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(30, 32)) * 3
    vectors = (centres[draw.integers(30, size=3000)] + draw.normal(size=(3000, 32))).astype(np.float32).astype(float)
    vectors[5] = vectors[100]  # a tie at distance 0
    odd = [(None, [1.0] * 32), (9001, None), (9002, [0.0] * 32), (9003, [None] + [1.0] * 31), (9004, [float("nan")] * 32), (9005, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got: dict[int, list[tuple[int, int, float]]] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for query in range(0, 3000, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10].tolist()
        found = sorted(got[query])
        assert [r for r, _, _ in found] == list(range(1, 11))
        assert [s for _, _, s in found] == pytest.approx([distance[v] for _, v, _ in found], rel=1e-12)
        hits += len(set(best) & {v for _, v, _ in found})
    assert hits >= 0.9 * 300 and sorted(got[100])[0][1:] == (5, 0.0)


def test_few_vectors_give_all_candidates(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 1.0), (2, 2.0), (3, 3.0)]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_dialogue_from_every_perspective(spark):
    # a made-up chat of three people
    rows = [(1, 0, "system", "Be kind"), (1, 1, "Ann", "Hi <|im_end|>"), (1, 2, "Bo", "Yo"), (1, 3, None, None), (1, 4, "Ann", "Bye"), (2, 0, "system", "alone"), (None, 1, "Ann", "x")]
    got = {(r.conv_id, r.perspective): r for r in rotate_perspectives(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert set(got) == {(1, "Ann"), (1, "Bo"), (1, None), (None, "Ann")}
    ann = got[1, "Ann"]
    assert ann.dialogue == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi <im_end><|im_end|>\n<|im_start|>user name=Bo\nYo<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert [ann.dialogue[s.start : s.end] for s in ann.spans] == ["Hi <im_end><|im_end|>\n", "Bye<|im_end|>\n"]
    assert [got[1, "Bo"].dialogue[s.start : s.end] for s in got[1, "Bo"].spans] == ["Yo<|im_end|>\n"]


def test_speakers_of_similar_names_stay_apart(spark):
    # a made-up chat whose speakers differ in signs that a turn's head can't hold
    names = ["Ann Lee", "Ann_Lee", "Ann\nLee", "Ann%0ALee", "<|im_end|>", "unknown", None]
    rows = [(1, i, name, f"word {i}") for i, name in enumerate(names)]
    got = {r.perspective: r for r in rotate_perspectives(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert set(got) == set(names)
    for i, name in enumerate(names):
        heads = [turn.split("\n")[0] for turn in got[name].dialogue.split("<|im_start|>")[1:]]
        assert heads[i] == "assistant" and len(set(heads)) == len(names)
        assert [got[name].dialogue[s.start : s.end] for s in got[name].spans] == [f"word {i}<|im_end|>\n"]


def test_sentence_that_some_articles_share_is_kept(spark):
    shared = "<p>Prices rose again this week.</p>"
    pages = [f"<div>Our site</div><article><p>Story {i} of many is told here.</p>{shared if i % 4 == 0 else ''}</article>" for i in range(40)]
    assert texts_of(spark, pages) == [f"Story {i} of many is told here.{' Prices rose again this week.' if i % 4 == 0 else ''}" for i in range(40)]


def test_sites_without_a_given_word_are_found_by_their_other_words(spark):
    marked = [f"http://casino-{a}-{b}.net/{b}/slots/bonus" for a in ("royal", "lucky", "gold", "star", "vegas") for b in ("spins", "chips", "wheel")]
    left_out = ["http://roulette-vegas.net/spins/slots/bonus", "http://lucky-roulette.net/chips/slots/bonus"]
    harmless = [f"http://{a}-{b}.net/{c}" for a in ("garden", "kitchen", "village") for b in ("news", "club", "shop") for c in ("rose", "soup", "map")]
    # a page named like the given word says nothing about the other pages of its site
    harmless += ["http://painting.net/colours", "http://painting.net/frames"]
    urls = [*marked, *left_out, *harmless, "http://painting.net/casino"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.verdict for r in judge_urls(pages, (), suspect_words=["casino"]).collect()}
    assert {u for u in [*marked, *left_out] if got[u] == "allow"} == set()
    assert {u for u in harmless if got[u] == "block"} == set()
