"""Page text and vector links on small made-up rows."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from touchline.llm import page_text, vector_links

# A page made up for the test.
PAGE = """<html><head><title>T</title></head><body class="has-sidebar"><div id="cookie-notice">We use cookies. Accept.</div>
<header><h1>Site</h1></header><div class="layout"><div class="sidebar"><p>Other long text with many words in it, really.</p>
</div><div class="post-content"><h2>Title</h2><p>Hello <b>wo</b>rld &amp; all.<p title="a>b">Second
para<br>line two</div><section id="comments"><p>Reader says: a great article, I liked it.</p></section></div>
<form><label>Mail</label><input></form><script>if(a<b){"</p>"}</script><footer>foot</footer>"""


def test_page_text(spark):
    texts = {1: PAGE, 2: None, 3: "", 4: "just text", 5: "<p>a < b", 6: "<nav><a>x</a></nav>", 7: "<p>x</p>" * 30_000}
    rows = spark.createDataFrame([(i, None, t, 0) for i, t in texts.items()], "page_id int, url string, html string, text int")
    found = {r.page_id: r.text for r in page_text.extract(rows).collect()}
    assert found == {1: "Title Hello world & all. Second para line two", 2: "", 3: "", 4: "just text", 5: "a < b", 6: "",
                     7: " ".join("x" * 30_000)}
    assert page_text.extract(rows.limit(0)).count() == 0


LONG = "The river rose slowly over several days, and by the end of the week the lower fields were under water."


@pytest.mark.parametrize("start", [
    '<article class="post category-social">', '<article class="tag-search">', '<article class="category-ads">',
    '<article class="story-form">', '<div class="post category-social">', '<div class="prose hidden md:block">', "<main>", "<div>"])
def test_names_of_topics_and_styles_do_not_hide_an_article(start):
    tag = start[1:].split()[0].rstrip(">")
    html = f'<nav><a href="/">Home</a></nav>{start}<p title="a hidden gem">{LONG}</p><p>{LONG}</p></{tag}><footer>Imprint</footer>'
    assert page_text.main_text(html) == f"{LONG} {LONG}"


@pytest.mark.parametrize("aside", [
    '<div class="comments"><article><p>{}</p></article></div>', '<article class="comment-body"><p>{}</p></article>',
    '<div class="ad">{}</div>', '<div id="post-comments"><p>{}</p></div>', "<aside><p>{}</p></aside>", "<div hidden><p>{}</p></div>",
    '<p style="display: none">{}</p>', '<div class="cookie-notice"><div class="text">{}</div></div>', '<ul class="main-nav"><li>{}</ul>'])
def test_long_boilerplate_inside_an_article_goes(aside):
    other = LONG.replace("river", "reader")
    assert page_text.main_text(f"<article><p>{LONG}</p>{aside.format(other)}<p>{LONG}</p></article>") == f"{LONG} {LONG}"


def test_the_cut_corrects_what_a_block_says_of_itself():
    def labels(html: str) -> tuple[list[bool], list[bool]]:
        blocks = page_text.read_blocks(html)
        scores = [page_text.score(b) for b in blocks]
        return [s > 0 for s in scores], page_text.minimum_cut(scores, page_text.smoothness(blocks, 0.8, 1.2))

    # A short line between paragraphs is part of the text; the same line among links is not.
    assert labels(f"<div><div>{LONG}</div><div>Day three</div><div>{LONG}</div></div>") == ([True, False, True], [True] * 3)
    menu = "<div><a>Home</a></div>"
    assert labels(f"<div>{menu}<div>A short note for all.</div>{menu}</div>") == ([False, True, False], [False] * 3)


@pytest.mark.parametrize("seed", range(20))
def test_cut_has_the_least_cost(seed):
    pick = np.random.default_rng(seed)
    scores = pick.normal(size=7).tolist()
    edges = [(a, b, float(w)) for a in range(7) for b in range(a) if (w := pick.random()) > 0.5]

    def cost(sides) -> float:
        wrong = sum(abs(s) for s, side in zip(scores, sides) if side != (s > 0))
        return wrong + sum(w for a, b, w in edges if sides[a] != sides[b])

    assert cost(page_text.minimum_cut(scores, edges)) == pytest.approx(min(map(cost, product([False, True], repeat=7))))


@pytest.mark.parametrize("size, hashes", [(32, 2), (32, 3), (64, 3), (64, 4), (1024, 3)])
def test_vectors_of_one_direction_meet_in_a_bucket(size, hashes):
    pick = np.random.default_rng(5)
    first = pick.normal(size=(1000, size))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    apart = pick.normal(size=first.shape)
    apart -= (apart * first).sum(axis=1, keepdims=True) * first
    apart /= np.linalg.norm(apart, axis=1, keepdims=True)
    second = 0.96 * first + (1 - 0.96 ** 2) ** 0.5 * apart
    a, b = vector_links.buckets(first, hashes), vector_links.buckets(second, hashes)
    met = (a[:, :, :, None] == b[:, :, None, :]).any(axis=(1, 2, 3))
    assert met.mean() >= 0.998
    chance = (a[:-1, :, :, None] == b[1:, :, None, :]).any(axis=(1, 2, 3))
    assert chance.mean() < 0.1


def test_hashes_grow_with_the_number_of_vectors():
    counts = [vector_links.hashes_for(10 ** n, 64) for n in range(13)]
    assert counts == sorted(counts) and counts[0] == 2 and counts[-1] == 4


@pytest.mark.parametrize("block, hashes", [(8, None), (1024, None), (1024, 3), (8, 4)])
def test_vector_links_equal_a_comparison_of_all_pairs(spark, block, hashes):
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(20, 32))
    vectors = np.concatenate([centres.repeat(6, axis=0) + 0.12 * pick.normal(size=(120, 32)), centres[:5], centres[:5] * 3])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = units @ units.T >= 0.95
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vector_links.near_duplicates(table, hashes=hashes, block=block).collect()}
    assert [found[i].n_links for i in range(len(vectors))] == (links.sum(axis=1) - 1).tolist()
    group = np.arange(len(vectors))
    for _ in range(20):
        group = np.array([group[row].min() for row in links])
    assert [found[i].component_id for i in range(len(vectors))] == group.tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert vector_links.near_duplicates(table.limit(0)).count() == 0
