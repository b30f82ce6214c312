"""Main texts of made-up pages, with and without markup that names the article."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from eventide.llm import extraction
from eventide.llm.markup import ARTICLE, ASIDE, MAIN, PLAIN, text_blocks

SCHEMA = "page_id long, url string, html string, text int, unique string"


@pytest.mark.parametrize(("page", "blocks"), [
    ("<title>t</title><p>One\n two<br>three <b>f</b>our &lt;p&gt; &amp;amp; &#233;&nbsp;x", [(PLAIN, "One two three four <p> &amp; é x")]),
    ("<script>var t='</p>';</script><style>p{}</style><!-- <p>no</p> -->yes", [(PLAIN, "yes")]),
    ("<nav><ul><li>a<li>b</ul></nav><main>m<article><header><h1>T</h1></header>x<aside>n</aside>y</article></main>",
     [(ASIDE, "a"), (ASIDE, "b"), (MAIN, "m"), (ARTICLE, "T"), (ARTICLE, "x"), (ASIDE, "n"), (ARTICLE, "y")]),
    ("<p class=notice>n<p>text<div id='reader-comments'><article>c</article></div><form>f</form>",
     [(ASIDE, "n"), (PLAIN, "text"), (ASIDE, "c"), (ASIDE, "f")]),
    ('<body class="has-sidebar"><div title="a > b" class="main-text">a < b</div><span class="ad">x</span>z', [(PLAIN, "a < b"), (ASIDE, "x"), (PLAIN, "z")]),
    ("", []), ("<", [(PLAIN, "<")]), ("<!-- open", []), ("<script>open", []), ("</p></div>", []),
])
def test_blocks_of_a_page(page, blocks):
    assert text_blocks(page) == blocks


def plain_texts(pages):
    """Made plainly: each unmarked page's text without runs of six tokens that another page of its host has."""
    streams = []
    for _, url, page in pages:
        tokens = [w for part, text in text_blocks(page or "") if part in (PLAIN, ASIDE) for w in (None, *text.split(" "))]
        streams.append(tokens + [0] * (6 - len(tokens)))
    runs = defaultdict(set)
    for (_, url, page), tokens in zip(pages, streams):
        for i in range(len(tokens) - 5):
            runs[url, tuple(tokens[i : i + 6])].add(page)
    texts = []
    for (_, url, page), tokens in zip(pages, streams):
        blocks, gone = text_blocks(page or ""), set()
        for i in range(len(tokens) - 5):
            if len(runs[url, tuple(tokens[i : i + 6])]) > 1:
                gone.update(range(i, i + 6))
        kept, at = [], 0
        copied = all(len(runs[url, tuple(tokens[i : i + 6])]) > 1 for i in range(len(tokens) - 5))
        for part, text in blocks:
            words = text.split(" ")
            if part == PLAIN:
                kept.append(" ".join(w for i, w in enumerate(words, at + 1) if copied or i not in gone))
            at += len(words) + 1
        texts.append("\n".join(filter(None, kept)))
    return texts


@pytest.mark.parametrize("crowd", [100_000, 3])
def test_repeated_runs_go_where_markup_says_nothing(spark, crowd, monkeypatch):
    monkeypatch.setattr(extraction, "CROWD", crowd)
    rng = random.Random(4)
    words = ["".join(rng.choice("abcde") for _ in range(rng.randint(1, 4))) for _ in range(500)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    hosts = [(f"http://h{i}.example.com", [say(7) for _ in range(3)]) for i in range(3)]
    pages = []
    for i in range(150):
        url, phrases = hosts[i % 3 if i % 5 else 0]
        parts = [f"<div>{rng.choice(phrases)} {say(2)}</div>", f"<div>{say(rng.randint(1, 40))}</div>", f"<td>{rng.choice(phrases)}</td>"]
        rng.shuffle(parts)
        pages.append((i, url, f"<nav>{rng.choice(phrases)}</nav>" + "".join(parts)))
    pages += [(200, hosts[0][0], pages[0][2]), (201, hosts[0][0], f"<p>{hosts[0][1][0]}</p>"), (202, hosts[1][0], "<p>hi")]
    rows = [(*p, 1, "x") for p in pages] + [(None, None, None, 1, "x"), (300, None, "", 1, "x"), (301, "no host", "<p>a<p>b", 1, "x")]
    extracted = extraction.extract_text(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert extracted.columns == ["page_id", "url", "html", "unique", "text", "n_chars"]
    want = Counter(zip([p[0] for p in pages], plain_texts(pages))) + Counter([(None, ""), (300, ""), (301, "a\nb")])
    got = extracted.collect()
    assert Counter((r.page_id, r.text) for r in got) == want
    assert all(r.n_chars == len(r.text) for r in got)


def test_articles_are_kept_whole(spark):
    # Made-up pages of one host that share their menu, and two of them their article.
    menu = "<nav><a href=/a>Start</a> <a href=/b>News of the day and more</a></nav>"
    shared = "the same long report stands here word for word on two pages"
    texts = [f"Title {i}\n{shared if i < 2 else 'own words ' + str(i)} 🎉" for i in range(5)]
    rows = []
    for i, text in enumerate(texts):
        title, body = text.split("\n")
        rows.append((i, "http://a.example.com/x", f"<head><title>no</title></head>{menu}<article><h1>{title}</h1><p>{body}<footer>tags</footer></article><footer>f", 1, "x"))
    got = {r.page_id: (r.text, r.n_chars) for r in extraction.extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (t, len(t)) for i, t in enumerate(texts)}


def test_articles_that_other_pages_repeat_are_not_the_main_text(spark):
    # Made-up pages: a teaser marked as an article stands on each, and the report beside it only on one.
    teaser = "<article><h2>Top story</h2><p>Read our big interview of the week</article>"
    reports = [" ".join(f"{word}{i}" for word in "the council met and spoke of a new bridge over the river".split()) for i in range(6)]
    rows = [(i, "http://a.example.com/x", f"{teaser}<div>{reports[i]}</div>", 1, "x") for i in range(4)]
    rows += [(4, "http://a.example.com/x", f"<main>{teaser}<p>{reports[4]}</main>", 1, "x")]
    # A report printed on two pages stays, although only the short dates beside it are unique.
    printed = "<article><h1>Storm</h1><p>The storm took roofs and trees in all three valleys last night</article>"
    rows += [(i, "http://a.example.com/x", f"{printed}<div>printed on day {i} of this month</div>", 1, "x") for i in (6, 7)]
    # Teasers of other pages in an order that no other page has.
    rows += [(8, "http://a.example.com/x", f"{teaser}<article><h1>Storm</h1></article><div>{' '.join(reports[:2]).upper()}</div>", 1, "x")]
    # On another host the teaser is unique, hence an article.
    rows += [(5, "http://b.example.com/x", f"{teaser}<div>{reports[5]}</div>", 1, "x")]
    got = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    storm = "Storm\nThe storm took roofs and trees in all three valleys last night"
    assert got == dict(enumerate(reports[:5])) | {5: "Top story\nRead our big interview of the week", 6: storm, 7: storm, 8: " ".join(reports[:2]).upper()}


def test_no_pages(spark):
    assert extraction.extract_text(spark.createDataFrame([], SCHEMA)).count() == 0
