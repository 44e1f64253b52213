"""Page-pass round trips: pages rendered from known fields, extracted on Spark."""

import html
import random

from pyspark.sql import functions as F

from mentionscope.functions.matching import name_table
from mentionscope.functions.html_extract import extract_page
from mentionscope.operators import pages as pg
from mentionscope.plans import digest


def esc(s):
    return html.escape(s, quote=True)


def render_listing(posts, last=None):
    parts = ['<html><body><div class="nav"><a href="/">Home</a></div>']
    for p in posts:
        parts.append('<div class="post">')
        if p["title"] is not None:
            parts.append(f'<h2><a href="{esc(p["link"] or "")}">{esc(p["title"])}</a></h2>')
        parts.append('<div class="meta">')
        if p["date"] is not None:
            parts.append(f'<span class="date">{esc(p["date"])}</span> ')
        if p["author"] is not None:
            parts.append(f'<a href="/by/1">{esc(p["author"])}</a>')
        parts.append('</div><p>unclosed paragraph with &amp; entity')
        if p["link"] is not None:
            parts.append(f'<a class="more-link" href="{esc(p["link"])}">Continue &rarr;</a>')
        parts.append('</div>\n')
    if last is not None:
        parts.append(f'<div class="pager"><a class="page" href="/p/1"> 1 </a> <a class="last" href="/p/9"> {last} </a></div>')
    parts.append("<script>var x = '<div class=\"post\"><a class=\"last\">7</a>';</script></body></html>")
    return "".join(parts)


def random_posts(rng, n):
    words = ["Fern", "hollow", "R&D", "<tag>", "naïve", "café", 'say "x"', "a  b"]
    posts = []
    for i in range(n):
        pick = lambda: " ".join(rng.sample(words, 2))
        posts.append({
            "link": None if rng.random() < 0.1 else f"https://blog.example/2024/01/p-{i}/?a=1&b=2",
            "title": None if rng.random() < 0.1 else pick(),
            "date": None if rng.random() < 0.2 else rng.choice(["March 5, 2024", "Mar 5, 2024", "junk"]),
            "author": None if rng.random() < 0.2 else pick(),
        })
    return posts


def squash(s):
    return None if s is None else " ".join(s.split())


def test_listing_round_trip(spark):
    rng = random.Random(7)
    pages, expected = [], {}
    for k in range(12):
        posts = random_posts(rng, rng.randint(0, 6))
        last = rng.choice([None, 3, "x"])
        url = f"https://blog.example/2024/{k:02d}/page/1"
        pages.append((url, 200, render_listing(posts, last)))
        expected[url] = (posts, last)
    df = spark.createDataFrame(pages, "url string, http_status int, html string")
    parsed = pg.parse_readable(df)
    got = {}
    for r in pg.archive_posts(parsed).collect():
        got.setdefault(r.url, []).append(r)
    counts = {r.url: r.last_page for r in pg.archive_page_count(parsed).collect()}
    for url, (posts, last) in expected.items():
        rows = sorted(got.get(url, []), key=lambda r: r.pos)
        assert [r.pos for r in rows] == list(range(1, len(posts) + 1))
        for row, post in zip(rows, posts):
            assert row.link == post["link"]
            assert row.title == squash(post["title"])
            assert row.date_text == squash(post["date"])
            assert row.author == squash(post["author"])
        assert counts[url] == {None: 1, 3: 3, "x": None}[last]


def test_post_body_first_entry_and_original_link(spark):
    pages = [
        ("u1", 200, '<div class="sidebar"><strong><a href="/tags">Tags</a></strong></div>'
                    '<div class="entry"><p>Body &amp; more<p><strong>via <a href="https://orig/1">src</a></strong>'
                    '</div><div class="entry"><strong><a href="https://second">x</a></strong>two</div>'),
        ("u2", 200, '<div class="entry">\n  only   text\n</div>'),
        ("u3", 200, "<div>no entry here</div>"),
        ("u4", 503, None),
    ]
    df = spark.createDataFrame(pages, "url string, http_status int, html string")
    got = {r.url: (r.body, r.original_link) for r in pg.post_bodies(pg.parse_readable(df)).collect()}
    assert got == {"u1": ("Body & morevia src", "https://orig/1"), "u2": ("only text", None)}


ISSUE = """<html><body><h1>Issue</h1>
<h3 id="highlight">Highlight</h3>
<ul><li><a href="/1">taxa 2.0 and geo</a></li></ul>
<ul><li><a href="/2">geo.kit <b>tips</b></a></li><li><a href="/geo">taxa again</a></li></ul>
<aside><div><a href="/4">birds</a></div></aside>
<script>document.write('<a href="/x">geo</a>')</script>
</body></html>"""


def test_issue_links_flags(spark):
    df = spark.createDataFrame([("https://n/2024-W01.html", 200, ISSUE)], "url string, http_status int, html string")
    parsed = pg.parse_readable(df)
    anchors = [(r.pos, r.anchor) for r in pg.anchor_texts(parsed).orderBy("pos").collect()]
    assert anchors == [(1, "taxa 2.0 and geo"), (2, "geo.kit tips"), (3, "taxa again"), (4, "birds")]
    assert [r.pos for r in pg.content_anchors(parsed).collect()] == [1, 2, 3]
    assert [r.pos for r in pg.highlight_anchors(parsed).collect()] == [1]


def test_highlight_needs_the_next_sibling(spark):
    page = '<h3 id="highlight">H</h3><p>not a list</p><ul><li><a href="/1">geo</a></li></ul>'
    df = spark.createDataFrame([("u", 200, page)], "url string, http_status int, html string")
    assert pg.highlight_anchors(pg.parse_readable(df)).count() == 0


def test_issue_reading_by_layout(spark):
    """The same issue read as a list-layout and as a header-layout source."""
    issues = spark.createDataFrame(
        [("weekly", "list", "https://n/2024-W01.html"), ("monthly", "header", "https://n/2024-W01.html")],
        "source_type string, layout string, issue_url string")
    pages = spark.createDataFrame([("https://n/2024-W01.html", 200, ISSUE)], "url string, http_status int, html string")
    names = name_table(spark.createDataFrame([(n,) for n in ("geo", "taxa", "geo.kit", "birds")], "name string"))
    got = {r.source_type: (list(r.mentions), r.highlights) for r in digest.issue_packages(pages, issues, names).collect()}
    assert got["weekly"] == (["taxa", "geo.kit"], ["taxa"])
    assert got["monthly"] == (["taxa", "geo.kit", "birds"], None)


def test_index_entries_both_layouts(spark):
    header = ('<header class="archive-article-header"><a href="/top-picks-7/">March 2020 picks</a></header>'
              '<header class="archive-article-header"><a href="/top-picks-7/">again</a></header>'
              '<header class="archive-article-header"><a href="/subscribe/">Subscribe</a></header>')
    listing = ('<ul><li><p>06 April 2020 <a href="/2020-W14.html">Issue 14</a></p></li>'
               '<li><p>About us <a href="/about.html">About</a></p></li></ul>')
    pages = spark.createDataFrame([("https://m/idx", 200, header), ("https://w/idx", 200, listing)],
                                  "url string, http_status int, html string")
    sources = spark.createDataFrame(
        [("monthly", "https://m/idx", "https://m", "header", r"/top-picks-\d+/", r"[A-Z][a-z]+ \d{4}"),
         ("weekly", "https://w/idx", "https://w", "list", r"/\d{4}-W\d{2}\.html$", r"\d{1,2} [A-Z][a-z]+ \d{4}")],
        "source_type string, index_url string, base_path string, layout string, url_pattern string, date_pattern string")
    got = sorted(tuple(r) for r in pg.digest_index(pg.parse_readable(pages), sources).collect())
    assert got == [("monthly", "https://m/subscribe/", None), ("monthly", "https://m/top-picks-7/", "March 2020"),
                   ("weekly", "https://w/2020-W14.html", "06 April 2020"), ("weekly", "https://w/about.html", None)]


def test_malformed_markup_never_fails():
    # Deliberately broken markup, made up for the test.
    for page in ["<a href='x'>open", "</div></div><p><a>", "<<<>>>&&&;", "<a href=\"x\" <b>t</a>", "", "<!-- <a>",
                 "<div class='post'><h2><a>t</h2></div></a>"]:
        result = extract_page(page)
        assert isinstance(result["links"], list)


def test_malformed_crawl_pages_parse(spark, medium_dir):
    from mentionscope.sources.tables import load_table
    parsed = pg.parse_readable(load_table(spark, medium_dir, "crawled_pages"))
    assert pg.anchor_texts(parsed).count() > 0


def test_a_new_link_ends_the_open_one():
    # Deliberately broken markup, made for this test.
    page = extract_page("<p><a href=1>one <b>bold<a href=2>two</a> after</p>" + "<a href=x>word " * 8000)
    assert [link["text"] for link in page["links"][:3]] == ["one bold", "two", "word"]
    assert sum(len(link["text"]) for link in page["links"]) < 50_000


def test_times_do_not_depend_on_the_zone_of_the_planning_machine(spark, small_dir, monkeypatch):
    import time

    from mentionscope.plans import catalog

    found = []
    for zone in ("UTC", "America/New_York"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        found.append(catalog.since_cutoff(spark, small_dir).count())
    monkeypatch.undo()
    time.tzset()
    assert found[0] == found[1] > 0
