"""A made-up archive of a few pages, posts and ledger rows, small enough to work out every result by hand."""

import datetime as dt

from mentionscope import schemas

BLOG, OLD, MONTHLY, WEEKLY = "https://a.example", "https://old.example", "https://m.example", "https://w.example/"
JUNE = f"{BLOG}/2024/06"
L1, L2, L3, L4, L6 = (f"{JUNE}/post-{i}/" for i in (1, 2, 3, 4, 6))
L5 = f"{OLD}/2023/12/post-5/"
I1, W1 = f"{MONTHLY}/issue-1", f"{WEEKLY}w1"


def day(year, month, number):
    return dt.date(year, month, number)


def at(month, number, hour=12):
    return dt.datetime(2024, month, number, hour, tzinfo=dt.timezone.utc)


def listed(link, title, date, author):
    return (f'<div class="post"><h2><a href="{link}">{title}</a></h2><div class="meta"><span class="date">{date}</span>'
            f'<a href="/by">{author}</a></div><a class="more-link" href="{link}">More</a></div>')


FIRST = listed(L1, "Fernhollow rocks", "June 3, 2024", "Zed") + listed(L2, "Other", "June 4, 2024", "Fernhollow Team")
SECOND = (listed(L3, "Using birds", "soon", "Yan") + listed(L4, "Quiet", "5 June 2024", "Zed")
          + listed(L6, "More", "June 7, 2024", "Zed"))
PAGER = '<a class="last" href="/page/2"> 2 </a>'

PAGES = {
    JUNE: FIRST + PAGER,
    f"{JUNE}/page/1": FIRST + PAGER,
    f"{JUNE}/page/2": SECOND,
    f"{OLD}/2023/12/page/1": listed(L5, "FERNHOLLOWverse", "December 9, 2023", "Quin"),
    L1: '<div class="entry"><strong><a href="https://orig/1">Orig</a></strong> about birds</div>',
    L3: '<div class="entry">x fernhollow</div>',
    L4: None,
    L5: '<div class="entry">taxa</div>',
    L6: '<div class="entry">Fernhollow geo.kit</div>',
    f"{MONTHLY}/": "".join(f'<header class="archive-article-header"><a href="/{href}">{text}</a></header>' for href, text in (
        ("issue-1", "May 2024 picks"), ("issue-2", "June 2024 picks"), ("about", "June 2024 About"), ("issue-3", "Someday"),
        ("issue-4", "April 2024"), ("issue-1", "July 2024 again"))),
    I1: "<a>birds and geo.kit</a><p><a>taxa</a> <a>birds</a><a>birdsong</a>",
    f"{MONTHLY}/issue-2": "<a>nothing</a>",
    WEEKLY: '<ul><li><p>12 May 2024 <a href="w1">Week</a></p></li></ul>',
    W1: '<h3 id="highlight">!</h3><ul><li><a>geo.kit 2</a></li></ul><ul><li><a>birds</a></li></ul><aside><a>taxa</a></aside>',
}


def post(number, created, author, text, links=None, repost=False):
    return (number, created, created, author, text, f"https://s.example/{number}", links, repost, None)


DOCS = "https://docs.example.org/"
POSTS = [
    post(1, at(6, 29), "ann", "love birds and geo.kit #fernstats", [f"{DOCS}birds/x", f"{DOCS}birds", None]),
    post(1, at(6, 29), "ann", "love birds and geo.kit #fernstats", [f"{DOCS}birds/x", f"{DOCS}birds", None]),
    post(2, at(5, 2), None, "taxa at Fernhollow", [f"{DOCS}taxa?v=1", f"{DOCS}taxa#top"]),
    post(3, at(5, 3), "bea", "no name here", [f"{DOCS}geo.kit", f"{DOCS}Birds", f"{DOCS}birdsong", f"x{DOCS}taxa"]),
    post(4, at(5, 4), "PKGWATCHFEED", "birds pkghub", [f"{DOCS}birds"]),
    post(5, at(5, 5), "cy", "RT birds pkghub", [f"{DOCS}birds"], repost=True),
    post(6, at(5, 6), "dee", "birds pkghub birds taxa"),
    post(7, at(5, 7), "dee", "geo.kit pkghub"),
]


def stored(url, packages, posted, author, approved):
    return (packages, posted, author, "text", url, None, "draft", approved, "2024-05-10 10:00:00")


TABLES = {
    "package_registry": [("geo.kit", "Ann B.", None, None), ("birds", "Bo", None, None), (" birds ", "Cy", None, None),
                         ("taxa", None, None, None), (" ", None, None, None)],
    "blog_sites": [("a", BLOG, "A", at(1, 1), True), ("old", OLD, "Old", at(1, 1), False)],
    "newsletter_sources": [
        ("monthly-x", f"{MONTHLY}/", MONTHLY, "header", "/issue-", "[A-Z][a-z]+ [0-9]{4}", day(2020, 1, 1)),
        ("weekly-y", WEEKLY, WEEKLY, "list", "w[0-9]", "[0-9]+ [A-Z][a-z]+ [0-9]{4}", day(2020, 1, 1)),
        ("weekly-z", "https://gone.example/", "", "list", ".", ".", day(2020, 1, 1))],
    "crawled_pages": [(url, at(6, 30), 200 if html else 503, html) for url, html in PAGES.items()],
    "social_posts": POSTS,
    "post_ledger": [
        stored("https://s.example/2", "taxa", at(5, 2), None, "y"), stored("https://s.example/2", "taxa", at(5, 2), None, "n"),
        stored("https://s.example/6", "taxa\nbirds\ntaxa", at(5, 6), "dee", "N "), stored("https://s.example/7", "geo.kit\nbirds", at(5, 8), "Dee", None),
        stored("https://s.example/99", "taxa", at(5, 1), "eve", " ")],
    "digest_ledger": [("monthly-x", day(2024, 5, 1), "taxa", I1, False, " ", "y"), ("monthly-x", day(2024, 5, 1), "taxa", I1, False, "Taxa!", "Y")],
    "blog_ledger": [(day(2024, 6, 3), "Fernhollow\nrocks", L1, None, "Zed", True, "Read on", "Y ")],
    "run_log": [("social", at(5, 9), 1)],
    "registry_documents": [
        ("1", '{"packages": [{"name": "birds", "maintainer": "Cy", "tags": []}, {"name": "birds", "maintainer": "B\\u006f"}, {"name": "new"}]}'),
        ("2", '{\n"packages": [{"name": " geo.kit", "maintainer": "Other"}, {"maintainer": "Nobody"}, "taxa", {"name": " "}, {"name": null}]}'),
        ("3", '{"packages": [{"name": "taxa", "maintainer": null}]}'), ("4", '{"packages": [{"name": "cut"}, {"na'), ("5", '{"packages": {"name": "x"}}'),
        ("6", '{"packages": [{"name": "tail"}]} more'), ("7", '{"packages": [{"name": "tail"}]}]'), ("8", ""), ("9", "[1]")],
}


def write_tables(spark, folder):
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
