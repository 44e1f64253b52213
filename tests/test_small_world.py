"""Results worked out by hand for the made-up archive of small_world."""

import tempfile

import pytest

from mentionscope.operators import pages as pg
from mentionscope.operators import sizing
from mentionscope.plans import blog, catalog, digest
from mentionscope.sources.crawl import load_crawl, save_crawl
from mentionscope.sources.registry import registry_json_scan
from mentionscope.sources.tables import load_table
from tests.small_world import (BLOG, I1, JUNE, L1, L2, L3, L4, L5, L6, MONTHLY, OLD, TABLES, W1, WEEKLY, at, day,
                               write_tables)

MAY, SEEN = day(2024, 5, 1), day(2024, 5, 12)
P1, P2, P5 = f"{JUNE}/page/1", f"{JUNE}/page/2", f"{OLD}/2023/12/page/1"


@pytest.fixture(scope="module")
def world(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


EXPECTED = {
    "page_frontier": {(JUNE, 1, P1), (JUNE, 2, P2)},
    "exclude_self_authored": {(P1, 1, L1, "Fernhollow rocks", "Zed"), (P2, 1, L3, "Using birds", "Yan"), (P2, 2, L4, "Quiet", "Zed"),
                              (P2, 3, L6, "More", "Zed"), (P5, 1, L5, "FERNHOLLOWverse", "Quin")},
    "zip_unnest": {(P1, 1, L1, "June 3, 2024", "Fernhollow rocks", "Zed"), (P1, 2, L2, "June 4, 2024", "Other", "Fernhollow Team"),
                   (P2, 1, L3, "soon", "Using birds", "Yan"), (P2, 2, L4, "5 June 2024", "Quiet", "Zed"),
                   (P2, 3, L6, "June 7, 2024", "More", "Zed"), (P5, 1, L5, "December 9, 2023", "FERNHOLLOWverse", "Quin")},
    "keyword_flags": {(P1, 1, L1, True, False), (P2, 1, L3, False, True), (P2, 3, L6, False, True), (P5, 1, L5, True, False)},
    "issue_url_filter": {("monthly-x", I1, "May 2024"), ("monthly-x", f"{MONTHLY}/issue-2", "June 2024"), ("monthly-x", f"{MONTHLY}/issue-3", None),
                         ("monthly-x", f"{MONTHLY}/issue-4", "April 2024"), ("weekly-y", W1, "12 May 2024")},
    "mention_counts": {(I1, 2, 0), (W1, 2, 1)},
    "highlight_flag": {(I1, "birds", False), (I1, "taxa", False), (W1, "geo.kit", True), (W1, "birds", False)},
    "issue_context": {(I1, 1, "birds", "monthly-x", MAY, 2), (I1, 2, "taxa", "monthly-x", MAY, 2),
                      (W1, 1, "geo.kit", "weekly-y", SEEN, 2), (W1, 2, "birds", "weekly-y", SEEN, 2)},
    "digest_source_health": {("monthly-x", 5, 4, 3, 2, 1), ("weekly-y", 1, 1, 1, 1, 1), ("weekly-z", 0, 0, 0, 0, 0)},
    "coverage_report": {(day(2023, 12, 1), "blog", 1, None, None), (day(2024, 6, 1), "blog", 2, None, None), (MAY, "digest", 2, 3, 3),
                        (MAY, "social", 3, 3, 3), (day(2024, 6, 1), "social", 1, 2, 0)},
    "blog_mentions_history": {("a", day(2024, 6, 1), 4, 3, 1, 1), ("old", day(2023, 12, 1), 1, 1, 0, 0)},
    "blog_package_mentions": {(L1, "birds", False, True), (L3, "birds", True, False), (L5, "taxa", False, True), (L6, "geo.kit", False, True)},
    "docs_link_mentions": {(1, "birds", at(6, 29).replace(tzinfo=None), "ann", True), (2, "taxa", at(5, 2).replace(tzinfo=None), None, True),
                           (3, "geo.kit", at(5, 3).replace(tzinfo=None), "bea", False)},
    # Post 1 is newer than the ledger and not due yet, post 6 is stored with the same packages.
    "social_ledger_reconciliation": {("https://s.example/7", "changed", "geo.kit"), ("https://s.example/99", "unmatched", None)},
    "approved_announcements": {("social", day(2024, 5, 2), "taxa", "https://s.example/2", "draft"), ("digest", MAY, "taxa", I1, "Taxa!"),
                               ("blog", day(2024, 6, 3), "Fernhollow rocks", L1, "Read on")},
    "denylist_candidates": {("package", "birds", 2, 2, 0, 1), ("package", "geo.kit", 2, 1, 0, 0), ("package", "taxa", 2, 3, 1, 1),
                            ("account", "ann", 1, 0, 0, 0), ("account", "dee", 2, 2, 0, 1), ("account", "eve", 0, 1, 0, 0)},
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, world, name):
    rows = [tuple(r) for r in getattr(catalog, name)(spark, world).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == EXPECTED[name]


def test_page_lookup_keeps_misses(spark, world):
    rows = {r.url: (r.http_status, r.html is not None) for r in catalog.page_lookup(spark, world).collect()}
    assert rows == {f"{BLOG}/2024/0{m}": (200, True) if m == 6 else (None, False) for m in range(1, 7)}


def test_digest_mentions(spark, world):
    found = digest.digest_mentions(*(load_table(spark, world, t) for t in (
        "crawled_pages", "newsletter_sources", "package_registry", "digest_ledger"))).collect()
    assert {tuple(r)[:8] for r in found} == {
        ("monthly-x", I1, MAY, "birds", False, 2, 0, "Bo"),
        ("weekly-y", W1, SEEN, "geo.kit", True, 2, 1, "Ann B."), ("weekly-y", W1, SEEN, "birds", False, 2, 1, "Bo")}
    drafts = {(r.issue_url, r.package): r.draft for r in found}
    assert drafts[(W1, "birds")] == ""
    assert "#geo.kit" in drafts[(W1, "geo.kit")] and "#birds" not in drafts[(W1, "geo.kit")]
    assert "#taxa" in drafts[(I1, "birds")] and "May 2024" in drafts[(I1, "birds")]


def test_issue_body_stands_on_all_rows_of_an_issue(spark, world):
    rows = {(r.issue_url, r.package): r.body for r in catalog.issue_body(spark, world).collect()}
    assert rows.keys() == {(I1, "birds"), (I1, "taxa"), (W1, "geo.kit"), (W1, "birds")}
    assert rows[(I1, "birds")] == rows[(I1, "taxa")] and rows[(W1, "geo.kit")] == rows[(W1, "birds")]
    assert "#birds" not in rows[(W1, "birds")] and "#geo.kit" in rows[(W1, "birds")]


def test_blog_mentions(spark, world):
    found = blog.blog_mentions(*(load_table(spark, world, t) for t in ("crawled_pages", "blog_sites", "blog_ledger"))).collect()
    assert [tuple(r)[:7] for r in found] == [(L6, day(2024, 6, 7), "More", "Zed", False, True, None)]
    assert L6 in found[0].draft


def test_post_drafts(spark, world):
    rows = {r.post_url: r.draft for r in catalog.post_drafts(spark, world).collect()}
    assert rows.keys() == {"https://s.example/1"}
    assert all(part in rows["https://s.example/1"] for part in ("@ann", "#birds", "#geo.kit"))


def test_review_projection_leaves_room_for_the_reviewer(spark, world):
    rows = catalog.review_projection(spark, world).collect()
    assert len(rows) == len(TABLES["post_ledger"]) and {(r.use, r.media) for r in rows} == {("", "")}


def test_published_registry(spark, world, scratch):
    tables = (load_table(spark, world, t) for t in ("registry_documents", "package_registry"))
    rows = registry_json_scan(spark, *tables, f"{scratch}/registry").collect()
    assert {tuple(r) for r in rows} == {("birds", 2, 2, True), ("new", 1, 0, False), ("geo.kit", 1, 1, False), ("taxa", 1, 1, True)}
    stored = spark.read.parquet(f"{scratch}/registry")
    assert sorted(map(str, (tuple(r) for r in stored.collect()))) == sorted(map(str, [
        ("birds", "Cy"), ("birds", "Bo"), ("new", None), (" geo.kit", "Other"), (None, "Nobody"), (" ", None), (None, None), ("taxa", None)]))


def test_large_url_join_moves_no_html(spark, world, scratch, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(pg, "broadcast_if_small", lambda df: df)
    pages = load_table(spark, world, "crawled_pages")
    save_crawl(pages, "crawl_by_url", f"{scratch}/crawl", buckets=8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wanted = spark.createDataFrame([(JUNE,), (L1,), ("https://none/",)], "url string")
        shuffles = lambda crawl: pg.restrict_to(crawl, wanted)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(url")
        assert shuffles(pages) > shuffles(load_crawl(spark, "crawl_by_url")) == 1
        assert {r.url for r in pg.restrict_to(load_crawl(spark, "crawl_by_url"), wanted).collect()} == {JUNE, L1}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE crawl_by_url")
