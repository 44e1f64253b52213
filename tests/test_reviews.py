"""Review sheets, their return, the nightly run, and reports over time, on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mentionscope import schemas
from mentionscope.plans import blog, catalog, coverage, digest, nightly, reports, social
from mentionscope.plans.reconciliation import all_review_items, import_marks, item_marks
from mentionscope.settings import DEFAULT_SETTINGS as S
from mentionscope.sources.ledger import ledger_create, ledger_scan
from mentionscope.sources.runs import job_last_runs
from mentionscope.sources.tables import load_table
from tests.small_world import I1, L1, L3, L5, L6, W1, at, day, write_tables

JOB_TABLES = ("social_posts", "crawled_pages", "package_registry", "newsletter_sources", "blog_sites")


@pytest.fixture()
def world(spark, scratch):
    return write_tables(spark, scratch)


def test_review_sheets_have_live_links_only_where_meant(spark, world, scratch):
    read = lambda *names: [load_table(spark, world, name) for name in names]
    rows = social.new_mentions(*read("social_posts", "package_registry", "post_ledger", "run_log"), S)
    rows = rows.withColumn("text", F.lit("=1+1"))
    sheet = social.review_sheet(spark, rows, f"{scratch}/s", S).collect()
    assert [tuple(r) for r in sheet] == [(
        1, "birds\ngeo.kit", at(6, 29).replace(tzinfo=None), '=HYPERLINK("https://social.example/ann", "ann")', "'=1+1",
        '=HYPERLINK("https://s.example/1", "post")', '="Bo and Ann B."', sheet[0].draft, "", "")]
    assert sheet[0].draft.startswith("'@ann")
    rows = digest.digest_mentions(*read("crawled_pages", "newsletter_sources", "package_registry", "digest_ledger"), S)
    sheet = digest.review_sheet(spark, rows, f"{scratch}/d", S).orderBy("pos").collect()
    assert [(r.pos, r.package, r.maintainer_cell) for r in sheet] == [
        (1, "birds", '=HYPERLINK("https://people.example/Bo", "Bo")'), (2, "birds", '=HYPERLINK("https://people.example/Bo", "Bo")'),
        (3, "geo.kit", '=HYPERLINK("https://people.example/Ann-B", "Ann B.")')]
    assert sheet[2].docs_cell == '=HYPERLINK("https://docs.example.org/geo.kit/", "Docs Link Work?")'
    rows = blog.blog_mentions(*read("crawled_pages", "blog_sites", "blog_ledger"), S)
    sheet = blog.review_sheet(spark, rows, f"{scratch}/b", S).collect()
    assert [(r.pos, r.post_cell, r.original_cell, r.title) for r in sheet] == [(1, f'=HYPERLINK("{L6}", "Blog Post")', None, "More")]


def test_nightly_run_twice(spark, world, scratch):
    for table in ("post_ledger", "digest_ledger", "blog_ledger", "run_log"):
        ledger_create(spark, load_table(spark, world, table), f"{scratch}/state/{table}")
    tables = {name: load_table(spark, world, name) for name in JOB_TABLES}
    run = lambda name: {tuple(r) for r in nightly.run_nightly(spark, tables, f"{scratch}/state", f"{scratch}/{name}").collect()}
    last, now = at(5, 9).replace(tzinfo=None), dt.datetime(2024, 6, 30, 18)
    assert run("one") == {("social", 1, 2, day(2024, 6, 29), day(2024, 6, 29), last, True),
                          ("digest", 3, 2, day(2024, 5, 1), day(2024, 5, 12), None, True),
                          ("blog", 1, None, day(2024, 6, 7), day(2024, 6, 7), None, True)}
    assert run("two") == {(p, 0, n, None, None, now, False) for p, n in (("social", 0), ("digest", 0), ("blog", None))}
    runs = job_last_runs(ledger_scan(spark, f"{scratch}/state/run_log", schemas.RUN_LOG)).collect()
    assert {(r.pipeline, r.n_runs, r.total_added) for r in runs} == {("social", 2, 2), ("digest", 1, 3), ("blog", 1, 1)}


def test_a_failing_job_leaves_the_others_in_place(spark, world, scratch):
    tables = {name: load_table(spark, world, name) for name in JOB_TABLES}
    tables["newsletter_sources"] = tables["newsletter_sources"].drop("layout")
    with pytest.raises(ExceptionGroup):
        nightly.run_nightly(spark, tables, f"{scratch}/state", f"{scratch}/review")
    assert ledger_scan(spark, f"{scratch}/state/blog_ledger", schemas.BLOG_LEDGER).count() == 2


def test_marks_return_to_all_rows_of_an_item(spark, scratch):
    """Made-up marks: repeated, conflicting and missing ones, and a title that was wrapped."""
    row = lambda title, mark, draft="d": (day(2024, 5, 1), title, "u", None, "a", True, draft, mark)
    frame = lambda rows: spark.createDataFrame(rows, schemas.BLOG_LEDGER)
    root = f"{scratch}/ledger"
    ledger_create(spark, frame([row("A b", None), row("A\nb", None, "e"), row("C", "n"), row("D", None)]), root)
    sheet = frame([row("A b", "n"), row(" A b", " Y "), row("C", " "), row("D", "x"), row("D", "Q")])
    for _ in range(2):
        import_marks(spark, root, schemas.BLOG_LEDGER, "blog", sheet)
        after = ledger_scan(spark, root, schemas.BLOG_LEDGER)
        assert {(r.title, r.approved, r.draft) for r in after.collect()} == {("A b", "y", "d"), ("A\nb", "y", "e"), ("C", "n", "d"), ("D", "q", "d")}
    empty = [spark.createDataFrame([], schemas.TABLES[t]) for t in ("post_ledger", "digest_ledger")]
    assert {(r.subject, r.approved, r.n_rows) for r in item_marks(all_review_items(*empty, after)).collect()} == {
        ("A b", "y", 2), ("C", "n", 1), ("D", "q", 1)}


def test_maintainer_notices(spark, world):
    rows = {tuple(r)[:4] + (tuple(r.packages),) for r in catalog.maintainer_notices(spark, world).collect()}
    url = "https://s.example/{}".format
    birds = [("social", url(1), day(2024, 6, 29)), ("social", url(6), day(2024, 5, 6)), ("digest", I1, day(2024, 5, 1)),
             ("digest", W1, day(2024, 5, 12)), ("blog", L1, day(2024, 6, 3)), ("blog", L3, None)]
    kit = [birds[0], ("social", url(7), day(2024, 5, 7)), birds[3], ("blog", L6, day(2024, 6, 7))]
    assert rows == {(who, *item, ("birds",)) for who in ("Bo", "Cy") for item in birds} | {("Ann B.", *item, ("geo.kit",)) for item in kit}
    assert L5 not in {r[2] for r in rows}  # taxa has no maintainer


def mentions(spark, rows):
    return spark.createDataFrame([(i, at(1, 1) + dt.timedelta(days=d), who, names) for i, (d, who, names) in enumerate(rows)],
                                 "post_id long, created_at timestamp, screen_name string, packages array<string>")


def test_mention_surges(spark):
    posts = [(0, "a", ["other"])] + [(5, "a", ["geo"])] * 3 + [(27, "a", ["geo"])] * 9 + [(33, "a", ["geo"])] * 5 + [(34, "a", ["geo", "new"])] * 6
    found = {tuple(r) for r in reports.mention_surges(mentions(spark, posts)).collect()}
    first = day(2024, 1, 1)
    assert found == {("geo", first + dt.timedelta(days=33), 5, 12, True), ("geo", first + dt.timedelta(days=34), 6, 14, True),
                     ("new", first + dt.timedelta(days=34), 6, 0, True)}


def test_newsletter_uplift(spark):
    issue = lambda url, d, names: ("w", url, day(2024, 1, 1) + dt.timedelta(days=d), names, ["geo"])
    issues = spark.createDataFrame([issue("early", 13, ["geo"]), issue("in", 14, ["geo", "none"]), issue("next", 15, ["bird"]), issue("late", 17, ["geo"])],
                                   "source_type string, issue_url string, issue_date date, mentions array<string>, highlights array<string>")
    posts = mentions(spark, [(0, "a", ["geo", "bird"]), (13, "a", ["geo"]), (13, None, ["geo"]), (14, "A", ["geo"]), (27, "b", ["geo", "bird"]), (29, "b", ["geo"])])
    found = {(r.issue_url, r.package, r.highlighted, r.n_before, r.n_after, r.authors_before, r.authors_after)
             for r in coverage.newsletter_uplift(issues, posts, posts).collect()}
    assert found == {("in", "geo", True, 3, 2, 1, 2), ("in", "none", False, 0, 0, 0, 0), ("next", "bird", False, 0, 1, 0, 1)}


def most_rows(plan):
    """The largest number of rows that any step of an executed plan gave out."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return most_rows(plan.executedPlan())
    below = [plan.plan()] if kind.endswith("QueryStageExec") else [plan.children().apply(i) for i in range(plan.children().size())]
    rows = plan.metrics().get("numOutputRows")
    return max([rows.get().value() if rows.isDefined() else 0, *map(most_rows, below)])


def test_newsletter_uplift_does_not_pair_issues_with_posts(spark):
    """Fifty issues and three hundred accounts, made up for the test, name one package within a few days."""
    issues = spark.createDataFrame([("w", f"i{i}", day(2024, 1, 15), ["geo"], None) for i in range(50)],
                                   "source_type string, issue_url string, issue_date date, mentions array<string>, highlights array<string>")
    posts = mentions(spark, [(0, "a", ["bird"]), (29, "a", ["bird"]), *((d, f"a{i}", ["geo"]) for i in range(300) for d in (3, 12, 16, 27 + i % 2))])
    found = coverage.newsletter_uplift(issues, posts, posts)
    assert {tuple(r)[4:] for r in found.collect()} == {(False, 600, 450, 300, 300)} and found.count() == 50
    assert most_rows(found._jdf.queryExecution().executedPlan()) < 5000
