"""Every read-only job of the library as a function of ``(spark, base_dir)``.

``base_dir`` holds the monitoring tables as ``<name>.parquet``; parameters
come from :data:`mentionscope.settings.DEFAULT_SETTINGS` unless given.  The
jobs that write state (ledger appends, run stamps, review files, streams)
take folder paths instead and live in :mod:`mentionscope.plans.social`,
:mod:`~mentionscope.plans.blog`, :mod:`~mentionscope.plans.digest`,
:mod:`~mentionscope.plans.maintenance` and :mod:`mentionscope.streaming`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionscope import schemas
from mentionscope.functions.dates import SCRAPED_DATE_FORMATS, hour_floor, nearest_second, parse_date, utc_date
from mentionscope.functions.matching import NameTable, term_pattern
from mentionscope.functions.text import hyperlink, wrap_text as wrap_column
from mentionscope.operators import filters, pages as pg
from mentionscope.operators.generators import lookback_frontier, page_frontier as expand_pages
from mentionscope.operators.generators import month_frontier as months_between
from mentionscope.operators.generators import zip_unnest as zip_arrays
from mentionscope.operators.ledger_ops import new_rows as anti_join_ledger
from mentionscope.operators.ledger_ops import resume_point as resume_from
from mentionscope.operators.ledger_ops import source_high_water as high_water
from mentionscope.operators.mentions import collapse_per_post as collapse
from mentionscope.operators.mentions import explode_mentions as explode_names
from mentionscope.operators.mentions import credit as credit_of
from mentionscope.operators.mentions import maintainer_join as join_maintainers
from mentionscope.operators.mentions import aligned_maintainers, registry_index
from mentionscope.operators.mentions import mentions_all as match_all
from mentionscope.operators.ordering import sort_keys, with_positions
from mentionscope.operators.persist import freeze
from mentionscope.plans import blog, coverage, digest, reconciliation, reports, social
from mentionscope.plans.maintenance import latest_snapshot as newest_snapshot
from mentionscope.settings import DEFAULT_SETTINGS, MonitorSettings
from mentionscope.sources import registry as reg
from mentionscope.sources.ledger import ledger_scan as scan_ledger
from mentionscope.sources.runs import job_last_runs as last_runs
from mentionscope.sources.tables import load_table, table_path

S = DEFAULT_SETTINGS


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return load_table(spark, base_dir, name)


def _tracked(spark, base_dir, settings: MonitorSettings = S) -> DataFrame:
    return reg.registry_scan(_t(spark, base_dir, "package_registry"), settings.deny_packages)


def _names(spark, base_dir, settings: MonitorSettings = S) -> NameTable:
    return reports.tracked_names(_t(spark, base_dir, "package_registry"), settings)


def _mention_posts(spark, base_dir, settings: MonitorSettings = S) -> DataFrame:
    return reports.archive_mention_posts(_t(spark, base_dir, "social_posts"),
                                         _t(spark, base_dir, "package_registry"), settings)


def _named_posts(spark, base_dir, columns=("post_id", "created_at", "screen_name", "text", "status_url")) -> DataFrame:
    """Every post naming a package (reposts and all authors included), one per post_id."""
    posts = _t(spark, base_dir, "social_posts")
    return match_all(posts, _names(spark, base_dir)).select(*columns, "packages").dropDuplicates(["post_id"])


# -- registry ------------------------------------------------------------

def registry_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked names (trimmed, non-blank, not denied) with maintainers."""
    return _tracked(spark, base_dir).select("name", "maintainer")


def registry_denylist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry minus an exact-name deny list: here the first four non-blank names in binary order."""
    registry = _t(spark, base_dir, "package_registry")
    names = [r.package_name for r in registry.where(F.trim("package_name") != "").select("package_name")
             .distinct().orderBy("package_name").limit(4).collect()]
    return reg.registry_denylist(registry, names)


def registry_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.registry_quality(_t(spark, base_dir, "package_registry"))


def maintainer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.maintainer_profiles(_t(spark, base_dir, "package_registry"), S.people_base_url)


# -- posts ---------------------------------------------------------------

def post_search(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = filters.post_search(_t(spark, base_dir, "social_posts"), S.search_terms)
    return rows.select("post_id", "created_at", "screen_name", "text", "status_url", "is_retweet")


def recent_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.recent_cap(_t(spark, base_dir, "social_posts"), S.search_cap)


def ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.ingest_audit(_t(spark, base_dir, "social_posts"), S.search_cap)


def author_denylist(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = filters.author_denylist(_t(spark, base_dir, "social_posts"), S.deny_authors)
    return rows.select("post_id", "screen_name", "text")


def since_cutoff(spark: SparkSession, base_dir: str, cutoff: dt.datetime = dt.datetime(2024, 6, 23, 18, tzinfo=dt.timezone.utc)) -> DataFrame:
    return filters.since_cutoff(_t(spark, base_dir, "social_posts"), "created_at", cutoff).select("post_id", "created_at")


def normalize_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    ts = F.col("created_at")
    return _t(spark, base_dir, "social_posts").select(
        "post_id", nearest_second(ts).alias("second"), hour_floor(ts).alias("hour"), utc_date(ts).alias("day"))


def wrap_text(spark: SparkSession, base_dir: str) -> DataFrame:
    one = _t(spark, base_dir, "social_posts").select("post_id", "text").dropDuplicates(["post_id"])
    return one.select("post_id", wrap_column(F.col("text"), S.post_wrap_width).alias("wrapped"))


def mentions_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return _named_posts(spark, base_dir, ("post_id",))


def explode_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = explode_names(_named_posts(spark, base_dir, ("post_id", "created_at", "screen_name")))
    return rows.select("post_id", "pos", "package", "created_at", "screen_name")


def maintainer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = explode_names(_named_posts(spark, base_dir, ("post_id",)))
    return join_maintainers(rows, _tracked(spark, base_dir)).select("post_id", "pos", "package", "maintainer")


def maintainer_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    index = registry_index(reg.first_maintainers(_tracked(spark, base_dir)))
    return credit_of(_named_posts(spark, base_dir, ("post_id",)), index, key="post_id").select(
        "post_id", "credit", "n_maintainers")


def collapse_per_post(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = explode_names(_named_posts(spark, base_dir))
    return collapse(rows).select("posted_at", "status_url", "text", "author", "packages")


def link_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = _named_posts(spark, base_dir, ("post_id", "screen_name", "status_url"))
    first = F.col("packages")[0]
    return posts.select(
        "post_id",
        hyperlink(F.col("status_url"), F.lit("post")).alias("post_cell"),
        hyperlink(F.concat(F.lit(S.social_base_url), F.col("screen_name")), F.col("screen_name")).alias("author_cell"),
        hyperlink(F.concat(F.lit(S.docs_base_url), first, F.lit("/")), first).alias("docs_cell"))


def new_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    candidates = reports.post_candidates(_t(spark, base_dir, "social_posts"), _t(spark, base_dir, "package_registry"))
    return anti_join_ledger(candidates, _t(spark, base_dir, "post_ledger"), social.LEDGER_KEYS)


def social_candidates(spark: SparkSession, base_dir: str, start: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
                      end: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    rows = social.social_candidates(_t(spark, base_dir, "social_posts"), _t(spark, base_dir, "package_registry"),
                                    S, start, end, end_inclusive=False, grain="post_id")
    return rows.select("post_id", "posted_at", "author", "packages")


def post_drafts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A draft for every post the social job would report now: ledger and run log decide what is new."""
    rows = social.social_mentions(*(_t(spark, base_dir, t) for t in (
        "social_posts", "package_registry", "post_ledger", "run_log")), S)
    return rows.select("post_url", "draft")


def late_post_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_post_report(_t(spark, base_dir, "social_posts"))


def duplicate_fetch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.duplicate_fetch_report(_t(spark, base_dir, "social_posts"))


def approx_post_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_post_length_quantiles(_t(spark, base_dir, "social_posts"))


# -- analytics over mention posts ----------------------------------------

def package_mention_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.package_mention_trend(_mention_posts(spark, base_dir))


def package_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.package_reach(_mention_posts(spark, base_dir))


def maintainer_mention_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.maintainer_mention_summary(_mention_posts(spark, base_dir), _tracked(spark, base_dir))


def co_mentioned_packages(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.co_mentioned_packages(_mention_posts(spark, base_dir))


def author_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.author_activity(_mention_posts(spark, base_dir))


def approx_package_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_package_authors(_mention_posts(spark, base_dir))


def approx_top_packages(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_top_packages(_mention_posts(spark, base_dir))


# -- ledgers and runs ----------------------------------------------------

def ledger_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = scan_ledger(spark, table_path(base_dir, "post_ledger"), schemas.POST_LEDGER)
    return rows.withColumn("posted_at", nearest_second(F.col("posted_at")))


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return newest_snapshot(_t(spark, base_dir, "post_ledger"))


def ledger_review_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.ledger_review_stats(_t(spark, base_dir, "post_ledger"))


def review_order(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _t(spark, base_dir, "post_ledger").select("packages", "posted_at", "post_url")
    return with_positions(rows, sort_keys(["packages", "posted_at", "post_url"])).select(
        "pos", "packages", "posted_at", "post_url")


def review_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows in the social review layout, with empty reviewer columns."""
    return social.review_layout(_t(spark, base_dir, "post_ledger"), S).drop("post_url")


def resume_point(spark: SparkSession, base_dir: str) -> DataFrame:
    return resume_from(_t(spark, base_dir, "post_ledger"), _t(spark, base_dir, "run_log"),
                       S.as_of, S.social_lookback_days)


def job_last_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return last_runs(_t(spark, base_dir, "run_log"))


def source_high_water(spark: SparkSession, base_dir: str) -> DataFrame:
    return high_water(_t(spark, base_dir, "newsletter_sources"), _t(spark, base_dir, "digest_ledger"))


# -- blog crawl ----------------------------------------------------------

def _crawl(spark, base_dir) -> DataFrame:
    return _t(spark, base_dir, "crawled_pages")


def _parsed_where(spark, base_dir, url_regex: str | None = None) -> DataFrame:
    rows = pg.readable(_crawl(spark, base_dir))
    if url_regex:
        rows = rows.where(F.col("url").rlike(url_regex))
    return pg.page_pass(rows)


def _listing_posts(spark, base_dir) -> DataFrame:
    return pg.archive_posts(_parsed_where(spark, base_dir, pg.LISTING_URL))


def month_frontier(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookback_frontier(_t(spark, base_dir, "blog_sites"), S.as_of.date(), S.blog_lookback_days)


def page_lookup(spark: SparkSession, base_dir: str, first: dt.date = dt.date(2024, 1, 1),
                last: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    wanted = month_frontier_range(spark, base_dir, first, last).select(F.col("archive_url").alias("url")).distinct()
    return pg.page_lookup(wanted, _crawl(spark, base_dir)).select("url", "http_status", "html")


def month_frontier_range(spark, base_dir, first: dt.date, last: dt.date) -> DataFrame:
    return months_between(_t(spark, base_dir, "blog_sites"), F.lit(first), F.lit(last))


def archive_page_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.archive_page_count(_parsed_where(spark, base_dir, pg.ARCHIVE_URL))


def page_frontier(spark: SparkSession, base_dir: str) -> DataFrame:
    return expand_pages(archive_page_count(spark, base_dir))


def archive_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _listing_posts(spark, base_dir)


def post_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.post_bodies(_parsed_where(spark, base_dir))


def anchor_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.anchor_texts(_parsed_where(spark, base_dir))


def _field_of(name: str):
    return lambda element: element[name]


def zip_unnest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing pages as parallel field arrays, flattened back to one row per post."""
    parsed = _parsed_where(spark, base_dir, pg.LISTING_URL)
    fields = ["link", "date_text", "title", "author"]
    arrays = parsed.select("url", *[F.transform("page.posts", _field_of(f)).alias(f) for f in fields])
    return zip_arrays(arrays, fields)


def normalize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _listing_posts(spark, base_dir)
    return rows.select("url", "pos", "date_text", parse_date(F.col("date_text"), SCRAPED_DATE_FORMATS).alias("post_date"))


def exclude_self_authored(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = filters.exclude_self_authored(_listing_posts(spark, base_dir), S.keyword)
    return rows.select("url", "pos", "link", "title", "author")


def keyword_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    listed = freeze(_listing_posts(spark, base_dir))
    bodies = pg.post_bodies(pg.page_pass(pg.readable(pg.restrict_to(_crawl(spark, base_dir), listed, "link"))))
    # A listed post whose own page was not crawled is judged by its title.
    joined = listed.join(bodies.select(F.col("url").alias("link"), "body"), "link", "left")
    return filters.keyword_flags(joined, S.keyword).select("url", "pos", "link", "in_title", "in_body")


def blog_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    return blog.blog_backfill(_crawl(spark, base_dir), _t(spark, base_dir, "blog_sites"), S)


def crawl_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return blog.crawl_coverage(_crawl(spark, base_dir), _t(spark, base_dir, "blog_sites"), S)


def blog_site_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return blog.blog_site_activity(_crawl(spark, base_dir), _t(spark, base_dir, "blog_sites"))


# -- newsletters ---------------------------------------------------------

def _sources(spark, base_dir) -> DataFrame:
    return _t(spark, base_dir, "newsletter_sources")


def digest_index(spark: SparkSession, base_dir: str) -> DataFrame:
    sources = _sources(spark, base_dir)
    index = pg.page_pass(pg.readable(pg.restrict_to(_crawl(spark, base_dir), sources, "index_url")))
    return pg.digest_index(index, sources).select("source_type", "issue_url", "date_text")


def issue_url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return digest.listed_issues(_crawl(spark, base_dir), _sources(spark, base_dir)).select(
        "source_type", "issue_url", "date_text")


def _issue_pages(spark, base_dir) -> DataFrame:
    """Parsed pages of every listed issue (URL from an index, matching its source's pattern)."""
    issues = digest.listed_issues(_crawl(spark, base_dir), _sources(spark, base_dir))
    wanted = freeze(issues.select("issue_url").distinct())
    return pg.page_pass(pg.readable(pg.restrict_to(_crawl(spark, base_dir), wanted, "issue_url")))


def content_anchors(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.content_anchors(_issue_pages(spark, base_dir))


def highlight_anchors(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.highlight_anchors(_issue_pages(spark, base_dir))


def _issue_lists(spark, base_dir, aside_rule: str = "always") -> DataFrame:
    issues = digest.listed_issues(_crawl(spark, base_dir), _sources(spark, base_dir))
    return digest.issue_packages(_crawl(spark, base_dir), issues, _names(spark, base_dir), aside_rule)


def _page_lists(spark, base_dir) -> DataFrame:
    """(url, mentions, highlights) per issue page: first names of content links and of highlight links."""
    parsed = digest.link_names(_issue_pages(spark, base_dir), _names(spark, base_dir))
    pick = lambda keep: F.array_distinct(F.transform(
        F.filter("names", lambda n: n["name"].isNotNull() & keep(n)), lambda n: n["name"]))
    return parsed.select("url", pick(lambda n: ~n["in_aside"]).alias("mentions"),
                         pick(lambda n: n["in_highlight"]).alias("highlights"))


def mentions_first_per_anchor(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _page_lists(spark, base_dir)
    return rows.where(F.size("mentions") > 0).select("url", F.col("mentions").alias("packages"))


def mention_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _page_lists(spark, base_dir).select(
        "url", F.size("mentions").cast("int").alias("n_mentions"), F.size("highlights").cast("int").alias("n_highlights"))
    return rows.where(F.col("n_mentions") > 0)


def highlight_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _page_lists(spark, base_dir).select("url", "highlights", F.explode("mentions").alias("package"))
    return rows.select("url", "package", F.array_contains("highlights", F.col("package")).alias("highlighted"))


def union_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return _issue_lists(spark, base_dir).select("source_type", "issue_url", "mentions", "highlights")


def issue_context(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = digest.explode_issue(_issue_lists(spark, base_dir).withColumn("n_mentions", F.size("mentions").cast("int")))
    return rows.select("issue_url", "pos", "package", "source_type", "issue_date", "n_mentions")


def _drafted_issues(spark, base_dir) -> DataFrame:
    registry = _t(spark, base_dir, "package_registry")
    sources = _sources(spark, base_dir)
    starts = sources.select("source_type", F.col("start_date").alias("cutoff"))
    return digest.digest_candidates(_crawl(spark, base_dir), sources, registry, starts, S)


def digest_drafts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draft per (issue, package) row of every issue since each source's start date."""
    return _drafted_issues(spark, base_dir).select("source_type", "issue_url", "package", "highlighted", "draft")


def issue_body(spark: SparkSession, base_dir: str) -> DataFrame:
    """The issue's whole text on every row of an issue: all its packages for header sources, the highlights for list sources."""
    index = registry_index(reg.first_maintainers(_tracked(spark, base_dir)))
    rows = _issue_lists(spark, base_dir, "list_only")
    eligible = F.when(F.col("layout") == "header", F.col("mentions")).otherwise(
        F.coalesce(F.col("highlights"), F.array().cast("array<string>")))
    rows = aligned_maintainers(rows.withColumn("packages", eligible), index, ["source_type", "issue_url"],
                               "packages", "_by")
    body = digest.issue_body(F.col("packages"), F.col("_by"), S).alias("body")
    return rows.select("source_type", "issue_url", "mentions", body).select(
        "source_type", "issue_url", F.explode("mentions").alias("package"), "body")


def digest_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    sources = _sources(spark, base_dir)
    cutoffs = high_water(sources, _t(spark, base_dir, "digest_ledger"))
    issues = digest.listed_issues(_crawl(spark, base_dir), sources).where(F.col("issue_date").isNotNull())
    issues = freeze(issues.join(cutoffs, "source_type").where(F.col("issue_date") >= F.col("cutoff")))
    fetched = pg.readable(pg.restrict_to(_crawl(spark, base_dir), issues, "issue_url")).select(
        F.col("url").alias("issue_url"), F.lit(True).alias("fetched"))
    return issues.join(fetched, "issue_url", "left").select(
        "source_type", "issue_url", "issue_date", F.coalesce("fetched", F.lit(False)).alias("fetched"))


def newsletter_package_history(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _issue_lists(spark, base_dir, "list_only").where(F.col("issue_date").isNotNull())
    pairs = rows.select("source_type", "issue_url", "issue_date", "highlights",
                        F.explode("mentions").alias("package"))
    flagged = pairs.withColumn("hl", F.coalesce(F.array_contains("highlights", F.col("package")), F.lit(False)))
    return flagged.groupBy("source_type", "package").agg(
        F.countDistinct("issue_url").alias("n_issues"),
        F.countDistinct(F.when(F.col("hl"), F.col("issue_url"))).alias("n_highlighted"),
        F.min("issue_date").alias("first_issue"), F.max("issue_date").alias("last_issue"))


def cross_source_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = reports.package_rows(_mention_posts(spark, base_dir)).groupBy("package").agg(
        F.count(F.lit(1)).alias("n_posts"))
    pages = _page_lists(spark, base_dir).select("url", "highlights", F.explode("mentions").alias("package"))
    issues = pages.groupBy("package").agg(
        F.countDistinct("url").alias("n_issues"),
        F.countDistinct(F.when(F.array_contains("highlights", F.col("package")), F.col("url"))).alias("n_highlighted"))
    both = posts.join(issues, "package", "full")
    return both.select("package", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ("n_posts", "n_issues", "n_highlighted")])


# -- further reports -----------------------------------------------------

def coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage.coverage_report(_mention_posts(spark, base_dir), _crawl(spark, base_dir), _sources(spark, base_dir),
                                    _t(spark, base_dir, "blog_sites"), _names(spark, base_dir), S)


def digest_source_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage.digest_source_health(_crawl(spark, base_dir), _sources(spark, base_dir), _names(spark, base_dir))


def blog_mentions_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage.blog_mentions_history(_crawl(spark, base_dir), _t(spark, base_dir, "blog_sites"),
                                          _t(spark, base_dir, "blog_ledger"), S)


def blog_package_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    listings = coverage.listed_blog_posts(_crawl(spark, base_dir), pg.LISTING_URL)
    return coverage.blog_package_mentions(_crawl(spark, base_dir), listings, _names(spark, base_dir), S)


def docs_link_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconciliation.docs_link_mentions(_t(spark, base_dir, "social_posts"), _t(spark, base_dir, "package_registry"), S)


def social_ledger_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconciliation.social_ledger_reconciliation(*(_t(spark, base_dir, t) for t in (
        "social_posts", "package_registry", "post_ledger")), S)


def approved_announcements(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconciliation.approved_announcements(reconciliation.all_review_items(*(_t(spark, base_dir, t) for t in (
        "post_ledger", "digest_ledger", "blog_ledger"))))


def denylist_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much every package and account brings in, to decide what later runs should ignore."""
    found = social.social_candidates(_t(spark, base_dir, "social_posts"), _t(spark, base_dir, "package_registry"),
                                     S, None, None, grain="post_id")
    return reconciliation.denylist_candidates(found, _t(spark, base_dir, "post_ledger"))


def mention_surges(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.mention_surges(_mention_posts(spark, base_dir))


def newsletter_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    issues = coverage.dated_issues(_crawl(spark, base_dir), _sources(spark, base_dir), _names(spark, base_dir))
    return coverage.newsletter_uplift(issues, _mention_posts(spark, base_dir), _t(spark, base_dir, "social_posts"))


def maintainer_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """What names each maintainer's packages in posts, newsletters and blogs."""
    posts = reports.archive_mention_posts(_t(spark, base_dir, "social_posts"), _t(spark, base_dir, "package_registry"), S,
                                          ("post_id", "created_at", "status_url"))
    crawl, names = _crawl(spark, base_dir), _names(spark, base_dir)
    issues = coverage.dated_issues(crawl, _sources(spark, base_dir), names)
    listings = freeze(coverage.listed_blog_posts(crawl, pg.LISTING_URL))
    return coverage.maintainer_notices(posts, issues, listings, coverage.blog_package_mentions(crawl, listings, names, S),
                                       _tracked(spark, base_dir), S)


def search_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.search_yield(_t(spark, base_dir, "social_posts"), _names(spark, base_dir),
                                term_pattern(S.search_terms))


def uncredited_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.uncredited_mentions(_mention_posts(spark, base_dir), reg.first_maintainers(_tracked(spark, base_dir)))
