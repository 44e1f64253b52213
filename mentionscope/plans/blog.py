"""Blog job: recent third-party blog posts that name the organisation.

For every active site and month of the look-back window the month archive
gives the number of listing pages; each listing page lists posts with link,
title, date and author; each post page gives the body and the original link.
Posts by the organisation itself are dropped, the keyword is searched as a
substring of title and body, and posts already in the blog ledger (same date,
same title ignoring whitespace) are left out.

The crawl is read three times, each time cut down by a semi-join to the URLs
that the previous step asks for, so only wanted HTML is parsed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionscope import schemas
from mentionscope.functions.dates import BLOG_DATE_FORMATS, SCRAPED_DATE_FORMATS, parse_date
from mentionscope.functions.text import hyperlink, strip_whitespace, wrap_text
from mentionscope.operators.filters import exclude_self_authored, keyword_flags
from mentionscope.operators.generators import lookback_frontier, month_frontier, page_frontier
from mentionscope.operators.ledger_ops import new_rows
from mentionscope.operators.ordering import sort_keys, with_positions
from mentionscope.operators.pages import (archive_page_count, archive_posts, page_pass, post_bodies,
                                          readable, restrict_to)
from mentionscope.operators.persist import freeze
from mentionscope.operators.sizing import broadcast_if_small
from mentionscope.session import new_scratch_path
from mentionscope.settings import DEFAULT_SETTINGS, MonitorSettings
from mentionscope.sources.export import review_export
from mentionscope.sources.ledger import ledger_append, ledger_scan, stage

# A listing page: the blog's base URL and the month it lists.
SITE_LISTING = r"^(.*)/(\d{4}/\d{2})/page/\d+$"

OUTPUT_COLUMNS = ["link", "post_date", "title", "author", "in_title", "in_body", "original_link", "draft"]


def listed_posts(pages: DataFrame, months: DataFrame) -> DataFrame:
    """(site, url, pos, link, date_text, title, author) for the listing pages of the wanted months."""
    archives = freeze(months.select("site", F.col("archive_url").alias("url")))
    counts = archive_page_count(page_pass(readable(restrict_to(pages, archives))))
    listing = freeze(page_frontier(counts).join(archives.withColumnRenamed("url", "archive_url"), "archive_url"))
    listed = archive_posts(page_pass(readable(restrict_to(pages, listing, "page_url"))))
    return listed.join(listing.select("site", F.col("page_url").alias("url")), "url")


def with_bodies(pages: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts joined to their own page's body and original link; posts without a readable page drop out."""
    wanted = freeze(posts)
    bodies = post_bodies(page_pass(readable(restrict_to(pages, wanted, "link"))))
    return wanted.join(bodies.withColumnRenamed("url", "link"), "link")


def one_per_link(posts: DataFrame) -> DataFrame:
    """A post listed on several pages keeps its first listing (URL, then position)."""
    cols = [c for c in posts.columns if c != "link"]
    return posts.where(F.col("link").isNotNull()).groupBy("link").agg(
        F.min_by(F.struct(*cols), F.struct("url", "pos")).alias("r")).select("link", "r.*")


def blog_draft(title, author, link, settings: MonitorSettings):
    return F.concat_ws("\n\n", F.concat(F.coalesce(title, F.lit("")), F.lit(" by "), F.coalesce(author, F.lit(""))),
                       F.coalesce(link, F.lit("")), F.lit(settings.hashtag))


def crawled_listings(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """(site, month, url, pos, link, date_text, title, author) of every crawled listing page of any site, active or not."""
    found = pages.where(F.col("url").rlike(SITE_LISTING)).withColumn("base_url", F.regexp_extract("url", SITE_LISTING, 1))
    about = broadcast_if_small(sites.select("site", "base_url"))
    # Site and month are read from the URL again after parsing, so the crawl is read once.
    posts = archive_posts(page_pass(readable(found.join(about, "base_url", "left_semi"))))
    month = F.to_date(F.regexp_extract("url", SITE_LISTING, 2), "yyyy/MM")
    return posts.withColumn("base_url", F.regexp_extract("url", SITE_LISTING, 1)).withColumn("month", month).join(about, "base_url").drop("base_url")


def keyword_posts(pages: DataFrame, posts: DataFrame, settings: MonitorSettings,
                  window: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Listed third-party posts whose title or body names the organisation, one per link."""
    posts = posts.withColumn("post_date", parse_date(F.col("date_text"), BLOG_DATE_FORMATS))
    if window is not None:
        posts = posts.where(F.col("post_date").between(F.lit(window[0]), F.lit(window[1])))
    posts = exclude_self_authored(posts, settings.keyword)
    return one_per_link(keyword_flags(with_bodies(pages, posts), settings.keyword))


def blog_candidates(pages: DataFrame, months: DataFrame, settings: MonitorSettings,
                    window: tuple[dt.date, dt.date] | None) -> DataFrame:
    return keyword_posts(pages, listed_posts(pages, months), settings, window)


def blog_mentions(pages: DataFrame, sites: DataFrame, ledger: DataFrame,
                  settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """New rows of the blog job (lazy)."""
    as_of = settings.as_of.date()
    start = as_of - dt.timedelta(days=settings.blog_lookback_days)
    months = lookback_frontier(sites, as_of, settings.blog_lookback_days)
    found = blog_candidates(pages, months, settings, (start, as_of))
    found = found.withColumn("draft", blog_draft(F.col("title"), F.col("author"), F.col("link"), settings))
    keyed = found.withColumn("title_key", strip_whitespace(F.col("title")))
    seen = ledger.where(F.col("post_date") >= F.lit(start)).select(
        "post_date", strip_whitespace(F.col("title")).alias("title_key"))
    return new_rows(keyed, seen, ["post_date", "title_key"]).select(*OUTPUT_COLUMNS)


def blog_backfill(pages: DataFrame, sites: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every crawled month of the backfill range, no date window and no ledger."""
    months = month_frontier(sites, F.lit(settings.backfill_start), F.lit(settings.backfill_end))
    found = blog_candidates(pages, months, settings, None)
    return found.select("link", "post_date", "title", "author", "in_title", "in_body")


def crawl_coverage(pages: DataFrame, sites: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Wanted archive, listing and post URLs the crawl lacks ('missing') or could not read ('failed')."""
    months = month_frontier(sites, F.lit(settings.backfill_start), F.lit(settings.backfill_end))
    archives = freeze(months.select(F.col("archive_url").alias("url")))
    counts = archive_page_count(page_pass(readable(restrict_to(pages, archives))))
    listing = freeze(page_frontier(counts).select(F.col("page_url").alias("url")))
    links = archive_posts(page_pass(readable(restrict_to(pages, listing)))).select(F.col("link").alias("url"))
    wanted = freeze(archives.unionByName(listing).unionByName(links).where(F.col("url").isNotNull()).distinct())
    crawled = restrict_to(pages, wanted).select("url", "http_status", "html")
    looked = wanted.join(crawled, "url", "left")
    status = (F.when(F.col("http_status").isNull(), "missing")
              .when((F.col("http_status") != 200) | F.col("html").isNull(), "failed"))
    return looked.select("url", status.alias("status")).where(F.col("status").isNotNull())


def blog_site_activity(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Posts listed per site and month of the crawled listing pages."""
    posts = crawled_listings(pages, sites)
    per_link = posts.where(F.col("link").isNotNull()).groupBy("site", "month", "link").agg(
        F.min_by(F.struct("date_text", "author"), F.struct("url", "pos")).alias("r"))
    return per_link.groupBy("site", "month").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(parse_date(F.col("r.date_text"), SCRAPED_DATE_FORMATS)).alias("n_dated"),
        F.countDistinct("r.author").alias("n_authors"))


def ledger_form(rows: DataFrame, settings: MonitorSettings) -> DataFrame:
    return rows.select("post_date", wrap_text(F.col("title"), settings.title_wrap_width).alias("title"),
                       "link", "original_link", "author", "in_title", "draft",
                       F.lit(None).cast("string").alias("approved"))


def run_blog_job(spark: SparkSession, pages: DataFrame, sites: DataFrame, ledger_root: str, review_path: str,
                 settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Run the blog job against a ledger folder; returns the rows added."""
    ledger = ledger_scan(spark, ledger_root, schemas.BLOG_LEDGER)
    added = stage(spark, blog_mentions(pages, sites, ledger, settings), new_scratch_path(spark, "blog-new"))
    n = ledger_append(spark, ledger_form(added, settings), ledger_root)
    if n:
        review_sheet(spark, added, review_path, settings)
    return added


def review_sheet(spark: SparkSession, rows: DataFrame, path: str, settings: MonitorSettings) -> DataFrame:
    """Write new rows as a review sheet with live links to the post and its original; returns it read back."""
    cells = rows.select(
        "link", F.col("title").alias("whole_title"), "in_title", "post_date", hyperlink(F.col("link"), F.lit("Blog Post")).alias("post_cell"),
        hyperlink(F.col("original_link"), F.lit("Original Post")).alias("original_cell"),
        wrap_text(F.col("title"), settings.title_wrap_width).alias("title"), "author", "draft", F.lit("").alias("approved"))
    ordered = with_positions(cells, sort_keys(["post_date", "whole_title", "link"]))
    return review_export(spark, ordered.select("pos", *cells.columns[2:]), path, formula_cols=("post_cell", "original_cell"))
