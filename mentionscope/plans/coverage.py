"""Reports over all three kinds of source: what was covered when, and which blogs and newsletters are worth scanning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mentionscope.functions.dates import BLOG_DATE_FORMATS, ISSUE_DATE_FORMATS, parse_date
from mentionscope.functions.matching import NameTable, joined_matches
from mentionscope.functions.text import strip_whitespace
from mentionscope.operators.filters import contains_ignoring_case, exclude_self_authored
from mentionscope.operators.pages import archive_posts, digest_index, page_pass, post_bodies, readable, restrict_to
from mentionscope.operators.persist import freeze
from mentionscope.operators.sizing import broadcast_if_small
from mentionscope.plans.blog import crawled_listings, keyword_posts
from mentionscope.plans.digest import issue_packages, link_names, listed_issues
from mentionscope.settings import MonitorSettings


def dated_issues(pages: DataFrame, sources: DataFrame, names: NameTable) -> DataFrame:
    """Every crawled issue with a date that mentions a package, with its ``mentions`` and ``highlights``."""
    issues = issue_packages(pages, listed_issues(pages, sources), names)
    return issues.where(F.col("issue_date").isNotNull() & (F.size("mentions") > 0))


def coverage_report(mentions: DataFrame, pages: DataFrame, sources: DataFrame, sites: DataFrame, names: NameTable,
                    settings: MonitorSettings) -> DataFrame:
    """Per month and source: items, packages named in them, and those that the source never named before.

    ``mentions`` are the mention posts of the whole archive.  Blogs are searched for the organisation, not for
    packages, so their package counts are NULL.  Every count is taken over rows that were made distinct before, so
    no set is gathered per month.
    """
    month = lambda date: F.trunc(date, "MM").alias("month")
    posts = mentions.select(F.lit("social").alias("source"), month(F.to_date("created_at")), "packages")
    issues = dated_issues(pages, sources, names).select(F.lit("digest").alias("source"), month("issue_date"),
                                                        F.col("mentions").alias("packages"))
    items = freeze(posts.unionByName(issues))
    packages = items.select("source", "month", F.explode("packages").alias("package")).distinct()
    firsts = packages.groupBy("source", "package").agg(F.min("month").alias("month"))
    blogs = keyword_posts(pages, crawled_listings(pages, sites), settings).where(F.col("post_date").isNotNull())
    nothing = F.lit(None).cast("bigint")
    parts = [
        items.groupBy("source", "month").agg(F.count(F.lit(1)).alias("n_items"), F.lit(0).alias("n_packages"), F.lit(0).alias("n_first")),
        packages.groupBy("source", "month").agg(F.lit(0), F.count(F.lit(1)), F.lit(0)),
        firsts.groupBy("source", "month").agg(F.lit(0), F.lit(0), F.count(F.lit(1))),
        blogs.groupBy(F.lit("blog"), month("post_date")).agg(F.count(F.lit(1)), nothing, nothing),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    return rows.groupBy("month", "source").agg(*[F.sum(c).alias(c) for c in ("n_items", "n_packages", "n_first")])


def digest_source_health(pages: DataFrame, sources: DataFrame, names: NameTable) -> DataFrame:
    """Per source: index entries, and how many of them match, have a date, were crawled and name a package.

    Each count takes what the one before it took, so a sudden drop shows the stage that a new layout broke.  A source
    whose index is missing or lists nothing has zeros.
    """
    index = page_pass(readable(restrict_to(pages, sources, "index_url")))
    about = broadcast_if_small(sources.select("source_type", "layout", "url_pattern"))
    entries = freeze(digest_index(index, sources).join(about, "source_type").select(
        "source_type", "issue_url", "layout", F.regexp_like("issue_url", F.col("url_pattern")).alias("matching"),
        parse_date(F.col("date_text"), ISSUE_DATE_FORMATS).isNotNull().alias("dated")))
    issues = link_names(page_pass(readable(restrict_to(pages, entries.where("matching and dated"), "issue_url"))), names)
    named = lambda keep: F.exists("names", lambda n: n["name"].isNotNull() & keep(n))
    read = issues.select(F.col("url").alias("issue_url"), named(lambda n: F.lit(True)).alias("anywhere"),
                         named(lambda n: ~n["in_aside"]).alias("outside"))
    checked = entries.join(read, "issue_url", "left")
    stages = {"n_listed": F.lit(True), "n_matching": F.col("matching"), "n_dated": F.col("dated"),
              "n_crawled": F.col("anywhere").isNotNull(),
              "n_with_mention": F.when(F.col("layout") == "list", F.col("outside")).otherwise(F.col("anywhere"))}
    counts, passed = [], F.lit(True)
    for name, condition in stages.items():
        passed = passed & condition
        counts.append(F.count_if(passed).alias(name))
    found = checked.groupBy("source_type").agg(*counts)
    return sources.select("source_type").join(found, "source_type", "left").select(
        "source_type", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in stages])


def blog_mentions_history(pages: DataFrame, sites: DataFrame, ledger: DataFrame, settings: MonitorSettings) -> DataFrame:
    """Per site and month: third-party posts, those naming the organisation, and those reported and approved.

    A link that is listed repeatedly counts once; one listing that meets a condition is enough.  A post whose page
    was not crawled is judged by its title.
    """
    posts = exclude_self_authored(crawled_listings(pages, sites), settings.keyword).where(F.col("link").isNotNull())
    posts = freeze(posts.select("site", "month", "link", "title", parse_date(F.col("date_text"), BLOG_DATE_FORMATS).alias("post_date")))
    bodies = post_bodies(page_pass(readable(restrict_to(pages, posts, "link")))).select(
        F.col("url").alias("link"), contains_ignoring_case(F.col("body"), settings.keyword).alias("in_body"))
    seen = ledger.groupBy("post_date", strip_whitespace(F.col("title")).alias("title_key")).agg(
        F.coalesce(F.max(F.lower(F.trim("approved")) == "y"), F.lit(False)).alias("is_approved"))
    found = contains_ignoring_case(F.col("title"), settings.keyword) | F.coalesce("in_body", F.lit(False))
    listings = (posts.join(bodies, "link", "left").withColumn("found", found)
                .withColumn("title_key", strip_whitespace(F.col("title"))).join(seen, ["post_date", "title_key"], "left"))
    per_link = listings.groupBy("site", "month", "link").agg(
        F.max("found").alias("found"), F.max(F.col("found") & F.col("is_approved").isNotNull()).alias("reported"),
        F.max(F.col("found") & F.coalesce("is_approved", F.lit(False))).alias("approved"))
    return per_link.groupBy("site", "month").agg(
        F.count(F.lit(1)).alias("n_posts"), *[F.count_if(F.col(c)).alias(f"n_{c}") for c in ("found", "reported", "approved")])


def blog_package_mentions(pages: DataFrame, listings: DataFrame, names: NameTable, settings: MonitorSettings) -> DataFrame:
    """(link, package, in_title, in_body) of every tracked package that a third-party blog post names.

    ``listings`` are listed posts with ``link``, ``title`` and ``author``.  Equal titles of a link are matched once.
    """
    posts = exclude_self_authored(listings, settings.keyword).where(F.col("link").isNotNull())
    titles = freeze(posts.select("link", F.col("title").alias("text")).distinct())
    bodies = post_bodies(page_pass(readable(restrict_to(pages, titles, "link")))).select(
        F.col("url").alias("link"), F.col("body").alias("text"))
    texts = freeze(titles.withColumn("in_title", F.lit(True)).union(bodies.withColumn("in_title", F.lit(False)))
                   .where(F.col("text").isNotNull()).withColumn("part", F.xxhash64("text")))
    found = joined_matches(texts, ["link", "in_title", "part"], "text", names).select(
        "link", "in_title", F.explode("matches.name").alias("package"))
    return found.groupBy("link", "package").agg(F.max("in_title").alias("in_title"), F.max(~F.col("in_title")).alias("in_body"))


def listed_blog_posts(pages: DataFrame, listing_url: str) -> DataFrame:
    """Posts of every crawled listing page, whatever its site."""
    return archive_posts(page_pass(readable(pages.where(F.col("url").rlike(listing_url)))))


def newsletter_uplift(issues: DataFrame, mentions: DataFrame, archive: DataFrame, days: int = 14) -> DataFrame:
    """For each package in an issue: posts and accounts naming it in the ``days`` before and from the issue's date on.

    Issues whose windows reach beyond the archive are left out.  Windows are counted once per package and date, however
    many issues share them, and no post is copied into its windows.
    """
    first, last = archive.agg(F.min(F.to_date("created_at")), F.max(F.to_date("created_at"))).collect()[0]
    whole = (F.date_sub("issue_date", days) >= F.lit(first)) & (F.date_add("issue_date", days - 1) <= F.lit(last))
    named = issues.where(whole).select("source_type", "issue_url", "issue_date", "highlights", F.explode("mentions").alias("package"))
    highlighted = F.coalesce(F.array_contains("highlights", F.col("package")), F.lit(False)).alias("highlighted")
    rows = freeze(named.select("source_type", "issue_url", "package", "issue_date", highlighted))
    posts = mentions.select(F.to_date("created_at").alias("day"), "screen_name", F.explode("packages").alias("package"))
    counts = window_counts(posts, rows.select("package", F.col("issue_date").alias("day")).distinct(), days)
    found = rows.join(counts.withColumnRenamed("day", "issue_date"), ["package", "issue_date"], "left")
    return found.select("source_type", "issue_url", "package", "issue_date", "highlighted", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_before", "n_after", "authors_before", "authors_after")])


def window_counts(posts: DataFrame, wanted: DataFrame, days: int) -> DataFrame:
    """Posts and distinct accounts per package in the ``days`` before, and from, each (package, day) of ``wanted``.

    ``posts`` has a row (package, day, screen_name) per post and package.  A post enters the count of the days before at
    the day after it and leaves it ``days`` later; an account's earlier post leaves it when a later one enters, so it
    counts once.  Sums of these changes over time are the counts.  The days from a date on are the days before a later one.
    """
    daily = posts.where(F.col("day").isNotNull()).groupBy("package", "screen_name", "day").agg(F.count(F.lit(1)).alias("n"))
    later = F.lead("day").over(Window.partitionBy("package", "screen_name").orderBy("day"))
    known = F.col("screen_name").isNotNull().cast("int")
    change = lambda day, n, authors: F.struct(F.date_add(day, 1).alias("day"), n.cast("bigint").alias("n"), authors.cast("bigint").alias("authors"))
    gone = F.date_add("day", days)
    changes = (daily.withColumn("later", later)
               .select("package", F.inline(F.array(change("day", F.col("n"), known), change(gone, -F.col("n"), F.lit(0)),
                                                   change(F.least(gone, "later"), F.lit(0), -known))))
               .groupBy("package", "day").agg(F.sum("n").alias("n"), F.sum("authors").alias("authors")))
    nothing = F.lit(0).cast("bigint")
    names = ("n_before", "authors_before", "n_after", "authors_after")
    side = lambda day, *values: F.struct(day.alias("day"), *[v.alias(name) for v, name in zip(values, names, strict=True)])
    sides = changes.select("package", F.inline(F.array(
        side(F.col("day"), F.col("n"), F.col("authors"), nothing, nothing),
        side(F.date_sub("day", days), nothing, nothing, F.col("n"), F.col("authors")))), F.lit(False).alias("wanted"))
    asked = wanted.select("package", "day", *[nothing.alias(name) for name in names], F.lit(True).alias("wanted"))
    per_day = sides.union(asked).groupBy("package", "day").agg(*[F.sum(c).alias(c) for c in names], F.max("wanted").alias("wanted"))
    so_far = Window.partitionBy("package").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("package", "day", "wanted", *[F.sum(c).over(so_far).alias(c) for c in names]).where("wanted").drop("wanted")


def maintainer_notices(posts: DataFrame, issues: DataFrame, listings: DataFrame, blog_packages: DataFrame, tracked: DataFrame,
                       settings: MonitorSettings) -> DataFrame:
    """(maintainer, source, url, item_date, packages) of everything that names a maintainer's packages.

    Items that share an address are one, with the earliest date.  ``packages`` lists those of the maintainer only, so
    it is no longer than what one person maintains.
    """
    listed = exclude_self_authored(listings, settings.keyword).select(
        "link", parse_date(F.col("date_text"), BLOG_DATE_FORMATS).alias("item_date")).groupBy("link").agg(F.min("item_date").alias("item_date"))
    named = posts.select(F.lit("social").alias("source"), F.col("status_url").alias("url"), F.to_date("created_at").alias("item_date"), "packages")
    named = named.union(issues.select(F.lit("digest"), "issue_url", "issue_date", "mentions"))
    blogs = blog_packages.join(listed, "link", "left").select(F.lit("blog"), "link", "item_date", F.array("package"))
    named = freeze(named.union(blogs))
    dates = named.groupBy("source", "url").agg(F.min("item_date").alias("item_date"))
    owners = tracked.where(F.col("maintainer").isNotNull()).select(F.col("name").alias("package"), "maintainer").distinct()
    rows = named.select("source", "url", F.explode("packages").alias("package")).distinct().join(broadcast_if_small(owners), "package")
    found = rows.groupBy("maintainer", "source", "url").agg(F.array_sort(F.collect_set("package")).alias("packages"))
    return found.join(dates, ["source", "url"]).select("maintainer", "source", "url", "item_date", "packages")
