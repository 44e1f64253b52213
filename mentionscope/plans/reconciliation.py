"""Holding the post archive, the registry and the ledgers against each other."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mentionscope.functions.matching import joined_matches, name_table
from mentionscope.operators.filters import author_denylist, original_posts
from mentionscope.operators.persist import freeze
from mentionscope.operators.sizing import broadcast_if_small
from mentionscope.plans.social import social_candidates
from mentionscope.settings import MonitorSettings
from mentionscope.sources.ledger import ledger_rewrite, ledger_scan
from mentionscope.sources.registry import registry_scan


def docs_link_mentions(posts: DataFrame, registry: DataFrame, settings: MonitorSettings) -> DataFrame:
    """(post_id, package, created_at, author, in_text) of posts that link to a tracked package's documentation.

    The name in an address ends at its first ``/``, ``?`` or ``#``.  It is a join key, so texts are searched for
    names only where a link was found.
    """
    names = name_table(registry_scan(registry, settings.deny_packages))
    rows = author_denylist(original_posts(posts), settings.deny_authors)
    address = f"^{re.escape(settings.docs_base_url)}([^/?#]+)"
    linked = rows.select("post_id", "created_at", F.col("screen_name").alias("author"), "text",
                         F.explode("urls_expanded_url").alias("link"))
    linked = linked.where(F.col("link").startswith(settings.docs_base_url)).withColumn(
        "package", F.regexp_extract("link", address, 1))
    known = broadcast_if_small(names.names.select(F.col("name").alias("package")))
    found = freeze(linked.join(known, "package", "left_semi").dropDuplicates(["post_id", "package"]))
    texts = found.select("post_id", "text").dropDuplicates(["post_id"])
    named = joined_matches(texts, ["post_id"], "text", names).select("post_id", F.explode("matches.name").alias("package"))
    return found.join(named.distinct().withColumn("named", F.lit(True)), ["post_id", "package"], "left").select(
        "post_id", "package", "created_at", "author", F.coalesce("named", F.lit(False)).alias("in_text"))


def _package_set(packages: Column) -> Column:
    """The same text for lists that differ in order and repeats only."""
    return F.array_join(F.array_sort(F.array_distinct(F.split(packages, "\n"))), "\n")


def social_ledger_reconciliation(posts: DataFrame, registry: DataFrame, ledger: DataFrame,
                                 settings: MonitorSettings) -> DataFrame:
    """(post_url, status, packages_now) where the archive and the ledger disagree.

    ``unreported``: the ledger lacks a post that was due.  ``unmatched``: it has one that no longer matches.
    ``changed``: today's registry gives other packages.  Both sides meet as rows of URL and package set, which are
    counted together first, so a URL that fills the ledger is one row per set.
    """
    newest = ledger.agg(F.max("posted_at")).collect()[0][0]
    due = F.coalesce(F.col("posted_at") <= F.lit(newest), F.lit(False))
    now = social_candidates(posts, registry, settings, None, None).select(
        "post_url", _package_set(F.col("packages")).alias("set"), "packages", due.alias("due"), F.lit(False).alias("stored"))
    then = ledger.select("post_url", _package_set(F.col("packages")).alias("set"), F.lit(None).cast("string").alias("packages"),
                         F.lit(False).alias("due"), F.lit(True).alias("stored"))
    sets = now.union(then).groupBy("post_url", "set").agg(
        F.max("packages").alias("packages"), F.max("due").alias("due"), F.max("stored").alias("stored"))
    agrees = F.col("stored") & F.col("packages").isNotNull()
    urls = sets.groupBy("post_url").agg(F.max("packages").alias("packages_now"), F.max("due").alias("due"),
                                        F.max("stored").alias("stored"), F.max(agrees).alias("agrees"))
    status = (F.when(F.col("packages_now").isNull(), "unmatched").when(~F.col("stored"), F.when(F.col("due"), "unreported"))
              .when(~F.col("agrees"), "changed"))
    return urls.select("post_url", status.alias("status"), "packages_now").where(F.col("status").isNotNull())


def even_text(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def review_items(ledger: DataFrame, source: str, date: str, subject: str, url: str) -> DataFrame:
    """Ledger rows in the form that all three ledgers share: source, item_date, subject, url, draft, mark.

    White space in the subject is evened out, so that wrapping makes no difference; ``mark`` is the reviewer's, trimmed
    and in lower case, NULL if there is none."""
    mark = F.lower(F.trim("approved"))
    return ledger.select(F.lit(source).alias("source"), F.to_date(date).alias("item_date"), even_text(F.col(subject)).alias("subject"),
                         F.col(url).alias("url"), "draft", F.when(mark != "", mark).alias("mark"))


def all_review_items(posts: DataFrame, issues: DataFrame, blogs: DataFrame) -> DataFrame:
    """The rows of the post, digest and blog ledgers as :func:`review_items`."""
    return (review_items(posts, "social", "posted_at", "packages", "post_url")
            .union(review_items(issues, "digest", "issue_date", "package", "issue_url"))
            .union(review_items(blogs, "blog", "post_date", "title", "link")))


ITEM_KEY = ["source", "item_date", "subject", "url"]


def approved_announcements(items: DataFrame) -> DataFrame:
    """What reviewers approved, each item once, with a draft that is not blank if any of its approved rows has one."""
    filled = F.trim("draft") != ""
    return items.where("mark = 'y'").groupBy(*ITEM_KEY).agg(F.max(F.struct(filled.alias("filled"), "draft")).alias("best")).select(
        *ITEM_KEY, "best.draft")


def denylist_candidates(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per package and account: posts it brings in, and how reviewers judged those in the ledger.

    ``candidates`` are all matched posts (author, packages).  A ledger post is approved if any of its rows is, and
    rejected if one is and none is approved."""
    mark = F.lower(F.trim("approved"))
    verdicts = ledger.groupBy("post_url").agg(
        F.coalesce(F.max(mark == "y"), F.lit(False)).alias("yes"), F.coalesce(F.max(mark == "n"), F.lit(False)).alias("no"))

    def names(rows: DataFrame, *keep: str) -> DataFrame:
        named = F.transform(F.split("packages", "\n"), lambda p: F.struct(F.lit("package").alias("kind"), F.trim(p).alias("name")))
        account = F.array(F.struct(F.lit("account").alias("kind"), F.lower("author").alias("name")))
        return rows.select(*keep, F.inline(F.array_distinct(F.concat(named, account)))).where("name is not null and name <> ''")

    reported = names(ledger, "post_url").distinct().join(verdicts, "post_url")
    zero = F.lit(0).cast("bigint")
    counts = names(candidates).groupBy("kind", "name").agg(
        F.count(F.lit(1)).alias("n_archive"), zero.alias("n_reported"), zero.alias("n_approved"), zero.alias("n_rejected"))
    counts = counts.union(reported.groupBy("kind", "name").agg(
        zero, F.count(F.lit(1)), F.count_if(F.col("yes")), F.count_if(F.col("no") & ~F.col("yes"))))
    return counts.groupBy("kind", "name").agg(*[F.sum(c).alias(c) for c in counts.columns[2:]])


# The columns of each ledger that make up its review items.
REVIEW_FORMS = {"social": ("posted_at", "packages", "post_url"), "digest": ("issue_date", "package", "issue_url"),
                "blog": ("post_date", "title", "link")}


def import_marks(spark: SparkSession, ledger_root: str, schema: StructType, source: str, sheet: DataFrame) -> None:
    """Carry the marks of a returned review sheet into its ledger, keeping every row and all other columns.

    A mark holds for every row of its item.  If marks differ, y wins, then n, then the first in binary order.  An item
    without a mark keeps what it has, and importing a sheet again changes nothing.
    """
    form = REVIEW_FORMS[source]
    rank = F.when(F.col("mark") == "y", 0).when(F.col("mark") == "n", 1).otherwise(2)
    marks = review_items(sheet, source, *form).where(F.col("mark").isNotNull()).groupBy(F.struct(*ITEM_KEY).alias("item")).agg(
        F.min(F.struct(rank.alias("rank"), "mark"))["mark"].alias("mark"))
    ledger = ledger_scan(spark, ledger_root, schema)
    item = F.struct(F.lit(source).alias("source"), F.to_date(form[0]).alias("item_date"), even_text(F.col(form[1])).alias("subject"),
                    F.col(form[2]).alias("url"))
    marked = ledger.withColumn("item", item).join(marks, "item", "left").withColumn("approved", F.coalesce("mark", "approved"))
    ledger_rewrite(spark, marked.select(*schema.fieldNames()), ledger_root)


def item_marks(items: DataFrame) -> DataFrame:
    """Per review item: the mark its ledger rows carry and how many rows there are."""
    return items.groupBy(*ITEM_KEY).agg(F.min("mark").alias("approved"), F.count(F.lit(1)).alias("n_rows"))
