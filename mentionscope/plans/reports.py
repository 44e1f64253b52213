"""Reports over the post archive, the ledgers and the crawl.

*Mention posts* are original posts (one per post_id) by authors not on the
deny list that name at least one tracked package.  Aggregations run on
narrow rows (ids, names, authors) with map-side partial aggregation, so a
package or an account holding a large share of the posts does not land on a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mentionscope.functions.dates import nearest_second
from mentionscope.functions.matching import NameTable, has_term, name_table
from mentionscope.operators.filters import original_posts
from mentionscope.operators.mentions import explode_mentions, mention_posts, mentions_all, with_packages
from mentionscope.operators.persist import freeze
from mentionscope.operators.sizing import broadcast_if_small
from mentionscope.settings import DEFAULT_SETTINGS, MonitorSettings
from mentionscope.sources.registry import registry_scan

# Relative standard error target of the distinct-author sketch (log2 of its buckets).
HLL_LG_K = 12


def tracked_names(registry: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS) -> NameTable:
    """The registry's names, ready for matching."""
    return name_table(registry_scan(registry, settings.deny_packages))


def archive_mention_posts(posts: DataFrame, registry: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS,
                          columns: tuple[str, ...] = ("post_id", "created_at", "screen_name")) -> DataFrame:
    """The columns and the packages of every mention post in the archive."""
    return mention_posts(posts, tracked_names(registry, settings), settings.deny_authors, columns)


def package_rows(mentions: DataFrame) -> DataFrame:
    """One row per mention post and package it names."""
    return explode_mentions(mentions)


def package_mention_trend(mentions: DataFrame) -> DataFrame:
    """Per package and ISO week (Monday start): posts and distinct authors."""
    rows = package_rows(mentions).withColumn("week_start", F.date_trunc("week", F.col("created_at")).cast("date"))
    return rows.groupBy("package", "week_start").agg(
        F.count(F.lit(1)).alias("n_posts"), F.countDistinct("screen_name").alias("n_authors"))


def package_reach(mentions: DataFrame) -> DataFrame:
    """Per package: posts, distinct authors, first and last mention time."""
    return package_rows(mentions).groupBy("package").agg(
        F.count(F.lit(1)).alias("n_posts"), F.countDistinct("screen_name").alias("n_authors"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))


def maintainer_mention_summary(mentions: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per maintainer: distinct mention posts naming any of their packages, and packages named."""
    owners = tracked.where(F.col("maintainer").isNotNull()).select(
        F.col("name").alias("package"), "maintainer").distinct()
    rows = package_rows(mentions).select("post_id", "package").join(broadcast_if_small(owners), "package")
    return rows.groupBy("maintainer").agg(F.countDistinct("post_id").alias("n_posts"),
                                          F.countDistinct("package").alias("n_packages"))


def name_pairs(names: Column) -> Column:
    """Unordered pairs (a < b, binary order) of the distinct names of one row."""
    sorted_names = F.array_sort(F.array_distinct(names))
    return F.flatten(F.transform(sorted_names, lambda a, i: F.transform(
        F.slice(sorted_names, i + 2, F.greatest(F.size(sorted_names) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("package_a"), b.alias("package_b")))))


def co_mentioned_packages(mentions: DataFrame) -> DataFrame:
    """Pairs of packages named in the same mention post, with the number of such posts.

    Pairs come from each post's own (bounded) list of names, so no join and
    no grouping of whole packages is involved.
    """
    pairs = mentions.select(F.explode(name_pairs(F.col("packages"))).alias("p"))
    return pairs.groupBy("p.package_a", "p.package_b").agg(F.count(F.lit(1)).alias("n_posts"))


def author_activity(mentions: DataFrame, k: int = 100) -> DataFrame:
    """The k accounts with most mention posts (rank 1..k), with distinct packages used."""
    per_author = mentions.where(F.col("screen_name").isNotNull()).groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("n_posts"))
    names = package_rows(mentions.where(F.col("screen_name").isNotNull())).groupBy("screen_name").agg(
        F.countDistinct("package").alias("n_packages"))
    top = per_author.orderBy(F.desc("n_posts"), F.asc("screen_name")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_posts"), F.asc("screen_name"))))
    return ranked.join(names, "screen_name").select(
        F.col("rank").cast("int").alias("rank"), "screen_name", "n_posts", "n_packages")


def approx_package_authors(mentions: DataFrame) -> DataFrame:
    """Estimated distinct authors per package from mergeable HLL sketches (exact for small counts)."""
    rows = package_rows(mentions).where(F.col("screen_name").isNotNull())
    sketches = rows.groupBy("package").agg(F.hll_sketch_agg("screen_name", HLL_LG_K).alias("s"))
    every = package_rows(mentions).select("package").distinct()
    return every.join(sketches, "package", "left").select(
        "package", F.coalesce(F.hll_sketch_estimate("s"), F.lit(0)).cast("bigint").alias("n_authors_est"))


def approx_top_packages(mentions: DataFrame, k: int = 20) -> DataFrame:
    """The k most mentioned packages with post counts, rank by count then name.

    The counts are exact: one partial count per package and task, merged by
    package, costs memory proportional to the registry only.
    """
    counts = package_rows(mentions).groupBy("package").agg(F.count(F.lit(1)).alias("est_posts"))
    top = counts.orderBy(F.desc("est_posts"), F.asc("package")).limit(k)
    w = Window.orderBy(F.desc("est_posts"), F.asc("package"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "package", "est_posts")


def approx_post_length_quantiles(posts: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per language (NULL its own group): approximate length quantiles in code points."""
    one = posts.select("post_id", "lang", F.char_length("text").alias("n")).dropDuplicates(["post_id"])
    qs = one.groupBy("lang").agg(F.percentile_approx("n", list(quantiles), accuracy).alias("v"))
    return qs.select("lang", F.posexplode("v").alias("i", "value")).select(
        "lang", F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("q"),
        F.col("value").cast("int").alias("value"))


def late_post_report(posts: DataFrame, lag_seconds: int = 86_400) -> DataFrame:
    """Distinct posts fetched more than the lag after they were written, with the delay in seconds."""
    delay = F.floor((F.unix_micros("fetched_at") - F.unix_micros("created_at")) / 1_000_000)
    one = posts.select("post_id", "created_at", "fetched_at").dropDuplicates(["post_id"])
    return one.select("post_id", "created_at", "fetched_at", delay.cast("bigint").alias("delay_seconds")) \
              .where(F.unix_micros("fetched_at") - F.unix_micros("created_at") > lag_seconds * 1_000_000)


def duplicate_fetch_report(posts: DataFrame) -> DataFrame:
    """Posts the search returned more than once, with their number of rows."""
    return posts.groupBy("post_id").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def ingest_audit(posts: DataFrame, cap: int) -> DataFrame:
    """One row: rows fetched, distinct posts, and whether the result cap was reached."""
    return posts.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("post_id").alias("distinct_posts")) \
                .withColumn("saturated", F.col("n") >= F.lit(cap))


def recent_cap(posts: DataFrame, n: int) -> DataFrame:
    """The n newest distinct posts (ties by post_id), ranked 1..n, as a capped search returns them."""
    one = posts.select("post_id", "created_at").dropDuplicates(["post_id"])
    order = [F.desc("created_at"), F.asc("post_id")]
    top = one.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "post_id", "created_at")


def ledger_review_stats(ledger: DataFrame) -> DataFrame:
    """Reviewer decisions per calendar month of posted_at, repeats counted."""
    mark = F.lower(F.trim(F.col("approved")))
    return ledger.groupBy(F.trunc("posted_at", "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(mark == "y", 1)).alias("n_accepted"),
        F.count(F.when(mark == "n", 1)).alias("n_rejected"),
        F.count(F.when(~F.coalesce(mark.isin("y", "n"), F.lit(False)), 1)).alias("n_open"))


def post_candidates(posts: DataFrame, registry: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every post naming a package, one per post_id: packages newline-joined, time to the second."""
    one = mentions_all(posts, tracked_names(registry, settings)).select(
        "post_id", "packages", "created_at").dropDuplicates(["post_id"])
    return one.select("post_id", F.array_join("packages", "\n").alias("packages"),
                      nearest_second(F.col("created_at")).alias("posted_at"))


def mention_surges(mentions: DataFrame, days: int = 28, least: int = 5, times: int = 3) -> DataFrame:
    """Per package and day: posts, those of the ``days`` before, and whether the day stands out.

    It does with at least ``least`` posts and more than ``times`` the daily average before.  The archive's first days
    have too little before them and are left out.  Posts are counted per day first, so a window slides over days."""
    day = F.to_date("created_at").alias("day")
    mentions = freeze(mentions.select(day, "packages"))
    first = mentions.agg(F.min("day")).collect()[0][0]
    daily = package_rows(mentions).groupBy("package", "day").agg(F.count(F.lit(1)).alias("n_posts"))
    before = Window.partitionBy("package").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    rows = daily.withColumn("n_before", F.coalesce(F.sum("n_posts").over(before), F.lit(0)))
    stands_out = (F.col("n_posts") >= least) & (F.col("n_posts") * days > times * F.col("n_before"))
    return rows.where(F.date_sub("day", days) >= F.lit(first)).select("package", "day", "n_posts", "n_before", stands_out.alias("is_surge"))


def search_yield(posts: DataFrame, names: NameTable, term_regex: str) -> DataFrame:
    """Per UTC day: original posts the search terms find, and how many of them name a tracked package.

    A falling share means the terms pull in noise or the registry misses names people use.
    """
    searched = original_posts(posts).where(has_term(F.col("text"), term_regex)).select(
        "post_id", F.to_date("created_at").alias("day"), "text").dropDuplicates(["post_id"])
    found = with_packages(searched, names).select("post_id", "day", (F.size("packages") > 0).alias("named"))
    return found.groupBy("day").agg(F.count(F.lit(1)).alias("n_search_posts"),
                                    F.count(F.when(F.col("named"), 1)).alias("n_with_package"))


def uncredited_mentions(mentions: DataFrame, first_maint: DataFrame) -> DataFrame:
    """Packages named in mention posts whose first registry row has no maintainer, with post counts."""
    missing = first_maint.where(F.col("maintainer").isNull()).select(F.col("name").alias("package"))
    rows = package_rows(mentions).join(broadcast_if_small(missing), "package")
    return rows.groupBy("package").agg(F.count(F.lit(1)).alias("n_posts"),
                                       F.max("created_at").alias("last_seen"))
