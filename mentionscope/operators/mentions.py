"""Registry-name matching over posts and newsletter issues, and the per-post summaries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionscope.functions.dates import nearest_second
from mentionscope.functions.matching import NameTable, joined_matches, name_table
from mentionscope.operators.filters import author_denylist, original_posts
from mentionscope.operators.sizing import broadcast_if_small


def with_packages(posts: DataFrame, names: NameTable, text_col: str = "text", out: str = "packages",
                  key: str = "post_id") -> DataFrame:
    """Add every distinct registry name in the text, by first occurrence (empty when none).

    Names are matched on one row per ``key`` (copies of a row share their text) and joined back.
    """
    texts = posts.select(key, text_col).dropDuplicates([key])
    found = joined_matches(texts, [key], text_col, names).select(
        key, F.array_distinct(F.transform("matches", lambda m: m["name"])).alias(out))
    return posts.drop(out).join(found, key, "left").withColumn(
        out, F.coalesce(F.col(out), F.array().cast("array<string>")))


def mentions_all(posts: DataFrame, names: NameTable, text_col: str = "text", out: str = "packages",
                 key: str = "post_id") -> DataFrame:
    """Add every distinct registry name in the text, by first occurrence; keep rows with one."""
    return with_packages(posts, names, text_col, out, key).where(F.size(out) > 0)


def mention_posts(posts: DataFrame, names: NameTable, deny_authors: Iterable[str],
                  columns: tuple[str, ...] = ("post_id", "created_at", "screen_name")) -> DataFrame:
    """Original posts naming a tracked package, one row per post_id.

    Reposts and denied authors are dropped and names matched before the
    de-duplication, and only the needed columns are shuffled by it.
    """
    matched = mentions_all(author_denylist(original_posts(posts), deny_authors), names)
    return matched.select(*columns, "packages").dropDuplicates(["post_id"])


def explode_mentions(df: DataFrame, col: str = "packages") -> DataFrame:
    """One row per matched package; ``pos`` (from 1) keeps the match order."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.posexplode(col).alias("pos", "package")) \
             .withColumn("pos", (F.col("pos") + 1).cast("int"))


def maintainer_join(mentions: DataFrame, tracked: DataFrame) -> DataFrame:
    """Left join on package name; a name listed k times yields k rows."""
    reg = broadcast_if_small(tracked.select(F.col("name").alias("package"), "maintainer"))
    return mentions.join(reg, "package", "left")


def mention_counts(issues: DataFrame) -> DataFrame:
    """Add ``n_mentions``/``n_highlights`` (distinct non-empty names); drop issues without mentions."""
    count = lambda c: F.size(F.array_remove(F.coalesce(F.col(c), F.array().cast("array<string>")), "")).cast("int")
    return issues.withColumn("n_mentions", count("mentions")) \
                 .withColumn("n_highlights", count("highlights")) \
                 .where(F.col("n_mentions") > 0)


def highlight_flag(df: DataFrame, package_col: str = "package", highlights_col: str = "highlights") -> DataFrame:
    """Whether the package is among its issue's highlights; never NULL."""
    return df.withColumn("highlighted", F.coalesce(F.array_contains(F.col(highlights_col), F.col(package_col)),
                                                   F.lit(False)))


def collapse_per_post(mentions: DataFrame) -> DataFrame:
    """One row per (second, text, status_url): packages newline-joined in match order, first author."""
    keyed = mentions.withColumn("posted_at", nearest_second(F.col("created_at")))
    return keyed.groupBy("posted_at", "text", "status_url").agg(
        F.array_join(F.transform(F.array_sort(F.array_distinct(F.collect_list(F.struct("pos", "package")))),
                                 lambda s: s["package"]), "\n").alias("packages"),
        F.min_by("screen_name", "pos").alias("author"))


def credit_line(maintainers_in_order) -> F.Column:
    """Distinct non-NULL names in first-seen order joined by ' and '; NULL when none."""
    names = F.array_distinct(F.filter(maintainers_in_order, lambda m: m.isNotNull()))
    return F.when(F.size(names) > 0, F.array_join(names, " and "))


class RegistryIndex:
    """What a job needs of the registry: the names to match, and (name, maintainer) of each name's first row."""

    def __init__(self, names: NameTable, first: DataFrame):
        self.names = names
        self.first = first


def registry_index(first_maint: DataFrame) -> RegistryIndex:
    return RegistryIndex(name_table(first_maint), first_maint)


def credit(posts: DataFrame, index: RegistryIndex, key: str, packages_col: str = "packages") -> DataFrame:
    """Add ``credit`` and ``n_maintainers``: each package's first registry maintainer,
    NULLs and repeats dropped in first-seen order, joined by ' and '.

    The packages are exploded, joined to the first maintainers and gathered again
    per ``key`` (one row per key), in package order.
    """
    firsts = broadcast_if_small(index.first.select(F.col("name").alias("_p"), F.col("maintainer").alias("_m")))
    rows = posts.select(key, F.posexplode(packages_col).alias("_i", "_p")).join(firsts, "_p")
    names = rows.where(F.col("_m").isNotNull()).groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("_i", "_m"))).alias("_s"))
    ordered = names.select(key, F.array_distinct(F.transform("_s", lambda x: x["_m"])).alias("_names"))
    joined = posts.join(ordered, key, "left").withColumn(
        "_names", F.coalesce("_names", F.array().cast("array<string>")))
    return joined.withColumn("credit", F.when(F.size("_names") > 0, F.array_join("_names", " and "))) \
                 .withColumn("n_maintainers", F.size("_names").cast("int")).drop("_names")


def with_maintainer(df: DataFrame, index: RegistryIndex, package_col: str = "package",
                    out: str = "maintainer") -> DataFrame:
    """Add the first registry maintainer of each row's package."""
    firsts = broadcast_if_small(index.first.select(F.col("name").alias(package_col), F.col("maintainer").alias(out)))
    return df.join(firsts, package_col, "left")


def aligned_maintainers(df: DataFrame, index: RegistryIndex, keys: list[str], names_col: str,
                        out: str) -> DataFrame:
    """Add ``out``: the first registry maintainer of each name in ``names_col``, position by position.

    The names are exploded, joined to the first maintainers and gathered again per
    ``keys`` (one row per key) in their original order.  NULL lists stay NULL.
    """
    firsts = broadcast_if_small(index.first.select(F.col("name").alias("_p"), F.col("maintainer").alias("_m")))
    rows = df.select(*keys, F.posexplode(names_col).alias("_i", "_p")).join(firsts, "_p", "left")
    gathered = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_i", "_m"))).alias("_s"))
    aligned = gathered.select(*keys, F.transform("_s", lambda x: x["_m"]).alias(out))
    joined = df.drop(out).join(aligned, keys, "left")
    empty = F.array().cast("array<string>")
    return joined.withColumn(out, F.when(F.col(names_col).isNotNull(), F.coalesce(F.col(out), empty)))
