"""Row filters and flags used by the three jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionscope.functions.matching import has_term, term_pattern


def original_posts(posts: DataFrame) -> DataFrame:
    """Posts that are not reposts (the flag is pushed down to the scan)."""
    return posts.where(~F.coalesce(F.col("is_retweet"), F.lit(False)))


def post_search(posts: DataFrame, terms: Iterable[str], include_reposts: bool = False) -> DataFrame:
    """Posts containing any term as a whole term, in any case; reposts only when asked."""
    rows = posts if include_reposts else original_posts(posts)
    return rows.where(has_term(F.col("text"), term_pattern(terms)))


def author_denylist(posts: DataFrame, names: Iterable[str], col: str = "screen_name") -> DataFrame:
    """Drop rows whose whole ``col`` equals a name ignoring case; NULL authors stay."""
    lowered = sorted({n.lower() for n in names})
    if not lowered:
        return posts
    return posts.where(~F.coalesce(F.lower(F.col(col)).isin(lowered), F.lit(False)))


def contains_ignoring_case(text: Column, keyword: str) -> Column:
    """Substring test in any case; NULL text gives false."""
    return F.coalesce(F.lower(text).contains(keyword.lower()), F.lit(False))


def exclude_self_authored(posts: DataFrame, keyword: str, col: str = "author") -> DataFrame:
    """Drop posts whose author contains the keyword in any case; a NULL author is dropped too."""
    return posts.where(F.col(col).isNotNull() & ~F.lower(F.col(col)).contains(keyword.lower()))


def since_cutoff(df: DataFrame, time_col: str, cutoff) -> DataFrame:
    """Rows on or after ``cutoff`` (a literal or a column); NULL times are dropped."""
    bound = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    return df.where(F.col(time_col) >= bound)


def issue_url_filter(issues: DataFrame, pattern_col: str = "url_pattern", url_col: str = "issue_url") -> DataFrame:
    """Entries whose URL contains a match of their source's (unanchored, case-sensitive) regex."""
    return issues.where(F.expr(f"regexp_like({url_col}, {pattern_col})"))


def keyword_flags(posts: DataFrame, keyword: str, title_col: str = "title", body_col: str = "body") -> DataFrame:
    """Add ``in_title``/``in_body`` (keyword as a substring, any case); keep rows with either."""
    flagged = posts.withColumn("in_title", contains_ignoring_case(F.col(title_col), keyword)) \
                   .withColumn("in_body", contains_ignoring_case(F.col(body_col), keyword))
    return flagged.where(F.col("in_title") | F.col("in_body"))
