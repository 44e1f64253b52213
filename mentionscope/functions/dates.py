"""Turning scraped text into dates, and timestamps into comparable keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted scraped date layouts, full or three-letter English month names, any case;
# a month and year alone is read as the first day of the month.
SCRAPED_DATE_FORMATS = (
    "MMMM d, yyyy", "MMM d, yyyy",
    "d MMMM yyyy", "d MMM yyyy",
    "MMMM yyyy", "MMM yyyy",
    "yyyy-MM-dd",
)
# Dates of blog archive listings: a post carries a full date.
BLOG_DATE_FORMATS = ("MMMM d, yyyy", "MMM d, yyyy", "d MMMM yyyy", "yyyy-MM-dd")
# Newsletter index dates: day-month-year, or month-year read as its first day.
ISSUE_DATE_FORMATS = ("d MMMM yyyy", "d MMM yyyy", "MMMM yyyy", "MMM yyyy")


def parse_date(text: Column, formats: tuple[str, ...] = SCRAPED_DATE_FORMATS) -> Column:
    """First layout that reads the whole trimmed text; impossible dates and junk give NULL."""
    s = F.trim(text)
    return F.coalesce(*[F.try_to_date(s, f) for f in formats])


def nearest_second(ts: Column) -> Column:
    """Round half up to the second: 00:00:06.5 gives 00:00:07."""
    return F.date_trunc("second", ts + F.expr("INTERVAL 500 MILLISECONDS"))


def hour_floor(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)
