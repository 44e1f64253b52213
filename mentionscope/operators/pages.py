"""Jobs over a crawl table ``pages(url, http_status, html)``.

A *page pass* parses each page once on the executors (``mapInArrow`` over
Arrow batches) and yields every field the jobs read as one struct column, so
the HTML is dropped straight after extraction.  Catalyst cannot push filters
through the pass, so callers cut the crawl down to the wanted URLs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionscope.functions.html_extract import extract_batches
from mentionscope.operators.sizing import broadcast_if_small

PAGE_STRUCT = (
    "struct<links: array<struct<text: string, href: string, in_aside: boolean, in_highlight: boolean>>, "
    "last_text: string, "
    "posts: array<struct<link: string, date_text: string, title: string, author: string>>, "
    "has_entry: boolean, entry_body: string, entry_link: string, "
    "header_entries: array<struct<text: string, href: string>>, "
    "list_entries: array<struct<text: string, href: string>>>")
PARSED_SCHEMA = f"url string, page {PAGE_STRUCT}"

# URL shapes of blog month archives and of their listing pages.
ARCHIVE_URL = r"/\d{4}/\d{2}$"
LISTING_URL = r"/page/\d+$"


def readable(pages: DataFrame) -> DataFrame:
    """Rows whose fetch succeeded and which hold a body."""
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def restrict_to(pages: DataFrame, wanted: DataFrame, url_col: str = "url") -> DataFrame:
    """Crawl rows whose URL is among ``wanted[url_col]``.

    A semi-join: the wanted URLs are broadcast when counted small, so the
    crawl is filtered where it is read and its HTML is never shuffled.
    """
    keys = wanted.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    return pages.join(broadcast_if_small(keys), "url", "left_semi")


def page_pass(pages: DataFrame) -> DataFrame:
    """(url, html) -> (url, page): all extracted fields of each page."""
    return pages.select("url", "html").mapInArrow(extract_batches, PARSED_SCHEMA)


def parse_readable(pages: DataFrame) -> DataFrame:
    return page_pass(readable(pages))


def page_lookup(frontier: DataFrame, pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Each wanted URL with the crawled status and body; NULL for a miss."""
    found = restrict_to(pages, frontier, url_col).select(
        F.col("url").alias(url_col), "http_status", "html")
    return frontier.join(found, url_col, "left")


def archive_page_count(parsed: DataFrame) -> DataFrame:
    """(url, last_page): the pager's ``.last`` number; 1 without a pager; NULL if not a number."""
    text = F.col("page.last_text")
    number = F.when(F.trim(text).rlike(r"^[+-]?\d+$"), F.expr("try_cast(trim(page.last_text) AS INT)"))
    return parsed.select("url", F.when(text.isNull(), F.lit(1)).otherwise(number).alias("last_page"))


def archive_posts(parsed: DataFrame) -> DataFrame:
    """One row per ``.post`` element of a listing page, with its own fields."""
    return parsed.select("url", F.posexplode("page.posts").alias("i", "p")).select(
        "url", (F.col("i") + 1).cast("int").alias("pos"),
        F.col("p.link").alias("link"), F.col("p.date_text").alias("date_text"),
        F.col("p.title").alias("title"), F.col("p.author").alias("author"))


def post_bodies(parsed: DataFrame) -> DataFrame:
    """Text of the first ``.entry`` element and the first ``strong a`` link inside it."""
    return parsed.where(F.col("page.has_entry")).select(
        "url", F.col("page.entry_body").alias("body"), F.col("page.entry_link").alias("original_link"))


def _links(parsed: DataFrame, keep=None) -> DataFrame:
    rows = parsed.select("url", F.posexplode("page.links").alias("i", "l"))
    if keep is not None:
        rows = rows.where(keep(F.col("l")))
    return rows.select("url", (F.col("i") + 1).cast("int").alias("pos"), F.col("l.text").alias("anchor"))


def anchor_texts(parsed: DataFrame) -> DataFrame:
    """Visible text of every link, in document order (pos from 1)."""
    return _links(parsed)


def content_anchors(parsed: DataFrame) -> DataFrame:
    """As :func:`anchor_texts` without links inside an ``aside``; pos keeps all-link numbering."""
    return _links(parsed, lambda l: ~l["in_aside"])


def highlight_anchors(parsed: DataFrame) -> DataFrame:
    """Links in the ``ul`` right after the element with id ``highlight``."""
    return _links(parsed, lambda l: l["in_highlight"])


def digest_index(parsed_index: DataFrame, sources: DataFrame) -> DataFrame:
    """Issues listed on each source's index page.

    Entries are header links (``header`` layout) or ``li > p`` paragraphs
    (``list`` layout); ``issue_url`` is ``base_path + href``; ``date_text`` is
    the first match of the source's ``date_pattern`` in the entry text.  A
    repeated URL keeps its first entry in document order.
    """
    src = broadcast_if_small(sources.select("source_type", "index_url", "base_path", "layout", "date_pattern"))
    listed = parsed_index.join(src, parsed_index["url"] == src["index_url"]).select(
        "source_type", "base_path", "date_pattern",
        F.when(F.col("layout") == "header", F.col("page.header_entries"))
         .otherwise(F.col("page.list_entries")).alias("entries"))
    numbered = listed.select(
        "source_type",
        F.transform("entries", lambda e, i: F.struct(
            (i + 1).alias("pos"),
            F.concat(F.col("base_path"), e["href"]).alias("issue_url"),
            F.regexp_substr(e["text"], F.col("date_pattern")).alias("date_text"))).alias("entries"))
    rows = numbered.select("source_type", F.inline("entries"))
    return (rows.where(F.col("issue_url").isNotNull())
            .groupBy("source_type", "issue_url")
            .agg(F.min_by("date_text", "pos").alias("date_text")))
