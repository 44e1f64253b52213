"""Declared schemas of the input tables and of the ledgers the jobs write."""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SOCIAL_POSTS = _schema(
    ("post_id", LongType()), ("created_at", TimestampType()), ("fetched_at", TimestampType()),
    ("screen_name", StringType()), ("text", StringType()), ("status_url", StringType()),
    ("urls_expanded_url", ArrayType(StringType())), ("is_retweet", BooleanType()),
    ("lang", StringType()))

CRAWLED_PAGES = _schema(
    ("url", StringType()), ("fetched_at", TimestampType()), ("http_status", IntegerType()),
    ("html", StringType()))

PACKAGE_REGISTRY = _schema(
    ("package_name", StringType()), ("maintainer", StringType()), ("description", StringType()),
    ("added_on", DateType()))

BLOG_SITES = _schema(
    ("site", StringType()), ("base_url", StringType()), ("title", StringType()),
    ("added_at", TimestampType()), ("active", BooleanType()))

NEWSLETTER_SOURCES = _schema(
    ("source_type", StringType()), ("index_url", StringType()), ("base_path", StringType()),
    ("layout", StringType()), ("url_pattern", StringType()), ("date_pattern", StringType()),
    ("start_date", DateType()))

POST_LEDGER = _schema(
    ("packages", StringType()), ("posted_at", TimestampType()), ("author", StringType()),
    ("text", StringType()), ("post_url", StringType()), ("credit", StringType()),
    ("draft", StringType()), ("approved", StringType()), ("sheet_label", StringType()))

BLOG_LEDGER = _schema(
    ("post_date", DateType()), ("title", StringType()), ("link", StringType()),
    ("original_link", StringType()), ("author", StringType()), ("in_title", BooleanType()),
    ("draft", StringType()), ("approved", StringType()))

DIGEST_LEDGER = _schema(
    ("source_type", StringType()), ("issue_date", DateType()), ("package", StringType()),
    ("issue_url", StringType()), ("highlighted", BooleanType()), ("draft", StringType()),
    ("approved", StringType()))

RUN_LOG = _schema(
    ("pipeline", StringType()), ("check_time", TimestampType()), ("rows_added", LongType()))

REGISTRY_DOCUMENTS = _schema(("file_name", StringType()), ("document", StringType()))

HOURLY_COUNTS = _schema(("package", StringType()), ("window_start", TimestampType()), ("n_posts", LongType()))

ADDED_COUNTS = _schema(
    ("package", StringType()), ("window_start", TimestampType()), ("n_added", LongType()),
    ("posted_at", TimestampType()))

TABLES = {
    "social_posts": SOCIAL_POSTS,
    "crawled_pages": CRAWLED_PAGES,
    "package_registry": PACKAGE_REGISTRY,
    "registry_documents": REGISTRY_DOCUMENTS,
    "blog_sites": BLOG_SITES,
    "newsletter_sources": NEWSLETTER_SOURCES,
    "post_ledger": POST_LEDGER,
    "blog_ledger": BLOG_LEDGER,
    "digest_ledger": DIGEST_LEDGER,
    "run_log": RUN_LOG,
}
