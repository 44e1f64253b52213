"""The crawl as a table in buckets by URL.

Jobs look pages up by their URLs.  While these are few they are broadcast; beyond that, both sides are shuffled, and
the crawl's HTML with them.  In a table whose buckets follow the URL, pages lie where the join wants them already:
only the wanted URLs move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_crawl(pages: DataFrame, table: str, path: str, buckets: int) -> None:
    """Write ``pages`` as ``table``, its files at ``path``.  Take at least as many buckets as a join has shuffle partitions."""
    (pages.repartition(buckets, "url").write.mode("errorifexists").option("path", path)
     .bucketBy(buckets, "url").sortBy("url").saveAsTable(table))


def load_crawl(spark: SparkSession, table: str) -> DataFrame:
    """The crawl table, to be passed to the page jobs in place of a Parquet folder."""
    return spark.table(table)
