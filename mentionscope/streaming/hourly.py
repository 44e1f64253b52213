"""Streaming hourly mention counts per package, tolerant of late posts.

The stream lets every post through once per post_id.  Its watermark trails the
newest post time by the allowed lateness; a post arriving further behind is
dropped rather than counted twice, so counts are never too high.  Each
micro-batch matches its posts, counts them per package and UTC hour of
``created_at`` and appends these counts to a ledger under the batch's name, so a
replayed batch adds nothing.  A post is counted in the one batch that let it
through, so a window's count is the sum over batches.

Once the newest post is the lateness past the end of an hour, no later batch can
add to it.  Such hours are finished: each goes, with its final counts, to a
ledger of their own, in the batch that finished it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionscope import schemas
from mentionscope.functions.matching import NameTable, joined_matches, name_table
from mentionscope.operators.filters import author_denylist, original_posts
from mentionscope.settings import DEFAULT_SETTINGS, MonitorSettings
from mentionscope.sources.ledger import ledger_append, ledger_log, ledger_scan, live_writes
from mentionscope.sources.registry import registry_scan

HOURLY = schemas.HOURLY_COUNTS
# Counts as stored per batch; one row per batch has no package and the batch's newest post time.
ADDED = schemas.ADDED_COUNTS


def batch_counts(posts: DataFrame, names: NameTable) -> DataFrame:
    """(package, window_start, n_added) of a static batch of unique posts, whose texts need no joining back."""
    texts = posts.select("post_id", F.date_trunc("hour", "created_at").alias("window_start"), "text")
    found = joined_matches(texts, ["post_id", "window_start"], "text", names).select(
        "window_start", F.explode(F.array_distinct("matches.name")).alias("package"))
    return found.groupBy("package", "window_start").agg(F.count(F.lit(1)).alias("n_added"))


def newest_post(spark: SparkSession, table_root: str, before: str | None = None) -> dt.datetime | None:
    """Time of the newest post that the stream has seen, or had seen before the batch of this name."""
    writes = live_writes(ledger_log(spark, f"{table_root}/added") or [])
    earlier = writes[:next((i for i, w in enumerate(writes) if w.batch == before), len(writes))]
    return max((w.newest for w in earlier if w.newest is not None), default=None)


def _finish_hours(spark: SparkSession, table_root: str, batch: str, lateness: str, former: dt.datetime | None) -> None:
    """Append the hours that this batch finished to their ledger; ``former`` is the newest post before it."""
    newest = newest_post(spark, table_root)
    if newest is None or newest == former:
        return
    closed = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {lateness}")
    hours = hourly_table(spark, table_root).where(closed <= F.lit(newest))
    if former is not None:
        hours = hours.where(closed > F.lit(former))
    _append(spark, hours, f"{table_root}/finished", batch)


def _append(spark: SparkSession, rows: DataFrame, root: str, name: str) -> None:
    """Append to a ledger rows that are computed once, though they are counted first."""
    rows.persist()
    try:
        ledger_append(spark, rows, root, name=name)
    finally:
        rows.unpersist()


def start_hourly_stream(spark: SparkSession, landing: str, registry: DataFrame, table_root: str,
                        checkpoint: str, settings: MonitorSettings = DEFAULT_SETTINGS, lateness: str | None = None,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count the posts arriving in ``landing``.  ``table_root`` holds the counts of one checkpoint only."""
    names = name_table(registry_scan(registry, settings.deny_packages))
    lateness = lateness or settings.stream_delay
    reader = spark.readStream.schema(schemas.SOCIAL_POSTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Reposts and ignored authors are dropped in the batch function: their posts, too, show how far time has come.
    posts = reader.parquet(landing).select("post_id", "created_at", "text", "screen_name", "is_retweet")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id}"
        former = newest_post(spark, table_root, before=name)
        if former is not None:
            # Spark's own bound for late posts lags a batch behind; a finished hour must not change.
            batch = batch.where(F.col("created_at") >= F.lit(former) - F.expr(f"INTERVAL {lateness}"))
        batch.persist()
        counts = batch_counts(author_denylist(original_posts(batch), settings.deny_authors), names)
        newest = batch.agg(F.max("created_at").alias("posted_at")).where("posted_at is not null")
        rows = counts.unionByName(newest, allowMissingColumns=True).select(*ADDED.fieldNames())
        _append(spark, rows, f"{table_root}/added", name)
        batch.unpersist()
        _finish_hours(spark, table_root, name, lateness, former)

    unique = posts.withWatermark("created_at", lateness).dropDuplicatesWithinWatermark(["post_id"])
    writer = unique.writeStream.outputMode("append").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Current count of every (package, hour window), open hours included: the sum of the batches' counts."""
    added = ledger_scan(spark, f"{table_root}/added", ADDED).where(F.col("package").isNotNull())
    return added.groupBy("package", "window_start").agg(F.sum("n_added").cast("bigint").alias("n_posts"))


def finished_hours(spark: SparkSession, table_root: str) -> DataFrame:
    """The final counts of all finished hours, each once."""
    return ledger_scan(spark, f"{table_root}/finished", HOURLY)
