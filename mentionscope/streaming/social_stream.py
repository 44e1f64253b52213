"""Streaming social job: match arriving posts and append unseen ones to the post ledger.

Posts arrive as files in a landing folder (one file per fetch).  Each
micro-batch keeps original, searched posts by non-denied authors that name a
tracked package and are not older than the resume cutoff; repeats of a post
are suppressed while they are within the allowed delay, and later ones by the
ledger anti-join inside the batch function.  The batch function collapses
rows per post URL, drafts them, drops keys already in the ledger, stages the
result and appends it to the ledger and to the stream's output table.  A
replayed batch finds its rows in the ledger and adds nothing, so the sink is
effectively exactly-once on top of Spark's at-least-once ``foreachBatch``.

The cutoff is fixed when the stream first starts and kept beside the
checkpoint, so a restart does not move it past posts still in flight.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionscope import schemas
from mentionscope.functions.dates import nearest_second
from mentionscope.functions.matching import has_term, term_pattern
from mentionscope.functions.text import wrap_text
from mentionscope.operators.filters import author_denylist, original_posts
from mentionscope.operators.ledger_ops import new_rows
from mentionscope.operators.mentions import RegistryIndex, credit, mentions_all, registry_index
from mentionscope.plans.social import LEDGER_KEYS, ledger_form, post_draft, reachable_keys
from mentionscope.settings import DEFAULT_SETTINGS, MonitorSettings
from mentionscope.sources.ledger import read_parquet_if_exists, ledger_append, ledger_scan, stage
from mentionscope.sources.registry import first_maintainers, registry_scan

STREAM_COLUMNS = ["post_url", "packages", "posted_at", "author", "text", "credit"]


def fixed_cutoff(spark: SparkSession, state_root: str, ledger_root: str) -> dt.datetime | None:
    """Cutoff of the stream: read from ``state_root/start`` or, on a first start, the newest
    ledger post time, recorded there before the stream runs."""
    start = read_parquet_if_exists(spark, f"{state_root}/start", None)
    if start is not None:
        return start.collect()[0].cutoff
    ledger = ledger_scan(spark, ledger_root, schemas.POST_LEDGER)
    cutoff = ledger.agg(F.max("posted_at").alias("c")).collect()[0].c
    spark.createDataFrame([(cutoff,)], "cutoff TIMESTAMP").coalesce(1).write.parquet(f"{state_root}/start")
    return cutoff


def searched_stream(posts: DataFrame, settings: MonitorSettings, cutoff) -> DataFrame:
    """Original posts since the cutoff by non-denied authors that contain a search term."""
    rows = original_posts(posts)
    if cutoff is not None:
        rows = rows.where(F.col("created_at") >= F.lit(cutoff))
    rows = author_denylist(rows, settings.deny_authors)
    return rows.where(has_term(F.col("text"), term_pattern(settings.search_terms)))


def batch_writer(spark: SparkSession, index: RegistryIndex, settings: MonitorSettings, ledger_root: str,
                 output_root: str, scratch_root: str):
    """The ``foreachBatch`` function.  Names are matched here, since matching aggregates."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # Several steps below read the matched posts; their names are looked up once.
        one = matched_posts(batch).persist()
        try:
            _write(one, batch_id)
        finally:
            one.unpersist()
            batch.unpersist()

    def matched_posts(batch: DataFrame) -> DataFrame:
        one = mentions_all(batch, index.names).select(
            "post_id", F.col("status_url").alias("post_url"), "packages",
            nearest_second(F.col("created_at")).alias("posted_at"), F.col("screen_name").alias("author"),
            wrap_text(F.col("text"), settings.post_wrap_width).alias("text"))
        return one.groupBy("post_url").agg(
            F.min_by(F.struct("packages", "posted_at", "author", "text"), "post_id").alias("r")).select("post_url", "r.*")

    def _write(one: DataFrame, batch_id: int) -> None:
        drafted = credit(one, index, key="post_url").withColumn(
            "draft", post_draft(F.col("packages"), F.col("author"), settings)).withColumn(
            "packages", F.array_join("packages", "\n"))
        earliest = one.agg(F.min("posted_at")).collect()[0][0]
        if earliest is None:
            return
        ledger = reachable_keys(ledger_scan(spark, ledger_root, schemas.POST_LEDGER), earliest)
        # Against rows of other runs the ledger's key decides. Against its own rows the stream compares
        # posts, so that two posts with equal packages and second both arrive, and a replay adds nothing.
        written = read_parquet_if_exists(spark, output_root, None)
        own = (ledger.limit(0) if written is None else reachable_keys(written, earliest)).select("post_url").distinct()
        fresh = new_rows(drafted, ledger.join(own, "post_url", "left_anti"), LEDGER_KEYS)
        fresh = new_rows(fresh, ledger.join(own, "post_url", "left_semi"), ["post_url"]).select(*STREAM_COLUMNS, "draft")
        staged = stage(spark, fresh, f"{scratch_root}/batch-{batch_id}-{uuid.uuid4().hex}")
        n = staged.count()
        if n == 0:
            return
        # Output first, ledger last: the ledger append is the commit point.  A crash
        # in between replays the batch, which writes the same rows to the output
        # again; readers keep one row per post URL.
        staged.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output_root)
        ledger_append(spark, ledger_form(staged, settings), ledger_root, rows=n)
    return write_batch


def start_social_stream(spark: SparkSession, landing: str, registry: DataFrame, ledger_root: str,
                        output_root: str, state_root: str, settings: MonitorSettings = DEFAULT_SETTINGS,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over the Parquet files arriving in ``landing``.

    ``state_root`` holds the checkpoint, the fixed cutoff and staged batches;
    rows added are appended to the ledger and to ``output_root``.
    """
    tracked = registry_scan(registry, settings.deny_packages)
    index = registry_index(first_maintainers(tracked))
    cutoff = fixed_cutoff(spark, state_root, ledger_root)
    reader = spark.readStream.schema(schemas.SOCIAL_POSTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    posts = reader.parquet(landing)
    found = searched_stream(posts, settings, cutoff).select(
        "post_id", "status_url", "created_at", "screen_name", "text")
    deduped = found.withWatermark("created_at", settings.stream_delay) \
                     .dropDuplicatesWithinWatermark(["status_url"])
    writer = deduped.writeStream.foreachBatch(
        batch_writer(spark, index, settings, ledger_root, output_root, f"{state_root}/batches")) \
        .option("checkpointLocation", f"{state_root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_output(spark: SparkSession, output_root: str) -> DataFrame:
    """Rows the stream has added so far, one per post URL."""
    rows = read_parquet_if_exists(spark, output_root, None)
    if rows is None:
        return spark.createDataFrame([], ", ".join(
            ["post_url STRING", "packages STRING", "posted_at TIMESTAMP", "author STRING", "text STRING",
             "credit STRING"]))
    first = rows.groupBy("post_url").agg(F.min_by(F.struct(*STREAM_COLUMNS[1:]), "batch_id").alias("r"))
    return first.select("post_url", "r.*")
