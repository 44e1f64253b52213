"""Social job: new original posts since the resume point that name tracked packages.

Reads the post archive, the registry, the post ledger and the run log;
returns one row per post with its packages, maintainer credit and a draft
announcement; appends those rows to the ledger, stamps the run and writes a
review file.  A second run on the same inputs adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionscope import schemas
from mentionscope.functions.dates import nearest_second
from mentionscope.functions.matching import NameTable, has_term, term_pattern
from mentionscope.functions.text import hyperlink, profile_cell, quote_formula_text, wrap_text
from mentionscope.operators.filters import author_denylist, original_posts
from mentionscope.operators.ledger_ops import new_rows, resume_point
from mentionscope.operators.mentions import credit, mentions_all, registry_index
from mentionscope.operators.ordering import sort_keys, with_positions
from mentionscope.session import new_scratch_path
from mentionscope.settings import DEFAULT_SETTINGS, MonitorSettings
from mentionscope.sources.export import review_export
from mentionscope.sources.ledger import ledger_append, ledger_newest, ledger_scan, stage
from mentionscope.sources.registry import first_maintainers, registry_scan
from mentionscope.sources.runs import run_stamp

LEDGER_KEYS = ["packages", "posted_at"]
OUTPUT_COLUMNS = ["post_url", "packages", "posted_at", "author", "text", "credit", "draft"]


def post_draft(packages, author, settings: MonitorSettings):
    """Announcement to finish: who uses which packages, the hashtags, and what a reviewer still has to add."""
    names = F.array_join(packages, " + ")
    tags = F.array_join(F.transform(packages, lambda p: F.concat(F.lit("#"), p)), " ")
    story = F.coalesce(F.concat(F.lit("@"), author, F.lit(" puts "), names, F.lit(" to work.")),
                       F.concat(F.lit("Seen at work: "), names, F.lit(".")))
    return F.concat_ws("\n", story, F.concat(tags, F.lit(" " + settings.hashtag)),
                       F.lit("(To do: link the post, pick an image, thank the maintainers.)"))


def matched_posts(posts: DataFrame, names: NameTable, settings: MonitorSettings,
                  start=None, end=None, end_inclusive: bool = True) -> DataFrame:
    """Original, searched, non-denied posts in the time range that name a package.

    Time bounds are literals, so they reach the Parquet scan.
    """
    rows = original_posts(posts)
    if start is not None:
        rows = rows.where(F.col("created_at") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("created_at") <= F.lit(end) if end_inclusive else F.col("created_at") < F.lit(end))
    rows = author_denylist(rows, settings.deny_authors)
    rows = rows.where(has_term(F.col("text"), term_pattern(settings.search_terms)))
    return mentions_all(rows, names)


def social_candidates(posts: DataFrame, registry: DataFrame, settings: MonitorSettings,
                      start, end, end_inclusive: bool = True, grain: str = "post_url") -> DataFrame:
    """All matched posts in the range, one row per ``grain`` (post_url or post_id), before the ledger."""
    tracked = registry_scan(registry, settings.deny_packages)
    index = registry_index(first_maintainers(tracked))
    matched = matched_posts(posts, index.names, settings, start, end, end_inclusive)
    one = matched.select(
        "post_id", F.col("status_url").alias("post_url"), "packages",
        nearest_second(F.col("created_at")).alias("posted_at"),
        F.col("screen_name").alias("author"), wrap_text(F.col("text"), settings.post_wrap_width).alias("text"))
    if grain == "post_url":
        # Fetch copies are identical rows; keep the lowest post_id per URL.
        one = one.groupBy("post_url").agg(
            F.min_by(F.struct("post_id", "packages", "posted_at", "author", "text"), "post_id").alias("r")
        ).select("post_url", "r.*")
    else:
        one = one.dropDuplicates(["post_id"])
    credited = credit(one, index, key=grain)
    return credited.withColumn("draft", post_draft(F.col("packages"), F.col("author"), settings)) \
                   .withColumn("packages", F.array_join("packages", "\n"))


def resume_cutoff(ledger: DataFrame, runs: DataFrame, settings: MonitorSettings) -> dt.datetime:
    return resume_point(ledger, runs, settings.as_of, settings.social_lookback_days).collect()[0].cutoff


def newest_row(spark: SparkSession, ledger_root: str, ledger: DataFrame) -> DataFrame:
    """What the resume point needs of the post ledger: its newest time, from the log if it has one."""
    known, newest = ledger_newest(spark, ledger_root)
    return spark.createDataFrame([(newest,)], "posted_at timestamp") if known else ledger


def social_mentions(posts: DataFrame, registry: DataFrame, ledger: DataFrame, runs: DataFrame,
                    settings: MonitorSettings = DEFAULT_SETTINGS, newest: DataFrame | None = None) -> DataFrame:
    """New rows of the social job (lazy): candidates since the resume point minus the ledger."""
    return new_mentions(posts, registry, ledger, runs, settings, newest).select(*OUTPUT_COLUMNS)


def new_mentions(posts: DataFrame, registry: DataFrame, ledger: DataFrame, runs: DataFrame,
                 settings: MonitorSettings, newest: DataFrame | None = None) -> DataFrame:
    """The new rows with ``n_maintainers``, the number of people in ``credit``.

    ``newest`` may hold the ledger's newest ``posted_at``, which saves reading the ledger for it."""
    cutoff = resume_cutoff(ledger if newest is None else newest, runs, settings)
    candidates = social_candidates(posts, registry, settings, cutoff, settings.as_of)
    return new_rows(candidates, reachable_keys(ledger, cutoff), LEDGER_KEYS).select(*OUTPUT_COLUMNS, "n_maintainers")


def reachable_keys(ledger: DataFrame, cutoff: dt.datetime | None) -> DataFrame:
    """Ledger rows a candidate since ``cutoff`` can still equal.

    Candidate times are rounded to the second, so none is earlier than half a
    second before the cutoff; the bound is pushed to the ledger scan and keeps
    the anti-join's ledger side to the recent rows however long the ledger grows.
    """
    if cutoff is None:
        return ledger
    return ledger.where(F.col("posted_at") >= F.lit(cutoff - dt.timedelta(seconds=1)))


def ledger_form(rows: DataFrame, settings: MonitorSettings) -> DataFrame:
    """New rows as stored in the post ledger, with the sheet label of the run."""
    label = settings.as_of.replace(minute=0, second=0, microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
    return rows.select(
        "packages", "posted_at", "author", "text", "post_url", "credit", "draft", F.lit(None).cast("string").alias("approved"),
        F.lit(label).alias("sheet_label")).select(*schemas.POST_LEDGER.fieldNames())


def review_layout(rows: DataFrame, settings: MonitorSettings) -> DataFrame:
    """Columns of the social review sheet; the reviewer fills ``use`` and ``media``."""
    return rows.select(
        F.lit("").alias("use"), "packages", "posted_at",
        hyperlink(F.concat(F.lit(settings.social_base_url), F.col("author")), F.col("author")).alias("author"),
        wrap_text(F.col("text"), settings.post_wrap_width).alias("text"),
        hyperlink(F.col("post_url"), F.lit("post")).alias("post"),
        "credit", "draft", F.lit("").alias("media"), "post_url")


def review_sheet(spark: SparkSession, rows: DataFrame, path: str, settings: MonitorSettings) -> DataFrame:
    """Write the rows of :func:`new_mentions` as a review sheet with live links; returns it read back.

    A post that credits one maintainer links their profile; several are named in one cell."""
    people = F.when(F.col("n_maintainers") == 1, profile_cell(F.col("credit"), settings)).otherwise(
        F.concat(F.lit('="'), quote_formula_text(F.col("credit")), F.lit('"')))
    cells = rows.select(
        "packages", "posted_at", "post_url",
        hyperlink(F.concat(F.lit(settings.social_base_url), F.col("author")), F.col("author")).alias("author_cell"), "text",
        hyperlink(F.col("post_url"), F.lit("post")).alias("post_cell"), people.alias("maintainer_cell"), "draft",
        F.lit("").alias("approved"), F.lit("").alias("media"))
    ordered = with_positions(cells, sort_keys(["packages", "posted_at", "post_url"]))
    return review_export(spark, ordered.select("pos", *[c for c in cells.columns if c != "post_url"]), path,
                         formula_cols=("author_cell", "post_cell", "maintainer_cell"))


def run_social_job(spark: SparkSession, posts: DataFrame, registry: DataFrame, ledger_root: str,
                   runs_root: str, review_path: str, settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Run the social job against a ledger folder and a run-log folder; returns the rows added."""
    ledger = ledger_scan(spark, ledger_root, schemas.POST_LEDGER)
    runs = ledger_scan(spark, runs_root, schemas.RUN_LOG)
    fresh = new_mentions(posts, registry, ledger, runs, settings, newest_row(spark, ledger_root, ledger))
    added = stage(spark, fresh, new_scratch_path(spark, "social-new"))
    n = ledger_append(spark, ledger_form(added, settings), ledger_root, rows=added.count())
    run_stamp(spark, runs_root, "social", settings.as_of, n)
    if n:
        review_sheet(spark, added, review_path, settings)
    return added.select(*OUTPUT_COLUMNS)
