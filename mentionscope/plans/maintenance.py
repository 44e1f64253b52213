"""Ledger upkeep and raw-export ingestion.

* :func:`latest_snapshot` imports the rows of the newest review sheet.
* :func:`ledger_compaction` rewrites a ledger without exact repeats, as a new
  generation that readers switch to atomically.
* :func:`post_ingest` loads a raw search export with its declared schema,
  quarantines invalid rows with a reason and keeps one row per post.
* :func:`export_ledger_review` writes a ledger as a review file and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionscope import schemas
from mentionscope.operators.ordering import sort_keys, with_positions
from mentionscope.operators.sizing import broadcast_if_small
from mentionscope.session import new_scratch_path
from mentionscope.sources.export import review_export
from mentionscope.sources.ledger import ledger_rewrite, ledger_scan, stage

LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"
LABEL_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def label_time(label) -> F.Column:
    """The run time a sheet label names; NULL for placeholders and impossible times."""
    return F.when(label.rlike(LABEL_SHAPE), F.try_to_timestamp(label, F.lit(LABEL_FORMAT)))


def latest_snapshot(ledger: DataFrame) -> DataFrame:
    """Rows whose sheet label is valid and the latest valid label; repeats kept."""
    newest = ledger.select(label_time(F.col("sheet_label")).alias("t")).agg(F.max("t").alias("t"))
    newest = newest.where(F.col("t").isNotNull()).select(F.date_format("t", LABEL_FORMAT).alias("_label"))
    return ledger.join(broadcast_if_small(newest, 1), ledger["sheet_label"] == newest["_label"], "left_semi")


def ledger_compaction(spark: SparkSession, ledger_root: str) -> DataFrame:
    """Rewrite the post ledger with one copy of each distinct row; returns the rows with their copy counts."""
    rows = ledger_scan(spark, ledger_root, schemas.POST_LEDGER)
    cols = schemas.POST_LEDGER.fieldNames()
    counted = stage(spark, rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies")),
                    new_scratch_path(spark, "ledger-compaction"))
    ledger_rewrite(spark, counted.select(*cols), ledger_root)
    return counted.select("packages", "posted_at", "post_url", "sheet_label", "approved", "n_copies")


# Text made only of whitespace (tabs, line breaks and Unicode spaces included) counts as blank.
BLANK = r"(?U)^\s*$"


def invalid_reason(df: DataFrame) -> F.Column:
    """Why a raw post cannot be used, NULL when it can."""
    return (F.when(F.col("post_id").isNull(), "missing post_id")
            .when(F.col("created_at").isNull(), "missing created_at")
            .when(F.col("text").isNull() | F.col("text").rlike(BLANK), "blank text")
            .when(F.col("fetched_at") < F.col("created_at"), "fetched before created"))


POST_COLUMNS = ["post_id", "created_at", "fetched_at", "screen_name", "text", "status_url", "is_retweet", "lang"]


def post_ingest(spark: SparkSession, export_path: str, out_root: str) -> DataFrame:
    """Load a raw export with the declared post schema (never inferred); write invalid rows
    with a reason to ``out_root/quarantine`` and one row per valid post to ``out_root/posts``."""
    raw = spark.read.schema(schemas.SOCIAL_POSTS).parquet(export_path)
    checked = raw.withColumn("reason", invalid_reason(raw))
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out_root}/quarantine")
    valid = checked.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["post_id"])
    valid.write.mode("errorifexists").parquet(f"{out_root}/posts")
    return spark.read.schema(schemas.SOCIAL_POSTS).parquet(f"{out_root}/posts").select(*POST_COLUMNS)


def export_ledger_review(spark: SparkSession, ledger: DataFrame, path: str) -> DataFrame:
    """Write ledger rows as a review file ordered by packages, posted_at, post_url; return it read back."""
    cols = ["packages", "posted_at", "author", "text", "post_url", "credit", "approved"]
    ordered = with_positions(ledger.select(*cols), sort_keys(["packages", "posted_at", "post_url"]))
    return review_export(spark, ordered.select("pos", *cols), path)
