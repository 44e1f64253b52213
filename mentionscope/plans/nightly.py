"""The social, newsletter and blog jobs as one nightly run, each stamped in the run log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionscope import schemas
from mentionscope.plans.blog import run_blog_job
from mentionscope.plans.digest import run_digest_job
from mentionscope.plans.social import run_social_job
from mentionscope.settings import DEFAULT_SETTINGS, MonitorSettings
from mentionscope.sources.ledger import ledger_scan
from mentionscope.sources.runs import run_stamp

SUMMARY = ("pipeline STRING, n_new BIGINT, n_packages BIGINT, oldest DATE, newest DATE, previous_run TIMESTAMP, "
           "stamped BOOLEAN")


def run_nightly(spark: SparkSession, tables: Mapping[str, DataFrame], state_root: str, review_root: str,
                settings: MonitorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Run the three jobs and sum up what each found; one row per job.

    ``tables`` holds the input tables by name.  Ledgers and run log lie below ``state_root`` under their table names, review
    sheets go below ``review_root``.  A job is stamped once its ledger is written, and only if it found something or never
    ran.  A job that fails does not stop the others; its error is raised when they are done.
    """
    runs_root = f"{state_root}/run_log"
    runs = ledger_scan(spark, runs_root, schemas.RUN_LOG)
    before = {r.pipeline: r.t for r in runs.groupBy("pipeline").agg(F.max("check_time").alias("t")).collect()}
    pages, registry = tables["crawled_pages"], tables["package_registry"]
    jobs = {
        "social": (lambda: run_social_job(spark, tables["social_posts"], registry, f"{state_root}/post_ledger", runs_root,
                                          f"{review_root}/social", settings), "posted_at", F.explode(F.split("packages", "\n"))),
        "digest": (lambda: run_digest_job(spark, pages, tables["newsletter_sources"], registry, f"{state_root}/digest_ledger",
                                          f"{review_root}/digest", settings), "issue_date", F.col("package")),
        "blog": (lambda: run_blog_job(spark, pages, tables["blog_sites"], f"{state_root}/blog_ledger", f"{review_root}/blog",
                                      settings), "post_date", None),
    }
    rows, errors = [], []
    for pipeline, (job, date, package) in jobs.items():
        try:
            added = job()
            n, oldest, newest = added.agg(F.count(F.lit(1)), F.min(F.to_date(date)), F.max(F.to_date(date))).collect()[0]
            names = None if package is None else added.select(package.alias("package")).distinct().count()
            if pipeline != "social":  # the social job stamps itself
                run_stamp(spark, runs_root, pipeline, settings.as_of, n)
        except Exception as error:
            errors.append(error)
            continue
        last = before.get(pipeline)
        rows.append((pipeline, n, names, oldest, newest, last, n > 0 or last is None))
    if errors:
        raise ExceptionGroup("jobs of the nightly run failed; the others are complete", errors)
    return spark.createDataFrame(rows, SUMMARY)
