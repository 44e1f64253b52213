"""The run log: when each job last ran and how many rows it added."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionscope import schemas
from mentionscope.sources.ledger import ledger_append, ledger_scan


def hour_of(as_of: dt.datetime) -> dt.datetime:
    """The UTC hour of a time; one without a zone counts as UTC."""
    aware = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    return aware.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0)


def stamp_needed(runs: DataFrame, pipeline: str, added: int) -> bool:
    """A run is recorded when it added rows, or when the pipeline has no stamp yet."""
    if added > 0:
        return True
    stamped = runs.where((F.col("pipeline") == pipeline) & F.col("check_time").isNotNull())
    return stamped.limit(1).count() == 0


def run_stamp(spark: SparkSession, runs_root: str, pipeline: str, as_of: dt.datetime, added: int) -> DataFrame:
    """Append (pipeline, UTC hour of as_of, added) when needed; returns the run log after.

    Call it only after the ledger append of the same run succeeded.
    """
    runs = ledger_scan(spark, runs_root, schemas.RUN_LOG)
    if stamp_needed(runs, pipeline, added):
        row = spark.createDataFrame([(pipeline, hour_of(as_of), int(added))], schemas.RUN_LOG)
        ledger_append(spark, row, runs_root)
    return ledger_scan(spark, runs_root, schemas.RUN_LOG)


def job_last_runs(runs: DataFrame) -> DataFrame:
    """Per pipeline with a successful run: latest run time, number of runs, rows added."""
    ok = runs.where(F.col("check_time").isNotNull())
    return ok.groupBy("pipeline").agg(
        F.max("check_time").alias("last_run"),
        F.count(F.lit(1)).alias("n_runs"),
        F.sum("rows_added").cast("bigint").alias("total_added"))
