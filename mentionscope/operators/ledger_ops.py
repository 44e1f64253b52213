"""Comparisons with the ledgers: what is new, and where the next run starts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionscope.operators.sizing import broadcast_if_small


def new_rows(candidates: DataFrame, ledger: DataFrame, keys: list[str]) -> DataFrame:
    """Candidates whose key is not in the ledger, NULL equal to NULL.

    Only the distinct ledger keys take part; repeats among the candidates all survive.
    """
    seen = ledger.select(*[F.col(k).alias(f"_seen_{k}") for k in keys]).distinct()
    cond = [candidates[k].eqNullSafe(seen[f"_seen_{k}"]) for k in keys]
    return candidates.join(seen, cond, "left_anti")


def source_high_water(sources: DataFrame, ledger: DataFrame,
                      type_col: str = "source_type", date_col: str = "issue_date") -> DataFrame:
    """Per source: the latest non-NULL ledger date of its type, else its start date."""
    latest = ledger.where(F.col(date_col).isNotNull()).groupBy(type_col).agg(F.max(date_col).alias("_latest"))
    return sources.select(type_col, "start_date").join(broadcast_if_small(latest), type_col, "left") \
        .select(type_col, F.coalesce("_latest", "start_date").alias("cutoff"))


def resume_point(ledger: DataFrame, runs: DataFrame, as_of: dt.datetime, lookback_days: int,
                 pipeline: str = "social") -> DataFrame:
    """One row: the later of the newest ledger post and the last run stamp of the
    pipeline; ``as_of`` minus the look-back when neither exists."""
    last_post = ledger.agg(F.max("posted_at").alias("t"))
    last_run = runs.where((F.col("pipeline") == pipeline) & F.col("check_time").isNotNull()) \
                   .agg(F.max("check_time").alias("t"))
    both = last_post.unionByName(last_run).agg(F.max("t").alias("t"))
    default = F.lit(as_of - dt.timedelta(days=lookback_days)).cast("timestamp")
    return both.select(F.coalesce(F.col("t"), default).alias("cutoff"))
