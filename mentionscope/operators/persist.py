"""Cutting the lineage of results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mentionscope.session import checkpoint_root


def freeze(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, where it survives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
