"""Reading the monitoring tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionscope import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``name`` below ``base_dir`` with its declared schema (never inferred)."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))
