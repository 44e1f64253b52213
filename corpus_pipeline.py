"""From raw documents to packed training sequences.

Every stage is a function of (spark, docs, base_dir) and works on all that the stage before it kept.
All but the last return documents with their own columns; the last one returns where each piece
of each document lies in the training sequences. `run` writes each stage's result to the shared
checkpoint folder and reads it again, so a lost machine costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionscope.llm.decontamination import drop_contaminated
from mentionscope.llm.line_templates import drop_recurring_lines
from mentionscope.llm.near_duplicates import drop_near_duplicates
from mentionscope.llm.packing import pack_documents
from mentionscope.llm.rows import read_table
from mentionscope.llm.trusted_filter import keep_trusted_like
from mentionscope.session import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that read like trusted text."""
    return keep_trusted_like(docs, read_table(spark, base_dir, "labels"))


def drop_templates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without lines that recur across them."""
    return drop_recurring_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without benchmark text."""
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_templates),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of `base_dir`."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
