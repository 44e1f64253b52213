"""Reading the text tables, and telling their rows apart."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionscope.session import new_scratch_path

BATCH_ROWS = 1000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """mapInArrow for rows with whole texts, for which few rows make a batch. Spark ends a batch by bytes as well.
    The setting stays with the session."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return rows.mapInArrow(function, schema)


def keep(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, as a table in the shared checkpoint folder. It is compressed, survives lost executors and
    is read by columns; the order of rows is not kept."""
    path = new_scratch_path(rows.sparkSession, "kept")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def row_key() -> Column:
    """Names a document by id and text, so that repeated or missing ids do not mix texts up.

    Rows equal in both get one key; what is computed from id and text holds for each of them.
    Comparing structs treats nulls inside as equal."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))


def numbers(values: DataFrame) -> np.ndarray:
    """The only column of a table of proven size, without a Python object for each row."""
    return values.toArrow().column(0).to_numpy()


def unused_name(docs: DataFrame, name: str) -> str:
    """`name`, or with underscores if the documents have such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drop_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose `row_key` is not in the only column of `keys`."""
    name = unused_name(docs, "dropped")
    return docs.join(keys.distinct().toDF(name), row_key() == F.col(name), "left_anti")


FILTER_SLOTS = 1 << 22


def slot_bits(slots: DataFrame) -> np.ndarray:
    """The numbers below FILTER_SLOTS in the only column, as bits."""
    known = np.zeros(FILTER_SLOTS, dtype=bool)
    known[numbers(slots.distinct())] = True
    return np.packbits(known)


def has_slot(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)


def may_be_in(keys: DataFrame, key: Column) -> Column:
    """A condition that holds for every row whose `key` is in the only column of `keys`, and for few others.

    It rests on a filter of FILTER_SLOTS bits, whatever the number of keys, and saves moving texts
    that a join would drop. The join still has to follow; more keys only make the filter let more through."""
    slots = keys.select(F.pmod(F.xxhash64(keys.columns[0]), F.lit(FILTER_SLOTS)).cast("int").alias("slot"))
    bits = slot_bits(slots)

    @F.pandas_udf("boolean")
    def is_set(slot: pd.Series) -> pd.Series:
        return pd.Series(has_slot(bits, slot.to_numpy()))

    return is_set(F.pmod(F.xxhash64(key), F.lit(FILTER_SLOTS)).cast("int"))
