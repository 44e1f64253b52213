"""Ledgers: the append-only tables of rows already reported for review.

Each write puts its rows into a folder of its own below the ledger.  The ``log`` table
names it twice: when the write starts and, with its row count and newest time, when it is
complete.  Readers take the folders of complete writes only, from the latest rewrite on, so
they never see part of a batch, and a write that was cut off holds up no later one.  One
job writes to a ledger at a time.  A plain Parquet file or folder (an export, a seed) is
read as it is.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "log"
LOG_SCHEMA = ("version BIGINT, action STRING, complete BOOLEAN, folder STRING, n_rows BIGINT, newest TIMESTAMP, "
              "batch STRING, written_at TIMESTAMP")
# The column whose newest value the log keeps, for the ledgers that have it.
TIME_COLUMN = "posted_at"

# Folders that this process wrote; recovery removes no others.
_own_folders: set[str] = set()


def _is_missing(error: AnalysisException) -> bool:
    cls = error.getCondition() if hasattr(error, "getCondition") else None
    return cls == "PATH_NOT_FOUND" or "Path does not exist" in str(error)


def read_parquet_if_exists(spark: SparkSession, path: str, schema: StructType | str | None) -> DataFrame | None:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if _is_missing(error):
            return None
        raise


def ledger_log(spark: SparkSession, root: str) -> list[Row] | None:
    """The log's records in order, None without a log.  Its length follows the number of writes, not of rows."""
    log = read_parquet_if_exists(spark, f"{root}/{LOG}", LOG_SCHEMA)
    return None if log is None else sorted(log.collect(), key=lambda r: (r.version, r.complete))


def live_writes(log: list[Row]) -> list[Row]:
    """The complete writes whose rows make up the ledger: the latest rewrite and what came after it."""
    done = [r for r in log if r.complete and r.action in ("append", "rewrite")]
    start = max((i for i, r in enumerate(done) if r.action == "rewrite"), default=0)
    return done[start:]


def ledger_scan(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The ledger's rows with typed columns; an absent ledger is empty with the same schema.

    Any error other than a missing path is raised.
    """
    log = ledger_log(spark, root)
    if log is None:
        rows = read_parquet_if_exists(spark, root, schema)
    else:
        folders = [f"{root}/{r.folder}" for r in live_writes(log)]
        rows = spark.read.schema(schema).parquet(*folders) if folders else None
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def ledger_newest(spark: SparkSession, root: str) -> tuple[bool, dt.datetime | None]:
    """Whether the log knows the ledger's newest time, and that time.  No ledger rows are read."""
    log = ledger_log(spark, root)
    if log is None:
        return False, None
    return True, max((r.newest for r in live_writes(log) if r.newest is not None), default=None)


def _record(spark: SparkSession, root: str, *, version: int, action: str, complete: bool, folder: str,
            n_rows: int | None = None, newest: dt.datetime | None = None, batch: str | None = None) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    row = (version, action, complete, folder, n_rows, newest, batch, now)
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{LOG}")


def _write(spark: SparkSession, rows: DataFrame, root: str, action: str, log: list[Row], batch: str | None = None) -> int:
    version = max((r.version for r in log), default=0) + 1
    folder = f"rows-{version:06d}-{uuid.uuid4().hex[:8]}"
    _record(spark, root, version=version, action=action, complete=False, folder=folder, batch=batch)
    _own_folders.add(f"{root}/{folder}")
    rows.write.mode("errorifexists").parquet(f"{root}/{folder}")
    stored = spark.read.schema(rows.schema).parquet(f"{root}/{folder}")
    newest = F.max(TIME_COLUMN) if TIME_COLUMN in rows.columns else F.lit(None)
    n, last = stored.agg(F.count(F.lit(1)), newest.cast("timestamp")).collect()[0]
    _record(spark, root, version=version, action=action, complete=True, folder=folder, n_rows=n, newest=last, batch=batch)
    return n


def ledger_create(spark: SparkSession, rows: DataFrame, root: str) -> int:
    """Start a ledger at ``root`` holding ``rows``; returns the row count.  A ledger that has rows raises."""
    log = ledger_log(spark, root)
    if log is None and read_parquet_if_exists(spark, root, rows.schema) is not None:
        raise ValueError(f"{root} is a plain Parquet folder, not a ledger folder")
    if log and live_writes(log):
        raise ValueError(f"{root} is a ledger already")
    return _write(spark, rows, root, "append", log or [])


def ledger_append(spark: SparkSession, batch: DataFrame, root: str, rows: int | None = None,
                  name: str | None = None) -> int:
    """Append ``batch`` (already staged) to the ledger; create it on a first run.

    An empty batch writes nothing.  ``rows`` is the batch size when the caller already knows
    it.  A batch with a ``name`` is appended once: if a complete write has it, nothing
    happens.  Returns the number of rows appended.
    """
    n = batch.count() if rows is None else rows
    if n == 0:
        return 0
    log = ledger_log(spark, root)
    if log is None and read_parquet_if_exists(spark, root, batch.schema) is not None:
        raise ValueError(f"{root} is a plain Parquet folder, not a ledger folder")
    if name is not None and any(r.complete and r.batch == name for r in log or []):
        return 0
    return _write(spark, batch, root, "append", log or [], name)


def ledger_rewrite(spark: SparkSession, rows: DataFrame, root: str) -> int:
    """Replace the ledger's contents with ``rows``, at once for readers."""
    return _write(spark, rows, root, "rewrite", ledger_log(spark, root) or [])


def ledger_recovery(spark: SparkSession, root: str) -> list[str]:
    """Close the writes that were cut off; returns the folders they left that are still there.

    Readers never saw them, and later writes work without this.  What this process wrote itself is
    removed; folders of other runs are only named, for whoever looks after the storage.
    """
    log = ledger_log(spark, root) or []
    closed = {r.version for r in log if r.complete}
    left = []
    for record in (r for r in log if r.version not in closed):
        path = f"{root}/{record.folder}"
        if path in _own_folders:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)
            _own_folders.discard(path)
        else:
            left.append(path)
        _record(spark, root, version=record.version, action="abandoned", complete=True, folder=record.folder)
    return left


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back, cutting its lineage.

    Rows computed against a ledger must be frozen before that ledger is
    appended to; a cache is not enough, since writing refreshes it.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
