"""Global order and consecutive positions without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionscope.operators.persist import freeze

_LOCAL_BITS = 33


def sort_keys(cols: list[str]) -> list[Column]:
    """Ascending, binary string order, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in cols]


def with_positions(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """``df`` plus ``pos`` (1..n) in ``order``.

    Rows are range-partitioned on the keys and sorted inside each partition;
    ``monotonically_increasing_id`` then holds (partition, offset in
    partition).  The numbered rows are frozen once so that the partition
    sizes, collected as one count per partition, give exact offsets.
    """
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id()))
    staged = freeze(ordered)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = sorted((r.p, r.n) for r in staged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = {}, 0
    for p, n in counts:
        offsets[p] = total
        total += n
    if offsets:
        mapping = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
        base = F.element_at(mapping, part)
    else:
        base = F.lit(0).cast("long")
    return staged.withColumn(pos_col, (base + local + 1).cast("bigint")).drop("_mid")
