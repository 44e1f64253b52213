"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionscope.llm.rows import keep


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node it can reach) for every node of `links` (columns a and b, numbers).

    In turns, every node ties its larger neighbours, and then its smaller ones, to the smallest node
    near it, until each component is a star. Nothing is gathered per node but a minimum, and the
    number of turns grows with the logarithm of the component size."""

    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())

    links = keep(tidy(links.select("a", "b")))
    before, now = None, state(links)
    while now != before:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = tidy(both.where("b > a").join(near, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        near = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(near, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = keep(tidy(small.union(near.select("a", F.col("least").alias("b")))))
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct().toDF("node", "root"))
