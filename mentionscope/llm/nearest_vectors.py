"""Approximate nearest neighbours by inner product, with multiprobe hashing.

Inner products become distances: every vector gets one more component that brings it to the largest length, a
query is scaled to that length. Hash functions are random normal projections, which keep distances (2-stable).
Each is cut into slots as wide as the projections spread, so two are in use, on both sides of the median. The
slots of all functions of a table name a bucket.

A neighbour's projections scatter around those of the query, so each bucket has an estimated chance to hold it.
A query visits the buckets of every table in the order of this chance, until the chances of those visited add up to a
bound. The bound is measured, not guessed: it is the least at which TARGET of the true neighbours of a few queries are found.

Buckets lie in shards of bounded size. A query is sent to the shards it visits, where the candidates of its
buckets are scored in double precision; the best ones of all shards and tables are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionscope.llm.rows import map_batches, read_table

TOP, TABLES = 20, 2
#: Share of the true neighbours of SAMPLE_QUERIES queries that the visited buckets must hold.
TARGET, SAMPLE_QUERIES = 0.95, 100
#: Vectors that the medians of the projections are taken from.
SAMPLE_VECTORS = 2000
#: Functions of a table: so many that a bucket holds about BUCKET_VECTORS, within these bounds.
BUCKET_VECTORS, FUNCTIONS = 50, (1, 14)
SHARD_VECTORS, QUERY_BLOCK = 16_384, 256
#: Queries that one row in so many asks.
EVERY = 20


@dataclass
class VectorIndex:
    planes: np.ndarray  # tables x functions x components
    medians: np.ndarray  # tables x functions
    length: float
    distance: float = 1.0  # from a query to its TOP-th neighbour, usually
    bound: float = 1.0
    codes: list[np.ndarray] = field(default_factory=list)  # buckets in use, by table
    shards: list[np.ndarray] = field(default_factory=list)  # the first shard of each, and of the one after the last
    blocks: list[np.ndarray] = field(default_factory=list)  # how many shards a bucket is spread over

    def projections(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        sizes = np.linalg.norm(vectors, axis=1)
        if queries:
            full = np.column_stack((vectors * (self.length / sizes)[:, None], np.zeros(len(vectors))))
        else:
            full = np.column_stack((vectors, np.sqrt(np.maximum(self.length**2 - sizes**2, 0))))
        return np.einsum("nd,tfd->tnf", full, self.planes, optimize=True)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of every vector, by table."""
        slots = self.projections(vectors) > self.medians[:, None, :]
        return slots @ (1 << np.arange(self.planes.shape[1]))

    def chances(self, queries: np.ndarray, table: int, codes: np.ndarray) -> np.ndarray:
        """Log of the chance that a neighbour lies in each of these buckets. A logistic curve stands in for the normal one."""
        gap = 1.702 * (self.projections(queries, True)[table] - self.medians[table]) / self.distance
        slots = (codes[:, None] >> np.arange(gap.shape[1]) & 1).astype(float)
        return -np.logaddexp(0, -gap) @ slots.T - np.logaddexp(0, gap) @ (1 - slots.T)

    def visited_before(self, chances: np.ndarray) -> np.ndarray:
        """For each bucket, the chances of all that are visited before it, added up."""
        order = np.argsort(-chances, axis=1)
        sums = np.exp(np.take_along_axis(chances, order, axis=1))
        before = np.empty_like(sums)
        np.put_along_axis(before, order, np.cumsum(sums, axis=1) - sums, axis=1)
        return before


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """vec_id and vector of the rows that take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col("vec_id").cast("long"), F.col(vector).alias("vector"))


def _by_hash(rows: DataFrame, most: int) -> DataFrame:
    """At most so many rows, the same in every run."""
    return rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most)


def _best_of_sample(rows: DataFrame, index: VectorIndex, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Sample query, score and buckets of each of its true neighbours."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((0, 3 + TABLES))
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch["vector"])
            scores = np.where(batch["vec_id"].to_numpy() == ids[:, None], -np.inf, queries @ vectors.T)
            query, row = np.nonzero(scores >= -np.partition(-scores, min(TOP, len(vectors)) - 1, axis=1)[:, [min(TOP, len(vectors)) - 1]])
            found = np.column_stack((query, scores[query, row], batch["vec_id"].to_numpy()[row], index.buckets(vectors[row]).T))
            best = np.concatenate((best, found[np.isfinite(found[:, 1])]))
            best = best[np.lexsort((best[:, 2], -best[:, 1], best[:, 0]))]
            best = best[np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0]) < TOP]
        yield pa.RecordBatch.from_arrays(
            [pa.array(best[:, 0].astype(np.int32)), pa.array(best[:, 1]), pa.array(best[:, 2].astype(np.int64)),
             pa.array(best[:, 3:].astype(np.int32).tolist(), pa.list_(pa.int32()))], ["query", "score", "vec_id", "buckets"])

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    found = (rows.transform(map_batches, search, "query int, score double, vec_id long, buckets array<int>")
             .withColumn("place", place).where(F.col("place") <= TOP).collect())
    return np.array([(r.query, r.score, *r.buckets) for r in found]).reshape(-1, 2 + TABLES)


def build_index(rows: DataFrame, queries: DataFrame, count: int, length: float) -> VectorIndex:
    """Hash functions, buckets, shards and the bound for the vectors `rows`."""
    fewest, most = FUNCTIONS
    functions = int(np.clip(round(np.log2(count / BUCKET_VECTORS)), fewest, most))
    sample = np.array([r.vector for r in _by_hash(rows, SAMPLE_VECTORS).collect()], dtype=float)
    planes = np.random.default_rng(13).standard_normal((TABLES, functions, sample.shape[1] + 1))
    index = VectorIndex(planes, np.zeros((TABLES, functions)), length)
    index.medians = np.median(index.projections(sample), axis=1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TABLES, 1 << functions), dtype=np.int64)
        for batch in batches:
            for table, codes in enumerate(index.buckets(_matrix(batch["vector"])) if len(batch) else []):
                total[table] += np.bincount(codes, minlength=total.shape[1])
        table, code = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(table), pa.array(code), pa.array(total[table, code])], ["place", "code", "n"])

    counts = rows.transform(map_batches, place, "place long, code long, n long").groupBy("place", "code").agg(F.sum("n").alias("n"))
    used = np.array(sorted(tuple(r) for r in counts.collect()))
    first = 0
    for table in range(TABLES):
        _, codes, sizes = used[used[:, 0] == table].T
        blocks = -(-sizes // SHARD_VECTORS)
        # Small buckets share a shard until it is full; a large one has shards of its own.
        shards, held = np.zeros(len(codes) + 1, dtype=np.int64), 0
        for i, size in enumerate(sizes):
            if held and held + size > SHARD_VECTORS:
                first, held = first + 1, 0
            shards[i] = first
            first, held = (first + blocks[i], 0) if blocks[i] > 1 else (first, held + size)
        first += 1
        shards[-1] = first
        index.codes.append(codes)
        index.shards.append(shards)
        index.blocks.append(blocks)

    asked = _by_hash(queries, SAMPLE_QUERIES).collect()
    if asked:
        vectors = np.array([r.vector for r in asked], dtype=float)
        best = _best_of_sample(rows, index, vectors, np.array([r.vec_id for r in asked]))
        if len(best):
            query = best[:, 0].astype(int)
            scale = length / np.linalg.norm(vectors, axis=1)[query]
            index.distance = max(1e-3 * length, float(np.median(np.sqrt(np.maximum(2 * length**2 - 2 * scale * best[:, 1], 0)))))
            needed = [index.visited_before(index.chances(vectors, t, codes))[query, np.searchsorted(codes, best[:, 2 + t])]
                      for t, codes in enumerate(index.codes)]
            index.bound = float(np.quantile(np.min(needed, axis=0), TARGET, method="higher"))
    return index


_SCHEMA = "shard long, asks boolean, id long, place int, bucket int, least double, vector array<double>"


def _rows(shard: np.ndarray, asks: bool, ids: np.ndarray, place: int, bucket: np.ndarray, least: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(shard) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.RecordBatch.from_arrays(
        [pa.array(shard), pa.array(np.full(len(shard), asks)), pa.array(ids), pa.array(np.full(len(shard), place, np.int32)),
         pa.array(bucket.astype(np.int32)), pa.array(least.astype(float)),
         pa.ListArray.from_arrays(pa.array(offsets), pa.array(vectors.reshape(-1)))],
        ["shard", "asks", "id", "place", "bucket", "least", "vector"])


def _copies_wanted(vectors: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows by vector and id, at most TOP + 1 different ids of equal vectors (no answer has more), and a number for each vector."""
    names = np.ascontiguousarray(vectors + 0.0).view(np.dtype((np.void, 8 * vectors.shape[1])))[:, 0]
    _, group = np.unique(names, return_inverse=True)
    order = np.lexsort((ids, group))
    order = order[np.concatenate(([True], (np.diff(group[order]) != 0) | (np.diff(ids[order]) != 0)))]
    order = order[np.arange(len(order)) - np.searchsorted(group[order], group[order]) <= TOP]
    return order, group[order]


def _candidates(index: VectorIndex):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors, ids = _matrix(batch["vector"]), batch["vec_id"].to_numpy()
            order, _ = _copies_wanted(vectors, ids)
            vectors, ids = vectors[order], ids[order]
            for table, codes in enumerate(index.buckets(vectors)):
                at = np.searchsorted(index.codes[table], codes)
                shard = index.shards[table][at] + ids % index.blocks[table][at]
                yield _rows(shard, False, ids, table, codes, np.zeros(len(ids)), vectors)

    return read


def _probes(index: VectorIndex):
    """A row for every shard with a bucket that a query visits, with the least chance of those buckets."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_BLOCK):
                part = batch.slice(start, QUERY_BLOCK)
                vectors, ids = _matrix(part["vector"]), part["key"].to_numpy()
                for table, codes in enumerate(index.codes):
                    chances = index.chances(vectors, table, codes)
                    visited = index.visited_before(chances) <= index.bound
                    least = np.min(np.where(visited, chances, np.inf), axis=1)
                    query, at = np.nonzero(visited)
                    blocks = index.blocks[table][at]
                    shard = np.repeat(index.shards[table][at], blocks) + np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                    query, shard = np.unique(np.column_stack((np.repeat(query, blocks), shard)), axis=0).T
                    yield _rows(shard, True, ids[query], table, np.zeros(len(query)), least[query], vectors[query])

    return read


def _answers(index: VectorIndex):
    """The best candidates of every query in each shard. A shard is held while its queries pass in blocks."""

    def best(held: list[tuple], asked: tuple) -> pa.RecordBatch:
        table, ids, buckets, vectors = held[0][0], *(np.concatenate([h[i] for h in held]) for i in (1, 2, 3))
        order, group = _copies_wanted(vectors, ids)
        first = np.flatnonzero(np.concatenate(([True], np.diff(group) != 0)))
        ends = np.append(first[1:], len(order))
        copies, buckets, vectors = ids[order], buckets[order][first], vectors[order][first]
        keys, least, queries = asked
        codes, at = np.unique(buckets, return_inverse=True)
        visited = index.chances(queries, table, codes) >= least[:, None] - 1e-9
        some = np.flatnonzero(visited.any(axis=0)[at])
        scores = np.where(visited[:, at[some]], queries @ vectors[some].T, -np.inf)
        # A few more than wanted, since products of whole matrices may differ in the last digit.
        top = np.argpartition(-scores, min(TOP + 4, len(some) - 1), axis=1)[:, : TOP + 5] if len(some) else np.zeros((len(keys), 0), int)
        query, column = np.nonzero(np.isfinite(np.take_along_axis(scores, top, axis=1)))
        row = some[top[query, column]]
        exact = (queries[query] * vectors[row]).sum(axis=1)
        times = ends[row] - first[row]
        place = np.repeat(first[row] - np.cumsum(times) + times, times) + np.arange(times.sum())
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(keys[query], times)), pa.array(copies[place]), pa.array(np.repeat(exact, times))],
                                          ["key", "vec_id", "score"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, []
        for batch in batches:
            shards, asks = batch["shard"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.concatenate(([True], (np.diff(shards) != 0) | (np.diff(asks.astype(int)) != 0), [True]))) if len(batch) else [0]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                part = batch.slice(a, b - a)
                if shards[a] != shard:
                    shard, held = shards[a], []
                if not asks[a]:
                    held.append((part["place"][0].as_py(), part["id"].to_numpy(), part["bucket"].to_numpy(), _matrix(part["vector"])))
                elif held:
                    for start in range(0, len(part), QUERY_BLOCK):
                        few = part.slice(start, QUERY_BLOCK)
                        yield best(held, (few["id"].to_numpy(), few["least"].to_numpy(), _matrix(few["vector"])))

    return read


def nearest_vectors(vectors: DataFrame, asks: Column, vector: str = "vector") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the TOP nearest rows found for every row where `asks` holds.

    The score is the inner product; ties go to the smaller vec_id, and a row is no neighbour of itself. Null, zero
    and non-finite vectors take no part, nor do null ids and vectors of another length than most have.
    Rows that repeat id and vector count once."""
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, vector)
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("norm")).collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, count, norm = max(sizes, key=lambda r: (r.n, r["size"]))
    usable = usable.where(F.size("vector") == size)
    queries = usable_vectors(vectors.where(asks), vector).where(F.size("vector") == size)
    index = build_index(usable, queries, count, float(np.sqrt(norm)))

    key = F.xxhash64("vector").alias("key")
    different = queries.groupBy(key).agg(F.first("vector").alias("vector"))
    rows = usable.transform(map_batches, _candidates(index), _SCHEMA).union(different.transform(map_batches, _probes(index), _SCHEMA))
    found = (rows.repartition("shard").sortWithinPartitions("shard", "asks")
             .transform(map_batches, _answers(index), "key long, vec_id long, score double"))
    place = F.dense_rank().over(Window.partitionBy("key").orderBy(F.desc("score"), "vec_id"))
    best = (found.withColumn("place", place).where(F.col("place") <= TOP + 1).groupBy("key")
            .agg(F.array_sort(F.collect_set(F.struct("place", "vec_id", "score"))).alias("best")))
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, TOP)
    return (queries.select(F.col("vec_id").alias("query_id"), key).distinct().join(best, "key")
            .select("query_id", F.posexplode(others).alias("i", "x"))
            .select("query_id", (F.col("i") + 1).cast("int").alias("rank"), "x.vec_id", "x.score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest embeddings of every EVERY-th one."""
    return nearest_vectors(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % EVERY == 0, "embedding")
