"""Groups of documents that share most of their word shingles.

Documents are sets of word shingles, of SHINGLE_WORDS words unless told otherwise. Equal sets are joined first. The others get a
signature of minimum hashes, cut into CHUNKS chunks. If two signatures differ in fewer than
2 * CHUNKS places, some chunk differs in one place at most (pigeonhole), so for every chunk each
place in turn is left out and the rest is a key: all pairs under that distance share a key. At a
similarity of 0.8 a pair is missed with a chance of 1 in 5,000, and less above.

Documents that share keys are not paired. They are tied to the first document of the key, which gives
neighbourhoods that no link leaves. Inside a neighbourhood, or each two of its blocks if it is
large, exact intersections of the full sets decide, and only links that join something are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionscope.llm.components import connected_components
from mentionscope.llm.rows import (FILTER_SLOTS, drop_rows, has_slot, keep, map_batches, may_be_in, read_table, row_key,
                                   slot_bits, unused_name)
from mentionscope.llm.words import Block, mix, ngram_hashes, text_blocks

SHINGLE_WORDS = 5
#: Linked: 100 * intersection >= SIMILARITY * union.
SIMILARITY = 80
CHUNKS, CHUNK_PLACES = 8, 6
#: Documents and shingles that are compared at once; larger neighbourhoods are compared block by block.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 2_000_000

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, CHUNKS * CHUNK_PLACES, dtype=np.uint64) | np.uint64(1)


def _sets(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a block's documents, by document, and where each document's begin."""
    words, doc, room = block.hashes(), block.doc_of_word(), block.room()
    shingles, owner = [], []
    whole = np.flatnonzero(room >= length)
    if len(whole):
        shingles.append(ngram_hashes(words, length)[whole])
        owner.append(doc[whole])
    for size in range(1, length):
        short = np.flatnonzero(block.n_words == size)
        if len(short):
            shingles.append(ngram_hashes(words, size)[block.firsts[short]] ^ np.uint64(size))
            owner.append(short)
    if not shingles:
        return np.zeros(0, np.uint64), np.zeros(block.n_docs + 1, np.int64)
    values, docs = np.concatenate(shingles), np.concatenate(owner)
    order = np.lexsort((values, docs))
    values, docs = values[order], docs[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (docs[1:] != docs[:-1])
    return values[new], np.searchsorted(docs[new], np.arange(block.n_docs + 1))


def _nodes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A number for the shingle set of each document, 0 if it is empty."""
    sizes = np.diff(bounds)
    node, filled = np.zeros(len(sizes), dtype=np.uint64), np.flatnonzero(sizes)
    if len(filled):
        node[filled] = mix(np.add.reduceat(mix(values), bounds[filled]) + sizes[filled].astype(np.uint64))
    return node.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], length: int, bits: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if bits is not None:
            batch = _wanted(batch, bits)
        for block in text_blocks(batch["text"], lower=True):
            values, bounds = _sets(block, length)
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            signature = np.zeros((block.n_docs, len(_FACTORS)), dtype=np.uint32)
            if len(filled):
                starts = bounds[filled]
                for i, factor in enumerate(_FACTORS):
                    signature[filled, i] = np.minimum.reduceat(values * factor >> np.uint64(32), starts)
            rows = batch.slice(block.first_row, block.n_docs)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["hash"], pa.array(sizes), pa.array(_nodes(values, bounds)),
                 pa.array([s.tobytes() for s in signature], pa.binary())],
                ["doc_id", "hash", "n_shingles", "node", "signature"])


def _wanted(batch: pa.RecordBatch, bits: np.ndarray) -> pa.RecordBatch:
    """The rows whose hash is in a filter of `slot_bits`."""
    return batch.filter(pa.array(has_slot(bits, batch["hash"].to_numpy() & (FILTER_SLOTS - 1))))


def hash_bits(hashes: DataFrame) -> np.ndarray:
    """The filter for the text hashes in the column `hash`."""
    return slot_bits(hashes.select(F.col("hash").bitwiseAND(FILTER_SLOTS - 1).cast("int").alias("slot")))


def sign_documents(docs: DataFrame, length: int = SHINGLE_WORDS, bits: np.ndarray | None = None) -> DataFrame:
    """doc_id, hash (of `row_key`), n_shingles, node (names the shingle set) and signature of every document, or of
    those in the filter."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", row_key()["hash"].alias("hash"), F.col("text").cast("string")).transform(
        map_batches, lambda batches: _sign(batches, length, bits), f"doc_id {kind}, hash long, n_shingles long, node long, signature binary")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key for every chunk and place left out."""
    for batch in batches:
        if not len(batch):
            continue
        places = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(len(batch), -1)
        scaled = mix(places.astype(np.uint64) + (np.arange(places.shape[1], dtype=np.uint64) << np.uint64(32)))
        chunks = scaled.reshape(len(batch), CHUNKS, CHUNK_PLACES)
        left_out = np.arange(1, CHUNKS * CHUNK_PLACES + 1, dtype=np.uint64) << np.uint64(40)
        keys = mix((chunks.sum(axis=2, keepdims=True, dtype=np.uint64) - chunks).reshape(len(batch), -1) + left_out)
        nodes = np.repeat(batch["node"].to_numpy(), keys.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), pa.array(nodes)], ["code", "node"])


def neighbourhoods(signed: DataFrame) -> DataFrame:
    """node and root of every set that shares a key with another one."""
    sets = signed.where("n_shingles > 0").groupBy("node").agg(F.first("signature").alias("signature"))
    keys = keep(sets).transform(map_batches, _keys, "code long, node long")
    first = (keys.groupBy("code").agg(F.min("node").alias("first"), F.max("node").alias("last"))
             .where("first < last").select("code", "first"))
    return connected_components(keys.join(first, "code").select(F.col("node").alias("a"), F.col("first").alias("b")))


def _shingle_rows(batches: Iterator[pa.RecordBatch], length: int, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """node and shingles of texts whose hash is in the filter."""
    for batch in batches:
        batch = _wanted(batch, bits)
        for block in text_blocks(batch["text"], lower=True):
            values, bounds = _sets(block, length)
            sets = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(_nodes(values, bounds)), pa.array(sets, pa.binary())], ["node", "shingles"])


def joining_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between similar sets, leaving out those between sets that earlier links connect."""
    count, sizes = len(sets), np.array([len(s) for s in sets])
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    owner = np.repeat(np.arange(count), sizes)
    common = times[place] > 1
    owner, column = owner[common], shared[place[common]]
    both = np.zeros((count, count), dtype=np.float32)
    step = max(1, 4_000_000 // count)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (start, start + step))
        part = np.zeros((count, min(step, int(column[-1]) + 1 - start)), dtype=np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        both += part @ part.T
    similar = 100 * both >= SIMILARITY * (sizes[:, None] + sizes - both)
    links, left = [], np.ones(count, dtype=bool)
    for seed in range(count):  # breadth first, a row of the table at a time
        if not left[seed]:
            continue
        left[seed], todo = False, [seed]
        while todo:
            found = np.flatnonzero(similar[node := todo.pop()] & left)
            left[found] = False
            todo.extend(found.tolist())
            links.extend((node, other) for other in found.tolist())
    return links


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with equal root, low and high; a run may span batches."""
    group, nodes, sets = None, [], []

    def links() -> pa.RecordBatch:
        found = joining_links(sets) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([nodes[a] for a, _ in found], pa.int64()),
                                           pa.array([nodes[b] for _, b in found], pa.int64())], ["a", "b"])

    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("root", "low", "high", "node", "shingles"))
        for root, low, high, node, shingles in zip(*columns, strict=True):
            if group != (root, low, high):
                yield links()
                group, nodes, sets = (root, low, high), [], []
            nodes.append(node)
            sets.append(np.frombuffer(shingles, dtype=np.uint64))
    yield links()


def verified_links(docs: DataFrame, signed: DataFrame, near: DataFrame, length: int) -> DataFrame:
    """Links (a, b) between sets, enough to connect all sets that similarity connects.

    Sets are larger than texts, so they are moved twice only: to be put together with their equals, where
    the join finds them, and to their neighbourhood."""
    one = signed.groupBy("node").agg(F.min("hash").alias("hash"), F.first("n_shingles").alias("size"))
    members = near.join(one, "node")
    blocks = members.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCS),
                                                    F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = keep(members.join(blocks, "root").select("node", "root", "blocks", "hash"))
    bits = hash_bits(members)
    sets = docs.select(row_key()["hash"].alias("hash"), F.col("text").cast("string")).transform(
        map_batches, lambda batches: _shingle_rows(batches, length, bits), "node long, shingles binary").dropDuplicates(["node"])
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("filter(sequence(0, blocks - 1), x -> blocks = 1 or x <> own)"))
    rows = (sets.join(members.drop("hash").withColumn("own", own), "node").withColumn("other", other)
            .select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "shingles"))
    return (rows.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high", "node")
            .transform(map_batches, _compare, "a long, b long"))


def near_copy_groups(docs: DataFrame, hashes: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """hash (of `row_key`) and root, equal for near copies, of every different text with words, whatever its ids.

    Texts whose hash is not in the column `hash` of `hashes` are left out, but for a few that do no harm."""
    signed = keep(sign_documents(docs, length, hash_bits(hashes)))
    roots = connected_components(verified_links(docs, signed, keep(neighbourhoods(signed)), length))
    return (signed.where("n_shingles > 0").select("hash", "node").distinct().join(roots, "node", "left")
            .select("hash", F.coalesce("root", "node").alias("root")))


def group_near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: doc_id, key (of `row_key`), n_shingles, component_id and kept.

    component_id is the smallest doc_id that links reach, itself included; that document is kept.
    Null and empty texts are linked with nothing. A null id is its own component and is kept."""
    signed = keep(sign_documents(docs, length))
    roots = connected_components(verified_links(docs, signed, keep(neighbourhoods(signed)), length))
    sets = (signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
            .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = sets.groupBy("root").agg(F.min("least").alias("component"))
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component")), F.col("doc_id"))
    return (signed.join(sets.join(least, "root").select("node", "component"), "node", "left")
            .select("doc_id", F.struct(F.col("doc_id").alias("id"), "hash").alias("key"), "n_shingles",
                    component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all its columns, and all texts without words.

    The smallest doc_id stays, a null id only if the group has no other. Of rows equal in id and text one stays."""
    signed = keep(sign_documents(docs))
    roots = connected_components(verified_links(docs, signed, keep(neighbourhoods(signed)), SHINGLE_WORDS))
    keys = keep(signed.where("n_shingles > 0").groupBy("node", "doc_id", "hash").agg(F.count("*").alias("times")))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "hash", "times")).alias("least")
    kept = keep(keys.groupBy("node").agg(least).join(roots, "node", "left").groupBy(F.coalesce("root", "node"))
                  .agg(F.min("least").alias("least")).select("least.*"))
    key = F.struct(F.col("doc_id").alias("id"), "hash").alias("key")
    repeated = kept.where("times > 1").select(key)
    gone = keys.select(key).join(kept.where("times = 1").select(key), "key", "left_anti")
    # Repeats are put together before the join, so that many of them do not meet in one task.
    name, wanted = unused_name(docs, "own_key"), unused_name(docs, "wanted_key")
    once = (docs.where(may_be_in(repeated, row_key())).withColumn(name, row_key()).dropDuplicates([name])
            .join(repeated.toDF(wanted), F.col(name) == F.col(wanted), "left_semi").select(*docs.columns))
    return drop_rows(docs, gone).union(once)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of four words."""
    return group_near_duplicates(read_table(spark, base_dir, "documents"), length=4).drop("key")
