"""Finding benchmark items in documents by a prefix-filtered join.

An item is cut into windows of WINDOW_WORDS words, a window into shingles of three words. A
document can hold a window only where it holds all its shingles in a row, so it is enough to
join each window by one of them, the one that is rarest in the documents. Documents are read
once: shingles that no item has are left out there and then, by a filter of fixed size, and so are
runs too short for any window. Joined positions are bounded by the place of the rarest shingle
in its window, and every shingle of the window is compared before a hit counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionscope.llm.rows import drop_rows, map_batches, numbers, read_table, row_key
from mentionscope.llm.words import ALPHANUMERIC, Block, ngram_hashes, text_blocks
from mentionscope.operators.persist import freeze

WINDOW_WORDS, SHINGLE_WORDS = 10, 3
MOST_SHINGLES = WINDOW_WORDS - SHINGLE_WORDS + 1
#: Slots of the filter that tells which shingles some item may have. More items fill it, which costs time only.
FILTER_SLOTS = 1 << 22


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of `size` words from every word on, as signed numbers that Spark can hold."""
    return (ngram_hashes(words, size) ^ np.uint64(size)).view(np.int64)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of every item: its number of words, and the hashes of its shingles."""
    for batch in batches:
        for block in text_blocks(batch["text"], ALPHANUMERIC, lower=True):
            hashes, rows, sizes, lists = block.hashes(), [], [], []
            for doc, (first, last) in enumerate(zip(block.firsts[:-1], block.firsts[1:], strict=True)):
                if first == last:
                    continue
                size = min(WINDOW_WORDS, last - first)
                tokens = _shingles(hashes[first:last], min(SHINGLE_WORDS, size))
                count = size - min(SHINGLE_WORDS, size) + 1
                for start in range(last - first - size + 1):
                    rows.append(block.first_row + doc)
                    sizes.append(size)
                    lists.append(tokens[start : start + count].tolist())
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"].take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int32()),
                 pa.array(lists, pa.list_(pa.int64()))], ["item_id", "size", "shingles"])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows (size, shingles) with the ids, as text, of the items that have them."""
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                            F.col("text").cast("string"))
    return (rows.transform(map_batches, _windows, "item_id string, size int, shingles array<long>")
            .groupBy("size", "shingles").agg(F.collect_set("item_id").alias("items")))


def _runs(block: Block, hashes: np.ndarray, size: int, known: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """Word positions where a known shingle begins, in runs of at least `shortest`, and the shingles around each."""
    tokens = np.zeros(len(hashes) + 2 * MOST_SHINGLES, dtype=np.int64)
    own = tokens[MOST_SHINGLES:-MOST_SHINGLES]
    found = _shingles(hashes, size)
    hit = (block.room() >= size)
    hit[: len(found)] &= known[found & (FILTER_SLOTS - 1)]
    hit[len(found) :] = False
    own[: len(found)] = found
    doc = block.doc_of_word()
    places = np.flatnonzero(hit)
    breaks = np.flatnonzero((np.diff(places) > 1) | (np.diff(doc[places]) > 0)) + 1
    lengths = np.diff(np.concatenate(([0], breaks, [len(places)])))
    places = places[np.repeat(lengths, lengths) >= shortest]
    around = np.lib.stride_tricks.sliding_window_view(tokens, 2 * MOST_SHINGLES - 1)[places + 1]
    return places, doc[places], around


def scan_documents(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """doc_id, key, n_words and `spots` of every document: where shingles of items are, and those next to them."""
    sizes = {r.size: r.shortest for r in windows.select(
        F.least("size", F.lit(SHINGLE_WORDS)).alias("size"), F.size("shingles").alias("count"))
        .groupBy("size").agg(F.min("count").alias("shortest")).collect()}
    slots = windows.select(F.explode("shingles").alias("s")).select(
        F.col("s").bitwiseAND(FILTER_SLOTS - 1).cast("int").alias("slot")).distinct()
    known = np.zeros(FILTER_SLOTS, dtype=bool)
    known[numbers(slots)] = True
    spot = pa.struct([("at", pa.int32()), ("shingle", pa.int64()), ("around", pa.list_(pa.int64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], ALPHANUMERIC, lower=True):
                hashes = block.hashes()
                parts = [_runs(block, hashes, size, known, shortest) for size, shortest in sorted(sizes.items())]
                places, doc, around = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (
                    np.zeros(0, int), np.zeros(0, int), np.zeros((0, 2 * MOST_SHINGLES - 1), np.int64))
                order = np.argsort(doc, kind="stable")
                places, doc, around = places[order], doc[order], np.ascontiguousarray(around[order])
                width = np.arange(len(places) + 1, dtype=np.int32) * around.shape[1]
                values = pa.StructArray.from_arrays(
                    [pa.array((places - block.firsts[doc]).astype(np.int32)), pa.array(around[:, MOST_SHINGLES - 1]),
                     pa.ListArray.from_arrays(pa.array(width), pa.array(around.reshape(-1)))], fields=list(spot))
                ends = np.searchsorted(doc, np.arange(block.n_docs + 1)).astype(np.int32)
                rows = batch.slice(block.first_row, block.n_docs)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["hash"], pa.array(block.n_words.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "hash", "n_words", "spots"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", row_key()["hash"].alias("hash"), F.col("text").cast("string")).transform(
        map_batches, scan, f"doc_id {kind}, hash long, n_words long, spots array<struct<at: int, shingle: long, around: array<long>>>"
    ).select("doc_id", F.struct(F.col("doc_id").alias("id"), "hash").alias("key"), "n_words", "spots")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, key (of `row_key`), n_words, n_hit words inside benchmark windows, and `items`, the
    ids as sorted text of the items found. Null and empty texts have no words; items without words are never found."""
    windows = freeze(benchmark_windows(benchmark))
    scanned = freeze(scan_documents(docs, windows))
    spots = scanned.select("key", F.explode("spots").alias("spot")).select("key", "spot.*")

    # The rarest shingle of each window; a window with one that no document has is out.
    rarity = spots.groupBy("shingle").count()
    placed = windows.select("size", "shingles", "items", F.posexplode("shingles").alias("place", "shingle"))
    needed = (placed.join(rarity, "shingle", "left").groupBy("size", "shingles")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "shingle")).alias("rarest"),
                   F.first("items").alias("items")).where("rarest.count > 0")
              .select("size", "shingles", "items", "rarest.place", "rarest.shingle"))
    same = F.slice("around", MOST_SHINGLES - F.col("place"), F.size("shingles")) == F.col("shingles")
    hits = (spots.join(needed, "shingle").where((F.col("at") >= F.col("place")) & same)
            .select("key", F.sequence(F.col("at") - F.col("place"), F.col("at") - F.col("place") + F.col("size") - 1)
                    .alias("words"), "items"))
    found = hits.groupBy("key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("words")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return scanned.select("doc_id", "key", "n_words").join(found, "key", "left").select(
        "doc_id", "key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no window of any benchmark item."""
    return drop_rows(docs, find_contamination(docs, benchmark).where("n_hit > 0").select("key"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items it comes from."""
    found = find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
