"""Packing documents into training sequences by column generation.

Documents are cut into full sequences and a rest. The lengths of all rests, in classes of
CLASS_TOKENS, form a histogram of fixed size. A linear program over packing patterns (how many
rests of each class share a sequence) minimises the number of sequences; a knapsack over the
program's prices proposes each next pattern until none saves anything. Whole multiples of the
patterns are taken, and what rounding leaves is packed largest first. Rests are ranked within
their class, and a rest's rank decides its pattern, sequence and place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionscope.llm.rows import map_batches, read_table
from mentionscope.llm.token_ids import BLOCK_BYTES, word_tokenizer
from mentionscope.llm.words import text_blocks
from mentionscope.operators.persist import freeze

SEQUENCE_TOKENS, CLASS_TOKENS = 4096, 16
END_OF_TEXT = 2
#: The program stops when the patterns are proven to be this close to the best possible.
GAP = 1e-3
_END = END_OF_TEXT.to_bytes(4, "little")


def cut_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The pieces of every document: doc_id, start, length, ids_crc32 and doc_tokens.

    A document is its token ids and END_OF_TEXT, so null and empty texts have one piece of one token."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        for batch in batches:
            for block in text_blocks(batch["text"], block_bytes=BLOCK_BYTES):
                ids, bounds = tokenizer.ids(block)
                data, rows = ids.astype("<u4", copy=False).view(np.uint8).data, []
                for doc, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    total = last - first + 1
                    for start in range(0, total, SEQUENCE_TOKENS):
                        end = min(start + SEQUENCE_TOKENS, total)
                        crc = zlib.crc32(data[4 * (first + start) : 4 * min(first + end, last)])
                        rows.append((block.first_row + doc, start, end - start,
                                     zlib.crc32(_END, crc) if end == total else crc, total))
                row, *columns = (pa.array(np.array(x, dtype=np.int64)) for x in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(row), *columns],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).transform(
        map_batches, cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern worth most at these prices (unbounded knapsack by dynamic programming)."""
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = sizes <= room
        values = prices[fits] + worth[room - sizes[fits]]
        best = int(values.argmax())
        worth[room], last[room] = worth[room - 1], -1
        if values[best] > worth[room] + 1e-12:
            worth[room], last[room] = values[best], np.flatnonzero(fits)[best]
    pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return float(worth[capacity]), pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often each is used, in fractions, to pack `demand` items of each size."""
    count = len(sizes)
    patterns = np.diag(capacity // sizes).astype(float)  # columns of the basis
    inverse = np.diag(1.0 / np.diag(patterns))
    used = inverse @ demand
    for _ in range(50 * count):
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(np.maximum(prices, 0), sizes, capacity)
        if worth <= 1 + GAP:
            break
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratios.argmin())
        step = ratios[leaves]
        used -= step * change
        used[leaves] = step
        patterns[:, leaves] = pattern
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
    return patterns.T.round().astype(np.int64), np.maximum(used, 0)


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns {size: items} with the number of sequences of each; together they hold the histogram exactly."""
    sizes = np.array(sorted(s for s in histogram if s < capacity))
    plan = [({capacity: 1}, histogram[capacity])] if histogram.get(capacity) else []
    if not len(sizes):
        return plan
    left = np.array([histogram[int(s)] for s in sizes])
    patterns, used = solve_patterns(sizes, left.astype(float), capacity)
    for pattern, times in zip(patterns, np.floor(used + 1e-6).astype(np.int64), strict=True):
        taken = pattern > 0
        times = min(int(times), int((left[taken] // pattern[taken]).min()))
        if times:
            plan.append(({int(s): int(n) for s, n in zip(sizes[taken], pattern[taken], strict=True)}, times))
            left -= times * pattern
    while left.any():  # fewer than a sequence for each pattern, largest first
        pattern, room = {}, capacity
        for i in range(len(sizes) - 1, -1, -1):
            if n := min(int(left[i]), room // int(sizes[i])):
                pattern[int(sizes[i])] = n
                room -= n * int(sizes[i])
        times = min(int(left[sizes == s][0]) // n for s, n in pattern.items())
        plan.append((pattern, times))
        for s, n in pattern.items():
            left[sizes == s] -= n * times
    return plan


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """Give every piece a sequence_id and its offset there. Sequences hold at most SEQUENCE_TOKENS.

    Pieces are ranked within their class in parts, so that a length many documents share is not
    sorted in one task. A sequence holds few pieces, so offsets are summed within sequences."""
    pieces = freeze(pieces.withColumn("class", F.ceil(F.col("length") / CLASS_TOKENS).cast("int"))
                    .withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(1024)).cast("int")))
    spark = pieces.sparkSession
    parts = pieces.groupBy("class", "part").count()
    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("class", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    histogram = {r["class"]: r["count"] for r in pieces.groupBy("class").count().collect()}

    rows: dict[int, list[tuple[int, int, int, int]]] = {c: [] for c in histogram}
    filled, sequence = dict.fromkeys(histogram, 0), 0
    for pattern, times in plan_sequences(histogram, SEQUENCE_TOKENS // CLASS_TOKENS):
        for size, n in pattern.items():
            rows[size].append((filled[size], sequence, n, times))
            filled[size] += n * times
        sequence += times
    # At most SEQUENCE_TOKENS / CLASS_TOKENS rows, each with a place for every pattern that uses the class.
    # An Arrow table, as Spark turns a list into rows with further Python processes on each executor.
    place = pa.struct([(name, pa.int64()) for name in ("first", "sequence", "n", "times")])
    lists = [[dict(zip(place.names, x, strict=True)) for x in found] for found in rows.values()]
    places = spark.createDataFrame(pa.table({"class": pa.array(rows, pa.int32()), "places": pa.array(lists, pa.list_(place))}))
    order = Window.partitionBy("class", "part").orderBy("doc_id", "start", "ids_crc32", "length", "doc_tokens")
    ranked = (pieces.withColumn("rank", F.row_number().over(order) - 1)
              .join(starts, ["class", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
              .join(F.broadcast(places), "class")
              .withColumn("place", F.element_at(F.filter("places", lambda p: p["first"] <= F.col("rank")), -1)))
    inside = F.col("rank") - F.col("place.first")
    placed = ranked.withColumn("sequence_id", F.col("place.sequence") + F.floor(inside / F.col("place.n")))
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents; `vocabulary` is the tokenizer's file, by default the word BPE in TOKENIZER_DIR."""
    return pack_pieces(cut_documents(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(read_table(spark, base_dir, "documents"))
