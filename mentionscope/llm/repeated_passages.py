"""Removing passages that stand in more than one place.

A passage is WINDOW consecutive words. Each window is named by its anchor, the ANCHOR words in it
with the smallest hash, so equal windows have equal anchors, and neighbouring windows mostly share
one: they form a segment. Anchors seen once need no further look. Segments that occur twice as a whole
are repeated as a whole. What is left are anchors with different segments, at the ends of passages
and around edits: these go to shards of bounded size, by anchor. Each shard's segments become one
suffix automaton, every segment is followed through it, and where the longest match that also
ends elsewhere covers a window, the window is repeated. An anchor with more segments than a shard
holds has several shards; their windows are also counted across them.

Filters of fixed size keep segments that cannot matter from being moved; joins decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionscope.llm.rows import keep, map_batches, numbers, read_table, row_key
from mentionscope.llm.words import Block, ngram_hashes, sequence_hashes, text_blocks

WINDOW, ANCHOR = 35, 8
#: Segments of one anchor in a shard, and words in one automaton.
SHARD_SEGMENTS, AUTOMATON_WORDS = 400, 20_000
FILTER_SLOTS = 1 << 24

_PLACE = np.uint64((1 << 28) - 1)


def segments(block: Block, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of every segment. Equal anchors in a window: the first counts."""
    windows = np.flatnonzero(block.room() >= WINDOW)
    if not len(windows):
        return windows, windows, np.zeros(0, np.int64)
    anchors = ngram_hashes(words, ANCHOR)
    least = (anchors & ~_PLACE) | (np.arange(len(anchors), dtype=np.uint64) & _PLACE)
    span, size = WINDOW - ANCHOR + 1, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(least) - (span - size)], least[span - size :])
    place = (least[windows] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (np.diff(place) != 0) | (np.diff(windows) != 1))))
    return windows[new], np.diff(np.append(new, len(windows))), anchors[place[new]].view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            found, counts = np.unique(segments(block, block.hashes())[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.minimum(counts, 2).astype(np.int32))],
                                             ["anchor", "n"])


def _slots(codes: DataFrame) -> np.ndarray:
    """Bits of a filter for the numbers in the only column."""
    slots = codes.select(F.col(codes.columns[0]).bitwiseAND(FILTER_SLOTS - 1).cast("int").alias("slot")).distinct()
    known = np.zeros(FILTER_SLOTS, dtype=bool)
    known[numbers(slots)] = True
    return np.packbits(known)


def _passes(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    slot = codes & (FILTER_SLOTS - 1)
    return (bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)


def _segment_rows(bits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Where the segments with anchors in the filter are."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                words = block.hashes()
                first, count, anchor = segments(block, words)
                some = _passes(bits, anchor)
                first, count, anchor = first[some], count[some], anchor[some]
                doc = np.searchsorted(block.firsts, first, side="right") - 1
                body = sequence_hashes(words, first, first + count + WINDOW - 1).view(np.int64)
                rows = batch.slice(block.first_row, block.n_docs).take(pa.array(doc))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["hash"], pa.array((first - block.firsts[doc]).astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(anchor), pa.array(body)],
                    ["doc_id", "hash", "first", "windows", "anchor", "body"])

    return read


def _segment_words(bits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The words of the segments in the filter, as 32 bits of each word's hash, once per block."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                words = block.hashes()
                first, count, _ = segments(block, words)
                body = sequence_hashes(words, first, first + count + WINDOW - 1).view(np.int64) if len(first) else first
                body, own = np.unique(body, return_index=True)
                some = _passes(bits, body)
                short = (words >> np.uint64(32)).astype(np.uint32)
                lists = [short[a : a + n + WINDOW - 1].tobytes() for a, n in zip(first[own[some]], count[own[some]], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(body[some]), pa.array(lists, pa.binary())], ["body", "words"])

    return read


class SuffixAutomaton:
    """All substrings of some sequences, and how many places each ends at."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.places = [-1], [0], [0]

    def add(self, sequence: list[int]) -> list[int]:
        """Add a sequence; returns the state of each of its prefixes."""
        following, link, length, places = self.next, self.link, self.length, self.places
        last, states = 0, []
        for item in sequence:
            known = following[last].get(item)
            if known is not None and length[known] == length[last] + 1:
                last = known
            else:
                if known is None:
                    state, at = len(following), last
                    following.append({})
                    length.append(length[last] + 1)
                    places.append(0)
                    link.append(0)
                    while at >= 0 and item not in following[at]:
                        following[at][item] = state
                        at = link[at]
                    known = following[at][item] if at >= 0 else 0
                else:
                    state, at = -1, last
                if at >= 0 and length[known] != length[at] + 1:
                    clone = len(following)
                    following.append(following[known].copy())
                    length.append(length[at] + 1)
                    places.append(0)
                    link.append(link[known])
                    link[known] = clone
                    while at >= 0 and following[at].get(item) == known:
                        following[at][item] = clone
                        at = link[at]
                    known = clone
                if state < 0:
                    last = known
                else:
                    link[state] = known
                    last = state
            places[last] += 1
            states.append(last)
        return states

    def repeated_lengths(self) -> list[int]:
        """For each state, the length of its longest suffix that ends at two places or more."""
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        for state in reversed(order):
            self.places[self.link[state]] += self.places[state]
        longest = [0] * len(self.length)
        for state in order:
            longest[state] = self.length[state] if self.places[state] > 1 else longest[self.link[state]]
        return longest


def repeated_windows(sequences: list[list[int]], size: int = WINDOW) -> list[int]:
    """For each sequence, bit i is set if its window from i on also stands elsewhere in the sequences."""
    automaton = SuffixAutomaton()
    states = [automaton.add(s) for s in sequences]
    longest = automaton.repeated_lengths()
    return [sum(1 << i for i, state in enumerate(own[size - 1 :]) if longest[state] >= size) for own in states]


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows (bits) of every segment. Of anchors with several shards also the different windows
    of the shard, by hash, each at the first segment and place that has it."""
    group, held, total = None, [], 0

    def matched() -> pa.RecordBatch:
        found = repeated_windows([words.tolist() for _, words, _ in held])
        known, different = set(), []
        for _, words, whole in held:
            windows = [] if whole else ngram_hashes(words.astype(np.uint64), WINDOW).view(np.int64).tolist()
            new = {window: place for place, window in enumerate(windows) if window not in known}
            known |= new.keys()
            different.append(list(new.items()))
        return pa.RecordBatch.from_arrays([pa.array([b for b, *_ in held], pa.int64()), pa.array(found, pa.int64()),
                                           pa.array(different, pa.map_(pa.int64(), pa.int32()))], ["body", "bits", "different"])

    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("anchor", "shard", "shards", "body", "words"))
        for anchor, shard, shards, body, words in zip(*columns, strict=True):
            if group != (anchor, shard):
                if total > AUTOMATON_WORDS or shards > 1 or held and not held[-1][2]:
                    yield matched()
                    held, total = [], 0
                group = (anchor, shard)
            held.append((body, np.frombuffer(words, np.uint32), shards == 1))
            total += len(words) // 4
    yield matched()


def repeated_starts(docs: DataFrame) -> DataFrame:
    """id, hash (of `row_key`) and `found` (first, bits) for documents with repeated windows: window first + i is if bit i is set."""
    texts = docs.select("doc_id", row_key()["hash"].alias("hash"), F.col("text").cast("string"))
    repeated = (texts.select("text").transform(map_batches, _anchors, "anchor long, n int").groupBy("anchor")
                .agg(F.sum("n").alias("n")).where("n > 1").select("anchor"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = keep(texts.transform(map_batches, _segment_rows(_slots(repeated)), f"doc_id {kind}, hash long, first int, windows int, "
                                   "anchor long, body long"))

    bodies = keep(rows.groupBy("anchor", "body").agg(F.count("*").alias("n"), F.first("windows").alias("windows")))
    several = (bodies.groupBy("anchor").agg(F.count("*").alias("bodies")).where("bodies > 1")
               .select("anchor", F.ceil(F.col("bodies") / SHARD_SEGMENTS).cast("int").alias("shards")))
    mixed = keep(bodies.join(several, "anchor").select("anchor", "shards", "body"))
    words = (texts.select("text").transform(map_batches, _segment_words(_slots(mixed.select("body"))), "body long, words binary")
             .groupBy("body").agg(F.first("words").alias("words")))
    shard = F.pmod(F.xxhash64("body"), F.col("shards")).cast("int")
    matched = keep(mixed.join(words, "body").withColumn("shard", shard).repartition("anchor", "shard")
                     .sortWithinPartitions("anchor", "shard", "body")
                     .transform(map_batches, _match, "body long, bits long, different map<long, int>"))

    # A window that its own shard has twice is settled there; here, one row per shard tells the other shards.
    left = matched.select("body", F.explode("different").alias("window", "place"))
    twice = left.groupBy("window").count().where("count > 1").select("window")
    crossed = left.join(twice, "window", "left_semi").select("body", F.expr("shiftleft(1L, place)").alias("bits"))
    bits = matched.select("body", "bits").union(crossed).groupBy("body").agg(F.bit_or("bits").alias("bits"))
    whole = F.expr("shiftleft(1L, windows) - 1")
    verdicts = (bodies.join(bits, "body", "left")
                .select("body", F.when(F.col("n") > 1, whole).otherwise(F.coalesce("bits", F.lit(0))).alias("bits"))
                .where("bits <> 0"))
    return (rows.select("doc_id", "hash", "first", "body").join(verdicts, "body")
            .groupBy(F.col("doc_id").alias("id"), F.col("hash").alias("own"))
            .agg(F.collect_list(F.struct("first", "bits")).alias("found")))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, totals, removed = [], [], []
        for text, found in zip(batch["text"], batch["found"], strict=True):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            totals.append(len(words))
            if found.is_valid and len(found):
                first = found.values.field("first").to_numpy().astype(np.int64)
                bits = found.values.field("bits").to_numpy()
                row, place = np.nonzero(bits[:, None] >> np.arange(WINDOW) & 1)
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, first[row] + place, 1)
                np.add.at(change, first[row] + place + WINDOW, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept_text, the kept words joined by single spaces.

    Every row is a document, also one that repeats another. Null and empty texts have no words."""
    found = repeated_starts(docs)
    key = F.struct("id", F.col("own").alias("hash"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string")).join(found, row_key() == key, "left")
            .select("doc_id", F.col("text").cast("binary").alias("text"), "found")
            .transform(map_batches, _remove, f"doc_id {kind}, n_words long, n_removed long, kept_text string"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
