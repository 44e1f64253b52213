"""Dropping lines that recur across documents, variable fields included.

A tree of fixed depth sorts lines: first by their number of words, then by their first LEADING
words, where words with digits, addresses and links count as variable. In a leaf that enough
documents reach, a word is constant at its place if enough lines have it there, and variable
otherwise. The constants make the template, and lines whose template recurs are dropped.

Copies of one document repeat all its lines, which makes none of them a template; removing copies is
another job. So what counts is how many groups of near copies have a line, each group once, however
many copies it has and however often the line stands in them.

The longer a line is, the less likely it recurs by chance. So long lines that stand word for word in a
few groups are dropped as well, but for one group, which keeps what may be the text's only source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionscope.llm.near_duplicates import near_copy_groups
from mentionscope.llm.rows import keep, map_batches, numbers, read_table, row_key, unused_name
from mentionscope.llm.words import Block, mix, sequence_hashes, text_blocks

#: Different texts, near copies counted once, that must have a template.
FEWEST_TEXTS = 10
#: Equal lines need one text less for every WORDS_PER_TEXT words over PLAIN_WORDS, and two at least.
PLAIN_WORDS, WORDS_PER_TEXT = 11, 5
LEADING = 3
#: Shorter lines say too little to be a template. Of a template's words this share is constant or a plain field.
FEWEST_WORDS, KNOWN_SHARE = 3, 0.7

_FIELD_BYTES = np.array([chr(b) in "0123456789@" for b in range(256)])
VARIABLE = 0
#: Constant words of a leaf that travel together.
SET_SIZE = 256


def _lines(block: Block) -> tuple[np.ndarray, ...]:
    """Lines of FEWEST_WORDS or more: document, number in it, first word, words, leaf, and a hash of the whole line. And all words, fields as VARIABLE."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.sort(np.concatenate((block.bounds[:-1], breaks + 1)))
    doc = np.repeat(np.arange(block.n_docs), np.diff(np.searchsorted(breaks, block.bounds)) + 1)
    number = np.arange(len(doc)) - np.searchsorted(doc, doc)
    first = np.searchsorted(block.starts, starts)
    size = np.diff(np.append(first, len(block.starts)))

    words = block.hashes()
    equal = sequence_hashes(words, first, first + size).view(np.int64)
    fields = np.concatenate(([0], np.cumsum(_FIELD_BYTES[block.data])))
    words[fields[block.ends] > fields[block.starts]] = VARIABLE
    long = size >= FEWEST_WORDS
    doc, number, first, size, equal = doc[long], number[long], first[long], size[long], equal[long]
    leaf = mix(size.astype(np.uint64))
    for place in range(LEADING):
        leaf = mix(leaf + words[first + place])
    return doc, number, first, size, leaf.view(np.int64), equal, words


def texts_needed(size: np.ndarray) -> np.ndarray:
    """In how many different texts equal lines of `size` words must stand."""
    return np.clip(FEWEST_TEXTS - (size - PLAIN_WORDS) // WORDS_PER_TEXT, 2, FEWEST_TEXTS)


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            doc, _, _, size, leaf, *_ = _lines(block)
            texts = batch["hash"].slice(block.first_row, block.n_docs).to_numpy()
            # Lines of a leaf are equally long, so leaf and document tell the rows apart.
            _, own = np.unique(mix(leaf.view(np.uint64) + mix(doc.astype(np.uint64))), return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(leaf[own]), pa.array(texts[doc[own]]), pa.array(texts_needed(size[own]).astype(np.int64))],
                                             ["leaf", "hash", "needed"])


def _lines_in(bits: np.ndarray, slots: int):
    """Lines whose leaf the filter lets through, with their words, each hashed with its place."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                doc, number, first, size, leaf, equal, words = _lines(block)
                some = np.flatnonzero(bits[leaf & (slots - 1)])
                doc, number, first, size, leaf = doc[some], number[some], first[some], size[some], leaf[some]
                equal, needed = equal[some], texts_needed(size).astype(np.int32)
                ends = np.concatenate(([0], np.cumsum(size)))
                flat = words[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])]
                place = np.arange(ends[-1]) - np.repeat(ends[:-1], size)
                flat = np.where(flat == VARIABLE, VARIABLE, mix(flat + mix(place.astype(np.uint64)))).view(np.int64)
                rows = batch.slice(block.first_row, block.n_docs).take(pa.array(doc)) if len(doc) else batch.slice(0, 0)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["hash"], pa.array(number.astype(np.int32)), pa.array(equal), pa.array(needed), pa.array(leaf),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))],
                    ["doc_id", "hash", "line", "equal", "needed", "leaf", "words"])

    return read


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have a word at its place, added up within each batch of lines."""
    for batch in batches:
        lists = batch["words"]
        word = lists.flatten().to_numpy()
        line = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        some = np.flatnonzero(word != VARIABLE)
        word, line = word[some], line[some]
        leaf = batch["leaf"].to_numpy()[line]
        _, first, group = np.unique(mix(word.view(np.uint64) + mix(leaf.view(np.uint64))), return_index=True, return_inverse=True)
        seen = np.bincount(group, batch["texts"].to_numpy()[line], len(first)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(leaf[first]), pa.array(word[first]), pa.array(seen)], ["leaf", "word", "seen"])


def constant_words(bodies: DataFrame, constants: DataFrame, set_size: int = SET_SIZE) -> DataFrame:
    """leaf, body, size, fields, constants (how many) and template, for lines with constant words.

    A leaf's constants travel as sets of about `set_size`. Most leaves have one set, so a line stays one
    row; in a leaf with more, a line's words go to the sets that could hold them, and their finds are joined."""
    sets = constants.groupBy("leaf").agg(F.ceil(F.count("*") / set_size).alias("sets"))
    of = lambda word: F.pmod(word, F.col("sets")).alias("set")
    known = constants.join(sets, "leaf").groupBy("leaf", of(F.col("word"))).agg(F.collect_list("word").alias("known"))
    fixed = F.filter("words", lambda word: word != VARIABLE)
    parts = (bodies.join(sets, "leaf")
             .select("leaf", "body", "sets", F.size("words").alias("size"), fixed.alias("fixed"))
             .withColumn("set", F.explode(F.array_distinct(F.transform("fixed", of)))))
    own = F.filter("fixed", lambda word: of(word) == F.col("set"))
    return (parts.withColumn("own", own).join(known, ["leaf", "set"])
            .select("leaf", "body", "size", (F.col("size") - F.size("fixed")).alias("fields"),
                    F.array_intersect("own", "known").alias("found"))
            .where(F.size("found") > 0).groupBy("leaf", "body", "size", "fields")
            .agg(F.sum(F.size("found")).alias("constants"), F.bit_xor(F.xxhash64("found")).alias("template")))


LEAF_SLOTS = 1 << 22


def repeated_long_lines(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """equal and hash of lines that stand word for word in enough groups of near copies, but for one of the groups."""
    texts = keep(lines.where(F.col("needed") < FEWEST_TEXTS).select("equal", "needed", "hash").distinct().join(groups, "hash"))
    repeated = (texts.select("equal", "needed", "root").distinct().groupBy("equal", "needed")
                .agg(F.count("*").alias("texts"), F.min("root").alias("keeper")).where("texts >= needed").select("equal", "keeper"))
    return texts.join(repeated, "equal").where("root <> keeper").select("equal", "hash")


def recurring_lines(docs: DataFrame) -> DataFrame:
    """id, hash (of `row_key`) and `lines`, the numbers from 0 of the lines to drop, for documents with any."""
    texts = docs.select("doc_id", row_key()["hash"].alias("hash"), F.col("text").cast("string"))
    leaves = (texts.select("hash", "text").transform(map_batches, _leaves, "leaf long, hash long, needed long").distinct()
              .groupBy("leaf", "needed").count().where("count >= needed"))
    slots = leaves.select(F.col("leaf").bitwiseAND(LEAF_SLOTS - 1).cast("int").alias("slot")).distinct()
    bits = np.zeros(LEAF_SLOTS, dtype=bool)
    bits[numbers(slots)] = True

    kind = docs.schema["doc_id"].dataType.simpleString()
    lines = keep(texts.transform(map_batches, _lines_in(bits, LEAF_SLOTS), f"doc_id {kind}, hash long, line int, equal long, "
                                    "needed int, leaf long, words array<long>").withColumn("body", F.xxhash64("leaf", "words")))
    # Equal lines are joined before anything is compared, so a very common one is a single row.
    # Only texts with such a line are compared, about half of all.
    groups = keep(near_copy_groups(docs, lines))
    texts = keep(lines.select("leaf", "body", "hash").distinct().join(groups, "hash")
                   .select("leaf", "body", "root").distinct())
    bodies = keep(lines.groupBy("leaf", "body").agg(F.first("words").alias("words"))
                    .join(texts.groupBy("leaf", "body").agg(F.count("*").alias("texts")), ["leaf", "body"]))
    constants = keep(bodies.transform(map_batches, _word_counts, "leaf long, word long, seen long").groupBy("leaf", "word")
                       .agg(F.sum("seen").alias("seen")).where(F.col("seen") >= FEWEST_TEXTS).select("leaf", "word"))
    templates = (constant_words(bodies, constants)
                 .where((F.col("constants") >= 2) & (F.col("constants") + F.col("fields") >= KNOWN_SHARE * F.col("size"))))
    common = (texts.join(templates.select("leaf", "body", "template"), ["leaf", "body"])
              .select("leaf", "template", "root").distinct()
              .groupBy("leaf", "template").count().where(F.col("count") >= FEWEST_TEXTS))
    dropped = templates.join(common, ["leaf", "template"], "left_semi").select("leaf", "body")
    found = [lines.join(dropped, ["leaf", "body"], "left_semi"),
             lines.join(repeated_long_lines(lines, groups), ["equal", "hash"], "left_semi")]
    found = [part.select("doc_id", "hash", "line") for part in found]
    return (found[0].union(found[1]).groupBy(F.col("doc_id").alias("id"), F.col("hash").alias("own"))
            .agg(F.collect_set("line").alias("lines")))


def without_lines(texts: pd.Series, lines: pd.Series) -> pd.Series:
    """Each text without the lines of these numbers."""

    def cut(text: str, numbers: np.ndarray) -> str:
        gone = set(numbers.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([text if text is None or numbers is None or not len(numbers) else cut(text, numbers)
                      for text, numbers in zip(texts, lines, strict=True)], dtype=object)


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, their texts without recurring lines; n_chars follows the text if it is there.

    Every document stays, null and empty texts as they are."""
    key, lines = unused_name(docs, "key"), unused_name(docs, "lines")
    found = recurring_lines(docs).select(F.struct("id", F.col("own").alias("hash")).alias(key), F.col("lines").alias(lines))
    joined = docs.join(found, row_key() == F.col(key), "left").withColumn(
        "text", F.pandas_udf(without_lines, "string")("text", lines))
    if "n_chars" in docs.columns:
        changed = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        joined = joined.withColumn("n_chars", F.when(F.col(lines).isNotNull(), changed).otherwise(F.col("n_chars")))
    return joined.select(*docs.columns)


def documents_without_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    return drop_recurring_lines(read_table(spark, base_dir, "documents").select("doc_id", "text", "n_chars"))
