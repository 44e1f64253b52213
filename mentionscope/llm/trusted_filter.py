"""Keeping documents that read like trusted text, by the perplexity of a language model.

The model is an interpolated modified Kneser-Ney model, trained on every document that its labels call good
and harmless. Its top level are words, counted once per document; what their discounts set free goes to
words spelled out by the level below, a model over four characters. So known words are cheap, and new ones cost
what their spelling costs.

* Characters fall into SYMBOLS kinds (letters, a capital, a digit, a few marks), so there are at most SYMBOLS ** 4
  counts of them, which every task holds.
* Word counts grow with the corpus. The HEAD_WORDS most frequent words go to every task; each other word of a
  document is joined with the counts in shards.

One average over a long text hides a few words that trusted authors never use. So each document is also judged
by the words that trusted texts avoid: those that stand in at most half as many of them, and in fewer by
LEAST_AVOIDED standard deviations, than if trusted and other labelled texts used them alike. The deviations are added up and divided by the
square root of the text's length in words, as chance adds up.

What is usual differs by language: documents beyond the range of nearly all trusted documents of their language
are rejected. A trusted document is scored as if its own words had not been counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionscope.llm.rows import (FILTER_SLOTS, drop_rows, has_slot, keep, map_batches, read_table, row_key,
                                   slot_bits)
from mentionscope.llm.words import ALPHANUMERIC, LOWER, Block, mix, span_hashes, text_blocks

ORDER, SYMBOLS = 4, 40
PART_CONTEXTS = 4000
#: Shares of the trusted documents of a language at which the accepted range ends.
RANGE = (0.002, 0.998)
#: A text is judged as if this many characters and words of usual text came with it, since short texts vary more.
PRIOR_CHARS = 50
PRIOR_WORDS = 50
#: Languages with fewer trusted documents use the range of all languages.
FEWEST_TRUSTED = 200
#: Words whose counts every task holds.
HEAD_WORDS = 1 << 18
#: Documents are told apart by slots of their ids, of which every task knows the verdicts (32 MB at most).
SLOTS_A_DOCUMENT, MOST_SLOTS, SLOTS_A_NUMBER = 16, 1 << 26, 16
UNLABELLED, TRUSTED, OTHER = 1, 2, 4
#: Standard deviations from which on a word counts as avoided.
LEAST_AVOIDED = 3.0

_SCORES = ["surprise", "avoided", "surprise_without", "avoided_without"]
_SIZES = [SYMBOLS**n for n in range(ORDER + 1)]


def _symbol(byte: int) -> int:
    """Letters a-z are 0-25, then white space, capitals, digits, comma, full stop, other marks; the rest is beyond ASCII."""
    char = chr(byte)
    if byte >= 0x80:
        return 32 + byte % 8
    if "a" <= char <= "z":
        return byte - ord("a")
    return 26 if char.isspace() else 27 if char.isupper() else 28 if char.isdigit() else {",": 29, ".": 30}.get(char, 31)


_SYMBOL = np.array([_symbol(b) for b in range(256)], dtype=np.int32)


def _codes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, and the document of each; a text begins as if after white space."""
    sizes = np.diff(block.bounds)
    pad = ORDER - 1
    text = np.full(len(block.data) + pad * block.n_docs, _SYMBOL[0x20], dtype=np.int32)
    doc = np.repeat(np.arange(block.n_docs), sizes)
    place = np.arange(len(block.data)) + pad * (doc + 1)
    text[place] = _SYMBOL[block.data]
    codes = np.zeros(len(place), dtype=np.int32)
    for back in range(pad, -1, -1):
        codes = codes * SYMBOLS + text[place - back]
    return codes, doc


def _words(block: Block) -> np.ndarray:
    """A number of 63 bits for each word, whatever the case of its letters A-Z."""
    return (span_hashes(LOWER[block.data], block.starts, block.ends) >> np.uint64(1)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each word, and character n-grams of trusted texts under the keys -1 - code."""
    names = ["key", "trusted", "other"]
    total = np.zeros(_SIZES[ORDER], dtype=np.int64)
    for batch in batches:
        trusted = batch["trusted"].to_numpy(zero_copy_only=False)
        for block in text_blocks(batch["text"], ALPHANUMERIC):
            good = trusted[block.first_row : block.first_row + block.n_docs]
            codes, doc = _codes(block)
            np.add.at(total, codes[good[doc]], 1)
            words, doc = _words(block), block.doc_of_word()
            _, once = np.unique(mix(words.astype(np.uint64)) + doc.astype(np.uint64), return_index=True)
            keys, place = np.unique(words[once], return_inverse=True)
            n_good = np.bincount(place, weights=good[doc[once]], minlength=len(keys)).astype(np.int64)
            n_all = np.bincount(place, minlength=len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n_good), pa.array(n_all - n_good)], names)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(-1 - seen), pa.array(total[seen]), pa.array(np.zeros_like(seen))], names)


def label_verdicts(labels: DataFrame) -> DataFrame:
    """doc_id, and trusted: whether all labels of the document say that it is good and not toxic."""
    return (labels.where("doc_id is not null").groupBy("doc_id")
            .agg(F.min(F.expr("quality <=> 1 and toxic <=> 0")).alias("trusted")))


def _slot(n_slots: int) -> Column:
    """The slot of a document, by the hash of its id."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(n_slots))


def slot_verdicts(docs: DataFrame, verdicts: DataFrame, n_slots: int) -> np.ndarray:
    """Which verdicts the documents in each of `n_slots` slots have, SLOTS_A_NUMBER slots to a number.

    The four bits of a slot are the sum of UNLABELLED, TRUSTED and OTHER, as far as they occur in it. Only ids are
    moved for this, no texts."""
    bit = F.when(F.col("trusted"), TRUSTED).when(~F.col("trusted"), OTHER).otherwise(UNLABELLED).cast("long")
    found = (docs.where("doc_id is not null").select("doc_id").join(verdicts, "doc_id", "left")
             .select(_slot(n_slots).alias("slot"), bit.alias("bit"))
             .groupBy(F.expr(f"int(slot div {SLOTS_A_NUMBER})").alias("place"))
             .agg(F.bit_or(F.expr(f"bit << int(4 * (slot % {SLOTS_A_NUMBER}))")).alias("bits")).toArrow())
    table = np.zeros(-(-n_slots // SLOTS_A_NUMBER), dtype=np.int64)
    table[found["place"].to_numpy()] = found["bits"].to_numpy()
    return table


def _verdicts_in(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The four bits of each slot."""
    return (table[slots // SLOTS_A_NUMBER] >> (4 * (slots % SLOTS_A_NUMBER))) & 15


def count_labelled(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """key, trusted and other: in how many trusted and other labelled documents each word stands (see `_count`).

    Texts are counted where they are read if all documents of their slot have the same verdict. Only texts
    of the other slots are moved, to be joined with their verdicts: fewer than one in twenty, unless MOST_SLOTS limits
    the slots."""
    n_slots = min(MOST_SLOTS, SLOTS_A_DOCUMENT * max(1, docs.count()))
    table = slot_verdicts(docs, verdicts, n_slots)

    def count_sure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sure() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _verdicts_in(table, batch["slot"].to_numpy())
                labelled = pa.array((found == TRUSTED) | (found == OTHER))
                yield pa.RecordBatch.from_arrays([batch["text"], pa.array(found == TRUSTED)], ["text", "trusted"]).filter(labelled)

        return _count(sure())

    @F.pandas_udf("boolean")
    def is_mixed(slot: pd.Series) -> pd.Series:
        return ~pd.Series(_verdicts_in(table, slot.to_numpy())).isin([UNLABELLED, TRUSTED, OTHER])

    known = docs.where("doc_id is not null").select("doc_id", _slot(n_slots).alias("slot"), F.col("text").cast("string"))
    # Dealt out before they are counted: a task with both steps would need two Python processes at once, and an executor keeps them all.
    mixed = known.where(is_mixed("slot")).repartition("doc_id").join(verdicts, "doc_id").select("text", "trusted")
    columns = "key long, trusted long, other long"
    return (known.select("slot", "text").transform(map_batches, count_sure, columns)
            .union(mixed.transform(map_batches, _count, columns)).groupBy("key")
            .agg(F.sum("trusted").alias("trusted"), F.sum("other").alias("other")))


def character_counts(counts: DataFrame) -> np.ndarray:
    """How often each character n-gram occurs in trusted documents."""
    found = counts.where("key < 0").select("key", "trusted").toArrow()
    total = np.zeros(_SIZES[ORDER], dtype=np.int64)
    total[-1 - found["key"].to_numpy()] = found["trusted"].to_numpy()
    return total


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What counts of 0, 1, 2 and more give away, by how many n-grams were seen once to four times."""
    n1, n2, n3, n4 = (max(1, n) for n in (n1, n2, n3, n4))
    once = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * once * n2 / n1, 2 - 3 * once * n3 / n2, 3 - 4 * once * n4 / n3],
                   [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Log probability of the last symbol of every n-gram after the ones before it.

    The highest order uses counts, lower ones the number of different symbols seen before. Each
    order takes a discount off its counts, set by how many n-grams were seen once to four
    times, and gives what is taken to the next lower order. Contexts are taken PART_CONTEXTS at a time, as a
    table of the highest order takes 20 MB."""
    levels = [counts]
    while len(levels[0]) > SYMBOLS:
        levels.insert(0, (levels[0].reshape(SYMBOLS, -1) > 0).sum(axis=0).astype(float))
    lower = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for level in levels:
        discounts = _discounts(*(int((level == k).sum()) for k in (1, 2, 3, 4)))
        table = level.reshape(-1, SYMBOLS)
        shares = np.empty(table.shape)
        for start in range(0, len(table), PART_CONTEXTS):
            part = table[start : start + PART_CONTEXTS]
            off, total = discounts[np.minimum(part, 3).astype(int)], part.sum(axis=1, keepdims=True)
            spread = np.where(total > 0, off.sum(axis=1, keepdims=True) / np.maximum(total, 1), 1)
            below = lower[np.arange(start, start + len(part)) % len(lower)]
            shares[start : start + len(part)] = (part - off) / np.maximum(total, 1) + spread * below
        lower = shares
    return np.log(lower, out=lower).astype(np.float32).reshape(-1)


@dataclass
class WordLevel:
    """The figures of the word level that do not depend on a word."""

    total: int  # sum of the words' counts in trusted documents
    discounts: np.ndarray
    spared: float  # the share of all probability that spelled words get
    trusted_share: float  # of all that labelled documents hold

    @classmethod
    def of(cls, words: DataFrame) -> WordLevel:
        seen = words.agg(F.sum("trusted"), F.sum("other"), *(F.count_if(F.col("trusted") == k) for k in (1, 2, 3, 4)),
                         F.count_if(F.col("trusted") > 2)).first()
        total, other = seen[0] or 0, seen[1] or 0
        discounts = _discounts(*seen[2:6])
        spared = float(discounts[1:] @ [seen[2], seen[3], seen[6]]) / total if total else 1.0
        return cls(total, discounts, spared, total / max(1, total + other))

    def gain(self, count: np.ndarray, spelling: np.ndarray) -> np.ndarray:
        """By how much the word level lowers the surprise of words that cost `spelling` when spelled out."""
        share = (count - self.discounts[np.minimum(count, 3)]) / max(1, self.total)
        known = spelling + np.log(np.maximum(share, 1e-300) + self.spared * np.exp(-spelling))
        return np.where(share > 0, known, np.log(self.spared))

    def gain_column(self, count: Column, spelling: Column) -> Column:
        """`gain` as a column."""
        taken = F.array(*map(F.lit, self.discounts.tolist()))[F.least(count, F.lit(3)).cast("int")]
        share = (count - taken) / max(1, self.total)
        known = spelling + F.log(share + self.spared * F.exp(-spelling))
        return F.when(share > 0, known).otherwise(float(np.log(self.spared)))

    def avoided(self, trusted, other):
        """By how many standard deviations trusted documents hold a word too seldom, or 0 if they do not avoid
        it; for arrays and columns."""
        n, share = trusted + other, self.trusted_share
        deviation = (n * share - trusted) / (n * (share * (1 - share)) + 0.5) ** 0.5
        return deviation * ((deviation >= LEAST_AVOIDED) & (2 * trusted <= n * share)).astype("int")


def score_documents(docs: DataFrame, log_probability: np.ndarray, words: DataFrame, level: WordLevel) -> DataFrame:
    """row, doc_id, lang, hash, n_bytes, n_words, and twice, for counts with and without the document itself: surprise
    (the sum of negative log probabilities) and avoided (the sum of its words' deviations)."""
    head = words.orderBy(F.desc(F.col("trusted") + F.col("other")), "key").limit(HEAD_WORDS).toArrow().sort_by("key")
    keys, trusted, other = (head[name].to_numpy() for name in ("key", "trusted", "other"))
    telling = words.where((F.col("trusted") > 0) | (level.avoided(F.col("trusted"), F.col("other")) > 0))
    bits = slot_bits(telling.select((F.col("key") % FILTER_SLOTS).cast("int"))) if len(keys) == HEAD_WORDS else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], ALPHANUMERIC):
                n = block.n_docs
                codes, doc = _codes(block)
                costs = np.concatenate([[0.0], np.cumsum(-log_probability[codes], dtype=float)])
                surprise = np.diff(costs[block.bounds])
                spelling, found, doc = costs[block.ends] - costs[block.starts], _words(block), block.doc_of_word()
                place = np.minimum(np.searchsorted(keys, found), max(0, len(keys) - 1))
                known = keys[place] == found if len(keys) else np.zeros(len(found), dtype=bool)
                columns = []
                for own in (0, 1):
                    gain = np.full(len(found), np.log(level.spared))
                    count = np.maximum(trusted[place[known]] - own, 0)
                    gain[known] = level.gain(count, spelling[known])
                    avoided = np.bincount(doc[known], weights=level.avoided(count, other[place[known]]), minlength=n)
                    columns += [pa.array(surprise - np.bincount(doc, weights=gain, minlength=n)), pa.array(avoided.astype(float))]
                asked = np.zeros(0, dtype=np.int64)
                if bits is not None:
                    asked = np.flatnonzero(~known)
                    asked = asked[has_slot(bits, found[asked] % FILTER_SLOTS)]
                offsets = pa.array(np.searchsorted(doc[asked], np.arange(n + 1)).astype(np.int32))
                rows = batch.slice(block.first_row, n)
                yield pa.RecordBatch.from_arrays(
                    [rows["row"], rows["doc_id"], rows["lang"], rows["hash"], pa.array(np.diff(block.bounds)),
                     pa.array(block.n_words), *columns,
                     pa.ListArray.from_arrays(offsets, pa.array(found[asked])),
                     pa.ListArray.from_arrays(offsets, pa.array(spelling[asked].astype(np.float32)))],
                    ["row", "doc_id", "lang", "hash", "n_bytes", "n_words", *_SCORES, "words", "spellings"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = keep(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("lang").cast("string"),
                              row_key()["hash"].alias("hash"), F.col("text").cast("string")).transform(
        map_batches, score, f"row long, doc_id {kind}, lang string, hash long, n_bytes long, n_words long, "
                            + "".join(f"{name} double, " for name in _SCORES) + "words array<long>, spellings array<float>"))
    if bits is None:
        return scored.drop("words", "spellings")
    asked = (scored.select("row", F.explode(F.arrays_zip("words", "spellings")).alias("word"))
             .select("row", F.col("word.words").alias("key"), F.col("word.spellings").alias("spelling")))
    changes = []
    for own, (surprise, avoided) in enumerate((_SCORES[:2], _SCORES[2:])):
        count = F.greatest(F.col("trusted") - own, F.lit(0))
        gain = level.gain_column(count, F.col("spelling").cast("double")) - float(np.log(level.spared))
        changes += [F.sum(-gain).alias(f"{surprise}_more"), F.sum(level.avoided(count, F.col("other"))).alias(f"{avoided}_more")]
    rest = asked.join(telling, "key").groupBy("row").agg(*changes)
    return scored.join(rest, "row", "left").select(
        "row", "doc_id", "lang", "hash", "n_bytes", "n_words",
        *(F.expr(f"{name} + coalesce({name}_more, 0)").alias(name) for name in _SCORES))


def judge_by_perplexity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, key (of `row_key`), lang, perplexity (per byte), avoided (how much it uses words
    that trusted texts avoid), and whether it is kept.

    Null and empty texts have no perplexity and are rejected. Without trusted documents, all others are kept."""
    verdicts = keep(label_verdicts(labels))
    counts = keep(count_labelled(docs, verdicts))
    words = counts.where("key >= 0")
    scored = score_documents(docs, kneser_ney(character_counts(counts)), words, WordLevel.of(words))
    own = F.col("trusted").isNotNull()
    scored = keep(scored.join(verdicts.where("trusted"), "doc_id", "left").select(
        "doc_id", "lang", "hash", "n_bytes", own.alias("trusted"),
        F.when(own, F.col("surprise_without")).otherwise(F.col("surprise")).alias("surprise"),
        (F.when(own, F.col("avoided_without")).otherwise(F.col("avoided")) / F.sqrt(F.col("n_words") + PRIOR_WORDS))
        .alias("avoided")))
    known = scored.where("n_bytes > 0 and trusted")
    usual = known.agg(F.sum("surprise") / F.sum("n_bytes")).first()[0] or 0.0
    level = (F.col("surprise") + PRIOR_CHARS * usual) / (F.col("n_bytes") + PRIOR_CHARS)
    ends = F.concat(F.percentile_approx("level", list(RANGE), 10_000),
                    F.array(F.percentile_approx("avoided", RANGE[1], 10_000)))
    by_lang = (known.withColumn("level", level).groupBy("lang").agg(ends.alias("ends"), F.count("*").alias("n"))
               .where(F.col("n") >= FEWEST_TRUSTED).select(F.col("lang").alias("stratum"), "ends"))
    overall = known.withColumn("level", level).agg(ends).first()[0] or [float("-inf"), float("inf"), float("inf")]
    ends = F.coalesce("ends", F.array(*map(F.lit, overall)))
    return (scored.withColumn("level", level).join(by_lang, F.col("lang").eqNullSafe(F.col("stratum")), "left")
            .select("doc_id", F.struct(F.col("doc_id").alias("id"), "hash").alias("key"), "lang",
                    F.exp(F.expr("try_divide(surprise, n_bytes)")).alias("perplexity"), "avoided",
                    ((F.col("n_bytes") > 0) & F.col("level").between(ends[0], ends[1])
                     & (F.col("avoided") <= ends[2])).alias("kept")))


def keep_trusted_like(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that the model keeps."""
    return drop_rows(docs, judge_by_perplexity(docs, labels).where("not kept").select("key"))


def perplexity_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well every document fits the language of trusted text, and whether it is kept."""
    return judge_by_perplexity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")).drop("key")
