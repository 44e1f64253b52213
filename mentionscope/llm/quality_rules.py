"""Rule filters whose cutoffs come with a guarantee.

Each document is measured (symbols, repeated lines, repeated passages, word length, capitals).
For each language, labelled good documents decide how strict each rule may be: a cutoff is
used only if an exact binomial test shows, at the wanted confidence, that it rejects at most
the allowed share of good documents. Cutoffs are tried from lenient to strict and the search
stops at the first that fails, so trying many costs no confidence; the confidence is divided
among all rules and languages (Bonferroni), and the allowed share among the rules. A language
with too few labelled documents to prove anything keeps all its documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionscope.llm.rows import map_batches, read_table
from mentionscope.llm.words import Block, covered, mix, ngram_hashes, span_hashes, text_blocks
from mentionscope.operators.persist import freeze

SYMBOLS = "#*$%&|<>"
PASSAGE_WORDS = 8
#: Share of good documents that all rules together may reject, and the chance that they reject more.
FALSE_REJECTIONS, RISK = 0.03, 0.05
#: Rules reject a document whose value is above the cutoff; cutoffs are multiples of 1 / STEPS up to 1.
STEPS = 200
RULES = {
    "symbol_share": "try_divide(n_symbols, word_chars)",
    "repeated_line_share": "try_divide(n_dup_lines, n_lines)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "long_words": "try_divide(word_chars, n_words) / 50",
}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]

_IS_SYMBOL = np.array([chr(b) in SYMBOLS for b in range(256)])
_IS_CAPITAL = np.array([0x41 <= b <= 0x5A for b in range(256)])


def _repeats(values: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each value, how often its document has it."""
    _, place, counts = np.unique(values + mix(docs.astype(np.uint64)), return_inverse=True, return_counts=True)
    return counts[place]


def _measures(block: Block) -> list[np.ndarray]:
    """COUNTS of every document of a block."""
    data, bounds, n_docs = block.data, block.bounds, block.n_docs

    def per_doc(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))[bounds])

    words, doc = block.hashes(), block.doc_of_word()
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    chars = in_word & ((data & 0xC0) != 0x80)

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate((bounds[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((bounds[1:], breaks)))
    line_doc = np.repeat(np.arange(n_docs), per_doc(data == 0x0A) + 1)
    filled = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends, line_doc = starts[filled], ends[filled], line_doc[filled]
    n_lines = np.bincount(line_doc, minlength=n_docs)
    lines = span_hashes(data, starts, ends) + mix(line_doc.astype(np.uint64))
    _, first = np.unique(lines, return_index=True)
    distinct = np.bincount(line_doc[first], minlength=n_docs)

    marks = np.zeros(len(words), dtype=bool)
    whole = np.flatnonzero(block.room() >= PASSAGE_WORDS)
    if len(whole):
        marks[whole] = _repeats(ngram_hashes(words, PASSAGE_WORDS)[whole], doc[whole]) > 1
    repeated = np.bincount(doc[covered(marks, PASSAGE_WORDS, len(words))], minlength=n_docs)
    return [block.n_words, per_doc(chars), per_doc(_IS_SYMBOL[data]), n_lines - distinct, repeated, n_lines,
            per_doc(_IS_CAPITAL[data])]


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            kept = batch.slice(block.first_row, block.n_docs)
            counts = [pa.array(np.asarray(x, dtype=np.int64)) for x in _measures(block)]
            yield pa.RecordBatch.from_arrays([kept["doc_id"], kept["lang"], *counts], ["doc_id", "lang", *COUNTS])


def measure_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, lang and COUNTS. Null and empty texts count 0 everywhere."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang string, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string")).transform(
        map_batches, _measure_batches, schema)


def at_most(found: int, trials: int, share: float) -> float:
    """The chance of `found` or fewer successes in `trials` if each has the chance `share`."""
    if found >= trials:
        return 1.0
    logs = [math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
            + k * math.log(share) + (trials - k) * math.log1p(-share) for k in range(found + 1)]
    return min(1.0, math.fsum(map(math.exp, logs)))


def strictest_cutoff(rejected: list[int], trials: int, share: float, risk: float) -> float | None:
    """rejected[i]: good documents with a value above i / STEPS. None if no cutoff is proven."""
    best = None
    for step in range(len(rejected) - 1, -1, -1):
        if at_most(rejected[step], trials, share) > risk:
            break
        best = step / STEPS
    return best


def _measure(rule: str) -> Column:
    """A rule's value, at most 1: cutoffs are fitted on it and applied to it."""
    return F.least(F.expr(RULES[rule]), F.lit(1.0))


def fewest_good(share: float, risk: float) -> int:
    """Good documents that a cutoff needs at least: with fewer, none can be proven even if none is rejected."""
    return math.ceil(math.log(risk) / math.log1p(-share))


def fit_cutoffs(measured: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS,
                risk: float = RISK) -> DataFrame:
    """Per language the cutoff of every rule; null where none is proven. Languages with too few good documents for any
    proof share one stratum with those of no language, the row whose `lang` is null; its bound holds for them together.

    Good documents are those whose labels all say quality 1. Their values are counted per
    step before anything is gathered, so a task gets a few hundred rows for a language."""
    good = (labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
            .where("quality = 1").select("doc_id"))
    values = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.ceil(_measure(name) * STEPS).cast("int").alias("step"))
        for name in RULES])).alias("v")
    counts = (measured.where("n_words > 0").join(good, "doc_id", "left_semi").select("lang", values)
              .groupBy("lang", "v.rule", "v.step").count())
    strata = max(1, measured.select("lang").distinct().count())
    share, chance = false_rejections / len(RULES), risk / (len(RULES) * strata)

    size = F.sum(F.when(F.col("rule") == next(iter(RULES)), F.col("count")))
    large = [r.lang for r in counts.groupBy("lang").agg(size.alias("n")).where(F.col("n") >= fewest_good(share, chance)).collect()]
    counts = (counts.withColumn("lang", F.when(F.col("lang").isin([x for x in large if x is not None]), F.col("lang")))
              .groupBy("lang", "rule", "step").agg(F.sum("count").alias("count")))

    def fit(counted: pd.DataFrame) -> pd.DataFrame:
        row = {"lang": counted["lang"].iloc[0]}
        for rule in RULES:
            steps = np.zeros(STEPS + 1, dtype=np.int64)
            own = counted[counted["rule"] == rule]
            steps[own["step"].to_numpy()] = own["count"].to_numpy()
            above = steps.sum() - np.cumsum(steps)
            row[rule] = strictest_cutoff(above.tolist(), int(steps.sum()), share, chance)
        return pd.DataFrame([row])

    columns = ", ".join(f"{rule} double" for rule in RULES)
    return counts.groupBy("lang").applyInPandas(fit, f"lang string, {columns}")


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures, base verdict and final verdict of every document.

    base_failed: fewer than 20 words, or over 30 % of the words in repeated passages. A
    document that passes is kept unless a proven cutoff of its language rejects it."""
    measured = freeze(measure_documents(docs))
    cutoffs = freeze(fit_cutoffs(measured, labels).withColumnRenamed("lang", "stratum"))
    pooled = cutoffs.where("stratum is null").first()
    own = {r.stratum for r in cutoffs.select("stratum").collect()} - {None}
    shared = {rule: F.when(~F.coalesce(F.col("lang").isin(list(own)), F.lit(False)), F.lit(pooled[rule] if pooled else None)) for rule in RULES}
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(_measure(rule) > F.coalesce(F.col(rule), shared[rule].cast("double")), F.lit(False))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.join(cutoffs, F.col("lang") == F.col("stratum"), "left")
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & ~rejected)
            .select("doc_id", *COUNTS[:5], "base_failed", "kept", "lang"))


def quality_rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents the quality rules keep, and the counts behind it."""
    return judge_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
