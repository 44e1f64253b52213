"""Language identification with a string kernel.

Two texts are alike as far as the same character n-grams (1 to 3 bytes, letters only) occur in
both, however often: a blended-spectrum presence kernel, made independent of length. Kernel
ridge regression, one language against the rest, learns on Nystroem features, the similarities
to a few landmark texts. This kernel is a dot product of n-gram vectors, so landmarks and
coefficients multiply to one matrix, and a batch of texts is scored by one matrix product.
Long texts are scored in segments of even length, all of which count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionscope.llm.rows import map_batches, read_table
from mentionscope.llm.words import ALPHANUMERIC, LOWER, Block, text_blocks

#: Labelled texts the model learns from, in all and per language, and how many of them are landmarks.
SAMPLE_TEXTS, SAMPLE_PER_LANGUAGE, LANDMARKS = 4000, 800, 256
LONGEST_NGRAM, SLOTS, SEGMENT_BYTES = 3, 1 << 13, 2000
RIDGE = 1e-2
UNKNOWN = "und"

#: Bytes of letters, in lower case; all others become a space.
_LETTERS = np.where(ALPHANUMERIC & ~np.isin(np.arange(256), np.arange(0x30, 0x3A)), LOWER, 0x20).astype(np.uint8)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # slots x languages
    bias: np.ndarray


def ngram_presence(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit n-gram vectors of the segments of a block, and each segment's document and length."""
    sizes = np.diff(block.bounds)
    per_doc = np.maximum(1, (sizes + SEGMENT_BYTES // 2) // SEGMENT_BYTES)
    first = np.cumsum(per_doc) - per_doc
    doc = np.repeat(np.arange(block.n_docs), sizes)
    place = np.arange(len(block.data)) - block.bounds[doc]
    segment = first[doc] + place * per_doc[doc] // np.maximum(sizes, 1)[doc]

    text = _LETTERS[block.data]
    after = text[1:]
    after[(text[:-1] == 0xC3) & (after >= 0x80) & (after <= 0x9E)] += 0x20  # accented capitals
    present = np.zeros((int(per_doc.sum()), SLOTS), dtype=np.float32)
    flat, codes = present.reshape(-1), np.zeros(len(text), dtype=np.uint32)
    left = sizes[doc] - place
    for n in range(1, LONGEST_NGRAM + 1):
        codes = codes[: len(text) - n + 1] * np.uint32(256) + text[n - 1 :]
        slots = ((codes + np.uint32(n << 28)) * np.uint32(2654435761)) >> np.uint32(32 - SLOTS.bit_length() + 1)
        whole = left[: len(codes)] >= n
        flat[(segment[: len(codes)] * SLOTS + slots)[whole]] = 1
    present /= np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
    return present, np.repeat(np.arange(block.n_docs), per_doc), np.bincount(segment, minlength=len(present))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One segment of each text, as bits."""
    for batch in batches:
        for block in text_blocks(batch["text"]):
            present, doc, _ = ngram_presence(block)
            chosen = np.searchsorted(doc, np.arange(block.n_docs))
            bits = [row.tobytes() for row in np.packbits(present[chosen] > 0, axis=1)]
            lang = batch["lang"].slice(block.first_row, block.n_docs)
            yield pa.RecordBatch.from_arrays([lang, pa.array(bits, pa.binary())], ["lang", "bits"])


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from at most SAMPLE_TEXTS texts, spread evenly over the languages of the column `lang`.

    The sample takes the rows with the smallest hashes, so it is the same in every run."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        F.col("lang").cast("string"), F.col("text").cast("string"), F.xxhash64("doc_id", "text").alias("order"))
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32), np.zeros(0, np.float32))
    quota = max(2, min(SAMPLE_PER_LANGUAGE, SAMPLE_TEXTS // len(languages)))
    # First within parts of a language, so that a frequent one is not sorted in one task.
    part = Window.partitionBy("lang", F.pmod("order", F.lit(64))).orderBy("order")
    whole = Window.partitionBy("lang").orderBy("order")
    ids = (rows.select("lang", "order").withColumn("n", F.row_number().over(part)).where(F.col("n") <= quota)
           .withColumn("n", F.row_number().over(whole)).where(F.col("n") <= quota).select("order").distinct())
    # Repeated rows have equal numbers, and one of them is enough.
    sample = (rows.join(F.broadcast(ids), "order").dropDuplicates(["lang", "order"]).select("lang", "text")
              .transform(map_batches, _features, "lang string, bits binary").toPandas().sort_values(["lang", "bits"]))
    texts = np.unpackbits(np.vstack([np.frombuffer(b, np.uint8) for b in sample["bits"]]), axis=1).astype(np.float32)
    texts /= np.sqrt(np.maximum(texts.sum(axis=1, keepdims=True), 1))
    wanted = (sample["lang"].to_numpy()[:, None] == np.array(languages)).astype(np.float32)

    landmarks = texts[np.unique(np.linspace(0, len(texts) - 1, LANDMARKS).astype(int))]
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    strong = values > 1e-4 * values.max()
    project = landmarks.T @ (vectors[:, strong] / np.sqrt(values[strong]))  # n-gram vectors to Nystroem features
    features, mean = texts @ project, wanted.mean(axis=0)
    centre = features.mean(axis=0)
    spread = features - centre
    solved = np.linalg.solve(spread.T @ spread + RIDGE * len(texts) * np.eye(spread.shape[1]) / 100,
                             spread.T @ (wanted - mean))
    return LanguageModel(languages, (project @ solved).astype(np.float32), (mean - centre @ solved).astype(np.float32))


def has_letter(block: Block) -> np.ndarray:
    """Which documents of a block have a letter of any script."""
    ascii_letter = (_LETTERS[block.data] != 0x20) & (block.data < 0x80)
    found = np.diff(np.concatenate(([0], np.cumsum(ascii_letter)))[block.bounds]) > 0
    for i in np.flatnonzero(~found & (np.diff(block.bounds) > 0)):
        found[i] = any(map(str.isalpha, block.data[block.bounds[i] : block.bounds[i + 1]].tobytes().decode()))
    return found


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document.

    Null texts and texts without a letter get `und` and 0. Of equal scores the first language wins."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for block in text_blocks(batch["text"]):
                best = np.full(block.n_docs, len(model.languages))
                score = np.zeros(block.n_docs)
                if model.languages:
                    present, doc, sizes = ngram_presence(block)
                    values = np.zeros((block.n_docs, len(model.languages)))
                    np.add.at(values, doc, (present @ model.weights) * sizes[:, None])
                    values = values / np.maximum(np.diff(block.bounds), 1)[:, None] + model.bias
                    known = has_letter(block)
                    best[known] = values.argmax(axis=1)[known]
                    score[known] = np.clip(values.max(axis=1), 0, 1)[known]
                ids = batch["doc_id"].slice(block.first_row, block.n_docs)
                yield pa.RecordBatch.from_arrays([ids, pa.array(names[best], pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).transform(
        map_batches, predict, f"doc_id {kind}, lang_pred string, score double")


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """A quarter of the documents, by their ids; these are kept from learning. A null id is not held out."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_languages(docs.where(~is_held_out()))
    return predict_languages(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
