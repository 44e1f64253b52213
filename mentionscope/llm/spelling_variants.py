"""Grouping the spelling variants of a corpus: rare words that are one letter away from a frequent one.

Every word gets a terminator, and all its rotations are sorted. A letter that is replaced, added or
left out can be turned to the end of a rotation, so two words that differ there share everything before
it: they stand next to each other, in the range of one prefix. Ranges hold one word per letter at
most, whatever the corpus size. Each is scanned once: a word learns how many neighbours it has in it and
which of them is the most frequent, and no pairs are written.

Rotating costs the square of a word's length. Words of more than ROTATED letters are compared with words
that share their first or last half of ROTATED letters and have a fitting length instead.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionscope.operators.persist import freeze

#: Letters of words: ASCII and Latin-1.
LETTERS = "[A-Za-zÀ-ÿ]+"
SHORTEST, FEWEST = 6, 5
#: A form is at least this many times as frequent as its variant.
RATIO = 5
ROTATED = 200

_END = "$"


def word_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word for every run of letters in the texts; only A-Z are lower-cased. Null texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(0))).alias("word"))
    ascii_only = F.octet_length("word") == F.char_length("word")
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return runs.select("doc_id", F.when(ascii_only, F.lower("word"))
                       .otherwise(F.translate("word", capitals, capitals.lower())).alias("word"))


def frequent_words(words: DataFrame) -> DataFrame:
    """word and n, its number of rows, for words long and frequent enough to have variants."""
    long = words.where(F.char_length("word") >= SHORTEST)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= FEWEST)


def _rotations(size: Column) -> Column:
    """(prefix, skips, first): all rotations of the column `word`, and all again without their last letter.

    `first` is false if the skipped letter repeats the one before it: leaving out either gives the same word."""
    marked = F.concat("word", F.lit(_END))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        F.concat(F.substr(marked, i + 1), F.substr(marked, F.lit(1), i)).alias("prefix"),
        F.lit(False).alias("skips"), F.lit(False).alias("first")))
    skipping = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        F.concat(F.substr(marked, i + 2), F.substr(marked, F.lit(1), i)).alias("prefix"),
        F.lit(True).alias("skips"),
        ((i == 0) | (F.substr("word", i + 1, F.lit(1)) != F.substr("word", i, F.lit(1)))).alias("first")))
    return F.concat(whole, skipping)


def rotated_neighbours(counted: DataFrame) -> DataFrame:
    """word, near (how many neighbours a range adds) and best (n and word of the most frequent of them)."""
    rows = counted.select("word", "n", F.inline(_rotations(F.char_length("word"))))
    order = Window.partitionBy("prefix").orderBy(F.desc("n"), "word")
    scan = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    here = F.struct((-F.col("n")).alias("minus_n"), "word")
    ranges = rows.select(
        "word", "skips", "first", F.row_number().over(order).alias("place"), F.count("*").over(scan).alias("size"),
        F.count_if(F.col("first")).over(scan).alias("firsts"), F.count_if(~F.col("skips")).over(scan).alias("wholes"),
        F.first(here).over(scan).alias("top"), F.nth_value(here, 2).over(scan).alias("second")).where("size > 1")
    replaced = F.col("size") - F.col("wholes") - 1
    near = F.when(~F.col("skips"), F.col("firsts")).otherwise(replaced + F.when(F.col("first"), F.col("wholes")).otherwise(0))
    return ranges.select("word", near.alias("near"), F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("top")).alias("best"))


def one_edit_apart(words: pd.Series, others: pd.Series) -> pd.Series:
    """Whether one letter tells two different words apart, in time that grows with their length only."""

    def near(a: str, b: str) -> bool:
        same = len(os.path.commonprefix((a, b)))
        return a != b and a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]

    return pd.Series([near(a, b) for a, b in zip(words, others, strict=True)], dtype=bool)


def long_neighbours(counted: DataFrame) -> DataFrame:
    """The same for words of ROTATED letters or more: one edit leaves their first or their last half as it is."""
    half = ROTATED // 2
    size = F.char_length("word")
    rows = counted.where(size >= ROTATED).select("word", "n", size.alias("size"), F.posexplode(
        F.array(F.substr("word", F.lit(1), F.lit(half)), F.right("word", F.lit(half)))).alias("side", "part"))
    wanted = rows.select(F.col("word").alias("own"), "side", "part", F.explode(F.array(*[F.col("size") + k for k in (-1, 0, 1)])).alias("size"))
    pairs = rows.join(wanted, ["side", "part", "size"]).where(F.pandas_udf(one_edit_apart, "boolean")("word", "own"))
    return pairs.select(F.col("own").alias("word"), F.struct((-F.col("n")).alias("minus_n"), "word").alias("best")).distinct().select(
        "word", F.lit(1).cast("long").alias("near"), "best")


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root, the end of the chain of forms that starts at each word of `forms` (word, form).

    Every turn doubles how far a word looks ahead. A form is RATIO times as frequent, so chains are short."""
    hops = freeze(forms.toDF("word", "root"))
    while True:
        onward = hops.select(F.col("word").alias("stop"), F.col("root").alias("next"))
        further = freeze(hops.join(onward, F.col("root") == F.col("stop"), "left")
                         .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not further.where("moved").limit(1).count():
            return hops
        hops = further.drop("moved")


def group_spellings(words: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n for every frequent word of the column `word`, one row per occurrence.

    Words are near if one inserted, deleted or replaced letter tells them apart. The form is the near word of
    largest n, the smallest of equal ones, if it is RATIO times as frequent, else null; the root is the last
    form from there on, or the word itself. Nulls are no words; an empty table gives an empty one."""
    counted = freeze(frequent_words(words))
    short = rotated_neighbours(counted.where(F.char_length("word") <= ROTATED))
    # Words of exactly ROTATED letters are in both parts, so that they meet shorter and longer ones.
    longer = long_neighbours(counted).where(
        (F.char_length("word") > ROTATED) | (F.char_length("best.word") > ROTATED))
    nothing = F.lit(None).cast("struct<minus_n: bigint, word: string>").alias("best")
    found = (short.union(longer).union(counted.select("word", F.lit(0).cast("long"), nothing))
             .groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))
    rows = counted.join(found, "word")
    is_form = -F.col("best.minus_n") >= RATIO * F.col("n")
    rows = freeze(rows.select("word", F.when(is_form, F.col("best.word")).alias("form"), "n", "n_near",
                              F.when(is_form, -F.col("best.minus_n")).alias("form_n")))
    roots = last_forms(rows.where("form is not null").select("word", "form"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
