"""Spelling variants, against comparing every word with every other."""

import random
from collections import Counter

import pytest

from mentionscope.llm import spelling_variants
from mentionscope.llm.spelling_variants import group_spellings, word_runs


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_groups(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 6 and n >= 5}
    forms, near = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if one_edit_apart(word, o))
        near[word] = len(others)
        forms[word] = others[0][1] if others and -others[0][0] >= 5 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, near[word], counts.get(forms[word])))
    return rows


@pytest.mark.parametrize("rotated", [200, 8])
def test_groups_equal_comparing_all_words(spark, monkeypatch, rotated):
    """Made-up words of few letters, so that runs of equal letters, ties and chains of forms are common."""
    monkeypatch.setattr(spelling_variants, "ROTATED", rotated)
    rng = random.Random(3)
    words = [None, "", "short"]
    for _ in range(150):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(5, 11)))
        words += [word] * rng.choice([1, 5, 5, 6, 30, 160, 900])
    found = group_spellings(spark.createDataFrame([(w, "x") for w in words], "word string, form string")).collect()
    assert len(found) == len({r.word for r in found})
    assert {tuple(r) for r in found} == plain_groups(words)


def test_chains_lead_to_the_last_form(spark):
    words = ["abcdef"] * 5 + ["abcdeg"] * 25 + ["abcdgg"] * 125 + ["abcggg"] * 625 + ["abgggg"] * 3125
    found = {r.word: r.root for r in group_spellings(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == dict.fromkeys(words, "abgggg")


def test_words_are_runs_of_letters(documents):
    rows = [(1, "Straße-ÉTÉ, don't Ż2x"), (2, None), (None, "A A"), (3, "")]
    found = sorted((r.doc_id or 0, r.word) for r in word_runs(documents(rows)).collect())
    assert found == [(0, "a"), (0, "a"), (1, "don"), (1, "straße"), (1, "t"), (1, "x"), (1, "ÉtÉ")]


def test_empty_table_and_very_long_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0
    words = ["a" * 300_000] * 5 + ["a" * 299_999 + "b"] * 25 + ["a" * 299_999] * 5
    found = {(len(r.word), r.n_near, r.form_n) for r in group_spellings(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == {(300_000, 2, 25), (299_999, 2, 25)} | {(300_000, 2, None)}
