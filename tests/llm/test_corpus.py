"""Operators that compare documents, against plain versions in Python."""

import itertools
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from mentionscope.llm import (decontamination, line_templates, near_duplicates, packing, repeated_passages, token_ids,
                              trusted_filter)
from mentionscope.llm.components import connected_components
from mentionscope.llm.words import text_blocks


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture()
def corpus(prose):
    """Made-up texts with exact and near copies, shared passages, repeated rows, nulls and short texts."""
    rng = random.Random(4)
    rows = [(None, "no id"), (None, "no id"), (1, None), (2, ""), (3, "A b c"), (4, "a b c"), (5, "same " * 90)]
    passage = prose(50)
    for i in range(10, 60, 10):
        base = prose(rng.randrange(60, 200))
        rows += [(i, base), (i + 1, base), (i + 1, base), (i + 2, base.upper())]
        rows += [(i + k, edited(rng, base, k)) for k in range(3, 8)]
        rows += [(i + 8, f"{prose(20)} {passage} {prose(30)}"), (i + 9, prose(80))]
    return rows


def test_repeated_passages_equal_plain_removal(documents, corpus, monkeypatch):
    windows = Counter(tuple(w[i : i + 35]) for _, t in corpus for w in [(t or "").split()] for i in range(len(w) - 34))
    wanted = []
    for doc_id, text in corpus:
        words = (text or "").split()
        gone = {i + k for i in range(len(words) - 34) if windows[tuple(words[i : i + 35])] > 1 for k in range(35)}
        wanted.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    for shard in (2000, 2):  # an anchor in one shard, and in several
        monkeypatch.setattr(repeated_passages, "SHARD_SEGMENTS", shard)
        found = [tuple(r) for r in repeated_passages.remove_repeated_passages(documents(corpus)).collect()]
        assert sorted(found, key=str) == sorted(wanted, key=str)
    assert repeated_passages.remove_repeated_passages(documents([])).count() == 0


def test_automaton_finds_repeated_windows():
    rng = random.Random(6)
    for _ in range(2000):
        rows = [[rng.randrange(3) for _ in range(rng.randrange(14))] for _ in range(rng.randrange(1, 5))]
        size = rng.randrange(1, 6)
        seen = Counter(tuple(r[i : i + size]) for r in rows for i in range(len(r) - size + 1))
        assert repeated_passages.repeated_windows(rows, size) == [
            sum(1 << i for i in range(len(r) - size + 1) if seen[tuple(r[i : i + size])] > 1) for r in rows]


@pytest.mark.parametrize("block_docs", [1000, 3])
def test_near_duplicates_equal_all_pairs(documents, corpus, monkeypatch, block_docs):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block_docs)
    sets = []
    for _, text in corpus:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(corpus)))
    for a, b in itertools.combinations(group, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, _), h in zip(corpus, group, strict=True) if h == g and i is not None), default=None) for g in group}
    wanted = [(i, len(s), None if i is None else least[g]) for (i, _), s, g in zip(corpus, sets, group, strict=True)]
    found = near_duplicates.group_near_duplicates(documents(corpus), length=4).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == sorted(wanted, key=str)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_shingle_sets_are_moved_twice_at_most(spark, documents, corpus):
    docs = documents(corpus)
    signed = near_duplicates.sign_documents(docs).cache()
    near = near_duplicates.neighbourhoods(signed).cache()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large for each task
    try:
        plan = near_duplicates.verified_links(docs, signed, near, 5)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 3  # the sets twice, and the members they are joined with


def test_one_document_of_each_group_stays(documents, prose):
    a, b, c = prose(90), prose(90), prose(90)
    rows = [(1, a), (1, a), (1, edited(random.Random(1), a, 1)), (None, a), (2, a), (None, b), (None, b), (3, c), (4, None), (4, None), (5, "")]
    docs = documents(rows)
    kept = near_duplicates.drop_near_duplicates(docs)
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert kept.columns == docs.columns and len(found) == 6
    assert sorted((i for i, t in found if t), key=str) == [1, 3, None] and [t for _, t in found].count(b) == 1


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_contamination_equals_plain_search(spark, documents, prose):
    items = [(1, prose(30)), (2, prose(10)), (3, "Short Item"), (4, None), (5, "!!"), (6, "common common common"), (1, prose(12))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [None, "", items[0][1], f"x {items[0][1][3:120]} y", items[1][1].upper().replace(" ", "-"), "a short, item!",
             " ".join(items[1][1].split()[:9]), "common " * 5, f"{items[6][1]} {items[1][1]}", prose(60)]
    windows = {}
    for item, text in items:
        words = [w for w in (text or "").lower().split() if w.isalnum()]
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    wanted = {}
    for doc_id, text in enumerate(texts):
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        hit, found = set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        wanted[doc_id] = (len(words), len(hit), sorted(found))
    docs = documents(list(enumerate(texts)))
    rows = decontamination.find_contamination(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in rows} == wanted
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, w in wanted.items() if not w[1]}
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_recurring_lines_go_and_copies_stay(documents, prose):
    story = f"{prose(12)}\n{prose(9)}"
    rows = [(i, f"{prose(9)}\nPage {i} of the travel guide\n{prose(15)}") for i in range(40)]
    rows += [(100 + i, story) for i in range(40)] + [(200, None), (201, ""), (None, "Page 7 of the travel guide")]
    docs = documents(rows)
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert all(found[i].text == text.replace(f"\nPage {i} of the travel guide", "") for i, text in rows[:40])
    assert all(found[i].n_chars == len(found[i].text) for i in range(40))
    assert all(found[100 + i].text == story for i in range(40))
    assert (found[200].text, found[201].text, found[None].text) == (None, "", "")
    assert line_templates.drop_recurring_lines(documents([])).columns == docs.columns


def test_recurring_lines_go_however_often_they_are_copied(documents, prose):
    footer, reply, story = "All rights reserved by the travel guide", "Reply to this comment now", [prose(40) for _ in range(5)]
    rows = [(i, f"{prose(30)}\n{footer}") for i in range(15)]
    rows += [(100 + i, "\n".join([*story, footer])) for i in range(80)]
    rows += [(200 + i, "\n".join(f"{prose(8)}\n{reply}" for _ in range(6))) for i in range(15)]
    # Near copies with a word of their own are still one text, and keep the lines they share.
    rows += [(300 + i, "\n".join([*story[:4], edited(random.Random(i), story[4], 1), footer])) for i in range(40)]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(rows)).collect()}
    assert found == {i: "\n".join(line for line in text.split("\n") if line not in (footer, reply)) for i, text in rows}


def test_long_lines_need_fewer_texts_and_stay_once(documents, prose):
    lines = {prose(60): 2, prose(25): 8, prose(9): 8}
    rows = [(100 * k + i, f"{prose(90)}\n{line}") for k, (line, texts) in enumerate(lines.items()) for i in range(texts)]
    found = [r.text for r in line_templates.drop_recurring_lines(documents(rows)).collect()]
    assert [sum(line in text for text in found) for line in lines] == [1, 1, 8]
    assert sorted(text.split("\n")[0] for text in found) == sorted(text.split("\n")[0] for _, text in rows)


def test_perplexity_rejects_what_trusted_text_is_not(spark, documents):
    rng = random.Random(8)
    words = ["".join(rng.choices(["ba", "lo", "mi", "ne", "ta"], k=3)) for _ in range(300)]
    good = [(i, " ".join(rng.choices(words, k=60))) for i in range(400)]
    bad = [(1000 + i, " ".join(rng.choices(["XQ!", "zz%", "##"], k=60))) for i in range(5)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(300)] + [(1000, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    docs = documents(good + bad + [(2000, None), (2001, "")])
    kept = trusted_filter.keep_trusted_like(docs, labels)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and len(ids) >= 390 and max(ids) < 400
    assert trusted_filter.keep_trusted_like(docs, labels.limit(0)).count() == len(good + bad)


def test_character_model_takes_little_memory():
    counts = np.random.default_rng(1).poisson(0.01, trusted_filter.SYMBOLS**trusted_filter.ORDER)
    tracemalloc.start()
    trusted_filter.kneser_ney(counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * counts.nbytes


def test_model_probabilities_sum_to_one():
    counts = np.random.default_rng(1).poisson(0.01, trusted_filter.SYMBOLS**trusted_filter.ORDER)
    sums = np.exp(trusted_filter.kneser_ney(counts)).reshape(-1, trusted_filter.SYMBOLS).sum(axis=1)
    assert np.allclose(sums, 1, atol=1e-3)


VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_are_the_tokenizers_own():
    words, rng = token_ids.WordTokenizer(VOCABULARY), random.Random(9)
    parts = [*"abzAZ09'-&#ßÀÿµº×½İΣς中😀.,’", "'s", "'re", "<|endoftext|>", "THE", "\xa0", "\x85", "́"]
    for _ in range(5000):
        word = "".join(rng.choices(parts, k=rng.randrange(1, 7)))
        ids = words.tokenizer.encode(word, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(word), "<u4").tolist() == ids, word


def test_blocks_look_up_each_part_of_a_word_once():
    class Counted(dict):
        asked = 0

        def get(self, key):
            self.asked += 1
            return super().get(key)

    words, rng = token_ids.WordTokenizer(VOCABULARY), random.Random(4)
    words.parts = Counted()
    stems, marks = ["Été", "house", "STRASSE", "über"], ["!", "--", "7", "(", ".,", "×"]
    texts = [" ".join("".join(rng.choices(stems + marks[:-1], k=6)) for _ in range(300)), "", f"don't {marks[-1]}a I'LL", "  ", "a'", "s b"]
    (block,) = text_blocks(pa.array(texts))
    ids, bounds = words.ids(block)
    for text, first, last in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[first:last].tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert words.parts.asked < 200 and words.encode("") == b""


def test_packing_holds_every_id_once(documents, prose):
    import zlib

    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    texts = {i: prose(n) for i, n in enumerate([1, 5, 40, 900, 2500, 7, 7, 7, *range(10, 400, 13)])} | {500: None, 501: ""}
    rows = packing.pack_documents(documents(list(texts.items()))).collect()
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for r in group:
            assert r.offset == at
            at += r.length
        assert at <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(documents([])).count() == 0


def test_packing_places_need_no_python_processes(documents, prose):
    packed = packing.pack_documents(documents([(i, prose(50)) for i in range(20)]))
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan" in plan and plan.count("Scan ExistingRDD") == 2  # the pieces, and their counts


def test_pattern_plans_hold_the_histogram_and_waste_little():
    rng = np.random.default_rng(3)
    histogram = {int(s): int(n) for s, n in zip(range(3, 257), rng.integers(0, 500, 254), strict=True) if n}
    plan, held = packing.plan_sequences(histogram, 256), Counter()
    for pattern, times in plan:
        assert sum(s * n for s, n in pattern.items()) <= 256
        for size, n in pattern.items():
            held[size] += n * times
    assert held == histogram
    assert sum(times for _, times in plan) * 256 <= 1.02 * sum(s * n for s, n in histogram.items())


def test_constant_words_do_not_depend_on_how_they_travel(spark):
    rng = random.Random(3)
    lines = [(leaf, body, 1, [rng.choice([0, 10 * place + 1, 10 * place + 2, -10 * place - 3]) for place in range(12)])
             for leaf in (1, 2) for body in range(40)]
    constants = {(1, w) for *_, words in lines for w in words if w > 0} | {(2, 1), (2, 11), (2, 12)}
    bodies = spark.createDataFrame(lines, "leaf long, body long, texts long, words array<long>")
    known = spark.createDataFrame(sorted(constants), "leaf long, word long")
    expected = {(leaf, body): [w for w in words if (leaf, w) in constants] for leaf, body, _, words in lines}
    for set_size in (2, 5, 256):
        found = line_templates.constant_words(bodies, known, set_size).collect()
        assert {(r.leaf, r.body): r.constants for r in found} == {k: len(v) for k, v in expected.items() if v}
        same = {(r.leaf, r.template, tuple(expected[r.leaf, r.body])) for r in found}
        assert len(same) == len({x[:2] for x in same}) == len({(x[0], x[2]) for x in same})


def test_pipeline_on_the_smallest_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == columns and docs.count() > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
