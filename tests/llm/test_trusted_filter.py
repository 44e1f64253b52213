"""The language model of trusted text against a plain version, and the words that trusted texts avoid."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from mentionscope.llm import trusted_filter
from mentionscope.llm.rows import keep


@pytest.fixture
def corpus(spark, documents):
    """Texts of invented words; every fourth document that is not trusted uses made-up insults, labelled or not."""
    rng = random.Random(5)
    words = ["".join(rng.choices(["ba", "lo", "mi", "ne", "ta", "É"], k=3)) for _ in range(400)]
    texts = {i: " ".join(rng.choices(words, k=rng.randrange(20, 90))) + ". " + rng.choice(words).title() for i in range(900)}
    for i in range(0, 900, 4):
        texts[i] += f" {rng.choice(['grobnik', 'snolter'])} {texts[i][:30]}"
    labels = [(i, 1, int(i % 4 == 0)) for i in range(600)] + [(1, 1, 0), (None, 1, 0), (899, None, 0)]
    rows = list(texts.items()) + [(5000, None), (5001, ""), (5002, "?!"), (None, texts[7])]
    return documents(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), texts


def test_documents_with_avoided_words_go(corpus):
    docs, labels, texts = corpus
    kept = {r.doc_id for r in trusted_filter.keep_trusted_like(docs, labels).collect()}
    assert not [i for i in texts if i % 4 == 0 and i in kept]
    assert len([i for i in texts if i % 4 and i not in kept]) <= 15


def test_joined_words_count_like_those_every_task_holds(corpus, monkeypatch):
    docs, labels, _ = corpus

    def verdicts():
        rows = trusted_filter.judge_by_perplexity(docs, labels).drop("key", "lang").collect()
        return sorted((tuple(r) for r in rows), key=str)

    whole = verdicts()
    monkeypatch.setattr(trusted_filter, "HEAD_WORDS", 30)
    for row, joined in zip(whole, verdicts(), strict=True):
        assert row[0] == joined[0] and row[3] == joined[3]
        assert (row[1] or 0, row[2]) == pytest.approx((joined[1] or 0, joined[2]), rel=1e-5)


def test_perplexity_equals_a_plain_model(corpus):
    """The word level, worked out with dictionaries from the texts."""
    docs, labels, texts = corpus
    good = [i for i in range(600) if i % 4]

    def split(text):
        return re.findall(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))

    counts = Counter(word for i in good for word in set(split(texts[i])))
    seen, total = Counter(counts.values()), sum(counts.values())
    n = [max(1, seen[k]) for k in (1, 2, 3, 4)]
    once = n[0] / (n[0] + 2 * n[1])
    taken = [0] + [min(k, max(0.1, k - (k + 1) * once * n[k] / n[k - 1])) for k in (1, 2, 3)]
    spared = sum(taken[min(c, 3)] for c in counts.values()) / total

    table = trusted_filter.count_labelled(docs, trusted_filter.label_verdicts(labels)).cache()
    spelled = trusted_filter.kneser_ney(trusted_filter.character_counts(table))
    found = {r.doc_id: r.perplexity for r in trusted_filter.judge_by_perplexity(docs, labels).collect()}
    for i in (601, 602, 700, 750, 899, 1, 2):
        data = texts[i].encode()
        symbols = [trusted_filter._symbol(b) for b in b"   " + data]
        cost = [-float(spelled[int(np.ravel_multi_index(symbols[k : k + 4], (trusted_filter.SYMBOLS,) * 4))]) for k in range(len(data))]
        surprise = sum(cost)
        for word in re.finditer(rb"[A-Za-z0-9\x80-\xff]+", data):
            spelling = sum(cost[word.start() : word.end()])
            count = counts[split(word[0].decode())[0]] - (i in good)
            share = (count - taken[min(count, 3)]) / total
            surprise -= math.log(share / math.exp(-spelling) + spared)
        assert found[i] == pytest.approx(math.exp(surprise / len(data)), rel=1e-4)


def _split(text):
    return re.findall(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


@pytest.mark.parametrize("most_slots", [1, 700, 1 << 26])
def test_counts_are_exact_however_many_documents_share_a_slot(corpus, monkeypatch, most_slots):
    docs, labels, texts = corpus
    monkeypatch.setattr(trusted_filter, "MOST_SLOTS", most_slots)
    table = trusted_filter.count_labelled(docs, trusted_filter.label_verdicts(labels))
    found = sorted((r.trusted, r.other) for r in table.where("key >= 0").collect())
    labelled = [*range(600), 899]
    trusted = Counter(word for i in labelled if i % 4 and i != 899 for word in set(_split(texts[i])))
    other = Counter(word for i in labelled if i % 4 == 0 or i == 899 for word in set(_split(texts[i])))
    assert found == sorted((trusted[word], other[word]) for word in trusted | other)
    n_chars = sum(len(texts[i].encode()) for i in range(600) if i % 4)
    assert table.where("key < 0").agg({"trusted": "sum"}).first()[0] == n_chars


def test_labelled_texts_are_counted_where_they_are_read(spark, documents):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(100)]
    docs = documents([(i, " ".join(rng.choices(words, k=4000))) for i in range(300)])
    labels = spark.createDataFrame([(i, 1, i // 2 % 2) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int")

    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        files = [files.apply(i) for i in range(files.size())]
        return {f.getPath(): f.length() for f in files if f.getName().startswith("shuffle_")}

    before, limit = shuffled(), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more labels than a task can hold
    try:
        trusted_filter.count_labelled(docs, trusted_filter.label_verdicts(labels)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moved = sum(size for path, size in shuffled().items() if path not in before)
    assert 0 < moved < 0.1 * 150 * 20_000


def test_no_task_runs_two_python_steps(corpus):
    """Each step of a task has a process of its own, which the executor keeps."""
    docs, labels, _ = corpus
    counts = trusted_filter.count_labelled(docs, keep(trusted_filter.label_verdicts(labels)))

    def most_in_a_task(node, so_far=0):
        name, children = node.nodeName(), node.children()
        so_far = 0 if "Exchange" in name else so_far + ("Python" in name or "InArrow" in name)
        return max([so_far, *(most_in_a_task(children.apply(i), so_far) for i in range(children.size()))])

    assert most_in_a_task(counts._jdf.queryExecution().executedPlan().initialPlan()) == 1
