"""Approximate nearest neighbours, against scoring all rows."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from mentionscope.llm import nearest_vectors as nv


def plain_search(rows, asked):
    """(query, rank) -> (vec_id, score) of the true neighbours."""
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], dtype=float)
    found = {}
    for query in asked:
        scores = (vectors * vectors[ids == query][0]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][: nv.TOP]
        found[query] = [(int(ids[i]), float(scores[i])) for i in order]
    return found


def found_by(frame):
    found = {}
    for r in sorted(frame.collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


@pytest.mark.parametrize("scale", [1.0, 5.0])
def test_most_neighbours_are_found_with_exact_scores(spark, monkeypatch, scale):
    """Made-up vectors of different lengths, in small shards, some buckets larger than a shard."""
    monkeypatch.setattr(nv, "SHARD_VECTORS", 150)
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(1, scale, (3000, 1)) + 0.5
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = found_by(nv.nearest_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 20 == 0))
    true = plain_search(rows, range(0, 3000, 20))
    assert found.keys() == true.keys()
    hits = sum(len(set(found[q]) & set(true[q])) for q in true)
    assert hits >= 0.9 * nv.TOP * len(true)
    assert all(score == (vectors[q] * vectors[i]).sum() for q in found for i, score in found[q])


def test_copies_ties_and_unusable_vectors(spark, monkeypatch):
    """Made-up rows: hundreds of equal vectors, repeated rows, nulls, zeros and odd lengths."""
    monkeypatch.setattr(nv, "TARGET", 1.0)
    monkeypatch.setattr(nv, "SAMPLE_QUERIES", 1000)
    rng = np.random.default_rng(5)
    good = [(i, [3.0, 1.0, 2.0]) for i in range(300, 700)] + [(i, rng.standard_normal(3).tolist()) for i in range(100)]
    bad = [(1001, None), (1002, [0.0] * 3), (1003, [1.0, None, 2.0]), (1004, [math.nan] * 3), (1005, [math.inf, 1.0, 1.0]), (1006, [1.0]), (None, [1.0] * 3)]
    rows = spark.createDataFrame([(*r, "x", "x") for r in good + good[:50] + bad], "vec_id long, vector array<double>, key string, score string")
    asks = F.col("vec_id") % 20 == 0
    assert found_by(nv.nearest_vectors(rows, asks)) == plain_search(good, [i for i, _ in good if i % 20 == 0])


def test_few_and_no_rows(spark):
    schema = "vec_id long, vector array<float>"
    assert nv.nearest_vectors(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    assert nv.nearest_vectors(spark.createDataFrame([(1, [1.0])], schema), F.lit(True)).count() == 0
    two = nv.nearest_vectors(spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 3.0])], schema), F.col("vec_id") == 2)
    assert [tuple(r) for r in two.collect()] == [(2, 1, 1, 0.5)]


def test_recall_on_sample_embeddings(spark, medium_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(medium_dir, "embeddings.parquet")).collect()]
    true = plain_search(rows, [i for i, _ in rows if i % 20 == 0])
    found = found_by(nv.nearest_embeddings(spark, medium_dir))
    assert sum(len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in true) >= 0.9 * nv.TOP * len(true)
