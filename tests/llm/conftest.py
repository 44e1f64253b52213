import random

import pytest

#: Columns that a careless join would mix up with its own.
CLASHING = ["key", "hash", "id", "lines", "node", "dropped", "root", "found", "leaf"]


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table of (doc_id, text) or (doc_id, text, lang) rows, with extra columns."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", None, len(r[1] or ""), *["x"] * len(CLASHING)) for r in rows]
        columns = ", ".join(f"{c} string" for c in CLASHING)
        return spark.createDataFrame(full, f"doc_id long, text string, lang string, source string, n_chars long, {columns}")

    return make


@pytest.fixture()
def prose():
    """Made-up sentences of words w0, w1, ...; the same in every run."""
    rng = random.Random(5)
    return lambda n, vocabulary=5000: " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))
