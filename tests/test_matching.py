"""Registry-name and search-term matching against plain-Python versions of the rules."""

import random
import string

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from mentionscope.functions.matching import has_term, joined_matches, name_table, term_pattern
from tests.brute import find_names, has_term as brute_has_term

NAMES = ["geo", "geo.kit", "taxa", "birds", "Taxa2", " padded ", ""]


def _match(spark, texts, names):
    """Each text's distinct names in order, and the first."""
    found = _join_match(spark, texts, names)
    return {i: (list(dict.fromkeys(m)), m[0] if m else None) for i, m in found.items()}


def test_hand_cases(spark):
    texts = [
        "taxa then geo then taxa #rstats",
        "geo.kit with taxa on CRAN",
        "Taxa taxable étaxa geoXkit changes",
        "#birds #rstats",
        "geo.kits and geo. and (taxa)",
        "padded",
        None,
        "taxa_ x_taxa taxa2 Taxa2!",
    ]
    got = _match(spark, texts, NAMES)
    assert got[0] == (["taxa", "geo"], "taxa")
    assert got[1] == (["geo.kit", "taxa"], "geo.kit")
    assert got[2] == ([], None)
    assert got[3] == (["birds"], "birds")
    assert got[4] == (["geo", "taxa"], "geo")
    assert got[5] == (["padded"], "padded")
    assert got[6] == ([], None)
    assert got[7] == (["Taxa2"], "Taxa2")


def test_empty_registry_matches_nothing(spark):
    assert _match(spark, ["geo taxa"], ["", "  "])[0] == ([], None)


ALPHABET = list("geotaxkibrds.#_ !é2") + ["geo", "taxa", "geo.kit", " "]


def _random_texts(parts, count=3000):
    rng = random.Random(7)
    return ["".join(rng.choices(parts, k=rng.randrange(13))) for _ in range(count)]


def test_agrees_with_brute_force(spark):
    texts = _random_texts(ALPHABET)
    got = _match(spark, texts, NAMES)
    for i, text in enumerate(texts):
        expected = find_names(text, NAMES)
        assert got[i] == (expected, expected[0] if expected else None), text


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=string.ascii_letters + " #_!é", max_size=20), min_size=1, max_size=8))
def test_terms_agree_with_brute_force(spark, texts):
    terms = ["#fernstats", "fernhollow", "PKGHUB"]
    planted = [t + " FernHollow" if i % 3 == 0 else t for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(planted)], "i int, t string")
    got = {r.i: r.h for r in df.select("i", has_term(F.col("t"), term_pattern(terms)).alias("h")).collect()}
    for i, text in enumerate(planted):
        assert got[i] == brute_has_term(text, terms), text


def test_term_boundaries(spark):
    terms = ["#fernstats", "fernhollow", "PKGHUB"]
    df = spark.createDataFrame([("x #FernStats y",), ("a#fernstats",), ("pkghub!",), ("fernhollowx",), (None,)], "t string")
    assert [r.h for r in df.select(has_term(F.col("t"), term_pattern(terms)).alias("h")).collect()] == \
        [True, False, True, False, False]


JOIN_NAMES = NAMES + [".dot", "end.", "a.b.c", "é2"]
JOIN_ALPHABET = ALPHABET + [".dot", "end.", "a.b.c", "a.b", "x.dot", "end.x"]


def _join_match(spark, texts, names):
    table = name_table(spark.createDataFrame([(n,) for n in names], "name string"))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r.i: [m["name"] for m in r.matches] for r in joined_matches(df, ["i"], "t", table).collect()}
    return {i: found.get(i, []) for i in range(len(texts))}


def test_names_with_open_edges(spark):
    texts = ["taxa then geo then taxa", "geo.kit with taxa", "Taxa taxable étaxa geoXkit", None, "",
             "x.dot .dot end. end.x a.b.c a.b", "é2 xé2 é2!"]
    got = _join_match(spark, texts, JOIN_NAMES)
    assert got[0] == ["taxa", "geo", "taxa"]
    assert got[1] == ["geo.kit", "taxa"]
    assert got[2] == [] and got[3] == [] and got[4] == []
    assert got[5] == [".dot", "end.", "a.b.c"]
    assert got[6] == ["é2", "é2"]


def test_edge_names_agree_with_brute_force(spark):
    texts = _random_texts(JOIN_ALPHABET)
    got = _match(spark, texts, JOIN_NAMES)
    for i, text in enumerate(texts):
        assert got[i][0] == find_names(text, JOIN_NAMES), text


def test_empty_name_table_matches_nothing(spark):
    assert _join_match(spark, ["geo taxa"], ["", "  "]) == {0: []}


def test_checks_the_piece_after_the_longest_name(spark):
    # The longest name ends with a non-word character, so the piece after it decides.
    got = _join_match(spark, ["end.x", "end. x", "x.dot", "a .dot"], ["end.", ".dot"])
    assert got == {0: [], 1: ["end."], 2: [], 3: [".dot"]}


def test_each_text_is_split_once(spark):
    texts = spark.createDataFrame([(1, "birds and taxa")], "id long, body string").repartition(1)
    table = name_table(spark.createDataFrame([("birds",)], "name string"))
    plan = joined_matches(texts, ["id"], "body", table)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(coalesce(body") == 1
