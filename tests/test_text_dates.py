"""Dates, time keys, wrapping, link cells and slugs."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from mentionscope.functions.dates import BLOG_DATE_FORMATS, SCRAPED_DATE_FORMATS, nearest_second, parse_date
from mentionscope.functions.text import hyperlink, person_slug, strip_whitespace, wrap_text
from tests.brute import greedy_wrap


def test_scraped_dates(spark):
    cases = {
        "March 5, 2020": dt.date(2020, 3, 5), "Mar 5, 2020": dt.date(2020, 3, 5),
        "06 April 2020": dt.date(2020, 4, 6), "march 2020": dt.date(2020, 3, 1),
        "2024-03-05": dt.date(2024, 3, 5), "MARCH 05, 2024": dt.date(2024, 3, 5),
        "Top 2020": None, "February 30, 2020": None, "sometime soon": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_date(F.col("s"), SCRAPED_DATE_FORMATS).alias("d")).collect()}
    assert got == cases


def test_blog_dates_need_a_day(spark):
    df = spark.createDataFrame([("March 2024",), ("5 March 2024",)], "s string")
    got = [r.d for r in df.select(parse_date(F.col("s"), BLOG_DATE_FORMATS).alias("d")).collect()]
    assert got == [None, dt.date(2024, 3, 5)]


def test_nearest_second(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 6, 999999),), (dt.datetime(2024, 1, 1, 0, 0, 6, 500000),),
                                (dt.datetime(2024, 1, 1, 0, 0, 6, 499999),)], "t timestamp")
    got = [r.s for r in df.select(nearest_second(F.col("t")).alias("s")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 0, 7), dt.datetime(2024, 1, 1, 0, 0, 7), dt.datetime(2024, 1, 1, 0, 0, 6)]


def test_wrap_example(spark):
    df = spark.createDataFrame([("aaa bb cc ddddd",), ("  x\t\ty \n z ",), ("",), (None,)], "t string")
    got = [r.w for r in df.select(wrap_text(F.col("t"), 6).alias("w")).collect()]
    assert got == ["aaa bb\ncc\nddddd", "x y z", "", None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab \t\n", max_size=60), min_size=1, max_size=6), st.integers(3, 12))
def test_wrap_is_greedy_and_keeps_characters(spark, texts, width):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", wrap_text(F.col("t"), width).alias("w"), strip_whitespace(F.col("t")).alias("s"),
                     strip_whitespace(wrap_text(F.col("t"), width)).alias("ws")).collect()
    for r in rows:
        assert r.w == greedy_wrap(texts[r.i], width)
        assert r.s == r.ws


def test_link_cells_quote_and_null(spark):
    df = spark.createDataFrame([("https://x/a", 'say "hi"'), (None, "x")], "u string, l string")
    got = [r.c for r in df.select(hyperlink(F.col("u"), F.col("l")).alias("c")).collect()]
    assert got == ['=HYPERLINK("https://x/a", "say ""hi""")', None]


def test_person_slug(spark):
    # Invented names exercising folding, spaces, dots and quotes.
    names = ["Zoë Weiß", "José A. Núñez", "Søren Lund", 'Sam "Q" Roe', "Máikla Güsørn"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.s for r in df.select(person_slug(F.col("n")).alias("s")).collect()]
    assert got == ["Zoe-Weiss", "Jose-A-Nunez", "Soren-Lund", "Sam-Q-Roe", "Maikla-Gusorn"]
