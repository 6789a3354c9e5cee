"""Cleaning laws (padding and case never matter, cleaning twice changes nothing) and dictionaries."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from incomelens.functions.cleaning import CANONICAL_VALUES, clean_category, clean_label
from incomelens.operators.features import value_counts, with_ordinals

PADDING = st.sampled_from(["", " ", "  ", " ", "\t", "  "])


def _case(draw_value: str, mode: int) -> str:
    return [draw_value, draw_value.lower(), draw_value.upper(), draw_value.swapcase()][mode]


@st.composite
def dirty_values(draw):
    column = draw(st.sampled_from(sorted(CANONICAL_VALUES)))
    value = draw(st.sampled_from(CANONICAL_VALUES[column]))
    text = _case(value, draw(st.integers(0, 3)))
    if draw(st.booleans()):
        text = text.replace("-", "‐")
    return column, value, draw(PADDING) + text + draw(PADDING)


@settings(max_examples=40, deadline=None)
@given(st.lists(dirty_values(), min_size=1, max_size=20))
def test_padding_case_and_hyphen_never_change_the_clean_value(spark, cells):
    rows = [(c, raw, value) for c, value, raw in cells]
    df = spark.createDataFrame(rows, "column_name string, raw string, want string")
    for column in CANONICAL_VALUES:
        sub = df.where(F.col("column_name") == column)
        once = sub.withColumn("got", clean_category(F.col("raw"), CANONICAL_VALUES[column]))
        twice = once.withColumn("again", clean_category(F.col("got"), CANONICAL_VALUES[column]))
        for r in twice.collect():
            assert r["got"] == r["want"] and r["again"] == r["want"]


def test_missing_and_unknown_values_become_null(spark):
    # Invented raw spellings for the test.
    df = spark.createDataFrame([("?",), ("",), ("  ",), ("Contractor",), (None,), ("Gov.",)], "raw string")
    got = [r["c"] for r in df.select(clean_category(F.col("raw"), CANONICAL_VALUES["workclass"]).alias("c")).collect()]
    assert got == [None] * 6


def test_label_spellings(spark):
    # Invented label spellings for the test.
    raw = [">50K", ">50K.", " >50k", "<=50K.", "<=50k ", " <=50K", ">50K..", "50K", "?", None]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r["c"] for r in df.select(clean_label(F.col("raw")).alias("c")).collect()]
    assert got == [">50K", ">50K", ">50K", "<=50K", "<=50K", "<=50K", None, None, None, None]


def test_dictionary_orders_by_count_then_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("B",), (None,)], "x string")
    ranked = with_ordinals(value_counts(df, ["x"])).orderBy("ordinal").collect()
    assert [r["category"] for r in ranked] == ["c", "B", "a", "b"]
    assert [r["encoded"] for r in ranked] == [True, True, True, False]
