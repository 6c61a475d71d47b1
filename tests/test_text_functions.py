"""Column functions on hand-built values: cleaning, part-number keys,
placeholders, invalid reasons, assembly keys, header names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from partcatalog.functions import text
from partcatalog.functions.names import unique_names


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        (None, ""),
        ("  a  b ", "a b"),
        ("a\u00a0\u00a0b", "a b"),  # no-break spaces
        ("\ta\u2003b\u3000", "a b"),  # tab, em space, ideographic space
        ("a\x1cb", "a b"),
        ("nan", ""),
        (" NaN ", ""),
        ("None", ""),
        ("n an", "n an"),
        ("nanny", "nanny"),
    ],
)
def test_clean_text(spark, raw, expected):
    assert one(spark, text.clean_text, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("  abc-123 ", "ABC-123"), (" 97 90 ", "9790"), (" abc 123 ", "ABC123"), ("007", "007"), ("n an", "NAN")],
)
def test_normalize_part_number(spark, raw, expected):
    assert one(spark, text.normalize_part_number, raw) == expected


@pytest.mark.parametrize(
    "raw, expected", [("N/A", True), ("NA", True), ("-", True), ("", True), ("tbd", True), ("n/a ", True), ("9790", False)]
)
def test_is_placeholder(spark, raw, expected):
    assert one(spark, text.is_placeholder, raw) is expected


@pytest.mark.parametrize(
    "part, description, expected",
    [
        ("", "Seal Ring", "blank_part_number"),
        ("None", "Seal Ring", "blank_part_number"),
        ("N/A", "Seal Ring", "placeholder_part_number"),
        ("9790", "", "blank_description"),
        ("9790", "Complete Assembly", ""),
    ],
)
def test_invalid_reason(spark, part, description, expected):
    df = spark.createDataFrame([(part, description)], "p string, d string")
    assert df.select(text.invalid_reason(F.col("p"), F.col("d")).alias("r")).first()["r"] == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("47264", "47264"),
        ("CA# 47264", "47264"),
        ("Bowen CA# 47264", "47264"),
        ("Complete Assembly Number 47264", "47264"),
        ("CAP-12", "P12"),
        ("CAP", "CAP"),
        ("#", ""),
        ("   ", ""),
    ],
)
def test_assembly_query_key(spark, raw, expected):
    assert one(spark, text.assembly_query_key, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("CA-47264", "CA47264"), ("47264/005", "47264005"), (" 12.5 # x", "125X"), ("  ", None), (None, None), ("12_34", "12_34")],
)
def test_assembly_key(spark, raw, expected):
    assert one(spark, text.assembly_key, raw) == expected


def test_word_tokens(spark):
    assert sorted(one(spark, text.word_tokens, "Grapple, Basket 5-7/8 grapple")) == ["5", "7", "8", "basket", "grapple"]


@pytest.mark.parametrize(
    "names, expected",
    [
        (["A", "", "A"], ["A", "Unnamed Column 2", "A__1"]),
        (["Size", "Size", "Size"], ["Size", "Size__1", "Size__2"]),
        (["A", "A", "A__1"], ["A", "A__1", "A__1__1"]),
        (["a", "A"], ["a", "A"]),
        (["", ""], ["Unnamed Column 1", "Unnamed Column 2"]),
    ],
)
def test_unique_names(names, expected):
    assert unique_names(names) == expected


def test_is_blank_agrees_with_cleaning(spark):
    values = [None, "", " ", "\u00a0\u2003\x1c\x85", "\n", "nan", " NaN\u00a0", "None\n", "n an", "nanny", "nan nan", "0", " a ", "\u3000-"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", text.is_blank("v").alias("blank"), (text.clean_text("v") == "").alias("cleaned")).collect()
    assert [r.blank for r in rows] == [r.cleaned for r in rows] == [True] * 8 + [False] * 6


def test_clean_cells_cleans_each_cell(spark):
    df = spark.createDataFrame([([" a  b", None, "NONE", "\u00a0nan "],), (None,)], "cells array<string>")
    assert [r.c for r in df.select(text.clean_cells("cells").alias("c")).collect()] == [["a b", "", "", ""], []]
