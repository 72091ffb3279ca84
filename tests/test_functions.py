import math
import random
import sys
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from martwright.functions.geo import great_circle_km
from martwright.functions.numbers import as_bigint, cents, parse_as, sum_cents
from martwright.functions.text import (
    clean_text,
    lowercase,
    squeeze_whitespace,
    title_case,
)
from martwright.functions.times import is_time, parse_time, parse_time_leniently
from tests import brute_force


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def test_clean_text_examples(spark):
    examples = {
        "N/A": "N/A",
        "credit_card": "Credit_Card",
        " d'oeste\t": "D'Oeste",
        "SP": "Sp",
        "3a9f0bc": "3A9F0Bc",
        "ßa": "Ssa",
        "SÃO 　PAULO": "São Paulo",
        "   ": "",
        None: None,
    }
    assert evaluate(spark, clean_text, examples) == list(examples.values())


def test_text_functions_match_python(spark):
    rng = random.Random(1)
    alphabet = "aAzZ09_'-.$\\ \t\t\n\x1c\x85\xa0 ​ßẞİıǆǅǄﬁŉΣσςΟЖжãÉ́ªヌ📦"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(5000)]
    assert evaluate(spark, lowercase, texts) == [text.lower() for text in texts]
    assert evaluate(spark, clean_text, texts) == [
        brute_force.clean_text(text) for text in texts
    ]
    lowercased = [text.lower() for text in texts]
    assert evaluate(spark, title_case, lowercased) == [
        text.title() for text in lowercased
    ]


def test_title_case_word_boundaries_match_python(spark):
    chars = [char for char in map(chr, range(0x21, 0x20000)) if char.isprintable()]
    lines = [
        " ".join(f"{char}z" for char in chars[start : start + 500])
        for start in range(0, len(chars), 500)
    ]
    words = " ".join(evaluate(spark, title_case, lines)).split(" ")
    assert [
        char
        for char, word in zip(chars, words, strict=True)
        if word[-1] != f"{char}z".title()[-1]
    ] == []


def test_whitespace_definition_matches_python(spark):
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    text = "x".join(chars)
    assert evaluate(spark, squeeze_whitespace, [text]) == [" ".join(text.split())]


def test_clean_text_returns_default_string_type(spark):
    assert (
        spark.range(1).select(clean_text(lit("a"))).schema[0].dataType == StringType()
    )


def test_clean_text_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr", "TR"))
    try:
        assert evaluate(spark, clean_text, ["ÍNDIA ilha"]) == ["Índia Ilha"]
    finally:
        locale.setDefault(original_locale)


def test_parse_time_validates_date_and_time_ranges(spark):
    years = [
        "0000",
        "0001",
        "0004",
        "0400",
        "1582",
        "1900",
        "2000",
        "2023",
        "2024",
        "2100",
        "9999",
    ]
    texts = [
        f"{month}/{day}/{year} 0:00"
        for month, day, year in product(range(14), range(33), years)
    ]
    texts += [f"2/29/{year:04d} 1:1" for year in range(10_000)]
    time_cases = product(range(26), range(62), ["", "02"])
    texts += [
        f"03/07/2024 {hour:{width}}:{minute:{width}}"
        for hour, minute, width in time_cases
    ]
    expected = [brute_force.parse_time(text) for text in texts]
    assert evaluate(spark, is_time, texts) == [
        timestamp is not None for timestamp in expected
    ]
    actual = evaluate(spark, lambda text: parse_time(text).cast("string"), texts)
    assert actual == [timestamp and str(timestamp) for timestamp in expected]


def test_parse_time_returns_null_for_unsupported_formats(spark):
    texts = [
        "",
        "3/7/2024",
        "3/7/2024 9:05:00",
        "2024-03-07 09:05",
        "3/7/24 9:05",
        "3/7/2024  9:05",
        "٣/7/2024 9:05",
    ]
    texts += [
        " 3/7/2024 9:05",
        "3/7/2024 9:05 ",
        "3/7/2024 9:05\n",
        "003/7/2024 9:05",
        None,
    ]
    assert evaluate(spark, parse_time, texts) == [None] * len(texts)


def test_lenient_parsing_accepts_other_formats_but_rejects_invalid_timestamps(spark):
    valid = [
        "3/7/2024 9:05",
        " 3/7/2024  9:05\n",
        "3/7/2024 9:05:45",
        "2024-03-07T09:05:00",
        "3/7/24 9:05",
    ]
    invalid = [
        "3/7/2024",
        "2024-02-30 09:05",
        "13/7/2024 9:05",
        "3/7/2024 9:05:60",
        "",
        None,
    ]
    expected = [datetime(2024, 3, 7, 9, 5, seconds) for seconds in (0, 0, 45, 0, 0)] + [
        None
    ] * len(invalid)
    assert evaluate(spark, parse_time_leniently, valid + invalid) == expected


def test_timestamp_in_dst_gap_is_preserved(spark):
    assert evaluate(spark, parse_time, ["10/15/2017 0:30"]) == [
        datetime(2017, 10, 15, 0, 30)
    ]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            LongType(),
            {"01037": 1037, "+7": 7, str(-(2**63)): -(2**63)},
            ["4.5", " 7", "7\n", str(2**63), "1e2", ""],
        ),
        (
            DoubleType(),
            {"1e2": 100.0, "-.5": -0.5, "3.": 3.0},
            ["12,50", "1d", "Infinity", "NaN", "0x10", "."],
        ),
        (BooleanType(), {"TRUE": True, "false": False}, ["yes", "1", "t"]),
    ],
)
def test_values_are_parsed_strictly(spark, data_type, readable, unreadable):
    parsed = evaluate(
        spark, lambda text: parse_as(text, data_type), [*readable, *unreadable]
    )
    assert parsed == [*readable.values(), *[None] * len(unreadable)]


def test_cents_rounds_half_away_from_zero(spark):
    amounts = [0.125, -0.125, 19.99, 0.29, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, cents, amounts, "double") == [
        13,
        -13,
        1999,
        29,
        None,
        None,
        None,
        None,
    ]


def test_large_amounts_sum_exactly_and_clamp_to_bigint_range(spark):
    amounts_df = spark.sql(
        "VALUES (1, 1e17), (1, -1e17), (1, 0.07D), (2, 1e17), (3, -1e308), (4, double('inf')) t(no, x)"
    )
    totals_df = amounts_df.groupBy("no").agg(as_bigint(sum_cents(amounts_df.x)))
    assert dict(totals_df.collect()) == {1: 7, 2: 2**63 - 1, 3: -(2**63), 4: 0}


def test_great_circle_distance(spark):
    point_pairs = [
        [-22.1, 40.3, -22.1, 40.3],
        [8.0, 0.0, -8.0, 180.0],
        [0.0, 179.5, 0.0, -179.5],
        [None, 0.0, 0.0, 0.0],
    ]
    distances = evaluate(
        spark,
        lambda pair: great_circle_km(*[pair[i] for i in range(4)]),
        point_pairs,
        "array<double>",
    )
    assert distances == [
        0.0,
        pytest.approx(math.pi * 6371),
        pytest.approx(math.pi * 6371 / 180),
        None,
    ]
