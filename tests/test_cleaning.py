"""Tests for scalar cleaning and parsing functions, using synthetic values."""

import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform

from stakeline.functions import cleaning, delimited, phones
from stakeline.functions.dates import is_in_dates
from stakeline.runtime import literal_table
from tests import plain
from tests.support import D, ago

SAMPLE_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 7)
INVALID_NUMBERS = [
    "",
    "--",
    "N/A",
    "₹100",
    "1d",
    "1f",
    "0x1p3",
    "NaN",
    "Infinity",
    "1e999",
    "1_0",
    "1 0",
    ".",
    "1e",
    "٣",
]

CASES = {
    cleaning.clean_id: {
        "'001": "001",
        "''a'b'": "a'b",
        "' 1 ": " 1 ",
        "''": "",
        None: None,
    },
    cleaning.clean_order_id: {
        '\'"\t R1 "': "R1 ",
        " 'R1": "'R1",
        '"\'R1"': "'R1",
        "\xa0R1": "\xa0R1",
        None: "",
    },
    cleaning.unquote_text: {
        '"a""b"': 'a"b',
        'a"""b': 'a""b',
        '""x\n\\""': "x\n\\",
        None: "",
    },
    cleaning.parse_amount: {
        **{
            None: 0.0,
            "'1,234.50": 1234.5,
            "1.2E+3": 1200.0,
            " -.5\t": -0.5,
            "+5.": 5.0,
            "1e308": 1e308,
        },
        **dict.fromkeys([*INVALID_NUMBERS, " '1", "1'2"]),
    },
    cleaning.parse_level: {
        **{"3": 3, "3.0": 3, "2.5": 3, "-2.5": -3, "1e1": 10, " 4 ": 4},
        **dict.fromkeys([*INVALID_NUMBERS, None, "VIP3", "'3", "1,000", "3e9"]),
    },
    cleaning.parse_time: {
        **dict.fromkeys(
            ["2026-03-08 02:30:07", "2026/3/8 2:30:7", " 2026/03/08   02:30:07 "],
            SAMPLE_TIMESTAMP,
        ),
        **dict.fromkeys(
            [
                None,
                "-",
                "2026-02-30 00:00:00",
                "2026-03-08 02:30",
                "2026-03-08T02:30:07",
                "2026/3-8 2:30:7",
            ]
        ),
        **dict.fromkeys(
            [
                "2026-03-08 24:00:00",
                "2026-03-08 23:59:60",
                "0000-01-01 00:00:00",
                "2026-03-08 02:30:07\n",
            ]
        ),
    },
    cleaning.parse_day: {
        **dict.fromkeys(["2026/3/4", " 2026-03-04 "], date(2026, 3, 4)),
        **dict.fromkeys(
            [None, "26/3/4", "2026/2/29", "2026-03-04 00:00:00", "2026-03"]
        ),
    },
    cleaning.id_as_number: {
        "001": 1,
        " +1 ": 1,
        "-0": 0,
        "1.0": None,
        "9" * 19: None,
        "\t1": None,
    },
    phones.normalize_phone: {
        "\xa0\"'5550100.0 '\"": "5550100",
        ".0": ".0",
        "1.00": "1.00",
        "'\"1\"'": '"1"',
        None: "",
    },
    phones.normalize_contact_id: {"None": "", "'-": "", "none": "none", "007.0": "007"},
    phones.is_usable_phone: {
        "5550100": True,
        "555*100": False,
        "--": False,
        "-": False,
        "": False,
        None: False,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("recipe", CASES, ids=lambda func: func.__name__)
def test_cleaning_function_returns_expected_values(spark, recipe, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = literal_table(
        session, [(cell,) for cell in CASES[recipe]], "cell string"
    ).repartition(1)
    assert dict(df.select("cell", recipe(col("cell"))).collect()) == CASES[recipe]


def test_splitting_matches_csv_module(spark):
    rng = random.Random(3)
    tokens = ['"', '""', ",", ";", "|", "\t", "\n", "\r\n", " ", "\\", "a", "值", "😀"]
    samples = [
        ("".join(rng.choices(tokens, k=rng.randrange(30))), rng.choice(",;|\t"))
        for _ in range(3000)
    ]
    delimiter_col = col("delimiter")
    records_col = transform(
        delimited.split_records(col("text"), delimiter_col),
        lambda record: delimited.split_fields(record, delimiter_col),
    )
    for text, delimiter, actual in (
        literal_table(spark, samples, "text string, delimiter string")
        .select("*", records_col)
        .collect()
    ):
        assert actual == plain.parse_csv_records(text, delimiter), repr(text)


def test_large_quoted_field_is_not_split(spark):
    cell = 'a "quote",\n' * 200_000
    text_df = literal_table(
        spark, [('x,"' + cell.replace('"', '""') + '"\nlast',)], "text string"
    )
    parsed_df = text_df.select(
        transform(
            delimited.split_records(col("text")),
            lambda record: delimited.split_fields(record),
        )
    )
    assert parsed_df.first()[0] == [["x", cell], ["last"]]


@pytest.mark.parametrize("days", [set(), {None}, {D}, {D, None}])
def test_is_in_dates_and_its_negation_cover_all_rows(spark, days):
    df = literal_table(spark, [(D,), (ago(1),), (None,)], "day date")
    assert {day for (day,) in df.filter(is_in_dates("day", days)).collect()} == days
    assert {day for (day,) in df.filter(~is_in_dates("day", days)).collect()} == {
        D,
        ago(1),
        None,
    } - days


def test_parse_amount_matches_python_for_plain_and_formatted_values(spark):
    def parse_reference_amount(cell):
        try:
            number = float(cell.strip("'").replace(",", ""))
        except ValueError:
            return None
        return number if math.isfinite(number) else None

    rng = random.Random(4)
    cells = {
        "".join(rng.choices("0179.-+e,' ", k=rng.randrange(7))) for _ in range(3000)
    } | {"9" * 400, "-0"}
    df = literal_table(spark, [(cell,) for cell in cells], "cell string").repartition(1)
    actual = df.select("cell", cleaning.parse_amount(col("cell"))).collect()
    assert {cell: repr(number) for cell, number in actual} == {
        cell: repr(parse_reference_amount(cell)) for cell in cells
    }


def test_plain_amounts_are_cast_without_string_replacement(spark, monkeypatch):
    monkeypatch.setattr(F, "replace", lambda *_: lit("lost"))
    df = literal_table(
        spark, [("80",), ("-156.80",), (None,), ("'1,200",)], "cell string"
    ).repartition(1)
    actual = dict(df.select("cell", cleaning.parse_amount(col("cell"))).collect())
    assert actual == {"80": 80, "-156.80": -156.8, None: 0, "'1,200": None}


def test_only_timestamps_with_slashes_or_repeated_spaces_are_split(spark, monkeypatch):
    standard = ["2026-03-08 02:30:07", " 2026-3-8 2:30:7 ", "2026-03-08 02:30:07 "]
    nonstandard = ["2026/03/08 02:30:07", "2026-03-08  02:30:07"]
    df = literal_table(
        spark, [(cell,) for cell in standard + nonstandard], "cell string"
    ).repartition(1)

    def parse_timestamps():
        return dict(df.select("cell", cleaning.parse_time(col("cell"))).collect())

    assert parse_timestamps() == dict.fromkeys(standard + nonstandard, SAMPLE_TIMESTAMP)
    monkeypatch.setattr(F, "substring_index", lambda *_: lit("lost"))
    assert parse_timestamps() == dict.fromkeys(
        standard, SAMPLE_TIMESTAMP
    ) | dict.fromkeys(nonstandard)
