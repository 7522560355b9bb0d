"""Test column functions on individual values. The malformed inputs are synthetic."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import bit_or, col, transform

from pitchledger.functions import cells, text
from pitchledger.functions.bit_sets import bit_mask, count_set_bits, word_index
from pitchledger.functions.csv_text import split_fields, split_records
from pitchledger.functions.headers import unique_names

CASES = {
    "date": (
        cells.as_date,
        {
            "\t2024-02-29\xa0": date(2024, 2, 29),
            "2023-02-29": None,
            "2024-2-9": None,
            "TBD": None,
        },
    ),
    "day-first date": (
        lambda cell: cells.as_date(cell, ["dd/MM/yyyy"]),
        {
            "19/03/2022": date(2022, 3, 19),
            "2022-03-19": date(2022, 3, 19),
            "31/02/2022": None,
        },
    ),
    "kickoff": (
        cells.as_kickoff,
        {
            "21:00 (20:00)": "21:00:00",
            "9:30": "09:30:00",
            "15:00:59": "15:00:00",
            "25:61": None,
        },
    ),
    "literal kickoff": (
        lambda cell: cells.as_kickoff(cell, literal=True),
        {"21:00 (20:00)": None, "21:00": "21:00:00"},
    ),
    "number": (
        cells.as_number,
        {
            "29.0": 29,
            " -1.5": -1.5,
            "1,204": None,
            "NaN": None,
            "1d": None,
            "54%": None,
            "": None,
        },
    ),
    "goals": (cells.as_goals, {"1 (3)": 1, "2": 2, "1(3)": None}),
    "literal goals": (
        lambda cell: cells.as_goals(cell, literal=True),
        {"1 (3)": None, "2": 2},
    ),
    "shoot-out": (
        cells.as_shoot_out_goals,
        {"1 (3)": 3, "2": None, "1 (12345678901)": None},
    ),
    "text": (text.cell_text, {" a b\xa0": "a b", " \t": None}),
    "slug": (
        text.team_slug,
        {" Nott'ham Wood ": "Nottham_Wood", "Ёлка-2": "Ёлка-2", "&": ""},
    ),
    "opponent": (
        text.without_country_code,
        {"eng Ashby": "Ashby", "De Dorn": "De Dorn"},
    ),
    "folded": (text.folded, {"ÁNA": "ana", "Ёлка": "елка", "Hørvay": "hørvay"}),
}


def evaluate_column_function(spark, function, values, value_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    function, expected = CASES[name]
    assert evaluate_column_function(spark, function, [*expected, None]) == [
        *expected.values(),
        None,
    ]


def test_invalid_labels_get_unique_bounded_partition_values(spark):
    labels = ["Ashby", "", "é" * 200, "é" * 201, "a\0b", "a\nb"]
    names = evaluate_column_function(spark, text.folder_label, labels)
    assert names[0] == "Ashby" and len(set(names)) == len(labels)
    assert all(
        0 < len(name.encode()) <= text.MAX_PARTITION_VALUE_LENGTH for name in names
    )
    assert all(name.isprintable() for name in names)


def test_duplicate_headers_get_numeric_suffixes(spark):
    names = evaluate_column_function(
        spark, unique_names, [["Gls", "Ast", "Gls", "Gls"]], "array<string>"
    )
    assert names == [["Gls", "Ast", "Gls.1", "Gls.2"]]


def test_bit_sets_count_distinct_integers_exactly(spark):
    numbers = [0, 0, 1, 63, 64, 65, -1, -64, -65, 2**63 - 1, -(2**63), 2**40, 2**40]
    df = spark.createDataFrame([(number,) for number in numbers], "number long")
    words_df = df.groupBy(word_index("number")).agg(
        bit_or(bit_mask("number")).alias("bits")
    )
    assert words_df.agg(count_set_bits("bits")).first()[0] == len(set(numbers))


RECORDS = st.lists(
    st.lists(st.text(' a,"\r\né\\', max_size=5), min_size=2, max_size=4), max_size=4
)


@settings(max_examples=10, deadline=None, database=None)
@given(files=st.lists(RECORDS, min_size=20, max_size=30))
def test_csv_parsing_matches_csv_module(spark, files):
    def to_csv(records):
        buffer = io.StringIO()
        csv.writer(buffer).writerows(records)
        return buffer.getvalue()

    def parse_csv(content):
        return transform(split_records(content), split_fields)

    assert evaluate_column_function(spark, parse_csv, map(to_csv, files)) == files


def test_multi_megabyte_field_is_not_truncated(spark):
    field = 'say "no",\n' * 200_000
    content = 'a,"' + field.replace('"', '""') + '"\n'
    actual = evaluate_column_function(
        spark, lambda value: split_fields(split_records(value)[0]), [content]
    )
    assert actual == [["a", field]]
