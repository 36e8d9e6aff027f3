"""Tests for casting string cells to their schema types."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberlake import session
from emberlake.functions import cells
from emberlake.functions.sql import literal
from emberlake.operators.columns import conform_types, rename_columns
from emberlake.schema import COLUMN_TYPES, NUMBER, TIME
from tests.awkward_data import BAD_NUMBERS, BAD_TIMES
from tests.support import make_df, rows_of


def evaluate(spark, expression: str, texts: list[str]) -> list:
    df = make_df(spark, list(enumerate(texts)), "place int, cell string")
    return [value for _, value in rows_of(df.selectExpr("place", expression))]


def test_schema_has_66_columns():
    data_types = list(COLUMN_TYPES.values())
    assert (len(data_types), data_types.count(NUMBER), data_types.count(TIME)) == (
        66,
        20,
        6,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_numbers_to_nine_decimal_places_regardless_of_ansi_mode(spark, ansi):
    cases = {
        "0": "0.000000000",
        " -007.50 ": "-7.500000000",
        "0.0000000005": "0.000000001",
        "-0.0000000005": "-0.000000001",
        "0.00000000049": "0.000000000",
        "1.5E3": "1500.000000000",
        "0e99": "0.000000000",
        "1e-999999999": "0.000000000",
        "9" * 29: "9" * 29 + ".000000000",
        "9" * 29 + ".9999999999": None,
        "1e999999999": None,
        **dict.fromkeys(["", *BAD_NUMBERS]),
    }
    with session.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        formatted = evaluate(
            spark, cells.format_as_string(cells.to_number("cell"), NUMBER), list(cases)
        )
    assert formatted == list(cases.values())


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        *BAD_TIMES,
        "",
        "0000-01-01",
        "2024/01/05 00:10:00 AM",
        "2024-01-05 23:59:60",
    ]
    assert evaluate(spark, cells.to_timestamp_ntz("cell"), texts) == [None] * len(texts)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(min_value=datetime(1000, 1, 1)), min_size=20, max_size=40))
def test_supported_timestamp_formats_round_trip(spark, timestamps):
    timestamps = [*timestamps, datetime(2024, 3, 10, 2, 30), datetime(2024, 1, 1, 12)]
    whole_seconds = [timestamp.replace(microsecond=0) for timestamp in timestamps]
    texts = [timestamp.isoformat() for timestamp in timestamps]
    texts += [f"{timestamp:%Y/%m/%d %I:%M:%S %p}" for timestamp in timestamps]
    texts += [f" {timestamp:%m/%d/%Y %I:%M:%S %p} ".lower() for timestamp in timestamps]
    formatted = evaluate(
        spark, cells.format_as_string(cells.to_timestamp_ntz("cell"), TIME), texts
    )
    expected = timestamps + whole_seconds * 2
    assert formatted == [
        timestamp.isoformat(" ", "microseconds") for timestamp in expected
    ]


def test_custom_timestamp_format_ignores_dst_transitions(spark):
    expression = cells.to_timestamp_ntz("cell", ["dd.MM.yyyy HH:mm"])
    parsed = evaluate(
        spark, expression, ["10.03.2024 02:30", "2024-01-05", "31.02.2024 00:00"]
    )
    assert parsed == [datetime(2024, 3, 10, 2, 30), datetime(2024, 1, 5), None]


def test_conform_types_reports_invalid_values_without_adding_missing_columns(spark):
    rows = [("1", "x", "soon", "N/A"), ("2", "NaN", "2024-01-05", " N/A")]
    raw_df = make_df(
        spark, rows, "id string, ems_units string, alarm_dttm string, city string"
    )
    typed_df = conform_types(raw_df, null_tokens=cells.NULL_TOKENS)
    assert typed_df.columns == [*raw_df.columns, "bad_columns"]
    assert rows_of(typed_df) == [
        ("1", None, None, None, "alarm_dttm,ems_units"),
        ("2", None, datetime(2024, 1, 5), " N/A", ""),
    ]


def test_rename_columns_matches_exactly_and_preserves_unmapped_headers(spark):
    raw_df = spark.range(1).selectExpr("1 AS `Alarm DtTm`", "2 AS CITY", "3 AS `a.b`")
    assert rename_columns(raw_df).columns == ["alarm_dttm", "CITY", "a.b"]


def test_sql_literal_preserves_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "two\nlines",
        "100%_",
        "\\'; --",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
