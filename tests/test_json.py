"""Tests for lossless JSON parsing, using synthetic records, some deliberately malformed."""

from datetime import date
from decimal import Decimal

from emberlake.functions import json_text
from emberlake.operators import records
from tests.support import make_feed_df, make_df, rows_of

DAY = date(2025, 6, 1)
BARE_VALUES = [
    *(
        "12345678.5",
        "-0.0005",
        "1.50",
        "2e3",
        "1.234567890123456789E+12",
        "-0",
        "0",
        "1" * 40,
    ),
    '{"ems_units":1.5}',
    r'{"a\"1.5\\":[-0.10,"2.50, ",1e-7],"$1":true}',
]
INVALID_PAYLOADS = [
    *(
        '{"id":"d"},null]',
        '{"id":"d"},{"id":"e"}]',
        '{"id":"d"},',
        '{"id":"d"} 1.5',
        "1.5",
    ),
    *(
        '{"id":01.5}',
        '{"id":1.}',
        '{"id":.5}',
        '{"id":1.5.5}',
        "{1.5:1}",
        '{"id":"1.5,',
    ),
]


def test_preserves_unquoted_number_formatting_at_any_depth(spark):
    payloads = [
        f'{{"box": "0.10, ", "point" : {value} , "id": {value}}}'
        for value in BARE_VALUES
    ]
    fields_df = records.read_fields(
        make_feed_df(spark, {DAY: payloads}), ["id", "point", "box"]
    )
    assert rows_of(fields_df, "record_id", "id", "point", "box") == [
        (record_id, value, value, "0.10, ")
        for record_id, value in enumerate(BARE_VALUES)
    ]
    page_df = make_df(spark, [(f"[{', '.join(payloads)}]",)], "text string")
    assert page_df.selectExpr(json_text.parse_object_array("text")).first()[0] == [
        f'{{"box":"0.10, ","point":{value},"id":{value}}}' for value in BARE_VALUES
    ]


def test_casts_unquoted_scientific_notation_without_precision_loss(spark):
    feed_df = make_feed_df(
        spark, {DAY: ['{"id":"e","estimated_property_loss":1.234567890123456789e12}']}
    )
    typed_df = records.check_records(feed_df).select("estimated_property_loss")
    assert rows_of(typed_df) == [(Decimal("1234567890123.456789000"),)]


def test_payload_is_unreadable_unless_single_valid_json_object(spark):
    checked_df = records.check_records(make_feed_df(spark, {DAY: INVALID_PAYLOADS}))
    assert rows_of(checked_df, "payload", "fault") == [
        (text, "unreadable") for text in sorted(INVALID_PAYLOADS)
    ]


def test_records_to_table_creates_columns_for_thousands_of_keys(spark):
    record = {f"key_{number}": number for number in range(5_001)}
    wide_df = records.records_to_table(make_feed_df(spark, {DAY: [record]}))
    assert set(record) <= set(wide_df.columns)
    assert rows_of(wide_df, "key_0", "key_5000") == [("0", "5000")]
