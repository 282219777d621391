"""Tests for parsing log lines, messages and JSON payloads. The malformed inputs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_arrow_table, make_message, collect_sorted
from trendrank.operators.events import (
    select_invalid_lines,
    parse_lines,
    parse_valid_events,
)
from trendrank.session import configured
from trendrank.sources.json_events import extract_json_integer
from trendrank.sources.topics import decode_messages

VALID_LINES = {
    "1,2,3,pv,1511658000": (1, 2, 3, "pv", 1511658000),
    "1,2,3,pv,1511658000,extra,,more": (1, 2, 3, "pv", 1511658000),
    "1,2,3,pv,5,": (1, 2, 3, "pv", 5),
    "+1,-2,003,pv,-0": (1, -2, 3, "pv", 0),
    f"1,{'0' * 30}2,3,pv,9999999999": (1, 2, 3, "pv", 9999999999),
    "-9223372036854775808,9223372036854775807,-2147483648,pv,5": (
        -(2**63),
        2**63 - 1,
        -(2**31),
        "pv",
        5,
    ),
    "1,2,3,,5": (1, 2, 3, "", 5),
    '1,2,3,"pv",5': (1, 2, 3, '"pv"', 5),
    "1,2,3, pv,5": (1, 2, 3, " pv", 5),
}

INVALID_LINES = {
    None: "no_value",
    "": "too_few_fields",
    "1,2,3,pv": "too_few_fields",
    "user_id,item_id,category_id,behavior,ts_s": "bad_user_id",
    ",,,,": "bad_user_id",
    "+,2,3,pv,5": "bad_user_id",
    "1, 2,3,pv,5": "bad_item_id",
    "1,2.0,3,pv,5": "bad_item_id",
    "1,٢,3,pv,5": "bad_item_id",
    "1,9223372036854775808,3,pv,5": "bad_item_id",
    "1,2,2147483648,buy,5": "bad_category_id",
    "1,2,3,pv,": "bad_ts_s",
    "1,2,3,pv,-1": "bad_ts_s",
    "1,2,3,pv,10000000000": "bad_ts_s",
    "1,2,3,pv,5\n": "bad_ts_s",
    "1,2,3,pv,5\r": "bad_ts_s",
}


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(
        [(text, text) for text in VALID_LINES | INVALID_LINES],
        "original STRING, line_text STRING",
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_valid_lines_are_parsed_into_fields(spark, lines, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert {
            text: tuple(fields) for text, *fields in parse_valid_events(lines).collect()
        } == VALID_LINES


def test_invalid_lines_report_first_validation_error(lines):
    assert (
        dict(select_invalid_lines(lines).select("line_text", "reason").collect())
        == INVALID_LINES
    )
    assert (
        dict(
            parse_lines(lines)
            .dropna(subset="reason")
            .select("line_text", "reason")
            .collect()
        )
        == INVALID_LINES
    )


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    values = [
        "茶🍵".encode(),
        b"\xff\xfe",
        b"a\xe4\xb8,b",
        b"\xf0\x9f\x8d",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"",
    ]
    messages_df = spark.createDataFrame(
        make_arrow_table(
            "action_messages", [make_message(0, *pair) for pair in enumerate(values)]
        )
    )
    expected = [
        (offset, value.decode("utf-8", "replace"))
        for offset, value in enumerate(values)
    ]
    assert (
        collect_sorted(decode_messages(messages_df).select("msg_offset", "line_text"))
        == expected
    )


def test_extract_json_integer_requires_plain_integer_in_well_formed_object(spark):
    valid_payloads = {
        '{"k":1}': 1,
        ' {"k": -0}\n': 0,
        '{"\\u006b":3}': 3,
        '{"a":1,"a":2,"k":4}': 4,
        '{"a":{"k":9},"k":5}': 5,
    }
    invalid_payloads = [
        *[
            '{"k":1.0}',
            '{"k":1e0}',
            '{"k":"1"}',
            '{"k":true}',
            '{"k":[1]}',
            '{"k":01}',
            '{"k":+1}',
            '{"K":1}',
        ],
        *[
            '{"k":1,}',
            '{"k":1,"a":NaN}',
            "{'k':1}",
            '[{"k":1}]',
            '{"k":1',
            "1",
            "",
            None,
        ],
        *[
            '{"k":1} x',
            '{"k":1}}',
            '{"k":1}]',
            '{"k":1},{"k":2}',
            '{"k":1},{"k":2}]',
            '{"k":1}{"k":2}',
        ],
    ]
    payloads_df = spark.createDataFrame(
        [(text,) for text in [*valid_payloads, *invalid_payloads]], "props STRING"
    )
    extracted_df = payloads_df.select(
        "props", extract_json_integer(F.col("props"), "k")
    )
    assert dict(extracted_df.collect()) == valid_payloads | dict.fromkeys(
        invalid_payloads
    )
