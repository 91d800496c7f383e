"""Tests for the strict parsers. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gearpulse.functions import parsing

CASES = {
    parsing.parse_text: {" Växel ": "Växel", " ": None, "\tx": "\tx", None: None},
    parsing.parse_integer: {
        " +7 ": 7,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(["9223372036854775808", "1.0", "1e3", "", "7\n", "٣"]),
    },
    parsing.parse_number: {
        " -1.5E+2": -150.0,
        ".5": 0.5,
        "5.": 5.0,
        **dict.fromkeys(
            ["90,5", "ca. 90", "NaN", "Infinity", "1e999", "1d", ".", "0x10"]
        ),
    },
    parsing.parse_date: {
        " 2024-02-29 ": date(2024, 2, 29),
        **dict.fromkeys(
            ["2025-02-29", "2025-3-1", "2025", "2025-03-01T00:00", "1/3/2025"]
        ),
    },
    parsing.parse_instant: {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30+01": datetime(2025, 3, 9, 1, 30),
        "2025-03-01T00:00:00.25+0530": datetime(2025, 2, 28, 18, 30, 0, 250_000),
        "2025-11-02T01:30:00-05:00": datetime(2025, 11, 2, 6, 30),
        **dict.fromkeys(
            ["2025-03-09T02:30:00", "2025-03-32T10:00:00Z", "2025-03-09", "now"]
        ),
    },
}


def apply_parser(spark, parser, inputs):
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return dict(df.select("text", parser(F.col("text"))).collect())


@pytest.mark.parametrize("conversion", CASES, ids=lambda parser: parser.__name__)
def test_parser_returns_expected_values(spark, conversion):
    assert apply_parser(spark, conversion, CASES[conversion]) == CASES[conversion]


def test_parse_json_object_accepts_only_one_complete_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}', '{"_seal": "x"}']
    invalid = [
        *[
            None,
            "",
            "null",
            "5",
            "[]",
            "[{}]",
            '{"a": 1',
            '{"a": 1,}',
            '{"a": [1,]}',
            "{'a': 1}",
        ],
        *[
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": "x\ny"}',
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            "{},{}]",
        ],
    ]
    parsed = apply_parser(spark, parsing.parse_json_object, valid + invalid)
    assert {text for text, value in parsed.items() if value is not None} == set(valid)
