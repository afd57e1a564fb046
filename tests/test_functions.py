"""Edge-case tests for column expressions. The malformed strings are synthetic test data."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import timestamp_at, make_df
from tillwork.functions.numbers import to_cents
from tillwork.functions.strict_csv import split_record
from tillwork.functions.text import canonical_label, canonical_phrase
from tillwork.functions.times import (
    EPOCH,
    MICROSECOND,
    epoch_micros,
    from_instant,
    to_instant,
)
from tillwork.operators.json_columns import expand_json


def _apply_column_function(spark, column_fn, values, data_type="STRING"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(
        zip(values, (row[0] for row in df.select(column_fn(F.col("value"))).collect()))
    )


def _collect_expanded_json(spark, json_strings, data_type="BIGINT"):
    df = make_df(spark, [(text,) for text in json_strings], "text STRING")
    return expand_json(df, "text", {"member": ("m", data_type)}).collect()


def test_to_cents_rounds_scaled_double_half_away_from_zero(spark):
    expected = {
        0.125: 13,
        -0.125: -13,
        1.005: 100,
        0.0049999999999999994: 0,
        1e15: 10**17,
    }
    expected |= dict.fromkeys([None, float("nan"), float("inf"), float("-inf")])
    assert _apply_column_function(spark, to_cents, expected, "DOUBLE") == expected


def test_timestamp_conversions_are_exact_regardless_of_session_time_zone(spark):
    timestamps = [
        timestamp_at(150, 1),
        datetime(2024, 11, 3, 1, 30),
        EPOCH - MICROSECOND,
        datetime.max,
    ]
    expected_micros = {ts: (ts - EPOCH) // MICROSECOND for ts in timestamps}
    assert (
        _apply_column_function(spark, epoch_micros, timestamps, "TIMESTAMP_NTZ")
        == expected_micros
    )
    round_tripped = _apply_column_function(
        spark, lambda ts: from_instant(to_instant(ts)), timestamps, "TIMESTAMP_NTZ"
    )
    assert round_tripped == {ts: ts for ts in timestamps}


def test_canonical_label_only_lowercases_and_trims_spaces(spark):
    expected = {"  A  b ": "a  b", "\tÉß ": "\téß ", "   ": None, "": None, None: None}
    assert _apply_column_function(spark, canonical_label, expected) == expected


def test_canonical_phrase_collapses_whitespace(spark):
    expected = {"\t Red\r\n HAT\n": "red hat", "a\fb ": "a\fb ", " \t": None}
    assert _apply_column_function(spark, canonical_phrase, expected) == expected


def test_split_record_parses_csv_strictly(spark):
    expected = {
        "a,b": ["a", "b"],
        ",": ["", ""],
        ' a ,""': [" a ", ""],
        '"a,""b""","""""x"': ['a,"b"', '""x'],
        'a\n,"\r\n"': ["a\n", "\r\n"],
    }
    expected |= dict.fromkeys(
        ["a", "a,b,", 'a,"b', 'a,b"', 'a, "b"', 'a,"b"\n', '"a"b",c', None]
    )
    assert (
        _apply_column_function(spark, lambda line: split_record(line, 2), expected)
        == expected
    )


def test_expand_json_accepts_only_a_single_valid_object(spark):
    valid = [
        "{}",
        ' \t\r\n{"m" : 1}\n',
        '{"m":"}]"}',
        '{"":[{"m":1e999}]}',
        '{"m":"\\u0000\\/"}',
    ]
    invalid = [None, "", " ", "null", "1", '"{}"', "[{}]", "﻿{}", "{}\f", "{}\0"]
    invalid += [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        "{},",
        "{}}",
        "{} // note",
        "{",
    ]
    invalid += [
        "{m:1}",
        "{'m':1}",
        '{"m":1,}',
        '{"m":[1,]}',
        '{"m":"\t"}',
        '{"m":"\\x"}',
    ]
    invalid += [
        f'{{"m":{number}}}' for number in ("01", "+1", ".5", "1.", "NaN", "-Infinity")
    ]
    actual = {
        row.text: row.is_object
        for row in _collect_expanded_json(spark, valid + invalid)
    }
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            "STRING",
            {'"a\\n\\ud83d\\ude00"': "a\n😀", '""': "", '"1"': "1"},
            ["1", "true", "{}", "[]"],
        ),
        (
            "BIGINT",
            {"-0": 0, str(-(2**63)): -(2**63)},
            [str(2**63), "1.0", "1e2", '"1"', "true"],
        ),
        ("INT", {str(2**31 - 1): 2**31 - 1}, [str(2**31), "1E0", "[1]"]),
        ("DOUBLE", {"1": 1.0, "1.5": 1.5, "1e2": 100.0}, ['"1.5"', "false"]),
        ("BOOLEAN", {"false": False}, ["0", '"true"']),
        (
            "ARRAY<STRING>",
            {"[]": [], '["a",1,null,["b"]]': ["a", None, None, None]},
            ['"[]"', "{}"],
        ),
    ],
)
def test_expand_json_does_not_coerce_field_types(spark, kind, accepted, refused):
    expected = accepted | dict.fromkeys([*refused, "null"])
    rows = _collect_expanded_json(
        spark, [f'{{"m":{value}}}' for value in expected], kind
    )
    assert {row.text[5:-1]: row.member for row in rows} == expected


@pytest.mark.parametrize(
    ("member", "limit"),
    [
        (lambda depth: f'"x":{"[" * (depth - 1)}{"]" * (depth - 1)}', 999),
        (lambda num_digits: f'"x":{"9" * num_digits}', 1000),
        (lambda name_length: f'"{"x" * name_length}":0', 50_000),
    ],
    ids=["nesting", "number", "name"],
)
def test_json_parser_limits(spark, member, limit):
    rows = _collect_expanded_json(
        spark, [f'{{"m":1,{member(size)}}}' for size in (limit, limit + 1)]
    )
    assert [(row.is_object, row.member) for row in rows] == [(True, 1), (False, None)]
