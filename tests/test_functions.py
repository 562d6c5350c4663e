"""Test cursor parsing, CSV parsing and time arithmetic against Python reference implementations."""

import re
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, transform

from tests.support import HIGHEST, LOWEST, create_df, collect_tuples
from tidemark import Order, Position, SettingsError
from tidemark.functions.csv_fields import (
    header_names,
    header_position,
    split_line,
    unquote,
)
from tidemark.functions.cursors import cursor_parse_status, parse_cursor
from tidemark.functions.times import (
    epoch_micros,
    epoch_seconds,
    to_utc_ntz,
    datetime_to_micros,
    datetime_to_seconds,
)
from tidemark.operators.chunking import high_water, pending_rows


def reference_parse_cursor(text):
    if not text:
        return None, "missing"
    if not re.fullmatch("[+-]?[0-9]+", text):
        return None, "not_integer"
    return (
        (int(text), "ok") if LOWEST <= int(text) <= HIGHEST else (None, "out_of_range")
    )


def test_parse_cursor_accepts_only_optional_sign_and_digits(spark):
    inputs = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in product("+-0 7.\n٣", repeat=length)
        ),
    ]
    inputs += [str(number) for number in (LOWEST - 1, LOWEST, HIGHEST, HIGHEST + 1)]
    inputs += ["0" * 50 + "12", "9" * 50, "1e3", "12L", "0x1"]
    text_col = col("text")
    df = create_df(spark, [(text,) for text in inputs], "text string")
    actual = collect_tuples(
        df,
        text_col,
        parse_cursor(text_col),
        cursor_parse_status(text_col, parse_cursor(text_col)),
    )
    assert actual == [(text, *reference_parse_cursor(text)) for text in inputs]


def reference_parse_fields(line):
    """Parse an RFC 4180 line character by character, returning None for malformed quoting."""
    fields, value, state = [], "", "start"
    for char in line:
        if state == "quoted":
            value, state = (value, "closed") if char == '"' else (value + char, state)
        elif char == ",":
            fields = [*fields, value or None]
            value = ""
            state = "start"
        elif char == '"' and state in ("start", "closed"):
            value = value + '"' * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            value, state = value + char, "bare"
    return None if state == "quoted" else [*fields, value or None]


def test_split_line_matches_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('",a\\', repeat=length)
    ]
    lines += [" a ,#b, ", '"' + 'x""' * 20_000 + '",' + "y," * 20_000]
    df = create_df(spark, [(line,) for line in lines], "line string")
    actual = collect_tuples(df, transform(split_line(col("line")), unquote))
    assert [fields for (fields,) in actual] == [
        reference_parse_fields(line) for line in lines
    ]


def test_header_names_ignore_only_ascii_case(spark):
    headers = ["\ufeffID,x", 'x,"Id",id', "İd,x", " id", "", '"id']
    df = create_df(spark, [(header,) for header in headers], "line string")
    positions = collect_tuples(df, header_position(header_names(col("line")), "iD"))
    assert positions == [(1,), (2,), (None,), (None,), (None,), (None,)]


TIMESTAMPS = [
    datetime.min,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime.max,
]


def test_converts_timestamps_to_utc_ntz(spark):
    df = create_df(
        spark, [(ts.replace(tzinfo=UTC),) for ts in TIMESTAMPS[1:4]], "at timestamp"
    )
    assert collect_tuples(df, to_utc_ntz(col("at"))) == [
        (ts,) for ts in TIMESTAMPS[1:4]
    ]


def test_epoch_conversion_ignores_session_time_zone(spark):
    df = create_df(spark, [(ts,) for ts in TIMESTAMPS], "at timestamp_ntz")
    actual = collect_tuples(df, epoch_micros(col("at")), epoch_seconds(col("at")))
    assert actual == [
        (datetime_to_micros(ts), datetime_to_seconds(ts)) for ts in TIMESTAMPS
    ]


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        ("int", [-3, 0, 8]),
        ("bigint", [LOWEST, 0, HIGHEST]),
        ("date", [date(1960, 1, 1), date(2024, 2, 29), date(2024, 3, 1)]),
        ("timestamp_ntz", TIMESTAMPS[1:4]),
        ("timestamp", [ts.replace(tzinfo=UTC) for ts in TIMESTAMPS[1:4]]),
    ],
)
def test_high_watermark_is_exact_for_every_cursor_type(spark, data_type, values):
    df = create_df(
        spark, [*enumerate(values), (9, None)], f"place int, `a.b` {data_type}"
    )
    order = Order("a.b")
    watermark = high_water(df.where("place <= 1"), order)
    assert collect_tuples(pending_rows(df, order, watermark), "place") == [(2,)]
    assert pending_rows(df, order, None).count() == 3


def test_invalid_order_raises_settings_error(spark):
    df = create_df(spark, [], "ts bigint, price double")
    with pytest.raises(SettingsError, match="no column 'time'"):
        pending_rows(df, Order("time"), None)
    with pytest.raises(SettingsError, match="must be an integer"):
        pending_rows(df, Order("price"), None)
    with pytest.raises(SettingsError, match="does not fit"):
        pending_rows(df, Order("ts"), Position(1, ("a",)))
