"""Tests for parsing numbers, dates, JSON and CSV. All malformed inputs are synthetic."""

import csv
import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from tarmac.functions.calendar import (
    HISTORY_WEEKDAY_BASE,
    REQUEST_WEEKDAY_BASE,
    calendar_features,
    to_utc_date,
    truncate_to_utc_hour,
)
from tarmac.functions.delay_classes import FOUR_CLASSES, THREE_CLASSES, DelayClasses
from tarmac.functions.typed_text import iso_instant, typed_date, typed_number
from tarmac.operators.distances import decode_distances
from tarmac.operators.history import parse_history_records
from tarmac.operators.json_records import decode_json
from tarmac.schemas import JsonField
from tests.comparison import assert_rows_equal

FIELDS = (
    JsonField("D", "d", "double"),
    JsonField("I", "i", "int"),
    JsonField("S", "s", "string"),
)


def utc_datetime(*parts):
    return dt.datetime(*parts, tzinfo=dt.UTC)


def assert_parses(spark, parser, expected, input_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {input_type}"
    )
    assert_rows_equal(input_df.select("value", parser("value")), list(expected.items()))


def test_number_parsing(spark):
    valid_cases = {
        "5": 5.0,
        " -7.25 ": -7.25,
        "+.5": 0.5,
        "5.": 5.0,
        "1.5E1": 15.0,
        "007": 7.0,
        "1e-400": 0.0,
    }
    invalid_inputs = [
        "",
        " ",
        ".",
        "1d",
        "1f",
        "0x10",
        "nan",
        "inf",
        "1e999",
        "1e",
        "7,5",
        "1 2",
    ]
    invalid_inputs += ["5\n", "\t5", "٥", "1_0", None]
    assert_parses(spark, typed_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_date_parsing(strained):
    valid_inputs = [
        "2024-02-29",
        "20240229",
        "2024-02-29T",
        "20240229T23:15:00-08:00",
        "2024-02-29T\nx",
    ]
    valid_cases = dict.fromkeys(valid_inputs, dt.date(2024, 2, 29))
    invalid_inputs = [
        "2023-02-29",
        "2024-0229",
        "202402-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29 ",
        "2024-02-29\n",
    ]
    invalid_inputs += [
        "2024-02-29 10:00",
        "2024-02-29t",
        "2024",
        "0000-01-01",
        "+2024-02-29",
        "today",
        "",
        None,
    ]
    assert_parses(strained, typed_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_timestamp_parsing_ignores_session_time_zone(strained):
    noon_inputs = [
        "2024-03-10T12:00:00",
        "2024-03-10 12:00",
        "2024-03-10T12:00Z",
        "2024-03-10T04:00:00.000-08:00",
    ]
    noon_inputs += [
        "2024-03-10T17:30+05:30",
        "2024-03-10T13:00:00+0100",
        "2024-03-10T14:00:00+02",
    ]
    precision_cases = {
        "2024-03-10": utc_datetime(2024, 3, 10),
        "2024-03-10T12:00:00.1234567": utc_datetime(2024, 3, 10, 12, 0, 0, 123456),
    }
    invalid_inputs = [
        "2024-02-30T12:00:00",
        "2024-03-10T25:00:00",
        "2024",
        "1710072000",
        "12:00:00",
        "now",
        "",
        None,
    ]
    assert_parses(
        strained,
        iso_instant,
        dict.fromkeys(noon_inputs, utc_datetime(2024, 3, 10, 12))
        | precision_cases
        | dict.fromkeys(invalid_inputs),
    )


def test_days_and_hours_round_down_before_epoch(strained):
    timestamp = F.lit(utc_datetime(1969, 12, 31, 23, 59, 59, 999999))
    truncated_df = strained.range(1).select(
        to_utc_date(timestamp), truncate_to_utc_hour(timestamp)
    )
    assert_rows_equal(
        truncated_df, [(dt.date(1969, 12, 31), utc_datetime(1969, 12, 31, 23))]
    )


@pytest.mark.parametrize(
    ("monday", "thursday", "sunday"),
    [(REQUEST_WEEKDAY_BASE, 3, 6), (HISTORY_WEEKDAY_BASE, 4, 7)],
)
def test_calendar_features(spark, monday, thursday, sunday):
    dates_df = spark.createDataFrame(
        [(dt.date(2018, 7, 12),), (dt.date(2016, 12, 25),)], "day date"
    )
    assert_rows_equal(
        dates_df.select(*calendar_features("day", monday).values()),
        [(193, 12, thursday), (360, 25, sunday)],
    )


def test_delay_class_lower_bounds_are_inclusive(spark):
    four_class_cases = {
        -math.inf: 0,
        -15.01: 0,
        -15.0: 1,
        -0.01: 1,
        -0.0: 2,
        29.99: 2,
        30.0: 3,
        math.inf: 3,
    }
    four_class_cases |= {math.nan: None, None: None}
    assert_parses(spark, FOUR_CLASSES.classify, four_class_cases, "double")
    assert_parses(
        spark, THREE_CLASSES.classify, {14.9: 0, 15.0: 1, 59.9: 1, 60.0: 2}, "double"
    )


def test_only_valid_class_indexes_have_labels(spark):
    assert_parses(
        spark,
        THREE_CLASSES.label,
        {-1: None, 2: "Very Late (60+ Minute Delay)", 3: None, None: None},
        "int",
    )
    with pytest.raises(ValueError, match="one more label"):
        DelayClasses(FOUR_CLASSES.splits, THREE_CLASSES.labels)


def decode_with_python(text):
    try:
        record = json.loads(text)
    except (TypeError, ValueError):
        record = None
    if not isinstance(record, dict):
        return text, False, None, None, None
    d, i, s = (record.get(field.name) for field in FIELDS)
    d = float(d) if type(d) in (int, float) and math.isfinite(d) else None
    i = i if type(i) is int and -(2**31) <= i < 2**31 else None
    s = (
        s
        if s is None or isinstance(s, str)
        else json.dumps(s, separators=(",", ":"), ensure_ascii=False)
    )
    return text, True, d, i, s


def assert_decodes_like_python(spark, texts):
    input_df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert_rows_equal(
        decode_json(input_df, "text", FIELDS),
        [decode_with_python(text) for text in texts],
    )


def test_json_corner_cases(spark):
    valid_inputs = [
        *(
            '{"D": 1, "I": 2, "S": "x"}',
            "{}",
            ' {"D": 1} ',
            '{\n"D": 1\n}\n',
            '{"d": 1, "Extra": {"D": 2}}',
        ),
        *(
            '{"D": NaN, "I": 1}',
            '{"D": -Infinity}',
            '{"D": 1e999}',
            '{"D": "1", "I": "1"}',
            '{"D": "NaN"}',
        ),
        *(
            '{"D": true, "I": 2.5, "S": "kept"}',
            '{"I": 3000000000, "D": 2}',
            '{"D": {"D": 1, "I": 7}, "S": "k"}',
        ),
        *(
            '{"S": 7310}',
            '{"S": false}',
            '{"S": [1, {"a": "é"}]}',
            '{"S": "}\\u00e9\\n"}',
            '{"S": ""}',
        ),
        *(
            '{"D": 1, "D": 2}',
            '{"D": 1, "D": "x"}',
            '{"D": "x", "D": 2}',
            '{"D": 1, "D": null}',
            '{"I": 1, "I": 1.5}',
        ),
        *(
            '{"D": 1, "D": "1"}',
            '{"I": 1, "I": 1.0}',
            '{"S": "a", "S": 2}',
            '{"_trouble": "x", "D": 1}',
        ),
        json.dumps({"Remark": "long " * 200_000, "I": 4}),
    ]
    invalid_inputs = [
        None,
        "",
        " ",
        "null",
        "12",
        '"text"',
        "[]",
        '[{"D": 1}]',
        '{"D": 1',
        '{"D": "x", "I": 2',
        '{"S": "cut',
    ]
    invalid_inputs += ['{"D": 1} x', '{"D": 1}{"D": 2}', '{"D": 1},{"D": 2}']
    invalid_inputs += ['{"D": 1}}', '{"D": 1}]', '{"D": 1},{}]', '{"D": 1,}']
    invalid_inputs += [
        "{'D': 1}",
        "{D: 1}",
        '{"D": 01}',
        '{"S": "a\tb"}',
        '{"S": "a\t,"I": 3}',
        '{"D": 1 /* note */}',
    ]
    assert_decodes_like_python(spark, valid_inputs + invalid_inputs)


def test_fuzzed_json_decoding_matches_python(spark):
    rng = random.Random(3)
    valid_json = '{"D": -2.5, "S": "a b", "X": {"I": [1, null]}, "I": 31}'
    fuzzed_inputs = set()
    for _ in range(4000):
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *'{}[]",:\\ 1x'])
                + text[position + rng.choice([0, 1, 1, 12]) :]
            )
        fuzzed_inputs.add(text)
    assert_decodes_like_python(spark, sorted(fuzzed_inputs))


def test_flight_date_is_utc_date_of_timestamp(strained):
    lines_df = strained.createDataFrame(
        [('{"FlightDate": "2024-03-04T16:00:00.000-08:00"}',)], "raw_line string"
    )
    assert parse_history_records(lines_df).first()["flight_date"] == dt.date(2024, 3, 5)


def test_csv_parsing_matches_python(spark):
    lines = [
        "A,B,1",
        '"A","B","2"',
        '"A, old",B,3',
        " A,B ,4",
        "A,B, 5 ",
        '"A ""x""",B,6',
    ]
    lines += ["a\\,b,7", "#A,B,8", "é,B,9"]
    lines += [
        "A,B",
        "A,B,1,",
        "A,B,1,mi",
        ",B,1",
        '"",B,1',
        "A,B,",
        'A,B,"1,204"',
        "A;B;1",
        " ",
        '"A,B,1',
        " ,B,1",
    ]

    def parse_with_python(line):
        fields = next(csv.reader([line]))
        if len(fields) == 3 and all(fields) and fields[2].strip().isdigit():
            yield line, fields[0], fields[1], float(fields[2])

    lines_df = spark.createDataFrame(
        [(line,) for line in [*lines, "", "Origin,Dest,Distance"]], "raw_line string"
    )
    decoded_df = decode_distances(lines_df)
    assert decoded_df.count() == len(lines)
    assert_rows_equal(
        decoded_df.filter("valid").drop("valid"),
        [row for line in lines for row in parse_with_python(line)],
    )


def test_pathological_inputs_are_rejected_without_failing_the_job(spark):
    pathological_inputs = [
        "A," * 50_000,
        '{"D":' * 5000,
        '{"S": "' + "\\" * 100_001,
        "1" * 100_000 + "x",
        "\x00\ufeff",
    ]
    lines_df = spark.createDataFrame(
        [(text,) for text in pathological_inputs], "raw_line string"
    )
    assert [row["valid"] for row in decode_distances(lines_df).collect()] == [
        False
    ] * len(pathological_inputs)
    assert decode_json(lines_df, "raw_line", FIELDS).filter("well_formed").isEmpty()
    for parser in (typed_number, typed_date, iso_instant):
        assert_parses(spark, parser, dict.fromkeys(pathological_inputs))
