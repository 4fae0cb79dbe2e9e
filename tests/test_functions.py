import json
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array_size, col, explode, lit, timestamp_micros

from lapwing.functions.clock import (
    millis_between,
    format_year_month,
    utc_date,
    utc_month,
)
from lapwing.functions.durations import raw_to_millis, rounded_mean, seconds
from lapwing.functions.json import (
    parse_array_elements,
    is_array,
    parse_untyped_records,
    cast_field,
)
from tests.support.sessions import create_session_with_conf


def evaluate(spark, expression, schema: str, *rows: tuple) -> list:
    return (
        spark.createDataFrame(rows, schema).select(expression).toArrow()[0].to_pylist()
    )


def test_raw_durations_round_half_up_from_decimal_representation(spark):
    rng = random.Random(0)
    values = [32.0025, 0.0005, -0.0005, 0.0004, 9_999_999.999, 0.1 + 0.2]
    values += [
        round(rng.uniform(-200, 200), rng.choice([2, 3, 4, 9])) for _ in range(3000)
    ]
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        for value in values
    ]
    assert (
        evaluate(spark, seconds(raw_to_millis("raw")), "raw double", *zip(values))
        == expected
    )


def test_rounded_mean_rounds_once_half_away_from_zero(spark):
    cases = {
        (Decimal("48.245"), 2): Decimal("24.123"),
        (Decimal("-48.245"), 2): Decimal("-24.123"),
        # 0.00149999999 would become 0.002 if it were rounded to seven places first.
        (Decimal("149999.999"), 100_000_000): Decimal("0.001"),
        (None, 0): None,
    }
    means = evaluate(
        spark, rounded_mean("total", "n"), "total decimal(30,3), n bigint", *cases
    )
    assert means == list(cases.values())


def test_millis_between_floors_instead_of_truncating(spark):
    gap = millis_between(timestamp_micros(lit(0)), timestamp_micros("micros"))
    assert evaluate(spark, gap, "micros bigint", (1999,), (-1,), (-1000,)) == [
        1,
        -1,
        -1,
    ]


def test_utc_date_and_month_ignore_session_time_zone(spark):
    session = create_session_with_conf(
        spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}
    )
    row = (datetime(2024, 12, 31, 23, 59, 59, tzinfo=UTC),)
    assert evaluate(session, utc_date("t"), "t timestamp", row) == [date(2024, 12, 31)]
    assert evaluate(session, format_year_month(utc_month("t")), "t timestamp", row) == [
        "2024-12"
    ]


def test_parsing_requires_a_single_complete_json_array(spark):
    # Synthetic response bodies, most of them intentionally malformed.
    sizes = {"[]": 0, ' [\n {"a": 1} ,\t{}\n]\n': 2, "[1, null]": 2}
    invalid = [
        None,
        "",
        "null",
        "<html>",
        '{"a": 1}',
        '[{"a": 1}',
        '[{"a": 1},]',
        "[{'a': 1}]",
    ]
    invalid += ['[{"a": NaN}]', "[{}] and more", "[{}][{}]", "[{}],[{}]", "[{}]]"]
    sizes |= dict.fromkeys(invalid)
    size = array_size(parse_array_elements(col("body")))
    assert evaluate(spark, size, "body string", *zip(sizes)) == list(sizes.values())
    size = array_size(parse_untyped_records(col("body"), {"a": "int"}))
    assert evaluate(spark, size, "body string", *zip(sizes)) == list(sizes.values())
    is_valid = evaluate(spark, is_array(col("body")), "body string", *zip(sizes))
    assert is_valid == [size is not None for size in sizes.values()]


def test_fuzzed_body_parses_if_and_only_if_valid_json(spark):
    # Apply thousands of random mutations to one synthetic response body.
    rng = random.Random(0)
    valid = r'[{"a": [1, {"x": "y"}], "b": "\u00e9"}, {"b": {"x": 2.5}}, {}]'
    sizes = {}
    for _ in range(4000):
        index = rng.randrange(len(valid))
        body = (
            valid[:index]
            + rng.choice('[]{},:"\\\n x1')
            + valid[index + rng.randrange(3) :]
        )
        try:
            sizes[body] = len(json.loads(body))
        except ValueError:
            sizes[body] = None
    size = array_size(parse_untyped_records(col("body"), {"a": "int", "b": "string"}))
    assert dict(zip(sizes, evaluate(spark, size, "body string", *zip(sizes)))) == sizes


def test_non_object_elements_parse_as_records_with_null_fields(spark):
    body = r'[{"a": 1}, "{\"a\": 2}", [{"a": 3}], 4, "", null, {"a": 5}]'
    values = parse_untyped_records(col("body"), {"a": "int"})["a"]
    assert evaluate(spark, values, "body string", (body,)) == [["1", *[None] * 5, "5"]]


@pytest.mark.parametrize(
    "data_type, readings",
    [
        (
            "int",
            {"7": 7, "7.0": 7, '"7"': 7, "7.5": None, "3000000000": None, "true": None},
        ),
        ("bigint", {"5000000000": 5_000_000_000, '"n/a"': None, "[1]": None}),
        (
            "double",
            {"90.1234": 90.1234, "9e1": 90.0, '"NaN"': None, "1e999": None, "{}": None},
        ),
        ("double", {'"12f"': None, '"90d"': None, '"0x1p3"': None, '"12.5"': 12.5}),
        (
            "boolean",
            {"true": True, "false": False, '"n/a"': None, '"y"': None, "1": None},
        ),
        ("string", {r'" Åsa\n"': " Åsa\n", '"a<b"': "a<b", '""': "", '{"a": 1}': None}),
        (
            "timestamp",
            {
                '"2024-05-26T15:00:00.25+02:00"': datetime(
                    2024, 5, 26, 13, 0, 0, 250_000, UTC
                ),
                '"2024-05-26T13:00:00Z"': datetime(2024, 5, 26, 13, tzinfo=UTC),
                '"2024-05-26T13:00:00"': datetime(2024, 5, 26, 13, tzinfo=UTC),
                '"2024-13-26T13:00:00Z"': None,
                '"13:00:00"': None,
                "2024": None,
            },
        ),
    ],
)
def test_cast_field_returns_null_for_invalid_values(spark, data_type, readings):
    session = create_session_with_conf(
        spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}
    )
    readings = {**readings, "null": None}
    bodies = session.createDataFrame(
        [(f'[{{"a": {text}}}]',) for text in readings], "body string"
    )
    parsed = parse_untyped_records(col("body"), {"a": data_type})
    records = bodies.select(explode(parsed).alias("record"))
    values = records.select(cast_field("record.a", data_type)).toArrow()[0].to_pylist()
    assert values == list(readings.values())
