"""Test column expressions against plain Python equivalents. Malformed payloads are synthetic."""

import json
import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from duebook.functions.dates import month_ends
from duebook.functions.numbers import apply_rate, percent, rounded_ratio
from duebook.functions.payloads import with_payload_fields
from duebook.functions.text import ascii_lower, try_parse
from duebook.operators.bounded import create_small_dataframe
from duebook.schema import AMOUNT, DATE, BOOLEAN, INT
from tests.support import format_rows


def _round_half_away(value: Fraction, places: int) -> Fraction:
    magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(magnitude if value >= 0 else -magnitude, 10**places)


@pytest.mark.parametrize("places", [0, 1, 2])
def test_rounded_ratio_is_exact_without_double_rounding(spark, places):
    rng = random.Random(places)
    cents = [(rng.randint(-999, 999), rng.randint(1, 400)) for _ in range(500)]
    large_divisor = 2 * 10 ** (20 + places)
    cents += [
        (10**20 + offset, sign * large_divisor)
        for offset in (-1, 0, 1)
        for sign in (1, -1)
    ]
    cents += [(10**24 + 1, 1)]
    pairs = [[Decimal(value).scaleb(-2) for value in pair] for pair in cents]
    df = create_small_dataframe(spark, pairs, "a decimal(30,2), b decimal(30,2)")
    for a, b, ratio in df.withColumn(
        "ratio", rounded_ratio("a", "b", places)
    ).collect():
        assert Fraction(ratio) == _round_half_away(Fraction(a) / Fraction(b), places), (
            a,
            b,
        )


def test_percent_is_null_when_undefined_and_never_negative_zero(spark):
    df = create_small_dataframe(
        spark, [(1, 0), (None, 1), (1, None), (-1, 10**6)], "a long, b long"
    )
    assert format_rows(df.select(percent("a", "b"))) == ["-", "-", "-", "0.0"]


def test_half_cents_round_away_from_zero(spark):
    df = create_small_dataframe(
        spark, [(Decimal("7.25"),), (Decimal("-7.25"),)], "a decimal(15,2)"
    )
    assert format_rows(df.select(apply_rate("a", Decimal("0.02")))) == ["0.15", "-0.15"]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            DATE,
            {
                "2024-02-29": date(2024, 2, 29),
                "0001-01-01": date.min,
                "9999-12-31": date.max,
            },
            [
                "2023-02-29",
                "2024-7-5",
                "2024-07",
                "0000-01-01",
                "2024-01-01\n",
                "2024-01-01T",
                "",
            ],
        ),
        (
            INT,
            {"-007": -7, "-2147483648": -(2**31), "0" * 40 + "1": 1, "-0": 0},
            ["2147483648", "+1", "7.0", " 7", "7\n", "1e1", "٣", "-", ""],
        ),
        (
            BOOLEAN,
            {"true": True, "1": True, "false": False, "0": False},
            ["TRUE", "t", "yes", "01", " 1", ""],
        ),
        (
            AMOUNT,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "1.004" + "9" * 60: Decimal("1.00"),
                "0" * 60 + "5": Decimal(5),
                "0." + "0" * 60 + "1": Decimal(0),
                "9999999999999.994": Decimal("9999999999999.99"),
            },
            [
                "9999999999999.995",
                "9" * 60,
                "1e3",
                "1.",
                ".5",
                "1,000",
                "NaN",
                "+1",
                "",
            ],
        ),
    ],
    ids=["date", "int", "flag", "amount"],
)
def test_try_parse_is_strict(spark, data_type, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, None])
    df = create_small_dataframe(spark, [(text,) for text in expected], "text string")
    assert (
        dict(df.select("text", try_parse(col("text"), data_type)).collect()) == expected
    )


def test_ascii_lower_preserves_non_ascii_characters(spark):
    df = create_small_dataframe(spark, [("Networ\N{KELVIN SIGN} É",)], "text string")
    assert format_rows(df.select(ascii_lower("text"))) == ["networ\N{KELVIN SIGN} É"]


def _extract_payload_fields(spark, payloads):
    df = create_small_dataframe(
        spark, [(payload,) for payload in payloads], "payload string"
    )
    return dict(with_payload_fields(df).collect())


def test_payload_values_preserve_original_formatting(spark):
    expected = {
        ' {"a": "x\\n\\u00e9", "b": null, "A": ""}\n': {
            "a": "x\né",
            "b": None,
            "A": "",
        },
        '{"a":30,"b":"30","c":true}': {"a": "30", "b": "30", "c": "true"},
        '{"a": 1.50, "b": null}': {"a": "1.50", "b": None},
        '{"a": -0, "b": 1e3}': {"a": "-0", "b": "1e3"},
        '{"a": 1e999}': {"a": "1e999"},
        '{"n": {"a": [1, "]}\\""]}, "a": "1.50"}': {
            "n": '{"a": [1, "]}\\""]}',
            "a": "1.50",
        },
        '{"n": "see \\"a\\": 9.0", "b": 2.0}': {"n": 'see "a": 9.0', "b": "2.0"},
        '{"n": "'
        + '\\"x' * 50_000
        + '", "a": 0.10}': {"n": '"x' * 50_000, "a": "0.10"},
        "{}": {},
    }
    nested = '{"é": [' * 100 + "1.0" + "]}" * 100
    expected[f'{{"n": {nested}, "a": 3e9 , "b":\n1.50}}'] = {
        "n": nested,
        "a": "3e9",
        "b": "1.50",
    }
    assert _extract_payload_fields(spark, expected) == expected


def test_payload_must_be_exactly_one_json_object(spark):
    valid_json = '{"a": [1, {"b": -2.5e3}], "c": "x\\"y", "d": null}'
    rng = random.Random(0)
    payloads = {valid_json[:length] for length in range(len(valid_json) + 1)}
    for _ in range(600):
        pos = rng.randrange(len(valid_json) + 1)
        num_replaced = rng.randrange(2)
        payloads.add(
            valid_json[:pos]
            + rng.choice("{}[],:\"\\ 0\t'x")
            + valid_json[pos + num_replaced :]
        )
    payloads |= {
        "null",
        "[]",
        "[{}]",
        "7",
        "{},{}",
        "{}]",
        '{},{"seal":"1"}]',
        '{"a":1,}',
    }

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    parsed = _extract_payload_fields(spark, [*payloads, '{"a": NaN}', None])
    assert {text for text in parsed if parsed[text] is not None} == set(
        filter(is_json_object, payloads)
    )


def test_month_ends_handles_leap_years():
    dates = month_ends(date(2024, 1, 31), date(2024, 3, 30))
    assert dates == [date(2024, 1, 31), date(2024, 2, 29)]
