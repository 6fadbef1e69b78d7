from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.functions import dates, numbers, text
from tests.support import make_df


def evaluate(spark, function, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


PARSER_CASES = {
    dates.parse_month_first: {
        "1/2/03": date(2003, 1, 2),
        "12/31/68": date(2068, 12, 31),
        "01/01/69": date(1969, 1, 1),
        "2/29/00": date(2000, 2, 29),
        "2/29/01": None,
        "1/2/2003": None,
        "1/2/03\n": None,
        "0000-00-00": None,
    },
    dates.parse_day_first: {
        "311299": date(1999, 12, 31),
        "010100": date(2000, 1, 1),
        "000000": None,
        "0306": None,
        "0306245": None,
    },
    dates.parse_iso_date: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "0000-01-01": None,
        "9999-99-99": None,
    },
    dates.parse_clock_time: {
        "0:00": "00:00:00",
        "23:59": "23:59:00",
        "24:00": None,
        "7:5": None,
    },
    numbers.parse_integer: {
        "-12": -12,
        "007": 7,
        " 4": None,
        "4.0": None,
        "1234567890": None,
    },
    numbers.parse_amount: {
        "-1.5": Decimal("-1.5"),
        "1.23456": None,
        ".5": None,
        "1e3": None,
    },
}


@pytest.mark.parametrize("parse", PARSER_CASES, ids=lambda parse: parse.__name__)
def test_parsers_are_strict(spark, parse):
    cases = {**PARSER_CASES[parse], "": None, None: None}
    assert evaluate(spark, parse, "string", cases) == list(cases.values())


def test_date_parsing_ignores_session_time_zone(spark, configure):
    # Samoa skipped 2011-12-30, so that date does not exist in this time zone.
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    assert evaluate(spark, dates.parse_month_first, "string", ["12/30/11"]) == [
        date(2011, 12, 30)
    ]


def test_century_correction_clamps_invalid_leap_day_to_feb_28(spark):
    def correct_century(birth_date):
        return dates.correct_century_if_after(birth_date, F.lit(date(1999, 1, 1)))

    birth_dates = [date(2000, 2, 29), date(2064, 2, 29), date(1999, 1, 1), None]
    expected = [date(1900, 2, 28), date(1964, 2, 29), date(1999, 1, 1), None]
    assert evaluate(spark, correct_century, "date", birth_dates) == expected


def test_has_prefix_matches_literally_and_ignores_only_ascii_case(spark):
    names = ["k.1", "K.", "\N{KELVIN SIGN}.", "kx", " k."]
    actual = evaluate(spark, lambda name: text.has_prefix(name, "k."), "string", names)
    assert actual == [True, True, False, False, False]


def test_format_currency_uses_leading_sign_and_two_decimals(spark):
    amounts = [Decimal("1234.5"), Decimal("-1234567.005"), Decimal("-0.001"), None]
    formatted = evaluate(spark, numbers.format_currency, "decimal(19,4)", amounts)
    assert formatted == ["$1,234.50", "-$1,234,567.01", "$0.00", None]


def test_floor_to_multiple_rounds_toward_negative_infinity(spark):
    values = [3.9, 4.0, -0.1, -2.0]
    floored = evaluate(
        spark, lambda value: numbers.floor_to_multiple(value, 2), "double", values
    )
    assert floored == [2, 4, -2, -2]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(0, 10**12)), max_size=30
    )
)
@example([(1, 200), (-1, 200), (4_999_999_999, 10**12), (5, 0)])
def test_ratio_matches_exact_quotient_rounded_half_up(spark, pairs):
    df = make_df(
        spark, "top decimal(38,4), bottom bigint", [(Decimal(a), b) for a, b in pairs]
    )
    ratios = df.select(numbers.ratio(F.col("top"), F.col("bottom"), 2)).collect()
    cent = Decimal("0.01")
    expected = [
        (Decimal(a) / b).quantize(cent, ROUND_HALF_UP) if b else None for a, b in pairs
    ]
    assert [row[0] for row in ratios] == expected
