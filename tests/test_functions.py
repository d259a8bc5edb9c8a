import csv
import decimal
import io
import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit, transform

from tests import brute_force
from tests.support import to_tuples
from tillstone.functions import calendar, csv_text, parsing, probability
from tillstone.sources.tables import create_literal_df


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = create_literal_df(spark, enumerate(values), f"place int, value {data_type}")
    results = to_tuples(df.select("place", column_fn(col("value")).alias("result")))
    return [result for _, result in sorted(results)]


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, apply_to_values(spark, column_fn, expected, data_type)))
        == expected
    )


def test_calendar_columns_map_step_to_day_week_and_hour(spark):
    def get_calendar_parts(step):
        return array(*calendar.calendar_columns(step).values())

    expected = {
        1: [1, 1, 0],
        24: [1, 1, 23],
        25: [2, 1, 0],
        168: [7, 1, 23],
        169: [8, 2, 0],
    }
    assert_maps(spark, get_calendar_parts, expected, "bigint")


def test_step_month_supports_only_month_and_hour_units(spark):
    month_cases = {
        1: date(2019, 1, 1),
        13: date(2020, 1, 1),
        743: date(2080, 11, 1),
        None: None,
    }
    assert_maps(spark, calendar.step_month, month_cases, "bigint")
    hour_cases = {744: date(2019, 1, 1), 745: date(2019, 2, 1)}
    assert_maps(
        spark, lambda step: calendar.step_month(step, unit="hour"), hour_cases, "bigint"
    )
    with pytest.raises(ValueError, match="week"):
        calendar.step_month(col("step"), unit="week")


def test_numeric_parsing_is_strict(spark):
    invalid = dict.fromkeys(
        [" 1", "1 ", "1\n", "1d", "0x1", "NaN", "Infinity", ".", "", "١", None]
    )
    integers = {"+7": 7, "-007": -7, "1.0": None, "9" * 19: None}
    assert_maps(spark, parsing.parse_integer, integers | invalid)
    assert_maps(
        spark, parsing.parse_decimal, {"-4.25": -4.25, "3": 3.0, "1e2": None} | invalid
    )
    scientific = {"1.25E7": 1.25e7, "1e-2": 0.01, "1e": None}
    assert_maps(
        spark,
        lambda text: parsing.parse_decimal(text, exponent=True),
        scientific | invalid,
    )


def test_parse_date_accepts_only_valid_iso_and_us_dates(spark):
    valid = dict.fromkeys(["2019-03-07", "3/7/2019", "03/07/2019"], date(2019, 3, 7))
    invalid = [
        "02/30/2019",
        "2019-13-01",
        "2019-3-7",
        "3/7/19",
        "2019-03-07 ",
        "0000-01-01",
        "2019",
    ]
    assert_maps(spark, parsing.parse_date, valid | dict.fromkeys(invalid))


def test_parse_identifier_handles_spreadsheet_formatting(spark):
    valid = dict.fromkeys(["12", " 12 ", "0012", "12.0"], 12) | {"9" * 18: 10**18 - 1}
    invalid = dict.fromkeys(["12.5", "12.00", "-12", "\t12", "x", "", "9" * 19])
    assert_maps(spark, parsing.parse_identifier, valid | invalid)


def test_contains_any_is_case_insensitive_for_ascii_only(spark):
    expected = {
        "My CHECKING a.b": True,
        "chec\N{KELVIN SIGN}ing a.b": False,
        "checking axb": False,
    }
    assert_maps(
        spark, lambda text: parsing.contains_any(text, ["checking a.b"]), expected
    )


def test_headers_are_normalized(spark):
    expected = {
        "oldbalanceOrg": "oldbalance_org",
        "isUSD": "is_usd",
        "a1B": "a1b",
        "a_b": "a_b",
    }
    assert_maps(spark, parsing.snake_case, expected)
    assert_maps(
        spark, parsing.normalize_header, {"\t Date  Received ": "date__received"}
    )


def test_csv_parsing_matches_standard_library(spark):
    # Random synthetic text with many unbalanced quotes.
    rng = random.Random(1)
    fragments = ["a", "é", " ", "\\", ",", ",", "\n", "\r\n", '"x"', '"y,\n""z"', 'b"c']
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    texts = [text for text in texts if '"x""' not in text and 'z""' not in text]

    def parse_csv(text):
        return transform(
            csv_text.split_records(text, multiline=True), csv_text.split_fields
        )

    expected = [
        [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        for text in texts
    ]
    assert apply_to_values(spark, parse_csv, texts) == expected


def test_long_quoted_field_is_not_truncated(spark):
    value = 'word "quoted",\n' * 100_000

    def get_second_field(text):
        return csv_text.split_fields(csv_text.split_records(text, multiline=True)[0])[1]

    assert apply_to_values(
        spark, get_second_field, ['1,"' + value.replace('"', '""') + '"\n']
    ) == [value]


def test_normal_cdf_matches_reference(spark):
    points = [i / 20 for i in range(-200, 201)] + [-1e6, 1e6]
    expected = [math.erfc(-z / math.sqrt(2)) / 2 for z in points]
    actual = apply_to_values(spark, probability.normal_cdf, points, "double")
    assert actual == pytest.approx(expected, rel=0, abs=1e-14)


def test_correlation_p_values(spark):
    cases = [
        (0.8, 5),
        (-0.3, 3),
        (0.01, 4),
        (0.05, 2000),
        (0.6, 400),
        (1.0, 9),
        (0.0, 9),
    ]
    df = create_literal_df(
        spark, [*cases, (1e-6, 10**12), (None, 5)], "r double, n bigint"
    )
    p_values_df = df.select(
        probability.correlation_p_value(col("r"), col("n")).alias("p")
    )
    expected = [brute_force.t_test(*case) for case in cases] + [math.erfc(0.5**0.5)]
    *actual, null_input_result = [p for (p,) in to_tuples(p_values_df)]
    assert actual == pytest.approx(expected, rel=1e-9, abs=0)
    assert null_input_result is None


def test_p_values_match_t_distribution_for_large_samples(spark):
    # This far into the tail, the error of a normal approximation exceeds the test tolerance.
    r, n = 0.036, 1_000_002
    with decimal.localcontext(prec=400):
        x, term, total = 1 - decimal.Decimal(r) ** 2, decimal.Decimal(1), 0
        for k in range((n - 2) // 2):
            total, term = total + term, term * x * (2 * k + 1) / (2 * k + 2)
        expected = float(1 - decimal.Decimal(r) * total)
    (p,) = (
        spark.range(1).select(probability.correlation_p_value(lit(r), lit(n))).first()
    )
    assert p == pytest.approx(expected, rel=1e-12, abs=0)
