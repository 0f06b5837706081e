from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tallylake.functions import money, text, times
from tallylake.functions.times import utc
from tests.support import make_df, collect_sorted_rows

NOON = utc(2025, 6, 29, 12)
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def assert_maps(spark):
    def check(transform, cases: dict, input_type: str = "string") -> None:
        df = make_df(
            spark, {"value": input_type}, [(value,) for value in (None, *cases)]
        )
        assert dict(
            collect_sorted_rows(df.select("value", transform(F.col("value"))))
        ) == {None: None, **cases}

    return check


def test_parse_date_requires_valid_date_in_exact_format(assert_maps):
    invalid_inputs = [
        "2024-02-30",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05 10:00",
        "0000-01-01",
        "2024",
        "",
    ]
    assert_maps(
        times.parse_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)},
    )


def test_parse_minute_returns_naive_timestamp(assert_maps):
    invalid_inputs = [
        "2025-06-29T24:00",
        "2025-06-31T00:00",
        "2025-06-29T00:15:00",
        "2025-06-29 00:15",
    ]
    assert_maps(
        times.parse_minute,
        {
            "2025-06-29T00:15": datetime(2025, 6, 29, 0, 15),
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_parse_iso_timestamp_defaults_to_utc_without_offset(assert_maps):
    time_suffixes = [
        "T12:00:00",
        " 12:00:00",
        "T12:00:00Z",
        "T15:00:00+03:00",
        "T10:30:00-0130",
        "T14:00:00+02",
    ]
    time_suffixes += ["T12:00", "T12:00Z", "T15:00+03:00"]
    invalid_inputs = [
        "not set",
        "12:30",
        "2025",
        "now",
        "2025-06-29T25:00:00",
        "2025-06-29T12:00:00+99:00",
    ]
    cases = {f"2025-06-29{suffix}": NOON for suffix in time_suffixes} | dict.fromkeys(
        invalid_inputs
    )
    cases |= {
        "2025-06-29": utc(2025, 6, 29),
        "2025-06-29T11:59:59.9999999": NOON - MICROSECOND,
    }
    cases |= dict.fromkeys(
        ["20250629T120000Z", "20250629T120000", "20250629T133000+0130"], NOON
    )
    cases |= {
        "2025-06-29T12:00:00,5": NOON + timedelta(seconds=0.5),
        "20250631T120000Z": None,
    }
    assert_maps(times.parse_iso_timestamp, cases)


def test_parse_rfc3339_requires_time_zone(assert_maps):
    cases = {"2025-06-29T17:30:00+05:30": NOON, "2025-06-29t12:00:00z": NOON}
    assert_maps(
        times.parse_rfc3339,
        cases | dict.fromkeys(["2025-06-29T12:00:00", "2025-06-29", "last week"]),
    )


def test_format_event_time_truncates_fractional_seconds(assert_maps):
    cases = {
        NOON - MICROSECOND: "2025-06-29 11:59:59",
        utc(1970, 1, 1) - MICROSECOND: "1969-12-31 23:59:59",
    }
    assert_maps(times.format_event_time, cases, "timestamp")


def test_dates_and_months_roll_over_at_utc_midnight(assert_maps):
    midnight = utc(2025, 7, 1)
    cases = {midnight: date(2025, 7, 1), midnight - MICROSECOND: date(2025, 6, 30)}
    cases[utc(1969, 12, 31, 1)] = date(1969, 12, 31)
    assert_maps(times.utc_date, cases, "timestamp")
    assert_maps(
        times.month_label,
        {date(2025, 6, 30): "2025-06", date(987, 1, 1): "0987-01"},
        "date",
    )


def test_seconds_between_floors_result(assert_maps):
    cases = {NOON + timedelta(seconds=1.9): 1, NOON: 0, NOON - MICROSECOND: -1}
    assert_maps(lambda end: times.seconds_between(F.lit(NOON), end), cases, "timestamp")


def test_to_money_rounds_decimal_representation_half_up(assert_maps):
    cases = {
        1.005: Decimal("1.01"),
        -1.005: Decimal("-1.01"),
        2.675: Decimal("2.68"),
        1e17: None,
        float("inf"): None,
    }
    assert_maps(money.to_money, cases, "double")


def test_average_amount_is_exact_for_large_counts(spark):
    rng = random.Random(1)
    just_under_half_a_cent = (Decimal("49999.99"), 10_000_000)
    cases = [
        just_under_half_a_cent,
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
        (Decimal("9" * 22), 7),
    ]
    cases += [
        (Decimal(rng.randint(-(10**12), 10**12)) / 100, rng.randint(1, 10**7))
        for _ in range(300)
    ]
    df = make_df(
        spark, "total decimal(38,2), n bigint", [*cases, (Decimal(1), 0), (None, 3)]
    )
    averages = collect_sorted_rows(
        df.withColumn("mean", money.average_amount(F.col("total"), F.col("n")))
    )
    expected = {
        (total, n): (total / n).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for total, n in cases
    }
    assert {(total, n): mean for total, n, mean in averages} == expected | {
        (1, 0): None,
        (None, 3): None,
    }


def test_parse_number_accepts_only_decimal_and_scientific_notation(assert_maps):
    invalid_inputs = [
        "N/A",
        "1,299.00",
        "$15",
        " 1",
        "1d",
        "NaN",
        "Infinity",
        "0x10",
        ".",
        "1e",
        "",
    ]
    assert_maps(
        text.parse_number,
        {
            "-4.18": -4.18,
            "+1.2e3": 1200.0,
            ".5": 0.5,
            "7": 7.0,
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_normalizes_email_and_phone_keys(assert_maps):
    # These email addresses and phone numbers are synthetic.
    emails = {
        " ÅSA@Example.COM ": "åsa@example.com",
        "\ta@example.com": "\ta@example.com",
        "  ": None,
    }
    assert_maps(text.email_key, emails)
    assert_maps(
        text.phone_key,
        {"+1 (555) 010-0199": "15550100199", "555-010": None, "n/a": None},
    )


def test_csv_field_count_ignores_quoted_commas(assert_maps):
    long_field = '"' + 'a,""' * 20_000 + '",b'
    assert_maps(
        text.csv_field_count,
        {"a": 1, ",,": 3, '"a,b","c"",d",e': 3, '27" wide,x"y': 2, long_field: 2},
    )


def test_invalid_bytes_decode_to_the_replacement_character(assert_maps):
    assert_maps(
        text.decode_utf8,
        {b"": "", "цех".encode(): "цех", b"a\xffb": "a\ufffdb"},
        "binary",
    )
