"""Tests for sensor message parsing and batch analytics. The malformed payloads in this file are synthetic."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

from tallylake.sensors import analytics, crosscheck_sql, messages
from tallylake.sources.schemas import TABLES
from tests.support import (
    SENSOR_START,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    make_sensor_message,
)


def make_message_log(spark, rows):
    return make_df(spark, TABLES["sensor_messages"], rows)


def test_parsing_keeps_all_messages_and_validation_drops_invalid_readings(spark):
    payloads = [
        b'{"id": "18446744073709551615", "timestamp": "2025-06-29T03:00:00.9+03:00", '
        b'"value": {"sensor_id": "o\'dock", "temperature": 85, "humidity": 55.5, "pressure": 999}}',
        b'{"timestamp": "not set", "value": {"sensor_id": "s", "temperature": 20.5}}',
        b'{"id": "3", "value": {"sensor_id": "s", "temperature": "warm"}}',
        b'{"id": "4", "value": {"sensor_id": "s", "temperature": 20.5}',
        b"",
        None,
    ]
    log_df = make_message_log(
        spark,
        [(offset, 0, SENSOR_START, payload) for offset, payload in enumerate(payloads)],
    )
    row_with_id = (
        "18446744073709551615",
        "2025-06-29 00:00:00",
        "o'dock",
        85.0,
        None,
        999,
    )
    row_without_id = (None, None, "s", 20.5, None, None)
    parsed_df = messages.parse_sensor_messages(log_df).select(*messages.READING_COLUMNS)
    assert_same_rows(
        collect_sorted_rows(parsed_df),
        [
            row_with_id,
            row_without_id,
            ("3", None, "s", None, None, None),
            *[(None,) * 6] * 3,
        ],
    )
    valid_df = messages.validate_sensor_readings(log_df).select(
        *messages.READING_COLUMNS, "debug_info"
    )
    assert_same_rows(
        collect_sorted_rows(valid_df),
        [(*row_with_id, "valid_format"), (*row_without_id, "invalid_format")],
    )


def test_published_messages_decode_to_source_readings(spark, rough_data):
    published = collect_sorted_rows(messages.sensor_messages_publish(spark, rough_data))
    readings = run_sql(crosscheck_sql.VALID_MESSAGES, rough_data).select(
        list(messages.READING_COLUMNS)
    )
    assert_same_rows([row[:-1] for row in published], collect_sorted_rows(readings))
    for message_id, event_time, *field_values, payload in published:
        value = {
            name: field
            for name, field in zip(messages.VALUE_FIELDS, field_values)
            if field is not None
        }
        expected = {
            "id": message_id,
            "timestamp": event_time and event_time.replace(" ", "T"),
            "value": value,
        }
        assert json.loads(payload) == {
            name: field for name, field in expected.items() if field is not None
        }


def test_resampling_forward_fills_up_to_ten_minutes_and_ends_at_last_reading(spark):
    log_df = make_message_log(
        spark,
        [
            make_sensor_message(0, 0, 20),
            make_sensor_message(1, 59, 22),
            make_sensor_message(2, 900, 30),
        ],
    )
    resampled = collect_sorted_rows(
        analytics.resample_by_minute(messages.get_timestamped_readings(log_df))
    )
    minute_rows = [
        ((start - SENSOR_START) // timedelta(minutes=1), *rest)
        for _, start, *rest in resampled
    ]
    assert minute_rows == [
        (0, 2, 21.0, False),
        *[(minute, 0, 21.0, True) for minute in range(1, 11)],
        (15, 1, 30.0, False),
    ]


def test_zero_dispersion_yields_no_outliers_and_zero_duration_yields_no_drift(spark):
    log_df = make_message_log(
        spark,
        [make_sensor_message(offset, 0, 20 if offset else 31) for offset in range(40)],
    )
    assert (
        analytics.find_outlier_readings(
            messages.get_timestamped_readings(log_df)
        ).count()
        == 0
    )
    assert analytics.fit_drift(messages.get_timestamped_readings(log_df)).count() == 0


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, rough_data):
    temps_by_sensor_day = defaultdict(list)
    for row in run_sql(crosscheck_sql.TIMESTAMPED_READINGS, rough_data).to_pylist():
        temps_by_sensor_day[row["sensor_id"], row["event_at"].date()].append(
            row["temperature"]
        )
    quantile_rows = collect_sorted_rows(
        analytics.approx_sensor_quantiles(spark, rough_data)
    )
    assert {row[:2]: row[2] for row in quantile_rows} == {
        key: len(group) for key, group in temps_by_sensor_day.items()
    }
    for sensor_id, day, count, *estimates in quantile_rows:
        sorted_temps = sorted(temps_by_sensor_day[sensor_id, day])
        tolerance = 0.01 * count + 1
        for probability, estimate in zip(analytics.QUANTILES.values(), estimates):
            assert estimate in sorted_temps
            min_rank = bisect_left(sorted_temps, estimate) + 1
            max_rank = bisect_right(sorted_temps, estimate)
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance
