from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tests.build import NOW, make_quake, rows, table
from tremorgrid.functions import json_values
from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE, ScoreRule
from tremorgrid.functions.times import timestamp_lit, format_iso_utc, utc_date


def evaluate_column(spark, data_type, values, column):
    """Evaluate `column` with each input in a column named `value`; return results in input order."""
    records = ({"no": i, "value": value} for i, value in enumerate(values))
    df = table(spark, f"no int, value {data_type}", records).select("no", column)
    return [result for _, result in rows(df)]


def test_score_maps_counts_to_bands(spark):
    scores = {
        0: 0,
        1: 20,
        2: 20,
        3: 40,
        5: 40,
        6: 60,
        10: 60,
        11: 80,
        1000: 80,
        None: None,
    }
    assert evaluate_column(
        spark, "bigint", scores, DEFAULT_SCORE_RULE.score("value")
    ) == [*scores.values()]


def test_explanation_includes_count_and_rule(spark):
    assert evaluate_column(
        spark, "bigint", [0, 1, 1000], DEFAULT_SCORE_RULE.explanation("value")
    ) == [
        "No earthquakes (M>=2.5) detected in last 14 days",
        "1 earthquake (M>=2.5) detected in last 14 days",
        "1000 earthquakes (M>=2.5) detected in last 14 days",
    ]
    assert evaluate_column(
        spark, "bigint", [2], ScoreRule(7, 4.5).explanation("value")
    ) == ["2 earthquakes (M>=4.5) detected in last 7 days"]


def test_both_thresholds_are_inclusive_and_future_events_count(spark):
    cutoff = NOW - timedelta(days=14)
    events = [
        make_quake("at both bounds", time_utc=cutoff, mag=2.5),
        make_quake("future", time_utc=NOW + timedelta(days=6)),
        make_quake("too old", time_utc=cutoff - timedelta(microseconds=1)),
        make_quake("too small", mag=2.49),
        make_quake("unmeasured", mag=None),
    ]
    counted_df = table(spark, "quakes", events).where(
        DEFAULT_SCORE_RULE.is_counted(NOW)
    )
    assert rows(counted_df, "quake_id") == [("at both bounds",), ("future",)]


def test_lookback_is_336_hours_across_dst_transition():
    as_of = datetime(2024, 3, 15, tzinfo=ZoneInfo("America/Chicago"))
    assert as_of - DEFAULT_SCORE_RULE.cutoff(as_of) == timedelta(hours=336)
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_lit(datetime(2024, 3, 15))


def test_timestamps_are_formatted_in_utc(spark):
    iso_strings = {
        datetime(2024, 1, 8, 12, 34, 56, tzinfo=UTC): "2024-01-08T12:34:56Z",
        datetime(
            2024, 3, 10, 2, 30, 0, 120000, tzinfo=UTC
        ): "2024-03-10T02:30:00.120000Z",
        datetime(
            1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC
        ): "1969-12-31T23:59:59.999999Z",
    }
    assert evaluate_column(
        spark, "timestamp", iso_strings, format_iso_utc("value")
    ) == [*iso_strings.values()]
    dates = [date.fromisoformat(text[:10]) for text in iso_strings.values()]
    assert evaluate_column(spark, "timestamp", iso_strings, utc_date("value")) == dates


def test_parse_json_object_accepts_only_one_complete_object(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "[{}]",
        '"{}"',
        "{'a': 1}",
        "",
        None,
    ]
    documents = ['\n {"a": 1} ', '{"a": 0, "a": 1}', *malformed]
    parsed = evaluate_column(
        spark, "string", documents, F.to_json(json_values.parse_json_object("value"))
    )
    assert parsed == ['{"a":1}'] * 2 + [None] * len(malformed)


@pytest.mark.parametrize(
    ("read", "results"),
    [
        (
            json_values.json_number,
            {"2.5": 2.5, '"-2.5e1"': -25, "7": 7, "0.1": 0.1, '" 3"': 3},
        ),
        (
            json_values.json_number,
            dict.fromkeys(["true", '"NaN"', '"1d"', '""', "[1]", '"1e999"']),
        ),
        (
            json_values.json_whole_number,
            {"7": 7, "7.0": 7, "-7": -7, '"007"': 7, "1e3": 1000},
        ),
        (
            json_values.json_whole_number,
            dict.fromkeys(["7.5", '"7.0"', '"-7"', "true", "1e30"]),
        ),
        (
            json_values.json_string,
            {'" a\\u00f1"': " añ", '""': "", '"7"': "7", '"null"': "null"},
        ),
        (json_values.json_string, dict.fromkeys(["7", "true", "null", "[]", "{}"])),
    ],
)
def test_values_are_extracted_by_json_type(spark, read, results):
    assert evaluate_column(
        spark, "string", results, read("parse_json(value)", "$")
    ) == [*results.values()]


def test_json_type_returns_type_name(spark):
    types = {
        "null": "null",
        "false": "boolean",
        "1.5": "number",
        "7": "number",
        '"7"': "string",
    }
    types |= {"[]": "array", "{}": "object"}
    assert evaluate_column(
        spark, "string", types, json_values.json_type("parse_json(value)")
    ) == [*types.values()]
