"""Tests for column expressions: smile counts, timestamps, hashtags and JSON values."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import array, col, split

from grinboard.functions import time as times
from grinboard.functions.hashtags import (
    distinct_hashtags,
    normalize_hashtags,
    extract_hashtags,
)
from grinboard.functions.smiles import (
    contains_any,
    count_markers,
    emoji_count,
    emoticon_count,
)
from grinboard.functions.text import remove_matching_tokens, words
from grinboard.sources.feed import decode_feed
from tests.support import (
    timestamp_at,
    make_feed_line,
    make_dataframe,
    collect_dicts,
    make_status,
    table,
)


@pytest.fixture
def evaluate(spark):
    """Return a helper that maps each value of the ``text`` column to an expression's result."""

    def evaluate(expression, values, value_type="string"):
        df = make_dataframe(spark, f"text {value_type}", [(value,) for value in values])
        results = collect_dicts(df.select("text", expression.alias("result")))
        return {row["text"]: row["result"] for row in results}

    return evaluate


def test_emoticon_count_uses_literal_non_overlapping_matches(evaluate):
    expected = {
        "": 0,
        ":)": 1,
        ":):)": 2,
        "a:)b:)": 2,
        ":)))": 1,
        ":-) : )": 0,
        None: 0,
    }
    assert evaluate(emoticon_count(), expected) == expected


def test_emoticon_count_does_not_truncate_long_text(evaluate):
    text = "x" * 100_000 + ":)" * 700
    assert evaluate(emoticon_count(), [text]) == {text: 700}


def test_emoji_count_matches_only_the_seven_supported_emoji(evaluate):
    expected = {"😀😅😆😇😎🙂🛁": 7, "☺️😊😁:)": 0, "😇x😇": 2, "🙂‍↔️": 1, None: 0}
    assert evaluate(emoji_count(), expected) == expected


def test_markers_are_matched_literally(evaluate):
    assert evaluate(count_markers([".*", "["]), ["abc", "a.*[b["]) == {
        "abc": 0,
        "a.*[b[": 3,
    }
    assert evaluate(contains_any(["%", "_"]), ["abc", "5%"]) == {
        "abc": False,
        "5%": True,
    }


@pytest.mark.parametrize("markers", [[], [""], ":)"])
def test_rejects_invalid_markers(markers):
    with pytest.raises(ValueError, match="non-empty strings"):
        count_markers(markers)


def test_parse_utc_time_is_strict_and_does_not_roll_over(evaluate):
    expected = {
        "2024-03-31T10:00:00Z": timestamp_at(0),
        "2024-03-31T10:00:00.123Z": timestamp_at(0.123),
        "2024-03-31T10:00:00.000001Z": timestamp_at(0.000001),
        "2024-03-31T10:00:00.12Z": None,
        "2024-03-31T10:00:00+00:00": None,
        "2024-03-31T10:00:00Z\n": None,
        "2024-02-30T10:00:00Z": None,
        "2024-13-01T10:00:00Z": None,
        "2024-03-31T10:00:60Z": None,
        "junk": None,
        None: None,
    }
    assert evaluate(times.parse_utc_time(col("text")), expected) == expected


def test_parse_feed_time_applies_offset_and_ignores_weekday(evaluate):
    expected = {
        "Sun Mar 31 10:00:00 +0000 2024": timestamp_at(0),
        "Tue Mar 31 15:30:00 +0530 2024": timestamp_at(0),
        "Sun mar 31 10:00:00 +0000 2024": None,
        "Sun Apr 31 10:00:00 +0000 2024": None,
        "Sun Mar 31 24:00:00 +0000 2024": None,
        "Sun Mar 31 10:00:00 +1900 2024": None,
    }
    assert evaluate(times.parse_feed_time(col("text")), expected) == expected


def test_formats_timestamps_as_utc_during_session_time_zone_dst_gap(evaluate):
    timestamp = datetime(2024, 3, 10, 2, 30, 9, 999_999, timezone.utc)
    formatted = array(
        times.format_utc_time("text"),
        times.format_utc_hour("text"),
        times.format_iso_time("text"),
    )
    assert evaluate(formatted, [timestamp], "timestamp") == {
        timestamp: ["2024-03-10 02:30:09", "2024-03-10 02", "2024-03-10T02:30:09Z"]
    }


def test_time_bucket_includes_start_and_excludes_end(evaluate):
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)
    expected = {
        timestamp_at(-0.000001): timestamp_at(0),
        timestamp_at(0): timestamp_at(600),
        timestamp_at(599.9): timestamp_at(600),
        before_epoch: epoch,
    }
    assert (
        evaluate(times.time_bucket_end("text", 600), expected, "timestamp") == expected
    )


def test_local_day_handles_dst_transition(evaluate):
    expected = {
        timestamp_at(-11 * 3600 - 1): date(2024, 3, 30),
        timestamp_at(-11 * 3600): date(2024, 3, 31),
        timestamp_at(12 * 3600 - 1): date(2024, 3, 31),
        timestamp_at(12 * 3600): date(2024, 4, 1),
    }
    assert (
        evaluate(times.local_day("text", "Europe/Berlin"), expected, "timestamp")
        == expected
    )


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.timestamp_literal(datetime(2024, 3, 31))


def test_distinct_hashtags_drops_nulls_and_duplicates(spark):
    rows = [
        make_status(1, 0, "", ["a", None, "A", "a", ""]),
        make_status(2, 0, "", None),
    ]
    hashtags_df = table(spark, "statuses", rows).select(
        distinct_hashtags().alias("hashtags")
    )
    assert [row["hashtags"] for row in collect_dicts(hashtags_df)] == [
        ["a", "A", ""],
        [],
    ]


def test_extract_hashtags_requires_letter_and_leading_boundary(evaluate):
    expected = {
        "#sun, #sun! (#桜_2)": ["sun", "桜_2"],
        "#2024 a#b \U00020000#c ＃d": [],
        "#a#b ##c 😀#2_d": ["a", "c", "2_d"],
        None: [],
    }
    assert evaluate(extract_hashtags(), expected) == expected


def test_normalize_hashtags_unifies_variants_and_preserves_accents(evaluate):
    expected = {
        "Café café ＣＡＦÉ cafe": ["café", "café", "café", "cafe"],
        "ΟΔΟΣ": ["οδος"],
    }
    assert evaluate(normalize_hashtags(split("text", " ")), expected) == expected


def test_tokenizes_letter_sequences_in_any_script(evaluate):
    expected = {
        "Sun:)rain 4ever #tag ГРУСТЬ": ["sun", "rain", "ever", "грусть"],
        "": [],
    }
    assert evaluate(words(remove_matching_tokens("#")), expected) == expected


def test_decode_feed_classifies_lines_by_kind(spark):
    # All of these payloads, including the malformed ones, are synthetic.
    valid_payload = '{"id":1,"created_at":"Sun Mar 31 10:00:00 +0000 2024"}'
    expected = {
        valid_payload: "status",
        valid_payload[:-1]: "rejected",
        valid_payload + " and more": "rejected",
        valid_payload + "," + valid_payload: "rejected",
        valid_payload.replace(":1,", ':"1",'): "rejected",
        valid_payload.replace(":1,", ":1.0,"): "rejected",
        valid_payload.replace(":1,", f":{2**63},"): "rejected",
        '{"delete":{"status":{"id":1}}}': "delete",
        '{"limit":{"track":0}}': "limit",
        "[]": "rejected",
        " \r\n": "blank",
        None: "blank",
    }
    lines_df = table(
        spark, "feed_lines", [make_feed_line(0, 0, payload) for payload in expected]
    )
    assert {
        row["payload"]: row["kind"] for row in collect_dicts(decode_feed(lines_df))
    } == expected
