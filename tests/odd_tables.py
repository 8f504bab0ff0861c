"""Small, fully synthetic tables that cover the edge cases allowed in the input.

Timestamps fall on and near window, hour and day boundaries. Redeliveries conflict with the first
delivery, replies form cycles, and one status and one hashtag are hot keys. Null, empty and
duplicate values appear wherever they are allowed.
"""

import json
from pathlib import Path
from random import Random

from tests.support import (
    timestamp_at,
    make_deletion,
    make_feed_line,
    append_table_file,
    make_message,
    make_status,
    write_tables,
)

HOUR, DAY = 3600, 86400

# Offsets in seconds from 2024-03-31 10:00 UTC, covering the previous day, Berlin's DST transition,
# that morning, and the midnight cutoff for model training.
_PEAK_TIME_OFFSETS = (
    -DAY - HOUR,
    -10 * HOUR,
    -9 * HOUR,
    -HOUR,
    0,
    13 * HOUR,
    14 * HOUR,
)
_JITTER_SECONDS = (0, 0, 0, 0.000001, -0.000001, 0.0005, 1, 10, 150, 200, 333.25)
_DELAYS = (0, 0, 0, 0, 1, 10, 11, 600, 601, HOUR, HOUR + 1, 20 * HOUR, -2 * HOUR)
_REDELIVERY_DELAYS = (0.000001, 30, HOUR, HOUR + 0.000001, 2 * HOUR, DAY, 2 * DAY)

_HASHTAGS = (
    *(f"tag{i}" for i in range(18)),
    *("Café", "café", "café", "ＣＡＦÉ", "İ", "ΟΔΟΣ", "ß", "桜", "～", "\U00020000"),
    *(
        "",
        " padded ",
        "a, b",
        'say "hi"',
        "back\\slash",
        "two\nlines",
        "cr\r",
        ":)",
        "null",
        None,
    ),
)
_TEXT_FRAGMENTS = (
    *(
        ":)",
        ":)",
        ":):)",
        ":)))",
        ":-)",
        ": )",
        ":(",
        "#",
        "#1",
        "a#b",
        "##x",
        "@someone",
    ),
    *("😀", "😀😀", "🙂", "🛁", "😅😇😎😆", "☺️", "🙂‍↔️", "😢"),
    *(
        "sun",
        "rain",
        "Sun",
        "грусть",
        "a.*b",
        "100%",
        "\n",
        "\r\n",
        '"',
        "\\",
        "​",
        "\0",
    ),
)
_LANGUAGES = ("en",) * 10 + ("EN", "en-gb", "-x", "de", " de", "und", "", None)
_CAMPAIGN_TEXT = "join us :) #hot 😀"

_TIMESTAMP_VARIANTS = (
    *(
        "2024-03-31T09:30:00Z",
        "2024-03-31T09:29:59.999999Z",
        "2024-03-31T10:30:00.123Z",
    ),
    *("2024-03-31T10:30:00.12Z", "2024-03-31T10:30:00.1234567Z", "2024-03-31T10:30:00"),
    *(
        "2024-03-31T10:30:00+05:30",
        "2024-03-31T10:30:00-18:00",
        "2024-03-31T10:30:00+18:01",
    ),
    *("2024-03-31T10:30:00+05:60", " 2024-03-31T10:30:00Z ", "2024-03-31T10:30:00Z\n"),
    *("2024-02-30T10:30:00Z", "2024-03-31T24:00:00Z", "2024-03-31T10:30:60Z"),
    *("2024-03-10T02:30:00Z", "2024-03-10 02:30:00", "2024-13-01 00:00:00"),
    *("Fri Mar 31 07:05:09 +0000 2024", "Sun Mar 31 07:05:09 -0330 2024"),
    *("sun mar 31 07:05:09 +0000 2024", "Sun Feb 30 07:05:09 +0000 2024"),
    *("1969-12-31T23:59:59.500Z", "２０２４-03-31T10:30:00Z", "now", "", " ", None),
)

_FEED_CREATED_AT_JSON = '"created_at":"Sun Mar 31 10:00:00 +0000 2024"'
_EDGE_CASE_PAYLOADS = (
    *(None, "", " \t\r\n", " ", "[]", "null", "7", "Service Unavailable", "{}"),
    *('{"limit":{"track":"5"}}', '{"limit":{"track":5.5}}', '{"limit":{"track":-3}}'),
    *(
        '{"limit":5}',
        '{"delete":{"status":{"id":3}}}',
        '{"delete":{"status":{"id":"3"}}}',
    ),
    *('{"id":1}', '{"id":1,"limit":{"track":900}}', '{"id":1,"created_at":"soon"}'),
    *(
        f'{{"id":{raw_id},{_FEED_CREATED_AT_JSON}}}'
        for raw_id in ('"1"', 1.5, "1e3", 2**63 - 1, 2**63, -1)
    ),
    f'{{"id":1,{_FEED_CREATED_AT_JSON},"text":5,"lang":["en"],"entities":{{"hashtags":{{"text":"x"}}}}}}',
    f'{{"id":1,{_FEED_CREATED_AT_JSON},"text":":)","entities":{{"hashtags":[null,5,{{"text":5}},{{}}]}}}}',
    f'{{"id":1,{_FEED_CREATED_AT_JSON}}} and more',
    f'{{"id":1,{_FEED_CREATED_AT_JSON}}},{{"id":2}}',
    f'[{{"id":1,{_FEED_CREATED_AT_JSON}}}]',
    f' {{"id":1,{_FEED_CREATED_AT_JSON}}}\r\n',
    f"{{'id':1,{_FEED_CREATED_AT_JSON}}}",
)

_JOB_SETTING_KEYS = (
    "top_n",
    "trigger_seconds",
    "window_seconds",
    "slide_seconds",
    "watermark_seconds",
)
_JOBS = (
    ("hourly", None, None, "junk", None, None),
    ("hourly", "2", "3600", None, None, None),
    ("hourly", "003", "7", None, None, None),
    ("hourly", "0", "10", None, None, None),
    ("hourly", " 5", "10", None, None, None),
    ("hourly", "5", "100000", None, None, None),
    ("window", "2", None, None, None, None),
    ("window", "3", "150", "300", None, "0"),
    ("window", "50", "7", "1200", "600", "600"),
    ("window", None, "150", "250", None, None),
    ("window", None, None, "600", "0", None),
    ("window", None, None, None, None, "-1"),
    ("window", "٣", None, None, None, None),
    ("window", "5\n", None, None, None, None),
    ("daily", None, None, None, None, None),
)
_TERMS = (
    "#",
    "#",
    ":)",
    "#hot",
    "#tag1",
    "sun",
    "Sun",
    "😀",
    ".*",
    "%",
    "\\",
    " ",
    "",
    None,
)
_MARKERS = (
    *(
        ("emoticon", ":)", 1),
        ("emoticon", ":))", 2),
        ("emoticon", "))", 0),
        ("emoticon", "", 3),
    ),
    *(("net", ":)", 1), ("net", ":(", -1), ("net", "😀😀", 3), ("net", "☺️", 1)),
    *(("gloom", "😢", -2), ("gloom", ".*", -1), ("unused", "never written", 1)),
)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all tables, splitting the statuses across multiple files in random order."""
    rng = Random(seed)
    statuses = _generate_statuses(rng, count=600)
    sampled_statuses = rng.choices(statuses, k=150)
    write_tables(
        folder,
        statuses=statuses[:300],
        messages=_generate_messages(rng),
        feed_lines=_generate_feed_lines(rng),
        deletions=_generate_deletions(rng, sampled_statuses)
        + [make_deletion(-5, 0)] * 2,
        mood_ratings=_generate_ratings(
            rng, [row["status_id"] for row in sampled_statuses] + [-5]
        ),
        job_settings=[
            {
                "job_id": job_id,
                "job_kind": kind,
                **dict(zip(_JOB_SETTING_KEYS, options)),
            }
            for job_id, (kind, *options) in enumerate(_JOBS)
        ],
        track_terms=[
            {"job_id": job_id, "term": term}
            for job_id in range(len(_JOBS) + 1)
            for term in rng.choices(_TERMS, k=5)
        ],
        mood_markers=[
            dict(zip(("marker_set", "marker", "weight"), row)) for row in _MARKERS
        ],
    )
    append_table_file(folder, "statuses", statuses[300:])
    return str(folder)


def _random_time_offset(rng: Random) -> float:
    return (
        rng.choice(_PEAK_TIME_OFFSETS)
        + 600 * rng.randrange(7)
        + rng.choice(_JITTER_SECONDS)
    )


def _random_content(rng: Random) -> tuple[str | None, list | None]:
    if rng.random() < 0.08:
        return _CAMPAIGN_TEXT, ["hot", rng.choice(_HASHTAGS)]
    hashtags = rng.choices(_HASHTAGS, k=rng.choice((0, 1, 1, 2, 3, 6)))
    if rng.random() < 0.35:
        hashtags.append("hot")
    if rng.random() < 0.1:
        chain_index = rng.randrange(8)
        hashtags += [
            f"chain{chain_index}",
            f"chain{chain_index + 1}",
            f"twin{chain_index}",
            f"alias{chain_index}",
        ]
    if rng.random() < 0.006:
        hashtags += [f"wide{i}" for i in rng.sample(range(170), 140)]
    inline_hashtags = [f"#{hashtag}" for hashtag in hashtags if rng.random() < 0.9]
    text = " ".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(9)) + inline_hashtags)
    return rng.choice([text] * 20 + ["", None]), rng.choice([hashtags] * 20 + [None])


def _random_delivery(rng: Random, status_id: int, arrival_offset: float) -> dict:
    parent_ids = (None,) * 6 + (
        status_id - 1,
        status_id - 1,
        status_id + 1,
        status_id,
        7,
        -9,
    )
    row = make_status(
        status_id,
        arrival_offset,
        *_random_content(rng),
        created=int(arrival_offset) - rng.choice(_DELAYS),
        author_id=rng.choice((0, rng.randrange(60), rng.randrange(60))),
        author_followers=rng.choice((None, 0, 5, 2**31 - 1)),
        lang=rng.choice(_LANGUAGES),
        reply_to_id=rng.choice(parent_ids),
        repost_of_id=rng.choice(parent_ids + (None,) * 12),
    )
    if rng.random() < 0.04:
        row["entities"] = rng.choice((None, {"hashtags": [None]}))
    return row


def _generate_statuses(rng: Random, count: int) -> list[dict]:
    rows = [_random_delivery(rng, 7, _random_time_offset(rng)) for _ in range(80)]
    for status_id in range(8, count):
        arrival_offset = _random_time_offset(rng)
        rows.append(_random_delivery(rng, status_id, arrival_offset))
        while rng.random() < 0.2:
            arrival_offset += rng.choice(_REDELIVERY_DELAYS)
            conflicting_delivery = _random_delivery(rng, status_id, arrival_offset)
            rows.append(
                rng.choice(
                    (
                        conflicting_delivery,
                        {**rows[-1], "arrived_at": timestamp_at(arrival_offset)},
                    )
                )
            )
    # Rows with the same (status_id, arrived_at) must be exact duplicates.
    rows = list({(row["status_id"], row["arrived_at"]): row for row in rows}.values())
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _generate_messages(rng: Random) -> list[dict]:
    rows = [
        make_message(1, 0, "odd time :) 😀", ["when"], raw_timestamp)
        for raw_timestamp in _TIMESTAMP_VARIANTS
    ]
    for _ in range(400):
        created_at = f"{timestamp_at(_random_time_offset(rng)):%Y-%m-%dT%H:%M:%SZ}"
        rows.append(
            make_message(
                rng.randrange(9),
                _random_time_offset(rng),
                *_random_content(rng),
                created_at,
            )
        )
    return rows + rng.choices(rows, k=40)


def _generate_feed_lines(rng: Random) -> list[dict]:
    lines = [(_random_time_offset(rng), payload) for payload in _EDGE_CASE_PAYLOADS]
    for _ in range(60):
        lines.append(
            (
                _random_time_offset(rng),
                json.dumps({"limit": {"track": rng.randrange(99)}}),
            )
        )
    for status_id in range(300):
        received_offset, (text, hashtags) = _random_time_offset(rng), _random_content(
            rng
        )
        body = {
            "text": text,
            "id": status_id,
            "created_at": f"{timestamp_at(received_offset - rng.choice(_DELAYS)):%a %b %d %H:%M:%S +0000 %Y}",
            "entities": {
                "hashtags": hashtags and [{"text": hashtag} for hashtag in hashtags]
            },
            "lang": rng.choice(_LANGUAGES),
        }
        payload = json.dumps(body, ensure_ascii=rng.random() < 0.5)
        lines.append((received_offset, rng.choice([payload] * 15 + [payload[:-1]])))
    return [
        make_feed_line(
            line_id, received_offset, payload, rng.randrange(4), rng.randrange(3)
        )
        for line_id, (received_offset, payload) in enumerate(
            lines + rng.choices(lines, k=30)
        )
    ]


def _generate_deletions(rng: Random, deleted_statuses: list[dict]) -> list[dict]:
    offsets = (0, 60, HOUR, -HOUR, HOUR + 0.000001, -HOUR - 0.000001, -DAY, 3 * DAY)
    return [
        make_deletion(
            row["status_id"],
            (row["arrived_at"] - timestamp_at(0)).total_seconds() + offset,
        )
        for row in deleted_statuses
        for offset in rng.choices(offsets, k=rng.randint(1, 3))
    ]


def _generate_ratings(rng: Random, status_ids: list[int]) -> list[dict]:
    return [
        {"status_id": status_id, "rater_id": rng.randrange(2), "rating": rating}
        for status_id in status_ids
        for rating in rng.choices((None, -2, -1, 0, 1, 2), k=rng.randint(1, 4))
    ]
