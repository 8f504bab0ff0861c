"""Test reports on small edge-case inputs against hand-computed expected results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from grinboard.catalog import REPORTS
from tests.support import (
    timestamp_at,
    make_feed_line,
    make_status,
    collect_sorted_tuples,
    write_tables,
)

HOUR, DAY = 3600, 86400
SUNDAY = date(2024, 3, 31)
MONDAY = date(2024, 4, 1)
ELEVEN_TAGS = [f"t{number:02}" for number in range(11)]

LEADERBOARD_STATUSES = [
    *(make_status(1, 0, ":):)", ["a"]), make_status(2, 0, ":)", ["b", "c"])),
    *(make_status(3, HOUR, ":):):)", ["b"]), make_status(4, 2 * HOUR - 1, ":)", ["a"])),
    *(
        make_status(5, 3 * HOUR, ":)", ["a"]),
        make_status(5, 4 * HOUR, ":)", ["redelivered"]),
    ),
]

# Report name -> (input tables, expected rows in ascending order). Malformed lines are synthetic.
EXAMPLES = {
    "rank_movers": (
        {"statuses": LEADERBOARD_STATUSES},
        [
            *(
                (timestamp_at(0), tag, rank, None, "new")
                for rank, tag in enumerate("abc", 1)
            ),
            (timestamp_at(HOUR), "a", 2, 1, "down"),
            (timestamp_at(HOUR), "b", 1, 2, "up"),
            (timestamp_at(HOUR), "c", None, 3, "dropped"),
            (timestamp_at(3 * HOUR), "a", 1, None, "new"),
        ],
    ),
    "leaderboard_streaks": (
        {"statuses": LEADERBOARD_STATUSES},
        [
            ("a", timestamp_at(0), 2, 1, 3),
            ("a", timestamp_at(3 * HOUR), 1, 1, 1),
            ("b", timestamp_at(0), 2, 1, 4),
            ("c", timestamp_at(0), 1, 3, 1),
        ],
    ),
    "trending_hashtags": (
        {
            "statuses": [
                make_status(n, hour * HOUR, ":)", ["a"])
                for n, hour in enumerate([0, 1, 25, 25])
            ]
        },
        [
            (
                timestamp_at(25 * HOUR),
                "a",
                2,
                1,
                pytest.approx((2 - 1 / 24) / math.sqrt(1 + 1 / 24)),
            )
        ],
    ),
    "hashtag_lifecycle": (
        {
            "statuses": [
                make_status(n, hour * HOUR, ":)" * n, ["a", "a"])
                for n, hour in enumerate([0, 2, 2, 5, 5], 1)
            ]
        },
        [
            (
                "a",
                timestamp_at(0),
                timestamp_at(5 * HOUR),
                3,
                timestamp_at(2 * HOUR),
                2,
                1,
                5,
                9,
            )
        ],
    ),
    "mood_rollup": (
        {
            "statuses": [
                make_status(1, 0, ":):)", ["a", "b"]),
                make_status(2, 0, None, lang=None, author_id=1),
            ]
        },
        [
            ("day", SUNDAY, None, None, 2, 1, 2, 1),
            *(("hashtag", SUNDAY, "en", tag, 1, 1, 2, 1) for tag in "ab"),
            ("lang", SUNDAY, "en", None, 1, 1, 2, 1),
            ("lang", SUNDAY, None, None, 1, 0, 0, 1),
            ("total", None, None, None, 2, 1, 2, 1),
        ],
    ),
    "happiest_with_evidence": (
        {
            "statuses": [
                *(make_status(n, 0, ":):)", ELEVEN_TAGS) for n in (8, 7)),
                make_status(1, 0, ":)", ["cut"]),
            ]
        },
        [(timestamp_at(0), tag, 1, 2, 7, 7, ":):)") for tag in ELEVEN_TAGS],
    ),
    "emoticon_emoji_agreement": (
        {
            "statuses": [
                *(make_status(1, 0, ":) 😀", ["b"]), make_status(2, 0, ":)", ["a"])),
                *(make_status(3, 0, "🛁🛁", ["c"]), make_status(4, HOUR, "😀", ["d"])),
            ]
        },
        [
            (timestamp_at(0), "a", "c", 1, 1 / 3),
            (timestamp_at(HOUR), None, "d", 0, 0.0),
        ],
    ),
    "feed_gaps": (
        {
            "feed_lines": [
                *(
                    make_feed_line(1, 0, None),
                    make_feed_line(2, 600, ""),
                    make_feed_line(3, 1200.5, "", 1, 2),
                ),
                *(make_feed_line(4, 600, "", 2), make_feed_line(5, 601, "", 2)),
            ]
        },
        [(1, timestamp_at(600), timestamp_at(1200.5), 600.5, True, 1)],
    ),
    "rate_limit_coverage": (
        {
            "feed_lines": [
                make_feed_line(1, 0, '{"id":1,"entities":{"u":{"k":1,"k":2}}}'),
                *(make_feed_line(2, 1, '{"id":"2"}'), make_feed_line(3, 2, '{"id":3')),
                *(
                    make_feed_line(4, 3, '{"limit":{"track":3}}'),
                    make_feed_line(5, HOUR, '{"limit":{"track":2}}'),
                ),
                make_feed_line(6, 2 * HOUR, '{"limit":{"track":4}}'),
                make_feed_line(7, 2 * HOUR, '{"limit":{"track":4}}', connection_id=2),
            ]
        },
        [
            (timestamp_at(0), 1, 3, 0.25),
            (timestamp_at(HOUR), 0, 0, None),
            (timestamp_at(2 * HOUR), 0, 5, 0.0),
        ],
    ),
    "feed_ingest": (
        {
            "feed_lines": [
                make_feed_line(
                    1,
                    0,
                    '{"id":7,"created_at":"Sun Mar 31 10:00:00 +0000 2024",'
                    '"entities":{"u":{"k":1,"k":2},"hashtags":[{"text":"a"}]}}',
                )
            ]
        },
        [(1, "status", 7, timestamp_at(0), None, None, ["a"], None)],
    ),
    "feed_schema_drift": (
        {
            "feed_lines": [
                make_feed_line(
                    1, 0, ' {"a":{"gone":1}, "\\u0061":[1,2e999,null,[{"":"x"}]]}'
                ),
                *(
                    make_feed_line(2, 0, "{}"),
                    make_feed_line(3, 0, "[{}]"),
                    make_feed_line(4, 0, '{"cut":1} x'),
                ),
                *(
                    make_feed_line(5, DAY, '{"a":true}'),
                    make_feed_line(6, 2 * DAY, None),
                ),
            ]
        },
        sorted(
            [
                (day, path, json_type, SUNDAY, line_count, line_count / 2)
                for day, line_count in ((SUNDAY, 1), (MONDAY, 0))
                for path, json_type in (
                    *(
                        ("$.a", "array"),
                        ("$.a[]", "array"),
                        ("$.a[]", "null"),
                        ("$.a[]", "number"),
                    ),
                    *(("$.a[][]", "object"), ("$.a[][].", "string")),
                )
            ]
            + [(MONDAY, "$.a", "boolean", MONDAY, 1, 1.0)]
        ),
    ),
    "repost_amplification": (
        {
            "statuses": [
                make_status(1, 0, ":):)"),
                make_status(
                    2, 0, ":)", repost_of_id=1, author_id=9, author_followers=2
                ),
                make_status(
                    3, 0, ":)", repost_of_id=1, author_id=9, author_followers=3
                ),
                *(
                    make_status(4, 0, None, repost_of_id=1),
                    make_status(5, 0, ":)", repost_of_id=99),
                ),
            ]
        },
        [(1, 1, 2, 3, 2, 2, 3), (99, None, None, 1, 1, 1, 0)],
    ),
    "reply_mood_shift": (
        {
            "statuses": [
                *(
                    make_status(1, 9, ":)", ["a"]),
                    make_status(2, 0, ":)", ["b"], reply_to_id=1),
                ),
                *(
                    make_status(3, 0, "", reply_to_id=1),
                    make_status(4, 0, ":)", reply_to_id=1, author_id=1),
                ),
                make_status(5, 0, ":)", reply_to_id=99),
            ]
        },
        [("a", 2, 0, 0.5, None)],
    ),
    "copied_text_campaigns": (
        {
            "statuses": [
                *(
                    make_status(n, second, "go :)", ["b", "a"])
                    for n, second in enumerate([0, 599, 600])
                ),
                make_status(3, 1, "go :)", ["repost"], repost_of_id=0),
                *(
                    make_status(n, 0, "Go :)", ["a"], author_id=n % 2)
                    for n in (4, 5, 6)
                ),
            ]
        },
        [(0, "go :)", 3, 3, timestamp_at(0), timestamp_at(600), 2, ["a", "b"])],
    ),
    "hashtag_mood_spreading": (
        {
            "statuses": [
                make_status(1, 0, "", ["a", "b"]),
                make_status(2, 0, ":)", ["a"]),
                make_status(3, 0, "", ["b"]),
            ]
        },
        [
            ("a", 2, 1, pytest.approx(0.25 + (1 + 5 * (5 / 7) ** 10) / 24)),
            ("b", 2, 0, pytest.approx(0.25 - (1 + 5 * (5 / 7) ** 10) / 24)),
        ],
    ),
    "live_versus_backfill": (
        {
            "statuses": [
                make_status(1, HOUR, ":):)", ["late"], HOUR - 1),
                make_status(2, HOUR - 1, ":)", ["a"], 0),
            ]
        },
        [(timestamp_at(0), "a", 1, 1, 2), (timestamp_at(0), "late", 2, None, 1)],
    ),
    "tracked_term_yield": (
        {
            "statuses": [
                make_status(1, 0, "sunrise :)"),
                make_status(2, 0, "rise :):)"),
                make_status(3, 0, "SUN"),
            ],
            "track_terms": [
                {"job_id": 1, "term": term} for term in ("sun", "rise", "rise", "x", "")
            ],
        },
        [(1, "rise", 2, 3, 1, 2), (1, "sun", 1, 1, 0, 0), (1, "x", 0, 0, 0, 0)],
    ),
    "ranking_cut_ties": (
        {
            "statuses": [
                *(
                    make_status(1, 0, ":):)", ["a"]),
                    make_status(2, 0, ":)", ELEVEN_TAGS),
                ),
                make_status(3, HOUR, ":)", ELEVEN_TAGS[:10]),
            ]
        },
        [(timestamp_at(0), 1, 11, 12, 9)],
    ),
    "trigger_load_profile": (
        {
            "statuses": [
                make_status(1, 0, ""),
                make_status(2, 199, ""),
                make_status(2, 200, ""),
            ]
        },
        [
            *(
                (10, 3, 18, 1.0, 1, timestamp_at(10)),
                (60, 2, 2, 1.5, 2, timestamp_at(240)),
            ),
            *(
                (150, 2, 0, 1.5, 2, timestamp_at(300)),
                (200, 2, 0, 1.5, 2, timestamp_at(200)),
            ),
            *(
                (600, 1, 0, 3.0, 3, timestamp_at(600)),
                (3600, 1, 0, 3.0, 3, timestamp_at(3600)),
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the reports concurrently, since a single report leaves most cores idle."""
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in EXAMPLES.items()
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                lambda name=name: collect_sorted_tuples(
                    REPORTS[name](spark, input_dirs[name])
                )
            )
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name][1]
