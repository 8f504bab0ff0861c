"""Term matching agrees with Python's ``in`` operator for both single and multiple shards."""

from random import Random

import pytest

from grinboard.operators import matching
from grinboard.operators.matching import split_matches, with_matches
from tests.support import make_dataframe, collect_dicts

TEXT_FRAGMENTS = (
    "a",
    "ab",
    "aba",
    "B",
    ".*",
    "%",
    "\\",
    "\0",
    "\n",
    "😀",
    "🙂",
    "é",
    "é",
    "桜",
)


@pytest.fixture(params=["one shard", "several shards"])
def method(request, monkeypatch):
    if request.param == "several shards":
        monkeypatch.setattr(matching, "SHARD_BYTES", 400)


@pytest.fixture
def texts():
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(8))) for _ in range(80)
    ]
    return [*random_texts, *random_texts[:5], None, "x" * 3000 + "桜"]


@pytest.fixture
def terms():
    rng = Random(2)
    literals = [*TEXT_FRAGMENTS, "ba", "😀😀", "", None]
    return [(rng.randrange(4), rng.choice(literals)) for _ in range(50)]


def find_expected_matches(text, terms):
    return sorted({(job, term) for job, term in terms if term and term in (text or "")})


def match_terms(spark, texts, terms):
    texts_df = make_dataframe(spark, "number int, text string", enumerate(texts))
    return with_matches(
        texts_df, make_dataframe(spark, "job long, term string", terms), "term"
    )


@pytest.mark.usefixtures("method")
def test_returns_matching_terms_for_each_text(spark, texts, terms):
    matched_rows = collect_dicts(match_terms(spark, texts, terms).orderBy("number"))
    actual = [
        [(entry["job"], entry["term"]) for entry in row["matches"]]
        for row in matched_rows
    ]
    assert actual == [find_expected_matches(text, terms) for text in texts]


def test_long_term_requires_full_match(spark):
    term = "ab" * 400
    matched_rows = collect_dicts(
        match_terms(spark, [term + "c", term[:-1]], [(1, term)]).orderBy("number")
    )
    assert [len(row["matches"]) for row in matched_rows] == [1, 0]


def test_matching_scales_to_100k_terms(spark):
    rng = Random(3)
    terms = [
        (n % 7, "".join(rng.choices("abcd", k=rng.randint(7, 20))))
        for n in range(100_000)
    ]
    texts = ["".join(rng.choices("abcd", k=200)) for _ in range(20)]
    matched_rows = collect_dicts(match_terms(spark, texts, terms).orderBy("number"))
    actual = [
        [(entry["job"], entry["term"]) for entry in row["matches"]]
        for row in matched_rows
    ]
    assert actual == [find_expected_matches(text, terms) for text in texts]


def test_returns_no_matches_without_valid_terms(spark):
    assert collect_dicts(match_terms(spark, ["a"], [(1, None)]).select("matches")) == [
        {"matches": []}
    ]


def test_matches_are_split_by_first_field(spark, texts, terms):
    expected = {}
    for text_id, text in enumerate(texts):
        for job, term in find_expected_matches(text, terms):
            expected.setdefault((text_id, job), []).append(term)
    split_rows = collect_dicts(
        split_matches(match_terms(spark, texts, terms), "job").select(
            "*", "matches.term"
        )
    )
    assert len(split_rows) == len(expected)
    assert {(row["number"], row["job"]): row["term"] for row in split_rows} == expected
