"""Physical plans have the properties required for performance at scale."""

import re

import pytest

from grinboard.catalog import REPORTS
from grinboard.plans.rankings.sliding import extract_english_mentions
from grinboard.sources.tables import read_statuses


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("happiest_by_hour", 2),
        ("happiest_by_language", 3),
        ("happiest_by_local_day", 3),
        ("one_vote_per_author", 4),
        ("smile_totals_by_hour", 3),
        ("smile_totals_by_window", 4),
    ],
)
def test_rankings_scan_once_and_apply_group_limit_before_shuffle(
    spark, small_tables, explain, name, shuffles
):
    plan = explain(REPORTS[name](spark, small_tables))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert "WindowGroupLimit Exchange" in " ".join(operators)
    assert "Python" not in plan and "SinglePartition" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables, explain):
    plan = explain(extract_english_mentions(read_statuses(spark, small_tables)))
    assert re.search(
        r"PushedFilters: .*EqualTo\(lang,en\).*StringContains\(text,", plan
    )
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "author_id" not in read_schema and "indices" not in read_schema


@pytest.mark.parametrize(
    "name", ["hashtag_smile_rates", "smile_totals_by_hour", "watermark_loss"]
)
def test_text_column_is_not_shuffled(spark, small_tables, explain, name):
    plan = explain(REPORTS[name](spark, small_tables))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
