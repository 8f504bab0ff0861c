"""Tests that each report handles edge-case and empty tables and matches its SQL, if it has any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from grinboard.catalog import REPORTS
from grinboard.expected import load_expected_sql, list_reports_with_sql
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected tests' reports concurrently, as a single report leaves most cores idle."""

    def run_report(name, data_dir):
        return REPORTS[name](spark, data_dir).toArrow()

    callspecs = [
        test.callspec for test in request.session.items if "runs" in test.fixturenames
    ]
    cases = dict.fromkeys(
        (spec.params["name"], spec.params["tables"]) for spec in callspecs
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, tables): pool.submit(run_report, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("name", list_reports_with_sql())
def test_report_matches_expected_sql(runs, request, name, tables):
    expected = run_sql(load_expected_sql(name), request.getfixturevalue(tables))
    assert_same_rows(runs[name, tables].result(), expected)


@pytest.mark.parametrize(
    ("tables", "has_rows"), [("odd_tables", True), ("empty_tables", False)]
)
@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_rows_unless_input_is_empty(runs, name, tables, has_rows):
    assert (runs[name, tables].result().num_rows > 0) == has_rows
