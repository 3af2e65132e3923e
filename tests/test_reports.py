"""Tests that compare each report with its reference SQL, run by DuckDB on the same files."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from matchmill.reports import REPORTS
from matchmill.statements import load_statement, statement_files
from tests.awkward import LARGE_SCALE_CONF
from tests.comparing import assert_matches_sql

REPORTS_WITH_SQL = [name for name in REPORTS if name in statement_files()]
REPORTS_WITHOUT_SQL = [name for name in REPORTS if name not in statement_files()]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in separate sessions, concurrently because small jobs leave most cores idle."""
    scenarios = {
        "sample": (sample_dir, {}),
        "awkward_as_if_huge": (awkward_dir, LARGE_SCALE_CONF),
        "empty": (empty_dir, {}),
    }

    def compare(name: str, tables: str) -> int:
        (data_dir, settings), session = scenarios[tables], spark.newSession()
        for setting in settings.items():
            session.conf.set(*setting)
        return assert_matches_sql(
            REPORTS[name](session, data_dir), load_statement(name), data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS_WITHOUT_SQL)
def test_estimates_and_models_on_empty_tables(spark, empty_dir, name):
    forecast_horizon_hours = 14 * 24
    assert REPORTS[name](spark, empty_dir).count() == (
        forecast_horizon_hours if name == "match_volume_forecast" else 0
    )
