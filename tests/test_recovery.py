"""Tests that multi-stage jobs recover from executor loss."""

from __future__ import annotations

import pytest

from matchmill.reports import REPORTS
from tests.comparing import assert_same_rows
from tests.stopping import losing_executors


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name",
    ["player_win_rank", "player_ratings", "lane_percentile_ranks", "session_tilt"],
)
def test_executor_loss_after_each_checkpoint_does_not_change_results(
    spark, awkward_dir, name
):
    expected = REPORTS[name](spark, awkward_dir).collect()

    with losing_executors(spark):
        assert_same_rows(REPORTS[name](spark, awkward_dir), expected)
