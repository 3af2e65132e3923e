"""Tests that apportionment matches sequential seat allocation and that source mixes meet their targets."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmill.llm.mixing import (
    MixConfig,
    allocate_with_caps,
    mix_sources,
    plan_mix,
    sainte_lague,
)
from matchmill.llm.queries import TRAINING_MIX
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text


@given(
    st.lists(st.integers(0, 9) | st.integers(0, 900), min_size=1, max_size=12).filter(
        any
    ),
    st.integers(0, 60),
)
@settings(deadline=None, max_examples=500)
def test_sainte_lague_allocates_seats_by_highest_quotient(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * expected[party] + 1),
            )
        ] += 1

    assert sainte_lague(np.array(votes), seats).tolist() == expected


def test_redistributes_excess_until_no_cap_is_exceeded():
    weights = np.array([3.0, 1, 2, 0])
    caps = np.array([10, 1000, 50, 1000])

    assert allocate_with_caps(120, weights, caps).tolist() == [10, 60, 50, 0]
    assert allocate_with_caps(9999, weights, caps).tolist() == [10, 1000, 50, 0]


def test_sharded_skewed_source_meets_target_regardless_of_partitioning(spark):
    sources = ["hot"] * 7 + ["warm", "cold", "unwanted"]
    df = documents(
        spark,
        [(i, generate_text(i, 20 + i % 90), sources[i % 10]) for i in range(2_000)],
        "source string",
    )
    config_kwargs = {
        "weights": {"hot": 3, "warm": 1, "cold": 4},
        "most_repeats": 2,
        "shard_words": 5_000,
    }

    plan_df = plan_mix(df, MixConfig(**config_kwargs))

    plan_pdf = plan_df.toPandas().assign(whole=lambda pdf: pdf["size"] * pdf.copies)
    totals = plan_pdf.groupby("source").agg(
        {"size": "sum", "target": "first", "taken": "sum", "whole": "sum"}
    )
    assert (
        totals.target.sum() == pytest.approx(plan_pdf["size"].sum())
        and totals.target.unwanted == 0
    )
    assert totals.target.cold == 2 * totals[
        "size"
    ].cold and totals.target.hot == pytest.approx(3 * totals.target.warm)
    assert totals.taken.tolist() == pytest.approx(totals.target.tolist(), rel=0.005)
    assert totals.whole.tolist() == pytest.approx(totals.target.tolist(), rel=0.02)
    assert plan_pdf.taken.between(0, 2 * plan_pdf["size"]).all()
    assert_same_rows(plan_mix(df.repartition(5), MixConfig(**config_kwargs)), plan_df)
    assert sorted(plan_mix(df, MixConfig(**config_kwargs, seed=1)).collect()) != sorted(
        plan_df.collect()
    )
    copy_counts = Counter(
        row.doc_id for row in mix_sources(df, MixConfig(**config_kwargs)).collect()
    )
    assert copy_counts == Counter(dict(zip(plan_pdf.doc_id, plan_pdf.copies)))


def test_handles_edge_case_rows_and_source_ordering(spark):
    # Sorted by code point with nulls last, the sources get weights 3, 1, 2 and 3. Only "a" stays below twice its size.
    cases = [
        ((1, "w " * 10, "Z"), (10, 20, 40.0, 20, 2)),
        ((1, "w " * 10, "Z"), (10, 20, 40.0, 20, 2)),
        ((None, None, "Z"), (0, 20, 40.0, 0, 0)),
        ((2, "w\n" * 100_000, "a"), (100_000, 100_000, 149_988.0, 149_988, 1)),
        ((3, " ", "é"), (0, 0, 0.0, 0, 0)),
        ((None, "four\tof\xa0them in all", None), (4, 4, 8.0, 8, 2)),
    ]
    df = documents(spark, [row for row, _ in cases], "source string")

    assert_same_rows(
        plan_mix(df, TRAINING_MIX),
        [(row[0], *expected, row[2]) for row, expected in cases],
    )
    expected_rows = [row for row, (*_, copies) in cases for _ in range(copies)]
    assert_same_rows(
        mix_sources(df, TRAINING_MIX), documents(spark, expected_rows, "source string")
    )


def test_empty_input(spark):
    assert plan_mix(documents(spark, [], "source string"), TRAINING_MIX).isEmpty()
