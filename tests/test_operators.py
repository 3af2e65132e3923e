"""Tests that compare the operators with reference implementations in native Spark or Python."""

from __future__ import annotations

import statistics
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    nullif,
    percent_rank,
    sort_array,
    spark_partition_id,
)

from matchmill.operators import graphs, neighbours
from matchmill.operators.checkpoints import collect_at_most, materialize_with_metrics
from matchmill.operators.graphs import connected_components, pagerank
from matchmill.operators.hot_keys import find_hot_keys
from matchmill.operators.intervals import interval_join, with_latest_run
from matchmill.operators.joins import (
    KeyFilter,
    adaptive_join,
    semi_join,
    split_by_candidate_keys,
    skew_aware_join,
)
from matchmill.operators.ordered import OrderedGroups
from matchmill.operators.ranks import medians, percent_ranks
from matchmill.session import BROADCAST_BYTES, HOT_KEY_ROWS, scoped_setting
from tests.building import at
from tests.comparing import assert_same_rows, get_physical_plan


def _make_skewed_dataframe(spark, num_rows: int) -> DataFrame:
    """Build a skewed DataFrame in which key 0 and value 0 each account for about a third of the rows."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "id",
        "if(id % 3 = 0, 0, 1 + id % 200) as key",
        "if(pmod(hash(id), 3) = 0, 0D, pmod(hash(id, 1), 500) / 7) as value",
        "id div 4 as time",
    )


def _get_largest_partition_share(df: DataFrame) -> float:
    with scoped_setting(
        df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        sizes = np.bincount(
            [row[0] for row in df.select(spark_partition_id(), "*").collect()]
        )
    return sizes.max() / sizes.sum()


def test_find_hot_keys_detects_only_skewed_key(spark):
    df = _make_skewed_dataframe(spark, 60_000)
    with scoped_setting(spark, HOT_KEY_ROWS, 1_000):
        hot_keys = find_hot_keys(df, ["key"])
        assert not find_hot_keys(df.filter("key > 0"), ["key"])

    assert_same_rows(df.filter(hot_keys.is_hot).select("key").distinct(), [(0,)])
    assert hot_keys.pieces * hot_keys.piece_rows == pytest.approx(20_000, rel=0.25)


@pytest.mark.usefixtures("at_any_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_adaptive_and_skew_aware_joins_match_native_join(spark, how):
    df = _make_skewed_dataframe(spark, 300).withColumn("key", nullif("key", lit(2)))
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (999, "e")],
        "key long, label string",
    )

    assert_same_rows(
        adaptive_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )
    assert_same_rows(
        skew_aware_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_adaptive_join_broadcasts_only_when_measured_size_is_within_threshold(spark):
    df = _make_skewed_dataframe(spark, 300)
    lookup_df = spark.range(201).selectExpr("id as key", "repeat('x', 1000) as label")

    assert "BroadcastHashJoin" in get_physical_plan(
        adaptive_join(df, lookup_df, ["key"])
    )
    with scoped_setting(spark, BROADCAST_BYTES, 200_000):
        assert "Broadcast" not in get_physical_plan(
            adaptive_join(df, lookup_df, ["key"])
        )


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_is_split_across_partitions(spark):
    df = _make_skewed_dataframe(spark, 6_000)
    duplicate_keys_df = df.select("key")

    assert _get_largest_partition_share(df.repartition("key")) > 1 / 3
    assert (
        _get_largest_partition_share(
            adaptive_join(duplicate_keys_df, spark.range(201).toDF("key"), ["key"])
        )
        < 1 / 4
    )
    assert (
        _get_largest_partition_share(
            skew_aware_join(df, spark.range(201).toDF("key"), ["key"])
        )
        < 1 / 4
    )
    assert (
        _get_largest_partition_share(
            OrderedGroups(df, ["key"], ["id"]).scan(sums={"before": lit(1)})
        )
        < 1 / 4
    )
    assert (
        _get_largest_partition_share(
            percent_ranks(df.withColumn("key", lit(0)), ["key"], ["value"])
        )
        < 1 / 4
    )


@pytest.mark.usefixtures("at_any_scale")
def test_semi_join_returns_each_matching_row_once(spark):
    df = _make_skewed_dataframe(spark, 300)
    keys_df = spark.createDataFrame([(0,), (0,), (9,)], "key long")

    assert_same_rows(semi_join(df, keys_df, ["key"]), df.filter("key in (0, 9)"))
    assert semi_join(df, keys_df.limit(0), ["key"]).isEmpty()


@pytest.mark.usefixtures("as_if_huge")
def test_key_filter_has_low_false_positive_rate_above_broadcast_threshold(spark):
    key_filter = KeyFilter(spark.range(0, 100_000, 50), ["id"])

    candidates_df = key_filter.screen(spark.range(100_000).selectExpr("int(id) as id"))

    assert 2_000 < candidates_df.count() < 4_000
    assert_same_rows(key_filter.confirm(candidates_df), spark.range(0, 100_000, 50))


@pytest.mark.usefixtures("at_any_scale")
def test_key_filter_adds_lookup_columns_with_at_most_one_shuffle_join(spark):
    lookup_df = spark.range(0, 1_000, 50).selectExpr("id", "array(id, 1) as asked_by")
    key_filter = KeyFilter(lookup_df, ["id"], ["asked_by"])

    matched_df = key_filter.confirm(key_filter.screen(spark.range(1_000)))

    assert get_physical_plan(matched_df).count("SortMergeJoin") <= 1
    assert_same_rows(matched_df, lookup_df)


def test_connected_components_contracts_large_star_graphs_within_three_iterations(
    spark,
):
    edges_df = spark.range(5, 20_000).selectExpr("id as source", "id % 5 as target")

    with patch.object(graphs, "_leaders", wraps=graphs._leaders) as leaders_spy:
        labels_df = connected_components(edges_df)

    assert leaders_spy.call_count <= 3
    sizes_df = labels_df.groupBy("component").agg(
        count("*"), count_distinct(col("node") % 5)
    )
    assert_same_rows(sizes_df.drop("component"), [(4_000, 1)] * 5)


@pytest.mark.usefixtures("at_any_scale")
def test_ordered_groups_match_native_window_functions(spark):
    df = _make_skewed_dataframe(spark, 900)
    value = col("value")
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("time", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def add_lag_and_lead(ordered_df: DataFrame, window) -> DataFrame:
        return ordered_df.withColumns(
            {
                "far_back": lag(value, 40).over(window),
                "ahead": lead(value, 2).over(window),
            }
        )

    actual_df = OrderedGroups(df, ["key"], ["time", "id"]).scan(
        sums={"sum": value},
        maxima={"max": value},
        totals={"total": value},
        trailing_counts={"recent": 60},
        derive=add_lag_and_lead,
        reach=40,
    )
    reference_df = df.select(
        "*",
        coalesce(F.sum(value).over(preceding_window), lit(0)),
        F.max(value).over(preceding_window),
        F.sum(value).over(key_window),
        count("*").over(key_window.orderBy("time").rangeBetween(-60, -1)),
    )

    assert_same_rows(
        actual_df, add_lag_and_lead(reference_df, key_window.orderBy("time", "id"))
    )


@pytest.mark.usefixtures("at_any_scale")
def test_percent_ranks_and_medians_are_exact(spark):
    df = _make_skewed_dataframe(spark, 900)
    expected_ranks_df = df.withColumn(
        "value", percent_rank().over(Window.partitionBy("key").orderBy("value"))
    )
    groups = df.groupBy("key").agg(collect_list("value")).collect()

    assert_same_rows(percent_ranks(df, ["key"], ["value"]), expected_ranks_df)
    expected_medians = [
        (key, len(values), statistics.median(values)) for key, values in groups
    ]
    assert_same_rows(medians(df, ["key"], "value", "median"), expected_medians)


def test_interval_join_includes_start_and_excludes_end(spark):
    df = spark.createDataFrame(
        [("a", at(hour)) for hour in (0, 1, 30, 50, 51)],
        "key string, time timestamp_ntz",
    )
    intervals_df = spark.createDataFrame(
        [
            ("a", at(1), at(50), "first"),
            ("a", at(50), at(51), "second"),
            ("b", at(0), at(99), "other"),
        ],
        "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, label string",
    )

    joined_df = interval_join(df, intervals_df, ["key"], "time").select("time", "label")
    assert_same_rows(
        joined_df, [(at(1), "first"), (at(30), "first"), (at(50), "second")]
    )


def test_with_latest_run_selects_last_run_at_or_before_each_timestamp(spark):
    df = spark.createDataFrame(
        [(at(hour),) for hour in (-500, 1, 2, 3, 99, 100, 900)], "time timestamp_ntz"
    )
    runs_df = spark.createDataFrame(
        [(at(hour),) for hour in (2, 2, 3, 100)], "run timestamp_ntz"
    )

    latest_runs = [
        row.run
        for row in with_latest_run(df, "time", runs_df, "run").orderBy("time").collect()
    ]
    assert latest_runs == [None, None, at(2), at(3), at(3), at(100), at(100)]


@pytest.mark.usefixtures("at_any_scale")
def test_connected_components_of_chain_star_and_pair(spark):
    chain = range(200)
    star = range(1000, 1100)
    pair = range(2000, 2002)
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star[1:]),
        tuple(pair),
    ]

    labels_df = connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    components = (
        labels_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        list(chain),
        list(star),
        list(pair),
    ]


def test_split_by_candidate_keys_preserves_rows_and_key_groups_including_null(spark):
    df = spark.range(3_000).selectExpr("id", "nullif(id % 1000, 0) as key")

    candidates_df, unmatched_df = split_by_candidate_keys(
        df, df.filter("id < 100"), ["key"]
    )

    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert (
        unmatched_df.filter("key is null or key < 100").isEmpty()
        and unmatched_df.count() > 2_500
    )
    assert candidates_df.join(unmatched_df, "key").isEmpty()


def test_pagerank_on_chain_ending_in_dangling_node(spark):
    edges_df = spark.createDataFrame(
        [("a", "b", 1), ("b", "c", 7)], "source string, target string, weight long"
    )
    proportions = np.array([1, 1 + 0.85, 1 + 0.85 + 0.85**2])

    scores = [row.score for row in pagerank(edges_df).orderBy("node").collect()]
    assert scores == pytest.approx(proportions / proportions.mean())


def test_pagerank_skips_broadcast_when_total_across_iterations_exceeds_threshold(spark):
    ring_df = spark.range(100).selectExpr(
        "id as source", "(id + 1) % 100 as target", "1 as weight"
    )

    with scoped_setting(spark, BROADCAST_BYTES, 10_000), patch.object(
        F, "broadcast", wraps=broadcast
    ) as broadcast_spy:
        scores = [row.score for row in pagerank(ring_df).collect()]

    assert scores == pytest.approx([1.0] * 100)
    assert not [
        call for call in broadcast_spy.call_args_list if "score" in call.args[0].columns
    ]


def test_nearest_neighbours_with_many_parallel_vectors_and_tiled_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_TILE_QUERIES", 3)
    monkeypatch.setattr(neighbours, "_TILE_MEMBERS", 4)
    rng = Random(0)
    parallel_vectors = [[scale, 2 * scale, 3 * scale] for scale in range(1, 101)]
    points = np.array(
        parallel_vectors + [[rng.randint(1, 50) for _ in range(3)] for _ in range(30)]
    )
    vectors_df = spark.createDataFrame(
        [(str(i), [0, 1, 300], point.tolist()) for i, point in enumerate(points)],
        "id string, codes array<int>, values array<long>",
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    top_similarities = -np.sort(
        2 * np.eye(len(unit_vectors)) - unit_vectors @ unit_vectors.T
    )[:, :5]

    rows = neighbours.nearest_neighbours(vectors_df, 5, recall=1.0, slack=0.0).collect()
    assert all(row.id != row.neighbour for row in rows)
    sorted_rows = sorted(rows, key=lambda row: (int(row.id), row["rank"]))
    assert [row.similarity for row in sorted_rows] == pytest.approx(
        top_similarities.ravel()
    )


def test_nearest_neighbours_with_multilevel_index_in_3000_dimensions(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_CELL_ROWS", 100)
    monkeypatch.setattr(neighbours, "_BRANCHES", 8)
    rng = np.random.default_rng(0)
    points = np.zeros((1_500, 3_000))
    for i, point in enumerate(points):
        point[i % 50 * 60 + rng.choice(60, 20, replace=False)] = rng.integers(1, 9, 20)
    vectors_df = spark.createDataFrame(
        [
            (str(n), np.flatnonzero(point).tolist(), point[point > 0].tolist())
            for n, point in enumerate(points)
        ],
        "id string, codes array<int>, values array<double>",
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosine = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    fifth_best = np.sort(cosine)[:, -5]

    rows = neighbours.nearest_neighbours(vectors_df, 5).collect()

    assert len({(row.id, row.neighbour) for row in rows}) == 5 * len(points)
    assert [row.similarity for row in rows] == pytest.approx(
        [cosine[int(row.id), int(row.neighbour)] for row in rows]
    )
    assert (
        np.mean([row.similarity >= fifth_best[int(row.id)] - 0.01 for row in rows])
        >= 0.96
    )


@pytest.mark.parametrize("size", [1, 4, 9])
def test_nearest_neighbours_with_identical_vectors(spark, size):
    vectors_df = spark.range(size).selectExpr(
        "string(id) as id", "array(7) as codes", "array(10L) as values"
    )

    rows = neighbours.nearest_neighbours(vectors_df, 5).collect()
    assert [row.similarity for row in rows] == [1.0] * size * min(5, size - 1)


def test_materialize_with_metrics_handles_populated_and_empty_input(spark):
    for num_rows, max_id in ((5, 4), (0, None)):
        df = spark.range(10).filter(col("id") < num_rows).distinct()
        materialized_df, metrics = materialize_with_metrics(
            df, rows=count("*"), greatest=F.max("id")
        )

        assert metrics == {"rows": num_rows, "greatest": max_id}
        assert materialized_df.count() == num_rows


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_at_most(spark.range(4), 3, "things")
