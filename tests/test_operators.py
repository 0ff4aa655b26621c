"""Tests comparing DataFrame operators with brute-force Python implementations."""

import random
import statistics
from datetime import date
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from martwright.errors import ConstraintViolationError
from martwright.operators.components import connected_components
from martwright.operators.constraints import (
    count_by_period_and_check_unique,
    count_and_check_unique,
)
from martwright.operators.grouping import latest_per_key
from martwright.operators.joins import (
    join_dimension,
    join_null_safe,
    lookup_join,
    selective_lookup_join,
    upsert,
    anti_join_ids,
)
from martwright.operators.periods import to_scd2_versions
from martwright.operators.ranking import (
    exact_medians,
    with_running_totals,
    with_rank_and_cumulative_sum,
)
from martwright.operators.sampling import exact_sample
from martwright.operators.skew import find_hot_key_hashes
from martwright.tables import DDS_CLIENTS, DDS_FACT_ADVERTISING
from tests.support.building import make_ad_fact, make_client, make_df
from tests.support.comparing import collect_sorted_rows

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "bigint"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the keys are 0 and a third are null."""
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        lookup_join(skewed, lookup_df, ["key"], ["id"], how)
    ) == collect_sorted_rows(join_null_safe(skewed, lookup_df, ["key"], how))


def test_lookup_join_balances_hot_keys_across_partitions(spark, as_if_large, skewed):
    assert len(find_hot_key_hashes(skewed, ["key"])) == 2
    joined_df = lookup_join(
        skewed, spark.range(9000).selectExpr("id AS key"), ["key"], ["id"], "left"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.3 * 9000 / 8


def test_lookup_join_balances_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(9000, numPartitions=100).selectExpr(
        "id div 9000 AS key"
    )
    joined_df = lookup_join(
        duplicates_df, spark.range(9).toDF("key"), ["key"], ["key"], "left"
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2 * 9000 / 8
    )


def test_join_dimension_balances_hot_key_across_partitions(spark, as_if_large, skewed):
    dimension_df = spark.range(9000).selectExpr("id", "-id AS value")
    joined_df = join_dimension(skewed, dimension_df, "key", ["value"], spread_by=["id"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        join_dimension(skewed, dimension_df, "key", ["value"])
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1.3 * 6000 / 8
    )


def test_lookup_join_handles_empty_input(spark, as_if_large, skewed):
    assert lookup_join(
        skewed.where("id < 0"), spark.range(9).toDF("key"), ["key"], ["id"]
    ).isEmpty()


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_anti_join_ids_excludes_only_matching_rows(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    keys = [-(2**63), *range(-130, 130), 2**40, 2**63 - 2, 2**63 - 1]
    excluded_ids = [keys[0], *random.Random(5).choices(keys, k=200), keys[-1], 999]
    df = make_df(spark, {"key": "bigint"}, zip(keys))
    excluded_df = make_df(spark, {"id": "bigint"}, zip(excluded_ids))
    assert [
        key for (key,) in collect_sorted_rows(anti_join_ids(df, "key", excluded_df))
    ] == sorted(set(keys) - set(excluded_ids))


def test_upsert_overwrites_with_nulls_and_matches_null_keys(spark):
    target_df = make_df(spark, KEY_VALUE_SCHEMA, [(None, 1), (1, 1), (2, 1)])
    updates_df = make_df(spark, KEY_VALUE_SCHEMA, [(None, 2), (1, None), (3, 2)])
    assert collect_sorted_rows(upsert(target_df, updates_df, ["key"])) == [
        (None, 2),
        (1, None),
        (2, 1),
        (3, 2),
    ]


def test_upsert_with_precedence_keeps_latest_row(spark):
    target_df = make_df(
        spark, KEY_VALUE_SCHEMA, [(1, 5), (2, 5), (3, None), (4, None), (5, 5)]
    )
    updates_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, 4), (2, 6), (3, 0), (6, 0)])
    assert collect_sorted_rows(upsert(target_df, updates_df, ["key"], ["value"])) == [
        (1, 5),
        (2, 6),
        (3, 0),
        (4, None),
        (5, 5),
        (6, 0),
    ]


@pytest.mark.parametrize("order", [["line"], ["file", "line"]])
def test_latest_per_key_keeps_entire_row_including_nulls(spark, order):
    df = make_df(
        spark,
        {**KEY_VALUE_SCHEMA, "file": "int", "line": "int"},
        [(1, 7, 1, 1), (1, None, 1, 2), (1, None, 1, 2)],
    )
    assert collect_sorted_rows(
        latest_per_key(df, ["key"], order), "key", "value", "line"
    ) == [(1, None, 2)]


def test_as_of_join_matches_scd2_version_valid_on_row_date(spark):
    days = [date(2026, 1, number) for number in range(1, 6)]
    snapshots = [("a", days[1], "old"), ("a", days[2], "old"), ("a", days[3], None)]
    versions_df = to_scd2_versions(
        make_df(
            spark, {"id": "string", "valid_from": "date", "name": "string"}, snapshots
        ),
        ["name"],
    )
    assert collect_sorted_rows(versions_df) == [
        ("a", days[1], days[3], "old"),
        ("a", days[3], None, None),
    ]
    facts_df = make_df(
        spark, {"key": "string", "day": "date"}, [("a", day) for day in days]
    )
    joined_df = join_dimension(facts_df, versions_df, "key", ["name"], as_of="day")
    assert collect_sorted_rows(joined_df, "day", "name") == list(
        zip(days[1:], ["old", "old", None, None], strict=True)
    )


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large):
    values = random.Random(1).choices([None, -5, 0, 3, 2**40], k=300)
    running_df, totals = with_running_totals(
        make_df(spark, KEY_VALUE_SCHEMA, enumerate(values)),
        ["key"],
        {"so_far": "value"},
    )
    expected = list(accumulate(value or 0 for value in values))
    assert collect_sorted_rows(running_df, "key", "so_far") == list(enumerate(expected))
    assert totals == {"so_far": expected[-1]}


def test_ties_share_rank_and_cumulative_sum(spark, as_if_large):
    values = random.Random(2).choices([None, *[7] * 20, *range(-20, 20)], k=300)
    non_nulls = [value for value in values if value is not None]

    def compute_rank_and_sum(value: int | None) -> tuple:
        if value is None:
            return len(non_nulls) + 1, None
        return 1 + sum(other > value for other in non_nulls), sum(
            other for other in non_nulls if other >= value
        )

    ranked_df, total = with_rank_and_cumulative_sum(
        make_df(spark, KEY_VALUE_SCHEMA, enumerate(values)), "value"
    )
    assert collect_sorted_rows(ranked_df, "key", "rank", "sum_so_far") == [
        (key, *compute_rank_and_sum(value)) for key, value in enumerate(values)
    ]
    assert total == sum(non_nulls)


def test_exact_medians_handles_groups_spanning_range_partitions(spark, as_if_large):
    rng = random.Random(3)
    groups = {
        key: rng.choices(range(-30, 30), k=size)
        for key, size in enumerate([1, 2, 3, 4, 500, 501])
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert (
        collect_sorted_rows(
            exact_medians(make_df(spark, KEY_VALUE_SCHEMA, rows), ["key"], "value")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("size", "share", "wanted"),
    [(0, 0.8, 0), (2, 0.8, 2), (3, 0.8, 2), (9, 0, 0), (9, 1, 9)],
)
def test_sample_size_is_exact(spark, size, share, wanted):
    assert (
        exact_sample(spark.range(size), "id", share, "seed").distinct().count()
        == wanted
    )


def test_sample_depends_only_on_keys_and_seed(spark):
    sampled_rows = collect_sorted_rows(
        exact_sample(spark.range(20_001), "id", 0.8, "seed")
    )
    assert len(sampled_rows) == 16_001
    assert (
        collect_sorted_rows(
            exact_sample(
                spark.range(20_001).repartition(3), "id", 0.8, "seed", sort_limit=2
            )
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(exact_sample(spark.range(20_001), "id", 0.8, "other"))
        != sampled_rows
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((199, node) for node in range(100, 200)),
        *((rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for node, neighbor in edges:
        merged = component_by_node[node] | component_by_node[neighbor]
        component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        make_df(spark, {"node": "int", "other": "int"}, edges)
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )


def test_uniqueness_checks_reject_duplicate_keys(spark):
    day = date(2026, 1, 1)
    with pytest.raises(ConstraintViolationError):
        count_and_check_unique(
            make_df(spark, DDS_CLIENTS, [make_client("a"), make_client("a", "Other")]),
            DDS_CLIENTS,
        )
    facts_df = make_df(
        spark,
        DDS_FACT_ADVERTISING,
        [make_ad_fact(day, "a", "1"), make_ad_fact(day, "b", "1")],
    )
    assert count_by_period_and_check_unique(facts_df, DDS_FACT_ADVERTISING) == {day: 2}
    with pytest.raises(ConstraintViolationError):
        count_by_period_and_check_unique(facts_df.union(facts_df), DDS_FACT_ADVERTISING)


def test_selective_lookup_join_filters_unmatched_rows_before_shuffle(
    spark, as_if_large, capsys
):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")
    lookup_df = make_df(
        spark, {"key": "bigint", "size": "bigint"}, [(None, 10_000), (7, 1), (-1, 0)]
    )
    joined_df = selective_lookup_join(df, lookup_df, ["key"], ["id"], row_counts="size")
    assert [key for (key,) in collect_sorted_rows(joined_df, "id")] == sorted(
        [7, *range(0, 30_000, 3)]
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2500
    )
    joined_df.explain()
    assert "Subquery" in capsys.readouterr().out
