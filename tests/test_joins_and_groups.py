"""Tests for skewed joins and connected components."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.components import find_linked_groups
from ledgerlake.operators.joins import join_dimension, lookup
from ledgerlake.operators.latest import latest_per_key
from ledgerlake.operators.skew import (
    ROWS_PER_TASK_CONF,
    repartition_with_salt,
    salt_count,
)
from ledgerlake.session import settings
from tests.helpers import assert_rows, get_final_plan, collect_rows

# Disable broadcast joins and lower the thresholds so a few thousand rows form a skewed partition.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def test_lookup_uses_skew_join_with_deduplicated_dimension(spark):
    fact_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 1, id % 5000) AS key", "sha(string(id))"
    )
    versions_df = spark.range(10_000).selectExpr("id % 5000 AS key", "id AS version")
    dim_df = latest_per_key(versions_df, ["key"], ["version"])
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" not in get_final_plan(fact_df.join(dim_df, "key", "left"))
        assert "skew=true" in get_final_plan(lookup(fact_df, dim_df, ["key"]))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how, hot_key):
    fact_df = spark.range(6000).selectExpr(
        "id", f"int(if(id % 3 = 0, {hot_key}, id % 500)) AS key"
    )
    keys_df = spark.range(400).union(spark.range(2**40, 2**40 + 1))
    dim_df = keys_df.selectExpr("id AS key", "-id AS value")
    with settings(spark, LARGE_TABLE_CONF):
        salted_df = lookup(fact_df, dim_df, ["key"], how, row_id="id")
        assert "_salt" in get_final_plan(salted_df)
        assert_rows(salted_df, *collect_rows(fact_df.join(dim_df, "key", how)))


def test_salting_balances_tasks_without_adaptive_execution(spark):
    fact_df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 1, id % 5000) AS key"
    )
    dim_df = spark.range(5000).toDF("key")
    with settings(spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(
            fact_df, dim_df.withColumn("value", F.lit(1)), ["key"], row_id="id"
        )
        partition_sizes = [
            size
            for _, size in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 2 * 90_000 / 32


@pytest.mark.parametrize("key", ["id % 2000", "if(id % 3 = 0, NULL, id % 2000)"])
def test_star_join_shuffles_once_and_scales_partitions_to_fact_size(spark, key):
    fact_df = spark.range(6000).selectExpr("id", f"{key} AS key")
    dim_df = spark.range(1500).selectExpr("id AS key", "-id AS value")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_dimension(fact_df, dim_df, "key", row_id="id")
        assert get_final_plan(joined_df).count("Exchange hashpartitioning") == 2
        assert joined_df.rdd.getNumPartitions() == 60
        expected_df = fact_df.join(dim_df, fact_df.key == dim_df.key, "left")
        assert_rows(
            joined_df, *collect_rows(expected_df.select(dim_df.key, "id", "value"))
        )


def test_salted_repartition_splits_only_hot_keys(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id % 1000) AS key")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned_df = repartition_with_salt(df, ["key"], "id").withColumn(
            "task", F.spark_partition_id()
        )
        split_keys_df = (
            repartitioned_df.groupBy("key")
            .agg(F.count_distinct("task").alias("n"))
            .filter("n > 1")
        )
        assert_rows(split_keys_df, (0, 4))


def test_hot_key_detection_uses_absolute_row_count(spark):
    fact_df = spark.range(1_000_000).selectExpr("id", "if(id < 400, 0, id) AS key")
    with settings(spark, {ROWS_PER_TASK_CONF: "50"}):
        salt_counts_df = fact_df.select(
            "key", salt_count(fact_df, ["key"]).alias("salts")
        )
        assert_rows(salt_counts_df.filter("salts > 1").distinct(), (0, 8))


def test_star_join_preserves_facts_and_nulls_unmatched_keys(frame):
    fact_df = frame("key int, amount int", (1, 10), (2, 20), (None, 30))
    joined_df = join_dimension(
        fact_df, frame("key int, name string", (1, None), (None, "x")), "key"
    )
    assert_rows(joined_df, (1, 10, None), (None, 20, None), (None, 30, None))


def test_connected_components_match_union_find(frame):
    choice = random.Random(2).choice
    edges = [(choice(range(-50, 250)), choice([None, *range(300)])) for _ in range(420)]
    parent = {member: member for member, _ in edges}
    first_member_by_value = {}

    def find_root(member: int) -> int:
        return member if parent[member] == member else find_root(parent[member])

    for member, value in edges:
        if value is not None:
            min_root, max_root = sorted(
                [
                    find_root(member),
                    find_root(first_member_by_value.setdefault(value, member)),
                ]
            )
            parent[max_root] = min_root

    components_df = find_linked_groups(
        frame("member int, value int", *edges), "member", "value"
    )
    assert_rows(
        components_df,
        *[
            (member, find_root(member))
            for member in parent
            if find_root(member) != member
        ],
    )


def test_long_chain_and_high_degree_value_each_form_one_component(spark):
    chain_df = spark.range(2000).selectExpr(
        "id * 7 % 2000 AS member", "explode(array(id, id + 1))"
    )
    shared_value_df = spark.range(5000, 25_000).selectExpr("id AS member", "-1L AS col")
    components_df = find_linked_groups(
        chain_df.unionByName(shared_value_df), "member", "col"
    )
    assert_rows(
        components_df.groupBy("group_id").agg(F.count("member")),
        (0, 1999),
        (5000, 19_999),
    )
