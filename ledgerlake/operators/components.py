"""Connected components for records that are transitively linked by shared values.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It converges in a polylogarithmic number of iterations
regardless of chain length, never increases the edge count, and aggregates neighbourhoods with
`min` instead of collecting them.

Edges are always directed from `node` to a smaller `other`.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlake.operators.joins import lookup
from ledgerlake.operators.skew import KEY_ROWS, get_rows_per_task
from ledgerlake.storage import pin, temporary_folder


def _summarize_neighbourhoods(edges: DataFrame, observation: Observation) -> DataFrame:
    """Compute each node's degree and minimum neighbour.

    In a converged star, only the centre has more than one neighbour.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    node_stats = symmetric_edges.groupBy("node").agg(
        F.count(F.lit(1)).alias(KEY_ROWS), F.min("other").alias("least")
    )
    not_converged = (F.col(KEY_ROWS) > 1) & (F.col("least") < F.col("node"))
    return node_stats.observe(
        observation,
        F.count_if(not_converged).alias("open"),
        F.max(KEY_ROWS).alias("most"),
    )


def _large_star(
    edges: DataFrame, node_stats: DataFrame, join_fn: Callable
) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = node_stats.filter("least < node").select("node", "least")
    joined_df = join_fn(
        edges.selectExpr("other AS node", "node AS other"),
        min_neighbours,
        ["node"],
        "left",
    )
    return joined_df.selectExpr("other AS node", "coalesce(least, node) AS other")


def _small_star(edges: DataFrame, join_fn: Callable) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    joined_df = join_fn(edges, min_neighbours, ["node"], "inner")
    return joined_df.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()


def connected_components(edges: DataFrame, folder: str | None = None) -> DataFrame:
    """Map each `node` to `group_id`, the minimum node in its component.

    `edges` has the columns `node` and `other`. The minimum node itself is omitted from the result,
    which is materialized, under `folder` if provided.
    """
    directed_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    with temporary_folder(edges.sparkSession) as temp_dir:
        edges = pin(directed_edges.distinct(), temp_dir)
        while True:
            observation = Observation()
            node_stats = pin(_summarize_neighbourhoods(edges, observation), temp_dir)
            if not observation.get.get("open"):
                return pin(edges.toDF("node", "group_id"), folder)
            has_hot_nodes = observation.get["most"] > get_rows_per_task(
                edges.sparkSession
            )
            join_fn = (
                partial(lookup, row_id="other", counts=node_stats)
                if has_hot_nodes
                else lookup
            )
            large_star_edges = pin(_large_star(edges, node_stats, join_fn), temp_dir)
            edges = pin(_small_star(large_star_edges, join_fn), temp_dir)


def find_linked_groups(links: DataFrame, member_col: str, value_col: str) -> DataFrame:
    """Group members that share a non-null `value_col`, directly or transitively.

    Returns `member_col` and `group_id`, the group's minimum member, for every member except that
    minimum. Members sharing a value are linked to the minimum among them rather than pairwise.
    """
    value_stats = links.groupBy(value_col).agg(
        F.min(member_col).alias("other"), F.count(F.lit(1)).alias(KEY_ROWS)
    )
    with temporary_folder(links.sparkSession) as temp_dir:
        shared_values = pin(value_stats.filter(F.col(KEY_ROWS) > 1), temp_dir)
        edges = lookup(
            links,
            shared_values,
            [value_col],
            "inner",
            row_id=member_col,
            counts=shared_values,
        )
        components = connected_components(
            edges.select(F.col(member_col).alias("node"), "other")
        )
    return components.toDF(member_col, "group_id")
