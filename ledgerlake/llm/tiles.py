"""Tiled pairwise comparison within groups of any size, without materializing the pairs.

Each group is hash-partitioned into pages of bounded size, and each pair of pages to compare forms a
tile. A task processes complete tiles, counts each member's links, and returns only a spanning
forest of those links.

Members have columns `group`, `node`, `share` (the fraction of a page they occupy) and `inner`. Two
inner members need not be compared, so a group that is almost entirely inner takes linear time.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrays import run_bounds
from ledgerlake.llm.stages import stored
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.joins import lookup

# Up to this many outer pages, comparing all pages in one sweep is cheaper than two sweeps.
FEW_PAGES = 8

_PAGING_COLUMNS = "group share inner members outer_pages inner_pages page met".split()


class Links:
    """Union-find with link counts over the rows of tiles. Each row represents `weights` copies."""

    def __init__(self, nodes: np.ndarray, weights: np.ndarray):
        self._nodes, self._weights = nodes, weights
        self._roots = np.arange(len(nodes))
        self._counts = np.zeros(len(nodes), np.int64)

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs that are still in different components."""
        return self._roots[left] != self._roots[right]

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        np.add.at(self._counts, left, self._weights[right])
        np.add.at(self._counts, right, self._weights[left])
        while (disconnected := self.apart(left, right)).any():
            left = self._roots[left[disconnected]]
            right = self._roots[right[disconnected]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while (self._roots[self._roots] != self._roots).any():
                self._roots = self._roots[self._roots]

    def summary(self) -> pa.RecordBatch:
        """Return `node`, `other` (its component's minimum node) and `n_links` per linked row."""
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self._roots, self._nodes)
        columns = {
            "node": self._nodes,
            "other": min_nodes[self._roots],
            "n_links": self._counts,
        }
        return pa.record_batch(columns).filter(self._counts > 0)


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows on tile boundaries, buffering each batch's last tile until it is complete."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_start = run_bounds(batch["tile"].to_numpy())[-2]
        if last_start:
            yield batch[:last_start]
        pending = [batch[last_start:]]
    yield from pending


def _compare_tiles(
    find: Callable[[pa.RecordBatch], Links], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_complete_tiles(batches):
        yield find(batch).summary()


def page_counts(members: DataFrame) -> DataFrame:
    """Count `members`, `outer_pages` and `inner_pages` per group. Small groups use one page."""

    def count_pages(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, F.col("share")))), F.count_if(condition)
        )

    outer_pages = count_pages(~F.col("inner"))
    inner_pages = count_pages(F.col("inner"))
    is_large = F.sum("share") > 1
    return members.groupBy("group").agg(
        F.count(F.lit(1)).alias("members"),
        outer_pages.alias("outer_pages"),
        F.when(is_large, inner_pages).otherwise(0).alias("inner_pages"),
    )


def link_within_tiles(
    members: DataFrame,
    find: Callable[[pa.RecordBatch], Links],
    first_sweep: bool = False,
) -> DataFrame:
    """Apply `find` to batches of complete tiles and return the `Links.summary` of each.

    `members` must include the materialized `page_counts` of each group; null means one page. `find`
    receives the non-paging columns plus `tile` and `side`. Two rows in a tile form a pair if their
    sides sum to 0, so no pair is compared twice. With `first_sweep`, pages in groups with more than
    `FEW_PAGES` outer pages are compared only with themselves and the first page.
    """
    outer_pages = F.greatest("outer_pages", F.lit(1))
    inner_pages = F.coalesce("inner_pages", F.lit(0))
    is_inner = F.col("inner") & (inner_pages > 0)
    node_hash = F.xxhash64("node")
    page = F.col("page")
    assigned_page = F.when(
        is_inner, outer_pages + F.pmod(node_hash, inner_pages)
    ).otherwise(F.pmod(node_hash, outer_pages))
    target_pages = F.sequence(
        F.lit(0), F.when(is_inner, outer_pages).otherwise(outer_pages + inner_pages) - 1
    )
    if first_sweep:
        first_sweep_pages = F.array_compact(F.array(F.lit(0), F.when(~is_inner, page)))
        target_pages = F.when(
            (outer_pages > FEW_PAGES) & (page > 0), first_sweep_pages
        ).otherwise(target_pages)
    replicated = members.withColumn("page", assigned_page).withColumn(
        "met", F.explode(target_pages)
    )
    tiled = replicated.withColumns(
        {
            "tile": F.xxhash64("group", F.least(page, "met"), F.greatest(page, "met")),
            "side": F.signum(page - F.col("met")).cast("tinyint"),
        }
    )
    return (
        tiled.drop(*_PAGING_COLUMNS)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_compare_tiles, find), "node bigint, other bigint, n_links bigint"
        )
    )


def _with_largest_component_inner(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Make each group's largest component its inner set, if larger than the current inner set."""
    with_components = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("group_id", "node")
    )
    sizes = with_components.groupBy("group", "component").agg(
        F.count(F.lit(1)).alias("size"), F.count_if("inner").alias("inner_size")
    )
    largest_id = F.when(
        F.max("size") > F.sum("inner_size"), F.max_by("component", "size")
    )
    largest = sizes.groupBy("group").agg(largest_id.alias("top"))
    is_inner = F.coalesce(F.col("component") == F.col("top"), "inner")
    return (
        lookup(with_components, largest, ["group"])
        .withColumn("inner", is_inner)
        .select(*members.columns)
    )


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    find: Callable[[pa.RecordBatch], Links],
    folder: str,
    all_links: bool,
) -> DataFrame:
    """Join `members` to `payloads` on `node` and return their materialized `Links.summary`.

    If `all_links` is False, the result has only enough links to produce the same connected
    components. A first sweep then connects most of a very large group in linear time, and only the
    remaining members are compared with the whole group.
    """
    group_sizes = stored(
        page_counts(members).filter("members > 1 AND outer_pages > 0"), folder
    )
    paged = lookup(members, group_sizes, ["group"], "inner").join(payloads, "node")
    links = stored(link_within_tiles(paged, find, first_sweep=not all_links), folder)
    large_groups = group_sizes.filter(F.col("outer_pages") > FEW_PAGES)
    if all_links or large_groups.isEmpty():
        return links
    remaining = lookup(members, large_groups, ["group"], "left_semi")
    remaining = stored(
        _with_largest_component_inner(remaining, connected_components(links, folder)),
        folder,
    )
    return links.unionByName(
        link_within_groups(remaining, payloads, find, folder, all_links=True)
    )
