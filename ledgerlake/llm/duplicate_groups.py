"""Compute each item's duplicate group and link count from a link search over distinct content."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.stages import stored
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.joins import lookup
from ledgerlake.operators.skew import KEY_ROWS
from ledgerlake.storage import temporary_folder


def content_digest(*columns: str) -> Column:
    """Return a 128-bit hash of the values in `columns`."""
    return F.struct(
        *[F.xxhash64(F.lit(seed), *columns).alias(f"half_{seed}") for seed in (0, 1)]
    )


def find_duplicate_groups(
    items: DataFrame, id_column: str, find_links: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Append `component_id` and `n_links` to each item, dropping `digest` and `content`.

    Items with the same `digest` are exact duplicates: they link to each other, and only the one
    with the smallest id is searched. Items with a null digest have no links. `find_links` receives
    these representatives (`node`, `copies` and the fields of `content`) and a staging directory,
    and must return a materialized `Links.summary`.
    """
    with temporary_folder(items.sparkSession) as temp_dir:
        items = stored(items, temp_dir)
        linkable = items.filter("digest IS NOT NULL")
        digest_groups = linkable.groupBy("digest").agg(
            F.min(id_column).alias("node"), F.count(F.lit(1)).alias("copies")
        )
        contents = linkable.select(F.col(id_column).alias("node"), "content.*")
        representatives = stored(contents.join(digest_groups, "node"), temp_dir)
        links = find_links(representatives.drop("digest"), temp_dir)
        assignments = (
            representatives.join(connected_components(links, temp_dir), "node", "left")
            .join(
                links.groupBy("node").agg(F.sum("n_links").alias("found")),
                "node",
                "left",
            )
            .selectExpr(
                "digest",
                "coalesce(group_id, node) AS component_id",
                "copies - 1 + coalesce(found, 0) AS n_links",
            )
        )
        key_counts = representatives.withColumnRenamed("copies", KEY_ROWS)
        linked = lookup(
            linkable, assignments, ["digest"], row_id=id_column, counts=key_counts
        )
        unlinkable = items.filter("digest IS NULL").withColumns(
            {"component_id": F.col(id_column), "n_links": F.lit(0).cast("bigint")}
        )
        return stored(unlinkable.unionByName(linked).drop("digest", "content"))
