"""Cluster near-duplicates from the links found by each task, without materializing all pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.llm.tables import materialize_and_free_shuffles
from tapweave.operators.graphs import find_connected_components
from tapweave.operators.joins import join_null_safe

LINK_COUNTS_SCHEMA = "node long, links long, neighbour long"


class LinkCounter:
    """Counts links among one task's nodes, keeping one edge per node to preserve connectivity."""

    def __init__(self, nodes: pa.Table):
        self._nodes = nodes["node"].to_numpy()
        self._copies = nodes["copies"].to_numpy()
        self._links = np.zeros(len(nodes), np.int64)
        self._roots = self._nodes.copy()

    def link(self, row: int, matched_rows: np.ndarray) -> None:
        """Record links from index `row` to indices `matched_rows`. Pass each pair only once."""
        self._links[row] += self._copies[matched_rows].sum()
        self._links[matched_rows] += self._copies[row]
        roots_to_merge = self._roots[matched_rows]
        if (roots_to_merge != self._roots[row]).any():
            roots_to_merge = np.unique(np.append(roots_to_merge, self._roots[row]))
            self._roots[np.isin(self._roots, roots_to_merge)] = roots_to_merge[0]

    def as_table(self) -> pa.Table:
        """Return the linked nodes as a table matching `LINK_COUNTS_SCHEMA`."""
        table = pa.table(
            {"node": self._nodes, "links": self._links, "neighbour": self._roots}
        )
        return table.filter(self._links > 0)


def collapse_exact_duplicates(docs: DataFrame, *content_columns: str) -> DataFrame:
    """Materialize one row per non-null `digest`, so exact duplicates are searched only once.

    Each row has a unique `node`, the number of `copies`, their smallest `id` and `content_columns`.
    """
    deduplicated = (
        docs.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min("id").alias("id"),
            *(F.first(name, ignorenulls=True).alias(name) for name in content_columns),
        )
    )
    return materialize_and_free_shuffles(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "copies"
    )


def with_components(
    docs: DataFrame, nodes: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add `n_links`, `component_id` and a `kept` flag marking each component's representative.

    Exact duplicates link to each other. A row with a null digest has no links. Null ids are ignored
    when choosing `component_id`; if all ids in a component are null, its `component_id` is null and
    all its rows are kept.
    """
    link_totals = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_roots = (
        nodes.join(link_totals, "node", "left")
        .join(find_connected_components(link_counts), "node", "left")
        .select(
            "digest",
            "id",
            F.coalesce("root", "node").alias("root"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    linked_nodes = materialize_and_free_shuffles(
        nodes_with_roots.where(F.col("n_links") > 0), "components"
    )
    component_ids = linked_nodes.groupBy("root").agg(F.min("id").alias("component_id"))
    components_by_digest = join_null_safe(linked_nodes, component_ids, ["root"]).drop(
        "id", "root"
    )
    component_id = F.coalesce("component_id", "id")
    return docs.join(components_by_digest, "digest", "left").withColumns(
        {
            "n_links": F.zeroifnull("n_links"),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("id")),
        }
    )
