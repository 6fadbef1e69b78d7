"""Distributed connected components over a graph of document ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.runtime import stage
from tablewright.operators.lookups import Lookup, apply_lookups
from tablewright.sources.scratch import IterationCheckpointer
from tablewright.sources.tasks import Batches, map_arrow_batches

LINKS_PER_TASK = 1 << 21
LINK_SCHEMA = "node long, parent long"


def min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each of the nodes 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its component's root (smallest node) as ``parent``.

    ``links`` is a materialized edge list of ``node`` and a smaller ``parent``. In each iteration,
    a task receives all links of a subset of nodes, at most ``links_per_task``, and contracts them
    into stars rooted at the smallest reachable nodes. Pointer jumping then redirects each link to
    its grandparent. The algorithm converges when no node has two parents or is both a child and a
    parent. Links are partitioned by their larger endpoint, so the root of a large component does
    not become a hot key.
    """
    checkpointer = IterationCheckpointer()
    num_partitions = links.count() // links_per_task + 1
    partition_id = F.pmod(F.xxhash64("node"), F.lit(num_partitions)).cast("int")
    while True:
        stars = checkpointer.advance(
            map_arrow_batches(
                links.repartitionById(num_partitions, partition_id),
                _contract_local_components,
                LINK_SCHEMA,
            )
        )
        unconverged = stage(_find_unconverged_nodes(stars))
        if unconverged.isEmpty():
            return stars
        with_grandparents = apply_lookups(
            stars, Lookup(unconverged.withColumnRenamed("node", "parent"), ["parent"])
        )
        links = with_grandparents.select(
            "node", F.coalesce("above", "parent").alias("parent")
        )


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes that have a parent and another link, with their smallest parent as ``above``."""
    endpoints = F.array(
        F.struct("node", F.col("parent").alias("above")),
        F.struct(F.col("parent").alias("node"), F.lit(None).alias("above")),
    )
    return (
        links.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.min("above").alias("above"), F.count("*").alias("links"))
        .filter(F.col("above").isNotNull() & (F.col("links") > 1))
        .drop("links")
    )


def _contract_local_components(batches: Batches) -> Batches:
    if not (buffered_batches := list(batches)):
        return
    links = pa.Table.from_batches(buffered_batches)
    endpoints = np.concatenate([links["node"].to_numpy(), links["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parents = nodes[min_reachable_nodes(len(nodes), *np.split(node_indices, 2))]
    is_child = parents != nodes
    yield pa.record_batch({"node": nodes[is_child], "parent": parents[is_child]})
