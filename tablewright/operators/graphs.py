"""Compute reachability, node depth and connected components with iterative joins.

Edges are distinct ``source`` and ``target`` pairs of any type, and may form cycles. Each iteration
is checkpointed to the shared scratch folder, which truncates lineage and limits recomputation after
an executor failure to one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.lookups import Lookup, apply_lookups
from tablewright.operators.reshape import union_by_name
from tablewright.sources.scratch import IterationCheckpointer, materialize


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every reachable source-target pair with its shortest path length in ``hops``.

    The search distance doubles in each iteration. A shortest path longer than ``max_hops`` starts
    with a shortest path of exactly ``max_hops`` hops, so only those are extended, and the closure
    is complete when none remain. Each iteration writes only newly discovered pairs.
    """
    paths = new_paths = materialize(
        edges.select("source", "target", F.lit(1).alias("hops"))
    )
    max_hops = 1
    while not (frontier := new_paths.filter(F.col("hops") == max_hops)).isEmpty():
        prefixes = frontier.select("source", F.col("target").alias("middle"))
        suffix_lookup = Lookup(
            paths.withColumnRenamed("source", "middle"), ["middle"], "inner"
        )
        extended_paths = apply_lookups(prefixes, suffix_lookup).select(
            "source", "target", (F.col("hops") + max_hops).alias("hops")
        )
        pairs = paths.unionByName(extended_paths).groupBy("source", "target")
        new_paths = materialize(
            pairs.agg(F.min("hops").alias("hops")).filter(F.col("hops") > max_hops)
        )
        paths = paths.unionByName(new_paths)
        max_hops = 2 * max_hops
    return paths


def compute_node_depths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its longest path length as ``depth``, null if it reaches a cycle.

    A node's depth is the maximum of its terms, each either resolved (``steps``) or pending
    (``steps`` plus the depth of a ``target``). Each iteration substitutes nodes with at most one
    pending target into the terms that depend on them. This resolves leaves and halves chains while
    keeping the state no larger than the graph. Once an iteration removes no pending terms, all
    remaining ones depend on a cycle.
    """
    checkpointer = IterationCheckpointer()
    terms = checkpointer.advance(
        union_by_name(
            [
                edges.select(
                    F.col("source").alias("node"), "target", F.lit(1).alias("steps")
                ),
                nodes.select("node", F.lit(0).alias("steps")),
            ]
        )
    )
    prev_pending = None
    while (n_pending := terms.filter(F.col("target").isNotNull()).count()) not in (
        0,
        prev_pending,
    ):
        terms = checkpointer.advance(_substitute_terms(terms))
        prev_pending = n_pending
    depth = F.when(F.count("target") == 0, F.max("steps"))
    return terms.groupBy("node").agg(depth.alias("depth"))


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its connected component.

    Edges are undirected. The algorithm alternates the large-star and small-star steps of Kiveris et
    al., which never add edges and in practice converge in a logarithmic number of iterations, even
    on a long chain.
    """
    endpoints = F.greatest("source", "target").alias("node"), F.least(
        "source", "target"
    ).alias("root")
    checkpointer = IterationCheckpointer()
    links = checkpointer.advance(
        edges.select(*endpoints).filter("node <> root").distinct()
    )
    while not _find_unconverged_nodes(links).isEmpty():
        root_lookup = Lookup(
            _min_root_per_node(links).withColumnRenamed("node", "root"), ["root"]
        )
        large_star = apply_lookups(links, root_lookup).select(
            "node", F.coalesce("least", "root").alias("root")
        )
        links = checkpointer.advance(large_star.distinct())
        with_min_root = apply_lookups(
            links, Lookup(_min_root_per_node(links), ["node"], "inner")
        )
        small_star = with_min_root.selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )
        links = checkpointer.advance(small_star.distinct())
    return links


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes that have multiple roots, or both a root and children."""
    endpoints = links.selectExpr("posexplode(array(root, node)) AS (roots, node)")
    degrees = endpoints.groupBy("node").agg(
        F.max("roots").alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1")


def _substitute_terms(terms: DataFrame) -> DataFrame:
    def build_term(target: Column, steps: Column) -> Column:
        return F.struct(target.alias("target"), steps.alias("steps"))

    is_pending = F.col("target").isNotNull()
    summary = terms.groupBy("node").agg(
        F.count("target").alias("targets"),
        F.max(F.when(~is_pending, F.col("steps"))).alias("depth"),
        F.max("target").alias("next_target"),
        F.max(F.when(is_pending, F.col("steps"))).alias("next_steps"),
    )
    substitutions = summary.filter(F.col("targets") <= 1).withColumnRenamed(
        "node", "target"
    )
    # Step counts keep doubling around a cycle. Overflow to null is safe since they are never used.
    resolved = build_term(F.lit(None), F.try_add("steps", "depth"))
    pending = build_term(F.col("next_target"), F.try_add("steps", "next_steps"))
    unchanged = F.array(build_term(F.col("target"), F.col("steps")))
    rewritten = F.when(F.col("targets").isNull(), unchanged).otherwise(
        F.array(resolved, pending)
    )
    return (
        apply_lookups(terms, Lookup(substitutions, ["target"]))
        .select("node", F.inline(rewritten))
        .groupBy("node", "target")
        .agg(F.max("steps").alias("steps"))
    )
