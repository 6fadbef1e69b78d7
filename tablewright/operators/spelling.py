"""Cluster strings by edit distance without an all-pairs comparison.

An edit inserts, deletes or replaces one code point. Two blocking strategies are used, and neither
misses a matching pair:

- Short strings are expanded into all patterns with one wildcard per edit, where a wildcard matches
  zero or one character. Two strings match if and only if they share a pattern, so all strings with
  a pattern are linked to one representative, without generating or verifying candidate pairs.
- Long strings would have too many patterns, so they use q-gram prefix filtering. An edit changes
  at most q q-grams, so two matching strings share one of the ``q * edits + 1`` rarest q-grams of
  each. Only those candidate pairs are verified.
"""

from math import comb
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.graphs import find_component_roots
from tablewright.operators.lookups import Lookup, apply_lookups
from tablewright.sources.scratch import materialize

# Maximum number of wildcard patterns for a string to be treated as short.
PATTERNS_PER_TEXT = 100

_MIN_QGRAM_SIZE = 4


def cluster_spellings(df: DataFrame, edits: int = 1) -> DataFrame:
    """Cluster the spellings in each ``scope`` into connected components of fuzzy matches.

    ``df`` has ``scope`` and ``spelling`` columns. Null and empty spellings are ignored, and the
    rest are compared after trimming spaces and lowercasing ASCII letters. Returns every spelling in
    a cluster of two or more, with its ``occurrences``, the ``group_size``, and the cluster's
    canonical ``main_spelling``: the most frequent one, with ties going to the smallest.
    """
    by_spelling = df.filter(F.col("spelling") != "").groupBy("scope", "spelling")
    spellings = materialize(by_spelling.agg(F.count("*").alias("occurrences")))
    spellings = spellings.withColumn("text", _normalize_spelling(F.col("spelling")))
    distinct_texts = spellings.select("scope", "text").distinct()
    nodes = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )
    roots = find_component_roots(find_fuzzy_match_edges(nodes, edits))
    components = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    members = materialize(
        apply_lookups(spellings, Lookup(components, ["scope", "text"], "inner"))
    )
    canonical = F.min(F.struct(-F.col("occurrences"), "spelling"))["spelling"].alias(
        "main_spelling"
    )
    clusters = members.groupBy("root").agg(canonical, F.count("*").alias("group_size"))
    clustered = apply_lookups(
        members, Lookup(clusters.filter("group_size > 1"), ["root"], "inner")
    )
    return clustered.select(
        "scope", "spelling", "occurrences", "main_spelling", "group_size"
    )


def find_spelling_corrections(
    df: DataFrame, edits: int = 1, min_frequency_ratio: int = 10
) -> DataFrame:
    """Return the ``cluster_spellings`` rows that can safely be corrected to ``main_spelling``.

    A cluster may contain several valid names, such as Iran and Iraq, or link dissimilar ones
    transitively. A spelling is therefore corrected only if it differs from the canonical one just
    in case and surrounding spaces, or if it is within ``edits`` of the canonical one and that is at
    least ``min_frequency_ratio`` times as frequent.
    """
    clusters = materialize(cluster_spellings(df, edits))
    is_canonical = F.col("spelling") == F.col("main_spelling")
    canonical = clusters.filter(is_canonical).selectExpr(
        "scope", "main_spelling", "occurrences AS main_count"
    )
    variants = apply_lookups(
        clusters.filter(~is_canonical),
        Lookup(canonical, ["scope", "main_spelling"], "inner"),
    )
    distance = F.levenshtein(
        _normalize_spelling(F.col("spelling")),
        _normalize_spelling(F.col("main_spelling")),
        edits,
    )
    is_rare = F.col("occurrences") * min_frequency_ratio <= F.col("main_count")
    corrections = variants.filter((distance == 0) | ((distance > 0) & is_rare))
    return corrections.select("scope", "spelling", "occurrences", "main_spelling")


def apply_spelling_corrections(
    df: DataFrame, column: str, corrections: DataFrame
) -> DataFrame:
    """Replace each ``spelling`` in a column with its ``main_spelling``, leaving other values as is.

    If a spelling has several corrections, the smallest is used so the join never duplicates rows.
    """
    by_spelling = corrections.groupBy(F.col("spelling").alias(column))
    joined = apply_lookups(
        df, Lookup(by_spelling.agg(F.min("main_spelling").alias("_main")), [column])
    )
    return joined.withColumn(column, F.coalesce("_main", column)).drop("_main")


def find_fuzzy_match_edges(nodes: DataFrame, edits: int) -> DataFrame:
    """Return enough fuzzy-match edges to connect all strings within ``edits`` of each other.

    ``nodes`` must be materialized and hold distinct ``scope`` and ``text`` rows, each with a
    numeric ``node`` ID.
    """
    q = _MIN_QGRAM_SIZE
    while (
        0 < edits
        and comb(2 * (edits + 1) * (q + 1) + edits, edits) <= PATTERNS_PER_TEXT
    ):
        q += 1
    # A string of at least this length has a q-gram that no edit touches. The two length ranges
    # overlap so that both strings of any matching pair fall in the same range.
    length_threshold = (edits + 1) * q
    length = F.length("text")
    pattern_edges = _match_by_patterns(
        nodes.filter(length < length_threshold + edits), edits
    )
    return pattern_edges.unionByName(
        _match_by_qgrams(nodes.filter(length >= length_threshold), edits, q)
    )


def _normalize_spelling(spelling: Column) -> Column:
    return F.translate(F.trim(spelling), ascii_uppercase, ascii_lowercase)


def _match_by_patterns(nodes: DataFrame, edits: int) -> DataFrame:
    patterns = nodes.withColumn("slots", F.array(F.lit(0)))
    for _ in range(edits):
        patterns = (
            patterns.selectExpr(
                "*", "explode(sequence(array_max(slots), length(text))) AS place"
            )
            .selectExpr(
                "*", "explode(if(place < length(text), array(0, 1), array(0))) AS taken"
            )
            .selectExpr(
                "scope",
                "node",
                "overlay(text, '', place + 1, taken) AS text",
                "array_append(slots, place) AS slots",
            )
        )
    # Strings sharing a pattern differ only at its wildcards, so the alphabet bounds window size.
    min_node = F.min("node").over(Window.partitionBy("scope", "text", "slots"))
    edges = patterns.select(F.col("node").alias("source"), min_node.alias("target"))
    return edges.filter(F.col("source") != F.col("target"))


def _match_by_qgrams(nodes: DataFrame, edits: int, q: int) -> DataFrame:
    hashes = f"transform(sequence(1, size - {q - 1}), at -> xxhash64(scope, slice(chars, at, {q})))"
    qgrams = nodes.selectExpr(
        "*", "split(text, '') AS chars", "length(text) AS size"
    ).selectExpr("node", "size", f"explode(array_distinct({hashes})) AS gram")
    qgrams = materialize(qgrams)
    frequencies = Lookup(
        qgrams.groupBy("gram").agg(F.count("*").alias("texts")), ["gram"], "inner"
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy("texts", "gram")
    )
    ranked = apply_lookups(qgrams, frequencies).withColumn("rank", frequency_rank)
    rarest_qgrams = materialize(
        ranked.filter((F.col("rank") <= q * edits + 1) & (F.col("texts") > 1))
    )
    target_qgrams = rarest_qgrams.selectExpr(
        "gram", "node AS target", "size AS target_size"
    )
    candidate_pairs = (
        apply_lookups(
            rarest_qgrams.withColumnRenamed("node", "source"),
            Lookup(target_qgrams, ["gram"], "inner"),
        )
        .filter(f"source > target AND abs(size - target_size) <= {edits:d}")
        .select("source", "target")
        .distinct()
    )
    text_lookups = [
        Lookup(
            nodes.selectExpr(f"node AS {side}", f"text AS {side}_text"), [side], "inner"
        )
        for side in candidate_pairs.columns
    ]
    is_match = F.levenshtein("source_text", "target_text", edits) >= 0
    return (
        apply_lookups(materialize(candidate_pairs), *text_lookups)
        .filter(is_match)
        .select(candidate_pairs.columns)
    )
