"""Resample sources to target weights with hash thresholds, using only built-in Spark functions.

Every document has a deterministic hash. To sample a source at 1.4 times its size, each document is
included once, and again if its hash is below the threshold that covers 0.4 of the source's size.
A histogram of sizes by source and hash prefix locates the bucket that contains this threshold.
Only that bucket is split further, until it holds a single document. Documents are never sorted,
and never grouped by source without partial aggregation.

All budgets use the same hashes, so a smaller mix is a subset of a larger one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.runtime import stage
from tablewright.operators.lookups import Lookup, apply_lookups
from tablewright.operators.ordered import number_rows
from tablewright.operators.reshape import union_by_name

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_BITS_PER_LEVEL = 12
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def fixed_weights(weights: Mapping[str | None, float]) -> Weights:
    """Return a transform that assigns weights by source name. Unlisted sources get weight 0."""
    weight = F.coalesce(
        *(
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ),
        F.lit(0),
    )
    return lambda sources_df: sources_df.withColumn("weight", weight)


def round_robin_weights(*weights: float) -> Weights:
    """Return a transform that cycles ``weights`` over sources in code-point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = number_rows(
            sources_df, [F.asc_nulls_last("source")], "rank", after=-1
        ).rows
        index = (F.col("rank") % len(weights)).cast("int")
        return ranked_df.withColumn("weight", F.get(F.lit(list(weights)), index)).drop(
            "rank"
        )

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count per budget, given as a fraction of the total word count.

    Each budget is allocated to sources by weight. A target is capped at ``max_repeats`` times its
    source's size, and the excess is redistributed to the other sources. Each source is within half
    a document of its target. Returns, per document and ``budget``: ``doc_id``, ``source``, ``size``
    (in words), ``source_size``, ``target`` and ``copies``.

    A null source is treated as a separate source. A null or empty text has size 0, and texts are
    never truncated. Rows with a null id are dropped. Duplicate rows are each counted and returned
    with the same copy count. Other columns are ignored, and empty input gives an empty result.
    Sampling depends only on ids and ``seed``, not on partitioning.
    """
    sizes_df = _compute_document_sizes(docs)
    mix_df = _with_copy_counts(sizes_df, sizes_df, weights, budgets, max_repeats, seed)
    return mix_df.select(
        "budget", "doc_id", "source", "size", "source_size", "target", "copies"
    )


def resample_documents(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs`` by its ``mix_sources`` copy count, keeping all columns.

    The copy count follows from the row's hash and its source's threshold, so no text is shuffled.
    """
    valid_df = _select_valid_documents(docs, F.struct("*").alias("row"))
    mix_df = _with_copy_counts(
        valid_df, _compute_document_sizes(docs), weights, [budget], max_repeats, seed
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mix_df.select("row", repeats).select("row.*")


def _select_valid_documents(docs: DataFrame, extra_col: Column) -> DataFrame:
    valid_df = docs.filter(F.col("doc_id").isNotNull())
    return valid_df.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), extra_col
    )


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("long")
    return stage(_select_valid_documents(docs, word_count.alias("size")))


def _with_copy_counts(
    df: DataFrame,
    sizes_df: DataFrame,
    weights: Weights,
    budgets: Sequence[float],
    max_repeats: int,
    seed: int,
) -> DataFrame:
    """Compute hash thresholds from ``sizes_df`` and use them to add ``copies`` to ``df``."""
    doc_hash = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 64 - _HASH_BITS)
    sources_df = weights(
        stage(sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    targets_df = union_by_name(
        [_compute_source_targets(sources_df, budget, max_repeats) for budget in budgets]
    )
    thresholds_df = stage(
        _find_hash_thresholds(sizes_df.withColumn("hash", doc_hash), targets_df)
    )
    joined_df = apply_lookups(
        df, Lookup(thresholds_df, ["source"], "inner", match_nulls=True), like=sizes_df
    )
    return joined_df.withColumn(
        "copies", F.col("passes") + (doc_hash < F.col("threshold")).cast("long")
    )


def _compute_source_targets(
    sources_df: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target, full ``passes`` and remaining word count (``wanted``)."""
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * max_repeats
    allocation, prev_capped_count = F.lit(0.0), None
    while True:
        is_capped = allocation > cap
        total_words, capped_count, capped_words, uncapped_weight = sources_df.agg(
            F.zeroifnull(F.sum("source_size")),
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        allocation = weight * (budget * total_words - capped_words) / uncapped_weight
        prev_capped_count = capped_count
    target = F.least(allocation, cap.cast("double"))
    passes = F.zeroifnull(F.floor(F.try_divide(target, "source_size")))
    return sources_df.select(
        F.lit(float(budget)).alias("budget"),
        "source",
        "source_size",
        target.alias("target"),
        passes.alias("passes"),
        (target - passes * F.col("source_size")).alias("wanted"),
    )


def _find_hash_thresholds(hashed_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Find each target's hash ``threshold``, below which documents supply its remaining words."""
    plan_cols = ["budget", "source", "source_size", "target", "passes"]
    resolved_dfs = [
        targets_df.filter(F.col("wanted") <= 0).select(
            *plan_cols, F.lit(0).alias("threshold")
        )
    ]
    boundaries_df = targets_df.filter(F.col("wanted") > 0).withColumn(
        "bucket", F.lit(0).cast("long")
    )
    has_single_hash = F.col("least") == F.col("greatest")
    should_round_up = 2 * F.col("wanted") >= F.col("words")
    threshold = (F.col("least") + should_round_up.cast("long")).alias("threshold")
    for suffix_bits in range(_HASH_BITS, 0, -_BITS_PER_LEVEL):
        refined_df = stage(
            _refine_boundary_buckets(hashed_df, boundaries_df, plan_cols, suffix_bits)
        )
        resolved_dfs.append(
            refined_df.filter(has_single_hash).select(*plan_cols, threshold)
        )
        boundaries_df = refined_df.filter(~has_single_hash).select(
            *plan_cols, "wanted", "bucket"
        )
        if boundaries_df.isEmpty():
            break
    return union_by_name(resolved_dfs)


def _refine_boundary_buckets(
    hashed_df: DataFrame,
    boundaries_df: DataFrame,
    plan_cols: list[str],
    suffix_bits: int,
) -> DataFrame:
    """Return the sub-bucket of each boundary bucket where the running total reaches ``wanted``."""

    def get_bucket(bits: int) -> Column:
        return F.shiftright("hash", bits).alias("bucket")

    candidates_df = apply_lookups(
        hashed_df.select("source", "size", "hash", get_bucket(suffix_bits)),
        Lookup(boundaries_df, ["source", "bucket"], "inner", match_nulls=True),
    )
    histogram_df = candidates_df.groupBy(
        *plan_cols, "wanted", get_bucket(suffix_bits - _BITS_PER_LEVEL)
    ).agg(
        F.sum("size").alias("words"),
        F.min("hash").alias("least"),
        F.max("hash").alias("greatest"),
    )
    running_total = F.sum("words").over(
        Window.partitionBy("budget", "source").orderBy("bucket")
    )
    return histogram_df.withColumn(
        "wanted", F.col("wanted") - (running_total - F.col("words"))
    ).filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("words")))
