"""Find training documents that contain benchmark passages, using a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.positional_index import (
    build_index,
    find_matches,
    get_indexed_documents,
)
from tablewright.llm.runtime import stage_result
from tablewright.sources.scratch import scratch_path


def measure_contamination(
    docs: DataFrame,
    benchmark_items: DataFrame,
    window: int = 13,
    slop: int = 0,
    percent: int = 5,
) -> DataFrame:
    """Build a temporary index of ``docs`` and run ``measure_index_contamination`` on it.

    A null text has no words, and an item without words has no phrases. Texts are indexed without
    truncation. Rows with a null ``doc_id`` are dropped. Rows that share a ``doc_id`` are each
    returned with their combined hits. An item with a null id contributes hits but is not listed,
    and duplicate items count once. Other columns are ignored. Empty ``docs`` produces an empty
    result, and empty ``benchmark_items`` produces no hits.
    """

    def index_and_measure() -> DataFrame:
        index = build_index(docs, scratch_path(docs.sparkSession, "positions"))
        return measure_index_contamination(
            index, benchmark_items, window, slop, percent
        )

    return stage_result(docs.sparkSession, index_and_measure)


def measure_index_contamination(
    index: DataFrame,
    benchmark_items: DataFrame,
    window: int = 13,
    slop: int = 0,
    percent: int = 5,
) -> DataFrame:
    """Measure how much of each indexed document is covered by matches from ``find_matches``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any match), the sorted matching
    ``item_ids``, and ``contaminated``, which is true if there is a hit and matches cover at least
    ``percent`` percent of the words.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    hits = (
        find_matches(index, benchmark_items, window, slop)
        .withColumn(
            "new",
            F.greatest(F.col("end") - F.greatest("start", previous_max_end), F.lit(0)),
        )
        .groupBy("doc_id")
        .agg(
            F.sum("new").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = F.zeroifnull("n_hit")
    return (
        get_indexed_documents(index)
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )
