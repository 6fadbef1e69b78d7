"""Remove passages of words that occur more than once in a corpus.

A count-min prefilter selects candidate windows that may be duplicates. Only the candidates are
grouped, by a 128-bit fingerprint of their words. The aggregation returns the few false positives
that occur only once, and all other candidates are duplicates. This avoids using the window as a
join key, so frequent windows cannot skew a join.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tablewright.llm import arrays, count_min
from tablewright.llm.texts import Block, iter_blocks, select_texts, total_bytes
from tablewright.sources.tasks import Batches, map_arrow_batches

_BYTES_PER_WORD = 6


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    counters_per_entry: float = count_min.COUNTERS_PER_ENTRY,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by
    single spaces. Words are split on ASCII whitespace and compared without normalization. All
    occurrences are removed, including repeats within a document. Duplicates are detected on the
    original input, before any removal.

    Null or empty texts have no words, and no words are removed from texts with fewer than
    ``window`` words. Long texts are not truncated. Rows with a null id are dropped. Duplicate rows
    count as repeats of each other and are all returned; rows that share an id have the same
    positions removed. Other columns are ignored, and empty input produces an empty result.
    """
    texts = select_texts(docs)
    gram = (window + 1) // 2
    n_entries = 2 * total_bytes(texts) // (_BYTES_PER_WORD * (window - gram + 2))
    find_runs = partial(_find_word_runs, window=window, gram=gram)
    candidates = count_min.find_repeat_candidates(
        texts, find_runs, n_entries, counters_per_entry
    )
    fingerprints = map_arrow_batches(
        texts.join(candidates, "doc_id"),
        partial(_fingerprint_candidates, window=window),
        "high long, low long, doc_id long, start int",
    )
    unique_windows = (
        fingerprints.groupBy("high", "low")
        .agg(F.count("*"), F.min("doc_id"), F.min("start"))
        .toDF("high", "low", "count", "doc_id", "start")
        .filter(F.col("count") == 1)
        .select("doc_id", "start", F.lit(1).alias("length"))
    )
    annotated_texts = texts.join(candidates, "doc_id", "left").join(
        count_min.collect_runs_per_document(unique_windows, "singles"), "doc_id", "left"
    )
    schema = "doc_id long, n_words long, n_removed long, text string"
    return map_arrow_batches(
        annotated_texts, partial(_remove_passages, window=window), schema
    )


def _find_word_runs(block: Block, window: int, gram: int) -> count_min.Runs:
    words = block.words()
    return count_min.find_anchored_runs(words.hashes(), words.offsets, window, gram)


def _fingerprint_candidates(batches: Batches, window: int) -> Batches:
    for block in iter_blocks(batches):
        words = block.words()
        is_candidate = count_min.window_start_mask(
            block.rows["candidates"], words.offsets, window
        )
        starts = np.flatnonzero(is_candidate)
        data, offsets = arrays.flat_bytes(
            pc.binary_join_element_wise(words.values(), b"", b" ")
        )
        joined_words = data.tobytes()
        extents = zip(
            offsets[starts].tolist(), offsets[starts + window].tolist(), strict=True
        )
        digests = b"".join(
            [xxh3_128_digest(joined_words[start:end]) for start, end in extents]
        )
        digest_halves = np.frombuffer(digests, np.int64)
        row_indices = np.searchsorted(words.offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "high": digest_halves[0::2],
                "low": digest_halves[1::2],
                "doc_id": block.doc_ids[row_indices],
                "start": (starts - words.offsets[row_indices]).astype(np.int32),
            }
        )


def _remove_passages(batches: Batches, window: int) -> Batches:
    for block in iter_blocks(batches):
        words = block.words()
        is_candidate, is_unique = (
            count_min.window_start_mask(block.rows[name], words.offsets, window)
            for name in ("candidates", "singles")
        )
        removed = count_min.window_coverage_mask(
            is_candidate & ~is_unique, words.offsets, window
        )
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "n_words": np.diff(words.offsets),
                "n_removed": arrays.segment_sums(removed, words.offsets),
                "text": words.joined(~removed),
            }
        )
