import random
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm import queries
from tablewright.llm.suffix_arrays import (
    SortedStrings,
    compute_lcp_array,
    merge_shards,
    build_suffix_array,
)
from tablewright.llm.suffix_dedup import SHARD_BYTES, remove_repeated_bytes
from tests.llm.corpus import documents, make_documents_df
from tests.llm.test_arrays import no_deadline
from tests.support import tuples


def brute_force(rows, length):
    seen, results = set(), []
    for doc_id, text in sorted(row[:2] for row in rows):
        data = (text or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removed, strict=True)
            if not is_removed
        )
        spans = [(run[0], len(run)) for run in runs]
        results.append((doc_id, len(data), sum(removed), spans, retained))
    return results


@no_deadline
@given(
    st.lists(st.sampled_from([1, 2, 257]), min_size=1, max_size=30), st.integers(1, 5)
)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats):
    text = pattern * repeats
    symbols = np.array(text, np.uint16)
    suffix_array, ranks = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    starts = np.array([0, len(text) // 2])
    lcp = compute_lcp_array(
        symbols, suffix_array, ranks, starts, np.diff([*starts, len(text)]), 40
    )
    suffixes = [[], *(text[start:] for start in suffix_array)]
    expected = [
        min(len(commonprefix(suffixes[i : i + 2])), 40) for i in range(len(text))
    ]
    assert lcp[suffix_array].tolist() == expected


def test_merge_shards_keeps_first_occurrence_of_each_string():
    def make_shard(*entries):
        strings, doc_ids, starts = zip(*entries, strict=True)
        return SortedStrings(
            np.array(strings, "S2"), np.array(doc_ids), np.array(starts)
        )

    merged = merge_shards(
        [
            make_shard((b"a\0", 5, 0), (b"bb", 1, 9)),
            make_shard((b"bb", 1, 3), (b"\xff\xff", 2, 0)),
            make_shard((b"\0a", 7, 7), (b"a\0", 4, 8), (b"bb", 2, 0)),
        ]
    )
    assert list(zip(merged.doc_ids, merged.starts, strict=True)) == [
        (7, 7),
        (4, 8),
        (1, 3),
        (2, 0),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 300])
def test_dedup_matches_brute_force_for_any_shard_size(spark, shard_bytes):
    deduped_df = remove_repeated_bytes(
        make_documents_df(spark, documents()), 100, shard_bytes
    )
    assert tuples(deduped_df) == brute_force(documents(), 100)


def test_dedup_matches_brute_force_on_two_letter_alphabet(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 90))))
        for doc_id in range(60)
    ]
    deduped_df = remove_repeated_bytes(
        make_documents_df(spark, rows), 12, shard_bytes=200
    )
    assert tuples(deduped_df) == brute_force(rows, 12)


def test_duplicate_rows_with_same_id_both_count_as_first_occurrence(spark):
    text = "0123456789"
    rows = [(None, text), (1, text), (1, text), (2, text), (2, "short")]
    deduped_df = remove_repeated_bytes(make_documents_df(spark, rows), 8)
    assert tuples(deduped_df, "doc_id", "n_removed") == [
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 10),
    ]


def test_query_counts_spans_and_hashes_retained_bytes(spark, odd_texts):
    assert tuples(queries.repeated_bytes(spark, odd_texts)) == [
        (*leading_fields, len(spans), sha256(retained).hexdigest())
        for *leading_fields, spans, retained in brute_force(documents(), 100)
    ]
