from collections import defaultdict

import numpy as np
import pytest

from tablewright.llm import exact_dedup
from tablewright.llm.exact_dedup import (
    KEY_BITS,
    BucketDirectory,
    TextIndex,
    TextKeys,
    find_exact_duplicate_groups,
)
from tests.llm.corpus import documents, lowered, make_documents_df
from tests.support import tuples

GROUP = ("doc_id", "keep_id", "group_size")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[lowered(text)].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids)) for ids in groups.values() for doc_id in ids
    )


def test_directory_grows_to_split_only_overfull_buckets():
    directory = BucketDirectory(np.array([0]))
    directory.split_overfull(np.array([9, 9, 1, 1, 1, 1, 1, 1]), capacity=10)
    assert (directory.depth, directory.slots.tolist()) == (3, [3, 3, 2, 2, 1, 1, 1, 1])
    slot_width = 1 << KEY_BITS - 3
    bucket_starts = directory.first_keys(np.arange(8) * slot_width + 5) // slot_width
    assert bucket_starts.tolist() == [0, 1, 2, 2, 4, 4, 4, 4]


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path, as_if_large):
    index = TextIndex(spark, str(tmp_path), TextKeys(bits=3), bucket_bytes=20_000)
    assert tuples(
        index.add(make_documents_df(spark, documents())), *GROUP
    ) == brute_force(documents())
    assert index.entries().select("key").distinct().count() == 8


@pytest.mark.parametrize("region_bits", [exact_dedup.REGION_BITS, 4])
def test_incremental_batch_finds_duplicates_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch, region_bits
):
    def add_batch(rows):
        return tuples(index.add(make_documents_df(spark, rows)), *GROUP)

    monkeypatch.setattr(exact_dedup, "REGION_BITS", region_bits)
    index = TextIndex(spark, str(tmp_path), bucket_bytes=8_000)
    first_batch = documents()[::3]
    second_batch = documents()[1::3] + documents()[2::3]
    assert add_batch(first_batch) == brute_force(first_batch)
    initial_bucket_count = index.buckets().count()
    new_ids = {row[0] for row in second_batch}
    assert add_batch(second_batch) == [
        row for row in brute_force(documents()) if row[0] in new_ids
    ]
    files = set(tuples(index.buckets(), "file"))
    assert len(files) > initial_bucket_count
    assert add_batch([(1000, "One")]) == [(1000, 1000, 3)]
    assert len(files & set(tuples(index.buckets(), "file"))) > len(files) // 2


def test_counts_duplicate_rows_and_ignores_null_ids(spark):
    docs = make_documents_df(spark, [(1, "a"), (1, "a"), (None, "a"), (2, "A")])
    groups = find_exact_duplicate_groups(docs, ignore_case=False)
    assert tuples(groups, *GROUP) == [(1, 1, 2), (1, 1, 2), (2, 2, 1)]
