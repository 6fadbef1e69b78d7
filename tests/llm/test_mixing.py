import random
from collections import Counter, defaultdict

import pytest

from tablewright.llm import queries
from tablewright.llm.mixing import (
    fixed_weights,
    mix_sources,
    resample_documents,
    round_robin_weights,
)
from tests.llm.corpus import documents, make_documents_df, split_ascii_words
from tests.support import get_physical_plan


def brute_force_targets(rows):
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(split_ascii_words(text))
    ranked = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(ranked)}
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_near_targets(mix):
    by_source = defaultdict(list)
    for row in mix:
        by_source[row.source].append(row)
    for rows in by_source.values():
        sampled_size = sum(row.size * row.copies for row in rows)
        assert (
            abs(sampled_size - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert max(row.copies for row in rows) <= min(
            3, min(row.copies for row in rows) + 1
        )


def test_sampled_source_sizes_approximate_capped_targets(spark, odd_texts):
    result = queries.source_mix(spark, odd_texts)
    mix = result.collect()
    sizes = sorted((row[0], len(split_ascii_words(row[1]))) for row in documents())
    assert sorted((row.doc_id, row.size) for row in mix) == sizes
    targets = {row.source: row.target for row in mix}
    assert targets == pytest.approx(brute_force_targets(documents()))
    assert_near_targets(mix)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)


def test_mixes_are_nested_across_budgets_and_independent_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(8)
    rows = [
        (i, "w " * rng.randint(0, 9), None, rng.choice("aaaab")) for i in range(30_000)
    ]
    budgets = (0.1, 0.5, 1.5)
    mix = mix_sources(
        make_documents_df(spark, rows), round_robin_weights(3, 1), budgets
    ).collect()
    mixes = [sorted(row for row in mix if row.budget == budget) for budget in budgets]
    for budget_mix in mixes:
        assert_near_targets(budget_mix)
    assert all(a.copies <= b.copies <= c.copies for a, b, c in zip(*mixes, strict=True))
    repartitioned = mix_sources(
        make_documents_df(spark, rows, partitions=7), round_robin_weights(3, 1), [0.5]
    )
    assert sorted(repartitioned.collect()) == mixes[1]


def test_resampling_repeats_rows_and_preserves_all_columns(spark):
    rows = [(1, "w", None, None), (1, "w", None, None), (2, "w " * 9, None, "unwanted")]
    docs = make_documents_df(
        spark, [*rows, (3, None, None, "empty"), (None, "w", None, None)]
    )
    resampled = resample_documents(docs, fixed_weights({None: 1, "empty": 5}))
    assert resampled.collect() == docs.filter("doc_id = 1").collect() * 3


def test_query_samples_documents_in_hash_order(spark, text_folder):
    hash_expr = "shiftrightunsigned(xxhash64(doc_id, 0), 4) AS hash"
    mix = queries.source_mix(spark, text_folder).selectExpr(hash_expr, "*")
    running_totals = Counter()
    for row in sorted(mix.filter("size > 0").collect()):
        epochs, remainder = divmod(row.target, row.source_size)
        assert row.copies == epochs + (
            2 * (remainder - running_totals[row.source]) >= row.size
        )
        running_totals[row.source] += row.size
