import random
from collections import Counter
from itertools import combinations
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from tablewright.operators.spelling import find_fuzzy_match_edges, cluster_spellings
from tests.support import make_df, get_physical_plan, tuples


def within_edit_distance(left, right, max_edits):
    prefix_length = len(commonprefix([left, right]))
    left, right = left[prefix_length:], right[prefix_length:]
    if not (left and right and max_edits):
        return max(len(left), len(right)) <= max_edits
    return any(
        within_edit_distance(left[i:], right[j:], max_edits - 1)
        for i, j in [(0, 1), (1, 0), (1, 1)]
    )


def reference_groups(spellings, max_edits):
    counts = Counter(filter(None, spellings))
    normalized = {text: text.strip(" ").encode().lower().decode() for text in counts}
    groups = {text: {text} for text in counts}
    for left, right in combinations(counts, 2):
        if within_edit_distance(normalized[left], normalized[right], max_edits):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            text,
            counts[text],
            min(group, key=lambda spelling: (-counts[spelling], spelling)),
            len(group),
        )
        for text, group in groups.items()
        if len(group) > 1
    )


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_clusters_match_brute_force_reference_across_string_lengths(spark, edits):
    # Generate strings from a small alphabet, each with progressively mutated variants.
    rng, alphabet, spellings = (
        random.Random(edits),
        "abAÉé😀 \0",
        [None, "", " ", "  ", "a" * 70],
    )
    for length in [*range(1, 70), *range(9, 16), *range(45, 52), 300, 5000]:
        text = "".join(rng.choices(alphabet, k=length))
        for _ in range(5):
            spellings += [text] * rng.randint(1, 2)
            for _ in range(rng.randint(1, edits + 1)):
                index = rng.choice([0, len(text), rng.randint(0, len(text))])
                text = (
                    text[:index]
                    + rng.choice(["", *alphabet[:2]])
                    + text[index + rng.randint(0, 1) :]
                )
    spellings += ["a" * 71, "A" * 71, "a" * 35 + "é" + "a" * 34]
    rows = [("name", text) for text in spellings] + [("other", "a" * 72)]
    clusters_df = cluster_spellings(
        make_df(spark, "scope string, spelling string", rows), edits
    )
    assert tuples(clusters_df) == [
        ("name", *row) for row in reference_groups(spellings, edits)
    ]


def test_large_fuzzy_match_cluster_avoids_all_pairs_join(spark):
    rows = [("name", "li" + chr(0x4E00 + node), node) for node in range(5000)]
    edges_df = find_fuzzy_match_edges(
        make_df(spark, "scope string, text string, node long", rows), edits=1
    )
    assert tuples(edges_df.groupBy("target").agg(F.count("*"))) == [(0, 4999)]
    assert "Cartesian" not in get_physical_plan(
        edges_df
    ) and "NestedLoop" not in get_physical_plan(edges_df)
