import random
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm import near_dedup
from tablewright.llm.components import LINK_SCHEMA, connected_components
from tablewright.llm.near_dedup import find_near_duplicate_groups
from tablewright.llm.shingles import UNIVERSE_SIZE, CirculantMinHash, permutations
from tests.llm.corpus import (
    documents,
    replace_random_words,
    lowered,
    random_text,
    make_documents_df,
    split_ascii_words,
)
from tests.support import make_df, tuples


def brute_force(rows, width=5):
    shingles = {}
    for doc_id, text, *_ in rows:
        words = split_ascii_words(lowered(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= 80 * (len(left_set) + len(right_set) - overlap):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(groups[doc_id])) for doc_id in shingles
    )


def test_minhash_signature_uses_circular_shifts_of_one_permutation():
    shingles = np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64)
    initial_perm, shifted = permutations(0, 160)
    circulant_perm = shifted[:, 0]
    elements = initial_perm[shingles % UNIVERSE_SIZE]
    assert np.array_equal(np.sort(circulant_perm), np.arange(UNIVERSE_SIZE))
    expected = [
        circulant_perm[(elements + shift) % UNIVERSE_SIZE].min() for shift in range(160)
    ]
    signature = CirculantMinHash().signature(shingles)
    assert signature.tolist() == expected
    assert (
        0.7 < np.mean(signature == CirculantMinHash().signature(shingles[:2400])) < 0.9
    )


@pytest.mark.usefixtures("as_if_large")
def test_groups_spanning_multiple_tiles_match_brute_force(spark):
    rng = random.Random(3)
    base = random_text(rng, 150)
    boilerplate = random_text(rng, 120)
    variants = [replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(40)]
    pages = [
        f"{boilerplate} {random_text(rng, rng.randint(10, 40))}" for _ in range(30)
    ]
    texts = (
        variants + pages + [replace_random_words(rng, page, 1) for page in pages[:10]]
    )
    rng.shuffle(texts)
    rows = [*documents(), *enumerate(texts, 1000)]
    groups = find_near_duplicate_groups(
        make_documents_df(spark, rows), tile_documents=3
    )
    assert tuples(groups) == brute_force(rows)


def test_uses_inclusive_threshold_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b c d e"),
        (2, "a b c d"),
        (2, "a b c d"),
        (3, "a b c"),
        (None, "a b c"),
    ]
    groups = find_near_duplicate_groups(make_documents_df(spark, rows), shingle_words=1)
    assert tuples(groups) == [(1, 5, 1), (2, 4, 1), (2, 4, 1), (3, 3, 3)]


def test_long_chain_and_star_form_two_connected_components(spark):
    chain = random.Random(4).sample(range(300), 300)
    links = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    links += [(2000, leaf) for leaf in range(1000, 1050)]
    parents = connected_components(
        make_df(spark, LINK_SCHEMA, links), links_per_task=60
    )
    star = [(node, 1000) for node in [*range(1001, 1050), 2000]]
    assert tuples(parents) == [(node, 0) for node in range(1, 300)] + star


def test_prunes_dissimilar_template_pages_before_second_verification(
    spark, monkeypatch
):
    def verify_spy(tiled, *args):
        row_counts.append(tiled.count())
        return verify(tiled, *args)

    template = random_text(random.Random(8), 150)
    verify = near_dedup._verify
    row_counts = []
    rows = [
        (i, " ".join([template, *(f"p{i}w{n}" for n in range(20))])) for i in range(600)
    ]
    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    docs = make_documents_df(spark, [*rows, (600, f"{rows[7][1]} more")])
    groups = find_near_duplicate_groups(docs, tile_documents=20)
    assert tuples(
        groups.filter("doc_id <> component_id"), "doc_id", "component_id"
    ) == [(600, 7)]
    assert row_counts[1] <= 2
