import random
from base64 import b64decode
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise, product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablewright.llm import queries
from tablewright.llm.tables import read_table, tokenizer_file
from tablewright.llm.token_alignment import align_tokens, link_counts, link_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, write_tables
from tests.support import tuples


def files():
    return list(map(tokenizer_file, queries.ALIGNED_TOKENIZERS))


@cache
def tokenizers():
    """Return both tokenizers and their ID-to-bytes lookups. A's is read from its tiktoken file."""
    a = Tokenizer.from_file(files()[0])
    b = SentencePieceProcessor(model_file=files()[1])
    a.encode_special_tokens = True
    ranks = map(
        str.split,
        Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_text().splitlines(),
    )
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(map(b.id_to_piece, range(b.vocab_size())))
    ]
    return a, b, {int(rank): b64decode(entry) for entry, rank in ranks}, b_bytes


def reference_groups(text):
    a, b, *vocabs = tokenizers()
    ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
    tokens = [
        [vocab[token_id] for token_id in side]
        for vocab, side in zip(vocabs, ids, strict=True)
    ]
    if not text or any(b"".join(side) != f" {text}".encode() for side in tokens):
        return []
    a_boundaries, b_boundaries = (
        {end: index for index, end in enumerate(accumulate(map(len, side), initial=0))}
        for side in tokens
    )
    return [
        (
            ids[0][a_boundaries[start] : a_boundaries[end]],
            ids[1][b_boundaries[start] : b_boundaries[end]],
        )
        for start, end in pairwise(sorted(a_boundaries.keys() & b_boundaries.keys()))
    ]


def reference_report(rows):
    """Return the expected query rows and the document frequency of each token pair."""
    doc_groups = [reference_groups(text) for _, text in rows]
    doc_links = []
    max_doc_freqs = Counter()
    for groups in doc_groups:
        doc_links.append(Counter())
        for group in groups:
            for (a, a_count), (b, b_count) in product(
                *(Counter(side).items() for side in group)
            ):
                doc_links[-1][a, b] += a_count * b_count
    doc_freqs = Counter(pair for links in doc_links for pair in links)
    for (a, _), doc_freq in doc_freqs.items():
        max_doc_freqs[a] = max(max_doc_freqs[a], doc_freq)
    report = []
    for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links, strict=True):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best_links = sum(
            count
            for pair, count in links.items()
            if doc_freqs[pair] == max_doc_freqs[pair[0]]
        )
        total_doc_freq = sum(count * doc_freqs[pair] for pair, count in links.items())
        digest = serialized and sha256(serialized.encode()).hexdigest()
        report.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                links.total(),
                n_best_links,
                total_doc_freq,
                digest,
            )
        )
    return sorted(report), doc_freqs


@cache
def tricky_rows():
    """Generate synthetic edge cases where tokenizers may disagree on word boundaries."""
    rng = random.Random(6)
    parts = [
        *" " * 12,
        *"\n\r\t\v\f\x1c\x85\xa0   　\0.,;{}'’«é語😀ﬁ1",
        *(
            "the",
            "ing",
            "'s",
            "'ll",
            "Привет",
            "こん",
            "<s>",
            "<unk>",
            "<0x41>",
            "<|endoftext|>",
        ),
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    repetitive_texts = [pattern * 60_000 for pattern in ("er", "x", " ")]
    rows = list(
        enumerate(
            [*random_texts, *EDGE_CASE_TEXTS, *repetitive_texts, "a ▁ b", "▁", " ", "a"]
        )
    )
    return [*rows, rows[0], (0, "the same id")]


def test_query_matches_full_text_reference_alignment(spark, text_folder):
    rows = tuples(read_table(spark, text_folder, "documents"), "doc_id", "text")
    assert (
        tuples(queries.tokenizer_alignment(spark, text_folder))
        == reference_report(rows)[0]
    )


def test_alignment_handles_whitespace_special_tokens_and_duplicate_ids(spark, tmp_path):
    docs = [(*row, None, None, None) for row in [*tricky_rows(), (None, "no id")]]
    result_df = queries.tokenizer_alignment(
        spark, write_tables(spark, tmp_path, documents=docs)
    )
    assert tuples(result_df) == reference_report(tricky_rows())[0]
    assert not result_df.filter("n_links > 10000000").isEmpty()


@pytest.fixture(scope="module")
def aligned(spark):
    return align_tokens(make_documents_df(spark, tricky_rows()), *files())


@pytest.mark.parametrize("broadcast_pairs", [0, 100])
def test_link_statistics_match_reference_above_broadcast_limit(
    aligned, as_if_large, broadcast_pairs
):
    stats_df = link_statistics(aligned, broadcast_pairs).drop("row")
    assert tuples(stats_df) == [row[:-1] for row in reference_report(tricky_rows())[0]]


def test_token_pair_is_counted_once_per_document(aligned):
    doc_freqs = {
        (a, b): doc_freq for a, b, doc_freq, _ in link_counts(aligned).collect()
    }
    assert doc_freqs == reference_report(tricky_rows())[1]
