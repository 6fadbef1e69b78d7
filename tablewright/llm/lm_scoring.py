"""Score documents by how much better a target model predicts them than a background model does.

This is the Moore-Lewis cross-entropy difference. Both models are word bigram models with the same
vocabulary and smoothing. The target model is trained on the target documents, and the background
model on all documents.

The vocabulary and counts grow with the corpus, so they stay distributed. Each block of documents
sends its distinct words and their counts as requests to hash-partitioned shards. Each shard sums
the counts and responds with every word's id and totals. Bigrams are then aggregated the same way.
A frequent word or bigram therefore takes one entry per block, and no text is shuffled.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm import arrays
from tablewright.llm.runtime import stage, stage_result, write_table
from tablewright.llm.texts import iter_blocks, select_texts
from tablewright.sources.scratch import scratch_path, scratch_scope
from tablewright.sources.tasks import Batches, map_arrow_batches, task_count

# Token ids: out-of-vocabulary word, document boundary, and the first vocabulary word.
_UNKNOWN, _BOUNDARY, _FIRST_WORD = 0, 1, 2
_BLOCK_BYTES = 6 << 20
_TOKENS_PER_SHARD = 1 << 21
_WORDS_PER_SHARD = 1 << 20
_MODELS = ("target", "background")

_BLOCK_SCHEMA = "doc_ids array<long>, in_target array<boolean>, tokens binary"
_COUNTS_SCHEMA = "target binary, background binary"
_MESSAGE_SCHEMA = f"block long, shard int, {_COUNTS_SCHEMA}"


def cross_entropy_difference(
    docs: DataFrame, in_target: Column, min_count: int = 2, smoothing: float = 200.0
) -> DataFrame:
    """Score every document. A lower ``score`` means it is closer to the ``in_target`` documents.

    Returns ``doc_id``, ``n_tokens``, the mean ``target_loss`` and ``background_loss`` in bits per
    token, and their difference ``score``. Texts are ASCII-lowercased, split on ASCII whitespace and
    terminated with a boundary token. The vocabulary is uncapped and holds every word that occurs
    at least ``min_count`` times in the target; all other words map to a single unknown token.

        P(w) = (count(w) + 1) / (tokens + vocabulary size)
        P(w | v) = (count(v w) + smoothing * P(w)) / (count(v) + smoothing)

    Counts exclude the token being scored (leave-one-out), so neither model benefits from having
    seen it. A null or empty text has only the boundary token, and texts are never truncated. A null
    ``in_target`` is treated as false, and with no target documents all words are unknown. Rows with
    a null id are dropped, and duplicate rows are each counted and returned. Other columns are
    ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    texts_df = select_texts(
        docs, F.coalesce(in_target, F.lit(False)).alias("in_target")
    )

    def build_scores() -> DataFrame:
        encoded_df, vocab_size = _encode_corpus(texts_df, max(min_count, 1))
        kind_counts = _count_tokens_by_kind(encoded_df)
        totals_df = _compute_bigram_totals(encoded_df, int(kind_counts[1].sum()))

        def score_cogroup(block: pa.Table, answers: pa.Table) -> pa.Table:
            return _score_block(block, answers, kind_counts, vocab_size, smoothing)

        return (
            encoded_df.groupBy("block")
            .cogroup(totals_df.groupBy("block"))
            .applyInArrow(
                score_cogroup,
                "doc_id long, n_tokens long, target_loss double, background_loss double",
            )
            .withColumn("score", F.col("target_loss") - F.col("background_loss"))
        )

    return stage_result(spark, build_scores)


def _pack_values(values: np.ndarray) -> pa.BinaryArray:
    return arrays.pack_varints(values, np.array([0, len(values)]))


def _unpack_column(table: pa.Table, name: str) -> np.ndarray:
    return arrays.unpack_varints(table[name].combine_chunks())[0]


def _iter_rows(batches: Batches) -> Iterator[pa.Table]:
    return (pa.table(batch.slice(i, 1)) for batch in batches for i in range(len(batch)))


def _assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each hash to a shard id. The mapping preserves hash order."""
    return ((hashes >> 32) * np.uint64(shards) >> 32).astype(np.min_scalar_type(shards))


def _build_shard_messages(
    block: pa.Table, shard: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build one row per shard with its slice of each column. ``shard`` must be sorted ascending."""
    offsets = arrays.group_offsets(shard)
    return pa.record_batch(
        {
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "shard": shard[offsets[:-1]].astype(np.int32),
            **{
                name: arrays.pack_varints(values, offsets)
                for name, values in columns.items()
            },
        }
    )


class _Tokens(NamedTuple):
    """A block's local token ids, document offsets and per-token target mask."""

    numbers: np.ndarray
    offsets: np.ndarray
    in_target: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "_Tokens":
        local_ids = _unpack_column(block, "tokens")
        offsets = np.append(0, np.flatnonzero(local_ids == _BOUNDARY) + 1)
        return cls(
            local_ids,
            offsets,
            np.repeat(block["in_target"][0].as_py(), np.diff(offsets)),
        )

    def bigrams(self) -> np.ndarray:
        """Pack each token with its predecessor. The first wraps to the block's final boundary."""
        return (np.roll(self.numbers, 1) << 32) | self.numbers


def _encode_corpus(texts_df: DataFrame, min_count: int) -> tuple[DataFrame, int]:
    """Return the blocks with their global word ids and total counts, and the vocabulary size."""
    spark = texts_df.sparkSession
    path = scratch_path(spark, "coded")
    with scratch_scope(spark):
        blocks_df = map_arrow_batches(
            texts_df, _tokenize_blocks, f"{_BLOCK_SCHEMA}, hashes binary, n_words long"
        )
        blocks_df = stage(
            blocks_df.withColumn("block", F.monotonically_increasing_id())
        )
        shards = task_count(
            spark, blocks_df.agg(F.sum("n_words")).first()[0] or 0, _WORDS_PER_SHARD
        )
        requests_df = map_arrow_batches(
            blocks_df,
            partial(_build_word_requests, shards=shards),
            f"{_MESSAGE_SCHEMA}, hashes binary",
        )
        resolve_requests = partial(
            _resolve_word_requests, shards=shards, min_count=min_count
        )
        schema = f"{_MESSAGE_SCHEMA}, ids binary, new_words long"
        responses_df = stage(
            map_arrow_batches(
                requests_df.repartitionById(shards, "shard"), resolve_requests, schema
            )
        )
        schema = f"block long, {_BLOCK_SCHEMA}, ids binary, {_COUNTS_SCHEMA}, kinds array<long>"
        cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
        encoded_df = write_table(cogrouped.applyInArrow(_encode_block, schema), path)
        return encoded_df, _FIRST_WORD + (
            responses_df.agg(F.sum("new_words")).first()[0] or 0
        )


def _tokenize_blocks(batches: Batches) -> Batches:
    for block in iter_blocks(batches, _BLOCK_BYTES):
        words = block.lowered().words()
        word_indices, hashes = pd.factorize(words.hashes())
        yield pa.record_batch(
            {
                "doc_ids": [block.doc_ids],
                "in_target": [block.rows["in_target"].to_pylist()],
                "tokens": _pack_values(
                    np.insert(word_indices + _FIRST_WORD, words.offsets[1:], _BOUNDARY)
                ),
                "hashes": [hashes.tobytes()],
                "n_words": [len(hashes)],
            }
        )


def _read_hashes(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)


def _build_word_requests(batches: Batches, shards: int) -> Batches:
    for block in _iter_rows(batches):
        tokens, hashes = _Tokens.of(block), _read_hashes(block)
        order = np.argsort(hashes)
        target_counts, background_counts = (
            np.bincount(local_ids, minlength=_FIRST_WORD + len(hashes))[
                _FIRST_WORD + order
            ]
            for local_ids in (tokens.numbers[tokens.in_target], tokens.numbers)
        )
        shard = _assign_shards(hashes[order], shards)
        packed_hashes = arrays.to_binary_array(
            hashes[order], 8 * arrays.group_offsets(shard)
        )
        requests = _build_shard_messages(
            block, shard, target=target_counts, background=background_counts
        )
        yield requests.append_column("hashes", packed_hashes)


def _resolve_word_requests(batches: Batches, shards: int, min_count: int) -> Batches:
    """Yield the global id of each requested word, with total counts for in-vocabulary words."""
    if not (request_batches := list(batches)):
        return
    requests = pa.concat_batches(request_batches)
    _, first_indices, word_indices = np.unique(
        _read_hashes(pa.table(requests)), return_index=True, return_inverse=True
    )
    totals = {}
    for model in _MODELS:
        counts, offsets = arrays.unpack_varints(requests[model])
        totals[model] = np.bincount(word_indices, counts).astype(np.int64)
    vocab_indices = np.flatnonzero(totals["target"] >= min_count)
    # Interleave ids across shards, most frequent words first, as small ids make shorter varints.
    vocab_indices = vocab_indices[
        np.argsort(-totals["background"][vocab_indices], kind="stable")
    ]
    global_ids = np.full(len(first_indices), _UNKNOWN)
    global_ids[vocab_indices] = (
        _FIRST_WORD
        + requests["shard"][0].as_py()
        + shards * np.arange(len(vocab_indices))
    )
    known_positions = np.flatnonzero(global_ids[word_indices] != _UNKNOWN)
    responses = {"block": requests["block"], "shard": requests["shard"]}
    for model, total in totals.items():
        responses[model] = arrays.pack_varints(
            total[word_indices[known_positions]],
            np.searchsorted(known_positions, offsets),
        )
    responses["ids"] = arrays.pack_varints(global_ids[word_indices], offsets)
    responses["new_words"] = np.diff(
        np.searchsorted(np.sort(first_indices[vocab_indices]), offsets)
    )
    yield pa.record_batch(responses)


def _encode_block(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Reassign local token ids in global id order, collapsing all unknown words to one id."""
    tokens, answers = _Tokens.of(block), answers.sort_by("shard")
    resolved_ids = _unpack_column(answers, "ids")
    global_ids = np.arange(_FIRST_WORD + len(resolved_ids))
    global_ids[_FIRST_WORD + np.argsort(_read_hashes(block))] = resolved_ids
    global_ids, local_id_map = np.unique(global_ids, return_inverse=True)
    local_ids = local_id_map[tokens.numbers]
    id_order = np.argsort(resolved_ids[resolved_ids != _UNKNOWN])
    kinds = np.minimum(local_ids, _FIRST_WORD)
    kind_counts = [
        np.bincount(subset, minlength=_FIRST_WORD + 1)
        for subset in (kinds[tokens.in_target], kinds)
    ]
    return pa.table(
        {
            **{name: block[name] for name in ("block", "doc_ids", "in_target")},
            "tokens": _pack_values(local_ids),
            "ids": _pack_values(global_ids),
            **{
                model: _pack_values(_unpack_column(answers, model)[id_order])
                for model in _MODELS
            },
            "kinds": [np.concatenate(kind_counts)],
        }
    )


def _count_tokens_by_kind(encoded_df: DataFrame) -> np.ndarray:
    """Count the unknown, boundary and in-vocabulary tokens for each model."""
    indices = range(len(_MODELS) * (_FIRST_WORD + 1))
    totals = encoded_df.agg(
        *(F.zeroifnull(F.sum(F.col("kinds")[i])) for i in indices)
    ).first()
    return np.array(totals, np.int64).reshape(len(_MODELS), -1)


def _compute_bigram_totals(encoded_df: DataFrame, n_tokens: int) -> DataFrame:
    """Return each model's corpus-wide bigram counts per block and shard, sorted by bigram."""
    shards = task_count(encoded_df.sparkSession, n_tokens, _TOKENS_PER_SHARD)
    build_requests = partial(_build_bigram_requests, shards=shards)
    requests_df = map_arrow_batches(
        encoded_df,
        build_requests,
        f"{_MESSAGE_SCHEMA}, first_gaps binary, seconds binary",
    )
    responses_df = map_arrow_batches(
        requests_df.repartitionById(shards, "shard"),
        _resolve_bigram_requests,
        _MESSAGE_SCHEMA,
    )
    return responses_df.withColumn("shards", F.lit(shards))


def _route_bigrams(
    block: pa.Table, bigrams: np.ndarray, shards: int
) -> tuple[np.ndarray, ...]:
    """Sort bigrams by shard and return the sort order, shard ids and both global token ids."""
    global_ids = _unpack_column(block, "ids")
    first_ids = global_ids[bigrams >> 32]
    second_ids = global_ids[bigrams & 0xFFFFFFFF]
    hashes = arrays.mix64(
        first_ids.view(np.uint64) * arrays.GOLDEN_RATIO_64 + second_ids.view(np.uint64)
    )
    shard = _assign_shards(hashes, shards)
    order = np.argsort(shard, kind="stable")
    return order, shard[order], first_ids[order], second_ids[order]


def _build_bigram_requests(batches: Batches, shards: int) -> Batches:
    for block in _iter_rows(batches):
        tokens = _Tokens.of(block)
        bigrams = tokens.bigrams()
        keys, background_counts = np.unique(bigrams, return_counts=True)
        target_keys, target_key_counts = np.unique(
            bigrams[tokens.in_target], return_counts=True
        )
        target_counts = np.zeros_like(background_counts)
        target_counts[np.searchsorted(keys, target_keys)] = target_key_counts
        order, shard, first_ids, second_ids = _route_bigrams(block, keys, shards)
        deltas = np.diff(first_ids, prepend=0)
        shard_starts = arrays.group_offsets(shard)[:-1]
        deltas[shard_starts] = first_ids[shard_starts]
        counts = {
            "target": target_counts[order],
            "background": background_counts[order],
        }
        yield _build_shard_messages(
            block, shard, **counts, first_gaps=deltas, seconds=second_ids
        )


def _resolve_bigram_requests(batches: Batches) -> Batches:
    if not (request_batches := list(batches)):
        return
    requests = pa.concat_batches(request_batches)
    deltas, offsets = arrays.unpack_varints(requests["first_gaps"])
    prefix_sums = arrays.lengths_to_offsets(deltas)
    first_codes = pd.factorize(
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    )[0]
    second_codes, unique_second_ids = pd.factorize(
        arrays.unpack_varints(requests["seconds"])[0]
    )
    bigram_codes = pd.factorize(first_codes * len(unique_second_ids) + second_codes)[0]
    responses = {"block": requests["block"], "shard": requests["shard"]}
    for model in _MODELS:
        totals = np.bincount(
            bigram_codes, arrays.unpack_varints(requests[model])[0]
        ).astype(np.int64)
        responses[model] = arrays.pack_varints(totals[bigram_codes], offsets)
    yield pa.record_batch(responses)


def _score_block(
    block: pa.Table,
    answers: pa.Table,
    kind_counts: np.ndarray,
    vocab_size: int,
    smoothing: float,
) -> pa.Table:
    tokens = _Tokens.of(block)
    keys, key_indices = np.unique(tokens.bigrams(), return_inverse=True)
    positions = np.empty_like(keys)
    positions[_route_bigrams(block, keys, answers["shards"][0].as_py())[0]] = np.arange(
        len(keys)
    )
    answers = answers.sort_by("shard")
    response_indices = positions[key_indices]
    lengths = np.diff(tokens.offsets)
    scores = {"doc_id": block["doc_ids"][0].values, "n_tokens": lengths}
    for model, counts, self_count in zip(
        _MODELS, kind_counts, (tokens.in_target, 1), strict=True
    ):
        bigram_counts = _unpack_column(answers, model)[response_indices]
        unigram_counts = np.append(counts[:_FIRST_WORD], _unpack_column(block, model))[
            tokens.numbers
        ]
        unigram_probs = (unigram_counts - self_count + 1) / (
            counts.sum() - self_count + vocab_size
        )
        bigram_probs = (bigram_counts - self_count + smoothing * unigram_probs) / (
            np.roll(unigram_counts, 1) - self_count + smoothing
        )
        scores[f"{model}_loss"] = (
            np.add.reduceat(-np.log2(bigram_probs), tokens.offsets[:-1]) / lengths
        )
    return pa.table(scores)
