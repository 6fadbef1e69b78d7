"""Encode the same texts with a byte-level BPE tokenizer and a SentencePiece model on executors."""

import json
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablewright.llm import arrays
from tablewright.llm.texts import Block
from tablewright.llm.tokenizing import WordCache

ID_BITS = 20

_SPACE_MARK = "▁"
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 4096

# Lookup table: True for byte values that cannot start a UTF-8 whitespace character.
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


class Tokens(NamedTuple):
    """Flattened token ids from one tokenizer. The ids of word i start at ``offsets[i]``."""

    ids: np.ndarray
    byte_lengths: np.ndarray
    offsets: np.ndarray


class TokenizerPair:
    """Encodes texts with tokenizer A (byte-level BPE) and tokenizer B (SentencePiece).

    A receives each text with a leading space; B adds that space itself. If neither tokenizer merges
    across word boundaries, each distinct word is encoded once and cached, which produces the same
    ids several times faster.
    """

    def __init__(self, a_file: str, b_file: str) -> None:
        self._a = Tokenizer.from_file(a_file)
        self._b = SentencePieceProcessor(model_file=b_file)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._spellings = [
            _byte_level_vocab_bytes(self._a),
            _sentencepiece_vocab_bytes(self._b),
        ]
        if max(map(len, self._spellings)) > 1 << ID_BITS:
            raise ValueError(f"A vocabulary has more than 2^{ID_BITS} entries.")
        self._lengths = [
            pc.binary_length(vocab).to_numpy() for vocab in self._spellings
        ]
        self._known = WordCache()
        self.by_words = _splits_at_spaces(self._a) and not any(
            b" " in piece.lstrip(b" ") for piece in self._spellings[1].to_pylist()
        )

    def encode(self, block: Block) -> tuple[Tokens, Tokens, np.ndarray]:
        """Return the tokens from both tokenizers and the word offsets of the texts.

        A text has no words if it is empty or fails to round-trip through either tokenizer.
        """
        words, offsets = self._words(block)
        dict_encoded = words.dictionary_encode()
        data, byte_offsets = arrays.flat_bytes(self._look_up(dict_encoded.dictionary))
        indices = dict_encoded.indices.to_numpy()
        tagged_ids = data.view(np.uint32)
        is_valid = (
            arrays.segment_sums((np.diff(byte_offsets) == 0)[indices], offsets) == 0
        )
        indices = indices[np.repeat(is_valid, np.diff(offsets))]
        tokens = []
        for tag, lengths in enumerate(self._lengths):
            mask = tagged_ids >> ID_BITS == tag
            masked_offsets = 4 * arrays.lengths_to_offsets(mask)[byte_offsets // 4]
            ids_per_word = arrays.to_binary_array(
                tagged_ids[mask] - (tag << ID_BITS), masked_offsets
            )
            ids, id_offsets = arrays.flat_bytes(ids_per_word.take(indices))
            tokens.append(
                Tokens(
                    ids.view(np.uint32), lengths[ids.view(np.uint32)], id_offsets // 4
                )
            )
        return *tokens, arrays.lengths_to_offsets(np.diff(offsets) * is_valid)

    def _words(self, block: Block) -> tuple[pa.BinaryArray, np.ndarray]:
        """Prefix non-empty texts with a space and split before each single space preceding a word."""
        non_empty = np.diff(block.offsets) > 0
        data = np.insert(
            np.frombuffer(block.data, np.uint8), block.offsets[:-1][non_empty], 0x20
        )
        offsets = block.offsets + arrays.lengths_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = data == 0x20
        if self.by_words:
            is_boundary[1:-2] = (
                is_space[1:-1] & ~is_space[:-2] & _IS_WORD_START_BYTE[data[2:]]
            )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        return arrays.to_binary_array(data, starts), np.searchsorted(starts, offsets)

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        cache_indices = self._known.find(words)
        cached_ids = self._known.ids.take(cache_indices)
        misses = words.filter(cache_indices == 0)
        if not len(misses):
            return cached_ids
        starts = range(0, len(misses), _WORDS_PER_CALL)
        ids = pa.concat_arrays(
            [self._tagged_ids(misses[i : i + _WORDS_PER_CALL]) for i in starts]
        )
        is_cacheable = pc.less_equal(pc.binary_length(misses), _MAX_CACHED_WORD_LENGTH)
        self._known.add(misses.filter(is_cacheable), ids.filter(is_cacheable))
        return pc.replace_with_mask(cached_ids, pa.array(cache_indices == 0), ids)

    def _tagged_ids(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each word as A's ids, then B's with a tag bit set; empty if a round trip fails."""
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        # Encode as a single sequence so the library stays on the task's thread.
        a_output = self._a.encode(texts, is_pretokenized=True, add_special_tokens=False)
        b_output = self._b.encode([text[1:] for text in texts], num_threads=1)
        encoded = [
            (
                a_output.ids,
                np.bincount(
                    np.array(a_output.word_ids, np.int64), minlength=len(texts)
                ),
            ),
            (chain.from_iterable(b_output), np.fromiter(map(len, b_output), np.int64)),
        ]
        parts = []
        for tag, (flat_ids, token_counts) in enumerate(encoded):
            ids = np.fromiter(flat_ids, np.uint32)
            offsets = arrays.lengths_to_offsets(token_counts)
            decoded = pc.binary_join(
                arrays.to_list_array(self._spellings[tag].take(ids), offsets), b""
            )
            tagged_ids = arrays.to_binary_array(ids + (tag << ID_BITS), 4 * offsets)
            parts.append(pc.if_else(pc.equal(decoded, words), tagged_ids, None))
        return pc.binary_join_element_wise(*parts, b"").fill_null(b"")


@cache
def pair_for(a_file: str, b_file: str) -> TokenizerPair:
    """Return the ``TokenizerPair`` for the two files, cached per worker."""
    return TokenizerPair(a_file, b_file)


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_standard = config.get("type") == "ByteLevel" and config["use_regex"]
    return (
        is_standard
        and not tokenizer.normalizer
        and all(token.special for token in added_tokens)
    )


def _byte_level_vocab_bytes(tokenizer: Tokenizer) -> pa.BinaryArray:
    # Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_map = dict(enumerate(sorted(set(range(256)) - set(printable)), start=0x100))
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return pa.array(
        [token.translate(byte_map).encode("latin-1", "ignore") for token in tokens]
    )


def _sentencepiece_vocab_bytes(model: SentencePieceProcessor) -> pa.BinaryArray:
    def decode_piece(piece_id: int) -> bytes:
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace(_SPACE_MARK, " ").encode()

    return pa.array(list(map(decode_piece, range(model.vocab_size()))))
