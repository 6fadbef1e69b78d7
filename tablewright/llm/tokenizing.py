"""Tokenize text on executors using a Hugging Face ``tokenizers`` file."""

import re
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tablewright.llm import arrays
from tablewright.llm.texts import Block, Words

_MAX_CACHED_WORDS = 1 << 20
_WORDS_PER_CALL = 256

# Latin and Cyrillic letters unaffected by normalization, and common trailing punctuation.
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿА-я]"
_PUNCTUATION = ".,;:!?"


class Encoder:
    """Encodes whole texts without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token offsets of the texts."""
        return _ids(self._tokenizer, block.texts())


class WordCache:
    """A bounded cache from words to token ids that uses a fifth of the memory of a dict."""

    def __init__(self) -> None:
        self._slots = np.zeros(4 * _MAX_CACHED_WORDS, np.int32)
        self._words = self.ids = pa.array([b""])

    def find(self, words: pa.BinaryArray) -> np.ndarray:
        """Return each word's index in ``ids``, or 0 on a miss. Valid until the next call."""
        if len(self._words) > _MAX_CACHED_WORDS:
            # Evict the newer half, since frequent words tend to be cached early.
            self._words, self.ids = (
                arr[: _MAX_CACHED_WORDS // 2] for arr in (self._words, self.ids)
            )
            self._slots[self._slots >= len(self._words)] = 0
        indices = self._slots[self._slots_of(words)]
        return indices * pc.equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )

    def add(self, words: pa.BinaryArray, ids: pa.BinaryArray) -> np.ndarray:
        """Cache the words, overwriting on hash collisions, and return their indices."""
        if len(ids) != len(words):
            raise ValueError(
                "The tokenizer does not end every word with one marked token."
            )
        indices = self._slots[self._slots_of(words)] = len(self._words) + np.arange(
            len(words)
        )
        self._words = pa.concat_arrays([self._words, words])
        self.ids = pa.concat_arrays([self.ids, ids])
        return indices

    def _slots_of(self, words: pa.BinaryArray) -> np.ndarray:
        data, offsets = arrays.flat_bytes(words)
        return Words(data.tobytes(), offsets[:-1], offsets[1:], None).hashes() % len(
            self._slots
        )


class WordEncoder(Encoder):
    """A caching encoder for tokenizers that lowercase text and use an end-of-word suffix.

    These tokenizers encode words independently, so caching each distinct word produces the same ids
    several times faster. A plain word (letters plus an optional trailing punctuation mark) is
    cached under its lowercased letters and needs only the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._known = WordCache()
        self._model = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        steps = [pre_tokenizers.WhitespaceSplit(), byte_level]
        self._model.pre_tokenizer = pre_tokenizers.Sequence(steps)
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        ] = True
        punct = [
            chr(byte).encode() if chr(byte) in _PUNCTUATION else b""
            for byte in range(256)
        ]
        self._mark_ids = _ids_to_binary(*_ids(tokenizer, punct))

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        words = block.words()
        dict_encoded = words.values().dictionary_encode()
        ids_per_word = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        data, byte_offsets = arrays.flat_bytes(ids_per_word)
        return data.view(np.uint32), byte_offsets[words.offsets] // 4

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        text = words.view(pa.string())
        is_plain = pc.match_substring_regex(
            text, f"^{_LETTER_PATTERN}+[{_PUNCTUATION}]?$"
        )
        letters = pc.utf8_lower(
            pc.ascii_rtrim(pc.if_else(is_plain, text, ""), _PUNCTUATION)
        )
        cache_keys = pc.if_else(
            is_plain, letters.view(pa.binary()), words
        ).dictionary_encode()
        data, offsets = arrays.flat_bytes(words)
        punct_bytes = data[offsets[1:] - 1] * is_plain.to_numpy(zero_copy_only=False)
        ids_per_word = self._look_up(cache_keys.dictionary).take(cache_keys.indices)
        return pc.binary_join_element_wise(
            ids_per_word, self._mark_ids.take(punct_bytes), b""
        )

    def _look_up(self, keys: pa.BinaryArray) -> pa.BinaryArray:
        cache_indices = self._known.find(keys)
        misses = np.flatnonzero(cache_indices == 0)
        is_plain = pc.match_substring_regex(
            keys.take(misses).view(pa.string()), f"^{_LETTER_PATTERN}+$"
        )
        plain_mask = is_plain.to_numpy(zero_copy_only=False)
        for positions, encode in (
            (misses[plain_mask], self._plain_ids),
            (misses[~plain_mask], partial(_ids, self._tokenizer)),
        ):
            words = keys.take(positions)
            ids = _ids_to_binary(*encode(words.to_numpy(zero_copy_only=False).tolist()))
            cache_indices[positions] = self._known.add(words, ids)
        return self._known.ids.take(cache_indices)

    def _plain_ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = _ids(
            self._model, [b" ".join(words[i : i + _WORDS_PER_CALL]) for i in starts]
        )
        return ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)


@cache
def encoder_for(path: str) -> Encoder:
    """Return the worker's cached encoder, using ``WordEncoder`` if it matches on a probe text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = Encoder(tokenizer)
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return text_encoder
    letters = re.findall(_LETTER_PATTERN, "".join(map(chr, range(0x500))))
    words = [
        *letters,
        *("".join(letters) + punct for punct in _PUNCTUATION),
        "It's\t12 ?\r\n\v\f",
    ]
    probe = " ".join(words).encode()
    block = Block(None, probe, np.array([0, len(probe)]))
    word_encoder = WordEncoder(tokenizer)
    try:
        ids_match = np.array_equal(
            word_encoder.encode(block)[0], text_encoder.encode(block)[0]
        )
    except ValueError:
        ids_match = False
    return word_encoder if ids_match else text_encoder


def _ids(tokenizer: Tokenizer, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    # Encode one text per call so the library stays on the task's thread.
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    ids = [encode([text.decode(errors="replace")])[0].ids for text in texts]
    flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
    return flat_ids, arrays.lengths_to_offsets(np.fromiter(map(len, ids), np.int64))


def _ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return arrays.to_binary_array(ids, 4 * offsets)
