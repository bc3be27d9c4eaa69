"""Batch tokenization with a word-level cache, so each distinct word is tokenized only once."""

from __future__ import annotations

import json
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barloom.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    text_slices,
    ragged_indices,
)
from barloom.llm.kernels.words import (
    SPACE,
    WHITE_SPACE,
    build_translation_table,
    split_words,
)

MAX_REMEMBERED_WORDS = 1 << 20
TEXT_BATCH_BYTES = 4 << 20
_WORD_BYTES = build_translation_table(WHITE_SPACE, lower=False)

_CHARACTER_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
_COLLAPSE_WHITE_SPACE = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# Letters encoded in one or two UTF-8 bytes. No pair of them composes into a single character.
_SHORT_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x800))))
_PROBE_TEXT = "It's 10 ,\tsaid  Émile 's\r\nΟΔΟΣ ́x\x0b1\x0c2 !? 中 文"


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def can_encode_by_word(definition: str) -> bool:
    """Check whether splitting on ASCII whitespace and encoding each word matches encoding the whole text.

    This requires normalizers that do not cross word boundaries, no added tokens containing whitespace, and a
    pre-tokenizer that splits on whitespace and drops it. The last condition is checked with a probe text.
    """
    config = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    text_encoding, *word_encodings = tokenizer.encode_batch(
        [_PROBE_TEXT, *_PROBE_TEXT.split()], add_special_tokens=False
    )
    return (
        all(
            step["type"] in _CHARACTER_NORMALIZERS or step == _COLLAPSE_WHITE_SPACE
            for step in normalizers
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and text_encoding.ids
        == [token_id for encoding in word_encodings for token_id in encoding.ids]
    )


def _find_separable_punctuation(tokenizer: Tokenizer) -> str:
    """Return the punctuation the pre-tokenizer already splits from preceding letters, so inserting a space is safe."""

    def pre_tokenize(text: str) -> list[str]:
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def is_separable(mark: str) -> bool:
        return all(
            pre_tokenize(f"ab{mark}{suffix}") == pre_tokenize(f"ab {mark}{suffix}")
            for suffix in ("", "s", "x", "1", mark)
        )

    reserved = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return "".join(
        mark
        for mark in punctuation
        if tokenizer.pre_tokenizer and mark not in reserved and is_separable(mark)
    )


def _build_letter_normalization_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map letters that normalize independently and are never split from each other to their normalized form.

    Words made of these letters can skip the normalizer and pre-tokenizer, which cost several times as much as the
    model. The map is empty if the tokenizer marks or splits runs of letters, or could match an added token in one.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    if not tokenizer.pre_tokenizer:
        return {}
    letter_map = {
        letter: pieces[0]
        for letter in _SHORT_LETTERS
        if len(pieces := pre_tokenize(letter)) == 1
    }
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.normalized or set(token.content) <= letter_map.keys()
        for token in added_tokens
    ):
        return {}
    return (
        letter_map
        if pre_tokenize("".join(letter_map) * 2) == ["".join(letter_map.values()) * 2]
        else {}
    )


def _letter_endings(letters: str) -> np.ndarray:
    """Build a lookup table of the byte pairs that end in one of the given one- or two-byte letters."""
    endings = np.zeros((256, 256), bool)
    for letter in letters:
        endings[..., *letter.encode()] = True
    return endings


def _separate_punctuation(
    texts: pa.Array, marks: str, letter_endings: np.ndarray
) -> pa.Array:
    """Insert a space between a letter and trailing punctuation to greatly reduce the number of distinct words."""
    data, offsets = flatten_bytes(texts)
    table = bytes(chr(byte) in marks for byte in range(256))
    split_points = (
        np.flatnonzero(np.frombuffer(data[1:].tobytes().translate(table), bool)) + 1
    )
    split_points = split_points[
        letter_endings[data[split_points - 2], data[split_points - 1]]
    ]
    return binary_array(
        np.insert(data, split_points, SPACE),
        offsets + split_points.searchsorted(offsets),
    )


class Encoder:
    """Encodes texts, each followed by ``end_id``, as little-endian integers of type ``dtype``."""

    def __init__(self, definition: str, by_word: bool, end_id: int, dtype: str) -> None:
        self._by_word = by_word
        self._end_id = end_id
        self._dtype = dtype
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        letter_map = _build_letter_normalization_map(self._tokenizer)
        self._model = self._tokenizer.model
        self._letters = set(letter_map)
        self._spelling = str.maketrans(letter_map)
        self._marks = _find_separable_punctuation(self._tokenizer)
        self._letter_endings = _letter_endings("".join(letter_map) or ascii_letters)
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids, self._sizes = (
            pa.array([], pa.binary()),
            np.empty(0, self._dtype),
            np.empty(0, np.int64),
        )

    def _flatten(self, id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the length of each list."""
        return np.fromiter(chain.from_iterable(id_lists), self._dtype), np.fromiter(
            map(len, id_lists), np.int64
        )

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return self._flatten([encoding.ids for encoding in encodings])

    def _word_ids(self, word: str) -> list[int]:
        if self._letters.issuperset(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, words: pa.Array) -> None:
        """Tokenize new words and cache their token ids. Each word must end in a space."""
        chunks = [(self._ids, self._sizes)]
        for batch_slice in text_slices(words):
            text = (
                flatten_bytes(words[batch_slice])[0].tobytes().decode(errors="replace")
            )
            chunks.append(
                self._flatten([self._word_ids(word) for word in text.split(" ")[:-1]])
            )
        self._ids, self._sizes = map(np.concatenate, zip(*chunks))

    def _number(self, words: list[pa.Array]) -> list[np.ndarray]:
        """Return each word's cache index, tokenizing and caching unseen words first."""
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget()
        encoded = pa.concat_arrays([self._words, *words]).dictionary_encode()
        n_cached, self._words = len(self._words), encoded.dictionary
        self._learn(self._words[n_cached:])
        return np.split(
            encoded.indices.to_numpy()[n_cached:],
            sizes_to_offsets([len(batch) for batch in words])[1:-1],
        )

    def _finish(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return binary_array(
            np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(len(offsets))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of token ids. Null texts are treated as empty."""
        batches = [texts[batch_slice] for batch_slice in text_slices(texts)]
        if not self._by_word:
            tokenized = (
                self._tokenize(batch.fill_null("").to_pylist()) for batch in batches
            )
            return pa.concat_arrays(
                [self._finish(ids, sizes_to_offsets(sizes)) for ids, sizes in tokenized]
            )
        word_batches = (
            split_words(
                _separate_punctuation(batch, self._marks, self._letter_endings),
                _WORD_BYTES,
            )
            for batch in batches
        )
        words, batch_offsets = zip(
            *(
                (binary_array(word_batch.data, word_batch.bounds), word_batch.first)
                for word_batch in word_batches
            )
        )
        batch_indices, encoded = self._number(words), []
        cache_offsets = sizes_to_offsets(self._sizes)
        for cache_indices, text_offsets in zip(batch_indices, batch_offsets):
            word_idx, token_idx = ragged_indices(sizes := self._sizes[cache_indices])
            encoded.append(
                self._finish(
                    self._ids[cache_offsets[cache_indices][word_idx] + token_idx],
                    sizes_to_offsets(sizes)[text_offsets],
                )
            )
        return pa.concat_arrays(encoded)
