"""Tokenize text into token ids."""

import os
from array import array
from dataclasses import dataclass
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rowtide.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes

TEXT_BATCH_BYTES = 4 << 20

_WORD_CACHE_SIZE = 1 << 20
_MAX_CACHED_WORD_LENGTH = 40
# Latin, Greek and Cyrillic letters, which normalization never merges with adjacent letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_PROBE_TEXT = "It's two words,  or\tthree.\r\nThen 12 3 more... \u0301 École ñu\x0b(x)\x0cend, a.b "
_PROBE_TEXT += " ".join(f"word{mark}" for mark in punctuation)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, directory: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)


class Encoder:
    """Per-task text encoder with a word-level cache.

    A tokenizer that discards whitespace and splits letters from punctuation encodes a word the same
    way in any context, which is detected with a probe text. For such tokenizers, token ids are
    cached per word and words of plain letters are passed directly to the model, for a 10x overall
    speedup. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._end_id = vocabulary.end_id
        self._known: dict[str, bytes] = {}
        max_id = max(self._tokenizer.get_vocab_size() - 1, vocabulary.end_id)
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._spellings = self._letter_spellings()
        self._letters = frozenset(map(chr, self._spellings))
        probe = pa.array([_PROBE_TEXT])
        use_word_cache = np.array_equal(
            self._by_words(probe)[0], self._by_texts(probe)[0]
        )
        self._encode = self._by_words if use_word_cache else self._by_texts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and offsets, with the end id appended to each text.

        Null texts are treated as empty.
        """
        ids, offsets = self._encode(texts.fill_null(""))
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _by_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, self.id_type
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(_separate_punctuation(texts))
        encoded = words.flatten().dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        get_cached = self._known.get
        ids = [get_cached(word) or self._learn(word) for word in unique_words]
        data, offsets = flatten_bytes(
            pa.array(ids, pa.large_binary()).take(encoded.indices)
        )
        return (
            data.view(self.id_type),
            offsets[words.offsets.to_numpy()] // self.id_type.itemsize,
        )

    def _learn(self, word: str) -> bytes:
        prefix = word.rstrip(punctuation)
        if not prefix or not self._letters.issuperset(prefix):
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        elif prefix == word:
            ids = [
                token.id
                for token in self._model.tokenize(word.translate(self._spellings))
            ]
        else:
            get_cached = self._known.get
            suffix = word[len(prefix) :]
            ids = (get_cached(prefix) or self._learn(prefix)) + (
                get_cached(suffix) or self._learn(suffix)
            )
        data = array(self.id_type.char, ids).tobytes()
        if len(word) <= _MAX_CACHED_WORD_LENGTH and len(self._known) < _WORD_CACHE_SIZE:
            self._known[word] = data
        return data

    def _letter_spellings(self) -> dict[int, str]:
        """Build a translation table for letters whose normalized form is position-independent."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(t.content[0].isalpha() for t in added_tokens)
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            return [
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        normalized_letters = {
            letter: "".join(pre_tokenize(letter)) for letter in _LETTERS
        }
        return {
            ord(letter): normalized
            for letter, normalized in normalized_letters.items()
            if pre_tokenize("a".join(3 * letter)) == ["a".join(3 * [normalized])]
        }


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase ASCII letter and a following comma or period."""
    data, offsets = flatten_bytes(texts)
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    positions = (
        positions[(data[positions] >= ord("a")) & (data[positions] <= ord("z"))] + 1
    )
    spaced = np.insert(data, positions, ord(" "))
    return to_binary_array(spaced, offsets + np.searchsorted(positions, offsets)).view(
        pa.string()
    )
