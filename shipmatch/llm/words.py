"""Vectorized word tokenization and hashing over UTF-8 bytes."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shipmatch.llm.arrays import mix64
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def _byte_mask_excluding(separators: Iterable[int]) -> bytes:
    excluded = set(separators)
    return bytes(byte not in excluded for byte in range(256))


# Lookup tables that mark word bytes. All non-ASCII characters count as word characters.
NON_WHITESPACE_MASK = _byte_mask_excluding(b" \t\n\v\f\r")
ALPHANUMERIC_MASK = _byte_mask_excluding(
    byte for byte in range(128) if not chr(byte).isalnum()
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``.

    A word is a maximal run of bytes in ``word_mask``. A-Z are lowercased unless ``keep_case``. Null texts have no words.
    """

    def __init__(self, texts: pa.Array, word_mask: bytes, keep_case: bool = False):
        texts = texts.fill_null("")
        encoded = (
            (texts if keep_case else pc.ascii_lower(texts))
            .cast(pa.large_binary())
            .to_pylist()
        )
        # Spaces separate the texts, and the padding allows an 8-byte read from the start of any word.
        self._data = b" ".join([b"", *encoded, b" " * 8])
        is_word_byte = np.frombuffer(self._data.translate(word_mask), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = self._edges[::2].copy()
        self.lengths = self._edges[1::2] - self.starts
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of each given word."""
        offsets = np.append(self._edges, len(self._data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(2 * word_indices)

    def hashes(self, word_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each given word."""
        return self.hash_bytes(self.starts[word_indices], self.lengths[word_indices])

    def hash_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each given byte range within a word, processing eight bytes at a time."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        hashes = mix64(
            mix64(lengths.astype(np.uint64))
            ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending, offset = np.flatnonzero(lengths > 8), 8
        while len(pending):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    uint64_view[starts[pending] + offset]
                    & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
            offset = offset + 8
        return hashes
