"""Vectorized word tokenization for batches of texts.

A word is a run of bytes from a given alphabet. All separators are ASCII, so multi-byte characters
are never split.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from hitmill.llm.arrays import lengths_to_offsets

WHITESPACE = b" \t\n\v\f\r"
NOT_WHITESPACE = bytes(byte for byte in range(256) if byte not in WHITESPACE)
LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode() + bytes(
    range(128, 256)
)

# The 64-bit golden ratio constant, an odd multiplier with good bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8, treating nulls as empty strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def count_bytes(texts: list[bytes], byte_values: bytes) -> np.ndarray:
    """Count the bytes of each text that are in ``byte_values``."""
    return np.array(
        [len(text) - len(text.translate(None, byte_values)) for text in texts], np.int64
    )


class TokenizedTexts:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Text ``t`` has ``counts[t]`` words starting at index ``first[t]``, and word ``w`` belongs to
    text ``owner[w]``. If ``lower`` is true, ASCII letters are lowercased.
    """

    def __init__(
        self, texts: list[bytes], alphabet: bytes = NOT_WHITESPACE, lower: bool = False
    ):
        translation_table = bytes(
            byte if byte in alphabet else ord(" ") for byte in range(256)
        )
        joined = b" ".join([b"", *texts, b""]).translate(
            translation_table.lower() if lower else translation_table
        )
        data = np.frombuffer(joined, np.uint8)
        word_mask = data != ord(" ")
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self._texts = texts
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.first = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        # Build the normalized text, with exactly one space after each word.
        word_mask[self._ends] = True
        self._spaced = data[word_mask].tobytes()
        self._offsets = lengths_to_offsets(self._ends - self._starts + 1)

    def __len__(self) -> int:
        return len(self.owner)

    def vocabulary(self) -> tuple[list[bytes], np.ndarray]:
        """Return the distinct words and each word's index into that list."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._spaced)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        vocab = (
            encoded.dictionary.buffers()[2]
            .to_pybytes()
            .split(b" ")[: len(encoded.dictionary)]
        )
        return vocab, encoded.indices.to_numpy()

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words within a single text."""
        return np.flatnonzero(
            np.arange(length, len(self) + length) <= self.first[1:][self.owner]
        )

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end indices of all shingles of ``length`` words.

        A non-empty text with fewer words produces a single shingle.
        """
        starts = self.window_starts(length)
        short_texts = np.flatnonzero((self.counts > 0) & (self.counts < length))
        ends = np.append(starts + length, self.first[short_texts + 1])
        return np.append(starts, self.first[short_texts]), ends

    def window_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the window of ``length`` words starting at each word.

        Use ``window_starts`` to select the windows that lie within a single text.
        """
        vocab, word_ids = self.vocabulary()
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[
            word_ids
        ]
        hashes = word_hashes.copy()
        for offset in range(1, min(length, len(self))):
            hashes *= HASH_MULTIPLIER
            hashes[:-offset] += word_hashes[offset:]
        return hashes

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each ``[start, end)`` range, joined by single spaces."""
        byte_starts = self._offsets[starts]
        byte_ends = np.maximum(self._offsets[ends] - 1, byte_starts)
        normalized = self._spaced
        return (
            normalized[start:end]
            for start, end in zip(memoryview(byte_starts), memoryview(byte_ends))
        )

    def byte_spans(
        self, text_id: int, starts: np.ndarray, ends: np.ndarray
    ) -> list[tuple[int, int]]:
        """Convert word spans, relative to the start of a text, to its original byte offsets."""
        byte_starts = (
            self._starts[self.first[text_id] + starts] - self._text_starts[text_id]
        )
        byte_ends = (
            self._ends[self.first[text_id] + ends - 1] - self._text_starts[text_id]
        )
        return list(zip(byte_starts.tolist(), byte_ends.tolist()))

    def char_spans(
        self, text_id: int, starts: np.ndarray, ends: np.ndarray
    ) -> list[tuple[int, int]]:
        """Like ``byte_spans``, but return code point offsets."""
        spans = np.array(self.byte_spans(text_id, starts, ends))
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self._texts[text_id], np.uint8) >> 6 == 0b10
        )
        return list(
            map(tuple, (spans - np.searchsorted(continuation_offsets, spans)).tolist())
        )
