"""Text metrics used by the quality rules. Each takes UTF-8 texts and returns one count per text.

Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
"""

import string

import numpy as np

from hitmill.llm.words import (
    HASH_MULTIPLIER,
    NOT_WHITESPACE,
    TokenizedTexts,
    count_bytes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5

# Every character has exactly one byte that is not a UTF-8 continuation byte.
_UTF8_LEADING_BYTES = bytes(byte for byte in NOT_WHITESPACE if not 0x80 <= byte < 0xC0)
_LETTER_LEADING_BYTES = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))


def n_words(texts: list[bytes]) -> np.ndarray:
    """Count words."""
    return np.array([len(text.split()) for text in texts], np.int64)


def word_chars(texts: list[bytes]) -> np.ndarray:
    """Count code points, excluding ASCII whitespace."""
    return count_bytes(texts, _UTF8_LEADING_BYTES)


def n_symbols(texts: list[bytes]) -> np.ndarray:
    """Count characters that are typical of markup, menus and decoration."""
    return count_bytes(texts, SYMBOLS)


def n_letters(texts: list[bytes]) -> np.ndarray:
    """Count ASCII letters and all non-ASCII characters."""
    return count_bytes(texts, _LETTER_LEADING_BYTES)


def n_capitals(texts: list[bytes]) -> np.ndarray:
    """Count uppercase ASCII letters."""
    return count_bytes(texts, string.ascii_uppercase.encode())


def n_lines(texts: list[bytes]) -> np.ndarray:
    """Count non-blank lines."""
    return np.array([len(lines) for lines in map(_lines, texts)], np.int64)


def n_dup_lines(texts: list[bytes]) -> np.ndarray:
    """Count lines that duplicate an earlier line."""
    return np.array(
        [len(lines) - len(set(lines)) for lines in map(_lines, texts)], np.int64
    )


def n_repeat_words(texts: list[bytes]) -> np.ndarray:
    """Count words covered by 5-grams that repeat within the text, including first occurrences."""
    words = TokenizedTexts(texts)
    starts = words.window_starts(REPEAT_WORDS)
    hashes = words.window_hashes(REPEAT_WORDS) * HASH_MULTIPLIER + words.owner.astype(
        np.uint64
    )
    _, inverse_indices, counts = np.unique(
        hashes[starts], return_inverse=True, return_counts=True
    )
    repeated_starts = starts[counts[inverse_indices] > 1]
    is_covered = np.zeros(len(words), bool)
    for offset in range(REPEAT_WORDS):
        is_covered[repeated_starts + offset] = True
    return np.bincount(words.owner[is_covered], minlength=len(texts))


def _lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line and not line.isspace()]
