"""Executor-side helpers for normalising, splitting and hashing the words of UTF-8 text."""

import re
from collections.abc import Collection, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

_BLOCK_BYTES = 1 << 20
_WHITE_SPACE = re.compile(rb"\s")
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def normalise_text(text: bytes) -> bytes:
    """Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces."""
    return text.translate(_NORMALISATION_TABLE)


def iter_word_blocks(
    text: bytes, overlap: int = 0
) -> Iterator[tuple[int, list[bytes]]]:
    """Split text on whitespace, yielding (first word index, words) in blocks of about 1 MB.

    Each block begins with the last `overlap` words of the previous block.
    """
    start, word_offset, overlap_words = 0, 0, []
    while start < len(text):
        delimiter = _WHITE_SPACE.search(text, start + _BLOCK_BYTES)
        stop = delimiter.start() if delimiter else len(text)
        words = overlap_words + text[start:stop].split()
        yield word_offset, words
        overlap_words = words[max(0, len(words) - overlap) :]
        start = stop
        word_offset = word_offset + len(words) - len(overlap_words)


def hash_words(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
