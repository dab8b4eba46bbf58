"""Incremental BPE encoding and decoding, with one encoder or decoder per Spark task.

The encoder consumes text in chunks and emits each token as soon as later input cannot change it.
It buffers a few characters and a bounded number of bytes of an incomplete word, so its memory use
does not grow with the length of a text, word or whitespace run. Only runs of combining characters
are buffered in full, because normalization may reorder them. No shuffle is required.
"""

import codecs
import unicodedata
from array import array
from collections.abc import Callable, Iterable
from heapq import heapify, heappop, heappush
from itertools import batched, pairwise

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.bpe_vocabulary import Vocabulary
from gaugeflow.llm.columns import apply_row_udf_with_setup, utf8_bytes

_SLICE_SIZE = 1 << 14
_MAX_CACHED_CHUNKS = 500_000
_MAX_CACHED_CHUNK_LENGTH = 64
# The word patterns need fewer than this many lookahead characters to find the end of a word.
_PATTERN_LOOKAHEAD = 4
_TOMBSTONE = -1

_SPACES = regex.compile(r"\s{2,}|[^\S ]")
# Text can be split before a matching character and each part normalized independently.
_LAST_SAFE_BOUNDARY = regex.compile(r"(?r)[^\p{M}\p{NFC_QC=M}]")
_NORMALIZERS = {
    "NFC": lambda text: unicodedata.normalize("NFC", text),
    # Tokenizers lowercase each character independently, ignoring the Greek final sigma rule.
    "Lowercase": lambda text: text.replace("Σ", "σ").lower(),
}


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids` for each text, without truncation, padding or added special tokens.

    Null and empty texts produce no tokens. Invalid UTF-8 bytes are treated as U+FFFD.
    """

    def make_encode_fn() -> Callable[[bytes], np.ndarray]:
        encoder = Encoder(vocabulary)

        def encode(raw: bytes) -> np.ndarray:
            text = raw.decode(errors="replace")
            starts = range(0, len(text), _SLICE_SIZE)
            ids = (
                encoder.feed(text[pos : pos + _SLICE_SIZE], pos == starts[-1])
                for pos in starts
            )
            return np.frombuffer(b"".join(ids), np.intc)

        return encode

    token_ids = apply_row_udf_with_setup(
        make_encode_fn, "array<int>", utf8_bytes(text_column)
    )
    return docs.withColumn("token_ids", token_ids)


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add the `decoded` text, including special tokens. Null and unknown ids are skipped."""
    spellings = vocabulary.spellings
    separator = vocabulary.separator

    def make_decode_fn() -> Callable[[np.ndarray | None], str]:
        decoder = Decoder(spellings, separator)

        def decode(ids: np.ndarray | None) -> str:
            valid_ids = (
                []
                if ids is None
                else ids[(ids >= 0) & (ids < len(spellings))].astype(int)
            )
            chunks = (
                valid_ids[pos : pos + _SLICE_SIZE].tolist()
                for pos in range(0, len(valid_ids), _SLICE_SIZE)
            )
            return "".join(map(decoder.feed, chunks)) + decoder.feed([], final=True)

        return decode

    return df.withColumn(
        "decoded", apply_row_udf_with_setup(make_decode_fn, "string", F.col(ids_column))
    )


class WordMerger:
    """Applies BPE merges to one word at a time, returning token ids as packed C integers."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.pending = b""

    def feed(self, data: bytes) -> bytes:
        """Append bytes to the current word and return the tokens that can no longer change."""
        lookahead = self._vocabulary.lookahead
        byte_ids = self._vocabulary.byte_ids
        stable_tokens = []
        for start in range(0, len(data), lookahead):
            self.pending += data[start : start + lookahead]
            if len(self.pending) > 3 * lookahead:
                ids = self._merge([byte_ids[byte] for byte in self.pending])
                split_pos = len(self.pending) - lookahead
                while ids[split_pos] == _TOMBSTONE:
                    split_pos -= 1
                stable_tokens.append(_pack_token_ids(ids[:split_pos]))
                self.pending = self.pending[split_pos:]
        return b"".join(stable_tokens)

    def finish(self, data: bytes) -> bytes:
        """Consume the word's final bytes, which must be non-empty, and flush remaining tokens."""
        vocabulary, stable_tokens = self._vocabulary, b""
        if self.pending or len(data) > vocabulary.lookahead:
            stable_tokens, data, self.pending = self.feed(data), self.pending, b""
        ids = [*map(vocabulary.byte_ids.__getitem__, data)]
        ids[-1] = vocabulary.last_byte_ids[data[-1]]
        return stable_tokens + _pack_token_ids(self._merge(ids))

    def _merge(self, ids: list[int]) -> list[int]:
        """Apply merges by rank, then left to right. Each token stays at its first byte's index."""
        get_rank = self._vocabulary.ranks.get
        merges = self._vocabulary.merges
        heap = [
            (r, pos)
            for pos, r in enumerate(map(get_rank, pairwise(ids)))
            if r is not None
        ]
        heapify(heap)
        prev_pos = list(range(-1, len(ids)))
        ids.append(_TOMBSTONE)
        while heap:
            rank, pos = heappop(heap)
            left, right, merged, left_size, size = merges[rank]
            if ids[pos] == left and ids[pos + left_size] == right:
                ids[pos], ids[pos + left_size], prev_pos[pos + size] = (
                    merged,
                    _TOMBSTONE,
                    pos,
                )
                if (rank := get_rank((ids[prev_pos[pos]], merged))) is not None:
                    heappush(heap, (rank, prev_pos[pos]))
                if (rank := get_rank((merged, ids[pos + size]))) is not None:
                    heappush(heap, (rank, pos))
        return ids


class _ChunkCache(dict):
    """Tokenizes chunks of whole words on lookup. Caches only short chunks and clears when full."""

    def __init__(self, split_words: Callable[[str], list[str]], merger: WordMerger):
        self._words_of, self._merger = split_words, merger

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isalpha() or (words := self._words_of(chunk)) == [chunk]:
            tokens = self._merger.finish(chunk.encode())
        else:
            tokens = b"".join(map(self.__getitem__, words))
        if len(self) >= _MAX_CACHED_CHUNKS:
            self.clear()
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            self[chunk] = tokens
        return tokens


class Encoder:
    """Incrementally encodes one text at a time, returning token ids as packed C integers."""

    def __init__(self, vocabulary: Vocabulary):
        self._special_ids = vocabulary.special_ids
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, self._special_ids)) or '(?!)'})"
        )
        self._drops_spaces = vocabulary.drops_spaces
        self._collapses_spaces = (
            "Replace" in vocabulary.normalizers and not self._drops_spaces
        )
        self._normalizers = [
            _NORMALIZERS[n] for n in vocabulary.normalizers if n != "Replace"
        ]
        self._words = regex.compile(vocabulary.word_pattern)
        self._merger = WordMerger(vocabulary)
        self._chunks = _ChunkCache(self._words.findall, WordMerger(vocabulary))
        self._raw = self._normalised = ""

    @property
    def held_back(self) -> int:
        """Number of characters and bytes buffered until more input arrives."""
        return len(self._raw) + len(self._normalised) + len(self._merger.pending)

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Consume `chunk` and return newly stable tokens, or all remaining tokens if `final`."""
        *complete_segments, text = self._specials.split(self._raw + chunk)
        tokens = []
        for segment, special_token in batched(complete_segments, 2):
            tokens += self._encode(segment, final=True), _pack_token_ids(
                [self._special_ids[special_token]]
            )
        split_pos = len(text)
        if not final:
            max_special_length = max(map(len, self._special_ids), default=0)
            boundary = _LAST_SAFE_BOUNDARY.search(
                text, 0, max(0, len(text) - max_special_length)
            )
            split_pos = boundary.start() if boundary else 0
        self._raw = text[split_pos:]
        return b"".join([*tokens, self._encode(text[:split_pos], final)])

    def _encode(self, text: str, final: bool) -> bytes:
        for normalize in self._normalizers:
            text = normalize(text)
        text = self._normalised + text
        if self._collapses_spaces:
            text = _SPACES.sub(" ", text)
        # When words cannot contain spaces, splitting on spaces is much faster than the regex.
        chunks = (
            text.split(" ")
            if self._drops_spaces and not self._merger.pending
            else [text]
        )
        text = chunks.pop()
        words = self._words.findall(text)
        pending_start = len(text)
        partial_word = ""
        while words and not final:
            start = text.rfind(words[-1], 0, pending_start)
            if start + len(words[-1]) <= len(text) - _PATTERN_LOOKAHEAD:
                break
            pending_start, partial_word = start, words.pop()
        prefix = partial_word[:-_PATTERN_LOOKAHEAD]
        self._normalised = text[pending_start + len(prefix) :]

        merger = self._merger
        flushed_tokens = (
            merger.finish(words.pop(0).encode()) if words and merger.pending else b""
        )
        word_tokens = b"".join(map(self._chunks.__getitem__, chunks + words))
        return flushed_tokens + word_tokens + merger.feed(prefix.encode())


class Decoder:
    """Incrementally decodes tokens, buffering at most three bytes of an incomplete character."""

    def __init__(self, spellings: list[bytes], separator: bytes):
        self._spellings = spellings
        self._separator = separator
        self._lead = b""
        self._characters = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: list[int], final: bool = False) -> str:
        """Return the characters completed by `ids`. If `final`, incomplete ones become U+FFFD."""
        data = b""
        if ids:
            data = self._lead + self._separator.join(
                [self._spellings[token] for token in ids]
            )
            self._lead = self._separator
        if final:
            self._lead = b""
        return self._characters.decode(data, final)


def _pack_token_ids(ids: Iterable[int]) -> bytes:
    return array("i", [token for token in ids if token != _TOMBSTONE]).tobytes()
