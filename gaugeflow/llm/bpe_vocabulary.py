"""Load a byte-level BPE tokenizer from the JSON format of the `tokenizers` library."""

import json
from dataclasses import dataclass
from itertools import count, permutations
from pathlib import Path
from typing import Self

# Pre-tokenization patterns for byte-level tokenizers that keep or drop whitespace, respectively.
_WORD_PATTERN_WITH_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_PATTERN_WITHOUT_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


@dataclass(frozen=True)
class Vocabulary:
    """Token id lookup tables and settings for BPE encoding and decoding."""

    special_ids: dict[str, int]
    normalizers: tuple[str, ...]
    word_pattern: str
    byte_ids: list[int]
    last_byte_ids: list[int]
    """Token ids for single bytes at the end of a word."""
    ranks: dict[tuple[int, int], int]
    merges: list[tuple[int, int, int, int, int]]
    """(left id, right id, merged id, left byte length, merged byte length), indexed by rank."""
    lookahead: int
    """A token is stable once this many bytes of its word follow it."""
    spellings: list[bytes]
    separator: bytes

    @property
    def drops_spaces(self) -> bool:
        return self.word_pattern == _WORD_PATTERN_WITHOUT_SPACES

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a vocabulary from a tokenizer JSON file.

        Raises ValueError for options that would produce different results from `tokenizers`.
        """
        spec = json.loads(Path(path).read_text("utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        symbols = _build_byte_symbols()
        _check_options(spec)
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        sizes = {symbol + end: 1 for symbol in symbols for end in ("", suffix)}
        for left, right in pairs:
            _require_supported(
                left in sizes and right in sizes, "merges of tokens that come later"
            )
            _require_supported(
                left + right not in sizes, "several merges into one token"
            )
            sizes[left + right] = sizes[left] + sizes[right]

        special_ids = {token["content"]: token["id"] for token in added_tokens}
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(symbols)}
        token_bytes = [b""] * (max((ids | special_ids).values()) + 1)
        for token, token_id in (ids | special_ids).items():
            is_byte_level = spec[
                "decoder"
            ] is not None and symbol_to_byte.keys() >= set(token)
            token_bytes[token_id] = (
                bytes(map(symbol_to_byte.get, token))
                if is_byte_level
                else token.encode()
            )
        return cls(
            special_ids=special_ids,
            normalizers=tuple(
                step["type"]
                for step in _get_component_steps(spec["normalizer"], "normalizers")
            ),
            word_pattern=_get_word_pattern(
                _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
            ),
            byte_ids=[ids[symbol] for symbol in symbols],
            last_byte_ids=[ids[symbol + suffix] for symbol in symbols],
            ranks={
                (ids[left], ids[right]): rank
                for rank, (left, right) in enumerate(pairs)
            },
            merges=[
                (ids[a], ids[b], ids[a + b], sizes[a], sizes[a + b]) for a, b in pairs
            ],
            lookahead=compute_lookahead_bytes(pairs, sizes),
            spellings=token_bytes,
            separator=b" " if spec["decoder"] is None else b"",
        )


def compute_lookahead_bytes(pairs: list[tuple[str, str]], sizes: dict[str, int]) -> int:
    """Compute an upper bound on how many bytes back new input can change a word's tokens.

    A change starts at the end of the input and propagates one token to the left whenever a merge
    could join that token to an unstable one. The next merge in the chain must have a later rank,
    and its right token must be built from this merge's left token. The longest such chain gives
    the bound (cf. Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    """
    left_child, chain_bytes_by_token = {}, {}
    for left, right in pairs:
        chain_bytes, token = 0, right
        while token is not None:
            chain_bytes = max(chain_bytes, chain_bytes_by_token.get(token, 0))
            token = left_child.get(token)
        chain_bytes_by_token[left] = max(
            chain_bytes_by_token.get(left, 0), chain_bytes + sizes[left]
        )
        left_child[left + right] = left
    # Add one because the last byte seen so far may turn out to be the end of its word.
    return max(chain_bytes_by_token.values(), default=0) + 1


def _build_byte_symbols() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a code point from U+0100 up."""
    code_points = count(256)
    return [
        chr(b if chr(b).isprintable() and b != 32 else next(code_points))
        for b in range(256)
    ]


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _WORD_PATTERN_WITH_SPACES
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _WORD_PATTERN_WITHOUT_SPACES
        ):
            return _WORD_PATTERN_WITHOUT_SPACES
    raise ValueError("tokenizers with this pre-tokenizer are not supported")


def _check_options(spec: dict) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    _require_supported(model["type"] == "BPE", "another model than BPE")
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        _require_supported(not model.get(option), option)
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        _require_supported(
            not any(token[option] for token in added_tokens),
            f"added tokens that are {option}",
        )
    has_nested_tokens = any(
        a["content"] in b["content"] for a, b in permutations(added_tokens, 2)
    )
    _require_supported(not has_nested_tokens, "added tokens inside one another")
    for step in _get_component_steps(spec["normalizer"], "normalizers"):
        _require_supported(
            step["type"] in ("NFC", "Lowercase") or step == _COLLAPSE_SPACES, str(step)
        )
    _require_supported(
        spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel",
        "this decoder",
    )


def _require_supported(condition: bool, feature: str) -> None:
    if not condition:
        raise ValueError(f"tokenizers with {feature} are not supported")
