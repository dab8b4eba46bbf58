"""Detect and remove benchmark contamination in training text.

The benchmark's word n-grams are broadcast as a hash index. Each task computes the same rolling hash
over its documents and verifies every match against the actual words. Documents are not shuffled
unless the benchmark is too large for a single broadcast.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.arrays import concat_ranges
from gaugeflow.llm.columns import (
    alias_columns,
    apply_row_udf,
    utf8_bytes,
    with_lookup_fields,
    with_struct_fields,
)
from gaugeflow.llm.words import normalise_text, iter_word_blocks, hash_words
from gaugeflow.llm.workspace import Workspace

_HITS_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_HIT_FIELDS = ["n_words", "hit_words", "item_ids"]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOTS_PER_WINDOW = 16

_BenchmarkItem = tuple[str | None, bytes]


class _NgramIndex(NamedTuple):
    """Hash index of n-grams. `starts` and `stops` are byte offsets into normalised item text."""

    sizes: set[int]
    occupied: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    ids: list[str | None]
    texts: list[bytes]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    ngram_size: int = 13,
    max_words_per_hit: int = 20,
    max_broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words covered by any n-gram from `benchmark` (columns `item_id` and `text`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    `ngram_size` consecutive words of an item, or the whole item if it is shorter. Adds `n_words`,
    `hit_words` (sorted word positions), `item_ids` (sorted strings) and `contaminated`, which is
    true if at least one word matches and the matched fraction is at least 1 / `max_words_per_hit`.

    Null and empty texts have no words, in either input. Items with a null id still match but are
    omitted from `item_ids`, and duplicate items count once. A row's result depends only on its text.

    Each broadcast holds at most `max_broadcast_bytes` of items, or a single oversized item, and
    uses about ten times that in memory. A larger benchmark is sharded, at the cost of one pass over
    the documents per shard.
    """
    spark = docs.sparkSession
    text = utf8_bytes(text_column)
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8_bytes("text")
    ).toLocalIterator()
    join_keys = {
        "digest": F.xxhash64(id_column, text),
        "check": F.xxhash64(text, id_column),
    }
    workspace = Workspace(spark, "contamination")
    shards = _shard_items(items, max_broadcast_bytes)
    shard, merged_hits = next(shards), None
    for shard_index, next_shard in enumerate(shards):
        hits = docs.select(
            *alias_columns(join_keys),
            _scan_shard(spark, shard, ngram_size, text).alias("hits"),
        )
        hits = (
            hits.select(*join_keys, "hits.*")
            .filter("size(hit_words) > 0")
            .dropDuplicates([*join_keys])
        )
        merged_hits = workspace.store(
            str(shard_index), _merge_hits(hits, merged_hits, [*join_keys])
        )
        workspace.release(str(shard_index - 1))
        shard = next_shard

    def union_previous_hits(previous_hits: Column) -> Column:
        unions = {
            name: F.array_union(name, previous_hits[name]) for name in _HIT_FIELDS[1:]
        }
        return F.struct(
            *alias_columns(
                {n: F.coalesce(F.sort_array(v), F.col(n)) for n, v in unions.items()}
            )
        )

    flagged_docs = with_struct_fields(
        docs, _scan_shard(spark, shard, ngram_size, text), _HIT_FIELDS
    )
    if merged_hits is not None:
        flagged_docs = with_lookup_fields(
            flagged_docs, merged_hits, join_keys, union_previous_hits, _HIT_FIELDS[1:]
        )
    n_hits = F.size("hit_words").cast("bigint")
    return flagged_docs.withColumn(
        "contaminated", (n_hits > 0) & (max_words_per_hit * n_hits >= F.col("n_words"))
    )


def remove_hit_spans(flagged_docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Remove each span of consecutive `hit_words`, from its first character to its last.

    To remove whole documents instead, filter on `contaminated`. A null text stays null.
    """
    cleaned_text = apply_row_udf(
        _remove_words, "binary", utf8_bytes(text_column), F.col("hit_words")
    )
    return flagged_docs.withColumn(
        text_column, F.when(F.isnotnull(text_column), cleaned_text.cast("string"))
    )


def _shard_items(
    items: Iterable[_BenchmarkItem], max_bytes: int
) -> Iterator[list[_BenchmarkItem]]:
    """Split items into shards of up to `max_bytes`. Yields at least one, which may be empty."""
    shard, shard_bytes = [], 0
    for item_id, text in items:
        item_bytes = len(item_id or "") + len(text) + 1
        if shard and shard_bytes + item_bytes > max_bytes:
            yield shard
            shard, shard_bytes = [], 0
        shard.append((item_id, bytes(text)))
        shard_bytes += item_bytes
    yield shard


def _merge_hits(
    hits: DataFrame, previous_hits: DataFrame | None, key_columns: list[str]
) -> DataFrame:
    hits = hits.drop("n_words")
    all_hits = hits if previous_hits is None else hits.unionByName(previous_hits)
    aggregations = {
        name: F.array_distinct(F.flatten(F.collect_list(name)))
        for name in _HIT_FIELDS[1:]
    }
    return all_hits.groupBy(*key_columns).agg(*alias_columns(aggregations))


def _scan_shard(
    spark: SparkSession, shard: list[_BenchmarkItem], ngram_size: int, text: Column
) -> Column:
    broadcast_index = spark.sparkContext.broadcast(
        tuple(_build_ngram_index(shard, ngram_size))
    )
    return apply_row_udf(
        lambda value: _find_hits(value, _NgramIndex(*broadcast_index.value)),
        _HITS_SCHEMA,
        text,
    )


def _iter_rolling_hashes(
    hashes: np.ndarray, max_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size up to `max_size` with the hashes of all n-grams of that size."""
    ngram_hashes = hashes
    for size in range(1, min(max_size, len(hashes)) + 1):
        yield size, ngram_hashes
        ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + hashes[size:]


def _build_ngram_index(shard: list[_BenchmarkItem], ngram_size: int) -> _NgramIndex:
    sizes, texts = set(), []
    hashes = [np.empty(0, np.uint64)]
    spans = [np.empty((3, 0), np.int32)]
    for item_index, (_, text) in enumerate(shard):
        words = normalise_text(text).split()
        texts.append(b" ".join(words))
        if words:
            *_, (size, ngram_hashes) = _iter_rolling_hashes(
                hash_words(words), ngram_size
            )
            starts = np.cumsum([0, *(len(word) + 1 for word in words)])
            item_spans = (
                np.full(len(ngram_hashes), item_index),
                starts[:-size],
                starts[size:] - 1,
            )
            sizes.add(size)
            hashes.append(ngram_hashes)
            spans.append(np.array(item_spans, np.int32))
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    occupied = np.zeros(1 << (_SLOTS_PER_WINDOW * len(hashes)).bit_length(), bool)
    occupied[_hashes_to_slots(hashes, occupied)] = True
    ids = [item_id for item_id, _ in shard]
    return _NgramIndex(
        sizes, occupied, hashes[order], *np.hstack(spans)[:, order], ids, texts
    )


def _hashes_to_slots(hashes: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & len(occupied) - 1


def _find_hits(text: bytes, index: _NgramIndex) -> tuple[int, list[int], list[str]]:
    max_size = max(index.sizes, default=1)
    n_words = 0
    hit_words = set()
    item_ids = set()
    for offset, words in iter_word_blocks(normalise_text(text), max_size - 1):
        n_words = offset + len(words)
        for size, ngram_hashes in _iter_rolling_hashes(hash_words(words), max_size):
            if size in index.sizes:
                for start, matched_ids in _find_ngram_matches(
                    words, size, ngram_hashes, index
                ):
                    hit_words.update(range(offset + start, offset + start + size))
                    item_ids.update(matched_ids)
    return n_words, sorted(hit_words), sorted(item_ids - {None})


def _find_ngram_matches(
    words: list[bytes], size: int, ngram_hashes: np.ndarray, index: _NgramIndex
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the start position and benchmark item ids of each matching n-gram of `size` words."""
    candidates = np.flatnonzero(
        index.occupied[_hashes_to_slots(ngram_hashes, index.occupied)]
    )
    low, high = (
        index.hashes.searchsorted(ngram_hashes[candidates], side)
        for side in ("left", "right")
    )
    for start, *bounds in np.stack([candidates, low, high], 1)[low < high].tolist():
        ngram = b" ".join(words[start : start + size])
        matched_ids = [
            index.ids[index.items[i]]
            for i in range(*bounds)
            if index.texts[index.items[i]][index.starts[i] : index.stops[i]] == ngram
        ]
        if matched_ids:
            yield start, matched_ids


def _remove_words(text: bytes, hit_words: np.ndarray) -> bytes:
    if not len(hit_words):
        return text
    in_word = np.frombuffer(normalise_text(text), np.uint8) != ord(" ")
    starts, stops = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    span_starts = starts[np.setdiff1d(hit_words, hit_words + 1)]
    span_stops = stops[np.setdiff1d(hit_words, hit_words - 1)]
    return np.delete(
        np.frombuffer(text, np.uint8),
        concat_ranges(span_starts, span_stops - span_starts),
    ).tobytes()
