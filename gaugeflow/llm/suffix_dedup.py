"""Exact substring deduplication using a depth-limited suffix array.

Suffixes are sorted on their first `window` bytes with a most-significant-digit (MSD) radix sort.
Groups that remain tied are exactly the duplicate windows; the first occurrence of each is kept.

Shuffling every suffix would move many times the corpus size, so suffixes are shuffled in runs:

1. Each window's anchor (minimizer) is its substring with the smallest hash. Equal windows share an
   anchor, as do most adjacent windows. A run of windows with a unique anchor has no duplicates.
2. The remaining runs are deduplicated and bucketed by anchor.
3. Buckets too large for one task are split on more of the bytes that equal windows must share.
4. Each task radix-sorts the suffixes of complete buckets.

Hashes are only used for partitioning. Duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.arrays import concat_ranges, mark_run_starts
from gaugeflow.llm.columns import (
    document_key,
    alias_columns,
    apply_row_udf,
    utf8_bytes,
    with_lookup_fields,
)
from gaugeflow.llm.workspace import Workspace
from gaugeflow.session import SHUFFLE_PARTITIONS_KEY

_MAX_ANCHOR_BYTES = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_BITS = 20
_WINDOW_BATCH_SIZE = 1 << 16
_DIGIT_BYTES = 4
_SPLIT_FACTOR = 4
_RESULT_SCHEMA = "removed array<struct<start: int, stop: int>>, kept binary"


def dedup_substrings(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    window: int = 100,
    task_suffixes: int = 500_000,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `window`-byte substring that also occurs earlier.

    Occurrences are ordered by id, then by offset. Substrings may overlap, never span documents, and
    are matched against the original input. Adds `removed`, the maximal [`start`, `stop`) byte
    ranges, and `kept`, the remaining bytes. A range boundary may split a multi-byte character.

    Null text is treated as empty. Nothing is removed from rows with a null id or text shorter than
    the window. Rows with the same id and text count as one document and get the same result. Each
    sort handles about `task_suffixes` suffixes, however often a passage repeats; this setting does
    not affect the result.
    """
    if not 1 <= window <= _WINDOW_BATCH_SIZE:
        raise ValueError(f"window must be from 1 to {_WINDOW_BATCH_SIZE}")
    workspace = Workspace(docs.sparkSession, "suffixes")
    doc_key = document_key(id_column, text_column)
    texts = docs.select(*alias_columns(doc_key), utf8_bytes(text_column).alias("text"))
    texts = texts.filter(f"doc IS NOT NULL AND length(text) >= {window}")

    unique_runs = workspace.store(
        "alone", _merged(_find_unique_anchor_runs(texts, window))
    )
    segments = _bucket_segments(
        _extract_candidate_segments(texts, unique_runs, window),
        window,
        task_suffixes,
        workspace,
    )
    earliest_runs = segments.groupBy("sort_no").applyInArrow(
        lambda table: _find_earliest_windows(table, window),
        "doc bigint, tie int, start int, stop int",
    )
    exploded_unique_runs = unique_runs.select(
        "doc", "tie", F.inline(F.arrays_zip("starts", "stops"))
    )
    first_seen = workspace.store(
        "first_seen", _merged(earliest_runs.union(exploded_unique_runs))
    )

    def dedup_text(match: Column) -> Column:
        udf_args = (
            utf8_bytes(text_column),
            doc_key["doc"].isNull(),
            match["starts"],
            match["stops"],
        )
        return apply_row_udf(
            partial(_remove_duplicate_spans, window=window), _RESULT_SCHEMA, *udf_args
        )

    return with_lookup_fields(
        docs, first_seen, doc_key, dedup_text, ["removed", "kept"]
    )


def radix_sort(
    data: bytes, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` bytes, keeping only those with a duplicate prefix.

    Returns indices into `suffixes` in stable byte order, and a mask marking each group's start.
    Each pass splits the groups on the next digit and drops singleton groups.
    """
    digits = np.ndarray(len(data), ">u4", data + bytes(_DIGIT_BYTES), strides=1)
    order = np.arange(len(suffixes))
    is_group_start = np.arange(len(suffixes)) == 0
    for offset in range(0, depth, _DIGIT_BYTES):
        surplus_bits = 8 * max(0, offset + _DIGIT_BYTES - depth)
        digit = digits[suffixes[order] + offset] >> surplus_bits
        keys = np.cumsum(is_group_start) << 8 * _DIGIT_BYTES | digit
        sort_indices = np.argsort(keys, kind="stable")
        order = order[sort_indices]
        is_group_start = mark_run_starts(keys[sort_indices])
        has_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
        order = order[has_duplicate]
        is_group_start = is_group_start[has_duplicate]
    return order, is_group_start


def _iter_anchored_runs(text: bytes, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (starts, stops, anchor offsets, anchor hashes) for window runs that share an anchor."""
    anchor_size = min(_MAX_ANCHOR_BYTES, ceil(window / 3))
    n_candidates = window - anchor_size + 1
    for base in range(0, len(text) - window + 1, _WINDOW_BATCH_SIZE):
        hashes = _hash_substrings(
            text[base : base + _WINDOW_BATCH_SIZE + window - 1], anchor_size
        )
        # Pack the offset into the low bits so that hash ties resolve to the leftmost anchor.
        keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        starts = np.flatnonzero(mark_run_starts(keys))
        offsets = keys[starts].view(np.int64) & (1 << _POSITION_BITS) - 1
        yield base + starts, base + np.append(
            starts[1:], len(keys)
        ), base + offsets, hashes[offsets]


def _hash_substrings(text: bytes, size: int) -> np.ndarray:
    words = np.ndarray(len(text), "<u8", text + bytes(8), strides=1) << 8 * max(
        0, 8 - size
    )
    hashes = np.zeros(len(text) - size + 1, np.uint64)
    for offset in (*range(0, size - 8, 8), max(0, size - 8)):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _find_unique_anchor_runs(texts: DataFrame, window: int) -> DataFrame:
    def pack_runs(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        starts, stops, _, hashes = map(
            np.concatenate, zip(*_iter_anchored_runs(text, window))
        )
        return hashes.view(np.int64), starts << 32 | stops

    anchored_runs = apply_row_udf(
        pack_runs, "anchor array<bigint>, run array<bigint>", F.col("text")
    )
    return (
        texts.select("doc", "tie", anchored_runs.alias("anchored"))
        .select("doc", "tie", F.inline(F.arrays_zip("anchored.anchor", "anchored.run")))
        .groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            *(F.min(name).alias(name) for name in ("doc", "tie", "run")),
        )
        .filter("n = 1")
        .selectExpr(
            "doc", "tie", "int(run >> 32) AS start", "int(run & 4294967295) AS stop"
        )
    )


def _merged(runs: DataFrame) -> DataFrame:
    """Merge each document's adjacent runs into sorted `starts` and `stops` arrays.

    The input runs must be disjoint.
    """
    starts = F.collect_list("start")
    stops = F.collect_list("stop")
    return runs.groupBy("doc", "tie").agg(
        F.sort_array(F.array_except(starts, stops)).alias("starts"),
        F.sort_array(F.array_except(stops, starts)).alias("stops"),
    )


def _extract_candidate_segments(
    texts: DataFrame, unique_runs: DataFrame, window: int
) -> DataFrame:
    """Extract the `bytes`, anchor hash and anchor offset (`lead`) of each run that may repeat."""

    def extract_segments(text: bytes, boundaries: np.ndarray | None) -> list[tuple]:
        segments = {}
        for starts, stops, anchor_offsets, hashes in _iter_anchored_runs(text, window):
            runs = np.stack(
                [starts, stops, anchor_offsets - starts, hashes.view(np.int64)], 1
            )
            if boundaries is not None:
                runs = runs[boundaries.searchsorted(starts, "right") % 2 == 0]
            for start, stop, lead, bucket in runs.tolist():
                segments.setdefault(
                    (bucket, text[start : stop + window - 1], lead), start
                )
        return [(*segment, start) for segment, start in segments.items()]

    schema = "array<struct<bucket: bigint, bytes: binary, lead: int, start: int>>"
    return (
        texts.join(unique_runs, ["doc", "tie"], "left")
        .withColumn("edges", F.sort_array(F.concat("starts", "stops")))
        .filter(f"edges IS DISTINCT FROM array(0, length(text) - {window - 1})")
        .withColumn(
            "segments",
            apply_row_udf(extract_segments, schema, F.col("text"), F.col("edges")),
        )
        .select("doc", "tie", F.inline("segments"))
    )


def _bucket_segments(
    segments: DataFrame, window: int, limit: int, workspace: Workspace
) -> DataFrame:
    """Deduplicate segments, keeping the earliest, and assign each bucket a sort group (`sort_no`).

    Buckets with more than `limit` suffixes are split repeatedly. At the finest level a segment is a
    single window bucketed by its own hash, so no bucket stays oversized.
    """
    spark = segments.sparkSession
    suffix_count = F.sum(F.length("bytes") - window + 1)
    finalised = None
    total_suffixes = 0
    band_width = window
    for level in count():
        earliest = F.min(F.struct("doc", "tie", "start")).alias("place")
        deduped = segments.groupBy("bucket", "bytes", "lead").agg(earliest)
        segments = workspace.store(
            f"segments{level}", deduped.select("bucket", "bytes", "lead", "place.*")
        )
        bucket_sizes = segments.groupBy("bucket").agg(suffix_count.alias("n"))
        level_suffixes, max_bucket_size = (
            bucket_sizes.agg(F.sum("n"), F.max("n")).fillna(0).first()
        )
        total_suffixes += level_suffixes
        if max_bucket_size <= limit or band_width == 1:
            break
        skewed_buckets = workspace.store(
            f"large{level}", bucket_sizes.filter(F.col("n") > limit).select("bucket")
        )
        within_limit = segments.join(skewed_buckets, "bucket", "left_anti")
        finalised = (
            within_limit if finalised is None else finalised.unionByName(within_limit)
        )
        band_width = max(1, band_width // _SPLIT_FACTOR)
        segments = _split_segments(
            segments.join(skewed_buckets, "bucket", "left_semi"), window, band_width
        )

    n_sort_groups = max(
        ceil(total_suffixes / limit), 4 * int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    )
    all_segments = segments if finalised is None else finalised.unionByName(segments)
    return all_segments.withColumn(
        "sort_no", F.pmod("bucket", F.lit(n_sort_groups))
    ).drop("bucket", "lead")


def _split_segments(segments: DataFrame, window: int, band_width: int) -> DataFrame:
    """Split segments into bands of `band_width` by each window's distance to the anchor.

    The windows in a band share all but `band_width - 1` bytes, whose hash is the new bucket key.
    """
    return (
        segments.selectExpr("*", f"lead - (length(bytes) - {window}) AS last_lead")
        .selectExpr(
            "*",
            f"explode(sequence(last_lead - last_lead % {band_width}, lead, {band_width})) AS band",
        )
        .selectExpr(
            "*",
            f"least(lead, band + {band_width - 1}) AS high",
            "greatest(last_lead, band) AS low",
        )
        .selectExpr(
            f"xxhash64(substring(bytes, lead - band + 1, {window - band_width + 1})) AS bucket",
            f"substring(bytes, lead - high + 1, high - low + {window}) AS bytes",
            "high AS lead",
            "doc",
            "tie",
            "start + lead - high AS start",
        )
    )


def _find_earliest_windows(segments: pa.Table, window: int) -> pa.Table:
    """Return the runs of windows that are first occurrences within `segments`."""
    segments = segments.sort_by(
        [(name, "ascending") for name in ("doc", "tie", "start")]
    )
    contents = segments["bytes"].to_pylist()
    lengths = np.fromiter(map(len, contents), np.int64, len(contents))
    window_counts = lengths - window + 1
    order, is_group_start = radix_sort(
        b"".join(contents),
        concat_ranges(lengths.cumsum() - lengths, window_counts),
        window,
    )

    segment_indices = np.delete(
        np.repeat(np.arange(len(window_counts)), window_counts), order[~is_group_start]
    )
    starts = np.delete(
        concat_ranges(segments["start"].to_numpy(), window_counts),
        order[~is_group_start],
    )
    run_offsets = np.flatnonzero(
        mark_run_starts(segment_indices, starts - np.arange(len(starts)))
    )
    stops = starts[run_offsets] + np.diff(run_offsets, append=len(starts))
    runs = segments.select(["doc", "tie"]).take(segment_indices[run_offsets])
    runs = runs.append_column("start", pa.array(starts[run_offsets], pa.int32()))
    return runs.append_column("stop", pa.array(stops, pa.int32()))


def _remove_duplicate_spans(
    text: bytes,
    exempt: bool,
    starts: np.ndarray | None,
    stops: np.ndarray | None,
    window: int,
) -> tuple[list[tuple[int, int]], bytes]:
    """Return the removed ranges and remaining bytes, given the runs of first-occurrence windows."""
    if exempt or len(text) < window:
        return [], text
    removed_spans, kept_chunks, position = [], [], 0
    for start, stop in () if starts is None else zip(starts.tolist(), stops.tolist()):
        keep_start = start + window - 1 if start else 0
        keep_stop = len(text) if stop > len(text) - window else stop
        if keep_start < keep_stop:
            removed_spans.append((position, keep_start))
            kept_chunks.append(text[keep_start:keep_stop])
            position = keep_stop
    removed_spans.append((position, len(text)))
    return [(start, stop) for start, stop in removed_spans if start < stop], b"".join(
        kept_chunks
    )
