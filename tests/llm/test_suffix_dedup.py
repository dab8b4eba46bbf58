import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaugeflow.llm.queries import measure_repeated_substrings
from gaugeflow.llm.suffix_dedup import dedup_substrings, radix_sort
from tests.helpers import to_multiset
from tests.llm import corpora


def reference_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if data[pos : pos + window] in seen:
                removal_mask[pos : pos + window] = b"x" * window
            seen.add(data[pos : pos + window])
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
            )
        )
    return results


def to_result_multiset(rows) -> Counter:
    return to_multiset(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    )


@given(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=60).map(bytes), st.integers(1, 9)
)
def test_radix_sort_returns_only_duplicate_windows_in_order(data, depth):
    windows = [data[pos : pos + depth] for pos in range(len(data) - depth + 1)]
    order, is_group_start = radix_sort(data, np.arange(len(windows)), depth)
    expected = sorted(
        (window, pos) for pos, window in enumerate(windows) if windows.count(window) > 1
    )
    assert order.tolist() == [pos for _, pos in expected]
    assert is_group_start.tolist() == [
        windows.index(window) == pos for window, pos in expected
    ]


def test_query_matches_reference(spark, recordings):
    rows = corpora.read_table_rows(
        recordings / "sf0.001", "documents", "doc_id", "text"
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, spans, retained in reference_dedup(rows, 100)
    ]
    assert to_multiset(
        measure_repeated_substrings(spark, str(recordings / "sf0.001"))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("window", "task_suffixes"), [(100, 500_000), (100, 40), (7, 1), (1, 1)]
)
def test_handles_frequent_passages_and_periodic_texts(spark, window, task_suffixes):
    rng = Random(window)
    passage = corpora.generate_text(rng, 60) + " é😀"
    texts = [
        corpora.generate_text(rng, 30)
        + passage[rng.randint(0, 300) :]
        + corpora.generate_text(rng, n % 30)
        for n in range(80)
    ]
    texts += [
        "a" * 300,
        "é" * 120 + "ab" * 90,
        passage[:99],
        passage[:100],
        passage[:101],
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)) + corpora.EDGE_CASE_TEXTS, -3))
    docs_df = corpora.documents(spark, rows)
    actual = dedup_substrings(
        docs_df, window=window, task_suffixes=task_suffixes
    ).collect()
    assert to_result_multiset(actual) == to_multiset(reference_dedup(rows, window))


def test_handles_long_documents(spark):
    text = corpora.generate_text(Random(1), 40_000)
    rows = [(1, text + text[60_000:70_000]), (2, "before " + text[3:] + " after")]
    actual = dedup_substrings(corpora.documents(spark, rows)).collect()
    assert to_result_multiset(actual) == to_multiset(reference_dedup(rows, 100))


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = corpora.generate_text(Random(2), 50)
    docs_df = corpora.documents(spark, [(1, text), (1, text), (None, text), (2, text)])
    actual = dedup_substrings(corpora.with_conflicting_columns(docs_df)).collect()
    intact = ((), text.encode())
    removed = (((0, len(text)),), b"")
    assert to_result_multiset(actual) == to_multiset(
        [(1, *intact), (1, *intact), (None, *intact), (2, *removed)]
    )
    assert corpora.conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(corpora.documents(spark, [])).count() == 0
