from random import Random

import pytest

from gaugeflow.llm.decontamination import find_contamination, remove_hit_spans
from gaugeflow.llm.queries import BENCHMARK_OVERLAP_SQL, measure_benchmark_overlap
from tests.helpers import to_multiset, run_duckdb_query
from tests.llm import corpora


def benchmark(spark, items):
    return corpora.documents(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = corpora.reference_tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = corpora.reference_tokenize(item_text)
        n = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                item_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(map(str, item_ids - {None}))),
        contaminated,
    )


def outcome(row) -> tuple:
    return (
        row.doc_id,
        row.n_words,
        tuple(row.hit_words),
        tuple(row.item_ids),
        row.contaminated,
    )


def test_benchmark_overlap_matches_reference_sql(spark, recordings):
    data_dir = str(recordings / "sf0.01")
    result_df = measure_benchmark_overlap(spark, data_dir)
    rows = to_multiset(result_df)
    assert (result_df.columns, rows) == run_duckdb_query(
        BENCHMARK_OVERLAP_SQL, data_dir
    )
    assert any(contaminated for *_, contaminated in rows)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 200])
def test_handles_edge_case_rows_with_single_or_multiple_broadcasts(
    spark, max_broadcast_bytes
):
    rng = Random(5)
    long_item = corpora.generate_text(rng, 30)
    short_item = corpora.generate_text(rng, 13)
    items = [
        (9, long_item),
        (10, long_item),
        (9, long_item),
        (2, short_item),
        (3, "Two words"),
        (None, "ONE"),
    ]
    items += [(4, None), (5, " ?! "), (6, "é x")]
    texts = [
        long_item.upper().replace(" ", ",\n"),
        " ".join(long_item.split()[:12]),
        " ".join(reversed(short_item.split())),
        f"{short_item} {corpora.generate_text(rng, 247)}",
        f"{short_item} {corpora.generate_text(rng, 248)}",
        f"{long_item} two-words {short_item} {short_item}",
    ]
    rows = [
        *enumerate(texts + corpora.EDGE_CASE_TEXTS),
        (0, texts[0]),
        (None, short_item),
        (1, short_item),
    ]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    result = find_contamination(
        docs, benchmark(spark, items), max_broadcast_bytes=max_broadcast_bytes
    )
    result = result.collect()
    assert to_multiset(map(outcome, result)) == to_multiset(
        (i, *reference_contamination(text, items)) for i, text in rows
    )
    assert corpora.conflicting_columns_preserved(result)


def test_scans_very_long_text_without_truncation(spark):
    item = " ".join(f"{'x' * 40}{i}" for i in range(13))
    text = f"{item} filler " * 4000
    (result,) = find_contamination(
        corpora.documents(spark, [(1, text)]), benchmark(spark, [(7, item)])
    ).collect()
    assert outcome(result) == (1, *reference_contamination(text, [(7, item)]))


def test_removes_hit_spans_from_text(spark):
    docs = corpora.documents(
        spark, [(1, "Née: red,  FOX! A fox. red fox"), (2, None), (3, "clean")]
    )
    cleaned_df = remove_hit_spans(
        find_contamination(docs, benchmark(spark, [(1, "red fox")]))
    )
    assert to_multiset(cleaned_df.select("text")) == to_multiset(
        [("Née: ! A fox. ",), (None,), ("clean",)]
    )


def test_handles_empty_tables(spark):
    rows, empty = [(1, "some words")], []
    (result,) = find_contamination(
        corpora.documents(spark, rows), benchmark(spark, empty)
    ).collect()
    assert outcome(result) == (1, 2, (), (), False)
    assert (
        find_contamination(
            corpora.documents(spark, empty), benchmark(spark, rows)
        ).count()
        == 0
    )
