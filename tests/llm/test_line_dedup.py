from os.path import commonprefix
from random import Random

import pytest

from gaugeflow.llm.line_dedup import dedup_lines
from gaugeflow.llm.queries import dedup_document_lines
from gaugeflow.llm.workspace import Workspace
from tests.helpers import to_multiset
from tests.llm import corpora


def is_within_one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def reference_dedup(rows: list[tuple], min_near_chars: float = 10) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        retained_lines = []
        n_lines = 0
        n_exact = 0
        n_near = 0
        for raw_line in (text or "").split("\n"):
            line = raw_line.strip(" \t\r\f\v")
            n_lines += bool(line)
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_near_chars
            )
            if line and line in seen:
                n_exact += 1
            elif any(is_within_one_edit(line, other) for other in candidates):
                n_near += 1
            else:
                retained_lines.append(raw_line)
            seen.add(line)
        results.append(
            (
                doc_id,
                None if text is None else "\n".join(retained_lines),
                n_lines,
                n_exact,
                n_near,
            )
        )
    return results


def test_query_matches_reference(spark, recordings):
    rows = corpora.read_table_rows(
        recordings / "sf0.001", "documents", "doc_id", "text"
    )
    assert to_multiset(
        dedup_document_lines(spark, str(recordings / "sf0.001"))
    ) == to_multiset(reference_dedup(rows))


@pytest.mark.parametrize("min_near_chars", [1, 10])
def test_matches_reference_on_randomly_edited_lines(spark, min_near_chars):
    rng, lines = Random(min_near_chars), []
    for length in (1, 2, 3, 8, 9, 10, 15, 16, 17, 24, 25, 36, 100):
        base_line = "".join(rng.choices("ab é😀", k=length))
        for _ in range(40):
            line = base_line
            for _ in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(line))
                line = (
                    line[:pos]
                    + rng.choice(["", "a", "😀"])
                    + line[pos + rng.randint(0, 1) :]
                )
            lines.append(line + rng.choice(["", "", "\r"]))
    rng.shuffle(lines)
    rows = list(
        enumerate(
            ["\n".join(lines[n::60]) for n in range(60)] + corpora.EDGE_CASE_TEXTS, -5
        )
    )
    expected = reference_dedup(rows, min_near_chars)
    docs_df = corpora.documents(spark, rows)
    assert to_multiset(
        dedup_lines(docs_df, min_near_chars=min_near_chars)
    ) == to_multiset(expected)
    assert sum(n_near for *_, n_near in expected) > 50
    assert to_multiset(dedup_lines(docs_df, max_edits=0)) == to_multiset(
        reference_dedup(rows, float("inf"))
    )


def test_handles_long_lines_and_documents(spark):
    line = corpora.generate_text(Random(3), 40_000)
    repeated_lines = "\n".join(["the same line, again and again"] * 50_000)
    rows = [
        (1, line),
        (2, line[:77_777] + line[77_778:]),
        (3, "??" + line),
        (4, repeated_lines),
    ]
    assert to_multiset(dedup_lines(corpora.documents(spark, rows))) == to_multiset(
        reference_dedup(rows)
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = "a line to repeat\na line to repeat"
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, "only here\nshared"),
        (2, "shared\nor there"),
    ]
    actual = dedup_lines(
        corpora.with_conflicting_columns(corpora.documents(spark, rows))
    ).collect()
    texts = {
        doc_id: [row.text for row in actual if row.doc_id == doc_id]
        for doc_id in (1, None, 2)
    }
    assert (texts[1], texts[None]) == (["a line to repeat"] * 2, [text])
    assert sorted("\n".join(texts[2]).split("\n")) == [
        "only here",
        "or there",
        "shared",
    ]
    assert corpora.conflicting_columns_preserved(actual)


def test_plans_have_no_python_udfs_or_cartesian_joins_on_empty_input(
    spark, monkeypatch, capsys
):
    original_store = Workspace.store

    def explain_and_store(workspace, name, df):
        df.explain(extended=True)
        return original_store(workspace, name, df)

    monkeypatch.setattr(Workspace, "store", explain_and_store)
    result_df = dedup_lines(corpora.documents(spark, []))
    result_df.explain(extended=True)
    plans = capsys.readouterr().out
    assert not any(
        node in plans for node in ("EvalPython", "InPandas", "InArrow", "Cartesian")
    )
    assert result_df.count() == 0
