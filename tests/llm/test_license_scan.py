from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeflow.llm.license_scan import scan_licenses
from gaugeflow.llm.license_templates import LICENSE_NAMES, NOTICES, Template
from gaugeflow.llm.queries import find_license_mentions
from tests.helpers import to_multiset
from tests.llm import corpora


def reference_license_mentions(text: str | None) -> tuple:
    words, matches = corpora.reference_tokenize(text), []
    for template in LICENSE_NAMES:
        phrase = corpora.reference_tokenize(template.text)
        starts = (
            pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
        )
        matches += [(pos, template.label) for pos in starts]
    starts, labels = [pos for pos, _ in matches], ",".join(
        sorted({label for _, label in matches})
    )
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_mentions_match_reference(spark, recordings, tmp_path):
    rng = Random(4)
    vocabulary = (
        "GNU general Public license apache CC by MIT é MİT license_ cc-by".split()
    )
    texts = [
        " ".join(rng.choices(vocabulary, k=60)) for _ in range(40)
    ] + corpora.EDGE_CASE_TEXTS
    texts += ["cc by cc by", "gnu general public", "GNU\nGeneral (Public) License"]
    texts += [corpora.generate_text(rng, 200_000) + " MIT License"]
    texts += [
        text
        for (text,) in corpora.read_table_rows(
            recordings / "sf0.001", "documents", "text"
        )
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    actual = find_license_mentions(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        (doc_id, *reference_license_mentions(text)) for doc_id, text in enumerate(texts)
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
    assert all(row.score == bool(row.labels) for row in actual)


def test_matches_edited_notices_across_alignment_diagonals(spark):
    (words,) = (
        corpora.reference_tokenize(notice.text)
        for notice in NOTICES
        if notice.label == "mit-notice"
    )
    edited = [
        *words[:10],
        "three",
        "added",
        "words",
        *words[10:25],
        *words[27:35],
        "x",
        *words[36:],
    ]
    texts = {
        1: ["start", *edited, "end"],
        2: words + words,
        3: words[:20],
        4: words[25:] + words[:25],
        5: [*words[:25], *["far"] * 30, *words[25:]],
    }
    docs_df = corpora.documents(
        spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in texts.items()]
    )
    matches_by_doc = {
        row.doc_id: row.matches for row in scan_licenses(docs_df).collect()
    }
    (match,) = matches_by_doc[1]
    assert (match.label, match.first_word, match.last_word) == (
        "mit-notice",
        1,
        len(edited),
    )
    assert match.score == (len(words) - 3) / len(edited)
    assert [(match.first_word, match.score) for match in matches_by_doc[2]] == [
        (0, 1),
        (len(words), 1),
    ]
    assert matches_by_doc[3] == matches_by_doc[4] == matches_by_doc[5] == []


def test_handles_duplicate_rows_null_ids_and_custom_templates(spark):
    rows = [
        (1, "Our terms"),
        (1, "Our terms"),
        (1, "none"),
        (None, "see our terms"),
        (2, None),
    ]
    docs_df = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    actual = scan_licenses(
        docs_df, templates=[Template("ours", "our terms", phrase=True)]
    ).collect()
    summary = to_multiset((row.doc_id, row.n_words, len(row.matches)) for row in actual)
    assert summary == to_multiset(
        [(1, 2, 1), (1, 2, 1), (1, 1, 0), (None, 3, 1), (2, 0, 0)]
    )


def test_plan_has_no_python_udfs_or_cartesian_joins_on_empty_input(spark, capsys):
    result_df = scan_licenses(corpora.documents(spark, []))
    result_df.explain(extended=True)
    plans = capsys.readouterr().out
    assert not any(
        node in plans for node in ("EvalPython", "InPandas", "InArrow", "Cartesian")
    )
    assert result_df.count() == 0
