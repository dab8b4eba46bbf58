from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugeflow.llm.quality import fit_quality, with_quality_score, with_text_statistics
from gaugeflow.llm.queries import quality_scores, toxicity_grades
from gaugeflow.llm.toxicity import fit_severity, with_severity
from tests.llm import corpora

# Synthetic toxic words, keyed by severity grade.
TOXIC_WORDS = {1: "zorbly", 2: "quaxnit", 3: "wyxxard"}


def held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 4 == 2


def junk(rng: Random) -> str:
    """Generate synthetic, deliberately corrupted text."""
    words = corpora.generate_text(rng, rng.randint(30, 200)).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 40)]
    )


@pytest.mark.parametrize(
    ("query", "label", "verdict"),
    [(quality_scores, "quality", "predicted"), (toxicity_grades, "toxic", "toxic")],
)
def test_held_out_accuracy_per_class(spark, recordings, query, label, verdict):
    labels = corpora.read_table_rows(
        recordings / "sf0.1", "labels", "doc_id", "quality", "toxic"
    )
    # Some corrupted texts are labelled toxic even though corruption removed all their toxic words.
    ground_truth = {
        "quality": {doc_id: quality for doc_id, quality, _ in labels},
        "toxic": {
            doc_id: toxic for doc_id, quality, toxic in labels if quality or not toxic
        },
    }[label]
    rows = query(spark, str(recordings / "sf0.1")).collect()
    assert len(rows) == 10_000
    assert all(row.held_out == held_out(row.doc_id) for row in rows)
    for class_id in (0, 1):
        test_rows = [
            row
            for row in rows
            if row.held_out and ground_truth.get(row.doc_id) == class_id
        ]
        assert np.mean([row[verdict] == class_id for row in test_rows]) > 0.95


@pytest.mark.parametrize(
    ("query", "score"), [(quality_scores, "score"), (toxicity_grades, "severity")]
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, recordings, tmp_path, query, score
):
    data_dir = recordings / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    for row in labels:
        if held_out(row["doc_id"]):
            row.update(quality=1 - row["quality"], toxic=1 - row["toxic"])
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    before, after = (
        dict(query(spark, str(d)).select("doc_id", score).collect())
        for d in (data_dir, tmp_path)
    )
    assert after == pytest.approx(before, abs=1e-4)


def test_prior_is_estimated_from_full_corpus(spark):
    rng = Random(0)
    texts = [corpora.generate_text(rng, rng.randint(30, 200)) for _ in range(900)]
    texts += [junk(rng) for _ in range(600)]
    corpus = with_text_statistics(corpora.documents(spark, enumerate(texts))).cache()
    model = fit_quality(corpus.filter("doc_id < 200"), corpus, sample_rows=150)
    assert model.prior == pytest.approx(0.6, abs=0.03)
    scores = with_quality_score(corpus, model).collect()
    assert np.mean([(row.score >= 0.7) == (row.doc_id < 900) for row in scores]) > 0.97
    corpus.unpersist()


def test_quality_handles_edge_case_rows(spark):
    rng = Random(1)
    rows = [(n, corpora.generate_text(rng, 50)) for n in range(10, 40)] + [
        *enumerate(corpora.EDGE_CASE_TEXTS)
    ]
    rows += [(None, "one"), (3, "one"), (50, corpora.generate_text(rng, 300_000))]
    corpus = with_text_statistics(
        corpora.with_conflicting_columns(corpora.documents(spark, rows))
    ).cache()
    result = with_quality_score(
        corpus, fit_quality(corpus.filter("doc_id >= 10"), corpus)
    ).collect()
    assert len(result) == len(rows)
    assert all(0 <= row.score <= 1 for row in result)
    assert len({row.score for row in result if row.text == "one"}) == 1
    assert len({row.score for row in result if not row.text}) == 1
    assert corpora.conflicting_columns_preserved(result)

    untrained_model = fit_quality(corpus.limit(0), corpus)
    assert {
        row.score for row in with_quality_score(corpus, untrained_model).collect()
    } == {0.5}
    assert (
        with_quality_score(
            corpus.limit(0), fit_quality(corpus, corpus.limit(0))
        ).count()
        == 0
    )
    corpus.unpersist()


def test_grades_share_weights_across_ordered_thresholds(spark):
    rng, rows = Random(2), []
    for doc_id in range(600):
        # The training and test sets use different suffixes.
        suffix = rng.choice("abcde" if doc_id < 400 else "fghij")
        toxic_word = TOXIC_WORDS[doc_id % 4] + suffix if doc_id % 4 else ""
        rows.append((doc_id, f"{corpora.generate_text(rng, 30)} {toxic_word}"))
    docs = corpora.documents(spark, rows)
    labels = docs.filter("doc_id < 400").selectExpr("doc_id", "doc_id % 4 AS rating")
    model = fit_severity(docs, labels, "rating", sample_rows=300)
    assert len(model.thresholds) == 3
    assert (np.diff(model.thresholds) > 0).all()
    result = with_severity(docs.filter("doc_id >= 400"), model).collect()
    assert all(row.grade == row.doc_id % 4 for row in result)
    assert np.mean([abs(row.severity - row.doc_id % 4) for row in result]) < 0.1


def test_severity_handles_edge_case_rows(spark):
    rng = Random(3)
    rows = [
        (n, f"{corpora.generate_text(rng, 20)} {TOXIC_WORDS[1] * (n % 2)}")
        for n in range(10, 70)
    ]
    edge_cases = [
        *enumerate(corpora.EDGE_CASE_TEXTS),
        (None, f"{corpora.generate_text(rng, 300_000)} {TOXIC_WORDS[1]}"),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, rows + rows[:4] + edge_cases)
    )
    label_rows = [(n, n % 2) for n, _ in rows] + [
        (None, 1),
        (0, None),
        (1, 0),
        (11, 0),
        (999, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    result = with_severity(
        docs, fit_severity(docs, labels, "toxic", split_flagged=3)
    ).collect()
    assert len(result) == len(rows) + 4 + len(edge_cases)
    assert all(
        (row.grade > 0) == (TOXIC_WORDS[1] in (row.text or "")) for row in result
    )
    assert {row.severity for row in result if not row.text} == {
        min(row.severity for row in result)
    }
    assert all(row.id == row._own0 == "mine" for row in result)

    untrained_model = fit_severity(docs, labels.filter("toxic = 0"), "toxic")
    assert {row.severity for row in with_severity(docs, untrained_model).collect()} == {
        0
    }
    assert (
        with_severity(
            docs.limit(0), fit_severity(docs.limit(0), labels, "toxic")
        ).count()
        == 0
    )
