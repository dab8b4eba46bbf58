from hashlib import sha256
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from gaugeflow.llm.queries import TOKENIZER_FILE
from tests.helpers import to_multiset
from tests.llm import corpora


def write_corpus(
    directory,
    rows: list[tuple],
    toxicity_labels: dict[int, int],
    benchmark_items: list[str],
) -> None:
    texts = [text for _, text in rows]
    tables = {
        "documents": {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.array(["web"] * len(rows), pa.string()),
            "n_chars": pa.array(
                [text and len(text) or None for text in texts], pa.int64()
            ),
            **{
                name: pa.array(["mine"] * len(rows), pa.string())
                for name in corpora.CONFLICTING_COLUMNS
            },
        },
        "labels": {
            "doc_id": pa.array(toxicity_labels.keys(), pa.int64()),
            "toxic": pa.array(toxicity_labels.values(), pa.int32()),
        },
        "benchmark": {
            "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
            "text": pa.array(benchmark_items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), directory / f"{name}.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path, tokenizer_dir):
    rng = Random(0)
    texts = {doc_id: corpora.generate_text(rng, 40) for doc_id in range(60)}
    benchmark_item = corpora.generate_text(rng, 20)
    long_line = corpora.generate_text(rng, 30_000)
    # "zorbly" is a synthetic stand-in for a toxic term.
    texts |= {doc_id: f"{texts[doc_id]} zorbly" for doc_id in (*range(10), 59)}
    texts |= {
        60: texts[20],
        61: f"{texts[21]}!\nsomething new",
        62: long_line,
        63: f"{long_line} and more",
        64: f"{benchmark_item} {corpora.generate_text(rng, 40)}",
        65: f"{benchmark_item} {corpora.generate_text(rng, 500)}",
        66: None,
        67: "",
    }
    rows = [*texts.items(), (30, texts[30]), (None, "without an id")]
    write_corpus(
        tmp_path,
        rows,
        {doc_id: int(doc_id < 10) for doc_id in range(50)},
        [benchmark_item],
    )

    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    schema = docs_df.dtypes
    remaining_ids = {None, *texts}
    removed_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == schema
        removed_by_stage.append(
            remaining_ids - {row.doc_id for row in docs_df.collect()}
        )
        remaining_ids -= removed_by_stage[-1]
    assert removed_by_stage == [{*range(10), 59}, {60}, {63, 67}, {64}]

    retained_rows = docs_df.collect()
    assert len(retained_rows) == len(remaining_ids)
    assert [(row.text, row.n_chars) for row in retained_rows if row.doc_id == 61] == [
        ("something new", 13)
    ]
    assert corpora.conflicting_columns_preserved(retained_rows)
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    expected = (
        (row.doc_id, *reference_tokenizer.encode(row.text or "").ids)
        for row in retained_rows
    )
    tokenized_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert to_multiset(
        (row.doc_id, *row.token_ids) for row in tokenized_rows
    ) == to_multiset(expected)
    for row in tokenized_rows:
        decoded = reference_tokenizer.decode(row.token_ids, skip_special_tokens=False)
        assert row.decoded_sha256 == sha256(decoded.encode()).hexdigest()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(tmp_path, [], {}, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
