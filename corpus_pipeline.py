"""Five-stage pipeline that converts raw documents into training tokens.

    spark-submit corpus_pipeline.py <corpus folder> <output folder>

The corpus folder contains the `documents`, `labels` and `benchmark` tables. Each stage reads the
previous stage's output from Parquet. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.bpe import decode_tokens, encode_texts
from gaugeflow.llm.decontamination import find_contamination
from gaugeflow.llm.line_dedup import dedup_lines
from gaugeflow.llm.queries import TOXIC_GRADES, load_default_vocabulary
from gaugeflow.llm.simhash import drop_near_duplicates
from gaugeflow.llm.tables import read_repartitioned, read_table
from gaugeflow.llm.toxicity import fit_severity, with_severity
from gaugeflow.llm.workspace import Workspace
from gaugeflow.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null and empty texts are kept."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = fit_severity(documents, labels, "toxic", split_flagged=TOXIC_GRADES)
    scored_df = with_severity(_with_original_row(docs), model)
    return scored_df.filter("grade = 0 OR coalesce(text, '') = ''").select("original.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left with none.

    Recomputes `n_chars`. Null and blank texts have no lines to deduplicate and are kept.
    """
    deduped_df = dedup_lines(_with_original_row(docs)).filter(
        "n_lines = 0 OR n_exact + n_near < n_lines"
    )
    updated_row = F.col("original").withField("text", F.col("text"))
    updated_row = updated_row.withField("n_chars", F.length("text").cast("bigint"))
    return deduped_df.select(updated_row.alias("shorter")).select("shorter.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash group. Null and blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Keep the rest as is."""
    flagged_df = find_contamination(
        _with_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("original.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count and the SHA-256 digest of its decoded text.

    Consumers can use the digest to verify that they have the same tokenizer. Null and empty texts
    produce no tokens and decode to an empty string.
    """
    vocabulary = load_default_vocabulary()
    encoded_df = encode_texts(docs.select("doc_id", "text"), vocabulary).drop("text")
    return decode_tokens(encoded_df, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, deleting each intermediate table once the next is written."""
    workspace = Workspace(spark, "corpus")
    previous_stage = None
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.store(name, stage(spark, docs, sf_dir))
        if previous_stage is not None:
            workspace.release(previous_stage)
        previous_stage = name
    return docs


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, plus the full row as a struct so operators cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
