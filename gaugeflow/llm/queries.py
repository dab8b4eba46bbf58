"""LLM data queries. Each takes (spark, sf_dir) and runs one operator on a full corpus table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.bpe import decode_tokens, encode_texts
from gaugeflow.llm.bpe_vocabulary import Vocabulary
from gaugeflow.llm.columns import utf8_bytes
from gaugeflow.llm.decontamination import find_contamination
from gaugeflow.llm.embedding_dedup import cluster_embeddings
from gaugeflow.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from gaugeflow.llm.license_scan import scan_licenses
from gaugeflow.llm.license_templates import LICENSE_NAMES
from gaugeflow.llm.line_dedup import dedup_lines
from gaugeflow.llm.quality import fit_quality, with_quality_score, with_text_statistics
from gaugeflow.llm.simhash import cluster_by_simhash
from gaugeflow.llm.suffix_dedup import dedup_substrings
from gaugeflow.llm.tables import is_held_out, read_repartitioned, read_table
from gaugeflow.llm.toxicity import fit_severity, with_severity
from gaugeflow.llm.workspace import Workspace

TOKENIZER_FILE = "word_bpe_49k.json"
MIN_QUALITY_SCORE = 0.7
TOXIC_GRADES = 3


def load_default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the corpus tokenizer vocabulary from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Vocabulary.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def extract_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, dropping menus, adverts, comments and other boilerplate."""
    labelled = label_by_markup(read_table(spark, sf_dir, "pages"))
    weights = fit_extractor(Workspace(spark, "extraction").store("labelled", labelled))
    pages = extract_main_text(read_repartitioned(spark, sf_dir, "pages"), weights)
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "confidence")


def measure_benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_contamination(_read_documents(spark, sf_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents),
words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts),
sizes AS (SELECT DISTINCT least(len(w), 13) AS size FROM words WHERE is_item AND len(w) > 0),
windows AS (
    SELECT is_item, id, size, unnest(range(len(w) - size + 1)) AS start,
        unnest([array_to_string(w[i + 1:i + size], ' ') FOR i IN range(len(w) - size + 1)]) AS gram
    FROM words, sizes WHERE NOT is_item OR size = least(len(w), 13)),
hits AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM windows d JOIN windows i USING (gram) WHERE i.is_item AND NOT d.is_item),
totals AS (
    SELECT id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM words LEFT JOIN totals USING (id) WHERE NOT is_item
"""


def dedup_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from every document."""
    return dedup_lines(_read_documents(spark, sf_dir))


def find_near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest id (Hamming distance <= 3)."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return cluster_by_simhash(_read_documents(spark, sf_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality, using only positive training labels."""
    text_stats = with_text_statistics(_read_documents(spark, sf_dir)).drop("text")
    corpus = Workspace(spark, "quality").store("statistics", text_stats)
    positives = corpus.join(
        _read_training_labels(spark, sf_dir).filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    scored = with_quality_score(corpus, fit_quality(positives, corpus))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def find_near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with cosine similarity >= 0.98."""
    clusters = cluster_embeddings(
        read_table(spark, sf_dir, "embeddings"), within="label"
    )
    return clusters.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id = component_id AS kept"
    )


NEAR_DUPLICATE_VECTORS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
        AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END),
reached AS (
    SELECT vec_id, vec_id AS node FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.node)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(node) AS component_id, vec_id = min(node) AS kept
FROM reached r GROUP BY vec_id
"""


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected severity, from 0 (clean) to 3, and flag toxic documents."""
    documents = read_table(spark, sf_dir, "documents")
    labels = _read_training_labels(spark, sf_dir)
    model = fit_severity(documents, labels, "toxic", split_flagged=TOXIC_GRADES)
    graded = with_severity(_read_documents(spark, sf_dir), model).withColumn(
        "held_out", is_held_out()
    )
    return graded.selectExpr(
        "doc_id", "held_out", "severity", "p_toxic", "grade", "grade > 0 AS toxic"
    )


def find_license_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate common license names in each document and list the labels of all template matches."""

    def join_distinct_labels(labels_column: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels_column)), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(LICENSE_NAMES)
    )
    scanned = scan_licenses(_read_documents(spark, sf_dir)).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").cast("bigint").alias("first_word"),
        F.array_max("base.first_word").cast("bigint").alias("last_word"),
        join_distinct_labels("base.label").alias("base_labels"),
        join_distinct_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def compute_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute SHA-256 digests of each document's token ids and decoded text."""
    vocabulary = load_default_vocabulary()
    encoded = encode_texts(_read_documents(spark, sf_dir), vocabulary)
    return decode_tokens(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def measure_repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in previously seen 100-byte substrings, and hash the rest."""
    deduped = dedup_substrings(_read_documents(spark, sf_dir))
    return deduped.withColumn("n_bytes", F.length(utf8_bytes("text"))).selectExpr(
        "doc_id",
        "bigint(n_bytes) AS n_bytes",
        "bigint(n_bytes - length(kept)) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_repartitioned(spark, sf_dir, "documents").select("doc_id", "text")


def _read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").filter(~is_held_out())
