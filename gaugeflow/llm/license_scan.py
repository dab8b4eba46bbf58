"""Detect license text by diagonal voting, without Python UDFs.

Each document's word n-grams are joined on their hash to the templates' n-grams. Each hit votes for
a diagonal: its document position minus its template position. An exact copy puts all votes on one
diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one. Nearby
diagonals are therefore merged into a band, and the band's span is verified word by word.
Only hits are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.columns import alias_columns, with_lookup_fields
from gaugeflow.llm.license_templates import TEMPLATES, Template
from gaugeflow.operators.frames import with_pushdown_barrier

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SHORT_NGRAM_SIZE = 2
# Limits the size of the broadcast template table.
_MAX_TEMPLATE_CHARS = 4 << 20


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    *,
    ngram_size: int = 4,
    max_diagonal_gap: int = 8,
    min_score: float = 0.7,
) -> DataFrame:
    """Return each row's id, `n_words` and license `matches`, sorted by start position.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, indexed from 0.
    Each match has `first_word`, `last_word`, the `template` index, its `label` and a `score`: the
    number of words matched in order, divided by the longer of the span and template lengths.
    Phrases must score 1 and other templates at least `min_score`. Diagonals at most
    `max_diagonal_gap` apart are merged. Templates shorter than `ngram_size` words are matched on
    bigrams, so they need at least two words.

    Null and empty texts have no words or matches. Each row's result depends only on its text, even
    if its id is null or duplicated. No other columns are returned, so texts are never shuffled.
    """
    if not 0 < sum(len(template.text) for template in templates) <= _MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must hold 1 to {_MAX_TEMPLATE_CHARS} characters"
        )
    text = F.coalesce(text_column, F.lit(""))
    join_key = {
        "digest": F.xxhash64(id_column, text),
        "check": F.xxhash64(text, id_column),
    }
    sizes = sorted({_SHORT_NGRAM_SIZE, ngram_size})

    template_ngrams = _explode_ngrams(
        _tokenize_templates(docs.sparkSession, templates), sizes
    )
    template_ngrams = template_ngrams.filter(
        f"size = IF(length < {ngram_size}, {_SHORT_NGRAM_SIZE}, {ngram_size})"
    )
    template_ngrams = template_ngrams.selectExpr(
        "* EXCEPT (size, words, at)",
        "at AS place",
        "slice(words, at + 1, size) AS gram",
    )
    tokenized_docs = with_pushdown_barrier(
        docs.select(id_column, text_column), **join_key, words=_words(text)
    )
    hits = (
        _explode_ngrams(tokenized_docs.select(*join_key, "words"), sizes)
        .join(F.broadcast(template_ngrams), "hash")
        .filter("slice(words, at + 1, size) = gram")
    )
    spans = _verify_bands(
        _group_diagonal_bands(hits, [*join_key], max_diagonal_gap), [*join_key]
    )
    spans = spans.filter(f"score >= IF(phrase, 1, {min_score})")
    match = F.struct("first_word", "last_word", "template", "label", "score")
    matches = spans.groupBy(*join_key).agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )

    n_words = F.regexp_count(text, F.lit(f"({_WORD})")).cast("bigint")
    word_counts = docs.select(
        *alias_columns(join_key | {"id": F.col(id_column), "n_words": n_words})
    )
    result = with_lookup_fields(
        word_counts,
        matches,
        {name: F.col(name) for name in join_key},
        lambda lookup_row: F.struct(
            F.coalesce(lookup_row["matches"], F.array()).alias("matches")
        ),
        ["matches"],
    )
    return result.select(F.col("id").alias(id_column), "n_words", "matches")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, _UPPER, _UPPER.lower()), F.lit(_WORD), 0
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    template_structs = [
        F.struct(
            *alias_columns(
                {name: F.lit(value) for name, value in template._asdict().items()}
            )
        )
        for template in templates
    ]
    return (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(F.array(*template_structs)).alias("template", "entry"))
        .select(
            "template",
            "entry.label",
            "entry.phrase",
            _words(F.col("entry.text")).alias("words"),
        )
        .withColumn("length", F.size("words"))
    )


def _explode_ngrams(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode `words` into one row per n-gram, with its `size`, start position `at` and `hash`."""
    hash_cases = " ".join(
        f"WHEN {size} THEN xxhash64({', '.join(f'words[at + {n}]' for n in range(size))})"
        for size in sizes
    )
    return (
        df.select("*", F.explode(F.lit(list(sizes))).alias("size"))
        .filter("size(words) >= size")
        .selectExpr("*", "explode(sequence(0, size(words) - size)) AS at")
        .selectExpr("*", f"CASE size {hash_cases} ELSE 0 END AS hash")
    )


def _group_diagonal_bands(
    hits: DataFrame, key_columns: list[str], max_diagonal_gap: int
) -> DataFrame:
    """Merge nearby diagonals into bands and collect their `votes`. Phrase hits are not merged."""
    group_columns = [*key_columns, "template", "label", "phrase", "length", "size"]
    diagonal_window = Window.partitionBy(*group_columns).orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    return (
        hits.groupBy(*group_columns, F.expr("at - place").alias("diagonal"))
        .agg(F.collect_set(F.struct("at", "place")).alias("votes"))
        .withColumn("opens", F.col("phrase") | (gap > max_diagonal_gap))
        .withColumn("band", F.count_if("opens").over(diagonal_window))
        .groupBy(*group_columns, "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _verify_bands(bands: DataFrame, key_columns: list[str]) -> DataFrame:
    """Score each band by counting the words matched in order in both document and template."""
    chain_expr = """aggregate(
        votes,
        named_struct('agreeing', 0, 'at', 0, 'place', 0),
        (reached, vote) -> IF(
            vote.at + size > reached.at AND vote.place + size > reached.place,
            named_struct(
                'agreeing', reached.agreeing
                    + size + least(0, vote.at - reached.at, vote.place - reached.place),
                'at', vote.at + size,
                'place', vote.place + size),
            reached))"""
    return bands.selectExpr("*", f"{chain_expr} AS chain").selectExpr(
        *key_columns,
        "template",
        "label",
        "phrase",
        "votes[0].at AS first_word",
        "chain.at - 1 AS last_word",
        "chain.agreeing / greatest(length, chain.at - votes[0].at) AS score",
    )
