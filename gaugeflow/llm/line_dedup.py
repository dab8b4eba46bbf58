"""Remove exact and near-duplicate lines (edit distance 1), without Python UDFs.

Two lines are one edit apart if and only if deleting a character from one gives the other, or
deleting the character at the same position from both makes them equal (Bocek et al., "Fast
Similarity Search in Large Dictionaries", 2007). Lines are therefore joined on the hashes of their
deletion variants, and each match with an earlier line is verified against the actual text.

Two steps shrink the join without losing matches. Exact duplicates are first reduced to their first
occurrence. Then, since a single edit leaves one half of a line unchanged, lines that share neither
half with another line are filtered out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.columns import document_key, alias_columns, with_lookup_fields
from gaugeflow.llm.workspace import Workspace

_POSITION_COLUMNS = ["doc", "tie", "line_no"]
_NO_DELETION = -1


def dedup_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    max_edits: int = 1,
    min_near_chars: int = 10,
) -> DataFrame:
    """Remove lines within `max_edits` (0 or 1) of any earlier line, including removed ones.

    An edit inserts, deletes or replaces one character. Lines are split on LF and compared after
    trimming ASCII whitespace. Lines shorter than `min_near_chars` only match exactly, and blank
    lines are always kept. Lines are ordered by document id, then by line number.

    Replaces the text column with the deduplicated text and adds `n_lines` (non-blank input lines),
    `n_exact` and `n_near` (exact and near duplicates removed). Null text stays null and has no
    lines. Rows with a null id keep all their lines. Rows with the same id and text are treated as
    one document and get the same result.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    workspace = Workspace(docs.sparkSession, "lines")
    join_key = document_key(id_column, text_column)
    texts = docs.select(
        *alias_columns(join_key), F.col(text_column).alias("text")
    ).filter("doc IS NOT NULL")
    first_occurrences = workspace.store(
        "firsts", _find_first_occurrences(texts, min_near_chars)
    )
    line_flags = first_occurrences.select(
        *_POSITION_COLUMNS, F.lit(False).alias("near")
    )
    if max_edits:
        candidates = workspace.store(
            "suspects",
            _with_line_text(_find_candidate_lines(first_occurrences, workspace), texts),
        )
        line_flags = line_flags.union(
            _find_near_duplicates(candidates).withColumn("near", F.lit(True))
        )
    flags_by_doc = line_flags.groupBy("doc", "tie").agg(
        F.expr("collect_list(line_no) FILTER (WHERE NOT near) AS first"),
        F.expr("collect_set(line_no) FILTER (WHERE near) AS near"),
    )

    def build_result(lookup_row: Column) -> Column:
        # Bind the split to a lambda argument so it is evaluated once, however often it is used.
        wrapped_lines = F.array(F.split(text_column, "\n"))
        return F.transform(
            wrapped_lines,
            lambda lines: _build_dedup_result(
                lines, lookup_row, join_key["doc"], text_column
            ),
        )[0]

    output_columns = [text_column, "n_lines", "n_exact", "n_near"]
    return with_lookup_fields(
        docs, flags_by_doc, join_key, build_result, output_columns
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\f\v"))


def _find_first_occurrences(texts: DataFrame, min_near_chars: int) -> DataFrame:
    """Return the first position of each distinct line, with the hashes of its `halves`.

    Halves are hashed for the line's own length and for that of a match one character shorter.
    """
    half_hashes_sql = ", ".join(
        f"xxhash64('{side}', {size}, {side}(line, int(({size}) DIV 2)))"
        for size in ("size", "size - 1")
        for side in ("left", "right")
    )
    return (
        texts.select(
            "doc", "tie", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("line", _trim_line(F.col("line")))
        .filter("line != ''")
        .withColumn("size", F.length("line"))
        .groupBy(
            F.xxhash64("line"),
            F.xxhash64("size", "line"),
            F.expr(
                f"IF(size >= {min_near_chars}, array({half_hashes_sql}), NULL)"
            ).alias("halves"),
        )
        .agg(F.min(F.struct(*_POSITION_COLUMNS)).alias("place"))
        .select("place.*", "halves")
    )


def _find_candidate_lines(
    first_occurrences: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the line numbers of each document's near-duplicate candidates as `wanted`."""
    half_hashes = first_occurrences.select(
        *_POSITION_COLUMNS, F.explode("halves").alias("half")
    )
    # Materialise this side so Spark can split skewed join partitions when a hash is very common.
    shared_hashes = workspace.store(
        "shared", half_hashes.groupBy("half").count().filter("count > 1").drop("count")
    )
    candidates = half_hashes.join(shared_hashes, "half", "left_semi")
    candidates_by_doc = candidates.groupBy("doc", "tie").agg(
        F.collect_set("line_no").alias("wanted")
    )
    return workspace.store("wanted", candidates_by_doc)


def _with_line_text(candidates_by_doc: DataFrame, texts: DataFrame) -> DataFrame:
    return (
        texts.join(candidates_by_doc, ["doc", "tie"])
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("line_no", F.explode("wanted"))
        .select(
            F.struct(*_POSITION_COLUMNS).alias("place"),
            _trim_line(F.expr("lines[line_no]")).alias("line"),
        )
    )


def _hash_deletion_variants(lines: DataFrame) -> DataFrame:
    """Return each line's deletion `variant` hashes, with the index of the `deleted` character.

    Hashing every variant in full would be quadratic in line length. Instead, the line is split into
    blocks, and the text outside a block is hashed once for all deletions inside it. The unmodified
    line is hashed per block in the same way, so it can match other lines' deletion variants.
    """
    return (
        lines.selectExpr("*", "explode(array(0, 1)) AS cut")
        .selectExpr("*", "length(line) - cut AS size", "int(sqrt(size)) + 1 AS width")
        .selectExpr("*", "explode(sequence(0, size, width)) AS start")
        .selectExpr(
            "place",
            "cut",
            "start",
            "substring(line, start + 1, width + cut) AS block",
            "xxhash64(size, left(line, start), substring(line, start + width + cut + 1)) AS around",
        )
        .selectExpr("*", "explode(sequence(0, cut * (length(block) - 1))) AS offset")
        .selectExpr(
            "xxhash64(around, concat(left(block, offset), substring(block, offset + cut + 1)))"
            " AS variant",
            f"IF(cut = 0, {_NO_DELETION}, start + offset) AS deleted",
            "place",
        )
    )


def _find_near_duplicates(lines: DataFrame) -> DataFrame:
    """Return the positions of the distinct `lines` that are one edit from an earlier line.

    Lines with the same variant and deletion index are all near duplicates of each other, so each
    group is represented by its earliest line. This avoids an all-pairs self-join within a group.
    """
    variants = _hash_deletion_variants(lines).repartition("variant")
    representatives = variants.groupBy("variant", "deleted").agg(F.min("place"))
    representatives = representatives.toDF("variant", "other_deleted", "other_place")
    one_edit_condition = (
        f"deleted = other_deleted OR {_NO_DELETION} IN (deleted, other_deleted)"
    )
    return (
        variants.join(representatives, "variant")
        .filter(f"other_place < place AND ({one_edit_condition})")
        .groupBy("place", "other_place")
        .agg(F.min(F.greatest("deleted", "other_deleted")).alias("edit"))
        .join(lines.toDF("other_place", "other"), "other_place")
        .join(lines, "place")
        .filter(_is_within_one_edit_at("edit", "line", "other"))
        .select("place.*")
    )


def _is_within_one_edit_at(index: str, left: str, right: str) -> Column:
    """Check that two strings differ by at most one edit at `index` and are otherwise equal."""
    suffix_length = f"greatest(length({left}), length({right})) - {index} - 1"
    edit_substrings = (
        f"substring({column}, {index} + 1, length({column}) - {index} - ({suffix_length}))"
        for column in (left, right)
    )
    return F.expr(
        f"abs(length({left}) - length({right})) <= 1"
        f" AND left({left}, {index}) = left({right}, {index})"
        f" AND right({left}, {suffix_length}) = right({right}, {suffix_length})"
        f" AND levenshtein({', '.join(edit_substrings)}) <= 1"
    )


def _build_dedup_result(
    lines: Column, lookup_row: Column, doc_id: Column, text_column: str
) -> Column:
    empty_array = F.array().cast("array<int>")
    line_indices = F.coalesce(F.transform(lines, lambda _, index: index), empty_array)
    blank_indices = F.filter(line_indices, lambda index: _trim_line(lines[index]) == "")
    non_blank_indices = F.array_except(line_indices, blank_indices)
    first_indices = F.when(doc_id.isNull(), non_blank_indices).otherwise(
        F.coalesce(lookup_row["first"], empty_array)
    )
    near_dup_indices = F.coalesce(lookup_row["near"], empty_array)
    retained_indices = F.sort_array(
        F.concat(F.array_except(first_indices, near_dup_indices), blank_indices)
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: lines[index]), "\n"
    )
    return F.struct(
        F.when(lines.isNotNull(), deduped_text).alias(text_column),
        F.size(non_blank_indices).cast("bigint").alias("n_lines"),
        (F.size(non_blank_indices) - F.size(first_indices))
        .cast("bigint")
        .alias("n_exact"),
        F.size(near_dup_indices).cast("bigint").alias("n_near"),
    )
