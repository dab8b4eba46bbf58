"""Parse text lines into typed rows. A malformed line gets a `reason` instead of failing the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.text import parse_strict_integer
from gaugeflow.operators.frames import with_pushdown_barrier


def parse_readings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse `id`, `ts` and `vc` from lines of the form `id,ts,vc`, setting `reason` on failure.

    Quoting is not supported, whitespace is not trimmed, and extra fields are ignored. The reason is
    the first that applies of `null`, `short`, `bad_ts` and `bad_vc`.
    """
    fields = F.split(line_col, ",", 4)
    parsed_df = with_pushdown_barrier(
        lines,
        _field_count=F.size(fields),
        id=F.get(fields, 0),
        ts=parse_strict_integer(F.get(fields, 1), "bigint"),
        vc=parse_strict_integer(F.get(fields, 2), "int"),
    )
    reason = (
        F.when(F.isnull(line_col), "null")
        .when(F.col("_field_count") < 3, "short")
        .when(F.isnull("ts"), "bad_ts")
        .when(F.isnull("vc"), "bad_vc")
    )
    return parsed_df.withColumn("reason", reason).drop("_field_count")


def validate_readings(
    df: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Validate typed rows and map the given columns to the output schema of `parse_readings`.

    `time_col` holds epoch seconds or timestamps, and `value_col` holds integers. A null or failed
    cast in either sets `reason`.
    """
    typed_df = df.withColumns(
        {
            "line": F.to_json(F.struct(key_col, time_col, value_col)),
            "id": F.col(key_col),
            "ts": F.col(time_col).try_cast("bigint"),
            "vc": F.col(value_col).try_cast("int"),
        }
    )
    reason = F.when(F.isnull("ts"), "bad_ts").when(F.isnull("vc"), "bad_vc")
    return typed_df.withColumn("reason", reason)


def null_if_invalid(value: Column | str) -> Column:
    """Return `value` for valid rows, and null for rows with a rejection `reason`."""
    return F.when(F.isnull("reason"), F.col(value) if isinstance(value, str) else value)


def parse_numbers(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each line as a 32-bit integer `num`, setting `reason` to `bad_number` on failure."""
    parsed_df = with_pushdown_barrier(lines, num=parse_strict_integer(F.col(line_col)))
    return parsed_df.withColumn("reason", F.when(F.isnull("num"), "bad_number"))


def select_valid_rows(parsed_df: DataFrame, line_col: str = "line") -> DataFrame:
    """Return the valid rows, without the raw line and `reason` columns."""
    return parsed_df.filter("reason IS NULL").drop(line_col, "reason")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the raw invalid lines, each with its rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").drop("id", "ts", "vc", "num")


def require_valid(parsed_df: DataFrame) -> None:
    """Raise `ValueError` if any line is invalid."""
    invalid_row = rejected(parsed_df).first()
    if invalid_row is not None:
        raise ValueError(f"invalid line: {invalid_row.asDict()}")
