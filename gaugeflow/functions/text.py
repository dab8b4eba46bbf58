"""Column expressions for splitting, parsing, hashing and formatting text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def words(line: Column | str) -> Column:
    """Split a line on each space, dropping trailing empty strings.

    An empty line yields one empty string, and a line of only spaces yields an empty array.
    """
    trimmed = F.rtrim(line)
    only_spaces = F.startswith(line, F.lit(" ")) & (trimmed == "")
    return F.when(only_spaces, F.array()).otherwise(F.split(trimmed, " "))


def parse_strict_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits, returning null for any other text or on overflow.

    A plain cast would also accept whitespace-padded numbers.
    """
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast(sql_type))


def string_hash(text: Column | str) -> Column:
    """Compute Java's `String.hashCode`: signed 32-bit `31 * hash + unit` over UTF-16 code units.

    Null hashes to 0, like the empty string. Calling the JVM method is many times faster than
    computing the hash in SQL. Spark rejects this call inside an aggregate, so select it first.
    """
    return F.java_method(F.lit("java.util.Objects"), F.lit("hashCode"), text).cast(
        "int"
    )


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def format_pairs(entries: Column | str, key_field: str, value_field: str) -> Column:
    """Format two fields of an array of structs as `key:value,key:value`."""
    pairs = F.transform(
        entries, lambda entry: F.concat_ws(":", entry[key_field], entry[value_field])
    )
    return F.array_join(pairs, ",")
