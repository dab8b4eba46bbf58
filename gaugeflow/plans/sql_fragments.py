"""Shared SQL fragments and subqueries in the DuckDB dialect."""

INTEGER_PATTERN = "'[+-]?[0-9]+'"


def parsed(table: str = "sensor_lines") -> str:
    """Build a subquery that parses each line into `id`, `ts` and `vc`. Invalid numbers are NULL."""
    return f"""(
    SELECT * EXCLUDE (fields), len(fields) AS field_count, fields[1] AS id,
        CASE WHEN regexp_full_match(fields[2], {INTEGER_PATTERN})
            THEN try_cast(fields[2] AS BIGINT) END AS ts,
        CASE WHEN regexp_full_match(fields[3], {INTEGER_PATTERN})
            THEN try_cast(fields[3] AS INT) END AS vc
    FROM (SELECT *, string_split(line, ',') AS fields FROM {table}))"""


def valid_readings(table: str = "sensor_lines") -> str:
    return f"(SELECT * FROM {parsed(table)} WHERE ts IS NOT NULL AND vc IS NOT NULL)"


def valid_numbers(table: str) -> str:
    return f"""(
    SELECT seq, arrival_time, try_cast(line AS INT) AS num FROM {table}
    WHERE regexp_full_match(line, {INTEGER_PATTERN}) AND try_cast(line AS INT) IS NOT NULL)"""


def floor_to(expr: str, step: int) -> str:
    return f"(({expr}) - ((({expr}) % {step}) + {step}) % {step})"


def marked(relation: str) -> str:
    """Build a subquery that adds the 10 s `window_start` and `mark`, the maximum preceding `ts`.

    Rows with a null `ts` are dropped.
    """
    return f"""(
    SELECT *, {floor_to("ts", 10)} AS window_start,
        max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM {relation} WHERE ts IS NOT NULL)"""


def with_arrival_clock(relation: str) -> str:
    """Build a subquery that adds `clock_ms`, the running maximum arrival time."""
    return f"(SELECT *, max(epoch_ms(arrival_time)) OVER (ORDER BY seq) AS clock_ms FROM {relation})"


def top_two(column: str, relation: str) -> str:
    """Build a query for the two most frequent values of `column` per `window_end`."""
    return f"""
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, {column}) AS rnk,
    {column}, n
FROM (SELECT window_end, {column}, count(*) AS n FROM {relation} GROUP BY window_end, {column})
QUALIFY rnk <= 2
"""


ARRIVAL_S = f"({floor_to('epoch_ms(arrival_time)', 1000)} // 1000)"

MEMBERS = "string_agg(ts || ':' || vc, ',' ORDER BY seq)"

COUNT_AND_SUM = "count(*) AS n, sum(vc)::BIGINT AS vc_sum"

WORDS = """(
    SELECT seq, arrival_time, (generate_subscripts(pieces, 1) - 1)::INT AS pos,
        unnest(pieces) AS word
    FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS pieces FROM text_lines
        WHERE NOT regexp_full_match(line, ' +')))"""
