"""DuckDB statements of what the core queries return, used to test the Spark jobs.

Each constant is a single SELECT over the loaded tables registered as views under
their own names (``lap_rows``, ``session_results``, ...). The SQL is written
independently of the Spark code and follows the same rules, so agreement between the
two checks the reading of the rules rather than one implementation against itself.
"""

# Text rules shared by the statements below, as SQL expression templates ({x} is a column).
CLEAN = """nullif(regexp_replace(regexp_replace({x}, '"', '', 'g'), '^\\s+|\\s+$', '', 'g'), '')"""
NUMERAL = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"
DECIMAL = "CASE WHEN regexp_full_match({x}, '" + NUMERAL + "') THEN CAST({x} AS DOUBLE) END"
WHOLE = "CASE WHEN ({d}) = floor({d}) THEN CAST({d} AS BIGINT) END"
CLOCK = (
    "CASE WHEN regexp_full_match(replace({x}, ',', '.'), '" + NUMERAL + "(:" + NUMERAL + "){{0,2}}') THEN "
    "nullif(list_reduce(list_transform(string_split(replace({x}, ',', '.'), ':'), lambda p: CAST(p AS DOUBLE)), "
    "lambda a, b: a * 60 + b), 0) END"
)
SECTOR = "CASE WHEN regexp_full_match(regexp_replace({x}, ',', '.'), '" + NUMERAL + "') THEN CAST(regexp_replace({x}, ',', '.') AS DOUBLE) END"
TITLE = (
    "array_to_string(list_transform(range(1, length({x}) + 1), lambda i: CASE WHEN regexp_full_match(substr({x}, i, 1), '\\p{{L}}') "
    "THEN CASE WHEN i > 1 AND regexp_full_match(substr({x}, i - 1, 1), '[\\p{{L}}'']') THEN lower(substr({x}, i, 1)) "
    "ELSE upper(substr({x}, i, 1)) END ELSE substr({x}, i, 1) END), '')"
)


def clean(x: str) -> str:
    return CLEAN.format(x=x)


def decimal(x: str) -> str:
    return DECIMAL.format(x=x)


def whole(x: str) -> str:
    return WHOLE.format(d=decimal(x))


def clock(x: str) -> str:
    return CLOCK.format(x=x)


def sector(x: str) -> str:
    return SECTOR.format(x=x)


def title(x: str) -> str:
    return TITLE.format(x=x)
