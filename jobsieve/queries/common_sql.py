"""DuckDB expressions shared by the reference SQL queries."""

WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses an extended ISO-8601 timestamp with seconds, assuming UTC if it has no offset."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return rf"""TRY_CAST(CASE
        WHEN regexp_full_match({text}, '{pattern}(Z|[+-]\d\d:\d\d)') THEN {text}
        WHEN regexp_full_match({text}, '{pattern}') THEN {text} || 'Z' END AS TIMESTAMPTZ)"""


def divide_half_up(numerator: str, denominator: str, scale: int = 2) -> str:
    """Return SQL that divides numbers with two decimal places and yields a double.

    Uses integer arithmetic so that half-up rounding is exact.
    """
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    return f"(sign({dividend}) * ((2 * {10**scale} * abs({dividend}) + {divisor}) // (2 * {divisor})))::DOUBLE / {10**scale}"


def mean_half_up(score: str) -> str:
    return divide_half_up(f"sum({score})", f"count({score})")


def strict_json(text: str) -> str:
    """Return SQL that parses the text as strict JSON, yielding null if it is invalid.

    Rejects trailing commas, NaN and Infinity, which DuckDB would otherwise accept.
    """
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text}) AND NOT regexp_matches({without_strings}, ',\s*[\]}}]|(?i)nan|inf')
        THEN TRY_CAST({text} AS JSON) END"""


def json_text(record: str, field: str) -> str:
    return f"({record} ->> '$.{field}')"


def json_number(record: str, field: str) -> str:
    return f"""CASE WHEN json_type({record}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST({json_text(record, field)} AS DOUBLE)::FLOAT END"""
