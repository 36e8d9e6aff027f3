"""SQL fragments that parse strings into typed values and format them back as strings.

None of them raises on invalid input or depends on the session time zone or ANSI mode.
"""

from collections.abc import Sequence

from emberlake.functions.sql import literal, null_safe_in
from emberlake.schema import NUMBER, TEXT, TIME

# Missing-value markers written by spreadsheets and pandas, matched against the entire CSV cell.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DIGITS = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = rf"^ *{_DIGITS} *\z"
_SCIENTIFIC_NUMBER = rf"^ *{_DIGITS}[eE][+-]?\d++ *\z"

_YEAR = r"(?!0000)\d{4}"
_ISO_TIME = rf"^{_YEAR}-\d\d-\d\d(?:[Tt ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)?\z"
_TWELVE_HOUR_CLOCK = r" (?:0[1-9]|1[0-2]):\d\d:\d\d [AaPp][Mm]"
_SLASHED_TIME = rf"^(?:{_YEAR}/\d\d/\d\d|\d\d/\d\d/{_YEAR})(?:{_TWELVE_HOUR_CLOCK})?\z"


def nullify_tokens(cell: str, tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Replace the cell with null if it exactly matches one of the tokens."""
    return f"if({null_safe_in(cell, tokens)}, NULL, {cell})"


def to_number(cell: str) -> str:
    """Parse a decimal in plain or scientific notation, or return null if malformed or too large."""
    cast = f"try_cast({cell} AS {NUMBER})"
    # Fast path for '0', the most common value. The decimal cast rejects some other zeros, like 0e99.
    return (
        f"CASE WHEN {cell} = '0' THEN 0 WHEN {cell} RLIKE r'{_PLAIN_NUMBER}' THEN {cast} "
        f"WHEN {cell} RLIKE r'{_SCIENTIFIC_NUMBER}' "
        f"THEN if(abs(try_cast({cell} AS double)) < 1e-12, 0, {cast}) END"
    )


def to_timestamp_ntz(cell: str, extra_formats: Sequence[str] = ()) -> str:
    """Parse a TIMESTAMP_NTZ, or return null for an invalid value or unsupported format.

    Supports ISO 8601, and `yyyy/MM/dd` or `MM/dd/yyyy` with an optional 12-hour time. These are
    rewritten for Spark's fast ISO cast, because trying each pattern in turn throws an exception per
    mismatch. `extra_formats` are additional Spark datetime patterns, tried last.
    """
    text = f"trim({cell})"
    iso_timestamp = f"try_cast(replace({text}, 't', 'T') AS {TIME})"
    year_first = (
        f"if(substr({text}, 5, 1) = '/', substr({text}, 1, 19), "
        f"concat(substr({text}, 7, 4), '/', substr({text}, 1, 5), substr({text}, 11, 9)))"
    )
    base_timestamp = f"try_cast(replace({year_first}, '/', '-') AS {TIME})"
    is_pm = f"contains({text}, 'P') OR contains({text}, 'p')"
    hour_offset = f"if({is_pm}, 12, 0) - if(contains({text}, ' 12:'), 12, 0)"
    parsed = (
        f"CASE WHEN NOT contains({text}, '/') THEN if({text} RLIKE r'{_ISO_TIME}', {iso_timestamp}, NULL) "
        f"WHEN {text} RLIKE r'{_SLASHED_TIME}' THEN {base_timestamp} + ({hour_offset}) * INTERVAL 1 HOUR END"
    )
    fallbacks = "".join(
        f", {_parse_timestamp(text, pattern)}" for pattern in extra_formats
    )
    return f"coalesce({parsed}{fallbacks})" if fallbacks else parsed


def _parse_timestamp(text: str, pattern: str) -> str:
    # Parse as UTC so that DST transitions in the session time zone can't shift the value.
    instant = f"try_to_timestamp(concat({text}, ' Z'), {literal(pattern + ' X')})"
    return f"TIMESTAMP_NTZ'1970-01-01' + unix_micros({instant}) * INTERVAL '0.000001' SECOND"


def try_cast(cell: str, data_type: str, extra_formats: Sequence[str] = ()) -> str:
    """Cast the cell to the SQL type `data_type`, or return null if the cast fails."""
    if data_type == NUMBER:
        return to_number(cell)
    if data_type == TIME:
        return to_timestamp_ntz(cell, extra_formats)
    return f"try_cast({cell} AS {data_type})"


def format_as_string(value: str, data_type: str) -> str:
    """Format a value as a string, with nine fixed decimals for numbers and six for timestamps."""
    if data_type == TEXT:
        return value
    # Outside ANSI mode, a regular cast would format zero as 0E-9.
    text = f"try_cast({value} AS string)"
    if data_type != TIME:
        return text
    return f"rpad({text}, 26, if(length({text}) = 19, '.000000', '0'))"
