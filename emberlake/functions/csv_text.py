"""SQL fragments that split CSV text into records and fields.

Quoted fields may contain commas, line breaks and doubled quotes. Backslash is not an escape.
An opening quote must be a field's first character, and text after the closing quote is kept.
The patterns use possessive quantifiers, so they run in linear time on fields of any length.
"""

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_RECORD_FIELD = rf"(?:{_QUOTED_FIELD})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z)({_RECORD_FIELD}(?:,{_RECORD_FIELD})*+)"
# An optional byte-order mark at the start of the file, then any empty lines.
_RECORD_PREFIX = r"\G(?:\A\x{FEFF})?+(?:\r?\n)*+"
_CELL = rf"\G((?:{_QUOTED_FIELD})?+[^,]*+),"
_QUOTED_START = r'^"((?:[^"]++|"")*+)"?'
# Zero or more complete fields, followed by one with an unclosed quote.
_UNCLOSED_QUOTE = rf'(?:(?:{_QUOTED_FIELD}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def parse_header(text: str) -> str:
    """Return the fields of a file's first non-empty record, or an empty array if there is none."""
    first_record = f"array(regexp_extract({text}, r'{_RECORD_PREFIX}{_RECORD}'))"
    return (
        f"transform({first_record}, line -> if(line = '', array(), {cells('line')}))[0]"
    )


def records(text: str) -> str:
    """Extract all non-empty records from a file, without line terminators."""
    return f"regexp_extract_all({text}, r'{_RECORD_PREFIX}{_RECORD}')"


def opens_quote(line: str) -> str:
    """Check whether the first line of a record ends inside a quoted field."""
    return _has_unclosed_quote(line, "false", f"^{_UNCLOSED_QUOTE}")


def keeps_quote_open(line: str) -> str:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    return _has_unclosed_quote(
        line, "true", rf'^(?:[^"]++|"")*+(?:\z|"[^,]*+,{_UNCLOSED_QUOTE})'
    )


def _has_unclosed_quote(line: str, no_quotes_result: str, pattern: str) -> str:
    """Check whether the line matches the pattern, skipping the regex where possible.

    If the last quote follows an ordinary character, it can't open a field or be an escaped quote,
    so the line ends outside quotes regardless of its initial state.
    """
    tail = f"""substring_index({line}, '"', -2)"""
    return f"""CASE WHEN NOT contains({line}, '"') THEN {no_quotes_result}
        WHEN NOT (startswith({tail}, '"') OR contains({tail}, ',"')) THEN false
        ELSE {line} RLIKE r'{pattern}' END"""


def cells(record: str) -> str:
    """Split a record into unquoted fields, using a simple split as a fast path for common cases."""
    content = f"""replace(regexp_extract(cell, r'{_QUOTED_START}'), '""', '"')"""
    unquoted = f"concat({content}, regexp_replace(cell, r'{_QUOTED_START}', ''))"
    # If every field is quoted and has no embedded quotes, removing the "," delimiters leaves none.
    without_delimiters = f"""replace(concat('",', {record}, ',"'), '","')"""
    inner = f"string(substr(binary({record}), 2, octet_length({record}) - 2))"
    return rf"""CASE WHEN NOT contains({record}, '"') THEN split({record}, ',')
        WHEN NOT contains({without_delimiters}, '"') THEN split(replace({inner}, '","', '"'), '"')
        ELSE transform(regexp_extract_all(concat({record}, ','), r'{_CELL}'),
            cell -> if(startswith(cell, '"'), {unquoted}, cell)) END"""
