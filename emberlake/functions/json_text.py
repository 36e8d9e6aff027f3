"""SQL fragments for strict, lossless JSON parsing.

By default, `from_json` accepts single quotes and NaN, wraps a single object in an array and ignores
content after the first value. In a feed, any of these indicates corrupt data. It also parses
floating-point literals as doubles, which changes their formatting and can lose precision.

Both problems are avoided with a sentinel (`seal` in the SQL): a hash of the text, so it won't occur
in the text itself. A trailing sentinel element verifies that the parser consumed the entire input,
and floats are escaped as sentinel-delimited strings.
"""

import json
from collections.abc import Callable, Sequence

from emberlake.functions.sql import literal, quoted

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# From the end of the previous match, skip strings and integers and capture the next other number.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)


def parse_object_fields(text: str, field_names: Sequence[str]) -> str:
    """Generate one struct of the named string fields per row, or null if not a JSON object.

    Strings are unquoted and other values become compact JSON, with numbers preserved verbatim.
    For duplicate keys, the last value is used.
    """
    # Use positional field names, since keys that differ only in case are ambiguous by name.
    positional_schema = (
        f"struct<{', '.join(f'f{i}: string' for i in range(len(field_names)))}>"
    )
    fields = ", ".join(
        f"{literal(name)}, {_unescape_floats(f'record.f{i}')}"
        for i, name in enumerate(field_names)
    )

    def unescape_fields(value: str) -> str:
        rebuild_struct = f"record -> if(record IS NULL, NULL, named_struct({fields}))"
        return f"transform(array(CAST({value} AS {positional_schema})), {rebuild_struct})[0]"

    schema = f"struct<{', '.join(f'{quoted(name)}: string' for name in field_names)}>"
    sentinel_wrapper = f'{{{json.dumps(field_names[0])}:"', '"}'
    return f"explode({_parse_strict(text, _escape_floats(text), schema, sentinel_wrapper, unescape_fields)})"


def parse_object_entries(text: str) -> str:
    """Generate one map of all entries per row, or null if the text is not a JSON object.

    Values are null only for JSON null. Duplicate keys are preserved in the map.
    """
    return f"""explode({_parse_strict(text, text, "map<string, string>", ('{"":"', '"}'))})"""


def array_length(text: str) -> str:
    """Return the element count, or null unless the text is an array containing only objects."""
    parsed = _parse_strict(text, text, "array<struct<id: string>>", ('[{"id":"', '"}]'))
    size_if_valid = (
        "page -> if(forall(page, item -> item IS NOT NULL), size(page), NULL)"
    )
    return f"transform({parsed}, {size_if_valid})[0]"


def parse_object_array(text: str) -> str:
    """Return each element as compact JSON, or null unless the text is an array of only objects."""
    elements = f"from_json({_escape_floats(text)}, 'array<string>')"
    unescaped = _bind_sentinel(
        text, f"transform({elements}, item -> {_unescape_floats('item')})"
    )
    return f"if({array_length(text)} IS NULL, NULL, {unescaped}[0])"


def _bind_sentinel(text: str, expression: str) -> str:
    """Wrap the expression in a single-element array, with `seal` bound to the text's sentinel."""
    return f"transform(array(concat('#', xxhash64({text}), '#')), seal -> {expression})"


def _escape_floats(text: str) -> str:
    return f"""regexp_replace({text}, r'{_NEXT_FLOAT_PATTERN}', concat('$1"', seal, '$2', seal, '"'))"""


def _unescape_floats(value: str) -> str:
    unescaped = f"""replace(replace(replace({value}, concat('"', seal)), concat(seal, '"')), seal)"""
    return f"if(contains({value}, seal), {unescaped}, {value})"


def _parse_strict(
    text: str,
    preprocessed: str,
    schema: str,
    sentinel_wrapper: tuple[str, str],
    postprocess: Callable[[str], str] = str,
) -> str:
    """Parse `preprocessed` as `schema` into a single-element array, holding null if invalid.

    `sentinel_wrapper` is the JSON prefix and suffix that embed the sentinel in a `schema` value.
    """
    wrapped = f"concat('[', {preprocessed}, {literal(',' + sentinel_wrapper[0])}, seal, {literal(sentinel_wrapper[1] + ']')})"
    items = (
        f"from_json({wrapped}, {literal(f'array<{schema}>')}, {_STRICT_JSON_OPTIONS})"
    )
    is_fully_parsed = "size(items) = 2 AND contains(string(get(items, 1)), seal)"
    result = postprocess(f"if({is_fully_parsed}, get(items, 0), NULL)")
    return _bind_sentinel(text, f"transform(array({items}), items -> {result})[0]")
