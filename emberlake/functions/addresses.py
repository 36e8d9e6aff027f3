"""Normalize free-text addresses to a canonical street address or intersection.

Case, accents, punctuation and whitespace are normalized, and street types and cardinal directions
are expanded. The text is split on punctuation and on annotations such as an apartment or gate,
wherever they appear. The part that best matches a house number and street is selected. The streets
of an intersection match in either order.
"""

from collections.abc import Mapping

from emberlake.functions.sql import literal_list

# Street types and their common abbreviations.
STREET_TYPES = {
    "ALLEY": ("ALY",),
    "AVENUE": ("AV", "AVE"),
    "BOULEVARD": ("BL", "BLVD"),
    "CIRCLE": ("CIR",),
    "CONCOURSE": ("CONC",),
    "COURT": ("CT",),
    "DRIVE": ("DR",),
    "HIGHWAY": ("HWY",),
    "LANE": ("LN",),
    "PLACE": ("PL",),
    "PLAZA": ("PLZ",),
    "ROAD": ("RD",),
    "ROUTE": ("RT", "RTE"),
    "SQUARE": ("SQ",),
    "STREET": ("ST", "STR"),
    "TERRACE": ("TER", "TERR"),
    "WAY": ("WY",),
}
CARDINAL_DIRECTIONS = {"N": "NORTH", "E": "EAST", "S": "SOUTH", "W": "WEST"}

_STREET_TYPE_BY_ALIAS = {
    alias: name for name, aliases in STREET_TYPES.items() for alias in (name, *aliases)
}
_STREET_TYPE_PATTERN = "|".join(_STREET_TYPE_BY_ALIAS)
_DIRECTION_PATTERN = "|".join(CARDINAL_DIRECTIONS.values())
_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜ"
_UNACCENTED = "AAAAAACEEEEIIIINOOOOOUUUU"
# Location annotations in or near a building: unit number, floor, relative position and entrance.
_ANNOTATION_PATTERNS = (
    r"(?:#|\b(?:APARTMENT|APT|BLDG|BUILDING|DOCK|FLAT|FLOOR|GATE|ROOM|STE|SUITE|UNIT)\b\.?)"
    r"[ \t#]*+(?:\d++[A-Z]?|[A-Z]\d*+)\b",
    r"\b\d++(?:ST|ND|RD|TH) ++FLOOR\b",
    r"\b(?:(?:BACK|CORNER|FRONT|REAR|SIDE) ++OF|BEHIND|NEAR|OPPOSITE|OUTSIDE)\b",
    rf"\b(?:(?:{_DIRECTION_PATTERN}|BACK|FRONT|MAIN|REAR|SIDE) ++(?:DOOR|ENTRANCE|GATE|SIDE|WING)"
    rf"|REAR|UPSTAIRS)\b(?! ++(?:{_STREET_TYPE_PATTERN})\b)",
)
_PART_SEPARATOR = "|".join([*_ANNOTATION_PATTERNS, r'[,;:()"\\\r\n]| - '])
# A slash between digits is part of a house number, as in "12 1/2".
_INTERSECTION_SEPARATOR = r"(?<!\d)/|/(?!\d\b)|&|@"
_WORD = r"([\p{L}\d]++)"
_HOUSE_NUMBER = r"\d++[A-Z]?"
# During parsing, each street type is marked with a trailing pipe.
_PART_PRIORITY_PATTERNS = (
    rf"^{_HOUSE_NUMBER} .*\|",
    r"\|.* & | & .*\|",
    rf"^{_HOUSE_NUMBER} \p{{L}}",
    r"\|",
)


def normalize_address(address: str) -> str:
    """Build SQL for the canonical street address or intersection, or an empty string if none."""
    normalized = f"translate(upper({address}), '{_ACCENTED}', '{_UNACCENTED}')"
    cleaned = rf"regexp_replace({normalized}, r'[\p{{M}}\x27’]', '')"
    candidates = f"transform(split({cleaned}, r'{_PART_SEPARATOR}'), part -> {_normalize_part('part')})"
    when_clauses = " ".join(
        f"WHEN name RLIKE r'{p}' THEN {n}"
        for n, p in enumerate(_PART_PRIORITY_PATTERNS)
    )
    rank = f"CASE {when_clauses} ELSE {len(_PART_PRIORITY_PATTERNS)} + int(name IN ('', 'UNKNOWN')) END"
    best_match = f"array_min(transform({candidates}, (name, at) -> struct({rank} AS rank, at, name))).name"
    return rf"regexp_replace({best_match}, r'\||^UNKNOWN$', '')"


def _normalize_part(part: str) -> str:
    """Build SQL to normalize a part's streets. After a house number, "and" is not a separator."""
    has_house_number = rf"{part} RLIKE r'^\W*+{_HOUSE_NUMBER}\s'"
    delimited = (
        rf"if({has_house_number}, {part}, regexp_replace({part}, r'\bAND\b', '&'))"
    )
    words = f"transform(split({delimited}, r'{_INTERSECTION_SEPARATOR}'), it -> regexp_extract_all(it, r'{_WORD}'))"
    streets = f"transform({words}, words -> {_normalize_street('words')})"
    return f"array_join(array_sort(array_remove({streets}, '')), ' & ')"


def _normalize_street(words: str) -> str:
    """Build SQL to expand abbreviations and extract the house number and street name."""
    # A street type must follow a name or precede a road number: "1 St Mary St" is on St Mary Street.
    is_street_type = (
        f"at > 0 AND (NOT {words}[at - 1] RLIKE r'^{_HOUSE_NUMBER}$' OR at = size({words}) - 1) "
        rf"OR get({words}, at + 1) RLIKE r'^\d+$'"
    )
    marked_type = (
        f"if({is_street_type}, {_lookup(_STREET_TYPE_BY_ALIAS, 'word')} || '|', NULL)"
    )
    expanded_word = (
        f"coalesce({marked_type}, {_lookup(CARDINAL_DIRECTIONS, 'word')}, word)"
    )
    marked_street = (
        f"array_join(transform({words}, (word, at) -> {expanded_word}), ' ')"
    )
    # Words before a house number are a business name. The street ends after its first run of street
    # types, as in "Park Plaza Drive", plus an optional road number and cardinal direction.
    business_prefix = rf"(?:[^\d|]++(?<= )(?={_HOUSE_NUMBER} [^|]++\|))?"
    road_number = (
        rf"(?:(?<=HIGHWAY\||ROUTE\||COUNTY ROAD\||STATE ROAD\|) {_HOUSE_NUMBER}\b)?"
    )
    suffix = rf"\|(?: \w+\|)*{road_number}(?: (?:{_DIRECTION_PATTERN})\b)?"
    return (
        f"regexp_extract({marked_street}, r'^{business_prefix}([^|]*+(?:{suffix})?)')"
    )


def _lookup(mapping: Mapping[str, str], key: str) -> str:
    map_expr = f"map_from_arrays(array({literal_list(mapping)}), array({literal_list(mapping.values())}))"
    return f"try_element_at({map_expr}, {key})"
