"""Column expressions for parsing incident locations and type codes."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from emberlake.functions.sql import quoted

_DECIMAL = r"-?\d++(?:\.\d++)?+"
_WKT_POINT_PREFIX = rf"POINT \((?={_DECIMAL} {_DECIMAL}\)\z)"
_GEOJSON_POINT_PREFIX = (
    rf'\{{"type":"Point","coordinates":\[(?={_DECIMAL},{_DECIMAL}\]\}}\z)'
)
_COORDINATE_PAIR = rf"^(?:{_WKT_POINT_PREFIX}|{_GEOJSON_POINT_PREFIX})([^\])]++)"
_COORDINATE_TYPE = "decimal(38, 34)"


def parse_coordinates(point_col: str = "point") -> Column:
    """Generate exact decimal `x` and `y` columns, dropping rows without valid coordinates.

    Accepts WKT `POINT (x y)` or compact GeoJSON. A point is valid if it is within longitude and
    latitude bounds and isn't (0, 0), which the source uses for unknown locations.
    """
    pair = f"split(regexp_extract({quoted(point_col)}, r'{_COORDINATE_PAIR}'), '[ ,]')"
    x, y = (
        f"try_cast(nullif(get(pair, {index}), '') AS {_COORDINATE_TYPE})"
        for index in (0, 1)
    )
    parsed = f"transform(array({pair}), pair -> struct({x} AS x, {y} AS y))"
    is_valid = (
        "abs(at.x) <= 180BD AND abs(at.y) <= 90BD AND (at.x != 0BD OR at.y != 0BD)"
    )
    return expr(f"inline(filter({parsed}, at -> {is_valid}))")


def extract_leading_code(label_col: str) -> Column:
    """Extract the leading digits of a label like "101 - Blaze", after any spaces; null if none."""
    return expr(f"nullif(regexp_extract({quoted(label_col)}, '^ *([0-9]*)'), '')")


def address_key(address_col: str = "address") -> Column:
    """Collapse whitespace and uppercase ASCII letters, leaving other characters unchanged."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    collapsed = rf"trim(regexp_replace({quoted(address_col)}, r'[ \t\r\n]+', ' '))"
    return expr(f"translate({collapsed}, '{letters}', '{letters.upper()}')")
