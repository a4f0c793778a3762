"""Column expressions for the city point exports: number parsing and the
RD (EPSG:28992) <-> WGS84 (EPSG:4326) reprojection.

Each transform exists twice from one definition: as a Column for the
DataFrame API and as SQL text, which ``quarry.functions.sql`` registers as
SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric prefix of a Dutch-formatted number: sign, digits with grouping
# dots, an optional decimal comma and decimals.
DUTCH_PREFIX = "^-?[0-9.]*,?[0-9]*"

# A decimal number as text: optional sign, digits with an optional point (or
# a point and digits), optional exponent, surrounding white space allowed;
# also NaN and infinities. Java-only forms such as '1d', '2f' or hex floats,
# which a plain cast would accept, are not numbers here.
DECIMAL = (r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
           r"|^\s*[+-]?(?i:nan|inf|infinity)\s*$")

# RD origin (Amersfoort) in metres and degrees.
RD_X0, RD_Y0 = 155000.0, 463000.0
LAT0, LON0 = 52.15517440, 5.38720621

# Published polynomial approximation (Schreutelkamp and Strang van Hees,
# 2001). Each term (p, q, c) adds c * a^p * b^q.
# RD -> WGS84 with a = (x - 155000) / 1e5, b = (y - 463000) / 1e5, sums in arc seconds.
LAT_TERMS = [
    (0, 1, 3235.65389), (2, 0, -32.58297), (0, 2, -0.24750), (2, 1, -0.84978),
    (0, 3, -0.06550), (2, 2, -0.01709), (1, 0, -0.00738), (4, 0, 0.00530),
    (2, 3, -0.00039), (4, 1, 0.00033), (1, 1, -0.00012),
]
LON_TERMS = [
    (1, 0, 5260.52916), (1, 1, 105.94684), (1, 2, 2.45656), (3, 0, -0.81885),
    (1, 3, 0.05594), (3, 1, -0.05607), (0, 1, 0.01199), (3, 2, -0.00256),
    (1, 4, 0.00128), (0, 2, 0.00022), (2, 0, -0.00022), (5, 0, 0.00026),
]
# WGS84 -> RD with a = 0.36 (lat - 52.15517440), b = 0.36 (lon - 5.38720621), sums in metres.
X_TERMS = [
    (0, 1, 190094.945), (1, 1, -11832.228), (2, 1, -114.221), (0, 3, -32.391),
    (1, 0, -0.705), (3, 1, -2.340), (1, 3, -0.608), (0, 2, -0.008), (2, 3, 0.148),
]
Y_TERMS = [
    (1, 0, 309056.544), (0, 2, 3638.893), (2, 0, 73.077), (1, 2, -157.984),
    (3, 0, 59.788), (0, 1, 0.433), (2, 2, -6.439), (1, 1, -0.032),
    (0, 4, 0.092), (1, 4, -0.054),
]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ------------------------------------------------------------ SQL text forms

def _poly_sql(a: str, b: str, terms: list[tuple[int, int, float]]) -> str:
    def term(p: int, q: int, c: float) -> str:
        factors = [repr(c)] + [f"({a})"] * p + [f"({b})"] * q
        return " * ".join(factors)
    return "(" + " + ".join(term(*t) for t in terms) + ")"


def dutch_number_sql(s: str) -> str:
    """SQL for the Dutch number rule: numeric prefix, dots deleted, comma as decimal point."""
    prefix = f"regexp_extract({s}, '{DUTCH_PREFIX}', 0)"
    return (f"CASE WHEN {prefix} RLIKE '[0-9]' THEN "
            f"try_cast(replace(replace({prefix}, '.', ''), ',', '.') AS DOUBLE) END")


def decimal_sql(s: str) -> str:
    """SQL reading text as a decimal number, NULL when it is not one."""
    pattern = DECIMAL.replace("\\", "\\\\")
    return f"CASE WHEN {s} RLIKE '{pattern}' THEN try_cast({s} AS DOUBLE) END"


def comma_decimal_sql(s: str) -> str:
    """SQL for decimal-comma text: every ',' read as '.', NULL when not a number."""
    return decimal_sql(f"replace({s}, ',', '.')")


def decimal_year_sql(s: str) -> str:
    """SQL for a year given as a decimal number, truncated to an integer."""
    return f"try_cast({decimal_sql(s)} AS INT)"


def rd_lat_sql(x: str, y: str) -> str:
    a, b = f"(({x}) - {RD_X0}) / 100000.0", f"(({y}) - {RD_Y0}) / 100000.0"
    return f"({LAT0} + {_poly_sql(a, b, LAT_TERMS)} / 3600.0)"


def rd_lon_sql(x: str, y: str) -> str:
    a, b = f"(({x}) - {RD_X0}) / 100000.0", f"(({y}) - {RD_Y0}) / 100000.0"
    return f"({LON0} + {_poly_sql(a, b, LON_TERMS)} / 3600.0)"


def wgs_x_sql(lat: str, lon: str) -> str:
    a, b = f"0.36 * (({lat}) - {LAT0})", f"0.36 * (({lon}) - {LON0})"
    return f"({RD_X0} + {_poly_sql(a, b, X_TERMS)})"


def wgs_y_sql(lat: str, lon: str) -> str:
    a, b = f"0.36 * (({lat}) - {LAT0})", f"0.36 * (({lon}) - {LON0})"
    return f"({RD_Y0} + {_poly_sql(a, b, Y_TERMS)})"


# ------------------------------------------------------------ Column forms

def _poly(a: Column, b: Column, terms: list[tuple[int, int, float]]) -> Column:
    total = None
    for p, q, c in terms:
        t = F.lit(c)
        for _ in range(p):
            t = t * a
        for _ in range(q):
            t = t * b
        total = t if total is None else total + t
    return total


def dutch_number(s: Column | str) -> Column:
    """Dutch-formatted text to double: longest prefix matching ``-?[0-9.]*,?[0-9]*``,
    dots (grouping marks) deleted, comma read as the decimal point; NULL when
    the prefix holds no digit."""
    prefix = F.regexp_extract(_c(s), DUTCH_PREFIX, 0)
    number = F.replace(F.replace(prefix, F.lit("."), F.lit("")), F.lit(","), F.lit(".")).try_cast("double")
    return F.when(prefix.rlike("[0-9]"), number)


def decimal(s: Column | str) -> Column:
    """Text read as a decimal number (see ``DECIMAL``), NULL when it is not one."""
    return F.when(_c(s).rlike(DECIMAL), _c(s).try_cast("double"))


def comma_decimal(s: Column | str) -> Column:
    """Decimal-comma text to double: every ',' read as '.', NULL when not a number."""
    return decimal(F.replace(_c(s), F.lit(","), F.lit(".")))


def decimal_year(s: Column | str) -> Column:
    """Year text read as a decimal number and truncated to int ('1973.0' -> 1973)."""
    return decimal(s).try_cast("int")


def rd_to_wgs84(x: Column | str, y: Column | str) -> tuple[Column, Column]:
    """(lat, lon) in degrees of RD metres (x, y)."""
    a = (_c(x) - F.lit(RD_X0)) / F.lit(100000.0)
    b = (_c(y) - F.lit(RD_Y0)) / F.lit(100000.0)
    lat = F.lit(LAT0) + _poly(a, b, LAT_TERMS) / F.lit(3600.0)
    lon = F.lit(LON0) + _poly(a, b, LON_TERMS) / F.lit(3600.0)
    return lat, lon


def wgs84_to_rd(lat: Column | str, lon: Column | str) -> tuple[Column, Column]:
    """(x, y) in RD metres of WGS84 degrees (lat, lon)."""
    a = F.lit(0.36) * (_c(lat) - F.lit(LAT0))
    b = F.lit(0.36) * (_c(lon) - F.lit(LON0))
    return F.lit(RD_X0) + _poly(a, b, X_TERMS), F.lit(RD_Y0) + _poly(a, b, Y_TERMS)
