"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation and never calls
back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: ColumnLike) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: ColumnLike) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def fahrenheit_to_celsius(c: ColumnLike) -> Column:
    """(F - 32) * 5 / 9, evaluated in that order."""
    return (col(c) - F.lit(32)) * F.lit(5) / F.lit(9)


def epoch_seconds(c: ColumnLike) -> Column:
    """Whole seconds since the epoch; sub-second parts are dropped."""
    return F.unix_seconds(col(c))


def duration_seconds(start: ColumnLike, end: ColumnLike) -> Column:
    """Difference of the whole epoch seconds of two instants."""
    return epoch_seconds(end) - epoch_seconds(start)


def duration_minutes(start: ColumnLike, end: ColumnLike) -> Column:
    """Difference of whole epoch seconds over 60, as a double; negatives kept."""
    return duration_seconds(start, end).cast("double") / F.lit(60.0)


def season(month: ColumnLike) -> Column:
    """Meteorological season of a month number; NULL month gives NULL."""
    m = col(month)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .when(m.isin(9, 10, 11), "Fall")
    )


def monday_first_weekday(ts: ColumnLike) -> Column:
    """Day of week with Monday 0 to Sunday 6."""
    return F.weekday(col(ts))


def day_name(ts: ColumnLike) -> Column:
    """Three-letter English day name (Sun, Mon, ...)."""
    return F.date_format(col(ts), "E")


def is_night_hour(hour: ColumnLike) -> Column:
    """1 when the hour is 18 or later or before 6, else 0 (NULL hour gives 0)."""
    h = col(hour)
    return F.when((h >= 18) | (h < 6), 1).otherwise(0)


def severe_flag(severity: ColumnLike, threshold: int = 3) -> Column:
    """1 when severity is at least ``threshold``, else 0 (NULL gives 0)."""
    return F.when(col(severity) >= threshold, 1).otherwise(0)


# Weather families: the first family whose substrings occur in the text,
# compared case-insensitively, wins; anything else, NULL included, is Other.
WEATHER_FAMILY_RULES: list[tuple[str, list[str]]] = [
    ("Sunny", ["fair", "clear"]),
    ("Rainy", ["rain", "shower", "drizzle", "precipitation"]),
    ("Cloudy", ["fog", "cloud", "haze", "dust", "mist", "overcast", "smoke", "ash"]),
    ("Snowy", ["snow", "hail", "sleet", "ice", "wintry"]),
    ("Thunder", ["thunder", "t-storm"]),
    ("Storm", ["storm", "squalls"]),
    ("Tornado", ["tornado"]),
]
OTHER_FAMILY = "Other"


def weather_family(c: ColumnLike,
                   rules: list[tuple[str, list[str]]] = WEATHER_FAMILY_RULES) -> Column:
    """Fold free weather text into families by ordered substring rules."""
    text = F.lower(col(c))
    expr = None
    for family, needles in rules:
        cond = None
        for needle in needles:
            hit = F.contains(text, F.lit(needle))
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, family) if expr is None else expr.when(cond, family)
    return expr.otherwise(OTHER_FAMILY)


# Weather codes by exact text, and their labels.
WEATHER_CODES: dict[str, int] = {"Clear": 0, "Rain": 1, "Snow": 2}
WEATHER_CODE_OTHER = 3
WEATHER_CODE_LABELS: dict[int, str] = {0: "Clear", 1: "Rain", 2: "Snow", 3: "Other"}


def weather_code(c: ColumnLike) -> Column:
    """Clear 0, Rain 1, Snow 2 by exact text; anything else, NULL included, 3."""
    text = col(c)
    expr = None
    for label, code in WEATHER_CODES.items():
        expr = F.when(text == label, code) if expr is None else expr.when(text == label, code)
    return expr.otherwise(WEATHER_CODE_OTHER)


def weather_code_label(code: ColumnLike) -> Column:
    c = col(code)
    expr = None
    for value, label in WEATHER_CODE_LABELS.items():
        expr = F.when(c == value, label) if expr is None else expr.when(c == value, label)
    return expr


# Temperature bands in degrees Celsius: lower edge included.
TEMPERATURE_BANDS: list[tuple[float, str]] = [
    (0.0, "Freezing"), (10.0, "Cold"), (20.0, "Cool"), (30.0, "Mild"), (40.0, "Hot"),
]
TOP_BAND = "Extreme"


def temperature_band(celsius: ColumnLike) -> Column:
    """Band of a Celsius value; NULL or NaN gives NULL."""
    c = col(celsius)
    expr = F.when(~is_number(c), F.lit(None).cast("string"))
    for upper, label in TEMPERATURE_BANDS:
        expr = expr.when(c < upper, label)
    return expr.otherwise(TOP_BAND)


def twilight_transition(sunrise_sunset: ColumnLike, civil_twilight: ColumnLike) -> Column:
    """True when one indicator says Day and the other Night."""
    a, b = col(sunrise_sunset), col(civil_twilight)
    return F.coalesce(
        ((a == "Day") & (b == "Night")) | ((a == "Night") & (b == "Day")), F.lit(False)
    )


def light_condition(sunrise_sunset: ColumnLike, civil_twilight: ColumnLike) -> Column:
    """Twilight during a transition, else the sunrise/sunset text."""
    return F.when(twilight_transition(sunrise_sunset, civil_twilight), "Twilight").otherwise(
        col(sunrise_sunset)
    )


def any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def all_present(cols: list[str]) -> Column:
    """True when none of the columns is NULL."""
    return ~any_null(cols)
