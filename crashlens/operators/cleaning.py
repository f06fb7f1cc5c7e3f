"""Cleaning: drop unused columns, impute, convert units, filter implausible
values and fold free weather text into families.

The statistics every step needs (constant columns, means, modes) come from
one aggregate over the input, so cleaning costs one statistics scan plus the
final pass, whatever the number of columns. Only that one row of statistics
reaches the Spark driver; the rest is lazy column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions import columns as C
from crashlens.schema import UNIT_RENAMES

# Identifiers, free text, fine-grained places and secondary day/night
# indicators that the analyses do not use.
DESCRIPTIVE_COLUMNS: list[str] = [
    "id", "source", "description", "street", "city", "county", "zipcode", "airport_code",
    "weather_timestamp", "wind_direction", "civil_twilight", "nautical_twilight",
    "astronomical_twilight",
]

# Columns too sparse to use: end position, wind chill and precipitation.
SPARSE_COLUMNS: list[str] = ["end_lat", "end_lng", "wind_chill_f", "precipitation_in"]

# Conversion factors and plausibility limits.
MILES_TO_KM = 1.60934
MPH_TO_MS = 0.44704
INCH_TO_MM = 25.4
MAX_CELSIUS = 56.7
MAX_WIND_MPH = 230.0
MAX_PRECIPITATION_IN = 20.0

# Spelled-out wind directions and their compass codes (exact, case-sensitive).
WIND_DIRECTION_CODES: dict[str, str] = {
    "Calm": "CALM", "East": "E", "North": "N", "South": "S", "West": "W", "Variable": "VAR",
}

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType)


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def drop_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    present = set(df.columns)
    return df.drop(*[c for c in columns if c in present])


def drop_descriptive(df: DataFrame, columns: Sequence[str] = DESCRIPTIVE_COLUMNS) -> DataFrame:
    return drop_present(df, columns)


def drop_sparse(df: DataFrame, columns: Sequence[str] = SPARSE_COLUMNS) -> DataFrame:
    return drop_present(df, columns)


@dataclass
class ColumnStats:
    """One pass of statistics over a table, enough for every cleaning step."""

    constant: list[str] = field(default_factory=list)
    means: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str] = field(default_factory=dict)


def column_stats(df: DataFrame) -> ColumnStats:
    """Constant columns, NaN-free means of numeric columns and modes of
    string columns, from a single aggregate.

    A column is constant when it holds exactly one distinct non-NULL value:
    its non-NULL minimum equals its maximum (NaN counts as a value larger
    than all others, so 1 and NaN are two values). All-NULL columns are not
    constant. Modes ignore NULL and break ties toward the smallest value;
    their state is a count per distinct value, fine for the low-cardinality
    text columns cleaning fills.
    """
    types = _types(df)
    aggs = []
    for i, name in enumerate(df.columns):
        c = F.col(name)
        aggs += [F.count(c).alias(f"c{i}"), (F.min(c) == F.max(c)).alias(f"k{i}")]
        if isinstance(types[name], NUMERIC_TYPES):
            v = C.nan_to_null(c) if isinstance(types[name], FRACTIONAL_TYPES) else c
            aggs.append(F.avg(v).alias(f"m{i}"))
        elif isinstance(types[name], T.StringType):
            aggs.append(F.mode(c, deterministic=True).alias(f"m{i}"))
    row = df.agg(*aggs).first().asDict()
    stats = ColumnStats()
    for i, name in enumerate(df.columns):
        if row[f"c{i}"] > 0 and row[f"k{i}"]:
            stats.constant.append(name)
        value = row.get(f"m{i}")
        if value is None:
            continue
        if isinstance(types[name], NUMERIC_TYPES):
            stats.means[name] = value
        else:
            stats.modes[name] = value
    return stats


def drop_constant(df: DataFrame, stats: ColumnStats | None = None) -> DataFrame:
    stats = stats or column_stats(df)
    return drop_present(df, stats.constant)


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None,
                exclude_types: Sequence[type] | None = None) -> DataFrame:
    """NaN becomes NULL in float and double columns.

    ``columns`` limits the change to the named columns and raises
    ``ValueError`` for unknown names; ``exclude_types`` (default boolean)
    applies only when ``columns`` is omitted.
    """
    types = _types(df)
    if columns is not None:
        unknown = [c for c in columns if c not in types]
        if unknown:
            raise ValueError(f"unknown columns: {unknown}")
        targets = list(columns)
    else:
        excluded = tuple(exclude_types) if exclude_types else (T.BooleanType,)
        targets = [c for c, t in types.items() if not isinstance(t, excluded)]
    return df.withColumns(
        {c: C.nan_to_null(c) for c in targets if isinstance(types[c], FRACTIONAL_TYPES)}
    )


def impute_mean(df: DataFrame, means: Mapping[str, float]) -> DataFrame:
    """Fill NULLs of numeric columns with the given means; integer columns
    get the mean truncated toward zero. Columns without a mean are kept."""
    types = _types(df)
    fills = {}
    for name, mean in means.items():
        if name not in types or mean is None:
            continue
        value = int(mean) if isinstance(types[name], INTEGRAL_TYPES) else float(mean)
        fills[name] = F.coalesce(F.col(name), F.lit(value).cast(types[name]))
    return df.withColumns(fills)


def impute_mode(df: DataFrame, modes: Mapping[str, str]) -> DataFrame:
    present = set(df.columns)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v)) for c, v in modes.items() if c in present and v is not None}
    )


def _readable(df: DataFrame, schema: T.StructType) -> dict[str, Column]:
    """Text columns of ``df`` that have another type in ``schema``, cast to it;
    what does not read as that type is NULL."""
    types = _types(df)
    return {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields
            if isinstance(types.get(f.name), T.StringType) and not isinstance(f.dataType, T.StringType)}


def cast_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to their types in ``schema``; unreadable values become
    NULL instead of failing the job."""
    return df.withColumns(_readable(df, schema))


def unreadable_values(df: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per column of ``df``: its non-NULL values and how many of them
    :func:`cast_types` cannot read, from one aggregate over the table."""
    casts = _readable(df, schema)
    rows = df.agg(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.count(F.col(c)).alias("values"),
        F.count_if(F.col(c).isNotNull() & casts[c].isNull() if c in casts else F.lit(False)).alias("unreadable"))
        for c in df.columns]).alias("columns"))
    return rows.select(F.inline("columns"))


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = UNIT_RENAMES) -> DataFrame:
    """Rename the columns present; absent names are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def distance_km(df: DataFrame, col_name: str = "Distance") -> DataFrame:
    if col_name not in df.columns:
        return df
    return df.withColumn(col_name, F.col(col_name) * F.lit(MILES_TO_KM))


def to_celsius(df: DataFrame, col_name: str = "Wind_Chill", new_col: str | None = None) -> DataFrame:
    """(F - 32) * 5 / 9 in place or into ``new_col``; nothing is removed."""
    if col_name not in df.columns:
        return df
    return df.withColumn(new_col or col_name, C.fahrenheit_to_celsius(col_name))


def temperature_clean(df: DataFrame, col_name: str = "Temperature",
                      max_c: float = MAX_CELSIUS) -> DataFrame:
    """Convert to Celsius, then keep values at most ``max_c``; NULL drops."""
    if col_name not in df.columns:
        return df
    return to_celsius(df, col_name).where(F.col(col_name) <= F.lit(max_c))


def wind_speed_clean(df: DataFrame, col_name: str = "Wind_Speed",
                     max_mph: float = MAX_WIND_MPH) -> DataFrame:
    """Keep values below ``max_mph``, then convert to m/s; NULL drops."""
    if col_name not in df.columns:
        return df
    return df.where(F.col(col_name) < F.lit(max_mph)).withColumn(
        col_name, F.col(col_name) * F.lit(MPH_TO_MS)
    )


def precipitation_clean(df: DataFrame, col_name: str = "Precipitation",
                        max_in: float = MAX_PRECIPITATION_IN, new_col: str | None = None) -> DataFrame:
    """Keep values below ``max_in``, then convert to millimetres; NULL and
    NaN drop."""
    if col_name not in df.columns:
        return df
    c = F.col(col_name)
    return df.where(C.is_number(c) & (c < F.lit(max_in))).withColumn(
        new_col or col_name, c * F.lit(INCH_TO_MM)
    )


def normalize_wind_direction(df: DataFrame, col_name: str = "Wind_Direction") -> DataFrame:
    if col_name not in df.columns:
        return df
    return df.replace(WIND_DIRECTION_CODES, subset=[col_name])


def merge_weather_conditions(df: DataFrame, col_name: str = "weather_condition") -> DataFrame:
    if col_name not in df.columns:
        return df
    return df.withColumn(col_name, C.weather_family(col_name))


def clean_pipeline(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The full cleaning chain on a raw incident table.

    Drops descriptive, sparse and constant columns (``keep`` protects named
    columns, such as ``id`` for keyed sampling), turns NaN into NULL, fills
    numeric NULLs with means and text NULLs with modes (statistics from all
    remaining rows, before any filter), strips unit suffixes, converts
    distance to km, temperature to Celsius (keeping <= 56.7), wind speed to
    m/s (keeping < 230 mph) and folds weather text into families.
    """
    dropped = [c for c in DESCRIPTIVE_COLUMNS + SPARSE_COLUMNS if c not in keep]
    pruned = drop_present(df, dropped)
    stats = column_stats(pruned)
    pruned = drop_present(pruned, [c for c in stats.constant if c not in keep])
    cleaned = nan_to_null(pruned)
    cleaned = impute_mean(cleaned, stats.means)
    cleaned = impute_mode(cleaned, stats.modes)
    cleaned = rename_columns(cleaned)
    cleaned = distance_km(cleaned)
    cleaned = temperature_clean(cleaned)
    cleaned = to_celsius(cleaned, "Wind_Chill")
    cleaned = wind_speed_clean(cleaned)
    cleaned = precipitation_clean(cleaned)
    cleaned = normalize_wind_direction(cleaned)
    return merge_weather_conditions(cleaned)


def require_columns(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with NULL or NaN in any listed column."""
    return df.na.drop(subset=list(subset))


def exact_quantiles(df: DataFrame, column: str, shares: Sequence[float], bins: int = 1024) -> list[float]:
    """For each share, the smallest value whose cumulative share reaches it.
    NULL and NaN don't count; without values, the list is empty.

    A pass over the column counts the values in ``bins`` even ranges and keeps
    the one that holds the quantile, until a single value is left. No task holds
    more than the counts, however many distinct values there are.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(C.is_number("v"))
    n, low, high = values.agg(F.count("v"), F.min("v"), F.max("v")).first()
    spans = [(low, high, max(math.ceil(share * n), 1)) for share in shares] if n else []
    while any(lo < hi for lo, hi, _ in spans):
        asked = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
                          for i, (lo, hi, _) in enumerate(spans) if lo < hi])
        # Halves keep the width of the widest span finite.
        at = F.floor((F.col("v") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2) * bins)
        counts = (values.select("v", F.inline(asked)).where("v BETWEEN lo AND hi")
                  .groupBy("i", F.least(at, F.lit(bins - 1)).alias("bin"))
                  .agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")))
        for row in counts.orderBy("i", "bin").collect():
            lo, hi, rank = spans[row.i]
            if rank > 0:
                # A negative rank marks a span whose bin is found.
                spans[row.i] = (row.lo, row.hi, -rank) if rank <= row.n else (lo, hi, rank - row.n)
        spans = [(lo, hi, abs(rank)) for lo, hi, rank in spans]
    return [lo for lo, _, _ in spans]


def iqr_fences(df: DataFrame, feature_col: str, approximate: bool = False,
               accuracy: int = 10000):
    """(lower, upper) fence columns, Q1 - 1.5 IQR and Q3 + 1.5 IQR, over the
    values that are neither NULL nor NaN; NULL without any.

    Exact quartiles are data values. The approximate form uses a fixed-size
    quantile sketch and reads the column once.
    """
    if not approximate:
        found = exact_quantiles(df, feature_col, (0.25, 0.75))
        low, high = found or (None, None)
        spread = 1.5 * (high - low) if found else None
        return (F.lit(low - spread), F.lit(high + spread)) if found else (F.lit(None), F.lit(None))
    q = df.where(C.is_number(feature_col)).agg(
        F.percentile_approx(feature_col, [0.25, 0.75], accuracy).alias("q"))
    bounds = q.select(
        (F.col("q")[0] - F.lit(1.5) * (F.col("q")[1] - F.col("q")[0])).alias("lo"),
        (F.col("q")[1] + F.lit(1.5) * (F.col("q")[1] - F.col("q")[0])).alias("hi"),
    )
    return bounds.select("lo").scalar(), bounds.select("hi").scalar()


def iqr_filter(df: DataFrame, feature_col: str, approximate: bool = False) -> DataFrame:
    """Keep rows within the 1.5 IQR fences, ends included; NULL and NaN drop."""
    lo, hi = iqr_fences(df, feature_col, approximate)
    c = F.col(feature_col)
    return df.where(C.is_number(c) & (c >= lo) & (c <= hi))


def backfill_from_station(df: DataFrame, measures: Sequence[str], hours: int = 24) -> DataFrame:
    """Fill missing ``measures`` from the same station's latest report within
    ``hours`` before the incident, else with the mean over all rows.

    Every row with a measure is a report of it; of reports at the same time
    the lowest value counts. ``from_station`` and ``from_mean`` count what was
    filled. Rows and reports meet in spans of ``hours`` per station, a report
    also in the span after its own, so no task orders a station's whole history.
    """
    span = hours * 3_600_000_000
    known = {m: C.nan_to_null(F.col(m)) for m in measures}
    means = df.agg(*[F.avg(v).alias(m) for m, v in known.items()])
    at, when = F.unix_micros(F.col("start_time").cast("timestamp")), F.unix_micros(F.col("weather_timestamp").cast("timestamp"))
    rows = df.select("id", "start_time", "airport_code", at.alias("at"), *[v.alias(m) for m, v in known.items()])
    lacking = F.lit(False)
    for m in measures:
        lacking = lacking | F.col(m).isNull()
    searched = lacking & F.col("at").isNotNull() & F.col("airport_code").isNotNull()
    reports = (
        df.where("airport_code IS NOT NULL AND weather_timestamp IS NOT NULL")
        .groupBy("airport_code", when.alias("at")).agg(*[F.min(v).alias(m) for m, v in known.items()])
        .withColumn("span", F.explode(F.array(F.floor(F.col("at") / span), F.floor(F.col("at") / span) + 1)))
        .withColumns({"is_row": F.lit(False), "id": F.lit(None).cast("string"), "start_time": F.lit(None).cast(df.schema["start_time"].dataType)})
    )
    asked = rows.where(searched).withColumns({"span": F.floor(F.col("at") / span), "is_row": F.lit(True)})
    # Reports sort before the rows of the same moment.
    before = Window.partitionBy("airport_code", "span").orderBy("at", "is_row").rowsBetween(Window.unboundedPreceding, -1)
    report = {m: F.last(F.when(~F.col("is_row") & F.col(m).isNotNull(), F.struct("at", F.col(m).alias("value"))),
                        ignorenulls=True).over(before) for m in measures}
    found = asked.unionByName(reports).withColumns({f"{m}_report": r for m, r in report.items()}).where("is_row")
    near = {f"{m}_report": F.when(F.col(f"{m}_report.at") >= F.col("at") - span, F.col(f"{m}_report.value")) for m in measures}
    others = rows.where(~searched).withColumns({f"{m}_report": F.lit(None).cast("double") for m in measures})
    every = found.withColumns(near).drop("span", "is_row").unionByName(others)
    by_report = sum((F.col(m).isNull() & F.col(f"{m}_report").isNotNull()).cast("int") for m in measures)
    by_mean = sum((F.col(m).isNull() & F.col(f"{m}_report").isNull()).cast("int") for m in measures)
    return every.select(
        "id", "start_time", *[F.coalesce(m, f"{m}_report", means.select(m).scalar()).alias(m) for m in measures],
        by_report.alias("from_station"), by_mean.alias("from_mean"))
