"""Preparation jobs: ingest raw extract lines, clean, derive features,
profile, single-column conversions and quality checks.

Jobs that produce a table for later jobs write it below the shared working
folder (``spark.checkpoint.dir``) and return the stored table. The ``*_SQL``
constants state the same results in plain SQL over tables named
``accidents`` and ``accident_csv``, for independent checks in DuckDB.
"""

from __future__ import annotations

# In the SQL below a NaN test reads the value through its text form: Parquet
# min/max statistics leave NaN out, and an engine that trusts them may
# otherwise decide that a column holds no NaN.

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import cleaning as CL
from crashlens.operators import features as FE
from crashlens.operators import profiling as PR
from crashlens.operators import quality as QA
from crashlens.operators.place_weather import state_temperature
from crashlens.operators.sampling import ROW_KEY, keyed, sample, undersample
from crashlens.schema import INCIDENT_SCHEMA, NUMERIC_COLUMNS, ROAD_FLAGS
from crashlens.session import new_work_dir
from crashlens.sources import extract_lines as XL
from crashlens.sources.sinks import write_table
from crashlens.sources.tables import read_accidents, read_csv_lines


# ---------------------------------------------------------------- ingest ---

def ingest_accident_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw extract lines into the typed incident table and store it,
    with a list of the lines whose field count is not 46 beside it."""
    lines, out = read_csv_lines(spark, data_dir), new_work_dir(spark, "ingested")
    write_table(XL.misfit_lines(lines), f"{out}/misfit_lines")
    return write_table(XL.parse_lines(lines), f"{out}/table")


def csv_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: header, blank, short and long lines and bad fields."""
    return XL.ingest_report(read_csv_lines(spark, data_dir))


# -------------------------------------------------------------- cleaning ---

def cleaned_accidents(df: DataFrame) -> DataFrame:
    return CL.clean_pipeline(df)


def clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning chain over every incident row and store the result."""
    cleaned = cleaned_accidents(read_accidents(spark, data_dir))
    return write_table(cleaned, new_work_dir(spark, "cleaned"))


def clean_text_incidents(text: DataFrame) -> DataFrame:
    """Clean an incident table whose columns all arrived as text: cast them by
    the schema, run the cleaning chain and store the result, with the number of
    unreadable values per column beside it."""
    out = new_work_dir(text.sparkSession, "cleaned-text")
    write_table(CL.unreadable_values(text, INCIDENT_SCHEMA), f"{out}/unreadable")
    return write_table(CL.clean_pipeline(CL.cast_types(text, INCIDENT_SCHEMA)), f"{out}/table")


def featurized_accidents(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows with the derived features. Flags that a feature needs are
    kept until it is derived, even where they are constant."""
    needed = ["junction", "railway", "crossing"]
    features = FE.feature_pipeline(CL.clean_pipeline(df, keep=[*needed, *keep]))
    return CL.drop_constant(features, CL.column_stats(df.select(*needed)))


def featurize_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, add the ten derived features, store the featured table and a
    profile of both the raw and the featured table."""
    raw = read_accidents(spark, data_dir)
    out = new_work_dir(spark, "featured")
    featured = write_table(featurized_accidents(raw), f"{out}/table")
    write_table(PR.profile(raw, "raw").unionByName(PR.profile(featured, "featured")),
                f"{out}/profile")
    return featured


def extract_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw extract lines to the featured table in one run, with profiles
    of the typed and the featured table stored beside it.

    The columns are the same for every extract: only country and turning_loop
    are dropped as constant, whatever the lines hold.
    """
    out = new_work_dir(spark, "extract-features")
    parsed = XL.parse_lines(read_csv_lines(spark, data_dir)).drop("file_name", "line_no")
    typed = write_table(parsed, f"{out}/typed")
    rows = typed.drop("country", "turning_loop")
    kept = [c for c in rows.columns if c not in CL.DESCRIPTIVE_COLUMNS + CL.SPARSE_COLUMNS]
    featured = write_table(FE.feature_pipeline(CL.clean_pipeline(rows, keep=kept)), f"{out}/table")
    write_table(PR.profile(typed, "typed").unionByName(PR.profile(featured, "featured")), f"{out}/profile")
    return featured


def profile_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profiles of the raw table and of the featured table."""
    raw = read_accidents(spark, data_dir)
    featured = write_table(featurized_accidents(raw), new_work_dir(spark, "featured"))
    return PR.profile(raw, "raw").unionByName(PR.profile(featured, "featured"))


def compact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact model input shared by the binary, distance and hotspot
    jobs."""
    return FE.compact_features(read_accidents(spark, data_dir))


def severity_undersample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Featured rows with every severity class sampled down to the smallest."""
    featured = write_table(
        featurized_accidents(keyed(read_accidents(spark, data_dir)), (ROW_KEY,)), new_work_dir(spark, "featured")
    )
    return undersample(featured, "severity", seed=seed, key_columns=[ROW_KEY]).drop(ROW_KEY)


# --------------------------------------------------- single conversions ---

def precipitation_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible precipitation in millimetres."""
    df = read_accidents(spark, data_dir).select("id", "precipitation_in")
    return CL.precipitation_clean(df, "precipitation_in", new_col="Precipitation_mm").select(
        "id", "Precipitation_mm"
    )


PRECIPITATION_MM_SQL = (
    "SELECT id, precipitation_in * 25.4 AS Precipitation_mm FROM accidents "
    "WHERE precipitation_in < 20 AND NOT isnan(CAST(CAST(precipitation_in AS VARCHAR) AS DOUBLE))"
)


def wind_chill_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind chill in Celsius, nothing removed."""
    df = read_accidents(spark, data_dir).select("id", "wind_chill_f")
    return CL.to_celsius(df, "wind_chill_f", "Wind_Chill_C").select("id", "Wind_Chill_C")


WIND_CHILL_CELSIUS_SQL = "SELECT id, (wind_chill_f - 32) * 5 / 9 AS Wind_Chill_C FROM accidents"


def wind_direction_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelled-out wind directions as compass codes."""
    df = read_accidents(spark, data_dir).select("id", "wind_direction")
    return CL.normalize_wind_direction(df, "wind_direction")


WIND_DIRECTION_CODES_SQL = (
    "SELECT id, CASE wind_direction WHEN 'Calm' THEN 'CALM' WHEN 'East' THEN 'E' "
    "WHEN 'North' THEN 'N' WHEN 'South' THEN 'S' WHEN 'West' THEN 'W' WHEN 'Variable' THEN 'VAR' "
    "ELSE wind_direction END AS wind_direction FROM accidents"
)


def row_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity times the number of incidents in the row's state."""
    return FE.row_risk_score(read_accidents(spark, data_dir))


ROW_RISK_SCORE_SQL = (
    "SELECT id, state, severity, count(*) OVER (PARTITION BY state) AS Num_Accidents, "
    "severity * count(*) OVER (PARTITION BY state) AS Risk_Score FROM accidents"
)


def approx_distance_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows within the 1.5 IQR distance fences, quartiles from a sketch."""
    df = read_accidents(spark, data_dir).select("id", "distance_mi")
    return CL.iqr_filter(df, "distance_mi", approximate=True)


# ----------------------------------------------------------- profiling ---

def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histograms of every numeric incident column."""
    return PR.histograms(read_accidents(spark, data_dir), NUMERIC_COLUMNS, bins=30)


def _histogram_sql(c: str) -> str:
    v = f"(CASE WHEN isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {c}::DOUBLE END)"
    return (
        f"SELECT '{c}' AS column_name, b.bin, r.lo + (b.bin - 1) * r.w AS bin_low, "
        f"r.lo + b.bin * r.w AS bin_high, coalesce(k.cnt, 0) AS count, "
        f"CASE WHEN r.w > 0 THEN coalesce(k.cnt, 0) / (r.n * r.w) END AS density FROM "
        f"(SELECT count({v}) AS n, min({v}) AS lo, (max({v}) - min({v})) / 30 AS w FROM accidents) r, "
        f"(SELECT range AS bin FROM range(1, 31)) b LEFT JOIN "
        f"(SELECT CASE WHEN r2.w = 0 THEN 1 ELSE least(30, CAST(floor(({v} - r2.lo) / r2.w) AS BIGINT) + 1) END "
        f"AS bin, count(*) AS cnt FROM accidents, "
        f"(SELECT min({v}) AS lo, (max({v}) - min({v})) / 30 AS w FROM accidents) r2 "
        f"WHERE {v} IS NOT NULL GROUP BY 1) k ON k.bin = b.bin WHERE r.n > 0"
    )


NUMERIC_HISTOGRAMS_SQL = " UNION ALL ".join(_histogram_sql(c) for c in NUMERIC_COLUMNS)


def density_curve(spark: SparkSession, data_dir: str, column: str = "temperature_f") -> DataFrame:
    """Gaussian kernel density curve of a numeric column (200 points)."""
    return PR.density_curve(read_accidents(spark, data_dir), column)


TEMPERATURE_DENSITY_SQL = (
    "WITH v AS (SELECT temperature_f AS v FROM accidents WHERE temperature_f IS NOT NULL "
    "AND NOT isnan(CAST(CAST(temperature_f AS VARCHAR) AS DOUBLE))), s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, "
    "stddev_samp(v) * pow(count(*), -0.2) AS h FROM v), "
    "g AS (SELECT range AS point, s.lo - 3 * s.h + range * ((s.hi + 3 * s.h) - (s.lo - 3 * s.h)) / 199 "
    "AS x, s.n, s.h FROM s, range(0, 200) WHERE s.n >= 2 AND s.h > 0) "
    "SELECT CAST(point AS INT) AS point, x, sum(exp(-0.5 * pow((x - v) / h, 2)) / sqrt(2 * pi())) / (n * h) "
    "AS density FROM g, v GROUP BY point, x, n, h"
)


# -------------------------------------------------------------- quality ---

def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs on two or more rows: exact copies against conflicting versions."""
    return QA.duplicate_ids(read_accidents(spark, data_dir))


DUPLICATE_IDS_SQL = (
    "SELECT id, sum(copies) AS rows, count(*) AS distinct_rows FROM "
    "(SELECT *, count(*) AS copies FROM accidents GROUP BY ALL) GROUP BY id HAVING sum(copies) >= 2"
)


def plausibility_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with implausible weather values and the rule each breaks,
    stored as a quarantine table."""
    flagged = QA.plausibility_quarantine(read_accidents(spark, data_dir))
    return write_table(flagged, new_work_dir(spark, "quarantine"))


PLAUSIBILITY_QUARANTINE_SQL = (
    "SELECT id, 'temperature' AS rule, temperature_f AS value FROM accidents "
    "WHERE NOT isnan(CAST(CAST(temperature_f AS VARCHAR) AS DOUBLE)) AND (temperature_f - 32) * 5 / 9 > 56.7 UNION ALL "
    "SELECT id, 'wind_speed', wind_speed_mph FROM accidents "
    "WHERE NOT isnan(CAST(CAST(wind_speed_mph AS VARCHAR) AS DOUBLE)) AND wind_speed_mph >= 230 UNION ALL "
    "SELECT id, 'precipitation', precipitation_in FROM accidents "
    "WHERE NOT isnan(CAST(CAST(precipitation_in AS VARCHAR) AS DOUBLE)) AND precipitation_in >= 20"
)


# ----------------------------------------------- cleaning in plain SQL ---

_KEPT_FLAGS = [f for f in ROAD_FLAGS if f != "turning_loop"]


def _nan_free(c: str) -> str:
    return f"(CASE WHEN isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {c} END)"


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM accidents WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1)")


_CLEAN_BODY = (
    "SELECT coalesce(severity, (SELECT CAST(trunc(avg(severity)) AS INT) FROM accidents)) AS severity, "
    "start_time, end_time, "
    + ", ".join(
        f"coalesce({_nan_free(c)}, (SELECT avg({_nan_free(c)}) FROM accidents)) AS {c}"
        for c in ["start_lat", "start_lng", "distance_mi", "temperature_f", "humidity_pct",
                  "pressure_in", "visibility_mi", "wind_speed_mph"]
    )
    + ", "
    + ", ".join(f"coalesce({c}, {_mode_sql(c)}) AS {c}"
                for c in ["state", "timezone", "weather_condition", "sunrise_sunset"])
    + ", " + ", ".join(_KEPT_FLAGS)
    + " FROM accidents"
)

_FAMILY_OF = (
    "CASE WHEN regexp_matches(lower(weather_condition), 'fair|clear') THEN 'Sunny' "
    "WHEN regexp_matches(lower(weather_condition), 'rain|shower|drizzle|precipitation') THEN 'Rainy' "
    "WHEN regexp_matches(lower(weather_condition), 'fog|cloud|haze|dust|mist|overcast|smoke|ash') "
    "THEN 'Cloudy' "
    "WHEN regexp_matches(lower(weather_condition), 'snow|hail|sleet|ice|wintry') THEN 'Snowy' "
    "WHEN regexp_matches(lower(weather_condition), 'thunder|t-storm') THEN 'Thunder' "
    "WHEN regexp_matches(lower(weather_condition), 'storm|squalls') THEN 'Storm' "
    "WHEN regexp_matches(lower(weather_condition), 'tornado') THEN 'Tornado' ELSE 'Other' END"
)

CLEANED_ACCIDENTS_SQL = (
    "SELECT severity, start_time, end_time, start_lat, start_lng, distance_mi * 1.60934 AS Distance, "
    "state, timezone, (temperature_f - 32) * 5 / 9 AS Temperature, humidity_pct AS Humidity, "
    "pressure_in AS Pressure, visibility_mi AS Visibility, wind_speed_mph * 0.44704 AS Wind_Speed, "
    f"{_FAMILY_OF} AS weather_condition, " + ", ".join(_KEPT_FLAGS) + ", sunrise_sunset "
    f"FROM ({_CLEAN_BODY}) WHERE (temperature_f - 32) * 5 / 9 <= 56.7 AND wind_speed_mph < 230"
)

_TS = "(start_time AT TIME ZONE 'UTC')"
_MONTH = f"month({_TS})"

FEATURED_ACCIDENTS_SQL = (
    "SELECT *, "
    "CASE WHEN junction::INT + railway::INT + crossing::INT > 0 THEN 1 ELSE 0 END AS Is_Complex_Road, "
    f"hour({_TS}) AS Hour, isodow({_TS}) - 1 AS Day_of_Week, {_MONTH} AS Month, "
    f"year({_TS}) AS Year, CASE WHEN {_MONTH} IN (12, 1, 2) THEN 'Winter' "
    f"WHEN {_MONTH} IN (3, 4, 5) THEN 'Spring' WHEN {_MONTH} IN (6, 7, 8) THEN 'Summer' "
    f"WHEN {_MONTH} IN (9, 10, 11) THEN 'Fall' END AS Season, dayofweek({_TS}) + 1 AS DayOfWeek, "
    "(floor(epoch(end_time)) - floor(epoch(start_time))) / 60.0 AS Duration, "
    f"CASE WHEN dayofweek({_TS}) IN (0, 6) THEN 1 ELSE 0 END AS Is_Weekend, "
    "CASE WHEN severity >= 3 THEN 1 ELSE 0 END AS Is_Severe "
    f"FROM ({CLEANED_ACCIDENTS_SQL})"
)

_COMPACT_MEAN = {
    "temperature_f": "Temperature_imputed",
    "wind_speed_mph": "Wind_Speed_imputed",
    "humidity_pct": "Humidity_imputed",
}

COMPACT_FEATURES_SQL = (
    f"SELECT id, hour({_TS}) AS hour_of_day, dayofweek({_TS}) + 1 AS day_of_week, "
    f"{_MONTH} AS month, year({_TS}) AS year, "
    + ", ".join(f"coalesce({_nan_free(c)}, (SELECT avg({_nan_free(c)}) FROM accidents)) AS {o}"
                for c, o in _COMPACT_MEAN.items())
    + f", CASE WHEN hour({_TS}) >= 18 OR hour({_TS}) < 6 THEN 1 ELSE 0 END AS is_night, "
    "CASE weather_condition WHEN 'Clear' THEN 0 WHEN 'Rain' THEN 1 WHEN 'Snow' THEN 2 ELSE 3 END "
    "AS weather_condition_cat, CASE WHEN severity >= 3 THEN 1 ELSE 0 END AS severe_accident, "
    "start_lat, start_lng, city, state, severity, distance_mi FROM accidents WHERE severity IS NOT NULL"
)


LIGHT_REPORT_COLUMNS = ["start_time", "state", "severity", "sunrise_sunset", "civil_twilight",
                        "nautical_twilight", "astronomical_twilight"]


def complete_incidents(spark: SparkSession, data_dir: str, columns=LIGHT_REPORT_COLUMNS) -> DataFrame:
    """Incidents with a value in every one of ``columns``, by default those
    that the reports on light conditions need."""
    return CL.require_columns(read_accidents(spark, data_dir), columns)


COMPLETE_INCIDENTS_SQL = "SELECT * FROM accidents WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in LIGHT_REPORT_COLUMNS)


def sample_incidents(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A random sample of incidents that depends on the seed and the rows'
    values only, not on how they are stored."""
    return sample(read_accidents(spark, data_dir), fraction, seed, keyed=True)


def state_temperature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density curve over the states' mean temperatures, each state counting
    once; the histogram of the same means is stored beside them."""
    work = new_work_dir(spark, "state-temperatures")
    means = write_table(state_temperature(read_accidents(spark, data_dir)), f"{work}/means")
    write_table(PR.histograms(means, ["avg_temperature"], bins=30), f"{work}/histogram")
    return PR.density_curve(means, "avg_temperature", margin=0.0)


STATE_TEMPERATURE_DENSITY_SQL = (
    "WITH m AS (SELECT avg(CASE WHEN isnan(CAST(CAST(temperature_f AS VARCHAR) AS DOUBLE)) THEN NULL "
    "ELSE temperature_f END) AS v FROM accidents GROUP BY state), "
    "s AS (SELECT min(v) AS lo, max(v) AS hi, count(v) AS n, stddev_samp(v) * pow(count(v), -0.2) AS h FROM m), "
    "g AS (SELECT range::INT AS point, lo + range * (hi - lo) / 199 AS x, n, h FROM s, range(200) WHERE n >= 2 AND h > 0) "
    "SELECT point, x, sum(exp(-0.5 * pow((x - v) / h, 2))) / sqrt(2 * pi()) / any_value(n * h) AS density "
    "FROM g, m WHERE v IS NOT NULL GROUP BY point, x"
)

STATION_MEASURES = ["temperature_f", "wind_speed_mph", "humidity_pct"]


def station_weather_backfill(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Missing weather taken from the same station's latest report of the
    last ``hours``, and from the overall mean only where there is none."""
    return CL.backfill_from_station(read_accidents(spark, data_dir), STATION_MEASURES, hours)


def _station_sql() -> str:
    value = "CASE WHEN isnan(CAST(CAST({0} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {0} END"
    rows = ", ".join(f"{value.format(m)} AS {m}" for m in STATION_MEASURES)
    reports = ", ".join(
        f"r_{m} AS (SELECT airport_code, weather_timestamp AS t, min({m}) AS v FROM a WHERE {m} IS NOT NULL "
        "AND airport_code IS NOT NULL AND weather_timestamp IS NOT NULL GROUP BY ALL)" for m in STATION_MEASURES)
    joins = " ".join(
        f"ASOF LEFT JOIN r_{m} ON a.airport_code = r_{m}.airport_code AND a.start_time >= r_{m}.t" for m in STATION_MEASURES)
    near = {m: f"CASE WHEN r_{m}.t >= a.start_time - INTERVAL 24 HOUR THEN r_{m}.v END" for m in STATION_MEASURES}
    filled = ", ".join(f"coalesce(a.{m}, {n}, (SELECT avg({m}) FROM a)) AS {m}" for m, n in near.items())
    station = " + ".join(f"(a.{m} IS NULL AND ({n}) IS NOT NULL)::INT" for m, n in near.items())
    mean = " + ".join(f"(a.{m} IS NULL AND ({n}) IS NULL)::INT" for m, n in near.items())
    return (f"WITH a AS (SELECT id, start_time, airport_code, weather_timestamp, {rows} FROM accidents), {reports} "
            f"SELECT a.id, a.start_time, {filled}, {station} AS from_station, {mean} AS from_mean FROM a {joins}")


STATION_BACKFILL_SQL = _station_sql()
