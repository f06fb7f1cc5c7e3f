"""Data-quality checks: repeated IDs and physically implausible values.

Rather than silently dropping suspicious rows, these jobs list them with the
reason, so they can be reviewed or quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import columns as C
from crashlens.operators.cleaning import MAX_CELSIUS, MAX_PRECIPITATION_IN, MAX_WIND_MPH


def duplicate_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """IDs carried by two or more rows, with how many rows and how many
    different rows (all columns compared; NULL equals NULL, NaN equals NaN).

    Rows are told apart by the SHA-256 of their JSON text, so only IDs and
    digests are shuffled, and copies are counted inside each task first.
    """
    # Adding zero turns -0.0 into 0.0, which it equals.
    values = [(F.col(f"`{c}`") + F.lit(0.0).cast(t) if t in ("double", "float") else F.col(f"`{c}`")).alias(c)
              for c, t in df.dtypes]
    text = F.to_json(F.struct(*values), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                                         "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    distinct_rows = df.groupBy(key, F.unhex(F.sha2(text, 256)).alias("_row")).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy(key).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.where(F.col("rows") >= 2)


# Plausibility rules: name, raw column, and the test that flags a value.
PLAUSIBILITY_RULES = [
    ("temperature", "temperature_f", lambda c: C.fahrenheit_to_celsius(c) > F.lit(MAX_CELSIUS)),
    ("wind_speed", "wind_speed_mph", lambda c: c >= F.lit(MAX_WIND_MPH)),
    ("precipitation", "precipitation_in", lambda c: c >= F.lit(MAX_PRECIPITATION_IN)),
]


def plausibility_quarantine(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per input row and rule it breaks: id, rule, raw value.

    NULL and NaN break no rule; a row breaking two rules gives two rows.
    """
    parts = []
    for name, column, breaks in PLAUSIBILITY_RULES:
        c = F.col(column)
        parts.append(F.when(C.is_number(c) & breaks(c), F.struct(
            F.lit(name).alias("rule"), c.cast("double").alias("value")
        )))
    flagged = df.select(F.col(key), F.filter(F.array(*parts), lambda x: x.isNotNull()).alias("_hits"))
    return flagged.where(F.size("_hits") > 0).select(
        F.col(key), F.inline("_hits")
    )
