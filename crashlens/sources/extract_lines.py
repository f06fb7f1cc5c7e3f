"""Parse raw extract-file lines into the typed incident table, and report
on each file's quality.

Lines arrive as rows (file name, line number, text). Splitting, unquoting
and typing are Spark SQL expressions, so parsing runs in the JVM inside
whole-stage code generation, in parallel over any number of files and with
no per-row Python.

Rules: one trailing carriage return and a leading byte-order mark are
removed; blank lines and header lines are skipped; fields split at commas
outside double quotes, a doubled quote inside a quoted field stands for one
quote, and an unclosed quote runs to the end of the line. Fields bind by
position, missing ones are NULL and extra ones ignored; empty fields are
NULL, and a field that does not read as its column's type is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.schema import INCIDENT_COLUMNS, SOURCE_FIELD_NAMES

HEADER_TEXT = ",".join(SOURCE_FIELD_NAMES)
FIELD_COUNT = len(INCIDENT_COLUMNS)

# A field: a quoted run (doubled quotes inside, closing quote optional at the
# end of the line) or any run without a comma, each after a comma. The line is
# read with a comma put before it, so that no match is empty and an empty first
# field counts. Possessive runs keep the regex engine from recursing
# once per character on very long fields.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"?|[^,]*+)'
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def clean_text(line: Column) -> Column:
    """Drop one trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), r"^\uFEFF", "")


def field_text(token: Column) -> Column:
    """The text a raw token stands for: enclosing quotes stripped, doubled
    quotes undoubled; an empty field is NULL."""
    quoted = token.startswith('"')
    closed = quoted & (F.length(token) >= 2) & token.endswith('"')
    body = F.when(closed, F.substring(token, F.lit(2), F.length(token) - 2)).when(
        quoted, F.substring(token, F.lit(2), F.length(token))
    )
    text = F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(token)
    return F.when(text != "", text)


def typed_value(text: Column, dtype: T.DataType) -> Column:
    """Read field text as ``dtype``: integers and decimals in plain
    notation (NaN allowed for doubles), timestamps as yyyy-MM-dd HH:mm:ss
    with an optional fraction kept to microseconds, booleans true/false in
    any case. Text that does not fit becomes NULL."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.IntegerType):
        return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))
    if isinstance(dtype, T.DoubleType):
        return F.when(text == "NaN", F.lit(float("nan"))).when(
            text.rlike(DECIMAL_PATTERN), text.try_cast("double")
        )
    if isinstance(dtype, T.BooleanType):
        low = F.lower(text)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if isinstance(dtype, T.TimestampType):
        micros = F.regexp_replace(text, r"(\.[0-9]{1,6})[0-9]*$", "$1")
        return F.when(
            text.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(micros, F.lit(TIMESTAMP_FORMAT))
        )
    raise TypeError(f"unsupported type {dtype}")


def tokenize(lines: DataFrame) -> DataFrame:
    """Add ``_kind`` (blank, header or data) and, for data lines, ``_texts``:
    the value text of every field. Other columns are kept."""
    text = clean_text(F.col("line"))
    kind = F.when(text == "", "blank").when(text == HEADER_TEXT, "header").otherwise("data")
    tokens = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return lines.withColumn("_kind", kind).withColumn(
        "_texts", F.when(F.col("_kind") == "data", F.transform(tokens, field_text))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed incident rows from data lines: file_name, line_no and the 46
    incident columns bound by position."""
    data = tokenize(lines).where(F.col("_kind") == "data")
    texts = F.col("_texts")
    typed = [
        typed_value(F.get(texts, i), dtype).cast(dtype).alias(name)
        for i, (name, _, dtype) in enumerate(INCIDENT_COLUMNS)
    ]
    return data.select("file_name", "line_no", *typed)


def misfit_lines(lines: DataFrame) -> DataFrame:
    """Data lines with fewer or more than 46 fields: file_name, line_no and
    the number of fields."""
    found = tokenize(lines).where(F.col("_kind") == "data").select("file_name", "line_no", F.size("_texts").alias("fields"))
    return found.where(F.col("fields") != FIELD_COUNT)


def ingest_report(lines: DataFrame) -> DataFrame:
    """Per file: all lines, header, blank and data lines, data lines with
    fewer or more than 46 fields, and non-empty fields among the first 46
    that do not read as their column's type."""
    tok = tokenize(lines)
    texts = F.col("_texts")
    n_fields = F.size(texts)
    bad = [
        F.when(F.get(texts, i).isNotNull() & typed_value(F.get(texts, i), dtype).isNull(), 1)
        .otherwise(0)
        for i, (_, _, dtype) in enumerate(INCIDENT_COLUMNS)
        if not isinstance(dtype, T.StringType)
    ]
    bad_in_line = F.when(F.col("_kind") == "data", sum(bad[1:], bad[0])).otherwise(0)
    is_data = F.col("_kind") == "data"
    return tok.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_kind") == "header").alias("header_lines"),
        F.count_if(F.col("_kind") == "blank").alias("blank_lines"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & (n_fields < FIELD_COUNT)).alias("short_lines"),
        F.count_if(is_data & (n_fields > FIELD_COUNT)).alias("long_lines"),
        F.sum(bad_in_line).cast("long").alias("bad_fields"),
    )
