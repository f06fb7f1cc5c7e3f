"""Raw extract lines: the Spark parser against a plain-Python parse of the
same lines (a brute-force reading of the rules), on the regular lines and
on the small table with odd lines."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from crashlens.plans import preparation as P
from crashlens.schema import INCIDENT_COLUMNS, SOURCE_FIELD_NAMES
from crashlens.sources import extract_lines as XL
from crashlens.sources.sinks import read_csv_table
from crashlens.sources.tables import read_csv_lines
from tests.compare import assert_same_rows, duck

HEADER = ",".join(SOURCE_FIELD_NAMES)


def _split(text: str) -> list[str]:
    """CSV fields with Python's csv module; an unclosed quote runs on."""
    return next(csv.reader([text], strict=False)) if text else [""]


def _typed(text, kind):
    if text is None:
        return None
    if kind == "string":
        return text
    if kind == "int":
        return int(text) if re.fullmatch(r"[+-]?\d+", text) and abs(int(text)) < 2**31 else None
    if kind == "double":
        if text == "NaN":
            return float("nan")
        return float(text) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", text) else None
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d+)?", text)
    if not m:
        return None
    try:
        base = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    micros = int((m.group(2) or ".0")[1:7].ljust(6, "0"))
    return base.replace(microsecond=micros)


def _kind(dtype) -> str:
    return dtype.simpleString().replace("timestamp", "ts")


def _python_rows(path: str):
    table = pq.read_table(path).to_pylist()
    rows, report = [], {}
    for r in table:
        text = r["line"]
        if text.endswith("\r"):
            text = text[:-1]
        if text.startswith("\ufeff"):
            text = text[1:]
        rep = report.setdefault(r["file_name"], [0] * 7)
        rep[0] += 1
        if text == "":
            rep[2] += 1
            continue
        if text == HEADER:
            rep[1] += 1
            continue
        rep[3] += 1
        fields = _split(text)
        rep[4] += len(fields) < 46
        rep[5] += len(fields) > 46
        values = []
        for i, (_, _, dtype) in enumerate(INCIDENT_COLUMNS):
            raw = fields[i] if i < len(fields) else None
            raw = None if raw == "" else raw
            v = _typed(raw, _kind(dtype))
            rep[6] += raw is not None and v is None
            values.append(v)
        rows.append((r["file_name"], r["line_no"], *values))
    return rows, [(f, *v) for f, v in report.items()]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_parse_matches_python_reading(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected, report = _python_rows(f"{data_dir}/accident_csv.parquet")
    lines = read_csv_lines(spark, data_dir)
    got = [tuple(r) for r in XL.parse_lines(lines).collect()]
    assert_same_rows(got, expected)
    assert_same_rows([tuple(r) for r in XL.ingest_report(lines).collect()], report)


def test_empty_first_fields_and_carriage_returns(spark):
    lines = [",Src,3", ",,,2016-01-01 00:00:00", "A-1,x,2\r", "A-2,x\r\r", '"a,""b""",x']
    rows = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string")
    got = XL.parse_lines(rows).orderBy("line_no").select("id", "source", "severity").collect()
    assert [tuple(r) for r in got] == [
        (None, "Src", 3), (None, None, None), ("A-1", "x", 2), ("A-2", "x\r", None), ('a,"b"', "x", None)]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_features_from_extract_lines(spark, request, tmp_path, which):
    """The run over raw lines gives what the SQL of the featured table says of
    the parsed lines, stored as incidents."""
    data_dir = request.getfixturevalue(which)
    featured = P.extract_to_features(spark, data_dir)
    assert len(featured.columns) == 37 and featured.columns[-1] == "Is_Severe"
    XL.parse_lines(read_csv_lines(spark, data_dir)).drop("file_name", "line_no").coalesce(1).write.parquet(str(tmp_path / "rows"))
    next((tmp_path / "rows").glob("*.parquet")).rename(tmp_path / "accidents.parquet")
    rows, columns = duck(str(tmp_path), P.FEATURED_ACCIDENTS_SQL)
    shared = [c for c in columns if c in featured.columns]
    places = [columns.index(c) for c in shared]
    assert_same_rows([tuple(r) for r in featured.select(*shared).collect()], [tuple(r[i] for i in places) for r in rows])


def test_csv_files_keep_every_kind_of_text(spark, tmp_path):
    """Text made up for this test: absent, empty, spaces, quotes, backslashes and line breaks."""
    lines = ['ID,Text,Value,At', 'a,,1.5,2020-01-01 00:00:00', 'b,"",NaN,2020-01-01 00:00:00.123456789',
             'c," x ",,', 'd,"say ""hi"", \\",1.0E-5,x', 'e,"two\nlines\\",x,', 'f,\u00e9\U0001F600,2,']
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("ID,Text,Value,At\r\ng,x,3,2020-01-01 00:00:00\r\n", encoding="utf-8", newline="")
    got = read_csv_table(spark, str(tmp_path), "id string, text string, value double, at timestamp").orderBy("id")
    day = dt.datetime(2020, 1, 1)
    assert_same_rows([tuple(r) for r in got.collect()], [
        ("a", None, 1.5, day), ("b", "", float("nan"), day.replace(microsecond=123456)), ("c", " x ", None, None),
        ("d", 'say "hi", \\', 1e-5, None), ("e", "two\nlines\\", None, None), ("f", "\u00e9\U0001F600", 2.0, None),
        ("g", "x", 3.0, day)])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_lines_with_a_wrong_number_of_fields_are_listed(spark, request, which):
    lines = read_csv_lines(spark, request.getfixturevalue(which))
    listed = XL.misfit_lines(lines).groupBy("file_name").count().collect()
    report = XL.ingest_report(lines).selectExpr("file_name", "short_lines + long_lines AS n").where("n > 0").collect()
    assert sorted(map(tuple, listed)) == sorted(map(tuple, report))
