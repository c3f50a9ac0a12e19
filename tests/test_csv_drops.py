"""Lines with odd characters in CSV drops."""

from __future__ import annotations

from callsift.sources.csv_drops import CSV_COLUMNS, parse_csv_lines, write_parsed
from callsift.spec import FEATURES

# A valid line, made up for the test, with places for three of its fields.
FIELDS = {c: "1" if t.simpleString() != "string" else '"x"' for c, t in CSV_COLUMNS}


def line(**changed):
    return ";".join((FIELDS | changed).values())


def test_odd_characters_are_kept_or_rejected(spark, tmp_path):
    header = ";".join(f'"{c}"' for c, _ in CSV_COLUMNS)
    nel, separator = "\u0085", " "
    cases = [
        (line(euribor3m="1.5" + nel), "bad_number"), (line(euribor3m="1.5" + separator), "bad_number"),
        (line(age="12\r"), "bad_number"), (line(y="1\r\r"), "1\r"), (line(y='"a"\r'), "a"), (line(y=f'"a{nel}b"'), f"a{nel}b"),
        (line(y='""a""'), '"a"'), (line(age="99999999999999999999"), "bad_number"), (line(age='"+7"'), "x"), (line(age="x") + ";", "field_count"),
        ("\r\r", "field_count"), ("\r", None), ("", None), (line(age="NA", y="NA"), None),
    ]
    rows = [("f", 1, "﻿" + header)] + [("f", i + 2, text) for i, (text, _) in enumerate(cases)]
    rows += [("g", 1, header.replace('"age"', '"years"')), ("g", 2, line()), ("g", 3, "a;b"), ("h", 2, line())]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    for parsed in (parse_csv_lines(lines), write_parsed(lines, str(tmp_path / "lines"))):
        assert parsed.rows.columns == ["file_name", "line_no", *FEATURES, "y"]
        good = {r["line_no"]: r for r in parsed.rows.collect()}
        bad = {(r["file_name"], r["line_no"]): (r["reason"], r["line"]) for r in parsed.rejected.collect()}
        for i, (text, expected) in enumerate(cases):
            if expected in ("bad_number", "field_count"):
                assert bad.pop(("f", i + 2)) == (expected, text)
            elif text.strip():
                assert good.pop(i + 2)["y"] == expected
        assert not good
        assert bad == {("g", 2): ("bad_header", line()), ("g", 3): ("field_count", "a;b"), ("h", 2): ("bad_header", line())}
