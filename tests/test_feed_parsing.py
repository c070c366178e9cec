"""Feed-line parsing (lenient, strict and CSV dialect) against plain-Python rules."""

from __future__ import annotations

import pytest
from tablecourier.plans import feed_jobs as FJ

from .brute import COLS, csv_cells, java_trim, lenient, parse_int, strict
from .helpers import rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rejects_match(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = set()
    for r in rows(path, "feed_lines"):
        line = r["line"][1:] if r["line_no"] == 1 and r["line"].startswith("﻿") else r["line"]
        if lenient(line)[1]:
            want.add((r["file_path"], r["line_no"], r["line"], lenient(line)[1]))
    got = {(r.file_path, r.line_no, r.line, r.field) for r in FJ.feed_parse_rejects_job(spark, path).collect()}
    assert got == want


# Made-up feed lines covering the lenient rules.
LINES = [
    "1,2,3,4,desc,5,6,7,L,8,0000001-A01-001",
    " +1 ,２,3,4, d ,5,6,7,L,8,K1,extra,,",
    "1,2,3,4,desc,5,6,7,L,8,",
    "1,2,3,4,desc,5,6,7,L,8,,",
    "x,2,3,4,desc,5,6,7,L,8,K",
    "9223372036854775808,2,3,4,d,5,6,7,L,8,K",
    "-9223372036854775808,2,3,4,d,5,6,7,L,8,K",
    "\t1\t,2,3,4,d,5,6,7,L,8,K",
    "",
    ",,,,",
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_dialect_matches(spark, request, folder):
    path = request.getfixturevalue(folder)
    text = {4, 5, 8, 10}
    got = {(r.file_path, r.line_no): r for r in FJ.parse_csv_dialect_job(spark, path).collect()}
    n = 0
    for r in rows(path, "feed_lines"):
        if r["line"] == "":
            assert (r["file_path"], r["line_no"]) not in got
            continue
        n += 1
        g = got[(r["file_path"], r["line_no"])]
        cells = csv_cells(r["line"])
        if cells is None:
            assert g.error == "bad_value"
            continue
        assert g.fields == len(cells)
        if len(cells) > 11:
            assert g.error == "too_many_fields"
            continue
        vals, bad = [], False
        for i in range(11):
            if i >= len(cells):
                vals.append(None)
            elif i in text:
                vals.append(cells[i][1])
            elif cells[i][1] == "":
                vals.append(None)
            else:
                v = parse_int(java_trim(cells[i][1]))
                bad |= v is None
                vals.append(v)
        assert g.error == ("bad_value" if bad else None)
        if not bad:
            assert tuple(g[c] for c in COLS) == tuple(vals)
    assert n == len(got)


def test_word_count_metric(spark):
    # Made-up lines: letters of several scripts, digits and blanks.
    df = spark.createDataFrame([("hello world",), ("hello",), ("",), ("  ",), ("Ça va? 東京 123 ça",)], "line string")
    counts, obs = FJ.word_counts(df)
    got = {r.word: r["count"] for r in counts.collect()}
    assert got == {"hello": 2, "world": 1, "Ça": 1, "va": 1, "東京": 1, "ça": 1}
    assert obs.get["empty_lines"] == 2
