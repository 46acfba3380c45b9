"""Landed agency files and staff extracts, written byte by byte. All names and records are made up."""

import csv

import pytest

from panelkit.jobs import quality
from panelkit.plans.landed_files import LINE_CLASSES, staff_extracts, unusable_lines
from panelkit.sources.files import MISSING_TOKENS
from panelkit.sources.fixed_width import raw_lines

LINES = [b"1" * 30, b"", b"   ", b"3short", b"3" * 25, b"3\r" * 20, b"9" * 24, b"9" * 25, b"2" + b"\xe9" * 40, b" " * 24 + b"x"]


def line_class(line):
    if not line.strip(b" "):
        return "blank"
    return "short" if len(line) < 25 else {b"1": "header", b"3": "detail", b"9": "trailer"}.get(line[:1], "other")


@pytest.mark.parametrize("split", ["300", "128m"])
def test_ledger_accounts_for_every_line(spark, tmp_path, split):
    files = {(2015, "a.dat"): LINES * 40, (2016, "a.dat"): [b"3" * 30] * 60 + LINES[3:4], (2016, "b.dat"): LINES[:3]}
    for (year, name), lines in files.items():
        folder = tmp_path / f"year={year}" / f"file_name={name}"
        folder.mkdir(parents=True)
        (folder / "part.txt").write_bytes(b"".join(line + b"\n" for line in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = sorted(tuple(r) for r in quality.agency_file_ledger(spark, str(tmp_path)).collect())
        bad = sorted((r.year, r.file_name, r.line_no, r["class"], bytes(r.line))
                     for r in unusable_lines(raw_lines(spark, str(tmp_path), "year int, file_name string")).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    numbered = [(*k, i, line_class(line), line) for k, lines in files.items() for i, line in enumerate(lines, 1)]
    expected_bad = [n for n in numbered if n[3] in ("short", "other")]
    assert bad == sorted(expected_bad)
    assert got == sorted((*k, len(lines), *[sum(line_class(line) == c for line in lines) for c in LINE_CLASSES],
                          min((n[2] for n in expected_bad if n[:2] == k), default=None)) for k, lines in files.items())


def test_staff_extracts_keep_their_text(spark, tmp_path):
    names = [' outer "spaces" ', "back\\slash\\", 'quote"', "line\nbreak", "carriage\r\nreturn", "a,b", "Zürich", "#fine", "nul", "na", *MISSING_TOKENS, ""]
    header = ["agency_name", "staff_id", "state_abbr", "ori", "officer_ct", "civilian_ct", "total_pe_ct", "not_used"]
    manifest, expected = [], []
    for year in (2015, 2016):
        (tmp_path / str(year)).mkdir()
        with open(tmp_path / str(year) / "data.csv", "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, lineterminator="\n")
            out.writerow(header)
            for i, name in enumerate([*names, names[0]]):
                out.writerow([name, i % len(names), "AD", " X1", "NA" if i % 2 else i, "", 12345678901, "?"])
                kept = None if name in MISSING_TOKENS or not name else name
                expected.append((i % len(names), year, "AD", " X1", kept, None if i % 2 else i, None, 12345678901))
        manifest.append((str(tmp_path / str(year) / "data.csv"), year))
    df = staff_extracts(spark, spark.createDataFrame(manifest, "path string, data_year int"))
    assert dict(df.dtypes)["officer_ct"] == "bigint"
    assert sorted(map(tuple, df.collect()), key=str) == sorted(expected, key=str)
