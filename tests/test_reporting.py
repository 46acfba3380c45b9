"""Reporting gaps, matched agencies, coverage and the trusted panel against plain Python, on made-up rows."""

import random
from statistics import median

import pytest
from frames import diff

from panelkit.jobs import quality
from panelkit.plans import panel as pan
from panelkit.plans import reporting

STATES = ["Ada", "Bel", "Cor"]


@pytest.fixture(scope="module")
def jurisdictions(spark):
    rows = [(s, s[:2].upper(), i + 4, f"0{i}", "state") for i, s in enumerate(STATES)] + [("Isle", "IS", 9, "09", "territory")]
    return spark.createDataFrame(rows, "juris_name string, abbr string, fips int, asr_code string, kind string")


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("seed", range(3))
def test_reporting_gaps(spark, jurisdictions, seed):
    draw = random.Random(seed)
    series = {m: {(s, y): draw.choice([None, 0, 3, 9, 40, 50, 60, 400]) for s in ["Ada", "Bel", "Isle"] for y in range(2014, 2023)
                  if draw.random() < 0.8} for m in ("arrests", "admissions")}
    tables = {m: spark.createDataFrame([(*k, v) for k, v in found.items()], "state string, year int, count long")
              for m, found in series.items()}
    expected = []
    for measure, found in series.items():
        for state in STATES:
            run = None
            for year in range(2015, 2023):
                n = found.get((state, year))
                others = [found[state, y] for y in range(2015, 2023) if y != year and found.get((state, y)) is not None]
                low = n is not None and bool(others) and n < median(others) / 4
                if n is None or low:
                    if run is None:
                        run = [state, measure, year, year, 0, 0]
                        expected.append(run)
                    run[3:] = year, run[4] + (n is None), run[5] + low
                else:
                    run = None
    got = rows(reporting.reporting_gaps(tables, jurisdictions).select("state", "measure", "year_from", "year_to", "missing_years", "low_years"))
    assert sorted(got) == sorted(map(tuple, expected))


def staff_rows(seed, n=160):
    draw = random.Random(seed)
    found = [(i, draw.randint(2014, 2020), draw.choice(["AD", "ad", "BE", "IS", "ZZ", None]), f"A{draw.randint(0, 9):06d}",
              draw.choice([None, 0, 5, 20])) for i in range(n)]
    return found + found[:20]


STAFF = "staff_id long, data_year int, state_abbr string, ori string, officer_ct long"


def strengths(found, years):
    """Officer counts by state, year and agency, each record once."""
    out = {}
    for _, year, abbr, ori, officers in set(found):
        state = {"AD": "Ada", "BE": "Bel"}.get((abbr or "").upper())
        if state and year in years:
            out.setdefault((state, year), {}).setdefault(ori, []).append(officers)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_matched_staffing(spark, jurisdictions, seed):
    found = staff_rows(seed)
    held = {k: {o: sum(n or 0 for n in c) for o, c in v.items() if any(n is not None for n in c)}
            for k, v in strengths(found, range(2015, 2023)).items()}
    expected = []
    for (state, year), now in held.items():
        before = held.get((state, year - 1), {})
        both = now.keys() & before.keys()
        if both:
            a, b = (sum(side[o] for o in both) for side in (before, now))
            whole = sum(before.values())
            expected.append((state, year, len(both), a, b, b / a if a else None, sum(now.values()) / whole if whole else None))
    assert diff(rows(reporting.matched_staffing(spark.createDataFrame(found, STAFF), jurisdictions)), expected) == []


def test_arrest_reporting_coverage(spark, jurisdictions):
    found, draw = staff_rows(9), random.Random(9)
    records = [(f"f{y}", y, i, f"3{draw.choice(['00', '01', '99'])}A{draw.randint(0, 9):06d}{' ' * 12}{draw.choice(['18 ', '180', '11 '])}")
               for y in range(2014, 2021) for i in range(4)]
    records += records[:9]
    lines = spark.createDataFrame([(f, y, i, bytearray(t.encode())) for f, y, i, t in records],
                                  "file_name string, year int, line_no int, line binary")
    filed = {(t[3:10], y) for _, y, _, t in records if t[1:3] != "99" and t[22:25] != "11 "}
    expected = []
    for (state, year), agencies in strengths(found, range(2015, 2020)).items():
        officers = {o: sum(n or 0 for n in c) for o, c in agencies.items()}
        reported = [o for o in officers if (o, year) in filed]
        part, whole = sum(officers[o] for o in reported), sum(officers.values())
        expected.append((state, year, len(officers), len(reported), whole, part, part / whole if whole else None))
    assert any(e[3] for e in expected)
    assert diff(rows(reporting.arrest_reporting_coverage(spark.createDataFrame(found, STAFF), lines, jurisdictions)), expected) == []


def test_payload_year_coverage(spark, jurisdictions):
    bodies = ['[{"year": 2015, "actual": 0}, {"year": 2015, "actual": 4}, {"year": 2016, "actual": null}]',
              '{"data": [{"data_year": 2016, "actual": 2}]}', "not json", "[]"]
    payloads = spark.createDataFrame([(1, "AD", bodies[0]), (2, "AD", bodies[1]), (3, "BE", bodies[2]), (4, "QQ", bodies[3])],
                                     "payload_id long, state_abbr string, body string")
    got = {(r.state_abbr, r.payload_id, r.year): r for r in reporting.payload_year_coverage(payloads, jurisdictions).collect()}
    assert len(got) == 5 * 8 and {k[:2] for k in got} == {("AD", 1), ("AD", 2), ("BE", 3), ("QQ", 4), ("CO", None)}
    assert {k: r.records for k, r in got.items() if r.covered} == {("AD", 1, 2015): 2, ("AD", 2, 2016): 1}
    assert {k[::2] for k, r in got.items() if not r.refetch} == {("AD", 2015), ("AD", 2016)}
    assert {r.state for r in got.values()} == {"Ada", "Bel", "QQ", "Cor"}


def test_trusted_panel(spark):
    panel = spark.createDataFrame([("Ada", 2019, 10, 1000, 50.0), ("Ada", 2020, 20, 1000, 50.0), ("Ada", 2021, None, 1000, 50.0),
                                   ("Bel", 2019, 5, 1000, 50.0), ("Cor", 2019, 5, 1000, 50.0)],
                                  "state string, year int, drug_arrests long, population long, treatment_rate double")
    arrests = spark.createDataFrame([("Ada", 2019, "ASR"), ("Ada", 2020, "Table69"), ("Cor", 2019, "ASR")], "state string, year int, source string")
    one, two = (spark.createDataFrame([(s,)], "state string") for s in ("Ada", "Bel"))
    assert diff(rows(pan.trusted_panel(panel, arrests, one, two)), [
        ("Ada", 2019, "ASR", None, None, 50.0, None, True), ("Ada", 2020, "Table69", 20, 2000.0, 50.0, 40.0, False),
        ("Ada", 2021, None, None, None, 50.0, None, False), ("Cor", 2019, "ASR", 5, 500.0, 50.0, 10.0, False)]) == []


def test_states_by_code(jurisdictions):
    assert sorted(rows(quality.states_by_code(jurisdictions))) == [("Ada", 1), ("Bel", 2), ("Cor", 3)]
