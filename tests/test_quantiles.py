"""Approximate per-year agency quantiles against exact ranks computed by sorting every year's counts."""

from __future__ import annotations

import bisect

import pytest

from frames import data_dir
from panelkit.jobs import ingest
from panelkit.jobs.common import Tables
from panelkit.plans import arrests as arr


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantile_ranks_within_one_percent(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    counts = arr.agency_drug_counts(t.get("agency_lines"), t.get("jurisdictions")).select("year", "drug_count")
    by_year: dict[int, list[int]] = {}
    for r in counts.collect():
        by_year.setdefault(r["year"], []).append(r["drug_count"])
    got = {r["year"]: r for r in ingest.agency_arrest_quantiles(spark, folder).collect()}
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[year]["agencies"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            q = got[year][col]
            lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q)
            assert lo < hi, f"{col} of {year} is not one of the year's values"
            target = p * n
            # Any rank the value occupies may be within 1% of the group size of the exact rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
