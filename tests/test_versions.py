"""Stored panel versions: the right rows whichever way a run ends."""

import pytest
from frames import data_dir, diff

from panelkit.jobs import panel
from panelkit.jobs.common import Tables
from panelkit.plans.panel import PANEL_COLUMNS
from panelkit.sources.versions import TableVersions


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_decimals_compare_with_floats():
    from decimal import Decimal
    assert diff([("a", 1.0, 0.5)], [("a", Decimal("1.0"), Decimal("0.5"))]) == []
    assert diff([("a", 1.0)], [("a", Decimal("1.1"))]) != []


def test_a_stopped_run_loses_and_doubles_nothing(spark, tmp_path, monkeypatch):
    root, store, commit = data_dir("sf0.001"), str(tmp_path / "store"), TableVersions.commit

    def stopped(self, version, folder):
        if version == panel.LATER_CUTOFFS[0]:
            raise KeyboardInterrupt
        commit(self, version, folder)

    monkeypatch.setattr(TableVersions, "commit", stopped)
    with pytest.raises(KeyboardInterrupt):
        panel.panel_version_history(spark, root, store)
    assert set(TableVersions(spark, store).folders()) == {panel.FIRST_CUTOFF}
    monkeypatch.setattr(TableVersions, "commit", commit)
    history = rows(panel.panel_version_history(spark, root, store))
    stored = TableVersions(spark, store).folders()
    assert len(stored) == 4 and len({h[:3] for h in history}) == len(history)
    assert sorted(rows(panel.panel_version_history(spark, root, store)), key=str) == sorted(history, key=str)
    assert TableVersions(spark, store).folders() == stored

    # Each stored version is the panel built from scratch on the rows received by then.
    admissions, current = Tables(spark, root).get("admissions"), {}
    for version, cutoff in enumerate((panel.FIRST_CUTOFF, *panel.LATER_CUTOFFS, None)):
        part = admissions if cutoff is None else admissions.filter(f"received_at < '{cutoff}'")
        plain = rows(panel.panel(Tables(spark, root), admissions=part).select(*PANEL_COLUMNS))
        assert diff(rows(TableVersions(spark, store).read(cutoff or "all")), plain) == []
        index = {r[:2]: (r[3], r[-1]) for r in plain}
        if version:
            expected = [(version, *k, "updated" if k in current else "inserted", current.get(k, (None,))[0], v[0],
                         current.get(k, (None, None))[1], v[1]) for k, v in index.items() if current.get(k) != v]
            assert diff([h for h in history if h[0] == version], expected) == []
        current = index
