"""The model report fits its importances while the comparison runs, and holds the rows of both."""

from collections import Counter
from threading import Barrier

from panelkit.jobs import models


def test_importances_are_fitted_beside_the_comparison(spark, monkeypatch):
    comparison = spark.createDataFrame([("forest", 0.5, 0.1, 1.0, 2.0)],
                                       "model string, r2 double, r2_std double, mae double, rmse double")
    ols = spark.createDataFrame([("year", 1.0, 0.5, 2.0, 0.04)],
                                "term string, coef double, std_err double, t double, p double")
    importances = spark.createDataFrame([(1, "year", 0.7), (2, "income", 0.3)],
                                        "rank int, feature string, importance double")
    meeting = Barrier(2)
    monkeypatch.setattr(models, "panel", lambda tables: spark.range(1))
    monkeypatch.setattr(models, "_frame", lambda *a, **kw: None)
    monkeypatch.setattr(models.feat, "assign_folds", lambda *a: None)
    monkeypatch.setattr(models, "ols_coefficients", lambda *a: ols)
    monkeypatch.setattr(models.trees, "compare_models", lambda *a: meeting.wait(timeout=60) >= 0 and comparison)
    monkeypatch.setattr(models, "_importances", lambda frame: meeting.wait(timeout=60) >= 0 and importances)
    rows = models.model_report(spark, "").collect()
    assert Counter(r.section for r in rows) == {"comparison": 4, "ols": 4, "importance": 2, "top_predictor": 1}
    assert [r.key for r in rows if r.section == "top_predictor"] == ["year"]
