"""The experiment sweep covers every combination of its settings."""

from itertools import product

from panelkit.jobs import models


def test_sweep_runs_every_model_on_every_combination(spark, monkeypatch):
    scores = spark.createDataFrame([(0, 0.5, 1.0, 2.0)], "fold int, r2 double, mae double, rmse double")
    fitted = []
    monkeypatch.setattr(models, "panel", lambda tables: spark.range(1))
    monkeypatch.setattr(models, "Tables", lambda *a: {"jurisdictions": None})
    monkeypatch.setattr(models, "quality_rules", lambda table: "rules")
    monkeypatch.setattr(models, "_frame", lambda spark, root, fset, rules, log_label, stored: (fset, rules, log_label))
    monkeypatch.setattr(models.feat, "assign_folds", lambda frame, *a: frame)
    monkeypatch.setattr(models.linear, "linear_cv", lambda frame, n: scores)
    monkeypatch.setattr(models.trees, "cross_validate", lambda frame, spec: fitted.append((*frame, spec.name)) or scores)
    rows = models.experiment_sweep(spark, "", trees_n=(2, 3)).collect()
    settings = list(product(("none", "rules"), ("baseline", "extended"), (True, False)))
    kinds = [("linear", 0), *product(("forest", "subspace_forest"), (2, 3))]
    assert sorted((r.exclusion, r.feature_set, r.log_label, r.model, r.trees) for r in rows) == sorted(
        (*s, *k) for s, k in product(settings, kinds))
    assert len(set(fitted)) == 16
